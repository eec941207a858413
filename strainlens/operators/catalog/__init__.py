"""Laboratory metadata: labels, reference genomes, manifests, attributes and manually maintained spreadsheets."""
