"""Operators for taxon reports, which summarise read classification per sample and database."""
