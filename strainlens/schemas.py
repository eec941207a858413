"""Explicit schemas for the laboratory's input tables. Schema inference is not used."""

REPORT_LINES = (
    "sample_id string, db string, path string, line_no int, percentage string, clade_fragment bigint, "
    "taxon_fragment bigint, taxon_minimizers bigint, est_taxon_minimizers bigint, rank_code string, "
    "tax_id bigint, taxonomy string, written_at timestamp"
)
INBOX_FILES = "path string, modified_at timestamp, content string"
QUALITY_REPORTS = "report_id bigint, sample_id string, kind string, written_at timestamp, content string"
SAMPLE_LABELS = "entry_no bigint, sample_id string, list_name string, species string"
FILE_LISTING = "path string, size_bytes bigint, modified_at timestamp"
ATTR_UPDATES = "update_id bigint, doc_key string, updated_at timestamp, attrs array<struct<name: string, value: string>>"
READ_PAIRS = "pair_id bigint, sample_id string, read_name string, bases1 string, quals1 string, bases2 string, quals2 string"
ALIGNMENTS = (
    "aln_id bigint, sample_id string, read_name string, flag int, contig string, pos int, mapq int, "
    "cigar string, mate_contig string, mate_pos int, tlen int, bases string, quals string"
)
CONTIGS = "contig_id bigint, sample_id string, header string, bases string"
TAXA = "tax_id bigint, parent_id bigint, rank_code string, name string"
SPECIES_REFS = (
    "species string, list_pos int, assembly string, refseq_id string, genbank_id string"
)
GENOMES = "contig string, db string, tax_id bigint, assembly string, bases string"
MARKER_GENES = "variant_id bigint, marker string, bases string"

TABLES = {
    "report_lines": REPORT_LINES,
    "inbox_files": INBOX_FILES,
    "quality_reports": QUALITY_REPORTS,
    "sample_labels": SAMPLE_LABELS,
    "file_listing": FILE_LISTING,
    "attr_updates": ATTR_UPDATES,
    "read_pairs": READ_PAIRS,
    "alignments": ALIGNMENTS,
    "contigs": CONTIGS,
    "taxa": TAXA,
    "species_refs": SPECIES_REFS,
    "genomes": GENOMES,
    "isolate_reads": READ_PAIRS,
    "draft_contigs": CONTIGS,
    "marker_genes": MARKER_GENES,
}
