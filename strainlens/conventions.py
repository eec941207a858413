"""Naming conventions for the laboratory's databases, files and folders."""

# Classification databases, in order of precedence when taking a sample's total read count from their reports.
DATABASES = ("human", "fungi", "myco", "16S")
CONTAMINANT_DATABASES = ("human", "fungi")
TARGET_DATABASE = "myco"
MARKER_DATABASE = "16S"

# File suffixes.
REPORT_SUFFIX = ".kreport"
FASTQ_SUFFIXES = (".fastq.gz", ".fq.gz")
FIRST_MATE_SUFFIXES = ("1.fastq.gz", "1.fq.gz")
ASSEMBLY_SUFFIX = ".fasta"
R2_ASSEMBLY_SUFFIX = "_r2.fasta"
GENOME_SUFFIXES = (".fna", ".fa")
INDEX_SUFFIX = ".bwt"
VARIANTS_SUFFIX = "_ploidy.vcf"
STRUCTURAL_VARIANTS_SUFFIX = "_sv.vcf"
LABEL_LIST_SUFFIX = ".labels.yaml"
REFERENCE_LIST_SUFFIX = ".refs.yaml"
QC_SHEET_SUFFIX = ".qc.csv"

# Storage paths, as they appear in the laboratory's file listing.
READS_FOLDER = "/lab/fq/"
ASSEMBLY_FOLDER = "/lab/fasta/"
VARIANTS_FOLDER = "/lab/vcf/"
GENOME_FOLDER = "/ref/indexed/"
GENOME_ARCHIVE = "/ref/store/"

# Sequencing platform and instrument model recorded in every read group.
PLATFORM = "MGI"
PLATFORM_MODEL = "G50"

# Timestamp at which the incremental-load queries split the year's data into two loads.
HALF_YEAR_CUTOFF = "2024-07-01 00:00:00Z"
