"""Queries for the quality, complexity, classification and mapping of ``read_pairs``."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import DATABASES, MARKER_DATABASE
from strainlens.functions import sam
from strainlens.functions.dna import decode_kmer
from strainlens.functions.placing import MIN_READ_LENGTH
from strainlens.functions.shelves import K
from strainlens.jobs import screening
from strainlens.jobs.classification_qc import LOAD_COLUMNS
from strainlens.jobs.correction import correct_reads
from strainlens.operators.assemblies.debruijn import KMER_SIZES
from strainlens.operators.reads import classification, complexity, taxonomy
from strainlens.operators.reads.correction import explode_corrected_mates
from strainlens.operators.relational import union_all
from strainlens.plans import inputs
from strainlens.sources.tables import load_repartitioned, load_table
from strainlens.workspace import run_concurrently, new_scratch_folder

_EVIDENCE_COLUMNS = ("taxon_minimizers", "est_taxon_minimizers")


def _load_read_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_repartitioned(spark, tables_dir, "read_pairs")


def _build_databases(
    spark: SparkSession, tables_dir: str, db_names: Sequence[str] = DATABASES
) -> classification.Databases:
    genomes = load_table(spark, tables_dir, "genomes")
    taxa = load_table(spark, tables_dir, "taxa")
    return classification.Databases.build(
        genomes.filter(genomes.db.isin(*db_names)), taxa
    )


def read_quality_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Summarise yield, GC content and base quality per sample and mate."""
    return screening.check_reads(
        _load_read_pairs(spark, tables_dir), new_scratch_folder(spark, "read-quality")
    )


def approx_distinct_kmers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimate each sample's sequence complexity as distinct k-mer counts at the assembler's k-mer sizes."""
    return complexity.distinct_kmers(_load_read_pairs(spark, tables_dir), KMER_SIZES)


def overrepresented_reads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find adapter-like sequences that account for more than 0.1% of reads."""
    return complexity.find_overrepresented_sequences(
        load_table(spark, tables_dir, "read_pairs")
    )


def taxon_lineages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each taxon's ancestors, genus, species and descendant count."""
    return taxonomy.with_descendant_counts(
        taxonomy.build_lineages(load_table(spark, tables_dir, "taxa"))
    )


def kmer_taxon_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write and return the classification databases, which map each 31-mer to its lowest common ancestor taxon."""
    genomes = load_table(spark, tables_dir, "genomes")
    taxa = load_table(spark, tables_dir, "taxa")
    index = screening.build_databases(
        genomes, taxa, new_scratch_folder(spark, "databases")
    )
    return index.selectExpr(
        "db", f"{decode_kmer('kmer', K)} AS kmer", "tax_id", "sequences"
    )


def read_classification(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Classify every read pair against each of the four databases."""
    return classification.classify(
        _load_read_pairs(spark, tables_dir),
        _build_databases(spark, tables_dir),
        DATABASES,
    )


def primary_read_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the human, fungal and marker-gene reports for each sample and return their lines."""
    databases = _build_databases(spark, tables_dir, screening.PRIMARY_SCREEN.dbs)
    lines = screening.PRIMARY_SCREEN.run(
        _load_read_pairs(spark, tables_dir),
        databases,
        new_scratch_folder(spark, "screen"),
    )
    return lines.drop("depth", "line_no", *_EVIDENCE_COLUMNS)


def myco_read_screen_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the target-family report for each sample with marker-gene reads and return its lines."""
    databases = _build_databases(
        spark, tables_dir, [MARKER_DATABASE, *screening.MYCO_SCREEN.dbs]
    )
    lines = screening.MYCO_SCREEN.run(
        _load_read_pairs(spark, tables_dir),
        databases,
        new_scratch_folder(spark, "screen"),
    )
    return lines.drop("depth", "line_no", *_EVIDENCE_COLUMNS)


def report_evidence_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the clade's total and approximate distinct k-mer hit counts for each report line of both screens."""
    output_dir = new_scratch_folder(spark, "screen")
    lines = screening.run_screens(
        _load_read_pairs(spark, tables_dir),
        _build_databases(spark, tables_dir),
        output_dir,
    )
    return lines.select(
        "sample_id", "db", "rank_code", "tax_id", "clade_fragment", *_EVIDENCE_COLUMNS
    )


def reads_to_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Run both screens on the raw reads and return the stored QC table."""
    output_dir = new_scratch_folder(spark, "screen")
    return screening.reads_to_qc(
        _load_read_pairs(spark, tables_dir),
        _build_databases(spark, tables_dir),
        output_dir,
    ).drop(*LOAD_COLUMNS)


def read_correction_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error-correct both read tables separately using per-sample k-mers and return each mate with its change count."""

    def correct_source(source: str) -> DataFrame:
        corrected = correct_reads(
            load_repartitioned(spark, tables_dir, source),
            new_scratch_folder(spark, source),
        )
        return explode_corrected_mates(corrected).selectExpr(
            f"'{source}' AS source", "*"
        )

    return union_all(
        run_concurrently(
            spark,
            partial(correct_source, "read_pairs"),
            partial(correct_source, "isolate_reads"),
        )
    )
