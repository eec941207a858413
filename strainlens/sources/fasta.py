"""Read FASTA files into ``CONTIGS`` rows and write those rows back as FASTA."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import ASSEMBLY_SUFFIX, R2_ASSEMBLY_SUFFIX
from strainlens.functions import paths
from strainlens.functions.dna import reverse_complement
from strainlens.functions.text import ascii_upper, ends_with, literal
from strainlens.sources.named_files import write_named_files
from strainlens.workspace import staged

LINE_WIDTH = 80


def read_fasta_records(
    spark: SparkSession, location: str, glob_pattern: str = "*"
) -> DataFrame:
    """Read each record's ``header`` and unwrapped ``bases``, with its ``file_name`` and file position (``place``).

    The header marker is used as the line separator, so Spark splits large files on record boundaries.
    """
    records = spark.read.text(
        location, lineSep="\n>", pathGlobFilter=glob_pattern
    ).filter(r"value RLIKE r'\S'")
    return records.selectExpr(
        f"{paths.SCANNED_FILE_NAME} AS file_name",
        "struct(_metadata.file_block_start, monotonically_increasing_id()) AS place",
        r"regexp_extract(value, r'^>?([^\r\n]*)') AS header",
        r"regexp_replace(value, r'\A[^\n]*|\s+', '') AS bases",
    )


def read_assemblies(
    spark: SparkSession, folder: str, *, second_mate_only: bool = False
) -> DataFrame:
    """Read contigs from the paired-read assemblies in ``folder``, or the R2 assemblies if ``second_mate_only``.

    The sample ID is parsed from the file name. Contig IDs increase within a file and are independent of other
    files, so stored results can reference them across runs.
    """
    records = read_fasta_records(spark, folder, f"*{ASSEMBLY_SUFFIX}")
    contigs = records.filter(
        f"{ends_with('file_name', R2_ASSEMBLY_SUFFIX)} = {second_mate_only}"
    ).selectExpr(
        "xxhash64(file_name) DIV 2 + row_number() OVER (PARTITION BY file_name ORDER BY place) AS contig_id",
        f"{paths.sample_id_from_file_name('file_name')} AS sample_id",
        "header",
        "bases",
    )
    return staged(contigs)


def parse_fasta_records(files: DataFrame) -> DataFrame:
    """Explode each file's ``content`` into one row per record: ``record_no``, ``contig`` and uppercase ``bases``."""
    records_expr = r"posexplode(split('\n' || content, '\n>')) AS (record_no, record)"
    return (
        files.selectExpr("* EXCEPT (content)", records_expr)
        .filter("record_no > 0")
        .selectExpr(
            "* EXCEPT (record)",
            r"regexp_extract(record, r'(?U)\A(\S*)') AS contig",
            ascii_upper(r"regexp_replace(record, r'(?U)\A[^\n]*\n?|\s+', '')")
            + " AS bases",
        )
    )


def wrap_sequence_expr(bases: str) -> str:
    """Return a SQL expression that wraps a sequence at ``LINE_WIDTH`` characters."""
    return rf"regexp_replace({bases}, '(.{{{LINE_WIDTH}}})(?=.)', '$1\n')"


def write_assemblies(
    contigs: DataFrame, folder: str, ending: str = ASSEMBLY_SUFFIX
) -> int:
    """Write one file per sample, with contigs ordered by ``contig_no``, and return the file count."""
    text_expr = rf"concat('>', header, '\n', {wrap_sequence_expr('bases')})"
    records = contigs.selectExpr(
        f"sample_id || {literal(ending)} AS file_name",
        "contig_no",
        f"{text_expr} AS text",
    )
    return write_named_files(records, folder, "contig_no")


def write_scaffolds(layout: DataFrame, folder: str) -> int:
    """Write one file per sample with a record per reference sequence, followed by the unplaced contigs.

    Gaps are padded with N to a line boundary, so contigs can be written individually without concatenating them.
    """
    header_expr = r"concat('>', CASE WHEN place IS NULL THEN header WHEN place = 1 THEN reference END, '\n')"
    gap_expr = f"repeat('N', int(gap_after + pmod(-length - gap_after, {LINE_WIDTH})))"
    bases_expr = wrap_sequence_expr(
        f"concat_ws('', if(is_reverse, {reverse_complement('bases')}, bases), {gap_expr})"
    )
    segments = layout.selectExpr(
        f"sample_id || '{ASSEMBLY_SUFFIX}' AS file_name",
        "struct(place IS NULL, reference, place, contig_id) AS turn",
        f"concat_ws('', {header_expr}, {bases_expr}) AS text",
    )
    return write_named_files(segments, folder, "turn")
