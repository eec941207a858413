"""Size, contiguity and base composition of assemblies."""

from collections.abc import Mapping

from pyspark.sql import DataFrame

from strainlens.functions.dna import count_bases
from strainlens.functions.numbers import percent
from strainlens.operators.relational import add_columns, prepare_lookup, summarise

# Shorter contigs are excluded from all assembly metrics.
MIN_CONTIG_LENGTH = 500
MEETS_MIN_LENGTH = f"length(bases) >= {MIN_CONTIG_LENGTH}"

_COMPOSITION = {"gc": "GC", "at": "AT", "unknown": "N"}
_LETTER_COUNTS = [
    f"{count_bases('bases', bases)} AS {name}" for name, bases in _COMPOSITION.items()
]
_GC_PCT = percent("sum(gc)", "sum(gc + at)")


def deduplicate_contigs(contigs: DataFrame) -> DataFrame:
    """Deduplicate contigs by sample, header and sequence hash. Finding the duplicates shuffles no sequences."""
    first_ids = summarise(
        contigs,
        ["sample_id", "header", "sha2(bases, 256)"],
        "min(contig_id) AS contig_id",
    )
    return contigs.join(
        prepare_lookup(first_ids.select("contig_id")), "contig_id", "left_semi"
    )


def contigs_with_reference(contigs: DataFrame, references: DataFrame) -> DataFrame:
    """Return length-filtered, deduplicated contigs of the samples in ``references``, with their ``assembly``."""
    return deduplicate_contigs(contigs.filter(MEETS_MIN_LENGTH)).join(
        references.select("sample_id", "assembly"), "sample_id"
    )


def contiguity_metrics(
    length_histogram: DataFrame, total_columns: Mapping[str, str], *aggregates: str
) -> DataFrame:
    """Compute N50, L50, N90, L90 and auN per sample, relative to each of several total lengths.

    ``length_histogram`` has one row per sample and ``length`` with its number of ``copies``. A sample cannot have
    more distinct lengths than the square root of twice its size, which keeps the window small. ``total_columns``
    maps a metric infix, such as ``g`` for NG50, to a total-length column; ``piece_sum`` is the histogram's own total.
    """
    longest_first = "OVER (PARTITION BY sample_id ORDER BY length DESC)"
    cumulative = add_columns(
        length_histogram,
        reached=f"sum(length * copies) {longest_first}",
        taken=f"sum(copies) {longest_first}",
        piece_sum="sum(length * copies) OVER (PARTITION BY sample_id)",
    )
    metric_exprs = []
    for infix, total_column in total_columns.items():
        for pct in (50, 90):
            surplus = f"(100 * reached - {pct} * {total_column})"
            threshold_filter = f"FILTER (WHERE {surplus} >= 0)"
            metric_exprs.append(f"max(length) {threshold_filter} AS n{infix}{pct}")
            metric_exprs.append(
                f"max_by(taken - {surplus} DIV (100 * length), length) {threshold_filter} AS l{infix}{pct}"
            )
        metric_exprs.append(
            f"try_divide(sum(double(length) * length * copies), max({total_column})) AS aun{infix}"
        )
    return summarise(cumulative, ["sample_id"], *aggregates, *metric_exprs)


def reference_sizes(sample_assemblies: DataFrame, genomes: DataFrame) -> DataFrame:
    """Return the length and GC content of each sample's reference assembly."""
    references = summarise(
        genomes.selectExpr("assembly", "length(bases) AS length", *_LETTER_COUNTS),
        ["assembly"],
        "sum(length) AS reference_length",
        f"{_GC_PCT} AS reference_gc_pct",
    )
    return sample_assemblies.select("sample_id", "assembly").join(
        references, "assembly"
    )


def contig_stats(contigs: DataFrame, references: DataFrame) -> DataFrame:
    """Compute alignment-free metrics for each assembly, given its ``reference_sizes``.

    Records are deduplicated using a sequence hash, so sequences are never shuffled.
    """
    per_contig = contigs.filter(MEETS_MIN_LENGTH).selectExpr(
        "sample_id",
        "header",
        "sha2(bases, 256) AS digest",
        "bigint(length(bases)) AS length",
        *_LETTER_COUNTS,
    )
    length_histogram = summarise(
        per_contig.distinct(),
        ["sample_id", "length"],
        "count(*) AS copies",
        *(f"sum({name}) AS {name}" for name in _COMPOSITION),
    )
    return contiguity_metrics(
        length_histogram.join(references, "sample_id", "left"),
        {"": "piece_sum", "g": "reference_length"},
        "sum(copies) AS n_contigs",
        "max(piece_sum) AS total_length",
        "max(length) AS largest_contig",
        f"{_GC_PCT} AS gc_pct",
        "100000D * sum(unknown) / max(piece_sum) AS ns_per_100_kbp",
        "max(reference_length) AS reference_length",
    )
