"""Per-taxon background statistics across all samples, used as a baseline for evaluating findings.

All of these use partial aggregation, so a taxon present in every sample does not cause skew.
"""

from pyspark.sql import DataFrame

from strainlens.functions.paths import run_id
from strainlens.operators.relational import add_columns, summarise
from strainlens.operators.reports.loaded import get_chosen_lines

_TAXON_KEY = ["db", "rank_code", "taxon"]


def compute_prevalence(ranked_lists: DataFrame) -> DataFrame:
    """Compute how often each taxon is present and is the top taxon, among samples whose report includes its rank."""
    taxa = summarise(
        ranked_lists.selectExpr("db", "rank_code", "inline_outer(taxa)"),
        _TAXON_KEY,
        "count(*) AS samples",
        "count_if(coalesce(place, 1) = 1) AS main_in",
        "sum(reads) AS reads",
        "sum(ratio) AS ratio_sum",
    )
    # Each list yields one top taxon, or one null-taxon row if it is empty, so summing ``main_in`` counts the samples.
    with_cohort = add_columns(
        taxa, cohort="sum(main_in) OVER (PARTITION BY db, rank_code)"
    ).filter("taxon IS NOT NULL")
    return with_cohort.selectExpr(
        *_TAXON_KEY,
        "samples",
        "main_in",
        "reads",
        "samples / cohort AS prevalence",
        "ratio_sum / cohort AS mean_ratio",
    )


def compute_share_quantiles(taxon_shares: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Estimate the p50, p90 and p99 of each taxon's share, with a relative rank error of at most 1/``accuracy``."""
    taxa = summarise(
        taxon_shares,
        _TAXON_KEY,
        "count(*) AS samples",
        f"percentile_approx(ratio, array(0.5, 0.9, 0.99), {accuracy}) AS quantiles",
    )
    return taxa.selectExpr(
        *_TAXON_KEY,
        "samples",
        "quantiles[0] AS p50",
        "quantiles[1] AS p90",
        "quantiles[2] AS p99",
    )


def reach(
    report_lines: DataFrame, taxa: DataFrame, hll_precision: int = 13
) -> DataFrame:
    """Estimate the number of distinct samples and runs with reads for each taxon, using HyperLogLog sketches."""

    def approx_distinct_expr(column: str) -> str:
        return f"hll_sketch_estimate(hll_sketch_agg({column}, {hll_precision}))"

    # Hash the IDs because the sketch ignores empty strings. Hashes also sort faster if the task spills.
    detections = report_lines.filter(
        "tax_id IS NOT NULL AND taxon_fragment > 0"
    ).selectExpr(
        "tax_id",
        "db",
        "xxhash64(sample_id) AS sample",
        f"xxhash64({run_id('sample_id')}) AS run",
    )
    counts = summarise(
        detections,
        ["tax_id", "db"],
        f"{approx_distinct_expr('sample')} AS samples",
        f"{approx_distinct_expr('run')} AS runs",
    )
    return counts.join(taxa, "tax_id", "left").select(
        "db", "tax_id", "name", "samples", "runs"
    )


def weak_hits(
    report_lines: DataFrame, min_reads: int = 10, min_minimizers: int = 10
) -> DataFrame:
    """Find species reported with many reads but few distinct minimizers, which indicates a false positive."""
    lines = get_chosen_lines(
        report_lines,
        "rank_code",
        "taxon",
        "clade_fragment",
        f"est_taxon_minimizers < {min_minimizers} AS weak",
    )
    return summarise(
        lines.filter(
            f"rank_code = 'S' AND clade_fragment >= {min_reads} AND weak IS NOT NULL"
        ),
        ["db", "taxon"],
        "count(*) AS hits",
        "count_if(weak) AS weak_hits",
        "count_if(weak) / count(*) AS weak_share",
        "sum(clade_fragment) FILTER (WHERE weak) AS weak_reads",
        "min_by(sample_id, struct(-clade_fragment, sample_id)) FILTER (WHERE weak) AS worst_sample",
    ).filter("weak_hits > 0")
