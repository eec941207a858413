"""Assembly quality summaries by species, by read mode, and joined with other per-sample results."""

from pyspark.sql import DataFrame

from strainlens.functions.numbers import parse_number
from strainlens.operators.medians import compute_medians, compute_middle_values
from strainlens.operators.quality import assembly, completeness
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import checkpointed

OUTLIER_METRICS = ("total_length", "gc_pct", "n_contigs")


def _parse_numeric_metrics(quality_reports: DataFrame, *metrics: str) -> DataFrame:
    """Parse paired-read assembly metrics as doubles. Values that are not plain numbers become null."""
    raw_metrics = assembly.get_first_valid_reports(
        quality_reports, [assembly.PAIRED], metrics
    )
    return raw_metrics.selectExpr(
        "sample_id", *(f"{parse_number(metric)} AS {metric}" for metric in metrics)
    )


def summarise_by_species(
    quality_reports: DataFrame, sample_species: DataFrame
) -> DataFrame:
    """Compute median contiguity and mean completeness per species, per genus and overall."""
    samples = (
        _parse_numeric_metrics(
            quality_reports, "n50", "n_contigs", "genome_fraction_pct"
        )
        .join(sample_species, "sample_id")
        .join(
            completeness.first_reports(quality_reports).select(
                "sample_id", "complete_pct"
            ),
            "sample_id",
            "left",
        )
    )
    by_level = checkpointed(samples).selectExpr(
        "*",
        "stack(3, 'SPECIES', species, 'GENUS', substring_index(species, '_', 1), 'ALL', 'all') AS (level, name)",
    )
    group_keys = ["level", "name"]
    means = summarise(
        by_level,
        group_keys,
        "count(*) AS samples",
        "avg(genome_fraction_pct) AS mean_genome_fraction_pct",
        "avg(complete_pct) AS mean_complete_pct",
    )
    unpivoted = by_level.selectExpr(
        *group_keys, "stack(2, 'n50', n50, 'contigs', n_contigs) AS (metric, figure)"
    )
    medians = summarise(
        compute_medians(unpivoted, [*group_keys, "metric"], "figure", "median"),
        group_keys,
        "max(median) FILTER (WHERE metric = 'n50') AS median_n50",
        "max(median) FILTER (WHERE metric = 'contigs') AS median_contigs",
    )
    return means.join(medians, group_keys, "left").selectExpr(
        *group_keys,
        "samples",
        "median_n50",
        "median_contigs",
        "mean_genome_fraction_pct",
        "mean_complete_pct",
    )


def compare_paired_with_r2(quality_reports: DataFrame) -> DataFrame:
    """Compare paired and R2-only results per metric: their means and how often R2 is higher, equal or lower."""
    metrics_expr = f"array({', '.join(assembly.HEADERS)})"
    samples = summarise(
        assembly.get_first_valid_reports(quality_reports).selectExpr(
            "sample_id", "kind", f"{metrics_expr} AS cells"
        ),
        ["sample_id"],
        f"any_value(cells) FILTER (WHERE kind = '{assembly.PAIRED}') AS paired",
        f"any_value(cells) FILTER (WHERE kind = '{assembly.R2_ONLY}') AS r2",
    )
    metric_names = ", ".join(f"'{metric}'" for metric in assembly.HEADERS)
    pairs = samples.selectExpr(
        f"inline(arrays_zip(array({metric_names}), paired, r2)) AS (metric, paired, r2)"
    )
    parsed = add_columns(pairs, paired=parse_number("paired"), r2=parse_number("r2"))
    return summarise(
        parsed.filter("paired IS NOT NULL AND r2 IS NOT NULL"),
        ["metric"],
        "count(*) AS samples",
        "avg(paired) AS mean_paired",
        "avg(r2) AS mean_r2",
        "count_if(r2 > paired) AS r2_higher",
        "count_if(r2 = paired) AS r2_equal",
        "count_if(r2 < paired) AS r2_lower",
    )


def find_outliers(
    quality_reports: DataFrame,
    sample_species: DataFrame,
    mad_threshold: int = 5,
    min_samples: int = 5,
) -> DataFrame:
    """Find metric values more than ``mad_threshold`` median absolute deviations (MADs) from the species median.

    The comparison is exact: values are parsed as decimals and each median is represented as the sum of its two
    middle values, which defers division until after the outliers are selected.
    """
    reports = assembly.get_first_valid_reports(
        quality_reports, [assembly.PAIRED], OUTLIER_METRICS
    )
    unpivoted = reports.join(sample_species, "sample_id").unpivot(
        ["sample_id", "species"], OUTLIER_METRICS, "metric", "cell"
    )
    decimal_expr = parse_number("cell", r"\d{1,15}(?:\.\d{1,6})?", "decimal(21, 6)")
    values = checkpointed(
        add_columns(unpivoted, cell=decimal_expr).filter("cell IS NOT NULL")
    )
    group_keys = ["species", "metric"]
    middle_values = compute_middle_values(values, group_keys, "cell").filter(
        f"size >= {min_samples}"
    )
    deviations = values.join(
        middle_values.selectExpr(*group_keys, "low + high AS median_x2"), group_keys
    )
    deviations = checkpointed(add_columns(deviations, offset_x2="2 * cell - median_x2"))
    mads = compute_middle_values(deviations, group_keys, "abs(offset_x2)").selectExpr(
        *group_keys, "low + high AS mad_x4"
    )
    outliers = deviations.join(mads, group_keys).filter(
        f"mad_x4 > 0 AND 2 * abs(offset_x2) > {mad_threshold} * mad_x4"
    )
    return outliers.selectExpr(
        "sample_id",
        "metric",
        "species",
        "double(cell) AS metric_value",
        "double(median_x2) / 2 AS median_value",
        "double(mad_x4) / 4 AS mad",
        "2 * double(offset_x2) / double(mad_x4) AS score",
    )


def build_sample_summaries(
    qc: DataFrame, quality_reports: DataFrame, labels: DataFrame
) -> DataFrame:
    """Join label, classification, completeness and assembly data into one row per sample with any result."""
    sources = {
        "has_classification": qc.select(
            "sample_id",
            "total_reads",
            "contamination_pct",
            "main_taxon_s",
            "isolate90_s",
        ),
        "has_completeness": completeness.first_reports(quality_reports).select(
            "sample_id", "complete_pct", "multi_copy_pct"
        ),
        "has_assembly": _parse_numeric_metrics(
            quality_reports, "n_contigs", "n50", "genome_fraction_pct"
        ),
    }
    qc_df, completeness_df, assembly_df = (
        add_columns(source, **{flag: "true"}) for flag, source in sources.items()
    )
    joined = (
        qc_df.join(completeness_df, "sample_id", "full")
        .join(assembly_df, "sample_id", "full")
        .join(labels, "sample_id", "left")
    )
    return joined.selectExpr(
        "sample_id",
        *(f"{flag} IS NOT NULL AS {flag}" for flag in sources),
        "species AS label",
        *(column for source in sources.values() for column in source.columns[1:]),
    )
