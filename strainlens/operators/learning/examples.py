"""Features and labels for training and testing the predictive models."""

from itertools import pairwise

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.operators.learning.vectors import build_marker_vectors

# A taxon's count in a sample's bag of words is its weight times this factor, rounded up.
_WORDS_PER_WEIGHT = 20

# Piecewise-linear knots: the completeness model can fit a different slope between each pair of adjacent knots.
_FEATURE_KNOTS = {
    "log10(total_reads)": (4, 5.5, 5.75, 6, 6.25, 6.5, 7),
    "contamination_pct": (0, 5, 20, 100),
    "main_pct_s": (0, 60, 90, 100),
}


def _train_test_split_expr(label_col: str) -> str:
    """Build the ``split`` expression, holding out about 20% of labelled samples by the last character of the id."""
    return f"""CASE WHEN {label_col} IS NULL THEN 'UNLABELLED'
                    WHEN right(sample_id, 1) IN ('0', '5') THEN 'TEST'
                    ELSE 'TRAIN' END AS split"""


def build_species_examples(
    profiles: DataFrame, sample_assemblies: DataFrame
) -> DataFrame:
    """Build a bag of ``words`` for each sample with marker-gene taxa, plus its ``label`` if that has a reference."""
    words_expr = f"flatten(transform(entries, e -> array_repeat(e.taxon, int(ceil(e.weight * {_WORDS_PER_WEIGHT})))))"
    labelled = build_marker_vectors(profiles).join(
        sample_assemblies, "sample_id", "left"
    )
    return labelled.selectExpr(
        "sample_id", "label", _train_test_split_expr("label"), f"{words_expr} AS words"
    )


def build_completeness_examples(qc: DataFrame, completeness: DataFrame) -> DataFrame:
    """Build yield, contamination and purity ``features`` per sample with a valid screen, plus ``actual_pct`` if known."""
    labels = completeness.filter("complete_pct BETWEEN 0 AND 100").selectExpr(
        "sample_id", "complete_pct AS actual_pct"
    )
    screened = qc.filter("contamination_status = 'OK' AND main_pct_s IS NOT NULL").join(
        labels, "sample_id", "left"
    )
    feature_exprs = ", ".join(
        f"(least(greatest({input_expr}, {low}), {high}) - {low}) / {high - low}"
        for input_expr, knots in _FEATURE_KNOTS.items()
        for low, high in pairwise(knots)
    )
    examples = screened.selectExpr(
        "sample_id",
        _train_test_split_expr("actual_pct"),
        "actual_pct",
        f"array({feature_exprs}) AS features",
    )
    return examples.withColumn("features", array_to_vector(F.col("features")))
