"""Feature vectors built from each sample's marker-gene taxa."""

from pyspark.sql import DataFrame

from strainlens.functions.numbers import array_sum
from strainlens.operators.relational import add_columns

# Effectively disables limits required by Spark ML estimators, so only the tolerance or the data ends training.
UNLIMITED = 2**31 - 1


def build_marker_vectors(profiles: DataFrame) -> DataFrame:
    """Build (taxon, weight) ``entries`` for each sample with marker-gene taxa, sorted by descending weight.

    A weight is the square root of the taxon's fraction of reads. Vectors therefore have unit norm, their
    dot product is the Bhattacharyya coefficient, and identical compositions produce identical arrays.
    """
    samples = add_columns(
        profiles.filter("size(taxa_16s) > 0"),
        marker_reads=array_sum("taxa_16s", "item.reads"),
    )
    sorted_taxa_expr = "sort_array(transform(taxa_16s, t -> struct(-t.reads AS fewer, t.taxon AS taxon)))"
    entries_expr = f"transform({sorted_taxa_expr}, t -> struct(t.taxon AS taxon, sqrt(-t.fewer / marker_reads) AS weight))"
    return samples.selectExpr("sample_id", f"{entries_expr} AS entries")
