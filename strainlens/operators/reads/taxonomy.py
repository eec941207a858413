"""Resolve taxon lineages from a parent-child taxonomy table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.operators.relational import (
    broadcast_if_small,
    summarise,
    total_bytes_expr,
)
from strainlens.workspace import checkpoint_with_aggregates

_HOPS_PER_PASS = 3


def common_ancestor_expr(left: str, right: str) -> str:
    """Return a SQL expression for the lowest common ancestor of two ``ancestors`` arrays; null if their roots differ.

    For a set of taxa, it is enough to pass the lexicographic minimum and maximum of their arrays.
    """
    return f"try_element_at(array_intersect({left}, {right}), -1)"


def build_lineages(taxa: DataFrame) -> DataFrame:
    """Return each taxon connected to a root, with its ``ancestors`` ordered from the root to the taxon itself.

    Uses pointer jumping: each row holds a partial lineage and the ID of the next ancestor. Each pass prepends the
    ancestors' partial lineages, quadrupling the path length, so the number of passes is logarithmic in the depth.
    Taxa whose lineage has a missing parent or a cycle are dropped. The result is checkpointed and has a join hint
    based on its measured size.
    """
    lineages = taxa.selectExpr(
        "tax_id",
        "rank_code",
        "name",
        "array(tax_id) AS ancestors",
        "if(rank_code = 'G', tax_id, NULL) AS genus_id",
        "if(rank_code = 'S', tax_id, NULL) AS species_id",
        "nullif(parent_id, tax_id) AS next_id",
    )
    lookup = lineages
    while True:
        ancestor_paths = lookup.selectExpr(
            "tax_id AS above_id",
            "struct(ancestors, genus_id, species_id, next_id) AS above",
        )
        for _ in range(_HOPS_PER_PASS):
            lineages = _extend_lineages(lineages, ancestor_paths)
        lineages, (num_unresolved, size_bytes) = checkpoint_with_aggregates(
            lineages, "count(next_id)", total_bytes_expr(lineages)
        )
        lookup = broadcast_if_small(lineages, size_bytes)
        if not num_unresolved:
            return lookup.drop("next_id")


def _extend_lineages(lineages: DataFrame, ancestor_paths: DataFrame) -> DataFrame:
    joined = lineages.join(ancestor_paths, F.expr("next_id = above_id"), "left")
    return joined.filter(
        "next_id IS NULL OR NOT arrays_overlap(ancestors, above.ancestors)"
    ).selectExpr(
        "tax_id",
        "rank_code",
        "name",
        "concat(coalesce(above.ancestors, array()), ancestors) AS ancestors",
        "coalesce(genus_id, above.genus_id) AS genus_id",
        "coalesce(species_id, above.species_id) AS species_id",
        "above.next_id",
    )


def with_descendant_counts(taxon_lineages: DataFrame) -> DataFrame:
    """Return the lineages with each taxon's depth and descendant count."""
    descendant_counts = summarise(
        taxon_lineages.selectExpr("explode(ancestors) AS tax_id"),
        ["tax_id"],
        "count(*) - 1 AS descendants",
    )
    return descendant_counts.join(taxon_lineages, "tax_id").selectExpr(
        "tax_id",
        "size(ancestors) - 1 AS depth",
        "ancestors",
        "genus_id",
        "species_id",
        "descendants",
    )
