"""Connected components by alternating star contraction (Kiveris et al., SoCC 2014)."""

from pyspark.sql import DataFrame

from strainlens.operators.relational import summarise
from strainlens.workspace import staged


def component_roots(input_edges: DataFrame) -> DataFrame:
    """Map each connected ``node`` to ``root``, the smallest node of its component. Roots have no row of their own.

    ``input_edges`` has two columns of node ids. The number of iterations is logarithmic in path length,
    and neighbourhoods are reduced by aggregation, so a high-degree node's edges are never collected in one task.
    """
    edges = (
        input_edges.toDF("a", "b")
        .filter("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS root")
    )
    edges = edges.distinct()
    while not _is_star_forest(edges):
        edges = staged(_small_star(_large_star(edges)))
    return edges


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = summarise(edges, ["node"], "min(root) AS smallest").toDF(
        "root", "smallest"
    )
    return (
        edges.join(min_neighbours, "root", "left")
        .selectExpr("node", "coalesce(smallest, root) AS root")
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    joined = edges.join(summarise(edges, ["node"], "min(root) AS smallest"), "node")
    return joined.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that points to a root has no other edge."""
    endpoints = edges.selectExpr("stack(2, node, true, root, false) AS (node, points)")
    return (
        summarise(endpoints, ["node"], "bool_or(points) AND count(*) > 1 AS unsettled")
        .filter("unsettled")
        .isEmpty()
    )
