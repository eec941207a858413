"""Cluster near-duplicates by finding connected components."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.operators.components import component_roots
from strainlens.workspace import checkpoint_with_aggregates, staged

LINKS_SCHEMA = "node bigint, root bigint"


def label_local_components(
    num_nodes: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Label each node from 0 to ``num_nodes`` - 1 with the smallest node in its connected component."""
    roots = np.arange(num_nodes)
    while (roots_differ := roots[src] != roots[dst]).any():
        src = roots[src[roots_differ]]
        dst = roots[dst[roots_differ]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
    return roots


def find_connected_components(
    edges: DataFrame, edges_per_task: int = 2_000_000
) -> DataFrame:
    """Map every ``node`` in ``edges`` to ``root``, the smallest node in its component. Roots have no output row.

    Each task first contracts its partition of the edges into star graphs. If there are multiple partitions,
    distributed star contraction merges the results.
    """
    staged_edges, (num_edges,) = checkpoint_with_aggregates(
        edges.filter("node != root"), "count(*)", save=staged
    )
    num_partitions = max(1, ceil(num_edges / edges_per_task))
    star_edges = staged(
        staged_edges.repartition(num_partitions).mapInArrow(
            _contract_edges, LINKS_SCHEMA
        )
    )
    return star_edges if num_partitions == 1 else component_roots(star_edges)


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["node"].to_numpy(), batch["root"].to_numpy()])
        for batch in batches
    ]
    if endpoints:
        nodes, node_indices = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = nodes[label_local_components(len(nodes), *node_indices.reshape(2, -1))]
        yield pa.record_batch({"node": nodes, "root": roots}).filter(nodes != roots)
