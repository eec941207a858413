"""K-means clustering of samples by their marker-gene vectors."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from strainlens.operators.learning.vectors import UNLIMITED
from strainlens.operators.ordering import add_row_numbers
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.workspace import (
    checkpointed,
    checkpoint_with_aggregates,
    run_concurrently,
)


def cluster_samples(
    vectors: DataFrame, num_clusters: int = 8, num_runs: int = 4
) -> DataFrame:
    """Return each sample's ``cluster`` and its ``distance`` from the cluster centroid.

    Runs k-means to convergence ``num_runs`` times and keeps the lowest-cost model. If there are no more distinct
    vectors than clusters, each distinct vector forms its own cluster.
    """
    vectors = checkpointed(vectors)
    distinct_vectors = vectors.select("entries").distinct()
    if distinct_vectors.limit(num_clusters + 1).count() > num_clusters:
        assignments = _run_kmeans(vectors, num_clusters, num_runs)
    else:
        assignments = add_columns(
            vectors.join(
                add_row_numbers(distinct_vectors, [], ["entries"], "number"), "entries"
            ),
            cluster="int(number - 1)",
        )
    return _compute_centroid_distances(
        assignments.selectExpr(
            "sample_id", "cluster", "posexplode(entries) AS (place, entry)"
        )
    )


def _run_kmeans(vectors: DataFrame, num_clusters: int, num_runs: int) -> DataFrame:
    features_df = _as_sparse_vectors(vectors)
    params = {
        "k": num_clusters,
        "tol": 1e-3,
        "maxIter": UNLIMITED,
        "predictionCol": "cluster",
    }
    fit_tasks = [
        partial(KMeans(seed=seed, **params).fit, features_df)
        for seed in range(num_runs)
    ]
    best_model = min(
        run_concurrently(vectors.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.transform(features_df)


def _as_sparse_vectors(vectors: DataFrame) -> DataFrame:
    """Add a ``features`` column. JSON is the only way to build a sparse vector from arrays without leaving the JVM."""
    entries = vectors.selectExpr("sample_id", "inline(entries)")
    taxon_indices = add_row_numbers(
        entries.select("taxon").distinct(), [], ["taxon"], "axis"
    )
    indexed_vectors = summarise(
        entries.join(prepare_lookup(taxon_indices), "taxon"),
        ["sample_id"],
        "sort_array(collect_list(struct(axis - 1 AS axis, taxon, weight))) AS entries",
    )
    indexed_vectors, (num_features,) = checkpoint_with_aggregates(
        indexed_vectors, "max(element_at(entries, -1).axis) + 1"
    )
    sparse_expr = f"struct(0 AS type, {num_features} AS size, entries.axis AS indices, entries.weight AS values)"
    parsed = F.from_json(
        F.expr(f"to_json(struct({sparse_expr} AS vector))"),
        StructType([StructField("vector", VectorUDT())]),
    )
    return checkpointed(indexed_vectors.withColumn("features", parsed["vector"]))


def _compute_centroid_distances(entries: DataFrame) -> DataFrame:
    """Compute each sample's centroid distance from its own taxa; the centroid's squared norm accounts for the rest."""
    entries = entries.selectExpr(
        "sample_id", "cluster", "place", "entry.taxon", "entry.weight"
    )
    weight_sums = summarise(
        entries,
        ["cluster", "taxon"],
        "sum(weight) AS weight_sum",
        "count_if(place = 0) AS members",
    )
    centroids = add_columns(
        weight_sums, mean="weight_sum / sum(members) OVER (PARTITION BY cluster)"
    )
    centroids = add_columns(
        centroids, squared_length="sum(mean * mean) OVER (PARTITION BY cluster)"
    )
    return summarise(
        entries.join(prepare_lookup(centroids), ["cluster", "taxon"]),
        ["sample_id", "cluster"],
        "sqrt(greatest(max(squared_length) + sum(weight * (weight - 2 * mean)), 0)) AS distance",
    )
