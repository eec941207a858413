"""Compress vectors to one byte per subvector using product quantisation (Jégou, Douze and Schmid, TPAMI 2011).

All arithmetic uses integers, so codebooks and codes are unaffected by partitioning or task retries.
Vectors are never shuffled: in each k-means iteration, every task emits one partial sum per centroid.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.functions.batches import rows_as_binary, append_columns
from strainlens.llm.arrays import flatten_binary_array, matrix_to_list_array
from strainlens.llm.slicing import SliceIndex
from strainlens.operators.relational import summarise
from strainlens.workspace import checkpoint_with_aggregates, staged

_COMPONENT_DTYPE = np.dtype("<i4")


@dataclass(frozen=True)
class ProductCodes:
    """Product-quantised vectors with the codebooks and scale needed to decode them.

    ``codes`` has ``vec_id``, ``label``, ``code`` (one byte per subvector) and ``error`` (the squared distance from
    the scaled vector to its centroids). ``codebooks`` is indexed by subspace, centroid and dimension.
    """

    codes: DataFrame
    codebooks: np.ndarray
    scale: int

    def restored(self) -> DataFrame:
        """Return each ``vec_id`` with the ``embedding`` reconstructed from its code."""
        centroids = (self.codebooks / self.scale).astype(np.float32)

        def decode_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in filter(len, batches):
                codes = flatten_binary_array(batch["code"])[0].reshape(len(batch), -1)
                vectors = centroids[np.arange(len(centroids)), codes].reshape(
                    len(batch), -1
                )
                yield pa.record_batch(
                    {
                        "vec_id": batch["vec_id"],
                        "embedding": matrix_to_list_array(vectors),
                    }
                )

        return self.codes.select("vec_id", "code").mapInArrow(
            decode_batches, "vec_id bigint, embedding array<float>"
        )


def compress_vectors(
    vectors: DataFrame,
    parts: int = 8,
    entries: int = 256,
    rounds: int = 10,
    scale: int = 4096,
    label: str = "label",
) -> ProductCodes:
    """Split each ``embedding`` into ``parts`` equal subvectors, train a codebook per subspace, and encode the vectors.

    Each component x is scaled to floor(``scale`` * x). Centroids are initialised from the ``entries`` rows with the
    smallest ``vec_id``, or from all rows if there are fewer; duplicate ids are ordered by vector bytes. Each k-means
    iteration assigns every subvector to its nearest centroid (the first on a tie) and updates the centroid of each
    non-empty cluster to the floor of the cluster mean.

    Rows with a null id, a null vector, or a null or non-finite component are dropped. Only vectors with the most
    common length divisible by ``parts`` are kept. Duplicate rows all contribute to training and are preserved.
    ``label`` is a SQL expression passed through to the output; other columns are ignored. If there are no vectors,
    the codebooks are empty. A component too large for exact distances at this ``scale`` raises an error.
    """
    if not 1 <= entries <= 256:
        raise ValueError(
            "A codebook has from 1 to 256 entries, so that a byte can name one"
        )
    length_mode_expr = "coalesce(mode(length, true), 0)"
    checkpointed, (length,) = checkpoint_with_aggregates(
        _scale_vectors(vectors, parts, scale, label), length_mode_expr, save=staged
    )
    scaled = checkpointed.filter(f"length = {length}").drop("length")
    seed_vectors = (
        scaled.orderBy("vec_id", "components")
        .limit(entries)
        .toArrow()["components"]
        .combine_chunks()
    )
    codebooks = _split_subvectors(seed_vectors, parts, length // parts)
    for _ in range(rounds if len(seed_vectors) else 0):
        codebooks = _update_centroids(scaled, codebooks)
    return ProductCodes(_assign_codes(scaled, codebooks), codebooks, scale)


def encode_vectors(
    vectors: DataFrame, codebooks: np.ndarray, scale: int = 4096, label: str = "label"
) -> ProductCodes:
    """Encode new vectors with existing ``codebooks`` trained at the same ``scale``, so all codes stay comparable.

    Runs in a single pass with no checkpoint or shuffle. Rows are handled as in ``compress_vectors``, except that
    the codebooks determine the required vector length.
    """
    parts, _, subvector_dim = codebooks.shape
    scaled = _scale_vectors(
        vectors.filter(f"size(embedding) = {parts * subvector_dim}"),
        parts,
        scale,
        label,
    )
    return ProductCodes(
        _assign_codes(scaled.drop("length"), codebooks), codebooks, scale
    )


def _scale_vectors(vectors: DataFrame, parts: int, scale: int, label: str) -> DataFrame:
    """Drop invalid vectors and scale the rest to packed integer ``components``, with a ``length`` column."""
    filtered = vectors.filter(
        f"vec_id IS NOT NULL AND size(embedding) > 0 AND size(embedding) % {parts:d} = 0"
    ).selectExpr(
        "bigint(vec_id) AS vec_id",
        f"{label} AS label",
        "size(embedding) AS length",
        "embedding",
    )

    def scale_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in batch["length"].unique().to_pylist():
                length_group = batch.filter(pc.equal(batch["length"], length))
                values = (
                    length_group["embedding"]
                    .flatten()
                    .cast(pa.float64())
                    .fill_null(np.nan)
                    .to_numpy()
                )
                matrix = values.reshape(-1, length)
                is_finite = np.isfinite(matrix).all(1)
                components = np.floor(matrix[is_finite] * scale)
                if np.abs(components).max(initial=0) > 2**30 / np.sqrt(length):
                    raise ValueError(
                        f"A component is too large for exact distances at a scale of {scale}"
                    )
                packed = rows_as_binary(components.astype(_COMPONENT_DTYPE))
                yield append_columns(
                    length_group.drop_columns("embedding").filter(is_finite),
                    components=packed,
                )

    return filtered.mapInArrow(
        scale_batches, f"{filtered.drop('embedding').schema.toDDL()}, components binary"
    )


def _split_subvectors(
    components: pa.Array, parts: int, subvector_dim: int
) -> np.ndarray:
    """Unpack vectors into an array indexed by subspace, vector and dimension."""
    matrix = flatten_binary_array(components, _COMPONENT_DTYPE)[0].reshape(
        len(components), parts, subvector_dim
    )
    return np.ascontiguousarray(matrix.transpose(1, 0, 2), np.int64)


def _update_centroids(scaled: DataFrame, codebooks: np.ndarray) -> np.ndarray:
    """Run one k-means iteration. Only a codebook-sized aggregate is collected to the driver."""
    parts, num_centroids, subvector_dim = codebooks.shape

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        indexes = list(map(SliceIndex.of, codebooks))
        sums = np.zeros((parts, num_centroids, subvector_dim + 1), np.int64)
        for batch in batches:
            for index, subvectors, totals in zip(
                indexes,
                _split_subvectors(batch["components"], parts, subvector_dim),
                sums,
                strict=True,
            ):
                centroid_ids, _ = index.nearest(subvectors)
                for dim, values in enumerate([*subvectors.T, 1]):
                    np.add.at(totals[:, dim], centroid_ids, values)
        yield pa.record_batch({"cell": np.arange(sums.size), "total": sums.ravel()})

    partial_sums = scaled.select("components").mapInArrow(
        compute_partial_sums, "cell bigint, total bigint"
    )
    cell_totals = (
        summarise(partial_sums, ["cell"], "sum(total) AS total")
        .toArrow()
        .sort_by("cell")
    )
    sums, counts = np.split(
        cell_totals["total"]
        .to_numpy()
        .reshape(parts, num_centroids, subvector_dim + 1),
        [subvector_dim],
        axis=2,
    )
    return np.where(counts > 0, sums // np.maximum(counts, 1), codebooks)


def _assign_codes(scaled: DataFrame, codebooks: np.ndarray) -> DataFrame:
    parts, _, subvector_dim = codebooks.shape

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        indexes = [SliceIndex.of(codebook) for codebook in codebooks if len(codebook)]
        for batch in filter(len, batches):
            centroid_ids, distances = np.stack(
                list(
                    map(
                        SliceIndex.nearest,
                        indexes,
                        _split_subvectors(batch["components"], parts, subvector_dim),
                    )
                ),
                axis=2,
            )
            code = rows_as_binary(centroid_ids.astype(np.uint8))
            yield append_columns(
                batch.drop_columns("components"), code=code, error=distances.sum(1)
            )

    return scaled.mapInArrow(
        encode_batches,
        f"{scaled.drop('components').schema.toDDL()}, code binary, error bigint",
    )
