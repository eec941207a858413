"""De novo assembly on a de Bruijn graph partitioned into fixed-size buckets.

1. Reads are split into super-k-mers wherever the minimizer changes bucket, then shuffled by bucket
   (Chikhi et al. 2016). This co-locates all occurrences of a k-mer without materialising k-mers as rows.
2. Within a bucket, each k-mer is extended on either side by the dominant base, if there is one
   (Chapman et al. 2011). Runs of consecutive k-mers are compacted into fragments.
3. An edge is kept only if the fragments at both of its ends selected it.
4. The resulting paths are contracted iteratively: each fragment is shuffled to the bucket of one of its edges
   and merged with its neighbours in that bucket.

Larger samples use more buckets. With a single bucket, steps 3 and 4 also run within it and need no shuffle.
A fragment's ``head`` and ``tail`` are the IDs of its edges, or null.
"""

from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions import unitigs
from strainlens.functions.dna import normalise_bases, reverse_complement
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    summarise,
    union_all,
)
from strainlens.operators.sequences import tiles
from strainlens.workspace import (
    checkpointed,
    checkpoint_with_aggregates,
    repartition_by_keys,
    staged,
)

KMER_SIZES = (21, 33, 55, 77)

# A contig assembled at the previous k-mer size counts as this many reads.
CONTIG_WEIGHT = 2

# Contraction keeps no per-base arrays, so its buckets can be this many times larger.
_CONTRACTION_HEADROOM = 16

_CONTIG_TILE_SIZE = 4096
_BUCKET_KEY = ["sample_id", "bucket"]
_IS_OPEN = "(head IS NOT NULL OR tail IS NOT NULL)"
_IS_EXTENDABLE = "(before != 'N' OR after != 'N')"


def assemble(
    reads: DataFrame,
    kmer_sizes: Sequence[int] = KMER_SIZES,
    bases_per_bucket: int = 1 << 19,
) -> DataFrame:
    """Assemble reads (``bases``, ``quals``) into contigs (``sample_id``, ``bases``) using ascending odd k-mer sizes.

    Small k bridges low coverage and large k resolves repeats, so each round's valid contigs, however short, are
    added to the reads for the next. A contig is dropped if it could come from a single read, or from a single
    base error, which creates a branch shorter than 2k.
    """
    reads = reads.filter("bases != ''").selectExpr(
        "sample_id", f"{normalise_bases('bases')} AS bases", "quals", "1 AS weight"
    )
    reads = checkpointed(reads)
    bucket_counts = _bucket_counts(reads, bases_per_bucket)
    contigs = reads.select("sample_id", "bases").limit(0)
    for k in kmer_sizes:
        sequences = union_all(
            [
                reads,
                add_columns(
                    tiles(contigs, _CONTIG_TILE_SIZE, k), weight=str(CONTIG_WEIGHT)
                ),
            ]
        )
        is_valid = f"(length(bases) >= {2 * k} AND sightings > length(bases) - {k - 1})"
        fragments = _build_fragments(
            sequences.join(bucket_counts, "sample_id"), k
        ).filter(f"{_IS_EXTENDABLE} OR {is_valid}")
        fragments, (num_extendable,) = checkpoint_with_aggregates(
            fragments, f"count_if({_IS_EXTENDABLE})", save=staged
        )
        paths = [fragments.filter(f"NOT {_IS_EXTENDABLE}")]
        if num_extendable:
            paths.append(
                _contract_graph(
                    _with_mutual_edges(fragments.filter(_IS_EXTENDABLE), k),
                    k,
                    bucket_counts,
                    bases_per_bucket,
                )
            )
        contigs = union_all(paths).filter(is_valid).select("sample_id", "bases")
    return add_columns(contigs, bases=_canonical("bases"))


def _canonical(bases: str) -> str:
    return f"least({bases}, {reverse_complement(bases)})"


def _bucket_counts(sequences: DataFrame, bases_per_bucket: int) -> DataFrame:
    counts = summarise(
        sequences,
        ["sample_id"],
        f"ceil(sum(octet_length(bases)) / {bases_per_bucket}) AS buckets",
    )
    return prepare_lookup(counts)


def _build_fragments(sequences: DataFrame, k: int) -> DataFrame:
    """Compact k-mers into fragments. Identical super-k-mers are pre-aggregated to avoid skew from adapter reads."""
    padded = sequences.selectExpr(
        "sample_id",
        "buckets",
        "weight",
        "concat('N', bases, 'N') AS bases",
        "concat('~', if(octet_length(quals) = length(bases), quals, repeat('~', length(bases))), '~') AS quals",
    )
    schema = "sample_id string, buckets bigint, weight int, bucket bigint, bases string"
    super_kmers = padded.mapInArrow(
        lambda batches: unitigs.split_into_super_kmers(batches, k), schema
    )
    aggregated = summarise(
        super_kmers, [*_BUCKET_KEY, "buckets", "bases"], "sum(weight) AS weight"
    )
    return _apply_per_bucket(
        aggregated, unitigs.compact, k, "before string, after string"
    )


def _apply_per_bucket(
    df: DataFrame,
    transform: Callable[[pa.Table, int], pa.Table],
    k: int,
    ends_schema: str,
) -> DataFrame:
    buckets = repartition_by_keys(df, *_BUCKET_KEY).groupBy(_BUCKET_KEY)
    schema = f"sample_id string, bases string, sightings bigint, {ends_schema}"
    return buckets.applyInArrow(lambda bucket: transform(bucket, k), schema)


def _with_mutual_edges(fragments: DataFrame, k: int) -> DataFrame:
    """Add mutually selected edges as ``head`` and ``tail``. An edge is a (k + 1)-mer shared by at most two ends."""
    ends = fragments.selectExpr(
        "sample_id",
        "bases",
        "sightings",
        f"stack(2, false, before || left(bases, {k}), true, right(bases, {k}) || after) AS (is_tail, word)",
    )
    # An end with no extension has an N in its (k + 1)-mer, so it matches no other end.
    ends = add_columns(ends, edge=f"xxhash64(sample_id, {_canonical('word')})")
    ends = add_columns(ends, agreed="count(*) OVER (PARTITION BY edge, sample_id) = 2")
    return summarise(
        ends,
        ["sample_id", "bases", "sightings"],
        "max(edge) FILTER (WHERE agreed AND NOT is_tail) AS head",
        "max(edge) FILTER (WHERE agreed AND is_tail) AS tail",
    )


def _contract_graph(
    fragments: DataFrame, k: int, bucket_counts: DataFrame, bases_per_bucket: int
) -> DataFrame:
    """Merge fragments until no edges remain. Even with many buckets, each pass contracts about a third of the edges."""
    completed = []
    while True:
        edge_hashes = ", ".join(
            f"if({end} IS NULL, NULL, xxhash64({end}, {len(completed)}))"
            for end in ("head", "tail")
        )
        bucket_expr = f"pmod(coalesce(least({edge_hashes}), xxhash64(bases)), ceil(buckets / {_CONTRACTION_HEADROOM}))"
        bucketed = add_columns(
            fragments.join(bucket_counts, "sample_id"), bucket=bucket_expr
        )
        merged = _apply_per_bucket(
            bucketed, unitigs.glue, k, "head bigint, tail bigint"
        )
        merged, (num_open,) = checkpoint_with_aggregates(
            merged, f"count_if({_IS_OPEN})", save=staged
        )
        completed.append(merged.filter(f"NOT {_IS_OPEN}").drop("head", "tail"))
        if not num_open:
            return union_all(completed)
        fragments = merged.filter(_IS_OPEN)
        bucket_counts = _bucket_counts(fragments, bases_per_bucket)
