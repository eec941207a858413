"""Near-duplicate detection with b-bit MinHash and LSH, with every link verified on the full shingle sets.

Documents with identical shingle sets are deduplicated first. Sets that match in a band share an LSH bucket and are
then linked in two passes, so a large cluster of duplicates costs about one comparison per member:

1. Each set is compared with its best hub: of the minimum-id members of its buckets, the one estimated most similar.
2. In buckets that still span several components, every cross-component pair is estimated, block by block.

Both passes use bit counts on the packed signatures to decide which texts to fetch. Pages generated from the same
template form large buckets without being linked, so large buckets are first pruned with an exact bound: shingles
that occur in no other component cannot be part of any overlap.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import append_columns
from strainlens.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    splitmix64,
    lengths_to_offsets,
    offsets_to_row_indices,
    row_sums,
    run_offsets,
    chunk_row_ranges,
    slice_text_batches,
    rebatch_by_group,
)
from strainlens.llm.components import (
    LINKS_SCHEMA,
    find_connected_components,
    label_local_components,
)
from strainlens.llm.frames import select_texts_with_id, stage_lookup_table
from strainlens.llm.hot_keys import GROUP_ROWS, skew_join_summaries
from strainlens.llm.signatures import MinHashScheme, overlaps, shingle_sets
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import (
    checkpoint_with_aggregates,
    repartition_by_keys,
    staged,
    get_partition_count,
)

_FINGERPRINT_SCHEMA = "doc_id bigint, n_shingles bigint, set_a bigint, set_b bigint, bands array<bigint>, bits array<bigint>"

# When sizing blocks, a document counts as one unit per this many shingles, rounded up.
_SHINGLES_PER_UNIT = 1024
_UNITS_PER_SHARD = 2048

# A bucket is large if its component count exceeds the block size divided by this value.
_LARGE_BUCKET_DIVISOR = 16


def find_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    min_percent: int = 80,
    scheme: MinHashScheme = MinHashScheme(),
    block_size: int = 512,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` (its component's minimum id) and ``kept`` per document.

    Documents are linked if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at least
    ``min_percent`` percent. A task compares at most about twice ``block_size`` documents, fewer if they are
    long; buckets are never truncated. A text without words matches nothing. Rows with duplicate ids are
    preserved and belong to the same component.
    """
    texts = select_texts_with_id(docs)
    fingerprints = staged(_compute_fingerprints(texts, shingle_words, scheme))
    non_empty = fingerprints.filter("n_shingles > 0")
    set_keys = ["set_a", "set_b"]
    representatives = summarise(
        non_empty, set_keys, "min(doc_id) AS root", GROUP_ROWS
    ).filter("group_rows > 1")
    duplicates = skew_join_summaries(
        non_empty, representatives, set_keys, "doc_id"
    ).filter("doc_id != root")
    duplicates = stage_lookup_table(duplicates.select("doc_id", *set_keys, "root"))
    deduplicated = non_empty.join(duplicates, ["doc_id", *set_keys], "left_anti")
    members = staged(_bucket_members(deduplicated))
    signatures = deduplicated.select("doc_id", "bits")
    min_estimate = scheme.lowest_estimate(min_percent / 100)

    hubs = _select_best_hubs(members, signatures, scheme, min_estimate)
    hub_components = find_connected_components(
        _hub_links(hubs, texts, shingle_words, min_percent)
    )
    members = _prune_bucket_members(
        _with_roots(members, hub_components),
        texts,
        shingle_words,
        min_percent,
        block_size // _LARGE_BUCKET_DIVISOR,
    )
    tiles = _build_comparison_tiles(members, block_size).join(signatures, "doc_id")
    additional_links = _confirmed_links(
        _find_candidate_sets(tiles, scheme, min_estimate),
        texts,
        shingle_words,
        min_percent,
    )
    components = find_connected_components(
        hub_components.union(additional_links).union(
            duplicates.select("doc_id", "root")
        )
    )
    return _with_roots(fingerprints, components).selectExpr(
        "doc_id", "n_shingles", "root AS component_id", "doc_id = root AS kept"
    )


def _compute_fingerprints(
    texts: DataFrame, shingle_words: int, scheme: MinHashScheme
) -> DataFrame:
    """Compute each document's LSH band keys, packed signature, and two checksums that identify its shingle set."""

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            minhashes = scheme.minima_of(shingles, offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": np.diff(offsets),
                    "set_a": row_sums(shingles.view(np.int64), offsets),
                    "set_b": row_sums(splitmix64(shingles).view(np.int64), offsets),
                    "bands": matrix_to_list_array(scheme.band_keys(minhashes)),
                    "bits": matrix_to_list_array(scheme.packed(minhashes)),
                }
            )

    return texts.mapInArrow(fingerprint_batches, _FINGERPRINT_SCHEMA)


def _bucket_members(fingerprints: DataFrame) -> DataFrame:
    """Return the members of buckets with multiple documents, each with the bucket's minimum id as ``hub``."""
    members = fingerprints.selectExpr(
        "explode(bands) AS bucket",
        "doc_id",
        f"ceil(n_shingles / {_SHINGLES_PER_UNIT}) AS units",
    )
    shared_buckets = summarise(
        members, ["bucket"], "min(doc_id) AS hub", "max(doc_id) AS last", GROUP_ROWS
    ).filter("hub < last")
    return skew_join_summaries(
        members, shared_buckets.drop("last"), ["bucket"], "doc_id"
    )


def _with_roots(rows: DataFrame, components: DataFrame) -> DataFrame:
    return add_columns(
        rows.join(components.toDF("doc_id", "root"), "doc_id", "left"),
        root="coalesce(root, doc_id)",
    )


def _select_best_hubs(
    members: DataFrame,
    signatures: DataFrame,
    scheme: MinHashScheme,
    min_estimate: float,
) -> DataFrame:
    """For each document, select the bucket ``hub`` with the highest estimated similarity."""
    pairs = staged(members.filter("doc_id != hub").select("doc_id", "hub").distinct())
    hubs = summarise(pairs, ["hub"], GROUP_ROWS).join(
        signatures.toDF("hub", "hub_bits"), "hub"
    )
    signature_pairs = skew_join_summaries(
        pairs.join(signatures, "doc_id"), hubs, ["hub"], "doc_id"
    )
    candidates = add_columns(
        signature_pairs, estimate=scheme.similarity_sql("bits", "hub_bits")
    ).filter(f"estimate >= {min_estimate}D")
    return summarise(
        candidates, ["doc_id"], "max_by(hub, struct(estimate, ~hub)) AS hub"
    )


def _hub_links(
    hubs: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Link each document to its hub if their exact Jaccard similarity meets the threshold.

    A hub's documents are salted and sorted after the hub row, so its text is replicated at most once per salt value.
    """

    def verify_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last_hub = []
        for chunk in slice_text_batches(batches):
            batch = pa.concat_batches([*last_hub, chunk])
            ids = batch["doc_id"].to_numpy()
            is_hub = batch["is_hub"].to_numpy(False)
            hub_indices, member_indices = np.maximum.accumulate(
                is_hub * np.arange(len(batch))
            ), np.flatnonzero(~is_hub)
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            sets, sizes = np.split(shingles, offsets[1:-1]), np.diff(offsets)
            intersection_sizes = np.array(
                [
                    len(
                        np.intersect1d(
                            sets[i], sets[hub_indices[i]], assume_unique=True
                        )
                    )
                    for i in member_indices
                ]
            )
            matches = member_indices[
                _meets_jaccard_threshold(
                    intersection_sizes,
                    sizes[member_indices] + sizes[hub_indices[member_indices]],
                    min_percent,
                )
            ]
            yield pa.record_batch(
                {"node": ids[matches], "root": ids[hub_indices[matches]]}
            )
            last_hub = [batch.take(hub_indices[-1:])]

    salted_key = f"xxhash64(hub, pmod(xxhash64(doc_id), {get_partition_count(texts.sparkSession)})) AS lane"
    candidate_ids = hubs.selectExpr(
        salted_key, "stack(2, hub, true, doc_id, false) AS (doc_id, is_hub)"
    ).distinct()
    candidate_texts = repartition_by_keys(
        texts.join(stage_lookup_table(candidate_ids), "doc_id"), "lane"
    )
    return candidate_texts.sortWithinPartitions(
        "lane", "is_hub", ascending=False
    ).mapInArrow(verify_links, LINKS_SCHEMA)


def _meets_jaccard_threshold(
    intersection_sizes: np.ndarray, summed_sizes: np.ndarray, min_percent: int
) -> np.ndarray:
    return (intersection_sizes > 0) & (
        100 * intersection_sizes >= min_percent * (summed_sizes - intersection_sizes)
    )


def _prune_bucket_members(
    members: DataFrame,
    texts: DataFrame,
    shingle_words: int,
    min_percent: int,
    large_bucket_threshold: int,
) -> DataFrame:
    """Keep the members of multi-component buckets that could gain another link, and add a ``may_be_smaller`` flag.

    At Jaccard similarity t, the intersection covers at least a fraction t of the larger set and 2t / (1 + t) of the
    smaller. These bounds are only checked for sets in buckets with more than ``large_bucket_threshold`` components;
    each such set is checked once, against all the others.
    """
    components = summarise(members, ["bucket", "root"], GROUP_ROWS)
    buckets = summarise(
        components, ["bucket"], "count(*) AS groups", "sum(group_rows) AS group_rows"
    )
    mixed_or_large = buckets.filter(
        f"groups > 1 OR group_rows > {large_bucket_threshold}"
    )
    members, (max_components,) = checkpoint_with_aggregates(
        skew_join_summaries(members, mixed_or_large, ["bucket"], "doc_id").filter(
            "groups > 1"
        ),
        "max(groups)",
        save=staged,
    )
    if (max_components or 0) <= large_bucket_threshold:
        return add_columns(members, may_be_smaller="true")
    large_bucket_docs = stage_lookup_table(
        members.filter(f"groups > {large_bucket_threshold}")
        .select("doc_id", "root", "units")
        .distinct()
    )
    num_shards = max(
        get_partition_count(texts.sparkSession),
        large_bucket_docs.selectExpr("sum(units)").first()[0] // _UNITS_PER_SHARD,
    )
    overlap_flags = summarise(
        _count_exclusive_shingles(
            texts.join(large_bucket_docs, "doc_id"), shingle_words, num_shards
        ),
        ["doc_id"],
        f"bool_or(100 * (size - own) >= {min_percent} * size) AS may_link",
        f"bool_or({100 + min_percent} * (size - own) >= {2 * min_percent} * size) AS may_be_smaller",
    )
    candidates = members.join(
        stage_lookup_table(overlap_flags), "doc_id", "left"
    ).filter(f"may_link OR groups <= {large_bucket_threshold}")
    return candidates.fillna(True, ["may_be_smaller"])


def _count_exclusive_shingles(
    texts: DataFrame, shingle_words: int, num_shards: int
) -> DataFrame:
    """For each shingle set of a ``doc_id``, return its ``size`` and its count of shingles in no other ``root`` (``own``).

    Shingles are shuffled to their shard as lists. A shingle shared by two components within a batch is emitted
    once, with a null owner, so template text does not skew any shard. Every set also emits an empty list, which
    guarantees it an output row.
    """

    def shard_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            shingles, offsets = shingle_sets(batch["text"], shingle_words)
            shingles = shingles.view(np.int64)
            row_indices = offsets_to_row_indices(offsets)
            keys = row_sums(shingles, offsets)
            sets = append_columns(
                batch.select(["doc_id", "root"]), key=keys, size=np.diff(offsets)
            )
            yield append_columns(
                sets,
                shard=keys % num_shards,
                shingles=to_list_array(shingles, 0 * offsets),
            )
            is_exclusive = _has_one_root(
                shingles, batch["root"].to_numpy()[row_indices]
            )
            shared_shingles = np.unique(shingles[~is_exclusive])
            shingles = np.append(shingles[is_exclusive], shared_shingles)
            row_indices = np.append(row_indices[is_exclusive], 0 * shared_shingles - 1)
            order = np.lexsort((shingles % num_shards, row_indices))
            shingles = shingles[order]
            row_indices = row_indices[order]
            bounds = run_offsets(row_indices, shingles % num_shards)
            owners = sets.take(
                pa.array(row_indices[bounds[:-1]], mask=row_indices[bounds[:-1]] < 0)
            )
            yield append_columns(
                owners,
                shard=shingles[bounds[:-1]] % num_shards,
                shingles=to_list_array(shingles, bounds),
            )

    def count_in_shard(shard: pa.Table) -> pa.Table:
        shingle_lists = shard["shingles"].combine_chunks()
        shingles = shingle_lists.flatten().to_numpy()
        offsets = lengths_to_offsets(shingle_lists.value_lengths().to_numpy())
        roots = (
            shard["root"]
            .combine_chunks()
            .dictionary_encode("encode")
            .indices.to_numpy()
        )
        exclusive_counts = row_sums(
            _has_one_root(shingles, roots[offsets_to_row_indices(offsets)]), offsets
        )
        with_counts = (
            shard.select(["doc_id", "key", "size"])
            .append_column("own", pa.array(exclusive_counts))
            .drop_null()
        )
        return with_counts.group_by(
            with_counts.column_names, use_threads=False
        ).aggregate([])

    schema = "doc_id bigint, root bigint, key bigint, size bigint, shard bigint, shingles array<bigint>"
    by_shard = texts.mapInArrow(shard_shingles, schema).groupBy("shard")
    counts = by_shard.applyInArrow(
        count_in_shard, "doc_id bigint, key bigint, size bigint, own bigint"
    )
    return summarise(counts, ["doc_id", "key", "size"], "sum(own) AS own")


def _has_one_root(shingles: np.ndarray, roots: np.ndarray) -> np.ndarray:
    _, first_indices, inverse = np.unique(
        shingles, return_index=True, return_inverse=True
    )
    return (
        np.bincount(
            inverse, roots != roots[first_indices][inverse], len(first_indices)
        )[inverse]
        == 0
    )


def _build_comparison_tiles(members: DataFrame, block_size: int) -> DataFrame:
    """Split multi-component buckets into comparison tiles of two blocks each.

    Members that need no comparison among themselves go into separate blocks that are never paired with each other.
    These are either the largest component, which is already linked, or the members that cannot be the smaller set
    of a link, whichever has more units.
    """
    eligible_units = "sum(if(may_be_smaller, units, 0)) AS leading"
    components = summarise(
        members, ["bucket", "root"], "sum(units) AS units", eligible_units, GROUP_ROWS
    )
    open_units = "least(sum(units) - max(units), sum(leading))"
    buckets = summarise(
        components,
        ["bucket"],
        f"if({open_units} < sum(leading), max_by(root, units), NULL) AS largest",
        f"ceil({open_units} / {block_size}) AS open_blocks",
        f"ceil((sum(units) - {open_units}) / {block_size}) AS settled_blocks",
        "sum(group_rows) AS group_rows",
    )
    open_or_large = buckets.filter(f"open_blocks > 0 OR group_rows > {block_size}")
    with_blocks = add_columns(
        skew_join_summaries(members, open_or_large, ["bucket"], "doc_id").filter(
            "open_blocks > 0"
        ),
        is_open="coalesce(root != largest, may_be_smaller)",
        block="if(is_open, pmod(xxhash64(doc_id), open_blocks), open_blocks + pmod(xxhash64(doc_id), settled_blocks))",
    )
    partner_expr = (
        "explode(sequence(0, open_blocks + if(is_open, settled_blocks, 0) - 1))"
    )
    paired = add_columns(with_blocks, partner=partner_expr).filter("partner != block")
    tile_expr = (
        "xxhash64(bucket, least(block, partner), greatest(block, partner)) AS tile"
    )
    return paired.selectExpr(tile_expr, "doc_id", "root", "is_open")


def _find_candidate_sets(
    tiles: DataFrame, scheme: MinHashScheme, min_estimate: float
) -> DataFrame:
    """Return, per tile, the ``ids`` whose estimated similarity to a member of another component meets ``min_estimate``."""

    def find_candidates(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["tile"]):
            signatures = batch["bits"].flatten().to_numpy().reshape(len(batch), -1)
            ids, roots, is_open = (
                batch[name].to_numpy(False) for name in ("doc_id", "root", "is_open")
            )
            candidate_sets = []
            for start, end in pairwise(offsets.tolist()):
                query_indices = start + np.flatnonzero(is_open[start:end])
                is_candidate = (
                    scheme.similarities(
                        signatures[query_indices], signatures[start:end]
                    )
                    >= min_estimate
                )
                is_candidate &= roots[query_indices, None] != roots[start:end]
                if is_candidate.any():
                    candidate_sets.append(
                        np.union1d(
                            ids[query_indices[is_candidate.any(1)]],
                            ids[start:end][is_candidate.any(0)],
                        )
                    )
            yield pa.record_batch(
                {"ids": pa.array(candidate_sets, pa.list_(pa.int64()))}
            )

    sorted_tiles = (
        repartition_by_keys(tiles, "tile").distinct().sortWithinPartitions("tile")
    )
    return sorted_tiles.mapInArrow(find_candidates, "ids array<bigint>").distinct()


def _confirmed_links(
    candidates: DataFrame, texts: DataFrame, shingle_words: int, min_percent: int
) -> DataFrame:
    """Compare full shingle sets within each list of ``ids`` and return only the links needed to connect the matches."""

    def verify_links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, offsets in rebatch_by_group(batches, ["case"]):
            byte_offsets = lengths_to_offsets(batch["bytes"].to_numpy())[offsets]
            for start, end in chunk_row_ranges(byte_offsets, 1 << 20):
                chunk = batch.slice(offsets[start], offsets[end] - offsets[start])
                sets = shingle_sets(chunk["text"], shingle_words)
                roots = _find_component_roots(
                    *sets, offsets[start : end + 1] - offsets[start], min_percent
                )
                ids = chunk["doc_id"].to_numpy()
                yield pa.record_batch({"node": ids, "root": ids[roots]}).filter(
                    ids != ids[roots]
                )

    candidate_ids = stage_lookup_table(
        candidates.selectExpr("xxhash64(ids) AS case", "explode(ids) AS doc_id")
    )
    candidate_texts = (
        repartition_by_keys(texts.join(candidate_ids, "doc_id"), "case")
        .distinct()
        .sortWithinPartitions("case")
    )
    return add_columns(candidate_texts, bytes="octet_length(text)").mapInArrow(
        verify_links, LINKS_SCHEMA
    )


def _find_component_roots(
    shingles: np.ndarray,
    offsets: np.ndarray,
    group_offsets: np.ndarray,
    min_percent: int,
) -> np.ndarray:
    """For each shingle set, return the index of the first set in its connected component within its candidate group."""
    links = []
    for start, end in pairwise(group_offsets.tolist()):
        bounds = offsets[start : end + 1]
        intersection_sizes = overlaps(
            shingles[bounds[0] : bounds[-1]], bounds - bounds[0]
        ).astype(np.int64)
        sizes = np.diff(bounds)
        links.append(
            np.argwhere(
                _meets_jaccard_threshold(
                    intersection_sizes, sizes[:, None] + sizes, min_percent
                )
            )
            + start
        )
    return label_local_components(len(offsets) - 1, *np.concatenate(links).T)
