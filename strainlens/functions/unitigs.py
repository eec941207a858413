"""The three assembly steps that run within a single batch or bucket."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.batches import append_columns
from strainlens.functions.letters import (
    UNKNOWN_BASE,
    PHRED_OFFSET,
    Letters,
    slice_batches,
)
from strainlens.functions.packing import Kmers, split_by_minimizer, factorize_words

MINIMIZER_LENGTH = 11

# A base at or below this quality counts as half a read.
LOW_QUALITY_THRESHOLD = 20

# Alternative extensions are treated as errors if their total support is at most one read, or the best extension has
# at least this many times their support.
DOMINANCE_RATIO = 5

_COMPLEMENT = bytes.maketrans(b"ACGT", b"TGCA")
_LOWER_CASE_BIT = np.uint8(0x20)


def split_into_super_kmers(
    batches: Iterator[pa.RecordBatch], k: int
) -> Iterator[pa.RecordBatch]:
    """Split N-padded sequences into runs of k-mers that share a bucket, with one flanking base on each side.

    Low-quality bases are lowercased to avoid shuffling the quality scores.
    """
    # Single-bucket samples need no minimizers, so they are sliced separately from multi-bucket samples.
    split_batches = (
        batch.filter(compare(batch["buckets"], 1))
        for batch in batches
        for compare in (pc.equal, pc.not_equal)
    )
    for batch in slice_batches(split_batches, "bases"):
        letters = Letters.of(batch["bases"])
        starts, stops, bucket_ids = split_by_minimizer(
            letters,
            k,
            MINIMIZER_LENGTH,
            letters.per_letter(batch["buckets"].to_numpy()),
        )
        is_low_quality = (
            Letters.of(batch["quals"]).data <= LOW_QUALITY_THRESHOLD + PHRED_OFFSET
        )
        super_kmers = Letters(
            letters.data | is_low_quality * _LOWER_CASE_BIT, letters.offsets
        ).cut(starts - 1, stops + 1)
        rows = batch.select(["sample_id", "buckets", "weight"]).take(
            np.searchsorted(letters.offsets, starts) - 1
        )
        yield append_columns(rows, bucket=bucket_ids, bases=super_kmers)


def build_unitig_fragments(bucket: pa.Table, k: int) -> pa.Table:
    """Build fragments covering each k-mer in the bucket once, with the consensus base (or N) ``before`` and ``after``."""
    super_kmers = bucket.sort_by("bases")
    letters = Letters.of(super_kmers["bases"].combine_chunks())
    codes = letters.codes()
    masked_bases = letters.data.copy()
    weights = letters.per_letter(super_kmers["weight"].to_numpy() * 1.0)
    # Mask the flanking bases, because k-mers that include them belong to other buckets.
    masked_bases[letters.offsets[:-1]] = masked_bases[letters.offsets[1:] - 1] = ord(
        "N"
    )
    kmers = Kmers.of(Letters(masked_bases, letters.offsets), k)
    first_indices, node_ids = factorize_words(kmers.hashed().to_numpy().view(np.uint64))
    starts = kmers.starts
    weights = weights[kmers.starts]

    # Count extension votes per k-mer in half reads, oriented to the strand of its first occurrence. The rows are
    # N, A, C, G, T for the previous base, then A, C, G, T, N for the next, so reversing them gives the opposite strand.
    is_opposite_strand = kmers.flipped != kmers.flipped[first_indices][node_ids]
    quality_weights = 2 - (letters.data & _LOWER_CASE_BIT) // _LOWER_CASE_BIT
    votes = np.zeros((2 * (UNKNOWN_BASE + 1), len(first_indices)))
    for vote_rows, positions in (
        ((codes + 1) * (codes != UNKNOWN_BASE), starts - 1),
        (codes + UNKNOWN_BASE + 1, starts + k),
    ):
        flat_indices = np.abs(
            vote_rows[positions].view(np.int8)
            - is_opposite_strand * np.int8(len(votes) - 1)
        ) * np.int64(len(first_indices))
        flat_indices += node_ids
        np.add.at(votes.ravel(), flat_indices, weights * quality_weights[positions])
    votes = votes[1:-1].reshape(2, UNKNOWN_BASE, -1)
    top_votes = votes.max(axis=1)
    other_votes = votes.sum(axis=1) - top_votes
    top_bases = sum(
        (votes[:, code] == top_votes) * np.uint8(code)
        for code in range(1, UNKNOWN_BASE)
    )
    before, after = np.where(
        (top_votes > other_votes)
        & ((other_votes <= 2) | (other_votes * DOMINANCE_RATIO <= top_votes)),
        top_bases,
        UNKNOWN_BASE,
    )

    positions = starts[first_indices]
    is_boundary = np.ones(len(positions) + 1, bool)
    is_boundary[1:-1] = (
        (np.diff(positions) != 1)
        | (after[:-1] != codes[positions[:-1] + k])
        | (before[1:] != codes[positions[:-1]])
    )
    alphabet = pa.array("ACGTN")
    is_start = is_boundary[:-1]
    is_end = is_boundary[1:]
    kmer_counts = np.bincount(node_ids, weights).astype(np.int64)
    return pa.table(
        {
            "sample_id": pa.repeat(bucket["sample_id"][0], is_start.sum()),
            "bases": Letters(letters.data & ~_LOWER_CASE_BIT, letters.offsets).cut(
                positions[is_start], positions[is_end] + k
            ),
            "sightings": np.add.reduceat(kmer_counts, np.flatnonzero(is_start)),
            "before": alphabet.take(before[is_start]),
            "after": alphabet.take(after[is_end]),
        }
    )


def glue(bucket: pa.Table, k: int) -> pa.Table:
    """Merge the fragments in a bucket that share an edge. End ``2 * row`` is a head, and ``2 * row + 1`` a tail.

    Each chain is oriented by its lexicographically largest fragment, and cycles are broken just before that fragment.
    """
    fragments = bucket.sort_by("bases").combine_chunks().to_batches()[0]
    ends = np.arange(2 * len(fragments))
    edges = pa.concat_arrays([fragments["head"], fragments["tail"]]).take(
        ends // 2 + ends % 2 * len(fragments)
    )
    neighbors = _match_ends(edges)
    unmatched_edges = pc.if_else(neighbors < 0, edges, None)

    exits, steps_left, max_entries = _traverse_chains(neighbors)
    if len(
        cycle_breaks := ends[
            (neighbors[exits] >= 0) & (max_entries == ends) & (ends % 2 == 0)
        ]
    ):
        neighbors[np.append(cycle_breaks, neighbors[cycle_breaks])] = -1
        exits, steps_left, max_entries = _traverse_chains(neighbors)
    chain_starts = exits[ends ^ 1]
    entries = ends[max_entries[chain_starts] % 2 == 0]
    entries = entries[np.lexsort((-steps_left[entries], chain_starts[entries]))]

    rows = entries // 2
    is_first = neighbors[entries] < 0
    bases = fragments["bases"].take(rows)
    chain_offsets = np.flatnonzero(is_first)
    oriented = pc.if_else(entries % 2 == 0, bases, _reverse_complement_array(bases))
    trimmed = pc.if_else(is_first, oriented, pc.utf8_slice_codeunits(oriented, k - 1))
    return pa.table(
        {
            "sample_id": pa.repeat(fragments["sample_id"][0], len(chain_offsets)),
            "bases": pc.binary_join(
                pa.ListArray.from_arrays(np.append(chain_offsets, len(rows)), trimmed),
                "",
            ),
            "sightings": np.add.reduceat(
                fragments["sightings"].to_numpy()[rows], chain_offsets
            ),
            "head": unmatched_edges.take(entries[chain_offsets]),
            "tail": unmatched_edges.take(exits[entries[chain_offsets]]),
        }
    )


def compact(bucket: pa.Table, k: int) -> pa.Table:
    """Run ``build_unitig_fragments``. For a single-bucket sample, all edges are local, so also merge the fragments."""
    fragments = build_unitig_fragments(bucket, k)
    if bucket["buckets"][0].as_py() > 1:
        return fragments
    batch = fragments.combine_chunks().to_batches()[0]
    heads = pc.binary_join_element_wise(
        batch["before"], pc.utf8_slice_codeunits(batch["bases"], 0, k), ""
    )
    tails = pc.binary_join_element_wise(
        pc.utf8_slice_codeunits(batch["bases"], -k), batch["after"], ""
    )
    edges = pa.concat_arrays([heads, tails])
    edge_ids = (
        pc.min_element_wise(edges, _reverse_complement_array(edges))
        .dictionary_encode()
        .indices.to_numpy()
    )
    mutual_edges = pa.array(edge_ids, mask=np.bincount(edge_ids)[edge_ids] != 2)
    unitigs = glue(
        pa.table(
            append_columns(
                batch, head=mutual_edges[: len(batch)], tail=mutual_edges[len(batch) :]
            )
        ),
        k,
    )
    no_extension = pa.repeat("N", len(unitigs))
    return (
        unitigs.drop_columns(["head", "tail"])
        .append_column("before", no_extension)
        .append_column("after", no_extension)
    )


def _match_ends(edges: pa.Array) -> np.ndarray:
    """For each fragment end, return the other end that shares its edge, or -1 if there is none."""
    order = pc.sort_indices(edges).to_numpy()[: len(edges) - edges.null_count]
    sorted_edges = edges.take(order).to_numpy()
    neighbors = np.full(len(edges), -1)
    matches = np.flatnonzero(sorted_edges[1:] == sorted_edges[:-1])
    neighbors[order[matches]], neighbors[order[matches + 1]] = (
        order[matches + 1],
        order[matches],
    )
    return neighbors


def _traverse_chains(
    neighbors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Traverse the chain from every end by pointer jumping. Return the final exit, step count and largest entry."""
    ends = np.arange(len(neighbors))
    successors = neighbors[ends ^ 1]
    last = np.where(successors < 0, ends, successors)
    steps = (successors >= 0).astype(np.int64)
    max_entries = ends
    for _ in range(len(ends).bit_length()):
        last, steps, max_entries = (
            last[last],
            steps + steps[last],
            np.maximum(max_entries, max_entries[last]),
        )
    return last ^ 1, steps, max_entries


def _reverse_complement_array(bases: pa.Array) -> pa.Array:
    validity, offsets, data = pc.ascii_reverse(bases).buffers()
    complemented = pa.py_buffer(data.to_pybytes().translate(_COMPLEMENT))
    return pa.Array.from_buffers(
        bases.type, len(bases), [validity, offsets, complemented]
    )
