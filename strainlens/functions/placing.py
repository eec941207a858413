"""Seed lookup and best-mapping selection for a batch of read pairs."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.batches import concat_ranges, flag_run_starts, append_columns
from strainlens.functions.extension import (
    MAX_UNGAPPED_MISMATCHES,
    Bands,
    align_gapped,
    align_ungapped,
)
from strainlens.functions.letters import UNKNOWN_BASE, Letters
from strainlens.functions.packing import pack_forward_kmers
from strainlens.functions.proteins import encode_both_strands

MIN_READ_LENGTH = 50

# The shortest read has one more seed than the mismatch limit, so every ungapped alignment has an exact seed hit.
SEED_LENGTH = MIN_READ_LENGTH // (MAX_UNGAPPED_MISMATCHES + 1)

MAX_FRAGMENT_LENGTH = 1000

# Mapping quality of a uniquely mapped read, and of a multi-mapped read that is resolved by its mate.
UNIQUE_MAPQ, RESCUED_MAPQ = 60, 40

_MAPPING_TYPE = "struct<contig: string, pos: int, is_reverse: boolean, cigar: string, edits: int, stop: int, mapq: int>"
MAPPINGS_SCHEMA = (
    f"place1 {_MAPPING_TYPE}, place2 {_MAPPING_TYPE}, nearby array<{_MAPPING_TYPE}>"
)

_TILE = 256
_HITS_PER_PASS = 1 << 17
_POSITION_BITS = 40


class SeedIndex:
    """Index of seed positions in reference sequences with the columns ``target``, ``contig`` and ``bases``.

    Only the first and last position of a seed in each tile are stored, which collapses simple repeats.
    """

    def __init__(self, sequences: pa.RecordBatch) -> None:
        sequences = sequences.sort_by(
            [("target", "ascending"), ("contig", "ascending")]
        )
        letters = Letters.of(sequences["bases"])
        encoded_targets = sequences["target"].dictionary_encode()
        self.codes = Letters(letters.codes(), letters.offsets)
        self.names = sequences["contig"]
        self.targets = encoded_targets.dictionary
        # Copies of a contig share one origin offset, so their mappings can be deduplicated.
        self.origins = np.maximum.accumulate(
            letters.offsets[:-1] * flag_run_starts(sequences, ["target", "contig"])
        )
        starts, kmers = pack_forward_kmers(
            self.codes.data, letters.offsets, SEED_LENGTH
        )
        rows = letters.per_letter(np.arange(len(sequences), dtype=np.int32))[starts]
        seeds = encoded_targets.indices.to_numpy().astype(np.int64)[
            rows
        ] << 2 * SEED_LENGTH | kmers.view(np.int64)
        order = np.argsort(seeds, kind="stable")
        seeds, rows, starts = (
            seeds[order],
            rows[order],
            (starts - letters.offsets[rows]).astype(np.int32)[order],
        )
        is_boundary = np.ones(len(seeds) + 1, bool)
        is_boundary[1:-1] = (
            (np.diff(seeds) != 0)
            | (np.diff(rows) != 0)
            | (np.diff(starts // _TILE) != 0)
        )
        self._seeds = seeds[is_boundary[:-1]]
        self._rows = rows[is_boundary[:-1]]
        self._firsts = starts[is_boundary[:-1]]
        self._lasts = starts[is_boundary[1:]]

    def look_up(
        self, strands: Letters, target_ids: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return each seed's strand, offset in that strand, first index entry and number of index entries."""
        counts = strands.lengths // SEED_LENGTH * (strands.lengths >= MIN_READ_LENGTH)
        rows = np.repeat(np.arange(len(counts)), counts)
        offsets = SEED_LENGTH * concat_ranges(np.zeros_like(counts), counts)
        windows = np.lib.stride_tricks.sliding_window_view(
            np.pad(strands.data, (0, SEED_LENGTH)), SEED_LENGTH
        )
        codes = np.ascontiguousarray(windows[strands.offsets[rows] + offsets].T)
        seeds = target_ids[rows]
        for position_codes in codes:
            seeds = seeds << 2 | position_codes
        seeds[(codes == UNKNOWN_BASE).any(0)] = -1
        unique_seeds, inverse = np.unique(seeds, return_inverse=True)
        starts, ends = (
            np.searchsorted(self._seeds, unique_seeds, side)[inverse]
            for side in ("left", "right")
        )
        return rows, offsets, starts, ends - starts

    def bands(self, strands: Letters, seeds: tuple[np.ndarray, ...]) -> Bands:
        """Merge diagonals within one read length into bands, so seeds on both sides of a gap share a band."""
        rows, offsets, starts, counts = seeds
        rows = np.repeat(rows, counts)
        offsets = np.repeat(offsets, counts)
        entries = concat_ranges(starts, counts)
        hits = Bands(
            rows,
            self._rows[entries],
            self._firsts[entries] - offsets,
            self._lasts[entries] - offsets,
        )
        hits = hits.take(np.lexsort(hits[::-1]))
        is_band_start = np.ones(len(entries), bool)
        is_far = hits.low[1:] - hits.high[:-1] > strands.lengths[hits.strand[1:]]
        is_band_start[1:] = (
            (np.diff(hits.strand) != 0) | (np.diff(hits.contig) != 0) | is_far
        )
        return hits.take(is_band_start)._replace(
            high=np.maximum.reduceat(hits.high, np.flatnonzero(is_band_start))
        )


def map_read_pairs(
    index: SeedIndex, long_gaps: bool, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    """Append the first best-scoring mapping of each mate. All seed hits are checked, even for repetitive seeds.

    If one mate maps uniquely and the other is multi-mapped, ``nearby`` lists the latter's best mappings within
    ``MAX_FRAGMENT_LENGTH`` of the unique one.
    """
    reads, target_ids, read_ids = _deduplicate_reads(pairs, index.targets)
    strands = encode_both_strands(reads)
    seeds = index.look_up(strands, np.append(target_ids, target_ids[::-1]))
    if seeds[-1].sum() > _HITS_PER_PASS and (midpoint := len(pairs) // 2):
        yield from map_read_pairs(index, long_gaps, pairs[:midpoint])
        yield from map_read_pairs(index, long_gaps, pairs[midpoint:])
        return
    mappings, keys = _find_best_mappings(
        index, strands, index.bands(strands, seeds), long_gaps
    )
    first_rows = np.searchsorted(keys, read_ids << _POSITION_BITS)
    counts = np.searchsorted(keys, (read_ids + 1) << _POSITION_BITS) - first_rows

    def build_mapping_structs(rows: np.ndarray, mapq: np.ndarray) -> pa.Array:
        fields = append_columns(
            mappings.take(pa.array(rows, mask=rows < 0)), mapq=mapq.astype(np.int32)
        )
        return pa.StructArray.from_arrays(
            fields.columns, fields.column_names, mask=pa.array(rows < 0)
        )

    rescuable = np.flatnonzero((counts.min(0) == 1) & (counts.max(0) > 1))
    ambiguous_mate, (starts, ends) = counts[:, rescuable].argmax(0), np.zeros(
        (2, len(pairs)), np.int64
    )
    anchors = read_ids[ambiguous_mate, rescuable] << _POSITION_BITS | keys[
        first_rows[1 - ambiguous_mate, rescuable]
    ] % (1 << _POSITION_BITS)
    starts[rescuable], ends[rescuable] = np.searchsorted(
        keys, [anchors - MAX_FRAGMENT_LENGTH, anchors + MAX_FRAGMENT_LENGTH]
    )
    nearby_rows = concat_ranges(starts, ends - starts)
    offsets = np.append(0, np.cumsum(ends - starts)).astype(np.int32)
    mapping1, mapping2 = map(
        build_mapping_structs,
        np.where(counts > 0, first_rows, -1),
        UNIQUE_MAPQ * (counts == 1),
    )
    nearby = pa.ListArray.from_arrays(
        offsets,
        build_mapping_structs(nearby_rows, np.full(len(nearby_rows), RESCUED_MAPQ)),
    )
    yield append_columns(pairs, place1=mapping1, place2=mapping2, nearby=nearby)


def _deduplicate_reads(
    pairs: pa.RecordBatch, indexed_targets: pa.Array
) -> tuple[Letters, np.ndarray, np.ndarray]:
    """Return the distinct reads per target, their target IDs (-1 if not indexed) and the read ID of each mate."""
    encoded = (
        pa.concat_arrays([pairs["bases1"], pairs["bases2"]])
        .fill_null("")
        .dictionary_encode()
    )
    sequences = encoded.dictionary
    sequence_ids = encoded.indices.to_numpy()
    if not pc.all(pc.string_is_ascii(sequences)).as_py():
        sequences = pc.replace_substring_regex(sequences, r"[^\x00-\x7F]", "N")
    target_ids = np.tile(
        pc.index_in(pairs["target"], indexed_targets)
        .fill_null(-1)
        .to_numpy()
        .astype(np.int64),
        2,
    )
    _, first_rows, read_ids = np.unique(
        target_ids << 32 | sequence_ids, return_index=True, return_inverse=True
    )
    return (
        Letters.of(sequences.take(sequence_ids[first_rows])),
        target_ids[first_rows],
        read_ids.reshape(2, -1),
    )


def _find_best_mappings(
    index: SeedIndex, strands: Letters, bands: Bands, long_gaps: bool
) -> tuple[pa.RecordBatch, np.ndarray]:
    """Return each read's distinct best-scoring mappings and their packed (read, position) keys, sorted ascending.

    A full-length ungapped alignment outranks any other, so only reads without one are aligned with gaps.
    """
    strand_to_read = np.minimum(
        np.arange(len(strands.lengths)), np.arange(len(strands.lengths))[::-1]
    )
    ungapped = align_ungapped(strands, index.codes, bands)
    unaligned_bands = bands.take(
        ~np.isin(
            strand_to_read[bands.strand], strand_to_read[ungapped["strand"].to_numpy()]
        )
    )
    alignments = pa.concat_batches(
        [ungapped, *align_gapped(strands, index.codes, unaligned_bands, long_gaps)]
    )
    strand, contig, pos, score = (
        alignments[name].to_numpy() for name in ("strand", "contig", "pos", "merit")
    )
    read_ids = strand_to_read[strand]
    best_scores = np.full(len(strand_to_read), score.min(initial=0))
    np.maximum.at(best_scores, read_ids, score)
    mappings = append_columns(
        alignments,
        key=read_ids << _POSITION_BITS | (index.origins[contig] + pos),
        is_reverse=strand != read_ids,
    )
    sort_columns = ["key", "is_reverse", "cigar", "edits", "stop"]
    best = mappings.filter(score == best_scores[read_ids]).sort_by(
        [(name, "ascending") for name in sort_columns]
    )
    best = best.filter(flag_run_starts(best, sort_columns))
    with_contig_names = append_columns(best, contig=index.names.take(best["contig"]))
    return (
        with_contig_names.select(["contig", "pos", *sort_columns[1:]]),
        best["key"].to_numpy(),
    )
