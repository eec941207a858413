"""Per-sample pileup: base counts from aligned reads at each reference position."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions import sam
from strainlens.functions.batches import (
    count_in_tiles,
    rows_as_binary,
    flag_run_starts,
    runs,
    append_columns,
)
from strainlens.functions.dna import BASES, mask_non_ascii
from strainlens.functions.letters import (
    UNKNOWN_BASE,
    PHRED_OFFSET,
    Letters,
    slice_batches,
)
from strainlens.functions.sam import SamFlag
from strainlens.operators.alignments.genome import TILE, Genome
from strainlens.operators.relational import add_columns

SITE_KEY = ["sample_id", "contig", "pos"]
COUNT_COLUMNS = {base: f"n_{base.lower()}" for base in BASES}
MIN_BASE_QUALITY = 10

_SAMPLE_TILE_KEY = ["tile", "contig", "sample_id"]


def aligned_blocks(records: DataFrame) -> DataFrame:
    """Split records into gapless blocks of ``size`` bases and qualities from ``pos``, with their sequencing cycles."""
    cigar_ops = records.selectExpr("*", f"inline({sam.CIGAR_OPERATIONS})").filter(
        sam.is_op_in("op", sam.ALIGNING)
    )
    is_reverse = sam.has_flag(SamFlag.REVERSE)
    return cigar_ops.selectExpr(
        "sample_id",
        "contig",
        "genome_pos AS pos",
        "size",
        f"if({is_reverse}, length(bases) + 1 - read_pos, read_pos) AS first_cycle",
        f"if({is_reverse}, -1, 1) AS cycle_step",
        f"substr({mask_non_ascii('bases')}, read_pos, size) AS bases",
        "substr(quals, read_pos, size) AS quals",
    )


def pileup(records: DataFrame, genome: Genome) -> DataFrame:
    """Return ``ref_base``, per-base counts and total ``depth`` for each sample and covered position.

    Bases are never exploded into rows. Each task pre-aggregates its reads into one small matrix per genome tile.
    Only these matrices are shuffled, and they are summed in a streaming pass, so depth needs no cap.
    """
    blocks = (
        aligned_blocks(records)
        .select(*SITE_KEY, "bases", "quals")
        .sortWithinPartitions(F.xxhash64("sample_id"), *SITE_KEY)
    )
    partial_counts = blocks.mapInArrow(
        _count_tiles, "sample_id string, contig string, tile int, counts binary"
    )
    with_reference = partial_counts.join(genome.tiles, ["contig", "tile"]).repartition(
        *_SAMPLE_TILE_KEY
    )
    columns = COUNT_COLUMNS.values()
    positions = with_reference.sortWithinPartitions(_SAMPLE_TILE_KEY).mapInArrow(
        lambda batches: itertools.starmap(_covered_positions, _sum_tiles(batches)),
        "sample_id string, contig string, pos int, ref_base string, "
        + ", ".join(f"{name} bigint" for name in columns),
    )
    return add_columns(positions, depth=" + ".join(columns))


def _count_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "bases"):
        row_group_ids, group_keys = runs(batch, ["sample_id", "contig"])
        bases = Letters.of(batch["bases"])
        positions = bases.positions((row_group_ids << 32) + batch["pos"].to_numpy() - 1)
        codes = bases.codes()
        is_usable = (codes != UNKNOWN_BASE) & (
            Letters.of(batch["quals"]).data >= MIN_BASE_QUALITY + PHRED_OFFSET
        )
        tile_keys, counts = count_in_tiles(
            (positions * len(BASES) + codes)[is_usable], TILE * len(BASES)
        )
        group_ids, tile_indices = np.divmod(tile_keys, (1 << 32) // TILE)
        yield append_columns(
            group_keys.take(group_ids),
            tile=tile_indices.astype(np.int32),
            counts=rows_as_binary(counts.astype(np.int32)),
        )


def _sum_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Sum counts per tile over sorted batches. A batch's last tile is carried over, as it may continue in the next."""
    pending_tiles, pending_counts = [], []
    for batch in slice_batches(batches, "counts", 1 << 21):
        rows = pa.concat_batches([*pending_tiles, batch.drop_columns("counts")])
        counts = np.concatenate(
            [
                *pending_counts,
                Letters.of(batch["counts"]).data.view(np.int32).reshape(len(batch), -1),
            ]
        )
        starts = np.flatnonzero(flag_run_starts(rows, _SAMPLE_TILE_KEY))
        rows = rows.take(starts)
        counts = np.add.reduceat(counts, starts, dtype=np.int64)
        yield rows[:-1], counts[:-1]
        pending_tiles = [rows[-1:]]
        pending_counts = [counts[-1:]]
    yield from zip(pending_tiles, pending_counts, strict=True)


def _covered_positions(tiles: pa.RecordBatch, counts: np.ndarray) -> pa.RecordBatch:
    counts_by_base = counts.reshape(-1, len(BASES)).T
    covered = np.flatnonzero(sum(counts_by_base))
    row, offset = np.divmod(covered, TILE)
    ref_codepoints = np.array(tiles["letters"].to_pylist(), f"U{TILE}").view(np.uint32)[
        covered
    ]
    encoded_ref = pa.array(ref_codepoints).dictionary_encode()
    uppercase_bases = pa.array(
        [chr(codepoint).upper() for codepoint in encoded_ref.dictionary.to_pylist()],
        pa.string(),
    )
    return append_columns(
        tiles.select(["sample_id", "contig"]).take(row),
        pos=(tiles["tile"].to_numpy()[row] * TILE + offset + 1).astype(np.int32),
        ref_base=uppercase_bases.take(encoded_ref.indices),
        **{
            name: base_counts[covered]
            for name, base_counts in zip(
                COUNT_COLUMNS.values(), counts_by_base, strict=True
            )
        },
    )
