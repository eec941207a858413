"""Tests for read mapping cost and edge cases. All sequences are synthetic."""

import random

import pyarrow as pa

from strainlens.functions import extension, placing
from tests.support import random_dna, other_strand, generate_tiling_read_pairs

GENOME = random_dna(random.Random(1), 2000)


def align_read_pairs(
    contigs: dict[str, str], mates: list[tuple[str, str]]
) -> list[dict]:
    contig_batch = pa.record_batch(
        {
            "target": ["t"] * len(contigs),
            "contig": [*contigs],
            "bases": [*contigs.values()],
        }
    )
    pair_batch = pa.RecordBatch.from_pylist(
        [{"target": "t", "bases1": mate1, "bases2": mate2} for mate1, mate2 in mates]
    )
    return pa.Table.from_batches(
        placing.map_read_pairs(placing.SeedIndex(contig_batch), True, pair_batch)
    ).to_pylist()


def test_full_length_match_skips_alignment_to_partially_overlapping_contigs(
    monkeypatch,
):
    input_sizes, original_align = [], extension.align
    monkeypatch.setattr(
        extension,
        "align",
        lambda reads, *args: input_sizes.append(len(reads.data))
        or original_align(reads, *args),
    )
    short_contigs = {
        f"piece{start}": GENOME[start : start + 90] for start in range(0, 1900, 10)
    }
    rows = align_read_pairs(
        {"main": GENOME, **short_contigs}, generate_tiling_read_pairs(GENOME, 50)
    )
    mapped_positions = [(row["place1"]["contig"], row["place1"]["pos"]) for row in rows]
    assert mapped_positions == [("main", pos) for pos in range(1, 1752, 50)]
    assert sum(input_sizes) == 0


def test_splitting_batch_with_many_hits_preserves_alignments(monkeypatch):
    contigs = {"main": GENOME, "copy": other_strand(GENOME[500:700])}
    mates = generate_tiling_read_pairs(GENOME, 50)
    single_pass_rows = align_read_pairs(contigs, mates)
    monkeypatch.setattr(placing, "_HITS_PER_PASS", 5)
    assert align_read_pairs(contigs, mates) == single_pass_rows and any(
        row["nearby"] for row in single_pass_rows
    )
