"""Tests comparing the k-mer spectrum with brute-force counts, and corrected reads with their source genomes."""

import random
from collections import Counter

import pytest
from strainlens.jobs.correction import correct_reads
from strainlens.plans.reads.queries import read_correction_job
from strainlens.sources.fastq import find_read_files, read_fastq_pairs
from strainlens.sources.stored import StoredTable
from tests import definitions
from tests.support import (
    random_dna,
    sort_rows,
    read_pairs,
    collect_dicts,
    sample_read_pairs,
    substitute_bases,
    collect_sorted_tuples,
    add_sequencing_errors,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_correction_reduces_injected_errors_tenfold_and_preserves_minor_clone(
    spark, storage, tmp_path, stop_at, narrow_lanes
):
    rng = random.Random(2)
    major_genome = random_dna(rng, 3000)
    minor_genome = substitute_bases(major_genome, *range(500, 2600, 300))
    true_pairs = sample_read_pairs(rng, major_genome, 60) + sample_read_pairs(
        rng, minor_genome, 10
    )
    noisy_pairs = add_sequencing_errors(rng, true_pairs, 0.01)
    edge_cases = [(None, ""), ("acgt", "N" * 30), (major_genome[900:950] + "é", None)]
    edge_cases.append(
        (
            major_genome[1000:1040] + "N" + major_genome[1041:1090].lower(),
            substitute_bases(major_genome[1200:1230], 3, 18),
        )
    )
    with stop_at("read_correction_finished"):
        correct_reads(read_pairs(R_1=noisy_pairs + edge_cases), str(tmp_path))
    corrected_df = correct_reads(
        read_pairs(R_1=noisy_pairs + edge_cases, R_2=noisy_pairs[:3]), str(tmp_path)
    )
    corrected_pairs = [
        (row["bases1"], row["bases2"])
        for row in collect_dicts(corrected_df.orderBy("pair_id"))
    ]

    def count_errors(pairs):
        sequences = (
            "".join(map("".join, pair_list[: len(true_pairs)]))
            for pair_list in (pairs, true_pairs)
        )
        return sum(
            actual != expected for actual, expected in zip(*sequences, strict=True)
        )

    def get_minor_variant_support(pairs):
        kmer_counts = definitions.holders(
            (read for pair in pairs for read in pair if read), 21
        )
        return [
            min(
                kmer_counts[kmer]
                for kmer in definitions.words(minor_genome[pos - 20 : pos + 21], 21)
            )
            for pos in range(500, 2600, 300)
        ]

    assert (
        count_errors(noisy_pairs) > 2000
        and count_errors(corrected_pairs) < count_errors(noisy_pairs) / 10
    )
    for before, after in zip(
        get_minor_variant_support(noisy_pairs),
        get_minor_variant_support(corrected_pairs),
        strict=True,
    ):
        assert after >= (before if before >= 5 else 1)
    assert (
        min(get_minor_variant_support(noisy_pairs))
        < 5
        <= max(get_minor_variant_support(noisy_pairs))
    )
    assert all(
        after == expected
        for expected, before, after in zip(
            true_pairs, noisy_pairs, corrected_pairs, strict=False
        )
        if before == expected
    )
    repaired_pair = (major_genome[1000:1090], major_genome[1200:1230])
    assert corrected_pairs[len(noisy_pairs) :] == [
        (None, ""),
        ("ACGT", "N" * 30),
        edge_cases[2],
        repaired_pair,
        *noisy_pairs[:3],
    ]
    written_df = read_fastq_pairs(
        find_read_files(storage, f"{tmp_path}/corrected_fastq")
    )
    assert collect_sorted_tuples(written_df, "bases1", "bases2") == sort_rows(
        (mate1 or "", mate2 or "") for mate1, mate2 in corrected_pairs
    )
    summary_df = StoredTable(spark, f"{tmp_path}/correction_summary").read()
    totals = collect_sorted_tuples(
        corrected_df, "count(bases1) + count(bases2)", "sum(changes1 + changes2)"
    )
    assert (
        collect_sorted_tuples(summary_df, "sum(mates)", "sum(changed_letters)")
        == totals
    )


def compute_correction_metrics(rows: list[dict], folder, every: int) -> Counter:
    """Count repairable and repaired mates among pairs whose ID is a multiple of `every`.

    Also assert that solid mates are unchanged, corrected mates contain only solid k-mers,
    and the reported substitution counts are accurate.
    """
    rows_by_mate = {(row["source"], row["pair_id"], row["mate"]): row for row in rows}
    metrics = Counter()
    for source in ("read_pairs", "isolate_reads"):
        for pairs in definitions.group_by_sample(
            definitions.table(folder, source)
        ).values():
            kmer_counts = definitions.holders(definitions.get_mate_sequences(pairs), 21)
            for pair, mate, read in (
                (p, m, r)
                for p in pairs
                for m in (1, 2)
                for r in definitions.get_mate_sequences([p], [m])
            ):
                row = rows_by_mate.pop((source, pair["pair_id"], mate))
                changed_positions = [
                    pos
                    for pos, (old, new) in enumerate(
                        zip(read, row["bases"], strict=True)
                    )
                    if old != new
                ]
                min_kmer_count = min(
                    map(kmer_counts.get, definitions.words(read, 21), [0] * len(read)),
                    default=2,
                )
                assert row["changes"] == len(changed_positions) and (
                    min_kmer_count < 2 or not changed_positions
                )
                assert (
                    not changed_positions
                    or min(
                        kmer_counts[kmer]
                        for kmer in definitions.words(row["bases"], 21)
                    )
                    >= 5
                )
                if min_kmer_count < 2 and pair["pair_id"] % every == 0:
                    if (
                        len(
                            nearest := definitions.find_nearest_solid_sequences(
                                read, kmer_counts
                            )
                        )
                        == 1
                    ):
                        metrics.update(repairable=1, repaired=row["bases"] in nearest)
    assert not rows_by_mate
    return metrics


def test_repairable_mates_are_corrected_to_nearest_solid_sequence(spark, data_dir):
    folder = data_dir / "sf0.001"
    metrics = compute_correction_metrics(
        collect_dicts(read_correction_job(spark, str(folder))), folder, every=9
    )
    assert metrics["repaired"] >= 0.98 * metrics["repairable"] > 100
