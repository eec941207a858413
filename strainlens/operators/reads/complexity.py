"""Sequence complexity metrics, computed without shuffling the reads."""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions.text import ascii_upper
from strainlens.operators.reads.quality import mates
from strainlens.operators.relational import prepare_lookup, summarise
from strainlens.operators.sequences import extract_kmer_hashes
from strainlens.workspace import checkpoint_with_aggregates


def distinct_kmers(
    read_pairs: DataFrame, kmer_lengths: Sequence[int], relative_error: float = 0.02
) -> DataFrame:
    """Return the exact k-mer count and a HyperLogLog distinct count estimate per sample and k-mer length."""
    return summarise(
        extract_kmer_hashes(
            mates(read_pairs).select("sample_id", "bases"), kmer_lengths
        ),
        ["sample_id", "k"],
        "count(hash) AS total_kmers",
        f"least(approx_count_distinct(hash, {relative_error}), count(hash)) AS distinct_kmers",
    )


def find_overrepresented_sequences(
    read_pairs: DataFrame, share: float = 0.001
) -> DataFrame:
    """Return full-length read sequences that make up more than ``share`` of all reads, with exact counts.

    Grouping by sequence would shuffle nearly every read. A sequence that exceeds the threshold overall must also
    exceed it in at least one batch, so only those candidates are counted.
    """
    reads = (
        mates(read_pairs)
        .filter("bases != ''")
        .selectExpr(f"{ascii_upper('bases')} AS sequence")
    )

    def find_batch_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sequences, counts = batch["sequence"].value_counts().flatten()
            yield pa.record_batch(
                {"candidate": sequences.filter(counts.to_numpy() >= share * len(batch))}
            )

    candidates = prepare_lookup(
        reads.mapInArrow(find_batch_candidates, "candidate string").distinct()
    )
    joined = reads.join(candidates, F.expr("sequence = candidate"), "left")
    counts = summarise(joined, ["candidate"], "count(*) AS reads")
    counts, (total_reads,) = checkpoint_with_aggregates(
        counts, "coalesce(sum(reads), 0)"
    )
    return counts.selectExpr(
        "candidate AS sequence", "reads", f"{total_reads}L AS total_reads"
    ).filter(f"sequence IS NOT NULL AND reads > {share}BD * total_reads")
