"""Alignment-free comparison of assemblies and reference genomes by k-mer content."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import append_columns
from strainlens.functions.letters import Letters, slice_batches
from strainlens.functions.numbers import percent
from strainlens.functions.packing import Kmers
from strainlens.functions.spectra import Spectrum
from strainlens.operators.assemblies.contiguity import MEETS_MIN_LENGTH
from strainlens.operators.lanes import BatchTransform, map_with_lookup_tables
from strainlens.operators.reads.spectrum import occurrence_spectrum
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.operators.sequences import kmers
from strainlens.workspace import checkpointed, repartition_by_keys


def kmer_completeness(
    contigs: DataFrame, sample_assemblies: DataFrame, genomes: DataFrame, k: int = 101
) -> DataFrame:
    """Return exact counts of each assembly's distinct k-mers that are present in and absent from its reference.

    Reference k-mers get numeric IDs, so shared k-mers can be packed into bitmaps before the shuffle.
    The shuffle is keyed by k-mer to avoid skew from a very large assembly or a frequently used reference.
    """
    reference_kmers = kmers(
        genomes.filter("assembly IS NOT NULL").select("assembly", "bases"), k
    ).distinct()
    reference_kmers = add_columns(
        reference_kmers.sortWithinPartitions("assembly"),
        number="monotonically_increasing_id()",
    )
    reference_kmers = prepare_lookup(reference_kmers)
    reference_counts = summarise(
        reference_kmers, ["assembly"], "count(*) AS reference_kmers"
    )
    eligible_contigs = contigs.filter(MEETS_MIN_LENGTH)
    samples = sample_assemblies.select("sample_id", "assembly").join(
        reference_counts, "assembly"
    )
    samples = prepare_lookup(samples.join(eligible_contigs, "sample_id", "left_semi"))
    sample_kmers = kmers(
        eligible_contigs.join(samples, "sample_id").select(
            "sample_id", "assembly", "bases"
        ),
        k,
    )
    bitmaps = summarise(
        sample_kmers.join(reference_kmers, ["assembly", "kmer"], "left"),
        [
            "sample_id",
            "number DIV 64 AS word",
            "if(number IS NULL, kmer, NULL) AS foreign_kmer",
        ],
        "bit_or(shiftleft(1L, int(number % 64))) AS bits",
    )
    counts = summarise(
        bitmaps,
        ["sample_id"],
        "sum(bit_count(bits)) AS shared",
        "count(foreign_kmer) AS others",
    )
    return samples.join(counts, "sample_id", "left").selectExpr(
        "sample_id",
        "assembly",
        "reference_kmers",
        "coalesce(shared, 0) AS shared_kmers",
        "coalesce(others, 0) AS foreign_kmers",
        f"{percent('coalesce(shared, 0)', 'reference_kmers')} AS completeness_pct",
    )


def nearest_references(
    contigs: DataFrame, genomes: DataFrame, k: int = 21, task_letters: int = 1 << 21
) -> DataFrame:
    """Return each assembly's nearest reference by ``containment``, the exact fraction of reference k-mers it contains.

    K-mers found in the same set of references get adjacent IDs, so a hit takes one bit however many references share it.
    Contigs are split into partitions of about ``task_letters`` bases, and their hits use the same partition count.
    """
    reference_kmers = kmers(
        genomes.filter("assembly IS NOT NULL").select("assembly", "bases"),
        k,
        spread=True,
    )
    references_by_kmer = summarise(
        reference_kmers, ["kmer"], "sort_array(collect_set(assembly)) AS holders"
    )
    grouped_kmers = add_columns(
        references_by_kmer, group="xxhash64(holders)"
    ).sortWithinPartitions("group")
    numbered_kmers = checkpointed(
        add_columns(grouped_kmers, number="monotonically_increasing_id()")
    )
    groups = add_columns(
        summarise(numbered_kmers, ["group", "holders"], "count(*) AS kmers"),
        assembly="explode(holders)",
    )
    groups = prepare_lookup(
        groups.selectExpr(
            "group", "assembly", "sum(kmers) OVER (PARTITION BY assembly) AS size"
        )
    )
    kmer_index = prepare_lookup(numbered_kmers.drop("holders"))
    sequences = contigs.select("sample_id", "bases")
    num_partitions = (
        sequences.selectExpr("coalesce(sum(octet_length(bases)), 0)").first()[0]
        // task_letters
        + 1
    )
    bitmaps = summarise(
        kmers(
            repartition_by_keys(sequences, "sample_id", tasks=num_partitions), k
        ).join(kmer_index, "kmer"),
        ["sample_id", "group", "number DIV 64"],
        "bit_or(shiftleft(1L, int(number % 64))) AS bits",
    )
    bitmaps = repartition_by_keys(bitmaps, "sample_id", tasks=num_partitions)
    hit_counts = summarise(
        bitmaps, ["sample_id", "group"], "sum(bit_count(bits)) AS found"
    ).join(groups, "group")
    containment_scores = summarise(
        hit_counts, ["sample_id", "assembly"], "sum(found) / max(size) AS containment"
    )
    # An assembly with no shared k-mers ties across all references, so it falls back to the first.
    fallback = contigs.filter(f"bases RLIKE '[ACGTacgt]{{{k}}}'").selectExpr(
        "sample_id", "0D AS containment"
    )
    fallback = fallback.withColumn(
        "assembly", groups.selectExpr("min(assembly)").scalar()
    ).filter("assembly IS NOT NULL")
    return summarise(
        containment_scores.unionByName(fallback),
        ["sample_id"],
        "min(struct(-containment, assembly)).assembly AS assembly",
        "max(containment) AS containment",
    )


def with_depth(contigs: DataFrame, reads: DataFrame, k: int = 33) -> DataFrame:
    """Add ``depth`` to materialised contigs: the mean count of each contig's k-mers in its sample's reads."""

    def compute_depth(
        spectrum: Spectrum, contig_batch: pa.RecordBatch
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches([contig_batch], "bases"):
            sequences = Letters.of(batch["bases"])
            contig_kmers = Kmers.of(sequences, k)
            counts = np.zeros(len(sequences.data), np.int64)
            counts[contig_kmers.starts] = spectrum.counts_of(
                contig_kmers.hashed().to_numpy().view(np.uint64)
            )
            yield append_columns(
                batch,
                depth=sequences.row_sums(counts)
                / np.maximum(sequences.lengths - k + 1, 1),
            )

    def make_transform(shards: pa.RecordBatch) -> BatchTransform:
        return partial(compute_depth, Spectrum.of(shards))

    schema = f"{contigs.schema.toNullable().toDDL()}, depth double"
    return map_with_lookup_tables(
        contigs, occurrence_spectrum(reads, k), "sample_id", make_transform, schema
    )
