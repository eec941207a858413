"""Assembly finishing jobs: scaffolding and gap closing using each assembly's own reads.

Each job appends unprocessed samples and returns the full table. Assemblies without reads get provisional
results and are reprocessed on every run until their reads are available.
"""

from functools import partial

from pyspark.sql import DataFrame

from strainlens.conventions import ASSEMBLY_SUFFIX, R2_ASSEMBLY_SUFFIX
from strainlens.jobs.batches import IncrementalBatch
from strainlens.operators.assemblies.contiguity import deduplicate_contigs
from strainlens.operators.assemblies.gaps import apply_fills, fill_gaps
from strainlens.operators.assemblies.mate_links import (
    MateGraph,
    chain_contigs,
    chain_sequences,
)
from strainlens.operators.quality.assembly import PAIRED, R2_ONLY
from strainlens.operators.reads.quality import mates
from strainlens.operators.relational import add_columns
from strainlens.sources.fasta import write_assemblies
from strainlens.workspace import checkpointed, run_concurrently

MATE_SCAFFOLDING_JOB = "mate_scaffolding"

# Number of Ns inserted between contigs: the minimum, and the default when the distance is unknown.
_SHORTEST_GAP, _UNKNOWN_GAP = 10, 100


def scaffold_by_mates(
    contigs: DataFrame, read_pairs: DataFrame, output_folder: str
) -> DataFrame:
    """Scaffold contigs using read pairs, writing ``chains`` and one FASTA per assembly in ``mate_scaffolds``.

    The supporting evidence is written to ``fragment_lengths`` and ``end_links``; see ``MateGraph``.
    """
    batch = IncrementalBatch(
        contigs.filter("bases != ''"),
        output_folder,
        MATE_SCAFFOLDING_JOB,
        ready=read_pairs,
    )
    drafts = checkpointed(deduplicate_contigs(batch.inputs))
    graph = MateGraph.of(drafts, read_pairs)
    chains = checkpointed(chain_contigs(drafts, checkpointed(graph.joins())))
    gap_expr = f"repeat('N', greatest(coalesce(gap, {_UNKNOWN_GAP}), {_SHORTEST_GAP}))"
    header_expr = "concat('scaffold_', scaffold_id, '_contigs_', contigs)"
    scaffolds = add_columns(
        chain_sequences(chains, gap_expr), contig_no="scaffold_id", header=header_expr
    )
    layout = chains.selectExpr(
        "contig_id",
        "sample_id",
        "scaffold_id",
        "place",
        "is_reverse",
        "gap AS gap_before",
    )
    run_concurrently(
        contigs.sparkSession,
        partial(write_assemblies, scaffolds, f"{output_folder}/mate_scaffolds"),
        partial(batch.add, "fragment_lengths", graph.fragments),
        partial(batch.add, "end_links", graph.links.filter("contig_id < other_id")),
        partial(batch.add, "chains", layout),
    )
    return batch.finish("chains")


def close_gaps(
    contigs: DataFrame, read_pairs: DataFrame, output_folder: str, kind: str = PAIRED
) -> DataFrame:
    """Close gaps (runs of N) in assemblies, using both mates or only the second depending on ``kind``.

    ``<kind>_gaps`` lists each gap with its ``fill``, or the ``reason`` it remains open: NO_READS or a reason from
    ``fill_gaps``. One FASTA per assembly, containing all its contigs, is written to ``closed_fasta``.
    """
    reads = mates(read_pairs).filter("mate = 2" if kind == R2_ONLY else "true")
    batch = IncrementalBatch(
        contigs.filter("bases != ''"), output_folder, f"{kind}_gap_closing", ready=reads
    )
    drafts = checkpointed(deduplicate_contigs(batch.inputs))
    fills = fill_gaps(drafts, reads).join(
        add_columns(batch.ready, has_reads="true"), "sample_id", "left"
    )
    gaps = batch.add(
        f"{kind}_gaps",
        add_columns(fills, reason="if(has_reads, reason, 'NO_READS')").drop(
            "has_reads"
        ),
    )
    suffix = R2_ASSEMBLY_SUFFIX if kind == R2_ONLY else ASSEMBLY_SUFFIX
    write_assemblies(
        add_columns(apply_fills(drafts, gaps), contig_no="contig_id"),
        f"{output_folder}/closed_fasta",
        suffix,
    )
    return batch.finish(f"{kind}_gaps")
