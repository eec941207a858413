"""Resolve assembly repeats that are longer than the k-mer size but shorter than the fragment length."""

from dataclasses import replace

from pyspark.sql import DataFrame

from strainlens.functions.dna import reverse_complement
from strainlens.operators.assemblies.gaps import FLANK_LENGTH, with_paths
from strainlens.operators.assemblies.mate_links import (
    END,
    FEWEST_LINKS,
    OTHER_END,
    MateGraph,
    chain_contigs,
    chain_sequences,
)
from strainlens.operators.reads.quality import mates
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import checkpointed, checkpoint_with_aggregates

# A path may deviate from the read-pair gap estimate by this many bases plus twice the fragment spread.
_LENGTH_TOLERANCE = 30


def join_across_repeats(
    unitigs: DataFrame, read_pairs: DataFrame, kmer_size: int
) -> DataFrame:
    """Merge the ``unitigs`` of a de Bruijn graph built with ``kmer_size`` where read pairs show they are adjacent.

    A unitig that is shorter than a fragment and has multiple neighbours at one end is a repeat, and its links are ignored.
    Other ends are merged if they share a reciprocal best link and the reads' k-mers form a path between them that roughly
    matches the estimated gap. Repeats contained in such a path are no longer returned as separate contigs.
    """
    contigs = checkpointed(add_columns(unitigs, contig_id="xxhash64(sample_id, bases)"))
    graph = MateGraph.of(contigs, read_pairs)
    repeats = _find_repeat_contigs(contigs, graph)
    links = graph.links.join(repeats, "contig_id", "left_anti").join(
        repeats.toDF("other_id"), "other_id", "left_anti"
    )
    joins, (join_count,) = checkpoint_with_aggregates(
        replace(graph, links=links).joins().filter("contig_id < other_id"), "count(*)"
    )
    if not join_count:
        return contigs.drop("contig_id")
    bridges = checkpointed(
        _find_confirmed_joins(
            contigs, joins, read_pairs, inset=kmer_size - 1 + FLANK_LENGTH
        )
    )
    neighbours = (
        bridges.select(*END, "path")
        .join(graph.links, END)
        .selectExpr("other_id AS contig_id", "path")
    )
    adjacent_repeats = neighbours.join(repeats, "contig_id").join(contigs, "contig_id")
    contained_repeats = adjacent_repeats.filter(
        f"contains(path, bases) OR contains(path, {reverse_complement('bases')})"
    )
    chained_contigs = chain_contigs(
        contigs.join(contained_repeats.select("contig_id"), "contig_id", "left_anti"),
        bridges,
    )
    merged = chain_sequences(
        chained_contigs, between=reverse_complement("fill"), overlap="greatest(-gap, 0)"
    )
    return checkpointed(
        merged.selectExpr(
            "sample_id", f"least(bases, {reverse_complement('bases')}) AS bases"
        )
    )


def _find_repeat_contigs(contigs: DataFrame, graph: MateGraph) -> DataFrame:
    neighbour_counts = summarise(
        graph.links.filter(f"links >= {FEWEST_LINKS}"), END, "count(*) AS partners"
    )
    short_contigs = contigs.join(graph.fragments, "sample_id").filter(
        "length(bases) < fragment_length"
    )
    return short_contigs.join(
        neighbour_counts.filter("partners > 1"), "contig_id", "left_semi"
    ).select("contig_id")


def _find_confirmed_joins(
    contigs: DataFrame, joins: DataFrame, read_pairs: DataFrame, inset: int
) -> DataFrame:
    """Return both directions of each join confirmed by a ``path``, with its ``fill`` or a negative ``gap`` for an overlap.

    ``path`` and ``fill`` are oriented away from the row's own end. A unitig ends inside the repeat that terminated it, so
    the path starts ``inset`` bases earlier.
    """
    outward_ends_expr = f"stack(2, true, right(bases, {inset}), false, {reverse_complement(f'left(bases, {inset})')})"
    ends = contigs.selectExpr("contig_id", f"{outward_ends_expr} AS (is_tail, letters)")
    source_flanks = ends.selectExpr(*END, f"left(letters, {FLANK_LENGTH}) AS before")
    target_flanks = source_flanks.selectExpr(
        *END, f"{reverse_complement('before')} AS after"
    ).toDF(*OTHER_END, "after")
    spans = checkpointed(joins.join(source_flanks, END).join(target_flanks, OTHER_END))
    observed_gap = f"length(path) - {2 * inset}"
    confirmed_joins = with_paths(spans, mates(read_pairs)).filter(
        f"abs({observed_gap} - gap) <= {_LENGTH_TOLERANCE} + 2 * fragment_spread"
    )
    forward_cols = ", ".join([*END, *OTHER_END, "path"])
    reverse_cols = ", ".join([*OTHER_END, *END, reverse_complement("path")])
    bidirectional_joins = confirmed_joins.selectExpr(
        "sample_id", f"stack(2, {forward_cols}, {reverse_cols}) AS ({forward_cols})"
    )
    return add_columns(
        bidirectional_joins,
        gap=observed_gap,
        fill=f"substr(path, {inset + 1}, {observed_gap})",
    )
