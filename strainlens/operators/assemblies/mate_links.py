"""Build the graph of contig ends linked by read pairs, and chain contigs into scaffolds.

Mates are read inwards from the two ends of a fragment. Pairs within one contig give the fragment length, which is
then used with pairs spanning two contigs to find adjacent ends and estimate the gap between them.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.dna import mask_non_ascii, reverse_complement
from strainlens.functions.genome_index import GenomeIndex
from strainlens.functions.letters import Letters
from strainlens.functions.packing import pack_forward_kmers
from strainlens.operators.lanes import BatchTransform, map_with_lookup_tables
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.workspace import checkpointed

# A mate is mapped by its prefix of this length, provided that the prefix is unique in the assembly.
PLACEMENT_KMER_SIZE = 31
LONGEST_LINK, FEWEST_LINKS = 1000, 5

END = ["contig_id", "is_tail"]
OTHER_END = ["other_id", "other_is_tail"]
_PLACED_PAIR_SCHEMA = "contig_id bigint, is_tail boolean, other_id bigint, other_is_tail boolean, reach bigint, size bigint"
_CHAIN_SCHEMA = "contig_id bigint, scaffold_id bigint, place int, is_reverse boolean"


def _lower_quantile(quantile: float, column: str) -> str:
    return f"int(percentile_disc({quantile}) WITHIN GROUP (ORDER BY {column}))"


@dataclass(frozen=True)
class MateGraph:
    """Fragment length statistics and contig links derived from an assembly's read pairs.

    ``fragments`` has each sample's ``fragment_length`` (the lower median over its within-contig ``pairs``) and
    ``fragment_spread`` (the interquartile range). ``links`` has one row per direction for each pair of linked ends, with
    the number of supporting pairs (``links``) and the lower median of the mates' summed distance to those ends (``reach``).
    """

    fragments: DataFrame
    links: DataFrame

    @classmethod
    def of(cls, contigs: DataFrame, read_pairs: DataFrame) -> "MateGraph":
        """Build the graph by mapping each sample's pairs to its materialised contigs. Only mate prefixes are shuffled."""
        mapped_pairs = checkpointed(_place_read_pairs(contigs, read_pairs))
        same_contig_pairs = add_columns(mapped_pairs, span="reach - size").filter(
            "contig_id = other_id AND is_tail != other_is_tail"
        )
        fragments = summarise(
            same_contig_pairs.filter("span > 0"),
            ["sample_id"],
            "count(*) AS pairs",
            f"{_lower_quantile(0.5, 'span')} AS fragment_length",
            f"{_lower_quantile(0.75, 'span')} - {_lower_quantile(0.25, 'span')} AS fragment_spread",
        )
        forward_cols = ", ".join([*END, *OTHER_END])
        reverse_cols = ", ".join([*OTHER_END, *END])
        cross_contig_pairs = mapped_pairs.filter(
            f"contig_id != other_id AND reach <= {LONGEST_LINK}"
        )
        bidirectional_links = cross_contig_pairs.selectExpr(
            "sample_id",
            f"stack(2, {forward_cols}, {reverse_cols}) AS ({forward_cols})",
            "reach",
        )
        agg_exprs = ("count(*) AS links", f"{_lower_quantile(0.5, 'reach')} AS reach")
        return cls(
            fragments,
            summarise(bidirectional_links, ["sample_id", *END, *OTHER_END], *agg_exprs),
        )

    def joins(self) -> DataFrame:
        """Return the reciprocal best links with their estimated ``gap``.

        A link needs at least five supporting pairs and more than twice the support of any other link at either end.
        """
        end_window = (
            f"OVER (PARTITION BY sample_id, {', '.join(END)} ORDER BY links DESC)"
        )
        is_dominant = f"row_number() {end_window} = 1 AND links > 2 * lead(links, 1, 0) {end_window} AND links >= {FEWEST_LINKS}"
        this_end, other_end = (
            f"struct({contig_col} AS contig, {side_col} AS side)"
            for contig_col, side_col in (END, OTHER_END)
        )
        is_mutual = f"count(*) OVER (PARTITION BY least({this_end}, {other_end}), greatest({this_end}, {other_end})) = 2"
        mutual_links = add_columns(
            add_columns(self.links, leads=is_dominant).filter("leads"),
            is_mutual=is_mutual,
        ).filter("is_mutual")
        links_with_gaps = add_columns(
            mutual_links.join(self.fragments, "sample_id", "left"),
            gap="fragment_length - reach",
        )
        return links_with_gaps.select(
            "sample_id", *END, *OTHER_END, "gap", "fragment_spread"
        )


def _place_read_pairs(contigs: DataFrame, read_pairs: DataFrame) -> DataFrame:
    def make_transform(assembly: pa.RecordBatch) -> BatchTransform:
        return partial(
            _place_pair_batch,
            GenomeIndex(assembly["bases"], PLACEMENT_KMER_SIZE),
            assembly["contig_id"],
        )

    prefix_exprs = (
        f"left(bases{mate}, {PLACEMENT_KMER_SIZE}) AS bases{mate}" for mate in (1, 2)
    )
    pairs = read_pairs.join(
        prepare_lookup(contigs.select("sample_id").distinct()), "sample_id"
    )
    sequences = contigs.selectExpr(
        "sample_id", "contig_id", f"{mask_non_ascii('bases')} AS bases"
    )
    pair_prefixes = pairs.selectExpr("sample_id", "pair_id", *prefix_exprs)
    return map_with_lookup_tables(
        pair_prefixes,
        sequences,
        "sample_id",
        make_transform,
        f"sample_id string, {_PLACED_PAIR_SCHEMA}",
    )


def _place_pair_batch(
    assembly: GenomeIndex, contig_ids: pa.Array, pairs: pa.RecordBatch
) -> Iterator[pa.RecordBatch]:
    positions = np.full((2, len(pairs)), -1)
    for mate_positions, sequences in zip(
        positions,
        (Letters.of(pairs["bases1"]), Letters.of(pairs["bases2"])),
        strict=True,
    ):
        starts, packed_kmers = pack_forward_kmers(
            sequences.codes(), sequences.offsets, PLACEMENT_KMER_SIZE
        )
        mate_positions[np.searchsorted(sequences.offsets, starts, "right") - 1] = (
            assembly.places_of(packed_kmers)
        )
    both_mapped = (positions >= 0).all(0)
    contig_indices, is_reverse, offsets = assembly.locate(positions[:, both_mapped])
    yield pa.record_batch(
        {
            "sample_id": pairs["sample_id"].filter(both_mapped),
            "contig_id": contig_ids.take(contig_indices[0]),
            "is_tail": ~is_reverse[0],
            "other_id": contig_ids.take(contig_indices[1]),
            "other_is_tail": ~is_reverse[1],
            "reach": (assembly.sizes[contig_indices] - offsets).sum(0),
            "size": assembly.sizes[contig_indices[0]],
        }
    )


def chain_contigs(contigs: DataFrame, joins: DataFrame) -> DataFrame:
    """Add ``scaffold_id``, ``place``, ``is_reverse`` and the columns of the preceding join to each contig.

    ``joins`` must be materialised. A chain takes its ID and orientation from the contig with the lowest ID, and a cycle
    is broken just before that contig. Each task traverses the joined ends of one assembly without loading sequences.
    """
    chains = (
        joins.select("sample_id", *END, *OTHER_END)
        .groupBy("sample_id")
        .applyInArrow(_walk_chains, _CHAIN_SCHEMA)
    )
    layout = add_columns(
        contigs.join(chains, "contig_id", "left"),
        scaffold_id="coalesce(scaffold_id, contig_id)",
        place="coalesce(place, 1)",
        is_reverse="coalesce(is_reverse, false)",
    )
    with_entry_end = add_columns(layout, is_tail="if(place > 1, is_reverse, NULL)")
    return with_entry_end.join(joins.drop("sample_id", *OTHER_END), END, "left").drop(
        "is_tail"
    )


def _walk_chains(joins: pa.Table) -> pa.Table:
    ends = (
        zip(*joins.select(columns).to_pydict().values(), strict=True)
        for columns in (END, OTHER_END)
    )
    adjacency = dict(zip(*ends, strict=True))
    rows = []
    visited = set()

    def traverse(start_id: int, from_tail: bool) -> Iterator[tuple[int, bool]]:
        """Yield each unvisited contig reachable from the given end, and whether it is entered at its tail."""
        entry_end = adjacency.get((start_id, from_tail))
        while entry_end and entry_end[0] not in visited:
            visited.add(entry_end[0])
            yield entry_end
            entry_end = adjacency.get((entry_end[0], not entry_end[1]))

    for root_id, _ in sorted(adjacency):
        if root_id not in visited:
            visited.add(root_id)
            successors = list(traverse(root_id, True))
            predecessors = [
                (contig_id, not is_tail)
                for contig_id, is_tail in traverse(root_id, False)
            ]
            chain = enumerate(
                [*reversed(predecessors), (root_id, False), *successors], 1
            )
            rows += [
                (contig_id, root_id, position, is_reverse)
                for position, (contig_id, is_reverse) in chain
            ]
    contig_ids, scaffold_ids, positions, reverse_flags = np.array(rows).T
    return pa.table(
        {
            "contig_id": contig_ids,
            "scaffold_id": scaffold_ids,
            "place": np.int32(positions),
            "is_reverse": reverse_flags > 0,
        }
    )


def chain_sequences(
    chained_contigs: DataFrame, between: str, overlap: str = "0"
) -> DataFrame:
    """Return the concatenated ``bases`` and number of ``contigs`` for each ``scaffold_id``.

    The SQL expressions ``between`` and ``overlap`` give the separator and the bases to trim from each contig's start.
    """
    trimmed_bases = f"substr(if(is_reverse, {reverse_complement('bases')}, bases), 1 + coalesce({overlap}, 0))"
    segments = add_columns(
        chained_contigs, text=f"concat(if(place > 1, {between}, ''), {trimmed_bases})"
    )
    concat_expr = (
        "array_join(sort_array(collect_list(struct(place, text))).text, '') AS bases"
    )
    return summarise(
        segments, ["sample_id", "scaffold_id"], "count(*) AS contigs", concat_expr
    )
