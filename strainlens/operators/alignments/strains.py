"""Link samples whose substitution sets have a Jaccard similarity of at least 0.5, and cluster them by these links.

The result is exact, but sample pairs are never materialised as rows, even if one strain dominates the data:

1. Samples that differ only in private substitutions are grouped into one genotype.
2. Genotypes are sorted so that similar ones are adjacent, then split into fixed-size blocks. Outbreak genotypes
   are close enough to one pivot to form a clique, whose blocks are never paired with each other.
3. Other block pairs are prefix-filtered: they are compared only if they share one of their members' rarest
   substitutions, as any two linked genotypes must.
4. An overlap bound from one representative per block often proves that all pairs between two blocks are linked.
5. Remaining block pairs are compared by matrix multiplication, giving a link count and one edge per genotype.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.batches import presence_matrix
from strainlens.functions.numbers import array_sum
from strainlens.operators.components import component_roots
from strainlens.operators.ordering import add_row_numbers
from strainlens.operators.relational import (
    add_columns,
    prepare_lookup,
    summarise,
    union_all,
)
from strainlens.workspace import checkpointed, repartition_by_keys

_ALLELE_KEY = ["contig", "pos", "alt"]
_ALLELES_PER_PRODUCT = 1 << 14


def cluster_strains(substitutions: DataFrame, block_size: int = 256) -> DataFrame:
    """Return each sample's substitution count, link count, cluster ID and cluster size."""
    samples = checkpointed(
        _allele_sets(checkpointed(substitutions.select("sample_id", *_ALLELE_KEY)))
    )
    clustered = checkpointed(
        _cluster_genotypes(_group_by_genotype(samples, block_size))
    )
    cluster_sizes = summarise(clustered, ["cluster_id"], "sum(members) AS cluster_size")
    # Even samples with the same genotype are unlinked if most of their substitutions are private.
    return samples.join(
        clustered.join(cluster_sizes, "cluster_id"), "genotype"
    ).selectExpr(
        "sample_id",
        "alleles AS substitutions",
        "links",
        "if(links > 0, cluster_id, sample_id) AS cluster_id",
        "if(links > 0, cluster_size, 1) AS cluster_size",
    )


def _allele_sets(substitutions: DataFrame) -> DataFrame:
    """Return each sample's allele count and its ``shared`` alleles, rarest first. Genome size bounds both."""
    carrier_counts = summarise(substitutions, _ALLELE_KEY, "count(*) AS carriers")
    carrier_counts = prepare_lookup(
        add_columns(carrier_counts, allele="monotonically_increasing_id()")
    )
    allele_sets = summarise(
        substitutions.join(carrier_counts, _ALLELE_KEY),
        ["sample_id"],
        "count(*) AS alleles",
        "sort_array(collect_list(struct(carriers, allele)) FILTER (WHERE carriers > 1)).allele AS shared",
    )
    return add_columns(
        allele_sets, genotype="sha2(concat(alleles, string(shared)), 256)"
    )


def _group_by_genotype(samples: DataFrame, block_size: int) -> DataFrame:
    """Return one row per genotype with its graph ``node`` (the lowest sample ID), ``clique`` and ``block``.

    The overlap of two genotypes is at least their pivot's allele count minus the pivot alleles each one lacks.
    Genotypes that use at most half of the difference allowed for a link therefore form a clique.
    """
    genotypes = summarise(
        samples,
        ["genotype"],
        "min(sample_id) AS node",
        "count(*) AS members",
        "any_value(alleles) AS alleles",
        "any_value(shared) AS shared",
    )
    with_min_hash = add_columns(
        genotypes, min_hash="array_min(transform(shared, allele -> xxhash64(allele)))"
    )
    pivots = summarise(
        with_min_hash,
        ["min_hash"],
        "min_by(shared, node) AS pivot",
        "count(*) AS alike",
    )
    pivots = prepare_lookup(pivots.filter(f"alike > {block_size}").drop("alike"))
    clique_expr = "if(6 * size(array_except(pivot, shared)) + 2 * alleles <= 3 * size(pivot), min_hash, NULL)"
    with_clique = add_columns(
        with_min_hash.join(pivots, "min_hash", "left"), clique=clique_expr
    ).drop("pivot")
    numbered = add_row_numbers(
        with_clique, [], ["min_hash", "clique", "node"], "number"
    )
    return add_columns(numbered, block=f"(number - 1) DIV {block_size}")


def _cluster_genotypes(genotypes: DataFrame) -> DataFrame:
    partial_links = checkpointed(_compute_partial_links(genotypes))
    link_counts = summarise(partial_links, ["node"], "sum(links) AS links")
    roots = component_roots(partial_links.select("node", "root"))
    joined = genotypes.join(link_counts, "node", "left").join(roots, "node", "left")
    return joined.selectExpr(
        "genotype",
        "members",
        "coalesce(links, 0) AS links",
        "coalesce(root, node) AS cluster_id",
    )


def _compute_partial_links(genotypes: DataFrame) -> DataFrame:
    """Return edges from ``node`` to ``root``, each with a partial count of the node's ``links``."""
    # A link requires half of a genotype's alleles, so it must include one from any subset that omits fewer than half.
    linkable = add_columns(
        genotypes, spare="int(size(shared) - ceil(alleles / 2))"
    ).filter("spare >= 0")
    genotype_list_expr = (
        "sort_array(collect_list(struct(node, members, alleles, shared))) AS listed"
    )
    block_clique_expr = "if(count(clique) = count(*) AND min(clique) = max(clique), min(clique), NULL) AS clique"
    blocks = checkpointed(
        summarise(linkable, ["block"], genotype_list_expr, block_clique_expr)
    )
    linkable, blocks = linkable.drop("clique").join(
        blocks.drop("listed"), "block"
    ), blocks.drop("clique")
    pairs = checkpointed(_settled(candidate_block_pairs(linkable), blocks))
    unresolved = pairs.filter("NOT all_linked").select("low", "high")
    unresolved = unresolved.join(blocks.toDF("low", "ours"), "low").join(
        blocks.toDF("high", "theirs"), "high"
    )
    computed_links = repartition_by_keys(unresolved, "low", "high").mapInArrow(
        _compare_blocks, "node string, root string, links bigint"
    )
    fully_linked = pairs.filter("all_linked")
    block_links = fully_linked.selectExpr(
        "stack(2, low, b.node, b.members, high, a.node, a.members) AS (block, root, links)"
    )
    node_links = linkable.join(
        summarise(block_links, ["block"], "min(root) AS root", "sum(links) AS links"),
        "block",
    )
    cliques = summarise(
        linkable, ["clique"], "min(node) AS root", "sum(members) - 1 AS links"
    )
    inferred_links = (
        df.select("node", "root", "links")
        for df in (node_links, linkable.join(cliques, "clique"))
    )
    return union_all([computed_links, *inferred_links]).union(
        fully_linked.selectExpr("a.node", "b.node", "0L")
    )


def candidate_block_pairs(genotypes: DataFrame) -> DataFrame:
    """Return the block pairs (``low``, ``high``) that pass the prefix filter. A clique's blocks join as one unit."""
    units = add_columns(
        genotypes, unit="struct(clique, if(clique IS NULL, block, NULL) AS block)"
    )
    prefixes = units.selectExpr(
        "unit", "explode(slice(shared, 1, spare + 1)) AS allele"
    ).distinct()
    unit_pairs = prefixes.toDF("ours", "allele").join(
        prefixes.toDF("theirs", "allele"), "allele"
    )
    unit_pairs = (
        unit_pairs.filter("ours < theirs OR (ours = theirs AND ours.clique IS NULL)")
        .drop("allele")
        .distinct()
    )
    blocks = units.select("unit", "block").distinct()
    pairs = unit_pairs.join(blocks.toDF("ours", "one"), "ours").join(
        blocks.toDF("theirs", "other"), "theirs"
    )
    return pairs.selectExpr("least(one, other) AS low", "greatest(one, other) AS high")


def _settled(pairs: DataFrame, blocks: DataFrame) -> DataFrame:
    """Flag block pairs as ``all_linked`` when a lower bound on overlap proves that all their members are linked.

    The bound is the overlap of the blocks' first members minus, per block, the most alleles a member lacks from its first.
    """
    summaries = blocks.selectExpr(
        "block",
        "listed[0].shared",
        f"""struct(listed[0].node, {array_sum("listed", "item.members")} AS members, array_max(listed.alleles) AS most,
                   array_max(transform(listed, g -> size(array_except(listed[0].shared, g.shared)))) AS lost)""",
    )
    joined = pairs.join(summaries.toDF("low", "ours", "a"), "low").join(
        summaries.toDF("high", "theirs", "b"), "high"
    )
    min_overlap = "size(array_intersect(ours, theirs)) - a.lost - b.lost"
    return add_columns(
        joined, all_linked=f"low < high AND 3 * ({min_overlap}) >= a.most + b.most"
    ).drop("ours", "theirs")


def _compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            left = batch["ours"][row].values
            right = batch["theirs"][row].values
            adjacency = _jaccard_link_matrix(left, right)
            left_links = adjacency @ right.field("members").to_numpy()
            right_links = left.field("members").to_numpy() @ adjacency
            if batch["low"][row] == batch["high"][row]:
                left_links = left_links - adjacency.diagonal()
                right_links = 0 * right_links
            nodes = pa.concat_arrays([left.field("node"), right.field("node")])
            links = np.concatenate([left_links, right_links])
            yield pa.record_batch(
                {
                    "node": nodes,
                    "root": nodes.take(_label_bipartite_components(adjacency)),
                    "links": links,
                }
            )


def _jaccard_link_matrix(left: pa.StructArray, right: pa.StructArray) -> np.ndarray:
    """Return a boolean matrix marking the genotype pairs with a Jaccard similarity of at least 0.5."""
    left_sets = left.field("shared")
    right_sets = right.field("shared")
    common_alleles = np.intersect1d(
        left_sets.flatten().to_numpy(), right_sets.flatten().to_numpy()
    )
    overlap = np.zeros((len(left), len(right)))
    for start in range(0, len(common_alleles), _ALLELES_PER_PRODUCT):
        alleles = common_alleles[start : start + _ALLELES_PER_PRODUCT]
        overlap += (
            presence_matrix(left_sets, alleles) @ presence_matrix(right_sets, alleles).T
        )
    return (
        3 * overlap
        >= left.field("alleles").to_numpy()[:, None] + right.field("alleles").to_numpy()
    )


def _label_bipartite_components(adjacency: np.ndarray) -> np.ndarray:
    """Label each node with the lowest index in its connected component, indexing rows first and then columns."""
    rows, columns = np.nonzero(adjacency)
    columns = columns + len(adjacency)
    labels = np.arange(sum(adjacency.shape))
    while (labels[rows] != labels[columns]).any():
        np.minimum.at(labels, columns, labels[rows])
        np.minimum.at(labels, rows, labels[columns])
        labels = labels[labels]
    return labels
