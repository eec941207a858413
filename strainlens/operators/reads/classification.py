"""Classify read pairs by exact k-mer matching and aggregate the results into taxon reports.

Databases and reads are both bucketed by k-mer minimizer. Adjacent k-mers usually share a minimizer, so reads are
shuffled as runs of bases, deduplicated within each batch, rather than as one row per k-mer.
The lookup uses no broadcast, so the query plan is the same for any database size.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from math import ceil

from pyspark.sql import DataFrame

from strainlens.conventions import MARKER_DATABASE
from strainlens.functions import shelves
from strainlens.functions.numbers import percent, array_sum
from strainlens.functions.shelves import K
from strainlens.functions.text import sql_literals
from strainlens.operators.reads.taxonomy import common_ancestor_expr, build_lineages
from strainlens.operators.relational import (
    add_columns,
    add_columns_without_inlining,
    prepare_lookup,
    disable_broadcast,
    summarise,
    union_all,
)
from strainlens.operators.sequences import tiles
from strainlens.workspace import checkpointed, repartition_by_keys, get_partition_count

MIN_HITS = 2

_GENOME_TILE, _LOAD_SAMPLE = 1 << 16, 0.02
_INDEX_BUCKETS_SCHEMA = "db string, bucket bigint, kmers array<bigint>, tax_ids array<bigint>, sequences array<bigint>"
_READ_BUCKETS_SCHEMA = "sample_id string, bucket bigint, runs string, copies array<int>, pair_ids array<bigint>"
_HITS_SCHEMA = "sample_id string, db string, tax_id bigint, pair_ids array<bigint>, kmers array<bigint>"


@dataclass(frozen=True)
class Databases:
    """A bucketed k-mer index of all databases (``shelves``), its number of ``buckets``, and the ``taxonomy``."""

    shelves: DataFrame
    buckets: int
    taxonomy: DataFrame

    @classmethod
    def build(
        cls, genomes: DataFrame, taxa: DataFrame, bases_per_bucket: int = 1 << 20
    ) -> "Databases":
        """Index the reference sequences, using at least two buckets per task."""
        taxonomy = build_lineages(taxa)
        total_bases = genomes.selectExpr(
            "coalesce(sum(octet_length(bases)), 0)"
        ).first()[0]
        num_buckets = max(
            ceil(total_bases / bases_per_bucket),
            2 * get_partition_count(genomes.sparkSession),
        )
        sequences = genomes.join(taxonomy, "tax_id").select(
            "db", "contig", "tax_id", "ancestors", "bases"
        )
        tiled = add_columns(
            repartition_by_keys(
                tiles(sequences, _GENOME_TILE, K - 1), "contig", "tile"
            ),
            bases="bases || 'N'",
        )
        runs = tiled.drop("tile").mapInArrow(
            partial(shelves.cut_into_runs, buckets=num_buckets),
            "db string, contig string, tax_id bigint, ancestors array<bigint>, bucket bigint, bases string",
        )
        index_buckets = (
            repartition_by_keys(runs, "db", "bucket")
            .groupBy("db", "bucket")
            .applyInArrow(shelves.build_shelf, _INDEX_BUCKETS_SCHEMA)
        )
        return cls(
            checkpointed(index_buckets.filter("size(kmers) > 0")), num_buckets, taxonomy
        )

    @property
    def index(self) -> DataFrame:
        """One row per database and packed ``kmer``: how many ``sequences`` contain it and their lowest common ancestor."""
        entries_expr = (
            "inline(arrays_zip(kmers, tax_ids, sequences)) AS (kmer, tax_id, sequences)"
        )
        return self.shelves.selectExpr("db", entries_expr)

    def search(self, read_pairs: DataFrame, dbs: Sequence[str]) -> DataFrame:
        """Find k-mer hits in ``dbs``. A row's ``kmers`` belong to one taxon and all occur in each of its ``pair_ids``.

        Reads are streamed against their bucket's index. A skewed bucket with more than one task's share of reads, e.g.
        from many duplicates, is salted: its index rows are replicated to each ``lane`` and its reads split across them.
        """
        reads = read_pairs.selectExpr(
            "sample_id", "pair_id", "concat_ws('N', bases1, bases2, 'N') AS bases"
        )
        read_buckets = self._bundles(reads)
        salt_count_expr = self._lane_counts(reads)
        index_buckets = self.shelves.filter(f"db IN ({sql_literals(dbs)})").drop(
            "sequences"
        )
        combined = union_all(
            [
                add_columns(
                    index_buckets,
                    lane=f"explode(sequence(0L, {salt_count_expr} - 1))",
                    is_bundle="false",
                ),
                add_columns(
                    read_buckets,
                    lane=f"pmod(xxhash64(pair_ids[0]), {salt_count_expr})",
                    is_bundle="true",
                ),
            ]
        )
        sorted_rows = repartition_by_keys(
            combined, "bucket", "lane"
        ).sortWithinPartitions("bucket", "is_bundle")
        return sorted_rows.mapInArrow(shelves.look_up, _HITS_SCHEMA)

    def _bundles(self, reads: DataFrame) -> DataFrame:
        return reads.mapInArrow(
            partial(shelves.bundle_read_runs, buckets=self.buckets),
            _READ_BUCKETS_SCHEMA,
        )

    def _lane_counts(self, reads: DataFrame) -> str:
        """Return a SQL expression for each bucket's salt count, estimated from a sample of the reads.

        Fewer than ``num_slots`` buckets get more than one salt value.
        """
        # Unlike ``sample``, a filter is pushed down to the scan, past any upstream shuffle or join.
        sampled = reads.filter(
            f"pmod(xxhash64(pair_id), {round(1 / _LOAD_SAMPLE)}) = 0"
        )
        num_slots = 2 * get_partition_count(reads.sparkSession)
        sampled_buckets = self._bundles(sampled)
        loads = summarise(sampled_buckets, ["bucket"], "sum(size(pair_ids)) AS load")
        skewed = loads.selectExpr(
            "bucket", f"ceil({num_slots} * load / sum(load) OVER ()) AS lanes"
        ).filter("lanes > 1")
        cases = "".join(
            f" WHEN {bucket} THEN {salt_count}"
            for bucket, salt_count in skewed.collect()
        )
        return f"CASE bucket{cases} ELSE 1 END" if cases else "1"


def assign_taxa(hits: DataFrame, databases: Databases) -> DataFrame:
    """Return the number of ``hits`` and the assigned ``tax_id`` for each pair and database with at least one hit.

    A taxon's score is the sum of the hits on it and its ancestors. The highest-scoring taxon is assigned, with ties
    resolved to the lowest common ancestor.
    """
    per_run = hits.selectExpr(
        "explode(pair_ids) AS pair_id",
        "sample_id",
        "db",
        "tax_id",
        "size(kmers) AS hits",
    )
    per_taxon = summarise(
        per_run, ["pair_id", "sample_id", "db", "tax_id"], "sum(hits) AS hits"
    )
    per_pair = summarise(
        repartition_by_keys(
            per_taxon.join(databases.taxonomy.select("tax_id", "ancestors"), "tax_id"),
            "pair_id",
        ),
        ["pair_id", "sample_id", "db"],
        "int(sum(hits)) AS hits",
        "collect_list(struct(tax_id, hits, ancestors)) AS taxa",
    )
    score_expr = array_sum(
        "taxa", "if(array_contains(t.ancestors, item.tax_id), item.hits, 0)"
    )
    scored = add_columns(per_pair, scores=f"transform(taxa, t -> {score_expr})")
    top_scoring = add_columns(
        scored, best="filter(taxa, (t, i) -> scores[i] = array_max(scores)).ancestors"
    )
    lca_expr = common_ancestor_expr("array_min(best)", "array_max(best)")
    return add_columns_without_inlining(
        top_scoring, tax_id=f"if(hits >= {MIN_HITS}, {lca_expr}, NULL)"
    ).drop("taxa", "scores", "best")


def classify(
    read_pairs: DataFrame, databases: Databases, dbs: Sequence[str]
) -> DataFrame:
    """Classify pairs with ``assign_taxa``, returning a row for every pair and database, even those with no hits."""
    pair_dbs = read_pairs.selectExpr(
        "pair_id", f"explode(array({sql_literals(dbs)})) AS db", "sample_id"
    )
    assignments = disable_broadcast(
        assign_taxa(databases.search(read_pairs, dbs), databases).drop("sample_id")
    )
    return add_columns(
        pair_dbs.join(assignments, ["pair_id", "db"], "left"), hits="coalesce(hits, 0)"
    )


def filter_marker_gene_pairs(read_pairs: DataFrame, hits: DataFrame) -> DataFrame:
    """Return the read pairs with at least one hit in the marker gene database."""
    pair_ids = hits.filter(f"db = '{MARKER_DATABASE}'").selectExpr(
        "explode(pair_ids) AS pair_id"
    )
    return read_pairs.join(prepare_lookup(pair_ids.distinct()), "pair_id", "left_semi")


def _aggregate_clade_evidence(hits: DataFrame, databases: Databases) -> DataFrame:
    """Count hits and estimate distinct k-mers per clade. Both are additive because each k-mer maps to one taxon."""
    taxon_keys = ["sample_id", "db", "tax_id"]
    per_taxon = summarise(
        hits.selectExpr(
            *taxon_keys, "size(pair_ids) AS copies", "explode(kmers) AS kmer"
        ),
        taxon_keys,
        "sum(copies) AS total",
        "least(hll_sketch_estimate(hll_sketch_agg(kmer, 13)), count(*)) AS different",
    )
    return summarise(
        add_columns(
            per_taxon.join(databases.taxonomy, "tax_id"), tax_id="explode(ancestors)"
        ),
        taxon_keys,
        "sum(total) AS taxon_minimizers",
        "sum(different) AS est_taxon_minimizers",
    )


def build_taxon_reports(
    read_pairs: DataFrame, hits: DataFrame, databases: Databases, dbs: Sequence[str]
) -> DataFrame:
    """Build numbered report lines for each sample and database from materialised ``hits``.

    Unclassified pairs come first, then taxa in depth-first order with larger clades first. Pairs are counted
    per taxon before the rollup, so window partition sizes are bounded by the size of the taxonomy.
    """
    report_keys = "sample_id, db"
    assigned = assign_taxa(hits, databases).filter("tax_id IS NOT NULL")
    sample_totals = summarise(read_pairs, ["sample_id"], "count(*) AS all_pairs")
    counts = union_all(
        [
            summarise(assigned, ["sample_id", "db", "tax_id"], "count(*) AS pairs"),
            sample_totals.selectExpr("*", f"explode(array({sql_literals(dbs)})) AS db"),
        ]
    )
    counts = add_columns(
        repartition_by_keys(counts, "sample_id", "db"),
        pairs=f"coalesce(pairs, all_pairs - sum(coalesce(pairs, 0)) OVER (PARTITION BY {report_keys}))",
        all_pairs=f"max(all_pairs) OVER (PARTITION BY {report_keys})",
    ).filter("pairs > 0")
    nodes = counts.join(
        databases.taxonomy.select("tax_id", "ancestors"), "tax_id", "left"
    ).selectExpr(
        "sample_id",
        "db",
        "all_pairs",
        "pairs",
        "tax_id AS leaf_id",
        "posexplode_outer(ancestors) AS (depth, tax_id)",
    )
    nodes = add_columns(
        nodes, clade_fragment=f"sum(pairs) OVER (PARTITION BY {report_keys}, tax_id)"
    )
    lineage_window = f"OVER (PARTITION BY {report_keys}, leaf_id ORDER BY depth)"
    nodes = add_columns(
        nodes, route=f"collect_list(struct(-clade_fragment, tax_id)) {lineage_window}"
    )
    clades = summarise(
        nodes,
        ["sample_id", "db", "all_pairs", "tax_id", "depth", "clade_fragment", "route"],
        "sum(if(tax_id <=> leaf_id, pairs, 0)) AS taxon_fragment",
    )
    lines = add_columns(
        clades,
        line_no=f"row_number() OVER (PARTITION BY {report_keys} ORDER BY tax_id IS NOT NULL, route)",
    )
    lines = lines.join(
        _aggregate_clade_evidence(hits, databases),
        ["sample_id", "db", "tax_id"],
        "left",
    )
    return lines.join(databases.taxonomy, "tax_id", "left").selectExpr(
        "sample_id",
        "db",
        "coalesce(rank_code, 'U') AS rank_code",
        "coalesce(tax_id, 0) AS tax_id",
        "coalesce(name, 'unclassified') AS name",
        "clade_fragment",
        "taxon_fragment",
        f"{percent('clade_fragment', 'all_pairs')} AS percentage",
        "coalesce(depth, 0) AS depth",
        "line_no",
        "coalesce(taxon_minimizers, 0) AS taxon_minimizers",
        "coalesce(est_taxon_minimizers, 0) AS est_taxon_minimizers",
    )
