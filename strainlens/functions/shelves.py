"""K-mer classification steps that run within a single batch or bucket.

A shelf is the index shard for one database and bucket: its k-mers in ascending order, each with its taxon.
"""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from strainlens.functions.batches import flag_run_starts, append_columns
from strainlens.functions.letters import Letters, slice_batches
from strainlens.functions.packing import Kmers, split_by_minimizer

K, MINIMIZER = 31, 15


def cut_into_runs(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Split N-terminated ``bases`` into one row per run of consecutive k-mers that share a ``bucket``."""
    for batch in slice_batches(batches, "bases", 1 << 19):
        letters = Letters.of(batch["bases"])
        starts, stops, bucket_ids = split_by_minimizer(letters, K, MINIMIZER, buckets)
        rows = batch.drop_columns("bases").take(
            np.searchsorted(letters.offsets, starts, "right") - 1
        )
        yield append_columns(rows, bucket=bucket_ids, bases=letters.cut(starts, stops))


def build_shelf(runs: pa.Table) -> pa.Table:
    """Build the index shard for one ``db`` and ``bucket`` from k-mer runs with their ``contig`` and ``ancestors``.

    Lineages are ranked in preorder, so the lowest common ancestor (LCA) of any set is that of its first and last.
    """
    _, first_rows, run_to_taxon = np.unique(
        runs["tax_id"].to_numpy(), return_index=True, return_inverse=True
    )
    lineages = runs["ancestors"].take(first_rows).to_pylist()
    ranks = np.argsort(sorted(range(len(lineages)), key=lineages.__getitem__))[
        run_to_taxon
    ]
    lineages.sort()
    kmers, run_ids = _extract_kmers(runs["bases"].combine_chunks())
    contig_ids = (
        runs["contig"].combine_chunks().dictionary_encode().indices.take(run_ids)
    )
    grouped = pa.table(
        {"kmer": kmers, "rank": ranks[run_ids], "contig": contig_ids}
    ).group_by("kmer", use_threads=False)
    stats = grouped.aggregate(
        [("rank", "min"), ("rank", "max"), ("contig", "count_distinct")]
    ).sort_by("kmer")
    rank_pairs = (
        stats["rank_min"].to_numpy() * len(lineages) + stats["rank_max"].to_numpy()
    )
    unique_pairs, inverse = np.unique(rank_pairs, return_inverse=True)
    lca_ids = [
        _lowest_common_ancestor(
            *(lineages[rank] for rank in divmod(pair, len(lineages)))
        )
        for pair in unique_pairs
    ]
    tax_ids = pa.array(lca_ids, pa.int64()).take(inverse)
    shard = pa.table(
        {
            "kmers": stats["kmer"],
            "tax_ids": tax_ids,
            "sequences": stats["contig_count_distinct"],
        }
    ).drop_null()
    list_columns = [
        pa.ListArray.from_arrays([0, len(shard)], column.combine_chunks())
        for column in shard.columns
    ]
    return pa.table(
        [runs["db"][:1], runs["bucket"][:1], *list_columns],
        ["db", "bucket", *shard.column_names],
    )


def bundle_read_runs(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Aggregate each batch by sample and bucket into distinct ``runs``, their counts (``copies``) and ``pair_ids``.

    Runs are joined into one space-delimited string and ``pair_ids`` is flattened into one list. With a string and a
    list per run, offsets and headers would take nearly as many shuffle bytes as the bases.
    """
    for batch in filter(len, cut_into_runs(batches, buckets)):
        grouped = pa.table(batch).group_by(
            ["sample_id", "bucket", "bases"], use_threads=False
        )
        sorted_runs = grouped.aggregate([("pair_id", "list")]).sort_by(
            [("bucket", "ascending"), ("sample_id", "ascending")]
        )
        (runs,) = sorted_runs.combine_chunks().to_batches()
        offsets = np.append(
            np.flatnonzero(flag_run_starts(runs, ["sample_id", "bucket"])), len(runs)
        ).astype(np.int32)
        pair_ids = runs["pair_id_list"]
        yield append_columns(
            runs.select(["sample_id", "bucket"]).take(offsets[:-1]),
            runs=pc.binary_join(pa.ListArray.from_arrays(offsets, runs["bases"]), " "),
            copies=pa.ListArray.from_arrays(offsets, pc.list_value_length(pair_ids)),
            pair_ids=pa.ListArray.from_arrays(
                pair_ids.offsets.take(offsets), pair_ids.values
            ),
        )


def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Match streamed run bundles against the index. Rows must be sorted by bucket, with each bucket's shards first."""
    shards: list[tuple] = []
    for batch in filter(len, batches):
        for start, end in pairwise(
            [
                *np.flatnonzero(flag_run_starts(batch, ["bucket", "is_bundle"])),
                len(batch),
            ]
        ):
            rows = batch.slice(start, end - start)
            bucket = rows["bucket"][0].as_py()
            shards = [shard for shard in shards if shard[0] == bucket]
            if rows["is_bundle"][0].as_py():
                yield from _lookup_kmer_hits(
                    rows, {shard[1]: shard[2:] for shard in shards}
                )
            else:
                for db, kmers, tax_ids in zip(
                    *rows.select(["db", "kmers", "tax_ids"]).columns, strict=True
                ):
                    shards.append(
                        (bucket, db.as_py(), kmers.values.to_numpy(), tax_ids.values)
                    )


def _lookup_kmer_hits(
    bundles: pa.RecordBatch, shards: dict[str, tuple]
) -> Iterator[pa.RecordBatch]:
    runs = pc.split_pattern(bundles["runs"], " ")
    counts = bundles["copies"].flatten().to_numpy()
    pair_ids = pa.ListArray.from_arrays(
        np.append(0, np.cumsum(counts)), bundles["pair_ids"].flatten()
    )
    run_to_bundle = np.repeat(
        np.arange(len(bundles)), pc.list_value_length(runs).to_numpy()
    )
    kmers, run_ids = _extract_kmers(runs.flatten())
    for db, (db_kmers, tax_ids) in shards.items():
        positions = np.minimum(np.searchsorted(db_kmers, kmers), len(db_kmers) - 1)
        matched = np.flatnonzero(db_kmers[positions] == kmers)
        hits = pa.table(
            {
                "run": run_ids[matched],
                "tax_id": tax_ids.take(positions[matched]),
                "kmer": kmers[matched],
            }
        )
        for rows in (
            hits.group_by(["run", "tax_id"], use_threads=False)
            .aggregate([("kmer", "list")])
            .to_batches()
        ):
            yield pa.record_batch(
                {
                    "sample_id": bundles["sample_id"].take(
                        run_to_bundle[rows["run"].to_numpy()]
                    ),
                    "db": pa.repeat(db, len(rows)),
                    "tax_id": rows["tax_id"],
                    "pair_ids": pair_ids.take(rows["run"]),
                    "kmers": rows["kmer_list"],
                }
            )


def _extract_kmers(runs: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the packed k-mers of ``runs`` and the index of the run that each comes from."""
    letters = Letters.of(runs)
    kmers = Kmers.of(letters, K)
    return (
        kmers.exact().to_numpy(),
        np.searchsorted(letters.offsets, kmers.starts, "right") - 1,
    )


def _lowest_common_ancestor(lineage_a: list[int], lineage_b: list[int]) -> int | None:
    return next((taxon for taxon in reversed(lineage_a) if taxon in lineage_b), None)
