"""Co-occurrence of marker-gene species across samples.

Counts are the product of the transposed sample-by-taxon presence matrix with the original. The multiplication is
tiled within each task, so a sample produces one row per tile pair rather than per taxon pair, and only partial
sums are shuffled. Taxa are indexed by descending frequency so that the most common ones share a tile.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions.batches import presence_matrix, flag_run_starts
from strainlens.operators.ordering import add_row_numbers
from strainlens.operators.relational import prepare_lookup, summarise
from strainlens.workspace import checkpoint_with_aggregates


def find_cooccurring_taxa(
    profiles: DataFrame,
    min_reads: int = 10,
    min_samples: int = 2,
    tile_width: int = 512,
) -> DataFrame:
    """Return taxon pairs that co-occur in at least ``min_samples`` samples, with their Jaccard index and lift.

    A taxon counts as present in a sample if it has at least ``min_reads`` reads.
    """
    sample_taxa = profiles.selectExpr(
        "sample_id", f"filter(taxa_16s, t -> t.reads >= {min_reads}).taxon AS taxa"
    )
    sample_taxa, (cohort_size,) = checkpoint_with_aggregates(
        sample_taxa, "count_if(size(taxa) > 0)"
    )
    occurrences = sample_taxa.selectExpr("sample_id", "explode(taxa) AS taxon")
    frequent_taxa = summarise(occurrences, ["taxon"], "count(*) AS samples").filter(
        f"samples >= {min_samples}"
    )
    taxa = prepare_lookup(
        add_row_numbers(frequent_taxa, [], [F.desc("samples"), "taxon"], "number")
    )
    counts = _count_taxon_pairs(occurrences.join(taxa, "taxon"), tile_width).filter(
        f"together >= {min_samples}"
    )
    for side in ("low", "high"):
        counts = counts.join(
            taxa.selectExpr(
                f"number AS {side}", f"struct(taxon, samples) AS {side}_taxon"
            ),
            side,
        )
    pairs = counts.selectExpr(
        "together",
        "least(low_taxon, high_taxon) AS a",
        "greatest(low_taxon, high_taxon) AS b",
    )
    return pairs.selectExpr(
        "a.taxon AS taxon_a",
        "b.taxon AS taxon_b",
        "together",
        "a.samples AS samples_a",
        "b.samples AS samples_b",
        "together / (a.samples + b.samples - together) AS jaccard",
        f"double(together) * {cohort_size} / (double(a.samples) * b.samples) AS lift",
    )


def _count_taxon_pairs(occurrences: DataFrame, tile_width: int) -> DataFrame:
    tiles = summarise(
        occurrences,
        ["sample_id", f"number DIV {tile_width} AS tile"],
        "collect_list(number) AS numbers",
    )
    samples = summarise(
        tiles,
        ["sample_id"],
        "sort_array(collect_list(struct(tile, numbers))) AS strips",
    )
    tile_pairs = (
        samples.selectExpr("strips", "posexplode(strips) AS (before, low)")
        .selectExpr("low", "explode(slice(strips, before + 1, size(strips))) AS high")
        .selectExpr(
            "low.tile AS low_tile",
            "high.tile AS high_tile",
            "low.numbers AS low",
            "high.numbers AS high",
        )
        .sortWithinPartitions("low_tile", "high_tile")
    )
    partial_counts = tile_pairs.mapInArrow(
        _multiply_tiles, "low bigint, high bigint, together bigint"
    )
    return summarise(partial_counts, ["low", "high"], "sum(together) AS together")


def _multiply_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        starts = np.flatnonzero(flag_run_starts(batch, ["low_tile", "high_tile"]))
        for start, size in zip(starts, np.diff(starts, append=len(batch)), strict=True):
            block = batch.slice(start, size)
            low_ids, high_ids = (
                np.unique(block[side].flatten().to_numpy()) for side in ("low", "high")
            )
            left = presence_matrix(block["low"], low_ids)
            right = presence_matrix(block["high"], high_ids)
            product = (left.T @ right).astype(np.int64) * (low_ids[:, None] < high_ids)
            rows, columns = np.nonzero(product)
            yield pa.record_batch(
                {
                    "low": low_ids[rows],
                    "high": high_ids[columns],
                    "together": product[rows, columns],
                }
            )
