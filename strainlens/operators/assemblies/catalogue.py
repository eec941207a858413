"""Search contigs against a gene catalogue of any size without shuffling them."""

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from strainlens.functions.letters import slice_batches
from strainlens.operators.lanes import BatchTransform
from strainlens.operators.relational import total_bytes_expr, union_all
from strainlens.sources.stored import create_empty_frame
from strainlens.workspace import checkpoint_with_aggregates

# Config key and default for the number of catalogue bytes to broadcast and search at a time.
PAGE_SETTING = "spark.strainlens.cataloguePageBytes"
_PAGE_BYTES = 2 << 20

_SLICE_LETTERS = 1 << 16


def search_catalogue(
    contigs: DataFrame,
    catalogue: DataFrame,
    make_transform: Callable[[pa.RecordBatch], BatchTransform],
    schema: str,
) -> DataFrame:
    """Build a transform per catalogue page with ``make_transform`` and apply it to all contigs.

    The catalogue is hash-partitioned into as many pages as its size requires. Each page is broadcast and costs
    one scan of the contigs, which are never shuffled.
    """
    spark, (entries, (total_bytes,)) = contigs.sparkSession, checkpoint_with_aggregates(
        catalogue, total_bytes_expr(catalogue)
    )
    num_pages = -(-total_bytes // int(spark.conf.get(PAGE_SETTING, str(_PAGE_BYTES))))

    def search_page(page: pa.RecordBatch) -> DataFrame:
        broadcast_page = spark.sparkContext.broadcast(page)

        def search_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            transform = None
            for batch in slice_batches(batches, "bases", _SLICE_LETTERS):
                transform = transform or make_transform(broadcast_page.value)
                yield from transform(batch)

        return contigs.mapInArrow(search_partition, schema)

    tables = (
        entries.filter(f"pmod(xxhash64(*), {num_pages}) = {page}")
        .toArrow()
        .combine_chunks()
        for page in range(num_pages)
    )
    return union_all(
        [
            create_empty_frame(spark, schema),
            *(search_page(table.to_batches()[0]) for table in tables if len(table)),
        ]
    )
