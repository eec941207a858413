"""Shared support for running streaming jobs, backfilling them from a table and maintaining running totals."""

from abc import ABC, abstractmethod
from collections.abc import Callable
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from strainlens.operators.relational import add_columns
from strainlens.sources.partitioned import BucketedTable

_MAX_TIMESTAMP = 2**63 - 1


class StreamJob(ABC):
    """Base class for jobs that read a stream with the declared ``schema`` and write each micro-batch to tables."""

    schema: str
    time_column: str

    def __init__(
        self, spark: SparkSession, arrival_folder: str, output_folder: str
    ) -> None:
        self.spark = spark
        self.arrival_folder = arrival_folder
        self.output_folder = output_folder

    @abstractmethod
    def prepare(self, stream_df: DataFrame) -> DataFrame:
        """Apply the streaming transformations, which may be stateful."""

    @abstractmethod
    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write one prepared micro-batch to the output tables. A stateful batch must be evaluated exactly once."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    def start(self, **trigger: object) -> StreamingQuery:
        """Start the query from its checkpoint, with a trigger such as ``processingTime="1 minute"``."""
        stream_df = self.spark.readStream.schema(self.schema).parquet(
            self.arrival_folder
        )
        return (
            self.prepare(stream_df)
            .writeStream.option("checkpointLocation", f"{self.output_folder}/progress")
            .foreachBatch(self.absorb)
            .trigger(**trigger)
            .start()
        )

    def catch_up(self) -> None:
        """Process all available input, then stop."""
        self.start(availableNow=True).awaitTermination()

    def finish(self) -> None:
        """Signal the end of input. This is a no-op unless the job buffers rows."""

    def replay(self, df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Backfill from ``df`` in event-time order, in batches of roughly equal size, and return the result."""
        time_expr = f"unix_micros({self.time_column})"
        boundaries = df.selectExpr(f"{time_expr} AS time").approxQuantile(
            "time", [n / num_batches for n in range(1, num_batches)], 0.01
        )
        for lower, upper in pairwise(
            [-_MAX_TIMESTAMP, *sorted(set(map(int, boundaries))), _MAX_TIMESTAMP]
        ):
            df.filter(
                f"{time_expr} > {lower} AND {time_expr} <= {upper}"
            ).write.parquet(self.arrival_folder, mode="append")
            self.catch_up()
        self.finish()
        return self.result()


class RunningTotals:
    """An aggregate table with one row per ``key``, updated incrementally from each batch using ``combine``.

    Each row records the last batch applied to it, so a replayed batch is not counted twice.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        key: str,
        combine: Callable[[DataFrame], DataFrame],
    ) -> None:
        self._table = BucketedTable.at(
            spark, location, f"{schema}, batch_no bigint", key
        )
        self._combine = combine

    def read(self) -> DataFrame:
        """Return the current totals."""
        return self._table.read().drop("batch_no")

    def add(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge a batch into the totals, skipping keys it has already been applied to."""
        key = self._table.key

        def merge_totals(existing: DataFrame, updates: DataFrame) -> DataFrame:
            unapplied = updates.join(
                existing.filter(f"batch_no = {batch_id}"), key, "left_anti"
            )
            totals = self._combine(
                existing.join(updates, key, "left_semi")
                .drop("batch_no")
                .unionByName(unapplied)
            )
            return existing.join(updates, key, "left_anti").unionByName(
                add_columns(totals, batch_no=f"{batch_id}L")
            )

        self._table.merge(batch_df, merge_totals)
