"""Mutable tables stored as partitioned Parquet, where a write reads and rewrites only the affected partitions.

The files always hold the current rows, so readers only need ``spark.read.parquet`` on the table directory.
Rewrites use Spark's dynamic partition overwrite, which writes all new partitions to a staging directory and then
commits them one by one. A table requires a single writer at a time and a file system with atomic directory renames.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from strainlens.functions.text import literal
from strainlens.functions.times import utc_date
from strainlens.sources import filesystem
from strainlens.sources.stored import create_empty_frame
from strainlens.workspace import checkpoint_with_aggregates

# Config key and default value for the number of buckets in a new table.
BUCKETS_SETTING = "spark.strainlens.tableBuckets"
_BUCKETS = 16


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table with ``schema`` at ``location``, partitioned by ``expression`` as ``<column>=<value>``."""

    spark: SparkSession
    location: str
    schema: str
    column: str
    column_type: str
    expression: str

    def read(self) -> DataFrame:
        """Return all rows, or an empty DataFrame if the table does not exist. Valid until the next merge."""
        return self._scan().drop(self.column)

    def merge(
        self, changes: DataFrame, merge_fn: Callable[[DataFrame, DataFrame], DataFrame]
    ) -> DataFrame:
        """Overwrite the affected partitions with ``merge_fn(existing, changes)`` and return them as written.

        An interrupted merge may leave only some partitions rewritten. ``merge_fn`` must therefore be idempotent,
        and it must not leave a partition empty.
        """
        changes, partition_values = self._prepare(changes)
        if partition_values:
            merged = merge_fn(self._partitions(partition_values), changes)
            self._writer(merged).option("partitionOverwriteMode", "dynamic").mode(
                "overwrite"
            ).save(self.location)
        return self._partitions(partition_values)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Upsert ``df``, replacing existing rows that match on ``keys`` and inserting the rest."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
        )

    def insert_new(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Append rows whose keys are not already in their partition, without modifying existing files."""
        df, partition_values = self._prepare(df)
        if partition_values:
            new_rows = df.join(
                self._partitions(partition_values), list(keys), "left_anti"
            )
            self._writer(new_rows).mode("append").save(self.location)

    def _prepare(self, changes: DataFrame) -> tuple[DataFrame, list]:
        """Checkpoint ``changes``, collect their partition values and recover partitions left in staging.

        The checkpoint is needed because the changes may be derived from this table.
        """
        checkpointed, (partition_values,) = checkpoint_with_aggregates(
            changes, f"collect_set({self.expression})"
        )
        for partition, staging_dir in self._stranded().items():
            filesystem.rename(
                self.spark, f"{staging_dir}/{partition}", f"{self.location}/{partition}"
            )
        return checkpointed, partition_values

    def _writer(self, df: DataFrame) -> DataFrameWriter:
        """Build a partitioned Parquet writer. AQE produces one file per partition, or several for a large one."""
        with_partition = df.selectExpr(
            *create_empty_frame(self.spark, self.schema).columns,
            f"{self.expression} AS {self.column}",
        )
        sorted_df = with_partition.hint("rebalance", self.column).sortWithinPartitions(
            self.column, with_partition.columns[0]
        )
        return sorted_df.write.format("parquet").partitionBy(self.column)

    def _partitions(self, values: list) -> DataFrame:
        """Read the given partitions without listing the files of any others."""
        existing_partitions = set(
            filesystem.glob_paths(self.spark, self.location, f"{self.column}=*")
        )
        return self._load(
            self.location,
            existing_partitions & {f"{self.column}={value}" for value in values},
        ).drop(self.column)

    def _scan(self) -> DataFrame:
        df = self._load(
            self.location,
            filesystem.glob_paths(self.spark, self.location, f"{self.column}=*"),
        )
        for partition, staging_dir in self._stranded().items():
            df = df.unionByName(self._load(staging_dir, [partition]))
        return df

    def _load(self, base_path: str, partitions: Sequence[str] | set[str]) -> DataFrame:
        schema = f"{self.schema}, {self.column} {self.column_type}"
        if not partitions:
            return create_empty_frame(self.spark, schema)
        return (
            self.spark.read.schema(schema)
            .option("basePath", base_path)
            .parquet(*(f"{base_path}/{p}" for p in partitions))
        )

    def _stranded(self) -> dict[str, str]:
        """Map each partition that exists only in staging after an interrupted commit to its staging directory."""
        staged_paths = filesystem.glob_paths(
            self.spark, self.location, f".spark-staging-*/{self.column}=*"
        )
        return {
            partition: f"{self.location}/{staging_dir}"
            for staging_dir, partition in (path.split("/") for path in staged_paths)
            if not filesystem.exists(self.spark, f"{self.location}/{partition}")
        }


@dataclass(frozen=True)
class BucketedTable(PartitionedTable):
    """A table hash-partitioned on a string ``key`` into ``buckets=<count>/bucket=<number>`` directories."""

    key: str
    buckets: int

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, schema: str, key: str
    ) -> "BucketedTable":
        """Open a table using its existing bucket count, falling back to ``BUCKETS_SETTING`` for a new table."""
        existing_counts = [
            name.partition("=")[2]
            for name in filesystem.glob_paths(spark, location, "buckets=*")
        ]
        buckets = int(
            existing_counts[0]
            if existing_counts
            else spark.conf.get(BUCKETS_SETTING, str(_BUCKETS))
        )
        return cls(
            spark,
            f"{location}/buckets={buckets}",
            schema,
            "bucket",
            "int",
            _bucket_expr(key, buckets),
            key,
            buckets,
        )

    def look_up(self, key: str) -> DataFrame:
        """Return the rows matching ``key``, scanning only its bucket."""
        bucket_df = self._scan().filter(
            F.col(self.column) == F.expr(_bucket_expr(literal(key), self.buckets))
        )
        return bucket_df.filter(f"{self.key} = {literal(key)}").drop(self.column)


def _bucket_expr(key: str, buckets: int) -> str:
    return f"int(pmod(xxhash64({key}), {buckets}))"


def monthly_table(
    spark: SparkSession, location: str, schema: str, timestamp_col: str
) -> PartitionedTable:
    """Return a table partitioned by the UTC month of ``timestamp_col``."""
    return PartitionedTable(
        spark,
        location,
        schema,
        "month",
        "date",
        f"trunc({utc_date(timestamp_col)}, 'MONTH')",
    )
