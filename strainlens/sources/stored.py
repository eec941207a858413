"""Write-once table storage, where each write is a plain Spark write to a new folder.

Appending adds a ``batch=`` folder, and replacing adds a higher ``version=`` folder. A folder is committed once Spark
writes its ``_SUCCESS`` marker, so partial writes are never read and nothing is ever overwritten.
"""

import uuid
from collections.abc import Mapping
from dataclasses import dataclass, field
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from strainlens.sources import filesystem
from strainlens.workspace import run_concurrently

FORMATS = ("parquet", "csv", "text")

_SUCCESS_MARKER_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "true"}


def new_batch_id() -> str:
    """Generate a unique batch ID that sorts chronologically."""
    return f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def create_empty_frame(spark: SparkSession, schema: str | StructType) -> DataFrame:
    """Create a DataFrame that the optimiser recognises as an empty relation."""
    row_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    return (
        spark.range(0)
        .select(F.lit(None).cast(row_type).alias("row"))
        .select("row.*")
        .limit(0)
    )


@dataclass(frozen=True)
class StoredTable:
    """An append-only or versioned table at ``location``. Reads as empty with the declared ``schema`` until written."""

    spark: SparkSession
    location: str
    schema: str | StructType | None = None
    file_format: str = "parquet"
    options: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self) -> None:
        if self.file_format not in FORMATS:
            raise ValueError(
                f"Unknown table format {self.file_format!r}; expected one of {', '.join(FORMATS)}"
            )

    def read(self) -> DataFrame:
        """Return a snapshot of the committed rows that is unaffected by later writes."""
        if folders := self.folders():
            return self.spark.read.load(
                folders, self.file_format, self.schema, **self.options
            )
        if self.schema is None:
            raise FileNotFoundError(f"No table at {self.location}")
        return create_empty_frame(self.spark, self.schema)

    def append(self, rows: DataFrame, batch_id: str | None = None) -> str:
        """Append ``rows`` as a new batch and return its folder."""
        return self._write(rows, f"batch={batch_id or new_batch_id()}")

    def replace(self, rows: DataFrame) -> str:
        """Write ``rows`` as a new table version and return its folder. Older versions may be cleaned up."""
        versions = filesystem.glob_paths(self.spark, self.location, "version=*")
        return self._write(
            rows,
            f"version={1 + max(map(_parse_partition_number, versions), default=0)}",
        )

    def folders(self) -> list[str]:
        """Return the latest committed version folder, or all committed batch folders if there is none."""
        markers = filesystem.glob_paths(self.spark, self.location, "*=*/_SUCCESS")
        committed = sorted(marker.partition("/")[0] for marker in markers)
        latest = sorted(
            (name for name in committed if name.startswith("version=")),
            key=_parse_partition_number,
        )[-1:]
        return [f"{self.location}/{name}" for name in latest or committed]

    def _write(self, rows: DataFrame, name: str) -> str:
        rows.write.save(
            f"{self.location}/{name}",
            self.file_format,
            **self.options,
            **_SUCCESS_MARKER_OPTIONS,
        )
        return f"{self.location}/{name}"


def _parse_partition_number(folder_name: str) -> int:
    return int(folder_name.partition("=")[2])


def store(rows: DataFrame, location: str) -> DataFrame:
    """Replace the table at ``location`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, location, rows.schema)
    table.replace(rows)
    return table.read()


def publish(folder: str, **results: DataFrame) -> dict[str, DataFrame]:
    """Replace the table ``folder/<name>`` for each result concurrently and return the stored tables by name."""
    spark = next(iter(results.values())).sparkSession
    writes = (partial(store, df, f"{folder}/{name}") for name, df in results.items())
    return dict(zip(results, run_concurrently(spark, *writes), strict=True))
