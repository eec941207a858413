"""List and read folders of small text files.

Listing and reading are separate DataFrame steps, so a job can join the listing against what it has
already stored and read only the new files. Spark's file sources cannot prune files with a join, and they
ignore empty files and names that start with a dot or an underscore, all of which are needed here.
"""

import os
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from functools import partial, reduce
from itertools import batched

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from strainlens import schemas
from strainlens.functions.batches import append_columns
from strainlens.functions.paths import with_trailing_slash, is_in_folder
from strainlens.functions.text import ends_with
from strainlens.operators.relational import prepare_lookup
from strainlens.sources import filesystem
from strainlens.sources.filesystem import TaskFileSystems
from strainlens.sources.key_ranges import Entry, NameRange, list_key_range
from strainlens.workspace import checkpoint_with_aggregates, repartition_by_keys

# The root folder of a ``TableStorage``, which contains all of its files.
ROOT_FOLDER = ""

_FILES_PER_BATCH = 256

# Each row is either a file or a folder's key range (``after`` to ``until``) that has not been listed yet.
_ENTRY_SCHEMA = f"{schemas.FILE_LISTING}, after string, until string"
_ARROW_ENTRY_SCHEMA = pa.schema(
    {
        "path": pa.string(),
        "size_bytes": pa.int64(),
        "modified_at": pa.timestamp("us", "UTC"),
        "after": pa.string(),
        "until": pa.string(),
    }
)


def require_files(listing: DataFrame, suffixes: Sequence[str], folder: str) -> None:
    """Raise ``FileNotFoundError`` if no file in the listing of ``folder`` ends with one of ``suffixes``."""
    if listing.filter(ends_with("path", *suffixes)).isEmpty():
        raise FileNotFoundError(
            f"No file ending in {' or '.join(suffixes)} in {folder}"
        )


class Storage(ABC):
    """A source of input files, backed by a file system or by a table that describes one."""

    spark: SparkSession

    @abstractmethod
    def listing(self, folder: str, recursive: bool = False) -> DataFrame:
        """List a folder's files with ``path`` and ``modified_at``. A missing folder yields no rows."""

    @abstractmethod
    def with_content(self, files: DataFrame) -> DataFrame:
        """Add a ``content`` column with the text of each ``path``, or null if the file is unreadable."""

    @abstractmethod
    def has_folder(self, folder: str) -> bool:
        """Return whether the folder exists."""

    def spelling(self, location: str) -> str:
        """Normalise ``location`` to the path format used in listings."""
        return location

    def find(
        self,
        folder: str,
        suffixes: Sequence[str],
        *,
        recursive: bool = False,
        allow_empty: bool = False,
    ) -> DataFrame:
        """List files ending with one of the literal ``suffixes``. Raise if none match, unless ``allow_empty``."""
        listing = self.listing(folder, recursive)
        if not allow_empty:
            require_files(listing, suffixes, folder)
        return listing.filter(ends_with("path", *suffixes))

    def open_named(self, paths: Sequence[str], *, critical: bool = False) -> DataFrame:
        """Return the given files with their content. Missing files raise if ``critical`` and are skipped otherwise."""
        requested = {self.spelling(path) for path in paths}
        listings = [
            self.listing(folder)
            for folder in {path[: path.rfind("/") + 1] for path in requested}
        ]
        files = reduce(DataFrame.unionByName, listings).filter(
            F.col("path").isin(requested)
        )
        if critical and (
            missing := requested - {row.path for row in files.select("path").collect()}
        ):
            raise FileNotFoundError(
                f"Required file not found: {', '.join(sorted(missing))}"
            )
        return self.with_content(files)


class TableStorage(Storage):
    """Storage backed by a table with one row per ``path``: a storage inventory or an archive with file contents."""

    def __init__(self, files: DataFrame) -> None:
        self.spark = files.sparkSession
        self._files = files

    def listing(self, folder: str, recursive: bool = False) -> DataFrame:
        return self._files.filter(is_in_folder("path", folder, recursive))

    def with_content(self, files: DataFrame) -> DataFrame:
        if "content" in files.columns:
            return files
        # Check the lookup size first: a small set of paths filters the scan, so only matching contents are shuffled.
        return repartition_by_keys(
            prepare_lookup(files).join(self._files.select("path", "content"), "path"),
            "path",
        )

    def has_folder(self, folder: str) -> bool:
        return not self.listing(folder, recursive=True).isEmpty()


class FileSystemStorage(Storage):
    """Storage backed by a file system, listed iteratively and read on the executors.

    A mounted folder is streamed through a single task, as is an HDFS folder whose NameNode is reachable over HTTP.
    On S3, each task lists about ``names_per_task`` keys and splits the remainder into key ranges for the next pass.
    For any other store, Arrow returns each folder's listing as a single list.
    """

    def __init__(
        self,
        spark: SparkSession,
        filesystems: TaskFileSystems | None = None,
        names_per_task: int = 50_000,
    ) -> None:
        self.spark = spark
        self._systems = filesystems or TaskFileSystems.of(spark)
        self._names_per_task = names_per_task

    def listing(self, folder: str, recursive: bool = False) -> DataFrame:
        full_range = {
            "path": F.lit(self.spelling(folder)),
            "after": F.lit(""),
            "until": F.lit(None).cast("string"),
        }
        pending_ranges = self.spark.range(1, numPartitions=1).withColumns(full_range)
        listings = []
        list_ranges = partial(
            _list_key_ranges, self._systems, self._names_per_task, recursive
        )
        while True:
            entries = pending_ranges.select(*full_range).mapInArrow(
                list_ranges, _ENTRY_SCHEMA
            )
            entries, (pending_count,) = checkpoint_with_aggregates(
                repartition_by_keys(entries, "path", "after"), "count(after)"
            )
            listings.append(entries.filter("after IS NULL").drop("after", "until"))
            if not pending_count:
                return reduce(DataFrame.unionByName, listings)
            pending_ranges = entries.filter("after IS NOT NULL")

    def with_content(self, files: DataFrame) -> DataFrame:
        schema = StructType([*files.schema, StructField("content", StringType())])
        return repartition_by_keys(files, "path").mapInArrow(
            partial(_read_texts, self._systems), schema
        )

    def has_folder(self, folder: str) -> bool:
        return filesystem.exists(self.spark, self.spelling(folder))

    def spelling(self, location: str) -> str:
        return filesystem.to_absolute_location(self.spark, location)


def _list_key_ranges(
    filesystems: TaskFileSystems,
    share: int,
    recursive: bool,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for folder, *bounds in (
        row.values() for batch in batches for row in batch.to_pylist()
    ):
        if paged_location := filesystems.paged(folder):
            bucket, prefix = paged_location
            entries, remaining = list_key_range(
                bucket.pages(prefix, bounds[0]), NameRange(*bounds), share
            )
            yield pa.RecordBatch.from_pylist(
                [{"path": folder, **key_range._asdict()} for key_range in remaining],
                _ARROW_ENTRY_SCHEMA,
            )
        else:
            entries = filesystems.streamed(folder) or _list_entries(
                *filesystems.resolve(folder)
            )
        filtered_entries = (
            entry for entry in entries if recursive or not entry.is_folder
        )
        for chunk in batched(filtered_entries, _FILES_PER_BATCH):
            rows = [
                {
                    **entry._asdict(),
                    "path": with_trailing_slash(folder) + entry.name,
                    "after": "" if entry.is_folder else None,
                }
                for entry in chunk
            ]
            yield pa.RecordBatch.from_pylist(rows, _ARROW_ENTRY_SCHEMA)


def _list_entries(fs: arrow_fs.FileSystem, folder: str) -> Iterator[Entry]:
    for info in _iter_file_infos(fs, folder):
        if info.type != arrow_fs.FileType.NotFound:
            yield Entry(
                info.base_name + "/" * (info.type == arrow_fs.FileType.Directory),
                info.size,
                info.mtime,
            )


def _iter_file_infos(
    fs: arrow_fs.FileSystem, folder: str
) -> Iterator[arrow_fs.FileInfo]:
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        yield from fs.get_file_info(arrow_fs.FileSelector(folder, allow_not_found=True))
    elif os.path.exists(folder):
        with os.scandir(folder) as entries:
            for chunk in batched(entries, _FILES_PER_BATCH):
                yield from fs.get_file_info([entry.path for entry in chunk])


def _read_texts(
    filesystems: TaskFileSystems, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def read_text(location: str) -> str | None:
        """Return the file's text, or None if unreadable. Transient storage errors fail the task so Spark retries it."""
        fs, path = filesystems.resolve(location)
        try:
            with fs.open_input_stream(path) as stream:
                return stream.read().decode()
        except (FileNotFoundError, PermissionError, UnicodeDecodeError):
            return None

    for batch in batches:
        for start in range(0, len(batch), _FILES_PER_BATCH):
            files = batch.slice(start, _FILES_PER_BATCH)
            yield append_columns(
                files,
                content=pa.array(
                    map(read_text, files["path"].to_pylist()), pa.string()
                ),
            )
