"""File system access, using Hadoop on the driver and Arrow on executors."""

import os
import re
from collections.abc import Iterator, Mapping

from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

from strainlens.sources.hdfs_pages import list_hdfs_entries
from strainlens.sources.key_ranges import Entry
from strainlens.sources.s3_pages import Fetch, S3Bucket, fetch_over_http

_URI = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<authority>[^/]*))?(?P<path>/.*)?",
    re.DOTALL,
)
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}

# Maps Hadoop ``fs.s3a.`` settings to the equivalent Arrow options.
_S3_OPTIONS = {
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
}

# Standard AWS credential environment variables, which Arrow also reads.
_S3_VARIABLES = {
    "AWS_ACCESS_KEY_ID": "access_key",
    "AWS_SECRET_ACCESS_KEY": "secret_key",
    "AWS_SESSION_TOKEN": "session_token",
}

# Hadoop config key for a NameNode's HTTP address. Nameservice keys append the nameservice and NameNode IDs.
_NAME_NODE_ADDRESS_KEY = "dfs.namenode.http-address"


def _get_hadoop_fs_and_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    """Return whether a file or directory exists."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.exists(path)


def get_size_bytes(spark: SparkSession, location: str) -> int:
    """Return the size in bytes of a file, or of all files under a directory."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    return fs.getContentSummary(path).getLength()


def glob_paths(spark: SparkSession, folder: str, pattern: str) -> list[str]:
    """Return the paths matching a glob pattern, relative to ``folder`` and sorted oldest first."""
    fs, path = _get_hadoop_fs_and_path(spark, f"{folder}/{pattern}")
    matches = sorted(
        (status.getModificationTime(), status.getPath().toString())
        for status in fs.globStatus(path) or ()
    )
    return [
        "/".join(full_path.split("/")[-1 - pattern.count("/") :])
        for _, full_path in matches
    ]


def rename(spark: SparkSession, location: str, new_location: str) -> None:
    """Rename a file or directory. The destination must not already exist."""
    fs, path = _get_hadoop_fs_and_path(spark, location)
    if exists(spark, new_location) or not fs.rename(
        path, _get_hadoop_fs_and_path(spark, new_location)[1]
    ):
        raise OSError(f"Cannot rename {location} to {new_location}")


def to_absolute_location(spark: SparkSession, location: str) -> str:
    """Fully qualify ``location`` so that every task resolves it the same way as Spark's built-in readers."""
    if _URI.fullmatch(location):
        return location
    fs, path = _get_hadoop_fs_and_path(spark, location)
    qualified = fs.makeQualified(path).toString()
    return os.path.abspath(location) if qualified.startswith("file:") else qualified


class TaskFileSystems:
    """Resolves absolute locations inside a task, caching one connection per store."""

    def __init__(
        self,
        settings: Mapping[str, str] | None = None,
        fetch: Fetch = fetch_over_http,
        user: str = "",
    ) -> None:
        self._settings = dict(settings or {})
        self._fetch = fetch
        self._user = user
        self._stores: dict[str, tuple[arrow_fs.FileSystem, str]] = {}

    @classmethod
    def of(cls, spark: SparkSession) -> "TaskFileSystems":
        """Build an instance for tasks from the S3 endpoint, region, credentials and NameNodes in the Hadoop config."""
        key_pattern = rf"^fs\.s3a\.(bucket\..+\.)?({'|'.join(map(re.escape, _S3_OPTIONS))})$|^{re.escape(_NAME_NODE_ADDRESS_KEY)}"
        return cls(
            spark._jsc.hadoopConfiguration().getValByRegex(key_pattern),
            user=spark.sparkContext.sparkUser(),
        )

    def resolve(self, location: str) -> tuple[arrow_fs.FileSystem, str]:
        """Return the Arrow file system and path for ``location``. Paths are used verbatim, not URL-decoded."""
        store_uri, path = _split_location(location)
        if store_uri not in self._stores:
            options = self._s3_options(store_uri)
            s3_store = (
                (arrow_fs.S3FileSystem(**options), _get_bucket_name(store_uri))
                if options
                else None
            )
            self._stores[store_uri] = s3_store or arrow_fs.FileSystem.from_uri(
                store_uri
            )
        fs, root = self._stores[store_uri]
        return fs, root.rstrip("/") + path

    def paged(self, folder: str) -> tuple[S3Bucket, str] | None:
        """Return the bucket and key prefix for a paginated listing, or None if not on S3 or credentials are missing."""
        store_uri, path = _split_location(folder)
        if not store_uri.startswith("s3://"):
            return None
        options = self._s3_options(store_uri)
        if "access_key" not in options:
            options |= {
                option: os.environ[name]
                for name, option in _S3_VARIABLES.items()
                if name in os.environ
            }
        if "access_key" not in options:
            return None
        if options.keys().isdisjoint({"region", "endpoint_override"}):
            options["region"] = self.resolve(folder)[0].region
        return (
            S3Bucket(_get_bucket_name(store_uri), self._fetch, **options),
            f"{path.removesuffix('/')}/"[1:],
        )

    def streamed(self, folder: str) -> Iterator[Entry] | None:
        """List an HDFS directory lazily. Return None if it is not on HDFS or no NameNode serves the request."""
        store_uri, path = _split_location(folder)
        if not store_uri.startswith("hdfs://"):
            return None
        host = _get_bucket_name(store_uri).partition(":")[0]
        addresses = [
            address
            for key, address in sorted(self._settings.items())
            if f"{key}.".startswith(f"{_NAME_NODE_ADDRESS_KEY}.{host}.")
            or key == _NAME_NODE_ADDRESS_KEY
            and address.startswith(f"{host}:")
        ]
        return list_hdfs_entries(addresses, path, self._user, self._fetch)

    def _s3_options(self, store_uri: str) -> dict[str, str]:
        """Build Arrow S3 options. Per-bucket settings override global ones; with neither, Arrow's defaults apply."""
        bucket_prefix = f"fs.s3a.bucket.{_get_bucket_name(store_uri)}."
        options = {
            option: value
            for prefix in ("fs.s3a.", bucket_prefix)
            for key, option in _S3_OPTIONS.items()
            if store_uri.startswith("s3://")
            and (value := self._settings.get(prefix + key))
        }
        if options and options.keys().isdisjoint({"region", "endpoint_override"}):
            options["region"] = self._settings[f"{bucket_prefix}endpoint.region"] = (
                arrow_fs.resolve_s3_region(_get_bucket_name(store_uri))
            )
        return options


def _split_location(location: str) -> tuple[str, str]:
    uri = _URI.fullmatch(location) or _URI.fullmatch(f"file:{location}")
    return (
        f"{_ARROW_SCHEMES.get(uri['scheme'], uri['scheme'])}://{uri['authority'] or ''}/",
        uri["path"] or "",
    )


def _get_bucket_name(store_uri: str) -> str:
    return store_uri.split("/")[2]
