"""Incremental processing that appends batches of samples to an output folder."""

from functools import cached_property
from posixpath import basename

from pyspark.sql import DataFrame, SparkSession

from strainlens.operators.relational import prepare_lookup
from strainlens.sources.stored import StoredTable, new_batch_id, store
from strainlens.workspace import checkpointed


def _finished(spark: SparkSession, folder: str, job_name: str, key: str) -> StoredTable:
    return StoredTable(spark, f"{folder}/{job_name}_finished", f"{key} string")


def _filter_by_keys(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    return df.join(keys, keys.columns, how).select(df.columns)


def unfinished(
    df: DataFrame, folder: str, job_name: str, key: str = "sample_id"
) -> DataFrame:
    """Return the rows for samples that the job has not yet marked as finished in ``folder``."""
    finished = _finished(df.sparkSession, folder, job_name, key)
    return (
        _filter_by_keys(df, prepare_lookup(finished.read()), "left_anti")
        if finished.folders()
        else df
    )


class IncrementalBatch:
    """A single job run over the unprocessed samples in ``inputs``, identified by the string column ``key``.

    Output tables are appended to first, and samples are marked as finished last. If a run fails before that commit,
    the next run keeps the rows already written and appends the rest, so no sample is lost or duplicated.

    If ``ready`` is given, only samples present in it can be marked as finished. Rows for other samples are written to
    ``<table>_provisional``, and are removed by the next run that reprocesses those samples.
    """

    def __init__(
        self,
        inputs: DataFrame,
        folder: str,
        job_name: str,
        *,
        key: str = "sample_id",
        ready: DataFrame | None = None,
    ) -> None:
        self.inputs = unfinished(inputs, folder, job_name, key)
        self._spark = inputs.sparkSession
        self._folder = folder
        self._key = key
        self._id = new_batch_id()
        self._finished = _finished(self._spark, folder, job_name, key)
        self._schemas = {}
        self.ready = (
            None
            if ready is None
            else prepare_lookup(ready.select(key).distinct().join(self.samples, key))
        )

    @cached_property
    def samples(self) -> DataFrame:
        """The batch's distinct keys."""
        return prepare_lookup(self.inputs.select(self._key).distinct())

    def add(self, table_name: str, df: DataFrame) -> DataFrame:
        """Append the batch's rows to ``table_name`` and return them as stored."""
        self._schemas[table_name] = df.schema
        if self.ready is None:
            return self._append(table_name, df)
        df = checkpointed(df)
        provisional = self._provisional(table_name)
        pending_rows = _filter_by_keys(df, self.ready, "left_anti")
        store(
            _filter_by_keys(provisional.read(), self.samples, "left_anti").union(
                pending_rows
            ),
            provisional.location,
        )
        return self._append(
            table_name, _filter_by_keys(df, self.ready, "left_semi")
        ).union(pending_rows)

    def table(self, table_name: str) -> DataFrame:
        """Return the full table, including provisional rows."""
        final_rows = StoredTable(
            self._spark, f"{self._folder}/{table_name}", self._schemas[table_name]
        ).read()
        return (
            final_rows
            if self.ready is None
            else final_rows.union(self._provisional(table_name).read())
        )

    def finish(self, table_name: str) -> DataFrame:
        """Mark the batch's samples as finished and return the full table ``table_name``."""
        self._finished.append(
            self.samples if self.ready is None else self.ready, self._id
        )
        return self.table(table_name)

    def _provisional(self, table_name: str) -> StoredTable:
        return StoredTable(
            self._spark,
            f"{self._folder}/{table_name}_provisional",
            self._schemas[table_name],
        )

    def _append(self, table_name: str, df: DataFrame) -> DataFrame:
        table = StoredTable(self._spark, f"{self._folder}/{table_name}")
        committed_ids = set(map(basename, self._finished.folders()))
        uncommitted = [
            folder
            for folder in table.folders()
            if basename(folder) not in committed_ids
        ]
        reader = self._spark.read.schema(df.schema)
        if not uncommitted:
            return reader.parquet(table.append(df, self._id))
        new_rows = _filter_by_keys(
            df, reader.parquet(*uncommitted).select(self._key).distinct(), "left_anti"
        )
        return _filter_by_keys(
            reader.parquet(*uncommitted, table.append(new_rows, self._id)),
            self.samples,
            "left_semi",
        )
