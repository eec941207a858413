"""Run classification QC on report files as they arrive."""

from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial
from itertools import chain, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens import schemas
from strainlens.conventions import DATABASES
from strainlens.functions.batches import runs, append_columns
from strainlens.functions.paths import run_id
from strainlens.operators.relational import add_columns, prepare_lookup, union_all
from strainlens.operators.reports import files, profiles, qc_table
from strainlens.sources.partitioned import (
    BucketedTable,
    PartitionedTable,
    monthly_table,
)
from strainlens.streaming.holding import (
    Decision,
    StatefulStreamJob,
    Rule,
    watermark_after,
)
from strainlens.workspace import run_concurrently

_REPORT_SCHEMA = "db string, time bigint, path string, content string"


class _Report(NamedTuple):
    db: str
    time: int
    path: str
    content: str | None

    def beats(self, other: "_Report") -> bool:
        """Return whether this report supersedes ``other``: it is on time whenever ``other`` is, and takes priority."""
        return (
            self.db == other.db and self.time <= other.time and self.path <= other.path
        )


def gate(
    timeout_micros: int, state: tuple | None, new_rows: Iterator[tuple], clock: int
) -> Decision:
    """Release a sample once the watermark (``clock``) passes the time at which it completed or timed out.

    The state holds a released flag and, until release, the candidate reports. Emits a CUTOFF row with the time after
    which this batch's files are late, LATE rows for buffered reports past the cutoff, and CHOSEN rows on release.
    """
    is_released, buffered = state or (False, [])
    if is_released:
        return Decision([], (True, []))
    buffered = list(map(_Report._make, buffered))
    for report in map(_Report._make, new_rows):
        if not any(other.beats(report) for other in buffered):
            buffered = [
                *(other for other in buffered if not report.beats(other)),
                report,
            ]
    first_times = {
        report.db: report.time
        for report in sorted(buffered, key=lambda report: -report.time)
    }.values()
    is_complete = (
        len(first_times) == len(DATABASES)
        and max(first_times) <= min(first_times) + timeout_micros
    )
    reason, cutoff = (
        ("COMPLETE", max(first_times))
        if is_complete
        else ("TIMEOUT", min(first_times) + timeout_micros)
    )
    rows = [("CUTOFF", reason, cutoff, None, None, None, None)]
    rows += [
        ("LATE", reason, cutoff, *report) for report in buffered if report.time > cutoff
    ]
    on_time = sorted(tuple(report) for report in buffered if report.time <= cutoff)
    if cutoff >= clock:
        return Decision(rows, (False, on_time), cutoff)
    latest_per_db = {report[0]: report for report in on_time}.values()
    return Decision(
        rows + [("CHOSEN", reason, cutoff, *report) for report in latest_per_db],
        (True, []),
    )


def _gate_by_next_watermark(
    timeout_micros: int, state: tuple | None, new_rows: Iterator[tuple], clock: int
) -> Decision:
    """Apply ``gate`` using the next watermark, which each row carries in its last field, ``next_clock``.

    The watermark lags one batch behind. If the current batch is already past a sample's cutoff, the sample is
    released immediately, which avoids buffering its reports in state and processing the key a second time.
    """
    head = list(islice(new_rows, 1))
    reports = (row[:-1] for row in chain(head, new_rows))
    return gate(
        timeout_micros, state, reports, max(clock, head[0][-1]) if head else clock
    )


def _contenders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield candidate reports with ``next_clock``, the watermark guaranteed by their Arrow batch's latest report."""
    for batch in batches:
        next_watermark = watermark_after(pc.max(batch["time"]).as_py() or 0)
        yield from _drop_superseded_reports(
            [append_columns(batch, next_clock=np.full(len(batch), next_watermark))]
        )


def _drop_superseded_reports(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Drop reports superseded within their batch. This limits skew, as each sample is handled by a single task."""
    for batch in filter(len, batches):
        sorted_batch = batch.sort_by(
            [(name, "ascending") for name in ("sample_id", "db", "time", "path")]
        )
        group_ids, _ = runs(sorted_batch, ["sample_id", "db"])
        ranks = pc.rank(sorted_batch["path"]).to_numpy().astype(
            np.int64
        ) - group_ids * len(batch)
        yield sorted_batch.filter(ranks == np.minimum.accumulate(ranks))


class ClassificationQcStream(StatefulStreamJob):
    """Writes a sample's QC row once all four reports have arrived (COMPLETE) or the timeout expires (TIMEOUT).

    Rows are never updated, so writing earlier would make an incomplete result permanent. Files that arrive after
    their sample is released go to the ``late_files`` table.
    """

    schema = schemas.INBOX_FILES
    time_column = "modified_at"
    state_schema = f"is_released boolean, held array<struct<{_REPORT_SCHEMA}>>"
    decision_schema = f"event string, gate string, cutoff bigint, {_REPORT_SCHEMA}"
    patience = timedelta(days=7)

    def rule(self) -> Rule:
        return partial(
            _gate_by_next_watermark, self.patience // timedelta(microseconds=1)
        )

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        parsed = files.parse_file_names(stream_df).filter("sample_id IS NOT NULL")
        reports = parsed.selectExpr(
            "sample_id", "db", "unix_micros(modified_at) AS time", "path", "content"
        )
        candidates = reports.mapInArrow(
            _contenders, f"sample_id string, {_REPORT_SCHEMA}, next_clock bigint"
        )
        return union_all(
            [
                self.decisions(stream_df, candidates),
                add_columns(reports, event="'ARRIVED'"),
            ]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        events, (event_types,) = self.saved(batch_df, "collect_set(event)")
        handlers = {"ARRIVED": self._store_late_files, "CHOSEN": self._store_samples}
        run_concurrently(
            self.spark,
            *(
                partial(handler, events)
                for event_type, handler in handlers.items()
                if event_type in event_types
            ),
        )

    def result(self) -> DataFrame:
        return self.qc_table().read()

    def qc_table(self) -> BucketedTable:
        """Return the QC table of released samples, bucketed by run."""
        schema = f"{qc_table.QC_SCHEMA}, gate string, released_at timestamp"
        return BucketedTable.at(
            self.spark,
            f"{self.output_folder}/classification_qc",
            schema,
            run_id("sample_id"),
        )

    def late_files(self) -> PartitionedTable:
        """Return the table of files that arrived too late to be included in QC."""
        schema = f"{self.schema}, sample_id string, db string"
        return monthly_table(
            self.spark, f"{self.output_folder}/late_files", schema, "modified_at"
        )

    def _store_samples(self, events: DataFrame) -> None:
        chosen = events.filter("event = 'CHOSEN'")
        releases = chosen.selectExpr(
            "sample_id", "gate", "timestamp_micros(cutoff) AS released_at"
        ).distinct()
        qc_rows = qc_table.build_qc_rows(
            profiles.build_from_files(
                chosen.select("sample_id", "db", "path", "content")
            )
        )
        self.qc_table().insert_new(qc_rows.join(releases, "sample_id"), ["sample_id"])

    def _store_late_files(self, events: DataFrame) -> None:
        """Write late files. A sample released in an earlier batch has no cutoff here, so all its new files are late."""
        cutoffs = prepare_lookup(
            events.filter("event = 'CUTOFF'").select("sample_id", "cutoff")
        )
        reports = (
            events.filter("event IN ('ARRIVED', 'LATE')")
            .drop("cutoff")
            .join(cutoffs, "sample_id", "left")
        )
        late = add_columns(
            reports.filter("cutoff IS NULL OR time > cutoff"),
            modified_at="timestamp_micros(time)",
        )
        self.late_files().insert_new(
            late.dropDuplicates(["path", "time"]), ["path", "modified_at"]
        )
