"""Stateful streams that buffer rows in Spark's keyed state until matching rows arrive or a timeout fires.

The watermark tracks the latest event time of all input rows, buffered or not. It is driven by separate ``clock``
rows, so buffered rows have no event time for Spark to drop them by, and a rule receives them however late they are.
"""

from abc import abstractmethod
from collections.abc import Callable, Iterable, Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout
from pyspark.sql.types import StructType

from strainlens.operators.relational import add_columns, union_all
from strainlens.sources.stored import create_empty_frame
from strainlens.streaming.base import StreamJob
from strainlens.workspace import checkpoint_with_aggregates

_END_OF_INPUT_TIMESTAMP = "TIMESTAMP '9000-01-01 00:00:00Z'"
_MICROS_PER_MILLI = 1000


class Decision(NamedTuple):
    """A rule's result: the ``rows`` to emit, the ``state`` to keep if any, and an optional timeout timestamp."""

    rows: list[tuple]
    state: tuple | None = None
    wake_after: int | None = None


# Takes a key's state, its new rows and the watermark. Times are microseconds; rows at the watermark may still arrive.
Rule = Callable[[tuple | None, Iterator[tuple], int], Decision]


def watermark_after(event_time: int) -> int:
    """Return the minimum watermark after a batch containing ``event_time``. Watermarks have millisecond precision."""
    return event_time - event_time % _MICROS_PER_MILLI


class StatefulStreamJob(StreamJob):
    """A job that applies a rule to each key when it receives new rows or the watermark passes its timeout."""

    state_schema: str
    decision_schema: str

    @abstractmethod
    def rule(self) -> Rule:
        """Return the state update function, which runs on the executors."""

    def decisions(self, stream_df: DataFrame, keyed_df: DataFrame) -> DataFrame:
        """Apply the rule per key and return its output rows, prefixed with the key.

        The first column of ``keyed_df`` is the string grouping key; the other columns are passed to the rule.
        """
        key, *columns = keyed_df.columns
        # Use a glob pattern so the folder does not have to exist yet.
        end_marker = self.spark.readStream.schema("clock timestamp").parquet(
            f"{self.output_folder}/end_of_input*"
        )
        event_times = stream_df.selectExpr(f"{self.time_column} AS clock").union(
            end_marker
        )
        watermarked = (
            union_all([keyed_df, event_times])
            .withWatermark("clock", "0 seconds")
            .where("clock IS NULL")
        )
        output_schema = StructType.fromDDL(f"{key} string, {self.decision_schema}")
        return (
            _with_numeric_event_time(watermarked)
            .groupBy(key)
            .applyInPandasWithState(
                partial(
                    _apply_rule, self.rule(), columns, pd.Index(output_schema.names)
                ),
                output_schema,
                self.state_schema,
                "append",
                GroupStateTimeout.EventTimeTimeout,
            )
        )

    def saved(self, batch_df: DataFrame, *aggregates: str) -> tuple[DataFrame, list]:
        """Run ``checkpoint_with_aggregates`` and rebind the result to the job's own session.

        This relies on a union inheriting the session of its first DataFrame. Spark disables adaptive query execution
        in a stateful stream's session, where every task would write its own file to every table partition and each
        later batch would have to open them all.
        """
        checkpointed_df, metrics = checkpoint_with_aggregates(batch_df, *aggregates)
        return (
            create_empty_frame(self.spark, checkpointed_df.schema).union(
                checkpointed_df
            ),
            metrics,
        )

    def finish(self) -> None:
        """Permanently advance the watermark past every timeout. Later rows are processed without buffering."""
        end_marker = self.spark.range(1, numPartitions=1).selectExpr(
            f"{_END_OF_INPUT_TIMESTAMP} AS clock"
        )
        end_marker.write.parquet(f"{self.output_folder}/end_of_input", mode="append")
        self.catch_up()


def _with_numeric_event_time(watermarked: DataFrame) -> DataFrame:
    """Replace ``clock`` with a numeric constant, keeping the watermark metadata that event-time timeouts require.

    A number is used because pandas is slow to convert timestamps.
    """
    numeric_df = add_columns(
        watermarked, clock=f"unix_micros({_END_OF_INPUT_TIMESTAMP})"
    )
    return numeric_df.withMetadata("clock", watermarked.schema["clock"].metadata)


def _rows(frames: Iterable[pd.DataFrame], columns: list[str]) -> Iterator[tuple]:
    for pdf in frames:
        names = pdf.columns.tolist()
        yield from map(
            tuple,
            pdf.to_numpy(object)[:, [names.index(name) for name in columns]].tolist(),
        )


def _apply_rule(
    rule: Rule,
    columns: list[str],
    output: pd.Index,
    key: tuple,
    frames: Iterator[pd.DataFrame],
    state: GroupState,
) -> Iterator[pd.DataFrame]:
    new_rows = _rows(() if state.hasTimedOut else frames, columns)
    decision = rule(
        state.getOption, new_rows, state.getCurrentWatermarkMs() * _MICROS_PER_MILLI
    )
    if decision.state is None:
        state.remove()
    else:
        state.update(decision.state)
    if decision.wake_after is not None:
        state.setTimeoutTimestamp(max(decision.wake_after // _MICROS_PER_MILLI, 1))
    if decision.rows:
        yield pd.DataFrame(
            np.array([(*key, *row) for row in decision.rows], object),
            columns=output,
            dtype=object,
        )
