"""Pair read files as they arrive from the sequencer.

Spark builds several pandas objects for each state key, which costs far more than matching a pair.
Pairs are therefore hashed into groups, and each group's state holds the files still waiting for a mate.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens import schemas
from strainlens.conventions import READS_FOLDER
from strainlens.functions.paths import is_in_folder
from strainlens.operators.relational import add_columns
from strainlens.sources.partitioned import PartitionedTable, monthly_table
from strainlens.sources.stored import StoredTable
from strainlens.streaming.holding import Decision, StatefulStreamJob, Rule
from strainlens.workspace import get_partition_count

_MATE_DIGIT_PATTERN = r"r'(?<=_)[12](?=\.(?:fastq|fq)\.gz\z)'"
_GROUPS_PER_TASK = 32


def pair_mates(
    timeout_micros: int, state: tuple | None, new_rows: Iterator[tuple], clock: int
) -> Decision:
    """Match two files (mate, path, time) whose paths differ only in the mate digit. The state holds pending files."""
    buffered = map(tuple, state[0]) if state else ()
    files = sorted({file[0]: file for file in (*buffered, *new_rows)}.values())
    if len(files) == 2:
        (_, first_path, first_time), (_, second_path, second_time) = files
        if abs(first_time - second_time) <= timeout_micros:
            return Decision(
                [(first_path, "PAIRED", second_path, max(first_time, second_time))]
            )
    rows, pending = [], []
    for mate, path, time in files:
        if time + timeout_micros < clock:
            rows.append(
                (
                    path,
                    "FIRST_ONLY" if mate == "1" else "SECOND_ONLY",
                    None,
                    time + timeout_micros,
                )
            )
        else:
            pending.append((mate, path, time))
    return (
        Decision(rows, (pending,), min(time for *_, time in pending) + timeout_micros)
        if pending
        else Decision(rows)
    )


def _pair_mates_in_group(
    timeout_micros: int, state: tuple | None, new_rows: Iterator[tuple], clock: int
) -> Decision:
    """Apply ``pair_mates`` to each pair in a group. Buffered and new files are (pair, mate, path, time) tuples."""
    buffered = _group_by_pair(state[0] if state else ())
    incoming = _group_by_pair(new_rows)
    rows, pending, deadlines = [], [], []
    for pair in buffered | incoming:
        decision = pair_mates(
            timeout_micros,
            (buffered.get(pair, ()),),
            iter(incoming.get(pair, ())),
            clock,
        )
        rows += decision.rows
        if decision.state:
            pending += [(pair, *file) for file in decision.state[0]]
            deadlines.append(decision.wake_after)
    return Decision(rows, (pending,), min(deadlines)) if pending else Decision(rows)


def _group_by_pair(files: Iterable[tuple]) -> dict[str, list[tuple]]:
    files_by_pair = defaultdict(list)
    for pair, mate, path, time in files:
        files_by_pair[pair].append((mate, path, time))
    return files_by_pair


class MatePairingStream(StatefulStreamJob):
    """Marks mate files as PAIRED, or as FIRST_ONLY or SECOND_ONLY if the mate does not arrive within the timeout."""

    schema = schemas.FILE_LISTING
    time_column = "modified_at"
    state_schema = (
        "waiting array<struct<pair: string, mate: string, path: string, time: bigint>>"
    )
    decision_schema = "path string, status string, mate_path string, time bigint"
    patience = timedelta(hours=1)

    def __init__(
        self,
        spark: SparkSession,
        arrival_folder: str,
        output_folder: str,
        reads_folder: str = READS_FOLDER,
    ) -> None:
        super().__init__(spark, arrival_folder, output_folder)
        self.reads_folder = reads_folder

    def rule(self) -> Rule:
        return partial(_pair_mates_in_group, self.patience // timedelta(microseconds=1))

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        is_read_file = f"{is_in_folder('path', self.reads_folder, recursive=True)} AND path RLIKE {_MATE_DIGIT_PATTERN}"
        read_files = stream_df.where(is_read_file).selectExpr(
            f"regexp_replace(path, {_MATE_DIGIT_PATTERN}, '') AS pair",
            f"regexp_extract(path, {_MATE_DIGIT_PATTERN}, 0) AS mate",
            "path",
            "unix_micros(modified_at) AS time",
        )
        keyed_df = read_files.selectExpr(
            f"string(pmod(xxhash64(pair), {self._group_count()})) AS pair_group", "*"
        )
        return add_columns(
            self.decisions(stream_df, keyed_df), decided_at="timestamp_micros(time)"
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        decisions, (row_count,) = self.saved(batch_df, "count(*)")
        if row_count:
            self._decided().insert_new(decisions, ["path"])

    def result(self) -> DataFrame:
        return self._decided().read()

    def _group_count(self) -> int:
        """Return the number of hash groups, derived from the partition count on the first run.

        It is persisted so that it stays fixed across restarts, like the number of state store partitions.
        """
        table = StoredTable(
            self.spark, f"{self.output_folder}/pair_groups", "group_count int"
        )
        if not table.folders():
            table.replace(
                self.spark.sql(
                    f"SELECT {_GROUPS_PER_TASK * get_partition_count(self.spark)} AS group_count"
                )
            )
        return table.read().first().group_count

    def _decided(self) -> PartitionedTable:
        schema = "path string, status string, mate_path string, decided_at timestamp"
        return monthly_table(
            self.spark, f"{self.output_folder}/decisions", schema, "decided_at"
        )
