"""Compute daily classification throughput from the stream of report lines."""

from pyspark.sql import DataFrame

from strainlens import schemas
from strainlens.functions.numbers import percent
from strainlens.functions.times import utc_date
from strainlens.operators.relational import add_columns, summarise, union_all
from strainlens.sources.partitioned import PartitionedTable
from strainlens.streaming.base import StreamJob

_DAILY_KEY = ["report_day", "db"]
_BITMAP_KEY = [*_DAILY_KEY, "path", "word"]
_COUNT_COLUMNS = ("line_count", "reads", "unclassified_reads")
_SUM_EXPRS = [f"sum({name}) AS {name}" for name in _COUNT_COLUMNS]


def _merge_unseen_lines(seen: DataFrame, lines: DataFrame) -> DataFrame:
    """Merge ``lines`` into the 64-bit bitmap words and counts in ``seen``, skipping lines whose bit is already set."""
    combined = union_all(
        [add_columns(seen, seen_bits="bits"), add_columns(lines, line_count="1L")]
    )
    with_known_bits = add_columns(
        combined,
        known_bits=f"max(seen_bits) OVER (PARTITION BY {', '.join(_BITMAP_KEY)})",
    )
    deduplicated = with_known_bits.filter(
        "seen_bits IS NOT NULL OR bits & coalesce(known_bits, 0) = 0"
    )
    return summarise(deduplicated, _BITMAP_KEY, "bit_or(bits) AS bits", *_SUM_EXPRS)


class ReportArrivalsStream(StreamJob):
    """Maintains the ``daily`` table. Each line and report is counted once on first arrival, however late.

    The query is stateless and deduplicates against the ``seen`` table, which has one bit per report line. Duplicates
    have the same day as the original, so a batch reads and rewrites only the partitions for the days it contains.
    """

    schema = schemas.REPORT_LINES
    time_column = "written_at"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.selectExpr(
            f"{utc_date('written_at')} AS report_day",
            "db",
            "path",
            "shiftright(line_no, 6) AS word",
            "shiftleft(1L, line_no & 63) AS bits",
            "greatest(taxon_fragment, 0) AS reads",
            "if(rank_code = 'U', reads, 0) AS unclassified_reads",
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        merged = self._seen().merge(batch_df.distinct(), _merge_unseen_lines)
        self._daily().upsert(
            summarise(
                merged, _DAILY_KEY, "count(DISTINCT path) AS reports", *_SUM_EXPRS
            ),
            _DAILY_KEY,
        )

    def result(self) -> DataFrame:
        """Return line, report and read counts and the percentage of unclassified reads per day and database."""
        return add_columns(
            self._daily().read(),
            unclassified_pct=percent("unclassified_reads", "reads"),
        )

    def _daily(self) -> PartitionedTable:
        schema = "report_day date, db string, line_count long, reports long, reads long, unclassified_reads long"
        return PartitionedTable(
            self.spark,
            f"{self.output_folder}/daily",
            schema,
            "year",
            "int",
            "year(report_day)",
        )

    def _seen(self) -> PartitionedTable:
        count_fields = ", ".join(f"{name} bigint" for name in _COUNT_COLUMNS)
        schema = f"path string, report_day date, db string, word int, bits bigint, {count_fields}"
        return PartitionedTable(
            self.spark,
            f"{self.output_folder}/seen",
            schema,
            "day",
            "date",
            "report_day",
        )
