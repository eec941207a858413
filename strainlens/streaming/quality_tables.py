"""Maintain the completeness and assembly tables from reports that may be late, duplicated or malformed."""

from functools import partial

from pyspark.sql import DataFrame

from strainlens import schemas
from strainlens.functions.text import sql_literals
from strainlens.operators.quality import assembly, completeness
from strainlens.operators.relational import add_columns, summarise, union_all
from strainlens.sources.partitioned import PartitionedTable, monthly_table
from strainlens.streaming.base import RunningTotals, StreamJob
from strainlens.workspace import checkpointed, run_concurrently

# Maps each report kind to the module that parses it.
_FORMATS = {completeness.KIND: completeness, **dict.fromkeys(assembly.KINDS, assembly)}
_REPORT_COUNTS_SCHEMA = "sample_id string, valid_reports bigint, invalid_reports bigint, report_id bigint, written_at timestamp"


def _merge_report_counts(report_counts: DataFrame) -> DataFrame:
    """Sum the report counts per sample and keep the earliest valid report, regardless of input order."""
    report_columns = ", ".join(
        report_counts.drop("sample_id", "valid_reports", "invalid_reports").columns
    )
    sample_totals = summarise(
        report_counts,
        ["sample_id"],
        "sum(valid_reports) AS valid_reports",
        "sum(invalid_reports) AS invalid_reports",
        f"min_by(struct({report_columns}), struct(written_at, report_id)) FILTER (WHERE valid_reports > 0) AS earliest",
    )
    return sample_totals.selectExpr("* EXCEPT (earliest)", "earliest.*")


class QualityTablesStream(StreamJob):
    """Maintains one table per report kind, plus a ``quarantine`` table for invalid reports.

    Deduplication uses no watermark, so duplicates are dropped however late they arrive.
    """

    schema = schemas.QUALITY_REPORTS
    time_column = "written_at"

    def prepare(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(f"kind IN ({sql_literals(_FORMATS)})").dropDuplicates(
            ["report_id"]
        )

    def absorb(self, batch_df: DataFrame, batch_id: int) -> None:
        is_valid = f"if(kind = '{completeness.KIND}', {completeness.IS_VALID}, {assembly.IS_VALID})"
        reports = checkpointed(add_columns(batch_df, valid=is_valid))
        writes = [
            partial(
                self.quarantine().insert_new, reports.filter("NOT valid"), ["report_id"]
            )
        ]
        for kind, report_format in _FORMATS.items():
            report_counts = reports.filter(f"kind = '{kind}'").selectExpr(
                "sample_id",
                "bigint(valid) AS valid_reports",
                "bigint(NOT valid) AS invalid_reports",
                "report_id",
                "written_at",
                "content",
            )
            sample_totals = _merge_report_counts(
                report_format.with_metrics(report_counts)
            )
            writes.append(partial(self.kind_table(kind).add, sample_totals, batch_id))
        run_concurrently(self.spark, *writes)

    def result(self) -> DataFrame:
        """Return the union of all per-kind tables. Metrics that do not apply to a row's kind are null."""
        return union_all(
            add_columns(self.kind_table(kind).read(), kind=f"'{kind}'")
            for kind in _FORMATS
        )

    def kind_table(self, kind: str) -> RunningTotals:
        """Return the per-sample table of valid and invalid report counts and the earliest valid report's metrics."""
        schema = f"{_REPORT_COUNTS_SCHEMA}, {_FORMATS[kind].METRICS_SCHEMA}"
        return RunningTotals(
            self.spark,
            f"{self.output_folder}/{kind}",
            schema,
            "sample_id",
            _merge_report_counts,
        )

    def quarantine(self) -> PartitionedTable:
        """Return the deduplicated table of invalid reports."""
        return monthly_table(
            self.spark, f"{self.output_folder}/quarantine", self.schema, "written_at"
        )
