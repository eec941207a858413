"""Tests for how the lines of repeated reports are distributed across partitions."""

from collections import Counter

from strainlens import schemas
from strainlens.operators.reports.monitoring import get_repeated_report_lines
from tests.support import at, create_df, collect_sorted_tuples


def test_skewed_control_sample_is_split_across_partitions_by_line_count(
    spark, cluster_plans
):
    reports = [("CTRL_1", "16S", f"run{run_number}") for run_number in range(400)] + [
        ("R_1", "16S", "only")
    ]
    rows = [
        (*report, n, "1", 1, 1, 0, 0, "S", n, f"t{n}", at())
        for report in reports
        for n in range(5)
    ]
    line_partitions = collect_sorted_tuples(
        get_repeated_report_lines(create_df(schemas.REPORT_LINES, rows), 100),
        "sample_id",
        "spark_partition_id()",
    )
    assert len(line_partitions) == 2000 and {
        sample_id for sample_id, _ in line_partitions
    } == {"CTRL_1"}
    assert max(Counter(line_partitions).values()) <= 200
