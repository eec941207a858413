"""Tests for physical plan properties that matter at scale but are not visible in query results."""

import re

import pytest
from strainlens.plans.registry import discover_queries
from strainlens.sources.storage import TableStorage
from strainlens.sources.tables import load_table


@pytest.fixture
def plan_of(spark, data_dir, cluster_plans, capsys):
    """Return a function that runs a named query and returns its final physical plan."""

    def get_final_plan(name):
        spark.conf.set("spark.sql.maxMetadataStringLength", "1000")
        result_df = discover_queries()[name](spark, str(data_dir / "sf0.01"))
        result_df.collect()
        result_df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    return get_final_plan


@pytest.mark.parametrize(
    "name", ["sample_qc_wide", "sample_progress", "contamination_trend", "contig_stats"]
)
def test_plan_has_no_nested_loop_join_single_partition_or_python_operator(
    plan_of, name
):
    assert not re.findall(
        "Cartesian|NestedLoop|SinglePartition|Python|Arrow", plan_of(name)
    )


def test_qc_query_prunes_unused_columns(plan_of):
    scans = re.findall(r"ReadSchema: struct<(.*)>", plan_of("sample_qc_wide"))
    assert sorted(len(scan.split(",")) for scan in scans) == [3, 8]


def test_line_filters_are_pushed_down_through_deduplication(plan_of):
    assert "EqualTo(rank_code,S)" in plan_of("run_top_taxa")


def test_report_file_selection_does_not_read_content(plan_of):
    assert "content" not in plan_of("report_file_keys")


@pytest.mark.parametrize("name", ["report_tree", "run_qc_summary"])
def test_plan_branches_reuse_shuffle_exchange(plan_of, name):
    assert "ReusedExchange" in plan_of(name)


def test_only_requested_file_contents_are_shuffled(spark, data_dir, capsys):
    inbox_df = load_table(spark, str(data_dir / "sf0.01"), "inbox_files")
    TableStorage(inbox_df).with_content(inbox_df.select("path").limit(1)).explain()
    above_join, below_join = capsys.readouterr().out.split("BroadcastHashJoin")
    assert (
        "hashpartitioning" in above_join
        and "hashpartitioning" not in below_join
        and "content" in below_join
    )
