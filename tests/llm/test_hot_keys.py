"""Tests that skew joins spread hot keys across partitions and return the same rows as a plain join."""

import pytest

from strainlens.llm.hot_keys import GROUP_ROWS, skew_join, skew_join_summaries
from strainlens.operators.relational import summarise
from tests.support import collect_sorted_tuples


@pytest.fixture
def rows(spark):
    """Skewed input: a third of the rows have hot key -1, a third have a null key, and the rest have two rows per key."""
    return spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 6 END AS key"
    )


def get_min_id_per_key(df):
    return summarise(
        df.where("key IS NOT NULL"), ["key"], "min(id) AS first", GROUP_ROWS
    ).where("key != 7")


@pytest.mark.parametrize("how", ["inner", "left"])
@pytest.mark.parametrize("planning", ["spark", "cluster_plans"])
def test_skew_join_summaries_matches_plain_join(request, rows, how, planning):
    request.getfixturevalue(planning)
    expected = rows.join(get_min_id_per_key(rows).drop("group_rows"), "key", how)
    joined = skew_join_summaries(rows, get_min_id_per_key(rows), ["key"], "id", how)
    assert joined.columns == expected.columns and collect_sorted_tuples(
        joined
    ) == collect_sorted_tuples(expected)


def test_hot_and_null_keys_are_spread_across_partitions(rows, cluster_plans):
    joined = skew_join_summaries(rows, get_min_id_per_key(rows), ["key"], "id", "left")
    joined_pdf = joined.selectExpr("*", "spark_partition_id() AS task").toPandas()
    partitions_per_key = joined_pdf.fillna({"key": -2}).groupby("key")["task"].nunique()
    assert (
        partitions_per_key[-1] >= 3
        and partitions_per_key[-2] >= 8
        and partitions_per_key.drop([-1, -2]).max() == 1
    )


def test_many_to_many_skew_join_keeps_all_matches_and_spreads_hot_key(
    spark, rows, cluster_plans
):
    right_df = spark.range(-4, 50).selectExpr("id AS item", "greatest(id, -1) AS key")
    result = (
        skew_join(rows, right_df, ["key"], "id")
        .selectExpr("*", "spark_partition_id() AS task")
        .collect()
    )
    assert sorted(row[:-1] for row in result) == sorted(
        rows.join(right_df, "key").collect()
    )
    assert len({row.task for row in result if row.key == -1}) >= 3


def test_empty_input_returns_empty_result(rows, cluster_plans):
    assert skew_join_summaries(
        rows.limit(0), get_min_id_per_key(rows.limit(0)), ["key"], "id"
    ).isEmpty()
