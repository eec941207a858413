"""Tests for partition-level writes and failure recovery in the QC table and the attribute store."""

import re
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from strainlens import schemas
from strainlens.jobs.bookkeeping import open_attribute_store, merge_attribute_updates
from strainlens.jobs.classification_qc import QcTable, load_reports
from strainlens.sources.partitioned import BUCKETS_SETTING, BucketedTable
from tests.support import (
    at,
    create_df,
    list_parquet_files,
    make_clean_sample_reports,
    collect_sorted_tuples,
    write_files,
)


def get_changed_buckets(files_before: set[str], folder: Path) -> set[str]:
    return {
        Path(name).parent.name
        for name in files_before ^ list_parquet_files(folder)
        if "/bucket=" in name
    }


def get_query_plan(df, capsys) -> str:
    df.explain()
    return capsys.readouterr().out


def test_load_rewrites_one_bucket_and_run_lookup_prunes_partitions(
    spark, storage, tmp_path, capsys
):
    def load(files, **options):
        folder = write_files(tmp_path / "in", files)
        return load_reports(
            storage, folder, f"{tmp_path}/table", f"{tmp_path}/quarantine", **options
        )

    valid_reports = {
        name: text
        for run in range(12)
        for name, text in make_clean_sample_reports(f"R{run}_1").items()
    }
    load(valid_reports | {"R3_2_16S.kreport": ""})
    files_before = list_parquet_files(tmp_path / "table")
    qc_df = load(
        make_clean_sample_reports("R3_2") | make_clean_sample_reports("R3_3"),
        reopen=["MISSING_REPORT"],
    )
    assert (
        len(get_changed_buckets(set(), tmp_path / "table")) > 4
        and len(get_changed_buckets(files_before, tmp_path / "table")) == 1
    )
    assert collect_sorted_tuples(
        spark.read.parquet(f"{tmp_path}/table"), *qc_df.columns
    ) == collect_sorted_tuples(qc_df)

    run_df = QcTable(spark, f"{tmp_path}/table").of_run("R3")
    assert collect_sorted_tuples(run_df, "sample_id", "load_no", "first_load_no") == [
        ("R3_1", 1, 1),
        ("R3_2", 2, 1),
        ("R3_3", 2, 2),
    ]
    assert "PartitionFilters: [isnotnull(bucket" in get_query_plan(run_df, capsys)


def test_single_key_update_rewrites_one_bucket_and_read_is_scan_only(
    spark, tmp_path, capsys
):
    def merge(day, keys):
        rows = [
            (100 * day + key, f"key{key}", at(day), [("day", str(day))]) for key in keys
        ]
        return merge_attribute_updates(
            create_df(schemas.ATTR_UPDATES, rows), str(tmp_path)
        )

    spark.conf.set(BUCKETS_SETTING, "5")
    merge(1, range(60))
    spark.conf.unset(BUCKETS_SETTING)
    files_before = list_parquet_files(tmp_path)
    merged_df = merge(2, [7])
    assert (
        len(files_before) == 5
        and len(get_changed_buckets(files_before, tmp_path)) == 1
        and merged_df.count() == 60
    )
    assert collect_sorted_tuples(
        open_attribute_store(spark, str(tmp_path)).look_up("key7"), "value"
    ) == [("2",)]
    assert not re.search("Exchange|Aggregate|Join", get_query_plan(merged_df, capsys))


def test_failed_merge_or_interrupted_swap_does_not_lose_or_duplicate_rows(
    spark, tmp_path
):
    table = BucketedTable.at(spark, str(tmp_path), "key string, n bigint", "key")
    source_df = spark.range(40).selectExpr("string(id) AS key", "id AS n")
    table.upsert(source_df, ["key"])
    with pytest.raises(PySparkException):
        table.merge(
            source_df,
            lambda existing_df, _: existing_df.selectExpr(
                "key", "if(n = 39, raise_error('stopped'), 0) AS n"
            ),
        )
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(source_df)

    # Simulate a Spark crash between deleting a partition and renaming its staged replacement.
    bucket_dir = next(Path(table.location).glob("bucket=*"))
    (bucket_dir.parent / ".spark-staging-stopped").mkdir()
    bucket_dir.rename(bucket_dir.parent / ".spark-staging-stopped" / bucket_dir.name)
    assert collect_sorted_tuples(table.read()) == collect_sorted_tuples(source_df)
    table.insert_new(
        spark.range(42).selectExpr("string(id) AS key", "-id AS n"), ["key"]
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path)), "count(*)", "count_if(n < 0)"
    ) == [(42, 2)]
