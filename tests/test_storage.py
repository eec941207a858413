"""Tests for file system access, stored tables and named file output."""

import pickle
from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock

import pytest
from pyarrow.fs import LocalFileSystem, S3FileSystem
from pyspark.errors import PySparkException

from strainlens import workspace
from strainlens.sources.filesystem import TaskFileSystems
from strainlens.sources.named_files import write_named_files
from strainlens.sources.sheets import export_sheet
from strainlens.sources.stored import StoredTable
from tests.support import create_df, sort_rows, collect_sorted_tuples, write_files


def test_flat_and_recursive_listings_include_empty_and_hidden_files(storage, tmp_path):
    names = ["a.fa", ".b.fa", "_c.fa", "100% [d].fa"]
    folder = write_files(
        tmp_path / "my data",
        dict.fromkeys([*names, "e.FA", "x.fa/y/f.fa"], "") | {"a.fa": "ACGT"},
    )
    top_level_files = [(f"{folder}/{name}", 4 * (name == "a.fa")) for name in names]
    assert collect_sorted_tuples(
        storage.find(folder, [".fa"]), "path", "size_bytes"
    ) == sort_rows(top_level_files)
    recursive_df = storage.find(f"{folder}/", [".fa", ".fna"], recursive=True)
    assert collect_sorted_tuples(recursive_df, "path", "size_bytes") == sort_rows(
        [*top_level_files, (f"{folder}/x.fa/y/f.fa", 0)]
    )


def test_find_raises_on_no_matches_unless_allow_empty(storage, tmp_path):
    with pytest.raises(FileNotFoundError):
        storage.find(str(tmp_path), [".fa"])
    assert storage.find(str(tmp_path / "absent"), [".fa"], allow_empty=True).isEmpty()


def test_content_is_read_verbatim_or_null_if_undecodable(storage, tmp_path):
    write_files(tmp_path, {"a": "é\r\n", "b": b"\xff\xfe", "c": ""})
    content_df = storage.with_content(storage.listing(f"file://{tmp_path}"))
    assert collect_sorted_tuples(content_df, "right(path, 1)", "content") == [
        ("a", "é\r\n"),
        ("b", None),
        ("c", ""),
    ]


def test_task_filesystems_use_session_hadoop_config_for_s3(spark):
    # The credentials and endpoints are fake, and no connection is made.
    settings = {
        "fs.s3a.access.key": "made-up",
        "fs.s3a.secret.key": "made-up-too",
        "fs.s3a.endpoint": "store.invalid",
        "fs.s3a.endpoint.region": "eu-west-1",
        "fs.s3a.bucket.archive.endpoint": "archive.invalid",
    }
    hadoop_conf = spark._jsc.hadoopConfiguration()
    for name, value in settings.items():
        hadoop_conf.set(name, value)
    task_filesystems = pickle.loads(pickle.dumps(TaskFileSystems.of(spark)))
    for name in settings:
        hadoop_conf.unset(name)

    common_options = {
        "access_key": "made-up",
        "secret_key": "made-up-too",
        "region": "eu-west-1",
    }
    for bucket, endpoint in {
        "reads": "store.invalid",
        "archive": "archive.invalid",
    }.items():
        expected = S3FileSystem(endpoint_override=endpoint, **common_options)
        assert task_filesystems.resolve(f"s3a://{bucket}/run 1/a.fq") == (
            expected,
            f"{bucket}/run 1/a.fq",
        )
    assert task_filesystems.resolve("/lab/a.fq") == (LocalFileSystem(), "/lab/a.fq")


def test_missing_table_reads_as_empty_with_declared_schema(spark, tmp_path):
    df = StoredTable(spark, str(tmp_path / "table"), "id string, n bigint").read()
    assert df.dtypes == [("id", "string"), ("n", "bigint")] and df.isEmpty()


def test_rejects_unsupported_file_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        StoredTable(spark, str(tmp_path), "id string", file_format="xlsx")


def test_append_accumulates_rows_and_replace_can_read_from_same_table(spark, tmp_path):
    append_table, replace_table = (
        StoredTable(spark, str(tmp_path / name), "id bigint")
        for name in ("growing", "replaced")
    )
    append_table.append(spark.range(2))
    snapshot_df = append_table.read()
    append_table.append(spark.range(1))
    assert collect_sorted_tuples(snapshot_df) == [(0,), (1,)] and collect_sorted_tuples(
        append_table.read()
    ) == [(0,), (0,), (1,)]
    assert collect_sorted_tuples(
        spark.read.parquet(append_table.location), "id"
    ) == collect_sorted_tuples(append_table.read())
    (tmp_path / "replaced" / "version=8").mkdir(parents=True)
    replace_table.replace(snapshot_df)
    replace_table.replace(replace_table.read().selectExpr("id + 10 AS id"))
    assert collect_sorted_tuples(replace_table.read()) == [
        (10,),
        (11,),
    ] and replace_table.folders() == [f"{replace_table.location}/version=10"]


@pytest.mark.parametrize("write", [StoredTable.append, StoredTable.replace])
def test_failed_or_partially_committed_write_leaves_table_unchanged(
    spark, tmp_path, write
):
    table = StoredTable(spark, str(tmp_path), "id bigint")
    write(table, spark.range(1))
    with pytest.raises(PySparkException):
        write(
            table,
            spark.range(8).selectExpr("if(id = 7, raise_error('stopped'), id) AS id"),
        )
    Path(write(table, spark.range(5, 9)), "_SUCCESS").unlink()
    assert collect_sorted_tuples(table.read()) == [(0,)]


@pytest.mark.parametrize("separator", [",", "\t"])
def test_sheet_export_preserves_special_characters_and_overwrites_previous_export(
    spark, tmp_path, separator
):
    cells = [
        "a,b;c\td",
        '"',
        '""',
        "x\ny\n\n",
        "c\r\nr\r",
        " pad ",
        "\\",
        '\\"',
        "#菌",
        "",
        "nul\x00l",
        "\x00",
    ]
    rows = [(cell, cell) for cell in cells]
    export_sheet(
        create_df("a string, b string", [("old", "row")]),
        ["id", "x, %"],
        str(tmp_path),
        separator,
    )
    sheet_df = export_sheet(
        create_df("a string, b string", [*rows, ("id", None)]),
        ["id", "x, %"],
        str(tmp_path),
        separator,
    )
    assert collect_sorted_tuples(sheet_df) == sort_rows([*rows, ("id", "")])


def test_named_files_are_complete_and_ordered_and_invalid_names_are_rejected(
    spark, tmp_path
):
    valid_names = ["a.txt", "b\\ %41", "ü" * 125 + "x.txt"]
    invalid_names = ["../b.txt", "ü" * 128]
    names = valid_names + invalid_names
    lines_df = create_df(
        "file_name string, n int, text string",
        [(name, -n, str(n)) for name in names for n in range(300)],
    )
    for _ in range(2):
        assert write_named_files(lines_df, str(tmp_path / "out"), "n") == 3
    files = [
        path
        for path in tmp_path.rglob("*")
        if path.is_file() and "_rejects" not in path.parts
    ]
    content_by_name = {path.name: path.read_text() for path in files}
    assert content_by_name == {
        name: "".join(f"{n}\n" for n in reversed(range(300))) for name in valid_names
    }
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/out/_rejects").read()
    ) == [(name,) for name in invalid_names]


def test_scratch_folders_are_under_configured_checkpoint_folder(spark):
    folder = Path(workspace.new_scratch_folder(spark, "test").removeprefix("file:"))
    assert folder.is_relative_to(spark.conf.get(workspace.CHECKPOINT_SETTING))


def test_checkpoint_folder_is_required_on_a_cluster():
    spark_context = Mock(master="yarn", **{"getCheckpointDir.return_value": None})
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_checkpoint_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )
