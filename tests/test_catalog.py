"""File-based tests for lists, references, manifests, attributes and manually maintained sheets."""

import csv
import io
import logging
import random
from pathlib import Path

import pytest

from strainlens import schemas
from strainlens.jobs import bookkeeping, manifests, references
from strainlens.operators.catalog import sheets
from strainlens.operators.catalog.selection import SampleFilter
from strainlens.sources.stored import StoredTable
from tests.support import (
    at,
    create_df,
    sort_rows,
    list_parquet_files,
    collect_sorted_tuples,
    write_files,
)

REFERENCE_LIST = """# made up for the test
Aa_bb:
- ASM1v1
- GCF_1.3
- GCA_1.2
Aa_cc:
- ASM2
Aa_twin:
- ASM1v1
Aa_lost:
- ASM9
"""
LABEL_LIST = "R_1: Aa_bb\nR_2: Aa_cc\nR_3: aa bb\nR_4:\n"


@pytest.fixture
def lists(storage, tmp_path):
    folder = write_files(
        tmp_path / "lists", {"refs": REFERENCE_LIST, "labels": LABEL_LIST}
    )
    return {
        "labels": bookkeeping.read_label_lists(storage, [f"{folder}/labels"]),
        "species_refs": bookkeeping.read_reference_lists(storage, [f"{folder}/refs"]),
    }


@pytest.mark.parametrize(
    "read", [bookkeeping.read_label_lists, bookkeeping.read_reference_lists]
)
def test_missing_list_returns_empty_unless_critical(storage, tmp_path, read):
    assert read(storage, [f"{tmp_path}/absent.yaml"]).isEmpty()
    with pytest.raises(FileNotFoundError, match="absent.yaml"):
        read(storage, [f"{tmp_path}/absent.yaml"], critical=True)


def test_reference_list_species_filter_requires_exact_match(storage, tmp_path):
    paths = [write_files(tmp_path, {"refs": REFERENCE_LIST}) + "/refs"]
    section_df = bookkeeping.read_reference_lists(storage, paths, species="Aa_bb")
    assert collect_sorted_tuples(section_df, "assembly", "refseq_id", "genbank_id") == [
        ("ASM1v1", "GCF_1.3", "GCA_1.2")
    ]
    with pytest.raises(ValueError, match="aa_bb"):
        bookkeeping.read_reference_lists(storage, paths, species="aa_bb")


def test_label_merge_is_idempotent(lists, tmp_path):
    initial_df = create_df(
        "sample_id string, species string",
        [("R_0", "Aa_bb"), ("R_1", "Aa_bb"), ("R_4", "Aa_bb")],
    )
    first_df, second_df = (
        bookkeeping.merge_label_entries(
            lists["labels"], f"{tmp_path}/labels", initial_df
        )
        for _ in range(2)
    )
    outcomes = [
        outcome
        for _, outcome in collect_sorted_tuples(first_df, "sample_id", "outcome")
    ]
    assert outcomes == ["KEPT", "KEPT", "INSERTED", "INSERTED", "UPDATED"]
    assert collect_sorted_tuples(
        second_df, "sample_id", "species", "outcome"
    ) == collect_sorted_tuples(first_df, "sample_id", "species", "'KEPT'")


def test_resolve_references_reports_rejects_and_genome_problems(
    spark, storage, lists, tmp_path
):
    genome_folder = write_files(
        tmp_path / "genomes", {"GCF_1.3_ASM1v1_genomic.fna": ""}
    )
    resolved_df = references.resolve_references(
        **lists,
        storage=storage,
        genome_folder=genome_folder,
        output_folder=str(tmp_path),
    )
    actual = collect_sorted_tuples(
        resolved_df, "sample_id", "reported_species", "fasta_count"
    )
    assert actual == [("R_1", "Aa_twin", 1), ("R_2", "Aa_cc", 0)]
    rejects_df = StoredTable(spark, f"{tmp_path}/unresolved_labels").read()
    assert collect_sorted_tuples(rejects_df, "sample_id", "reason", "suggestion") == [
        ("R_3", "MISSPELT", "Aa_bb"),
        ("R_4", "NO_LABEL", None),
    ]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/genome_problems").read(), "sample_id"
    ) == [("R_2",)]


def test_genome_folder_check_lists_pending_actions(storage, lists, tmp_path, caplog):
    archive = write_files(tmp_path / "archive", {"x_ASM2.fna": ""})

    def run_check(working_files, species_refs=lists["species_refs"]):
        working_folder = write_files(
            tmp_path / "working", dict.fromkeys(working_files, "")
        )
        return collect_sorted_tuples(
            references.check_genome_folder(
                storage, working_folder, archive, species_refs, f"{tmp_path}/work"
            )
        )

    assert run_check(["ASM1v1.fna", "ASM1v1.fna.bwt", "b.fna"]) == [
        ("COPY_AND_INDEX", "ASM2", "Aa_cc", [f"{archive}/x_ASM2.fna"]),
        ("INDEX", f"{tmp_path}/working/b.fna", None, []),
        ("NOT_FOUND", "ASM9", "Aa_lost", []),
    ]
    with caplog.at_level(logging.INFO, "strainlens"):
        assert run_check(["b.fna.bwt", "ASM2_ASM9.fa", "ASM2_ASM9.fa.bwt"]) == []
    assert "Nothing is left" in caplog.text
    with pytest.raises(ValueError):
        run_check([], lists["species_refs"].limit(0))
    with pytest.raises(FileNotFoundError):
        references.check_genome_folder(
            storage,
            f"{tmp_path}/absent",
            archive,
            lists["species_refs"],
            f"{tmp_path}/work",
        )


def test_accession_lookup_uses_given_glob_pattern(spark, storage, tmp_path):
    archive = write_files(
        tmp_path / "archive",
        dict.fromkeys(["g_A.1.gbk", "g_A.11.gbk", "A.2.gbk", "g_A.2.fna"], ""),
    )
    accessions_df = create_df(
        "accession string, species string", [("A.1", "Aa_bb"), ("A.2", "Aa_cc")]
    )
    result_df = references.look_up_accessions(
        accessions_df, storage, archive, f"{tmp_path}/lost", prefix="?_", suffix=".gbk"
    )
    assert collect_sorted_tuples(result_df, "accession", "paths") == [
        ("A.1", [f"{archive}/g_A.1.gbk"]),
        ("A.2", []),
    ]
    assert collect_sorted_tuples(StoredTable(spark, f"{tmp_path}/lost").read()) == [
        ("A.2", "Aa_cc")
    ]


def test_label_list_round_trips(storage, tmp_path):
    labels_df = create_df(
        "sample_id string, species string", [("R_1", "Aa_bb"), ("R_проба", "Aa_cc")]
    )
    part_files = list(
        map(
            str,
            Path(bookkeeping.write_label_list(labels_df, str(tmp_path))).glob("part-*"),
        )
    )
    assert collect_sorted_tuples(
        bookkeeping.read_label_lists(storage, part_files), "sample_id", "species"
    ) == collect_sorted_tuples(labels_df)


def test_read_manifest_respects_subfolder_option_and_sample_filter(
    spark, storage, tmp_path
):
    names = [
        "R_1_1.fq.gz",
        "R_1_2.fq.gz",
        "R_11_1.fastq.gz",
        "R/R_2_1.fq.gz",
        "x1.fq.gz",
    ]
    reads_folder = write_files(tmp_path / "fq", dict.fromkeys(names, ""))

    def build_manifest(**options):
        return collect_sorted_tuples(
            manifests.write_read_manifest(
                storage, reads_folder, f"{tmp_path}/out", **options
            ),
            "sample_id",
            "paired",
        )

    assert build_manifest(subfolders=False) == [("R_1", True), ("R_11", False)]
    assert build_manifest(
        samples=SampleFilter(include=["R_1", "R_2"], exclude=["R_1"])
    ) == [("R_2", False)]
    assert collect_sorted_tuples(
        StoredTable(spark, f"{tmp_path}/out/rejects").read(), "path"
    ) == [(f"{reads_folder}/x1.fq.gz",)]
    with pytest.raises(FileNotFoundError):
        manifests.write_read_manifest(storage, f"{tmp_path}/out", f"{tmp_path}/out")


def test_attributes_are_upserted_and_interrupted_merge_leaves_store_unchanged(
    spark, tmp_path, stop_at
):
    def merge(day, **documents):
        rows = [
            (10 * day + i, key, at(day), list(attrs.items()))
            for i, (key, attrs) in enumerate(documents.items())
        ]
        bookkeeping.merge_attribute_updates(
            create_df(schemas.ATTR_UPDATES, rows), str(tmp_path)
        )

    def read_attributes():
        return collect_sorted_tuples(
            bookkeeping.open_attribute_store(spark, str(tmp_path)).read(),
            "doc_key",
            "name",
            "value",
        )

    merge(1, k={"a": "1", "b": "2"})
    with stop_at("buckets="):
        merge(2, k={"b": "9", "c": "3"}, m={"x": "1"})
    assert read_attributes() == [("k", "a", "1"), ("k", "b", "2")]
    merge(2, k={"b": "9", "c": "3"}, m={"x": "1"})
    merge(1, k={"a": "1", "b": "2"})
    assert read_attributes() == [
        ("k", "a", "1"),
        ("k", "b", "9"),
        ("k", "c", "3"),
        ("m", "x", "1"),
    ]
    assert (
        collect_sorted_tuples(
            spark.read.parquet(str(tmp_path)), "doc_key", "name", "value"
        )
        == read_attributes()
    )


def generate_random_sheet(rng):
    headers = [
        "id",
        *rng.choices(
            [
                "id",
                "ID",
                "note",
                "Note",
                "Note [2]",
                "a.b `c`",
                "source_path",
                "x, %",
                "",
            ],
            k=4,
        ),
    ]
    cells = [
        "",
        "",
        " a ",
        "1",
        "2",
        "3",
        "4",
        'say "hi"',
        "two\nlines\n",
        "a,b;c",
        "菌",
    ]
    buffer = io.StringIO()
    writer = csv.writer(
        buffer, delimiter=rng.choice(",;"), lineterminator=rng.choice(["\n", "\r\n"])
    )
    writer.writerows(
        [headers, *(rng.choices(cells, k=rng.randrange(8)) for _ in range(3))]
    )
    return buffer.getvalue().rstrip("\r\n") if rng.random() < 0.5 else buffer.getvalue()


def merge_expected_sheets(sheet_files):
    columns, records_by_id = set(), {}
    for path, _, content in sheet_files:
        headers, *rows = csv.reader(
            io.StringIO(content), delimiter=";" if content.startswith("id;") else ","
        )
        columns |= set(headers) - {"id", ""}
        for row in filter(lambda row: row and row[0], rows):
            records_by_id.setdefault(
                row[0], (path, dict(reversed(list(zip(headers, row, strict=False)))))
            )
    return [
        (key, name, cells.get(name) or None, path)
        for key, (path, cells) in records_by_id.items()
        for name in columns
    ]


@pytest.mark.parametrize("file_format", ["parquet", "csv"])
def test_append_sheets_evolves_schema_and_keeps_first_record_per_id(
    spark, tmp_path, file_format
):
    rng = random.Random(8)
    valid_files = [
        (f"/{i}.qc.csv", at(i // 2), generate_random_sheet(rng)) for i in range(8)
    ]
    # Synthetic sheets that are deliberately malformed.
    malformed_contents = [
        None,
        "",
        "name,x\nq,1",
        'id,y\nq,"open',
        'id,y\nq,a"b',
        'id,y\nq,"a"b',
    ]
    for batch in (
        valid_files[:2],
        [(f"/bad{i}", at(), content) for i, content in enumerate(malformed_contents)]
        + valid_files,
    ):
        result_df = bookkeeping.append_sheets(
            create_df(schemas.INBOX_FILES, batch), str(tmp_path), file_format
        )
    assert collect_sorted_tuples(
        sheets.as_records(result_df), "id", "explode(cells)", "source_path"
    ) == sort_rows(merge_expected_sheets(valid_files))


def test_new_sheet_writes_only_its_own_rows_and_columns(spark, tmp_path):
    def load(*contents):
        files_df = create_df(
            schemas.INBOX_FILES,
            [(f"/{i}", at(i), text) for i, text in enumerate(contents)],
        )
        return bookkeeping.append_sheets(files_df, str(tmp_path))

    contents = ["id,note,x\na,old,1", "id,Note,x\na,lost,2\nb,new,3", "id,unused\n"]
    load(contents[0])
    existing_files = list_parquet_files(tmp_path)
    result_df = load(*contents)
    assert result_df.columns == ["id", "source_path", "note", "x", "Note [2]", "unused"]
    assert collect_sorted_tuples(result_df) == [
        ("a", "/0", "old", "1", None, None),
        ("b", "/1", None, "3", "new", None),
    ]
    new_files = list_parquet_files(tmp_path) - existing_files
    assert existing_files < list_parquet_files(tmp_path) and collect_sorted_tuples(
        spark.read.parquet(*new_files)
    ) == [("b", "/1", "3", "new", None)]
    assert (
        collect_sorted_tuples(load(*contents)) == collect_sorted_tuples(result_df)
        and list_parquet_files(tmp_path) == existing_files | new_files
    )


def test_stores_sheet_exceeding_spreadsheet_column_limit(spark, tmp_path):
    names = ",".join(map(str, range(17_000)))
    files_df = create_df(
        schemas.INBOX_FILES,
        [("/wide", at(), f"id,{names}\nw,{names}"), ("/narrow", at(), "id,x\nn,1")],
    )
    headers_df, records_df = bookkeeping.store_sheet_records(files_df, str(tmp_path))
    assert headers_df.count() == 17_001 and collect_sorted_tuples(
        records_df, "id", "cells['16999']"
    ) == [("n", None), ("w", "16999")]


def test_append_sheets_rejects_unsupported_format(spark, tmp_path):
    with pytest.raises(ValueError, match="xlsx"):
        bookkeeping.append_sheets(
            create_df(schemas.INBOX_FILES, []), str(tmp_path), "xlsx"
        )
