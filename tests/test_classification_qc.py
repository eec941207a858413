"""File-based tests for classification QC, checked against manually calculated values."""

import csv
from pathlib import Path

import pytest

from strainlens.jobs.classification_qc import (
    QcTable,
    audit_reports,
    export_qc_sheet,
    import_qc_sheet,
    load_reports,
)
from strainlens.operators.reports.qc_table import SHEET_HEADERS
from strainlens.sources.storage import FileSystemStorage
from strainlens.sources.stored import StoredTable
from tests.support import (
    make_contaminant_report,
    collect_by_key,
    report,
    make_clean_sample_reports,
    collect_sorted_tuples,
    write_files,
)

HEADING_TEMPLATE = "Идентифицировано: {}% ридов ({}).\n\n"
SINGLE_TAXON_REPORT = report((50, 50, "S", "avium"))

# Report overrides per specimen. The default is a sample with 1000 uncontaminated reads of one species.
SPECIMENS = {
    "10": {
        "human": report(
            (900, 900, "U", "unclassified"),
            (100, 10, "R", "root"),
            (90, 90, "S", "Homo sapiens"),
        ),
        "fungi": make_contaminant_report(1000, 20),
        "myco": report(
            (40, 30, "G1", "MAC"),
            (10, 10, "G1", "MTB complex"),
            (100, 100, "S", "avium"),
            (7, 7, "S1", "hominissuis"),
            (7, 7, "S1", "avium"),
            (0, 0, "S1", "zero"),
        ),
        "16S": None,
    },
    "1": {"myco": report((50, 50, "S", 'NA "x", y'))},
    "four": {"human": make_contaminant_report(1000, 40)},
    "five": {"human": make_contaminant_report(1000, 50)},
    "ten": {"human": make_contaminant_report(1000, 100)},
    "nohuman": {"human": None},
    "noroot": {"human": report((1000, 1000, "U", "unclassified"))},
    "empty": {"human": "", "myco": "not\ta\treport\n"},
    "zerofirst": {
        "human": make_contaminant_report(0, 0),
        "fungi": make_contaminant_report(500, 0),
    },
    "noreads": dict.fromkeys(
        ("human", "fungi", "myco", "16S"), make_contaminant_report(0, 0)
    ),
    "repeat": {
        "myco": report(
            (5, 5, "S", "avium"),
            (3, 3, "S", "kansasii"),
            (2, 2, "S", "avium"),
            (0, 0, "S", "avium"),
        )
    },
    "zerorank": {
        "16S": report((9, 0, "S", "avium")),
        "myco": report((9, 0, "S", "avium")),
    },
}


def make_specimen_files():
    default_reports = {
        "human": make_contaminant_report(1000, 0),
        "fungi": make_contaminant_report(1000, 0),
        "myco": SINGLE_TAXON_REPORT,
        "16S": SINGLE_TAXON_REPORT,
    }
    files = {
        f"human_batch/RUN1_{specimen}_{db}.kreport": text
        for specimen, overrides in SPECIMENS.items()
        for db, text in (default_reports | overrides).items()
        if text is not None
    }
    return files | {
        "sample.kreport": SINGLE_TAXON_REPORT,
        "rerun/RUN1_10_myco.kreport": "cut\tshort",
    }


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    root = tmp_path_factory.mktemp("qc")
    reports_folder = write_files(root / "reports", make_specimen_files())
    load_reports(
        FileSystemStorage(spark), reports_folder, f"{root}/table", f"{root}/quarantine"
    )
    return root


@pytest.fixture(scope="module")
def qc(spark, folder):
    return collect_by_key(QcTable(spark, f"{folder}/table").read())


EXPECTED = {
    "10": {
        "total_reads": 1000,
        "contamination_pct": 12.0,
        "main_taxon_g1": "MAC",
        "main_pct_g1": 66.0,
        "list_g1": HEADING_TEMPLATE.format("4.0", 40)
        + "MAC: 66.0%\nMTB complex: 22.0%",
        "main_pct_s": 88.0,
        "isolate90_s": False,
        "main_taxon_s1": "hominissuis",
        "list_s1": HEADING_TEMPLATE.format("1.4", 14)
        + "hominissuis: 44.0%\navium: 44.0%",
        "list_16s": None,
        "s16_status": "MISSING_REPORT",
    },
    "1": {
        "main_taxon_s": 'NA "x", y',
        "main_taxon_g1": None,
        "isolate90_g1": False,
        "list_g1": None,
        "myco_status": "OK",
    },
    "four": {"isolate95_s": True, "isolate90_s": True},
    "five": {"isolate95_s": False, "isolate90_s": True},
    "ten": {"isolate95_s": False, "isolate90_s": True},
    "nohuman": {
        "contamination_status": "MISSING_REPORT",
        "contamination_pct": None,
        "main_pct_s": 1.0,
    },
    "noroot": {
        "contamination_status": "NO_ROOT",
        "contamination_pct": None,
        "isolate90_s": False,
    },
    "empty": {"contamination_status": "EMPTY_REPORT", "myco_status": "EMPTY_REPORT"},
    "zerofirst": {"total_reads": 500, "contamination_pct": 0.0},
    "noreads": {
        "total_reads": 0,
        "contamination_status": "NO_READS",
        "myco_status": "NO_TAXA",
    },
    "repeat": {
        "list_s": HEADING_TEMPLATE.format("1.0", 10) + "kansasii: 30.0%\navium: 20.0%"
    },
    "zerorank": {
        "list_16s": HEADING_TEMPLATE.format("0.0", 0),
        "list_s": None,
        "main_taxon_s": None,
        "s16_status": "OK",
    },
}


@pytest.mark.parametrize("specimen", EXPECTED)
def test_qc_row(qc, specimen):
    assert {
        column: qc[f"RUN1_{specimen}"][column] for column in EXPECTED[specimen]
    } == EXPECTED[specimen]


def test_quarantine_covers_opened_files_and_audit_covers_all_files(
    spark, storage, folder
):
    columns = ("substring_index(path, '/', -1)", "line_no", "reason")
    quarantine_rows = collect_sorted_tuples(
        StoredTable(spark, f"{folder}/quarantine").read(), *columns
    )
    assert quarantine_rows == [
        ("RUN1_empty_human.kreport", 0, "EMPTY_REPORT"),
        ("RUN1_empty_myco.kreport", 0, "EMPTY_REPORT"),
        ("RUN1_empty_myco.kreport", 1, "FIELD_COUNT"),
        ("sample.kreport", 0, "BAD_NAME"),
    ]
    audit_rows = collect_sorted_tuples(
        audit_reports(storage, f"{folder}/reports", f"{folder}/audit"), *columns
    )
    assert audit_rows == [
        ("RUN1_10_myco.kreport", 0, "EMPTY_REPORT"),
        ("RUN1_10_myco.kreport", 1, "FIELD_COUNT"),
        *quarantine_rows,
    ]


def test_exported_sheet_is_valid_csv(spark, folder):
    export_qc_sheet(spark, f"{folder}/table", f"{folder}/sheet", ";")
    rows = {}
    for part_file in Path(folder, "sheet").rglob("*.csv"):
        with part_file.open(newline="", encoding="utf-8") as csv_file:
            rows |= {row["id"]: row for row in csv.DictReader(csv_file, delimiter=";")}
    header = list(rows["RUN1_10"])
    assert header[:6] == [
        "id",
        "main_species_G1",
        "main_G1_%",
        "95%_isolate_G1",
        "90%_isolate_G1",
        "list_G1",
    ]
    assert header[16:] == ["16S_list", "contamination, %", "total_reads"]
    assert list(rows["RUN1_10"].values())[1:6] == [
        "MAC",
        "66.0",
        "False",
        "False",
        EXPECTED["10"]["list_g1"],
    ]
    assert list(rows["RUN1_10"].values())[16:] == ["REANALYSIS", "12.0", "1000"]
    assert list(rows["RUN1_empty"].values())[1:6] == [
        "REANALYSIS",
        "",
        "False",
        "False",
        "REANALYSIS",
    ]
    assert rows["RUN1_empty"]["contamination, %"] == "REANALYSIS"


def test_importing_existing_sheet_preserves_cell_values(spark, folder, tmp_path):
    exported_rows = collect_sorted_tuples(
        export_qc_sheet(spark, f"{folder}/table", f"{tmp_path}/exported")
    )
    with (tmp_path / "old.csv").open("w", newline="", encoding="utf-8-sig") as csv_file:
        repeated_marker_rows = (
            [*row[:17], row[17] * (100 if row[17] == "REANALYSIS" else 1), row[18]]
            for row in exported_rows
        )
        csv.writer(csv_file).writerows(
            [
                SHEET_HEADERS.values(),
                *repeated_marker_rows,
                [exported_rows[0][0], *exported_rows[1][1:]],
            ]
        )
    imported = collect_by_key(
        import_qc_sheet(spark, f"{tmp_path}/old.csv", f"{tmp_path}/table")
    )
    assert (
        imported["RUN1_noroot"]["contamination_status"] == "REANALYSIS"
        and imported["RUN1_four"]["isolate95_s"]
    )
    assert (
        collect_sorted_tuples(
            export_qc_sheet(spark, f"{tmp_path}/table", f"{tmp_path}/again")
        )
        == exported_rows
    )


def test_load_raises_when_folder_has_no_reports(storage, tmp_path):
    with pytest.raises(FileNotFoundError):
        load_reports(
            storage,
            write_files(tmp_path, {"a.txt": ""}),
            f"{tmp_path}/table",
            f"{tmp_path}/quarantine",
        )


class SpyStorage(FileSystemStorage):
    def with_content(self, files_df):
        self.opened = {row.sample_id for row in files_df.collect()}
        return super().with_content(files_df)


def test_incremental_load_skips_existing_samples_unless_reopened(spark, tmp_path):
    storage = SpyStorage(spark)
    table = QcTable(spark, f"{tmp_path}/table")

    def load(files, **options):
        folder = write_files(tmp_path / "in", files)
        load_reports(
            storage, folder, f"{tmp_path}/table", f"{tmp_path}/quarantine", **options
        )
        return collect_sorted_tuples(
            table.outcomes(), "sample_id", "outcome", "main_taxon_s"
        )

    load(make_clean_sample_reports("R_1") | {"R_2_human.kreport": ""})
    second_outcomes = load(
        make_clean_sample_reports("R_1", "changed")
        | make_clean_sample_reports("R_2")
        | make_clean_sample_reports("R_12")
    )
    assert second_outcomes == [
        ("R_1", "KEPT", "avium"),
        ("R_12", "INSERTED", "avium"),
        ("R_2", "KEPT", None),
    ]
    assert storage.opened == {"R_12"}
    third_outcomes = load({}, reopen=["MISSING_REPORT"])
    assert third_outcomes == [
        ("R_1", "KEPT", "avium"),
        ("R_12", "KEPT", "avium"),
        ("R_2", "REPLACED", "avium"),
    ]


def test_interrupted_load_recovers_without_data_loss_or_duplicates(
    spark, storage, tmp_path, stop_at
):
    folder = write_files(
        tmp_path / "in",
        make_clean_sample_reports("R_1") | {"R_2_myco.kreport": "", "bad.kreport": ""},
    )
    load_args = (storage, folder, f"{tmp_path}/table", f"{tmp_path}/quarantine")
    with stop_at("/table/"):
        load_reports(*load_args)
    assert collect_sorted_tuples(load_reports(*load_args), "sample_id", "load_no") == [
        ("R_1", 1),
        ("R_2", 1),
    ]
    assert collect_sorted_tuples(load_reports(*load_args), "sample_id", "load_no") == [
        ("R_1", 1),
        ("R_2", 1),
    ]
    assert StoredTable(spark, f"{tmp_path}/quarantine").read().count() == 2
