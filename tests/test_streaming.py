"""Tests for streaming jobs with edge-case batch boundaries, duplicate deliveries and failures."""

import random
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from strainlens import schemas
from strainlens.conventions import DATABASES
from strainlens.plans.statements import render_statement
from strainlens.streaming.attributes import AttributeStream
from strainlens.streaming.classification_qc import ClassificationQcStream, gate
from strainlens.streaming.mate_pairing import MatePairingStream
from strainlens.streaming.quality_tables import QualityTablesStream
from strainlens.streaming.report_arrivals import ReportArrivalsStream
from strainlens.workspace import get_partition_count
from tests.awkward_rows import generate_edge_case_rows
from tests.support import (
    create_arrow_table,
    assert_matches_sql,
    at,
    create_df,
    list_parquet_files,
    make_clean_sample_reports,
    collect_sorted_tuples,
)

QUALITY_COLUMNS = [
    "sample_id",
    "kind",
    "valid_reports",
    "invalid_reports",
    "report_id",
    "complete_pct",
    "n50",
]


def ingest_batch(job, rows):
    create_df(job.schema, rows).coalesce(1).write.parquet(
        job.arrival_folder, mode="append"
    )
    job.catch_up()


@pytest.mark.parametrize(
    ("job_type", "table", "name", "last_table", "columns"),
    [
        (
            QualityTablesStream,
            "quality_reports",
            "stream_quality_tables",
            "assembly_r2",
            QUALITY_COLUMNS,
        ),
        (AttributeStream, "attr_updates", "stream_attribute_upsert", "activity", ["*"]),
        (
            ReportArrivalsStream,
            "report_lines",
            "stream_report_arrivals",
            "daily",
            ["*"],
        ),
    ],
)
def test_result_is_unaffected_by_ordering_duplicates_and_restart(
    spark, tmp_path, stop_at, job_type, table, name, last_table, columns
):
    tables = generate_edge_case_rows()
    for table_name, table_rows in tables.items():
        pq.write_table(
            create_arrow_table(schemas.TABLES[table_name], table_rows),
            tmp_path / f"{table_name}.parquet",
        )
    rows = random.Random(1).sample(tables[table], len(tables[table]))
    job = job_type(spark, f"{tmp_path}/in", f"{tmp_path}/out")
    ingest_batch(job, rows[: len(rows) * 2 // 3])
    with stop_at(f"/{last_table}/"):
        ingest_batch(job, rows[len(rows) // 3 :])
    ingest_batch(job, rows[-10:])
    assert_matches_sql(job.result().select(columns), render_statement(name), tmp_path)


def test_invalid_report_is_quarantined_once(spark, tmp_path):
    job = QualityTablesStream(spark, f"{tmp_path}/in", str(tmp_path))
    for _ in range(2):
        ingest_batch(job, [(1, "R_1", "assembly", at(), "N50\n")] * 2)
    assert collect_sorted_tuples(job.quarantine().read(), "report_id") == [(1,)]


def files(sample_id, day, dbs, folder="m", species="avium"):
    reports = make_clean_sample_reports(sample_id, species)
    return [
        (
            f"/{folder}/{sample_id}_{db}.kreport",
            at(day),
            reports[f"{sample_id}_{db}.kreport"],
        )
        for db in dbs.split()
    ]


def test_samples_are_emitted_on_completion_or_timeout_and_late_files_are_recorded(
    spark, tmp_path, stop_at
):
    job = ClassificationQcStream(spark, f"{tmp_path}/in", str(tmp_path))
    ingest_batch(
        job,
        files("R_1", 0, "human fungi 16S")
        + files("R_2", 0, "human")
        + files("R_1", 7, "myco"),
    )
    assert job.result().isEmpty()
    with stop_at("/classification_qc/"):
        ingest_batch(
            job,
            files("R_1", 7, "myco", "b", "same instant")
            + files("R_2", 7.5, "myco")
            + files("R_3", 8, "myco"),
        )
    ingest_batch(job, files("R_1", 9, "myco", "a", "too late"))
    with stop_at("/classification_qc/"):
        job.finish()
    job.finish()
    assert collect_sorted_tuples(
        job.result(), "sample_id", "gate", "released_at", "main_taxon_s"
    ) == [
        ("R_1", "COMPLETE", at(7), "same instant"),
        ("R_2", "TIMEOUT", at(7), None),
        ("R_3", "TIMEOUT", at(15), "avium"),
    ]
    assert collect_sorted_tuples(job.late_files().read(), "path") == [
        ("/a/R_1_myco.kreport",),
        ("/m/R_2_myco.kreport",),
    ]


def test_state_retains_only_candidate_reports_for_sample_with_many_reruns(
    spark, tmp_path
):
    job = ClassificationQcStream(spark, f"{tmp_path}/in", str(tmp_path))
    reruns = [
        file
        for rerun in range(300)
        for file in files("C_1", rerun / 100, "human myco", f"m{rerun:03d}")
    ]
    ingest_batch(job, reruns + files("C_1", 4, "myco", "a"))
    state_df = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/progress")
        .selectExpr("value.groupState.held.path")
    )
    assert collect_sorted_tuples(state_df) == [
        (["/m000/C_1_human.kreport", "/m000/C_1_myco.kreport", "/a/C_1_myco.kreport"],)
    ]


def test_sample_past_cutoff_within_its_batch_is_finalized_in_one_state_update(
    spark, tmp_path
):
    job = ClassificationQcStream(spark, f"{tmp_path}/in", str(tmp_path))
    # Synthetic edge cases: duplicate reports, null and empty content, and null or invalid file names.
    rows = files("R_1", 0, "human fungi 16S myco") * 2 + files(
        "R_1", 1, "myco", "a", "too late"
    )
    rows += [("/m/R_2_myco.kreport", at(1), None), ("/m/R_2_16S.kreport", at(8), "")]
    rows += [
        (None, at(2), ""),
        ("/m/unnamed.kreport", at(2), ""),
        *files("R_3", 9, "human fungi 16S myco"),
    ]
    create_df(job.schema, rows).coalesce(1).write.parquet(job.arrival_folder)
    query = job.start(availableNow=True)
    query.awaitTermination()
    assert collect_sorted_tuples(
        job.result(),
        "sample_id",
        "gate",
        "released_at",
        "main_taxon_s",
        "myco_status",
        "s16_status",
    ) == [
        ("R_1", "COMPLETE", at(0), "avium", "OK", "OK"),
        ("R_2", "TIMEOUT", at(8), None, "EMPTY_REPORT", "EMPTY_REPORT"),
    ]
    assert collect_sorted_tuples(job.late_files().read(), "path") == [
        ("/a/R_1_myco.kreport",)
    ]
    assert (
        sum(
            progress.stateOperators[0].numRowsUpdated
            for progress in query.recentProgress
        )
        == 3
    )


def test_samples_of_one_run_emitted_together_are_written_to_one_file(spark, tmp_path):
    job = ClassificationQcStream(spark, f"{tmp_path}/in", str(tmp_path))
    ingest_batch(
        job,
        [file for specimen in range(20) for file in files(f"R_{specimen}", 0, "myco")],
    )
    job.finish()
    assert (
        job.result().count() == 20
        and len(list_parquet_files(tmp_path / "classification_qc")) == 1
    )


def test_report_selection_is_independent_of_batch_boundaries():
    rng = random.Random(2)
    for _ in range(300):
        paths = map(str, rng.sample(range(100), rng.randint(1, 14)))
        reports = [
            (rng.choice(DATABASES), rng.randrange(12), path, None) for path in paths
        ]
        first_arrival = min(time for _, time, _, _ in reports)
        complete_times = [
            now
            for now in range(first_arrival, first_arrival + 8)
            if len({r[0] for r in reports if r[1] <= now}) == 4
        ]
        reason, cutoff = (
            ("COMPLETE", complete_times[0])
            if complete_times
            else ("TIMEOUT", first_arrival + 7)
        )
        on_time_reports = sorted(
            (report for report in reports if report[1] <= cutoff),
            key=lambda r: r[2],
            reverse=True,
        )
        expected = {
            ("CHOSEN", reason, cutoff, *report)
            for report in {r[0]: r for r in on_time_reports}.values()
        }

        state = None
        for batch in batched(reports, rng.randint(1, 5)):
            _, state, timeout_timestamp = gate(7, state, iter(batch), 0)
        assert (
            timeout_timestamp == cutoff
            and gate(7, state, iter(()), cutoff).state == state
        )
        assert {
            row
            for row in gate(7, state, iter(()), cutoff + 1).rows
            if row[0] == "CHOSEN"
        } == expected


def test_batch_rewrites_only_affected_day_partitions(spark, tmp_path):
    def make_report_line(day, line_no):
        return (
            "R_1",
            "myco",
            f"/{day}",
            line_no,
            "",
            5,
            5,
            0,
            0,
            "U",
            0,
            "unclassified",
            at(day),
        )

    job = ReportArrivalsStream(spark, f"{tmp_path}/in", str(tmp_path))
    ingest_batch(job, [make_report_line(day, 1) for day in range(5)])
    files_before = list_parquet_files(tmp_path / "seen")
    ingest_batch(job, [make_report_line(2, 1), make_report_line(2, 70)])
    assert {
        Path(name).parent.name
        for name in files_before ^ list_parquet_files(tmp_path / "seen")
    } == {"day=2024-03-07"}
    assert collect_sorted_tuples(
        job.result(), "sum(line_count)", "sum(reports)", "sum(reads)"
    ) == [(6, 5, 30)]


def test_mates_are_paired_across_batches_and_restart(spark, tmp_path, stop_at):
    def make_file_rows(**arrival_minutes):
        return [
            (f"/fq/{name}.fq.gz", 1, at(minutes=minute))
            for name, minute in arrival_minutes.items()
        ]

    job = MatePairingStream(spark, f"{tmp_path}/in", str(tmp_path), reads_folder="/fq")
    ingest_batch(job, make_file_rows(a_2=0, b_1=0, c_1=60))
    with stop_at("/decisions/"):
        ingest_batch(job, make_file_rows(a_1=60, b_2=61, d_R1=62))
    job.catch_up()
    assert collect_sorted_tuples(job.result(), "path") == [
        ("/fq/a_1.fq.gz",),
        ("/fq/b_1.fq.gz",),
    ]
    job.finish()
    assert collect_sorted_tuples(job.result()) == [
        ("/fq/a_1.fq.gz", "PAIRED", "/fq/a_2.fq.gz", at(minutes=60)),
        ("/fq/b_1.fq.gz", "FIRST_ONLY", None, at(minutes=60)),
        ("/fq/b_2.fq.gz", "SECOND_ONLY", None, at(minutes=121)),
        ("/fq/c_1.fq.gz", "FIRST_ONLY", None, at(minutes=120)),
    ]


def test_any_later_file_times_out_unpaired_mate_and_watermark_persists(spark, tmp_path):
    job = MatePairingStream(spark, f"{tmp_path}/in", str(tmp_path), reads_folder="/fq")
    for path, day in (("/fq/a_1.fq.gz", 0), ("/notes.txt", 30), ("/fq/b_2.fq.gz", 1)):
        ingest_batch(job, [(path, 1, at(day))])
    expected_unpaired = [
        ("/fq/a_1.fq.gz", "FIRST_ONLY"),
        ("/fq/b_2.fq.gz", "SECOND_ONLY"),
    ]
    assert collect_sorted_tuples(job.result(), "path", "status") == expected_unpaired


def test_pairs_share_state_keys_that_are_stable_when_partition_count_changes(
    spark, tmp_path
):
    job = MatePairingStream(spark, f"{tmp_path}/in", str(tmp_path), reads_folder="/fq")
    pair_count = 100 * get_partition_count(spark)
    ingest_batch(job, [(f"/fq/{pair}_1.fq.gz", 1, at()) for pair in range(pair_count)])
    assert (
        spark.read.format("statestore").load(f"{tmp_path}/progress").count()
        < pair_count / 2
    )
    spark.conf.set("spark.sql.shuffle.partitions", get_partition_count(spark) + 3)
    try:
        ingest_batch(
            job, [(f"/fq/{pair}_2.fq.gz", 1, at()) for pair in range(pair_count)]
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert collect_sorted_tuples(job.result().groupBy("status").count()) == [
        ("PAIRED", pair_count)
    ]
    assert len(list_parquet_files(tmp_path / "decisions")) == 1


def test_duplicate_files_and_missing_paths_do_not_affect_pairing(spark, tmp_path):
    job = MatePairingStream(spark, f"{tmp_path}/in", str(tmp_path), reads_folder="/fq")
    # Synthetic edge cases: every file is listed twice, and two have a null or empty path.
    arrival_minutes = {
        "/fq/a_1.fq.gz": 0,
        "/fq/a_2.fq.gz": 5,
        "/fq/a_2.fastq.gz": 5,
        "/fq/_1.fq.gz": 9,
        None: 9,
        "": 9,
    }
    ingest_batch(
        job,
        [(path, None, at(minutes=minute)) for path, minute in arrival_minutes.items()]
        * 2,
    )
    job.finish()
    assert collect_sorted_tuples(job.result()) == [
        ("/fq/_1.fq.gz", "FIRST_ONLY", None, at(minutes=69)),
        ("/fq/a_1.fq.gz", "PAIRED", "/fq/a_2.fq.gz", at(minutes=5)),
        ("/fq/a_2.fastq.gz", "SECOND_ONLY", None, at(minutes=65)),
    ]
