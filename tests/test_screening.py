"""Tests for the screening pipeline, from FASTQ files to taxon reports and QC rows."""

import random

import pyarrow as pa
import pytest

from strainlens import schemas
from strainlens.functions.shelves import bundle_read_runs
from strainlens.jobs import screening
from strainlens.jobs.classification_qc import LOAD_COLUMNS, load_reports
from strainlens.operators.catalog.selection import SampleFilter
from strainlens.operators.reads.classification import Databases, classify
from tests.support import (
    random_dna,
    make_fastq_files,
    create_df,
    collect_by_key,
    other_strand,
    make_read_pair_rows,
    write_files,
)

TAXA = [
    (1, 1, "R", "root"),
    (2, 1, "S", "Host"),
    (3, 1, "S", "Yeast"),
    (4, 1, "G", "Aa"),
    (5, 4, "S", "Aa bb"),
    (6, 4, "S", "Aa cc"),
]
RNG = random.Random(1)
HOST, YEAST, GENUS, FIRST, SECOND, UNKNOWN = (random_dna(RNG, 60) for _ in range(6))


@pytest.fixture(scope="module")
def databases(spark, tmp_path_factory):
    sequences = [("human", 2, HOST), ("fungi", 3, YEAST)]
    sequences += [
        (db, *species)
        for db in ("myco", "16S")
        for species in ((5, GENUS + FIRST), (6, GENUS + SECOND))
    ]
    genomes_df = create_df(
        schemas.GENOMES,
        [
            (f"c{n}", db, taxon, None, bases)
            for n, (db, taxon, bases) in enumerate(sequences)
        ],
    )
    folder = str(tmp_path_factory.mktemp("databases"))
    screening.build_databases(genomes_df, create_df(schemas.TAXA, TAXA), folder)
    return folder


def reads(*fragments):
    return [(fragment[:40], other_strand(fragment)[:40]) for fragment in fragments]


def test_screening_writes_reports_and_qc_rows_and_resumes_after_failure(
    spark, storage, databases, tmp_path, stop_at
):
    files = make_fastq_files(
        "R_1",
        reads(
            HOST, YEAST, GENUS, FIRST, FIRST, SECOND, SECOND, SECOND, UNKNOWN, UNKNOWN
        ),
    )
    files |= make_fastq_files("R_2", reads(UNKNOWN)) | make_fastq_files(
        "R_3", reads(HOST)
    )
    job_args = (spark, write_files(tmp_path / "fq", files), databases, str(tmp_path))
    sample_filter = SampleFilter(exclude=["R_3"])
    with stop_at("/classification_qc/"):
        screening.screen_read_folder(*job_args, samples=sample_filter)
    write_files(
        tmp_path / "fq", dict.fromkeys(files, "would fail if it were read again")
    )
    qc_by_sample = collect_by_key(
        screening.screen_read_folder(*job_args, samples=sample_filter).drop(
            *LOAD_COLUMNS
        )
    )

    assert (tmp_path / "reports" / "R_1_16S.kreport").read_text().splitlines() == [
        " 40.00\t4\t4\t0\t0\tU\t0\tunclassified",
        " 60.00\t6\t0\t120\t60\tR\t1\troot",
        " 60.00\t6\t1\t120\t60\tG\t4\t  Aa",
        " 30.00\t3\t3\t60\t20\tS\t6\t    Aa cc",
        " 20.00\t2\t2\t40\t20\tS\t5\t    Aa bb",
    ]
    summary_columns = (
        "total_reads",
        "contamination_pct",
        "main_taxon_s",
        "main_pct_s",
        "contamination_status",
        "myco_status",
    )
    assert {
        sample_id: [row[column] for column in summary_columns]
        for sample_id, row in qc_by_sample.items()
    } == {
        "R_1": [10, 20.0, "Aa cc", 48.0, "OK", "OK"],
        "R_2": [1, None, None, None, "NO_ROOT", "MISSING_REPORT"],
    }
    reloaded_df = load_reports(
        storage, f"{tmp_path}/reports", f"{tmp_path}/again", f"{tmp_path}/quarantine"
    )
    assert collect_by_key(reloaded_df.drop(*LOAD_COLUMNS)) == qc_by_sample


@pytest.mark.parametrize(("bucket_letters", "tasks"), [(1, "8"), (1000, "40")])
def test_identical_reads_are_shuffled_once_regardless_of_bucketing(
    spark, cluster_plans, bucket_letters, tasks
):
    sequences = [(2, "G" * 50), (5, GENUS + FIRST), (6, other_strand(GENUS + SECOND))]
    genomes_df = create_df(
        schemas.GENOMES,
        [(f"c{taxon}", "myco", taxon, None, bases) for taxon, bases in sequences],
    )
    reference_dbs = Databases.build(
        genomes_df, create_df(schemas.TAXA, TAXA), bucket_letters
    )
    cases = [
        (("G" * 100, "c" * 31), (71, 2)),
        ((FIRST.lower(), GENUS), (60, 5)),
        ((FIRST, f"N{SECOND}é"), (60, 4)),
    ]
    pairs_df = create_df(
        schemas.READ_PAIRS,
        make_read_pair_rows({"R_1": [mates for mates, _ in cases] * 30}),
    ).coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", tasks)
    try:
        actual = (
            classify(pairs_df, reference_dbs, ["myco"])
            .orderBy("pair_id")
            .select("hits", "tax_id")
            .collect()
        )
        assert actual == [expected for _, expected in cases] * 30
        assert (
            reference_dbs.search(pairs_df, ["myco"]).filter("tax_id = 2").count() == 2
        )
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")


def test_skewed_identical_reads_are_balanced_across_partitions(spark):
    genomes_df = create_df(schemas.GENOMES, [("c", "human", 2, None, HOST + "G" * 40)])
    skewed_df = create_df(
        schemas.READ_PAIRS,
        make_read_pair_rows({"R_1": [("G" * 100, "G" * 100)] * 12_000}),
    )
    hits_df = Databases.build(genomes_df, create_df(schemas.TAXA, TAXA)).search(
        skewed_df, ["human"]
    )
    task_loads_df = (
        hits_df.selectExpr("spark_partition_id() AS task", "size(pair_ids) AS runs")
        .groupBy("task")
        .sum("runs")
    )
    task_loads = [load for _, load in task_loads_df.collect()]
    assert sum(task_loads) == 24_000 and max(task_loads) < 0.4 * sum(task_loads)


def test_bundle_packs_runs_into_one_string_and_flat_lists():
    batch = pa.record_batch(
        {
            "sample_id": ["R_1"] * 2,
            "pair_id": [7, 8],
            "bases": [f"{HOST}N{YEAST}N", f"{HOST}N"],
        }
    )
    ((bundle,),) = (bundles.to_pylist() for bundles in bundle_read_runs([batch], 1))
    assert (bundle["runs"], bundle["copies"], bundle["pair_ids"]) in [
        (f"{HOST} {YEAST}", [2, 1], [7, 8, 7]),
        (f"{YEAST} {HOST}", [1, 2], [7, 7, 8]),
    ]


def test_bucket_loads_are_sampled_before_the_reads_are_shuffled(
    spark, databases, tmp_path, monkeypatch, capsys
):
    create_df(
        schemas.READ_PAIRS, make_read_pair_rows({"R_1": reads(HOST)})
    ).write.parquet(f"{tmp_path}/pairs")
    pairs_df = spark.read.parquet(f"{tmp_path}/pairs").repartition(3, "sample_id")
    original_bundles = Databases._bundles
    monkeypatch.setattr(
        Databases,
        "_bundles",
        lambda self, df: df.explain() or original_bundles(self, df),
    )
    screening.load_databases(spark, databases).search(pairs_df, ["human"])
    above_shuffle, below_shuffle = (
        capsys.readouterr().out.split("== Physical Plan ==")[-1].split("Exchange")
    )
    assert "Sample" not in above_shuffle and "- Filter" in below_shuffle


def test_classify_counts_hits_for_null_empty_and_duplicate_pairs(spark, databases):
    # Synthetic edge cases: null, empty or too-short mates, and a duplicate record.
    mates = [
        (1, None, None),
        (2, "", HOST[:30]),
        (3, None, HOST),
        (4, HOST, HOST),
        (4, HOST, HOST),
    ]
    mates += [(5, f"{HOST[:31]} {HOST[:32]}", "")]
    pairs_df = create_df(
        schemas.READ_PAIRS,
        [
            (pair_id, "R_1", "r", mate1, None, mate2, None)
            for pair_id, mate1, mate2 in mates
        ],
    )
    reference_dbs = screening.load_databases(spark, databases)
    actual = (
        classify(pairs_df, reference_dbs, ["human"])
        .orderBy("pair_id")
        .select("pair_id", "hits", "tax_id")
        .collect()
    )
    assert actual == [
        (1, 0, None),
        (2, 0, None),
        (3, 30, 2),
        (4, 120, 2),
        (4, 120, 2),
        (5, 3, 2),
    ]
    assert classify(pairs_df.filter("pair_id < 0"), reference_dbs, ["human"]).isEmpty()
