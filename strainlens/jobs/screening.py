"""Classify raw reads, write taxon reports and load the classification QC table."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens.conventions import (
    CONTAMINANT_DATABASES,
    MARKER_DATABASE,
    TARGET_DATABASE,
)
from strainlens.functions.text import trim_whitespace
from strainlens.jobs.classification_qc import QcTable
from strainlens.operators.catalog.selection import ALL_SAMPLES, SampleFilter
from strainlens.operators.reads import quality
from strainlens.operators.reads.classification import (
    Databases,
    filter_marker_gene_pairs,
    build_taxon_reports,
)
from strainlens.operators.relational import add_columns, prepare_lookup, union_all
from strainlens.operators.reports import profiles, qc_table
from strainlens.sources.fastq import find_read_files, read_fastq_pairs
from strainlens.sources.storage import FileSystemStorage
from strainlens.sources.stored import StoredTable, publish
from strainlens.sources.taxon_reports import write_taxon_reports
from strainlens.workspace import checkpointed, run_concurrently

_REPORT_LINES_SCHEMA = (
    "sample_id string, db string, rank_code string, tax_id bigint, name string, clade_fragment bigint, "
    "taxon_fragment bigint, percentage double, depth int, line_no int, "
    "taxon_minimizers bigint, est_taxon_minimizers bigint"
)


def build_databases(genomes: DataFrame, taxa: DataFrame, folder: str) -> DataFrame:
    """Build and store the classification databases for ``load_databases``, and return their k-mer index."""
    databases = Databases.build(genomes, taxa)
    publish(
        folder,
        taxonomy=databases.taxonomy,
        shelves=add_columns(databases.shelves, buckets=f"{databases.buckets}L"),
    )
    return load_databases(genomes.sparkSession, folder).index


def load_databases(spark: SparkSession, folder: str) -> Databases:
    """Load the databases written by ``build_databases``."""
    stored_index, taxonomy = (
        StoredTable(spark, f"{folder}/{name}").read()
        for name in ("shelves", "taxonomy")
    )
    (num_buckets,) = stored_index.select("buckets").first() or (1,)
    return Databases(
        stored_index.drop("buckets"), num_buckets, prepare_lookup(taxonomy)
    )


def check_reads(read_pairs: DataFrame, output_folder: str) -> DataFrame:
    """Write and return the ``read_quality`` summary. Invalid mates are written to ``quarantine``."""
    results = publish(
        output_folder,
        quarantine=quality.invalid_mates(read_pairs),
        read_quality=quality.summary(read_pairs),
    )
    return results["read_quality"]


@dataclass(frozen=True)
class Screen:
    """A classification pass against the databases ``dbs``, over all read pairs or only marker gene pairs."""

    name: str
    dbs: Sequence[str]
    marker_pairs_only: bool = False

    def run(
        self,
        read_pairs: DataFrame,
        databases: Databases,
        output_folder: str,
        hits: DataFrame | None = None,
    ) -> DataFrame:
        """Write reports for pending samples to ``reports`` and return the report lines of all finished samples.

        A sample is marked as finished only after its files are written. ``hits`` optionally supplies precomputed
        results of searching all of ``read_pairs`` against the primary screen's databases.
        """
        table = self._table(read_pairs.sparkSession, output_folder)
        pending = self.pending(read_pairs, output_folder)
        pairs = pending.select("pair_id", "sample_id", "bases1", "bases2")
        if self.marker_pairs_only:
            marker_hits = (
                databases.search(pending, [MARKER_DATABASE]) if hits is None else hits
            )
            pairs = checkpointed(filter_marker_gene_pairs(pairs, marker_hits))
            hits = None
        hits = (
            checkpointed(databases.search(pairs, self.dbs))
            if hits is None
            else self.pending(hits, output_folder)
        )
        lines = checkpointed(build_taxon_reports(pairs, hits, databases, self.dbs))
        write_taxon_reports(lines, f"{output_folder}/reports")
        table.append(union_all([lines, pending.select("sample_id").distinct()]))
        return table.read().filter("line_no IS NOT NULL")

    def finished(self, spark: SparkSession, output_folder: str) -> DataFrame:
        """Return the IDs of the samples that have finished this screen."""
        return (
            self._table(spark, output_folder)
            .read()
            .filter("line_no IS NULL")
            .select("sample_id")
        )

    def pending(self, df: DataFrame, output_folder: str) -> DataFrame:
        """Filter ``df`` to the samples that have not finished this screen."""
        return df.join(
            self.finished(df.sparkSession, output_folder), "sample_id", "left_anti"
        )

    def _table(self, spark: SparkSession, output_folder: str) -> StoredTable:
        """Open the report lines table. A null ``line_no`` marks a sample as finished, since it may have no report."""
        return StoredTable(
            spark, f"{output_folder}/{self.name}_lines", _REPORT_LINES_SCHEMA
        )


PRIMARY_SCREEN = Screen("primary", (*CONTAMINANT_DATABASES, MARKER_DATABASE))
MYCO_SCREEN = Screen("myco", (TARGET_DATABASE,), marker_pairs_only=True)
SCREENS = (PRIMARY_SCREEN, MYCO_SCREEN)


def _get_fully_screened_samples(spark: SparkSession, output_folder: str) -> DataFrame:
    return PRIMARY_SCREEN.finished(spark, output_folder).join(
        MYCO_SCREEN.finished(spark, output_folder), "sample_id"
    )


def run_screens(
    read_pairs: DataFrame, databases: Databases, output_folder: str
) -> DataFrame:
    """Run both screens and return their report lines. The second uses only pairs with a marker hit in the first."""
    spark = read_pairs.sparkSession
    pending = read_pairs.join(
        _get_fully_screened_samples(spark, output_folder), "sample_id", "left_anti"
    )
    hits = checkpointed(databases.search(pending, PRIMARY_SCREEN.dbs))
    jobs = [
        partial(screen.run, read_pairs, databases, output_folder, hits)
        for screen in SCREENS
    ]
    return union_all(run_concurrently(spark, *jobs))


def reads_to_qc(
    read_pairs: DataFrame,
    databases: Databases,
    output_folder: str,
    samples: SampleFilter = ALL_SAMPLES,
) -> DataFrame:
    """Run both screens, add the fully screened samples to ``classification_qc`` and return that table.

    Each stage skips the samples it has already processed, so an interrupted run resumes where it stopped.
    """
    spark = read_pairs.sparkSession
    lines = run_screens(samples.apply(read_pairs), databases, output_folder)
    table = QcTable(spark, f"{output_folder}/classification_qc")
    pending = table.due(
        samples.apply(_get_fully_screened_samples(spark, output_folder))
    )
    new_lines = add_columns(
        lines.join(pending, "sample_id", "left_semi"),
        taxon=trim_whitespace("name"),
        usable="true",
    )
    table.load(qc_table.build_qc_rows(profiles.build_from_lines(new_lines)))
    return table.read()


def screen_read_folder(
    spark: SparkSession,
    reads_folder: str,
    databases_folder: str,
    output_folder: str,
    *,
    only: Screen | None = None,
    subfolders: bool = True,
    samples: SampleFilter = ALL_SAMPLES,
) -> DataFrame:
    """Run ``reads_to_qc``, or just the ``only`` screen, on paired FASTQ files. Finished samples are not read."""
    files = find_read_files(
        FileSystemStorage(spark), reads_folder, subfolders=subfolders, samples=samples
    )
    pending_files = union_all(
        screen.pending(files, output_folder) for screen in ([only] if only else SCREENS)
    )
    args = (
        read_fastq_pairs(pending_files.distinct()),
        load_databases(spark, databases_folder),
        output_folder,
    )
    return only.run(*args) if only else reads_to_qc(*args, samples)
