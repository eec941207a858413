"""Command-line interface. Each command reads its inputs, runs one job and writes the results under ``output``."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from strainlens import conventions, schemas
from strainlens.jobs import (
    alignment,
    assembly,
    bookkeeping,
    classification_qc,
    correction,
    finishing,
    manifests,
    proteins,
    quality_tables,
    references,
    screening,
)
from strainlens.jobs.batches import unfinished
from strainlens.operators.catalog.references import sample_assemblies, sample_species
from strainlens.operators.catalog.selection import SampleFilter
from strainlens.operators.quality import completeness
from strainlens.operators.quality.assembly import KINDS, PAIRED, R2_ONLY
from strainlens.operators.reads.quality import by_cycle
from strainlens.operators.reports.qc_table import FAULT_STATUSES
from strainlens.plans.registry import discover_queries
from strainlens.session import build_session
from strainlens.sources import fasta, fastq
from strainlens.sources.sam import read_sam
from strainlens.sources.storage import FileSystemStorage
from strainlens.sources.stored import StoredTable, store
from strainlens.streaming.attributes import AttributeStream
from strainlens.streaming.classification_qc import ClassificationQcStream
from strainlens.streaming.mate_pairing import MatePairingStream
from strainlens.streaming.quality_tables import QualityTablesStream
from strainlens.streaming.report_arrivals import ReportArrivalsStream

Command = Callable[[SparkSession, Namespace], None]

_SCREENS = {screen.name: screen for screen in screening.SCREENS}
_STREAM_CLASSES = {
    "classification-qc": ClassificationQcStream,
    "quality-tables": QualityTablesStream,
    "attributes": AttributeStream,
    "mate-pairing": MatePairingStream,
    "report-arrivals": ReportArrivalsStream,
}


def _parse_comma_list(text: str) -> list[str]:
    return [entry for entry in text.split(",") if entry]


_ARGUMENTS = {
    "output": {"help": "where the results go"},
    "reports": {"help": "folder tree of report files"},
    "reads": {"help": "folder of paired, gzipped FASTQ files"},
    "assemblies": {"help": "folder of FASTA files"},
    "alignments": {"help": "folder tree of SAM files"},
    "sheet": {"help": "the sheet, saved as CSV"},
    "kind": {"choices": [completeness.KIND, *KINDS]},
    "sheets": {"help": "folder tree of hand-kept QC sheets"},
    "updates": {"help": "Parquet table of attribute updates"},
    "arrivals": {"help": "folder in which Parquet files land"},
    "tables": {"help": "folder of the laboratory's Parquet tables"},
    "genome_folder": {"help": "working folder of genome files"},
    "archive": {"help": "archive folder of genome files"},
    "databases": {"help": "output of build-databases"},
    "markers": {
        "help": "FASTA of marker gene variants; a header's first word names the gene"
    },
    "stream": {"choices": sorted(_STREAM_CLASSES)},
    "query": {"choices": sorted(discover_queries()), "metavar": "query"},
    "--genomes": {
        "required": True,
        "help": "folder of .fna files, output of load-genomes, or Parquet table",
    },
    "--taxa": {"required": True, "help": "Parquet table of the taxonomy"},
    "--labels": {
        "required": True,
        "nargs": "+",
        "help": "files of 'sample: species' lines",
    },
    "--references": {
        "required": True,
        "help": "file that lists each species' assembly and accessions",
    },
    "--include": {
        "type": _parse_comma_list,
        "default": [],
        "help": "only these samples, comma-separated",
    },
    "--exclude": {
        "type": _parse_comma_list,
        "default": [],
        "help": "not these samples, comma-separated",
    },
    "--sample": {"help": "'reports' is one file, which belongs to this sample"},
    "--listed": {
        "action": "store_true",
        "help": "'reports' is a file of tab-separated samples and absolute paths",
    },
    "--shortest-contig": {
        "type": int,
        "default": 200,
        "help": "leave out, but count, shorter pieces",
    },
    "--as-records": {
        "action": "store_true",
        "help": "keep each row's cells as a map, not as columns",
    },
    "--subfolders": {
        "action": "store_true",
        "help": "look for reads in subfolders too",
    },
    "--separator": {"default": ",", "help": "cell separator of the sheet"},
    "--reopen": {
        "nargs": "+",
        "default": [],
        "choices": FAULT_STATUSES,
        "help": "recompute rows with these statuses",
    },
    "--second-mate-only": {
        "action": "store_true",
        "help": "assemblies are made from second mates alone",
    },
    "--only": {
        "choices": sorted(_SCREENS),
        "help": "run one screen and leave the QC table alone",
    },
    "--every": {
        "help": "keep running, with a batch at this interval, such as '1 minute'"
    },
    "--finish": {
        "action": "store_true",
        "help": "the input has ended: settle everything that is waiting",
    },
}
_SAMPLE_FILTER_ARGS = ("--include", "--exclude")
_READ_FILTER_ARGS = ("--subfolders", *_SAMPLE_FILTER_ARGS)
_LIST_FILE_ARGS = ("--labels", "--references")
_REPORT_SELECTION_ARGS = ("--sample", "--listed")
_LISTED_REPORTS_SCHEMA = "sample_id string, path string"

_COMMANDS: dict[str, tuple[Command, Sequence[str]]] = {}


def _register_command(name: str, *arg_names: str) -> Callable[[Command], Command]:
    def register(handler: Command) -> Command:
        _COMMANDS[name] = (handler, arg_names)
        return handler

    return register


def _build_sample_filter(args: Namespace) -> SampleFilter:
    return SampleFilter(args.include, args.exclude)


def _load_read_pairs(
    spark: SparkSession, args: Namespace, job_name: str | None = None
) -> DataFrame:
    """Load the selected samples' read pairs, skipping the files of samples that ``job_name`` has completed."""
    storage = FileSystemStorage(spark)
    files = fastq.find_read_files(
        storage,
        args.reads,
        subfolders=args.subfolders,
        samples=_build_sample_filter(args),
    )
    return fastq.read_fastq_pairs(
        unfinished(files, args.output, job_name) if job_name else files
    )


def _read_genomes(spark: SparkSession, args: Namespace) -> DataFrame:
    table = StoredTable(spark, args.genomes, schemas.GENOMES)
    return (
        table.read()
        if table.folders()
        else spark.read.schema(schemas.GENOMES).parquet(args.genomes)
    )


def _read_or_import_genomes(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read genomes with ``_read_genomes``, or import a folder of FASTA files into ``<output>/genomes`` and read that."""
    storage = FileSystemStorage(spark)
    table_path = f"{args.output}/genomes"
    if (
        args.genomes.endswith(".parquet")
        or storage.find(args.genomes, [".fna"], allow_empty=True).isEmpty()
    ):
        return _read_genomes(spark, args)
    references.load_reference_genomes(
        storage, args.genomes, _load_species_refs(spark, args), table_path
    )
    return StoredTable(spark, table_path, schemas.GENOMES).read()


def _load_quality_reports(spark: SparkSession, args: Namespace, kind: str) -> DataFrame:
    storage = FileSystemStorage(spark)
    if args.sample:
        report_paths = spark.createDataFrame(
            [(args.sample, storage.spelling(args.reports))], _LISTED_REPORTS_SCHEMA
        )
    elif args.listed:
        report_paths = spark.read.csv(
            storage.spelling(args.reports),
            _LISTED_REPORTS_SCHEMA,
            sep="\t",
            mode="FAILFAST",
        )
    else:
        return quality_tables.read_report_folder(storage, args.reports, kind)
    return quality_tables.read_listed_reports(storage, report_paths, kind)


def _load_assemblies(spark: SparkSession, args: Namespace) -> tuple[DataFrame, str]:
    """Return the contigs and the output folder for their results. R2-only assemblies use the ``r2`` subfolder."""
    contigs = fasta.read_assemblies(
        spark, args.assemblies, second_mate_only=args.second_mate_only
    )
    return contigs, f"{args.output}/r2" if args.second_mate_only else args.output


def _load_markers(spark: SparkSession, args: Namespace) -> DataFrame:
    return fasta.read_fasta_records(spark, args.markers).selectExpr(
        "split_part(header, ' ', 1) AS marker", "bases"
    )


def _labels(spark: SparkSession, args: Namespace) -> DataFrame:
    return bookkeeping.read_label_lists(
        FileSystemStorage(spark), args.labels, critical=True
    )


def _load_species_refs(spark: SparkSession, args: Namespace) -> DataFrame:
    sections = bookkeeping.read_reference_lists(
        FileSystemStorage(spark), [args.references], critical=True
    )
    return sections.filter("assembly IS NOT NULL")


def _load_references(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    """Return the mapping from sample to reference assembly, and the reference genomes."""
    return sample_assemblies(
        _labels(spark, args), _load_species_refs(spark, args)
    ), _read_or_import_genomes(spark, args)


@_register_command("classification-qc", "reports", "output", "--reopen", "--separator")
def _update_classification_qc(spark: SparkSession, args: Namespace) -> None:
    """Add new samples' taxon reports to the QC table and export its sheet."""
    table_path, quarantine_path, sheet_path = (
        f"{args.output}/{name}" for name in ("classification_qc", "quarantine", "sheet")
    )
    classification_qc.load_reports(
        FileSystemStorage(spark),
        args.reports,
        table_path,
        quarantine_path,
        reopen=args.reopen,
    )
    classification_qc.export_qc_sheet(spark, table_path, sheet_path, args.separator)


@_register_command("import-qc-sheet", "sheet", "output", "--separator")
def _import_qc_sheet(spark: SparkSession, args: Namespace) -> None:
    """Create or extend the QC table from an existing sheet."""
    classification_qc.import_qc_sheet(
        spark, args.sheet, f"{args.output}/classification_qc", args.separator
    )


@_register_command("audit-reports", "reports", "output")
def _audit_reports(spark: SparkSession, args: Namespace) -> None:
    """List all invalid taxon reports and report lines."""
    classification_qc.audit_reports(FileSystemStorage(spark), args.reports, args.output)


@_register_command("completeness-qc", "reports", "output", *_REPORT_SELECTION_ARGS)
def _update_completeness_qc(spark: SparkSession, args: Namespace) -> None:
    """Add new samples' completeness reports to their table and export its sheet."""
    reports = _load_quality_reports(spark, args, completeness.KIND)
    table_path = f"{args.output}/{completeness.KIND}"
    quality_tables.load_completeness(reports, table_path, f"{args.output}/quarantine")
    quality_tables.export_completeness_sheet(spark, table_path, f"{table_path}_sheet")


@_register_command(
    "assembly-qc",
    "reports",
    "output",
    *_LIST_FILE_ARGS,
    *_REPORT_SELECTION_ARGS,
    "--second-mate-only",
)
def _update_assembly_qc(spark: SparkSession, args: Namespace) -> None:
    """Add new samples' assembly reports to their table and export its sheet."""
    kind = R2_ONLY if args.second_mate_only else PAIRED
    reports = _load_quality_reports(spark, args, kind)
    species = sample_species(_labels(spark, args), _load_species_refs(spark, args))
    quality_tables.update_assembly_qc(reports, species, args.output, [kind])


@_register_command("import-quality-sheet", "sheet", "kind", "output", "--separator")
def _import_quality_sheet(spark: SparkSession, args: Namespace) -> None:
    """Create or extend the completeness table or an assembly table from an existing sheet."""
    quality_tables.import_quality_sheet(
        spark, args.sheet, args.kind, f"{args.output}/{args.kind}", args.separator
    )


@_register_command("load-genomes", "genome_folder", "output", "--references")
def _load_genomes(spark: SparkSession, args: Namespace) -> None:
    """Add the listed assemblies' FASTA files to a table of reference genomes."""
    storage = FileSystemStorage(spark)
    references.load_reference_genomes(
        storage, args.genome_folder, _load_species_refs(spark, args), args.output
    )


@_register_command("resolve-references", "genome_folder", "output", *_LIST_FILE_ARGS)
def _resolve_references(spark: SparkSession, args: Namespace) -> None:
    """Find the reference assembly and genome file of every labelled sample."""
    labels = _labels(spark, args)
    species_refs = _load_species_refs(spark, args)
    references.resolve_references(
        labels, species_refs, FileSystemStorage(spark), args.genome_folder, args.output
    )


@_register_command(
    "check-genomes", "genome_folder", "archive", "output", "--references"
)
def _check_genomes(spark: SparkSession, args: Namespace) -> None:
    """List the genomes that must be indexed or fetched."""
    storage = FileSystemStorage(spark)
    references.check_genome_folder(
        storage,
        args.genome_folder,
        args.archive,
        _load_species_refs(spark, args),
        args.output,
    )


@_register_command("find-accessions", "archive", "output", "--labels")
def _find_accessions(spark: SparkSession, args: Namespace) -> None:
    """Look up the accessions of a label list in the genome archive."""
    accessions = _labels(spark, args).withColumnRenamed("sample_id", "accession")
    storage = FileSystemStorage(spark)
    matches = references.look_up_accessions(
        accessions, storage, args.archive, f"{args.output}/not_found"
    )
    store(matches, f"{args.output}/accessions")


@_register_command("read-manifest", "reads", "output", *_READ_FILTER_ARGS)
def _write_read_manifest(spark: SparkSession, args: Namespace) -> None:
    """Write the manifest for screening and assembly."""
    storage = FileSystemStorage(spark)
    manifests.write_read_manifest(
        storage,
        args.reads,
        args.output,
        subfolders=args.subfolders,
        samples=_build_sample_filter(args),
    )


@_register_command(
    "assembly-manifest",
    "assemblies",
    "reads",
    "genome_folder",
    "output",
    *_LIST_FILE_ARGS,
    *_SAMPLE_FILTER_ARGS,
)
def _write_assembly_manifest(spark: SparkSession, args: Namespace) -> None:
    """Write the manifest for assembly QC."""
    manifests.write_assembly_manifest(
        FileSystemStorage(spark),
        args.assemblies,
        args.reads,
        args.genome_folder,
        args.output,
        labels=_labels(spark, args),
        species_refs=_load_species_refs(spark, args),
        samples=_build_sample_filter(args),
    )


@_register_command(
    "variant-manifest",
    "reads",
    "genome_folder",
    "output",
    *_LIST_FILE_ARGS,
    *_READ_FILTER_ARGS,
)
def _write_variant_manifest(spark: SparkSession, args: Namespace) -> None:
    """Write the manifest for variant calling."""
    manifests.write_variant_manifest(
        FileSystemStorage(spark),
        args.reads,
        args.genome_folder,
        args.output,
        labels=_labels(spark, args),
        species_refs=_load_species_refs(spark, args),
        subfolders=args.subfolders,
        samples=_build_sample_filter(args),
    )


@_register_command("merge-labels", "output", "--labels")
def _merge_labels(spark: SparkSession, args: Namespace) -> None:
    """Merge label lists into the stored labels."""
    bookkeeping.merge_label_entries(_labels(spark, args), args.output)


@_register_command("merge-attributes", "updates", "output")
def _merge_attributes(spark: SparkSession, args: Namespace) -> None:
    """Merge updates into the attribute store."""
    bookkeeping.merge_attribute_updates(
        spark.read.schema(schemas.ATTR_UPDATES).parquet(args.updates), args.output
    )


@_register_command("append-sheets", "sheets", "output", "--as-records")
def _append_sheets(spark: SparkSession, args: Namespace) -> None:
    """Combine manually maintained QC sheets into one wide table."""
    storage = FileSystemStorage(spark)
    files = storage.find(args.sheets, [conventions.QC_SHEET_SUFFIX], recursive=True)
    write_sheets = (
        bookkeeping.store_sheet_records
        if args.as_records
        else bookkeeping.append_sheets
    )
    write_sheets(storage.with_content(files), args.output)


@_register_command("read-quality", "reads", "output", *_READ_FILTER_ARGS)
def _summarise_read_quality(spark: SparkSession, args: Namespace) -> None:
    """Summarise the yield and quality of raw reads."""
    read_pairs = _load_read_pairs(spark, args)
    screening.check_reads(read_pairs, args.output)
    store(by_cycle(read_pairs), f"{args.output}/by_cycle")


@_register_command("build-databases", "output", "--genomes", "--taxa")
def _build_databases(spark: SparkSession, args: Namespace) -> None:
    """Build the classification databases."""
    screening.build_databases(
        _read_genomes(spark, args),
        spark.read.schema(schemas.TAXA).parquet(args.taxa),
        args.output,
    )


@_register_command(
    "screen", "reads", "databases", "output", "--only", *_READ_FILTER_ARGS
)
def _screen(spark: SparkSession, args: Namespace) -> None:
    """Classify raw reads, write their taxon reports and extend the QC table."""
    options = {
        "only": _SCREENS.get(args.only),
        "subfolders": args.subfolders,
        "samples": _build_sample_filter(args),
    }
    screening.screen_read_folder(
        spark, args.reads, args.databases, args.output, **options
    )


@_register_command(
    "reads-to-variants",
    "reads",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    *_READ_FILTER_ARGS,
)
def _reads_to_variants(spark: SparkSession, args: Namespace) -> None:
    """Align raw reads to each sample's reference and call variants."""
    read_pairs = _load_read_pairs(spark, args, alignment.VARIANT_CALLING)
    alignment.reads_to_variants(read_pairs, *_load_references(spark, args), args.output)


@_register_command(
    "structural-variants",
    "reads",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    *_READ_FILTER_ARGS,
)
def _call_structural_variants(spark: SparkSession, args: Namespace) -> None:
    """Call each sample's inversions, long deletions and long insertions from its raw reads."""
    read_pairs = _load_read_pairs(spark, args, alignment.STRUCTURAL_CALLING)
    alignment.call_structural_variants(
        read_pairs, *_load_references(spark, args), args.output
    )


@_register_command("call-variants", "alignments", "output", "--genomes")
def _call_variants(spark: SparkSession, args: Namespace) -> None:
    """Sort SAM records, mark duplicates and call variants."""
    alignment.call_sample_variants(
        read_sam(spark, args.alignments), _read_genomes(spark, args), args.output
    )


@_register_command("recalibrate", "alignments", "output", "--genomes")
def _recalibrate(spark: SparkSession, args: Namespace) -> None:
    """Measure the error rates of SAM records and recalibrate their base qualities."""
    records = read_sam(spark, args.alignments)
    genomes = _read_genomes(spark, args)
    alignment.write_recalibrated(
        records, genomes, f"{args.output}/errors", f"{args.output}/alignments"
    )


@_register_command("correct-reads", "reads", "output", *_READ_FILTER_ARGS)
def _correct_reads(spark: SparkSession, args: Namespace) -> None:
    """Correct sequencing errors in each sample's reads and write the reads as FASTQ files."""
    correction.correct_reads(
        _load_read_pairs(spark, args, correction.READ_CORRECTION_JOB), args.output
    )


@_register_command(
    "assemble",
    "reads",
    "output",
    "--second-mate-only",
    "--shortest-contig",
    *_READ_FILTER_ARGS,
)
def _assemble(spark: SparkSession, args: Namespace) -> None:
    """Assemble and polish each sample's reads."""
    read_pairs = _load_read_pairs(
        spark, args, assembly.assembly_job_name(args.second_mate_only)
    )
    options = {
        "second_mate_only": args.second_mate_only,
        "shortest_contig": args.shortest_contig,
    }
    assembly.assemble_samples(read_pairs, args.output, **options)


@_register_command("assemble-mixed", "reads", "output", *_READ_FILTER_ARGS)
def _assemble_mixed(spark: SparkSession, args: Namespace) -> None:
    """Assemble mixed cultures and report each contig's depth."""
    assembly.assemble_mixed_cultures(
        _load_read_pairs(spark, args, assembly.MIXED_ASSEMBLY), args.output
    )


@_register_command(
    "polish", "assemblies", "reads", "output", "--second-mate-only", *_READ_FILTER_ARGS
)
def _polish(spark: SparkSession, args: Namespace) -> None:
    """Polish existing assemblies using their own reads."""
    contigs, args.output = _load_assemblies(spark, args)
    read_pairs = _load_read_pairs(spark, args, assembly.POLISHING)
    suffix = (
        conventions.R2_ASSEMBLY_SUFFIX
        if args.second_mate_only
        else conventions.ASSEMBLY_SUFFIX
    )
    assembly.polish_assemblies(
        _build_sample_filter(args).apply(contigs), read_pairs, args.output, suffix
    )


@_register_command("link-contigs", "assemblies", "reads", "output", *_READ_FILTER_ARGS)
def _link_contigs(spark: SparkSession, args: Namespace) -> None:
    """Scaffold each assembly's contigs using its read pairs, without a reference."""
    contigs = _build_sample_filter(args).apply(
        fasta.read_assemblies(spark, args.assemblies)
    )
    finishing.scaffold_by_mates(
        contigs,
        _load_read_pairs(spark, args, finishing.MATE_SCAFFOLDING_JOB),
        args.output,
    )


@_register_command("close-gaps", "assemblies", "reads", "output", *_READ_FILTER_ARGS)
def _close_gaps(spark: SparkSession, args: Namespace) -> None:
    """Close gaps (runs of N) in paired and R2-only assemblies using their own reads."""
    read_pairs = _load_read_pairs(spark, args)
    for kind in KINDS:
        contigs = fasta.read_assemblies(
            spark, args.assemblies, second_mate_only=kind == R2_ONLY
        )
        finishing.close_gaps(
            _build_sample_filter(args).apply(contigs), read_pairs, args.output, kind
        )


@_register_command(
    "check-assemblies",
    "assemblies",
    "reads",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    *_READ_FILTER_ARGS,
)
def _check_assemblies(spark: SparkSession, args: Namespace) -> None:
    """Run QC on existing assemblies and their reads, and extend both assembly tables."""
    contigs = _build_sample_filter(args).apply(
        fasta.read_assemblies(spark, args.assemblies)
    )
    read_pairs = _load_read_pairs(spark, args, assembly.check_job_name(KINDS))
    assembly.check_with_reads(
        contigs, read_pairs, *_load_references(spark, args), args.output
    )


@_register_command(
    "compare-assemblies",
    "assemblies",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    "--second-mate-only",
)
def _compare_assemblies(spark: SparkSession, args: Namespace) -> None:
    """Align assemblies to their references and write assembly reports."""
    contigs, output = _load_assemblies(spark, args)
    assembly.report_assembly_metrics(contigs, *_load_references(spark, args), output)


@_register_command(
    "reads-to-assembly-qc",
    "reads",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    "--second-mate-only",
    *_READ_FILTER_ARGS,
)
def _reads_to_assembly_qc(spark: SparkSession, args: Namespace) -> None:
    """Assemble raw reads, compare the result with each sample's reference and extend the assembly table."""
    job_name = assembly.check_job_name([R2_ONLY if args.second_mate_only else PAIRED])
    inputs = _load_read_pairs(spark, args, job_name), *_load_references(spark, args)
    assembly.reads_to_assembly_qc(
        *inputs, args.output, second_mate_only=args.second_mate_only
    )


@_register_command(
    "scaffold",
    "assemblies",
    "output",
    "--genomes",
    *_LIST_FILE_ARGS,
    "--second-mate-only",
)
def _scaffold(spark: SparkSession, args: Namespace) -> None:
    """Order and orient the contigs of assemblies along their references."""
    contigs, output = _load_assemblies(spark, args)
    assembly.scaffold_assemblies(contigs, *_load_references(spark, args), output)


@_register_command(
    "find-markers", "assemblies", "markers", "output", "--second-mate-only"
)
def _find_markers(spark: SparkSession, args: Namespace) -> None:
    """Search assemblies for marker genes and write completeness reports."""
    contigs, output = _load_assemblies(spark, args)
    assembly.report_completeness(contigs, _load_markers(spark, args), output)


@_register_command(
    "find-proteins", "assemblies", "markers", "output", "--second-mate-only"
)
def _find_proteins(spark: SparkSession, args: Namespace) -> None:
    """Locate marker genes by their protein profiles and write their proteins."""
    contigs, output = _load_assemblies(spark, args)
    proteins.find_marker_proteins(contigs, _load_markers(spark, args), output)


@_register_command("stream", "stream", "arrivals", "output", "--every", "--finish")
def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job once over the available data, or keep it running on a trigger interval."""
    job = _STREAM_CLASSES[args.stream](spark, args.arrivals, args.output)
    if args.every:
        job.start(processingTime=args.every).awaitTermination()
    else:
        job.catch_up()
    if args.finish:
        job.finish()


@_register_command("query", "query", "tables", "output")
def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a named query over the laboratory's tables and write the result."""
    store(discover_queries()[args.query](spark, args.tables), args.output)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command in the active Spark session, or in a new one."""
    parser = argparse.ArgumentParser(prog="strainlens", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for name, (handler, arg_names) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for arg_name in arg_names:
            subparser.add_argument(arg_name, **_ARGUMENTS[arg_name])
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("strainlens").setLevel(logging.INFO)
    args.run(SparkSession.getActiveSession() or build_session(), args)
