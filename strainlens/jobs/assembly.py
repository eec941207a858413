"""Genome assembly, polishing and QC jobs.

Each job is incremental: it appends unprocessed samples to its output tables and files, and returns the full table.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame

from strainlens.conventions import ASSEMBLY_SUFFIX, R2_ASSEMBLY_SUFFIX
from strainlens.functions.text import sql_literals, upper_case
from strainlens.jobs.batches import IncrementalBatch, unfinished
from strainlens.jobs.quality_tables import update_assembly_qc
from strainlens.operators.alignments.metrics import mapping_rates
from strainlens.operators.assemblies import debruijn, polishing
from strainlens.operators.assemblies.comparison import (
    compare_with_references,
    count_structural_variations,
)
from strainlens.operators.assemblies.contig_alignment import align_contigs
from strainlens.operators.assemblies.contiguity import (
    MEETS_MIN_LENGTH,
    contigs_with_reference,
    deduplicate_contigs,
    reference_sizes,
)
from strainlens.operators.assemblies.kmer_content import with_depth
from strainlens.operators.assemblies.markers import (
    summarise_completeness,
    marker_statuses,
)
from strainlens.operators.assemblies.repeats import join_across_repeats
from strainlens.operators.assemblies.scaffolding import lay_out_contigs
from strainlens.operators.quality import assembly, completeness
from strainlens.operators.reads.correction import correct_pairs
from strainlens.operators.reads.mapping import IS_LONG_ENOUGH, align_pairs
from strainlens.operators.reads.quality import mates
from strainlens.operators.relational import add_columns, prepare_lookup, summarise
from strainlens.sources.fasta import write_assemblies, write_scaffolds
from strainlens.sources.named_files import write_named_files
from strainlens.sources.stored import store
from strainlens.workspace import checkpointed, run_concurrently

POLISHING = "polishing"
MIXED_ASSEMBLY = "mixed_assembly"


def assembly_job_name(second_mate_only: bool) -> str:
    """Return the name that ``assemble_samples`` uses for progress tracking and for its output table."""
    return "contigs_r2" if second_mate_only else "contigs"


def check_job_name(kinds: Sequence[str]) -> str:
    """Return the name that ``check_with_reads`` uses for progress tracking and for its output table."""
    return "checks" if len(kinds) > 1 else f"{kinds[0]}_checks"


def assemble_samples(
    read_pairs: DataFrame,
    output_folder: str,
    *,
    second_mate_only: bool = False,
    shortest_contig: int = 200,
) -> DataFrame:
    """Assemble and polish samples, writing the ``contigs`` table and one FASTA per sample in ``fasta``.

    Contigs shorter than ``shortest_contig`` bases are dropped. ``contigs_summary`` counts them, and also includes
    samples that produced no contigs and therefore no file. Reads are error-corrected first, and read pairs are then
    used to resolve repeats. With ``second_mate_only``, both steps are skipped, first mates are used only for
    polishing, and output names include ``_r2``.
    """
    table = assembly_job_name(second_mate_only)
    suffix = R2_ASSEMBLY_SUFFIX if second_mate_only else ASSEMBLY_SUFFIX
    batch = IncrementalBatch(read_pairs, output_folder, table)
    drafts = (
        debruijn.assemble(mates(batch.inputs).filter("mate = 2"))
        if second_mate_only
        else _assemble_paired_end(batch.inputs)
    )
    length_filter = f"length(bases) >= {shortest_contig:d}"
    contigs = batch.add(
        table,
        polishing.name_contigs(
            polishing.polish(drafts.filter(length_filter), batch.inputs)
        ),
    )
    counts = summarise(
        drafts,
        ["sample_id"],
        f"count_if({length_filter}) AS contigs",
        f"count_if(NOT {length_filter}) AS short_pieces",
        f"sum(if({length_filter}, 0, length(bases))) AS short_piece_bases",
    )
    run_concurrently(
        read_pairs.sparkSession,
        partial(write_assemblies, contigs, f"{output_folder}/fasta", suffix),
        lambda: batch.add(
            f"{table}_summary",
            batch.samples.join(counts, "sample_id", "left").fillna(0),
        ),
    )
    return batch.finish(table)


def _assemble_paired_end(read_pairs: DataFrame) -> DataFrame:
    corrected = checkpointed(correct_pairs(read_pairs.drop("read_name")))
    return join_across_repeats(
        debruijn.assemble(mates(corrected)), corrected, max(debruijn.KMER_SIZES)
    )


def assemble_mixed_cultures(read_pairs: DataFrame, output_folder: str) -> DataFrame:
    """Assemble multi-organism samples, writing ``culture_contigs`` and one FASTA per sample in ``culture_fasta``.

    Each contig has a ``depth``, which can be used to distinguish organisms. Read correction and polishing are
    skipped, since either could overwrite a rare organism's sequence with that of an abundant relative.
    ``culture_rejects`` lists the cultures that produced no contigs.
    """
    batch = IncrementalBatch(read_pairs, output_folder, MIXED_ASSEMBLY)
    named = polishing.name_contigs(
        with_depth(debruijn.assemble(mates(batch.inputs)), mates(batch.inputs))
    )
    contigs = batch.add(
        "culture_contigs",
        add_columns(named, header="header || format_string('_depth_%.2f', depth)"),
    )
    failed_samples = add_columns(
        batch.samples.join(contigs, "sample_id", "left_anti"), reason="'NO_CONTIG'"
    )
    run_concurrently(
        read_pairs.sparkSession,
        partial(write_assemblies, contigs, f"{output_folder}/culture_fasta"),
        partial(batch.add, "culture_rejects", failed_samples),
    )
    return batch.finish("culture_contigs")


def polish_assemblies(
    contigs: DataFrame,
    read_pairs: DataFrame,
    output_folder: str,
    suffix: str = ASSEMBLY_SUFFIX,
) -> DataFrame:
    """Polish existing assemblies with their reads, writing ``polished`` and one FASTA each in ``polished_fasta``.

    ``corrections`` lists every change. Contig headers and orientation are preserved. Samples without reads are
    written unchanged as provisional results, and are polished by the first run in which their reads are available.
    """
    batch = IncrementalBatch(
        contigs.filter("bases != ''"), output_folder, POLISHING, ready=read_pairs
    )
    drafts = checkpointed(
        add_columns(deduplicate_contigs(batch.inputs), bases=upper_case("bases"))
    )
    corrections = checkpointed(polishing.find_corrections(drafts, read_pairs))
    polished, _ = run_concurrently(
        contigs.sparkSession,
        partial(
            batch.add, "polished", polishing.apply_corrections(drafts, corrections)
        ),
        partial(
            batch.add,
            "corrections",
            corrections.join(drafts.select("contig_id", "header"), "contig_id"),
        ),
    )
    write_assemblies(
        add_columns(polished, contig_no="contig_id"),
        f"{output_folder}/polished_fasta",
        suffix,
    )
    return batch.finish("polished")


def _build_batch_with_references(
    contigs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
    job_name: str,
) -> tuple[IncrementalBatch, DataFrame]:
    """Return a batch of the eligible contigs that have a reference, along with the reference sizes."""
    references = prepare_lookup(reference_sizes(sample_assemblies, genomes))
    return (
        IncrementalBatch(
            contigs_with_reference(contigs, references), output_folder, job_name
        ),
        references,
    )


def align_assemblies(
    contigs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Align contigs to their reference and return the alignment blocks, caching them in ``blocks`` for the QC jobs."""
    references = prepare_lookup(reference_sizes(sample_assemblies, genomes))
    return _get_or_compute_blocks(
        contigs_with_reference(contigs, references), genomes, output_folder
    )


def scaffold_assemblies(
    contigs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Order and orient contigs along their reference, writing ``layout`` and one FASTA per sample in ``scaffolds``."""
    batch, _ = _build_batch_with_references(
        contigs, sample_assemblies, genomes, output_folder, "scaffolding"
    )
    layout = checkpointed(
        lay_out_contigs(
            batch.inputs, _get_or_compute_blocks(batch.inputs, genomes, output_folder)
        )
    )
    write_scaffolds(layout, f"{output_folder}/scaffolds")
    batch.add("layout", layout.drop("bases"))
    return batch.finish("layout")


def _get_or_compute_blocks(
    contigs: DataFrame, genomes: DataFrame, output_folder: str
) -> DataFrame:
    """Return alignment blocks, reusing cached ``blocks`` only when the contig and reference fingerprint matches."""
    ref_hashes = summarise(
        genomes, ["assembly"], "bit_xor(xxhash64(contig, bases)) AS reference"
    )
    contig_hashes = summarise(
        contigs,
        ["sample_id", "assembly"],
        "bit_xor(xxhash64(contig_id, bases)) AS contigs",
    )
    fingerprint_expr = (
        "concat_ws(':', sample_id, hex(contigs), hex(reference)) AS fingerprint"
    )
    fingerprints = prepare_lookup(
        contig_hashes.join(ref_hashes, "assembly").selectExpr(
            "sample_id", fingerprint_expr
        )
    )
    batch = IncrementalBatch(
        fingerprints, output_folder, "contig_alignment", key="fingerprint"
    )
    blocks = align_contigs(
        contigs.join(prepare_lookup(batch.inputs), "sample_id", "left_semi"), genomes
    )
    batch.add("blocks", blocks.join(fingerprints, "sample_id"))
    return (
        batch.finish("blocks")
        .join(fingerprints, "fingerprint", "left_semi")
        .select(blocks.columns)
    )


def _write_reports(
    metrics: DataFrame, text_expr: str, suffix: str, folder: str
) -> None:
    write_named_files(
        metrics.selectExpr(
            f"sample_id || '{suffix}' AS file_name", f"{text_expr} AS text"
        ),
        folder,
    )


def report_assembly_metrics(
    contigs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
) -> DataFrame:
    """Compare assemblies with their references, writing ``metrics`` and one report each in ``metrics_reports``."""
    batch, references = _build_batch_with_references(
        contigs, sample_assemblies, genomes, output_folder, "comparison"
    )
    blocks = _get_or_compute_blocks(batch.inputs, genomes, output_folder)
    metrics = batch.add(
        "metrics", compare_with_references(batch.inputs, blocks, references)
    )
    _write_reports(
        metrics,
        assembly.report_text_expr(metrics.columns),
        ".tsv",
        f"{output_folder}/metrics_reports",
    )
    return batch.finish("metrics")


def report_completeness(
    contigs: DataFrame, markers: DataFrame, output_folder: str
) -> DataFrame:
    """Search assemblies for marker genes, writing ``markers`` and one report each in ``markers_reports``.

    ``marker_statuses`` records the status of each marker gene in each assembly.
    """
    batch = IncrementalBatch(contigs, output_folder, "marker_search")
    statuses = batch.add("marker_statuses", marker_statuses(batch.inputs, markers))
    metrics = batch.add("markers", summarise_completeness(batch.samples, statuses))
    _write_reports(
        metrics, completeness.report_text(), ".json", f"{output_folder}/markers_reports"
    )
    return batch.finish("markers")


def check_with_reads(
    contigs: DataFrame,
    read_pairs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
    kinds: Sequence[str] = assembly.KINDS,
) -> DataFrame:
    """Check assemblies and their reads against their references, in paired-end and R2-only modes.

    All 40 metrics are written to ``checks`` and to per-sample reports in ``<kind>_metrics_reports``, then loaded into
    the assembly QC table and sheet for each kind. ``rejects`` is overwritten with this run's assemblies that lack
    reads, a reference or a contig of at least 500 bases; these are retried on the next run.
    """
    references = prepare_lookup(reference_sizes(sample_assemblies, genomes))
    pending_contigs = unfinished(contigs, output_folder, check_job_name(kinds))
    samples_with_reads = read_pairs.selectExpr(
        "sample_id", "true AS has_reads"
    ).distinct()
    reason_expr = """CASE WHEN assembly IS NULL THEN 'NO_REFERENCE' WHEN has_reads IS NULL THEN 'NO_READS'
                     WHEN NOT has_contig THEN 'NO_LONG_CONTIG' END AS reason"""
    samples = summarise(
        pending_contigs,
        ["sample_id"],
        f"count_if({MEETS_MIN_LENGTH}) > 0 AS has_contig",
    )
    samples = samples.join(references, "sample_id", "left").join(
        samples_with_reads, "sample_id", "left"
    )
    samples = prepare_lookup(samples.selectExpr("sample_id", reason_expr))
    store(samples.filter("reason IS NOT NULL"), f"{output_folder}/rejects")
    valid_dfs = (
        df.join(samples.filter("reason IS NULL"), "sample_id", "left_semi")
        for df in (contigs, read_pairs)
    )
    return _AssemblyCheck(
        sample_assemblies, genomes, references, output_folder, kinds
    ).run(*valid_dfs, output_folder)[0]


def reads_to_assembly_qc(
    read_pairs: DataFrame,
    sample_assemblies: DataFrame,
    genomes: DataFrame,
    output_folder: str,
    *,
    second_mate_only: bool = False,
) -> DataFrame:
    """Assemble samples that have a reference, check contigs and reads against it, and update the assembly QC table.

    Writes the outputs of ``assemble_samples`` and ``check_with_reads``, and returns the assembly QC table. Failed
    assemblies are included, with zero contigs and their read metrics.
    """
    kind = assembly.R2_ONLY if second_mate_only else assembly.PAIRED
    references = prepare_lookup(reference_sizes(sample_assemblies, genomes))
    pairs = read_pairs.join(references, "sample_id", "left_semi")
    contigs = assemble_samples(pairs, output_folder, second_mate_only=second_mate_only)
    contigs = add_columns(contigs, contig_id="xxhash64(sample_id, header)")
    check = _AssemblyCheck(
        sample_assemblies, genomes, references, output_folder, [kind]
    )
    return check.run(contigs, pairs, f"{output_folder}/{kind}_alignment")[1]


@dataclass(frozen=True)
class _AssemblyCheck:
    """Read-based assembly QC for the samples in ``references``."""

    sample_assemblies: DataFrame
    genomes: DataFrame
    references: DataFrame
    output_folder: str
    kinds: Sequence[str]

    def run(
        self, contigs: DataFrame, read_pairs: DataFrame, blocks_folder: str
    ) -> tuple[DataFrame, DataFrame]:
        """Check the unprocessed samples in ``read_pairs``. Return the full checks table and the assembly QC tables."""
        job_name = check_job_name(self.kinds)
        batch = IncrementalBatch(read_pairs, self.output_folder, job_name)
        contig_batch = IncrementalBatch(
            contigs_with_reference(contigs, self.references),
            self.output_folder,
            job_name,
        )
        metrics = batch.add(
            job_name, self._figures(contig_batch, batch.inputs, blocks_folder)
        )
        qc_tables = self._report(metrics)
        return batch.finish(job_name), qc_tables

    def _figures(
        self, contig_batch: IncrementalBatch, read_pairs: DataFrame, blocks_folder: str
    ) -> DataFrame:
        spark = read_pairs.sparkSession
        reads = mates(read_pairs).filter(IS_LONG_ENOUGH)

        def compute_contig_metrics() -> list[DataFrame]:
            blocks = _get_or_compute_blocks(
                contig_batch.inputs, self.genomes, blocks_folder
            )
            return run_concurrently(
                spark,
                lambda: checkpointed(
                    compare_with_references(
                        contig_batch.inputs, blocks, self.references
                    )
                ),
                lambda: checkpointed(
                    count_structural_variations(contig_batch.inputs, blocks, reads)
                ),
            )

        def compute_read_metrics() -> DataFrame:
            pairs = read_pairs.join(
                self.references.selectExpr("sample_id", "assembly AS target"),
                "sample_id",
            )
            sequences = add_columns(
                self.genomes.filter("assembly IS NOT NULL"), target="assembly"
            )
            rates = mapping_rates(align_pairs(pairs, sequences, long_gaps=False))
            return checkpointed(rates.filter(f"kind IN ({sql_literals(self.kinds)})"))

        (comparison, variations), rates = run_concurrently(
            spark, compute_contig_metrics, compute_read_metrics
        )
        count_cols = [
            "n_contigs",
            "total_length",
            "genome_fraction_pct",
            "n_misassemblies",
            "n_structural_variations",
        ]
        metrics = (
            rates.join(self.references, "sample_id")
            .join(
                comparison.drop("assembly", "reference_length", "reference_gc_pct"),
                "sample_id",
                "left",
            )
            .join(variations, ["sample_id", "kind"], "left")
            .fillna(0, count_cols)
        )
        return add_columns(
            metrics, n_misassemblies="n_misassemblies - n_structural_variations"
        )

    def _report(self, metrics: DataFrame) -> DataFrame:
        """Write the report files and load the same content into the assembly QC tables."""
        text_expr = assembly.report_text_expr(metrics.columns)
        folder = self.output_folder
        for kind in self.kinds:
            _write_reports(
                metrics.filter(f"kind = '{kind}'"),
                text_expr,
                ".tsv",
                f"{folder}/{kind}_metrics_reports",
            )
        reports = metrics.selectExpr(
            "xxhash64(sample_id, kind) AS report_id",
            "sample_id",
            "kind",
            "now() AS written_at",
            f"{text_expr} AS content",
        )
        species = self.sample_assemblies.selectExpr(
            "sample_id", "reported_species AS species"
        )
        return update_assembly_qc(checkpointed(reports), species, folder, self.kinds)
