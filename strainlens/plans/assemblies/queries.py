"""Queries that assemble ``read_pairs`` and compute metrics for the assemblies in ``contigs`` and ``draft_contigs``."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from strainlens.jobs import assembly as job
from strainlens.jobs.finishing import scaffold_by_mates
from strainlens.jobs.proteins import find_marker_proteins
from strainlens.operators.assemblies import contiguity, kmer_content
from strainlens.operators.relational import union_all
from strainlens.plans import inputs
from strainlens.sources.tables import load_repartitioned, load_table
from strainlens.workspace import checkpointed, run_concurrently, new_scratch_folder


def _run_for_both_sources(
    spark: SparkSession, tables_dir: str, job_fn: Callable[[DataFrame, str], DataFrame]
) -> DataFrame:
    """Run a job on each contig table in a separate scratch folder and union the results, tagged by ``source`` table."""

    def run_for_source(source: str) -> DataFrame:
        result = job_fn(
            load_repartitioned(spark, tables_dir, source),
            new_scratch_folder(spark, source),
        )
        return result.selectExpr(f"'{source}' AS source", "*")

    return union_all(
        run_concurrently(
            spark,
            partial(run_for_source, "contigs"),
            partial(run_for_source, "draft_contigs"),
        )
    )


def de_novo_assembly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble each sample from its paired-end reads and return the polished contigs."""
    return job.assemble_samples(
        load_repartitioned(spark, tables_dir, "read_pairs"),
        new_scratch_folder(spark, "assembly"),
    )


def contig_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute the size, contiguity and GC content of each assembly."""
    genomes = load_table(spark, tables_dir, "genomes")
    reference_sizes = contiguity.reference_sizes(
        inputs.sample_assemblies(spark, tables_dir), genomes
    )
    return contiguity.contig_stats(
        load_repartitioned(spark, tables_dir, "contigs"), reference_sizes
    ).selectExpr(
        "sample_id",
        "n_contigs",
        "total_length",
        "largest_contig",
        "n50",
        "l50",
        "n90",
        "l90",
        "aun",
        "gc_pct",
        "ns_per_100_kbp",
        "reference_length",
        "ng50",
    )


def assembly_kmer_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each assembly's k-mer completeness against its reference genome, using 101-mers."""
    contigs = load_repartitioned(spark, tables_dir, "contigs")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    return kmer_content.kmer_completeness(
        contigs, inputs.sample_assemblies(spark, tables_dir), genomes
    )


def nearest_reference(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find each assembly's nearest reference genome by sequence alone, to cross-check its label."""
    contigs = load_repartitioned(spark, tables_dir, "contigs")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    return kmer_content.nearest_references(contigs, genomes)


def assembly_reference_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute genome fraction, misassemblies, mismatches, indels and aligned contiguity for each assembly."""
    contigs = load_repartitioned(spark, tables_dir, "contigs")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    assemblies = inputs.sample_assemblies(spark, tables_dir)
    return job.report_assembly_metrics(
        contigs, assemblies, genomes, new_scratch_folder(spark, "comparison")
    )


def contig_scaffolding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write reference-guided scaffolds and return the order, strand and spacing of each assembly's contigs."""
    contigs = load_repartitioned(spark, tables_dir, "contigs")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    assemblies = inputs.sample_assemblies(spark, tables_dir)
    return job.scaffold_assemblies(
        contigs, assemblies, genomes, new_scratch_folder(spark, "scaffolds")
    )


def r2_reads_to_assembly_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble raw R2 reads, compare the assemblies with their references and return the stored QC table."""
    pairs = load_repartitioned(spark, tables_dir, "read_pairs")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    assemblies = inputs.sample_assemblies(spark, tables_dir)
    output_dir = new_scratch_folder(spark, "assembly")
    return job.reads_to_assembly_qc(
        pairs, assemblies, genomes, output_dir, second_mate_only=True
    )


def isolate_assembly_qc_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assemble isolates from error-corrected paired-end reads, evaluate them and return the stored QC table."""
    pairs = load_repartitioned(spark, tables_dir, "isolate_reads")
    genomes = load_repartitioned(spark, tables_dir, "genomes")
    assemblies = inputs.sample_assemblies(spark, tables_dir)
    return job.reads_to_assembly_qc(
        pairs, assemblies, genomes, new_scratch_folder(spark, "assembly")
    )


def marker_gene_completeness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count the complete, duplicated, fragmented and missing ``marker_genes`` in each assembly."""
    markers = load_table(spark, tables_dir, "marker_genes")
    return _run_for_both_sources(
        spark,
        tables_dir,
        lambda contigs, output_dir: job.report_completeness(
            contigs, markers, output_dir
        ),
    )


def marker_protein_search(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Search contigs for marker protein profiles in all reading frames and return each hit's location and protein."""
    markers = load_table(spark, tables_dir, "marker_genes")
    return _run_for_both_sources(
        spark,
        tables_dir,
        lambda contigs, output_dir: find_marker_proteins(contigs, markers, output_dir),
    )


def mate_link_scaffolding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Infer each contig's scaffold, position, strand and spacing from its sample's read pairs, without a reference."""
    pairs = inputs.load_all_read_pairs(spark, tables_dir)
    return _run_for_both_sources(
        spark,
        tables_dir,
        lambda contigs, output_dir: scaffold_by_mates(contigs, pairs, output_dir),
    )


def contig_alignment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each contig's alignment blocks on its sample's reference. Multiple blocks indicate breakpoints."""
    references = checkpointed(inputs.sample_assemblies(spark, tables_dir)), load_table(
        spark, tables_dir, "genomes"
    )
    blocks = _run_for_both_sources(
        spark,
        tables_dir,
        lambda contigs, output_dir: job.align_assemblies(
            contigs, *references, output_dir
        ),
    )
    return blocks.drop("ref_end", "size", "mismatches", "indels")


def assembly_polishing_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Polish each existing contig with its sample's reads and return it with the number of corrections."""
    pairs = inputs.load_all_read_pairs(spark, tables_dir)
    polished = _run_for_both_sources(
        spark,
        tables_dir,
        lambda contigs, output_dir: job.polish_assemblies(contigs, pairs, output_dir),
    )
    return polished.selectExpr(
        "source", "contig_id", "sample_id", "bases", "corrections AS changes"
    )


def assembly_read_check_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Compute each assembly's read-to-reference mapping rates and validate its breakpoints against the reads."""
    references = checkpointed(inputs.sample_assemblies(spark, tables_dir)), load_table(
        spark, tables_dir, "genomes"
    )
    pairs = inputs.load_all_read_pairs(spark, tables_dir)

    def compute_read_metrics(contigs: DataFrame, output_dir: str) -> DataFrame:
        return job.check_with_reads(contigs, pairs, *references, output_dir).select(
            "sample_id",
            "kind",
            "reads",
            "reference_mapped_pct",
            "reference_properly_paired_pct",
            "n_structural_variations",
            "n_misassemblies",
        )

    return _run_for_both_sources(spark, tables_dir, compute_read_metrics)
