"""Manifests: the ids, related files and output names that each step derives from its input files.

Files with no sample id in their name are retained with a null ``sample_id`` so that jobs can filter them out.
"""

from pyspark.sql import DataFrame

from strainlens import conventions
from strainlens.functions import paths
from strainlens.functions.text import ends_with, literal
from strainlens.operators.relational import add_columns


def read_group(sample_id: str, separator: str) -> str:
    """Build a SQL expression for a sample's SAM read group line, with fields delimited by ``separator``."""
    fields = [
        "'@RG'",
        f"'ID:' || {sample_id}",
        f"'LB:' || {paths.run_id(sample_id)}",
        f"'PL:{conventions.PLATFORM}'",
        f"'PM:{conventions.PLATFORM_MODEL}'",
        f"'SM:' || {sample_id}",
    ]
    return f"concat_ws({literal(separator)}, {', '.join(fields)})"


def report_name_expr(sample_id: str, db: str) -> str:
    """Build a SQL expression for the file name of a sample's taxon report against one database."""
    return f"concat({sample_id}, '_', {db}, '{conventions.REPORT_SUFFIX}')"


def _with_ids(files: DataFrame, suffixes: tuple[str, ...], stem: str) -> DataFrame:
    return files.filter(ends_with("path", *suffixes)).selectExpr(
        "path",
        f"{stem} AS stem",
        f"{paths.run_id(stem)} AS run_id",
        f"{paths.sample_id(stem)} AS sample_id",
    )


def _with_listed_flag(df: DataFrame, path_col: str, files: DataFrame) -> DataFrame:
    """Add a ``<path_col>_listed`` flag indicating whether the path in ``path_col`` exists in ``files``."""
    joined = df.join(
        files.selectExpr(f"path AS {path_col}", "true AS listed"), path_col, "left"
    )
    return add_columns(joined, **{f"{path_col}_listed": "listed IS NOT NULL"}).drop(
        "listed"
    )


def read_manifest(read_files: DataFrame) -> DataFrame:
    """Build the screening and assembly manifest: one row per R1 file with its ids, mate file and output names."""
    r1_files = _with_ids(
        read_files, conventions.FIRST_MATE_SUFFIXES, paths.stem(paths.file_name("path"))
    )
    with_mates = _with_listed_flag(
        add_columns(r1_files, mate_path=paths.second_mate_path("path")),
        "mate_path",
        read_files,
    )
    report_exprs = ", ".join(
        report_name_expr("sample_id", literal(db)) for db in conventions.DATABASES
    )
    return with_mates.selectExpr(
        *r1_files.columns,
        "mate_path",
        "mate_path_listed AND mate_path != path AS paired",
        f"{paths.mate_pair_glob('path')} AS pair_glob",
        f"array({report_exprs}) AS report_names",
        f"stem || '{conventions.ASSEMBLY_SUFFIX}' AS fasta_name",
    )


def assembly_manifest(
    assembly_files: DataFrame,
    read_files: DataFrame,
    reads_folder: str,
    sample_references: DataFrame,
) -> DataFrame:
    """Build the assembly QC manifest: one row per assembly with its reads, reference genome and readiness status."""
    assemblies = _with_ids(
        assembly_files,
        (conventions.ASSEMBLY_SUFFIX,),
        paths.stem(paths.file_name("path")),
    )
    for mate in (1, 2):
        expected_path = f"concat({literal(paths.with_trailing_slash(reads_folder))}, run_id, '/', sample_id, '_{mate}.fq.gz')"
        assemblies = _with_listed_flag(
            add_columns(assemblies, **{f"reads{mate}": expected_path}),
            f"reads{mate}",
            read_files,
        )
    return assemblies.join(sample_references, "sample_id", "left").selectExpr(
        "path",
        "run_id",
        "sample_id",
        "reads1",
        "reads2",
        "reported_species AS species",
        "fasta_path",
        """CASE WHEN fasta_count IS NULL THEN 'NO_REFERENCE'
                WHEN fasta_count = 0 THEN 'NO_GENOME'
                WHEN fasta_count > 1 THEN 'AMBIGUOUS_GENOME'
                WHEN NOT reads2_listed THEN 'NO_READS'
                WHEN NOT reads1_listed THEN 'R2_ONLY'
                ELSE 'READY' END AS status""",
    )


def variant_manifest(read_files: DataFrame, sample_references: DataFrame) -> DataFrame:
    """Build the variant calling manifest: each R1 file with its read group, output names and unique genome file.

    Only the last extension is stripped from the stem, and the read group is escaped for an aligner's command line.
    """
    name_expr = paths.file_name("path")
    r1_files = _with_ids(
        read_files, conventions.FIRST_MATE_SUFFIXES, paths.strip_extension(name_expr)
    )
    return r1_files.join(
        sample_references.filter("fasta_count = 1"), "sample_id", "left"
    ).selectExpr(
        *r1_files.columns,
        f"{paths.second_mate_path(name_expr)} AS mate_name",
        read_group("sample_id", r"\t") + " AS read_group",
        "sample_id || '.bam' AS bam_name",
        f"sample_id || '{conventions.VARIANTS_SUFFIX}' AS vcf_name",
        "fasta_path",
    )
