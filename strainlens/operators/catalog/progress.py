"""Pipeline progress tracking for sequenced samples."""

from pyspark.sql import DataFrame

from strainlens import conventions
from strainlens.functions.paths import file_name
from strainlens.functions.text import ends_with, strip_suffix
from strainlens.operators.relational import add_columns, summarise, union_all

# Pipeline steps in execution order, each mapped to the outputs required to mark it complete.
STEPS = {
    "primary": ("human", "fungi", "16S"),
    "myco": ("myco",),
    "assembly": ("contigs",),
    "assembly_qc": ("assembly report",),
    "variants": ("calls",),
}


def _find_step_outputs(files: DataFrame, suffix: str, output_type: str) -> DataFrame:
    outputs = files.filter(f"size_bytes > 0 AND {ends_with('path', suffix)}")
    return outputs.selectExpr(
        f"{strip_suffix(file_name('path'), suffix)} AS sample_id",
        f"'{output_type}' AS result",
    )


def sample_progress(
    samples: DataFrame,
    taxon_reports: DataFrame,
    assembly_files: DataFrame,
    assembly_reports: DataFrame,
    variant_files: DataFrame,
) -> DataFrame:
    """Return each sample's completion flag per step and the ``next_step`` to resume from.

    All outputs are unioned and grouped once, which costs one pre-aggregated shuffle instead of a join per step.
    """
    step_outputs = union_all(
        [
            samples.selectExpr("sample_id", "'reads' AS result"),
            taxon_reports.selectExpr("sample_id", "db AS result"),
            _find_step_outputs(assembly_files, conventions.ASSEMBLY_SUFFIX, "contigs"),
            _find_step_outputs(
                assembly_files, conventions.R2_ASSEMBLY_SUFFIX, "contigs"
            ),
            assembly_reports.selectExpr("sample_id", "'assembly report' AS result"),
            _find_step_outputs(variant_files, conventions.VARIANTS_SUFFIX, "calls"),
        ]
    )
    done_flags = [
        " AND ".join(
            f"bool_or(result = '{output_type}')" for output_type in required_outputs
        )
        + f" AS {step}_done"
        for step, required_outputs in STEPS.items()
    ]
    progress = summarise(
        step_outputs,
        ["sample_id"],
        "bool_or(result = 'reads') AS sequenced",
        *done_flags,
    )
    next_step_cases = " ".join(f"WHEN NOT {step}_done THEN '{step}'" for step in STEPS)
    sequenced = progress.filter("sequenced AND sample_id IS NOT NULL").drop("sequenced")
    return add_columns(sequenced, next_step=f"CASE {next_step_cases} END")
