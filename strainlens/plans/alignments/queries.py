"""Queries for each pipeline stage from ``alignments`` to variants and strains."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.functions import sam
from strainlens.operators.alignments import metrics, pileup, records, strains, variants
from strainlens.operators.ordering import slots_to_row_numbers
from strainlens.sources.tables import load_repartitioned, load_table
from strainlens.workspace import new_scratch_folder


def _tables(spark: SparkSession, tables_dir: str) -> tuple[DataFrame, DataFrame]:
    return load_repartitioned(spark, tables_dir, "alignments"), load_table(
        spark, tables_dir, "genomes"
    )
