"""Load the laboratory's input tables, each stored as ``<name>.parquet`` in a common folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainlens import schemas
from strainlens.sources import filesystem

_SMALL_BYTES_PER_CORE = 16 << 20

# A sample's reads are usually contiguous. Repartitioning in chunks keeps partial aggregation effective.
_ROWS_PER_CHUNK = {"read_pairs": 128, "isolate_reads": 128, "alignments": 512}


def _table_path(folder: str, name: str) -> str:
    return f"{folder}/{name}.parquet"


def load_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table with its declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(_table_path(folder, name))


def load_repartitioned(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Load a table whose rows are expensive to process, such as whole files or sequences.

    Spark sizes input partitions by bytes, so a small table would use only one or two cores. Small tables are
    therefore repartitioned across all cores. Large tables are not shuffled.
    """
    df = load_table(spark, folder, name)
    num_cores = spark.sparkContext.defaultParallelism
    if (
        filesystem.get_size_bytes(spark, _table_path(folder, name))
        > num_cores * _SMALL_BYTES_PER_CORE
    ):
        return df
    return df.repartition(
        num_cores, F.expr(f"_metadata.row_index DIV {_ROWS_PER_CHUNK.get(name, 1)}")
    )
