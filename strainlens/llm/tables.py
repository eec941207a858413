"""Schemas and readers for the input tables of a text corpus, each stored as ``<name>.parquet`` in one directory."""

from pyspark.sql import DataFrame, SparkSession

from strainlens.sources import filesystem

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
    "conversations": "conv_id bigint, turn bigint, role string, text string",
}

# Spark's minimum split size for a file scan.
_MIN_SPLIT_BYTES = 4 << 20


def read_corpus_table(spark: SparkSession, corpus_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{corpus_dir}/{name}.parquet")


def read_repartitioned_table(
    spark: SparkSession, corpus_dir: str, name: str
) -> DataFrame:
    """Read a corpus table for operators that do not shuffle, repartitioning it if it is too small to use all cores."""
    df = read_corpus_table(spark, corpus_dir, name)
    num_cores = spark.sparkContext.defaultParallelism
    is_small = (
        filesystem.get_size_bytes(spark, f"{corpus_dir}/{name}.parquet")
        < num_cores * _MIN_SPLIT_BYTES
    )
    return df.repartition(num_cores) if is_small else df
