"""Pipeline that turns raw documents into packed training sequences.

Every stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables, and processes
the full output of the previous stage. All stages but the last preserve the input schema, including extra columns.
The first stage drops rows with no ``doc_id`` or no letters, and the second drops duplicate rows. Empty input yields
empty output. Documents of any length are filtered, deduplicated and packed without truncation.
"""

from pyspark.sql import DataFrame, SparkSession

from strainlens.llm.decontamination import find_benchmark_matches
from strainlens.llm.filtering import (
    deduplicate_by_doc_id,
    rewrite_text,
    exclude_documents,
)
from strainlens.llm.language_id import fit_trigram_model, identify_languages
from strainlens.llm.minhash import find_near_duplicates
from strainlens.llm.packing import pack_documents
from strainlens.llm.queries import END_ID, SEQUENCE_TOKENS, TRAINING_TOKENIZER
from strainlens.llm.substring_dedup import remove_duplicate_substrings
from strainlens.llm.tables import read_corpus_table, read_repartitioned_table
from strainlens.llm.tokenizing import tokenizer_file
from strainlens.workspace import staged


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop mixed-language documents and those in none of the corpus languages.

    The trigram model is trained on the ``lang`` labels. Documents have no markup to declare a language, and
    ``source`` is used as the host.
    """
    languages = staged(
        identify_languages(
            docs, fit_trigram_model(docs), declared="NULL", host="source"
        )
    )
    return exclude_documents(docs, languages.filter("NOT accepted"))


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the lowest id per cluster."""
    clusters = find_near_duplicates(docs, shingle_words=5, min_percent=80)
    return deduplicate_by_doc_id(exclude_documents(docs, clusters.filter("NOT kept")))


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove all but the first occurrence of each 20-word passage, and drop documents that become empty."""
    return rewrite_text(
        docs,
        lambda texts: remove_duplicate_substrings(texts, window=20).filter(
            "n_removed < greatest(n_words, 1)"
        ),
    )


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a distinctive benchmark item, even with up to 20% of its words changed."""
    matches = find_benchmark_matches(
        docs, read_corpus_table(spark, sf_dir, "benchmark")
    )
    return exclude_documents(docs, matches.filter("distinctive"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the documents and pack their chunks, with token ids, into cost-balanced sequences."""
    return pack_documents(
        docs, tokenizer_file(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    )


STAGES = [
    ("language_id", keep_known_languages),
    ("minhash_near_dedup", drop_near_duplicates),
    ("substring_dedup", cut_repeated_passages),
    ("benchmark_decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each result in the shared directory."""
    docs = read_repartitioned_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = staged(stage(spark, docs, sf_dir))
    return docs
