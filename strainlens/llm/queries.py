"""Queries that run each corpus operator on a full table with production settings and return comparable metrics."""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strainlens.llm.decontamination import (
    find_benchmark_matches,
    build_contamination_report,
)
from strainlens.llm.embedding_dedup import find_near_duplicate_vectors
from strainlens.llm.hilbert_shards import DOCUMENT_BYTES, read_shards, write_shards
from strainlens.llm.hot_keys import GROUP_ROWS, skew_join_summaries
from strainlens.llm.language_id import (
    fit_trigram_model,
    identify_languages,
    extract_page_features,
)
from strainlens.llm.minhash import find_near_duplicates
from strainlens.llm.packing import pack_documents
from strainlens.llm.piece_encoding import encode_pieces
from strainlens.llm.product_codes import compress_vectors
from strainlens.llm.substring_dedup import remove_duplicate_substrings
from strainlens.llm.tables import read_corpus_table, read_repartitioned_table
from strainlens.llm.token_counts import build_prefix_tables
from strainlens.llm.token_files import read_token_files, write_token_files
from strainlens.llm.tokenizing import tokenizer_file
from strainlens.llm.toxicity import score_toxicity
from strainlens.llm.words import WHITE_SPACE_RUN
from strainlens.operators.relational import add_columns, summarise, union_all
from strainlens.workspace import run_concurrently, new_scratch_folder, staged

TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1
SEQUENCE_TOKENS = 2048
COUNTING_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024
PIECE_MODEL = "piece_bpe_32k.model"

_IS_HELD_OUT = "crc32(binary(string(doc_id))) % 4 = 2"


def seekable_token_files(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all documents through token files and return each document's offset, length and checksum."""
    output_dir = new_scratch_folder(spark, "tokens")
    write_token_files(
        read_corpus_table(spark, sf_dir, "documents"),
        output_dir,
        tokenizer_file(TRAINING_TOKENIZER),
        END_ID,
    )
    return read_token_files(spark, output_dir).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def hilbert_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write 40 row-balanced shards clustered by language, source and length, and read back each document's location."""
    output_dir = new_scratch_folder(spark, "shards")
    write_shards(
        read_corpus_table(spark, sf_dir, "documents"),
        output_dir,
        ["lang", "source", "n_chars"],
        40,
        balance="rows",
    )
    return read_shards(spark, output_dir).selectExpr(
        "doc_id",
        f"{DOCUMENT_BYTES} AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
        "'rows' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
        "curve",
    )


def nearest_example_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all documents for toxicity, holding out the labels of a quarter of them for evaluation."""
    train_labels = read_corpus_table(spark, sf_dir, "labels").filter(
        f"NOT ({_IS_HELD_OUT})"
    )
    return score_toxicity(
        read_repartitioned_table(spark, sf_dir, "documents"), train_labels
    ).selectExpr(
        "doc_id",
        f"{_IS_HELD_OUT} AS held_out",
        "score",
        "int(score >= 0.3D) AS predicted",
        "matched_terms",
        "evidence",
    )


def fused_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Identify the language of web pages from their text, markup and URL, and of documents from their text and source.

    Each row has either a ``page_id`` or a ``doc_id``. The text model is trained on a sample of the documents.
    """
    docs, pages = (
        read_repartitioned_table(spark, sf_dir, name) for name in ("documents", "pages")
    )
    model = fit_trigram_model(docs)
    doc_languages, page_languages = run_concurrently(
        spark,
        lambda: identify_languages(docs, model, declared="NULL", host="source"),
        lambda: identify_languages(
            extract_page_features(pages), model
        ).withColumnRenamed("doc_id", "page_id"),
    )
    return union_all([doc_languages, page_languages]).selectExpr(
        "doc_id", "page_id", "* EXCEPT (doc_id, page_id)"
    )


def embedding_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group embeddings into connected components, linking pairs with a cosine similarity of at least 0.9."""
    return find_near_duplicate_vectors(
        read_corpus_table(spark, sf_dir, "embeddings"), min_cosine=0.9
    )


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report whether each document contains a benchmark item with at most 20% of the item's words changed."""
    matches = find_benchmark_matches(
        read_repartitioned_table(spark, sf_dir, "documents"),
        read_corpus_table(spark, sf_dir, "benchmark"),
    )
    return build_contamination_report(
        read_corpus_table(spark, sf_dir, "documents"), matches
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Deduplicate 20-word passages, keeping first occurrences. Return word counts and a hash of the remaining text."""
    deduplicated = remove_duplicate_substrings(
        read_corpus_table(spark, sf_dir, "documents").select("doc_id", "text"),
        window=20,
    )
    normalised_text = F.trim(F.regexp_replace("text", WHITE_SPACE_RUN, " "))
    return deduplicated.select(
        "doc_id",
        "n_words",
        "n_removed",
        F.sha2(normalised_text, 256).alias("kept_sha256"),
    )


def minhash_near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group documents into connected components, linking pairs that share at least 80% of their four-word shingles."""
    return find_near_duplicates(
        read_repartitioned_table(spark, sf_dir, "documents"),
        shingle_words=4,
        min_percent=80,
    )


def prefix_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count each document's tokens and flag documents that exceed a 1024-token context window."""
    prefix_tables = build_prefix_tables(
        read_repartitioned_table(spark, sf_dir, "documents"),
        tokenizer_file(COUNTING_TOKENIZER),
    )
    return prefix_tables.selectExpr(
        "doc_id", "n_bytes", "n_tokens", f"n_tokens > {TOKEN_LIMIT} AS over_limit"
    )


def cost_balanced_packing(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack all documents into 2048-token sequences and return each segment's position, checksum and training cost."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return pack_documents(
        docs, tokenizer_file(TRAINING_TOKENIZER), END_ID, SEQUENCE_TOKENS
    ).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "offset",
        "cost",
    )


def product_quantised_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quantise embeddings with 8 codebooks of 16 centroids. Return each one's code, error and per-label total error."""
    compressed = compress_vectors(
        read_repartitioned_table(spark, sf_dir, "embeddings"),
        parts=8,
        entries=16,
        rounds=6,
        scale=4096,
    )
    codes = staged(
        add_columns(compressed.codes, label_key="coalesce(string(label), '')")
    )
    label_errors = summarise(
        codes, ["label_key"], "sum(error) AS label_error", GROUP_ROWS
    )
    codebooks_sha256 = hashlib.sha256(
        ",".join(map(str, compressed.codebooks.flat)).encode()
    ).hexdigest()
    return skew_join_summaries(
        codes, label_errors, ["label_key"], salt="vec_id"
    ).selectExpr(
        "vec_id",
        "lower(hex(code)) AS code",
        "error",
        "label_error",
        f"'{codebooks_sha256}' AS codebooks_sha256",
    )


def sentencepiece_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Encode and decode each document. Return its token count, hashes of its ids and decoded text, and bytes spanned."""
    pieces = encode_pieces(
        read_repartitioned_table(spark, sf_dir, "documents"),
        tokenizer_file(PIECE_MODEL),
        with_decoded=True,
    )
    return pieces.selectExpr(
        "doc_id",
        "bigint(size(ids)) AS n_tokens",
        "sha2(array_join(ids, ','), 256) AS ids_sha256",
        "sha2(decoded, 256) AS decoded_sha256",
        "coalesce(bigint(try_element_at(ends, -1) - try_element_at(begins, 1)), 0) AS spanned_bytes",
    )
