"""Apply operator results to a document table while preserving its columns."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from strainlens.llm.frames import quoted, stage_lookup_table
from strainlens.operators.relational import summarise


def exclude_documents(docs: DataFrame, excluded: DataFrame) -> DataFrame:
    """Drop rows whose ``doc_id`` is null or appears in ``excluded``. No text is shuffled if ``excluded`` is small."""
    remaining = docs.filter("doc_id IS NOT NULL").join(
        stage_lookup_table(excluded.select("doc_id")), "doc_id", "left_anti"
    )
    return remaining.select(*map(quoted, docs.columns))


def deduplicate_by_doc_id(docs: DataFrame) -> DataFrame:
    """Keep the maximum row per ``doc_id``, ordered by text and then all columns. Only duplicates are shuffled."""
    duplicate_ids = stage_lookup_table(
        docs.groupBy("doc_id").count().filter("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return docs
    duplicates = docs.join(duplicate_ids, "doc_id", "left_semi").selectExpr(
        "doc_id", "text", "struct(*) AS document"
    )
    max_row_expr = "max_by(document, struct(text, to_json(document))) AS document"
    deduplicated = summarise(duplicates, ["doc_id"], max_row_expr).select("document.*")
    return (
        docs.join(duplicate_ids, "doc_id", "left_anti")
        .unionByName(deduplicated)
        .select(*map(quoted, docs.columns))
    )


def rewrite_text(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Rewrite ``text`` with ``transform`` and recompute ``n_chars`` if present.

    Pass-through columns get temporary aliases to avoid name collisions with columns that ``transform`` adds.
    """
    aliases = {
        name: name if name in ("doc_id", "text") else f"other_{i}"
        for i, name in enumerate(docs.columns)
    }
    result = transform(docs.toDF(*aliases.values()))
    column_exprs = {**aliases, "n_chars": "bigint(length(text))"}
    return result.selectExpr(
        *(f"{column_exprs[name]} AS {quoted(name)}" for name in docs.columns)
    )
