"""Bayesian language identification that combines a document's text with metadata about its source.

For every language l,

    P(l | all) ~ P(text | l) * P(declared | l) * P(l | host)

The text likelihood comes from a byte-trigram model. P(l | host) is the language distribution of the host's other
pages, smoothed hierarchically: host towards domain, domain towards top-level suffix, and suffix towards the corpus.
The reliability of declared languages is also learnt from the corpus. The likelihood dominates for long texts, and
the prior for short ones.
"""

import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.functions.batches import append_columns
from strainlens.llm.arrays import (
    flatten_binary_array,
    matrix_to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slice_text_batches,
)
from strainlens.llm.frames import VALID_TEXT, select_texts_with_id
from strainlens.llm.hot_keys import GROUP_ROWS, skew_join_with_stats
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import checkpoint_with_aggregates, staged

UNDETERMINED = "und"

_TRIGRAM_HASH_BITS = 16
_NO_TRIGRAM = 0
_SEGMENT_BYTES = 128

# Table for bytes.translate: lowercase ASCII letters, map other ASCII to a space, and leave non-ASCII bytes unchanged.
_LETTER_TRANSLATION_TABLE = bytes(
    b if b > 127 else ord(chr(b).lower() if chr(b) in string.ascii_letters else " ")
    for b in range(256)
)

# Mixture weights for a language's own trigrams, those of all languages (to allow for quotations), and uniform noise.
_OWN_SHARE = 0.95
_FOREIGN_SHARE = 0.04
_NOISE_SHARE = 0.01

# Prior probability that a page is in the language named by its declaration or suffix, e.g. German for "de" or ".de".
_NAMED_LANGUAGE_SHARE = 0.8

_PRIOR_LEVELS = ("declared", "suffix", "domain", "host")
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*>|&#?\w{1,32};"
)
_LANG_DECLARATION_PATTERNS = (
    r"""(?i)<html\b[^<>]*?[\s:]lang\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
    r"""(?i)<meta\b[^<>]*?content-language[^<>]*?\scontent\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])""",
)
_HOST_PATTERN = (
    r"^\s*(?:[A-Za-z][A-Za-z0-9+.-]*://)?(?:[^/?#@]*@)?([^/?#:\s]*?)\.?(?:[/?#:\s]|$)"
)

# Country-code second-level domains, such as co.uk.
_SECOND_LEVEL_DOMAIN_PATTERN = r"\.(ac|co|com|edu|go|gov|ne|net|or|org)\.[a-z]{2}$"


@dataclass(frozen=True)
class TrigramModel:
    """Log probabilities of hashed byte trigrams, one row per language. The first row, ``und``, is uniform noise."""

    languages: list[str]
    log_probabilities: np.ndarray


def fit_trigram_model(labelled: DataFrame, per_language: int = 2000) -> TrigramModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``per_language`` texts per language.

    The model takes 256 KiB per language. Unlabelled rows are ignored; if no rows are labelled, the model contains
    only ``und``.
    """
    rows = labelled.selectExpr(f"{VALID_TEXT} AS text", "string(lang) AS lang").filter(
        F.col("lang") != UNDETERMINED
    )
    doc_counts = dict(rows.groupBy("lang").count().collect())
    languages = sorted(doc_counts)
    language_index = F.array_position(
        F.lit(languages).cast("array<string>"), F.col("lang")
    ).cast("int")
    sample_fraction = F.get(
        F.lit([per_language / doc_counts[language] for language in languages]).cast(
            "array<double>"
        ),
        language_index - 1,
    )
    sample = rows.filter(
        F.pmod(F.xxhash64("text"), 1 << 40) / (1 << 40) < sample_fraction
    ).select("text", language_index.alias("row"))

    def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            trigrams, offsets = _hash_trigrams(batch["text"])
            language_indices = np.repeat(
                batch["row"].to_numpy().astype(np.int64), np.diff(offsets)
            )
            cells, cell_counts = np.unique(
                (language_indices << _TRIGRAM_HASH_BITS | trigrams)[
                    trigrams != _NO_TRIGRAM
                ],
                return_counts=True,
            )
            yield pa.record_batch({"cell": cells, "n": cell_counts})

    totals = summarise(
        sample.mapInArrow(count_trigrams, "cell bigint, n bigint"),
        ["cell"],
        "sum(n) AS n",
    ).toArrow()
    counts = np.zeros((len(languages) + 1, 1 << _TRIGRAM_HASH_BITS))
    counts.flat[totals["cell"].to_numpy()] = totals["n"].to_numpy()
    frequencies = counts / np.maximum(counts.sum(1, keepdims=True), 1)
    noise = 1 / counts.shape[1]
    probabilities = (
        _OWN_SHARE * frequencies
        + _FOREIGN_SHARE * frequencies.sum(0) / max(len(languages), 1)
        + _NOISE_SHARE * noise
    )
    probabilities[0], probabilities[:, _NO_TRIGRAM] = noise, 1
    return TrigramModel(
        [UNDETERMINED, *languages], np.log(probabilities).astype(np.float32)
    )


def extract_page_features(pages: DataFrame) -> DataFrame:
    """Extract ``doc_id``, visible ``text``, ``declared`` language and ``host`` from ``page_id``, ``url`` and ``html``."""
    html = F.col("html").cast("string")
    url = F.col("url").cast("string")
    declarations = [
        F.nullif(F.regexp_extract(html, pattern, 1), F.lit(""))
        for pattern in _LANG_DECLARATION_PATTERNS
    ]
    return pages.select(
        F.col("page_id").alias("doc_id"),
        F.regexp_replace(html, _MARKUP_PATTERN, " ").alias("text"),
        F.coalesce(*declarations).alias("declared"),
        F.regexp_extract(url, _HOST_PATTERN, 1).alias("host"),
    )


def identify_languages(
    docs: DataFrame,
    model: TrigramModel,
    declared: str = "declared",
    host: str = "host",
    smoothing: float = 5.0,
    min_confidence: float = 0.5,
    min_purity: float = 0.65,
) -> DataFrame:
    """Return ``doc_id``, ``language``, ``confidence``, ``text_language``, ``purity`` and ``accepted`` per document.

    ``declared`` and ``host`` are SQL expressions; null or empty means no evidence. A host without a dot has
    neither domain nor suffix. ``smoothing`` is the pseudo-count, in pages, that each level gives its parent.
    Texts are read once and not shuffled. Each level is pre-aggregated before the shuffle, hot hosts are salted,
    and a page's own text is excluded from the sums used for its prior (leave-one-out).

    ``text_language`` is the prediction from text alone, and ``purity`` is the fraction of the text in its dominant
    language, classified segment by segment. A document is accepted if its language is known and it meets
    ``min_confidence`` and ``min_purity``. A text without letters falls back to the prior and has a purity of 0.
    Ties are broken by the order of ``model.languages``. Duplicate rows are preserved.
    """
    features = select_texts_with_id(
        docs,
        f"nullif(lower(string({declared})), '') AS declared",
        f"nullif(lower(string({host})), '') AS host",
    )
    scored = add_columns(
        _with_text_probabilities(features, model),
        suffix="if(host LIKE '%.%', substring_index(host, '.', -1), NULL)",
        domain=f"if(host LIKE '%.%', substring_index(host, '.', if(host RLIKE r'{_SECOND_LEVEL_DOMAIN_PATTERN}', -3, -2)), NULL)",
        vote="transform(belief, share -> if(has_letters, share, 0D))",
    )
    votes_expr = f"array({', '.join(f'coalesce(sum(vote[{i}]), 0D)' for i in range(len(model.languages)))})"
    df, (corpus_votes, total_rows) = checkpoint_with_aggregates(
        scored, votes_expr, "count(*)", save=staged
    )
    df = _with_level_votes(df, total_rows, votes_expr, len(model.languages))
    corpus_prior = [
        (count + 1) / (sum(corpus_votes) + len(corpus_votes)) for count in corpus_votes
    ]
    df = df.withColumns(
        {"languages": F.lit(model.languages), "everywhere": F.lit(corpus_prior)}
    )

    def smoothed_prior_sql(level: str, parent_prior: str) -> str:
        other_votes = f"coalesce({level}_votes[at] - vote[at], 0)"
        other_pages = f"coalesce({level}_pages - int(has_letters), 0)"
        return f"({other_votes} + {smoothing}D * {parent_prior}) / ({other_pages} + {smoothing}D)"

    def base_prior_sql(level: str) -> str:
        weight = f"if(array_contains(languages, {level}), {_NAMED_LANGUAGE_SHARE}D, 0D)"
        return f"({weight} * int(languages[at] <=> {level}) + (1 - {weight}) * everywhere[at])"

    prior = smoothed_prior_sql(
        "host",
        smoothed_prior_sql(
            "domain", smoothed_prior_sql("suffix", base_prior_sql("suffix"))
        ),
    )
    declared_likelihood = (
        f"{smoothed_prior_sql('declared', base_prior_sql('declared'))} / everywhere[at]"
    )
    with_joint = add_columns(
        df,
        joint=f"transform(belief, (share, at) -> share * {declared_likelihood} * {prior})",
    )
    predictions = with_joint.selectExpr(
        "doc_id",
        "languages[int(array_position(joint, array_max(joint))) - 1] AS language",
        "array_max(joint) / aggregate(joint, 0D, (total, share) -> total + share) AS confidence",
        "languages[int(array_position(belief, array_max(belief))) - 1] AS text_language",
        "purity",
    )
    is_accepted = f"language != '{UNDETERMINED}' AND confidence >= {min_confidence}D AND purity >= {min_purity}D"
    return add_columns(predictions, accepted=is_accepted)


def _with_level_votes(
    df: DataFrame, total_rows: int, votes_expr: str, num_languages: int
) -> DataFrame:
    """Join each level's vote totals and page counts to ``df``, broadcasting them only if their measured size is small."""
    stack_expr = f"stack({len(_PRIOR_LEVELS)}, {', '.join(f'{level!r}, {level}' for level in _PRIOR_LEVELS)}) AS (level, name)"
    unpivoted = df.selectExpr("vote", "has_letters", stack_expr).filter(
        "name IS NOT NULL"
    )
    row_bytes = f"octet_length(name) + {8 * num_languages + 48}L"
    totals, level_sizes = checkpoint_with_aggregates(
        summarise(
            unpivoted,
            ["level", "name"],
            f"{votes_expr} AS votes",
            "count_if(has_letters) AS pages",
            GROUP_ROWS,
        ),
        *(
            f"coalesce(sum(if(level = '{level}', {row_bytes}, 0)), 0)"
            for level in _PRIOR_LEVELS
        ),
        save=staged,
    )
    for level, size_bytes in zip(_PRIOR_LEVELS, level_sizes, strict=True):
        level_totals = totals.filter(F.col("level") == level).drop("level")
        level_totals = level_totals.toDF(
            level, f"{level}_votes", f"{level}_pages", "group_rows"
        )
        df = skew_join_with_stats(
            df, level_totals, [level], "doc_id", "left", size_bytes, total_rows
        )
    return df


def _with_text_probabilities(df: DataFrame, model: TrigramModel) -> DataFrame:
    """Replace ``text`` with ``belief`` (likelihoods normalised to sum to 1), ``purity`` and ``has_letters``."""
    broadcast_log_probs = df.sparkSession.sparkContext.broadcast(
        model.log_probabilities
    )

    def score_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches):
            segment_scores, first_segments = _segment_log_likelihoods(
                batch["text"], broadcast_log_probs.value
            )
            log_likelihoods = np.add.reduceat(segment_scores, first_segments)
            likelihoods = np.exp(
                log_likelihoods - log_likelihoods.max(1, keepdims=True)
            )
            # The noise model is uniform, so its score is proportional to the number of letters in a segment.
            language_weights = np.add.reduceat(
                np.eye(log_likelihoods.shape[1])[segment_scores.argmax(1)]
                * np.abs(segment_scores[:, :1]),
                first_segments,
            )
            probabilities = likelihoods / likelihoods.sum(1, keepdims=True)
            purity = language_weights.max(1) / np.maximum(language_weights.sum(1), 1)
            yield append_columns(
                batch.drop_columns(["text"]),
                belief=matrix_to_list_array(probabilities),
                purity=purity,
            )

    schema = "doc_id bigint, declared string, host string, belief array<double>, purity double"
    return add_columns(df.mapInArrow(score_texts, schema), has_letters="purity > 0")


def _segment_log_likelihoods(
    texts: pa.Array, log_probabilities: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return per-segment log likelihoods and the index of each text's first segment.

    The sums are divided by 3 because each byte appears in three trigrams.
    """
    trigrams, offsets = _hash_trigrams(texts)
    segment_counts = -(-np.diff(offsets) // _SEGMENT_BYTES)
    segment_offsets = np.append(
        np.repeat(offsets[:-1], segment_counts)
        + concat_ranges(0, segment_counts) * _SEGMENT_BYTES,
        offsets[-1],
    )
    sums = [
        row_sums(language_log_probs.take(trigrams), segment_offsets, np.float64)
        for language_log_probs in log_probabilities
    ]
    return np.column_stack(sums) / 3, lengths_to_offsets(segment_counts)[:-1]


def _hash_trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the trigram centred on each letter byte (``_NO_TRIGRAM`` elsewhere) and the text offsets."""
    data, offsets = flatten_binary_array(
        pc.binary_join_element_wise(texts.cast(pa.string()), " ", "")
    )
    letters = np.frombuffer(
        b" " + data.tobytes().translate(_LETTER_TRANSLATION_TABLE) + b"  ", np.uint8
    )
    trigrams = np.ndarray(len(data), "<u4", letters, strides=(1,)) & 0xFFFFFF
    hashes = np.maximum(
        (trigrams * 0x9E3779B1) >> (32 - _TRIGRAM_HASH_BITS), _NO_TRIGRAM + 1
    )
    return (hashes * (letters[1:-2] != ord(" "))).astype(np.int64), offsets
