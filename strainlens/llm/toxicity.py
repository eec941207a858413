"""Toxicity scoring by k-nearest-neighbour voting on TF-IDF cosine similarity, with the neighbours as evidence.

A text that contains marker terms (terms indicative of toxic examples) is compared on those terms only, since its
other words would just match examples on the same topic. Any other text is compared on all its words. That catches,
for instance, a near-duplicate of a toxic example whose insult is too rare to be selected as a marker.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strainlens.llm.arrays import (
    to_list_array,
    matrix_to_list_array,
    lengths_to_offsets,
    offsets_to_row_indices,
)
from strainlens.llm.block_max import BlockMaxIndex, SparseRows
from strainlens.llm.frames import select_texts_with_id
from strainlens.llm.toxic_terms import (
    to_count_matrix,
    extend_vocabulary,
    select_terms,
    slice_batches_by_terms,
    with_term_counts,
)
from strainlens.llm.word_index import WordIndex, pack_examples, unpack_examples
from strainlens.operators.relational import summarise
from strainlens.workspace import checkpoint_with_aggregates, repartition_by_keys, staged

_SCORE_SCHEMA = (
    "doc_id bigint, score double, matched_terms array<string>, "
    "evidence array<struct<example_id: bigint, toxic: boolean, cosine: double>>"
)
_FOLDS = 5

# Votes are normalised by this weight, which is that of one neighbour with a cosine similarity of 0.1.
_WEAK_VOTE = 0.01


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    neighbours: int = 10,
    max_examples: int = 20_000,
    page_postings: int = 1 << 22,
    max_example_bytes: int = 64 << 20,
) -> DataFrame:
    """Return ``doc_id``, ``score`` (toxicity probability), ``matched_terms`` and ``evidence`` for each document.

    ``labels`` has columns ``doc_id`` and ``toxic``. Labelled documents are sampled by hash, up to ``max_examples`` and
    ``max_example_bytes`` of text, which bounds the data fitted on the driver and broadcast. All their terms are
    considered, in pages of about ``page_postings`` (term, example) pairs; the page size does not affect the result.
    Document frequencies are computed over all documents without shuffling their texts. A neighbour at cosine distance
    d votes with weight (1 - d)^2, and a logistic regression fitted on the examples' held-out votes calibrates votes
    to probabilities. Texts with and without ``matched_terms`` are calibrated separately.

    A score depends only on the text. A text has no neighbours only if it shares no term with any example (e.g. it is
    empty); it then gets the toxic rate of the examples without a marker term. With no labels, all scores are 0.
    Null labels are ignored. Identical texts are deduplicated into one example, which is toxic if any of its labels
    is. Duplicate input rows each produce an output row. Ties between neighbours are broken by index order: by
    highest-weighted marker term, or otherwise most frequent term, then by number of terms and hash.
    """
    texts = select_texts_with_id(docs)
    examples, metadata = _limit_examples_by_bytes(
        staged(_sample_examples(texts, labels, max_examples)), max_example_bytes
    )
    is_toxic = metadata["toxic"].to_numpy()
    text_hashes = metadata["draw"].to_numpy()
    indices = np.arange(len(metadata))
    train_masks = np.array(
        [
            np.ones(len(metadata), bool),
            *(indices % _FOLDS != fold for fold in range(_FOLDS)),
        ]
    )
    selected, (term_mask, *fold_term_masks) = select_terms(
        examples, text_hashes, is_toxic, train_masks, page_postings
    )
    markers = pa.array(selected, pa.string())
    train_folds = [np.flatnonzero(mask) for mask in train_masks[1:]]
    vocabulary = extend_vocabulary(markers, examples)

    marker_counts = to_count_matrix(
        with_term_counts(examples, markers).toArrow().sort_by("draw")
    )
    doc_terms, (num_docs,) = checkpoint_with_aggregates(
        with_term_counts(texts, vocabulary), "count(*)", save=staged
    )
    idf = _compute_idf(doc_terms, len(vocabulary), num_docs)

    votes = np.zeros((marker_counts.count, 3))
    for train_rows, fold_term_mask in zip(train_folds, fold_term_masks, strict=True):
        held_out = np.setdiff1d(indices, train_rows)
        fold_model = _build_term_index(
            marker_counts, train_rows, is_toxic, fold_term_mask, idf[: len(markers)]
        )
        votes[held_out] = _votes(
            *_find_neighbours(fold_model, marker_counts.take(held_out), neighbours)[1:]
        )
    coefficients = (
        _fit_calibration(votes, is_toxic)
        if marker_counts.count
        else np.array([-np.inf, 0, 0])
    )

    example_terms = staged(with_term_counts(examples, vocabulary))
    word_model = docs.sparkSession.sparkContext.broadcast(
        _pack_word_examples(example_terms, vocabulary, text_hashes, is_toxic, idf)
    )
    word_votes, word_labels = _leave_one_out_votes(
        example_terms, text_hashes, ~votes[:, 1:].any(1), word_model, neighbours
    )
    model = {
        **_build_term_index(
            marker_counts, indices, is_toxic, term_mask, idf[: len(markers)]
        ),
        "chosen": np.pad(term_mask, (0, len(vocabulary) - len(markers))),
        "vocabulary": markers.filter(term_mask),
        "example_ids": metadata["doc_id"].to_numpy(),
        "curve": coefficients,
        "word_curve": (
            _fit_monotonic_calibration(word_votes, word_labels)
            if len(word_labels)
            else coefficients * [1, 0, 0]
        ),
    }
    return _score_documents(doc_terms, model, word_model, neighbours)


def _sample_examples(
    texts: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Sample up to ``max_examples`` distinct labelled texts, adding the text hash ``draw`` as a random sort key."""
    doc_labels = summarise(
        labels.filter("toxic IS NOT NULL"), ["doc_id"], "max(boolean(toxic)) AS toxic"
    )
    sampled_labels = (
        doc_labels.join(texts, "doc_id", "left_semi")
        .orderBy(F.xxhash64("doc_id"))
        .limit(max_examples)
    )
    labelled = texts.join(F.broadcast(sampled_labels), "doc_id")
    deduplicated = summarise(
        labelled, ["text"], "min(doc_id) AS doc_id", "max(toxic) AS toxic"
    )
    return repartition_by_keys(
        deduplicated.withColumn("draw", F.xxhash64("text")), "doc_id"
    )


def _limit_examples_by_bytes(
    examples: DataFrame, max_bytes: int
) -> tuple[DataFrame, pa.Table]:
    """Return the first examples by ``draw`` that fit in ``max_bytes``, and their metadata sorted by ``draw``."""
    eligible = examples.filter(f"octet_length(text) <= {max_bytes}")
    metadata = (
        eligible.selectExpr("draw", "doc_id", "toxic", "octet_length(text) AS size")
        .toArrow()
        .sort_by("draw")
    )
    metadata = metadata.filter(np.cumsum(metadata["size"].to_numpy()) <= max_bytes)
    return (
        eligible.filter(F.col("draw") <= F.lit(pc.max(metadata["draw"]).as_py())),
        metadata,
    )


def _compute_idf(doc_terms: DataFrame, term_count: int, num_docs: int) -> np.ndarray:
    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        doc_freqs = np.zeros(term_count, np.int64)
        for batch in batches:
            doc_freqs += np.bincount(
                pc.list_flatten(batch["terms"]).to_numpy(), minlength=term_count
            )
        yield pa.record_batch(
            {"term": np.flatnonzero(doc_freqs), "holders": doc_freqs[doc_freqs > 0]}
        )

    partial_counts = doc_terms.select("terms").mapInArrow(
        count_doc_freqs, "term bigint, holders bigint"
    )
    totals = summarise(partial_counts, ["term"], "sum(holders) AS holders").toArrow()
    frequencies = np.bincount(
        totals["term"].to_numpy(), totals["holders"].to_numpy(), term_count
    )
    return 1 + np.log((1 + num_docs) / (1 + frequencies))


def _build_term_index(
    counts: SparseRows,
    train_rows: np.ndarray,
    is_toxic: np.ndarray,
    term_mask: np.ndarray,
    idf: np.ndarray,
) -> dict:
    """Index the examples in ``train_rows`` that contain a selected term, grouped by their highest-weighted term."""
    vectors = counts.take(train_rows).restricted(term_mask).tf_idf(idf[term_mask])
    non_empty = np.flatnonzero(np.diff(vectors.offsets))
    top_terms = vectors.terms[
        np.lexsort((-vectors.weights, offsets_to_row_indices(vectors.offsets)))[
            vectors.offsets[non_empty]
        ]
    ]
    order = non_empty[np.lexsort((np.diff(vectors.offsets)[non_empty], top_terms))]
    index = BlockMaxIndex.of(vectors.take(order), int(term_mask.sum()))
    return {
        "index": tuple(index),
        "rows": train_rows[order],
        "is_toxic": is_toxic,
        "chosen": term_mask,
        "idf": idf[term_mask],
    }


def _pack_word_examples(
    example_terms: DataFrame,
    vocabulary: pa.Array,
    text_hashes: np.ndarray,
    is_toxic: np.ndarray,
    idf: np.ndarray,
) -> dict:
    """Serialise the word counts of all examples for broadcasting."""
    is_word = ~pc.ends_with(vocabulary, "*").to_numpy(zero_copy_only=False)
    packed, packed_hashes = pack_examples(example_terms)
    rows = np.searchsorted(text_hashes, packed_hashes)
    return {
        "packed": packed,
        "rows": rows,
        "is_toxic": is_toxic,
        "chosen": is_word,
        "idf": idf[is_word],
    }


def _find_neighbours_by_words(
    word_model: Broadcast, counts: SparseRows, k: int
) -> tuple[np.ndarray, ...]:
    """Run ``_find_neighbours`` on all words. Each worker's broadcast copy replaces the packed examples with an index."""
    model = word_model.value
    # Indexing and search allocate through NumPy, which cannot reuse pages reserved by Arrow's memory pool.
    pa.default_memory_pool().release_unused()
    if "index" not in model:
        examples = unpack_examples(model["packed"], model["chosen"])
        idf = model["idf"]
        model["index"] = tuple(
            WordIndex.of(examples, len(idf), weigh=lambda chunk: chunk.weighted(idf))
        )
        del examples, model["packed"]
    return _find_neighbours(model, counts, k, WordIndex)


def _find_neighbours(
    model: dict, counts: SparseRows, k: int, index_cls: type = BlockMaxIndex
) -> tuple[np.ndarray, ...]:
    """Return the sample row indices, labels and cosines of each query's neighbours. Cosine 0 means no neighbour."""
    queries = counts.restricted(model["chosen"]).tf_idf(model["idf"])
    neighbour_indices, cosines = index_cls(*model["index"]).nearest(queries, k)
    rows = np.append(model["rows"], -1)[neighbour_indices]
    return rows, np.append(model["is_toxic"], False)[rows], cosines


def _votes(is_toxic: np.ndarray, cosines: np.ndarray) -> np.ndarray:
    """Build each query's vote features: an intercept and the log-scaled weights of its toxic and clean neighbours."""
    weights = cosines**2 / _WEAK_VOTE
    toxic_weight = (weights * is_toxic).sum(1)
    clean_weight = (weights * ~is_toxic).sum(1)
    return np.column_stack(
        [np.ones(len(weights)), np.log1p(toxic_weight), np.log1p(clean_weight)]
    )


def _leave_one_out_votes(
    example_terms: DataFrame,
    text_hashes: np.ndarray,
    query_mask: np.ndarray,
    word_model: Broadcast,
    k: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Return leave-one-out votes over all words, and labels, for the ``query_mask`` examples that have neighbours."""

    def compute_votes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches_by_terms(batches):
            query_rows = np.searchsorted(text_hashes, batch["draw"].to_numpy())
            queries = batch.filter(query_mask[query_rows])
            query_rows = query_rows[query_mask[query_rows]]
            rows, is_toxic, cosines = _find_neighbours_by_words(
                word_model, to_count_matrix(queries), k + 1
            )
            is_other = rows != query_rows[:, None]
            cosines *= is_other & (is_other.cumsum(1) <= k)
            vote_batch = pa.record_batch(
                {
                    "votes": matrix_to_list_array(_votes(is_toxic, cosines)),
                    "toxic": queries["toxic"],
                }
            )
            yield vote_batch.filter(cosines.any(1))

    results = example_terms.mapInArrow(
        compute_votes, "votes array<double>, toxic boolean"
    ).toArrow()
    return (
        pc.list_flatten(results["votes"]).to_numpy().reshape(-1, 3),
        results["toxic"].to_numpy(),
    )


def _predict_probabilities(votes: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
    return (1 + np.tanh((votes * coefficients).sum(1) / 2)) / 2


def _fit_calibration(votes: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with Platt's smoothed targets. Steps use a Hessian bound to avoid overshooting."""
    num_toxic = is_toxic.sum()
    num_clean = (~is_toxic).sum()
    targets = np.where(is_toxic, (num_toxic + 1) / (num_toxic + 2), 1 / (num_clean + 2))
    unique_votes, inverse, counts = np.unique(
        votes.round(2), axis=0, return_inverse=True, return_counts=True
    )
    target_sums = np.bincount(inverse, targets)
    coefficients = np.zeros(3)
    ridge = 1e-3
    while True:
        margins = np.maximum(np.abs(unique_votes @ coefficients), 1e-6)
        hessian_bound = (
            unique_votes.T * counts * np.tanh(margins / 2) / (2 * margins)
        ) @ unique_votes + ridge * np.eye(3)
        gradient = (
            unique_votes.T
            @ (
                target_sums
                - counts * _predict_probabilities(unique_votes, coefficients)
            )
            - ridge * coefficients
        )
        step = np.linalg.solve(hessian_bound, gradient)
        coefficients += step
        if np.abs(step).max() < 1e-6:
            return coefficients


def _fit_monotonic_calibration(votes: np.ndarray, is_toxic: np.ndarray) -> np.ndarray:
    """Calibrate so toxic votes never lower the score and clean votes never raise it, as noise in weak votes might."""
    coefficients = _fit_calibration(votes, is_toxic)
    has_valid_sign = coefficients * [0, 1, -1] >= 0
    return (
        coefficients
        if has_valid_sign.all()
        else _fit_monotonic_calibration(votes * has_valid_sign, is_toxic)
    )


def _score_documents(
    doc_terms: DataFrame, model: dict, word_model: Broadcast, k: int
) -> DataFrame:
    broadcast_model = doc_terms.sparkSession.sparkContext.broadcast(model)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_model = broadcast_model.value
        for batch in slice_batches_by_terms(batches):
            counts = to_count_matrix(batch)
            matched = counts.restricted(local_model["chosen"])
            unmatched = np.flatnonzero(np.diff(matched.offsets) == 0)
            rows, is_toxic, cosines = _find_neighbours(local_model, counts, k)
            word_neighbours = _find_neighbours_by_words(
                word_model, counts.take(unmatched), k
            )
            rows[unmatched], is_toxic[unmatched], cosines[unmatched] = word_neighbours
            is_neighbour = cosines > 0
            coefficients = np.tile(local_model["curve"], (len(batch), 1))
            coefficients[unmatched[is_neighbour[unmatched, 0]]] = local_model[
                "word_curve"
            ]
            evidence = pa.StructArray.from_arrays(
                [
                    local_model["example_ids"][rows[is_neighbour]],
                    is_toxic[is_neighbour],
                    cosines[is_neighbour],
                ],
                ["example_id", "toxic", "cosine"],
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "score": _predict_probabilities(
                        _votes(is_toxic, cosines), coefficients
                    ),
                    "matched_terms": to_list_array(
                        local_model["vocabulary"].take(matched.terms), matched.offsets
                    ),
                    "evidence": to_list_array(
                        evidence, lengths_to_offsets(is_neighbour.sum(1))
                    ),
                }
            )

    return doc_terms.mapInArrow(score_batches, _SCORE_SCHEMA)
