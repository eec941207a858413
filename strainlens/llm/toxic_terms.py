"""Build the vocabularies used to compare documents for toxicity.

A few insults determine the label of a long text, so with the full vocabulary its nearest neighbours would merely
share its topic. As is usual for nearest-neighbour text classifiers, terms are therefore selected by their
association with the label. A term is a word or a stem (a word prefix followed by ``*``, to match inflections).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from strainlens.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    chunk_row_ranges,
    slice_text_batches,
)
from strainlens.llm.block_max import SparseRows
from strainlens.llm.frames import with_running_total
from strainlens.llm.words import Words, split_alphanumeric_words
from strainlens.operators.relational import add_columns, summarise
from strainlens.workspace import checkpoint_with_aggregates, staged

_POSTINGS_SCHEMA = "term string, holders array<int>, toxic bigint"
_STEM_LENGTHS = (3, 4, 5, 6, 7)
_SLICE_BYTES = 4 << 20

# A term is selected only if the p-value of its toxic rate is below exp(-_SIGNIFICANCE).
_SIGNIFICANCE = 9.0

# An example with this many selected terms is covered, and no longer counts as evidence for its other words.
_MIN_TERMS_TO_COVER = 4


def select_terms(
    examples: DataFrame,
    draws: np.ndarray,
    is_toxic: np.ndarray,
    sample_masks: np.ndarray,
    postings_per_page: int,
) -> tuple[list[str], np.ndarray]:
    """Greedily select terms, in rank order, that indicate toxic examples not yet covered by earlier terms.

    Without the coverage check, every rare word in a heavily duplicated toxic text would be treated as an insult. It
    also limits the selection to ``_MIN_TERMS_TO_COVER`` terms per toxic example, regardless of the candidate count.
    An otherwise eligible term is skipped only if a selected stem already matches every word that it matches.

    ``examples`` has ``text``, ``toxic`` and ``draw`` columns, and is indexed by position in the sorted ``draws``.
    Selection runs once per row of ``sample_masks``. Returns the union of selected terms and a term mask per sample.
    Posting lists are built only for terms in enough toxic examples to be significant if no clean example had them.
    """
    base_rates = ((sample_masks & is_toxic).sum(1) + 1) / (sample_masks.sum(1) + 2)
    frequent_terms = _find_frequent_terms(
        examples.filter("toxic"), int(_SIGNIFICANCE / -np.log(base_rates.min()))
    )
    candidates = _filter_candidate_markers(
        _build_postings(examples, frequent_terms, draws, is_toxic),
        is_toxic,
        sample_masks,
        base_rates,
    )
    coverage = np.zeros(sample_masks.shape, np.int64)
    selected = [set() for _ in sample_masks]
    terms, selection_masks = [], []
    for term, example_ids in _iter_ranked_postings(candidates, postings_per_page):
        in_sample = sample_masks[:, example_ids]
        toxic_mask = is_toxic[example_ids]
        uncovered = (
            in_sample & toxic_mask & (coverage[:, example_ids] < _MIN_TERMS_TO_COVER)
        )
        stems = {f"{term[:length]}*" for length in _STEM_LENGTHS}
        is_selected = _is_marker(
            uncovered.sum(1), (in_sample & ~toxic_mask).sum(1), base_rates
        )
        is_selected &= [stems.isdisjoint(sample_terms) for sample_terms in selected]
        for sample_index in np.flatnonzero(is_selected):
            selected[sample_index].add(term)
            coverage[sample_index, example_ids] += 1
        if is_selected.any():
            terms.append(term)
            selection_masks.append(is_selected)
    return terms, np.array(selection_masks, bool).reshape(-1, len(sample_masks)).T


def _find_frequent_terms(examples: DataFrame, min_doc_freq: int) -> pa.Array:
    """Return the terms that occur in at least ``min_doc_freq`` examples."""

    def count_doc_freqs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            terms, count_matrix = _count_terms(batch["text"])
            yield pa.record_batch(
                {
                    "term": terms,
                    "holders": np.bincount(count_matrix.terms, minlength=len(terms)),
                }
            )

    doc_freqs = summarise(
        examples.mapInArrow(count_doc_freqs, "term string, holders bigint"),
        ["term"],
        "sum(holders) AS holders",
    )
    return (
        doc_freqs.filter(f"holders >= {min_doc_freq}")
        .toArrow()["term"]
        .combine_chunks()
        .cast(pa.string())
    )


def _build_postings(
    examples: DataFrame, vocabulary: pa.Array, draws: np.ndarray, is_toxic: np.ndarray
) -> DataFrame:
    """Build an inverted index: per ``term``, the ids of its examples (``holders``) and how many are ``toxic``."""
    broadcast_vocabulary = examples.sparkSession.sparkContext.broadcast(vocabulary)

    def build_partial_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            terms, count_matrix = _count_terms(
                batch["text"], broadcast_vocabulary.value
            )
            example_ids = np.searchsorted(draws, batch["draw"].to_numpy()).astype(
                np.int32
            )
            ids_by_term = np.repeat(example_ids, np.diff(count_matrix.offsets))[
                np.argsort(count_matrix.terms)
            ]
            offsets = lengths_to_offsets(
                np.bincount(count_matrix.terms, minlength=len(terms))
            )
            n_toxic = row_sums(is_toxic[ids_by_term], offsets)
            postings = pa.record_batch(
                {
                    "term": terms,
                    "holders": to_list_array(ids_by_term, offsets),
                    "toxic": n_toxic,
                }
            )
            yield postings.filter(np.diff(offsets) > 0)

    partial_postings = examples.mapInArrow(build_partial_postings, _POSTINGS_SCHEMA)
    return summarise(
        partial_postings,
        ["term"],
        "flatten(collect_list(holders)) AS holders",
        "sum(toxic) AS toxic",
    )


def _filter_candidate_markers(
    postings: DataFrame,
    is_toxic: np.ndarray,
    sample_masks: np.ndarray,
    base_rates: np.ndarray,
) -> DataFrame:
    """Keep terms that are markers in some sample before any example is covered. Coverage can only weaken a term."""

    def filter_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            example_ids = pc.list_flatten(batch["holders"]).to_numpy()
            offsets, is_candidate = lengths_to_offsets(
                pc.list_value_length(batch["holders"]).to_numpy()
            ), np.zeros(len(batch), bool)
            for sample_mask, base_rate in zip(sample_masks, base_rates, strict=True):
                n_toxic, n_clean = (
                    row_sums((sample_mask & label_mask)[example_ids], offsets)
                    for label_mask in (is_toxic, ~is_toxic)
                )
                is_candidate |= _is_marker(n_toxic, n_clean, base_rate)
            yield batch.filter(is_candidate)

    return postings.mapInArrow(filter_batches, _POSTINGS_SCHEMA)


def _iter_ranked_postings(
    postings: DataFrame, postings_per_page: int
) -> Iterator[tuple[str, np.ndarray]]:
    """Yield each term and its posting list by descending Wilson lower bound of its toxic rate.

    About ``postings_per_page`` postings are collected to the driver at a time.
    """
    wilson_lower_bound = "(toxic + 2 - 2 * sqrt(toxic * (n - toxic) / n + 1)) / (n + 4)"
    with_sort_keys = add_columns(
        add_columns(postings, n="bigint(size(holders))"),
        doubt=f"-{wilson_lower_bound}",
        letters="length(term)",
    )
    ranked, (total_postings,) = checkpoint_with_aggregates(
        with_sort_keys, "coalesce(sum(n), 0)", save=staged
    )
    sort_keys = ["doubt", "letters", "term"]
    pages = [ranked]
    if total_postings > postings_per_page:
        with_offsets = staged(with_running_total(ranked, sort_keys, "n"))
        starts = range(0, total_postings, postings_per_page)
        pages = (
            with_offsets.filter(
                f"before >= {start} AND before < {start + postings_per_page}"
            )
            for start in starts
        )
    for page in pages:
        rows = page.toArrow().sort_by([(name, "ascending") for name in sort_keys])
        for term, example_ids in zip(rows["term"], rows["holders"], strict=True):
            yield term.as_py(), example_ids.values.to_numpy()


def _is_marker(
    n_toxic: np.ndarray, n_clean: np.ndarray, base_rate: np.ndarray | float
) -> np.ndarray:
    """Check if the toxic rate is at least a quarter of the way from the base rate to 1 and significant (Chernoff bound)."""
    total = np.maximum(n_toxic + n_clean, 1)
    classes = [(n_toxic, base_rate), (n_clean, 1 - base_rate)]
    log_likelihood_ratio = sum(
        observed * np.log(np.maximum(observed, 1) / (total * prior))
        for observed, prior in classes
    )
    return (n_toxic / total >= base_rate + (1 - base_rate) / 4) & (
        log_likelihood_ratio >= _SIGNIFICANCE
    )


def extend_vocabulary(terms: pa.Array, examples: DataFrame) -> pa.Array:
    """Return ``terms`` followed by all other words in ``examples`` in alphabetical order."""

    def extract_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "word": _dictionary_encode_words(
                        split_alphanumeric_words(batch["text"])
                    ).dictionary.cast(pa.string())
                }
            )

    words = (
        examples.mapInArrow(extract_words, "word string")
        .distinct()
        .toArrow()["word"]
        .combine_chunks()
        .sort()
    )
    return pa.concat_arrays(
        [terms, words.filter(pc.invert(pc.is_in(words, terms))).cast(pa.string())]
    )


def with_term_counts(texts: DataFrame, vocabulary: pa.Array) -> DataFrame:
    """Replace ``text`` with ``terms`` (the ``vocabulary`` indices of its terms) and their ``counts``."""
    broadcast_vocabulary = texts.sparkSession.sparkContext.broadcast(vocabulary)
    passthrough = texts.drop("text")
    columns = passthrough.columns

    def vectorise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_text_batches(batches, _SLICE_BYTES):
            _, count_matrix = _count_terms(batch["text"], broadcast_vocabulary.value)
            list_arrays = [
                to_list_array(values.astype(np.int32), count_matrix.offsets)
                for values in (count_matrix.terms, count_matrix.weights)
            ]
            yield pa.record_batch(
                [*batch.select(columns).columns, *list_arrays],
                names=[*columns, "terms", "counts"],
            )

    return texts.mapInArrow(
        vectorise, f"{passthrough.schema.toDDL()}, terms array<int>, counts array<int>"
    )


def to_count_matrix(batch: pa.RecordBatch | pa.Table) -> SparseRows:
    """Convert the ``terms`` and ``counts`` columns of a batch to a sparse matrix."""
    terms, counts = (
        pc.list_flatten(batch[name]).to_numpy().astype(np.int64)
        for name in ("terms", "counts")
    )
    return SparseRows(
        lengths_to_offsets(pc.list_value_length(batch["terms"]).to_numpy()),
        terms,
        counts,
    )


def slice_batches_by_terms(
    batches: Iterator[pa.RecordBatch], terms_per_slice: int = 1 << 19
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices with about ``terms_per_slice`` entries in the ``terms`` column."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            lengths_to_offsets(pc.list_value_length(batch["terms"]).to_numpy()),
            terms_per_slice,
        ):
            yield batch.slice(start, end - start)


def _dictionary_encode_words(words: Words) -> pa.DictionaryArray:
    words_and_separators = to_binary_array(
        words.data,
        np.append(np.column_stack([words.starts, words.ends]), len(words.data)),
    )
    return words_and_separators.take(
        np.arange(0, len(words_and_separators), 2)
    ).dictionary_encode()


def _stems(words: pa.Array) -> pa.Array:
    """Return the stems of all words, grouped by stem length, with null where a word is too short."""
    lengths = pc.utf8_length(words)
    stems_by_length = []
    for length in _STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(words, 0, length), "*", ""
        )
        stems_by_length.append(
            pc.if_else(pc.greater_equal(lengths, length), stems, None)
        )
    return pa.concat_arrays(stems_by_length)


def _lookup_term_indices(vocabulary: pa.Array, words: pa.Array) -> np.ndarray:
    """Return one row per distinct word with the ``vocabulary`` indices of the word and its stems, or -1 if absent.

    The vocabulary has few stems but often more words than the texts, so each lookup hashes the smaller side.
    Stems are generated only for words that share a prefix with a vocabulary stem.
    """
    indices = np.full((len(words), 1 + len(_STEM_LENGTHS)), -1, np.int32, order="F")
    hits = pc.index_in(vocabulary, words).fill_null(-1).to_numpy()
    indices[hits[hits >= 0], 0] = np.flatnonzero(hits >= 0)
    stem_indices = pc.indices_nonzero(pc.ends_with(vocabulary, "*")).cast(pa.int32())
    stems = vocabulary.take(stem_indices)
    candidate_indices = pc.indices_nonzero(
        pc.is_in(
            *(pc.utf8_slice_codeunits(t, 0, min(_STEM_LENGTHS)) for t in (words, stems))
        )
    )
    stem_matches = stem_indices.take(
        pc.index_in(_stems(words.take(candidate_indices)), stems)
    ).fill_null(-1)
    indices[candidate_indices.to_numpy(), 1:] = (
        stem_matches.to_numpy().reshape(len(_STEM_LENGTHS), -1).T
    )
    return indices


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None = None
) -> tuple[pa.Array, SparseRows]:
    """Count the ``vocabulary`` terms in each text, or all terms by default. Only distinct words are stemmed."""
    words = split_alphanumeric_words(texts)
    encoded = _dictionary_encode_words(words)
    distinct_words = encoded.dictionary.cast(pa.string())
    if vocabulary is None:
        vocabulary = (
            pa.concat_arrays([distinct_words, _stems(distinct_words)])
            .drop_null()
            .unique()
        )
    terms_by_word = _lookup_term_indices(vocabulary, distinct_words)
    word_offsets = lengths_to_offsets((terms_by_word >= 0).sum(1))
    word_indices = encoded.indices.to_numpy()
    n_terms = np.diff(word_offsets)[word_indices]
    terms = terms_by_word[terms_by_word >= 0][
        concat_ranges(word_offsets[word_indices], n_terms)
    ]
    n_columns = max(len(vocabulary), 1)
    flat_indices, counts = np.unique(
        np.repeat(words.owners, n_terms) * n_columns + terms, return_counts=True
    )
    return vocabulary, SparseRows(
        np.searchsorted(flat_indices, np.arange(len(texts) + 1) * n_columns),
        flat_indices % n_columns,
        counts,
    )
