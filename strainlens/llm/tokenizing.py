"""Run a Hugging Face ``tokenizers`` tokenizer in Spark tasks, once per distinct word.

Word-splitting tokenizers encode the text on either side of certain boundaries independently. Texts are split
into fragments at those boundaries, and each Python worker caches its results by fragment.
"""

import json
import os
import re
from array import array
from collections.abc import Callable
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from strainlens.llm.arrays import to_binary_array, flatten_binary_array

TOKEN_ID_DTYPE = np.dtype("<u4")

# Text is processed in slices of this size. Larger slices deduplicate more words but need more memory.
SLICE_BYTES = 4 << 20

PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-ÿ]+")

_REMEMBERED_FRAGMENTS = 1_000_000
_LONGEST_REMEMBERED = 40

# Normalisation and pre-tokenization steps that never look across the boundaries from _fragment_offsets.
_WORD_PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_WORD_SPLITTERS = (
    {"type": "ByteLevel", "add_prefix_space": False, "use_regex": True},
    {
        "type": "Split",
        "pattern": {"Regex": _WORD_PATTERN},
        "behavior": "Removed",
        "invert": True,
    },
)
_LOCAL_STEPS = (
    *_WORD_SPLITTERS,
    {"type": "ByteLevel", "add_prefix_space": False},
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)

# Matches the second-to-last UTF-8 byte of every non-ASCII whitespace character.
_IS_UNICODE_SPACE_BYTE = np.isin(np.arange(256), [0x80, 0x81, 0x9A, 0xC2])


def tokenizer_file(name: str, folder: str | None = None) -> Path:
    """Return the path of a tokenizer file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Set TOKENIZER_DIR to the folder that holds {name}")
    return Path(folder, name)


class SharedTokenizer:
    """A tokenizer read on the driver and broadcast to executors. Its size is bounded by its vocabulary."""

    def __init__(self, spark: SparkSession, path: str | Path) -> None:
        config_json = Path(path).read_text(encoding="utf-8")
        self._splits_words = _splits_words(json.loads(config_json))
        self._shared = spark.sparkContext.broadcast({"definition": config_json})

    def per_worker(self, key: str, factory: Callable[[], Any]) -> Any:
        """Get or create a per-worker object, cached in the broadcast value so that later tasks can reuse it."""
        cache = self._shared.value
        if key not in cache:
            cache[key] = factory()
        return cache[key]

    @property
    def library(self) -> Tokenizer:
        """The underlying ``Tokenizer``, with truncation and padding disabled."""

        def load() -> Tokenizer:
            tokenizer = Tokenizer.from_str(self._shared.value["definition"])
            tokenizer.no_truncation()
            tokenizer.no_padding()
            return tokenizer

        return self.per_worker("library", load)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the flattened token ids, with ``end_id`` after each text, and the offset of each text."""
        token_ids, offsets = flatten_binary_array(
            self.map_fragments(texts, "ids", self._ids_of), TOKEN_ID_DTYPE
        )
        return np.insert(token_ids, offsets[1:], end_id), offsets + np.arange(
            len(offsets)
        )

    def map_fragments(
        self,
        texts: pa.Array,
        cache_name: str,
        compute: Callable[[list[str]], list[bytes]],
    ) -> pa.Array:
        """Apply ``compute`` to the fragments, caching under ``cache_name``, and concatenate the results per text."""
        data, text_offsets = flatten_binary_array(texts)
        boundaries = (
            _fragment_offsets(data, text_offsets)
            if self._splits_words
            else np.unique(text_offsets)
        )
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        results = self.per_worker(cache_name, FragmentCache).results_for(
            encoded.dictionary, compute
        )
        flat, offsets = flatten_binary_array(results.take(encoded.indices))
        # Workers are reused, so release Arrow's unused pool memory rather than pass it on to later jobs.
        pa.default_memory_pool().release_unused()
        return to_binary_array(flat, offsets[np.searchsorted(boundaries, text_offsets)])

    def _ids_of(self, fragments: list[str]) -> list[bytes]:
        tokenizer, results = self.library, []
        char_map = self.per_worker("spelling", lambda: build_plain_char_map(tokenizer))
        tokenize_word = tokenizer.model.tokenize
        for fragment in fragments:
            if self._splits_words and PLAIN_WORD.fullmatch(fragment):
                token_ids = [
                    token.id for token in tokenize_word(fragment.translate(char_map))
                ]
            else:
                token_ids = tokenizer.encode(fragment, add_special_tokens=False).ids
            results.append(array("I", token_ids).tobytes())
        return results


class FragmentCache:
    """Cache of per-fragment results, stored as two Arrow columns, which use far less memory than a dict."""

    def __init__(self) -> None:
        self._known = pa.record_batch(
            {
                "fragment": pa.nulls(0, pa.binary()),
                "result": pa.nulls(0, pa.large_binary()),
            }
        )

    def results_for(
        self,
        fragments: pa.Array,
        compute: Callable[[list[str]], list[bytes] | pa.Array],
    ) -> pa.Array:
        """Return the results for ``fragments``, which must be distinct. A full cache evicts all other entries."""
        indices = pc.index_in(self._known["fragment"], fragments)
        cached = self._known.filter(indices.is_valid())
        hits = indices.drop_null().to_numpy()
        misses = np.delete(np.arange(len(fragments)), hits)
        results = pa.array(
            compute(fragments.take(misses).cast(pa.string()).to_pylist()),
            pa.large_binary(),
        )
        computed = pa.record_batch(
            {"fragment": fragments.take(misses), "result": results}
        )
        cacheable = computed.filter(
            pc.less_equal(pc.binary_length(computed["fragment"]), _LONGEST_REMEMBERED)
        )
        self._known = pa.concat_batches(
            [
                self._known if len(self._known) < _REMEMBERED_FRAGMENTS else cached,
                cacheable,
            ]
        )
        return pa.concat_arrays([cached["result"], results]).take(
            np.argsort(np.append(hits, misses))
        )


def build_plain_char_map(tokenizer: Tokenizer) -> dict[int, str]:
    """Map each PLAIN_WORD character to the form that a word-splitting tokenizer passes to its model.

    Normalisation and pre-tokenization dominate encoding time, and this table lets plain words skip both.
    """

    def preprocess_char(character: str) -> str:
        normalised = (
            tokenizer.normalizer.normalize_str(character)
            if tokenizer.normalizer
            else character
        )
        return "".join(
            word for word, _ in tokenizer.pre_tokenizer.pre_tokenize_str(normalised)
        )

    return {code_point: preprocess_char(chr(code_point)) for code_point in range(256)}


def _fragment_offsets(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return split offsets before whitespace, after a single newline, and between a letter and a period or comma."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_letter = (data | 0x20) - ord("a") < 26
    before, after = data[:-1], data[1:]
    word_ends = np.flatnonzero(
        ((after == ord(" ")) | (after == ord("\n"))) & (before > ord(" "))
    )
    is_boundary[1:-1] = is_letter[:-1] & ((after == ord(".")) | (after == ord(",")))
    is_boundary[word_ends + 1] = ~_IS_UNICODE_SPACE_BYTE[data[word_ends - 1]]
    is_boundary[1:-1] |= is_boundary[:-2] & (before == ord("\n")) & is_letter[1:]
    is_boundary[text_offsets] = True
    return np.flatnonzero(is_boundary)


def _splits_words(config: dict) -> bool:
    """Return whether encoding by fragment preserves a text's token ids. If not, texts must be encoded whole."""

    def flatten_steps(step: dict | None) -> list[dict]:
        return (
            step.get("normalizers") or step.get("pretokenizers") or [step]
            if step
            else []
        )

    def matches_any(step: dict, specs: tuple[dict, ...]) -> bool:
        return any(
            all(step.get(key) == value for key, value in spec.items()) for spec in specs
        )

    def is_fragment_safe(token: dict) -> bool:
        has_boundary_rules = token["lstrip"] or token["rstrip"] or token["single_word"]
        return not (
            has_boundary_rules
            or token["content"].isalpha()
            or set(token["content"]) & set(" \n.,")
        )

    steps = flatten_steps(config["normalizer"]) + flatten_steps(config["pre_tokenizer"])
    return (
        any(matches_any(step, _WORD_SPLITTERS) for step in steps)
        and all(matches_any(step, _LOCAL_STEPS) for step in steps)
        and all(map(is_fragment_safe, config["added_tokens"]))
    )
