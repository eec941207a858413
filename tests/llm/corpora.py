"""Small test corpora. All texts, labels and pages are synthetic."""

import random
import re

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from strainlens.llm.tokenizing import tokenizer_file
from tests.support import create_df

TEXTS_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Tabs\tand  double  blanks \n\n and a trailing one ",
    "no break  em　 wide\u0085 next \x1c \x00 nul",
    "they'll we've it's 'l I'M don't!'s",
    "end<|endoftext|>start <|startoftext|> half <|endof text|>  <|endoftext|>.",
    "é ́combining ΟΔΟΣ İstanbul straße ÀÖØÞÿ µª 漢字 😀👩‍👩‍👧",
    "12345 3.14, a.b,c ...!!! ---",
    "x" * 3000,
    "again " * 500,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = [
    "chunk",
    "bucket",
    "root",
    "score",
    "slot",
    "shard",
    "n_words",
    "ids",
    "language",
    "odd `name`.x",
]


def generate_text(
    seed: int, num_words: int, syllables: str = "ba ke di lo mu na re si to vu"
) -> str:
    rng = random.Random(seed)
    syllable_pool = syllables.split()
    return " ".join(
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    rng, words = random.Random(seed), text.split()
    for pos in rng.sample(range(len(words)), num_replacements):
        words[pos] = f"edit{seed}x{pos}"
    return " ".join(words)


def documents(texts, first_id: int = 0) -> DataFrame:
    """Create a multi-partition DataFrame of texts with sequential IDs and extra columns with conflicting names."""
    return add_conflicting_columns(
        create_df(TEXTS_SCHEMA, enumerate(texts, first_id)).repartition(3)
    )


def add_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(F.lit(name).alias(name) for name in CONFLICTING_COLUMN_NAMES)
    )


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def load_reference_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(str(tokenizer_file(name)))


def encode_token_ids(tokenizer: Tokenizer, text: str | None) -> list[int]:
    return tokenizer.encode(text or "", add_special_tokens=False).ids


def components(nodes, edges) -> dict:
    """Map each node to the smallest node in its connected component, using label propagation."""
    roots, edges = {node: node for node in nodes}, list(edges)
    while unmerged_edges := [(a, b) for a, b in edges if roots[a] != roots[b]]:
        for a, b in unmerged_edges:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots
