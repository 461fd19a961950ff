"""Small test corpora and helpers. All languages, words and documents are synthetic."""

import os
import random
import re
import string
from functools import cache
from itertools import product
from pathlib import Path

import numpy as np
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from shelfproof.llm.tokens import DEFAULT_TOKENIZER
from tests.support import create_dataframe

SYLLABLES = {
    "north": "ka ti mo ru pen sal dor".split(),
    "south": "ée ou qué zhi ván fy ba".split(),
    "east": "ко ра ни ву сто ле жи".split(),
}
# Column names that the operators use for intermediate and output columns.
CONFLICTING_COLUMNS = (
    "row key count words score label rank length start size fingerprint kept language held_out "
    "found gram item n_tokens offset site page known toxic"
).split()

_ASCII_LOWERCASE_TABLE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_text(seed, n_words: int = 120, lang: str = "north") -> str:
    """Generate sentences of words sampled from a Zipf distribution."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    vocabulary = [
        "".join(word) for size in (1, 2, 3) for word in product(syllables, repeat=size)
    ]
    weights = [1 / rank for rank in range(2, len(vocabulary) + 2)]
    sampled_words = rng.choices(vocabulary, weights, k=n_words)
    return " ".join(word + "." * (rng.random() < 0.1) for word in sampled_words)


EDGE_CASE_ROWS = [
    (9001, None, "north"),
    (9002, "", None),
    (9003, " \t\r\n\x0b\x0c", "north"),
    (9004, "One", "north"),
    (9005, "TWO Wörds", None),
    (9006, "12 34 !!! $$ <|endoftext|>", "south"),
    (9007, "a\xa0b \x1cÉ c 😀 é. İß it's\x00 x\n\nx\n x\nx", "rare"),
    (9008, generate_text("long", 70_000), "north"),
    (9009, "x" * 5000, "north"),
    (9010, generate_text("repeated"), "north"),
    (9010, generate_text("repeated"), "north"),
    (9011, generate_text("shared id"), "north"),
    (9011, generate_text("shared id, other text"), "north"),
    (None, generate_text("no id"), "north"),
    (-(2**62), generate_text("negative id"), None),
]


def generate_corpus(docs_per_language: int, n_words: int = 120) -> list[tuple]:
    languages = list(SYLLABLES) * docs_per_language
    return [
        (doc_id, generate_text(doc_id, n_words, lang), lang)
        for doc_id, lang in enumerate(languages)
    ]


def with_conflicting_columns(rows):
    return rows.withColumns(
        {name: F.lit("extra") for name in [*CONFLICTING_COLUMNS, "a.b c"]}
    )


def documents(spark, rows):
    return with_conflicting_columns(
        create_dataframe(spark, "doc_id BIGINT, text STRING, lang STRING", rows)
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").translate(_ASCII_LOWERCASE_TABLE))


def tokenizer_path(name: str = DEFAULT_TOKENIZER) -> str:
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def _tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(tokenizer_path(name))


def reference_token_ids(text: str | None, name: str = DEFAULT_TOKENIZER) -> list[int]:
    return _tokenizer(name).encode(text or "", add_special_tokens=False).ids


def unpack_token_ids(packed_ids: bytes) -> list[int]:
    return np.frombuffer(packed_ids, "<u4").tolist()


def in_order(rows) -> list[tuple]:
    """Sort rows using a key that tolerates nulls and floating-point rounding errors."""

    def sort_key(row) -> list[str]:
        return [
            f"{value:.4g}" if isinstance(value, float) else str(value) for value in row
        ]

    return sorted(map(tuple, rows), key=sort_key)
