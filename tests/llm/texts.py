"""Synthetic text data and simple text-processing helpers for tests."""

from __future__ import annotations

import hashlib
import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SYLLABLES = "ka lo mi ren tus an el or ving sha ü ñe quo ber".split()
FUNCTION_WORDS = "the of and to in is".split()


def generate_text(seed: int, n_words: int) -> str:
    """Generate deterministic text from synthetic words, with a few sentences per line."""
    rng = random.Random(seed)

    def generate_word(pos: int) -> str:
        is_function_word = rng.random() < 0.3
        stem = (
            rng.choice(FUNCTION_WORDS)
            if is_function_word
            else "".join(rng.choices(SYLLABLES, k=rng.randint(2, 4)))
        )
        return stem + (
            "."
            if pos == n_words
            else ".\n" if pos % 36 == 0 else ". " if pos % 12 == 0 else " "
        )

    return "".join(generate_word(pos) for pos in range(1, n_words + 1))


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "One",
    "two Words",
    "ÄÖÜ İstanbul 😀 no-break space \x00 \x1c\x85 end",
    "a b c d e a b c d e a\n\n same \n same \nsame\r\n#*$%&|<>",
    "漢字仮名交じり文" * 40,
    "x" * 3000,
    generate_text(1, 200),
    generate_text(1, 200),
    generate_text(2, 200_000),
]


def documents(spark, texts, ids=None, sources=None) -> DataFrame:
    """Build a documents DataFrame with at most three partitions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(texts), pa.string()),
        "source": pa.array(sources or [None] * len(texts), pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    return spark.createDataFrame(pa.table(columns)).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add the named columns, plus default ones that exercise name collisions and identifier quoting."""
    return df.select(
        "*", *(F.lit("mine").alias(name) for name in ("row", "salt", "a.b c", *names))
    )


def split_words(text: str | None) -> list[str]:
    """Split text on ASCII whitespace."""
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def sha256(content: str | bytes) -> str:
    """Return the SHA-256 hex digest."""
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


def collect_sorted_by_id(df: DataFrame, id_column: str = "doc_id") -> list:
    """Collect rows and sort them by ID, nulls last."""
    return sorted(
        df.collect(), key=lambda row: (row[id_column] is None, row[id_column] or 0)
    )
