"""Helpers for building small test corpora. All texts are synthetic."""

from __future__ import annotations

import os
import random
import re
from collections.abc import Iterable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from quayside.sources.tables import create_small_df

# Nulls, blank strings, unusual whitespace and characters outside the Basic Multilingual Plane.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n",
    "\x0b\x0c",
    "a\xa0b",
    "\x00",
    "😀 𝔘 é",
    "12 34",
    "x" * 300,
]


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential doc_id values starting at 0."""
    return table(spark, enumerate(texts))


def table(
    spark: SparkSession,
    rows: Iterable[Sequence],
    schema: str = "doc_id long, text string",
) -> DataFrame:
    return create_small_df(spark, rows, schema).coalesce(3)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def random_words(rng: random.Random, count: int, vocabulary: int = 10**6) -> list[str]:
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(rng: random.Random, syllables: str, count: int) -> str:
    """Generate a text of `count` random words, each made of one to three of the given syllables."""
    parts = syllables.split()
    return " ".join(
        "".join(rng.choices(parts, k=rng.randint(1, 3))) for _ in range(count)
    )


def tokenizer_path(name: str = "byte_bpe_50k.json") -> Path:
    return Path(os.environ["TOKENIZER_DIR"], name)
