"""Helpers for building small synthetic test corpora."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from fillrate.toolkit.scratch import create_small_dataframe

DOCUMENT_SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING"

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\t\n\v\f\r ",
    "one",
    "a few",
    "1 2 3 !",
    "\xa0\u2003",
    "é\0\N{PILL}",
]


def documents(
    spark: SparkSession, texts: Sequence[str | None], **columns: Sequence
) -> DataFrame:
    """Build documents with IDs from 0 in up to three partitions. ``columns`` sets per-row values."""
    rows = [
        {"doc_id": i, "text": text}
        | {name: values[i] for name, values in columns.items()}
        for i, text in enumerate(texts)
    ]
    return create_small_dataframe(spark, rows, DOCUMENT_SCHEMA).coalesce(3)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add string columns whose names collide with those an operator uses internally."""
    return df.withColumns(dict.fromkeys(names, lit("extra")))


def generate_random_text(
    rng: random.Random, num_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words of two to seven letters from the given alphabet."""
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(2, 7))) for _ in range(num_words)
    )


def split_words(text: str | None) -> list[str]:
    """Split text into words on ASCII whitespace."""
    return re.findall(r"[^ \t-\r]+", text or "")
