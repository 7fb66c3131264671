"""Synthetic text generators and simple, unoptimised reference tokenization for tests."""

from __future__ import annotations

import random

import regex
from pyspark.sql import DataFrame, SparkSession

from tallywick.operators.bounded import create_local_dataframe

_SYLLABLES = [
    "ba",
    "ce",
    "di",
    "fo",
    "gu",
    "hé",
    "ki",
    "lo",
    "mü",
    "ne",
    "pa",
    "ri",
    "so",
    "tu",
    "ve",
    "za",
]


def words(seed: int, count: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choices(_SYLLABLES, k=rng.randint(1, 3))) for _ in range(count)]


def make_text(seed: int, count: int = 120) -> str:
    return " ".join(words(seed, count))


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` random words in ``text`` with tokens unique to the seed and position."""
    tokens = text.split(" ")
    for pos in random.Random(seed).sample(range(len(tokens)), num_edits):
        tokens[pos] = f"x{seed}x{pos}"
    return " ".join(tokens)


def reference_words(text: str | None) -> list[str]:
    spaced = regex.sub(
        r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]", r" \g<0> ", (text or "").lower()
    )
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", spaced)


def reference_shingles(text: str | None, size: int = 5) -> list[tuple[str, ...]]:
    tokens = reference_words(text)
    return [
        tuple(tokens[start : start + size])
        for start in range(max(len(tokens) - size + 1, bool(tokens)))
    ]


def table(
    spark: SparkSession, rows, schema: str = "doc_id long, text string"
) -> DataFrame:
    return create_local_dataframe(spark, rows, schema).coalesce(2)


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add a literal column for each name, using the column name as its value."""
    return df.selectExpr("*", *[f"'{name}' AS `{name}`" for name in names])


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, with nulls first."""
    rows = map(tuple, (df.select(*columns) if columns else df).collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])
