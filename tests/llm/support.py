"""Synthetic documents and pure-Python reference implementations for testing the operators."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.runtime import create_local_df

# Synthetic texts covering edge cases of word tokenization.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "  padded  with\tspace \n",
    "no\N{NO-BREAK SPACE}break\N{LINE SEPARATOR}here \x00 \x1c \x85",
    "Ünïcödé ÉTÉ 漢字 \U0001f642 e\N{COMBINING ACUTE ACCENT}",
    "x" * 70_000,
    "again " * 3000,
]

_FUNCTION_WORDS = ["the", "of", "and", "to", "in"]


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random words mixed with occasional function words. Generated texts have no passage in common."""

    def generate_word() -> str:
        if rng.random() < 0.2:
            return rng.choice(_FUNCTION_WORDS)
        return "".join(
            rng.choices("abcdefghijklmnopqrstuvwxyzéü", k=rng.randint(3, 11))
        )

    return " ".join(generate_word() for _ in range(n_words))


def replace_random_words(rng: random.Random, text: str, n_edits: int) -> str:
    """Return the text with `n_edits` randomly chosen words replaced."""
    words = text.split(" ")
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0d]+", text or "")


def word_ngrams(words: Sequence[str], size: int) -> list[tuple]:
    return [
        tuple(words[start : start + size]) for start in range(len(words) - size + 1)
    ]


def count_shingles(text: str | None) -> Counter:
    words = words_of((text or "").lower())
    return Counter(word_ngrams(words, min(5, len(words))) if words else [])


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_local_df(spark, rows, "doc_id long, text string")


def with_conflicting_columns(df: DataFrame, *names: str) -> DataFrame:
    """Add literal columns with the given names, plus one whose name requires quoting."""
    return df.select("*", *[F.lit("mine").alias(name) for name in (*names, "odd.name")])


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
