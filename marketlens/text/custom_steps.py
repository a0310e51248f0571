"""Text preprocessing with user-defined cleaning functions and a custom stemmer."""

import sys
import unicodedata
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import CleaningRule
from marketlens.text.rules import TextRules

TextFunction = Callable[[str], str]

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def prepare_text(
    df: DataFrame,
    text: str,
    steps: Sequence[CleaningRule | TextFunction],
    stop_words: Sequence[str],
    stemmer: TextFunction,
) -> DataFrame:
    """Apply `steps` in order to the `text` column, adding the result as `cleaned` and its non-empty stems as `stems`.

    Words are lowercased and stop words removed before stemming. A `CleaningRule` runs in the JVM. Python functions
    run as Arrow UDFs, are called once per distinct text or word in a batch, and never receive nulls.
    """
    cleaned = F.col(text)
    for step in steps:
        cleaned = (
            step.apply(cleaned)
            if isinstance(step, CleaningRule)
            else _apply_text_udf(step, cleaned)
        )
    words = TextRules(tuple(stop_words), cleaning=()).words(F.col("cleaned"))
    return df.withColumn("cleaned", cleaned).withColumn(
        "stems", F.array_remove(_apply_word_udf(stemmer, words), "")
    )


def normalize_compatibility(text: str) -> str:
    """Apply NFKC normalisation: compose accents and replace ligatures, full-width forms, etc. with plain characters."""
    return unicodedata.normalize("NFKC", text)


def light_stem(word: str) -> str:
    """Remove accents, then strip trailing vowels and 's' unless fewer than three characters would remain."""
    unaccented = "".join(
        char
        for char in unicodedata.normalize("NFD", word)
        if unicodedata.category(char) != "Mn"
    )
    stem = unaccented.rstrip("aeious")
    return stem if len(stem) >= 3 else unaccented


def _map_distinct_values(func: TextFunction, texts: pa.Array) -> pa.Array:
    encoded = texts.dictionary_encode()
    return pa.array(
        [func(text) for text in encoded.dictionary.to_pylist()], pa.string()
    ).take(encoded.indices)


def _apply_text_udf(func: TextFunction, texts: Column) -> Column:
    @F.arrow_udf("string")
    def clean(batch: pa.Array) -> pa.Array:
        return _map_distinct_values(func, batch)

    return clean(texts)


def _apply_word_udf(func: TextFunction, words: Column) -> Column:
    @F.arrow_udf("array<string>")
    def stem(batch: pa.Array) -> pa.Array:
        return pa.ListArray.from_arrays(
            batch.offsets,
            _map_distinct_values(func, batch.values),
            mask=batch.is_null(),
        )

    return stem(words)
