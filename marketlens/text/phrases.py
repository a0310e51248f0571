"""N-gram frequency counts. Input documents must have an array column `terms`; n-grams never span documents."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import ngrams
from marketlens.operators.frequencies import approx_frequent_values
from marketlens.operators.ranking import top_k_per_group

NGRAM_LENGTHS = (1, 2, 3)


def _explode_ngrams(
    documents: DataFrame, lengths: Sequence[int], keys: Sequence[str] = ()
) -> DataFrame:
    all_ngrams = F.concat(*[ngrams(F.col("terms"), n) for n in lengths])
    return documents.select(*keys, F.explode(all_ngrams).alias("ngram"))


def count_ngrams(
    documents: DataFrame,
    lengths: Sequence[int] = NGRAM_LENGTHS,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Count n-grams of the given lengths per group, returning `ngram`, its length `n` and `n_occurrences`."""
    counts = (
        _explode_ngrams(documents, lengths, keys)
        .groupBy(*keys, "ngram")
        .agg(F.count("*").alias("n_occurrences"))
    )
    return counts.select(
        *keys, "ngram", F.size(F.split("ngram", " ")).alias("n"), "n_occurrences"
    )


def top_ngrams(
    documents: DataFrame,
    lengths: Sequence[int] = NGRAM_LENGTHS,
    keys: Sequence[str] = (),
    top_k: int = 10,
) -> DataFrame:
    """Return the `top_k` most frequent n-grams per group and length, breaking ties lexicographically."""
    counts = count_ngrams(documents, lengths, keys)
    ranked = top_k_per_group(
        counts, [*keys, "n"], [F.desc("n_occurrences"), "ngram"], top_k
    )
    return ranked.select(*keys, "n", "rank_no", "ngram", "n_occurrences")


def approx_frequent_ngrams(
    documents: DataFrame, n: int = 3, min_share: float = 0.001
) -> DataFrame:
    """Find n-grams with at least `min_share` of all occurrences, using a sketch to avoid shuffling rare n-grams."""
    return approx_frequent_values(_explode_ngrams(documents, [n]), "ngram", min_share)
