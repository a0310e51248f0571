"""Benchmark the predicted sentiment of the marketplace's reviews against the competitor's."""

from typing import NamedTuple, Self

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.numbers import ratio
from marketlens.plans.facts import Facts
from marketlens.runtime import parallel_map
from marketlens.sources.parquet_files import store_table

# Fallback English category for competitor files whose name has no translation.
UNTRANSLATED_CATEGORY = "trail_and_camping"


class ScoredReviews(NamedTuple):
    """Marketplace and competitor reviews scored by the same model, each with a `category` and a 0/1 `sentiment`."""

    own: DataFrame
    external: DataFrame

    @classmethod
    def read(cls, spark: SparkSession, folder: str) -> Self:
        """Read the Parquet tables written by `store`."""
        return cls(
            *[spark.read.parquet(f"{folder}/{name}.parquet") for name in cls._fields]
        )

    def store(self, folder: str) -> Self:
        """Overwrite both tables in `folder` and return the written DataFrames."""

        def write_table(name: str) -> DataFrame:
            return store_table(getattr(self, name), f"{folder}/{name}.parquet")

        return self._make(
            parallel_map(self.own.sparkSession, write_table, self._fields)
        )


def sentiment_benchmark(
    facts: Facts,
    scored: ScoredReviews,
    min_own_rows: int = 400,
    n: int = 5,
    untranslated: str = UNTRANSLATED_CATEGORY,
) -> DataFrame:
    """Return mean marketplace and competitor sentiment per category, and the `gap` (competitor minus marketplace).

    Among categories with at least `min_own_rows` scored marketplace reviews, the `n` with the lowest gaps are
    labelled 'best' and the `n` with the highest gaps among the rest are labelled 'worst'.
    """
    own_stats = scored.own.groupBy("category").agg(
        F.count("sentiment").alias("own_rows"),
        F.avg("sentiment").alias("own_sentiment"),
    )
    external_stats = (
        scored.external.dropna(subset="sentiment")
        .groupBy(F.col("category").alias("product_category_name"))
        .agg(F.count("*").alias("n"), F.sum("sentiment").alias("n_positive"))
        .join(facts.tables.category_translation, "product_category_name", "left")
        .groupBy(
            F.coalesce("product_category_name_english", F.lit(untranslated)).alias(
                "category"
            )
        )
        .agg(
            F.sum("n").alias("external_rows"),
            ratio(F.sum("n_positive"), F.sum("n")).alias("external_sentiment"),
        )
    )
    gaps = own_stats.join(external_stats, "category").select(
        "category",
        "own_rows",
        "external_rows",
        (F.col("own_rows") >= min_own_rows).alias("eligible"),
        "own_sentiment",
        "external_sentiment",
        (F.col("external_sentiment") - F.col("own_sentiment")).alias("gap"),
    )
    eligibility_window = Window.partitionBy("eligible")
    gap_rank = F.row_number().over(eligibility_window.orderBy("gap", "category"))
    rank_label = F.when(gap_rank <= n, "best").when(
        gap_rank > F.count("*").over(eligibility_window) - n, "worst"
    )
    return gaps.withColumn("side", F.when(F.col("eligible"), rank_label))


def summarize_sentiment_gap(benchmark: DataFrame) -> DataFrame:
    """Summarize eligible categories in one row: category and review counts, and min, max and unweighted mean gap."""
    return benchmark.where("eligible").agg(
        F.count("*").alias("n_categories"),
        *[
            F.zeroifnull(F.sum(name)).alias(name)
            for name in ("own_rows", "external_rows")
        ],
        F.min("gap").alias("min_gap"),
        F.max("gap").alias("max_gap"),
        F.avg("gap").alias("mean_gap"),
    )
