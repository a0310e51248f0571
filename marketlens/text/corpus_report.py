"""Preprocess and store the labelled corpus of own and competitor reviews, then report on the stored table."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import percent
from marketlens.functions.text import clean
from marketlens.operators.ranking import group_total, sort_into_single_partition
from marketlens.runtime import run_in_parallel
from marketlens.sources.parquet_files import store_table
from marketlens.sources.tables import Tables
from marketlens.text.corpus import build_labelled_reviews
from marketlens.text.phrases import top_ngrams
from marketlens.text.rules import TextRules


def prepare_corpus(reviews: DataFrame, rules: TextRules) -> DataFrame:
    """Add the `cleaned`, `words` (stop words removed) and `stems` columns derived from `message`."""
    return (
        reviews.withColumn("cleaned", clean(F.col("message"), rules.cleaning))
        .withColumn("words", rules.words_of(F.col("cleaned")))
        .withColumn("stems", rules.stems_of(F.col("words")))
    )


def star_distribution(corpus: DataFrame) -> DataFrame:
    """Compute review counts, score and label percentages, and stem counts per source and score.

    `score_pct` is relative to all reviews of the source, including unscored ones; `label_pct` to its labelled reviews.
    """
    keys = ["source", "review_score", "sentiment_label"]
    stems = corpus.select(*keys, F.posexplode_outer("stems").alias("place", "stem"))
    counts = stems.groupBy(*keys).agg(
        F.count_if(F.zeroifnull("place") == 0).alias("n_reviews"),
        F.count("stem").alias("n_stems"),
        F.count_distinct("stem").alias("n_distinct_stems"),
    )
    n_labelled = F.when(F.isnotnull("sentiment_label"), F.col("n_reviews"))
    label_pct = percent(
        group_total(n_labelled, "source", "sentiment_label"),
        group_total(n_labelled, "source"),
    )
    score_pct = percent(F.col("n_reviews"), group_total("n_reviews", "source"))
    distribution = counts.select(
        *keys,
        "n_reviews",
        score_pct.alias("score_pct"),
        label_pct.alias("label_pct"),
        "n_stems",
        "n_distinct_stems",
    )
    return sort_into_single_partition(
        distribution.dropna(subset="review_score"), "source", "review_score"
    )


def write_corpus_report(tables: Tables, output_dir: str) -> DataFrame:
    """Overwrite `corpus`, `star_distribution` and `top_ngrams_by_label` in `output_dir`; return the distribution."""
    rules = TextRules.from_table(tables.word_rules)
    reviews = build_labelled_reviews(tables.order_reviews, tables.external_reviews)
    corpus = store_table(prepare_corpus(reviews, rules), f"{output_dir}/corpus.parquet")
    documents = corpus.dropna(subset="sentiment_label").withColumn(
        "terms", rules.terms_of(F.col("stems"))
    )
    top_ngrams_df = top_ngrams(documents, keys=["source", "sentiment_label"])
    distribution, _ = run_in_parallel(
        tables.spark,
        partial(
            store_table,
            star_distribution(corpus),
            f"{output_dir}/star_distribution.parquet",
        ),
        partial(
            store_table, top_ngrams_df, f"{output_dir}/top_ngrams_by_label.parquet"
        ),
    )
    return distribution
