"""Scores marketplace and competitor reviews with a fitted sentiment model. Inference only, no training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.delivery import lateness_band, delivery_slack_days
from marketlens.functions.numbers import percent, ratio
from marketlens.models.sentiment_model import SentimentModel
from marketlens.operators.joins import lookup_join
from marketlens.plans.facts import Facts
from marketlens.plans.sentiment import ScoredReviews
from marketlens.runtime import create_local_df
from marketlens.sources.tables import Tables
from marketlens.text.corpus import MESSAGE_COLUMN, target_from_stars


def score_own_reviews(model: SentimentModel, tables: Tables) -> DataFrame:
    """Score reviews with a rating and a message. Return one row per review and order item with an English `category`."""
    reviews = tables.order_reviews.select(
        "review_id", "order_id", F.col("review_score").cast("int"), MESSAGE_COLUMN
    )
    scored = model.score(
        reviews.where(F.isnotnull("review_score") & F.isnotnull(MESSAGE_COLUMN)),
        MESSAGE_COLUMN,
    )
    order_items = Facts(tables).with_category(tables.order_items)
    return lookup_join(order_items, scored, "order_id", "inner").select(
        "review_id",
        "order_id",
        "order_item_id",
        "category",
        "review_score",
        MESSAGE_COLUMN,
        "sentiment",
        "sentiment_label",
    )


def score_external_reviews(model: SentimentModel, tables: Tables) -> DataFrame:
    """Return every competitor review with its predicted sentiment and confidence."""
    reviews = tables.external_reviews.withColumnRenamed("score", "review_score")
    return model.score(reviews, "comment").drop("comment")


def score_own_and_external_reviews(
    model: SentimentModel, tables: Tables, output: str
) -> ScoredReviews:
    """Score marketplace and competitor reviews with the same model, and store them for the sentiment benchmark."""
    return ScoredReviews(
        score_own_reviews(model, tables), score_external_reviews(model, tables)
    ).store(output)


def external_sentiment_share(model: SentimentModel, tables: Tables) -> DataFrame:
    """Count the competitor's reviews by predicted class, per category and overall.

    Within each output group, reviews are deduplicated on the comment and the label derived from the star rating.
    """
    target = target_from_stars(F.col("score")).alias("target")
    scopes = F.create_map(F.lit("category"), "category", F.lit("all"), F.lit("all"))
    distinct_reviews = (
        model.score(
            tables.external_reviews.select("category", "comment", target).dropna(),
            "comment",
        )
        .select(
            F.explode(scopes).alias("scope", "category"),
            "comment",
            "target",
            "sentiment",
        )
        .distinct()
    )
    overall_row = create_local_df(
        tables.spark, [("all", "all")], "scope string, category string"
    )
    return (
        distinct_reviews.unionByName(overall_row, allowMissingColumns=True)
        .groupBy("scope", "category")
        .agg(
            F.count("sentiment").alias("n_reviews"),
            F.count_if(F.col("sentiment") == 1).alias("n_positive"),
            F.count_if(F.col("sentiment") == 0).alias("n_negative"),
        )
        .withColumn("positive_pct", percent(F.col("n_positive"), F.col("n_reviews")))
    )


def sentiment_by_lateness(model: SentimentModel, tables: Tables) -> DataFrame:
    """Aggregate reviews with a message by lateness band: count, mean star rating and share predicted positive."""
    reviews = tables.order_reviews.select(
        "order_id", "review_score", MESSAGE_COLUMN
    ).where(F.isnotnull(MESSAGE_COLUMN))
    order_bands = (
        Facts(tables)
        .delivered_orders.where(delivery_slack_days().isNotNull())
        .select("order_id", lateness_band(delivery_slack_days()).alias("band"))
    )
    return (
        lookup_join(
            model.score(reviews, MESSAGE_COLUMN), order_bands, "order_id", "inner"
        )
        .groupBy("band")
        .agg(
            F.count("*").alias("n_reviews"),
            F.avg("review_score").alias("mean_score"),
            ratio(F.sum("sentiment"), F.count("*")).alias("positive_share"),
        )
    )
