"""Build the review corpus: derive labels from scores, union both review sources, and search messages."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.text import CLEANING_RULES, CleaningRule
from marketlens.operators.joins import union_all

MESSAGE_COLUMN = "review_comment_message"

# Minimum score labelled as positive. Whether a three-star review is positive depends on the job.
STRICT_POSITIVE_THRESHOLD = 4
LENIENT_POSITIVE_THRESHOLD = 3


def target_from_stars(
    stars: Column, positive_from: int = STRICT_POSITIVE_THRESHOLD
) -> Column:
    """Return 1 for positive reviews, 0 for negative reviews, and null for scores outside 1 to 5."""
    return F.when(stars.between(1, 5), (stars >= positive_from).cast("int"))


def sentiment_label(sentiment: Column) -> Column:
    """Map 1 to 'positive' and 0 to 'negative'."""
    return F.when(sentiment == 1, "positive").when(sentiment == 0, "negative")


def build_labelled_examples(
    reviews: DataFrame,
    positive_from: int = STRICT_POSITIVE_THRESHOLD,
    keep_repeats: bool = False,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate reviews on `keys`, `message` and `target`, dropping rows with a null message or target.

    `copies` is the sample weight: 1 by default, or the number of matching reviews when `keep_repeats` is set.
    This way a very common message is tokenised once and weighted instead of being processed for every duplicate.
    """
    target = target_from_stars(F.col("review_score"), positive_from)
    sample_weight = F.count("*") if keep_repeats else F.lit(1).cast("bigint")
    return (
        reviews.select(
            *keys, F.col(MESSAGE_COLUMN).alias("message"), target.alias("target")
        )
        .where(F.isnotnull("message") & F.isnotnull("target"))
        .groupBy(*keys, "message", "target")
        .agg(sample_weight.alias("copies"))
    )


def union_reviews(own_reviews: DataFrame, external_reviews: DataFrame) -> DataFrame:
    """Union own and competitor reviews. `category` is null for own reviews and `review_id` for competitor reviews."""
    sources = {
        "own": own_reviews.withColumnRenamed(MESSAGE_COLUMN, "message"),
        "external": external_reviews.withColumnsRenamed(
            {"score": "review_score", "comment": "message"}
        ),
    }
    combined_df = union_all(
        df.withColumn("source", F.lit(name)) for name, df in sources.items()
    )
    return combined_df.select(
        "source", "review_id", "category", "review_score", "message"
    )


def build_labelled_reviews(
    own_reviews: DataFrame, external_reviews: DataFrame
) -> DataFrame:
    """Add `sentiment_label` to all reviews with a message: positive for 3+ stars, null without a valid score."""
    label = sentiment_label(
        target_from_stars(F.col("review_score"), LENIENT_POSITIVE_THRESHOLD)
    )
    return (
        union_reviews(own_reviews, external_reviews)
        .where(F.isnotnull("message"))
        .withColumn("sentiment_label", label)
    )


def search(reviews: DataFrame, text: str) -> DataFrame:
    """Return the reviews whose raw `message` contains `text` as a literal substring."""
    return reviews.where(F.col("message").contains(text))


def with_cleaning_stages(
    df: DataFrame, text_col: str, rules: Sequence[CleaningRule] = CLEANING_RULES
) -> DataFrame:
    """Add an `after_<rule>` column with the intermediate result of each cleaning rule."""
    for rule in rules:
        stage_col = f"after_{rule.name}"
        df = df.withColumn(stage_col, rule.apply(text_col))
        text_col = stage_col
    return df
