"""Monitors a saved sentiment model's performance on reviews answered after its training period."""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.calendar import (
    compact_day,
    compact_month,
    timestamp_ntz_literal,
)
from marketlens.models.evaluation import (
    METRIC_NAMES,
    compute_classification_metrics,
    log_metrics,
)
from marketlens.models.sentiment_model import SentimentModel
from marketlens.models.trainer import Trainer
from marketlens.operators.ranking import sort_into_single_partition
from marketlens.runtime import materialize
from marketlens.text.corpus import build_labelled_examples
from marketlens.text.rules import TextRules

ANSWERED_AT_COLUMN = "review_answer_timestamp"


def _is_before_cut_off(cut_off: datetime) -> Column:
    return F.col(ANSWERED_AT_COLUMN) < timestamp_ntz_literal(cut_off)


def fit_before_cut_off(
    reviews: DataFrame, rules: TextRules, cut_off: datetime
) -> SentimentModel:
    """Fit a logistic regression and its vocabulary using only reviews answered before the cut-off."""
    return Trainer.of(
        build_labelled_examples(reviews.where(_is_before_cut_off(cut_off))), rules
    ).fit()


def monitor_model(
    model_path: str,
    reviews: DataFrame,
    cut_off: datetime,
    log_path: str,
    run_at: datetime,
) -> DataFrame:
    """Compute a saved model's monthly metrics on labelled reviews from the cut-off on, and append them to a CSV log.

    The model is not refitted. Duplicate reviews all count, but each distinct text is scored only once per month.
    """
    recent_reviews = reviews.where(~_is_before_cut_off(cut_off)).withColumn(
        "answer_month", compact_month(ANSWERED_AT_COLUMN)
    )
    examples = build_labelled_examples(
        recent_reviews, keep_repeats=True, keys=["answer_month"]
    )
    scores = SentimentModel.load(reviews.sparkSession, model_path).score(
        examples, "message"
    )
    metrics = compute_classification_metrics(scores, ["answer_month"]).withColumns(
        {name: F.round(name, 4) for name in METRIC_NAMES}
    )
    run_metrics = metrics.select(
        compact_day(timestamp_ntz_literal(run_at)).alias("run_day"), "*"
    )
    monthly_metrics = materialize(
        sort_into_single_partition(
            run_metrics.withColumnRenamed("n_examples", "n_reviews"), "answer_month"
        )
    )
    log_metrics(monthly_metrics, log_path, run_at=run_at)
    return monthly_metrics
