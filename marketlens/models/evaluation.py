"""Binary classifier evaluation. Scores are rows with `target`, `probability`, `copies` and `split` or `fold`."""

import math
import statistics
import sys
import time
from collections.abc import Sequence
from datetime import datetime
from itertools import product
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from marketlens.functions.calendar import timestamp_ntz_literal
from marketlens.functions.numbers import ratio
from marketlens.models.learners import predicted_class
from marketlens.models.splits import TEST, TRAIN
from marketlens.operators.distributions import kernel_density
from marketlens.operators.ranking import group_total, with_running_totals
from marketlens.runtime import materialize, create_local_df
from marketlens.sources.csv_files import write_csv

CLASSES = (0, 1)
METRIC_NAMES = ("acc", "precision", "recall", "f1", "auc")
BINS_PER_LOG_ODDS = 256


class Metrics(NamedTuple):
    """The results of one model evaluation. Precision, recall and F1 are for class 1; `total_time` is in seconds."""

    model: str
    approach: str
    n_examples: int
    acc: float
    precision: float
    recall: float
    f1: float
    auc: float
    total_time: float


def compute_classification_metrics(scores: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute `METRIC_NAMES` and their underlying counts per group, from one aggregation by score.

    Undefined metrics are 0. The AUC is the exact fraction of positive-negative pairs in which the positive example
    scores higher, with ties counting as half. Pairs are counted within narrow log-odds bins and then across bins, so
    no task has to sort an entire group.
    """

    def count_concordant_pairs(*partition_cols: str, order: str) -> Column:
        running_window = (
            Window.partitionBy(*partition_cols)
            .orderBy(order)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return positive.cast("double") * (
            F.sum(negative).over(running_window) - negative
        )

    positive = F.col("n_positive")
    negative = F.col("n_negative")
    score = F.col("probability")
    count_columns = [
        "n_positive",
        "n_negative",
        "n_predicted",
        "n_true_positive",
        "wins",
    ]
    totals = [F.sum(name).alias(name) for name in count_columns]
    odds = F.greatest(score, F.lit(sys.float_info.min)) / F.greatest(
        1 - score, F.lit(sys.float_info.min)
    )
    per_score = scores.groupBy(*keys, score).agg(
        F.sum(F.col("copies") * F.col("target")).alias("n_positive"),
        F.sum(F.col("copies") * (1 - F.col("target"))).alias("n_negative"),
    )
    per_bin = (
        per_score.withColumn("band", F.floor(BINS_PER_LOG_ODDS * F.log(odds)))
        .withColumn(
            "wins",
            count_concordant_pairs(*keys, "band", order="probability")
            + positive * (negative / 2),
        )
        .withColumn("n_predicted", predicted_class() * (positive + negative))
        .withColumn("n_true_positive", predicted_class() * positive)
        .groupBy(*keys, "band")
        .agg(*totals)
    )
    per_group = (
        per_bin.withColumn(
            "wins", F.col("wins") + count_concordant_pairs(*keys, order="band")
        )
        .groupBy(*keys)
        .agg(*totals)
    )

    true_positive = F.col("n_true_positive")
    predicted_positive = F.col("n_predicted")
    metrics = [
        ratio(2 * true_positive + negative - predicted_positive, positive + negative),
        ratio(true_positive, predicted_positive),
        ratio(true_positive, positive),
        ratio(2 * true_positive, predicted_positive + positive),
        ratio(F.col("wins"), positive.cast("double") * negative),
    ]
    metric_columns = [
        F.zeroifnull(metric).alias(name) for name, metric in zip(METRIC_NAMES, metrics)
    ]
    return per_group.select(
        *keys,
        (positive + negative).alias("n_examples"),
        positive,
        predicted_positive,
        true_positive,
        *metric_columns,
    )


def measure(
    scores: DataFrame,
    model: str,
    approach: str,
    by_fold: bool = False,
    fit_seconds: float = 0,
) -> Metrics:
    """Compute metrics to four decimals, 0 where undefined. `by_fold` averages over folds, except for the pooled AUC."""
    start_time = time.perf_counter()
    group_ids = F.array(F.lit(None).cast("int"), *(["fold"] if by_fold else []))
    groups = {
        row.pool: row
        for row in compute_classification_metrics(
            scores.withColumn("pool", F.explode(group_ids)), ["pool"]
        ).collect()
    }
    pooled = groups.pop(None, {"n_examples": 0} | dict.fromkeys(METRIC_NAMES, 0.0))
    means = [
        statistics.fmean(fold[name] for fold in groups.values() or [pooled])
        for name in METRIC_NAMES[:-1]
    ]
    rounded = [round(value, 4) for value in (*means, pooled["auc"])]
    return Metrics(
        model,
        approach,
        pooled["n_examples"],
        *rounded,
        round(fit_seconds + time.perf_counter() - start_time, 3),
    )


def metrics_to_dataframe(spark: SparkSession, metrics: Sequence[Metrics]) -> DataFrame:
    """Convert metrics to a DataFrame with one row per evaluation."""
    spark_types = {str: "string", int: "bigint", float: "double"}
    schema = ", ".join(
        f"{name} {spark_types[python_type]}"
        for name, python_type in Metrics.__annotations__.items()
    )
    return create_local_df(spark, metrics, schema)


def log_metrics(
    metrics: DataFrame,
    path: str,
    overwrite: bool = False,
    run_at: datetime | None = None,
) -> None:
    """Add the run date and timestamp to the metrics, then append them to a CSV log or overwrite it."""
    run_timestamp = timestamp_ntz_literal(run_at or datetime.now())
    timestamped = metrics.select(
        F.to_date(run_timestamp).alias("run_date"), run_timestamp.alias("run_at"), "*"
    )
    write_csv(timestamped.coalesce(1), path, append=not overwrite)


def _count_on_dense_grid(
    scores: DataFrame, dimensions: dict[str, Sequence[int]]
) -> DataFrame:
    """Count `n_examples` for every split and combination of dimensions, with its `share` along the last dimension."""
    keys = ["split", *dimensions]
    schema = ", ".join(["split string", *[f"{name} int" for name in dimensions]])
    return (
        create_local_df(
            scores.sparkSession, product((TRAIN, TEST), *dimensions.values()), schema
        )
        .join(
            scores.groupBy(*keys).agg(F.sum("copies").alias("n_examples")), keys, "left"
        )
        .fillna({"n_examples": 0})
        .withColumn(
            "share", ratio(F.col("n_examples"), group_total("n_examples", *keys[:-1]))
        )
    )


def confusion_matrix(scores: DataFrame) -> DataFrame:
    """Count examples per split, target and prediction, with their share of each split and target."""
    predictions = scores.withColumn("prediction", predicted_class())
    return _count_on_dense_grid(predictions, {"target": CLASSES, "prediction": CLASSES})


def score_bins(scores: DataFrame, width: float = 0.1) -> DataFrame:
    """Count examples per split, probability bin and target, with their share of the bin.

    Bins are numbered from 1 and include their upper edge; the first also includes 0.
    """
    edges = [round(i * width, 12) for i in range(1, math.ceil(round(1 / width, 9)))]
    edges_below = F.filter(
        F.lit(edges).cast("array<double>"), lambda edge: edge < F.col("probability")
    )
    binned = scores.withColumn("bin_no", F.size(edges_below) + 1)
    return _count_on_dense_grid(
        binned, {"bin_no": range(1, len(edges) + 2), "target": CLASSES}
    )


def roc_curve(scores: DataFrame) -> DataFrame:
    """Compute the ROC curve per split, using each distinct probability as a threshold in descending order."""
    per_threshold = scores.groupBy(
        "split", F.col("probability").alias("threshold")
    ).agg(
        F.lit(1).alias("point"),
        F.sum(F.col("copies") * F.col("target")).alias("positive"),
        F.sum(F.col("copies") * (1 - F.col("target"))).alias("negative"),
    )
    return with_running_totals(
        per_threshold,
        ["split"],
        [F.desc("threshold")],
        ["point", "positive", "negative"],
    ).select(
        "split",
        F.col("point_running").alias("point_no"),
        "threshold",
        F.col("positive_running").alias("true_positives"),
        F.col("negative_running").alias("false_positives"),
        ratio(F.col("positive_running"), F.col("positive_total")).alias("tpr"),
        ratio(F.col("negative_running"), F.col("negative_total")).alias("fpr"),
    )


def score_distribution(scores: DataFrame) -> DataFrame:
    """Estimate the score density of distinct examples per split and target, from 0 to 1 in steps of 0.01."""
    materialized = materialize(scores.select("split", "target", "probability"))
    curves = kernel_density(
        materialized, ["split", "target"], "probability", n_points=101, span=(0, 1)
    )
    return curves.select(
        "split",
        "target",
        "point_no",
        (F.col("point_no") / 100).alias("score"),
        "density",
    )
