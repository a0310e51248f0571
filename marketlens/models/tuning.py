"""Cross-validated hyperparameter search and learning curves."""

import logging
import random
import statistics
from collections.abc import Sequence
from itertools import product
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED
from marketlens.models.learners import (
    Classifier,
    Learner,
    LogisticLearner,
    TrainingData,
)
from marketlens.models.sentiment_model import SentimentModel
from marketlens.models.trainer import TrainingConfig, Trainer, Trial
from marketlens.runtime import parallel_map, create_local_df
from marketlens.text.vocabulary import VocabularyLimits

log = logging.getLogger(__name__)

# Default search spaces for hyperparameters and vocabulary limits.
LOGISTIC_SETTINGS = tuple(
    LogisticLearner(c, penalty, balanced)
    for c, penalty, balanced in product(
        np.linspace(0.1, 10, 20).tolist(), ("l1", "l2"), (True, False)
    )
)
VOCABULARY_GRID = tuple(
    VocabularyLimits(*limits) for limits in product((300, 500), (7, 30), (40, 80))
)


class SearchResult(NamedTuple):
    """All trials of a search, the most accurate trial, and a model refitted on all examples with its config."""

    trials: list[Trial]
    best: Trial
    model: SentimentModel


def search(trainer: Trainer, configs: Sequence[TrainingConfig]) -> SearchResult:
    """Cross-validate the configs and refit the most accurate one. Ties go to the first config."""
    trials = trainer.cross_validate(configs)
    best = max(trials, key=lambda trial: trial.accuracy)
    log.info(
        "best of %d recipes, with accuracy %.4f: %s",
        len(trials),
        best.accuracy,
        best.recipe,
    )
    return SearchResult(trials, best, trainer.fit(best.recipe))


def random_search(
    trainer: Trainer,
    candidates: Sequence[Learner] = LOGISTIC_SETTINGS,
    n_trials: int = 10,
    seed: int = DEFAULT_SEED,
) -> SearchResult:
    """Search over up to `n_trials` candidate learners, sampled without replacement."""
    sampled_learners = random.Random(seed).sample(
        candidates, min(n_trials, len(candidates))
    )
    return search(trainer, [TrainingConfig(learner) for learner in sampled_learners])


def vocabulary_search(
    trainer: Trainer,
    grid: Sequence[VocabularyLimits] = VOCABULARY_GRID,
    learner: Learner = LogisticLearner(),
) -> SearchResult:
    """Run a grid search over vocabulary limits with a fixed learner."""
    return search(trainer, [TrainingConfig(learner, limits) for limits in grid])


def logistic_trials_to_df(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return the hyperparameters and accuracy of each trial in a logistic regression search."""
    rows = []
    for trial_number, trial in enumerate(result.trials, start=1):
        learner = trial.recipe.learner
        rows.append(
            (
                trial_number,
                learner.c,
                learner.penalty,
                learner.balanced,
                trial.accuracy,
                trial is result.best,
            )
        )
    schema = "trial int, c double, penalty string, balanced boolean, cv_accuracy double, is_best boolean"
    return create_local_df(spark, rows, schema)


def vocabulary_trials_to_df(spark: SparkSession, result: SearchResult) -> DataFrame:
    """Return the limits and accuracy of each trial in a vocabulary search."""
    rows = [
        (*trial.recipe.limits, trial.accuracy, trial is result.best)
        for trial in result.trials
    ]
    schema = "max_terms int, min_documents int, max_document_pct int, cv_accuracy double, is_best boolean"
    return create_local_df(spark, rows, schema)


def compute_learning_curve(
    trainer: Trainer,
    config: TrainingConfig = TrainingConfig(),
    size_pcts: Sequence[int] = range(10, 101, 10),
) -> DataFrame:
    """Compute training and validation accuracy by training set size, given as a percentage of the training folds.

    Smaller training sets are subsets of larger ones. Means and population standard deviations are taken across folds.
    """
    trainer.prepare([config.limits], trainer.folds)
    percentile = F.ceil(100 * F.col("draw")).alias("percentile")
    first_fold_features = trainer.features(config.limits, trainer.folds[0])
    bucket_counts = (
        first_fold_features.groupBy("fold", "target", percentile)
        .agg(F.sum("copies").alias("n"))
        .collect()
    )

    def fit_and_evaluate(task: tuple[int, int]) -> tuple[int, float, float]:
        size_pct, fold = task
        features = trainer.features(config.limits, fold)
        is_held_out = F.col("fold") == fold
        is_train = ~is_held_out & (percentile <= size_pct)
        train_counts = [
            row
            for row in bucket_counts
            if row.fold != fold and row.percentile <= size_pct
        ]
        class_sizes = [
            sum(row.n for row in train_counts if row.target == target)
            for target in (0, 1)
        ]
        classifier = Classifier.fit(
            config.learner, TrainingData(features.where(is_train), *class_sizes)
        )
        return sum(class_sizes), *classifier.accuracies(features, is_train, is_held_out)

    tasks = list(product(size_pcts, trainer.folds))
    results = dict(zip(tasks, parallel_map(trainer.spark, fit_and_evaluate, tasks)))
    rows = []
    for size_pct in size_pcts:
        train_sizes, *accuracies = zip(
            *[results[size_pct, fold] for fold in trainer.folds]
        )
        stats = [
            stat_fn(values)
            for values in accuracies
            for stat_fn in (statistics.fmean, statistics.pstdev)
        ]
        rows.append((size_pct, statistics.fmean(train_sizes), *stats))
    metric_cols = [
        "train_size",
        "train_mean",
        "train_std",
        "validation_mean",
        "validation_std",
    ]
    return create_local_df(
        trainer.spark,
        rows,
        ", ".join(["size_pct int", *[f"{name} double" for name in metric_cols]]),
    )
