"""End-to-end jobs that train and evaluate sentiment models from raw reviews."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.models import tuning
from marketlens.models.evaluation import (
    Metrics,
    log_metrics,
    measure,
    metrics_to_dataframe,
)
from marketlens.models.learners import GaussianBayesLearner
from marketlens.models.splits import TEST, TRAIN, with_folds, with_split
from marketlens.models.trainer import NO_FOLD, TrainingConfig, Trainer, Trial
from marketlens.runtime import run_in_parallel
from marketlens.sources.tables import Tables
from marketlens.text.corpus import (
    LENIENT_POSITIVE_THRESHOLD,
    STRICT_POSITIVE_THRESHOLD,
    build_labelled_examples,
)
from marketlens.text.rules import TextRules
from marketlens.text.vocabulary import VocabularyLimits

# Labels for the three evaluation types in the metrics log.
TRAINING_FOLDS = "Treino 5 K-folds"
TEST_SPLIT = "Teste"
FINAL_MODEL = "Final Model"

FINAL_VOCABULARY_GRID = (
    VocabularyLimits(max_terms=500, min_documents=7, max_document_pct=40),
)


def build_review_trainer(
    tables: Tables, lenient: bool = False, validate: bool = False
) -> Trainer:
    """Build a trainer on the marketplace's own reviews. With `validate`, also assign a test split and folds.

    By default, examples are deduplicated and four stars or more are positive. With `lenient`, three stars are positive
    too and duplicates are kept, which suits models whose mean prediction is reported.
    """
    positive_threshold = (
        LENIENT_POSITIVE_THRESHOLD if lenient else STRICT_POSITIVE_THRESHOLD
    )
    examples = build_labelled_examples(
        tables.order_reviews, positive_threshold, keep_repeats=lenient
    )
    if validate:
        examples = with_folds(with_split(examples))
    return Trainer.of(examples, TextRules.from_table(tables.word_rules))


def compute_held_out_scores(
    full_trainer: Trainer, config: TrainingConfig = TrainingConfig()
) -> DataFrame:
    """Return every example with its held-out `probability`.

    Training examples are scored out of fold, and test examples by a model fitted on the whole training split.
    """
    split_trainer = full_trainer.on_split(TRAIN)
    *fold_models, full_model = split_trainer.fit_each(
        config, [*split_trainer.folds, NO_FOLD]
    )
    return split_trainer.out_of_fold_scores(fold_models).union(
        full_model.score_terms(_get_test_examples(full_trainer))
    )


def _get_test_examples(full_trainer: Trainer) -> DataFrame:
    return full_trainer.examples.where(F.col("split") == TEST)


def _compute_fold_metrics(trainer: Trainer, trial: Trial, approach: str) -> Metrics:
    scores = trainer.out_of_fold_scores(trial.models)
    return measure(
        scores,
        trial.recipe.learner.name,
        approach,
        by_fold=True,
        fit_seconds=trial.seconds,
    )


def _build_evaluation_steps(
    full_trainer: Trainer, split_trainer: Trainer, result: tuning.SearchResult
) -> list[Callable[[], Metrics]]:
    """Return callables that evaluate the best config of a search on the training folds and on the test split."""
    test_scores = result.model.score_terms(_get_test_examples(full_trainer))
    return [
        partial(_compute_fold_metrics, split_trainer, result.best, TRAINING_FOLDS),
        partial(measure, test_scores, result.best.recipe.learner.name, TEST_SPLIT),
    ]


def train_sentiment_model(
    tables: Tables,
    output: str,
    vocabulary_grid: Sequence[VocabularyLimits] = FINAL_VOCABULARY_GRID,
) -> DataFrame:
    """Tune a logistic regression and then its vocabulary, refit on all examples, and return the metrics.

    Overwrites `<output>/model` and `<output>/metrics.csv`.
    """
    full_trainer = build_review_trainer(tables, validate=True)
    split_trainer = full_trainer.on_split(TRAIN)
    search_result = tuning.random_search(split_trainer)

    def train_final_model() -> Metrics:
        final_result = tuning.vocabulary_search(
            full_trainer, vocabulary_grid, search_result.best.recipe.learner
        )
        final_result.model.save(tables.spark, f"{output}/model")
        return _compute_fold_metrics(full_trainer, final_result.best, FINAL_MODEL)

    steps = [
        *_build_evaluation_steps(full_trainer, split_trainer, search_result),
        train_final_model,
    ]
    metrics = metrics_to_dataframe(tables.spark, run_in_parallel(tables.spark, *steps))
    log_metrics(metrics, f"{output}/metrics.csv", overwrite=True)
    return metrics


def compare_models(
    tables: Tables, log_path: str, overwrite_log: bool = False
) -> DataFrame:
    """Evaluate a tuned logistic regression and Gaussian naive Bayes on the same features, and log the metrics."""
    full_trainer = build_review_trainer(tables, lenient=True, validate=True)
    split_trainer = full_trainer.on_split(TRAIN)
    search_results = [
        tuning.random_search(split_trainer),
        tuning.search(split_trainer, [TrainingConfig(GaussianBayesLearner())]),
    ]
    steps = [
        step
        for result in search_results
        for step in _build_evaluation_steps(full_trainer, split_trainer, result)
    ]
    metrics = metrics_to_dataframe(tables.spark, run_in_parallel(tables.spark, *steps))
    log_metrics(metrics, log_path, overwrite_log)
    return metrics
