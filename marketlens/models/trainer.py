"""Fits multiple models on one set of examples, reusing preprocessing across fits."""

import statistics
import time
from collections import Counter, defaultdict
from collections.abc import Iterable, Sequence
from itertools import product
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED, seeded_uniform
from marketlens.functions.lookup import map_values
from marketlens.models.learners import (
    Classifier,
    Learner,
    LogisticLearner,
    TrainingData,
)
from marketlens.models.sentiment_model import SentimentModel
from marketlens.models.splits import N_FOLDS
from marketlens.operators.joins import union_all
from marketlens.runtime import parallel_map, materialize
from marketlens.text.rules import TextRules
from marketlens.text.vocabulary import (
    STORED_COUNTS,
    Vocabulary,
    VocabularyLimits,
    select_top_terms,
    count_terms,
    build_count_vectorizer,
)

# Sentinel fold that matches no example, so holding it out trains on the full dataset.
NO_FOLD = -1


class TrainingConfig(NamedTuple):
    """The learner and vocabulary limits used to train a model."""

    learner: Learner = LogisticLearner()
    limits: VocabularyLimits = VocabularyLimits()


class Trial(NamedTuple):
    """Cross-validation result for one config: a model per held-out fold, their mean accuracy and the elapsed time."""

    recipe: TrainingConfig
    models: list[SentimentModel]
    accuracy: float
    seconds: float


class Trainer:
    """Trains models on materialised `examples` with `message`, `terms`, `target`, `copies` and `fold`.

    Texts are tokenised once, and a single pass counts terms for the vocabularies of all folds and limits. Count vectors
    over all these terms are materialised once, and each fit selects and weights its own terms on read. No data from a
    held-out fold, including its vocabulary, leaks into the model evaluated on it.
    """

    def __init__(self, examples: DataFrame, rules: TextRules, n_folds: int = N_FOLDS):
        self.spark = examples.sparkSession
        self.examples = examples
        self.rules = rules
        self.folds = range(n_folds)
        sizes = examples.groupBy("fold", "target").sum("copies").collect()
        self._sizes = Counter(
            {(fold, target): copies for fold, target, copies in sizes}
        )
        self._vocabularies: dict[tuple[VocabularyLimits, int], Vocabulary] = {}
        self._counted_terms: Sequence[str] = ()
        self._counts: DataFrame | None = None
        self._features: dict[Vocabulary, DataFrame] = {}

    @classmethod
    def of(cls, examples: DataFrame, rules: TextRules, n_folds: int = N_FOLDS) -> Self:
        """Create a trainer by tokenising and materialising labelled examples. Only cross-validation needs `fold`."""
        if "fold" not in examples.columns:
            examples = examples.withColumn("fold", F.lit(0))
        return cls(
            materialize(examples.withColumn("terms", rules.terms(F.col("message")))),
            rules,
            n_folds,
        )

    @property
    def targets(self) -> list[int]:
        """The distinct class labels in the examples, sorted."""
        return sorted({target for _, target in self._sizes})

    def on_split(self, split: str) -> Self:
        """Return a trainer restricted to the examples of one split."""
        return type(self)(
            self.examples.where(F.col("split") == split), self.rules, len(self.folds)
        )

    def fit(self, config: TrainingConfig = TrainingConfig()) -> SentimentModel:
        """Fit a model on all examples."""
        return self.fit_each(config, [NO_FOLD])[0]

    def fit_each(
        self, config: TrainingConfig, held_out_folds: Sequence[int]
    ) -> list[SentimentModel]:
        """Fit one model per held-out fold, training on the remaining folds."""
        self.prepare([config.limits], held_out_folds)

        def fit_excluding_fold(fold: int) -> SentimentModel:
            return self._fit(
                config.learner, self._vocabularies[config.limits, fold], fold
            )

        return parallel_map(self.spark, fit_excluding_fold, held_out_folds)

    def cross_validate(self, configs: Sequence[TrainingConfig]) -> list[Trial]:
        """Evaluate every config on the same folds. Fits are reused when different limits yield the same vocabulary."""
        self.prepare([config.limits for config in configs], self.folds)

        def build_tasks(
            config: TrainingConfig,
        ) -> list[tuple[Learner, Vocabulary, int]]:
            return [
                (config.learner, self._vocabularies[config.limits, fold], fold)
                for fold in self.folds
            ]

        def fit_and_evaluate(
            task: tuple[Learner, Vocabulary, int],
        ) -> tuple[SentimentModel, float, float, float]:
            _, vocabulary, fold = task
            start_time = time.perf_counter()
            model = self._fit(*task)
            [accuracy] = model.classifier.accuracies(
                self._features[vocabulary], F.col("fold") == fold
            )
            return model, accuracy, start_time, time.perf_counter()

        tasks = list(
            dict.fromkeys(task for config in configs for task in build_tasks(config))
        )
        results = dict(zip(tasks, parallel_map(self.spark, fit_and_evaluate, tasks)))
        trials = []
        for config in configs:
            models, accuracies, start_times, end_times = zip(
                *[results[task] for task in build_tasks(config)]
            )
            trials.append(
                Trial(
                    config,
                    list(models),
                    statistics.fmean(accuracies),
                    max(end_times) - min(start_times),
                )
            )
        return trials

    def out_of_fold_scores(self, models: Sequence[SentimentModel]) -> DataFrame:
        """Return every example with its `probability` from the model trained without its fold."""

        def score_fold(fold: int) -> DataFrame:
            return models[fold].score_terms(self.examples.where(F.col("fold") == fold))

        return union_all(parallel_map(self.spark, score_fold, self.folds))

    def prepare(
        self, grid: Sequence[VocabularyLimits], held_out_folds: Sequence[int]
    ) -> None:
        """Build any missing vocabularies and feature vectors for each combination of limits and held-out fold."""
        cache_keys = list(product(grid, held_out_folds))
        if any(key not in self._vocabularies for key in cache_keys):
            # A search ends with a refit on all examples, so build that vocabulary in the same pass.
            self._choose_vocabularies(sorted(set(grid)), {*held_out_folds, NO_FOLD})
        terms = {
            term
            for vocabulary in self._vocabularies.values()
            for term in vocabulary.feature_terms
        }
        if not terms.issubset(self._counted_terms):
            self._store_counts(sorted(terms))
        missing = list(
            {self._vocabularies[key] for key in cache_keys} - self._features.keys()
        )
        self._features.update(
            zip(missing, parallel_map(self.spark, self._vectorize, missing))
        )

    def features(
        self, limits: VocabularyLimits, held_out_fold: int = NO_FOLD
    ) -> DataFrame:
        """Return all examples as `features` over a prepared vocabulary, each with a seeded uniform number `draw`."""
        return self._features[self._vocabularies[limits, held_out_fold]]

    def _class_sizes(self, held_out_fold: int) -> list[int]:
        """Return the negative and positive example counts, excluding the held-out fold."""
        return [
            sum(
                self._sizes[fold, target]
                for fold in self.folds
                if fold != held_out_fold
            )
            for target in (0, 1)
        ]

    def _choose_vocabularies(
        self, grid: Sequence[VocabularyLimits], held_out_folds: Iterable[int]
    ) -> None:
        corpus_sizes = {fold: sum(self._class_sizes(fold)) for fold in held_out_folds}
        term_counts = (
            count_terms(self.examples, ["fold"])
            .withColumn("held_out", F.explode(F.lit(list(corpus_sizes))))
            .where(F.col("held_out") != F.col("fold"))
            .groupBy("held_out", "term")
            .agg(
                F.sum("n_documents").alias("n_documents"),
                F.sum("n_occurrences").alias("n_occurrences"),
            )
            .withColumn(
                "corpus_size",
                map_values(F.col("held_out"), corpus_sizes).cast("bigint"),
            )
        )
        top_terms = defaultdict(list)
        # Collects at most `max_terms` rows per vocabulary to the driver.
        for row in select_top_terms(term_counts, grid, ["held_out"]).collect():
            top_terms[grid[row.limits_no], row.held_out].append(row)
        for key in product(grid, corpus_sizes):
            self._vocabularies[key] = Vocabulary.from_rows(top_terms[key])

    def _store_counts(self, terms: Sequence[str]) -> None:
        random_value = seeded_uniform(DEFAULT_SEED, F.lit("draw"), "message", "target")
        count_vectors = build_count_vectorizer(terms, STORED_COUNTS).transform(
            self.examples
        )
        self._counts = materialize(
            count_vectors.select(
                "fold", "target", "copies", random_value.alias("draw"), STORED_COUNTS
            )
        )
        self._counted_terms, self._features = terms, {}

    def _vectorize(self, vocabulary: Vocabulary) -> DataFrame:
        vectors = vocabulary.reweigher(self._counted_terms).transform(self._counts)
        return vectors.select("fold", "target", "copies", "draw", "features")

    def _fit(
        self, learner: Learner, vocabulary: Vocabulary, held_out_fold: int
    ) -> SentimentModel:
        train_df = self._features[vocabulary].where(F.col("fold") != held_out_fold)
        classifier = Classifier.fit(
            learner, TrainingData(train_df, *self._class_sizes(held_out_fold))
        )
        return SentimentModel(self.rules, vocabulary, classifier)
