"""Classifiers for term features, defined as hyperparameter configurations for MLlib estimators."""

import warnings
from dataclasses import dataclass
from functools import reduce
from operator import or_
from typing import ClassVar, Literal, NamedTuple, Protocol, Self

from pyspark.ml import Model
from pyspark.ml.classification import (
    LogisticRegression,
    NaiveBayes,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_ITERATIONS = 200


class TrainingData(NamedTuple):
    """Training rows (`features`, `target`, `copies` and a random number `draw`) and the total `copies` per class."""

    rows: DataFrame
    n_negative: int
    n_positive: int

    @property
    def size(self) -> int:
        return self.n_negative + self.n_positive


class Learner(Protocol):
    """A hashable hyperparameter configuration that fits a probabilistic MLlib classifier."""

    name: ClassVar[str]

    def fit(self, training_data: TrainingData) -> Model:
        """Fit a model on all training rows."""


def predicted_class() -> Column:
    """Return 1 where the `probability` column exceeds 0.5, otherwise 0."""
    return (F.col("probability") > 0.5).cast("int")


class Classifier(NamedTuple):
    """A fitted MLlib model, with the positive class prior as a fallback when it cannot produce a probability.

    The fallback is needed on very small inputs: a single class, only constant features, or no examples.
    """

    model: Model | None
    positive_share: float

    @classmethod
    def fit(cls, learner: Learner, training_data: TrainingData) -> Self:
        if not training_data.size:
            warnings.warn(
                "there are no examples to learn from, so every probability will be 0.5",
                stacklevel=2,
            )
            return cls(None, 0.5)
        return cls(
            learner.fit(training_data), training_data.n_positive / training_data.size
        )

    def with_probability(self, features_df: DataFrame) -> DataFrame:
        """Add the positive class `probability` to a DataFrame with a `features` column."""
        fallback = F.lit(self.positive_share)
        if self.model is None:
            return features_df.withColumn("probability", fallback)
        positive_prob = F.coalesce(
            F.nanvl(F.get(vector_to_array("probability"), 1), fallback), fallback
        )
        return self.model.transform(features_df).select(
            *features_df.columns, positive_prob.alias("probability")
        )

    def accuracies(self, features_df: DataFrame, *conditions: Column) -> list[float]:
        """Return the accuracy, weighted by `copies`, on the rows matching each condition, or 0 if none match."""
        copies = F.col("copies")
        is_correct = (predicted_class() == F.col("target")).cast("int")
        accuracy_exprs = [
            F.try_divide(
                F.sum(F.when(cond, copies * is_correct)), F.sum(F.when(cond, copies))
            )
            for cond in conditions
        ]
        accuracy_row = (
            self.with_probability(features_df.where(reduce(or_, conditions)))
            .agg(*accuracy_exprs)
            .first()
        )
        return [accuracy or 0.0 for accuracy in accuracy_row]


@dataclass(frozen=True)
class LogisticLearner:
    """Logistic regression with L1 or L2 regularisation.

    Minimises `c` times the summed logistic loss plus an L1 or half an L2 penalty on the unscaled coefficients.
    With `balanced`, both classes have the same total weight.
    """

    name: ClassVar[str] = "LogisticRegression"

    c: float = 1.0
    penalty: Literal["l1", "l2"] = "l2"
    balanced: bool = False

    def fit(self, training_data: TrainingData) -> Model:
        weight = F.col("copies")
        if self.balanced and training_data.n_negative and training_data.n_positive:
            class_size = F.when(
                F.col("target") == 1, training_data.n_positive
            ).otherwise(training_data.n_negative)
            weight = weight * (training_data.size / 2) / class_size
        estimator = LogisticRegression(
            labelCol="target",
            weightCol="weight",
            # MLlib uses the mean loss over the examples, whereas `c` applies to the summed loss.
            regParam=1 / (self.c * training_data.size),
            elasticNetParam={"l1": 1.0, "l2": 0.0}[self.penalty],
            standardization=False,
            family="binomial",
            # This tolerance leaves the objective within about 0.005% of its minimum.
            tol=1e-4,
            maxIter=MAX_ITERATIONS,
        )
        model = estimator.fit(training_data.rows.withColumn("weight", weight))
        if model.summary.totalIterations >= MAX_ITERATIONS:
            warnings.warn(
                f"{self} has not converged after {MAX_ITERATIONS} iterations",
                stacklevel=2,
            )
        return model


@dataclass(frozen=True)
class GaussianBayesLearner:
    """Naive Bayes with a normal distribution per class and feature."""

    name: ClassVar[str] = "Naive Bayes"

    def fit(self, training_data: TrainingData) -> Model:
        return NaiveBayes(
            labelCol="target", weightCol="copies", modelType="gaussian"
        ).fit(training_data.rows)


@dataclass(frozen=True)
class RandomForestLearner:
    """A random forest. A few bins are enough, since most of a term's signal is its presence or absence.

    Bootstrap sampling depends on a row's partition and position. Rows are therefore hash-partitioned into
    `n_partitions` and sorted, so that results are reproducible on any cluster. Increase it for a large corpus.
    """

    name: ClassVar[str] = "RandomForest"

    n_trees: int = 20
    max_depth: int = 8
    seed: int = 42
    n_partitions: int = 16

    def fit(self, training_data: TrainingData) -> Model:
        estimator = RandomForestClassifier(
            labelCol="target",
            weightCol="copies",
            numTrees=self.n_trees,
            maxDepth=self.max_depth,
            maxBins=8,
            featureSubsetStrategy="0.2",
            seed=self.seed,
        )
        return estimator.fit(
            training_data.rows.repartition(
                self.n_partitions, "draw"
            ).sortWithinPartitions("draw")
        )
