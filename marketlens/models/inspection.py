"""Per-term parameters and feature importances of a fitted model. These tables scale only with vocabulary size."""

import math

from pyspark.ml.feature import VectorSlicer
from pyspark.sql import DataFrame, SparkSession

from marketlens.models.sentiment_model import SentimentModel
from marketlens.runtime import create_local_df

INTERCEPT = "(intercept)"


def coefficients(spark: SparkSession, model: SentimentModel) -> DataFrame:
    """Return a logistic model's per-term coefficients and intercept. Positive values indicate positive sentiment."""
    lr_model = model.classifier.model
    weights, intercept = (
        (lr_model.coefficients.toArray(), lr_model.intercept) if lr_model else ([], 0.0)
    )
    rows = [*zip(model.vocabulary.terms, weights), (INTERCEPT, intercept)]
    return create_local_df(spark, rows, "term string, coefficient double")


def get_bayes_parameters(
    spark: SparkSession, model: SentimentModel, targets: list[int]
) -> DataFrame:
    """Return a Gaussian naive Bayes model's class priors and per-term means and variances.

    `targets` must be the sorted class labels seen during training.
    """
    nb_model = model.classifier.model
    class_params = (
        zip(targets, nb_model.pi, nb_model.theta.toArray(), nb_model.sigma.toArray())
        if nb_model
        else []
    )
    rows = [
        (target, term, math.exp(log_prior), mean, variance)
        for target, log_prior, means, variances in class_params
        for term, mean, variance in zip(model.vocabulary.terms, means, variances)
    ]
    return create_local_df(
        spark,
        rows,
        "target int, term string, prior double, mean double, variance double",
    )


def _rank_importances(model: SentimentModel) -> list[tuple[int, float]]:
    """Return a tree model's (term index, importance) pairs by descending importance, with ties by ascending index."""
    tree_model = model.classifier.model
    importances = (
        tree_model.featureImportances.toArray()[: len(model.vocabulary.terms)]
        if tree_model
        else []
    )
    return sorted(enumerate(importances), key=lambda entry: -entry[1])


def _top_feature_indexes(model: SentimentModel, top_n: int) -> list[int]:
    return sorted(index for index, _ in _rank_importances(model)[:top_n])


def get_term_importances(
    spark: SparkSession, model: SentimentModel, top_n: int = 30
) -> DataFrame:
    """Rank terms by importance. For the `top_n` terms, `selected_index` is the position in `select_features` output."""
    selected_positions = {
        index: position
        for position, index in enumerate(_top_feature_indexes(model, top_n))
    }
    rows = [
        (
            model.vocabulary.terms[index],
            index,
            importance,
            rank,
            selected_positions.get(index),
        )
        for rank, (index, importance) in enumerate(_rank_importances(model), start=1)
    ]
    return create_local_df(
        spark,
        rows,
        "term string, term_index int, importance double, rank_no int, selected_index int",
    )


def select_features(df: DataFrame, model: SentimentModel, top_n: int = 30) -> DataFrame:
    """Slice the `features` vectors to the model's `top_n` most important terms, preserving their original order."""
    indexes = _top_feature_indexes(model, top_n)
    if not indexes:
        return df
    sliced = VectorSlicer(
        inputCol="features", outputCol="selected", indices=indexes
    ).transform(df)
    return sliced.drop("features").withColumnRenamed("selected", "features")
