"""Model jobs over a directory of Parquet tables. Each job fits the models it needs from those tables.

Jobs that write results take an `output` path, which defaults to a scratch directory.
"""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.models import (
    clustering,
    evaluation,
    inspection,
    monitoring,
    scoring,
    training,
    tuning,
)
from marketlens.models.learners import RandomForestLearner, GaussianBayesLearner
from marketlens.models.sentiment_model import SentimentModel
from marketlens.models.splits import TRAIN, with_split
from marketlens.models.trainer import TrainingConfig
from marketlens.models.training import build_review_trainer
from marketlens.plans import sentiment
from marketlens.plans.facts import Facts
from marketlens.runtime import new_scratch_path
from marketlens.sources.parquet_files import store_table, write_table
from marketlens.sources.tables import Tables
from marketlens.text.corpus import build_labelled_examples
from marketlens.text.rules import TextRules

PRODUCT_SIZE = ("product_length_cm", "product_height_cm")


def _compute_held_out_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return training.compute_held_out_scores(
        build_review_trainer(Tables.from_parquet(spark, data_dir), validate=True)
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled examples deterministically into about 80% for training and 20% for testing."""
    return with_split(
        build_labelled_examples(Tables.from_parquet(spark, data_dir).order_reviews)
    ).drop("copies")


def fit_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the logistic regression sentiment model and return its coefficients."""
    return inspection.coefficients(
        spark, build_review_trainer(Tables.from_parquet(spark, data_dir)).fit()
    )


def fit_gaussian_nb(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the Gaussian naive Bayes sentiment model and return its parameters."""
    trainer = build_review_trainer(Tables.from_parquet(spark, data_dir))
    return inspection.get_bayes_parameters(
        spark, trainer.fit(TrainingConfig(GaussianBayesLearner())), trainer.targets
    )


def feature_importance(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Rank terms by random forest feature importance, and write feature vectors reduced to the top 30 terms."""
    trainer = build_review_trainer(Tables.from_parquet(spark, data_dir))
    config = TrainingConfig(RandomForestLearner())
    model = trainer.fit(config)
    selected_features = inspection.select_features(
        trainer.features(config.limits).select("target", "features"), model
    )
    write_table(
        selected_features, output or new_scratch_path(spark, "selected-features")
    )
    return inspection.get_term_importances(spark, model)


def random_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cross-validated accuracy of ten random logistic regression configs. Refit and save the best."""
    result = tuning.random_search(
        build_review_trainer(
            Tables.from_parquet(spark, data_dir), validate=True
        ).on_split(TRAIN)
    )
    result.model.save(spark, output or new_scratch_path(spark, "sentiment-model"))
    return tuning.logistic_trials_to_df(spark, result)


def vocabulary_grid_search(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Return the cross-validated accuracy of eight sets of vocabulary limits. Refit and save the best model."""
    result = tuning.vocabulary_search(
        build_review_trainer(Tables.from_parquet(spark, data_dir), validate=True)
    )
    result.model.save(spark, output or new_scratch_path(spark, "sentiment-model"))
    return tuning.vocabulary_trials_to_df(spark, result)


def learning_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return training and validation accuracy at ten training set sizes."""
    return tuning.compute_learning_curve(
        build_review_trainer(
            Tables.from_parquet(spark, data_dir), validate=True
        ).on_split(TRAIN)
    )


def cross_val_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the held-out probability of every labelled example. `fold` is null for test examples."""
    fold = F.when(F.col("split") == TRAIN, F.col("fold")).alias("fold")
    return _compute_held_out_scores(spark, data_dir).select(
        "message", "target", "split", fold, "probability"
    )


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count correct and incorrect predictions per class, out of fold and on the test split."""
    return evaluation.confusion_matrix(_compute_held_out_scores(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return true and false positive rates at every threshold, out of fold and on the test split."""
    return evaluation.roc_curve(_compute_held_out_scores(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the density curve of the held-out probabilities for each class."""
    return evaluation.score_distribution(_compute_held_out_scores(spark, data_dir))


def score_bins(spark: SparkSession, data_dir: str, width: float = 0.1) -> DataFrame:
    """Return the class distribution in each bin of the held-out probabilities."""
    return evaluation.score_bins(_compute_held_out_scores(spark, data_dir), width)


def sentiment_training(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Train, tune, evaluate and save the sentiment model."""
    tables = Tables.from_parquet(spark, data_dir)
    return training.train_sentiment_model(
        tables, output or new_scratch_path(spark, "sentiment-training")
    )


def compare_models(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    overwrite: bool = False,
) -> DataFrame:
    """Compare logistic regression with naive Bayes. Append the metrics to the log at `output`, or `overwrite` it."""
    tables = Tables.from_parquet(spark, data_dir)
    return training.compare_models(
        tables, output or new_scratch_path(spark, "metrics-log"), overwrite
    )


def score_own_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the marketplace's reviews with their category and predicted sentiment."""
    tables = Tables.from_parquet(spark, data_dir)
    scored = scoring.score_own_reviews(
        build_review_trainer(tables, lenient=True).fit(), tables
    )
    return store_table(scored, output or new_scratch_path(spark, "scored-own"))


def score_external_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Score and write the competitor's reviews, using a model trained on the marketplace's own reviews."""
    tables = Tables.from_parquet(spark, data_dir)
    scored = scoring.score_external_reviews(
        build_review_trainer(tables, lenient=True).fit(), tables
    )
    return store_table(scored, output or new_scratch_path(spark, "scored-external"))


def sentiment_benchmark(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Compare sentiment with the competitor's per category. Write the scored reviews, the result and its summary."""
    tables = Tables.from_parquet(spark, data_dir)
    output = output or new_scratch_path(spark, "sentiment-benchmark")
    scored = scoring.score_own_and_external_reviews(
        build_review_trainer(tables, lenient=True).fit(), tables, output
    )
    benchmark = store_table(
        sentiment.sentiment_benchmark(Facts(tables), scored),
        f"{output}/benchmark.parquet",
    )
    write_table(
        sentiment.summarize_sentiment_gap(benchmark), f"{output}/gap_summary.parquet"
    )
    return benchmark


def sentiment_gap_summary(
    spark: SparkSession, data_dir: str, scored_reviews: str | None = None
) -> DataFrame:
    """Return the min, max and mean sentiment gap to the competitor. Skip training if `scored_reviews` is given."""
    tables = Tables.from_parquet(spark, data_dir)
    if scored_reviews:
        scored = sentiment.ScoredReviews.read(spark, scored_reviews)
    else:
        model = build_review_trainer(tables, lenient=True).fit()
        scored = scoring.score_own_and_external_reviews(
            model, tables, new_scratch_path(spark, "scored-reviews")
        )
    return sentiment.summarize_sentiment_gap(
        sentiment.sentiment_benchmark(Facts(tables), scored)
    )


def sentiment_model_monitoring(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    cut_off: str = "2018-01-01",
    run_at: str = "2019-01-05 00:00",
) -> DataFrame:
    """Train and save a model on reviews before the cut-off, then reload it and log its metrics for each later month."""
    tables = Tables.from_parquet(spark, data_dir)
    output = output or new_scratch_path(spark, "monitoring")
    cut_off_ts = datetime.fromisoformat(cut_off)
    run_ts = datetime.fromisoformat(run_at)
    model = monitoring.fit_before_cut_off(
        tables.order_reviews, TextRules.from_table(tables.word_rules), cut_off_ts
    )
    model.save(spark, f"{output}/model")
    return monitoring.monitor_model(
        f"{output}/model",
        tables.order_reviews,
        cut_off_ts,
        f"{output}/metrics.csv",
        run_ts,
    )


def external_sentiment_share(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Save a model at `output`, then reload it to report the competitor's positive and negative review shares."""
    tables = Tables.from_parquet(spark, data_dir)
    model_path = output or new_scratch_path(spark, "sentiment-model")
    build_review_trainer(tables).fit().save(spark, model_path)
    return scoring.external_sentiment_share(
        SentimentModel.load(spark, model_path), tables
    )


def sentiment_by_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean star rating and predicted sentiment per lateness band."""
    tables = Tables.from_parquet(spark, data_dir)
    return scoring.sentiment_by_lateness(build_review_trainer(tables).fit(), tables)


def kmeans_elbow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the k-means cost on product length and height for one to eight clusters."""
    return clustering.compute_elbow_curve(
        Tables.from_parquet(spark, data_dir).products, PRODUCT_SIZE
    )


def kmeans_assign(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each product to one of three clusters by length and height."""
    return clustering.assign_clusters(
        Tables.from_parquet(spark, data_dir).products, PRODUCT_SIZE, k=3
    ).select(
        "product_id",
        "cluster",
        F.col("centre")[0].alias("centre_length"),
        F.col("centre")[1].alias("centre_height"),
    )
