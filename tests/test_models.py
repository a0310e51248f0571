"""Test sentiment models against NumPy reference implementations and check their accuracy on held-out examples."""

import csv
import datetime
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.models import evaluation, inspection, monitoring, queries, tuning
from marketlens.models.learners import (
    RandomForestLearner,
    GaussianBayesLearner,
    LogisticLearner,
)
from marketlens.models.sentiment_model import SentimentModel
from marketlens.models.splits import with_folds, with_split
from marketlens.models.trainer import TrainingConfig, Trainer
from marketlens.models.training import build_review_trainer
from marketlens.runtime import parallel_map, create_local_df
from marketlens.sources.tables import Tables
from marketlens.text import sql as text_sql
from marketlens.text.rules import TextRules
from marketlens.text.vocabulary import Vocabulary, VocabularyLimits
from tests.support import EDGE_CASE_STRINGS, assert_same_rows, settings, query_rows

EXAMPLES_SCHEMA = "message string, target int, copies bigint"


def auc(targets, scores) -> float:
    targets = np.array(targets, dtype=bool)
    scores = np.array(scores)
    return float(
        (np.sign(np.subtract.outer(scores[targets], scores[~targets])).mean() + 1) / 2
    )


def read_log(folder) -> list[dict]:
    return [
        row
        for part_file in folder.glob("part-*")
        for row in csv.DictReader(part_file.read_text().splitlines())
    ]


@pytest.fixture(scope="module")
def trainer(spark, sample) -> Trainer:
    """Build a trainer on the sample dataset, with its examples spread across multiple partitions."""
    with settings(
        spark,
        {
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.shuffle.partitions": 3,
        },
    ):
        return build_review_trainer(Tables.from_parquet(spark, sample), validate=True)


@pytest.fixture(scope="module")
def matrix(sample) -> tuple[np.ndarray, np.ndarray]:
    """Return the sample's dense TF-IDF matrix, with a trailing intercept column of ones, and its targets."""
    example_indexes = {
        example: index
        for index, example in enumerate(
            query_rows(sample, text_sql.PREPARE_TRAINING_SET)
        )
    }
    term_indexes = {
        term: index for term, index, *_ in query_rows(sample, text_sql.BUILD_VOCABULARY)
    }
    x = np.zeros((len(example_indexes), len(term_indexes) + 1))
    x[:, -1] = 1
    for message, target, term, _, weight in query_rows(sample, text_sql.TFIDF):
        x[example_indexes[message, target], term_indexes[term]] = weight
    return x, np.array([target for _, target in example_indexes])


def test_splits_and_folds_are_stratified_preserve_counts_and_ignore_row_order(spark):
    rows = [(f"text {i}", i % 4 // 3, 1) for i in range(2000)] + [
        ("stock", 1, 1003),
        ("pair", 0, 2),
    ]
    assigned_rows = with_folds(
        with_split(create_local_df(spark, rows, EXAMPLES_SCHEMA))
    ).collect()
    assert_same_rows(
        with_folds(
            with_split(
                create_local_df(spark, rows[::-1], EXAMPLES_SCHEMA).repartition(3)
            )
        ),
        assigned_rows,
    )

    def count_copies_by(*group_cols: str, **filters) -> Counter:
        matching_rows = [
            row
            for row in assigned_rows
            if all(row[name] == value for name, value in filters.items())
        ]
        return Counter(
            key
            for row in matching_rows
            for key in [tuple(row[name] for name in group_cols)] * row.copies
        )

    assert count_copies_by("message", "target") == {
        (message, target): copies for message, target, copies in rows
    }
    assert count_copies_by(message="stock", split="test").total() in (200, 201)
    for target in (0, 1):
        n = count_copies_by(target=target).total()
        assert (
            abs(count_copies_by(target=target, split="test").total() - 0.2 * n)
            <= 1.6 * n**0.5
        )
        for fold_sizes in (
            count_copies_by("fold", target=target),
            count_copies_by("fold", target=target, split="train"),
        ):
            assert (
                len(fold_sizes) == 5
                and max(fold_sizes.values()) - min(fold_sizes.values()) <= 1
            )


@pytest.mark.parametrize(
    "learner",
    [
        LogisticLearner(),
        LogisticLearner(0.5, "l1"),
        LogisticLearner(4, "l2", balanced=True),
    ],
    ids=str,
)
def test_logistic_regression_minimizes_objective(trainer, matrix, learner):
    x, y = matrix
    weights = learner.c * (
        len(y) / (2 * np.bincount(y)[y]) if learner.balanced else np.ones(len(y))
    )
    penalty_mask = np.append(np.ones(x.shape[1] - 1), 0)

    def objective(beta: np.ndarray) -> float:
        loss = weights @ np.logaddexp(0, (1 - 2 * y) * (x @ beta))
        return loss + penalty_mask @ (
            np.abs(beta) if learner.penalty == "l1" else beta**2 / 2
        )

    # Compute a reference solution with accelerated proximal gradient descent, run well past convergence.
    step_size = 4 / np.linalg.norm(x * np.sqrt(weights)[:, None], 2) ** 2
    reference_beta = lookahead = np.zeros(x.shape[1])
    for iteration in range(3000):
        next_beta = (
            lookahead
            - step_size * (weights * (1 / (1 + np.exp(-x @ lookahead)) - y)) @ x
        )
        if learner.penalty == "l1":
            next_beta = np.sign(next_beta) * np.maximum(
                np.abs(next_beta) - step_size * penalty_mask, 0
            )
        else:
            next_beta = next_beta / (1 + step_size * penalty_mask)
        reference_beta, lookahead = next_beta, next_beta + iteration / (
            iteration + 3
        ) * (next_beta - reference_beta)

    model = trainer.fit(TrainingConfig(learner)).classifier.model
    assert trainer.features(VocabularyLimits()).rdd.getNumPartitions() == 3
    assert objective(
        np.append(model.coefficients.toArray(), model.intercept)
    ) == pytest.approx(objective(reference_beta), 1e-4)


def test_vocabulary_fit_excludes_held_out_fold(trainer):
    [model] = trainer.fit_each(TrainingConfig(), [3])
    assert (
        model.vocabulary
        == Vocabulary.fit(trainer.examples.where("fold != 3"))
        != trainer.fit().vocabulary
    )


def test_scores_match_reported_coefficients(spark, sample, trainer):
    coefficients = dict(queries.fit_logistic(spark, sample).collect())
    margins = defaultdict(lambda: coefficients["(intercept)"])
    for message, target, term, _, weight in query_rows(sample, text_sql.TFIDF):
        margins[message, target] += coefficients[term] * weight
    for row in trainer.fit().score(trainer.examples.drop("terms"), "message").collect():
        assert row.probability == pytest.approx(
            1 / (1 + np.exp(-margins[row.message, row.target])), abs=1e-3
        )
        assert row.sentiment_label == (
            "positive" if row.probability > 0.5 else "negative"
        )
        assert row.confidence_pct == round(
            100 * max(row.probability, 1 - row.probability)
        )


@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(), GaussianBayesLearner()],
    ids=lambda learner: learner.name,
)
def test_save_load_round_trip_preserves_scores(spark, trainer, tmp_path, learner):
    model = trainer.fit(TrainingConfig(learner))
    model.save(spark, str(tmp_path))
    texts_df = create_local_df(
        spark,
        [(text,) for text in [None, "Não recebi", "Adorei", *EDGE_CASE_STRINGS]],
        "text string",
    )
    scored_rows = (
        SentimentModel.load(spark, str(tmp_path)).score(texts_df, "text").collect()
    )
    assert scored_rows == model.score(texts_df, "text").collect()
    assert [row.text for row in scored_rows if None in tuple(row)] == [None] and set(
        scored_rows[0]
    ) == {None}


@pytest.mark.filterwarnings("ignore:there are no examples")
@pytest.mark.parametrize(
    "learner",
    [LogisticLearner(balanced=True), GaussianBayesLearner(), RandomForestLearner()],
    ids=str,
)
def test_models_fall_back_to_class_prior_on_empty_or_single_class_data(spark, learner):
    def fit_and_score(targets: list[int]) -> float:
        examples_df = create_local_df(
            spark,
            [(f"word{'x' * i}", target, 1) for i, target in enumerate(targets)],
            EXAMPLES_SCHEMA,
        )
        model = Trainer.of(examples_df, TextRules()).fit(TrainingConfig(learner))
        return (
            model.score(create_local_df(spark, [("word",)], "text string"), "text")
            .first()
            .probability
        )

    assert parallel_map(spark, fit_and_score, [[], [1, 1], [0]]) == [0.5, 1, 0]


def test_held_out_scores_cover_all_examples_separate_classes_and_are_deterministic(
    spark, sample
):
    scores = queries.cross_val_scores(spark, sample).collect()
    assert_same_rows(
        [row[:3] for row in scores], queries.train_test_split(spark, sample)
    )
    assert_same_rows(
        [row[:2] for row in scores], query_rows(sample, text_sql.PREPARE_TRAINING_SET)
    )
    for split, expected_folds in [("train", set(range(5))), ("test", {None})]:
        rows = [row for row in scores if row.split == split]
        assert {row.fold for row in rows} == expected_folds
        assert (
            auc([row.target for row in rows], [row.probability for row in rows]) > 0.8
        )
    assert_same_rows(queries.cross_val_scores(spark, sample), scores)


def test_diagnostic_reports_are_consistent_with_held_out_scores(spark, sample):
    jobs = [
        queries.cross_val_scores,
        queries.confusion_matrix,
        queries.score_bins,
        queries.roc_curve,
    ]
    scores, confusion_cells, bins, roc, densities = parallel_map(
        spark,
        lambda job: job(spark, sample).collect(),
        [*jobs, queries.score_distribution],
    )
    expected = Counter((row.split, row.target, row.probability > 0.5) for row in scores)
    assert {row[:3]: row.n_examples for row in confusion_cells} == expected
    assert (
        sum(
            (Counter({(b.split, b.target, b.bin_no > 5): b.n_examples}) for b in bins),
            Counter(),
        )
        == expected
    )
    for split in ("train", "test"):
        fpr, tpr = zip(
            (0, 0), *sorted((row.fpr, row.tpr) for row in roc if row.split == split)
        )
        expected_auc = auc(
            *zip(
                *[(row.target, row.probability) for row in scores if row.split == split]
            )
        )
        assert np.diff(fpr) @ np.convolve(tpr, [0.5, 0.5], "valid") == pytest.approx(
            expected_auc, abs=1e-3
        )
        peaks = [
            max(
                (row.density, row.score)
                for row in densities
                if row[:2] == (split, target)
            )[1]
            for target in (0, 1)
        ]
        assert peaks[0] < 0.5 < peaks[1]


class TestEvaluation:
    @pytest.fixture
    def rows(self) -> list[tuple]:
        rng = random.Random(5)
        probabilities = [0.0, 0.1, 0.3, 0.5, 0.7, 1.0] + [
            round(rng.random(), 2) for _ in range(300)
        ]
        return [
            (
                rng.choice(["train", "test"]),
                rng.randrange(3),
                int(rng.random() < p),
                1,
                p,
            )
            for p in probabilities
        ]

    @pytest.fixture
    def scores(self, spark, rows):
        return create_local_df(
            spark,
            rows,
            "split string, fold int, target int, copies bigint, probability double",
        )

    def test_metrics_are_fold_means_with_pooled_auc(self, rows, scores):
        fold_metrics = []
        for fold in range(3):
            counts = Counter(
                (target, p > 0.5)
                for _, row_fold, target, _, p in rows
                if row_fold == fold
            )
            precision = counts[1, 1] / (counts[1, 1] + counts[0, 1])
            recall = counts[1, 1] / (counts[1, 1] + counts[1, 0])
            accuracy = (counts[1, 1] + counts[0, 0]) / counts.total()
            fold_metrics.append(
                [
                    accuracy,
                    precision,
                    recall,
                    2 * precision * recall / (precision + recall),
                ]
            )
        pooled_auc = auc([row[2] for row in rows], [row[4] for row in rows])
        metrics = evaluation.measure(scores, "m", "a", by_fold=True)
        assert metrics[2:8] == pytest.approx(
            (len(rows), *np.mean(fold_metrics, axis=0), pooled_auc), abs=5e-5
        )

    def test_undefined_metrics_are_zero(self, scores):
        assert evaluation.measure(
            scores.where("target = 0 AND probability < 0.5"), "m", "a"
        )[3:8] == (1, 0, 0, 0, 0)
        assert (
            evaluation.measure(scores.where("false"), "m", "a", by_fold=True)[2:8]
            == (0,) * 6
        )

    def test_confusion_matrix_includes_empty_cells(self, rows, scores):
        counts = Counter(
            (target, int(p > 0.5))
            for split, _, target, _, p in rows
            if split == "train"
        )
        expected = [
            ("train", *cell, n, n / (counts[cell[0], 0] + counts[cell[0], 1]))
            for cell, n in counts.items()
        ]
        expected += [("test", *cell, 0, None) for cell in counts]
        assert_same_rows(
            evaluation.confusion_matrix(scores.where("split = 'train'")), expected
        )

    def test_score_bins_include_upper_bound(self, rows, scores):
        counts = Counter(
            (split, max(1, -(-round(100 * p) // 10)), target)
            for split, _, target, _, p in rows
        )
        bins = evaluation.score_bins(scores).collect()
        assert (
            len(bins) == 40
            and +Counter({row[:3]: row.n_examples for row in bins}) == counts
        )
        assert all(
            row.share == row.n_examples / (counts[*row[:2], 0] + counts[*row[:2], 1])
            for row in bins
        )

    def test_roc_curve_has_one_point_per_distinct_score(self, rows, scores):
        expected = []
        for split in ("train", "test"):
            split_rows = [
                (target, p) for row_split, _, target, _, p in rows if row_split == split
            ]
            class_counts = Counter(target for target, _ in split_rows)
            for point_no, threshold in enumerate(
                sorted({p for _, p in split_rows}, reverse=True), start=1
            ):
                predicted_positive = Counter(
                    target for target, p in split_rows if p >= threshold
                )
                rates = (
                    predicted_positive[1] / class_counts[1],
                    predicted_positive[0] / class_counts[0],
                )
                expected.append(
                    (
                        split,
                        point_no,
                        threshold,
                        predicted_positive[1],
                        predicted_positive[0],
                        *rates,
                    )
                )
        assert_same_rows(evaluation.roc_curve(scores), expected)

    def test_score_density_mean_exceeds_threshold_only_for_positive_class(self, scores):
        mean_score = F.sum(F.col("score") * F.col("density")) / F.sum("density")
        summary_df = (
            evaluation.score_distribution(scores)
            .groupBy("split", "target")
            .agg(F.count("*"), mean_score > 0.5)
        )
        expected = [
            (split, target, 101, target == 1)
            for split in ("train", "test")
            for target in (0, 1)
        ]
        assert_same_rows(summary_df, expected)

    def test_log_metrics_appends_or_overwrites(self, spark, scores, tmp_path):
        metrics_df = evaluation.metrics_to_dataframe(
            spark, [evaluation.measure(scores, "m", "a")]
        )
        for overwrite, n_rows in [(False, 1), (False, 2), (True, 1)]:
            evaluation.log_metrics(
                metrics_df,
                f"{tmp_path}/log",
                overwrite,
                datetime.datetime(2020, 2, 3, 4, 5),
            )
            assert [row["run_date"] for row in read_log(tmp_path / "log")] == [
                "2020-02-03"
            ] * n_rows


def test_random_search_tries_distinct_hyperparameters_and_saves_best_model(
    spark, sample, trainer, tmp_path
):
    assert len(set(tuning.LOGISTIC_SETTINGS)) == 80
    trials = queries.random_search(spark, sample, str(tmp_path)).collect()
    assert len({row[1:4] for row in trials}) == 10
    [best_trial] = [row for row in trials if row.is_best]
    assert best_trial.cv_accuracy == max(row.cv_accuracy for row in trials) > 0.75
    saved_model = SentimentModel.load(spark, str(tmp_path))
    n_examples = trainer.examples.where("split = 'train'").count()
    assert saved_model.classifier.model.getRegParam() == pytest.approx(
        1 / (best_trial.c * n_examples)
    )


def test_vocabulary_grid_search_materializes_features_once_and_saves_best_model(
    spark, sample, trainer, tmp_path, monkeypatch
):
    calls = []
    original_store_counts = Trainer._store_counts
    monkeypatch.setattr(
        Trainer,
        "_store_counts",
        lambda *args: calls.append(original_store_counts(*args)),
    )
    trials = queries.vocabulary_grid_search(spark, sample, str(tmp_path)).collect()
    assert len(calls) == 1 and {row[:3] for row in trials} == set(
        tuning.VOCABULARY_GRID
    )
    [best_trial] = [row for row in trials if row.is_best]
    assert best_trial.cv_accuracy == max(row.cv_accuracy for row in trials) > 0.75
    saved_model = SentimentModel.load(spark, str(tmp_path))
    assert saved_model.vocabulary == Vocabulary.fit(
        trainer.examples, VocabularyLimits(*best_trial[:3])
    )


def test_random_forest_is_independent_of_partitioning(spark, sample, trainer):
    single_partition_trainer = Trainer(trainer.examples.coalesce(1), trainer.rules)
    multi_partition_df, single_partition_df = (
        inspection.get_term_importances(
            spark, t.fit(TrainingConfig(RandomForestLearner()))
        )
        for t in (trainer, single_partition_trainer)
    )
    assert_same_rows(multi_partition_df, single_partition_df)


def test_gaussian_bayes_parameters_match_hand_computed_values(spark):
    examples_df = create_local_df(
        spark, [("bom", 1, 3), ("mau", 1, 1), ("mau", 0, 1)], EXAMPLES_SCHEMA
    )
    model = Trainer.of(examples_df, TextRules()).fit(
        TrainingConfig(GaussianBayesLearner(), VocabularyLimits(2, 1, 100))
    )
    smoothing = 1e-9 * 0.6 * 0.4
    expected = [(0, "bom", 0.2, 0.0, smoothing), (0, "mau", 0.2, 1.0, smoothing)]
    expected += [
        (1, "bom", 0.8, 0.75, 3 / 16 + smoothing),
        (1, "mau", 0.8, 0.25, 3 / 16 + smoothing),
    ]
    assert_same_rows(inspection.get_bayes_parameters(spark, model, [0, 1]), expected)


def test_vocabulary_search_prefers_default_over_undersized_vocabulary(spark, trainer):
    search_result = tuning.vocabulary_search(
        trainer, [VocabularyLimits(max_terms=2), VocabularyLimits()]
    )
    assert [
        row.is_best
        for row in tuning.vocabulary_trials_to_df(spark, search_result).collect()
    ] == [False, True]


def test_validation_score_improves_with_training_size(spark, sample, trainer):
    curve = sorted(queries.learning_curve(spark, sample).collect())
    n = 0.8 * trainer.examples.where("split = 'train'").count()
    assert [row.size_pct for row in curve] == list(range(10, 101, 10))
    assert all(
        abs(row.train_size - n * row.size_pct / 100) <= 2 * n**0.5 for row in curve
    )
    assert curve[-1].train_size == pytest.approx(n)
    assert (
        curve[-1].train_mean
        > curve[-1].validation_mean
        > max(0.75, curve[0].validation_mean)
    )


def test_feature_importance_selects_predictive_terms(spark, sample, matrix, tmp_path):
    terms = sorted(
        queries.feature_importance(spark, sample, str(tmp_path)).collect(),
        key=lambda row: row.term_index,
    )
    assert sum(row.importance for row in terms) == pytest.approx(1)
    assert [
        row.rank_no for row in sorted(terms, key=lambda row: -row.importance)
    ] == list(range(1, len(terms) + 1))
    selected_terms = [row for row in terms if row.rank_no <= 30]
    assert [row.selected_index for row in selected_terms] == list(range(30))

    x, y = matrix
    x_selected = x[:, [*[row.term_index for row in selected_terms], -1]]
    assert auc(y, x_selected @ np.linalg.lstsq(x_selected, y)[0]) > 0.75
    saved_features = np.array(
        [row.features.toArray() for row in spark.read.parquet(str(tmp_path)).collect()]
    )
    assert saved_features.sum(axis=0) == pytest.approx(x_selected.sum(axis=0)[:-1])


def test_end_to_end_training_saves_model_and_metrics(spark, sample, matrix, tmp_path):
    metrics = {
        row.approach: row
        for row in queries.sentiment_training(spark, sample, str(tmp_path)).collect()
    }
    _, y = matrix
    assert metrics["Treino 5 K-folds"].n_examples + metrics["Teste"].n_examples == len(
        y
    )
    assert metrics["Final Model"].n_examples == len(y)
    assert all(
        row.acc > max(y.mean(), 1 - y.mean()) and row.auc > 0.8
        for row in metrics.values()
    )
    assert {
        row["approach"] for row in read_log(tmp_path / "metrics.csv")
    } == metrics.keys()

    # Synthetic reviews.
    texts_df = create_local_df(
        spark,
        [("Não recebi, exijo o reembolso",), ("Adorei, recomendo",)],
        "text string",
    )
    scored_df = SentimentModel.load(spark, f"{tmp_path}/model").score(texts_df, "text")
    assert [row.sentiment for row in scored_df.collect()] == [0, 1]


def test_compare_models_evaluates_both_models_on_all_labeled_reviews(
    spark, sample, tmp_path
):
    metrics = queries.compare_models(spark, sample, str(tmp_path)).collect()
    labeled_count_sql = "SELECT count(review_comment_message) FROM order_reviews WHERE review_score BETWEEN 1 AND 5"
    [(n,)] = query_rows(sample, labeled_count_sql)
    for model, min_auc in [("LogisticRegression", 0.8), ("Naive Bayes", 0.7)]:
        rows = [row for row in metrics if row.model == model]
        assert len(rows) == 2 and sum(row.n_examples for row in rows) == n
        assert all(row.auc > min_auc for row in rows)
    assert len(read_log(tmp_path)) == 4


def test_benchmark_writes_own_and_external_reviews_scored_by_same_model(
    spark, sample, tmp_path
):
    benchmark = queries.sentiment_benchmark(spark, sample, str(tmp_path)).collect()
    own_rows, external_rows = (
        spark.read.parquet(f"{tmp_path}/{source}.parquet").collect()
        for source in ("own", "external")
    )
    review_items_sql = """
        SELECT review_id, order_id, order_item_id, product_category_name_english, review_score, review_comment_message
        FROM order_reviews JOIN order_items USING (order_id) JOIN products USING (product_id)
        JOIN category_translation USING (product_category_name)
        WHERE review_score IS NOT NULL AND review_comment_message IS NOT NULL
    """
    assert_same_rows(
        [row[:6] for row in own_rows], query_rows(sample, review_items_sql)
    )
    assert (
        np.mean([row.sentiment == (row.review_score >= 3) for row in own_rows]) >= 0.78
    )

    external_reviews_sql = (
        "SELECT category, row_index, score, comment IS NULL FROM external_reviews"
    )
    assert_same_rows(
        [(*row[:3], row.sentiment is None) for row in external_rows],
        query_rows(sample, external_reviews_sql),
    )
    commented_rows = [row for row in external_rows if row.sentiment is not None]
    assert (
        auc(
            [row.review_score >= 3 for row in commented_rows],
            [row.probability for row in commented_rows],
        )
        > 0.8
    )

    assert sum(row.external_rows for row in benchmark) == len(commented_rows)
    for row in benchmark:
        sentiments = [
            review.sentiment for review in own_rows if review.category == row.category
        ]
        assert row.own_sentiment == pytest.approx(np.mean(sentiments))

    assert_same_rows(queries.score_own_reviews(spark, sample), own_rows)
    assert_same_rows(queries.score_external_reviews(spark, sample), external_rows)
    summary_df = spark.read.parquet(f"{tmp_path}/gap_summary.parquet")
    assert_same_rows(queries.sentiment_gap_summary(spark, sample), summary_df)
    assert_same_rows(
        queries.sentiment_gap_summary(spark, sample, scored_reviews=str(tmp_path)),
        summary_df,
    )


def test_monitoring_evaluates_saved_model_monthly_after_cutoff_and_appends_to_log(
    spark, sample, tmp_path
):
    monthly_metrics = queries.sentiment_model_monitoring(
        spark, sample, str(tmp_path)
    ).collect()
    reviews_df = Tables.from_parquet(spark, sample).order_reviews
    model = SentimentModel.load(spark, f"{tmp_path}/model")
    valid_df = reviews_df.where(
        "review_score BETWEEN 1 AND 5 AND review_comment_message IS NOT NULL"
    )
    scores_by_month = defaultdict(list)
    training_examples = set()
    for row in model.score(valid_df, "review_comment_message").collect():
        if row.review_answer_timestamp.year < 2018:
            training_examples.add((row.review_comment_message, row.review_score >= 4))
        else:
            scores_by_month[f"{row.review_answer_timestamp:%Y%m}"].append(
                (row.review_score >= 4, row.probability)
            )
    assert model.classifier.positive_share == pytest.approx(
        np.mean([target for _, target in training_examples])
    )

    assert [row[:2] for row in monthly_metrics] == [
        ("20190105", month) for month in sorted(scores_by_month)
    ]
    for row in monthly_metrics:
        actual, scores = map(np.array, zip(*scores_by_month[row.answer_month]))
        predicted = scores > 0.5
        assert row[2:6] == (
            len(actual),
            actual.sum(),
            predicted.sum(),
            (actual & predicted).sum(),
        )
        expected_auc = auc(actual, scores) if 0 < actual.sum() < len(actual) else 0
        assert (row.acc, row.auc) == pytest.approx(
            (np.mean(actual == predicted), expected_auc), abs=5.1e-5
        )

    cutoff = datetime.datetime(2018, 1, 1)
    now = datetime.datetime(2019, 2, 1)
    monitoring.monitor_model(
        f"{tmp_path}/model", reviews_df, cutoff, f"{tmp_path}/metrics.csv", now
    )
    counts_by_run_date = Counter(
        row["run_date"] for row in read_log(tmp_path / "metrics.csv")
    )
    assert counts_by_run_date == {
        "2019-01-05": len(monthly_metrics),
        "2019-02-01": len(monthly_metrics),
    }


def test_external_sentiment_share_counts_distinct_reviews_per_scope(spark, odd):
    shares = queries.external_sentiment_share(spark, odd).collect()
    distinct_counts_sql = """
        SELECT if(category IS NULL, 'all', 'category'), coalesce(category, 'all'), count(DISTINCT (comment, score >= 4))
        FROM external_reviews WHERE comment IS NOT NULL AND score BETWEEN 1 AND 5 GROUP BY ROLLUP (category)
    """
    assert_same_rows([row[:3] for row in shares], query_rows(odd, distinct_counts_sql))
    assert all(row.n_positive + row.n_negative == row.n_reviews for row in shares)


def test_late_deliveries_have_lower_positive_sentiment_share(spark, sample):
    bands = {
        row.band: row for row in queries.sentiment_by_lateness(spark, sample).collect()
    }
    on_time_sql = """
        SELECT count(review_comment_message), avg(review_score) FROM order_reviews JOIN market_orders USING (order_id)
        WHERE order_status = 'delivered' AND review_comment_message IS NOT NULL
          AND order_delivered_customer_date::DATE <= order_estimated_delivery_date::DATE
    """
    assert_same_rows([bands["on time deliver"][1:3]], query_rows(sample, on_time_sql))
    assert (
        bands["on time deliver"].positive_share
        > bands["late over 10 days"].positive_share
    )
