from itertools import product

import numpy as np
import pytest

from marketlens.models import clustering, queries
from marketlens.runtime import create_local_df
from tests.support import settings, query_rows


def create_points_df(spark, points):
    return create_local_df(spark, points, "x double, y double")


def compute_optimal_1d_costs(values: np.ndarray, k_max: int) -> list[float]:
    """Return the optimal k-means cost for each k. In 1D, clusters are contiguous segments of the sorted values."""
    prefix_sums, prefix_squares = (
        np.append(0, np.cumsum(np.sort(values) ** power)) for power in (1, 2)
    )
    min_costs, costs = np.append(0, np.full(len(values), np.inf)), []
    for _ in range(k_max):
        ends = range(1, len(values) + 1)
        segment_costs_by_end = (
            prefix_squares[end]
            - prefix_squares[:end]
            - (prefix_sums[end] - prefix_sums[:end]) ** 2 / np.arange(end, 0, -1)
            for end in ends
        )
        min_costs = np.append(
            0,
            [
                (min_costs[: len(segment_costs)] + segment_costs).min()
                for segment_costs in segment_costs_by_end
            ],
        )
        costs.append(min_costs[-1])
    return costs


def test_costs_are_near_optimal_with_skew_and_extreme_outliers(spark):
    rng = np.random.default_rng(1)
    values = np.concatenate(
        [rng.lognormal(3, 0.6, 6096), np.full(3000, 11.0), [4e3, 9e4]]
    )
    costs = clustering.compute_elbow_curve(
        create_points_df(spark, [(x, 5.0) for x in values]).repartition(4), ["x", "y"]
    ).collect()
    optimal_costs = compute_optimal_1d_costs(values, 8)
    assert [row[:2] for row in costs] == [(k, len(values)) for k in range(1, 9)]
    assert costs[0].cost == pytest.approx(optimal_costs[0], rel=1e-9)
    assert [row.cost for row in costs] == pytest.approx(optimal_costs, rel=0.1)


def test_cost_matches_brute_force_optimum(spark):
    points = np.random.default_rng(2).integers(0, 20, (8, 2)).astype(float)

    def compute_cost(labels: np.ndarray) -> float:
        return sum(
            points[labels == label].var(axis=0).sum() * (labels == label).sum()
            for label in set(labels)
        )

    optimal_cost = min(
        compute_cost(np.array(labels))
        for labels in product(range(3), repeat=len(points))
    )
    assert clustering.fit_kmeans(
        create_points_df(spark, points.tolist()), ["x", "y"], [3]
    )[3].cost == pytest.approx(optimal_cost)


def test_handles_few_or_no_valid_points(spark):
    invalid_points = [(None, 1.0), (float("nan"), 1.0), (1.0, float("inf"))]
    two_distinct_points_df = create_points_df(
        spark, [(0.1, 0.0), (0.1, 0.0), (0.1, 0.0), (0.1, 4.0), *invalid_points]
    )
    assert clustering.compute_elbow_curve(
        two_distinct_points_df, ["x", "y"], 1, 3
    ).collect() == [(1, 4, pytest.approx(12)), (2, 4, 0), (3, 4, 0)]
    assert all(
        row.centre == [row.x, row.y]
        for row in clustering.assign_clusters(
            two_distinct_points_df, ["x", "y"], 3
        ).collect()
    )
    assert clustering.compute_elbow_curve(
        create_points_df(spark, invalid_points), ["x", "y"], 1, 2
    ).collect() == [(1, 0, 0), (2, 0, 0)]
    assert clustering.assign_clusters(
        create_points_df(spark, invalid_points), ["x", "y"], 3
    ).isEmpty()


def test_products_are_assigned_to_nearest_centroid_and_centroids_are_cluster_means(
    spark, odd
):
    valid_sizes_sql = """
        SELECT product_id, [product_length_cm, product_height_cm] FROM products
        WHERE isfinite(product_length_cm) AND isfinite(product_height_cm)
    """
    sizes = dict(query_rows(odd, valid_sizes_sql))
    assignments = sorted(queries.kmeans_assign(spark, odd).collect())
    assert [row.product_id for row in assignments] == sorted(sizes)
    assert assignments == sorted(queries.kmeans_assign(spark, odd).collect())

    centroids = np.array(sorted({row[1:] for row in assignments}))[:, 1:]
    points = np.array([sizes[row.product_id] for row in assignments])
    clusters = np.array([row.cluster for row in assignments])
    assert (
        ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1) == clusters
    ).all()
    assert np.allclose(
        [points[clusters == cluster].mean(axis=0) for cluster in range(3)], centroids
    )


def test_finds_small_distant_cluster_in_large_multi_partition_input(spark):
    rng = np.random.default_rng(3)
    blobs = [
        rng.normal(centre, 1, (size, 2))
        for centre, size in [(0, 70_000), (30, 50_000), (5000, 5)]
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = clustering.fit_kmeans(
            create_points_df(spark, np.vstack(blobs).tolist()),
            ["x", "y"],
            [3],
            tolerance=1e-6,
        )[3]
    assert model.n_points == 120_005
    assert model.cost == pytest.approx(
        sum(blob.var(axis=0).sum() * len(blob) for blob in blobs)
    )
    assert np.allclose(
        sorted(model.centres.tolist()), [blob.mean(axis=0) for blob in blobs]
    )


def test_fit_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not converged"):
        clustering.fit_kmeans(
            create_points_df(spark, [(0.0, 0.0), (1.0, 0.0)]),
            ["x", "y"],
            [1],
            max_steps=1,
        )


def test_elbow_curve_starts_at_total_sum_of_squares_and_decreases(spark, odd):
    total_sum_of_squares_sql = """
        SELECT count(*), count(*) * (var_pop(product_length_cm) + var_pop(product_height_cm)) FROM products
        WHERE isfinite(product_length_cm) AND isfinite(product_height_cm)
    """
    costs = sorted(queries.kmeans_elbow(spark, odd).collect())
    assert [row.k for row in costs] == list(range(1, 9))
    assert costs[0][1:] == pytest.approx(query_rows(odd, total_sum_of_squares_sql)[0])
    assert all(
        current.cost < previous.cost for previous, current in zip(costs, costs[1:])
    )
