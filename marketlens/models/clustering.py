"""K-means over numeric columns, using only the rows where all of them are finite.

Duplicate points are first aggregated into weights. Greedy k-means++ initialization (Arthur and Vassilvitskii, SODA
2007) and Lloyd's iterations then scan all weighted points, with each pass shared by every k and every restart. Only
centres and their aggregates are collected to the driver. MLlib's `KMeans` is not used because its initialization
ignores weights, depends on the partitioning and does not accept initial centres; on product sizes its final cost is
often 50% above the minimum.
"""

import json
import sys
from collections import defaultdict
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED, seeded_hash
from marketlens.functions.numbers import is_finite
from marketlens.runtime import materialize, create_local_df

N_STARTS = 12
N_CANDIDATES = 4

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class KMeansResult(NamedTuple):
    """Cluster centres (one per row), the point count, and the sum of squared distances to the nearest centre."""

    centres: np.ndarray
    n_points: int
    cost: float


def fit_kmeans(
    df: DataFrame,
    columns: Sequence[str],
    k_values: Sequence[int],
    tolerance: float = 1e-9,
    seed: int = DEFAULT_SEED,
    max_steps: int = 1000,
) -> dict[int, KMeansResult]:
    """Fit k-means for each k and return the lowest-cost result of `N_STARTS` restarts.

    A run converges once updating its centres would reduce its cost by a fraction of at most `tolerance`. Raises
    RuntimeError if any run has not converged after `max_steps` iterations.
    """
    point = F.array(*[F.col(name).cast("double") for name in columns]).alias("point")
    weighted_points = (
        _filter_finite(df, columns).groupBy(point).agg(F.count("*").alias("weight"))
    )
    points = materialize(weighted_points.withColumn("hash", seeded_hash(seed, "point")))
    inits = _init_centres(points, len(columns), max(k_values), seed)
    if not len(inits[0]):
        return {k: KMeansResult(inits[0], 0, 0.0) for k in k_values}
    # The first k centres of a k-means++ sequence are a valid initialization for k clusters.
    results = iter(
        _run_lloyd_iterations(
            points, [init[:k] for k in k_values for init in inits], tolerance, max_steps
        )
    )
    return {
        k: min((next(results) for _ in inits), key=lambda result: result.cost)
        for k in k_values
    }


def compute_elbow_curve(
    df: DataFrame, columns: Sequence[str], k_min: int = 1, k_max: int = 8
) -> DataFrame:
    """Return the k-means cost for each k from `k_min` to `k_max` inclusive.

    Costs are reported as a running minimum, since a larger k can always reuse the centres of a smaller one.
    """
    results = fit_kmeans(df, columns, range(k_min, k_max + 1), tolerance=1e-4)
    rows = [
        (
            k,
            results[k].n_points,
            min(results[other_k].cost for other_k in range(k_min, k + 1)),
        )
        for k in results
    ]
    return create_local_df(df.sparkSession, rows, "k int, n_points bigint, cost double")


def assign_clusters(df: DataFrame, columns: Sequence[str], k: int) -> DataFrame:
    """Fit up to `k` clusters, and add each row's `cluster` and that cluster's `centre` as an array."""
    result = fit_kmeans(df, columns, [k])[k]
    centres = F.from_json(
        F.lit(json.dumps(result.centres.tolist())), "array<array<double>>"
    )

    def compute_distance(centre: Column, cluster: Column) -> Column:
        distance = sum(
            (F.col(name) - centre[dim]) ** 2 for dim, name in enumerate(columns)
        )
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    assigned = _filter_finite(df, columns).withColumn(
        "cluster", F.array_min(F.transform(centres, compute_distance)).cluster
    )
    return assigned.withColumn("centre", centres[F.col("cluster")])


def _filter_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    return df.where(reduce(and_, [is_finite(F.col(name)) for name in columns]))


def _init_centres(
    points: DataFrame, n_dims: int, k: int, seed: int
) -> list[np.ndarray]:
    """Choose up to `k` initial centres per restart with greedy k-means++.

    Each step samples a few candidates in proportion to their current cost and keeps the one that minimizes total cost.
    """
    rng = np.random.default_rng(seed)
    inits = [np.empty((0, n_dims))] * N_STARTS
    trials = list(enumerate(inits))
    while trials:
        costs, candidates = _compute_costs_and_sample(
            points, [centres for _, centres in trials], rng
        )
        best_trials = {
            trials[trial][0]: trial
            for trial in sorted(costs, key=lambda i: (-costs[i], i))
        }
        for run, trial in best_trials.items():
            inits[run] = trials[trial][1]
        active_runs = [run for run in sorted(best_trials) if len(inits[run]) < k]
        trials = [
            (run, np.vstack([inits[run], point]))
            for run in active_runs
            for point in candidates[best_trials[run]]
        ]
    return inits


def _compute_costs_and_sample(
    points: DataFrame, centre_sets: Sequence[np.ndarray], rng: np.random.Generator
) -> tuple[dict[int, float], dict[int, list]]:
    """Return the cost of each set of centres, and candidate points sampled in proportion to their share of that cost.

    Uses weighted sampling with exponential keys: each point's hash determines an exponential variate whose rate is
    the point's cost, and the point with the smallest variate (the largest reciprocal, `speed`) is selected.
    """
    multipliers = (
        rng.integers(0, 2**64, (len(centre_sets), N_CANDIDATES), np.uint64) | 1
    )

    def sample_batch(
        coordinates: np.ndarray, weights: np.ndarray, hashes: np.ndarray
    ) -> Iterator[tuple]:
        for trial, centres in enumerate(centre_sets):
            costs = weights * (
                _squared_distances(coordinates, centres).min(axis=0)
                if len(centres)
                else 1.0
            )
            for draw, multiplier in enumerate(multipliers[trial]):
                priorities = costs / -np.log(
                    ((hashes * multiplier >> 12) + 0.5) / 2**52
                )
                yield trial, draw, costs.sum(), priorities.max(), coordinates[
                    :, priorities.argmax()
                ].tolist()

    batch_samples = _map_point_batches(
        points,
        sample_batch,
        "option long, draw long, cost double, speed double, point array<double>",
    )
    totals = batch_samples.groupBy("option", "draw").agg(
        F.sum("cost"), F.max(F.struct("speed", "point"))
    )
    costs, candidates = {}, defaultdict(list)
    for trial, _, cost, sample in sorted(totals.collect()):
        costs[trial] = cost
        if sample.speed > 0:
            candidates[trial].append(sample.point)
    return costs, candidates


def _run_lloyd_iterations(
    points: DataFrame, inits: Sequence[np.ndarray], tolerance: float, max_steps: int
) -> list[KMeansResult]:
    """Run Lloyd's algorithm to convergence from each initialization, with at least one update unless the cost is 0."""
    active, converged = dict(enumerate(inits)), {}
    for step in range(max_steps):
        for run, (weights, costs, *sums) in _aggregate_clusters(points, active).items():
            centres = active.pop(run)
            means = np.divide(sums, weights, out=centres.T.copy(), where=weights > 0).T
            cost_reduction = weights @ np.sum((means - centres) ** 2, axis=1)
            if costs.sum() == 0 or (
                step > 0 and cost_reduction <= tolerance * costs.sum()
            ):
                converged[run] = KMeansResult(
                    centres, int(weights.sum()), float(costs.sum())
                )
            else:
                active[run] = means
        if not active:
            return [converged[run] for run in range(len(inits))]
    raise RuntimeError(f"k-means has not converged after {max_steps} steps")


def _aggregate_clusters(
    points: DataFrame, centres_by_run: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    """Return a matrix per run with one column per cluster: its weight, cost and weighted sum in each dimension."""

    def aggregate_batch(
        coordinates: np.ndarray, weights: np.ndarray, _: np.ndarray
    ) -> Iterator[tuple]:
        weighted_coords = weights * coordinates
        for run, centres in centres_by_run.items():
            distances = _squared_distances(coordinates, centres)
            nearest, point_stats = distances.argmin(axis=0), [
                weights,
                weights * distances.min(axis=0),
                *weighted_coords,
            ]
            sums = [
                np.bincount(nearest, stat, len(centres)).tolist()
                for stat in point_stats
            ]
            yield from (
                (run, cluster, *cluster_sums)
                for cluster, cluster_sums in enumerate(zip(*sums))
            )

    stat_columns = [
        "weight",
        "cost",
        *[f"axis_{dim}" for dim in range(next(iter(centres_by_run.values())).shape[1])],
    ]
    schema = ", ".join(
        ["run long, cluster long", *[f"{name} double" for name in stat_columns]]
    )
    stats_by_run = defaultdict(list)
    for row in sorted(
        _map_point_batches(points, aggregate_batch, schema)
        .groupBy("run", "cluster")
        .sum(*stat_columns)
        .collect()
    ):
        stats_by_run[row.run].append(row[2:])
    return {run: np.array(sums).T for run, sums in stats_by_run.items()}


def _map_point_batches(
    points: DataFrame, func: Callable[..., Iterator[tuple]], schema: str
) -> DataFrame:
    """Apply `func` to each batch's coordinates (one row per dimension), weights and hashes, and return its rows."""
    names = [field.split()[0] for field in schema.split(", ")]

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            coordinates = (
                batch["point"].flatten().to_numpy().reshape(len(batch), -1).T.copy()
            )
            weights = batch["weight"].to_numpy().astype(float)
            hashes = batch["hash"].to_numpy().view(np.uint64)
            yield pa.record_batch(
                list(map(pa.array, zip(*func(coordinates, weights, hashes)))), names
            )

    return points.mapInArrow(process_partition, schema)


def _squared_distances(coordinates: np.ndarray, centres: np.ndarray) -> np.ndarray:
    """Return squared Euclidean distances, with one row per centre and one column per point."""
    return sum(
        np.subtract.outer(centre_coords, point_coords) ** 2
        for centre_coords, point_coords in zip(centres.T, coordinates)
    )
