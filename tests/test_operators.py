"""Test the generic operators against brute-force references on small tables with a hot key, ties, nulls and NaN."""

import random
from collections import Counter, defaultdict

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators import (
    columns,
    correlation,
    distributions,
    duplicates,
    encoding,
    frequencies,
    quantiles,
    ranking,
    sampling,
)
from marketlens.operators.chains import find_reachable_nodes
from marketlens.operators.joins import union_all
from marketlens.runtime import parallel_map, create_local_df
from tests.support import assert_same_rows, settings

NAN = float("nan")


@pytest.fixture
def many_slices(spark):
    """Disable AQE partition coalescing so that groups span several partitions, as they would in a large table."""
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield


@pytest.fixture(scope="module")
def groups() -> dict[str, list[float]]:
    rng = random.Random(1)
    return {
        "hot": [round(rng.lognormvariate(2, 1), 1) for _ in range(700)],
        "signed": [float(rng.randint(-9, 9)) for _ in range(64)] + [500.0],
        "flat": [3.0] * 5,
        "single": [7.5],
    }


@pytest.fixture(scope="module")
def values(spark, groups):
    rows = [
        (key, value) for key, group_values in groups.items() for value in group_values
    ]
    return create_local_df(
        spark, [*rows, ("hot", None), ("hot", NAN), (None, 1.0)], "key string, v double"
    )


def test_running_totals_span_partitions(spark, many_slices):
    rng = random.Random(2)
    rows = [
        (
            rng.choice(["hot", "hot", "hot", None, f"k{position}"]),
            position,
            rng.randint(-3, 9),
        )
        for position in range(400)
    ]
    running_totals, expected = Counter(), []
    for key, position, amount in reversed(rows):
        running_totals[key] += amount
        expected.append((key, position, amount, running_totals[key]))
    df = create_local_df(spark, rows, "key string, at int, amount int")
    totals_df = ranking.with_running_totals(df, ["key"], [F.desc("at")], ["amount"])
    assert_same_rows(totals_df, [(*row, running_totals[row[0]]) for row in expected])
    assert (
        totals_df.where("key = 'hot'").select(F.spark_partition_id()).distinct().count()
        > 3
    )


def test_shuffled_row_numbers_are_dense_and_independent_of_partitioning(spark):
    def get_row_numbers(n_partitions: int) -> dict[int, int]:
        with settings(spark, {"spark.sql.shuffle.partitions": n_partitions}):
            df = spark.range(500).repartition(n_partitions)
            return dict(
                ranking.with_shuffled_running_total(
                    df, ["id"], F.lit(1), "no", 5, F.col("id") % 2
                ).collect()
            )

    row_numbers = get_row_numbers(3)
    assert row_numbers == get_row_numbers(11)
    assert sorted(row_numbers.values()) == list(range(1, 501))
    assert {number for key, number in row_numbers.items() if key % 2 == 0} == set(
        range(1, 251)
    )


def test_box_stats(values, groups, many_slices):
    expected = []
    for key, group_values in groups.items():
        q1, median, q3 = np.quantile(group_values, [0.25, 0.5, 0.75]).tolist()
        inliers = [
            value
            for value in group_values
            if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
        ]
        expected.append(
            (
                key,
                len(group_values),
                q1,
                median,
                q3,
                min(inliers),
                max(inliers),
                len(group_values) - len(inliers),
            )
        )
    assert_same_rows(quantiles.box_stats(values, ["key"], "v"), expected)


def test_letter_values(values, groups, many_slices):
    expected = [
        (
            key,
            depth,
            len(group_values),
            *np.quantile(
                group_values, [0.5 ** (depth + 1), 1 - 0.5 ** (depth + 1)]
            ).tolist(),
        )
        for key, group_values in groups.items()
        for depth in range(max(1, int(np.log2(len(group_values))) - 3) + 1)
    ]
    assert_same_rows(quantiles.letter_values(values, ["key"], "v"), expected)


def test_approx_quartiles_are_within_rank_error_tolerance(spark):
    n = 200_003
    shuffled_df = spark.range(0, n, numPartitions=7).select(
        F.lit("k").alias("key"), (F.col("id") * 7919 % n).alias("v")
    )
    row = quantiles.approx_quartiles(shuffled_df, ["key"], "v").first()
    assert (row.n_values, row.min_v, row.max_v) == (n, 0, n - 1)
    assert [row.q1, row["median"], row.q3] == pytest.approx(
        [n / 4, n / 2, 3 * n / 4], abs=0.0005 * n + 1
    )


def test_only_last_histogram_bin_includes_upper_edge(spark):
    rows = [("a", value) for value in (0.1, 0.2, 0.3, 0.3, 0.4)] + [("flat", 2.0)] * 2
    bins_df = distributions.histogram(
        create_local_df(spark, rows, "key string, v double"), ["key"], "v", 0.1
    )
    assert_same_rows(
        bins_df,
        [("a", 0, 0.1, 1), ("a", 1, 0.2, 1), ("a", 2, 0.3, 3), ("flat", 0, 2.0, 2)],
    )


@pytest.mark.parametrize("span", [None, (0, 1)])
def test_kernel_density(values, groups, span):
    expected = []
    for key in ("hot", "signed"):
        group_values = np.array(groups[key])
        bandwidth = group_values.std(ddof=1) * len(group_values) ** -0.2
        for point_no, x in enumerate(
            np.linspace(
                *(
                    span
                    or (
                        group_values.min() - 3 * bandwidth,
                        group_values.max() + 3 * bandwidth,
                    )
                ),
                30,
            )
        ):
            density = np.exp(-0.5 * ((x - group_values) / bandwidth) ** 2).mean() / (
                bandwidth * np.sqrt(2 * np.pi)
            )
            expected.append((key, point_no, float(x), float(density)))
    assert_same_rows(
        distributions.kernel_density(values, ["key"], "v", 30, span), expected
    )


def test_distributions_support_empty_grouping_keys(values):
    hot_key_df = values.where("key = 'hot'")
    for summarize in (
        distributions.kernel_density,
        quantiles.box_stats,
        quantiles.letter_values,
    ):
        assert_same_rows(
            summarize(hot_key_df, [], "v"),
            summarize(hot_key_df, ["key"], "v").drop("key"),
        )


def test_deduplication(spark):
    df = create_local_df(
        spark, [("a", None), ("a", None), ("b", 2), ("b", 1)], "key string, v int"
    )
    assert_same_rows(duplicates.drop_all_duplicates(df), [("b", 1), ("b", 2)])
    assert_same_rows(
        duplicates.deduplicate_by_key(df, ["key"], ["v"]), [("a", None), ("b", 1)]
    )


def test_sample_is_deterministic_subset_of_exact_size(spark):
    rows = (
        [("copy", 0)] * 30
        + [(None, 1), ("x", None), (None, None)]
        + [("row", number) for number in range(57)]
    )
    df = create_local_df(spark, rows, "kind string, number int")
    sample = [tuple(row) for row in sampling.sample_rows(df, 40).collect()]
    assert len(sample) == 40 and Counter(sample) <= Counter(rows)
    assert_same_rows(
        sampling.sample_rows(
            create_local_df(spark, rows[::-1], df.schema).repartition(5), 40
        ),
        sample,
    )
    assert_same_rows(sampling.sample_rows(df, 1000), rows)
    counts_by_kind = Counter(
        row.kind for row in sampling.sample_rows(df, 4, ["kind"]).collect()
    )
    assert counts_by_kind == {"copy": 4, "row": 4, None: 2, "x": 1}


def test_duplicate_rows_are_sampled_without_bias(spark):
    df = spark.range(9000).select(F.greatest("id", F.lit(2999)).alias("v"))
    samples = parallel_map(
        spark, lambda seed: sampling.sample_rows(df, 600, seed=seed).collect(), range(6)
    )
    duplicate_counts = [sample.count((2999,)) for sample in samples]
    assert len(set(duplicate_counts)) > 1
    assert np.mean(duplicate_counts) == pytest.approx(200, abs=18)


def test_sampling_with_replacement_is_uniform(spark, many_slices):
    rows = [("big", number) for number in range(10)] + [("tiny", 5)]
    df = create_local_df(spark, rows, "key string, v int")
    sampled_rows = sampling.sample_with_replacement(df, ["key"], ["v"], 2000).collect()
    counts = Counter((row.key, row.v, row.n_rows) for row in sampled_rows)
    assert counts.pop(("tiny", 5, 1)) == 2000
    assert counts.keys() == {("big", number, 10) for number in range(10)}
    assert all(145 < count < 255 for count in counts.values())


def test_reachability_handles_long_paths_merges_and_cycles(spark):
    rng = random.Random(3)
    successors = {node: node + 1 for node in range(150)} | {150: 20, 200: 200}
    successors |= {node: rng.randrange(300, 360) for node in range(300, 350)} | {
        400: 140
    }
    start_nodes = [
        ("long", 0),
        ("self", 200),
        ("merging", 400),
        ("alone", 999),
        ("two", 0),
        ("two", 100),
    ]
    start_nodes += [(f"r{node}", node) for node in range(300, 320)]
    min_steps = defaultdict(lambda: 10**9)
    for key, node in start_nodes:
        for steps in range(400):
            min_steps[key, node] = min(min_steps[key, node], steps)
            node = successors.get(node, node)
    reachable_df = find_reachable_nodes(
        create_local_df(spark, start_nodes, "key string, node int"),
        create_local_df(spark, successors.items(), "node int, next_node int"),
        ["key"],
    )
    assert_same_rows(
        reachable_df,
        [(*key_and_node, steps) for key_and_node, steps in min_steps.items()],
    )


def test_correlation_matrix_uses_pairwise_complete_rows(spark):
    rng = np.random.default_rng(4)
    pdf = pd.DataFrame({"a": rng.normal(size=300), "constant": 0.1, "missing": NAN})
    pdf["far.from.zero"] = 1e4 + pdf.a + rng.normal(size=300)
    pdf["gappy"] = (rng.normal(size=300) - pdf.a).where(pdf.a > 0)
    df = create_local_df(
        spark, pdf.values.tolist(), ", ".join(f"`{name}` double" for name in pdf)
    ).repartition(5)
    expected = pdf.corr()
    expected.loc["constant"] = expected["constant"] = NAN
    expected_rows = [
        (a, b, None if np.isnan(r) else float(r))
        for a in pdf
        for b, r in expected[a].items()
    ]
    assert_same_rows(correlation.correlation_matrix(df, df.columns), expected_rows)


def test_approx_frequent_values_finds_heavy_hitters_in_high_cardinality_column(
    spark, many_slices
):
    key = F.col("id")
    value = (
        F.when(key % 3 == 0, -1)
        .when(key % 999 == 1, -2)
        .when(key % 2400 == 2, -3)
        .otherwise(key)
        .cast("string")
    )
    frequent_df = frequencies.approx_frequent_values(
        spark.range(0, 600_000, numPartitions=6).select(value.alias("v")), "v", 0.001
    )
    rows = frequent_df.collect()
    assert {row.n_total for row in rows} == {600_000}
    assert {row.v: row.approx_count for row in rows} == pytest.approx(
        {"-1": 200_000, "-2": 601}, abs=150
    )


def test_top_values_can_drop_rarest_values(spark):
    df = create_local_df(
        spark,
        [(value,) for value in [*"aaabbc", None, None, None, None]],
        "letter string",
    )
    top_df = frequencies.top_values(
        columns.melt(df, ["letter"], "string"), drop_rarest=1
    )
    assert_same_rows(
        top_df, [("letter", "a", 1, 3, 30.0, 60.0), ("letter", "b", 2, 2, 20.0, 40.0)]
    )


def test_one_hot_encoding_applies_fitted_levels_to_new_data(spark):
    schema = "id int, size double, colour string"
    levels = encoding.fit_category_levels(
        create_local_df(spark, [(1, 0.0, "red"), (2, 0.0, "Blue")], schema), ["colour"]
    )
    new_df = create_local_df(
        spark, [(1, 2.5, "red"), (2, 0.0, None), (3, 1.0, "unseen")], schema
    )
    encoded_df = encoding.one_hot_encode(new_df, levels)
    assert encoded_df.columns == [
        "id",
        "size",
        "colour_Blue",
        "colour_red",
        "colour_nan",
    ]
    assert_same_rows(
        encoded_df, [(1, 2.5, 0, 1, 0), (2, 0.0, 0, 0, 1), (3, 1.0, 0, 0, 0)]
    )
    sparse_df = encoding.build_sparse_features(
        new_df, ["id"], ["size"], ["colour"], levels
    )
    size_rows = [(1, 0, "size", 2.5), (2, 0, "size", 0.0), (3, 0, "size", 1.0)]
    assert_same_rows(
        sparse_df, [*size_rows, (1, 2, "colour_red", 1.0), (2, 3, "colour_nan", 1.0)]
    )


def test_fill_missing_handles_numeric_and_string_columns(spark):
    df = create_local_df(spark, [(None, NAN, None)], "n int, x double, text string")
    assert_same_rows(columns.fill_missing(df, 0), [(0, 0.0, "0")])
    assert (columns.get_numeric_columns(df), columns.get_categorical_columns(df)) == (
        ["n", "x"],
        ["text"],
    )


def test_union_matches_columns_by_name(spark):
    wide_df = create_local_df(spark, [(1, "a")], "n int, text string")
    narrow_df = create_local_df(spark, [("b",)], "text string")
    assert_same_rows(union_all([wide_df, narrow_df]), [(1, "a"), (None, "b")])
