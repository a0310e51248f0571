"""Test the physical plan properties that determine whether the jobs scale to large and skewed data."""

import re
import threading
from hashlib import md5
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens import runtime
from marketlens.cli import get_query_registry
from marketlens.operators.joins import lookup_join
from marketlens.plans import queries, sql
from marketlens.sources.parquet_files import store_table
from marketlens.text import queries as text_queries
from marketlens.warehouse import remodel
from tests.support import (
    assert_matches_sql,
    get_sample_data_dir,
    settings,
    write_tables,
)

LARGE_CLUSTER_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.shuffle.partitions": 64,
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.maxMetadataStringLength": 2000,
}


def get_physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_lookup_join_spreads_skewed_key_across_partitions(spark):
    join_key = (
        F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 5000).alias("key")
    )
    facts_df = spark.range(0, 90_000, numPartitions=16).select(
        join_key, F.md5(F.col("id").cast("string")).alias("filler")
    )
    lookup_df = (
        spark.range(10_000)
        .groupBy((F.col("id") % 5000).alias("key"))
        .agg(F.count("*").alias("n"))
    )

    def get_max_partition_share(joined_df: DataFrame) -> float:
        partition_stats = (
            joined_df.groupBy(F.spark_partition_id())
            .agg(F.count("*"), F.max("filler"), F.max("n"))
            .collect()
        )
        assert sum(row[1] for row in partition_stats) == 90_000
        return max(row[1] for row in partition_stats) / 90_000

    with settings(spark, LARGE_CLUSTER_CONF):
        assert get_max_partition_share(facts_df.join(lookup_df, "key", "left")) > 1 / 3
        assert get_max_partition_share(lookup_join(facts_df, lookup_df, "key")) < 0.05


@pytest.mark.parametrize(
    "name",
    [
        "sales_lines",
        "status_share_by_year",
        "worst_sellers",
        "payments_analysis",
        "delivery_days_histogram",
        "encode_features",
        "stem_corpus",
        "build_vocabulary",
        "sentiment_by_lateness",
    ],
)
def test_plans_have_no_cross_joins_or_python_udfs(spark, name):
    plan = get_physical_plan(
        get_query_registry()[name](spark, get_sample_data_dir("sf0.001"))
    )
    assert not re.search("Cartesian|NestedLoop|Python|Pandas|InArrow", plan)


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample):
    with settings(spark, LARGE_CLUSTER_CONF):
        plan = get_physical_plan(queries.daily_revenue_in_month(spark, sample))
        plan += get_physical_plan(queries.city_revenue_by_year(spark, sample))
    assert "ReadSchema: struct<order_id:string,price:decimal(12,2)>" in plan
    for pushed_filter in (
        "EqualTo(order_status,delivered)",
        "LessThan(order_purchase_timestamp,2017-12",
        "In(customer_city",
    ):
        assert pushed_filter in plan


def test_revenue_growth_pushes_down_date_ranges_for_both_years(spark, sample):
    with settings(spark, LARGE_CLUSTER_CONF):
        plan = get_physical_plan(queries.revenue_growth(spark, sample))
    assert all(
        f"LessThan(order_purchase_timestamp,{year}-09" in plan for year in (2017, 2018)
    )


@pytest.mark.parametrize("name", ["extract_links", "decode_review_responses"])
def test_response_bodies_are_parsed_once_before_any_shuffle(spark, sample, name):
    plan = get_physical_plan(get_query_registry()[name](spark, sample))
    assert plan.count("ArrowEvalPython") == plan.count("Exchange") == 1
    assert (
        "Exchange" in plan.partition("ArrowEvalPython")[0]
        and "body#" not in plan.partition("ArrowEvalPython")[0]
    )


@pytest.mark.parametrize(
    "name",
    ["remove_stopwords", "ngram_counts", "top_ngrams_by_label", "external_term_matrix"],
)
def test_text_is_cleaned_once_per_source(spark, sample, name):
    n_sources = 2 if name == "top_ngrams_by_label" else 1
    assert (
        get_physical_plan(getattr(text_queries, name)(spark, sample)).count("https?://")
        == n_sources
    )


def capture_remodelling_dataframes(
    spark, folder: Path, monkeypatch, n_orders: int
) -> list[DataFrame]:
    """Run the remodelling job on two-item orders; return the seven DataFrames it writes and the lines it reads back."""

    def make_rows(n_rows: int, **cardinalities: int) -> list[dict]:
        return [
            {
                f"{entity}_id": md5(f"{entity}{i % n_ids}".encode()).hexdigest()
                for entity, n_ids in cardinalities.items()
            }
            for i in range(n_rows)
        ]

    def store_table_spy(df: DataFrame, path: str, **options) -> DataFrame:
        written_dfs.append(df)
        return store_table(df, path, **options)

    written_dfs = []
    monkeypatch.setattr(remodel, "store_table", store_table_spy)
    data_dir = write_tables(
        folder,
        market_orders=make_rows(n_orders, order=n_orders, customer=n_orders),
        customers=make_rows(n_orders, customer=n_orders, customer_unique=n_orders),
        order_items=make_rows(2 * n_orders, order=n_orders, product=701, seller=101),
        products=make_rows(701, product=701),
        sellers=make_rows(101, seller=101),
    )
    lines_df = get_query_registry()["warehouse_remodel"](spark, data_dir)
    return [*written_dfs, lines_df]


def test_remodelling_avoids_unnecessary_shuffles_of_id_columns(
    spark, tmp_path, monkeypatch
):
    def sum_shuffle_bytes(node) -> int:
        node_bytes = (
            node.metrics().apply("shuffleBytesWritten").value()
            if node.nodeName() == "Exchange"
            else 0
        )
        return node_bytes + sum(
            sum_shuffle_bytes(node.children().apply(i))
            for i in range(node.children().size())
        )

    with settings(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.adaptive.enabled": "false",
        },
    ):
        dfs = capture_remodelling_dataframes(spark, tmp_path, monkeypatch, 3000)
        runtime.parallel_map(spark, lambda df: df.collect(), dfs)
    assert (
        sum(sum_shuffle_bytes(df._jdf.queryExecution().executedPlan()) for df in dfs)
        / 3000
        < 1750
    )


def test_remodelling_broadcasts_only_seller_ids(spark, tmp_path, monkeypatch, capsys):
    for df in capture_remodelling_dataframes(spark, tmp_path, monkeypatch, 10):
        df.explain("formatted")
    broadcast_inputs = re.findall(
        r"\) BroadcastExchange\nInput (.*)", capsys.readouterr().out
    )
    assert set(re.findall(r"(\w+_id)#", " ".join(broadcast_inputs))) == {"seller_id"}


def test_results_are_correct_after_shuffle_output_loss(spark, sample):
    """Simulate executor loss by unregistering the executor's shuffle outputs, as Spark does when it loses one."""
    spark_env = spark.sparkContext._jsc.sc().env()
    finished = threading.Event()

    def remove_shuffle_outputs() -> None:
        # Spark aborts a stage after four consecutive failures.
        for _ in range(3):
            if not finished.wait(0.4):
                spark_env.mapOutputTracker().removeOutputsOnExecutor(
                    spark_env.executorId()
                )

    fault_injector = threading.Thread(target=remove_shuffle_outputs)
    with settings(spark, LARGE_CLUSTER_CONF):
        fault_injector.start()
        try:
            assert_matches_sql(
                queries.purchase_sequence(spark, sample), sample, sql.PURCHASE_SEQUENCE
            )
        finally:
            finished.set()
            fault_injector.join()


def test_scratch_path_is_under_configured_checkpoint_dir(spark):
    assert runtime.new_scratch_path(spark, "x").startswith(
        spark.conf.get("spark.checkpoint.dir")
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir(master):
    stub_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_dir(stub_session)
