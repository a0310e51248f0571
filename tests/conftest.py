import datetime
import random
from decimal import Decimal

import pyarrow.parquet as pq
import pytest
from pyspark.sql import SparkSession

from marketlens.sources.schemas import TABLE_SPECS
from tests.support import EDGE_CASE_STRINGS, get_sample_data_dir, write_tables

NON_NULL_COLUMNS = {
    "market_orders": ["order_id", "customer_id", "order_purchase_timestamp"],
    "order_items": ["order_id", "order_item_id", "product_id", "seller_id", "price"],
    "customers": ["customer_id", "customer_unique_id"],
    "sellers": ["seller_id"],
    "products": ["product_id"],
    "payments": ["order_id", "payment_sequential", "payment_value"],
    "order_reviews": ["review_id", "order_id", "review_answer_timestamp"],
    "geolocation": [],
    "external_reviews": ["category", "row_index", "score"],
    "fetched_pages": ["fetch_id", "url", "fetched_at", "start_category"],
}
HOT_KEYS = {
    "market_orders": ["customer_id"],
    "order_items": ["order_id", "product_id", "seller_id"],
    "payments": ["order_id"],
    "order_reviews": ["order_id"],
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a SparkSession without the CLI's configuration, since the library must not depend on it."""
    scratch_dir = tmp_path_factory.mktemp("spark")
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.ui.enabled": "false",
        "spark.ui.showConsoleProgress": "false",
        "spark.python.sql.dataFrameDebugging.enabled": "false",
        "spark.driver.extraJavaOptions": f"-Dderby.stream.error.file={scratch_dir}/derby.log",
        "spark.checkpoint.dir": str(scratch_dir / "shared"),
        # Use a time zone with daylight saving time to expose unintended shifts of local timestamps.
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    }
    session = (
        SparkSession.builder.master("local[*]").config(map=spark_conf).getOrCreate()
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def sample() -> str:
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Write the smallest sample with injected hot keys, nulls, duplicate rows, NaNs and edge-case strings."""
    rng = random.Random(7)
    tables = {
        name: pq.read_table(
            f"{get_sample_data_dir('sf0.001')}/{name}.parquet"
        ).to_pylist()
        for name in TABLE_SPECS
    }
    tables["customers"] = list(
        {row["customer_id"]: row for row in tables["customers"]}.values()
    )

    for name, columns in HOT_KEYS.items():
        for column in columns:
            hot_key = rng.choice(tables[name])[column]
            for row in rng.sample(tables[name], len(tables[name]) // 3):
                row[column] = hot_key
    for name, non_null_columns in NON_NULL_COLUMNS.items():
        for row in tables[name]:
            row.update(
                {
                    column: None
                    for column in row
                    if column not in non_null_columns and rng.random() < 0.05
                }
            )
    for name, column in [
        ("order_reviews", "review_comment_message"),
        ("order_reviews", "review_comment_title"),
        ("external_reviews", "comment"),
        ("customers", "customer_city"),
        ("market_orders", "order_status"),
    ]:
        for row, text in zip(
            rng.sample(tables[name], len(EDGE_CASE_STRINGS)), EDGE_CASE_STRINGS
        ):
            row[column] = text
    for row in tables["products"][:3]:
        row.update(product_weight_g=float("nan"), product_length_cm=float("nan"))
    tables["order_items"][0]["price"] = Decimal("-5.00")
    # This local time does not exist in the session's time zone (DST gap).
    tables["market_orders"][0]["order_purchase_timestamp"] = datetime.datetime(
        2017, 10, 15, 0, 30, 0, 123456
    )
    for name in (
        "order_items",
        "customers",
        "payments",
        "order_reviews",
        "geolocation",
    ):
        tables[name] += rng.choices(tables[name], k=40)
    return write_tables(tmp_path_factory.mktemp("odd"), **tables)
