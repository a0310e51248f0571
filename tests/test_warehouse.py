import datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from marketlens.plans.queries import monthly_revenue
from marketlens.runtime import parallel_map
from marketlens.sources.csv_files import write_csv
from marketlens.sources.schemas import COMMERCE_TABLES, ENRICHED_ORDERS
from marketlens.sources.tables import Tables
from marketlens.warehouse import load, queries, sql
from marketlens.warehouse.constraints import PrimaryKeyError
from marketlens.warehouse.load import Warehouse
from marketlens.warehouse.orders import upsert_orders, open_orders_table
from tests.support import assert_matches_sql, assert_same_rows, query_rows, write_tables

BASE_TIMESTAMP = datetime.datetime(2018, 3, 1, 12)
PAYMENT = {
    "order_id": "a",
    "payment_sequential": 1,
    "payment_type": "",
    "payment_installments": 1,
    "payment_value": Decimal(5),
}


def make_order(order_id: str, status: str | None = "delivered", **overrides) -> dict:
    dates = {
        "order_purchase_timestamp": BASE_TIMESTAMP,
        "order_estimated_delivery_date": BASE_TIMESTAMP,
    }
    return {
        "order_id": order_id,
        "customer_id": "c",
        "order_status": status,
        **dates,
        **overrides,
    }


def create_tables(spark, folder: Path, **rows_by_table) -> Tables:
    return Tables.from_parquet(spark, write_tables(folder, **rows_by_table))


def test_csv_load_is_lossless_and_idempotent(spark, odd, tmp_path):
    source_tables = Tables.from_parquet(spark, odd)
    parallel_map(
        spark,
        lambda spec: write_csv(
            source_tables[spec.name], f"{tmp_path}/raw/{spec.name}.csv"
        ),
        COMMERCE_TABLES,
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.create_tables()
    summary = warehouse.load(
        Tables.from_csv(spark, f"{tmp_path}/raw"), "monday"
    ).collect()

    for row in summary:
        assert (
            row.rows_read
            == row.rows_loaded + row.rows_rejected
            == source_tables[row.table_name].count()
        )
    assert (
        warehouse.load(Tables.from_csv(spark, f"{tmp_path}/raw"), "monday").collect()
        == summary
    )
    for name in ("order_reviews", "products", "geolocation"):
        assert_same_rows(
            warehouse.table(name).union(
                warehouse.rejected(name).drop("rejection_reasons")
            ),
            source_tables[name],
        )
    assert warehouse.table("market_orders").columns == ENRICHED_ORDERS.columns
    assert not monthly_revenue(spark, warehouse.folder).isEmpty()

    warehouse.create_tables()
    assert (
        warehouse.table("payments").isEmpty()
        and warehouse.rejected("payments").isEmpty()
    )


def test_load_records_rejection_reasons_and_enforces_primary_key_across_loads(
    spark, tmp_path
):
    orders = [
        make_order("a", None),
        make_order("b", "\U0001f621" * 15),
        make_order("c", "x" * 16, order_estimated_delivery_date=None),
    ]
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    warehouse.load(create_tables(spark, tmp_path / "one", market_orders=orders), "one")
    assert_same_rows(
        warehouse.rejected("market_orders").select("order_id", "rejection_reasons"),
        [("c", "order_status: length; order_estimated_delivery_date: required")],
    )

    with pytest.raises(PrimaryKeyError, match="'a'"):
        warehouse.load(
            create_tables(
                spark,
                tmp_path / "two",
                market_orders=[make_order("a"), make_order("c")],
            ),
            "two",
        )
    warehouse.load(
        create_tables(spark, tmp_path / "mended", market_orders=[make_order("c")]),
        "two",
    )
    stored_df = warehouse.table("market_orders").select(
        "order_id", "order_status", "purchase_time"
    )
    expected_statuses = {"a": "created", "b": "\U0001f621" * 15, "c": "delivered"}
    assert_same_rows(
        stored_df, [(*entry, "Afternoon") for entry in expected_statuses.items()]
    )


def test_purchase_year_filter_prunes_order_partitions(spark, tmp_path):
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    for load_id in ("one", "two", "three"):
        orders = [
            make_order(f"{load_id}-new"),
            make_order(
                f"{load_id}-old",
                order_purchase_timestamp=BASE_TIMESTAMP.replace(year=2017),
            ),
        ]
        warehouse.load(
            create_tables(spark, tmp_path / load_id, market_orders=orders), load_id
        )
    orders_2017_df = (
        warehouse.table("market_orders")
        .where("purchase_year = 2017")
        .select("order_id")
    )
    assert_same_rows(orders_2017_df, [("one-old",), ("two-old",), ("three-old",)])
    scan = orders_2017_df._jdf.queryExecution().executedPlan().collectLeaves().head()
    assert scan.metrics().apply("numFiles").value() == 3


def test_interrupted_load_resumes_without_duplicates(spark, tmp_path, monkeypatch):
    raw_tables = create_tables(
        spark,
        tmp_path / "raw",
        market_orders=[make_order("a"), make_order("b")],
        products=[{"product_id": "p"}],
    )
    warehouse = Warehouse(spark, f"{tmp_path}/warehouse")
    original_write_table = load.write_table

    def interrupt_orders_write(df, path, partition_by=()):
        if "warehouse/market_orders" in path:
            partial_writer = df.limit(1).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
            )
            partial_writer.partitionBy(*partition_by).parquet(path)
            raise InterruptedError
        original_write_table(df, path, partition_by)

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(load, "write_table", interrupt_orders_write)
        warehouse.load(raw_tables, "one")
    warehouse.load(raw_tables, "one")
    assert_same_rows(
        warehouse.table("market_orders").select("order_id"), [("a",), ("b",)]
    )
    assert warehouse.table("products").count() == 1


def test_load_writes_valid_rows_once_without_sorting(spark, tmp_path):
    raw_tables = create_tables(spark, tmp_path / "raw", payments=[PAYMENT, PAYMENT, {}])
    status_store = spark._jsparkSession.sharedState().statusStore()
    listener_bus = spark.sparkContext._jsc.sc().listenerBus()
    raw_tables.payments.count()
    listener_bus.waitUntilEmpty()
    baseline_execution_id = status_store.executionsList().last().executionId()
    Warehouse(spark, f"{tmp_path}/warehouse").load(raw_tables, "one")
    listener_bus.waitUntilEmpty()
    execution_ids = range(
        baseline_execution_id + 1,
        status_store.executionsList().last().executionId() + 1,
    )
    plans = [
        status_store.execution(execution_id).get().physicalPlanDescription()
        for execution_id in execution_ids
    ]

    [staging_plan, rejects_plan] = [plan for plan in plans if "payment_value" in plan]
    assert (
        "Sort" not in staging_plan
        and "PartitionFilters: [isnotnull(is_rejected" in rejects_plan
    )
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters") == "0"


def test_reload_without_success_marker_is_idempotent_for_null_and_duplicate_rows(
    spark, tmp_path
):
    raw_tables = create_tables(
        spark,
        tmp_path / "raw",
        payments=[PAYMENT, {**PAYMENT, "order_id": None}] * 2,
        sellers=[{}, {}],
    )
    folder = tmp_path / "warehouse"
    warehouse = Warehouse(spark, str(folder))
    partition_dir = folder / "payments.parquet/load_id=one"
    for _ in range(2):
        summary_df = warehouse.load(raw_tables, "one").where("rows_read > 0")
        assert_same_rows(summary_df, [("payments", 4, 2, 2), ("sellers", 2, 0, 2)])
        assert [
            row.asDict() for row in spark.read.parquet(str(partition_dir)).collect()
        ] == [PAYMENT] * 2
        assert_same_rows(
            warehouse.rejected("payments").select("rejection_reasons"),
            [("order_id: required",)] * 2,
        )
        assert not list(folder.glob("_*"))
        (partition_dir / "_SUCCESS").unlink()


def test_check_constraints_counts_every_row_with_duplicate_primary_key(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        market_orders=[
            make_order("a"),
            make_order("a"),
            make_order("a"),
            make_order("b"),
        ],
    )
    violations_df = queries.check_constraints(spark, folder).where("violations > 0")
    expected = [
        ("market_orders", "order_id", "primary_key", 3),
        ("market_orders", "customer_id", "foreign_key", 4),
    ]
    assert_same_rows(violations_df, expected)


def test_upsert_orders_inserts_updates_and_is_idempotent(spark, tmp_path):
    existing_orders = [
        make_order("old"),
        make_order("same", None),
        make_order("changed", "shipped"),
        make_order("cleared", order_approved_at=BASE_TIMESTAMP),
    ]
    incoming_orders = [
        make_order("same", None),
        make_order("changed"),
        make_order("cleared"),
        make_order("new"),
    ]
    export_df = create_tables(
        spark, tmp_path / "later", market_orders=incoming_orders
    ).market_orders
    table = open_orders_table(spark, f"{tmp_path}/orders")
    table.upsert(
        create_tables(
            spark, tmp_path / "earlier", market_orders=existing_orders
        ).market_orders
    )

    expected_actions = {
        "old": "unchanged",
        "same": "unchanged",
        "changed": "updated",
        "cleared": "updated",
        "new": "inserted",
    }
    assert_same_rows(
        upsert_orders(table, export_df).select("order_id", "action"),
        expected_actions.items(),
    )
    assert {row.action for row in upsert_orders(table, export_df).collect()} == {
        "unchanged"
    }
    assert_same_rows(table.read().where("order_id != 'old'"), export_df)
    with pytest.raises(PrimaryKeyError):
        upsert_orders(table, export_df.union(export_df))


def test_surrogate_keys_are_deterministic_and_map_one_to_one_to_natural_keys(
    spark, odd, tmp_path
):
    keyed_rows = queries.surrogate_keys(spark, odd, f"{tmp_path}/keyed").collect()
    natural_keys_sql = "SELECT DISTINCT order_id, customer_unique_id FROM market_orders LEFT JOIN customers USING (customer_id)"
    assert_same_rows(
        [(row.order_id, row.customer_unique_id) for row in keyed_rows],
        query_rows(odd, natural_keys_sql),
    )
    assert sorted(row.order_key for row in keyed_rows) == list(
        range(1, len(keyed_rows) + 1)
    )
    key_pairs = {(row.customer_unique_id, row.customer_key) for row in keyed_rows}
    assert (
        len(key_pairs)
        == len({natural_key for natural_key, _ in key_pairs})
        == len({surrogate_key for _, surrogate_key in key_pairs})
    )

    source_tables = Tables.from_parquet(spark, odd)
    for name in ("market_orders", "customers"):
        source_tables[name].repartition(3).sortWithinPartitions(
            F.rand(1)
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    assert_same_rows(queries.surrogate_keys(spark, str(tmp_path)), keyed_rows)


def test_remodel_preserves_rows_and_maps_surrogate_keys_to_natural_keys(
    spark, odd, empty, tmp_path
):
    natural_key_cols = {
        "order": "order_id",
        "customer": "customer_unique_id",
        "product": "product_id",
        "seller": "seller_id",
    }
    for folder in (odd, empty):
        lines_df = queries.warehouse_remodel(spark, folder, str(tmp_path))
        assert_matches_sql(
            lines_df.drop(*[f"{entity}_key" for entity in natural_key_cols]),
            folder,
            sql.REMODELLED_LINES,
        )
        rows = lines_df.collect()
        for entity, column in natural_key_cols.items():
            key_pairs = {(row[f"{entity}_key"], row[column]) for row in rows}
            assert (
                len(key_pairs)
                == len(dict(key_pairs))
                == len({natural_key for _, natural_key in key_pairs})
            )
        for target_table, source_table in [
            ("payments", "payments"),
            ("reviews", "order_reviews"),
        ]:
            counts_df = spark.read.parquet(f"{tmp_path}/{target_table}.parquet").agg(
                F.count("*"), F.count("order_key")
            )
            expected_sql = f"SELECT count(*), count(customer_id) FROM {source_table} LEFT JOIN market_orders USING (order_id)"
            assert_same_rows(counts_df, query_rows(folder, expected_sql))


def test_remodel_keeps_orphan_items_with_different_foreign_keys_on_separate_lines(
    spark, tmp_path
):
    item = {
        "order_id": "a",
        "product_id": "p",
        "seller_id": "s",
        "price": Decimal(2),
        "freight_value": Decimal(1),
    }
    foreign_key_cols = ["order_id", "product_id", "seller_id"]
    orphan_items = [
        {**item, column: unmatched_id}
        for column in foreign_key_cols
        for unmatched_id in ("x", "x", "y", None)
    ]
    folder = write_tables(
        tmp_path / "raw",
        market_orders=[make_order("a"), make_order("without items")],
        order_items=[item] * 3 + orphan_items,
        products=[{"product_id": "p"}],
        sellers=[{"seller_id": "s"}],
    )
    lines_df = queries.warehouse_remodel(spark, folder, f"{tmp_path}/keyed")
    expected = [
        (*ids, quantity)
        for ids in [(None, "p", "s"), ("a", None, "s"), ("a", "p", None)]
        for quantity in (2, 1, 1)
    ]
    assert_same_rows(
        lines_df.select(*foreign_key_cols, "quantity"), [("a", "p", "s", 3), *expected]
    )
    totals_df = spark.read.parquet(f"{tmp_path}/keyed/orders.parquet").select(
        "order_id", "order_total"
    )
    assert_same_rows(
        totals_df, [("a", Decimal("33.00")), ("without items", Decimal("0.00"))]
    )
