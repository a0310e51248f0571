"""Test streaming jobs on out-of-order rows across micro-batches, with a restart that forces a batch replay."""

import datetime
import random
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from marketlens.harvest.sql import DECODE_REVIEW_RESPONSES
from marketlens.models.training import build_review_trainer
from marketlens.sources.tables import Tables
from marketlens.streaming import jobs
from marketlens.streaming.connectors import read_table_streams
from marketlens.warehouse.sql import ENRICH_ORDERS
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    query_rows,
    write_rows,
    write_tables,
)


def delete_last_commit(checkpoint_dir: Path) -> None:
    """Delete the latest checkpoint commit to simulate a crash after a batch is written but before it is committed."""
    last_batch_id = max(
        int(commit.name) for commit in (checkpoint_dir / "commits").glob("[0-9]*")
    )
    for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
        (checkpoint_dir / "commits" / name).unlink(missing_ok=True)


@pytest.fixture
def feed(spark, odd, tmp_path):
    """Return a function that streams the named tables from the `odd` dataset through a job and returns the job.

    Any `start_args` are passed to the job's `start` method after the input streams.
    """

    def run_job(job_class, table_names: list[str], *start_args):
        rows_by_table = {
            name: pq.read_table(f"{odd}/{name}.parquet").to_pylist()
            for name in table_names
        }
        for rows in rows_by_table.values():
            random.Random(3).shuffle(rows)
        for batch_ids in ([0, 1], [2]):
            for name in table_names:
                for batch_id in batch_ids:
                    write_rows(
                        tmp_path / "in" / f"{name}.parquet" / f"{batch_id}.parquet",
                        name,
                        rows_by_table[name][batch_id::3],
                    )
            streams = read_table_streams(spark, f"{tmp_path}/in", files_per_batch=1)
            job = job_class(spark, f"{tmp_path}/out")
            query = job.start(*[streams[name] for name in table_names], *start_args)
            assert query.awaitTermination(300)
            delete_last_commit(tmp_path / "out" / "checkpoint")
        assert [progress.batchId for progress in query.recentProgress] == [1, 2]
        return job

    return run_job


def test_order_load_writes_exactly_once_and_records_rejection_reasons(feed, odd):
    job = feed(jobs.OrderLoad, ["market_orders"])
    orders_sql = f"SELECT * REPLACE (coalesce(order_status, 'created') AS order_status) FROM ({ENRICH_ORDERS})"
    valid_predicate = (
        "order_estimated_delivery_date IS NOT NULL AND length(order_status) <= 15"
    )
    assert_matches_sql(job.table(), odd, f"FROM ({orders_sql}) WHERE {valid_predicate}")
    assert_matches_sql(
        job.rejected().drop("rejection_reasons"),
        odd,
        f"FROM ({orders_sql}) WHERE NOT ({valid_predicate})",
    )
    reasons = {row.rejection_reasons for row in job.rejected().collect()}
    assert reasons >= {
        "order_status: length",
        "order_estimated_delivery_date: required",
    }


def test_daily_revenue_counts_order_once_when_items_span_batches(spark, feed, odd):
    job = feed(
        jobs.DailyRevenue,
        ["order_items"],
        Tables.from_parquet(spark, odd).market_orders,
    )
    expected_sql = """
        SELECT order_purchase_timestamp::DATE, count(*), count(DISTINCT order_id), sum(price)
        FROM order_items JOIN market_orders USING (order_id) WHERE order_status = 'delivered' GROUP BY 1
    """
    assert_same_rows(job.table(), query_rows(odd, expected_sql))


def test_daily_revenue_rewrites_only_affected_days_for_late_data(spark, tmp_path):
    purchase_times = {
        f"o{n}": datetime.datetime(2018, 1, 1) + datetime.timedelta(n)
        for n in range(100)
    }
    orders = [
        {
            "order_id": order_id,
            "order_status": "delivered",
            "order_purchase_timestamp": purchase_times[order_id],
        }
        for order_id in purchase_times
    ]
    static_orders_df = Tables.from_parquet(
        spark, write_tables(tmp_path / "fixed", market_orders=orders)
    ).market_orders
    job = jobs.DailyRevenue(spark, f"{tmp_path}/out")
    for batch_id, order_ids in enumerate([purchase_times, ["o0", "o98", "o99"]]):
        items = [{"order_id": order_id, "price": Decimal(1)} for order_id in order_ids]
        write_rows(
            tmp_path / "in" / "order_items.parquet" / f"{batch_id}.parquet",
            "order_items",
            items,
        )
        assert job.start(
            read_table_streams(spark, f"{tmp_path}/in").order_items, static_orders_df
        ).awaitTermination(300)
    rewritten_df = spark.read.parquet(f"{tmp_path}/out/days/changes/version=1")
    assert_same_rows(
        rewritten_df,
        [
            (purchase_times[order_id].date(), 2, 1, Decimal("2.00"))
            for order_id in ("o0", "o98", "o99")
        ],
    )
    assert job.table().count() == 100


def test_payment_totals_count_duplicate_payments_but_not_replayed_batches(feed, odd):
    expected_sql = "SELECT order_id, count(*), max(payment_sequential), sum(payment_value) FROM payments GROUP BY 1"
    assert_same_rows(
        feed(jobs.PaymentTotals, ["payments"]).table(), query_rows(odd, expected_sql)
    )


def test_order_scores_join_reviews_to_orders_regardless_of_arrival_order(feed, odd):
    expected_sql = """
        SELECT order_id,
               if(order_delivered_customer_date::DATE > order_estimated_delivery_date::DATE, 'late', 'on time')
                   || ' deliver',
               count(*), avg(review_score)
        FROM market_orders JOIN order_reviews USING (order_id)
        WHERE order_status = 'delivered' AND review_score IS NOT NULL GROUP BY 1, 2
    """
    assert_same_rows(
        feed(jobs.OrderScores, ["market_orders", "order_reviews"]).table(),
        query_rows(odd, expected_sql),
    )


def test_review_responses_match_batch_decoding_and_state_excludes_bodies(
    spark, feed, odd, tmp_path
):
    assert_matches_sql(
        feed(jobs.ReviewResponses, ["fetched_pages"]).table(),
        odd,
        DECODE_REVIEW_RESPONSES,
    )
    state_schema = (
        spark.read.format("statestore")
        .load(f"{tmp_path}/out/checkpoint")
        .schema.simpleString()
    )
    assert (
        "outcome" in state_schema
        and "body" not in state_schema
        and "payload" not in state_schema
    )


def test_review_sentiment_matches_batch_scores_of_saved_model(
    spark, feed, odd, tmp_path
):
    tables = Tables.from_parquet(spark, odd)
    model = build_review_trainer(tables).fit()
    model.save(spark, f"{tmp_path}/model")
    streamed_df = feed(
        jobs.ReviewSentiment, ["order_reviews"], f"{tmp_path}/model"
    ).table()
    assert_same_rows(
        streamed_df,
        model.score(tables.order_reviews, "review_comment_message").select(
            *streamed_df.columns
        ),
    )
