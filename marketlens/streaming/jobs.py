"""Streaming jobs. Each job stores its checkpoint and tables in a single `output` directory.

`start` takes streaming DataFrames and returns the running query. With a trigger `interval`, such as '1 minute', the
query runs until stopped; without one it processes all available data and terminates. Restarting with the same
directory resumes from the checkpoint. `table` returns the stored result at any time.

No job uses a watermark, because late rows must never be dropped. State is therefore retained indefinitely, as one
row per key. Rows are partially aggregated within each task before the shuffle, so hot keys do not cause skew.
"""

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructType

from marketlens.functions.calendar import is_in_days
from marketlens.functions.delivery import delivery_status, delivery_slack_days
from marketlens.functions.numbers import money_sum
from marketlens.harvest.responses import REQUEST_KEYS, get_latest_responses
from marketlens.models.sentiment_model import SentimentModel
from marketlens.operators.joins import union_all
from marketlens.plans.facts import DELIVERED, purchase_date
from marketlens.sources.keyed_table import KeyedTable
from marketlens.sources.parquet_files import store_table
from marketlens.sources.schemas import ENRICHED_ORDERS
from marketlens.streaming.connectors import start_append_stream, start_update_stream
from marketlens.text.corpus import MESSAGE_COLUMN
from marketlens.warehouse.constraints import (
    REJECTION_REASONS_COLUMN,
    with_rejection_reasons,
)
from marketlens.warehouse.orders import with_calendar_columns


@dataclass(frozen=True)
class _StreamingJob:
    spark: SparkSession
    output: str
    interval: str | None = None

    def _keyed_table(self, name: str, schema: str, *keys: str) -> KeyedTable:
        return KeyedTable(
            self.spark, f"{self.output}/{name}", StructType.fromDDL(schema), keys
        )

    def _appended(self, schema: StructType | str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.output}/rows")


class OrderLoad(_StreamingJob):
    """Validates and enriches incoming orders. Accepted and rejected rows are committed atomically."""

    def start(self, orders_df: DataFrame) -> StreamingQuery:
        validated_df = with_rejection_reasons(
            with_calendar_columns(orders_df), ENRICHED_ORDERS
        )
        verdict = F.when(F.isnull(REJECTION_REASONS_COLUMN), "accepted").otherwise(
            "rejected"
        )
        return start_append_stream(
            validated_df.withColumn("verdict", verdict),
            self.output,
            self.interval,
            ["verdict"],
        )

    def table(self) -> DataFrame:
        return self._with_verdict("accepted").drop(REJECTION_REASONS_COLUMN)

    def rejected(self) -> DataFrame:
        """Return the orders that failed validation, with their rejection reasons."""
        return self._with_verdict("rejected")

    def _with_verdict(self, verdict: str) -> DataFrame:
        df = self._appended(
            ENRICHED_ORDERS.schema.add(REJECTION_REASONS_COLUMN, StringType()).add(
                "verdict", StringType()
            )
        )
        return df.where(F.col("verdict") == verdict).drop("verdict")


class DailyRevenue(_StreamingJob):
    """Maintains the line item count, distinct order count and revenue per purchase date as order items arrive."""

    @cached_property
    def _orders(self) -> KeyedTable:
        schema = (
            "purchase_date date, order_id string, n_lines bigint, revenue decimal(22,2)"
        )
        return self._keyed_table("orders", schema, "purchase_date", "order_id")

    @cached_property
    def _days(self) -> KeyedTable:
        schema = (
            "purchase_date date, n_lines bigint, n_orders bigint, revenue decimal(22,2)"
        )
        return self._keyed_table("days", schema, "purchase_date")

    def start(self, items_df: DataFrame, orders_df: DataFrame) -> StreamingQuery:
        """Start the query. `items_df` is a streaming DataFrame and `orders_df` is a static one."""
        delivered_df = orders_df.where(F.col("order_status") == DELIVERED).select(
            "order_id", purchase_date()
        )

        def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
            # Materialize the batch so Spark knows its size and can broadcast a small one to avoid shuffling all orders.
            materialized_df = store_table(batch_df, f"{self.output}/last-batch")
            sales_df = materialized_df.join(
                delivered_df, "order_id"
            ).sortWithinPartitions("purchase_date")
            # Re-aggregate only the dates in this batch. Dates have low cardinality, so they are safe to collect.
            [affected_dates] = (
                self._orders.upsert(sales_df, batch_id)
                .agg(F.collect_set("purchase_date"))
                .first()
            )
            daily_totals_df = (
                self._orders.read()
                .where(is_in_days(F.col("purchase_date"), affected_dates))
                .groupBy("purchase_date")
                .agg(
                    F.sum("n_lines").alias("n_lines"),
                    F.count("*").alias("n_orders"),
                    money_sum("revenue").alias("revenue"),
                )
            )
            self._days.upsert(daily_totals_df, batch_id)

        totals_df = items_df.groupBy("order_id").agg(
            F.count("*").alias("n_lines"), money_sum("price").alias("revenue")
        )
        return start_update_stream(totals_df, upsert_batch, self.output, self.interval)

    def table(self) -> DataFrame:
        return self._days.read()


class PaymentTotals(_StreamingJob):
    """Maintains the payment count, maximum sequence number and total payment value per order."""

    @cached_property
    def _totals(self) -> KeyedTable:
        schema = "order_id string, n_payments bigint, max_sequential int, total_value decimal(22,2)"
        return self._keyed_table("orders", schema, "order_id")

    def start(self, payments_df: DataFrame) -> StreamingQuery:
        totals_df = payments_df.groupBy("order_id").agg(
            F.count("*").alias("n_payments"),
            F.max("payment_sequential").cast("int").alias("max_sequential"),
            money_sum("payment_value").alias("total_value"),
        )
        return start_update_stream(
            totals_df, self._totals.upsert, self.output, self.interval
        )

    def table(self) -> DataFrame:
        return self._totals.read()


class OrderScores(_StreamingJob):
    """Maintains each delivered order's mean review score and delivery status, whichever input arrives first."""

    @cached_property
    def _scores(self) -> KeyedTable:
        schema = "order_id string, delivery_status string, n_scores bigint, mean_score double"
        return self._keyed_table("orders", schema, "order_id")

    def start(self, orders_df: DataFrame, reviews_df: DataFrame) -> StreamingQuery:
        # Aggregating the union keeps one state row per order, whereas a stream-stream join would keep every input row.
        delivered_df = orders_df.where(F.col("order_status") == DELIVERED)
        events_df = union_all(
            [
                delivered_df.select(
                    "order_id", F.zeroifnull(delivery_slack_days()).alias("slack")
                ),
                reviews_df.select("order_id", "review_score").dropna(),
            ]
        )
        scores_df = (
            events_df.groupBy("order_id")
            .agg(
                F.max("slack").alias("slack"),
                F.count("review_score").alias("n_scores"),
                F.avg("review_score").alias("mean_score"),
            )
            .dropna()
            .withColumn("delivery_status", delivery_status(F.col("slack")))
        )
        return start_update_stream(
            scores_df, self._scores.upsert, self.output, self.interval
        )

    def table(self) -> DataFrame:
        return self._scores.read()


class ReviewResponses(_StreamingJob):
    """Decodes incoming review responses and keeps the latest fetch for each request, regardless of arrival order."""

    @cached_property
    def _responses(self) -> KeyedTable:
        decoded_ddl = "used_fallback boolean, outcome string, score int, comment string"
        return self._keyed_table(
            "responses",
            f"product_id string, review_offset int, {decoded_ddl}",
            *REQUEST_KEYS,
        )

    def start(self, fetches_df: DataFrame) -> StreamingQuery:
        return start_update_stream(
            get_latest_responses(fetches_df),
            self._responses.upsert,
            self.output,
            self.interval,
        )

    def table(self) -> DataFrame:
        return self._responses.read()


class ReviewSentiment(_StreamingJob):
    """Scores incoming reviews with a saved sentiment model and appends the results."""

    def start(self, reviews_df: DataFrame, model_path: str) -> StreamingQuery:
        scored_df = SentimentModel.load(self.spark, model_path).score(
            reviews_df, MESSAGE_COLUMN
        )
        output_df = scored_df.select(
            "review_id", "order_id", MESSAGE_COLUMN, "probability", "sentiment"
        )
        return start_append_stream(output_df, self.output, self.interval)

    def table(self) -> DataFrame:
        return self._appended(
            f"review_id string, order_id string, {MESSAGE_COLUMN} string, probability double, sentiment int"
        )
