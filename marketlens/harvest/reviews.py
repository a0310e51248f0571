"""Derive each product's reviews and pending requests from the parsed responses."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from marketlens.harvest.listings import get_category_links, parse_successful_pages
from marketlens.harvest.payloads import END, REVIEW, SKIP
from marketlens.harvest.responses import REQUEST_KEYS, get_latest_responses
from marketlens.harvest.urls import build_review_url
from marketlens.operators.joins import lookup_join, union_all
from marketlens.operators.ranking import with_row_number
from marketlens.runtime import materialize, run_in_parallel
from marketlens.sources.csv_files import (
    read_csv_per_category,
    materialize_csv_per_category,
)
from marketlens.sources.files import escape_glob, create_overwrite_writer

MISSING = "missing"

REVIEW_FILE_SCHEMA = (
    "category string, product_id string, review_offset int, score int, comment string"
)


def find_stop_offsets(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the `stop_offset` at which each product's pagination stops, and the `reason`.

    Pagination starts at offset 0 and advances after each review or skipped response. It stops at the lowest offset
    that is missing, broken or the end marker. Two aggregations find that offset without sorting a product's offsets.
    """
    can_advance = F.col("outcome").isin(REVIEW, SKIP)
    offset = F.col("review_offset")
    current = F.create_map(offset, "outcome")
    current_and_next = F.when(
        can_advance, F.create_map(offset, "outcome", offset + 1, F.lit(None))
    ).otherwise(current)
    start_offsets = products.select(
        "product_id", F.lit(0).alias("review_offset"), F.lit(True).alias("listed")
    )
    response_offsets = responses.select(
        "product_id", F.explode(current_and_next).alias("review_offset", "outcome")
    )
    candidate_offsets = union_all([start_offsets, response_offsets])
    offset_outcomes = candidate_offsets.groupBy(*REQUEST_KEYS).agg(
        F.coalesce(F.max("outcome"), F.lit(MISSING)).alias("outcome"),
        F.max("listed").alias("listed"),
    )
    stop = F.struct(offset.alias("stop_offset"), F.col("outcome").alias("reason"))
    return (
        offset_outcomes.groupBy("product_id")
        .agg(
            F.min(F.when(~can_advance, stop)).alias("stop"),
            F.max("listed").alias("listed"),
        )
        .where("listed")
        .select("product_id", "stop.*")
    )


def get_pending_requests(products: DataFrame, responses: DataFrame) -> DataFrame:
    """Return the next request for each product whose pagination stopped at a missing or broken response."""
    product_id = F.col("product_id")
    offset = F.col("stop_offset")
    return (
        find_stop_offsets(products, responses)
        .where(F.col("reason") != END)
        .select(
            product_id,
            offset.alias("next_offset"),
            "reason",
            build_review_url(product_id, offset, primary=True).alias("primary_url"),
            build_review_url(product_id, offset, primary=False).alias("fallback_url"),
        )
    )


def get_review_payloads(
    category_products: DataFrame, responses: DataFrame
) -> DataFrame:
    """Return the reviews and payloads before each product's stop offset, once per category that lists the product."""
    stop_offsets = find_stop_offsets(category_products, responses).where(
        F.col("stop_offset") > 0
    )
    category_stop_offsets = category_products.join(stop_offsets, "product_id")
    return (
        lookup_join(
            responses.where(F.col("outcome") == REVIEW),
            category_stop_offsets,
            "product_id",
            "inner",
        )
        .where(F.col("review_offset") < F.col("stop_offset"))
        .select("category", *REQUEST_KEYS, "score", "comment", "payload")
    )


def harvest_reviews(fetches: DataFrame, output_dir: str) -> DataFrame:
    """Extract and write the reviews of all categories, and return them as read back from the CSV files.

    Overwrites `<output_dir>/payloads` (review payloads and their parsed fields, as JSON Lines) and
    `<output_dir>/reviews` (scores and comments, as CSV). Both have one `name=<category>` directory per category.
    """
    spark = fetches.sparkSession
    latest_responses = get_latest_responses(fetches, keep_payload=True).drop(
        "used_fallback"
    )

    def get_listed_products() -> DataFrame:
        links = get_category_links(
            fetches, materialize(parse_successful_pages(fetches))
        )
        return materialize(links.select("category", "product_id").dropna().distinct())

    products, responses = run_in_parallel(
        spark, get_listed_products, lambda: materialize(latest_responses)
    )

    payloads = (
        get_review_payloads(products, responses)
        .withColumn("name", F.col("category"))
        .hint("rebalance", "name")
    )
    payload_dir = f"{output_dir}/payloads"
    create_overwrite_writer(payloads, payload_dir, ["name"]).json(payload_dir)

    reader = spark.read.schema(REVIEW_FILE_SCHEMA).options(
        recursiveFileLookup=True, mode="FAILFAST"
    )
    return materialize_csv_per_category(
        reader.json(escape_glob(payload_dir)), f"{output_dir}/reviews"
    )


def read_harvest(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read the reviews that `harvest_reviews` wrote to `output_dir`."""
    return read_csv_per_category(
        spark, f"{output_dir}/reviews", StructType.fromDDL(REVIEW_FILE_SCHEMA)
    )


def to_external_reviews(reviews: DataFrame) -> DataFrame:
    """Convert harvested reviews to the schema of the `external_reviews` table, which the sentiment jobs read."""
    numbered = with_row_number(reviews, ["category"], REQUEST_KEYS, "row_no")
    return numbered.select(
        "category", (F.col("row_no") - 1).alias("row_index"), "score", "comment"
    )
