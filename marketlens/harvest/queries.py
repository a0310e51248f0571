"""Review harvest queries over a directory of Parquet tables. No HTTP requests are made."""

from pyspark.sql import DataFrame, SparkSession

from marketlens.harvest import listings, payload_files, responses, reviews
from marketlens.runtime import materialize, new_scratch_path
from marketlens.sources.tables import Tables


def _read_fetched_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return Tables.from_parquet(spark, data_dir).fetched_pages


def extract_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the product links and product ids from every stored listing page."""
    return listings.explode_product_links(
        listings.get_listing_pages(_read_fetched_pages(spark, data_dir))
    )


def follow_pagination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listing pages reachable through 'next' links from each category's start pages."""
    fetches_df = _read_fetched_pages(spark, data_dir)
    return listings.build_pagination_chains(
        fetches_df,
        materialize(listings.parse_successful_pages(fetches_df).drop("links")),
    )


def product_draws_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sample 110 product links per category with replacement."""
    fetches_df = _read_fetched_pages(spark, data_dir)
    return listings.sample_products(
        listings.get_category_links(
            fetches_df, materialize(listings.parse_successful_pages(fetches_df))
        )
    )


def decode_review_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse and classify the latest response for each product and offset."""
    return responses.get_latest_responses(_read_fetched_pages(spark, data_dir))


def pending_review_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the next request for each product whose harvest is incomplete."""
    products_df = extract_links(spark, data_dir).select("product_id").dropna()
    return reviews.get_pending_requests(
        products_df, decode_review_responses(spark, data_dir)
    )


def review_harvest(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write each category's reviews as JSON and CSV under `output`, which defaults to a scratch path."""
    return reviews.harvest_reviews(
        _read_fetched_pages(spark, data_dir),
        output or new_scratch_path(spark, "harvest"),
    )


def payload_array_read(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Convert the JSON arrays saved by earlier harvests into CSV files of scores and comments."""
    files_df = Tables.from_parquet(spark, data_dir).payload_files
    return payload_files.convert_payload_files(
        files_df, output or new_scratch_path(spark, "converted-payloads")
    )
