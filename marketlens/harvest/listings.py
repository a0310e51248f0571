"""Extract product links from listing pages and follow pagination to map the pages to categories."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.hashing import DEFAULT_SEED
from marketlens.harvest import markup
from marketlens.harvest.urls import is_review_url, extract_product_id
from marketlens.operators.chains import find_reachable_nodes
from marketlens.operators.joins import lookup_join
from marketlens.operators.sampling import sample_with_replacement

HTTP_OK = 200


def parse_successful_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the `links` and `next_url` of every `url` whose latest fetch succeeded.

    Bodies are parsed in the scan stage, so only the extracted fields are shuffled. A pagination chain can pass
    through a review URL, but product links are only taken from listing pages.
    """
    is_listing = ~is_review_url(F.col("url"))
    is_success = F.col("status") == HTTP_OK
    # The next button is an <li> element, so review responses without one can skip parsing.
    should_parse = is_success & (is_listing | F.col("body").rlike("(?i)<li"))
    parsed_df = fetches_df.withColumn(
        "page", markup.parse_listing_column(F.when(should_parse, F.col("body")))
    )
    page_struct = F.struct(
        "status",
        F.when(is_listing, F.col("page.links")).alias("links"),
        "page.next_url",
    )
    latest_df = parsed_df.groupBy("url").agg(
        F.max_by(page_struct, F.struct("fetched_at", "fetch_id")).alias("fetch")
    )
    return latest_df.select("url", "fetch.*").where(is_success).drop("status")


def get_listing_pages(fetches_df: DataFrame) -> DataFrame:
    """Return the result of `parse_successful_pages`, excluding review responses."""
    return parse_successful_pages(fetches_df.where(~is_review_url(F.col("url"))))


def explode_product_links(pages_df: DataFrame) -> DataFrame:
    """Explode pages into one row per link, with a 1-based `link_no`, the `href` and its `product_id`, if any."""
    key_cols = [name for name in pages_df.columns if name not in ("links", "next_url")]
    return pages_df.select(
        *key_cols, F.posexplode("links").alias("position", "href")
    ).select(
        *key_cols,
        (F.col("position") + 1).alias("link_no"),
        "href",
        extract_product_id(F.col("href")).alias("product_id")
    )


def _traverse_pagination(
    fetches_df: DataFrame, pages_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    start_nodes_df = fetches_df.where(F.isnotnull("start_category")).select(
        F.col("start_category").alias("category"),
        F.col("url").alias("start_url"),
        F.col("url").alias("node"),
    )
    edges_df = pages_df.select(
        F.col("url").alias("node"), F.col("next_url").alias("next_node")
    )
    valid_start_nodes_df = start_nodes_df.distinct().join(edges_df, "node", "left_semi")
    valid_edges_df = lookup_join(
        edges_df.dropna(),
        pages_df.select(F.col("url").alias("next_node")),
        "next_node",
        "left_semi",
    )
    return find_reachable_nodes(
        valid_start_nodes_df, valid_edges_df, key_cols
    ).withColumnRenamed("node", "url")


def build_pagination_chains(fetches_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the pages reachable from each category's start pages, numbered from 1 within each chain.

    A chain stops before a page that is missing from `pages_df` or that it has already visited. `pages_df` is read
    several times, so it should be materialized.
    """
    reachable_df = _traverse_pagination(fetches_df, pages_df, ["category", "start_url"])
    return reachable_df.select(
        "category",
        "start_url",
        (F.col("steps") + 1).cast("int").alias("page_no"),
        "url",
    )


def get_category_links(fetches_df: DataFrame, pages_df: DataFrame) -> DataFrame:
    """Return the product links on the distinct pages of each category. `pages_df` should be materialized."""
    return explode_product_links(
        lookup_join(
            _traverse_pagination(fetches_df, pages_df, ["category"]).drop("steps"),
            pages_df,
            "url",
            "inner",
        )
    )


def sample_products(
    links_df: DataFrame, n: int = 110, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample `n` links per category with replacement. `n_links` is the category's total link count."""
    sampled_df = sample_with_replacement(
        links_df.drop("product_id"), ["category"], ["url", "link_no"], n, seed
    )
    return sampled_df.select(
        "category", "draw_no", F.col("n_rows").alias("n_links"), "href"
    )
