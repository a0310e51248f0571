"""Build and parse the competitor's URLs."""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# URL of a single review. Placeholders: product id, true for the primary request or false for the fallback, and offset.
REVIEW_URL_TEMPLATE = (
    "https://www.loja.example/reviews/MLB%s/scroll?isItem=%s&offset=%s&limit=1"
)
# Captures the product id in a link.
PRODUCT_ID_PATTERN = r"/MLB-?([0-9]{4,})"

_REVIEW_URL_PATTERN = rf"\A{re.escape(REVIEW_URL_TEMPLATE)}\z" % (
    "([0-9]+)",
    "(true|false)",
    "(0|[1-9][0-9]{0,8})",
)


def is_review_url(url: Column) -> Column:
    """Return whether `url` is a review URL. Any other URL is a listing page."""
    return url.rlike(_REVIEW_URL_PATTERN)


def parse_review_url(url: Column) -> dict[str, Column]:
    """Parse a review URL into `product_id`, `is_primary` and `review_offset` columns."""
    product_id, is_item, offset = (
        F.regexp_extract(url, _REVIEW_URL_PATTERN, group) for group in (1, 2, 3)
    )
    return {
        "product_id": product_id,
        "is_primary": is_item == "true",
        "review_offset": offset.try_cast("int"),
    }


def build_review_url(product_id: Column, offset: Column, primary: bool) -> Column:
    """Build the primary or fallback URL for a product's review at `offset`."""
    return F.format_string(REVIEW_URL_TEMPLATE, product_id, F.lit(primary), offset)


def extract_product_id(href: Column) -> Column:
    """Return the first product id in a link, or null if there is none."""
    return F.nullif(F.regexp_extract(href, PRODUCT_ID_PATTERN, 1), F.lit(""))
