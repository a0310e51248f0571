"""Parse stored review responses from a streaming or batch DataFrame of fetches."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.harvest import payloads
from marketlens.harvest.listings import HTTP_OK
from marketlens.harvest.urls import is_review_url, parse_review_url

REQUEST_KEYS = ("product_id", "review_offset")


def get_latest_responses(fetches: DataFrame, keep_payload: bool = False) -> DataFrame:
    """Return `used_fallback`, `outcome`, `score` and `comment` for each product and offset.

    Uses the latest fetch of the primary URL if it succeeded, and the latest fetch of the fallback URL otherwise.
    Bodies are parsed before the aggregation, which keeps them out of the shuffle and the streaming state store.
    """
    decoded = (
        F.col("decoded") if keep_payload else F.col("decoded").dropFields("payload")
    )
    fetch = F.struct("fetched_at", "fetch_id", "status", decoded.alias("decoded"))
    is_primary = F.col("is_primary")
    latest_fetches = (
        fetches.where(is_review_url(F.col("url")))
        .withColumns(
            {
                **parse_review_url(F.col("url")),
                "decoded": payloads.parse_response_column(F.col("body")),
            }
        )
        .groupBy(*REQUEST_KEYS)
        .agg(
            F.max(F.when(is_primary, fetch)).alias("primary"),
            F.max(F.when(~is_primary, fetch)).alias("fallback"),
        )
    )
    used_fallback = ~F.col("primary.status").eqNullSafe(HTTP_OK)
    chosen_response = F.when(used_fallback, F.col("fallback.decoded")).otherwise(
        F.col("primary.decoded")
    )
    return (
        latest_fetches.withColumn("chosen", chosen_response)
        .select(*REQUEST_KEYS, used_fallback.alias("used_fallback"), "chosen.*")
        .fillna({"outcome": payloads.BROKEN})
    )
