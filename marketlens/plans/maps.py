"""Geographic review reports.

The geolocation table has many points per zip prefix and state, so it is deduplicated on the join key before any join.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import ratio
from marketlens.operators.duplicates import deduplicate_by_key
from marketlens.operators.joins import lookup_join
from marketlens.plans.facts import Facts

ZIP_COLUMN = "customer_zip_code_prefix"
COORDINATE_COLUMNS = ("geolocation_lat", "geolocation_lng")


def zip_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return one point per zip prefix: the first when sorted by latitude, then longitude."""
    points = geolocation.select(
        F.col("geolocation_zip_code_prefix").alias(ZIP_COLUMN), *COORDINATE_COLUMNS
    ).dropna()
    return deduplicate_by_key(points, [ZIP_COLUMN], COORDINATE_COLUMNS)


def state_coordinates(geolocation: DataFrame) -> DataFrame:
    """Return one point per state: the first when sorted by zip prefix, then latitude, then longitude."""
    sort_cols = ["geolocation_zip_code_prefix", *COORDINATE_COLUMNS]
    points = geolocation.select(
        F.col("geolocation_state").alias("customer_state"), *sort_cols
    ).dropna()
    return deduplicate_by_key(points, ["customer_state"], sort_cols).select(
        "customer_state", *COORDINATE_COLUMNS
    )


def geocode_reviews(facts: Facts) -> DataFrame:
    """Add the customer's state and zip prefix coordinates to reviews that have a matching order and customer."""
    orders = facts.with_customer(
        facts.tables.market_orders, "customer_state", ZIP_COLUMN
    )
    geocoded_orders = lookup_join(
        orders, zip_coordinates(facts.tables.geolocation), ZIP_COLUMN
    )
    return lookup_join(
        facts.tables.order_reviews, geocoded_orders, "order_id", "inner"
    ).select(
        "review_id",
        "order_id",
        F.col("review_score").cast("int"),
        "customer_state",
        *COORDINATE_COLUMNS
    )


def _review_score_aggregates() -> list[Column]:
    n_scores = F.sum("n_scores")
    score_sum = F.sum("score_sum")
    return [
        n_scores.alias("n_reviews"),
        score_sum.alias("score_sum"),
        ratio(score_sum, n_scores).alias("mean_score"),
    ]


def state_review_scores(facts: Facts, state_features: DataFrame) -> DataFrame:
    """Return the scored review count and mean score per state, with the state's coordinates and map feature ID."""
    map_ids = state_features.groupBy(F.col("state").alias("customer_state")).agg(
        F.min("map_id").alias("map_id")
    )
    return (
        facts.place_scores.dropna(subset="customer_state")
        .groupBy("customer_state")
        .agg(*_review_score_aggregates())
        .drop("score_sum")
        .join(state_coordinates(facts.tables.geolocation), "customer_state", "left")
        .join(map_ids, "customer_state", "left")
    )


def review_density_grid(facts: Facts, cell_degrees: float = 0.5) -> DataFrame:
    """Return the count, sum and mean of review scores per latitude/longitude grid cell."""
    cell_size = F.lit(cell_degrees).cast("decimal(9,6)")
    lat_cell, lng_cell = (
        F.floor(F.col(coordinate) / cell_size).cast("int")
        for coordinate in COORDINATE_COLUMNS
    )
    return (
        facts.place_scores.where(F.col("n_scores") > 0)
        .join(zip_coordinates(facts.tables.geolocation), ZIP_COLUMN)
        .groupBy(lat_cell.alias("lat_cell"), lng_cell.alias("lng_cell"))
        .agg(*_review_score_aggregates())
    )
