"""Entry points that run the commerce reports on a directory of Parquet tables with default settings.

For a report's full set of options, call the underlying plan function with a `Facts`. Jobs that write data take
an optional `output` path and default to a scratch directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import (
    analysis,
    categories,
    customers,
    delivery,
    maps,
    payments,
    revenue,
    traffic,
)
from marketlens.plans.facts import Facts
from marketlens.plans.labels import LABEL_SCHEMA, label_categories
from marketlens.runtime import new_scratch_path, create_local_df
from marketlens.sources.csv_files import materialize_csv
from marketlens.sources.parquet_files import store_table
from marketlens.sources.tables import Tables

CATEGORY_LABELS = {
    "hair_care": "Hair & Scalp",
    "trail_and_camping": "Outdoors",
    "garden_gnomes": "Gnomes",
}


def _load_facts(spark: SparkSession, data_dir: str) -> Facts:
    return Facts(Tables.from_parquet(spark, data_dir))


def sales_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order lines enriched with order, calendar, category and customer columns."""
    return revenue.sales_lines(_load_facts(spark, data_dir))


def status_share_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of each year's orders in each status."""
    return revenue.status_share_by_year(_load_facts(spark, data_dir))


def monthly_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the delivered order count and revenue per month."""
    return revenue.monthly_revenue(_load_facts(spark, data_dir))


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return January to August revenue for 2017 and 2018, and the year-over-year growth."""
    return revenue.revenue_growth(_load_facts(spark, data_dir))


def daily_revenue_in_month(
    spark: SparkSession, data_dir: str, month: str = revenue.PEAK_MONTH
) -> DataFrame:
    """Return the order count and revenue per day in `month`."""
    return revenue.daily_revenue_in_month(_load_facts(spark, data_dir), month)


def record_day(
    spark: SparkSession, data_dir: str, month: str = revenue.PEAK_MONTH
) -> DataFrame:
    """The day of one month with most revenue."""
    return revenue.peak_revenue_day(_load_facts(spark, data_dir), month)


def daily_order_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the order count, revenue and average order value per day."""
    return traffic.daily_order_size(_load_facts(spark, data_dir))


def daily_order_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of daily order count and daily average order value."""
    return traffic.daily_order_histograms(_load_facts(spark, data_dir))


def traffic_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typical order count and order value by day of week and time of day."""
    return traffic.traffic_heatmap(_load_facts(spark, data_dir))


def workday_vs_weekend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare daily averages for workdays and weekends."""
    return traffic.workday_vs_weekend(_load_facts(spark, data_dir))


def period_order_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of daily order counts by time of day."""
    return traffic.period_order_spread(_load_facts(spark, data_dir))


def top_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 categories by revenue."""
    return categories.top_categories(_load_facts(spark, data_dir))


def top_categories_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling categories for each of the latest two years."""
    return categories.top_categories_by_year(_load_facts(spark, data_dir))


def top_states_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three states and the top five categories in each."""
    return categories.top_states_categories(_load_facts(spark, data_dir))


def category_worst_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lowest order review score in each of the top 20 categories by customer count."""
    return categories.category_worst_score(_load_facts(spark, data_dir))


def category_review_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which categories have enough reviews for the competitor benchmark."""
    return categories.category_review_coverage(_load_facts(spark, data_dir))


def category_display_labels(
    spark: SparkSession, data_dir: str, labels: Mapping[str, str] = CATEGORY_LABELS
) -> DataFrame:
    """Return each category's display label from `labels`, falling back to one derived from its name."""
    return label_categories(
        _load_facts(spark, data_dir),
        create_local_df(spark, labels.items(), LABEL_SCHEMA),
    )


def approx_category_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of orders and customers per category and year."""
    return categories.approx_category_reach(_load_facts(spark, data_dir))


def city_revenue_by_year(
    spark: SparkSession,
    data_dir: str,
    cities: Sequence[str] = customers.LARGEST_CITIES,
    first_year: int = 2017,
) -> DataFrame:
    """Return the yearly order count and revenue for the given cities."""
    return customers.city_revenue_by_year(
        _load_facts(spark, data_dir), cities, first_year
    )


def purchase_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each unique customer's delivered orders, numbered chronologically."""
    return customers.purchase_sequence(_load_facts(spark, data_dir))


def churn_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of unique customers by order count."""
    return customers.churn_distribution(_load_facts(spark, data_dir))


def delivery_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return delivered order lines with their delivery time, lateness and review score."""
    return delivery.delivery_lines(_load_facts(spark, data_dir))


def delivery_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines used by the delivery reports, excluding duplicated lines and missing delivery dates."""
    return delivery.delivery_clean(_load_facts(spark, data_dir))


def delivery_working_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each order's delivery time and slack in working days."""
    return delivery.delivery_working_days(_load_facts(spark, data_dir))


def delivery_days_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of delivery time in five-day bins."""
    return delivery.delivery_days_histogram(_load_facts(spark, data_dir))


def delivery_days_by_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of delivery days for the top five categories by revenue."""
    return delivery.delivery_days_by_category(_load_facts(spark, data_dir))


def on_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of on-time and late orders."""
    return delivery.on_time_share(_load_facts(spark, data_dir))


def late_band_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and percentage of late orders per lateness band."""
    return delivery.late_band_share(_load_facts(spark, data_dir))


def late_handover_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down late orders by whether they were handed to the carrier late."""
    return delivery.late_handover_split(_load_facts(spark, data_dir))


def score_by_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean review score of on-time and late orders."""
    return delivery.score_by_punctuality(_load_facts(spark, data_dir))


def seller_late_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each seller's percentage of orders handed to the carrier late."""
    return delivery.seller_late_rate(_load_facts(spark, data_dir))


def worst_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 sellers by late handover rate, among those with at least average order volume."""
    return delivery.worst_sellers(_load_facts(spark, data_dir))


def payment_type_share(
    spark: SparkSession, data_dir: str, strict: bool = False
) -> DataFrame:
    """Return the count and percentage of payments per type. If `strict` is set, an unmapped type fails the job."""
    return payments.payment_type_share(_load_facts(spark, data_dir), strict)


def payments_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics for payment values, order totals and payments per order."""
    return payments.payments_analysis(_load_facts(spark, data_dir))


def split_payment_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all payments of orders that were split across multiple payments."""
    return payments.split_payment_detail(_load_facts(spark, data_dir))


def review_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return review counts and scores per half-degree grid cell."""
    return maps.review_density_grid(_load_facts(spark, data_dir))


def order_payment_matrix(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the payments as CSV with one row per order and one column per payment type."""
    matrix = payments.order_payment_matrix(_load_facts(spark, data_dir))
    return materialize_csv(matrix, output or new_scratch_path(spark, "order-payments"))


def located_reviews(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the reviews with their customer's state and coordinates."""
    geocoded_reviews = maps.geocode_reviews(_load_facts(spark, data_dir))
    return store_table(
        geocoded_reviews, output or new_scratch_path(spark, "located-reviews")
    )


def analysis_report(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write the 18 commerce analysis reports and return their row counts."""
    return analysis.write_analysis_reports(
        _load_facts(spark, data_dir), output or new_scratch_path(spark, "analysis")
    )
