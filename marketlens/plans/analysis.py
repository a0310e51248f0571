"""The full commerce analysis job, which writes each report to its own table."""

import logging
from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.operators.joins import union_all
from marketlens.plans import categories, customers, delivery, payments, revenue, traffic
from marketlens.plans.facts import Facts
from marketlens.runtime import parallel_map
from marketlens.sources.parquet_files import store_table

log = logging.getLogger(__name__)

ReportBuilder = Callable[[Facts], DataFrame]

# Schedule the slowest reports first, so that faster ones use the remaining capacity while they run.
ANALYSIS_REPORTS: dict[str, ReportBuilder] = {
    "delivery_days_by_category": delivery.delivery_days_by_category,
    "delivery_days_histogram": delivery.delivery_days_histogram,
    "worst_sellers": delivery.worst_sellers,
    "on_time_share": delivery.on_time_share,
    "late_band_share": delivery.late_band_share,
    "late_handover_split": delivery.late_handover_split,
    "score_by_punctuality": delivery.score_by_punctuality,
    "period_order_spread": traffic.period_order_spread,
    "daily_order_histograms": traffic.daily_order_histograms,
    "traffic_heatmap": traffic.traffic_heatmap,
    "workday_vs_weekend": traffic.workday_vs_weekend,
    "category_worst_score": categories.category_worst_score,
    "top_categories": categories.top_categories,
    "churn_distribution": customers.churn_distribution,
    "status_share_by_year": revenue.status_share_by_year,
    "monthly_revenue": revenue.monthly_revenue,
    "daily_revenue_in_month": revenue.daily_revenue_in_month,
    "payment_type_share": payments.payment_type_share,
}


def write_reports(
    facts: Facts, reports: Mapping[str, ReportBuilder], output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite `<output_dir>/<name>.parquet` for each report in parallel, and return the written tables."""

    def write_report(name: str) -> DataFrame:
        report_df = store_table(reports[name](facts), f"{output_dir}/{name}.parquet")
        log.info("wrote %s", name)
        return report_df

    return dict(zip(reports, parallel_map(facts.tables.spark, write_report, reports)))


def write_analysis_reports(facts: Facts, output_dir: str) -> DataFrame:
    """Write all `ANALYSIS_REPORTS` and return the row count of each."""
    facts.store_by_order()
    facts.store("sold_orders", "buyers")
    report_tables = write_reports(facts, ANALYSIS_REPORTS, output_dir)
    return union_all(
        table.agg(F.lit(name).alias("report"), F.count("*").alias("n_rows"))
        for name, table in report_tables.items()
    )
