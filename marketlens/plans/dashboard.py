"""Source tables for the marketplace dashboard."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions.numbers import currency_text, percent_text
from marketlens.operators.joins import join_group_summary
from marketlens.plans import (
    categories,
    customers,
    delivery,
    maps,
    payments,
    revenue,
    sentiment,
    traffic,
)
from marketlens.plans.analysis import ReportBuilder, write_reports
from marketlens.plans.facts import Facts
from marketlens.plans.labels import with_labels

CATEGORY_PANELS = (
    "top_states_categories",
    "top_categories_by_year",
    "sentiment_benchmark",
)


def headline(facts: Facts) -> DataFrame:
    """Return the dashboard's single row of headline KPIs: revenue, growth, peak revenue day and on-time delivery."""
    growth = revenue.revenue_growth(facts)
    peak_day = revenue.peak_revenue_day(facts)
    base = F.col("base_revenue")
    total = F.col("total_revenue")
    text_columns = {
        "total_revenue_text": currency_text(total),
        "growth_text": percent_text(total - base, base),
    }
    return join_group_summary(
        join_group_summary(growth, peak_day).withColumns(text_columns),
        delivery.punctuality_counts(facts),
    )


def refresh_dashboard(
    facts: Facts,
    state_features: DataFrame,
    output_dir: str,
    scored_reviews: sentiment.ScoredReviews | None = None,
    labels: DataFrame | None = None,
) -> DataFrame:
    """Overwrite each panel's table under `output_dir` and return the headline row.

    The sentiment panel is written only if `scored_reviews` from an earlier scoring job is provided. If `labels`
    is provided, even as an empty table, the category panels also include each category's `label`.
    """
    panels: dict[str, ReportBuilder] = {
        "headline": headline,
        "top_states_categories": categories.top_states_categories,
        "top_categories_by_year": categories.top_categories_by_year,
        "city_revenue_by_year": customers.city_revenue_by_year,
        "churn_distribution": customers.churn_distribution,
        "state_review_scores": partial(
            maps.state_review_scores, state_features=state_features
        ),
        "review_density_grid": maps.review_density_grid,
        "traffic_heatmap": traffic.traffic_heatmap,
        "payment_type_share": payments.payment_type_share,
    }
    if scored_reviews:
        panels["sentiment_benchmark"] = partial(
            sentiment.sentiment_benchmark, scored=scored_reviews
        )
    if labels is not None:
        panels |= {
            name: partial(_build_labelled_report, panels[name], labels)
            for name in CATEGORY_PANELS
            if name in panels
        }
    facts.store("sold_orders", "sold_categories", "place_scores")
    return write_reports(facts, panels, output_dir)["headline"]


def _build_labelled_report(
    report: ReportBuilder, labels: DataFrame, facts: Facts
) -> DataFrame:
    return with_labels(report(facts), labels).drop("derived")
