"""Test the reports' business rules on hand-written cases, and the jobs that write multiple reports."""

import datetime
from collections import Counter
from decimal import Decimal

import pytest
from pyspark.errors import SparkRuntimeException

from marketlens.plans import (
    categories,
    customers,
    delivery,
    maps,
    payments,
    queries,
    revenue,
    sentiment,
    sql,
    traffic,
)
from marketlens.plans.analysis import write_analysis_reports
from marketlens.plans.dashboard import refresh_dashboard
from marketlens.plans.facts import Facts
from marketlens.plans.labels import LABEL_SCHEMA
from marketlens.profiling import queries as profiling
from marketlens.runtime import parallel_map, create_local_df
from marketlens.sources.tables import Tables
from marketlens.warehouse import queries as warehouse
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    settings,
    query_rows,
    write_tables,
)

BASE_DATE = datetime.datetime(2017, 11, 6, 9)
SINGLE_CATEGORY_TABLES = {
    "products": [{"product_id": "p", "product_category_name": "brinquedos"}],
    "category_translation": [
        {"product_category_name": "brinquedos", "product_category_name_english": "toys"}
    ],
}


def date_at_offset(offset: int) -> datetime.datetime:
    return BASE_DATE + datetime.timedelta(offset)


def make_order(
    order_id: str,
    purchased: int = 0,
    status: str = "delivered",
    delivered: int = 30,
    customer: str = "c",
) -> dict:
    return {
        "order_id": order_id,
        "customer_id": customer,
        "order_status": status,
        "order_purchase_timestamp": date_at_offset(purchased),
        "order_delivered_carrier_date": date_at_offset(20),
        "order_delivered_customer_date": date_at_offset(delivered),
        "order_estimated_delivery_date": date_at_offset(30),
    }


def make_order_item(
    order_id: str,
    price: int | str = 10,
    product: str = "p",
    seller: str = "s",
    limit: int = 20,
) -> dict:
    keys = {
        "order_id": order_id,
        "order_item_id": 1,
        "product_id": product,
        "seller_id": seller,
    }
    return {
        **keys,
        "price": Decimal(price),
        "shipping_limit_date": date_at_offset(limit),
    }


def make_payment(sequence: int, payment_type: str | None, value: int) -> dict:
    return {
        "order_id": "a",
        "payment_sequential": sequence,
        "payment_type": payment_type,
        "payment_value": Decimal(value),
    }


@pytest.fixture
def facts_of(spark, tmp_path):
    return lambda **tables: Facts(
        Tables.from_parquet(spark, write_tables(tmp_path, **tables))
    )


def test_revenue_includes_only_delivered_orders_with_line_items(facts_of):
    facts = facts_of(
        market_orders=[
            make_order("a"),
            make_order("b", status="canceled"),
            make_order("c", status="Delivered"),
            make_order("no lines"),
        ],
        order_items=[
            make_order_item("a", 100),
            make_order_item("a", 50),
            make_order_item("b"),
            make_order_item("c"),
            make_order_item("unknown"),
        ],
    )
    assert_same_rows(revenue.monthly_revenue(facts), [(2017, 11, "Nov-17", 1, 0.15)])
    assert categories.top_categories(facts).isEmpty()


def test_peak_revenue_day_breaks_ties_by_earliest_date(facts_of):
    facts = facts_of(
        market_orders=[
            make_order("a", 2),
            make_order("b", 1),
            make_order("december", 25),
        ],
        order_items=[
            make_order_item("a"),
            make_order_item("b"),
            make_order_item("december", 99),
        ],
    )
    assert_same_rows(
        revenue.peak_revenue_day(facts), [(date_at_offset(1).date(), Decimal("10.00"))]
    )
    assert_same_rows(
        revenue.daily_revenue_in_month(facts, "2017-12"),
        [(date_at_offset(25).date(), 1, 0.099)],
    )


def test_heatmap_truncates_means_and_skips_days_without_orders(facts_of):
    facts = facts_of(
        market_orders=[
            make_order("a"),
            make_order("b", 7),
            make_order("c", 21),
            make_order("d", 21),
        ],
        order_items=[
            make_order_item("a", "0.70"),
            make_order_item("b", "1.90"),
            make_order_item("c", "0.40"),
            make_order_item("d", "0.40"),
        ],
    )
    heatmap_df = traffic.traffic_heatmap(facts)
    assert heatmap_df.count() == 28
    assert_same_rows(heatmap_df.dropna(), [("Morning", "Monday", 1, 1, 1)])


def test_states_are_ranked_by_revenue_of_top_categories_only(facts_of):
    names = "uvwxyz"
    facts = facts_of(
        market_orders=[make_order("a", customer="A"), make_order("b", customer="B")],
        customers=[
            {"customer_id": state, "customer_unique_id": state, "customer_state": state}
            for state in "AAB"
        ],
        order_items=[
            *[make_order_item("a", 10, name) for name in names],
            make_order_item("b", 55, "u"),
        ],
        products=[
            {"product_id": name, "product_category_name": name} for name in names
        ],
        category_translation=[
            {"product_category_name": name, "product_category_name_english": name}
            for name in names
        ],
    )
    top_state_df = categories.top_states_categories(facts, n_states=1)
    assert_same_rows(top_state_df, [("B", "u", Decimal("55.00"), 1, Decimal("55.00"))])


def test_purchases_are_numbered_chronologically_across_customer_ids(facts_of):
    facts = facts_of(
        market_orders=[
            make_order("z", 0, customer="c1"),
            make_order("b", 150, customer="c2"),
            make_order("a", 150, customer="c2"),
        ],
        customers=[
            {"customer_id": customer, "customer_unique_id": "person"}
            for customer in ("c1", "c2")
        ],
        order_items=[make_order_item("z"), make_order_item("b"), make_order_item("a")],
    )
    assert_same_rows(
        customers.purchase_sequence(facts).select("order_id", "purchase_no"),
        zip("zab", (1, 2, 3)),
    )


def test_delivery_reports_drop_all_duplicate_lines_unless_configured_to_keep_one(
    facts_of,
):
    facts = facts_of(
        market_orders=[make_order("a")],
        order_items=[
            make_order_item("a"),
            make_order_item("a"),
            make_order_item("a", product="other"),
        ],
    )
    assert_same_rows(delivery.delivery_clean(facts).select("product_id"), [("other",)])
    keep_one_facts = Facts(facts.tables, keep_repeated_lines=True)
    assert_same_rows(
        delivery.delivery_clean(keep_one_facts).select("product_id"),
        [("p",), ("other",)],
    )


def test_late_seller_marks_order_late_without_affecting_other_sellers(facts_of):
    facts = facts_of(
        market_orders=[make_order("a", delivered=31)],
        order_items=[
            make_order_item("a", seller="late", limit=19),
            make_order_item("a", seller="punctual"),
        ],
    )
    assert_same_rows(
        delivery.late_handover_split(facts), [("late deliver to carrier", 1, 100.0)]
    )
    assert_same_rows(
        delivery.seller_late_rate(facts),
        [("late", 1, 1, 100.0), ("punctual", 1, 0, 0.0)],
    )
    assert delivery.delivery_days_histogram(facts).isEmpty()


def test_delivery_days_filters_to_requested_categories(spark, sample):
    expected = query_rows(sample, sql.DELIVERY_DAYS_BY_CATEGORY)[:2]
    facts = Facts(Tables.from_parquet(spark, sample))
    assert_same_rows(
        delivery.delivery_days_by_category(facts, [row[0] for row in expected]),
        expected,
    )


def test_payment_columns_are_means_and_unknown_types_fail_only_in_strict_mode(facts_of):
    facts = facts_of(
        payments=[
            make_payment(1, "voucher", 10),
            make_payment(2, "voucher", 30),
            make_payment(3, "barter", 60),
        ]
    )
    assert_same_rows(
        payments.order_payment_matrix(facts),
        [("a", 0.0, 0.0, 0.0, 0.0, 20.0, 3, Decimal("100.00"))],
    )
    assert_same_rows(
        payments.payment_type_share(facts).select("label", "n_payments"),
        [("Voucher", 2), (None, 1)],
    )
    with pytest.raises(SparkRuntimeException, match="barter"):
        payments.payment_type_share(facts, strict=True).collect()


def test_maps_deduplicate_geolocations_per_state_and_zip_prefix(spark, facts_of):
    def make_geolocation(zip_prefix: int, lat: str | None, lng: str) -> dict:
        coordinates = {
            "geolocation_lat": lat and Decimal(lat),
            "geolocation_lng": Decimal(lng),
        }
        return {
            "geolocation_zip_code_prefix": zip_prefix,
            "geolocation_state": "AA",
            **coordinates,
        }

    facts = facts_of(
        market_orders=[make_order("a"), make_order("b", customer="far")],
        customers=[
            {"customer_id": "c", "customer_state": "AA", "customer_zip_code_prefix": 2},
            {"customer_id": "far", "customer_state": "ZZ"},
        ],
        order_reviews=[
            {"order_id": "a", "review_score": 5},
            {"order_id": "a", "review_score": 2},
            {"order_id": "b"},
        ],
        geolocation=[
            make_geolocation(2, "-0.1", "1"),
            make_geolocation(2, "3", "0"),
            make_geolocation(1, "8", "9"),
            make_geolocation(1, None, "0"),
        ],
    )
    state_scores_df = maps.state_review_scores(
        facts, create_local_df(spark, [("AA", 4)], "state string, map_id bigint")
    )
    geolocated_row = ("AA", 2, 3.5, Decimal("8.000000"), Decimal("9.000000"), 4)
    assert_same_rows(
        state_scores_df, [geolocated_row, ("ZZ", 0, None, None, None, None)]
    )
    assert_same_rows(maps.review_density_grid(facts), [(-1, 2, 2, 7, 3.5)])


def make_catalogue_tables(*names: str) -> dict:
    """Build product and translation tables that use each name as the product ID, category and English translation."""
    return {
        "products": [
            {"product_id": name, "product_category_name": name} for name in names
        ],
        "category_translation": [
            {"product_category_name": name, "product_category_name_english": name}
            for name in names
        ],
    }


def make_review(order_id: str, score: int | None) -> dict:
    return {"order_id": order_id, "review_score": score}


def test_small_reports_are_sorted(spark, sample):
    for report in (
        queries.monthly_revenue,
        queries.status_share_by_year,
        queries.daily_order_size,
    ):
        rows = report(spark, sample).collect()
        assert len(rows) > 10 and rows == sorted(rows)


def test_status_share_zero_fills_missing_statuses_and_ignores_nulls(facts_of):
    facts = facts_of(
        market_orders=[
            make_order("a"),
            make_order("b"),
            make_order("c", 0, "lost"),
            make_order("d", 0, None),
            make_order("e", 99),
        ]
    )
    assert [
        (*row[:3], str(row.pct))
        for row in revenue.status_share_by_year(facts).collect()
    ] == [
        (2017, "delivered", 2, "66.67"),
        (2017, "lost", 1, "33.33"),
        (2018, "delivered", 1, "100.00"),
        (2018, "lost", 0, "0.00"),
    ]


def test_worst_sellers_excludes_below_mean_volume_and_breaks_ties_by_id(facts_of):
    shipping_limits = {
        "small": [19],
        "y": [19, 20],
        "x": [20, 19],
        "large": [20, 20, 20],
    }
    items = [
        make_order_item(f"o{n}", seller=seller, limit=limit)
        for seller in shipping_limits
        for n, limit in enumerate(shipping_limits[seller])
    ]
    facts = facts_of(
        market_orders=[make_order(f"o{n}") for n in range(3)], order_items=items
    )
    expected = [("x", 1, 2, 1, 50.0), ("y", 2, 2, 1, 50.0), ("large", 3, 3, 0, 0.0)]
    assert_same_rows(delivery.worst_sellers(facts), expected)


def test_churn_percentages_use_all_customers_despite_row_limit(facts_of):
    unique_ids = dict(enumerate("abccddd"))
    facts = facts_of(
        market_orders=[
            make_order(f"o{n}", customer=f"c{n}") for n in [*unique_ids, "unknown"]
        ],
        customers=[
            {"customer_id": f"c{n}", "customer_unique_id": unique_id}
            for n, unique_id in unique_ids.items()
        ],
        order_items=[make_order_item(f"o{n}") for n in [*unique_ids, "unknown"]],
    )
    expected = [(1, 2, Decimal("50.00"), "2"), (2, 1, Decimal("25.00"), "1")]
    assert_same_rows(customers.churn_distribution(facts, n_rows=2), expected)


def test_category_scores_are_order_means_and_coverage_counts_reviews_per_item(facts_of):
    facts = facts_of(
        market_orders=[make_order("a"), make_order("b")],
        customers=[{"customer_id": "c", "customer_unique_id": "person"}],
        order_items=[
            make_order_item("a", product="y"),
            make_order_item("a", product="y"),
            make_order_item("b", product="x"),
            make_order_item("b", product="y"),
        ],
        order_reviews=[
            make_review("a", 1),
            make_review("a", 4),
            make_review("a", None),
        ],
        **make_catalogue_tables("x", "y"),
    )
    assert_same_rows(
        categories.category_worst_score(facts), [("x", 1, None, 1), ("y", 2, 2.5, 1)]
    )
    assert_same_rows(
        categories.category_review_coverage(facts, min_reviews=6),
        [("y", 6, 4, 1, False)],
    )


def test_order_totals_and_line_quantities_handle_duplicates_and_null_freight(
    spark, tmp_path
):
    item_rows = [{**make_order_item("a"), "freight_value": Decimal(2)}] * 2 + [
        make_order_item("a")
    ] * 3
    payment_rows = [make_payment(1, "voucher", 30)] * 2
    folder = write_tables(
        tmp_path,
        market_orders=[make_order("a"), make_order("b")],
        order_items=item_rows,
        payments=payment_rows,
    )
    assert sorted(warehouse.order_totals(spark, folder).collect()) == [
        ("a", 5, 50, 4, 60, 6),
        ("b", 0, 0, 0, 0, 0),
    ]
    lines_df = warehouse.collapse_item_quantity(spark, folder).select(
        "price", "quantity", "line_freight"
    )
    assert sorted(lines_df.collect()) == [(10, 2, 4), (10, 3, None)]


def test_crosstabs_skip_nulls_and_top_values_are_ranked_independently_of_hue(
    spark, tmp_path
):
    orders = {
        "a": ("y", "sent"),
        "b": ("y", "lost"),
        "c": ("x", None),
        "d": ("x", "sent"),
        "e": ("nobody", "sent"),
    }
    folder = write_tables(
        tmp_path,
        market_orders=[
            make_order(order_id, status=status, customer=customer_id)
            for order_id, (customer_id, status) in orders.items()
        ],
        customers=[{"customer_id": name, "customer_city": name} for name in "xyy"],
        order_reviews=[
            make_review("a", 5),
            make_review("d", 5),
            make_review("e", 5),
            make_review("e", 1),
            make_review("b", None),
        ],
    )
    expected_shares = [
        ("order_status", "sent", 5, 3, 0.75),
        ("order_status", "sent", 1, 1, 0.25),
    ]
    assert_same_rows(profiling.crosstab_share(spark, folder), expected_shares)
    assert_same_rows(
        profiling.top_values_by_hue(spark, folder, top=1),
        [("x", "sent", 1, 2, 1, 20.0)],
    )


def test_samples_and_approx_quartiles_come_from_source_rows(spark, sample):
    sampled_rows = Counter(map(tuple, profiling.sample_rows(spark, sample).collect()))
    assert sampled_rows.total() == 3 and sampled_rows <= Counter(
        query_rows(sample, "FROM order_items")
    )

    prices_sql = "SELECT product_category_name AS name, price FROM order_items JOIN products USING (product_id)"
    prices = Counter(query_rows(sample, f"{prices_sql} WHERE name IS NOT NULL"))
    sampled_prices = Counter(
        map(tuple, profiling.category_price_strips(spark, sample).collect())
    )
    category_sizes, sample_sizes = (
        Counter(name for name, _ in rows.elements())
        for rows in (prices, sampled_prices)
    )
    assert sampled_prices <= prices and sample_sizes == {
        name: min(size, 200) for name, size in category_sizes.items()
    }

    prices_by_seller = dict(
        query_rows(
            sample,
            "SELECT seller_id, list(price ORDER BY price) FROM order_items GROUP BY 1",
        )
    )
    for row in profiling.approx_price_quartiles(spark, sample).collect():
        seller_prices = prices_by_seller.pop(row.seller_id)
        assert (row.n_values, row.min_price, row.max_price) == (
            len(seller_prices),
            seller_prices[0],
            seller_prices[-1],
        )
        for quantile, estimate in [(0.25, row.q1), (0.5, row.median), (0.75, row.q3)]:
            rank_errors = [
                abs(rank - quantile * len(seller_prices))
                for rank, price in enumerate(seller_prices, 1)
                if price == estimate
            ]
            assert min(rank_errors) <= 0.001 * len(seller_prices) + 1
    assert not prices_by_seller


def test_missing_category_label_is_derived_from_name(spark, tmp_path):
    derived_labels = {
        "kites_and_tops": "Kites & Tops",
        "_inks__And_band_é2_tV": "Inks And Band É2 TV",
        "__": "",
    }
    labels_df = queries.category_display_labels(
        spark,
        write_tables(
            tmp_path, **make_catalogue_tables("hair_care", *derived_labels, "__")
        ),
    )
    assert_same_rows(
        labels_df,
        [
            ("hair_care", "Hair & Scalp", False),
            *[(*entry, True) for entry in derived_labels.items()],
        ],
    )


def test_approx_category_reach_is_within_tolerance(spark, sample, odd):
    for folder in (sample, odd):
        exact = {
            row[:3]: row[3:] for row in query_rows(folder, sql.EXACT_CATEGORY_REACH)
        }
        estimated = {
            row[:3]: row[3:]
            for row in queries.approx_category_reach(spark, folder).collect()
        }
        assert estimated.keys() == exact.keys()
        assert all(
            estimated[key] == pytest.approx(exact[key], rel=0.05, abs=2)
            for key in exact
        )


def scored_reviews(spark) -> sentiment.ScoredReviews:
    own_rows = [
        (name, value) for name in ("a", "b", "c", "fallback") for value in (0, 1)
    ] + [("few", 1), ("own only", 1)]
    external_rows = [
        ("a1", 0),
        ("a2", 0),
        ("a2", 1),
        ("b", 1),
        ("b", None),
        ("c", 1),
        ("few", 0),
        ("unknown", 0),
    ]
    schema = "category string, sentiment int"
    return sentiment.ScoredReviews(
        create_local_df(spark, own_rows, schema),
        create_local_df(spark, external_rows, schema),
    )


def test_sentiment_benchmark_flags_best_and_worst_eligible_categories(spark, facts_of):
    translations = {"a1": "a", "a2": "a", "b": "b", "c": "c", "few": "few"}
    facts = facts_of(
        category_translation=[
            {
                "product_category_name": name,
                "product_category_name_english": english_name,
            }
            for name, english_name in translations.items()
        ]
    )
    reviews = scored_reviews(spark)
    benchmark_df = sentiment.sentiment_benchmark(
        facts, reviews, min_own_rows=2, n=1, untranslated="fallback"
    )
    assert_same_rows(
        benchmark_df.select("category", "external_rows", "eligible", "gap", "side"),
        [
            ("fallback", 1, True, -0.5, "best"),
            ("a", 3, True, 1 / 3 - 0.5, None),
            ("b", 1, True, 0.5, None),
            ("c", 1, True, 0.5, "worst"),
            ("few", 1, False, -1.0, None),
        ],
    )
    assert_same_rows(
        sentiment.summarize_sentiment_gap(benchmark_df), [(4, 8, 6, -0.5, 0.5, 1 / 12)]
    )
    assert_same_rows(
        sentiment.summarize_sentiment_gap(benchmark_df.where("NOT eligible")),
        [(0, 0, 0, None, None, None)],
    )


def assert_stored_reports_match(
    spark, output_dir: str, report_names: list[str], folder: str
) -> None:
    def check_report(name: str) -> None:
        assert_matches_sql(
            spark.read.parquet(f"{output_dir}/{name}.parquet"),
            folder,
            getattr(sql, name.upper()),
        )

    parallel_map(spark, check_report, report_names)


def test_analysis_writes_all_reports_and_overwrites_previous_run(
    spark, odd, empty, tmp_path
):
    for folder in (odd, empty):
        row_counts = dict(
            queries.analysis_report(spark, folder, str(tmp_path)).collect()
        )
        assert len(row_counts) == 18
        assert row_counts == {
            name: len(query_rows(folder, getattr(sql, name.upper())))
            for name in row_counts
        }
        assert_stored_reports_match(spark, str(tmp_path), list(row_counts), folder)


def test_analysis_does_not_reshuffle_orders_for_each_report(spark, facts_of, tmp_path):
    ids = [str(n) for n in range(2000)]
    facts = facts_of(
        market_orders=[make_order(n, customer=n) for n in ids],
        order_items=[make_order_item(n) for n in ids],
        order_reviews=[{"order_id": n, "review_score": 5} for n in ids],
        customers=[{"customer_id": n, "customer_unique_id": n} for n in ids],
        **SINGLE_CATEGORY_TABLES,
    )
    jvm_context = spark.sparkContext._jsc.sc()
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": -1}):
        jvm_context.setJobGroup("analysis", "", False)
        write_analysis_reports(facts, f"{tmp_path}/reports")
        jvm_context.clearJobGroup()
    jvm_context.listenerBus().waitUntilEmpty()
    tracker = spark.sparkContext.statusTracker()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup("analysis")
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    executed_stage_ids = [
        stage_id for stage_id in stage_ids if tracker.getStageInfo(stage_id)
    ]
    shuffle_records = sum(
        jvm_context.statusStore().lastStageAttempt(stage_id).shuffleWriteRecords()
        for stage_id in executed_stage_ids
    )
    assert 1 < shuffle_records / len(ids) < 16


def test_skewed_order_lines_stay_distributed_across_partitions(spark, facts_of):
    lines = [make_order_item("huge" if n % 5 == 0 else str(n), n) for n in range(2000)]
    facts = facts_of(market_orders=[make_order("huge")], order_items=lines)
    shuffle_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    with settings(spark, shuffle_conf):
        facts.store_by_order()
    partition_sizes = Counter(
        facts.single_lines.selectExpr("spark_partition_id()").collect()
    )
    assert max(partition_sizes.values()) < 0.1 * len(lines)
    assert_same_rows(facts.shipments.select("order_id", "n_lines"), [("huge", 400)])
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"


def test_partitioned_facts_match_unpartitioned_on_duplicate_ids_and_unknown_customers(
    facts_of,
):
    facts = facts_of(
        market_orders=[
            make_order("a"),
            make_order("a"),
            make_order("b", customer="unknown"),
            make_order("c", customer=None),
            make_order(None),
        ],
        order_items=[
            make_order_item(order_id)
            for order_id in ["a", "b", "c", None, *map(str, range(200))]
        ],
        order_reviews=[
            {"order_id": "a", "review_score": 5},
            {"order_id": "b", "review_score": 2},
            {"review_score": 1},
        ],
        customers=[
            {"customer_id": "c", "customer_unique_id": unique_id}
            for unique_id in ("u", "u", None)
        ],
        **SINGLE_CATEGORY_TABLES,
    )
    partitioned_facts = Facts(facts.tables)
    partitioned_facts.store_by_order()
    for fact_tables in (facts, partitioned_facts):
        assert_same_rows(
            customers.churn_distribution(fact_tables).select(
                "order_count", "n_customers"
            ),
            [(2, 2)],
        )
        assert_same_rows(
            categories.category_worst_score(fact_tables), [("toys", 1, 2.0, 1)]
        )
        assert_same_rows(delivery.seller_late_rate(fact_tables), [("s", 4, 0, 0.0)])


def test_dashboard_writes_panels_and_headline(spark, sample, tmp_path):
    states_df = create_local_df(spark, [], "state string, map_id bigint")
    facts = Facts(Tables.from_parquet(spark, sample))
    [headline] = refresh_dashboard(
        facts, states_df, str(tmp_path), scored_reviews(spark)
    ).collect()

    [growth], [peak_day] = query_rows(sample, sql.REVENUE_GROWTH), query_rows(
        sample, sql.RECORD_DAY
    )
    delivery_status_sql = f"WITH {sql.CLEAN} SELECT count(DISTINCT order_id) FROM single GROUP BY delivery_status ORDER BY 1"
    (n_late,), (n_on_time,) = query_rows(sample, delivery_status_sql)
    assert_same_rows(
        [headline],
        [
            (
                *growth,
                *peak_day,
                f"${growth[1]:,}",
                f"{growth[2]:.2f}%",
                n_late,
                n_on_time,
            )
        ],
    )

    panels = {path.stem for path in tmp_path.iterdir()}
    panels_with_sql = [name for name in panels if hasattr(sql, name.upper())]
    assert panels - set(panels_with_sql) == {
        "headline",
        "state_review_scores",
        "sentiment_benchmark",
    }
    assert len(panels_with_sql) == 7
    assert_stored_reports_match(spark, str(tmp_path), panels_with_sql, sample)


def test_labels_are_added_to_category_panels_without_changing_other_data(
    spark, odd, tmp_path
):
    top_category = query_rows(odd, sql.TOP_CATEGORIES_BY_YEAR)[0][1]
    labels_df = create_local_df(
        spark, [(top_category, "Shown"), (top_category, "Shown twice")], LABEL_SCHEMA
    )
    states_df = create_local_df(spark, [], "state string, map_id bigint")
    refresh_dashboard(
        Facts(Tables.from_parquet(spark, odd)),
        states_df,
        str(tmp_path),
        labels=labels_df,
    )
    for name in ("top_categories_by_year", "top_states_categories"):
        panel_df = spark.read.parquet(f"{tmp_path}/{name}.parquet")
        assert_matches_sql(panel_df.drop("label"), odd, getattr(sql, name.upper()))
        assert all(
            row.label and (row.label == "Shown") == (row.category == top_category)
            for row in panel_df.collect()
        )
