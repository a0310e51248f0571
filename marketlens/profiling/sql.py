"""Reference DuckDB SQL for the profiling jobs. Tests compare the Spark results against these queries."""

from marketlens.plans.sql import SOLD
from marketlens.sources.schemas import COMMERCE_TABLES, FLOAT, TEXT, Field


def _column_overview_sql(table: str, field: Field) -> str:
    is_text = field.type == TEXT
    missing_predicate = f"{field.name} IS NULL" + (
        f" OR isnan({field.name})" if field.type == FLOAT else ""
    )
    kind, cardinality_expr = (
        ("categorical", f"count(DISTINCT {field.name})")
        if is_text
        else ("numeric", "0")
    )
    return f"""
    SELECT '{table}' AS table_name, '{field.name}' AS column_name, '{kind}' AS kind,
           '{field.type.simpleString()}' AS data_type, count(*) FILTER ({missing_predicate}) AS n_null,
           n_null / nullif(count(*), 0) AS null_fraction, {cardinality_expr} AS n_categories
    FROM {table}"""


DATA_OVERVIEW = "\nUNION ALL\n".join(
    _column_overview_sql(spec.name, field)
    for spec in COMMERCE_TABLES
    for field in spec.fields
)

CATEGORY_FREQUENCIES = """
WITH cells AS (
    SELECT 'order_status' AS feature, order_status AS value FROM market_orders
    UNION ALL SELECT 'customer_city', customer_city FROM customers
    UNION ALL SELECT 'customer_state', customer_state FROM customers
    UNION ALL SELECT 'product_category_name', product_category_name FROM products
    UNION ALL SELECT 'payment_type', payment_type FROM payments
),
counts AS (
    SELECT feature, value, count(*) AS n_rows, 100 * count(*) / sum(count(*)) OVER (PARTITION BY feature) AS pct_of_all
    FROM cells GROUP BY 1, 2
),
kept AS (
    SELECT feature, value, row_number() OVER (PARTITION BY feature ORDER BY n_rows DESC, value)::INT AS rank_no,
           n_rows, pct_of_all
    FROM counts WHERE value IS NOT NULL QUALIFY rank_no <= 10
)
SELECT *, 100 * n_rows / sum(n_rows) OVER (PARTITION BY feature) AS pct_of_kept FROM kept
"""

CROSSTAB_SHARE = """
WITH cells AS (
    SELECT unnest(['order_status', 'customer_state']) AS feature, unnest([order_status, customer_state]) AS value,
           review_score::INT AS review_score
    FROM order_reviews JOIN market_orders USING (order_id)
    LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
)
SELECT feature, value, review_score, count(*) AS n_reviews,
       count(*) / sum(count(*)) OVER (PARTITION BY feature, value) AS share
FROM cells WHERE value IS NOT NULL AND review_score IS NOT NULL GROUP BY 1, 2, 3
"""

DENSITY_BY_CLASS = """
WITH points AS (
    SELECT * FROM (
        SELECT unnest(['payment_value', 'payment_installments']) AS feature, payment_type,
               unnest([payment_value::DOUBLE, payment_installments::DOUBLE]) AS v
        FROM payments
    ) WHERE payment_type IS NOT NULL AND v IS NOT NULL
),
shapes AS (
    SELECT feature, payment_type, stddev_samp(v) * count(*) ** -0.2 AS h, min(v) - 3 * h AS lo, max(v) + 3 * h AS hi
    FROM points GROUP BY 1, 2 HAVING count(DISTINCT v) > 1
),
grid AS (
    SELECT *, lo + (hi - lo) * point_no / 199 AS x FROM (SELECT *, unnest(range(200))::INT AS point_no FROM shapes)
),
curves AS (
    SELECT feature, payment_type, point_no, x, avg(exp(-0.5 * ((x - v) / h) ** 2) / (h * sqrt(2 * pi()))) AS density
    FROM grid JOIN points USING (feature, payment_type) GROUP BY ALL
)
SELECT * REPLACE (if(density < 1e-12, 0, density) AS density) FROM curves
"""

LETTER_VALUES = """
WITH sorted AS (
    SELECT product_category_name, count(*) AS n_values, list(price::DOUBLE ORDER BY price) AS prices
    FROM order_items JOIN products USING (product_id) WHERE product_category_name IS NOT NULL GROUP BY 1
),
places AS (
    SELECT *, 0.5 ** (depth + 1) * (n_values - 1) AS low, n_values - 1 - low AS high
    FROM (SELECT *, unnest(generate_series(0, greatest(1, floor(log2(n_values))::INT - 3)))::INT AS depth FROM sorted)
)
SELECT product_category_name, depth, n_values,
       (1 - low % 1) * prices[floor(low)::INT + 1] + (low % 1) * prices[ceil(low)::INT + 1] AS lower_value,
       (1 - high % 1) * prices[floor(high)::INT + 1] + (high % 1) * prices[ceil(high)::INT + 1] AS upper_value
FROM places
"""

_LINE_FEATURE_TYPES = {
    "review_score": "double",
    "price": "decimal(12,2)",
    "freight_value": "decimal(12,2)",
    "delivered_days": "int",
    "slack_days": "int",
    "handover_slack_days": "int",
    "product_name_lenght": "float",
    "product_description_lenght": "float",
    "product_photos_qty": "smallint",
    "product_weight_g": "float",
    "product_length_cm": "float",
    "product_height_cm": "float",
    "product_width_cm": "float",
}

_CORRELATION_CTES = f"""{SOLD},
cells AS MATERIALIZED (
    SELECT line_no, unnest({list(_LINE_FEATURE_TYPES)}) AS feature,
           nullif(unnest([{", ".join(f"{name}::DOUBLE" for name in _LINE_FEATURE_TYPES)}]), 'NaN'::DOUBLE) AS v
    FROM (SELECT *, row_number() OVER () AS line_no FROM sold)
),
matrix AS (
    SELECT a.feature AS feature_a, b.feature AS feature_b, nullif(corr(a.v, b.v), 'NaN'::DOUBLE) AS correlation
    FROM cells a JOIN cells b USING (line_no) GROUP BY 1, 2
)"""

TARGET_CORRELATION = f"""
WITH {_CORRELATION_CTES},
candidates AS (
    SELECT feature_b AS feature, correlation FROM matrix
    WHERE feature_a = 'review_score' AND feature_b <> 'review_score' AND correlation IS NOT NULL
),
picked AS (
    SELECT unnest(['positive', 'negative']) AS direction, 'review_score' AS feature
    UNION ALL (SELECT 'positive', feature FROM candidates ORDER BY correlation DESC, feature LIMIT 10)
    UNION ALL (SELECT 'negative', feature FROM candidates ORDER BY correlation, feature LIMIT 10)
)
SELECT direction, a.feature AS feature_a, b.feature AS feature_b, correlation
FROM picked a JOIN picked b USING (direction) LEFT JOIN matrix ON feature_a = a.feature AND feature_b = b.feature
"""

LINE_FEATURE_OVERVIEW = f"""
WITH {_CORRELATION_CTES}
SELECT column_name, 'numeric' AS kind, data_type, count(line_no) - count(v) AS n_null,
       n_null / nullif(count(line_no), 0) AS null_fraction, 0::BIGINT AS n_categories,
       (SELECT correlation FROM matrix WHERE feature_a = 'review_score' AND feature_b = column_name) AS correlation
FROM (SELECT unnest({list(_LINE_FEATURE_TYPES)}) AS column_name, unnest({list(_LINE_FEATURE_TYPES.values())}) AS data_type)
LEFT JOIN cells ON feature = column_name GROUP BY column_name, data_type
"""

GROUP_MEAN_SUM = """
SELECT seller_state, row_number() OVER (ORDER BY avg(freight_value) DESC, seller_state)::INT AS rank_no,
       avg(freight_value) AS mean_freight, sum(freight_value)::DECIMAL(22, 2) AS sum_freight
FROM order_items JOIN sellers USING (seller_id) WHERE freight_value IS NOT NULL AND seller_state IS NOT NULL GROUP BY 1
"""

METRIC_LEADERS = f"""
WITH {SOLD},
states AS (
    SELECT customer_state, count(DISTINCT order_id)::DOUBLE AS n, sum(price)::DOUBLE AS revenue
    FROM sold WHERE customer_state IS NOT NULL GROUP BY 1
),
cells AS (
    SELECT *, avg(value) OVER (PARTITION BY metric) AS overall_mean
    FROM (
        SELECT unnest(['orders', 'revenue', 'order_size']) AS metric, customer_state,
               unnest([n, revenue, revenue / n]) AS value
        FROM states
    )
)
SELECT metric, 'top' AS side,
       row_number() OVER (PARTITION BY metric ORDER BY round(value, 9) DESC, customer_state)::INT AS rank_no,
       customer_state, value, overall_mean
FROM cells QUALIFY rank_no <= 5
UNION ALL
SELECT metric, 'bottom',
       row_number() OVER (PARTITION BY metric ORDER BY round(value, 9), customer_state)::INT AS rank_no,
       customer_state, value, overall_mean
FROM cells WHERE value > 0 QUALIFY rank_no <= 5
"""

ENCODE_FEATURES = """
WITH wide AS (
    SELECT order_id, (order_status IS NOT DISTINCT FROM 'delivered')::INT AS target, customer_state,
           dense_rank() OVER (ORDER BY customer_state NULLS LAST) AS state_no,
           (SELECT coalesce(sum(payment_value), 0) FROM payments WHERE order_id = o.order_id) AS paid,
           (SELECT coalesce(max(payment_installments), 0) FROM payments WHERE order_id = o.order_id) AS installments
    FROM market_orders o LEFT JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
)
SELECT order_id, unnest([0, 1, 1 + state_no])::INT AS feature_index,
       unnest(['payment_value', 'payment_installments', 'customer_state_' || coalesce(customer_state, 'nan')])
           AS feature,
       unnest([paid, installments, 1])::DOUBLE AS value, target
FROM wide
"""

TOP_VALUES_BY_HUE = """
WITH pairs AS (
    SELECT customer_city AS value, order_status AS hue
    FROM market_orders LEFT JOIN (SELECT DISTINCT customer_id, customer_city FROM customers) USING (customer_id)
),
ranked AS (
    SELECT value, count(*) AS value_rows, row_number() OVER (ORDER BY count(*) DESC, value)::INT AS rank_no
    FROM pairs WHERE value IS NOT NULL GROUP BY 1
)
SELECT value, hue, rank_no, value_rows, count(*) AS n_rows, 100 * n_rows / (SELECT count(*) FROM pairs) AS pct_of_all
FROM pairs JOIN ranked USING (value) WHERE rank_no <= 10 AND hue IS NOT NULL GROUP BY 1, 2, 3, 4
"""
