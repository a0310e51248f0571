"""Reference DuckDB SQL for the commerce reports, written at order-line grain and not optimized for performance.

Tests compare the results of the Spark plans against these queries.
"""

from marketlens.warehouse.sql import PURCHASE_CALENDAR

SOLD = f"""
sold AS (
    SELECT i.*, o.* EXCLUDE (order_id), p.* EXCLUDE (product_id), c.* EXCLUDE (customer_id), {PURCHASE_CALENDAR},
           t.product_category_name_english AS category,
           if(isodow(order_purchase_timestamp) > 5, 'weekends', 'workdays') AS weekday,
           (order_delivered_customer_date::DATE - order_purchase_timestamp::DATE)::INT AS delivered_days,
           (order_estimated_delivery_date::DATE - order_delivered_customer_date::DATE)::INT AS slack_days,
           (shipping_limit_date::DATE - order_delivered_carrier_date::DATE)::INT AS handover_slack_days,
           if(slack_days < 0, 'late deliver', 'on time deliver') AS delivery_status,
           if(handover_slack_days < 0, 'late deliver to carrier', 'in time deliver to carrier') AS handover_status,
           CASE WHEN slack_days < -10 THEN 'late over 10 days'
                WHEN slack_days <= -5 THEN 'late from 5 days to 10 days'
                WHEN slack_days < 0 THEN 'late under 5 days'
                ELSE 'on time deliver' END AS band,
           r.review_score
    FROM order_items i
    JOIN market_orders o ON o.order_id = i.order_id AND o.order_status = 'delivered'
    LEFT JOIN products p ON p.product_id = i.product_id
    LEFT JOIN category_translation t ON t.product_category_name = p.product_category_name
    LEFT JOIN (SELECT DISTINCT * FROM customers) c ON c.customer_id = o.customer_id
    LEFT JOIN (SELECT order_id, avg(review_score) AS review_score FROM order_reviews GROUP BY 1) r
        ON r.order_id = i.order_id
)"""

CLEAN = f"""{SOLD},
single AS (
    SELECT * FROM sold
    QUALIFY count(*) OVER (PARTITION BY order_id, product_id, seller_id, price, shipping_limit_date::DATE) = 1
),
clean AS (
    SELECT * FROM single WHERE order_delivered_carrier_date IS NOT NULL AND order_delivered_customer_date IS NOT NULL
)"""

LOCATED = """
located AS (
    SELECT review_id, order_id, review_score::INT AS review_score, customer_state, geolocation_lat, geolocation_lng
    FROM order_reviews
    JOIN market_orders USING (order_id)
    JOIN (SELECT DISTINCT * FROM customers) USING (customer_id)
    LEFT JOIN (
        SELECT * FROM geolocation WHERE geolocation_lat IS NOT NULL AND geolocation_lng IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY geolocation_zip_code_prefix ORDER BY geolocation_lat, geolocation_lng) = 1
    ) ON geolocation_zip_code_prefix = customer_zip_code_prefix
)"""

_N_ORDERS = "count(DISTINCT order_id) AS n_orders"
_REVENUE = "sum(price)::DECIMAL(22, 2) AS revenue"
_REVENUE_K = "sum(price)::DOUBLE / 1000 AS revenue_k"
_ORDER_SIZE = "sum(price)::DOUBLE / count(DISTINCT order_id) AS order_size"
_ORDER_PCT = (
    "100 * count(DISTINCT order_id) / sum(count(DISTINCT order_id)) OVER () AS pct"
)
_DAYS = f"""{SOLD},
days AS (SELECT purchase_date, weekday, {_N_ORDERS}, {_REVENUE}, {_ORDER_SIZE} FROM sold GROUP BY 1, 2)"""
_SLOTS = f"""{SOLD},
slots AS (SELECT purchase_date, purchase_day, purchase_time, {_N_ORDERS}, {_ORDER_SIZE} FROM sold GROUP BY 1, 2, 3)"""


def _box_plot_sql(key: str, count: str) -> str:
    """Build a query for the box-plot statistics of column `v` in the `points` table, grouped by `key`."""
    return f"""
    SELECT {key}, count(*) AS {count}, any_value(q1) AS q1, any_value(q2) AS median, any_value(q3) AS q3,
           min(v) FILTER (inside)::DOUBLE AS whisker_low, max(v) FILTER (inside)::DOUBLE AS whisker_high,
           count(*) FILTER (NOT inside) AS n_outliers
    FROM (
        SELECT *, v BETWEEN q1 - 1.5 * (q3 - q1) AND q3 + 1.5 * (q3 - q1) AS inside
        FROM points JOIN (
            SELECT {key}, quantile_cont(v::DOUBLE, 0.25) AS q1, quantile_cont(v::DOUBLE, 0.5) AS q2,
                   quantile_cont(v::DOUBLE, 0.75) AS q3
            FROM points GROUP BY 1
        ) USING ({key})
    )
    GROUP BY 1"""


def half_even_pct(numerator: str, denominator: str) -> str:
    """Build a SQL expression for a percentage rounded half-to-even to two decimal places."""
    return f"(round_even(10000 * ({numerator}) / nullif({denominator}, 0), 0)::BIGINT * 0.01)"


SALES_LINES = f"""
WITH {SOLD}
SELECT order_id, product_id, seller_id, price, order_status, purchase_date, purchase_year, purchase_month,
       purchase_mmyyyy, purchase_day, purchase_time, weekday, category, customer_unique_id, customer_state,
       customer_city, order_delivered_customer_date, order_estimated_delivery_date, order_delivered_carrier_date,
       shipping_limit_date
FROM sold
"""

STATUS_SHARE_BY_YEAR = f"""
WITH known AS (
    SELECT year(order_purchase_timestamp)::INT AS purchase_year, order_status, order_id
    FROM market_orders WHERE order_status IS NOT NULL
),
grid AS (
    SELECT unnest((SELECT list(DISTINCT purchase_year) FROM known)) AS purchase_year, order_status
    FROM (SELECT DISTINCT order_status FROM known)
),
counts AS (
    SELECT purchase_year, order_status, count(order_id) AS n_orders
    FROM grid LEFT JOIN known USING (purchase_year, order_status) GROUP BY 1, 2
)
SELECT *, {half_even_pct("n_orders", "sum(n_orders) OVER (PARTITION BY purchase_year)")}::DECIMAL(5, 2) AS pct
FROM counts
"""

MONTHLY_REVENUE = f"""
WITH {SOLD}
SELECT purchase_year, purchase_month, purchase_mmyyyy AS month_label, {_N_ORDERS}, {_REVENUE_K}
FROM sold GROUP BY 1, 2, 3
"""

REVENUE_GROWTH = f"""
WITH {SOLD}
SELECT sum(price) FILTER (purchase_year = 2017)::DECIMAL(22, 2) AS base_revenue,
       sum(price) FILTER (purchase_year = 2018)::DECIMAL(22, 2) AS total_revenue,
       (total_revenue / nullif(base_revenue, 0) - 1) * 100 AS growth_pct
FROM sold WHERE purchase_month <= 8
"""

DAILY_REVENUE_IN_MONTH = f"""
WITH {SOLD}
SELECT purchase_date, {_N_ORDERS}, {_REVENUE_K} FROM sold WHERE purchase_year = 2017 AND purchase_month = 11 GROUP BY 1
"""

RECORD_DAY = f"""
WITH {_DAYS}
SELECT first(purchase_date ORDER BY revenue DESC, purchase_date) AS record_date, max(revenue) AS record_revenue
FROM days WHERE purchase_date BETWEEN '2017-11-01' AND '2017-11-30'
"""

DAILY_ORDER_SIZE = f"WITH {_DAYS} SELECT * FROM days"

DAILY_ORDER_HISTOGRAMS = f"""
WITH {_DAYS},
points AS (
    SELECT 'orders' AS metric, n_orders::DOUBLE AS v, 50 AS width FROM days
    UNION ALL SELECT 'order_size', order_size, 20 FROM days
),
placed AS (
    SELECT *, min(v) OVER (PARTITION BY metric) AS lo, max(v) OVER (PARTITION BY metric) AS hi,
           least(floor(round((v - lo) / width, 9)), greatest(1, ceil(round((hi - lo) / width, 9))) - 1)::BIGINT
               AS bin_no
    FROM points
)
SELECT metric, bin_no, lo + bin_no * width AS bin_start, count(*) AS n_days FROM placed GROUP BY 1, 2, 3
"""

TRAFFIC_HEATMAP = f"""
WITH {_SLOTS},
grid AS (
    SELECT ['Morning', 'Afternoon', 'Evening', 'Night'][cell // 7 + 1] AS purchase_time,
           dayname(DATE '2018-01-01' + (cell % 7)::INT) AS purchase_day, (cell + 1)::INT AS position
    FROM range(28) cells(cell)
)
SELECT purchase_time, purchase_day, position, trunc(avg(n_orders))::BIGINT AS mean_orders,
       trunc(round(avg(order_size), 9))::BIGINT AS mean_order_size
FROM grid LEFT JOIN slots USING (purchase_time, purchase_day) GROUP BY 1, 2, 3
"""

WORKDAY_VS_WEEKEND = f"""
WITH {_DAYS}
SELECT weekday, count(*) AS n_days, avg(n_orders) AS mean_orders, avg(order_size) AS mean_order_size
FROM days GROUP BY 1
"""

PERIOD_ORDER_SPREAD = f"""
WITH {_SLOTS}, points AS (SELECT purchase_time, n_orders AS v FROM slots)
{_box_plot_sql("purchase_time", "n_days")}
"""

TOP_CATEGORIES = f"""
WITH {SOLD}
SELECT category, row_number() OVER (ORDER BY sum(price) DESC, category)::INT AS rank_no,
       {_REVENUE_K}, {_N_ORDERS}, {_ORDER_SIZE}
FROM sold WHERE category IS NOT NULL GROUP BY 1 QUALIFY rank_no <= 20
"""

TOP_CATEGORIES_BY_YEAR = f"""
WITH {SOLD}, named AS (SELECT * FROM sold WHERE category IS NOT NULL)
SELECT purchase_year, category,
       row_number() OVER (PARTITION BY purchase_year ORDER BY sum(price) DESC, category)::INT AS rank_no, {_REVENUE}
FROM named
WHERE purchase_year IN (SELECT DISTINCT purchase_year FROM named ORDER BY 1 DESC LIMIT 2)
GROUP BY 1, 2 QUALIFY rank_no <= 5
"""

TOP_STATES_CATEGORIES = f"""
WITH {SOLD},
cells AS (
    SELECT customer_state, category, {_REVENUE}, count(*) AS n_lines
    FROM sold WHERE category IS NOT NULL AND customer_state IS NOT NULL GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY customer_state ORDER BY revenue DESC, category) <= 5
),
states AS (
    SELECT customer_state, sum(revenue)::DECIMAL(22, 2) AS state_revenue
    FROM cells GROUP BY 1 ORDER BY 2 DESC, 1 LIMIT 3
)
SELECT * FROM cells JOIN states USING (customer_state)
"""

CATEGORY_WORST_SCORE = f"""
WITH {SOLD}
SELECT category, row_number() OVER (ORDER BY count(DISTINCT customer_unique_id) DESC, category)::INT AS rank_no,
       min(review_score) AS min_score, count(DISTINCT customer_unique_id) AS n_customers
FROM sold WHERE category IS NOT NULL GROUP BY 1 QUALIFY rank_no <= 20
"""

CATEGORY_REVIEW_COVERAGE = """
WITH named AS (
    SELECT product_id, product_category_name_english AS category, count(*) OVER (PARTITION BY category) AS n_products
    FROM products JOIN category_translation USING (product_category_name)
)
SELECT category, count(*) AS n_reviews, count(review_score) AS n_scores, n_products, count(*) > 1000 AS selected
FROM order_reviews JOIN order_items USING (order_id) JOIN named USING (product_id)
GROUP BY category, n_products
"""

EXACT_CATEGORY_REACH = f"""
WITH {SOLD}
SELECT category, coalesce(purchase_year::VARCHAR, 'all') AS period, count(*) AS n_lines, {_N_ORDERS},
       count(DISTINCT customer_unique_id) AS n_customers
FROM sold WHERE category IS NOT NULL GROUP BY category, ROLLUP (purchase_year)
"""

CITY_REVENUE_BY_YEAR = f"""
WITH {SOLD}
SELECT purchase_year, customer_city, {_N_ORDERS}, {_REVENUE_K}
FROM sold WHERE purchase_year >= 2017 AND customer_city IN ('sao paulo', 'rio de janeiro', 'belo horizonte')
GROUP BY 1, 2
"""

PURCHASE_SEQUENCE = f"""
WITH {SOLD}
SELECT order_id, customer_unique_id, purchase_year, purchase_mmyyyy, sum(price)::DECIMAL(22, 2) AS order_value,
       row_number() OVER (PARTITION BY customer_unique_id ORDER BY min(order_purchase_timestamp), order_id)
           AS purchase_no
FROM sold WHERE customer_unique_id IS NOT NULL GROUP BY 1, 2, 3, 4
"""

CHURN_DISTRIBUTION = f"""
WITH {SOLD},
people AS (
    SELECT count(DISTINCT order_id) AS order_count FROM sold
    WHERE customer_unique_id IS NOT NULL GROUP BY customer_unique_id
)
SELECT order_count, count(*) AS n_customers,
       {half_even_pct("count(*)", "(SELECT count(*) FROM people)")}::DECIMAL(5, 2) AS pct,
       format('{{:,}}', count(*)) AS customers_text
FROM people GROUP BY 1 ORDER BY 1 LIMIT 5
"""

DELIVERY_LINES = f"""
WITH {SOLD}
SELECT order_id, order_item_id, product_id, seller_id, price, delivered_days, slack_days, handover_slack_days,
       delivery_status, handover_status, band, review_score
FROM sold
"""

DELIVERY_CLEAN = f"""
WITH {CLEAN}
SELECT order_id, product_id, seller_id, price, shipping_limit_date::DATE AS shipping_limit_day,
       order_delivered_carrier_date::DATE AS carrier_day, order_delivered_customer_date::DATE AS delivered_day,
       order_estimated_delivery_date::DATE AS estimated_day
FROM clean
"""


def _working_days_sql(start: str, end: str) -> str:
    """Build a SQL expression for the signed count of working days from `start` (inclusive) to `end` (exclusive)."""
    day_diff = f"({end}::DATE - {start}::DATE)"
    workdays = f"[step FOR step IN range(abs({day_diff})) IF isodow({start}::DATE + (sign({day_diff}) * step)::INT) <= 5]"
    return f"(sign({day_diff}) * len({workdays}))::INT"


DELIVERY_WORKING_DAYS = f"""
SELECT order_id,
       {_working_days_sql("order_purchase_timestamp", "order_delivered_customer_date")} AS working_days_to_deliver,
       {_working_days_sql("order_delivered_customer_date", "order_estimated_delivery_date")} AS working_days_slack
FROM market_orders
"""

DELIVERY_DAYS_HISTOGRAM = f"""
WITH {CLEAN},
points AS (SELECT any_value(delivered_days) AS v FROM clean GROUP BY order_id HAVING count(*) = 1),
placed AS (
    SELECT min(v) OVER () AS lo, max(v) OVER () AS hi,
           least((v - lo) // 5, greatest(1, ceil((hi - lo) / 5)) - 1)::INT AS bin_no
    FROM points
)
SELECT bin_no, lo + 5 * bin_no AS bin_start, count(*) AS n_orders FROM placed GROUP BY 1, 2
"""

DELIVERY_DAYS_BY_CATEGORY = f"""
WITH {CLEAN},
points AS (
    SELECT category, any_value(delivered_days) AS v FROM clean
    WHERE category IN (
        SELECT category FROM sold WHERE category IS NOT NULL GROUP BY 1 ORDER BY sum(price) DESC, category LIMIT 5)
    GROUP BY category, order_id HAVING count(*) = 1
)
{_box_plot_sql("category", "n_orders")}
"""

ON_TIME_SHARE = f"WITH {CLEAN} SELECT delivery_status, {_N_ORDERS}, {_ORDER_PCT} FROM clean GROUP BY 1"

LATE_BAND_SHARE = f"WITH {CLEAN} SELECT band, {_N_ORDERS}, {_ORDER_PCT} FROM clean WHERE slack_days < 0 GROUP BY 1"

LATE_HANDOVER_SPLIT = f"""
WITH {CLEAN},
late AS (
    SELECT order_id, if(bool_or(handover_slack_days < 0), 'late deliver to carrier', 'in time deliver to carrier')
               AS handover_status
    FROM clean WHERE slack_days < 0 GROUP BY 1
)
SELECT handover_status, {_N_ORDERS}, {_ORDER_PCT} FROM late GROUP BY 1
"""

SCORE_BY_PUNCTUALITY = f"""
WITH {CLEAN}
SELECT delivery_status, {_N_ORDERS}, avg(review_score) AS mean_score
FROM (SELECT DISTINCT order_id, delivery_status, review_score FROM clean WHERE review_score IS NOT NULL)
GROUP BY 1
"""

SELLER_LATE_RATE = f"""
WITH {CLEAN}
SELECT seller_id, {_N_ORDERS}, count(DISTINCT order_id) FILTER (handover_slack_days < 0) AS n_late,
       100 * n_late / n_orders AS late_pct
FROM clean GROUP BY 1
"""

WORST_SELLERS = f"""
WITH rates AS ({SELLER_LATE_RATE})
SELECT seller_id, row_number() OVER (ORDER BY late_pct DESC, seller_id)::INT AS rank_no, n_orders, n_late, late_pct
FROM rates WHERE n_orders >= (SELECT avg(n_orders) FROM rates) QUALIFY rank_no <= 10
"""

PAYMENT_TYPE_SHARE = """
SELECT payment_type,
       CASE payment_type WHEN 'credit_card' THEN 'Credit Card' WHEN 'boleto' THEN 'Ticket'
            WHEN 'voucher' THEN 'Voucher' WHEN 'debit_card' THEN 'Debit Card' WHEN 'not_defined' THEN 'Not Defined'
       END AS label,
       count(*) AS n_payments, 100 * count(*) / sum(count(*)) OVER () AS pct
FROM payments WHERE payment_type IS NOT NULL GROUP BY 1
"""

ORDER_PAYMENT_MATRIX = """
SELECT order_id,
       coalesce(avg(payment_value) FILTER (payment_type = 'boleto'), 0) AS boleto,
       coalesce(avg(payment_value) FILTER (payment_type = 'credit_card'), 0) AS credit_card,
       coalesce(avg(payment_value) FILTER (payment_type = 'debit_card'), 0) AS debit_card,
       coalesce(avg(payment_value) FILTER (payment_type = 'not_defined'), 0) AS not_defined,
       coalesce(avg(payment_value) FILTER (payment_type = 'voucher'), 0) AS voucher,
       max(payment_sequential)::INT AS max_sequential, sum(payment_value)::DECIMAL(22, 2) AS total_value
FROM payments GROUP BY 1
"""

# Compute the box-plot statistics in integer cents so that the outlier fences are exact.
PAYMENTS_ANALYSIS = f"""
WITH points AS (SELECT 1 AS everything, (100 * payment_value)::BIGINT AS v FROM payments),
box AS ({_box_plot_sql("everything", "n")}),
moments AS (
    SELECT count(*) AS n_payments, avg(payment_value) AS mean_value, stddev_pop(payment_value) AS std_value
    FROM payments
),
per_order AS (
    SELECT avg(total_value) AS mean_order_total, avg(max_sequential) AS mean_max_sequential,
           count(*) FILTER (max_sequential > 1) AS split_orders
    FROM ({ORDER_PAYMENT_MATRIX})
)
SELECT moments.*, q1 / 100 AS q1, median / 100 AS median, q3 / 100 AS q3, whisker_low / 100 AS whisker_low,
       whisker_high / 100 AS whisker_high, coalesce(n_outliers, 0) AS n_outliers, per_order.*
FROM moments POSITIONAL JOIN box POSITIONAL JOIN per_order
"""

SPLIT_PAYMENT_DETAIL = "SELECT * FROM payments QUALIFY max(payment_sequential) OVER (PARTITION BY order_id) > 1"

LOCATED_REVIEWS = f"WITH {LOCATED} SELECT * FROM located"

REVIEW_DENSITY_GRID = f"""
WITH {LOCATED}
SELECT floor(2 * geolocation_lat)::INT AS lat_cell, floor(2 * geolocation_lng)::INT AS lng_cell,
       count(*) AS n_reviews, sum(review_score)::BIGINT AS score_sum, avg(review_score) AS mean_score
FROM located WHERE review_score IS NOT NULL AND geolocation_lat IS NOT NULL GROUP BY 1, 2
"""
