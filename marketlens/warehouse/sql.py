"""Reference DuckDB SQL for the warehouse jobs, over the raw tables. Tests compare the Spark results against it."""

from marketlens.warehouse.publish import ANALYSIS_TABLES

PURCHASE_CALENDAR = """
    order_purchase_timestamp::DATE AS purchase_date,
    year(order_purchase_timestamp)::INT AS purchase_year,
    month(order_purchase_timestamp)::INT AS purchase_month,
    strftime(order_purchase_timestamp, '%b-%y') AS purchase_mmyyyy,
    dayname(order_purchase_timestamp) AS purchase_day,
    hour(order_purchase_timestamp)::INT AS purchase_hour,
    CASE WHEN hour(order_purchase_timestamp) < 5 THEN 'Night'
         WHEN hour(order_purchase_timestamp) < 12 THEN 'Morning'
         WHEN hour(order_purchase_timestamp) < 17 THEN 'Afternoon'
         WHEN hour(order_purchase_timestamp) < 21 THEN 'Evening'
         ELSE 'Night' END AS purchase_time
"""

ENRICH_ORDERS = f"""
SELECT order_id, customer_id, order_status, order_purchase_timestamp, order_estimated_delivery_date,
       order_delivered_customer_date, order_delivered_carrier_date, {PURCHASE_CALENDAR}
FROM market_orders
"""

_REQUIRED_COLUMNS = {
    "market_orders": "order_id customer_id order_status order_purchase_timestamp order_estimated_delivery_date",
    "order_items": "order_id order_item_id product_id seller_id shipping_limit_date price freight_value",
    "customers": "customer_id customer_unique_id customer_zip_code_prefix customer_city customer_state",
    "sellers": "seller_id seller_zip_code_prefix seller_city seller_state",
    "products": "product_id",
    "payments": "order_id payment_sequential payment_type payment_installments payment_value",
    "order_reviews": "review_id order_id review_score review_creation_date review_answer_timestamp",
    "geolocation": "geolocation_zip_code_prefix geolocation_lat geolocation_lng geolocation_city geolocation_state",
}
_MAX_LENGTHS = {
    "market_orders": {"order_id": 32, "customer_id": 32, "order_status": 15},
    "order_items": {"order_id": 32, "product_id": 32, "seller_id": 32},
    "customers": {
        "customer_id": 32,
        "customer_unique_id": 32,
        "customer_city": 32,
        "customer_state": 2,
    },
    "sellers": {"seller_id": 32, "seller_city": 50, "seller_state": 2},
    "products": {"product_id": 32, "product_category_name": 50},
    "payments": {"order_id": 32, "payment_type": 20},
    "order_reviews": {"review_id": 32, "order_id": 32, "review_comment_title": 100},
    "geolocation": {"geolocation_city": 40, "geolocation_state": 2},
}
_PRIMARY_KEYS = {
    "market_orders": "order_id",
    "products": "product_id",
    "sellers": "seller_id",
}
_FOREIGN_KEYS = [
    ("market_orders", "customer_id", "customers"),
    ("order_items", "order_id", "market_orders"),
    ("order_items", "product_id", "products"),
    ("order_items", "seller_id", "sellers"),
    ("payments", "order_id", "market_orders"),
    ("order_reviews", "order_id", "market_orders"),
]
VIOLATION_CONDITIONS = [
    *[
        (
            table,
            column,
            "required",
            "false" if column == "order_status" else f"{column} IS NULL",
        )
        for table, columns in _REQUIRED_COLUMNS.items()
        for column in columns.split()
    ],
    *[
        (table, column, "length", f"length({column}) > {length}")
        for table, lengths in _MAX_LENGTHS.items()
        for column, length in lengths.items()
    ],
    *[
        (
            table,
            key,
            "primary_key",
            f"{key} IN (SELECT {key} FROM {table} GROUP BY 1 HAVING count(*) > 1)",
        )
        for table, key in _PRIMARY_KEYS.items()
    ],
    *[
        (table, key, "foreign_key", f"{key} NOT IN (SELECT {key} FROM {parent})")
        for table, key, parent in _FOREIGN_KEYS
    ],
]

CHECK_CONSTRAINTS = "\nUNION ALL\n".join(
    f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, count(*) AS violations"
    f" FROM {table} WHERE {condition}"
    for table, column, rule, condition in VIOLATION_CONDITIONS
)

DATABASE_ROUND_TRIP = "\nUNION ALL\n".join(f"""
    SELECT '{table}' AS table_name, column_name, counts[1] AS n_rows, counts[1] - counts[2] AS n_null,
           counts[3] AS n_distinct
    FROM (SELECT [count(*), count(COLUMNS(*)), count(DISTINCT COLUMNS(*))] AS '\\0' FROM {table})
    UNPIVOT (counts FOR column_name IN (COLUMNS(*)))
    """ for table in ANALYSIS_TABLES)

COLLAPSE_ITEM_QUANTITY = """
SELECT order_id, product_id, seller_id, shipping_limit_date, price, count(*) AS quantity,
       sum(freight_value)::DECIMAL(22, 2) AS line_freight
FROM order_items
GROUP BY order_id, product_id, seller_id, shipping_limit_date, price, freight_value
"""

ORDER_TOTALS = """
SELECT *, (paid - goods - freight)::DECIMAL(22, 2) AS balance
FROM (
    SELECT order_id,
        (SELECT count(*) FROM order_items WHERE order_id = o.order_id) AS n_units,
        (SELECT coalesce(sum(price), 0) FROM order_items WHERE order_id = o.order_id)::DECIMAL(22, 2) AS goods,
        (SELECT coalesce(sum(freight_value), 0) FROM order_items WHERE order_id = o.order_id)::DECIMAL(22, 2)
            AS freight,
        (SELECT coalesce(sum(payment_value), 0) FROM payments WHERE order_id = o.order_id)::DECIMAL(22, 2) AS paid
    FROM market_orders o
)
"""

# The remodelled order lines without their surrogate keys, whose values are arbitrary.
REMODELLED_LINES = f"""
SELECT totals.order_id, customer_unique_id, products.product_id, sellers.seller_id, shipping_limit_date, price,
       quantity, line_freight, (goods + freight)::DECIMAL(22, 2) AS order_total
FROM ({COLLAPSE_ITEM_QUANTITY}) AS lines
LEFT JOIN ({ORDER_TOTALS}) AS totals ON totals.order_id = lines.order_id
LEFT JOIN market_orders ON market_orders.order_id = lines.order_id
LEFT JOIN (SELECT DISTINCT customer_id, customer_unique_id FROM customers) USING (customer_id)
LEFT JOIN products ON products.product_id = lines.product_id
LEFT JOIN sellers ON sellers.seller_id = lines.seller_id
"""
