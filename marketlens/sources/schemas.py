"""Schemas and warehouse constraints for every input table.

Raw rows may violate the constraints, so every column is read as nullable and string lengths are not enforced on read.
"""

from dataclasses import dataclass

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DecimalType,
    FloatType,
    IntegerType,
    LongType,
    ShortType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
SMALLINT = ShortType()
INT = IntegerType()
BIGINT = LongType()
FLOAT = FloatType()
MONEY = DecimalType(12, 2)
DEGREES = DecimalType(9, 6)
DATE = DateType()
LOCAL_TIME = TimestampNTZType()


@dataclass(frozen=True)
class Field:
    """A column definition. For a foreign key, `parent` names the referenced table, which uses the same column name."""

    name: str
    type: DataType
    required: bool = False
    max_length: int | None = None
    default: str | None = None
    parent: str | None = None


@dataclass(frozen=True)
class TableSpec:
    """A table's name, columns and primary key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(field.name, field.type) for field in self.fields]
        )


def _id(name: str, parent: str | None = None) -> Field:
    return Field(name, TEXT, required=True, max_length=32, parent=parent)


_COMMON_ORDER_FIELDS = (
    _id("order_id"),
    _id("customer_id", parent="customers"),
    Field("order_status", TEXT, required=True, max_length=15, default="created"),
    Field("order_purchase_timestamp", LOCAL_TIME, required=True),
)

MARKET_ORDERS = TableSpec(
    "market_orders",
    (
        *_COMMON_ORDER_FIELDS,
        Field("order_approved_at", LOCAL_TIME),
        Field("order_delivered_carrier_date", LOCAL_TIME),
        Field("order_delivered_customer_date", LOCAL_TIME),
        Field("order_estimated_delivery_date", LOCAL_TIME, required=True),
    ),
    primary_key="order_id",
)

ENRICHED_ORDERS = TableSpec(
    "market_orders",
    (
        *_COMMON_ORDER_FIELDS,
        Field("order_estimated_delivery_date", LOCAL_TIME, required=True),
        Field("order_delivered_customer_date", LOCAL_TIME),
        Field("order_delivered_carrier_date", LOCAL_TIME),
        Field("purchase_date", DATE),
        Field("purchase_year", INT),
        Field("purchase_month", INT),
        Field("purchase_mmyyyy", TEXT),
        Field("purchase_day", TEXT),
        Field("purchase_hour", INT),
        Field("purchase_time", TEXT),
    ),
    primary_key="order_id",
)

ORDER_ITEMS = TableSpec(
    "order_items",
    (
        _id("order_id", parent="market_orders"),
        Field("order_item_id", INT, required=True),
        _id("product_id", parent="products"),
        _id("seller_id", parent="sellers"),
        Field("shipping_limit_date", LOCAL_TIME, required=True),
        Field("price", MONEY, required=True),
        Field("freight_value", MONEY, required=True),
    ),
)

CUSTOMERS = TableSpec(
    "customers",
    (
        _id("customer_id"),
        _id("customer_unique_id"),
        Field("customer_zip_code_prefix", BIGINT, required=True),
        Field("customer_city", TEXT, required=True, max_length=32),
        Field("customer_state", TEXT, required=True, max_length=2),
    ),
)

SELLERS = TableSpec(
    "sellers",
    (
        _id("seller_id"),
        Field("seller_zip_code_prefix", BIGINT, required=True),
        Field("seller_city", TEXT, required=True, max_length=50),
        Field("seller_state", TEXT, required=True, max_length=2),
    ),
    primary_key="seller_id",
)

PRODUCTS = TableSpec(
    "products",
    (
        _id("product_id"),
        Field("product_category_name", TEXT, max_length=50),
        Field("product_name_lenght", FLOAT),
        Field("product_description_lenght", FLOAT),
        Field("product_photos_qty", SMALLINT),
        Field("product_weight_g", FLOAT),
        Field("product_length_cm", FLOAT),
        Field("product_height_cm", FLOAT),
        Field("product_width_cm", FLOAT),
    ),
    primary_key="product_id",
)

PAYMENTS = TableSpec(
    "payments",
    (
        _id("order_id", parent="market_orders"),
        Field("payment_sequential", SMALLINT, required=True),
        Field("payment_type", TEXT, required=True, max_length=20),
        Field("payment_installments", SMALLINT, required=True),
        Field("payment_value", MONEY, required=True),
    ),
)

ORDER_REVIEWS = TableSpec(
    "order_reviews",
    (
        _id("review_id"),
        _id("order_id", parent="market_orders"),
        Field("review_score", SMALLINT, required=True),
        Field("review_comment_title", TEXT, max_length=100),
        Field("review_comment_message", TEXT),
        Field("review_creation_date", LOCAL_TIME, required=True),
        Field("review_answer_timestamp", LOCAL_TIME, required=True),
    ),
)

GEOLOCATION = TableSpec(
    "geolocation",
    (
        Field("geolocation_zip_code_prefix", BIGINT, required=True),
        Field("geolocation_lat", DEGREES, required=True),
        Field("geolocation_lng", DEGREES, required=True),
        Field("geolocation_city", TEXT, required=True, max_length=40),
        Field("geolocation_state", TEXT, required=True, max_length=2),
    ),
)

CATEGORY_TRANSLATION = TableSpec(
    "category_translation",
    (
        Field("product_category_name", TEXT),
        Field("product_category_name_english", TEXT),
    ),
)

EXTERNAL_REVIEWS = TableSpec(
    "external_reviews",
    (
        Field("category", TEXT),
        Field("row_index", BIGINT),
        Field("score", INT),
        Field("comment", TEXT),
    ),
)

FETCHED_PAGES = TableSpec(
    "fetched_pages",
    (
        Field("fetch_id", BIGINT),
        Field("url", TEXT),
        Field("start_category", TEXT),
        Field("fetched_at", LOCAL_TIME),
        Field("status", INT),
        Field("body", TEXT),
    ),
)

PAYLOAD_FILES = TableSpec(
    "payload_files",
    (Field("file_id", BIGINT), Field("category", TEXT), Field("body", TEXT)),
)

WORD_RULES = TableSpec(
    "word_rules",
    (
        Field("rule_no", BIGINT),
        Field("kind", TEXT),
        Field("entry", TEXT),
        Field("min_stem", INT),
        Field("replacement", TEXT),
        Field("exceptions", ArrayType(TEXT)),
    ),
)

COMMERCE_TABLES = (
    MARKET_ORDERS,
    ORDER_ITEMS,
    CUSTOMERS,
    SELLERS,
    PRODUCTS,
    PAYMENTS,
    ORDER_REVIEWS,
    GEOLOCATION,
)
TABLE_SPECS = {
    spec.name: spec
    for spec in (
        *COMMERCE_TABLES,
        CATEGORY_TRANSLATION,
        EXTERNAL_REVIEWS,
        FETCHED_PAGES,
        PAYLOAD_FILES,
        WORD_RULES,
    )
}
