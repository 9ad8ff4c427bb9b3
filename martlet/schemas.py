"""Explicit schemas for the input tables. The library never infers an input schema."""

from pyspark.sql.types import (
    DataType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INTEGER = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)
TIMESTAMP = TimestampNTZType()
DEGREES = DoubleType()

# Order timestamp column names.
PURCHASE_TS = "order_purchase_ts"
APPROVAL_TS = "order_approved_ts"
CARRIER_HANDOVER_TS = "order_delivered_carrier_ts"
DELIVERY_TS = "order_delivered_customer_ts"
ESTIMATED_DELIVERY_TS = "order_estimated_delivery_ts"


def _build_schema(**columns: DataType) -> StructType:
    return StructType([StructField(name, dtype) for name, dtype in columns.items()])


ORDERS = _build_schema(
    order_id=TEXT,
    customer_id=TEXT,
    order_status=TEXT,
    order_purchase_ts=TIMESTAMP,
    order_approved_ts=TIMESTAMP,
    order_delivered_carrier_ts=TIMESTAMP,
    order_delivered_customer_ts=TIMESTAMP,
    order_estimated_delivery_ts=TIMESTAMP,
)
CUSTOMERS = _build_schema(
    customer_id=TEXT,
    customer_unique_id=TEXT,
    customer_zip_code_prefix=TEXT,
    customer_city=TEXT,
    customer_state=TEXT,
)
ORDER_ITEMS = _build_schema(
    order_id=TEXT,
    order_item_id=INTEGER,
    product_id=TEXT,
    seller_id=TEXT,
    shipping_limit_ts=TIMESTAMP,
    price=MONEY,
    freight_value=MONEY,
)
PAYMENTS = _build_schema(
    order_id=TEXT,
    payment_sequential=INTEGER,
    payment_type=TEXT,
    payment_installments=INTEGER,
    payment_value=MONEY,
)
ORDER_REVIEWS = _build_schema(
    review_id=TEXT,
    order_id=TEXT,
    review_score=INTEGER,
    review_comment_title=TEXT,
    review_creation_ts=TIMESTAMP,
    review_answer_ts=TIMESTAMP,
)
PRODUCTS = _build_schema(
    product_id=TEXT,
    product_category=TEXT,
    product_name_length=INTEGER,
    product_description_length=INTEGER,
    product_photos_qty=INTEGER,
    product_weight_g=INTEGER,
    product_length_cm=INTEGER,
    product_height_cm=INTEGER,
    product_width_cm=INTEGER,
)
SELLERS = _build_schema(
    seller_id=TEXT, seller_zip_code_prefix=TEXT, seller_city=TEXT, seller_state=TEXT
)
GEOLOCATION = _build_schema(
    geolocation_zip_code_prefix=TEXT,
    geolocation_lat=DEGREES,
    geolocation_lng=DEGREES,
    geolocation_city=TEXT,
    geolocation_state=TEXT,
)
CATEGORY_MAP = _build_schema(
    product_category_raw=TEXT, category_clean=TEXT, category_group=TEXT
)
ORDER_CHANGES = _build_schema(
    change_id=LONG,
    change_type=TEXT,
    change_ts=TIMESTAMP,
    arrival_ts=TIMESTAMP,
    **{field.name: field.dataType for field in ORDERS},
)
CSV_RECORDS = _build_schema(
    record_id=LONG,
    source_name=TEXT,
    file_name=TEXT,
    record_no=INTEGER,
    record_text=TEXT,
)

SOURCES = {
    "orders": ORDERS,
    "customers": CUSTOMERS,
    "order_items": ORDER_ITEMS,
    "payments": PAYMENTS,
    "order_reviews": ORDER_REVIEWS,
    "products": PRODUCTS,
    "sellers": SELLERS,
    "geolocation": GEOLOCATION,
}


def raw_name(source: str) -> str:
    """Return the raw table name for a source."""
    return f"raw_{source}"


RAW_TABLES = {raw_name(source): schema for source, schema in SOURCES.items()}
INPUT_TABLES = {
    **RAW_TABLES,
    "category_map": CATEGORY_MAP,
    "order_changes": ORDER_CHANGES,
    "csv_records": CSV_RECORDS,
}
