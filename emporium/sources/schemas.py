"""Declared schemas of the nine raw marketplace extracts.

Types are fixed here and never inferred from the data: ids and codes are
text, money is decimal(12,2), times are wall-clock timestamps without zone.
"""

from __future__ import annotations

from pyspark.sql.types import (DecimalType, DoubleType, IntegerType, StringType,
                               StructField, StructType, TimestampNTZType)

MONEY = DecimalType(12, 2)
TS = TimestampNTZType()


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


RAW_SCHEMAS: dict[str, StructType] = {
    "shop_orders": _schema(
        ("order_id", StringType()), ("customer_id", StringType()), ("order_status", StringType()),
        ("order_purchase_timestamp", TS), ("order_approved_at", TS),
        ("order_delivered_carrier_date", TS), ("order_delivered_customer_date", TS),
        ("order_estimated_delivery_date", TS)),
    "shop_customers": _schema(
        ("customer_id", StringType()), ("customer_unique_id", StringType()),
        ("customer_zip_code_prefix", StringType()), ("customer_city", StringType()),
        ("customer_state", StringType())),
    "order_lines": _schema(
        ("order_id", StringType()), ("order_item_id", IntegerType()), ("product_id", StringType()),
        ("seller_id", StringType()), ("shipping_limit_date", TS), ("price", MONEY),
        ("freight_value", MONEY)),
    "order_payments": _schema(
        ("order_id", StringType()), ("payment_sequential", IntegerType()),
        ("payment_type", StringType()), ("payment_installments", IntegerType()),
        ("payment_value", MONEY)),
    "order_reviews": _schema(
        ("review_id", StringType()), ("order_id", StringType()), ("review_score", IntegerType()),
        ("review_comment_title", StringType()), ("review_comment_message", StringType()),
        ("review_creation_date", TS), ("review_answer_timestamp", TS)),
    "products": _schema(
        ("product_id", StringType()), ("product_category_name", StringType()),
        ("product_name_length", IntegerType()), ("product_description_length", IntegerType()),
        ("product_photos_qty", IntegerType()), ("product_weight_g", DoubleType()),
        ("product_length_cm", DoubleType()), ("product_height_cm", DoubleType()),
        ("product_width_cm", DoubleType())),
    "sellers": _schema(
        ("seller_id", StringType()), ("seller_zip_code_prefix", StringType()),
        ("seller_city", StringType()), ("seller_state", StringType())),
    "category_names": _schema(
        ("product_category_name", StringType()), ("product_category_name_english", StringType())),
    "geo_points": _schema(
        ("geolocation_zip_code_prefix", StringType()), ("geolocation_lat", DoubleType()),
        ("geolocation_lng", DoubleType()), ("geolocation_city", StringType()),
        ("geolocation_state", StringType())),
}

RAW_TABLES: tuple[str, ...] = tuple(RAW_SCHEMAS)

# The four order-keyed tables that can arrive incrementally.
ORDER_TABLES: tuple[str, ...] = ("shop_orders", "order_lines", "order_payments", "order_reviews")
