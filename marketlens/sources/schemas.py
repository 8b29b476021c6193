"""Declared schemas of the raw marketplace tables, as the raw load delivers them.

Timestamps arrive as ``YYYY-MM-DD HH:MM:SS`` text (except review creation
dates), zip prefixes as text, money as doubles.  Every column is nullable;
the data tests, not the reader, enforce the constraints.
"""

from pyspark.sql.types import (BooleanType, DoubleType, LongType, StringType,
                               StructField, StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


S, L, D, T, B = StringType(), LongType(), DoubleType(), TimestampType(), BooleanType()

RAW_SCHEMAS: dict[str, StructType] = {
    "customers": _schema(
        ("customer_id", S), ("customer_unique_id", S), ("customer_zip_code_prefix", S),
        ("customer_city", S), ("customer_state", S)),
    "geolocation": _schema(
        ("geolocation_zip_code_prefix", S), ("geolocation_lat", D), ("geolocation_lng", D),
        ("geolocation_city", S), ("geolocation_state", S)),
    "order_headers": _schema(
        ("order_id", S), ("customer_id", S), ("order_status", S),
        ("order_purchase_timestamp", S), ("order_approved_at", S),
        ("order_delivered_carrier_date", S), ("order_delivered_customer_date", S),
        ("order_estimated_delivery_date", S)),
    "order_items": _schema(
        ("order_id", S), ("order_item_id", L), ("product_id", S), ("seller_id", S),
        ("shipping_limit_date", S), ("price", D), ("freight_value", D)),
    "order_payments": _schema(
        ("order_id", S), ("payment_sequential", L), ("payment_type", S),
        ("payment_installments", L), ("payment_value", D)),
    "order_reviews": _schema(
        ("review_id", S), ("order_id", S), ("review_score", L),
        ("review_creation_date", T), ("commented", B)),
    "products": _schema(
        ("product_id", S), ("product_category_name", S), ("product_name_lenght", L),
        ("product_description_lenght", L), ("product_photos_qty", L),
        ("product_weight_g", L), ("product_length_cm", L), ("product_height_cm", L),
        ("product_width_cm", L)),
    "sellers": _schema(
        ("seller_id", S), ("seller_zip_code_prefix", S), ("seller_city", S),
        ("seller_state", S)),
    "state_names": _schema(("name", S), ("abbreviation", S)),
}

# The eight transactional tables that are profiled (the province list is a seed).
RAW_TABLES = ("customers", "geolocation", "order_headers", "order_items",
              "order_payments", "order_reviews", "products", "sellers")
