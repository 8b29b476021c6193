"""Staging: type and rename each raw table.

Staging is lenient (unreadable values become NULL and no row is dropped),
except for reviews, whose conversion is strict so bad review data stops the
build.  Geolocation is also reduced to one row per distinct point.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import parse_timestamp, parse_zip_prefix, to_money


def stage_customers(raw: DataFrame) -> DataFrame:
    """customer_id, customer_unique_id, zip_code_prefix (bigint), city, province."""
    return raw.select(
        "customer_id", "customer_unique_id",
        parse_zip_prefix("customer_zip_code_prefix").alias("zip_code_prefix"),
        F.col("customer_city").alias("city"), F.col("customer_state").alias("province"))


def stage_sellers(raw: DataFrame) -> DataFrame:
    """seller_id, zip_code_prefix (bigint), city, province."""
    return raw.select(
        "seller_id", parse_zip_prefix("seller_zip_code_prefix").alias("zip_code_prefix"),
        F.col("seller_city").alias("city"), F.col("seller_state").alias("province"))


def stage_geolocation(raw: DataFrame) -> DataFrame:
    """One row per distinct (zip_code_prefix, latitude, longitude).

    City and province come together from one raw row of the point: the
    smallest (city, province) pair, so reruns agree.  The aggregate combines
    map-side, so a hot zip with many repeated points does not overload a task.
    """
    typed = raw.select(
        parse_zip_prefix("geolocation_zip_code_prefix").alias("zip_code_prefix"),
        F.col("geolocation_lat").cast("double").alias("latitude"),
        F.col("geolocation_lng").cast("double").alias("longitude"),
        F.struct(F.col("geolocation_city").alias("city"),
                 F.col("geolocation_state").alias("province")).alias("_place"))
    return (typed.groupBy("zip_code_prefix", "latitude", "longitude")
            .agg(F.min("_place").alias("_place"))
            .select("zip_code_prefix", "latitude", "longitude", "_place.city", "_place.province"))


def stage_order_items(raw: DataFrame) -> DataFrame:
    """Items with a timestamp shipping limit and two-place decimal money; repeats kept."""
    return raw.select(
        "order_id", F.col("order_item_id").cast("bigint").alias("order_item_id"),
        "product_id", "seller_id",
        parse_timestamp("shipping_limit_date").alias("shipping_limit_date"),
        to_money("price").alias("price"), to_money("freight_value").alias("freight_value"))


def stage_order_payments(raw: DataFrame) -> DataFrame:
    """Payments with a two-place decimal value; repeats kept."""
    return raw.select(
        "order_id", F.col("payment_sequential").cast("bigint").alias("payment_sequential"),
        "payment_type", F.col("payment_installments").cast("bigint").alias("payment_installments"),
        to_money("payment_value").alias("payment_value"))


def stage_order_reviews(raw: DataFrame) -> DataFrame:
    """Reviews, strictly typed: a value that cannot be converted fails the job."""
    return raw.select(
        "review_id", "order_id",
        F.col("review_score").cast("double").alias("review_score"),
        F.col("review_creation_date").cast("timestamp").alias("review_creation_date"),
        F.col("commented").cast("boolean").alias("commented"))


ORDER_TIMESTAMPS = ("order_purchase_timestamp", "order_approved_at",
                    "order_delivered_carrier_date", "order_delivered_customer_date",
                    "order_estimated_delivery_date")


def stage_orders(raw: DataFrame) -> DataFrame:
    """Order headers with the five timestamp texts read as UTC instants (bad text is NULL)."""
    return raw.select("order_id", "customer_id", "order_status",
                      *[parse_timestamp(c).alias(c) for c in ORDER_TIMESTAMPS])


def stage_products(raw: DataFrame) -> DataFrame:
    """Products with the misspelt length columns renamed and measures as doubles."""
    return raw.select(
        "product_id", "product_category_name",
        F.col("product_name_lenght").cast("bigint").alias("product_name_length"),
        F.col("product_description_lenght").cast("bigint").alias("product_description_length"),
        F.col("product_photos_qty").cast("bigint").alias("product_photos_qty"),
        *[F.col(c).cast("double").alias(c) for c in
          ("product_weight_g", "product_length_cm", "product_height_cm", "product_width_cm")])
