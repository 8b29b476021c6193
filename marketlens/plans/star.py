"""Intermediate tables and the star schema built on the staged tables."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import FINALIZED_STATUSES, MONEY, money_sum

# The country's bounding box: zip centroids use only points strictly inside it.
LATITUDE_BOUNDS = (-30.0, 10.0)
LONGITUDE_BOUNDS = (-80.0, -30.0)


def zip_centroids(geo: DataFrame, lat_bounds=LATITUDE_BOUNDS, lon_bounds=LONGITUDE_BOUNDS) -> DataFrame:
    """Mean position per zip prefix over its distinct in-box points (staged geolocation).

    City and province come together from one kept point (the smallest pair).
    """
    lat, lon = F.col("latitude"), F.col("longitude")
    inside = ((lat > lat_bounds[0]) & (lat < lat_bounds[1])
              & (lon > lon_bounds[0]) & (lon < lon_bounds[1]))
    return (geo.where(inside)
            .groupBy("zip_code_prefix")
            .agg(F.min(F.struct("city", "province")).alias("_place"),
                 F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"))
            .select("zip_code_prefix", "_place.city", "_place.province", "latitude", "longitude"))


def order_item_totals(items: DataFrame) -> DataFrame:
    """Per order: summed item prices and summed freight (repeats each counted)."""
    return items.groupBy("order_id").agg(
        money_sum("price").alias("total_price"),
        money_sum("freight_value").alias("total_freight_value"))


def order_payment_totals(payments: DataFrame) -> DataFrame:
    """Per order: mean sequence and installments (rounded), payment types used, total paid.

    The type list is sorted so reruns agree; it holds at most the handful of
    distinct payment types, whatever the number of rows.
    """
    types = F.array_sort(F.collect_set("payment_type"))
    return payments.groupBy("order_id").agg(
        F.round(F.avg("payment_sequential"), 0).alias("payment_sequential"),
        F.when(F.size(types) > 0, F.array_join(types, ", ")).alias("payment_type"),
        F.round(F.avg("payment_installments"), 0).alias("payment_installments"),
        money_sum("payment_value").alias("payment_value"))


def fact_orders(orders: DataFrame, payment_totals: DataFrame,
                statuses=FINALIZED_STATUSES) -> DataFrame:
    """Cleansed orders with their payment summary (NULL where unpaid), in one join.

    An order is dropped when its status is exactly one of ``statuses`` and it
    has no payment at all; unpaid orders of other statuses (NULL included) stay.
    Every order with a payment row has a payment-totals row, so the same join
    decides cleansing and attaches the payment columns.
    """
    paid = payment_totals.withColumn("_paid", F.lit(True))
    finalized = F.coalesce(F.col("order_status").isin(*statuses), F.lit(False))
    return (orders.join(paid, "order_id", "left")
            .where(~finalized | F.col("_paid").isNotNull())
            .select(*orders.columns, "payment_sequential", "payment_type", "payment_installments",
                    "payment_value"))


def cleanse_orders(orders: DataFrame, payment_totals: DataFrame,
                   statuses=FINALIZED_STATUSES) -> DataFrame:
    """Staged orders minus finalized ones that have no payment row at all."""
    return fact_orders(orders, payment_totals, statuses).select(*orders.columns)


def finalized_customer_orders(fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Finalized orders of known customers: person, order, purchase time, amount paid."""
    return (fact.where(F.col("order_status").isin(*FINALIZED_STATUSES))
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .select("customer_unique_id", "order_id", "order_purchase_timestamp", "payment_value"))


def _with_centroid(people: DataFrame, centroids: DataFrame, states: DataFrame,
                   columns: list[str]) -> DataFrame:
    """Left-join a zip centroid and the province name of the centroid's province.

    The province list is a fixed 27-row lookup, so it is broadcast.
    """
    centre = centroids.select("zip_code_prefix", F.col("province").alias("_centroid_province"),
                              "latitude", "longitude")
    names = F.broadcast(states.select(F.col("abbreviation").alias("_centroid_province"),
                                      F.col("name").alias("province_name")))
    return (people.join(centre, "zip_code_prefix", "left")
            .join(names, "_centroid_province", "left")
            .select(*columns))


def dim_customers(customers: DataFrame, centroids: DataFrame, states: DataFrame) -> DataFrame:
    """Staged customers with their zip centroid and the centroid province's full name."""
    return _with_centroid(customers, centroids, states,
                          ["customer_id", "customer_unique_id", "zip_code_prefix", "city",
                           "province", "province_name", "latitude", "longitude"])


def dim_sellers(sellers: DataFrame, centroids: DataFrame, states: DataFrame) -> DataFrame:
    """Staged sellers with their zip centroid and the centroid province's full name."""
    return _with_centroid(sellers, centroids, states,
                          ["seller_id", "zip_code_prefix", "city", "province", "province_name",
                           "longitude", "latitude"])


# Default calendar span; the end date is exclusive.
CALENDAR_START = dt.date(2020, 1, 1)
CALENDAR_END = dt.date(2030, 12, 31)


def dim_date(spark: SparkSession, start: dt.date = CALENDAR_START,
             end: dt.date = CALENDAR_END) -> DataFrame:
    """One row per day in [start, end): calendar parts, names and a weekend flag.

    day_of_week counts Sunday as 1 and Saturday as 7.
    """
    days = spark.range(1).select(F.explode(F.sequence(
        F.lit(start), F.date_sub(F.lit(end), 1), F.expr("interval 1 day"))).alias("date"))
    days = days.where(F.lit(start) < F.lit(end))
    return days.select(
        "date", F.year("date").cast("bigint").alias("year"),
        F.month("date").cast("bigint").alias("month"),
        F.date_format("date", "MMMM").alias("month_name"),
        F.quarter("date").cast("bigint").alias("quarter"),
        F.dayofweek("date").cast("bigint").alias("day_of_week"),
        F.date_format("date", "EEEE").alias("day_name"),
        F.dayofweek("date").isin(1, 7).alias("is_weekend"))


def payment_differences(orders: DataFrame, payment_totals: DataFrame,
                        item_totals: DataFrame) -> DataFrame:
    """Finalized orders with payments and items: installments and paid minus (price + freight).

    Largest absolute difference first.
    """
    diff = (F.col("payment_value") - (F.col("total_price") + F.col("total_freight_value")))
    return (orders.where(F.col("order_status").isin(*FINALIZED_STATUSES)).select("order_id")
            .join(payment_totals.select("order_id", "payment_installments", "payment_value"), "order_id")
            .join(item_totals, "order_id")
            .select("order_id", "payment_installments",
                    F.lit(1).cast("bigint").alias("total_mismatches"),
                    F.round(diff, 2).cast(MONEY).alias("diff"),
                    F.lit(1).cast("bigint").alias("orders_with_diff"))
            .orderBy(F.abs(F.col("diff")).desc_nulls_last(), "order_id"))
