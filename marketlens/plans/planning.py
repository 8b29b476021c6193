"""Tables for planning: sales with all subtotals, orders that wait, and expected demand."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import FAILED_STATUSES, money_sum
from marketlens.operators.shaping import with_totals

DIMENSIONS = {"month": "all_months", "province": "all_provinces", "product_category_name": "all_categories"}

STAGES = ("awaiting_approval", "awaiting_handover", "in_transit")


def sales_cube(items: DataFrame, fact: DataFrame, customers: DataFrame, products: DataFrame) -> DataFrame:
    """Delivered sales by month, province and category with every subtotal.

    Items shrink to one row per person and combination before the cube
    multiplies them.  An order has one month and one province but may have
    several categories, so it is counted in each category, and once, in its
    first category, where categories are summed over.  Only people need a
    distinct count.
    """
    orders = (fact.where(F.col("order_status") == "delivered")
              .select("order_id", "customer_id", F.to_date(F.trunc("order_purchase_timestamp", "month")).alias("month"))
              .join(customers.select("customer_id", "customer_unique_id", "province"), "customer_id", "left"))
    sold = (items.groupBy("order_id", "product_id")
            .agg(F.count("*").alias("units"), money_sum(F.col("price") + F.col("freight_value")).alias("revenue"))
            .join(products.select("product_id", "product_category_name"), "product_id", "left")
            .groupBy("order_id", "product_category_name").agg(F.sum("units").alias("units"), money_sum("revenue").alias("revenue")))
    in_order = Window.partitionBy("order_id").orderBy("product_category_name")
    by_person = (sold.withColumn("first", (F.row_number().over(in_order) == 1).cast("int")).join(orders, "order_id")
                 .groupBy("customer_unique_id", *DIMENSIONS)
                 .agg(F.count("*").alias("orders"), F.sum("first").alias("first"), F.sum("units").alias("units"),
                      money_sum("revenue").alias("revenue")))
    orders_once = F.when(F.grouping("product_category_name") == 1, F.sum("first")).otherwise(F.sum("orders"))
    return (by_person.cube(*DIMENSIONS)
            .agg(*[(F.grouping(name) == 1).alias(flag) for name, flag in DIMENSIONS.items()],
                 orders_once.alias("orders"), F.count_distinct("customer_unique_id").alias("people"),
                 F.sum("units").alias("units"), money_sum("revenue").alias("revenue")))


def order_backlog(orders: DataFrame) -> DataFrame:
    """Per day, orders waiting in each stage and orders past their promised date.

    Canceled and unavailable orders are left out, and delivered ones without a
    delivery time.  An order enters and leaves a stage on certain days; these
    changes are summed per day, and the running total is what waits.
    """
    status = F.coalesce("order_status", F.lit(""))
    counted = orders.where(F.col("order_purchase_timestamp").isNotNull() & ~status.isin(*FAILED_STATUSES)
                           & ~((status == "delivered") & F.col("order_delivered_customer_date").isNull()))
    never = F.lit(dt.date(9999, 12, 31))
    day = lambda column: F.coalesce(F.to_date(column), never)
    dates = counted.select(
        F.to_date("order_purchase_timestamp").alias("bought"), day("order_approved_at").alias("approved"),
        day("order_delivered_carrier_date").alias("handed"), day("order_delivered_customer_date").alias("delivered"),
        day("order_estimated_delivery_date").alias("promised"))
    # Each stage lasts from one day to the day before another.
    spans = {
        "awaiting_approval": (F.col("bought"), F.least("approved", "handed", "delivered")),
        "awaiting_handover": (F.greatest("bought", "approved"), F.least("handed", "delivered")),
        "in_transit": (F.greatest("bought", "handed"), F.col("delivered")),
        "overdue": (F.greatest("bought", "promised"), F.col("delivered")),
    }

    def change(name: str, at: Column, by: int) -> Column:
        start, end = spans[name]
        return F.when(start < end, F.struct(at.alias("day"), F.lit(name).alias("stage"), F.lit(by).alias("change")))

    changes = (dates.select(F.explode(F.array_compact(F.array(
        *[change(name, start, 1) for name, (start, _) in spans.items()],
        *[change(name, end, -1) for name, (_, end) in spans.items()]))).alias("c")).select("c.*")
        .groupBy("day").agg(*[F.sum(F.when(F.col("stage") == name, F.col("change"))).alias(name) for name in spans]))
    days = dates.agg(F.min("bought").alias("first"), F.max("bought").alias("last")).select(
        F.explode(F.sequence("first", "last")).alias("day"))
    # One row per calendar day, so a single window stays small.
    so_far = Window.orderBy("day")
    waiting = days.join(changes, "day", "left").select(
        "day", *[F.coalesce(F.sum(name).over(so_far), F.lit(0)).alias(name) for name in spans])
    return waiting.select("day", *STAGES, sum((F.col(s) for s in STAGES[1:]), F.col(STAGES[0])).alias("open_orders"), "overdue")


def demand_forecast(items: DataFrame, orders: DataFrame, products: DataFrame, start: dt.date = dt.date(2018, 10, 4),
                    days: int = 28, trend_days: int = 120, half_life: int = 60) -> DataFrame:
    """Items expected to be bought per category and day, for ``days`` days from ``start`` on.

    A single category sells too few items for a trend of its own.  So the sales
    of all categories are continued along a straight line through the last
    ``trend_days`` days, and each category gets its share of them.  In shares, an
    item counts half as much as one sold ``half_life`` days later.  Only sales
    before ``start`` are used; a category without any gets no rows.
    """
    sold = (items.groupBy("order_id", "product_id").agg(F.count("*").alias("units"))
            .join(products.select("product_id", "product_category_name"), "product_id")
            .join(orders.select("order_id", F.to_date("order_purchase_timestamp").alias("day")), "order_id")
            .where(F.col("day") < F.lit(start))
            .groupBy("product_category_name", "day").agg(F.sum("units").alias("units")))
    age = F.datediff(F.lit(start), "day")
    # From here on there is at most one row per category and day.
    shares = with_totals(sold.groupBy("product_category_name").agg(F.sum(F.col("units") * F.pow(F.lit(0.5), age / half_life)).alias("weighted")),
                         everything=F.sum("weighted"))
    since = F.greatest(F.min("day"), F.lit(start - dt.timedelta(trend_days)))
    calendar = sold.agg(since.alias("since")).select(F.explode(F.sequence("since", F.date_sub(F.lit(start), 1))).alias("day"))
    by_day = calendar.join(sold.groupBy("day").agg(F.sum("units").alias("units")), "day", "left").select(
        (-age).alias("at"), F.coalesce("units", F.lit(0)).alias("units"))
    # One day alone has no slope.
    line = by_day.agg(F.coalesce(F.regr_slope("units", "at"), F.lit(0.0)).alias("slope"), F.avg("at").alias("middle"), F.avg("units").alias("level"))
    coming = items.sparkSession.range(days).crossJoin(line).select(
        F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"),
        F.greatest(F.col("level") + F.col("slope") * (F.col("id") - F.col("middle")), F.lit(0.0)).alias("expected"))
    return shares.crossJoin(F.broadcast(coming)).select(
        "product_category_name", "day", (F.col("weighted") / F.col("everything") * F.col("expected")).alias("units"))
