"""What lies behind unusual days and weeks: members of each dimension against their usual level."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.functions import COMPLETED_STATUSES, money_sum, week_ending_sunday, week_label
from marketlens.plans.anomaly import detect_anomalies, resample_series
from marketlens.session import materialize

# Per check: the order statuses that it counts, and whether it sums money or orders.
METRICS = {"sales": (COMPLETED_STATUSES, True), "orders": (COMPLETED_STATUSES, False),
           "cancellations": (("canceled",), False)}


def order_members(fact: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """``order_id, dimension, member``: an order's categories, sellers and province; NULL for what is unknown."""
    orders = fact.select("order_id", "customer_id")
    member = lambda rows, dimension, column: rows.select("order_id", F.lit(dimension).alias("dimension"), F.col(column).alias("member")).distinct()
    sold = orders.join(items.select("order_id", "product_id", "seller_id"), "order_id", "left")
    return (member(sold.join(products, "product_id", "left"), "category", "product_category_name")
            .unionByName(member(sold, "seller", "seller_id"))
            .unionByName(member(orders.join(customers, "customer_id", "left"), "province", "province")))


def anomaly_drivers(fact: DataFrame, items: DataFrame, products: DataFrame, customers: DataFrame) -> DataFrame:
    """Per flagged day or week and member: its amount, its mean over all points of the check, and the excess.

    An order counts in full for each of its members.  Members without orders at
    a point are listed with 0.
    """
    statuses = {status for of_metric, _ in METRICS.values() for status in of_metric}
    dated = fact.where(F.col("order_status").isin(*statuses) & F.col("order_purchase_timestamp").isNotNull())
    day = F.to_date("order_purchase_timestamp").alias("day")
    amounts = [F.coalesce(money_sum("payment_value"), F.lit(0).cast("decimal(18,2)")).alias("money"), F.count("*").alias("orders")]
    # From here on there are sums per day only.
    daily = materialize(dated.groupBy("order_status", day).agg(*amounts))
    by_member = materialize(dated.join(order_members(dated, items, products, customers), "order_id")
                            .groupBy("order_status", day, "dimension", "member").agg(*amounts))
    parts = []
    for metric, (of_metric, money) in METRICS.items():
        amount = F.col("money" if money else "orders")
        series = daily.where(F.col("order_status").isin(*of_metric)).groupBy("day").agg(F.sum(amount).alias("amount"))
        members = by_member.where(F.col("order_status").isin(*of_metric)).select("day", "dimension", "member", amount.cast("double").alias("amount"))
        for frequency, label in (("D", F.date_format("day", "yyyy-MM-dd")), ("W", week_label(week_ending_sunday(F.col("day"))))):
            points = resample_series(series, "day", "amount", frequency).select("index_id")
            flagged = detect_anomalies(series, "amount", "day", frequencies=(frequency,)).select("frequency", "index_id")
            at_points = (members.groupBy(label.alias("index_id"), "dimension", "member").agg(F.sum("amount").alias("value"))
                         .join(points, "index_id", "left_semi"))
            usual = (at_points.groupBy("dimension", "member").agg(F.sum("value").alias("total"))
                     .crossJoin(F.broadcast(points.agg(F.count("*").alias("points")))))
            # The result itself has a row for every flagged point and member.
            found = usual.crossJoin(F.broadcast(flagged)).alias("u").join(
                at_points.alias("p"), (F.col("u.index_id") == F.col("p.index_id")) & (F.col("u.dimension") == F.col("p.dimension"))
                & F.col("u.member").eqNullSafe(F.col("p.member")), "left")
            value, mean = F.coalesce("p.value", F.lit(0.0)), F.col("total") / F.col("points")
            parts.append(found.select(F.lit(metric).alias("metric"), "frequency", "u.index_id", "u.dimension", "u.member",
                                      value.alias("value"), mean.alias("usual"), (value - mean).alias("excess")))
    return reduce(DataFrame.unionByName, parts)
