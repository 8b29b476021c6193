"""Analytical marts and metric queries over the star schema.

Conventions kept from the marketplace's reporting:

* "Revenue" is payments for customer, region and time measures, and price +
  freight for product, category and seller measures.
* Product and category figures count every order status; the others use
  delivered (or delivered and shipped) orders.
* Delivery days are whole 24-hour periods, except the seller mart, which
  counts calendar days.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import (COMPLETED_STATUSES, LEAST_MONEY, MONEY, calendar_days_between, money_sum,
                                  period_start, periods_between, whole_days_between)
from marketlens.operators.ordering import tile_borders, tile_by_borders
from marketlens.session import materialize

# Default one-year window for RFM scoring and cohorts (both ends inclusive).
WINDOW_START = dt.date(2017, 11, 1)
WINDOW_END = dt.date(2018, 11, 1)

# RFM segment by total score: (lowest score, segment), best first.
RFM_SEGMENTS = ((13, "Champions"), (10, "Loyal Customers"), (7, "Potential Loyalists"),
                (4, "At Risk"))
RFM_OTHER_SEGMENT = "Lost"


def _purchase_date() -> Column:
    return F.to_date("order_purchase_timestamp")


def customer_rfm(finalized: DataFrame, start: dt.date = WINDOW_START, end: dt.date = WINDOW_END,
                 ranges: int | None = None, recent_is_best: bool = False) -> DataFrame:
    """Recency, frequency and monetary scores and a segment per person.

    Quintiles are global, ties broken by person id, larger tiles first.  Only
    the people at the borders are searched for, so all are stored once.
    By default recency is scored as the marketplace's reports do: the stalest
    people get r_score 5; ``recent_is_best`` gives the most recent 5 instead.
    rfm_score adds the order count capped at 5, not f_score.
    """
    in_window = finalized.where(_purchase_date().between(F.lit(start), F.lit(end)))
    people = materialize(in_window.groupBy("customer_unique_id").agg(
        F.count("order_id").alias("total_orders"),
        money_sum("payment_value").alias("total_spent"),
        F.datediff(F.lit(end), F.max(_purchase_date())).cast("bigint").alias("recency_days"))
        .withColumn("_stale_first", -F.col("recency_days"))
        # People whose spending is unknown come before all others.
        .withColumn("_spent", F.coalesce(F.col("total_spent"), F.lit(LEAST_MONEY))))

    def tile(value: str) -> Column:
        return tile_by_borders(value, "customer_unique_id", tile_borders(people, value, "customer_unique_id", 5, ranges))

    orders, r_tile = F.col("total_orders"), tile("_stale_first")
    f_score = (F.when(orders == 1, 1).when(orders == 2, 3).when(orders <= 5, 4)
               .otherwise(5).cast("bigint"))
    scored = people.select("customer_unique_id", "total_orders", "total_spent", "recency_days",
                           (r_tile if recent_is_best else 6 - r_tile).cast("bigint").alias("r_score"), f_score.alias("f_score"),
                           tile("_spent").alias("m_score"))
    rfm_score = (F.col("r_score") + F.least(orders, F.lit(5)) + F.col("m_score")).cast("bigint")
    segment = F.lit(RFM_OTHER_SEGMENT)
    for lowest, name in reversed(RFM_SEGMENTS):
        segment = F.when(F.col("rfm_score") >= lowest, F.lit(name)).otherwise(segment)
    return (scored.withColumn("rfm_score", rfm_score)
            .withColumn("rfm_label", F.concat(F.col("r_score").cast("string"),
                                              F.col("f_score").cast("string"),
                                              F.col("m_score").cast("string")))
            .withColumn("rfm_segment", segment))


def customer_cohorts(finalized: DataFrame, start: dt.date = WINDOW_START,
                     end: dt.date = WINDOW_END, unit: str = "month", dense: bool = False) -> DataFrame:
    """Retention matrix by first-purchase period, plus one weighted-average row per index.

    Orders are first reduced to one row per (person, period), so the window
    that finds each person's first period holds at most one row per period,
    however many orders a person has.  By default a cohort with no activity
    at an index is left out of that index's weighted average, as the
    marketplace's mart does; ``dense`` counts every cohort old enough to
    have reached the index.
    """
    in_window = finalized.where(_purchase_date().between(F.lit(start), F.lit(end)))
    activity = (in_window.groupBy("customer_unique_id",
                                  period_start(_purchase_date(), unit).alias("order_period"))
                .agg(money_sum("payment_value").alias("spent"))
                .withColumn("cohort_period", F.min("order_period").over(
                    Window.partitionBy("customer_unique_id"))))
    cells = activity.groupBy("cohort_period", "order_period").agg(
        F.count(F.lit(1)).alias("active_customers"), money_sum("spent").alias("total_spent"))
    # A cohort's size is its activity in its own first period.  The cells table
    # holds one row per (cohort, period) pair, so this window stays small.
    size = F.max(F.when(F.col("order_period") == F.col("cohort_period"), F.col("active_customers")))
    detail = (cells.withColumn("customers_in_cohort", size.over(Window.partitionBy("cohort_period"))).select(
        "cohort_period", "order_period", "customers_in_cohort", "active_customers",
        F.round(F.col("active_customers") / F.col("customers_in_cohort"), 4).alias("retention_rate"),
        "total_spent",
        periods_between("cohort_period", "order_period", unit).alias("period_index"),
        F.lit(False).alias("is_weighted_average")))
    summary = detail.groupBy("period_index").agg(
        F.sum("customers_in_cohort").alias("customers_in_cohort"),
        F.sum("active_customers").alias("active_customers"),
        F.round(F.sum("total_spent"), 2).cast(MONEY).alias("total_spent"))
    if dense:
        last = period_start(F.lit(end), unit)
        sizes = detail.select("cohort_period", "customers_in_cohort").distinct()
        reach = (summary.select("period_index").crossJoin(F.broadcast(sizes))
                 .where(periods_between(F.col("cohort_period"), last, unit) >= F.col("period_index"))
                 .groupBy("period_index").agg(F.sum("customers_in_cohort").alias("_reach")))
        summary = (summary.join(reach, "period_index", "left")
                   .withColumn("customers_in_cohort", F.coalesce("_reach", "customers_in_cohort"))
                   .drop("_reach"))
    summary = summary.select(
        F.lit(None).cast("date").alias("cohort_period"), F.lit(None).cast("date").alias("order_period"),
        "customers_in_cohort", "active_customers",
        F.round(F.col("active_customers") / F.col("customers_in_cohort"), 4).alias("retention_rate"),
        "total_spent", "period_index", F.lit(True).alias("is_weighted_average"))
    return detail.unionByName(summary)


def delivered_item_rows(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Items of delivered orders that have a delivery time, with day counts, money and purchase time."""
    delivered = fact.where((F.col("order_status") == "delivered")
                           & F.col("order_delivered_customer_date").isNotNull()).select(
        "order_id", "customer_id", "order_purchase_timestamp", "order_delivered_carrier_date",
        "order_delivered_customer_date", "order_estimated_delivery_date")
    return items.select("order_id", "order_item_id", "seller_id", "price", "freight_value").join(delivered, "order_id").select(
        "order_id", "order_item_id", "seller_id", "customer_id",
        whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("actual_delivery_days"),
        whole_days_between("order_purchase_timestamp", "order_delivered_carrier_date")
        .alias("fulfillment_days"),
        whole_days_between("order_estimated_delivery_date", "order_delivered_customer_date")
        .alias("delay_vs_estimate"),
        F.coalesce(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"),
                   F.lit(False)).alias("on_time_flag"),
        "price", "freight_value", "order_purchase_timestamp")


DELIVERY_COLUMNS = ("order_id", "order_item_id", "seller_id", "customer_id", "actual_delivery_days",
                    "fulfillment_days", "delay_vs_estimate", "on_time_flag")


def delivery_performance(items: DataFrame, fact: DataFrame) -> DataFrame:
    """One row per item of a delivered order with a delivery time: day counts and on-time flag."""
    return delivered_item_rows(items, fact).select(*DELIVERY_COLUMNS)


def _delivered_items_only(items: DataFrame, fact: DataFrame) -> DataFrame:
    return items.join(fact.where(F.col("order_status") == "delivered").select("order_id"),
                      "order_id", "left_semi")


def product_performance(products: DataFrame, items: DataFrame, fact: DataFrame,
                        reviews: DataFrame, delivered_only: bool = False) -> DataFrame:
    """Per product: orders, units and revenue over all statuses; review and delivery over delivered.

    The review score of an item is its order's mean score, so an order with
    several reviews weighs once per item.  Unsold products get 0, 0 and NULLs.
    ``delivered_only`` restricts the counts and revenue to delivered orders too.
    """
    if delivered_only:
        items = _delivered_items_only(items, fact)
    delivered = fact.where(F.col("order_status") == "delivered").select(
        "order_id", F.lit(True).alias("_delivered"),
        whole_days_between("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("_days"))
    order_scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("_order_score"))
    sold = (items.select("product_id", "order_id",
                         (F.col("price") + F.col("freight_value")).alias("_revenue"))
            .join(delivered, "order_id", "left")
            .join(order_scores, "order_id", "left")
            .groupBy("product_id").agg(
                F.count_distinct("order_id").alias("total_orders"),
                F.count(F.lit(1)).alias("total_items_sold"),
                money_sum("_revenue").alias("total_revenue"),
                F.round(F.avg(F.when(F.col("_delivered"), F.col("_order_score"))), 2)
                .alias("avg_review_score"),
                F.round(F.avg("_days"), 2).alias("avg_delivery_days")))
    return (products.select("product_id", "product_category_name")
            .join(sold, "product_id", "left")
            .select("product_id", "product_category_name",
                    F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
                    F.coalesce("total_items_sold", F.lit(0)).cast("bigint").alias("total_items_sold"),
                    "total_revenue", "avg_review_score", "avg_delivery_days"))


def seller_performance(items: DataFrame, fact: DataFrame, reviews: DataFrame,
                       per_order_reviews: bool = False) -> DataFrame:
    """Per seller over delivered orders, weighting each (seller, order) by its distinct review scores.

    An order reviewed with several different scores repeats its items and
    revenue once per score, and the seller's rating is the mean of the
    distinct scores it received, as the marketplace's seller mart defines them.
    ``per_order_reviews`` counts each order once and rates the seller by the
    mean of its orders' mean scores instead.
    """
    delivered = fact.where(F.col("order_status") == "delivered").select(
        "order_id",
        calendar_days_between("order_purchase_timestamp", "order_delivered_customer_date")
        .alias("_days"))
    pairs = (items.select("seller_id", "order_id",
                          (F.col("price") + F.col("freight_value")).alias("_revenue"))
             .join(delivered, "order_id")
             .groupBy("seller_id", "order_id", "_days")
             .agg(F.count(F.lit(1)).alias("_items"), F.sum("_revenue").alias("_revenue")))
    if per_order_reviews:
        order_scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("_score"))
        return pairs.join(order_scores, "order_id", "left").groupBy("seller_id").agg(
            F.count_distinct("order_id").alias("total_orders"),
            F.sum("_items").cast("bigint").alias("total_items_sold"),
            money_sum("_revenue").alias("total_revenue"),
            F.avg("_days").alias("avg_delivery_days"),
            F.avg("_score").alias("avg_review_score"))
    scores = reviews.select("order_id", "review_score").distinct()
    combos = pairs.join(scores, "order_id", "left")
    return combos.groupBy("seller_id").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.sum("_items").cast("bigint").alias("total_items_sold"),
        money_sum("_revenue").alias("total_revenue"),
        F.avg("_days").alias("avg_delivery_days"),
        F.expr("avg(DISTINCT review_score)").alias("avg_review_score"))


def _daily_orders(fact: DataFrame, statuses) -> DataFrame:
    return (fact.where(F.col("order_status").isin(*statuses))
            .groupBy(_purchase_date().alias("order_purchase_date"))
            .agg(F.count_distinct("order_id").alias("total_daily_orders"),
                 money_sum("payment_value").alias("total_daily_revenue")))


def daily_completed_orders(fact: DataFrame) -> DataFrame:
    """Per UTC purchase date: delivered or shipped orders and their paid value."""
    return _daily_orders(fact, COMPLETED_STATUSES)


def daily_canceled_orders(fact: DataFrame) -> DataFrame:
    """Per UTC purchase date: canceled orders and their paid value."""
    return _daily_orders(fact, ("canceled",))


def daily_delivery_duration(delivered_rows: DataFrame) -> DataFrame:
    """Per UTC purchase date: mean delivery days over delivered item rows (2 places)."""
    return (delivered_rows.groupBy(_purchase_date().alias("order_purchase_date"))
            .agg(F.round(F.avg("actual_delivery_days"), 2).alias("days_to_delivery")))


def category_performance(products: DataFrame, items: DataFrame, fact: DataFrame | None = None,
                         delivered_only: bool = False) -> DataFrame:
    """Per product category (NULL is one category): orders, units and revenue, all statuses.

    Items are first reduced per (product, order), then joined to products, so
    a hot product's many rows shrink before the join shuffle.
    ``delivered_only`` (with ``fact``) counts items of delivered orders only.
    """
    if delivered_only:
        if fact is None:
            raise ValueError("delivered_only needs the order fact")
        items = _delivered_items_only(items, fact)
    per_order = items.groupBy("product_id", "order_id").agg(
        F.count(F.lit(1)).alias("_items"),
        F.sum(F.col("price") + F.col("freight_value")).alias("_revenue"))
    sold = (per_order.join(products.select("product_id", "product_category_name"), "product_id")
            .groupBy("product_category_name").agg(
                F.count_distinct("order_id").alias("total_orders"),
                F.sum("_items").alias("total_items_sold"),
                F.sum("_revenue").alias("total_revenue")))
    categories = products.select("product_category_name").distinct()
    joined = categories.join(
        sold.withColumnRenamed("product_category_name", "_category"),
        categories["product_category_name"].eqNullSafe(F.col("_category")), "left")
    return joined.select(
        "product_category_name",
        F.coalesce("total_orders", F.lit(0)).cast("bigint").alias("total_orders"),
        F.coalesce("total_items_sold", F.lit(0)).cast("bigint").alias("total_items_sold"),
        F.coalesce("total_revenue", F.lit(0)).cast(MONEY).alias("total_revenue"))


def region_performance(dim_customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per customer province as written (case kept) over delivered orders."""
    delivered = fact.where(F.col("order_status") == "delivered").select(
        "customer_id", "order_id", "payment_value")
    return (dim_customers.where(F.col("province").isNotNull())
            .select("customer_id", "customer_unique_id", "province", "latitude", "longitude")
            .join(delivered, "customer_id")
            .groupBy("province").agg(
                F.avg("latitude").alias("latitude"), F.avg("longitude").alias("longitude"),
                F.count_distinct("customer_unique_id").alias("total_customers"),
                F.count_distinct("order_id").alias("total_orders"),
                money_sum("payment_value").alias("total_spending")))


def business_metrics(fact: DataFrame, items: DataFrame, customers: DataFrame) -> DataFrame:
    """One row of headline figures over delivered orders."""
    delivered = fact.where(F.col("order_status") == "delivered")
    money = delivered.agg(
        F.count(F.lit(1)).alias("total_orders"),
        money_sum("payment_value").alias("total_revenue"),
        F.avg("payment_value").cast("double").alias("avg_order_value"))
    people = (delivered.select("customer_id")
              .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
              .agg(F.count_distinct("customer_unique_id").alias("total_customers")))
    sold = (items.select("order_id", "seller_id")
            .join(delivered.select("order_id"), "order_id", "left_semi")
            .agg(F.count(F.lit(1)).alias("total_items_ordered"),
                 F.count_distinct("seller_id").alias("total_sellers")))
    return people.crossJoin(sold).crossJoin(money).select(
        "total_customers", "total_sellers", "total_orders", "total_items_ordered",
        "total_revenue", "avg_order_value",
        F.coalesce(F.try_divide(F.col("total_items_ordered").cast("double"),
                                F.col("total_orders").cast("double")), F.lit(0.0))
        .alias("avg_basket_size"))


def monthly_metrics(fact: DataFrame, items: DataFrame) -> DataFrame:
    """Per UTC purchase month over delivered orders that have items.

    Items are joined to delivered orders once.  One row of each order is marked
    to stand for the order, in the partitions the join leaves, so orders, money,
    people and sellers all come from one aggregate by month.  Orders with an
    unreadable purchase time form one NULL month.
    """
    delivered = fact.where(F.col("order_status") == "delivered").select(
        "order_id", "customer_id", "payment_value",
        F.trunc(_purchase_date(), "month").alias("month"))
    of_order = Window.partitionBy("order_id", "month", "customer_id", "payment_value").orderBy("order_id")
    rows = (items.select("order_id", "seller_id").join(delivered, "order_id")
            .withColumn("_stands_for_order", F.row_number().over(of_order) == 1))
    return rows.groupBy("month").agg(
        F.count_if("_stands_for_order").alias("total_orders"),
        F.count_distinct("customer_id").alias("total_customers"),
        F.count_distinct("seller_id").alias("total_sellers"),
        F.count(F.lit(1)).alias("total_items_ordered"),
        money_sum(F.when(F.col("_stands_for_order"), F.col("payment_value"))).alias("total_revenue")).select(
        "*",
        F.round(F.col("total_revenue") / F.col("total_orders"), 2).cast("double")
        .alias("avg_order_value"),
        F.round(F.col("total_items_ordered") / F.col("total_orders"), 2).alias("avg_basket_size"))


def approx_monthly_people(fact: DataFrame, customers: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per purchase month: exact delivered orders and an HyperLogLog++ estimate of people.

    The sketch keeps a fixed-size register per month, so its memory does not
    grow with the data; ``rsd`` sets the relative standard deviation.
    """
    return (fact.where(F.col("order_status") == "delivered").select("customer_id", "order_id",
                                                                   "order_purchase_timestamp")
            .join(customers.select("customer_id", "customer_unique_id"), "customer_id")
            .groupBy(F.trunc(_purchase_date(), "month").alias("month"))
            .agg(F.count(F.lit(1)).alias("exact_orders"),
                 F.approx_count_distinct("customer_unique_id", rsd).alias("approx_people")))


def payment_type_summary(payments: DataFrame) -> DataFrame:
    """Per payment type (NULL is one type): rows, orders, value, share of all value, mean installments.

    Over every staged payment row, repeats included, so the shares add up to
    the money recorded in the payment table.
    """
    total = payments.agg(F.sum("payment_value").alias("_all"))
    return (payments.groupBy("payment_type").agg(
        F.count(F.lit(1)).alias("payment_rows"),
        F.count_distinct("order_id").alias("orders"),
        money_sum("payment_value").alias("total_value"),
        F.round(F.avg("payment_installments"), 2).alias("avg_installments"))
        .crossJoin(F.broadcast(total))
        .select("payment_type", "payment_rows", "orders", "total_value",
                F.round(F.try_divide(F.col("total_value").cast("double"), F.col("_all").cast("double")) * 100, 2)
                .alias("value_share_pct"),
                "avg_installments"))


def seller_monthly_performance(items: DataFrame, fact: DataFrame) -> DataFrame:
    """Per seller and UTC purchase month over delivered orders: orders, units, revenue,
    share of that month's revenue, on-time rate and mean delivery days.

    The monthly share divides by a per-month total joined back (one row per
    month), not by a window over each month's sellers, so a month with many
    sellers is never gathered into one task.  On-time figures use the items
    whose order has a delivery time; revenue is price + freight.
    """
    delivered = fact.where(F.col("order_status") == "delivered").select(
        "order_id", F.trunc(_purchase_date(), "month").alias("month"),
        F.col("order_delivered_customer_date").isNotNull().alias("_has_delivery"),
        whole_days_between("order_purchase_timestamp", "order_delivered_customer_date").alias("_days"),
        F.coalesce(F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date"),
                   F.lit(False)).alias("_on_time"))
    rows = items.select("order_id", "seller_id", (F.col("price") + F.col("freight_value")).alias("_rev")) \
        .join(delivered, "order_id")
    per_seller = rows.groupBy("seller_id", "month").agg(
        F.count_distinct("order_id").alias("total_orders"),
        F.count(F.lit(1)).alias("total_items_sold"),
        money_sum("_rev").alias("total_revenue"),
        F.count_if(F.col("_has_delivery")).alias("_delivered_items"),
        F.count_if(F.col("_has_delivery") & F.col("_on_time")).alias("_on_time_items"),
        F.avg("_days").alias("_avg_days"))
    per_month = per_seller.groupBy(F.col("month").alias("_month")).agg(
        F.sum("total_revenue").alias("_month_revenue"))
    return (per_seller.join(per_month, F.col("month").eqNullSafe(F.col("_month")))
            .select("seller_id", "month", "total_orders", "total_items_sold", "total_revenue",
                    F.round(F.try_divide(F.col("total_revenue").cast("double"),
                                         F.col("_month_revenue").cast("double")) * 100, 2)
                    .alias("month_revenue_pct"),
                    F.round(F.try_divide(F.col("_on_time_items") * 100.0, F.col("_delivered_items")), 2)
                    .alias("on_time_rate"),
                    F.round("_avg_days", 2).alias("avg_delivery_days")))
