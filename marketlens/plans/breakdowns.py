"""Breakdowns of orders by status, review score, city, route and category.

All build on the staged tables and the order fact.  "Delivered" means the
status exactly as written; an order is late if it was delivered after the
estimated time or has none.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.functions import money_sum
from marketlens.operators.shaping import percent, with_totals

# Latin letters with accents, and what they are without.
ACCENTED, PLAIN = "áàâãäåçéèêëíìîïñóòôõöúùûüýÿ", "aaaaaaceeeeiiiinooooouuuuyy"
WHITE_SPACE = r"[\s\p{Z}]+"


def delivered_orders(fact: DataFrame) -> DataFrame:
    """``order_id, late`` of each delivered order with a delivery time."""
    punctual = F.col("order_delivered_customer_date") <= F.col("order_estimated_delivery_date")
    return (fact.where((F.col("order_status") == "delivered") & F.col("order_delivered_customer_date").isNotNull())
            .groupBy("order_id").agg(F.max(~F.coalesce(punctual, F.lit(False))).alias("late")))


def order_status_summary(orders: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """Per purchase month and status exactly as written: orders, their share of the month, paid value."""
    summary = (orders.join(payment_totals.select("order_id", "payment_value"), "order_id", "left")
               .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"), "order_status")
               .agg(F.count("*").alias("orders"), money_sum("payment_value").alias("paid_value")))
    # A month has few statuses, so its window stays small.
    of_month = F.sum("orders").over(Window.partitionBy("month"))
    return summary.select("month", "order_status", "orders", percent(F.col("orders"), of_month, None).alias("order_percent"), "paid_value")


def review_score_distribution(reviews: DataFrame, fact: DataFrame) -> DataFrame:
    """Per review score: reviews, orders, and how many of these were reviewed again or delivered late.

    Rows equal in every column are one review.
    """
    by_order = reviews.distinct().groupBy("order_id", "review_score").agg(F.count("*").alias("reviews"))
    # An order has at most one row per score here; reviews without an order belong to none.
    in_all = by_order.where(F.col("order_id").isNotNull()).groupBy("order_id").agg(F.sum("reviews").alias("in_all"))
    scores = (by_order.join(in_all, "order_id", "left").join(delivered_orders(fact), "order_id", "left")
              .groupBy(F.col("review_score").cast("double").alias("review_score"))
              .agg(F.sum("reviews").alias("reviews"), F.count("order_id").alias("orders"),
                   (F.avg((F.col("in_all") > 1).cast("int")) * 100).alias("repeat_percent"),
                   (F.avg(F.col("late").cast("int")) * 100).alias("late_percent")))
    return with_totals(scores, all_reviews=F.sum("reviews")).select(
        "review_score", "reviews", percent(F.col("reviews"), F.col("all_reviews"), None).alias("review_percent"),
        "orders", "repeat_percent", "late_percent")


def plain_city(city: Column) -> Column:
    """A city's name in lower case, without accents, outer white space or runs of inner white space."""
    letters = F.regexp_replace(F.translate(F.lower(city), ACCENTED, PLAIN), r"\p{M}+", "")
    return F.trim(F.regexp_replace(letters, WHITE_SPACE, " "))


def city_performance(customers: DataFrame, fact: DataFrame) -> DataFrame:
    """Per province and city, whose spellings are brought together: customers, orders and spending."""
    places = customers.select("customer_id", "customer_unique_id",
                              F.upper(F.regexp_replace("province", f"^{WHITE_SPACE}|{WHITE_SPACE}$", "")).alias("province"),
                              plain_city(F.col("city")).alias("city"))
    return (fact.where(F.col("order_status") == "delivered").select("customer_id", "payment_value")
            .join(places, "customer_id").groupBy("province", "city")
            .agg(F.count_distinct("customer_unique_id").alias("total_customers"), F.count("*").alias("total_orders"),
                 money_sum("payment_value").alias("total_spending")))


def delivery_routes(delivered_items: DataFrame, sellers: DataFrame, customers: DataFrame) -> DataFrame:
    """Per seller and customer province as written: punctuality, delivery days and freight of delivered items."""
    return (delivered_items
            .join(sellers.select("seller_id", F.col("province").alias("seller_province")), "seller_id", "left")
            .join(customers.select("customer_id", F.col("province").alias("customer_province")), "customer_id", "left")
            .groupBy("seller_province", "customer_province")
            .agg(F.count("*").alias("items"), (F.avg(F.col("on_time_flag").cast("int")) * 100).alias("on_time_percent"),
                 F.avg("actual_delivery_days").alias("avg_delivery_days"), F.avg("fulfillment_days").alias("avg_fulfillment_days"),
                 money_sum("freight_value").alias("total_freight"), F.sum("price").alias("price"))
            .withColumn("freight_percent", percent(F.col("total_freight"), F.col("price"), None)).drop("price"))


def category_delay_reviews(products: DataFrame, items: DataFrame, fact: DataFrame, reviews: DataFrame) -> DataFrame:
    """Per product category: delivered orders, how many were late, and the scores of late and punctual ones.

    An order counts once in each category it holds; its score is the mean of its reviews'.
    """
    scores = reviews.groupBy("order_id").agg(F.avg("review_score").alias("score"))
    score_if = lambda late: F.avg(F.when(F.col("late") == late, F.col("score")))
    return (items.select("order_id", "product_id").distinct()
            .join(products.select("product_id", "product_category_name"), "product_id")
            .select("order_id", "product_category_name").distinct()
            .join(delivered_orders(fact), "order_id").join(scores, "order_id", "left")
            .groupBy("product_category_name")
            .agg(F.count("*").alias("orders"), F.count_if("late").alias("late_orders"),
                 (F.avg(F.col("late").cast("int")) * 100).alias("late_percent"),
                 score_if(False).alias("on_time_score"), score_if(True).alias("late_score")))


def categories_bought_together(products: DataFrame, items: DataFrame, fact: DataFrame, customers: DataFrame) -> DataFrame:
    """Pairs of categories that the same people buy, with lift, over delivered orders.

    A person is reduced to their distinct categories first, so the pairs of one
    person are bounded by the catalogue, however much they buy.
    """
    buyers = (fact.where(F.col("order_status") == "delivered").select("order_id", "customer_id")
              .join(customers.select("customer_id", F.col("customer_unique_id").alias("person")), "customer_id")
              .where(F.col("person").isNotNull()).select("order_id", "person"))
    sold = (items.select("order_id", "product_id").distinct()
            .join(products.select("product_id", F.col("product_category_name").alias("category")), "product_id")
            .where(F.col("category").isNotNull()).select("order_id", "category").distinct())
    bought = sold.join(buyers, "order_id").select("person", "category").distinct()
    people = bought.groupBy("category").agg(F.count("*").alias("people"))
    side = lambda name: people.select(F.col("category").alias(f"category_{name}"), F.col("people").alias(f"people_{name}"))
    pairs = (bought.withColumnRenamed("category", "category_a").join(bought.withColumnRenamed("category", "category_b"), "person")
             .where("category_a < category_b").groupBy("category_a", "category_b").agg(F.count("*").alias("people_both")))
    everyone = bought.agg(F.count_distinct("person").alias("everyone"))
    return (pairs.join(side("a"), "category_a").join(side("b"), "category_b").crossJoin(F.broadcast(everyone))
            .select("category_a", "category_b", "people_both", "people_a", "people_b",
                    (F.col("people_both").cast("double") * F.col("everyone") / (F.col("people_a").cast("double") * F.col("people_b")))
                    .alias("lift")))


def reconcile_marts(rfm: DataFrame, cohorts: DataFrame, products: DataFrame, categories: DataFrame, sellers: DataFrame,
                    regions: DataFrame, months: DataFrame, business: DataFrame) -> DataFrame:
    """Totals that two marts share, side by side; ``rfm`` and ``cohorts`` are their one-row summaries."""
    measures = {
        "rfm": (rfm, "total_customers", "total_revenue"), "cohort": (cohorts, "total_customers", "total_revenue"),
        "product": (products, "total_items_sold", "total_revenue"), "category": (categories, "total_items_sold", "total_revenue"),
        "region": (regions, "total_orders", "total_spending"), "month": (months, "total_orders", "total_revenue"),
        "seller": (sellers, "total_items_sold", "total_revenue"), "business": (business, "total_orders", "total_revenue"),
        "basket": (business, "total_items_ordered", "total_revenue"),
    }
    totals = None
    for name, (mart, count, money) in measures.items():
        total = lambda column: F.coalesce(F.sum(column), F.lit(0)).cast("decimal(18,2)")
        row = mart.agg(total(count).alias(f"{name}_count"), total(money).alias(f"{name}_money"))
        totals = row if totals is None else totals.crossJoin(row)
    checks = [
        ("rfm_cohort_people", "rfm_count", "cohort_count"), ("rfm_cohort_revenue", "rfm_money", "cohort_money"),
        ("product_category_items", "product_count", "category_count"),
        ("product_category_revenue", "product_money", "category_money"),
        ("region_orders", "region_count", "business_count"), ("region_revenue", "region_money", "business_money"),
        ("month_orders", "month_count", "business_count"), ("month_revenue", "month_money", "business_money"),
        ("seller_items", "seller_count", "basket_count"),
    ]
    rows = F.array(*[F.struct(F.lit(name).alias("check_name"), F.col(left).alias("left_value"), F.col(right).alias("right_value"))
                     for name, left, right in checks])
    difference = (F.col("left_value") - F.col("right_value")).cast("decimal(18,2)")
    return totals.select(F.inline(rows)).select("*", difference.alias("difference"), (difference == 0).alias("agrees"))
