"""KPI report sections over the marts: summaries, rankings, brackets and Pareto views.

Each function turns one mart into one report section as a small DataFrame.
Values are rounded to 2 places unless stated; rankings carry ``ranking``
(which list) and ``rank`` (from 1) and break ties by id so reruns agree.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import exact_quantiles, top_k
from marketlens.operators.shaping import Bracket, bracket_counts, concentration, percent, with_totals
from marketlens.operators.stats import spearman_matrix


def _dbl(c: Column | str, places: int = 2) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.round(c.cast("double"), places)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


# cohorts
def cohort_summary(cohorts: DataFrame) -> DataFrame:
    """Cohorts, people (each cohort's size once), revenue and the months covered."""
    detail = cohorts.where(~F.col("is_weighted_average"))
    sizes = (detail.groupBy("cohort_period").agg(F.max("customers_in_cohort").alias("_size"))
             .agg(F.count(F.lit(1)).alias("total_cohorts"), F.sum("_size").alias("total_customers")))
    spans = detail.agg(F.sum("total_spent").alias("_revenue"),
                       F.min("cohort_period").alias("_first"), F.max("order_period").alias("_last"))
    return sizes.crossJoin(spans).select(
        F.col("total_cohorts").cast("bigint").alias("total_cohorts"),
        F.coalesce(F.col("total_customers"), F.lit(0)).cast("bigint").alias("total_customers"),
        F.coalesce(_dbl("_revenue"), F.lit(0.0)).alias("total_revenue"),
        F.date_format("_first", "yyyy-MM").alias("analysis_period_start"),
        F.date_format("_last", "yyyy-MM").alias("analysis_period_end"))


def retention_curve(cohorts: DataFrame) -> DataFrame:
    """Cross-cohort retention per period index, in percent."""
    return cohorts.where(F.col("is_weighted_average")).select(
        "period_index", "customers_in_cohort", "active_customers",
        F.round(F.col("retention_rate") * 100, 2).alias("retention_rate"),
        F.col("total_spent").cast("double").alias("total_spent"))


# RFM
def rfm_summary(rfm: DataFrame) -> DataFrame:
    """People, revenue and mean spend, orders and recency of the RFM population."""
    return rfm.agg(
        F.count(F.lit(1)).alias("total_customers"),
        _dbl(F.sum("total_spent")).alias("total_revenue"),
        _dbl(F.avg("total_spent")).alias("avg_customer_value"),
        _dbl(F.avg("total_orders")).alias("avg_orders_per_customer"),
        _dbl(F.avg("recency_days")).alias("avg_recency_days"))


_SCORES = (("Recency", "r_score", "recency_days"), ("Frequency", "f_score", "total_orders"),
           ("Monetary", "m_score", "total_spent"))


def rfm_score_distribution(rfm: DataFrame) -> DataFrame:
    """Per score: mean, median (cut to an integer) and the mean of its measure."""
    stacked = ", ".join(f"'{name}', {score}, CAST({metric} AS DOUBLE)" for name, score, metric in _SCORES)
    long = rfm.selectExpr(f"stack(3, {stacked}) AS (score_type, score, metric)")
    means = long.groupBy("score_type").agg(_dbl(F.avg("score")).alias("avg_score"),
                                           _dbl(F.avg("metric")).alias("metric_avg"))
    medians = exact_quantiles(long, "score", [0.5], ["score_type"], ["_median"])
    order = F.when(F.col("score_type") == "Recency", 1).when(F.col("score_type") == "Frequency", 2).otherwise(3)
    return (means.join(medians, "score_type", "left")
            .select("score_type", "avg_score", F.floor("_median").cast("bigint").alias("median_score"),
                    "metric_avg")
            .orderBy(order))


def rfm_segment_distribution(rfm: DataFrame) -> DataFrame:
    """Per segment: people, revenue, orders and their shares of the totals."""
    totals = rfm.agg(F.count(F.lit(1)).alias("_people"), F.sum("total_spent").alias("_revenue"))
    return (rfm.groupBy("rfm_segment").agg(
        F.count(F.lit(1)).alias("customers"), F.sum("total_spent").alias("_seg_revenue"),
        F.sum("total_orders").cast("bigint").alias("total_orders"))
        .crossJoin(F.broadcast(totals))
        .select("rfm_segment", "customers", _dbl("_seg_revenue").alias("total_revenue"),
                "total_orders", percent(F.col("customers"), F.col("_people")).alias("percentage"),
                percent(F.col("_seg_revenue"), F.col("_revenue")).alias("revenue_percentage")))


def rfm_segment_metrics(rfm: DataFrame) -> DataFrame:
    """Per segment: mean and median orders, spend and recency; mean R, F and M scores.

    Medians are exact and computed distributed, so a large segment is never
    gathered into one task.
    """
    means = rfm.groupBy(F.col("rfm_segment").alias("segment")).agg(
        _dbl(F.avg("total_orders")).alias("avg_orders"), _dbl(F.avg("total_spent")).alias("avg_spent"),
        _dbl(F.avg("recency_days")).alias("avg_recency"),
        _dbl(F.avg("r_score")).alias("avg_r_score"), _dbl(F.avg("f_score")).alias("avg_f_score"),
        _dbl(F.avg("m_score")).alias("avg_m_score"))
    long = rfm.selectExpr("rfm_segment AS segment",
                          "stack(3, 'orders', CAST(total_orders AS DOUBLE), 'spent', CAST(total_spent AS DOUBLE),"
                          " 'recency', CAST(recency_days AS DOUBLE)) AS (measure, value)")
    medians = exact_quantiles(long, "value", [0.5], ["segment", "measure"], ["_median"])
    wide = medians.groupBy("segment").agg(*[
        F.max(F.when(F.col("measure") == m, F.col("_median"))).alias(f"_{m}") for m in ("orders", "spent", "recency")])
    return means.join(wide, "segment", "left").select(
        "segment", "avg_orders", F.floor("_orders").cast("bigint").alias("median_orders"),
        "avg_spent", _dbl("_spent").alias("median_spent"), "avg_recency",
        F.floor("_recency").cast("bigint").alias("median_recency"),
        "avg_r_score", "avg_f_score", "avg_m_score")


def rfm_top_segments(distribution: DataFrame, k: int = 5) -> DataFrame:
    """Top segments by revenue and by people, ties by segment name."""
    cols = ["ranking", "rank", "rfm_segment", "customers", "total_revenue"]
    return _union([
        top_k(distribution, [F.desc("total_revenue"), F.asc("rfm_segment")], k, "revenue").select(*cols),
        top_k(distribution, [F.desc("customers"), F.asc("rfm_segment")], k, "customers").select(*cols)])


# products and categories
def product_summary(products: DataFrame) -> DataFrame:
    """Product count, summed revenue, units and orders, unweighted mean review and delivery days."""
    return products.agg(
        F.count(F.lit(1)).alias("total_products"), _dbl(F.sum("total_revenue")).alias("total_revenue"),
        F.sum("total_items_sold").cast("bigint").alias("total_items_sold"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        _dbl(F.avg("avg_review_score")).alias("avg_review_score"),
        _dbl(F.avg("avg_delivery_days")).alias("avg_delivery_days"))


def product_rankings(products: DataFrame, k: int = 10) -> DataFrame:
    """Top by units, top by revenue (NULL last), bottom by units."""
    cols = ["ranking", "rank", "product_id", "product_category_name", "total_items_sold",
            "total_orders", F.col("total_revenue").cast("double").alias("total_revenue"),
            "avg_review_score", "avg_delivery_days"]
    return _union([
        top_k(products, [F.desc("total_items_sold"), F.asc("product_id")], k, "top_items").select(*cols),
        top_k(products, [F.desc_nulls_last("total_revenue"), F.asc("product_id")], k, "top_revenue").select(*cols),
        top_k(products, [F.asc("total_items_sold"), F.asc("product_id")], k, "bottom_items").select(*cols)])


def product_correlations(products: DataFrame) -> DataFrame:
    """Spearman matrix of units sold, review score and delivery days (3 places)."""
    return spearman_matrix(products, ["total_items_sold", "avg_review_score", "avg_delivery_days"])


def category_summary(categories: DataFrame) -> DataFrame:
    """Category count (NULL is one), total revenue and units."""
    return categories.agg(F.count(F.lit(1)).alias("total_categories"),
                          _dbl(F.sum("total_revenue")).alias("total_revenue"),
                          F.sum("total_items_sold").cast("bigint").alias("total_items_sold"))


def category_rankings(categories: DataFrame, k: int = 10) -> DataFrame:
    """Top by units, top by revenue, bottom by revenue, with shares of all categories."""
    shared = with_totals(categories, _items=F.sum("total_items_sold"), _rev=F.sum("total_revenue")).select(
        "product_category_name", "total_items_sold",
        percent(F.col("total_items_sold"), F.col("_items")).alias("items_percentage"),
        F.col("total_revenue").cast("double").alias("total_revenue"),
        percent(F.col("total_revenue"), F.col("_rev")).alias("revenue_percentage"))
    cols = ["ranking", "rank", "product_category_name", "total_items_sold", "items_percentage",
            "total_revenue", "revenue_percentage"]
    name = F.asc_nulls_first("product_category_name")
    return _union([
        top_k(shared, [F.desc("total_items_sold"), name], k, "top_items").select(*cols),
        top_k(shared, [F.desc("total_revenue"), name], k, "top_revenue").select(*cols),
        top_k(shared, [F.asc("total_revenue"), name], k, "bottom_revenue").select(*cols)])


def category_concentration(categories: DataFrame, threshold: float = 80.0, top: int = 5) -> DataFrame:
    return concentration(categories, "total_revenue", "product_category_name", threshold, top)


# sellers
def seller_summary(sellers: DataFrame) -> DataFrame:
    """Sellers with and without reviews, summed orders, units, revenue; mean delivery and review."""
    return sellers.agg(
        F.count(F.lit(1)).alias("total_sellers"),
        F.count("avg_review_score").alias("sellers_with_reviews"),
        (F.count(F.lit(1)) - F.count("avg_review_score")).alias("sellers_without_reviews"),
        F.sum("total_orders").cast("bigint").alias("total_orders"),
        F.sum("total_items_sold").cast("bigint").alias("total_items_sold"),
        _dbl(F.sum("total_revenue")).alias("total_revenue"),
        _dbl(F.avg("avg_delivery_days"), 1).alias("avg_delivery_days"),
        F.coalesce(_dbl(F.avg("avg_review_score")), F.lit(0.0)).alias("avg_review_score"))


def seller_revenue_ranking(sellers: DataFrame, k: int = 10) -> DataFrame:
    """Top sellers by revenue with their share of all seller revenue."""
    shared = with_totals(sellers, _all=F.sum("total_revenue")).withColumn(
        "revenue_pct", percent(F.col("total_revenue"), F.col("_all")))
    return top_k(shared, [F.desc_nulls_last("total_revenue"), F.asc("seller_id")], k).select(
        "rank", "seller_id", F.col("total_revenue").cast("double").alias("total_revenue"), "revenue_pct",
        "total_items_sold", "total_orders", "avg_review_score", "avg_delivery_days")


def seller_review_rankings(sellers: DataFrame, k: int = 10, min_orders: int = 10) -> DataFrame:
    """Best and worst reviewed sellers by mean review score among those with enough orders."""
    eligible = sellers.where(F.col("avg_review_score").isNotNull() & (F.col("total_orders") >= min_orders))
    cols = ["ranking", "rank", "seller_id", "avg_review_score", "total_orders", "total_items_sold",
            F.col("total_revenue").cast("double").alias("total_revenue"), "avg_delivery_days"]
    return _union([
        top_k(eligible, [F.desc("avg_review_score"), F.asc("seller_id")], k, "best").select(*cols),
        top_k(eligible, [F.asc("avg_review_score"), F.asc("seller_id")], k, "worst").select(*cols)])


def seller_concentration(sellers: DataFrame, threshold: float = 80.0, top: int = 10) -> DataFrame:
    return concentration(sellers, "total_revenue", "seller_id", threshold, top)


# Review-score brackets of reviewed sellers: the first includes its lower edge.
REVIEW_BRACKETS = (
    Bracket(1, "Poor (0-2)", 0.0, 2.0, lower_closed=True),
    Bracket(2, "Fair (2-3)", 2.0, 3.0),
    Bracket(3, "Good (3-4)", 3.0, 4.0),
    Bracket(4, "Very Good (4-4.5)", 4.0, 4.5),
    Bracket(5, "Excellent (4.5-5)", 4.5, 5.0),
)


def seller_review_distribution(sellers: DataFrame) -> DataFrame:
    """Reviewed sellers per review-score bracket with shares (1 place)."""
    reviewed = sellers.where(F.col("avg_review_score").isNotNull())
    return bracket_counts(reviewed, "avg_review_score", REVIEW_BRACKETS, places=1,
                          count_name="sellers")


# delivery (each delivered item row is called an order in these reports)
def _with_fulfillment(delivery: DataFrame) -> DataFrame:
    return delivery.where(F.col("fulfillment_days").isNotNull())


def delivery_summary(delivery: DataFrame) -> DataFrame:
    """Counts and rates on time and late, mean delivery, fulfillment and delay days."""
    rows = _with_fulfillment(delivery)
    on_time = F.count_if(F.col("on_time_flag"))
    counted = rows.agg(
        F.count(F.lit(1)).alias("total_orders"), on_time.alias("on_time_orders"),
        _dbl(F.avg("actual_delivery_days")).alias("avg_delivery_days"),
        _dbl(F.avg("fulfillment_days")).alias("avg_fulfillment_days"),
        _dbl(F.avg("delay_vs_estimate")).alias("avg_delay_days"))
    return counted.select(
        "total_orders", "on_time_orders",
        (F.col("total_orders") - F.col("on_time_orders")).alias("late_orders"),
        F.coalesce(percent(F.col("on_time_orders"), F.col("total_orders")), F.lit(0.0)).alias("on_time_rate"),
        F.coalesce(percent(F.col("total_orders") - F.col("on_time_orders"), F.col("total_orders")),
                   F.lit(0.0)).alias("late_rate"),
        "avg_delivery_days", "avg_fulfillment_days", "avg_delay_days")


# Delivery-time, delay-severity and fulfillment brackets; each excludes its lower edge.
DELIVERY_TIME_BRACKETS = (
    Bracket(1, "0-7 days", 0, 7), Bracket(2, "8-14 days", 7, 14), Bracket(3, "15-21 days", 14, 21),
    Bracket(4, "22-30 days", 21, 30), Bracket(5, "30+ days", 30, None))
DELAY_BRACKETS = (
    Bracket(1, "1-3 days late", 1, 3), Bracket(2, "4-7 days late", 3, 7),
    Bracket(3, "8-14 days late", 7, 14), Bracket(4, "14+ days late", 14, None))
FULFILLMENT_BRACKETS = (
    Bracket(1, "Same day", 0, 1), Bracket(2, "2-3 days", 1, 3), Bracket(3, "4-7 days", 3, 7),
    Bracket(4, "7+ days", 7, None))


def _covering(brackets: tuple[Bracket, ...]) -> tuple[Bracket, ...]:
    """The same brackets with the first one open below, so every row falls in one."""
    first = brackets[0]
    return (Bracket(first.order, first.label, None, first.upper), *brackets[1:])


def delivery_time_distribution(delivery: DataFrame, cover_all: bool = False) -> DataFrame:
    """Delivered item rows per delivery-time bracket as shares of all rows.

    By default brackets exclude their lower edge, so rows of 0 or fewer days
    fall in none; ``cover_all`` puts them in the first bracket.
    """
    brackets = _covering(DELIVERY_TIME_BRACKETS) if cover_all else DELIVERY_TIME_BRACKETS
    return bracket_counts(_with_fulfillment(delivery), "actual_delivery_days", brackets)


def fulfillment_distribution(delivery: DataFrame, cover_all: bool = False) -> DataFrame:
    """Delivered item rows per purchase-to-carrier bracket as shares of all rows."""
    brackets = _covering(FULFILLMENT_BRACKETS) if cover_all else FULFILLMENT_BRACKETS
    return bracket_counts(_with_fulfillment(delivery), "fulfillment_days", brackets)


def delay_analysis(delivery: DataFrame) -> DataFrame:
    """Late rows overall (row 0) and per severity bracket, shares of all late rows."""
    late = _with_fulfillment(delivery).where(~F.col("on_time_flag"))
    overall = late.agg(F.count(F.lit(1)).alias("count"),
                       _dbl(F.avg("delay_vs_estimate")).alias("avg_delay"),
                       F.max("delay_vs_estimate").alias("max_delay"),
                       F.min("delay_vs_estimate").alias("min_delay")).select(
        F.lit(0).cast("bigint").alias("bracket_order"), F.lit("all late").alias("bracket"),
        F.col("count").cast("bigint").alias("count"),
        F.when(F.col("count") > 0, F.lit(100.0)).otherwise(F.lit(0.0)).alias("percentage"),
        F.coalesce("avg_delay", F.lit(0.0)).alias("avg_delay"),
        F.coalesce("max_delay", F.lit(0)).cast("bigint").alias("max_delay"),
        F.coalesce("min_delay", F.lit(0)).cast("bigint").alias("min_delay"))
    severity = bracket_counts(late, "delay_vs_estimate", DELAY_BRACKETS).select(
        "bracket_order", "bracket", "count", "percentage",
        F.lit(None).cast("double").alias("avg_delay"), F.lit(None).cast("bigint").alias("max_delay"),
        F.lit(None).cast("bigint").alias("min_delay"))
    return overall.unionByName(severity)


def seller_on_time_rankings(delivery: DataFrame, k: int = 10, min_orders: int = 10) -> DataFrame:
    """Best and worst sellers by on-time rate (rounded) among sellers with enough item rows."""
    per_seller = (_with_fulfillment(delivery).groupBy("seller_id").agg(
        F.count(F.lit(1)).alias("total_orders"), F.count_if(F.col("on_time_flag")).alias("on_time_orders"),
        _dbl(F.avg("actual_delivery_days")).alias("avg_delivery_days"),
        _dbl(F.avg("delay_vs_estimate")).alias("avg_delay"))
        .where(F.col("total_orders") >= min_orders)
        .withColumn("on_time_rate", percent(F.col("on_time_orders"), F.col("total_orders"))))
    cols = ["ranking", "rank", "seller_id", "total_orders", "on_time_orders", "on_time_rate",
            "avg_delivery_days", "avg_delay"]
    return _union([
        top_k(per_seller, [F.desc("on_time_rate"), F.asc("seller_id")], k, "best").select(*cols),
        top_k(per_seller, [F.asc("on_time_rate"), F.asc("seller_id")], k, "worst").select(*cols)])


# regions
def region_summary(regions: DataFrame) -> DataFrame:
    """Provinces, people, orders, spending and ratios; totals of NULL provinces kept apart."""
    known = F.col("province").isNotNull()
    agg = regions.agg(
        F.count_if(known).alias("total_provinces"),
        F.sum(F.when(known, F.col("total_customers"))).alias("_customers"),
        F.sum(F.when(known, F.col("total_orders"))).alias("_orders"),
        F.sum(F.when(known, F.col("total_spending"))).alias("_spending"),
        F.sum(F.when(~known, F.col("total_orders"))).alias("_x_orders"),
        F.sum(F.when(~known, F.col("total_customers"))).alias("_x_customers"),
        F.sum(F.when(~known, F.col("total_spending"))).alias("_x_spending"))
    zero = F.lit(0)
    return agg.select(
        F.col("total_provinces").cast("bigint").alias("total_provinces"),
        F.coalesce("_customers", zero).cast("bigint").alias("total_customers"),
        F.coalesce("_orders", zero).cast("bigint").alias("total_orders"),
        F.coalesce(_dbl("_spending"), F.lit(0.0)).alias("total_spending"),
        F.coalesce(_dbl(F.try_divide(F.col("_spending"), F.col("_customers"))), F.lit(0.0))
        .alias("avg_spending_per_customer"),
        F.coalesce(_dbl(F.try_divide(F.col("_spending"), F.col("_orders"))), F.lit(0.0))
        .alias("avg_spending_per_order"),
        F.coalesce("_x_orders", zero).cast("bigint").alias("excluded_orders"),
        F.coalesce("_x_customers", zero).cast("bigint").alias("excluded_customers"),
        F.coalesce(_dbl("_x_spending"), F.lit(0.0)).alias("excluded_spending"))


def region_rankings(regions: DataFrame, k: int = 10, min_customers: int = 100) -> DataFrame:
    """Top by spending (with share), by people, by spend per person among large provinces; bottom by spending."""
    shaped = with_totals(regions, _all=F.sum("total_spending")).select(
        "province", "latitude", "longitude", "total_customers", "total_orders", "total_spending",
        F.try_divide(F.col("total_spending").cast("double"), F.col("total_customers").cast("double"))
        .alias("_per_customer"),
        percent(F.col("total_spending"), F.col("_all")).alias("spending_pct"))
    cols = ["ranking", "rank", "province", _dbl("latitude", 4).alias("latitude"),
            _dbl("longitude", 4).alias("longitude"), "total_customers", "total_orders",
            _dbl("total_spending").alias("total_spending"),
            _dbl("_per_customer").alias("avg_spending_per_customer"), "spending_pct"]
    prov = F.asc("province")
    return _union([
        top_k(shaped, [F.desc("total_spending"), prov], k, "top_spending").select(*cols),
        top_k(shaped, [F.desc("total_customers"), prov], k, "top_customers").select(*cols),
        top_k(shaped.where(F.col("total_customers") >= min_customers),
              [F.desc("_per_customer"), prov], k, "top_avg_spending").select(*cols),
        top_k(shaped, [F.asc("total_spending"), prov], k, "bottom_spending").select(*cols)])


def region_concentration(regions: DataFrame, threshold: float = 80.0, top: int = 5) -> DataFrame:
    return concentration(regions, "total_spending", "province", threshold, top)


# overall and monthly
def business_kpis(metrics: DataFrame) -> DataFrame:
    """Headline figures plus revenue and orders per person and per seller."""
    def per(a: str, b: str) -> Column:
        return _dbl(F.try_divide(F.col(a).cast("double"), F.col(b).cast("double")))
    return metrics.select(
        "total_customers", "total_sellers", "total_orders", "total_items_ordered",
        _dbl("total_revenue").alias("total_revenue"), _dbl("avg_order_value").alias("avg_order_value"),
        _dbl("avg_basket_size").alias("avg_basket_size"),
        per("total_revenue", "total_customers").alias("revenue_per_customer"),
        per("total_orders", "total_customers").alias("orders_per_customer"),
        per("total_revenue", "total_sellers").alias("revenue_per_seller"),
        per("total_orders", "total_sellers").alias("orders_per_seller"))


def monthly_growth(monthly: DataFrame) -> DataFrame:
    """Each month with its change from the previous row present (months may be missing).

    The window is over months, a calendar-bounded series, not over entities.
    A NULL month (unreadable purchase time) sorts last.
    """
    ordered = Window.orderBy(F.asc_nulls_last("month"))

    def change(c: str, cast: str) -> tuple[Column, Column]:
        prev = F.lag(c).over(ordered)
        diff = (F.col(c) - prev).cast(cast)
        return diff, F.try_divide(diff.cast("double"), prev.cast("double")) * 100

    rev, rev_pct = change("total_revenue", "double")
    orders, orders_pct = change("total_orders", "bigint")
    people, people_pct = change("total_customers", "bigint")
    return monthly.select(
        "month", F.year("month").cast("bigint").alias("year"), "total_orders", "total_customers",
        "total_sellers", "total_items_ordered", F.col("total_revenue").cast("double").alias("total_revenue"),
        "avg_order_value", "avg_basket_size",
        rev.alias("revenue_mom_change"), rev_pct.alias("revenue_mom_pct"),
        orders.alias("orders_mom_change"), orders_pct.alias("orders_mom_pct"),
        people.alias("customers_mom_change"), people_pct.alias("customers_mom_pct"))


def monthly_summary(monthly: DataFrame) -> DataFrame:
    """First and last month, month count, total and mean monthly revenue and orders."""
    agg = monthly.agg(F.min("month").alias("_first"), F.max("month").alias("_last"),
                      F.count(F.lit(1)).alias("total_months"), F.sum("total_revenue").alias("_rev"),
                      F.sum("total_orders").alias("total_orders"))
    return agg.where(F.col("total_months") > 0).select(
        F.date_format("_first", "yyyy-MM").alias("period_start"),
        F.date_format("_last", "yyyy-MM").alias("period_end"),
        "total_months", _dbl("_rev").alias("total_revenue"),
        F.col("total_orders").cast("bigint").alias("total_orders"),
        _dbl(F.col("_rev") / F.col("total_months")).alias("avg_monthly_revenue"),
        F.round(F.col("total_orders") / F.col("total_months"), 0).cast("bigint").alias("avg_monthly_orders"))


def trailing_months_summary(growth: DataFrame, n: int = 12) -> DataFrame:
    """Mean revenue and orders over the latest ``n`` months and their extreme growth months.

    Empty when fewer than ``n`` months exist.  The earliest month wins a tie.
    """
    latest = growth.orderBy(F.desc("month")).limit(n)
    pct = F.col("revenue_mom_pct")
    known = F.when(pct.isNotNull(), F.struct(pct.alias("p"), F.col("month").alias("m")))
    high = F.when(pct.isNotNull(), F.struct((-pct).alias("p"), F.col("month").alias("m")))
    agg = latest.agg(
        F.count(F.lit(1)).alias("_rows"),
        F.sum("total_revenue").alias("_rev"), F.sum("total_orders").alias("_orders"),
        F.min(high).alias("_high"), F.min(known).alias("_low"))
    return agg.where(F.col("_rows") >= n).select(
        _dbl(F.col("_rev") / n).alias("avg_revenue"),
        F.round(F.col("_orders") / n, 0).cast("bigint").alias("avg_orders"),
        F.date_format(F.col("_high.m"), "yyyy-MM").alias("highest_growth_month"),
        (-F.col("_high.p")).alias("highest_growth_pct"),
        F.date_format(F.col("_low.m"), "yyyy-MM").alias("lowest_growth_month"),
        F.col("_low.p").alias("lowest_growth_pct"))
