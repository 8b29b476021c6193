"""Runnable jobs: each takes a session and the folder of raw Parquet tables.

These are the entry points a scheduler or notebook calls.  Each returns a
DataFrame (lazy unless the job writes output) and leaves execution to Spark.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.plans import anomaly, breakdowns, cleaning, drivers, marts, pipelines, planning, profiling, reports, star, validation
from marketlens.plans.model import OrderModel
from marketlens.session import configure, materialize, output_root
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import RAW_TABLES


def model(spark: SparkSession, data_dir: str) -> OrderModel:
    """The staged and star tables of ``data_dir`` on a configured session."""
    return OrderModel.from_dir(configure(spark), data_dir)


# staging
def stage_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order headers typed: five timestamp texts read as UTC instants, unreadable text NULL, no row dropped."""
    return model(spark, data_dir).orders


def stage_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customers typed and renamed: zip text to a bigint prefix, city and province kept as written."""
    return model(spark, data_dir).customers


def stage_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sellers typed and renamed like customers."""
    return model(spark, data_dir).sellers


def stage_geolocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per distinct (zip prefix, latitude, longitude) with a city and province from one of its rows."""
    return model(spark, data_dir).geolocation


def stage_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Order items with two-place decimal money and a timestamp shipping limit; repeats kept."""
    return model(spark, data_dir).items


def stage_order_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payments with a two-place decimal value; repeats kept."""
    return model(spark, data_dir).payments


def stage_order_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviews typed strictly; a value that cannot be converted fails the job."""
    return model(spark, data_dir).reviews


def stage_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products with the misspelt length columns renamed and physical measures as doubles."""
    return model(spark, data_dir).products


# intermediate and star tables
def zip_centroids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean position per zip prefix over its distinct points inside the country's bounding box."""
    return model(spark, data_dir).zip_centroids


def order_item_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: summed item prices and freight."""
    return model(spark, data_dir).item_totals


def order_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per order: mean sequence and installments, payment types used, total paid."""
    return model(spark, data_dir).payment_totals


def cleanse_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged orders minus finalized orders that have no payment at all."""
    return model(spark, data_dir).cleansed_orders


def finalized_customer_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalized orders of known customers with person, purchase time and amount paid."""
    return model(spark, data_dir).finalized_orders


def fact_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """The order fact: cleansed orders with their payment summary."""
    return model(spark, data_dir).fact_orders


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Customer dimension with zip centroid and the centroid province's full name."""
    return model(spark, data_dir).dim_customers


def dim_sellers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seller dimension with zip centroid and the centroid province's full name."""
    return model(spark, data_dir).dim_sellers


def payment_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalized orders with payments and items: paid amount minus price and freight, largest gap first."""
    m = model(spark, data_dir)
    return star.payment_differences(m.orders, m.payment_totals, m.item_totals)


# marts
def customer_rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    """RFM scores and segment per person over the default one-year window."""
    return marts.customer_rfm(model(spark, data_dir).finalized_orders)


def customer_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly retention matrix with weighted averages per months-since-first-purchase."""
    return marts.customer_cohorts(model(spark, data_dir).finalized_orders)


def customer_cohorts_weekly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weekly retention matrix (weeks start on Sunday) over the default window."""
    return marts.customer_cohorts(model(spark, data_dir).finalized_orders, unit="week")


def customer_cohorts_quarterly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarterly retention matrix over the default window."""
    return marts.customer_cohorts(model(spark, data_dir).finalized_orders, unit="quarter")


def delivery_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per item of a delivered order: delivery, fulfillment and delay days and an on-time flag."""
    m = model(spark, data_dir)
    return marts.delivery_performance(m.items, m.fact_orders)


def product_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product: orders, units, revenue, mean review score and delivery days."""
    m = model(spark, data_dir)
    return marts.product_performance(m.products, m.items, m.fact_orders, m.reviews)


def seller_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller over delivered orders: orders, units, revenue, delivery days, distinct-score rating."""
    m = model(spark, data_dir)
    return marts.seller_performance(m.items, m.fact_orders, m.reviews)


def daily_completed_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day: delivered or shipped orders and their paid value."""
    return marts.daily_completed_orders(model(spark, data_dir).fact_orders)


def daily_canceled_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day: canceled orders and their paid value."""
    return marts.daily_canceled_orders(model(spark, data_dir).fact_orders)


def daily_delivery_duration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase day: mean delivery days weighted by delivered items."""
    m = model(spark, data_dir)
    return marts.daily_delivery_duration(marts.delivered_item_rows(m.items, m.fact_orders))


def category_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: orders, units and revenue over all statuses."""
    m = model(spark, data_dir)
    return marts.category_performance(m.products, m.items)


def region_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per customer province: mean position, people, orders and spending of delivered orders."""
    m = model(spark, data_dir)
    return marts.region_performance(m.dim_customers, m.fact_orders)


def business_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row of headline figures over delivered orders."""
    m = model(spark, data_dir)
    return marts.business_metrics(m.fact_orders, m.items, m.customers)


def monthly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month over delivered orders with items: orders, people, sellers, items, revenue."""
    m = model(spark, data_dir)
    return marts.monthly_metrics(m.fact_orders, m.items)


def approx_monthly_people(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month: exact delivered orders and a sketch estimate of distinct people."""
    m = model(spark, data_dir)
    return marts.approx_monthly_people(m.fact_orders, m.customers)


# KPI report sections
def _rfm(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_rfm(model(spark, data_dir).finalized_orders)


def _cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.customer_cohorts(model(spark, data_dir).finalized_orders)


def _monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    m = model(spark, data_dir)
    return marts.monthly_metrics(m.fact_orders, m.items)


def cohort_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the cohort matrix."""
    return reports.cohort_summary(_cohorts(spark, data_dir))


def retention_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-cohort retention in percent per months since first purchase."""
    return reports.retention_curve(_cohorts(spark, data_dir))


def rfm_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the RFM population."""
    return reports.rfm_summary(_rfm(spark, data_dir))


def rfm_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean and median of each RFM score and the mean of its measure."""
    return reports.rfm_score_distribution(_rfm(spark, data_dir))


def rfm_segment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RFM segment: people, revenue, orders and shares."""
    return reports.rfm_segment_distribution(_rfm(spark, data_dir))


def rfm_segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per RFM segment: means and medians of orders, spend and recency; mean scores."""
    return reports.rfm_segment_metrics(_rfm(spark, data_dir))


def rfm_top_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top five segments by revenue and by people."""
    return reports.rfm_top_segments(reports.rfm_segment_distribution(_rfm(spark, data_dir)))


def product_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row product overview."""
    return reports.product_summary(product_performance(spark, data_dir))


def product_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top products by units and revenue, bottom by units."""
    return reports.product_rankings(product_performance(spark, data_dir))


def product_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spearman matrix of units sold, review score and delivery days."""
    return reports.product_correlations(product_performance(spark, data_dir))


def category_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row category overview."""
    return reports.category_summary(category_performance(spark, data_dir))


def category_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top categories by units and revenue, bottom by revenue, with shares."""
    return reports.category_rankings(category_performance(spark, data_dir))


def category_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto view of category revenue."""
    return reports.category_concentration(category_performance(spark, data_dir))


def seller_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row seller overview."""
    return reports.seller_summary(seller_performance(spark, data_dir))


def seller_revenue_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Top sellers by revenue with revenue share."""
    return reports.seller_revenue_ranking(seller_performance(spark, data_dir))


def seller_review_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst reviewed sellers with enough orders."""
    return reports.seller_review_rankings(seller_performance(spark, data_dir))


def seller_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto view of seller revenue."""
    return reports.seller_concentration(seller_performance(spark, data_dir))


def seller_review_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reviewed sellers per review-score bracket."""
    return reports.seller_review_distribution(seller_performance(spark, data_dir))


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row delivery overview over delivered item rows."""
    return reports.delivery_summary(delivery_performance(spark, data_dir))


def delivery_time_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item rows per delivery-time bracket."""
    return reports.delivery_time_distribution(delivery_performance(spark, data_dir))


def delay_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late delivered item rows overall and per severity bracket."""
    return reports.delay_analysis(delivery_performance(spark, data_dir))


def seller_on_time_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best and worst sellers by on-time rate."""
    return reports.seller_on_time_rankings(delivery_performance(spark, data_dir))


def fulfillment_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered item rows per purchase-to-carrier bracket."""
    return reports.fulfillment_distribution(delivery_performance(spark, data_dir))


def region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row regional overview."""
    return reports.region_summary(region_performance(spark, data_dir))


def region_rankings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Province rankings by spending, people and spend per person."""
    return reports.region_rankings(region_performance(spark, data_dir))


def region_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pareto view of province spending."""
    return reports.region_concentration(region_performance(spark, data_dir))


def business_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures with revenue and orders per person and per seller."""
    return reports.business_kpis(business_metrics(spark, data_dir))


def monthly_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly series with change from the previous month present."""
    return reports.monthly_growth(_monthly(spark, data_dir))


def monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of the monthly series."""
    return reports.monthly_summary(_monthly(spark, data_dir))


def trailing_months_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Means and extreme growth months over the latest twelve months."""
    return reports.trailing_months_summary(reports.monthly_growth(_monthly(spark, data_dir)))


# anomaly detection
def _anomaly_inputs(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    m = model(spark, data_dir)
    completed = marts.daily_completed_orders(m.fact_orders)
    canceled = marts.daily_canceled_orders(m.fact_orders)
    duration = marts.daily_delivery_duration(marts.delivered_item_rows(m.items, m.fact_orders))
    return completed, canceled, duration


def _stored_anomaly_inputs(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """The three daily series, a row per day each, stored because several checks read them."""
    return [materialize(series) for series in _anomaly_inputs(spark, data_dir)]


def sales_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly revenue points outside the IQR fences."""
    return anomaly.time_series_anomalies(_anomaly_inputs(spark, data_dir)[0], "total_daily_revenue")


def order_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly completed-order counts outside the IQR fences."""
    return anomaly.time_series_anomalies(_anomaly_inputs(spark, data_dir)[0], "total_daily_orders")


def cancellation_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily and weekly cancellation counts outside the IQR fences."""
    return anomaly.time_series_anomalies(_anomaly_inputs(spark, data_dir)[1], "total_daily_orders")


def delivery_duration_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Days whose mean delivery time is more than three deviations from the mean."""
    return anomaly.delivery_duration_anomalies(_anomaly_inputs(spark, data_dir)[2])


def anomaly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per anomaly check: limits, points, anomalies and rate."""
    return anomaly.marketplace_anomaly_summary(*_stored_anomaly_inputs(spark, data_dir))


def top_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five highest-valued anomalies of each check."""
    return anomaly.top_anomalies(anomaly.tagged_anomalies(*_stored_anomaly_inputs(spark, data_dir)))


def seller_daily_revenue_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every seller's daily revenue scored against that seller's own IQR fences."""
    m = model(spark, data_dir)
    return anomaly.seller_daily_revenue_anomalies(m.items, m.orders)


# data-quality profiles of the raw tables
def raw_tables(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """The eight raw transactional tables, read with their declared schemas."""
    configure(spark)
    return {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}


def profile_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: rows, columns and repeated rows."""
    return profiling.profile_table(raw_tables(spark, data_dir))


def profile_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw column: type, NULL count and NULL percent."""
    return profiling.profile_nulls(raw_tables(spark, data_dir))


def profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric raw column: minimum, exact median and maximum."""
    return profiling.profile_numeric(raw_tables(spark, data_dir))


def approx_profile_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per numeric raw column: count, min, max and approximate quartiles in one pass."""
    return profiling.approx_profile_numeric(raw_tables(spark, data_dir))


def profile_categorical(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per text raw column: distinct values and the three most frequent."""
    return profiling.profile_categorical(raw_tables(spark, data_dir))


def table_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per raw table: repeats, NULL columns, low-cardinality columns and types."""
    return profiling.table_quality_summary(raw_tables(spark, data_dir))


def high_null_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw columns more than five percent NULL."""
    return profiling.high_null_columns(profiling.profile_nulls(raw_tables(spark, data_dir)))


def dataset_quality_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-row overview of all raw tables."""
    tables = raw_tables(spark, data_dir)
    return profiling.dataset_quality_summary(profiling.profile_table(tables), profiling.profile_nulls(tables))


# data tests
def staged_tables(m: OrderModel) -> dict[str, DataFrame]:
    return {"stage_customers": m.customers, "stage_geolocation": m.geolocation,
            "stage_order_items": m.items, "stage_order_payments": m.payments,
            "stage_order_reviews": m.reviews, "stage_orders": m.orders,
            "stage_products": m.products, "stage_sellers": m.sellers}


def check_coordinates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Geolocation points with impossible coordinates."""
    return validation.check_coordinates(model(spark, data_dir).geolocation)


def check_delivery_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered orders without a delivery time."""
    return validation.check_delivery_dates(model(spark, data_dir).orders)


def check_payment_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalized orders whose payment differs from price and freight by more than ten cents."""
    m = model(spark, data_dir)
    return validation.check_payment_totals(m.orders, m.payment_totals, m.item_totals)


def check_missing_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalized orders without a payment."""
    m = model(spark, data_dir)
    return validation.check_missing_payments(m.orders, m.payment_totals)


def check_missing_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Finalized orders without items."""
    m = model(spark, data_dir)
    return validation.check_missing_items(m.orders, m.item_totals)


def check_refund_liability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Canceled or unavailable orders that still carry a payment."""
    m = model(spark, data_dir)
    return validation.check_refund_liability(m.orders, m.payment_totals)


def check_orphan_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Child keys with no parent for the six staged relationships."""
    return validation.orphan_keys(staged_tables(model(spark, data_dir)))


def check_column_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Not-null, unique, accepted-value and not-negative violations of the staged tables."""
    return validation.column_rule_violations(staged_tables(model(spark, data_dir)), validation.STAGED_RULES)


# whole runs writing under the session's output root
def build_star_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the star schema, calendar and marts under the output root and run the data tests."""
    return pipelines.build_star_schema(configure(spark), data_dir, output_root(spark))


def run_data_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the 57 data tests, store failing rows, return one row per rule."""
    return pipelines.run_data_tests(configure(spark), data_dir, output_root(spark))


def profile_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write one profile document per raw table; return their summary rows."""
    return pipelines.profile_raw_tables(configure(spark), data_dir, output_root(spark))


def detect_all_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the four anomaly documents; return the seven check summaries."""
    return pipelines.detect_all_anomalies(configure(spark), data_dir, output_root(spark))


def kpi_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the nine KPI report documents."""
    return pipelines.kpi_reports(configure(spark), data_dir, output_root(spark))


def nightly_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile, detect anomalies and write KPI reports, stopping at the first failure."""
    return pipelines.nightly_run(configure(spark), data_dir, output_root(spark))


def payment_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per payment type: rows, orders, value, share of value and mean installments."""
    return marts.payment_type_summary(model(spark, data_dir).payments)


def seller_monthly_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per seller and purchase month: orders, units, revenue, monthly share, on-time rate, delivery days."""
    m = model(spark, data_dir)
    return marts.seller_monthly_performance(m.items, m.fact_orders)


def anomaly_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Points that each anomaly check flags at looser and stricter settings."""
    return anomaly.anomaly_sensitivity(*_anomaly_inputs(spark, data_dir))


def order_status_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per purchase month and order status as written: orders, share and paid value."""
    m = model(spark, data_dir)
    return breakdowns.order_status_summary(m.orders, m.payment_totals)


def review_score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per review score: reviews, orders, repeated reviews and late deliveries."""
    m = model(spark, data_dir)
    return breakdowns.review_score_distribution(m.reviews, m.fact_orders)


def city_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per province and city, however spelt: customers, delivered orders and spending."""
    m = model(spark, data_dir)
    return breakdowns.city_performance(m.customers, m.fact_orders)


def delivery_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per pair of seller and customer province: delivery time, punctuality and freight."""
    m = model(spark, data_dir)
    return breakdowns.delivery_routes(marts.delivered_item_rows(m.items, m.fact_orders), m.sellers, m.customers)


def category_delay_reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per product category: review scores of late against punctual orders."""
    m = model(spark, data_dir)
    return breakdowns.category_delay_reviews(m.products, m.items, m.fact_orders, m.reviews)


def categories_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairs of product categories bought by the same people, with lift."""
    m = model(spark, data_dir)
    return breakdowns.categories_bought_together(m.products, m.items, m.fact_orders, m.customers)


def reconcile_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nine totals that several marts share, compared."""
    return breakdowns.reconcile_marts(
        rfm_summary(spark, data_dir), cohort_summary(spark, data_dir), product_performance(spark, data_dir),
        category_performance(spark, data_dir), seller_performance(spark, data_dir), region_performance(spark, data_dir),
        monthly_metrics(spark, data_dir), business_metrics(spark, data_dir))


def sales_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivered sales by month, province and category, with every subtotal."""
    m = model(spark, data_dir)
    return planning.sales_cube(m.items, m.fact_orders, m.customers, m.products)


def order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders that wait for approval, hand-over or delivery, and overdue ones, per day."""
    return planning.order_backlog(model(spark, data_dir).orders)


def demand_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Items expected to be bought per category and day over the next four weeks."""
    m = model(spark, data_dir)
    return planning.demand_forecast(m.items, m.orders, m.products)


def clean_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store which raw rows pass all error-severity data tests and which don't, with counts per table."""
    return cleaning.clean_raw_tables(raw_tables(spark, data_dir), output_root(spark))


def anomaly_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far each category, seller and province departed from its usual level on flagged days and weeks."""
    m = model(spark, data_dir)
    return drivers.anomaly_drivers(m.fact_orders, m.items, m.products, m.customers)
