"""Staging, star and mart jobs against independent DuckDB SQL, on two samples.

``odd`` holds NULLs, repeated rows and repeated keys; ``sf0.01`` is a clean
sample.
"""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sample_dir

CASES = [
    (jobs.stage_orders, ref.STAGED_ORDERS_SQL, None),
    (jobs.stage_customers, ref.STAGED_CUSTOMERS_SQL, None),
    (jobs.stage_sellers, ref.STAGED_SELLERS_SQL, None),
    (jobs.stage_order_items, ref.STAGED_ITEMS_SQL, None),
    (jobs.stage_order_payments, ref.STAGED_PAYMENTS_SQL, None),
    (jobs.stage_order_reviews, ref.STAGED_REVIEWS_SQL, None),
    (jobs.stage_products, ref.STAGED_PRODUCTS_SQL, None),
    (jobs.stage_geolocation, ref.DISTINCT_POINTS_SQL, ["zip_code_prefix", "latitude", "longitude"]),
    (jobs.zip_centroids, ref.ZIP_CENTROID_POSITIONS_SQL, ["zip_code_prefix", "latitude", "longitude"]),
    (jobs.order_item_totals, ref.ORDER_ITEM_TOTALS_SQL, None),
    (jobs.order_payment_totals, ref.ORDER_PAYMENT_TOTALS_SQL, None),
    (jobs.cleanse_orders, ref.CLEANSED_ORDERS_SQL, None),
    (jobs.finalized_customer_orders, ref.FINALIZED_CUSTOMER_ORDERS_SQL, None),
    (jobs.fact_orders, ref.FACT_ORDERS_SQL, None),
    (jobs.dim_customers, ref.CUSTOMER_POSITIONS_SQL,
     ["customer_id", "customer_unique_id", "zip_code_prefix", "city", "province", "latitude", "longitude"]),
    (jobs.payment_differences, ref.PAYMENT_DIFFERENCES_SQL, None),
    (jobs.delivery_performance, ref.DELIVERY_PERFORMANCE_SQL, None),
    (jobs.daily_completed_orders, ref.DAILY_COMPLETED_ORDERS_SQL, None),
    (jobs.daily_canceled_orders, ref.DAILY_CANCELED_ORDERS_SQL, None),
    (jobs.daily_delivery_duration, ref.DAILY_DELIVERY_DURATION_SQL, None),
    (jobs.product_performance, ref.PRODUCT_PERFORMANCE_SQL, None),
    (jobs.seller_performance, ref.SELLER_PERFORMANCE_SQL, None),
    (jobs.category_performance, ref.CATEGORY_PERFORMANCE_SQL, None),
    (jobs.region_performance, ref.REGION_PERFORMANCE_SQL, None),
    (jobs.business_metrics, ref.BUSINESS_METRICS_SQL, None),
    (jobs.monthly_metrics, ref.MONTHLY_METRICS_SQL, None),
    (jobs.customer_cohorts, ref.CUSTOMER_COHORTS_MONTHLY_SQL, None),
    (jobs.customer_cohorts_weekly, ref.CUSTOMER_COHORTS_WEEKLY_SQL, None),
    (jobs.customer_cohorts_quarterly, ref.CUSTOMER_COHORTS_QUARTERLY_SQL, None),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql,columns", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, sample, job, sql, columns):
    data_dir = sample_dir(sample)
    df = job(spark, data_dir)
    cols = columns or df.columns
    expected = rows_of_duck(duck(data_dir), sql, cols)
    assert_same_rows(rows_of_spark(df, cols), expected)
