"""Report sections, anomaly checks, profiles and data tests against DuckDB SQL."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sample_dir

CASES = {
    "cohort_summary": ref.COHORT_SUMMARY_SQL,
    "retention_curve": ref.RETENTION_CURVE_SQL,
    "rfm_summary": ref.RFM_SUMMARY_SQL,
    "rfm_score_distribution": ref.RFM_SCORE_DISTRIBUTION_SQL,
    "product_summary": ref.PRODUCT_SUMMARY_SQL,
    "category_summary": ref.CATEGORY_SUMMARY_SQL,
    "seller_summary": ref.SELLER_SUMMARY_SQL,
    "category_concentration": ref.CATEGORY_CONCENTRATION_SQL,
    "seller_concentration": ref.SELLER_CONCENTRATION_SQL,
    "region_concentration": ref.REGION_CONCENTRATION_SQL,
    "delivery_time_distribution": ref.DELIVERY_TIME_DISTRIBUTION_SQL,
    "fulfillment_distribution": ref.FULFILLMENT_DISTRIBUTION_SQL,
    "seller_review_distribution": ref.SELLER_REVIEW_DISTRIBUTION_SQL,
    "delivery_summary": ref.DELIVERY_SUMMARY_SQL,
    "region_summary": ref.REGION_SUMMARY_SQL,
    "business_kpis": ref.BUSINESS_KPIS_SQL,
    "monthly_growth": ref.MONTHLY_GROWTH_SQL,
    "monthly_summary": ref.MONTHLY_SUMMARY_SQL,
    "trailing_months_summary": ref.TRAILING_MONTHS_SUMMARY_SQL,
    "sales_anomalies": ref.SALES_ANOMALIES_SQL,
    "order_volume_anomalies": ref.ORDER_VOLUME_ANOMALIES_SQL,
    "cancellation_anomalies": ref.CANCELLATION_ANOMALIES_SQL,
    "delivery_duration_anomalies": ref.DELIVERY_DURATION_ANOMALIES_SQL,
    "anomaly_summary": ref.ANOMALY_SUMMARY_SQL,
    "top_anomalies": ref.TOP_ANOMALIES_SQL,
    "check_delivery_dates": ref.CHECK_DELIVERY_DATES_SQL,
    "check_payment_totals": ref.CHECK_PAYMENT_TOTALS_SQL,
    "check_missing_payments": ref.CHECK_MISSING_PAYMENTS_SQL,
    "check_missing_items": ref.CHECK_MISSING_ITEMS_SQL,
    "check_refund_liability": ref.CHECK_REFUND_LIABILITY_SQL,
    "check_orphan_keys": ref.CHECK_ORPHAN_KEYS_SQL,
    "check_column_rules": ref.CHECK_COLUMN_RULES_SQL,
    "profile_table": ref.PROFILE_TABLE_SQL,
    "profile_nulls": ref.PROFILE_NULLS_SQL,
    "profile_numeric": ref.PROFILE_NUMERIC_SQL,
    "high_null_columns": ref.HIGH_NULL_COLUMNS_SQL,
    "dataset_quality_summary": ref.DATASET_QUALITY_SUMMARY_SQL,
    "payment_type_summary": ref.PAYMENT_TYPE_SUMMARY_SQL,
    "seller_daily_revenue_anomalies": ref.SELLER_DAILY_REVENUE_ANOMALIES_SQL,
    "seller_monthly_performance": ref.SELLER_MONTHLY_PERFORMANCE_SQL,
    "table_quality_summary": ref.TABLE_QUALITY_SUMMARY_SQL,
    "stage_geolocation": ref.STAGE_GEOLOCATION_SQL,
    "zip_centroids": ref.ZIP_CENTROIDS_SQL,
    "check_coordinates": ref.CHECK_COORDINATES_SQL,
    "dim_customers": ref.DIM_CUSTOMERS_SQL,
    "dim_sellers": ref.DIM_SELLERS_SQL,
    "delay_analysis": ref.DELAY_ANALYSIS_SQL,
    "product_correlations": ref.PRODUCT_CORRELATIONS_SQL,
}


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("name", sorted(CASES))
def test_report_matches_sql(spark, sample, name):
    data_dir = sample_dir(sample)
    df = getattr(jobs, name)(spark, data_dir)
    expected = rows_of_duck(duck(data_dir), CASES[name], df.columns)
    assert_same_rows(rows_of_spark(df), expected)
