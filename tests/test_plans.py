"""Plan checks: no Python UDFs anywhere, and results independent of partition counts."""

from __future__ import annotations

import pytest

from marketlens import jobs
from tests.conftest import rows_of_spark, sample_dir

JOBS = ["customer_rfm", "customer_cohorts", "product_performance", "seller_performance",
        "category_performance", "region_performance", "monthly_metrics", "rfm_segment_metrics",
        "product_correlations", "seller_concentration", "profile_numeric", "profile_categorical",
        "anomaly_summary", "seller_daily_revenue_anomalies", "check_column_rules", "check_orphan_keys"]

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "PythonUDF")


@pytest.mark.parametrize("name", JOBS)
def test_no_python_in_plan(spark, name):
    df = getattr(jobs, name)(spark, sample_dir("sf0.001"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert not any(node in plan for node in PYTHON_NODES), plan


@pytest.mark.parametrize("name", ["customer_rfm", "seller_performance", "rfm_segment_metrics",
                                  "seller_concentration", "profile_numeric"])
def test_same_result_under_other_partition_counts(spark, name):
    data = sample_dir("sf0.01")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    results = []
    try:
        for partitions in ("3", "17"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            df = getattr(jobs, name)(spark, data)
            results.append(rows_of_spark(df))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert results[0] == results[1]


def _scan_lines(df, table: str) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return [line for line in plan.splitlines() if "FileScan" in line and f"/{table}.parquet" in line]


@pytest.mark.parametrize("name,status", [("daily_canceled_orders", "canceled"),
                                         ("daily_completed_orders", "delivered"),
                                         ("check_refund_liability", "unavailable")])
def test_status_filter_reaches_the_scan(spark, name, status):
    df = getattr(jobs, name)(spark, sample_dir("sf0.001"))
    scans = _scan_lines(df, "order_headers")
    assert scans and all("PushedFilters" in line and status in line.split("PushedFilters")[1] for line in scans)


@pytest.mark.parametrize("name,table,absent", [
    ("daily_canceled_orders", "order_headers", "order_approved_at"),
    ("category_performance", "order_items", "shipping_limit_date"),
    ("seller_performance", "order_reviews", "review_creation_date"),
    ("region_performance", "geolocation", "geolocation_city"),
])
def test_unused_columns_are_not_read(spark, name, table, absent):
    df = getattr(jobs, name)(spark, sample_dir("sf0.001"))
    scans = _scan_lines(df, table)
    assert scans
    for line in scans:
        read_schema = line.split("ReadSchema:")[1]
        assert absent not in read_schema, read_schema


def test_monthly_metrics_read_each_table_once(spark):
    df = jobs.monthly_metrics(spark, sample_dir("sf0.001"))
    # With adaptive execution on, the printed plan may list its first version too.
    plan = df._jdf.queryExecution().sparkPlan().toString()
    for table in ("order_headers", "order_items", "order_payments"):
        assert plan.count(f"/{table}.parquet") == 1, plan
