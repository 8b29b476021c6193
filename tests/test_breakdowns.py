"""Breakdowns of orders against DuckDB SQL, detector settings and reconciled totals."""

from __future__ import annotations

import pytest

from marketlens import jobs
from marketlens.plans import reference_sql as ref
from tests.conftest import assert_same_rows, duck, rows_of_duck, rows_of_spark, sample_dir

CASES = [
    (jobs.order_status_summary, ref.ORDER_STATUS_SUMMARY_SQL),
    (jobs.review_score_distribution, ref.REVIEW_SCORE_DISTRIBUTION_SQL),
    (jobs.city_performance, ref.CITY_PERFORMANCE_SQL),
    (jobs.delivery_routes, ref.DELIVERY_ROUTES_SQL),
    (jobs.category_delay_reviews, ref.CATEGORY_DELAY_REVIEWS_SQL),
    (jobs.categories_bought_together, ref.CATEGORIES_BOUGHT_TOGETHER_SQL),
    (jobs.sales_cube, ref.SALES_CUBE_SQL),
    (jobs.order_backlog, ref.ORDER_BACKLOG_SQL),
]


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_breakdown_matches_sql(spark, sample, job, sql):
    df = job(spark, sample_dir(sample))
    assert_same_rows(rows_of_spark(df), rows_of_duck(duck(sample_dir(sample)), sql, df.columns))


def test_reconciled_totals_come_from_the_marts(spark):
    data_dir = sample_dir("sf0.001")
    rows = {r["check_name"]: r for r in jobs.reconcile_marts(spark, data_dir).collect()}
    business = jobs.business_metrics(spark, data_dir).first()
    assert len(rows) == 9
    assert rows["region_orders"]["right_value"] == business["total_orders"]
    assert rows["month_revenue"]["right_value"] == business["total_revenue"]
    assert rows["seller_items"]["right_value"] == business["total_items_ordered"]
    assert all(r["agrees"] == (r["left_value"] == r["right_value"]) for r in rows.values())
