"""Jobs whose rows depend on tie order or on a sketch, checked by what is fixed.

Rankings are compared by the ranked measure at each rank, computed here by
sorting the whole mart; sketches by their stated error bounds.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import RAW_SCHEMAS, RAW_TABLES
from tests.conftest import sample_dir

SAMPLES = ["odd", "sf0.01"]


def _frame(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _measure_at_ranks(ranked: pd.DataFrame, ranking: str, measure: str) -> list:
    part = ranked[ranked["ranking"] == ranking].sort_values("rank")
    assert list(part["rank"]) == list(range(1, len(part) + 1))
    return [None if pd.isna(v) else round(float(v), 6) for v in part[measure]]


def _sorted_values(mart: pd.DataFrame, measure: str, descending: bool, k: int) -> list:
    values = mart[measure].astype(float)
    ordered = values.sort_values(ascending=not descending, na_position="last")
    return [None if pd.isna(v) else round(float(v), 6) for v in ordered.head(k)]


@pytest.mark.parametrize("sample", SAMPLES)
def test_product_rankings_hold_the_ranked_measure(spark, sample):
    data = sample_dir(sample)
    mart = _frame(jobs.product_performance(spark, data))
    ranked = _frame(jobs.product_rankings(spark, data))
    assert _measure_at_ranks(ranked, "top_items", "total_items_sold") == _sorted_values(mart, "total_items_sold", True, 10)
    assert _measure_at_ranks(ranked, "top_revenue", "total_revenue") == _sorted_values(mart, "total_revenue", True, 10)
    assert _measure_at_ranks(ranked, "bottom_items", "total_items_sold") == _sorted_values(mart, "total_items_sold", False, 10)


@pytest.mark.parametrize("sample", SAMPLES)
def test_category_and_region_rankings(spark, sample):
    data = sample_dir(sample)
    cats = _frame(jobs.category_performance(spark, data))
    ranked = _frame(jobs.category_rankings(spark, data))
    assert _measure_at_ranks(ranked, "top_revenue", "total_revenue") == _sorted_values(cats, "total_revenue", True, 10)
    assert _measure_at_ranks(ranked, "bottom_revenue", "total_revenue") == _sorted_values(cats, "total_revenue", False, 10)
    regions = _frame(jobs.region_performance(spark, data))
    ranked = _frame(jobs.region_rankings(spark, data))
    expected = [round(v, 2) for v in _sorted_values(regions, "total_spending", True, 10)]
    assert _measure_at_ranks(ranked, "top_spending", "total_spending") == expected


@pytest.mark.parametrize("sample", SAMPLES)
def test_seller_rankings(spark, sample):
    data = sample_dir(sample)
    sellers = _frame(jobs.seller_performance(spark, data))
    ranked = _frame(jobs.seller_revenue_ranking(spark, data))
    assert [round(float(v), 6) for v in ranked.sort_values("rank")["total_revenue"]] == \
        _sorted_values(sellers, "total_revenue", True, 10)
    eligible = sellers[sellers["avg_review_score"].notna() & (sellers["total_orders"] >= 10)]
    reviews = _frame(jobs.seller_review_rankings(spark, data))
    assert _measure_at_ranks(reviews, "best", "avg_review_score") == _sorted_values(eligible, "avg_review_score", True, 10)
    assert _measure_at_ranks(reviews, "worst", "avg_review_score") == _sorted_values(eligible, "avg_review_score", False, 10)


@pytest.mark.parametrize("sample", SAMPLES)
def test_rfm_laws(spark, sample):
    data = sample_dir(sample)
    rfm = _frame(jobs.customer_rfm(spark, data))
    n = len(rfm)
    sizes = rfm.groupby("m_score").size().sort_index()
    expected = [n // 5 + (1 if i < n % 5 else 0) for i in range(5)]
    assert list(sizes) == [e for e in expected if e > 0]
    assert (rfm["rfm_score"] == rfm["r_score"] + rfm["total_orders"].clip(upper=5) + rfm["m_score"]).all()
    # People with less spend never get a higher monetary tile.
    tiles = rfm.assign(spent=rfm["total_spent"].astype(float).fillna(-1)).groupby("m_score")["spent"]
    assert (tiles.max().to_numpy()[:-1] <= tiles.min().to_numpy()[1:]).all()
    dist = _frame(jobs.rfm_segment_distribution(spark, data))
    assert dist["customers"].sum() == n
    assert math.isclose(dist["total_revenue"].sum(), float(rfm["total_spent"].astype(float).sum()), abs_tol=0.05)


@pytest.mark.parametrize("sample", SAMPLES)
def test_profile_categorical_counts_at_each_rank(spark, sample):
    data = sample_dir(sample)
    got = _frame(jobs.profile_categorical(spark, data))
    for name in RAW_TABLES:
        raw = _frame(read_raw(spark, data, name))
        for col in [f.name for f in RAW_SCHEMAS[name].fields if f.dataType.simpleString() == "string"]:
            counts = raw[col].value_counts(dropna=False)
            mine = got[(got["df_name"] == name.upper()) & (got["column_name"] == col)].sort_values("rank")
            assert list(mine["count"]) == list(counts.head(3))
            assert set(mine["unique_count"]) == {len(counts)}


def test_approx_people_within_bounds(spark):
    data = sample_dir("sf0.01")
    approx = {r["month"]: r["approx_people"] for r in jobs.approx_monthly_people(spark, data).collect()}
    m = jobs.model(spark, data)
    exact = (m.fact_orders.where(F.col("order_status") == "delivered")
             .join(m.customers, "customer_id")
             .groupBy(F.trunc(F.to_date("order_purchase_timestamp"), "month").alias("month"))
             .agg(F.count_distinct("customer_unique_id").alias("n")).collect())
    for r in exact:
        bound = 5 if r["n"] < 100 else 0.05 * r["n"]
        assert abs(approx[r["month"]] - r["n"]) <= bound


def test_approx_quartiles_rank_error(spark):
    data = sample_dir("odd")
    got = _frame(jobs.approx_profile_numeric(spark, data))
    for name in RAW_TABLES:
        raw = _frame(read_raw(spark, data, name))
        for col in [f.name for f in RAW_SCHEMAS[name].fields if f.dataType.simpleString() in ("bigint", "double")]:
            values = raw[col].dropna().astype(float).sort_values().to_numpy()
            row = got[(got["df_name"] == name.upper()) & (got["column_name"] == col)].iloc[0]
            n = len(values)
            assert row["n"] == n
            for q, key in [(0.25, "p25"), (0.5, "median"), (0.75, "p75")]:
                lo = (values < row[key]).sum()
                hi = (values <= row[key]).sum()
                assert lo - 0.001 * n <= q * n <= hi + 0.001 * n + 1
