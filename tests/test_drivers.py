"""Drivers of anomalies against a plain recount with pandas."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from tests.conftest import sample_dir


@pytest.mark.parametrize("sample", ["odd", "sf0.01"])
def test_provinces_add_up_and_sellers_match_a_recount(spark, sample):
    data_dir = sample_dir(sample)
    rows = jobs.anomaly_drivers(spark, data_dir).toPandas()
    checks = {"sales": jobs.sales_anomalies, "orders": jobs.order_volume_anomalies, "cancellations": jobs.cancellation_anomalies}
    points = {(metric, r["frequency"], r["index_id"]): r["value"] for metric, job in checks.items() for r in job(spark, data_dir).collect()}
    key = ["metric", "frequency", "index_id"]
    assert points and not rows.duplicated([*key, "dimension", "member"]).any()
    assert rows[rows.dimension == "province"].groupby(key).value.sum().to_dict() == pytest.approx(points)
    assert (abs(rows.value - rows.usual - rows.excess) < 1e-6).all()

    m = jobs.model(spark, data_dir)
    orders = m.fact_orders.where("order_status in ('delivered', 'shipped')").select(
        "order_id", F.date_format("order_purchase_timestamp", "yyyy-MM-dd").alias("day")).dropna().toPandas()
    sold = orders.merge(m.items.select("order_id", "seller_id").toPandas().drop_duplicates(), "left", "order_id").fillna({"seller_id": "none"})
    counts, days = sold.groupby(["day", "seller_id"]).size(), orders.day.nunique()
    mine = rows[(rows.metric == "orders") & (rows.frequency == "Daily") & (rows.dimension == "seller")].fillna({"member": "none"})
    assert len(mine) == mine.index_id.nunique() * sold.seller_id.nunique()
    for r in mine.head(3000).itertuples():
        assert r.value == counts.get((r.index_id, r.member), 0)
    totals = sold.groupby("seller_id").size()
    assert (abs(mine.usual - mine.member.map(totals) / days) < 1e-9).all()
