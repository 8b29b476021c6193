"""Incremental fact merge and streaming jobs equal their batch definitions."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import marts
from marketlens.plans.model import OrderModel
from marketlens.sources.raw import read_raw
from marketlens.streaming import daily_orders, quarantine
from tests.conftest import sample_dir
from tests.fixtures import order, payment, raw


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def _split(df, parts, salt):
    tagged = df.withColumn("_p", F.pmod(F.xxhash64(F.lit(salt), *df.columns), F.lit(parts)))
    return [tagged.where(F.col("_p") == i).drop("_p") for i in range(parts)]


def _arrival_files(spark, data, target, files=4):
    headers = read_raw(spark, data, "order_headers").withColumn("_pos", F.monotonically_increasing_id())
    n = headers.count()
    ranked = headers.withColumn("_rank", F.row_number().over(Window.orderBy("_pos")))
    for i in range(files):
        (ranked.where((F.col("_rank") > i * n / files) & (F.col("_rank") <= (i + 1) * n / files))
         .drop("_pos", "_rank").coalesce(1).write.mode("append").parquet(target))
    return target


@pytest.mark.parametrize("sample", ["sf0.01", "odd"])
def test_streamed_daily_orders_equal_batch(spark, tmp_path, sample):
    """The odd sample holds most rows far behind later purchases."""
    data, state = sample_dir(sample), str(tmp_path / "state")
    source, payments = _arrival_files(spark, data, str(tmp_path / "source")), read_raw(spark, data, "order_payments")
    got = daily_orders.run_daily_completed_orders(spark, source, payments, state)
    expected = _rows(marts.daily_completed_orders(OrderModel.from_dir(spark, data).fact_orders))
    assert _rows(got) == expected
    assert (spark.read.parquet(f"{state}/set_aside").count() > 0) == (sample == "odd")
    assert _rows(daily_orders.run_daily_completed_orders(spark, source, payments, state)) == expected


def test_stream_stopped_between_steps_of_a_batch_resumes(spark, tmp_path, monkeypatch):
    # Made-up headers: the second file holds one row of an open day, and one of a day closed long ago.
    source, state = str(tmp_path / "source"), str(tmp_path / "state")
    files = [[order("a", purchase="2018-06-01 10:00:00"), order("b", purchase="2018-05-20 10:00:00")],
             [order("c", purchase="2018-05-20 12:00:00"), order("d", purchase="2018-01-01 10:00:00")]]
    payments = raw(spark, "order_payments", [payment(x, 10.0) for x in "abcd"])
    raw(spark, "order_headers", files[0]).coalesce(1).write.mode("append").parquet(source)
    daily_orders.run_daily_completed_orders(spark, source, payments, state)
    raw(spark, "order_headers", files[1]).coalesce(1).write.mode("append").parquet(source)
    count_day = daily_orders.per_day

    def stop(orders):
        raise RuntimeError("stopped")

    monkeypatch.setattr(daily_orders, "per_day", stop)
    with pytest.raises(Exception, match="stopped"):
        daily_orders.run_daily_completed_orders(spark, source, payments, state)
    monkeypatch.setattr(daily_orders, "per_day", count_day)
    got = daily_orders.run_daily_completed_orders(spark, source, payments, state)
    assert _rows(got) == [(dt.date(2018, 1, 1), 1, Decimal("10.00")), (dt.date(2018, 5, 20), 2, Decimal("20.00")), (dt.date(2018, 6, 1), 1, Decimal("10.00"))]
    assert [r["order_id"] for r in spark.read.parquet(f"{state}/set_aside").collect()] == ["d"]


def test_quarantine_reasons(spark, tmp_path):
    # Made-up header rows breaking each rule once.
    rows = [order("good"), order(None), order("nocust", customer=None), order("case", status="Delivered"),
            order("junk", approved="2017-02-30 10:00:00"), order("nopurchase", purchase=None),
            order("blank", approved="")]
    source = str(tmp_path / "source")
    raw(spark, "order_headers", rows).coalesce(1).write.parquet(source)
    got = {r["order_id"]: r["reasons"] for r in
           quarantine.run_order_quarantine(spark, source, str(tmp_path / "state")).collect()}
    assert got == {None: "missing_order_id", "nocust": "missing_customer_id", "case": "bad_status",
                   "junk": "bad_timestamp", "nopurchase": "missing_purchase_time", "blank": "bad_timestamp"}
    staged = spark.read.parquet(str(tmp_path / "state" / "staged_orders"))
    assert [r["order_id"] for r in staged.collect()] == ["good"]


def test_stream_keeps_orders_without_purchase_time(spark, tmp_path):
    # Made-up headers: two completed orders lack a readable purchase time.
    rows = [order("a", purchase="2018-01-01 10:00:00"), order("b", purchase=None),
            order("c", purchase="bad"), order("d", purchase="2018-01-02 10:00:00")]
    source = str(tmp_path / "source")
    raw(spark, "order_headers", rows).coalesce(1).write.parquet(source)
    pays = raw(spark, "order_payments", [{"order_id": x, "payment_sequential": 1, "payment_type": "boleto",
                                          "payment_installments": 1, "payment_value": 10.0} for x in "abcd"])
    got = daily_orders.run_daily_completed_orders(spark, source, pays, str(tmp_path / "state"))
    assert sorted((tuple(r) for r in got.collect()), key=repr) == sorted([
        (None, 2, Decimal("20.00")), (dt.date(2018, 1, 1), 1, Decimal("10.00")),
        (dt.date(2018, 1, 2), 1, Decimal("10.00"))], key=repr)
