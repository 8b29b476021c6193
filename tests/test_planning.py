"""Backlog by hand, and demand forecasts against later sales."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import planning
from tests.conftest import sample_dir
from tests.fixtures import model, order


def test_backlog_by_hand(spark):
    m = model(spark, order_headers=[
        order("a", purchase="2018-01-01 10:00:00", approved="2018-01-02 00:00:00", carrier="2018-01-03 00:00:00",
              delivered="2018-01-05 00:00:00", estimate="2018-01-04 00:00:00"),
        order("b", status="shipped", purchase="2018-01-02 10:00:00", carrier="2018-01-04 00:00:00"),
        order("c", purchase="2018-01-06 10:00:00", delivered="2018-01-06 12:00:00"),
        order("d", purchase="2018-01-06 10:00:00"), order("e", status="canceled"), order("f", status="created", purchase="soon"),
    ])
    rows = [tuple(r)[1:] for r in planning.order_backlog(m.orders).orderBy("day").collect()]
    assert rows == [(1, 0, 0, 1, 0), (1, 1, 0, 2, 0), (1, 0, 1, 2, 0), (0, 0, 2, 2, 1), (0, 0, 1, 1, 0), (0, 0, 1, 1, 0)]
    assert planning.order_backlog(m.orders.limit(0)).count() == 0


def test_forecast_beats_the_recent_mean_and_ignores_the_future(spark):
    m = jobs.model(spark, sample_dir("sf0.1"))
    start, days = dt.date(2018, 10, 4), 28
    forecast = jobs.demand_forecast(spark, sample_dir("sf0.1")).toPandas()
    sold = (m.items.join(m.products, "product_id").join(m.orders, "order_id")
            .groupBy("product_category_name", F.to_date("order_purchase_timestamp").alias("day")).count().dropna(subset=["day"]).toPandas())
    before = sold[sold.day < start]
    assert len(forecast) == days * before.product_category_name.nunique(dropna=False)
    assert (forecast.units >= 0).all()
    recent = before[before.day >= start - dt.timedelta(days)].groupby("product_category_name", dropna=False)["count"].sum() / days
    rows = forecast.merge(sold, "left", ["product_category_name", "day"]).merge(
        recent.rename("recent").reset_index(), "left", "product_category_name").fillna({"count": 0, "recent": 0})
    assert ((rows.units - rows["count"]) ** 2).sum() < ((rows.recent - rows["count"]) ** 2).sum()

    earlier = m.orders.where(F.col("order_purchase_timestamp") < F.lit(start))
    again = planning.demand_forecast(m.items, earlier, m.products).toPandas()
    both = forecast.merge(again, on=["product_category_name", "day"])
    assert len(both) == len(forecast) and (abs(both.units_x - both.units_y) < 1e-9).all()
