"""Hot keys: one seller, one product and one person each hold a third of the rows.

All rows are made up for the test.  Results are compared with brute-force
pandas over the same rows, and the distributed ordering paths are forced.
"""

from __future__ import annotations

import math

import pandas as pd
import pytest
from pyspark.sql import functions as F

from marketlens.operators.shaping import concentration
from marketlens.plans import marts, reports
from tests.fixtures import customer, item, model, order, payment


@pytest.fixture(scope="module")
def hot(spark):
    headers, items, pays, custs = [], [], [], []
    for i in range(300):
        person = "p-hot" if i % 3 == 0 else f"p{i}"
        day = 1 + i % 28
        headers.append(order(f"o{i}", customer=f"c{i}", purchase=f"2018-0{1 + i % 9}-{day:02d} 10:00:00",
                             carrier=f"2018-0{1 + i % 9}-{day:02d} 20:00:00",
                             delivered=f"2018-0{1 + i % 9}-{day:02d} 23:00:00",
                             estimate=f"2018-0{1 + i % 9}-{day:02d} 23:30:00"))
        custs.append(customer(f"c{i}", person=person))
        pays.append(payment(f"o{i}", float(10 + i % 17)))
        for j in range(1 + i % 3):
            seller = "s-hot" if (i + j) % 3 == 0 else f"s{(i + j) % 20}"
            product = "x-hot" if (i * 7 + j) % 3 == 0 else f"x{(i + j) % 40}"
            items.append(item(f"o{i}", j + 1, product=product, seller=seller, price=float(5 + (i + j) % 11),
                              freight=1.0))
    products = [{"product_id": "x-hot", "product_category_name": "hot"}] + \
        [{"product_id": f"x{k}", "product_category_name": f"cat{k % 5}"} for k in range(40)]
    m = model(spark, order_headers=headers, order_items=items, order_payments=pays, customers=custs,
              products=products)
    return m, pd.DataFrame(items), pd.DataFrame(products)


def test_seller_totals_match_brute_force(hot):
    m, items, _ = hot
    got = {r["seller_id"]: r for r in marts.seller_performance(m.items, m.fact_orders, m.reviews).collect()}
    items = items.assign(rev=items["price"] + items["freight_value"])
    expected = items.groupby("seller_id").agg(n=("order_id", "size"), rev=("rev", "sum"),
                                              orders=("order_id", "nunique"))
    assert set(got) == set(expected.index)
    for seller, row in expected.iterrows():
        assert got[seller]["total_items_sold"] == row["n"]
        assert got[seller]["total_orders"] == row["orders"]
        assert math.isclose(float(got[seller]["total_revenue"]), row["rev"], abs_tol=1e-6)
    assert expected.loc["s-hot", "n"] >= len(items) / 3 - 1


def test_category_totals_match_brute_force(hot):
    m, items, products = hot
    got = {r["product_category_name"]: r for r in marts.category_performance(m.products, m.items).collect()}
    joined = items.merge(products, on="product_id")
    expected = joined.groupby("product_category_name").agg(n=("order_id", "size"), orders=("order_id", "nunique"))
    for cat, row in expected.iterrows():
        assert got[cat]["total_items_sold"] == row["n"] and got[cat]["total_orders"] == row["orders"]


def test_hot_person_rfm_same_when_split(hot):
    m, _, _ = hot
    one = sorted(marts.customer_rfm(m.finalized_orders, ranges=1).collect())
    split = sorted(marts.customer_rfm(m.finalized_orders, ranges=12).collect())
    assert one == split
    hot_person = [r for r in one if r["customer_unique_id"] == "p-hot"][0]
    assert hot_person["total_orders"] == 100 and hot_person["f_score"] == 5


def test_hot_value_quantiles_and_pareto_when_split(hot, spark):
    m, _, _ = hot
    rfm = marts.customer_rfm(m.finalized_orders)
    plain = sorted(reports.rfm_segment_metrics(rfm).collect())
    assert plain
    sellers = marts.seller_performance(m.items, m.fact_orders, m.reviews)
    whole = concentration(sellers, "total_revenue", "seller_id", 80.0, 10).collect()[0]
    pdf = pd.DataFrame([r.asDict() for r in sellers.select("seller_id", F.col("total_revenue").cast("double")).collect()])
    ordered = pdf.sort_values("total_revenue", ascending=False)
    share = ordered["total_revenue"].cumsum() / ordered["total_revenue"].sum() * 100
    assert whole["items_within_threshold"] == int((share <= 80).sum())
