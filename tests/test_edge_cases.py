"""Hand-written boundary cases for staging, marts, reports and checks.

Every row here is made up for the test.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.errors import PySparkException

from marketlens.functions import week_ending_sunday, week_label
from marketlens.plans import marts, profiling, reports, staging, star, validation
from tests.fixtures import customer, item, model, order, payment, raw


def test_zip_prefix_parsing(spark):
    rows = [customer("a", zip_code=z) for z in ["01003", "1003", "x", "", " 12", "0103-7", "99999999999999999999999"]]
    got = [r["zip_code_prefix"] for r in staging.stage_customers(raw(spark, "customers", rows)).collect()]
    assert got == [1003, 1003, None, None, None, None, None]


def test_timestamp_text_is_lenient(spark):
    rows = [order(str(i), approved=t) for i, t in enumerate(
        ["2017-02-30 10:00:00", "0000-00-00 00:00:00", "NULL", "", "2017-03-01 23:59:59", None])]
    got = [r["order_approved_at"] for r in staging.stage_orders(raw(spark, "order_headers", rows)).collect()]
    assert got == [None, None, None, None, dt.datetime(2017, 3, 1, 23, 59, 59), None]


def test_review_staging_is_strict(spark):
    # A review score held as text that cannot be read must stop the job.
    bad = spark.createDataFrame([("r1", "o1", "x", None, True)],
                                "review_id string, order_id string, review_score string, "
                                "review_creation_date timestamp, commented boolean")
    with pytest.raises(PySparkException):
        staging.stage_order_reviews(bad).collect()


def test_centroid_uses_distinct_in_box_points(spark):
    geo = [{"geolocation_zip_code_prefix": "100", "geolocation_lat": lat, "geolocation_lng": -50.0,
            "geolocation_city": "c", "geolocation_state": "AA"} for lat in (-20.0, -20.0, -10.0, -30.0)]
    m = model(spark, geolocation=geo)
    got = m.zip_centroids.collect()
    assert len(got) == 1 and got[0]["latitude"] == -15.0


def test_payment_totals_list_and_rounding(spark):
    m = model(spark, order_payments=[payment("o1", 5.0, 1, "voucher", 2), payment("o1", 7.5, 2, "boleto", 3)])
    row = m.payment_totals.collect()[0]
    assert row["payment_type"] == "boleto, voucher"
    assert row["payment_installments"] == 3.0 and row["payment_sequential"] == 2.0
    assert row["payment_value"] == Decimal("12.50")


def test_cleansing_drops_only_unpaid_finalized(spark):
    m = model(spark, order_headers=[order("shipped", status="shipped"), order("canceled", status="canceled"),
                                    order("padded", status="delivered ")])
    assert sorted(r["order_id"] for r in m.cleansed_orders.collect()) == ["canceled", "padded"]


def test_province_name_follows_centroid(spark):
    geo = [{"geolocation_zip_code_prefix": "100", "geolocation_lat": -20.0, "geolocation_lng": -50.0,
            "geolocation_city": "c", "geolocation_state": "BB"}]
    states = [{"name": "Alpha", "abbreviation": "AA"}, {"name": "Beta", "abbreviation": "BB"}]
    m = model(spark, geolocation=geo, state_names=states,
              customers=[customer("c1", zip_code="100", state="AA"), customer("c2", zip_code="200", state="AA")])
    got = {r["customer_id"]: r["province_name"] for r in m.dim_customers.collect()}
    assert got == {"c1": "Beta", "c2": None}


def _rfm_model(spark):
    # Five people with different recency, one of them with two orders.
    headers, pays, custs = [], [], []
    for i, day in enumerate(["2018-10-31", "2018-10-01", "2018-08-01", "2018-05-01", "2018-01-01"]):
        headers.append(order(f"o{i}", customer=f"c{i}", purchase=f"{day} 12:00:00"))
        pays.append(payment(f"o{i}", 10.0 * (i + 1)))
        custs.append(customer(f"c{i}"))
    headers.append(order("o9", customer="c9", purchase="2018-10-30 12:00:00"))
    pays.append(payment("o9", 1.0))
    custs.append(customer("c9", person="c0"))
    return model(spark, order_headers=headers, order_payments=pays, customers=custs)


def test_rfm_scores_stalest_highest_and_caps_frequency(spark):
    rfm = {r["customer_unique_id"]: r for r in marts.customer_rfm(_rfm_model(spark).finalized_orders).collect()}
    assert rfm["c4"]["r_score"] == 5 and rfm["c0"]["r_score"] == 1
    assert rfm["c0"]["total_orders"] == 2 and rfm["c0"]["f_score"] == 3
    c0 = rfm["c0"]
    assert c0["rfm_score"] == c0["r_score"] + 2 + c0["m_score"]
    assert c0["rfm_label"] == f"{c0['r_score']}3{c0['m_score']}"


def test_rfm_same_result_when_split_into_ranges(spark):
    finalized = _rfm_model(spark).finalized_orders
    one = sorted(marts.customer_rfm(finalized).collect())
    many = sorted(marts.customer_rfm(finalized, ranges=5).collect())
    assert one == many


def test_weighted_retention_skips_inactive_cohorts(spark):
    headers, pays, custs = [], [], []
    for i in range(20):
        month = "2018-01" if i < 10 else "2018-02"
        headers.append(order(f"a{i}", customer=f"c{i}", purchase=f"{month}-05 10:00:00"))
        pays.append(payment(f"a{i}", 1.0))
        custs.append(customer(f"c{i}"))
    for i in range(2):
        headers.append(order(f"b{i}", customer=f"c{i}", purchase="2018-02-10 10:00:00"))
        pays.append(payment(f"b{i}", 1.0))
    m = model(spark, order_headers=headers, order_payments=pays, customers=custs)
    rows = marts.customer_cohorts(m.finalized_orders, dt.date(2018, 1, 1), dt.date(2018, 12, 31)).collect()
    summary = {r["period_index"]: r for r in rows if r["is_weighted_average"]}
    assert summary[1]["retention_rate"] == 0.2 and summary[0]["retention_rate"] == 1.0


def test_delivery_days_24h_and_calendar(spark):
    m = model(spark, order_headers=[order("o1", purchase="2018-01-01 23:00:00", carrier="2018-01-02 00:00:00",
                                          delivered="2018-01-03 01:00:00", estimate="2018-01-02 15:00:00")],
              order_items=[item("o1")], order_payments=[payment("o1", 10.0)])
    d = marts.delivery_performance(m.items, m.fact_orders).collect()[0]
    assert d["actual_delivery_days"] == 1 and d["delay_vs_estimate"] == 0 and not d["on_time_flag"]
    s = marts.seller_performance(m.items, m.fact_orders, m.reviews).collect()[0]
    assert s["avg_delivery_days"] == 2.0
    delays = {r["bracket_order"]: r["count"] for r in reports.delay_analysis(
        marts.delivery_performance(m.items, m.fact_orders)).collect()}
    assert delays[0] == 1 and sum(delays[i] for i in range(1, 5)) == 0


def test_seller_mart_repeats_items_per_distinct_score(spark):
    reviews = [{"review_id": "r1", "order_id": "o1", "review_score": 1}, {"review_id": "r2", "order_id": "o1", "review_score": 5}]
    reviews += [{"review_id": f"x{i}", "order_id": f"q{i}", "review_score": s} for i, s in enumerate([5, 5, 1])]
    headers = [order("o1", delivered="2018-01-05 00:00:00")] + [order(f"q{i}", delivered="2018-01-05 00:00:00") for i in range(3)]
    items = [item("o1", seller="s1", price=100.0)] + [item(f"q{i}", seller="s2") for i in range(3)]
    pays = [payment(o["order_id"], 1.0) for o in headers]
    m = model(spark, order_headers=headers, order_items=items, order_payments=pays, order_reviews=reviews)
    got = {r["seller_id"]: r for r in marts.seller_performance(m.items, m.fact_orders, m.reviews).collect()}
    assert got["s1"]["total_orders"] == 1 and got["s1"]["total_items_sold"] == 2
    assert got["s1"]["total_revenue"] == Decimal("200.00")
    assert got["s2"]["avg_review_score"] == 3.0


def test_unsold_product_and_category(spark):
    products = [{"product_id": "p1", "product_category_name": "solo"},
                {"product_id": "p2", "product_category_name": "sold"}]
    m = model(spark, products=products, order_headers=[order("o1", status="canceled")],
              order_items=[item("o1", product="p2")])
    perf = {r["product_id"]: r for r in marts.product_performance(m.products, m.items, m.fact_orders, m.reviews).collect()}
    assert perf["p1"]["total_revenue"] is None and perf["p1"]["total_orders"] == 0
    assert perf["p2"]["total_revenue"] == Decimal("10.00") and perf["p2"]["avg_review_score"] is None
    cats = {r["product_category_name"]: r["total_revenue"] for r in marts.category_performance(m.products, m.items).collect()}
    assert cats == {"solo": Decimal("0.00"), "sold": Decimal("10.00")}


def test_spearman_constant_column_is_null(spark):
    df = spark.createDataFrame([(1, 5.0, 2.0), (2, 5.0, 1.0), (3, 5.0, 3.0)],
                               "total_items_sold long, avg_review_score double, avg_delivery_days double")
    got = {(r["x"], r["y"]): r["rho"] for r in reports.product_correlations(df).collect()}
    assert len(got) == 9
    assert got[("total_items_sold", "avg_review_score")] is None
    assert got[("total_items_sold", "avg_delivery_days")] == got[("avg_delivery_days", "total_items_sold")] == 0.5
    assert got[("total_items_sold", "total_items_sold")] == 1.0


def test_growth_compares_with_previous_row(spark):
    monthly = spark.createDataFrame(
        [(dt.date(2017, 10, 1), 1, 1, 1, 1, Decimal("100.00"), 1.0, 1.0),
         (dt.date(2017, 12, 1), 2, 1, 1, 1, Decimal("150.00"), 1.0, 1.0)],
        "month date, total_orders long, total_customers long, total_sellers long, total_items_ordered long, "
        "total_revenue decimal(18,2), avg_order_value double, avg_basket_size double")
    rows = reports.monthly_growth(monthly).orderBy("month").collect()
    assert rows[0]["revenue_mom_pct"] is None and rows[1]["revenue_mom_pct"] == 50.0


def test_week_bucket_and_label(spark):
    df = spark.createDataFrame([(dt.date(2017, 11, 24),), (dt.date(2018, 1, 1),), (dt.date(2017, 1, 1),)], "d date")
    got = df.select(week_ending_sunday("d").alias("s")).select("s", week_label("s").alias("l")).collect()
    assert [(r["s"], r["l"]) for r in got] == [(dt.date(2017, 11, 26), "2017-W47"),
                                               (dt.date(2018, 1, 7), "2018-W01"),
                                               (dt.date(2017, 1, 1), "2017-W00")]


def test_profile_counts_null_as_value(spark):
    df = spark.createDataFrame([("a",), ("a",), (None,), (None,)], "x string")
    table = profiling.profile_table({"t": df}).collect()[0]
    assert table["total_duplicated_rows"] == 2
    cat = profiling.profile_categorical({"t": df}).collect()
    assert {r["unique_count"] for r in cat} == {2} and len(cat) == 2


def test_payment_tolerance_is_exact(spark):
    headers = [order("o1"), order("o2")]
    items = [item("o1", price=10.0), item("o2", price=10.0)]
    pays = [payment("o1", 10.10), payment("o2", 10.11)]
    m = model(spark, order_headers=headers, order_items=items, order_payments=pays)
    got = validation.check_payment_totals(m.orders, m.payment_totals, m.item_totals).collect()
    assert [r["order_id"] for r in got] == ["o2"]


def test_dim_date_span(spark):
    days = star.dim_date(spark, dt.date(2021, 1, 1), dt.date(2021, 1, 4)).collect()
    assert [d["date"] for d in days] == [dt.date(2021, 1, 1), dt.date(2021, 1, 2), dt.date(2021, 1, 3)]
    assert days[1]["day_of_week"] == 7 and days[1]["is_weekend"] and days[1]["day_name"] == "Saturday"


def test_options_for_alternative_definitions(spark):
    m = _rfm_model(spark)
    default = {r["customer_unique_id"]: r["r_score"] for r in marts.customer_rfm(m.finalized_orders).collect()}
    recent = {r["customer_unique_id"]: r["r_score"]
              for r in marts.customer_rfm(m.finalized_orders, recent_is_best=True).collect()}
    assert all(default[k] + recent[k] == 6 for k in default)

    reviews = [{"review_id": "r1", "order_id": "o1", "review_score": 1}, {"review_id": "r2", "order_id": "o1", "review_score": 5}]
    headers = [order("o1", delivered="2018-01-05 00:00:00"), order("o2", status="canceled")]
    items = [item("o1", seller="s1", price=100.0), item("o2", product="p1")]
    m2 = model(spark, order_headers=headers, order_items=items, order_reviews=reviews,
               order_payments=[payment("o1", 100.0)],
               products=[{"product_id": "p1", "product_category_name": "c"}])
    s1 = marts.seller_performance(m2.items, m2.fact_orders, m2.reviews, per_order_reviews=True).collect()[0]
    assert s1["total_items_sold"] == 1 and s1["avg_review_score"] == 3.0
    cats = marts.category_performance(m2.products, m2.items, m2.fact_orders, delivered_only=True).collect()
    assert cats[0]["total_items_sold"] == 1


def test_dense_retention_and_covering_brackets(spark):
    headers, pays, custs = [], [], []
    for i in range(20):
        month = "2018-01" if i < 10 else "2018-02"
        headers.append(order(f"a{i}", customer=f"c{i}", purchase=f"{month}-05 10:00:00"))
        pays.append(payment(f"a{i}", 1.0))
        custs.append(customer(f"c{i}"))
    for i in range(2):
        headers.append(order(f"b{i}", customer=f"c{i}", purchase="2018-02-10 10:00:00"))
        pays.append(payment(f"b{i}", 1.0))
    m = model(spark, order_headers=headers, order_payments=pays, customers=custs)
    rows = marts.customer_cohorts(m.finalized_orders, dt.date(2018, 1, 1), dt.date(2018, 12, 31), dense=True).collect()
    summary = {r["period_index"]: r for r in rows if r["is_weighted_average"]}
    assert summary[1]["customers_in_cohort"] == 20 and summary[1]["retention_rate"] == 0.1

    early = model(spark, order_headers=[order("o1", purchase="2018-01-02 10:00:00", carrier="2018-01-02 11:00:00",
                                              delivered="2018-01-02 12:00:00", estimate="2018-01-09 00:00:00")],
                  order_items=[item("o1")], order_payments=[payment("o1", 10.0)])
    rows = marts.delivery_performance(early.items, early.fact_orders)
    plain = {r["bracket_order"]: r["count"] for r in reports.fulfillment_distribution(rows).collect()}
    covered = {r["bracket_order"]: r["count"] for r in reports.fulfillment_distribution(rows, cover_all=True).collect()}
    assert sum(plain.values()) == 0 and covered[1] == 1


def test_single_rule_checks(spark):
    df = spark.createDataFrame([("a", 1), ("a", -2), (None, 3), ("b", None)], "k string, v long")
    parent = spark.createDataFrame([("a",)], "k string")
    assert validation.check_not_null(df, "k").count() == 1
    assert [r["k"] for r in validation.check_unique(df, "k").collect()] == ["a"]
    assert [r["k"] for r in validation.check_relationship(df, "k", parent, "k").collect()] == ["b"]
    assert [r["k"] for r in validation.check_accepted_values(df, "k", ["a"]).collect()] == ["b"]
    assert validation.check_not_negative(df, "v").count() == 1


def test_cluster_settings_scale_with_input():
    from marketlens.session import cluster_conf
    small = cluster_conf(10 * 1024 ** 3, executor_cores=4)
    large = cluster_conf(100 * 1024 ** 4, executor_cores=4)
    assert int(large["spark.sql.shuffle.partitions"]) > int(small["spark.sql.shuffle.partitions"]) >= 8
    assert large["spark.sql.session.timeZone"] == "UTC"
