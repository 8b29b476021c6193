"""Data tests read each table once and count odd rows right."""

from __future__ import annotations

from marketlens.plans import pipelines, validation
from marketlens.plans.model import OrderModel
from tests.conftest import sample_dir
from tests.fixtures import item, order, raw


def tables_read(df) -> int:
    return df._jdf.queryExecution().optimizedPlan().collectLeaves().size()


def test_each_table_is_read_once_for_all_its_rules(spark):
    m = OrderModel.from_dir(spark, sample_dir("sf0.001"))
    staged = {"stage_customers": m.customers, "stage_geolocation": m.geolocation, "stage_order_items": m.items, "stage_order_payments": m.payments,
              "stage_order_reviews": m.reviews, "stage_orders": m.orders, "stage_products": m.products, "stage_sellers": m.sellers}
    assert tables_read(validation.column_rule_violations(staged, validation.STAGED_RULES)) == 8
    assert tables_read(validation.orphan_keys(staged)) == 7
    # A mart that is the same table as a staged one isn't read again for its own rules.
    both = staged | {"dim_products": m.products}
    rules = [r for r in [*validation.STAGED_RULES, *validation.MART_RULES] if r.table in ("stage_products", "dim_products")]
    assert tables_read(validation.column_rule_violations(both, rules)) == 1


def test_missing_and_repeated_keys(spark):
    headers = [order(None, "c1"), order(None, "c1"), order("o1", "c1"), order("o1", None), order("o2", "gone") | {"order_status": "lost"}]
    lines = [item("o1"), item("away"), item("away"), item(None)]
    m = OrderModel(spark, {"order_headers": raw(spark, "order_headers", headers), "order_items": raw(spark, "order_items", lines)})
    tables = {"stage_orders": m.orders, "fact_orders": m.orders, "stage_order_items": m.items}
    rules = [r for r in [*validation.STAGED_RULES, *validation.MART_RULES] if r.table in ("stage_orders", "fact_orders")]
    found = sorted((tuple(r) for r in validation.column_rule_violations(tables, rules).collect()), key=repr)
    shared = [("customer_id", "not_null", None, 1), ("order_id", "not_null", None, 2), ("order_id", "unique", "o1", 2)]
    assert found == sorted([(t, *v) for t in ("stage_orders", "fact_orders") for v in shared]
                           + [("stage_orders", "order_status", "accepted_values", "lost", 1)], key=repr)

    link = validation.RELATIONSHIPS[0]
    orphans = validation.orphan_keys(tables, [link])
    assert [tuple(r) for r in orphans.collect()] == [(link.label, "away", 2)]
    rows = validation.offending_rows(tables, "stage_order_items", [link], orphans).collect()
    assert [(r["order_id"], r["rule"]) for r in rows] == [("away", link.name)] * 2
    assert validation.orphan_keys({name: df.where("false") for name, df in tables.items()}, [link]).isEmpty()


def test_rows_of_business_checks_are_found_once(spark):
    seen = spark.sparkContext.accumulator(0)
    rows = spark.createDataFrame(spark.sparkContext.parallelize([("o1", 1), ("o2", 2)]).map(lambda row: seen.add(1) or row), "order_id string, n int")
    stored = pipelines._stored_together({"some": rows, "none": rows.where("n > 5").select("n")})
    was = seen.value
    assert stored["some"].count() == 2 and sorted(stored["some"].collect()) == [("o1", 1), ("o2", 2)]
    assert stored["none"].columns == ["n"] and stored["none"].isEmpty()
    assert seen.value == was
