"""Clean and quarantined raw rows: laws on the samples, and cases by hand."""

from __future__ import annotations

import glob

import pytest

from marketlens import jobs
from marketlens.plans import cleaning, pipelines
from marketlens.sources.schemas import RAW_SCHEMAS
from tests.conftest import sample_dir
from tests.fixtures import customer, item, order, payment, raw


@pytest.mark.parametrize("sample", ["odd", "sf0.001"])
def test_kept_rows_pass_every_test(spark, scratch_dir, sample):
    tables = jobs.raw_tables(spark, sample_dir(sample))
    counts = {r["table_name"]: r for r in cleaning.clean_raw_tables(tables, scratch_dir).collect()}
    assert len(counts) == 8 and sum(r["rows_quarantined"] for r in counts.values()) > 0
    folder, = glob.glob(f"{scratch_dir}/clean_tables/*")
    for name, r in counts.items():
        assert r["rows_in"] == tables[name].count() == r["rows_kept"] + r["rows_quarantined"]
        stored = [spark.read.parquet(f"{folder}/{part}/{name}.parquet").select(*tables[name].columns) for part in ("kept", "quarantined")]
        assert stored[0].unionAll(stored[1]).exceptAll(tables[name]).count() == 0
    spark.read.parquet(f"{sample_dir(sample)}/state_names.parquet").write.parquet(f"{folder}/kept/state_names.parquet")
    results = pipelines.run_data_tests(spark, f"{folder}/kept", scratch_dir)
    assert results.where("status = 'error'").collect() == []
    again = cleaning.clean_raw_tables(jobs.raw_tables(spark, f"{folder}/kept"), scratch_dir)
    assert again.where("rows_quarantined > 0").count() == 0


def test_children_follow_their_parents(spark, scratch_dir):
    rows = {
        "customers": [customer("c1")],
        "order_headers": [order("good"), order("misspelt", status="deliverd"), order("stranger", customer="c9")],
        "order_items": [item("good"), item("good"), item("misspelt"), item("good", price=float("nan")), item("good", price=-1.0)],
        "order_payments": [payment("good", 5.0), payment("stranger", 5.0)],
        "products": [{"product_id": "p1"}], "sellers": [{"seller_id": "s1"}],
        "geolocation": [{"geolocation_lat": float("nan"), "geolocation_lng": 0.0}, {"geolocation_lat": 90.0, "geolocation_lng": 180.0}],
    }
    tables = {name: raw(spark, name, rows.get(name, [])) for name in RAW_SCHEMAS}
    counts = {r["table_name"]: (r["rows_kept"], r["rows_quarantined"]) for r in cleaning.clean_raw_tables(tables, scratch_dir).collect()}
    assert counts == {"customers": (1, 0), "geolocation": (1, 1), "products": (1, 0), "sellers": (1, 0), "order_headers": (1, 2),
                      "order_items": (2, 3), "order_payments": (1, 1), "order_reviews": (0, 0)}
    broken = [r["broken_rules"] for r in spark.read.parquet(f"{scratch_dir}/clean_tables/*/quarantined/order_items.parquet").collect()]
    assert sorted(broken) == [["not_negative:stage_order_items.price"], ["not_null:stage_order_items.price"],
                              ["relationships:stage_order_items.order_id"]]
