"""Readers and writers: CSV seed, views with SQL, partitioned and catalog tables, documents."""

from __future__ import annotations

import json
import os

from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.sources import catalog
from marketlens.sources.raw import read_csv_seed, read_raw
from marketlens.sources.sinks import document, read_documents, section, write_documents, write_table
from tests.conftest import sample_dir


def test_csv_seed_round_trip(spark, tmp_path):
    states = read_raw(spark, sample_dir("sf0.001"), "state_names")
    path = str(tmp_path / "states_csv")
    states.coalesce(1).write.option("header", True).csv(path)
    back = read_csv_seed(spark, path)
    assert sorted(back.collect()) == sorted(states.collect())


def test_views_and_sql(spark):
    m = jobs.model(spark, sample_dir("sf0.001"))
    catalog.register_views({"fact_orders_view": m.fact_orders})
    got = catalog.run_sql(spark, "SELECT count(*) AS n FROM fact_orders_view").collect()[0]["n"]
    assert got == m.fact_orders.count()


def test_partitioned_and_catalog_tables(spark, tmp_path):
    daily = jobs.daily_completed_orders(spark, sample_dir("sf0.001")).withColumn(
        "year", F.year("order_purchase_date"))
    back = write_table(daily, str(tmp_path / "daily"), partition_by=("year",))
    assert any(name.startswith("year=") for name in os.listdir(tmp_path / "daily"))
    assert back.count() == daily.count()
    catalog.save_table(daily, "default.daily_completed_sample", partition_by=("year",))
    assert spark.table("default.daily_completed_sample").count() == daily.count()


def test_documents_are_whole_json(spark, tmp_path):
    df = spark.createDataFrame([(1, "a"), (2, "b")], "rank long, name string")
    doc = document("sample", {"description": F.lit("made-up sample"), "items": section(df),
                              "first": section(df.where("rank = 1"), single=True)})
    assert write_documents(doc, str(tmp_path / "docs")) == 1
    body = json.loads(read_documents(spark, str(tmp_path / "docs")).collect()[0]["body"])
    assert body == {"description": "made-up sample", "items": [{"rank": 1, "name": "a"}, {"rank": 2, "name": "b"}],
                    "first": {"rank": 1, "name": "a"}}
