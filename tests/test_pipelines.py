"""Whole runs: written tables equal their queries, reruns agree, documents are complete."""

from __future__ import annotations

import json
import os
from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import functions as F

from marketlens import jobs
from marketlens.plans import pipelines, validation
from marketlens.sources.sinks import read_documents
from marketlens.plans import reference_sql
from tests.conftest import duck, sample_dir


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


@pytest.fixture(scope="module")
def built(spark, tmp_path_factory):
    out = str(tmp_path_factory.mktemp("build"))
    counts = pipelines.build_star_schema(spark, sample_dir("odd"), out)
    return out, {r["table_name"]: r["row_count"] for r in counts.collect()}


def test_build_writes_the_twelve_tables(spark, built):
    out, counts = built
    assert set(counts) == set(pipelines.STAR_TABLES)
    expected = dict(duck(sample_dir("odd")).execute(reference_sql.BUILD_STAR_SCHEMA_SQL).fetchall())
    assert counts == expected
    for name, query in [("fact_orders", jobs.fact_orders), ("dim_customers", jobs.dim_customers),
                        ("seller_performance", jobs.seller_performance),
                        ("product_performance", jobs.product_performance),
                        ("customer_cohorts", jobs.customer_cohorts), ("customer_rfm", jobs.customer_rfm)]:
        written = spark.read.parquet(f"{out}/star/{name}")
        assert written.count() == counts[name]
        assert _rows(written) == _rows(query(spark, sample_dir("odd")))


def test_rebuild_writes_identical_tables(spark, built, tmp_path):
    out, _ = built
    again = str(tmp_path / "again")
    pipelines.build_star_schema(spark, sample_dir("odd"), again, run_tests=False)
    for name in pipelines.STAR_TABLES:
        assert _rows(spark.read.parquet(f"{out}/star/{name}")) == _rows(spark.read.parquet(f"{again}/star/{name}"))


def test_data_tests_cover_57_rules_and_store_failures(spark, built):
    out, _ = built
    (run,) = os.listdir(f"{out}/data_tests")
    results = spark.read.parquet(f"{out}/data_tests/{run}/results")
    assert results.count() == 57
    expected = sorted(duck(sample_dir("odd")).execute(reference_sql.RUN_DATA_TESTS_SQL).fetchall())
    assert sorted(tuple(r) for r in results.collect()) == expected
    failing = [r["rule"] for r in results.where(F.col("failures") > 0).collect()]
    assert failing
    # Rows that break column rules and relationships are stored by table, in a partition for each rule.
    folder, counts = f"{out}/data_tests/{run}/failures", {r["rule"]: r["failures"] for r in results.collect()}
    stored = {name: 0 for name in os.listdir(folder) if name in counts}
    for name in set(os.listdir(folder)) - set(stored):
        stored |= {r["rule"]: r["count"] for r in spark.read.parquet(f"{folder}/{name}").groupBy("rule").count().collect()}
    assert set(stored) == set(failing)
    assert all(stored[rule] == counts[rule] for rule in failing if rule.split(":")[0] in ("not_null", "not_negative", "relationships"))
    with pytest.raises(validation.DataTestError):
        validation.raise_for_errors(results)


def test_nightly_run_writes_all_documents(spark, built):
    out, _ = built
    steps = {r["step"]: r["documents_written"] for r in pipelines.nightly_run(spark, sample_dir("odd"), out).collect()}
    assert steps == {"profile_raw_tables": 8, "detect_all_anomalies": 4, "kpi_reports": 9}
    kpis = {r["document"]: json.loads(r["body"]) for r in read_documents(spark, f"{out}/kpi_reports").collect()}
    assert kpis["overall"]["business_metrics"]["total_orders"] > 0
    assert kpis["cohort"]["average_by_period_index"][0]["retention_rate"] == 100.0
    rfm_people = kpis["rfm"]["summary"]["total_customers"]
    assert rfm_people == kpis["cohort"]["overall_summary"]["total_customers"]
    profiles = {r["document"]: json.loads(r["body"]) for r in read_documents(spark, f"{out}/qc_reports").collect()}
    assert profiles["GEOLOCATION"]["total_duplicated_rows"] > 0
    anomalies = {r["document"] for r in read_documents(spark, f"{out}/anomalies").collect()}
    assert anomalies == {"sales", "successful_orders", "order_cancellations", "delivery_duration"}


def test_nightly_stops_at_first_failure(spark, tmp_path):
    with pytest.raises(Exception):
        pipelines.nightly_run(spark, str(tmp_path / "no-such-folder"), str(tmp_path / "out"))
    assert not os.path.exists(tmp_path / "out" / "anomalies")


def test_command_line_writes_and_reports_errors(spark, tmp_path):
    from marketlens.__main__ import main
    from marketlens.session import OUTPUT_DIR_CONF
    before = spark.conf.get(OUTPUT_DIR_CONF)
    try:
        target = str(tmp_path / "rfm")
        assert main(["customer_rfm", sample_dir("sf0.001"), "--write", target]) == 0
        assert spark.read.parquet(target).count() > 0
        assert main(["run_data_tests", sample_dir("odd"), "--output", str(tmp_path / "out")]) == 1
        assert spark.read.parquet(str(tmp_path / "out" / "data_tests" / "run=*" / "results")).count() == 57
    finally:
        spark.conf.set(OUTPUT_DIR_CONF, before)


def test_data_tests_run_side_by_side(spark, tmp_path):
    run = lambda _: pipelines.run_data_tests(spark, sample_dir("sf0.001"), str(tmp_path)).count()
    with ThreadPoolExecutor(3) as pool:
        assert list(pool.map(run, range(3))) == [57, 57, 57]


def test_anomalies_describe_the_given_folder_after_a_build_of_another(spark, built, tmp_path):
    out, _ = built
    found = pipelines.detect_all_anomalies(spark, sample_dir("sf0.001"), out)
    expected = jobs.anomaly_summary(spark, sample_dir("sf0.001"))
    assert _rows(found.select(*sorted(found.columns))) == _rows(expected.select(*sorted(found.columns)))


def test_marts_of_a_run_share_the_stored_facts(spark, monkeypatch):
    given = []
    monkeypatch.setattr(pipelines.marts, "delivery_performance", lambda items, fact: given.extend([items, fact]) or fact)
    source = pipelines.Marts(spark, sample_dir("sf0.001"))
    source.delivery
    assert given[0] is source.items and given[1] is source.fact_orders


def test_a_build_computes_what_its_tables_share_once(spark, tmp_path, monkeypatch):
    files, write = {}, pipelines.write_table
    monkeypatch.setattr(pipelines, "write_table", lambda df, path, *rest: files.update({os.path.basename(path): df.inputFiles()}) or write(df, path, *rest))
    pipelines.build_star_schema(spark, sample_dir("sf0.001"), str(tmp_path), run_tests=False)
    assert not [file for name in ("dim_customers", "dim_sellers") for file in files[name] if "geolocation" in file]
    assert not files["customer_rfm"] and not files["customer_cohorts"]
