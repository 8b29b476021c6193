"""Whole runs: build the star schema and marts, run the data tests, write profile,
anomaly and KPI documents, and the nightly sequence of the three.

Each run reads raw tables from one folder and writes under one output root:

* ``star/<table>``: the star schema, calendar and analytical marts (Parquet);
* ``data_tests/run=<time>-<id>/results``, ``.../orphan_keys`` with the keys that lack a parent, and
  ``.../failures/<table>`` with a partition for each broken rule;
* ``qc_reports``, ``anomalies``, ``kpi_reports``: one JSON document per folder.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Callable
from datetime import datetime, timezone
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.plans import anomaly, marts, profiling, reports, star, validation
from marketlens.plans.model import OrderModel
from marketlens.session import materialize
from marketlens.sources.raw import read_raw
from marketlens.sources.schemas import RAW_TABLES
from marketlens.sources.sinks import (document, section, write_bucketed_table,
                                      write_documents, write_table)

STAR_TABLES = ("fact_orders", "fact_order_items", "dim_customers", "dim_sellers", "dim_products",
               "dim_order_reviews", "dim_date", "customer_rfm", "customer_cohorts",
               "delivery_performance", "product_performance", "seller_performance")


def _path(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


class Marts:
    """The marts a report run reads: computed from the raw tables and checkpointed
    once, or read from ``star_dir`` if the caller names the ``star`` folder of a
    build over the same data."""

    def __init__(self, spark: SparkSession, data_dir: str, star_dir: str | None = None):
        self.spark = spark
        self.model = OrderModel.from_dir(spark, data_dir)
        self.star_dir = star_dir

    def _get(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        if self.star_dir:
            return self.spark.read.parquet(_path(self.star_dir, name))
        return materialize(build())

    @cached_property
    def fact_orders(self) -> DataFrame:
        return self._get("fact_orders", lambda: self.model.fact_orders)

    @cached_property
    def items(self) -> DataFrame:
        return self._get("fact_order_items", lambda: self.model.items)

    @cached_property
    def customers(self) -> DataFrame:
        return self._get("dim_customers", lambda: self.model.dim_customers)

    @cached_property
    def finalized(self) -> DataFrame:
        return materialize(star.finalized_customer_orders(self.fact_orders, self.model.customers))

    @cached_property
    def rfm(self) -> DataFrame:
        return self._get("customer_rfm", lambda: marts.customer_rfm(self.finalized))

    @cached_property
    def cohorts(self) -> DataFrame:
        return self._get("customer_cohorts", lambda: marts.customer_cohorts(self.finalized))

    @cached_property
    def delivery(self) -> DataFrame:
        return self._get("delivery_performance",
                         lambda: marts.delivery_performance(self.items, self.fact_orders))

    @cached_property
    def products(self) -> DataFrame:
        return self._get("product_performance", lambda: marts.product_performance(
            self.product_dim, self.items, self.fact_orders, self.model.reviews))

    @cached_property
    def sellers(self) -> DataFrame:
        return self._get("seller_performance", lambda: marts.seller_performance(
            self.items, self.fact_orders, self.model.reviews))

    @cached_property
    def product_dim(self) -> DataFrame:
        return self._get("dim_products", lambda: self.model.products)

    @cached_property
    def categories(self) -> DataFrame:
        return materialize(marts.category_performance(self.product_dim, self.items))

    @cached_property
    def regions(self) -> DataFrame:
        return materialize(marts.region_performance(self.customers, self.fact_orders))

    @cached_property
    def business(self) -> DataFrame:
        return marts.business_metrics(self.fact_orders, self.items, self.model.customers)

    @cached_property
    def monthly(self) -> DataFrame:
        return materialize(marts.monthly_metrics(self.fact_orders, self.items))

    @cached_property
    def daily_completed(self) -> DataFrame:
        return materialize(marts.daily_completed_orders(self.fact_orders))

    @cached_property
    def daily_canceled(self) -> DataFrame:
        return materialize(marts.daily_canceled_orders(self.fact_orders))

    @cached_property
    def delivery_duration(self) -> DataFrame:
        rows = marts.delivered_item_rows(self.items, self.fact_orders)
        return materialize(marts.daily_delivery_duration(rows))


# build
def build_star_schema(spark: SparkSession, data_dir: str, output_root: str,
                      run_tests: bool = True, buckets: int | None = None,
                      database: str | None = None) -> DataFrame:
    """Stage, cleanse and write the twelve star and mart tables; then run the data tests.

    Marts are built from the written star tables, so each upstream join runs
    once.  The order fact, the item fact and the review dimension are bucketed
    on order_id into the same number of buckets (``buckets``, default the
    shuffle partition count) and registered in ``database`` (by default one of
    its own for each output root), so the marts that join them read matching
    buckets without shuffling either side.  Every
    output is replaced, and the same input writes the same rows, so a rerun
    after a stop converges to the same tables.
    Returns ``(table_name, row_count)`` per written table.
    """
    m = OrderModel.from_dir(spark, data_dir)
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    database = database or f"marketlens_{zlib.crc32(output_root.rstrip('/').encode()):08x}"
    written: dict[str, DataFrame] = {}

    def put(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_table(df, _path(output_root, "star", name))
        return written[name]

    def put_by_order(name: str, df: DataFrame) -> DataFrame:
        written[name] = write_bucketed_table(df, _path(output_root, "star", name),
                                             f"{database}.{name}", "order_id", buckets)
        return written[name]

    fact = put_by_order("fact_orders", m.fact_orders)
    items = put_by_order("fact_order_items", m.items)
    # Customers and sellers look up the same few zip centres, which take all points to compute.
    m.zip_centroids = materialize(m.zip_centroids)
    customers = put("dim_customers", m.dim_customers)
    put("dim_sellers", m.dim_sellers)
    products = put("dim_products", m.products)
    reviews = put_by_order("dim_order_reviews", m.reviews)
    put("dim_date", star.dim_date(spark))
    finalized = materialize(star.finalized_customer_orders(fact, customers))
    put("customer_rfm", marts.customer_rfm(finalized))
    put("customer_cohorts", marts.customer_cohorts(finalized))
    put("delivery_performance", marts.delivery_performance(items, fact))
    put("product_performance", marts.product_performance(products, items, fact, reviews))
    put("seller_performance", marts.seller_performance(items, fact, reviews))
    if run_tests:
        run_data_tests(spark, data_dir, output_root, written)
    counts = [(name, written[name].count()) for name in STAR_TABLES]
    return spark.createDataFrame(counts, "table_name string, row_count bigint")


# data tests
def _stored_together(checks: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """The same rows by check, found in one job and stored, so that they can be counted and then written."""
    named = [rows.withColumn("_check", F.lit(name)) for name, rows in checks.items()]
    found = materialize(reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), named))
    return {name: found.where(F.col("_check") == name).select(*rows.columns) for name, rows in checks.items()}


def run_data_tests(spark: SparkSession, data_dir: str, output_root: str,
                   written: dict[str, DataFrame] | None = None) -> DataFrame:
    """Run all 57 data tests, store each failing rule's rows, and return one row per rule.

    The star-table rules run on ``written`` tables when given (a build), else
    on the same tables computed from the raw data.  Failures are counted in
    full; stored rows are complete too.  Each run writes to a folder of its own,
    its results last, so runs at the same time don't meet, a rule that passes
    has no stored rows, and a folder without results is of a run that stopped.
    Use
    :func:`marketlens.plans.validation.raise_for_errors` on the result to stop
    a pipeline when an error-severity rule failed.
    """
    m = OrderModel.from_dir(spark, data_dir)
    staged = {"stage_customers": m.customers, "stage_geolocation": m.geolocation,
              "stage_order_items": m.items, "stage_order_payments": m.payments,
              "stage_order_reviews": m.reviews, "stage_orders": m.orders,
              "stage_products": m.products, "stage_sellers": m.sellers}
    built = written or {"dim_customers": m.dim_customers, "fact_order_items": m.items,
                        "dim_order_reviews": m.reviews, "fact_orders": m.fact_orders,
                        "dim_products": m.products, "dim_sellers": m.dim_sellers}
    tables = {**staged, **built}
    business = _stored_together({
        "check_coordinates": validation.check_coordinates(m.geolocation),
        "check_delivery_dates": validation.check_delivery_dates(m.orders),
        "check_payment_totals": validation.check_payment_totals(m.orders, m.payment_totals, m.item_totals),
        "check_missing_payments": validation.check_missing_payments(m.orders, m.payment_totals),
        "check_missing_items": validation.check_missing_items(m.orders, m.item_totals),
        "check_refund_liability": validation.check_refund_liability(m.orders, m.payment_totals),
    })
    rules = [*validation.STAGED_RULES, *validation.MART_RULES]
    folder = _path(output_root, "data_tests",
                   f"run={datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}")
    orphans = write_table(validation.orphan_keys(tables), _path(folder, "orphan_keys"))
    results = materialize(validation.rule_results(tables, rules, validation.RELATIONSHIPS, business, orphans))
    failing = {r["rule"] for r in results.where(F.col("failures") > 0).select("rule").collect()}
    broken = [rule for rule in [*rules, *validation.RELATIONSHIPS] if rule.name in failing]
    for table in dict.fromkeys(rule.table for rule in broken):
        rows = validation.offending_rows(tables, table, [rule for rule in broken if rule.table == table], orphans)
        write_table(rows, _path(folder, "failures", table), ("rule",))
    for name, rows in business.items():
        if name in failing:
            write_table(rows, _path(folder, "failures", name))
    return write_table(results, _path(folder, "results"))


# profiles
def profile_documents(tables: dict[str, DataFrame], summary: DataFrame) -> DataFrame:
    """One JSON profile per raw table: the counts of ``summary``, and per column NULLs, range or top values."""
    nulls = profiling.profile_nulls(tables)
    numeric = profiling.profile_numeric(tables)
    categorical = profiling.profile_categorical(tables)
    tops = categorical.groupBy("df_name", "column_name").agg(
        F.first("unique_count").alias("unique_count"),
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "value", "count"))),
                    lambda s: F.struct(s["value"].alias("value"), s["count"].alias("count")))
        .alias("top_values"))
    columns = (nulls.join(numeric, ["df_name", "column_name"], "left")
               .join(tops, ["df_name", "column_name"], "left"))
    per_table = columns.groupBy("df_name").agg(F.collect_list(F.struct(
        "column_name", "dtype", "null_count", "null_percent", "min", "median", "max", "unique_count",
        "top_values")).alias("column_qc"))
    return summary.join(per_table, "df_name").select(
        F.col("df_name").alias("document"),
        F.to_json(F.struct("df_name", "total_rows", "total_columns", "total_duplicated_rows",
                           F.array_sort("column_qc").alias("column_qc")),
                  {"ignoreNullFields": "false"}).alias("body"))


def profile_raw_tables(spark: SparkSession, data_dir: str, output_root: str) -> DataFrame:
    """Profile the eight raw tables, write one document per table, return their summary rows.

    A table that cannot be read fails the run.
    """
    tables = {name: read_raw(spark, data_dir, name) for name in RAW_TABLES}
    summary = materialize(profiling.profile_table(tables))
    write_documents(profile_documents(tables, summary), _path(output_root, "qc_reports"))
    return summary


# anomalies
ANOMALY_CHECKS = (anomaly.SALES, anomaly.SUCCESSFUL_ORDERS, anomaly.CANCELLATIONS, anomaly.DELIVERY_DURATION)


def anomaly_documents(source: Marts) -> tuple[DataFrame, DataFrame]:
    """The four anomaly documents and the summary rows of their seven checks."""
    inputs = {anomaly.SALES: source.daily_completed, anomaly.SUCCESSFUL_ORDERS: source.daily_completed,
              anomaly.CANCELLATIONS: source.daily_canceled, anomaly.DELIVERY_DURATION: source.delivery_duration}
    docs, summaries = [], []
    for check in ANOMALY_CHECKS:
        doc_name, desc, value, method = check
        series = inputs[check]
        if method == "IQR":
            summary = anomaly.anomaly_summary(series, value, "order_purchase_date", desc)
            found = anomaly.time_series_anomalies(series, value)
        else:
            summary = anomaly.anomaly_summary(series, value, "order_purchase_date", desc,
                                              "DISTRIBUTIONAL", None, "Z-Score")
            found = anomaly.delivery_duration_anomalies(series).drop("z_score")
        summary = materialize(summary)
        summaries.append(summary)
        listed = found.groupBy("frequency").agg(F.sort_array(F.collect_list(F.struct(
            (-F.col("value")).alias("_order"), "index_id", "value", "type", "method_details")))
            .alias("_list")).select("frequency", F.transform("_list", lambda s: s.dropFields("_order"))
                                    .alias("anomalies"))
        checks = (summary.join(listed, "frequency", "left")
                  .withColumn("anomalies", F.coalesce("anomalies", F.array()))
                  .agg(F.collect_list(F.struct(*summary.columns, "anomalies")).alias("s")))
        details = summary.agg(F.struct(F.first("metric_desc").alias("metric_desc"),
                                       F.first("method").alias("method"),
                                       F.first("analysis_mode").alias("analysis_mode")).alias("s"))
        docs.append(document(doc_name, {"pipeline_run_details": details, "anomaly_checks": checks}))
    return reduce(DataFrame.unionByName, docs), reduce(DataFrame.unionByName, summaries)


def detect_all_anomalies(spark: SparkSession, data_dir: str, output_root: str, source: Marts | None = None) -> DataFrame:
    """Run the four anomaly analyses on the marts, write one document each, return the checks.

    The marts are computed from ``data_dir`` unless a ``source`` is given.
    """
    docs, summary = anomaly_documents(source or Marts(spark, data_dir))
    write_documents(docs, _path(output_root, "anomalies"))
    return summary


# KPI reports
def kpi_documents(source: Marts) -> DataFrame:
    """The nine KPI report documents."""
    rfm, cohorts = source.rfm, source.cohorts
    distribution = reports.rfm_segment_distribution(rfm)
    product_ranks = reports.product_rankings(source.products)
    category_ranks = reports.category_rankings(source.categories)
    region_ranks = reports.region_rankings(source.regions)
    seller_reviews = reports.seller_review_rankings(source.sellers)
    growth = reports.monthly_growth(source.monthly)
    region_summary = reports.region_summary(source.regions)

    def ranked(df: DataFrame, *names: str) -> DataFrame:
        return section(df.where(F.col("ranking").isin(*names)))

    docs = [
        document("cohort", {
            "description": F.lit("Monthly customer cohorts and retention by months since first purchase"),
            "overall_summary": section(reports.cohort_summary(cohorts), single=True),
            "average_by_period_index": section(reports.retention_curve(cohorts))}),
        document("rfm", {
            "description": F.lit("Recency, frequency and monetary segmentation of customers"),
            "summary": section(reports.rfm_summary(rfm), single=True),
            "rfm_segment_distribution": section(distribution),
            "segment_metrics": section(reports.rfm_segment_metrics(rfm)),
            "rfm_score_distribution": section(reports.rfm_score_distribution(rfm)),
            "top_segments": section(reports.rfm_top_segments(distribution)),
            "note": F.lit("Recency scores follow the mart: the longest-inactive customers score 5")}),
        document("product", {
            "description": F.lit("Product sales, revenue, review and delivery performance"),
            "summary": section(reports.product_summary(source.products), single=True),
            "top_performers": ranked(product_ranks, "top_items", "top_revenue"),
            "bottom_performers": ranked(product_ranks, "bottom_items"),
            "correlation_analysis": section(reports.product_correlations(source.products))}),
        document("category", {
            "description": F.lit("Category sales and revenue concentration"),
            "summary": section(reports.category_summary(source.categories), single=True),
            "top_performers": ranked(category_ranks, "top_items", "top_revenue"),
            "bottom_performers": ranked(category_ranks, "bottom_revenue"),
            "concentration_analysis": section(reports.category_concentration(source.categories), single=True)}),
        document("seller", {
            "description": F.lit("Seller revenue, reviews and concentration"),
            "summary": section(reports.seller_summary(source.sellers), single=True),
            "top_performers": section(reports.seller_revenue_ranking(source.sellers)),
            "best_reviewed": ranked(seller_reviews, "best"),
            "bottom_performers": ranked(seller_reviews, "worst"),
            "concentration_analysis": section(reports.seller_concentration(source.sellers), single=True),
            "review_score_distribution": section(reports.seller_review_distribution(source.sellers))}),
        document("delivery", {
            "description": F.lit("Delivery times, delays and on-time performance of delivered items"),
            "summary": section(reports.delivery_summary(source.delivery), single=True),
            "delivery_time_distribution": section(reports.delivery_time_distribution(source.delivery)),
            "delay_analysis": section(reports.delay_analysis(source.delivery)),
            "seller_performance": section(reports.seller_on_time_rankings(source.delivery)),
            "fulfillment_speed_distribution": section(reports.fulfillment_distribution(source.delivery))}),
        document("region", {
            "description": F.lit("Customer provinces by spending, customers and concentration"),
            "summary": section(region_summary.drop("excluded_orders", "excluded_customers",
                                                   "excluded_spending"), single=True),
            "top_performers": ranked(region_ranks, "top_spending", "top_customers", "top_avg_spending"),
            "bottom_performers": ranked(region_ranks, "bottom_spending"),
            "concentration_analysis": section(reports.region_concentration(source.regions), single=True),
            "data_quality": section(region_summary.select("excluded_orders", "excluded_customers",
                                                          "excluded_spending"), single=True)}),
        document("overall", {
            "description": F.lit("Headline business metrics over delivered orders"),
            "business_metrics": section(source.business, single=True),
            "key_performance_indicators": section(reports.business_kpis(source.business), single=True)}),
        document("monthly", {
            "description": F.lit("Monthly revenue, orders and customers with growth"),
            "summary": section(reports.monthly_summary(source.monthly), single=True),
            "monthly_data": section(growth),
            "trailing_months": section(reports.trailing_months_summary(growth), single=True)}),
    ]
    return reduce(DataFrame.unionByName, docs)


def kpi_reports(spark: SparkSession, data_dir: str, output_root: str, source: Marts | None = None) -> DataFrame:
    """Write the nine KPI documents; return ``(document, body)`` rows as written.

    The marts are computed from ``data_dir`` unless a ``source`` is given.
    """
    docs = materialize(kpi_documents(source or Marts(spark, data_dir)))
    write_documents(docs, _path(output_root, "kpi_reports"))
    return docs


# nightly
def nightly_run(spark: SparkSession, data_dir: str, output_root: str, star_dir: str | None = None) -> DataFrame:
    """Profile raw tables, detect anomalies, then write KPI reports, stopping at the first failure.

    Anomalies and reports share their marts: those in ``star_dir`` if given, else
    computed from ``data_dir``.  Returns one row per completed step with the
    number of documents it wrote.
    """
    source = Marts(spark, data_dir, star_dir)
    steps = []
    for order, (name, run, folder) in enumerate([
            ("profile_raw_tables", lambda: profile_raw_tables(spark, data_dir, output_root), "qc_reports"),
            ("detect_all_anomalies", lambda: detect_all_anomalies(spark, data_dir, output_root, source), "anomalies"),
            ("kpi_reports", lambda: kpi_reports(spark, data_dir, output_root, source), "kpi_reports")], start=1):
        run()
        written = spark.read.text(_path(output_root, folder)).select("document").distinct().count()
        steps.append((order, name, written))
    return spark.createDataFrame(steps, "step_order bigint, step string, documents_written bigint")
