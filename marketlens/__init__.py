"""marketlens: marketplace order analytics on Apache Spark.

Raw marketplace tables (orders, items, payments, reviews, customers, sellers,
products, geolocation) are staged into typed tables, cleansed into a star
schema, and summarised into analytical marts, KPI reports, anomaly checks,
data-quality profiles and data tests.  Every step is a ``DataFrame ->
DataFrame`` function built from Spark's own expressions, so one code path runs
on a laptop and on a cluster.
"""

__all__ = ["session", "sources", "functions", "operators", "plans", "streaming", "jobs"]
