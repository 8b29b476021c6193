"""The marketplace jobs: staging, star schema, marts, reports, anomalies, profiling, tests."""
