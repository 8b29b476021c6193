"""Publish tables by name and query them with SQL.

Staged and star tables can be registered as temporary views so analysts can
run ad-hoc SQL over them; marts can be saved as catalog tables.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession


def register_views(tables: Mapping[str, DataFrame]) -> list[str]:
    """Publish each DataFrame as a temporary view under its name (nothing is stored)."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return list(tables)


def run_sql(spark: SparkSession, text: str) -> DataFrame:
    """Run SQL over registered views; errors are raised, never swallowed."""
    return spark.sql(text)


def save_table(df: DataFrame, name: str, partition_by: Sequence[str] = ()) -> None:
    """Replace the catalog table ``name`` (``namespace.table``), optionally partitioned."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.saveAsTable(name)
