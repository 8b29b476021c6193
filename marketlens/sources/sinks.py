"""Writers for tables and JSON documents.

Tables are Parquet folders replaced in overwrite mode.  Documents are JSON
objects built as one row per document and written in a single job, one
folder per document: Spark's commit protocol publishes task output only when
the job commits, so a failed run leaves a document absent, never half written.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def write_table(df: DataFrame, path: str, partition_by: tuple[str, ...] = ()) -> DataFrame:
    """Replace the Parquet table at ``path`` and return it read back.

    ``partition_by`` lays the table out by those columns so later reads that
    filter on them skip whole folders.
    """
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return df.sparkSession.read.parquet(path)


def write_bucketed_table(df: DataFrame, path: str, table: str, key: str, buckets: int) -> DataFrame:
    """Replace ``table`` at ``path``, bucketed and sorted by ``key``; return the catalog table.

    Tables bucketed the same way on the same key join without a shuffle.  Rows
    are first hash-partitioned into the buckets so each bucket is one file.
    """
    spark = df.sparkSession
    database = table.split(".")[0] if "." in table else None
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    (df.repartition(buckets, key).write.mode("overwrite").bucketBy(buckets, key).sortBy(key)
     .option("path", path).saveAsTable(table))
    return spark.table(table)


def section(df: DataFrame, single: bool = False, sort_first_field: bool = True) -> DataFrame:
    """A report section as one row with one column ``s``: an object, or a list of objects.

    Lists are ordered by their first field; sections are small (rankings,
    brackets, one row per month or check), never entity-level rows.
    """
    record = F.struct(*[F.col(c) for c in df.columns])
    if single:
        return df.agg(F.first(record, ignorenulls=True).alias("s"))
    items = F.collect_list(record)
    return df.agg((F.array_sort(items) if sort_first_field else items).alias("s"))


def document(name: str, parts: Mapping[str, DataFrame | Column]) -> DataFrame:
    """One row ``(document, body)``: ``body`` is the JSON object of the named parts.

    A part is a section DataFrame (from :func:`section`) or a literal Column.
    """
    frames = [(key, part) for key, part in parts.items() if isinstance(part, DataFrame)]
    if not frames:
        raise ValueError("a document needs at least one section")
    row = reduce(lambda a, b: a.crossJoin(b),
                 [part.select(F.col("s").alias(key)) for key, part in frames])
    fields = [F.col(key).alias(key) if isinstance(part, DataFrame) else part.alias(key)
              for key, part in parts.items()]
    return row.select(F.lit(name).alias("document"),
                      F.to_json(F.struct(*fields), {"ignoreNullFields": "false"}).alias("body"))


def write_documents(docs: DataFrame, path: str) -> int:
    """Write every ``(document, body)`` row as ``path/document=<name>/part-*.txt``; return how many.

    Earlier documents under ``path`` are replaced in the same commit.
    """
    docs.write.mode("overwrite").partitionBy("document").text(path)
    return read_documents(docs.sparkSession, path).count()


def read_documents(spark: SparkSession, path: str) -> DataFrame:
    """Written documents as rows ``(body, document)``."""
    return spark.read.text(path).withColumnRenamed("value", "body")
