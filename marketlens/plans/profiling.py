"""Data-quality profiles of the raw tables and the summaries built from them.

Profiles dispatch on each table's schema: every column gets NULL counts,
numeric columns get min/median/max, text columns get distinct counts and top
values.  All tables are stacked into long ``(df_name, column_name, value)``
form so each statistic is one distributed aggregate over every table.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType, IntegralType, StringType

from marketlens.operators.ordering import exact_quantiles, top_k_per_group
from marketlens.session import materialize

NUMERIC = (IntegralType, DecimalType, DoubleType, FloatType)


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def profile_name(table: str) -> str:
    return table.upper()


def profile_table(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table: rows, columns and repeated rows (rows minus distinct rows).

    Rows are grouped on every column (NULLs equal); the count combines
    map-side, so a large group of copies shrinks before the shuffle.
    """
    parts = []
    for name, df in tables.items():
        groups = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_copies"))
        parts.append(groups.agg(F.coalesce(F.sum("_copies"), F.lit(0)).alias("total_rows"),
                                F.count(F.lit(1)).alias("_distinct")).select(
            F.lit(profile_name(name)).alias("df_name"),
            F.col("total_rows").cast("bigint").alias("total_rows"),
            F.lit(len(df.columns)).cast("bigint").alias("total_columns"),
            (F.col("total_rows") - F.col("_distinct")).cast("bigint").alias("total_duplicated_rows")))
    return _union(parts)


def _is_missing(df: DataFrame, column: str):
    c = F.col(column)
    if isinstance(df.schema[column].dataType, (DoubleType, FloatType)):
        return c.isNull() | F.isnan(c)
    return c.isNull()


def profile_nulls(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Per table and column: Spark type name, NULL count (NaN included) and NULL percent."""
    parts = []
    for name, df in tables.items():
        counts = df.agg(F.count(F.lit(1)).alias("_rows"),
                        *[F.count_if(_is_missing(df, c)).alias(f"_n{i}") for i, c in enumerate(df.columns)])
        stacked = ", ".join(f"'{c}', '{df.schema[c].dataType.simpleString()}', _n{i}"
                            for i, c in enumerate(df.columns))
        parts.append(counts.selectExpr(
            "_rows", f"stack({len(df.columns)}, {stacked}) AS (column_name, dtype, null_count)")
            .select(F.lit(profile_name(name)).alias("df_name"), "column_name", "dtype",
                    F.col("null_count").cast("bigint").alias("null_count"),
                    F.coalesce(F.round(F.try_divide(F.col("null_count") * 100.0, F.col("_rows")), 3),
                               F.lit(0.0)).alias("null_percent")))
    return _union(parts)


def _numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC)]


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, StringType)]


def _long_values(tables: Mapping[str, DataFrame], pick, cast: str) -> tuple[DataFrame, DataFrame]:
    """Stack the chosen columns of every table as (df_name, column_name, value)."""
    spark = next(iter(tables.values())).sparkSession
    parts, names = [], []
    for name, df in tables.items():
        cols = pick(df)
        if not cols:
            continue
        names += [(profile_name(name), c) for c in cols]
        stacked = ", ".join(f"'{c}', CAST(`{c}` AS {cast})" for c in cols)
        parts.append(df.selectExpr(f"stack({len(cols)}, {stacked}) AS (column_name, value)")
                     .select(F.lit(profile_name(name)).alias("df_name"), "column_name", "value"))
    columns = spark.createDataFrame(names, "df_name string, column_name string")
    return _union(parts), columns


def profile_numeric(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Min, exact median and max of every numeric column, as doubles (NULLs skipped)."""
    values, columns = _long_values(tables, _numeric_columns, "DOUBLE")
    bounds = values.groupBy("df_name", "column_name").agg(F.min("value").alias("min"),
                                                          F.max("value").alias("max"))
    medians = exact_quantiles(values, "value", [0.5], ["df_name", "column_name"], ["median"])
    return (columns.join(bounds, ["df_name", "column_name"], "left")
            .join(medians, ["df_name", "column_name"], "left")
            .select("df_name", "column_name", "min", "median", "max"))


def approx_profile_numeric(tables: Mapping[str, DataFrame], accuracy: int = 10_000) -> DataFrame:
    """Exact min, max and count with approximate quartiles, in one aggregate pass.

    ``percentile_approx`` keeps a bounded sketch per column; with ``accuracy``
    10,000 each returned value's rank is within n / 10,000 of the exact rank.
    """
    values, columns = _long_values(tables, _numeric_columns, "DOUBLE")
    q = F.percentile_approx("value", [0.25, 0.5, 0.75], accuracy)
    stats = values.groupBy("df_name", "column_name").agg(
        F.count("value").alias("n"), F.min("value").alias("min"), q.alias("_q"),
        F.max("value").alias("max"))
    return (columns.join(stats, ["df_name", "column_name"], "left")
            .select("df_name", "column_name", F.coalesce("n", F.lit(0)).cast("bigint").alias("n"),
                    "min", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("median"),
                    F.col("_q")[2].alias("p75"), "max"))


def _value_counts(tables: Mapping[str, DataFrame]) -> DataFrame:
    values, _ = _long_values(tables, _string_columns, "STRING")
    return values.groupBy("df_name", "column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def distinct_values(counts: DataFrame) -> DataFrame:
    """Per text column: how many values it has; NULL counts as one."""
    return counts.groupBy("df_name", "column_name").agg(F.count(F.lit(1)).alias("unique_count"))


def profile_categorical(tables: Mapping[str, DataFrame], top: int = 3) -> DataFrame:
    """Per text column: distinct values (NULL counts as one) and the ``top`` most frequent values.

    The values are counted once and stored for both.
    """
    counts = materialize(_value_counts(tables))
    distinct = distinct_values(counts)
    ranked = top_k_per_group(counts, ["df_name", "column_name"],
                             [F.desc("count"), F.asc_nulls_first("value")], top, spread_by="value")
    return ranked.join(distinct, ["df_name", "column_name"]).select(
        "df_name", "column_name", "unique_count", "rank", "value",
        F.col("count").cast("bigint").alias("count"))


def table_quality_summary(tables: Mapping[str, DataFrame], low_cardinality: int = 10) -> DataFrame:
    """Per table: duplicate percent, NULL columns and totals, low-cardinality text columns, types."""
    tables_profile, nulls = profile_table(tables), materialize(profile_nulls(tables))
    null_stats = nulls.groupBy("df_name").agg(
        F.count_if(F.col("null_count") > 0).alias("columns_with_nulls"),
        F.coalesce(F.sum(F.when(F.col("null_count") > 0, F.col("null_count"))), F.lit(0))
        .cast("bigint").alias("total_nulls"))
    type_counts = (nulls.groupBy("df_name", "dtype").agg(F.count(F.lit(1)).alias("_n"))
                   .groupBy("df_name").agg(F.array_join(F.transform(
                       F.array_sort(F.collect_list(F.struct("dtype", "_n"))),
                       lambda s: F.concat(s["dtype"], F.lit(": "), s["_n"].cast("string"))), ", ")
                       .alias("dtype_counts")))
    low = (distinct_values(_value_counts(tables))
           .where(F.col("unique_count") < low_cardinality)
           .groupBy("df_name").agg(
               F.count(F.lit(1)).alias("low_cardinality_count"),
               F.array_join(F.transform(
                   F.slice(F.array_sort(F.collect_list(F.struct("unique_count", "column_name"))), 1, 3),
                   lambda s: F.concat(s["column_name"], F.lit(" ("), s["unique_count"].cast("string"),
                                      F.lit(")"))), ", ").alias("low_cardinality_columns")))
    return (tables_profile.join(null_stats, "df_name", "left").join(low, "df_name", "left")
            .join(type_counts, "df_name", "left")
            .select("df_name",
                    F.coalesce(F.round(F.try_divide(F.col("total_duplicated_rows") * 100.0,
                                                    F.col("total_rows")), 2), F.lit(0.0)).alias("duplicate_pct"),
                    F.coalesce("columns_with_nulls", F.lit(0)).cast("bigint").alias("columns_with_nulls"),
                    F.coalesce("total_nulls", F.lit(0)).cast("bigint").alias("total_nulls"),
                    F.coalesce("low_cardinality_count", F.lit(0)).cast("bigint").alias("low_cardinality_count"),
                    F.coalesce("low_cardinality_columns", F.lit("")).alias("low_cardinality_columns"),
                    "dtype_counts"))


def high_null_columns(nulls: DataFrame, threshold: float = 5.0, k: int = 5) -> DataFrame:
    """Columns more than ``threshold`` percent NULL: the worst ``k`` and how many there are."""
    eligible = nulls.where(F.col("null_percent") > threshold)
    count = eligible.agg(F.count(F.lit(1)).alias("eligible_count"))
    worst = eligible.orderBy(F.desc("null_percent"), "df_name", "column_name").limit(k)
    ranked = worst.withColumn("rank", F.row_number().over(
        Window.orderBy(F.desc("null_percent"), "df_name", "column_name")).cast("bigint"))
    return ranked.crossJoin(count).select("rank", "df_name", "column_name", "null_percent",
                                          F.col("eligible_count").cast("bigint").alias("eligible_count"))


def dataset_quality_summary(tables_profile: DataFrame, nulls: DataFrame) -> DataFrame:
    """One row over all tables: tables, rows, columns, repeated rows and column completeness."""
    totals = tables_profile.agg(F.count(F.lit(1)).alias("total_tables"),
                                F.sum("total_rows").alias("total_rows"),
                                F.sum("total_columns").alias("total_columns"),
                                F.sum("total_duplicated_rows").alias("total_duplicated_rows"))
    complete = nulls.agg(F.count_if(F.col("null_count") == 0).alias("complete_columns"))
    return totals.crossJoin(complete).select(
        F.col("total_tables").cast("bigint").alias("total_tables"),
        F.col("total_rows").cast("bigint").alias("total_rows"),
        F.col("total_columns").cast("bigint").alias("total_columns"),
        F.col("total_duplicated_rows").cast("bigint").alias("total_duplicated_rows"),
        F.col("complete_columns").cast("bigint").alias("complete_columns"),
        F.coalesce(F.round(F.try_divide(F.col("complete_columns") * 100.0, F.col("total_columns")), 2),
                   F.lit(0.0)).alias("completeness_pct"))
