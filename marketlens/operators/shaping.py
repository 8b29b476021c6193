"""Shares of a total, bracket counts and Pareto concentration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.operators.ordering import with_positions


def with_totals(df: DataFrame, **totals: Column) -> DataFrame:
    """Attach one-row totals computed over all of ``df`` to every row."""
    summary = df.agg(*[expr.alias(name) for name, expr in totals.items()])
    return df.crossJoin(F.broadcast(summary))


def percent(part: Column, whole: Column, places: int | None = 2) -> Column:
    """``part / whole * 100`` as a double; NULL when ``whole`` is 0 or NULL."""
    value = F.try_divide(part.cast("double"), whole.cast("double")) * 100
    return F.round(value, places) if places is not None else value


class Bracket:
    """One histogram bracket: ``lower < x <= upper`` (``lower <= x`` if closed)."""

    def __init__(self, order: int, label: str, lower: float | None, upper: float | None,
                 lower_closed: bool = False):
        self.order, self.label = order, label
        self.lower, self.upper, self.lower_closed = lower, upper, lower_closed

    def condition(self, x: Column) -> Column:
        cond = F.lit(True)
        if self.lower is not None:
            cond = cond & ((x >= self.lower) if self.lower_closed else (x > self.lower))
        if self.upper is not None:
            cond = cond & (x <= self.upper)
        return cond


def bracket_counts(df: DataFrame, value: str, brackets: Sequence[Bracket],
                   places: int = 2, count_name: str = "count") -> DataFrame:
    """Rows per bracket, empty brackets included, with their share of all input rows.

    Rows in no bracket stay in the denominator.  One pass: each bracket is a
    conditional count in a single aggregate.
    """
    x = F.col(value)
    counts = df.agg(F.count(F.lit(1)).alias("_all"),
                    *[F.count_if(b.condition(x)).alias(f"_b{b.order}") for b in brackets])
    stacked = ", ".join(f"{b.order}L, '{b.label}', _b{b.order}" for b in brackets)
    return (counts.selectExpr("_all", f"stack({len(brackets)}, {stacked}) as (bracket_order, bracket, {count_name})")
            .select("bracket_order", "bracket", F.col(count_name).cast("bigint").alias(count_name),
                    F.coalesce(percent(F.col(count_name), F.col("_all"), places), F.lit(0.0)).alias("percentage")))


def concentration(df: DataFrame, value: str, id_col: str, threshold: float = 80.0,
                  top: int = 5) -> DataFrame:
    """Pareto view of ``value``: how many rows, largest first, stay within ``threshold`` percent.

    A row counts if the running total through it is at most ``threshold``
    percent of the whole, so the row that crosses it is excluded.  Ties do not
    change the count.  One row: items_within_threshold, pct_of_items,
    revenue_within_threshold, top_share_pct.
    """
    base = (df.select(F.col(id_col), F.col(value).alias("_v"))
            .withColumn("_null_last", F.col("_v").isNull().cast("int"))
            .withColumn("_v_or_zero", F.coalesce(F.col("_v"), F.lit(0))))
    positioned = with_positions(base.withColumn("_key", -F.col("_v_or_zero")),
                                ["_null_last", "_key", id_col], weight="_v_or_zero",
                                name="_running")
    totals = base.agg(F.sum("_v_or_zero").alias("_total"), F.count(F.lit(1)).alias("_rows"))
    within = (positioned.crossJoin(F.broadcast(totals))
              .where((F.col("_null_last") == 0)
                     & (F.col("_running") * 100 <= F.col("_total") * _exact(threshold)))
              .agg(F.count(F.lit(1)).alias("_within"), F.sum("_v").alias("_within_value")))
    top_rows = (base.orderBy("_null_last", F.col("_v_or_zero").desc(), id_col).limit(top)
                .agg(F.sum("_v_or_zero").alias("_top_value")))
    return (within.crossJoin(totals).crossJoin(top_rows)
            .select(F.col("_within").cast("bigint").alias("items_within_threshold"),
                    F.coalesce(percent(F.col("_within"), F.col("_rows")), F.lit(0.0)).alias("pct_of_items"),
                    F.round(F.coalesce(F.col("_within_value"), F.lit(0)).cast("double"), 2).alias("revenue_within_threshold"),
                    F.coalesce(percent(F.col("_top_value"), F.col("_total")), F.lit(0.0)).alias("top_share_pct")))


def _exact(number: float) -> Column:
    """A literal that keeps decimal arithmetic exact (doubles still widen it)."""
    return F.lit(str(number)).cast("decimal(20,6)")
