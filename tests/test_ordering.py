"""Distributed ordering helpers equal their single-partition and numpy forms."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.operators.ordering import (exact_quantiles, tile_borders, tile_by_borders, tile_of_position,
                                           top_k_per_group, with_positions, with_tile)
from marketlens.operators.shaping import concentration


@pytest.fixture(scope="module")
def skewed(spark):
    # A hot value holding a third of the rows, plus NULL-free spread values.
    rows = [(i, 7 if i % 3 == 0 else i % 97, "g%d" % (i % 4)) for i in range(3000)]
    return spark.createDataFrame(rows, "id long, v long, g string")


@pytest.mark.parametrize("ranges", [1, 9])
def test_positions_match_running_window(skewed, ranges):
    got = with_positions(skewed, ["v", "id"], ["g"], name="pos", ranges=ranges)
    expected = skewed.withColumn("pos", F.row_number().over(Window.partitionBy("g").orderBy("v", "id")))
    assert sorted(got.select("id", "pos").collect()) == sorted(expected.select("id", "pos").collect())


@pytest.mark.parametrize("ranges", [1, 9])
def test_weighted_positions(skewed, ranges):
    got = with_positions(skewed, ["v", "id"], weight="v", name="run", ranges=ranges)
    expected = skewed.withColumn("run", F.sum("v").over(
        Window.orderBy("v", "id").rowsBetween(Window.unboundedPreceding, 0)))
    assert sorted(got.select("id", "run").collect()) == sorted(expected.select("id", "run").collect())


@pytest.mark.parametrize("n", [1, 2, 4, 5, 6, 7, 11, 59, 103])
def test_tiles_equal_ntile(spark, n):
    df = spark.range(n).withColumnRenamed("id", "x")
    got = with_tile(df, ["x"], 5, "t", ranges=6)
    expected = df.withColumn("t", F.ntile(5).over(Window.orderBy("x")))
    assert sorted(got.collect()) == sorted(expected.collect())


def test_tile_formula_on_edges(spark):
    df = spark.createDataFrame([(p,) for p in range(1, 8)], "p long")
    got = [r[0] for r in df.select(tile_of_position(F.col("p"), F.lit(7), 5)).collect()]
    assert got == [1, 1, 2, 2, 3, 4, 5]


@pytest.mark.parametrize("ranges", [1, 9])
def test_exact_quantiles_match_numpy(skewed, ranges):
    got = {r["g"]: (r["q25"], r["q50"], r["q75"]) for r in exact_quantiles(
        skewed, "v", [0.25, 0.5, 0.75], ["g"], ["q25", "q50", "q75"], ranges).collect()}
    pdf = skewed.toPandas()
    for g, part in pdf.groupby("g"):
        expected = np.quantile(part["v"].to_numpy(dtype=float), [0.25, 0.5, 0.75])
        assert np.allclose(got[g], expected)


def test_exact_median_even_count_and_nulls(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (None,), (10.0,), (4.0,)], "v double")
    assert exact_quantiles(df, "v", [0.5], names=["m"]).collect()[0]["m"] == 3.0


def test_top_k_per_group_equals_row_number(skewed):
    order = [F.desc("v"), F.asc("id")]
    got = top_k_per_group(skewed, ["g"], order, 3, spread_by="id", spread=5)
    w = Window.partitionBy("g").orderBy(*order)
    expected = skewed.withColumn("rank", F.row_number().over(w)).where("rank <= 3")
    assert sorted(got.select("g", "id", "rank").collect()) == sorted(expected.select("g", "id", "rank").collect())


@pytest.mark.parametrize("values,count", [([50, 30, 20], 2), ([90, 10], 0), ([20, 20, 20, 20, 20], 4)])
def test_pareto_excludes_the_crossing_row(spark, values, count):
    df = spark.createDataFrame([(str(i), float(v)) for i, v in enumerate(values)], "k string, v double")
    row = concentration(df, "v", "k", 80.0, 1).collect()[0]
    assert row["items_within_threshold"] == count
    assert row["top_share_pct"] == round(max(values) / sum(values) * 100, 2)


@pytest.mark.parametrize("ranges", [1, 7])
def test_rows_without_a_group_are_kept(spark, ranges):
    rows = spark.createDataFrame([(None if i % 2 else "a", i) for i in range(20)], "g string, v int")
    got = with_positions(rows, ["v"], ["g"], name="pos", ranges=ranges)
    assert sorted((r["v"], r["pos"]) for r in got.collect()) == [(i, i // 2 + 1) for i in range(20)]
    medians = {r["g"]: r["m"] for r in exact_quantiles(rows, "v", [0.5], ["g"], ["m"], ranges).collect()}
    assert medians == {"a": 9.0, None: 10.0}


@pytest.mark.parametrize("rows, hot", [(0, 0), (3, 0), (7, 7), (20_001, 9_000), (20_000, 20_000)])
def test_tiles_by_borders_equal_ntile(spark, rows, hot):
    """``hot`` rows share a value that spans several tiles."""
    df = spark.range(rows).select(F.when(F.col("id") < hot, 50).otherwise(F.xxhash64("id") % 100).alias("v"),
                                  F.hex(F.xxhash64(F.lit(1), "id")).alias("key"))
    tile = tile_by_borders("v", "key", tile_borders(df, "v", "key", 5))
    expected = df.select("key", F.ntile(5).over(Window.orderBy("v", "key")).alias("t"))
    assert df.select("key", tile.alias("t")).exceptAll(expected).count() == 0
