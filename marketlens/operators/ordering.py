"""Global order without funnelling rows through one partition.

Spark runs a window with no ``partitionBy`` in a single task.  The helpers
here give every row its exact position in a global (or per-group) order by
range-partitioning on the sort key, numbering rows inside each range, and
adding the totals of the earlier ranges.  Range bounds only affect balance,
so the positions are exact; because the sort key includes a unique id, one
hot value still spreads over many ranges.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.session import materialize

_RUNNING = (Window.unboundedPreceding, Window.currentRow)


def join_groups(left: DataFrame, right: DataFrame, group_by: Sequence[str], on: Sequence[str] = ()) -> DataFrame:
    """Inner join on ``on`` and on ``group_by``, where NULL is a group like any other."""
    keys = [*group_by, *on]
    renamed = right.select(*[F.col(k).alias(f"_key_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    same = [F.col(k).eqNullSafe(F.col(f"_key_{k}")) for k in group_by] + [F.col(k) == F.col(f"_key_{k}") for k in on]
    return left.join(renamed, same).drop(*[f"_key_{k}" for k in keys])


def with_positions(df: DataFrame, order_by: Sequence[str | Column], group_by: Sequence[str] = (),
                   weight: str | None = None, name: str = "position", ranges: int | None = None) -> DataFrame:
    """Add ``name``: the running row count (or running sum of ``weight``) in order.

    ``order_by`` is ascending; make it unique within each group (append an id)
    for repeatable results.  With ``group_by`` the running total restarts per
    group; rows with a NULL group form one.  The order is split into as many
    ``ranges`` as the session has shuffle partitions, unless told otherwise.
    """
    amount = F.col(weight) if weight else F.lit(1).cast("bigint")
    ranges = ranges or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Freeze the sampled range bounds by writing the assignment once.
    staged = materialize(df.repartitionByRange(ranges, *group_by, *order_by)
                         .withColumn("_range", F.spark_partition_id()))
    totals = staged.groupBy("_range", *group_by).agg(F.sum(amount).alias("_range_total"))
    before = Window.partitionBy(*group_by).orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = totals.select("_range", *group_by,
                            F.coalesce(F.sum("_range_total").over(before), F.lit(0)).alias("_offset"))
    inner = Window.partitionBy("_range", *group_by).orderBy(*order_by).rowsBetween(*_RUNNING)
    return (join_groups(staged.withColumn("_local", F.sum(amount).over(inner)), offsets, group_by, ["_range"])
            .withColumn(name, F.col("_offset") + F.col("_local"))
            .drop("_range", "_local", "_offset"))


def tile_of_position(position: Column, rows: Column, tiles: int) -> Column:
    """Tile (1..tiles) of 1-based ``position`` among ``rows`` rows, larger tiles first.

    Matches ``ntile``: tile sizes differ by at most one.
    """
    size = F.floor(rows / tiles).cast("bigint")
    extra = (rows % tiles).cast("bigint")
    big_rows = extra * (size + 1)
    in_big = F.floor((position - 1) / (size + 1)) + 1
    in_small = extra + F.floor((position - 1 - big_rows) / F.greatest(size, F.lit(1))) + 1
    return F.when(position <= big_rows, in_big).otherwise(in_small).cast("bigint")


def with_tile(df: DataFrame, order_by: Sequence[str | Column], tiles: int, name: str,
              ranges: int | None = None) -> DataFrame:
    """Global ``ntile(tiles)`` over ``order_by`` (ascending, unique), computed distributed."""
    rows = df.count()
    positioned = with_positions(df, order_by, name="_position", ranges=ranges)
    return (positioned.withColumn(name, tile_of_position(F.col("_position"), F.lit(rows), tiles))
            .drop("_position"))


def tile_borders(df: DataFrame, value: str, unique: str, tiles: int, ranges: int | None = None) -> list[tuple]:
    """The last ``(value, unique)`` of each tile but the last, in the order of both; tiles as ``ntile`` makes them.

    An approximate quantile says between which values a border lies.  Rows up to
    there are only counted, and the few between are numbered.  ``value`` has no
    NULLs, and ``df``, which should be stored, is read a few times.
    """
    rows = df.count()
    size, extra = divmod(rows, tiles)
    ends = [end for tile in range(1, tiles) if 0 < (end := tile * size + min(tile, extra)) < rows]
    if not ends:
        return []
    accuracy = 1000
    around = [min(max(end / rows + sign * 2 / accuracy, 0.0), 1.0) for end in ends for sign in (-1, 1)]
    values = df.agg(F.percentile_approx(value, around, accuracy)).first()[0]
    between = [F.col(value).between(low, high) for low, high in zip(values[::2], values[1::2])]
    below = df.agg(*[F.count_if(F.col(value) < low) for low in values[::2]]).first()
    near = df.select(value, unique, F.explode(F.array_compact(F.array(*[
        F.when(is_near, F.lit(border)) for border, is_near in enumerate(between)]))).alias("_border"))
    numbered = with_positions(near, [value, unique], ["_border"], name="_position", ranges=ranges)
    is_end = reduce(Column.__or__, [(F.col("_border") == border) & (F.col("_position") == end - below[border])
                                    for border, end in enumerate(ends)])
    found = numbered.where(is_end).orderBy("_border").select(value, unique).collect()
    return [tuple(row) for row in found]


def tile_by_borders(value: str, unique: str, borders: Sequence[tuple]) -> Column:
    """The tile, from 1 on, that ``borders`` of :func:`tile_borders` put a row into."""
    after = [(F.col(value) > v) | ((F.col(value) == v) & (F.col(unique) > u)) for v, u in borders]
    return reduce(Column.__add__, [is_after.cast("bigint") for is_after in after], F.lit(1).cast("bigint"))


def exact_quantiles(df: DataFrame, value: str, quantiles: Sequence[float],
                    group_by: Sequence[str] = (), names: Sequence[str] | None = None,
                    ranges: int | None = None) -> DataFrame:
    """Exact linear-interpolation quantiles of ``value`` per group, NULLs skipped.

    Works on the value-frequency table, so memory never holds a whole group:
    ranges of distinct values are numbered in parallel and the rows holding
    the wanted ranks are picked out.  Groups with no value are absent; join
    back to the group list to keep them as NULL.  Interpolation follows
    numpy's ``linear`` method.
    """
    names = list(names or [f"q{q}" for q in quantiles])
    freq = (df.where(F.col(value).isNotNull())
            .groupBy(*group_by, F.col(value).cast("double").alias("_v"))
            .agg(F.count(F.lit(1)).alias("_n")))
    freq = materialize(freq)
    ends = with_positions(freq, ["_v"], group_by, weight="_n", name="_end", ranges=ranges)
    sizes = freq.groupBy(*group_by).agg(F.sum("_n").alias("_count"))
    picks = join_groups(ends, sizes, group_by) if group_by else ends.crossJoin(F.broadcast(sizes))
    picks = picks.withColumn("_start", F.col("_end") - F.col("_n") + 1)
    aggs = []
    for q, out in zip(quantiles, names):
        h = (F.col("_count") - 1) * F.lit(float(q))
        lo_rank, hi_rank = F.floor(h) + 1, F.ceil(h) + 1
        covers_lo = (F.col("_start") <= lo_rank) & (lo_rank <= F.col("_end"))
        covers_hi = (F.col("_start") <= hi_rank) & (hi_rank <= F.col("_end"))
        aggs += [F.max(F.when(covers_lo, F.col("_v"))).alias(f"_{out}_lo"),
                 F.max(F.when(covers_hi, F.col("_v"))).alias(f"_{out}_hi"),
                 F.first(h - F.floor(h)).alias(f"_{out}_t")]
    out_df = picks.groupBy(*group_by).agg(*aggs)
    cols = [F.col(g) for g in group_by]
    for out in names:
        lo, hi, t = F.col(f"_{out}_lo"), F.col(f"_{out}_hi"), F.col(f"_{out}_t")
        cols.append(F.when(t >= 0.5, hi - (hi - lo) * (1 - t))
                    .otherwise(lo + (hi - lo) * t).alias(out))
    return out_df.select(*cols)


def top_k(df: DataFrame, order_by: Sequence[Column], k: int, ranking: str | None = None) -> DataFrame:
    """The first ``k`` rows in ``order_by`` with a 1-based ``rank`` (and a ``ranking`` label).

    ``limit`` after ``orderBy`` plans as a distributed top-k: each partition
    keeps its best ``k`` rows, so only ``k`` rows per partition are shuffled.
    """
    best = df.orderBy(*order_by).limit(k)
    ranked = best.withColumn("rank", F.row_number().over(Window.orderBy(*order_by)).cast("bigint"))
    if ranking is not None:
        ranked = ranked.withColumn("ranking", F.lit(ranking))
    return ranked


def top_k_per_group(df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column], k: int,
                    spread_by: str | Column, spread: int = 64, name: str = "rank") -> DataFrame:
    """The first ``k`` rows of every group in ``order_by``, numbered from 1 as ``name``.

    Two passes keep a large group out of one task: rows are first ranked
    within (group, hash of ``spread_by`` mod ``spread``) and only each slice's
    top ``k`` survive, then the survivors (at most ``k * spread`` per group)
    are ranked per group.  The result equals a plain per-group ``row_number``.
    """
    spread_col = F.col(spread_by) if isinstance(spread_by, str) else spread_by
    slice_key = F.pmod(F.xxhash64(spread_col), F.lit(spread))
    first = Window.partitionBy(*group_by, slice_key).orderBy(*order_by)
    survivors = df.withColumn("_slice_rank", F.row_number().over(first)).where(F.col("_slice_rank") <= k)
    final = Window.partitionBy(*group_by).orderBy(*order_by)
    return (survivors.withColumn(name, F.row_number().over(final).cast("bigint"))
            .where(F.col(name) <= k).drop("_slice_rank"))
