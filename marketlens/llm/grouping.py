"""Group alike members without comparing all pairs: links inside buckets, and connected components.

A member is a set of units, numbers that stand for its shingles.  All steps work
at any size of a bucket or component: groups are reduced by aggregates and joins,
never collected.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import store
from marketlens.session import materialize

# Bits of one bitmap, and how many bitmaps of 4 kB go to every executor at most: 256 MB.
MAP_BITS, MOST_MAPS = 32768, 65536
# Members of a large bucket that are compared in one place.
BLOCK_MEMBERS = 500
# Bits that tell how far two sets of units differ at least.
PARITY_BITS = 1024
# Sets that are exactly as alike as asked for must not be lost to rounding.
ROUNDING = 1e-6


def rows_among(rows: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``rows`` whose key is in ``wanted``, the table of that one column.

    Every key marks one of about eight times as many bits.  The bitmaps are
    sent to all executors, so most other rows, which may hold long texts, are
    dropped before the join that decides.  Should the keys outgrow the bitmaps,
    these let more rows through to that join, and the result stays the same.
    """
    wanted, key = materialize(wanted), wanted.columns[0]
    maps = min(MOST_MAPS, wanted.count() * 8 // MAP_BITS + 1)
    map_of = F.pmod(F.xxhash64(key), F.lit(maps)).alias("map_of")
    bit = F.pmod(F.xxhash64(F.lit(1), key), F.lit(MAP_BITS)).cast("int")
    marked = wanted.groupBy(map_of).agg(F.bitmap_construct_agg(bit).alias("bits"))
    byte = F.conv(F.hex(F.substring("bits", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    likely = (rows.select(F.struct(*rows.columns).alias("row"), key, map_of).join(F.broadcast(marked), "map_of")
              .where(F.getbit(byte, bit % 8) == 1))
    return likely.select("row.*").join(wanted, key, "left_semi")


def parities(units: list[np.ndarray]) -> pa.Array:
    """For each set of units ``PARITY_BITS`` bits, as 64-bit numbers: whether an odd number of units falls on a bit.

    Each unit that only one of two sets has changes one bit, so these differ in
    no more bits than units.
    """
    rows = np.zeros((len(units), PARITY_BITS), np.uint8)
    for row, held in zip(rows, units):
        row[:] = np.bincount(held.view(np.uint32) % PARITY_BITS, minlength=PARITY_BITS) & 1
    numbers = np.packbits(rows, axis=1).view(np.int64)
    ends = np.arange(0, numbers.size + 1, PARITY_BITS // 64, dtype=np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(numbers.ravel()))


def sketches_of(units: DataFrame) -> DataFrame:
    """``member, sketch`` of ``member, units``: how many units, and their :func:`parities`, made by aggregates."""
    place = F.pmod("unit", F.lit(PARITY_BITS)).cast("int")
    each = units.select("member", F.explode("units").alias("unit")).select(
        "member", F.shiftright(place, 6).alias("number"), F.call_function("shiftleft", F.lit(1).cast("long"), place.bitwiseAND(63)).alias("bit"))
    bits = [F.bit_xor(F.when(F.col("number") == i, F.col("bit")).otherwise(F.lit(0).cast("long"))) for i in range(PARITY_BITS // 64)]
    return each.groupBy("member").agg(F.struct(F.count("*").alias("weight"), F.array(*bits).alias("bits")).alias("sketch"))


def may_be_alike(one: str, other: str, least_similar: float) -> Column:
    """Whether two columns of ``weight, bits`` leave it possible that their sets are ``least_similar``.

    Sets with a Jaccard similarity of s differ in the share (1 - s) / (1 + s) of
    all their units, so no alike pair is lost.
    """
    differing = reduce(add, [F.bit_count(F.col(f"{one}.bits")[i].bitwiseXOR(F.col(f"{other}.bits")[i])) for i in range(PARITY_BITS // 64)])
    return differing * (1 + least_similar) <= (F.col(f"{one}.weight") + F.col(f"{other}.weight")) * (1 - least_similar) + ROUNDING


def links_to_leaders(shared: DataFrame, least_similar: float, leaders: int = 3) -> DataFrame:
    """Pairs ``a, b`` (``a < b``) worth comparing, from ``bucket, size, member, sketch`` with distinct rows.

    Members of a bucket are compared with its leaders instead of each other:
    with those that share most buckets with others, as an original does among
    its edited copies.  A bucket has ``leaders`` of them, each from its own
    part of the members, so its pairs grow with its size and not its square.
    """
    central = shared.groupBy("member").agg(F.sum("size").alias("central"))
    part = F.pmod(F.xxhash64("member"), F.lit(leaders))
    chosen = (shared.join(central, "member").groupBy("bucket", part.alias("part"))
              .agg(F.max(F.struct("central", "member", "sketch")).alias("leader"))
              .select("bucket", F.col("leader.member").alias("leader"), F.col("leader.sketch").alias("leader_sketch")))
    return (shared.join(chosen, "bucket").where(F.col("member") != F.col("leader")).where(may_be_alike("sketch", "leader_sketch", least_similar))
            .select(F.least("member", "leader").alias("a"), F.greatest("member", "leader").alias("b")).distinct())


def links_between_classes(shared: DataFrame, classes: DataFrame, least_similar: float) -> DataFrame:
    """All further pairs ``a, b`` worth comparing: bucket mates that are not in one class yet.

    ``classes`` has ``member, component``; members without a row are alone.
    Members outside a bucket's largest class meet all others.  Both sides are
    dealt into blocks, so no task gets a whole large bucket.
    """
    named = shared.join(classes, "member", "left").select(
        "bucket", "member", "sketch", F.coalesce("component", "member").alias("class"))
    mixed = (named.groupBy("bucket", "class").agg(F.count("*").alias("n")).groupBy("bucket")
             .agg(F.count("*").alias("classes"), F.sum("n").alias("size"), F.max(F.struct("n", "class")).alias("main"))
             .where("classes > 1").select("bucket", "main.class", "size", (F.col("size") - F.col("main.n")).alias("apart"))
             .withColumnRenamed("class", "main"))
    dealt = store(named.join(mixed, "bucket"))
    blocks = lambda size: F.floor((F.col(size) - 1) / BLOCK_MEMBERS).cast("int") + 1
    own = lambda size: F.pmod(F.xxhash64("member"), blocks(size)).cast("int")
    each = lambda size: F.explode(F.sequence(F.lit(0), blocks(size) - 1))
    mates = dealt.select("bucket", own("size").alias("block"), each("apart").alias("other_block"), "member", "class", "main", "sketch")
    others = dealt.where("class <> main").select("bucket", each("size").alias("block"), own("apart").alias("other_block"),
                                                 F.col("member").alias("other"), F.col("class").alias("other_class"),
                                                 F.col("sketch").alias("other_sketch"))
    return (mates.join(others, ["bucket", "block", "other_block"])
            .where("class <> other_class and (class = main or member < other)").where(may_be_alike("sketch", "other_sketch", least_similar))
            .select(F.least("member", "other").alias("a"), F.greatest("member", "other").alias("b")).distinct())


def alike_pairs(pairs: DataFrame, units: DataFrame, least_similar: float, units_in: Callable[[Column], Column] | None = None) -> DataFrame:
    """The ``pairs`` ``a, b`` with a Jaccard similarity of ``least_similar`` or more, by all their units.

    With ``units_in``, ``units`` has a ``text`` instead of the units, which are made of it where a pair is compared.
    """
    held = "text" if units_in else "units"
    side = lambda name: units.select(F.col("member").alias(name), F.col(held).alias(f"held_{name}"))
    # The similarity is common / (a + b - common); solved for what is common, that is computed once.
    alike = lambda a, b: F.size(F.array_intersect(a, b)) * (1 + least_similar) >= least_similar * (F.size(a) + F.size(b)) - ROUNDING
    both = pairs.join(side("a"), "a").join(side("b"), "b")
    if units_in:
        # As an element, the units are made once and not for each use.
        made = F.array(F.struct(units_in(F.col("held_a")).alias("a"), units_in(F.col("held_b")).alias("b")))
        return both.where(F.exists(made, lambda pair: alike(pair["a"], pair["b"]))).select("a", "b")
    return both.where(alike(F.col("held_a"), F.col("held_b"))).select("a", "b")


def group_alike(buckets: DataFrame, units_of: Callable[[DataFrame], DataFrame], least_similar: float,
                units_in: Callable[[Column], Column] | None = None) -> DataFrame:
    """``member, component`` of all members with alike ones among their bucket mates.

    ``buckets`` has distinct rows of ``bucket, member``.  ``units_of`` gets the
    table of members that have bucket mates and returns ``member, units, bits``
    for each, ``bits`` being their :func:`parities`.  Where units take more room
    than the text they are made of, it returns ``member, text`` instead, and
    ``units_in`` makes a text's units; only texts are then stored and shuffled.
    """
    crowded = buckets.groupBy("bucket").agg(F.count("*").alias("size")).where("size > 1")
    mates = store(buckets.join(crowded, "bucket"))
    units = store(units_of(mates.select("member").distinct()))
    sketches = (sketches_of(units.select("member", units_in(F.col("text")).alias("units"))) if units_in
                else units.select("member", F.struct(F.size("units").alias("weight"), "bits").alias("sketch")))
    shared = store(mates.join(sketches, "member"))
    links = store(alike_pairs(links_to_leaders(shared, least_similar), units, least_similar, units_in))
    # Most links lead to a central member.  Those left apart are compared with all their bucket mates.
    further = alike_pairs(links_between_classes(shared, connected_components(links), least_similar), units, least_similar, units_in)
    return connected_components(links.union(further))


def connected_components(links: DataFrame) -> DataFrame:
    """``member, component`` for every member of a link ``a, b``; a component is named by its least member.

    A distributed union-find: each round points every member's larger
    neighbours, then its smaller ones and itself, to its least neighbour, until
    all point to the least member of their component.  The number of rounds
    grows with the logarithm of the longest chain.
    """
    # Each row points from a member to a smaller one.
    pointers = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("member"),
                                                        F.least("a", "b").alias("least")).distinct())
    while True:
        both = pointers.union(pointers.select("least", "member"))
        lowest = both.groupBy("member").agg(F.min("least").alias("lowest"))
        larger = (both.join(lowest, "member").where(F.col("least") > F.col("member"))
                  .select(F.col("least").alias("member"), F.least("lowest", "member").alias("least")).distinct())
        lowest = larger.groupBy("member").agg(F.min("least").alias("lowest"))
        smaller = (larger.join(lowest, "member").where("least <> lowest").select(F.col("least").alias("member"), F.col("lowest").alias("least"))
                   .union(lowest).distinct())
        pointers = materialize(smaller)
        # Done once nobody points to a member that itself points further.
        if pointers.join(pointers.select(F.col("member").alias("least")), "least", "left_semi").isEmpty():
            repeated = pointers.groupBy("member").agg(F.min("least").alias("component"))
            return repeated.union(repeated.select(F.col("component").alias("member"), "component").distinct())
