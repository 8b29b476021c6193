"""Keep one of each group of alike lines in a corpus.

A line is the set of its runs of eight characters, wherever they start, so lines
without spaces are compared like all others.  Each run is hashed once, and 36
orders of the hashes are derived from that; the least values are the line's
signature.  Lines that share a band of three values are candidates, which finds
all but two in ten thousand pairs at the threshold.  Candidates are compared on
all their runs.  Linked lines form components by a distributed union-find, and
the first line of each component stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from marketlens.llm.grouping import group_alike, rows_among
from marketlens.llm.text import documents_of, store

SHINGLE_CHARACTERS = 8
BINS, ROWS = 36, 3
# Odd factors that each mix the hashes anew; further orders come from flipping leading bits of a mixed hash.
FACTORS = (1640531527, 1180183951, 2038074743, 1431374979, 1935289751, 1299709087)
HASH_BITS = 24
# Runs hashed in one row: the aggregation then sees fewer rows.
RUNS_AT_ONCE = 8
# Bytes of a character in UTF-32, in which runs are cut out without counting characters from the start.
WIDTH = 4


def lines_of(docs: DataFrame) -> DataFrame:
    """``doc_id, at, line, line_id`` of every line that has more than white space; ``at`` counts from 0.

    Lines are told apart by a 64-bit hash of their text.
    """
    lines = documents_of(docs).select("doc_id", F.posexplode(F.split("text", "\n")).alias("at", "line"))
    return lines.where(F.trim("line", F.lit(" \t\r\x0b\x0c")) != "").withColumn("line_id", F.xxhash64("line"))


def run_at(wide: Column, at: Column) -> Column:
    """The hash of the run of eight characters that begins at byte ``at`` of a line in UTF-32."""
    return F.hash(F.substring(wide, at, F.lit(SHINGLE_CHARACTERS * WIDTH)))


def last_run(wide: Column) -> Column:
    """Where the last run of a line in UTF-32 begins, counted from 1; a shorter line is one run."""
    return F.greatest(F.length(wide) - SHINGLE_CHARACTERS * WIDTH + 1, F.lit(1))


def signatures(lines: DataFrame) -> DataFrame:
    """``line_id, least``: ``BINS`` values per line; two lines share a value with the probability of their similarity."""
    wide, runs = F.col("wide"), [f"run{i}" for i in range(RUNS_AT_ONCE)]
    starts = F.sequence(F.lit(1), last_run(wide), F.lit(RUNS_AT_ONCE * WIDTH))
    # A line's last run fills up its last row.
    places = [F.least(F.col("at") + i * WIDTH, last_run(wide)) if i else F.col("at") for i in range(RUNS_AT_ONCE)]
    hashed = (lines.select("line_id", F.encode("line", "UTF-32").alias("wide")).select("line_id", "wide", F.explode(starts).alias("at"))
              .select("line_id", *[run_at(wide, at).cast("long").alias(run) for run, at in zip(runs, places)]))
    mixed = hashed.select("line_id", *[F.shiftright(F.col(run) * factor, 8).bitwiseAND(2 ** HASH_BITS - 1).alias(f"{run}_{i}")
                                       for run in runs for i, factor in enumerate(FACTORS)])
    orders = BINS // len(FACTORS)
    flips = [(2 * i + 1) * 2 ** HASH_BITS // (2 * orders) for i in range(orders)]
    least = [F.min(F.least(*[F.col(f"{run}_{i}").bitwiseXOR(F.lit(flip)) for run in runs])) for flip in flips for i in range(len(FACTORS))]
    return mixed.groupBy("line_id").agg(F.array(*least).alias("least"))


def line_buckets(lines: DataFrame) -> DataFrame:
    """``member, buckets`` of all distinct lines: where they may meet alike ones."""
    bands = [F.xxhash64(F.lit(band), *[F.col("least")[band * ROWS + row] for row in range(ROWS)]) for band in range(BINS // ROWS)]
    return signatures(lines).select(F.col("line_id").alias("member"), F.array(*bands).alias("buckets"))


def shared_buckets(lines: DataFrame) -> DataFrame:
    """``bucket, member``: the buckets in which different lines meet.

    Most buckets hold one line.  All are dealt out once, and only shared ones are kept.
    """
    dealt, mates = line_buckets(lines).select("member", F.explode("buckets").alias("bucket")), Window.partitionBy("bucket")
    return (dealt.select("bucket", "member", F.min("member").over(mates).alias("least"), F.max("member").over(mates).alias("most"))
            .where("least <> most").select("bucket", "member").distinct())


def runs_in(line: Column) -> Column:
    """The distinct runs of a line, as 32-bit hashes."""
    # The line is handed on as an element, which isn't copied for each run as a column would be.
    runs = lambda wide: F.transform(F.sequence(F.lit(1), last_run(wide), F.lit(WIDTH)), lambda at: run_at(wide, at))
    return F.array_distinct(F.transform(F.array(F.encode(line, "UTF-32")), runs)[0])


def lines_as_units(lines: DataFrame) -> DataFrame:
    """``member, units``: the distinct runs of each of the ``lines``."""
    return lines.select(F.col("line_id").alias("member"), runs_in(F.col("line")).alias("units"))


def alike_lines(lines: DataFrame, least_similar: float = 0.8) -> DataFrame:
    """``member, component``: distinct lines linked by a Jaccard similarity of ``least_similar`` or more."""
    buckets = store(shared_buckets(lines))

    def texts_of(wanted: DataFrame) -> DataFrame:
        texts = rows_among(lines.select(F.col("line_id").alias("member"), F.col("line").alias("text")), wanted)
        return texts.groupBy("member").agg(F.first("text").alias("text"))

    # A line's runs take four bytes each, several times as much as its text.
    return group_alike(buckets, texts_of, least_similar, runs_in)


def repeated_lines(docs: DataFrame, least_similar: float = 0.8) -> DataFrame:
    """``doc_id, repeated``: the lines of a document that a document or line before has too.

    Each is ``at``, its place counted from 0, and ``line_id``, the hash of its
    text.  The first of alike lines, by document id and place, is not repeated;
    documents without an id come first.  White-space lines never are.
    Documents without repeated lines have no row.
    """
    lines = lines_of(docs)
    components = alike_lines(lines, least_similar)
    places = (lines.select("doc_id", "at", "line_id").join(components.withColumnRenamed("member", "line_id"), "line_id", "left")
              # The hash is only carried along where it differs from the group.
              .select("doc_id", "at", F.coalesce("component", "line_id").alias("group"),
                      F.when(F.col("component").isNotNull(), F.col("line_id")).alias("line_id")))
    first = places.groupBy("group").agg(F.min(F.struct("doc_id", "at")).alias("first"), F.count("*").alias("lines")).where("lines > 1")
    line = F.struct("at", F.coalesce("line_id", "group").alias("line_id"))
    return (places.join(first, "group").where(F.struct("doc_id", "at") != F.col("first"))
            .groupBy("doc_id").agg(F.array_sort(F.collect_list(line)).alias("repeated")))


def drop_repeated_lines(docs: DataFrame, least_similar: float = 0.8) -> DataFrame:
    """``docs`` without repeated lines in ``text``; every document stays, if need be with an empty text.

    Rows that share an id, or have none, each lose only lines of their own;
    lines at the same place of such rows count as one.
    """
    repeated = repeated_lines(docs, least_similar).select(F.col("doc_id").alias("found_in"), "repeated")
    # Only the id and the text meet what was found, so other columns may have any name.
    whole = docs.select(F.struct(*docs.columns).alias("row"), "doc_id", "text")
    is_repeated = lambda line, at: F.array_contains("repeated", F.struct(at.alias("at"), F.xxhash64(line).alias("line_id")))
    kept = F.array_join(F.filter(F.split("text", "\n"), lambda line, at: ~is_repeated(line, at)), "\n")
    text = F.when(F.col("repeated").isNull(), F.col("text")).otherwise(kept)
    return (whole.join(repeated, F.col("doc_id").eqNullSafe(F.col("found_in")), "left")
            .select(*[text.alias(name) if name == "text" else F.col(f"row.`{name}`") for name in docs.columns]))
