"""Group documents whose five-word shingles are at least 80 percent alike.

A text is a weighted set: its shingles, each weighing as much as it occurs.
Every unit of weight of a shingle is a region into which darts fall at times
decided by hashing, each aimed at one coordinate of the signature.  The
earliest dart of a coordinate is its value, and two texts share it with the
probability of their weighted Jaccard similarity.  Darts are thrown only until
every coordinate is likely hit, so a long text costs little more than reading it.

Texts that share four adjacent coordinates meet in a bucket, candidates are
compared on all their shingles, and linked texts form classes.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.grouping import group_alike, parities, rows_among
from marketlens.llm.text import documents_of
from marketlens.session import materialize

SHINGLE_WORDS = 5
COORDINATES, ROWS = 64, 4
CACHED_WORDS = 300_000
BATCH_WORDS = 300_000
# A unit region is hit later than this many darts of the expected number only about once in a million.
SPARE_DARTS = 5.0


def mixed(x: np.ndarray, salt: int = 0) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values."""
    x = x + np.uint64((salt + 1) * 0x9E3779B97F4A7C15 & 0xFFFFFFFFFFFFFFFF)
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


def waiting_time(x: np.ndarray) -> np.ndarray:
    """The time until the next dart, exponentially distributed with mean 1."""
    return -np.log((x >> np.uint64(11)).astype(float) * 2.0 ** -53 + 2.0 ** -54)


class WordHashes(dict):
    """Hashes of words that are the same in every process."""

    def __missing__(self, word: bytes) -> int:
        value = int.from_bytes(hashlib.blake2b(word, digest_size=8).digest(), "little")
        if len(word) <= 100:
            if len(self) >= CACHED_WORDS:
                self.clear()
            self[word] = value
        return value


def units_of(texts: list[bytes], hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The unit regions of all texts, and the text each belongs to.

    The n-th occurrence of a shingle in its text is the n-th unit of its
    weight.  A text of fewer than five words is one shingle; one without words
    has none.
    """
    words = [text.split() for text in texts]
    sizes = np.array([len(w) for w in words])
    values = np.fromiter((hashes[w] for text in words for w in text), np.uint64, sizes.sum())
    ends = np.cumsum(sizes)
    text_of = np.repeat(np.arange(len(texts)), sizes)
    left = ends[text_of] - np.arange(len(values))
    shingles = np.zeros(len(values), np.uint64)
    for n in range(SHINGLE_WORDS):
        follows = np.zeros(len(values), np.uint64)
        follows[:len(values) - n] = values[n:]
        shingles = np.where(left > n, mixed(shingles ^ follows, n), shingles)
    whole = (left >= SHINGLE_WORDS) | (left == sizes[text_of]) if len(values) else np.zeros(0, bool)
    shingles, text_of = shingles[whole], text_of[whole]
    key = shingles ^ mixed(text_of.astype(np.uint64), 7)
    order = np.argsort(key, kind="stable")
    starts = np.ones(len(key), bool)
    starts[1:] = key[order][1:] != key[order][:-1]
    place = np.arange(len(key))
    occurrence = np.zeros(len(key), np.uint64)
    occurrence[order] = place - np.maximum.accumulate(np.where(starts, place, 0)) if len(key) else 0
    return mixed(shingles + occurrence * np.uint64(0xD6E8FEB86659FD93), 11), text_of


def signatures(units: np.ndarray, text_of: np.ndarray, texts: int) -> np.ndarray:
    """A row of ``COORDINATES`` values per text; zeros for a text without words."""
    weight = np.bincount(text_of, minlength=texts)
    until = COORDINATES * (math.log(COORDINATES) + SPARE_DARTS) / np.maximum(weight, 1)
    earliest = np.full(texts * COORDINATES, np.iinfo(np.uint64).max)

    def throw(darts: np.ndarray, times: np.ndarray, at: np.ndarray) -> None:
        # Time first, then what tells darts apart; float32 hides how a machine rounds logarithms.
        value = times.astype(np.float32).view(np.uint32).astype(np.uint64) << np.uint64(32) | mixed(darts, 2) >> np.uint64(32)
        np.minimum.at(earliest, at * COORDINATES + (mixed(darts, 3) % np.uint64(COORDINATES)).astype(np.int64), value)

    first = waiting_time(mixed(units, 1))
    hit = first < until[text_of]
    units, text_of, first = units[hit], text_of[hit], first[hit]
    throw(units, first, text_of)
    # Regions that were hit are hit again: as often as their text's time allows, and some to spare.
    more = np.ceil(until + 5 * np.sqrt(until) + 3).astype(np.int64)[text_of]
    for part in np.array_split(np.arange(len(units)), max(1, int(more.sum()) // 2_000_000 + 1)):
        if not len(part):
            continue
        region = np.repeat(part, more[part])
        begins = np.cumsum(more[part]) - more[part]
        number = np.arange(len(region)) - np.repeat(begins, more[part])
        darts = mixed(units[region] + number.astype(np.uint64) * np.uint64(0xA0761D6478BD642F), 4)
        total = np.cumsum(waiting_time(mixed(darts, 1)))
        before = np.append(0.0, total)[begins]
        times = total - np.repeat(before, more[part]) + first[region]
        hit = times < until[text_of[region]]
        throw(darts[hit], times[hit], text_of[region][hit])
    rows = (earliest & np.uint64(0xFFFFFFFF)).reshape(texts, COORDINATES)
    missed = earliest.reshape(texts, COORDINATES) == np.iinfo(np.uint64).max
    for row in np.flatnonzero(missed.any(axis=1) & (weight > 0)):
        # A coordinate that no dart has hit borrows from the next one that was.
        filled = np.flatnonzero(~missed[row])
        for gap in np.flatnonzero(missed[row]):
            rows[row, gap] = rows[row, filled[np.searchsorted(filled, gap) % len(filled)]] ^ np.uint64(gap + 1)
    rows[weight == 0] = 0
    return rows.astype(np.uint32).view(np.int32)


def in_batches(batch: pa.RecordBatch):
    """Slices of a batch with few enough words to be handled as arrays at once."""
    texts, waiting = [], 0
    for text in batch.column("text").cast(pa.binary()):
        texts.append(text.as_py())
        waiting += len(texts[-1]) // 5
        if waiting >= BATCH_WORDS:
            yield texts
            texts, waiting = [], 0
    if texts:
        yield texts


def sketch_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, the ``digest`` of the text and its ``signature``."""
    source = documents_of(docs).withColumn("digest", F.struct(F.xxhash64(F.lit(1), "text").alias("x"), F.xxhash64(F.lit(2), "text").alias("y")))

    def sketch(batches):
        hashes = WordHashes()
        for batch in batches:
            rows = [signatures(*units_of(texts, hashes), len(texts)) for texts in in_batches(batch)]
            if rows:
                flat = pa.array(np.vstack(rows).ravel())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, len(flat) + 1, COORDINATES), pa.int32()), flat)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("digest"), lists],
                                                 names=["doc_id", "digest", "signature"])

    schema = T.StructType([source.schema["doc_id"], source.schema["digest"], T.StructField("signature", T.ArrayType(T.IntegerType()))])
    return source.mapInArrow(sketch, schema)


def texts_as_units(docs: DataFrame) -> DataFrame:
    """``member, units, bits``: all shingles of a document with their multiplicity, as 32-bit hashes."""
    source = documents_of(docs)

    def convert(batches):
        hashes = WordHashes()
        for batch in batches:
            lists = []
            for texts in in_batches(batch):
                units, text_of = units_of(texts, hashes)
                ends = np.searchsorted(text_of, np.arange(len(texts) + 1))
                units = (units >> np.uint64(32)).astype(np.uint32).view(np.int32)
                lists += [units[a:b] for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(lists, pa.list_(pa.int32())), parities(lists)],
                                             names=["member", "units", "bits"])

    return source.mapInArrow(convert, T.StructType([T.StructField("member", source.schema["doc_id"].dataType),
                                                    *T._parse_datatype_string("units array<int>, bits array<long>").fields]))


def group_near_duplicates(docs: DataFrame, least_similar: float = 0.8) -> DataFrame:
    """``doc_id, class_id, text_id`` for every document.

    ``text_id`` is the least id among documents of the same text, ``class_id``
    the least one among all that are linked by near copies.  Two texts are
    linked if the weighted Jaccard similarity of their shingles is at least
    ``least_similar``.  Texts without words, NULL ones too, are alike.  Rows may
    be repeated, but different texts need different ids.  Rows without an id
    are in the class of their text, which is NULL if no row with an id has it.
    """
    sketches = materialize(sketch_texts(docs))
    texts = materialize(sketches.groupBy("digest").agg(F.min("doc_id").alias("text_id"), F.first("signature").alias("signature")))
    bands = F.transform(F.sequence(F.lit(0), F.lit(COORDINATES // ROWS - 1)),
                        lambda band: F.xxhash64(band, F.slice("signature", band * ROWS + 1, ROWS)))
    buckets = texts.where(F.col("text_id").isNotNull()).select(F.explode(bands).alias("bucket"), F.col("text_id").alias("member")).distinct()
    units_of_texts = lambda wanted: texts_as_units(
        rows_among(docs.select("doc_id", "text"), wanted.withColumnRenamed("member", "doc_id")).dropDuplicates(["doc_id"]))
    classes = group_alike(buckets, units_of_texts, least_similar)
    named = texts.join(classes, F.col("text_id") == F.col("member"), "left").select(
        "digest", "text_id", F.coalesce("component", "text_id").alias("class_id"))
    return sketches.select("doc_id", "digest").join(named, "digest").select("doc_id", "class_id", "text_id")


def drop_near_duplicates(docs: DataFrame, least_similar: float = 0.8) -> DataFrame:
    """``docs`` with the document of the least id of every class, once.

    Rows without an id stay, one for each text.
    """
    copies = group_near_duplicates(docs, least_similar).where("doc_id <> class_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").dropDuplicates(["doc_id", "text"]).select(*docs.columns)
