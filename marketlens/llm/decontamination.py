"""Find documents that contain benchmark items, word for word or edited.

Three adjacent words that a document shares with an item are a seed, which says
where the item would begin there.  The passage around every such place is
aligned with the item by Smith-Waterman, which allows for words changed, added
and left out.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.grouping import rows_among
from marketlens.llm.licenses import words_of
from marketlens.llm.text import documents_of
from marketlens.session import materialize

# Places so few words apart are aligned together.
NEARBY = 8
MATCH, OTHERWISE = 2, -1
# Seeds that go to every executor at once; more are joined block after block.
BLOCK_SEEDS = 500_000
# Cells of the alignment table computed at once.
BATCH_CELLS = 1_000_000


def trigrams(words: DataFrame) -> DataFrame:
    """Add ``at_word`` and ``gram``, a hash of three adjacent words, to rows with ``words``."""
    each = words.where(F.size("words") > 2).select("*", F.posexplode("words").alias("at_word", "word"))
    following = lambda n: F.get("words", F.col("at_word") + n)
    return each.where(F.col("at_word") < F.size("words") - 2).withColumn(
        "gram", F.xxhash64("word", following(1), following(2)))


def in_blocks(texts: DataFrame, seeds: DataFrame) -> DataFrame:
    """The trigrams that ``texts`` share with ``seeds``, with the columns of both.

    Each block of seeds is small enough to be sent to all executors, so texts
    are never shuffled; they are read once per block.
    """
    blocks = seeds.count() // BLOCK_SEEDS + 1
    found = None
    for block in range(blocks):
        part = seeds.where(F.pmod(F.xxhash64("gram"), F.lit(blocks)) == block) if blocks > 1 else seeds
        joined = trigrams(texts).join(F.broadcast(part), "gram")
        found = joined if found is None else found.union(joined)
    return found


def align(passages: list[list[str]], items: list[list[str]]) -> np.ndarray:
    """The best local alignment of each passage with its item, from 0 to 1 for the whole item word for word."""
    best = np.zeros(len(items))
    number: dict[str, int] = {}
    width, height = max(map(len, items)), max(map(len, passages))
    rows = max(1, BATCH_CELLS // width)
    for begin in range(0, len(items), rows):
        part = range(begin, min(begin + rows, len(items)))
        left, right = np.full((len(part), height), -1), np.full((len(part), width), -2)
        for row, i in enumerate(part):
            left[row, :len(passages[i])] = [number.setdefault(w, len(number)) for w in passages[i]]
            right[row, :len(items[i])] = [number.setdefault(w, len(number)) for w in items[i]]
        score, column = np.zeros((len(part), width + 1), np.int64), np.arange(width + 1)
        top = np.zeros(len(part), np.int64)
        for word in left.T:
            here = np.zeros_like(score)
            here[:, 1:] = np.maximum(score[:, :-1] + np.where(right == word[:, None], MATCH, OTHERWISE), score[:, 1:] + OTHERWISE)
            # A gap along the item costs one for each word skipped.
            score = np.maximum.accumulate(np.maximum(here, 0) - OTHERWISE * column, axis=1) + OTHERWISE * column
            top = np.maximum(top, score.max(axis=1))
        best[part.start:part.stop] = top
    return best / (MATCH * np.array([max(1, len(item)) for item in items]))


def find_contamination(docs: DataFrame, benchmark: DataFrame, least_score: float = 0.5) -> DataFrame:
    """``doc_id, item_id, score, first_word`` of every benchmark item found in a document.

    ``benchmark`` has ``item_id, text``.  ``score`` is the alignment's share of
    a perfect one, at least ``least_score``; ``first_word`` is where the item
    would begin by the words that the best passage shares with it.  A copy needs
    three adjacent words of the item left as they were, however common these
    are.  Texts of fewer than three words, NULL and empty ones are never found,
    nor are rows without an id.
    """
    items = materialize(benchmark.select("item_id", words_of(F.coalesce("text", F.lit(""))).alias("words")).distinct())
    seeds = materialize(trigrams(items).select("gram", "item_id", F.col("at_word").alias("at_item")))
    texts = documents_of(docs).where(F.col("doc_id").isNotNull())
    in_words = lambda rows: rows.select("doc_id", words_of(F.col("text")).alias("words"))
    begins = F.greatest(F.col("at_word") - F.col("at_item"), F.lit(0))
    # Seeds of one copy agree on where it begins, but for words added or left out.
    begun = materialize(in_blocks(in_words(texts), seeds).select("doc_id", "item_id", begins.alias("begins"))
                        .groupBy("doc_id", "item_id", F.floor(F.col("begins") / NEARBY).alias("near"))
                        .agg(F.min("begins").alias("begins")))
    found_in = in_words(rows_among(texts, begun.select("doc_id").distinct()))
    # With more words added than this, even a copy of the whole item scores too low.
    added = F.ceil(F.size("item") * (MATCH * (1 - least_score) / -OTHERWISE)).cast("int")
    from_word = F.greatest(F.col("begins") - added, F.lit(0))
    candidates = (begun.join(items.select("item_id", F.col("words").alias("item")), "item_id").join(found_in, "doc_id")
                  .withColumn("passage", F.slice("words", from_word + 1, F.col("begins") - from_word + F.size("item") + added + NEARBY)))
    schema = T.StructType([candidates.schema["doc_id"], candidates.schema["item_id"],
                           T.StructField("score", T.DoubleType()), T.StructField("first_word", T.LongType())])

    def score(batches):
        for batch in batches:
            if len(batch):
                yield pd.DataFrame({"doc_id": batch["doc_id"], "item_id": batch["item_id"],
                                    "score": align([list(p) for p in batch["passage"]], [list(i) for i in batch["item"]]),
                                    "first_word": batch["begins"]})

    aligned = candidates.select("doc_id", "item_id", "passage", "item", F.col("begins").cast("long")).mapInPandas(score, schema)
    return (aligned.where(F.col("score") >= least_score).groupBy("doc_id", "item_id")
            .agg(F.max("score").alias("score"), F.min_by("first_word", F.struct(-F.col("score"), "first_word")).alias("first_word")))
