"""Rank all documents for each query by the terms they share, rare ones first.

A document's score sums, over a query's terms, the rarity of the term times a
share that grows with its occurrences and shrinks with the document's length
(BM25 in whole numbers, so that every machine computes the same).

The queries go to all executors, and documents are read in blocks.  In a block,
a query's terms are handled one at a time, from the rarest on.  Each adds to the
accumulators of the documents that hold it.  Once the terms left can't lift a new
document to the score that the k-th best has already, no accumulator is added;
those that exist are completed exactly.  Blocks pass on their best documents only.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import documents_of, store
from marketlens.operators.ordering import top_k_per_group

# Terms are runs of ASCII letters, digits and all characters beyond ASCII; A to Z count as a to z.
TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()

# Bytes of queries sent to executors at once, and postings handled at once.
QUERY_BYTES, POSTINGS = 16 << 20, 2_000_000


def terms_of(text: bytes) -> list[bytes]:
    return text.translate(TERM_BYTES).split()


def postings_of(docs: DataFrame, vocabulary: dict[bytes, int]) -> DataFrame:
    """``doc_id, n_terms, terms, places``: the length of each document, which terms of ``vocabulary`` it has and how often."""
    source = documents_of(docs).withColumn("text", F.col("text").cast("binary"))
    schema = T.StructType([source.schema["doc_id"], *T._parse_datatype_string("n_terms long, terms array<int>, places array<int>").fields])

    def count(batches):
        for batch in batches:
            sizes, terms, places = [], [], []
            for text in batch["text"]:
                found = Counter(map(vocabulary.get, terms_of(text.as_py())))
                sizes.append(found.total())
                found.pop(None, None)
                terms.append(list(found))
                places.append(list(found.values()))
            lists = [pa.array(values, pa.list_(pa.int32())) for values in (terms, places)]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sizes, pa.int64()), *lists], names=schema.fieldNames())

    return source.mapInArrow(count, schema)


class Block:
    """The postings of some documents, by term; documents are numbered in the order of their ids."""

    def __init__(self, batch: pa.RecordBatch, weights: np.ndarray, documents: int, all_terms: int):
        self.size = batch.num_rows
        length = 25 + 75 * batch["n_terms"].to_numpy() * documents // max(all_terms, 1)
        doc = np.repeat(np.arange(self.size), pc.list_value_length(batch["terms"]).to_numpy())
        term, places = (batch[name].flatten().to_numpy().astype(np.int64) for name in ("terms", "places"))
        by_term = np.argsort(term, kind="stable")
        self.doc, term, places = doc[by_term], term[by_term], places[by_term]
        self.score = weights[term] * (1_000_000_000 * places // (1000 * places + 8 * length[self.doc]))
        self.starts = np.searchsorted(term, np.arange(len(weights) + 1))
        held = np.flatnonzero(np.diff(self.starts))
        self.most = np.zeros(len(weights), np.int64)
        if len(held):
            self.most[held] = np.maximum.reduceat(self.score, self.starts[held])

    def best(self, terms: np.ndarray, times: np.ndarray, k: int, reached: int) -> tuple[np.ndarray, np.ndarray]:
        """The up to ``k`` best documents for ``terms`` (rarest first) with their scores, if these are ``reached`` at least."""
        held = self.most[terms] > 0
        terms, times = terms[held], times[held]
        # What the terms from each one on can add to a document at most.
        left = np.cumsum((self.most[terms] * times)[::-1])[::-1]
        scores, survivors = np.zeros(self.size, np.int64), None
        for term, n, most in zip(terms, times, left):
            at = slice(self.starts[term], self.starts[term + 1])
            if survivors is None and most < max(reached, self.kth(scores, k)):
                survivors = np.flatnonzero(scores)
            if survivors is None:
                scores[self.doc[at]] += n * self.score[at]
            elif len(survivors):
                docs = self.doc[at]
                place = np.minimum(np.searchsorted(docs, survivors), len(docs) - 1)
                scores[survivors] += np.where(docs[place] == survivors, n * self.score[at][place], 0)
        found = np.flatnonzero(scores >= max(reached, self.kth(scores, k), 1))
        found = found[np.argsort(-scores[found], kind="stable")][:k]
        return found, scores[found]

    @staticmethod
    def kth(scores: np.ndarray, k: int) -> int:
        """The k-th best score so far, 0 if fewer documents have one."""
        return int(np.partition(scores, len(scores) - k)[len(scores) - k]) if len(scores) >= k else 0


def slices_of(batch: pa.RecordBatch, postings: int) -> Iterator[pa.RecordBatch]:
    """Parts of a batch with up to so many postings, or one document, each in the order of ids."""
    ends = np.cumsum(pc.list_value_length(batch["terms"]).to_numpy())
    start = 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(ends, postings + (ends[start - 1] if start else 0), "right")))
        part = batch[start:stop]
        yield part.take(pc.sort_indices(part["doc_id"], null_placement="at_start"))
        start = stop


def rank_for(docs: DataFrame, queries: list[Counter], k: int) -> DataFrame:
    """``query, doc_id, score, rank`` for ``queries`` given as their terms with repeats; ``query`` is the place in the list."""
    vocabulary = {term: number for number, term in enumerate(dict.fromkeys(term for query in queries for term in query))}
    postings = store(postings_of(docs, vocabulary))
    documents, all_terms = postings.agg(F.count_if(F.col("n_terms") > 0), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    held_by = np.zeros(len(vocabulary), np.int64)
    for row in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held_by[row["term"]] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * documents + 2) / (2 * n + 1))) for n in held_by.tolist()], np.int64)
    asked = []
    for query in queries:
        terms = np.array([vocabulary[term] for term in query], np.int64)
        rarest_first = np.argsort(held_by[terms], kind="stable")
        asked.append((terms[rarest_first], np.array([*query.values()], np.int64)[rarest_first]))
    schema = T.StructType([T.StructField("query", T.IntegerType()), postings.schema["doc_id"], T.StructField("score", T.LongType())])

    def rank(batches):
        # The best scores of each query in the blocks before: later documents must reach the last of them.
        best = np.zeros((len(asked), k), np.int64)
        for batch in batches:
            for part in slices_of(batch, POSTINGS):
                block, rows = Block(part, weights, documents, all_terms), []
                for query, (terms, times) in enumerate(asked):
                    found, scores = block.best(terms, times, k, int(best[query, 0]))
                    best[query] = np.sort(np.concatenate([best[query], scores]))[-k:]
                    rows.append((np.full(len(found), query, np.int32), found, scores))
                query, found, scores = map(np.concatenate, zip(*rows))
                yield pa.RecordBatch.from_arrays([pa.array(query), part["doc_id"].take(pa.array(found)), pa.array(scores)], names=schema.fieldNames())

    found = postings.where(F.size("terms") > 0).mapInArrow(rank, schema)
    return top_k_per_group(found, ["query"], [F.desc("score"), F.asc("doc_id")], k, spread_by="doc_id")


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """``item_id, rank, doc_id, score``: the ``k`` best documents for the text of each item, fewer if fewer share a term.

    Equal scores rank by ascending id.  NULL and empty texts have no terms and
    are in no ranking.  Every row is a document or an item of its own: a
    document that is stored twice may take two ranks, and an item that is stored
    twice has two rankings.  Documents without an id come first among equals.
    Queries are sent to executors in groups of bounded size, each of which reads
    the documents once.
    """
    asked = items.select("item_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    groups = int((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // QUERY_BYTES + 1)
    group = F.pmod(F.xxhash64("text", "item_id"), F.lit(groups))
    ranked = []
    for number in range(groups):
        rows = asked.where(group == number).collect()
        ids = docs.sparkSession.createDataFrame([(i, row["item_id"]) for i, row in enumerate(rows)],
                                                T.StructType([T.StructField("query", T.IntegerType()), items.schema["item_id"]]))
        found = rank_for(docs, [Counter(terms_of(bytes(row["text"]))) for row in rows], k)
        ranked.append(found.join(F.broadcast(ids), "query").select("item_id", F.col("rank").cast("int").alias("rank"), "doc_id", "score"))
    return reduce(DataFrame.unionByName, ranked)
