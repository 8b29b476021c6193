"""Ranked search against brute force.  All texts here are made up for the tests."""

from __future__ import annotations

import math
import re
from collections import Counter

import pytest

from marketlens.llm import search
from tests.llm.test_text_operators import ODD, prose, table


def ranked_by_brute_force(texts: list[str | None], items: list[str | None], k: int) -> list[tuple]:
    terms = lambda text: Counter(re.findall("[0-9a-z\x80-\U0010ffff]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or "")))
    docs = [terms(text) for text in texts]
    count, total = sum(1 for d in docs if d), sum(d.total() for d in docs)
    held_by = Counter(term for d in docs for term in d)
    ranked = []
    for item, text in enumerate(items):
        scores = []
        for doc, held in enumerate(docs):
            length = 25 + 75 * held.total() * count // total
            score = sum(n * math.floor(1000 * math.log((2 * count + 2) / (2 * held_by[t] + 1))) * (1_000_000_000 * held[t] // (1000 * held[t] + 8 * length))
                        for t, n in terms(text).items() if t in held)
            if score > 0:
                scores.append((-score, doc))
        ranked += [(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scores)[:k], 1)]
    return ranked


@pytest.mark.parametrize("postings", [2_000_000, 60])
def test_rankings_match_brute_force(spark, monkeypatch, postings):
    monkeypatch.setattr(search, "POSTINGS", postings)
    texts = [*ODD, *[prose(i % 150, 3 + i % 70) for i in range(400)], "Rare ONE, half½word; one"]
    items = [*ODD[:6], prose(7, 12), prose(7, 12) + " " + prose(8, 30), "ONE one kaban1 half½word nowhere", "word"]
    rows = search.rank_documents(table(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"), k=5)
    assert sorted((r["item_id"], r["rank"], r["doc_id"], r["score"]) for r in rows.collect()) == ranked_by_brute_force(texts, items, 5)


def test_groups_of_queries_repeated_rows_and_empty_tables(spark, monkeypatch):
    docs = spark.createDataFrame([(1, "red fish"), (1, "red fish"), (None, "red fish"), (2, "blue whale"), (3, "green")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "red"), (1, "red"), (None, "whale")], "item_id long, text string")
    together = sorted(map(tuple, search.rank_documents(docs, items).collect()), key=repr)
    assert [row[:3] for row in together] == sorted([(1, n, doc) for n, doc in ((1, None), (2, 1), (3, 1))] * 2 + [(None, 1, 2)], key=repr)
    monkeypatch.setattr(search, "QUERY_BYTES", 4)
    assert together == sorted(map(tuple, search.rank_documents(docs, items).collect()), key=repr)
    assert search.rank_documents(docs.limit(0), items).collect() == []
    assert search.rank_documents(docs, items.limit(0)).collect() == []
