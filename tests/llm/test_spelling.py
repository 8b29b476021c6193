"""Spelling variants against brute force.  All words here are made up for the tests."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from marketlens.llm import spelling


def near(a: str, b: str) -> bool:
    a, b = sorted((a, b), key=len)
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def grouped_by_brute_force(places: Counter) -> list[tuple]:
    forms, rows = {}, []
    for word, n in places.items():
        others = [other for other in places if near(word, other)]
        form = min(others, key=lambda other: (-places[other], other), default=None)
        forms[word] = form if form and places[form] >= 2 * n else None, len(others)
    for word, (form, n_near) in forms.items():
        root = word
        while forms[root][0]:
            root = forms[root][0]
        rows.append((word, form, root, places[word], n_near, places[form] if form else None))
    return sorted(rows)


@pytest.mark.parametrize("cell_words, sampled", [(10_000, 60_000), (40, 100)])
def test_groups_match_brute_force(spark, monkeypatch, cell_words, sampled):
    monkeypatch.setattr(spelling, "CELL_WORDS", cell_words)
    monkeypatch.setattr(spelling, "SAMPLED_WORDS", sampled)
    rng = random.Random(2)
    words = ["".join(rng.choice("abcÀé÷") for _ in range(rng.randint(5, 8))) for _ in range(700)]
    # Anagrams can't be told apart by their letters' counts, and a long word has more of a letter than a byte holds.
    words += ["".join(rng.sample("kmnprst", 7)) for _ in range(300)] + ["y" * 300, "y" * 301, "y" * 150 + "z" + "y" * 150, "b" * 100_000]
    places = Counter({word: rng.choice((3, 4, 9, 20, 50)) for word in words})
    places["b" * 100_000] = 3
    texts = [" ".join(f"{word.upper() if word.isascii() else word}1{word}-" for word, n in places.items() if n // 2 > i) for i in range(25)]
    texts += [" ".join(word for word, n in places.items() if n % 2), None, "", "abcd abcd abcd", "rareword"]
    docs = spark.createDataFrame([(None if i % 2 else 1, text, i, "") for i, text in enumerate(texts)], "doc_id long, text string, n int, word string")
    assert sorted(map(tuple, spelling.group_spellings(docs).collect())) == grouped_by_brute_force(places)


def test_no_words(spark):
    assert spelling.group_spellings(spark.createDataFrame([(1, None)], "doc_id long, text string")).collect() == []
    assert spelling.group_spellings(spark.createDataFrame([(1, "lonely " * 3)], "doc_id long, text string")).collect() == [("lonely", None, "lonely", 3, 0, None)]
