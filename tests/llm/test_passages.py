"""Removal of repeated passages against brute force.  All texts here are made up for the tests."""

from __future__ import annotations

import random

import pytest

from marketlens.llm import passages
from tests.llm.test_text_operators import ODD, prose, table


def removed_by_brute_force(texts: list[bytes], length: int) -> list[list[tuple[int, int]]]:
    """The spans covered by a string that begins earlier too; ``texts`` are in order."""
    seen, found = set(), []
    for text in texts:
        spans: list[list[int]] = []
        for start in range(len(text) - length + 1):
            string = text[start:start + length]
            if string in seen:
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = start + length
                else:
                    spans.append([start, start + length])
            seen.add(string)
        found.append([tuple(span) for span in spans])
    return found


def crowded_texts() -> list[str | None]:
    """Copies, shifted and overlapping passages, runs of one character, and texts around the least length."""
    rng, shared = random.Random(4), [prose(100 + i, 30) for i in range(4)]
    texts = [*ODD[:-2], "word " * 300, "x" * 5000, "x" * 99, "x" * 100, "x" * 101, "é" * 120, "ab" * 80 + "é" * 60]
    for i in range(60):
        at, passage = rng.randrange(60), rng.choice(shared)
        texts.append(f"{prose(i, rng.randrange(40))} {passage[at:at + rng.randrange(60, 260)]} {prose(200 + i, 5)} "
                     f"{rng.choice(shared)}{passage[:rng.randrange(130)]}")
    return [*texts, texts[20], texts[20], texts[21] + "."]


@pytest.mark.parametrize("partitions", [3, 23])
def test_removed_spans_match_brute_force(spark, partitions):
    texts = crowded_texts()
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", partitions)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        rows = {r["doc_id"]: r for r in passages.remove_repeated_passages(table(spark, texts)).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert len(rows) == len(texts)
    encoded = [(text or "").encode() for text in texts]
    for doc, spans in enumerate(removed_by_brute_force(encoded, 100)):
        row, text = rows[doc], encoded[doc]
        assert [tuple(span) for span in row["removed"]] == spans, doc
        edges = [0, *(edge for span in spans for edge in span), len(text)]
        assert (row["n_bytes"], row["kept"]) == (len(text), b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))


def test_sorting_in_small_groups_changes_nothing(spark, monkeypatch):
    texts = crowded_texts()
    expected = [tuple(r) for r in passages.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]
    monkeypatch.setattr(passages, "SORTED_STRINGS", 50)
    monkeypatch.setattr(passages, "BUFFER_BYTES", 300)
    pieces = [piece for held in passages.buffers_of([(t or "").encode() for t in texts], 100) for piece in held]
    assert max(len(piece) for _, _, piece in pieces) == 399
    strings = {(number, offset + i) for number, offset, piece in pieces for i in range(len(piece) - 99)}
    assert strings == {(number, i) for number, t in enumerate(texts) for i in range(len((t or "").encode()) - 99)}
    assert expected == [tuple(r) for r in passages.remove_repeated_passages(table(spark, texts)).orderBy("doc_id").collect()]


def test_rows_without_id_repeated_rows_and_empty_tables(spark):
    schema = "doc_id long, text string, start int, token string"
    passage = prose(1, 40)
    rows = spark.createDataFrame([(None, passage, 1, ""), (5, passage, 1, ""), (5, passage, 1, ""), (5, "short", 1, ""), (6, None, 1, "")], schema)
    found = sorted((r["doc_id"] or -1, r["n_bytes"], len(r["kept"])) for r in passages.remove_repeated_passages(rows).collect())
    size = len(passage)
    assert found == [(-1, size, size), (5, 5, 5), (5, size, 0), (5, size, 0), (6, 0, 0)]
    assert passages.remove_repeated_passages(rows.where("doc_id < 0")).collect() == []


def test_edited_copies_of_a_passage_leave_few_strings_to_compare_across_buckets(spark):
    """Each of the made-up copies has two words of its own."""
    rng, words, texts = random.Random(7), prose(1, 90).split(), []
    for i in range(400):
        copy = list(words)
        for at in rng.sample(range(len(copy)), 2):
            copy[at] = f"edit{i}at{at}"
        texts.append(" ".join(copy))
    docs = passages.documents_of(table(spark, texts)).selectExpr("doc_id", "hash(text) text_hash", "cast(text as binary) text")
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 60)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        compared = passages.compare_suffixes(passages.find_suffixes(docs, 100)).where("token is not null")
        strings = passages.compare_strings(passages.with_bytes(docs, compared, 100), 100)
        left = strings.where("string is not null").count()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert 0 < left < sum(map(len, texts)) / 15
