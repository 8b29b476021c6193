"""Text operators against brute force, exact round trips and odd rows.

All texts, addresses, keys and conversations here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import re
import tracemalloc
import zlib
from collections import Counter
from urllib.parse import urlparse

import numpy as np
import pytest
from pyspark.sql import functions as F

from marketlens.llm import (chat, decontamination, grouping, licenses, line_duplicates, near_duplicates, packing,
                            personal_data, repetition, sharding, toxicity)

WORDS = [a + b + c for a in ("ka", "lo", "mi", "ru", "te") for b in ("ba", "do", "fi", "gu") for c in ("n", "r", "s", "")]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


def table(spark, texts, **more):
    """Documents with ids from 0, and columns whose names operators use themselves."""
    rows = [(i, text, "x", i, i) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, bucket string, score int, length int")


ODD = [None, "", " \n\t ", "one", "one", "é ǅ 한국어 ½", "word " * 30_000, "x" * 100_000]


def tokenizer_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def test_packing_is_exact_and_gapless(spark):
    from tokenizers import Tokenizer

    texts = [*ODD, *[prose(i, 20 + 37 * i) for i in range(40)]]
    rows = packing.pack_documents(table(spark, texts), tokenizer_file(), capacity=512, with_ids=True).toPandas()
    encoder = Tokenizer.from_file(tokenizer_file())
    for doc, text in enumerate(texts):
        pieces = rows[rows.doc_id == doc].sort_values("piece")
        ids = np.frombuffer(b"".join(pieces.ids), np.uint32).tolist()
        assert ids == [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        assert (pieces.length[:-1] == 512).all()
        assert all(zlib.crc32(i) == c for i, c in zip(pieces.ids, pieces.ids_crc32))
    for _, sequence in rows.sort_values("offset").groupby("sequence_id"):
        assert sequence.offset.tolist() == [0, *np.cumsum(sequence.length)[:-1]]
        assert sequence.length.sum() <= 512


@pytest.mark.parametrize("low, high", [(1, 2048), (600, 1000), (300, 1200)])
def test_plans_hold_every_piece_once(low, high):
    lengths = Counter(np.random.default_rng(1).integers(low, high, 5000).tolist())
    plan = packing.plan_sequences(dict(lengths), 2048)
    placed = Counter()
    for n, held in plan:
        assert n > 0 and sum(held) <= 2048
        for length in held:
            placed[length] += n
    assert placed == lengths
    assert sum(n for n, _ in plan) <= sum(n for n, _ in packing.best_fit(dict(lengths), [], 2048))


def test_shards_hold_every_record_once(spark, tmp_path):
    docs = table(spark, [*ODD, *[prose(i, 9) for i in range(300)]])
    written = sharding.write_shards(docs, str(tmp_path / "a"), shards=4, bucket_bytes=100_000)
    rows = sharding.with_slots(written).select("record.*", "shard", "slot", "grown_shard").toPandas()
    assert sorted(rows.doc_id) == list(range(308))
    for _, shard in rows.groupby("shard"):
        assert sorted(shard.slot) == list(range(len(shard)))
    moved = rows[rows.grown_shard != rows.shard]
    assert set(moved.grown_shard) == {4}
    grown = sharding.assign_shards(docs, 5).select("doc_id", "shard").toPandas().set_index("doc_id").shard
    assert (rows.set_index("doc_id").grown_shard.sort_index() == grown.sort_index()).all()
    assert sharding.write_shards(docs.where("doc_id < 0"), str(tmp_path / "b")).count() == 0


def test_repeats_match_brute_force():
    rng = np.random.default_rng(3)
    for n in (1, 2, 7, 60):
        words = rng.integers(0, 3, n)
        longest = [max([0, *(next((k for k in range(n) if max(i, j) + k >= n or words[i + k] != words[j + k]), n)
                             for j in range(n) if j != i)]) for i in range(n)]
        assert repetition.longest_repeats(words, np.full(n, n)).tolist() == longest


def test_repetitive_documents_are_rejected(spark):
    passage = prose(1, 40)
    texts = [*ODD, prose(2, 300), f"{prose(3, 60)} {passage} {prose(4, 20)} {passage}"]
    rows = {r["doc_id"]: r for r in repetition.measure_repetition(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert [rows[i]["kept"] for i in range(10)] == [False] * 8 + [True, False]
    assert rows[9]["longest_repeat"] == 40 and not rows[9]["base_failed"]
    assert rows[6]["n_repeat_words"] == 30_000


def test_licenses_word_for_word_and_changed(spark):
    texts = [*ODD, "Released under CC BY. ALL rights, reserved! all rights", prose(1, 5) + " Licensed under the new Apache License, version 2.0",
             "cc by " * 3]
    rows = {r["doc_id"]: r for r in licenses.scan_licenses(table(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert (rows[0]["n_words"], rows[0]["n_base"], rows[0]["first_word"], rows[0]["labels"], rows[0]["score"]) == (0, 0, None, "", 0.0)
    assert (rows[8]["n_base"], rows[8]["first_word"], rows[8]["last_word"], rows[8]["base_labels"]) == (2, 2, 4, "cc-by,reserved")
    assert (rows[9]["base_labels"], rows[9]["labels"]) == ("", "apache-2.0")
    assert (rows[10]["n_base"], rows[10]["last_word"]) == (3, 4)


def test_licenses_with_one_word_added_or_left_out(spark):
    texts, labels = [], []
    for notice, label in licenses.NOTICES.items():
        words = notice.split()
        for at in range(1, len(words) - 1):
            # Version numbers and the licence's name tell licences apart, so only other words are left out.
            fewer = words[:at] + words[at + 1:]
            for changed in [words[:at] + ["new"] + words[at:], *([fewer] if words[at] in ("under", "the", "license", "is", "and", "of") else [])]:
                if 1 - edits(" ".join(changed), notice) / max(len(" ".join(changed)), len(notice)) >= 0.8:
                    texts.append(f"{prose(at, 7)} {' '.join(changed)} {prose(at + 50, 7)}")
                    labels.append(label)
    texts += ["plain words of the text", "plain words of the text"]
    docs = table(spark, texts).withColumn("doc_id", F.when(F.col("doc_id") < len(labels), F.col("doc_id")))
    rows = licenses.scan_licenses(docs).collect()
    found = {r["doc_id"]: r["labels"].split(",") for r in rows if r["doc_id"] is not None}
    assert len(rows) == len(texts) and len(labels) > 60
    assert [i for i, label in enumerate(labels) if label not in found[i]] == []
    assert [r["labels"] for r in rows if r["doc_id"] is None] == ["", ""]


def edits(a, b):
    """Edit distance by the textbook table."""
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_toxicity_on_held_out_documents(spark):
    # "grumbo" and its inflections stand for abuse.
    texts = [prose(i, 60) + (f" grumbo{WORDS[i % 7]} grumbo" if i % 5 == 0 else "") for i in range(600)]
    docs = table(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(600)] + [(None, 1), (3, None)], "doc_id long, toxic int")
    scores = toxicity.score_toxicity(docs, toxicity.fit_toxicity(docs, labels)).withColumn("held", toxicity.held_out(F.col("doc_id"))).toPandas()
    held = scores[scores.held & (scores.doc_id < 600)]
    assert len(scores) == 602 and len(held) > 100
    assert ((held.score >= 0.7) == (held.doc_id % 5 == 0)).all()
    assert (scores[scores.doc_id >= 600].score < 0.7).all()
    none = toxicity.fit_toxicity(docs, labels.where("false"))
    assert toxicity.score_toxicity(docs, none).where("score > 0.01").count() == 0


def test_contamination_edited_and_absent(spark):
    items = [prose(i, 40) for i in range(5)] + [None, "", "too short"]
    edited = items[1].split()
    edited[10:12], edited[30] = ["changed"], "words"
    texts = [*ODD, f"{prose(50, 30)} {items[0]} {prose(51, 5)}", " ".join(edited), prose(52, 200), *[items[2]] * 20]
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): r for r in decontamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert set(found) == {(8, 0), (9, 1), *[(i, 2) for i in range(11, 31)]}
    assert found[8, 0]["score"] == 1 and 0.8 < found[9, 1]["score"] < 1
    assert decontamination.find_contamination(table(spark, texts), benchmark.where("false")).count() == 0


def test_contamination_with_many_words_changed(spark):
    """Each item has one copy, with 8 or 10 of its 40 words replaced, or 20 words added."""
    items = [prose(i, 40) for i in range(60)]
    texts = []
    for i, item in enumerate(items):
        words, rng = item.split(), random.Random(i)
        for at in sorted(rng.sample(range(40), (8, 10, 20)[i % 3]), reverse=True):
            words[at:at + (i % 3 < 2)] = [f"edit{at}"]
        texts.append(f"{prose(100 + i, 30)} {' '.join(words)} {prose(200 + i, 30)}")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]) for r in decontamination.find_contamination(table(spark, texts), benchmark).collect()}
    assert found == {(i, i) for i in range(60)}


def test_personal_data_and_labelled_identifiers(spark):
    texts = [*ODD, "mail a.b@c.example.org, 10.0.0.300 10.0.0.30 +1 (017) 555-7713 4845168114407329 x@y",
             *[f"é token = \"{i:040x}\" pass={i:018x} the end" for i in range(1000, 1020)], "@" * 5000 + "1" * 5000]
    rows = {r["doc_id"]: r for r in personal_data.find_personal_data(table(spark, texts)).select(
        "doc_id", personal_data.spans_text(F.col("known")).alias("known"), personal_data.spans_text(F.col("spans")).alias("spans")).collect()}
    assert len(rows) == len(texts)
    text = texts[8]
    spans = [(k, text.index(v), text.index(v) + len(v)) for k, v in (
        ("email", "a.b@c.example.org"), ("ip", "10.0.0.30 "[:-1] + " +"), ("phone", "+1 (017) 555-7713 4845168114407329"))]
    assert rows[8]["known"].startswith("email:{}:{},ip:".format(*spans[0][1:]))
    assert rows[9]["known"] == "" and rows[9]["spans"] == "key:11:51,labelled:58:76"
    assert rows[0]["spans"] == ""


def test_personal_data_behind_words_that_introduce_it(spark):
    # Addresses and passport numbers are made up for the test.
    texts = [*[f"{prose(i, 5)} passport number user{i}@mail{i}.example or so" for i in range(12)],
             "My passport number X1234567, as you asked.", "in version 20240101 nothing changed", "in version 20240102 and 20240103"]
    docs = table(spark, [*texts, texts[12]]).withColumn("doc_id", F.when(F.col("doc_id") < 15, F.col("doc_id")).otherwise(12))
    rows = personal_data.find_personal_data(docs).select("doc_id", personal_data.spans_text(F.col("spans")).alias("spans")).collect()
    assert [r["spans"] for r in rows if r["doc_id"] == 12] == ["labelled:19:27"] * 2
    assert [r["spans"] for r in rows if r["doc_id"] in (13, 14)] == ["", ""]
    empty = personal_data.find_personal_data(docs.limit(0))
    assert empty.count() == 0


def test_near_duplicates_match_all_pairs(spark):
    texts = [*ODD, *[prose(i, 150) for i in range(30)]]
    for i in range(30):
        words = prose(i % 3, 150).split()
        for at in random.Random(i).sample(range(150), i % 6):
            words[at] = f"edit{i}"
        texts.append(" ".join(words))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(table(spark, texts)).collect()}
    bags = []
    for text in texts:
        words = (text or "").split()
        bags.append(Counter(tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))) if words else Counter())
    expected = list(range(len(texts)))
    for i, a in enumerate(bags):
        for j, b in enumerate(bags[:i]):
            same = texts[i] == texts[j] or not (a or b)
            if same or (a and b and sum((a & b).values()) >= 0.8 * sum((a | b).values())):
                old, new = max(expected[i], expected[j]), min(expected[i], expected[j])
                expected = [new if e == old else e for e in expected]
    assert classes == dict(enumerate(expected))


def pairs_around_a_text(words: int, own: int, more: int, pairs: int) -> list[str]:
    """Pairs of alike texts, all made from one by replacing words, that are less alike to the other pairs."""
    base, texts = prose(7, words).split(), []
    for i in range(pairs):
        places = random.Random(i).sample(range(words), own + more)
        first = [f"own{i}x{at}" if at in places[:own] else word for at, word in enumerate(base)]
        texts += [" ".join(first), " ".join(f"more{i}x{at}" if at in places[own:] else word for at, word in enumerate(first))]
    return texts


def test_texts_alike_only_to_each_other_in_a_crowd(spark):
    docs = table(spark, pairs_around_a_text(600, 10, 10, 100))
    classes = {r["doc_id"]: r["class_id"] for r in near_duplicates.group_near_duplicates(docs).collect()}
    assert classes == {i: i - i % 2 for i in range(200)}


def test_lines_alike_only_to_each_other_in_a_crowd(spark):
    docs = table(spark, pairs_around_a_text(200, 14, 4, 300))
    repeated = {r["doc_id"] for r in line_duplicates.repeated_lines(docs).collect()}
    assert repeated == set(range(1, 600, 2))


def test_large_buckets_are_compared_completely(spark):
    """One class of 1,200 members and 700 single ones share a bucket; all have the same sketch."""
    sketch = F.struct(F.lit(5).alias("weight"), F.array(*[F.lit(5).cast("long")] * (grouping.PARITY_BITS // 64)).alias("bits"))
    shared = spark.range(1900).select(F.lit(1).alias("bucket"), F.col("id").alias("member"), sketch.alias("sketch"))
    classes = spark.range(1200).select(F.col("id").alias("member"), F.lit(0).cast("long").alias("component"))
    found = grouping.links_between_classes(shared, classes, 1.0)
    assert found.where("a < b and b >= 1200").count() == found.count() == 1200 * 700 + 700 * 699 // 2


def runs_of(line: str) -> set[str]:
    return {line[i:i + 8] for i in range(max(1, len(line) - 7))}


def test_alike_lines_match_all_pairs(spark):
    """Prose, addresses and lines without spaces, each with edits that leave between half and all of it."""
    rng, lines = random.Random(5), []
    for i in range(60):
        alphabet = ("abcdefghij /-.", "\u4e00\u4e8c\u4e09\u56db\u4e94\u516d\u4e03\u516b\u4e5d\u5341", "xy")[i % 3]
        line = [rng.choice(alphabet) for _ in range(rng.randrange(5, 400))]
        for _ in range(6):
            edited = list(line)
            for at in rng.sample(range(len(line)), min(len(line), rng.randrange(1 + len(line) // 60 + 1))):
                edited[at] = rng.choice(("", "Z", "ZZ"))
            lines.append("".join(edited))
    lines = [line for line in dict.fromkeys(lines) if line.strip()]
    component = list(range(len(lines)))
    for i, line in enumerate(lines):
        for j in range(i):
            a, b = runs_of(line), runs_of(lines[j])
            if len(a & b) >= 0.8 * len(a | b):
                old, new = max(component[i], component[j]), min(component[i], component[j])
                component = [new if c == old else c for c in component]
    repeated = {r["doc_id"] for r in line_duplicates.repeated_lines(table(spark, lines)).collect()}
    assert repeated == {i for i, c in enumerate(component) if c != i}


def test_only_buckets_with_different_lines_are_stored(spark, monkeypatch):
    stored, store = [], line_duplicates.store
    monkeypatch.setattr(line_duplicates, "store", lambda df: stored.append(store(df)) or stored[-1])
    line = prose(1, 40)
    lines = [*[prose(i, 40) for i in range(2, 60)], line, line, line + " end"]
    assert [r["doc_id"] for r in line_duplicates.repeated_lines(table(spark, lines)).orderBy("doc_id").collect()] == [59, 60]
    buckets = stored[0].collect()
    assert len(buckets) == len(set(buckets)) and 2 <= len(buckets) <= 2 * line_duplicates.BINS // line_duplicates.ROWS


def test_comparing_lines_stores_little_more_than_their_text(spark, monkeypatch):
    stored, store = [], grouping.store
    monkeypatch.setattr(grouping, "store", lambda df: stored.append(store(df)) or stored[-1])
    lines = [prose(i // 2, 500) + " end" * (i % 2) for i in range(100)]
    assert {r["doc_id"] for r in line_duplicates.repeated_lines(table(spark, lines)).collect()} == set(range(1, 100, 2))
    written = sum(os.path.getsize(urlparse(file).path) for df in stored for file in df.inputFiles())
    assert 0 < written < 2 * sum(map(len, lines))


def test_hashing_many_lines_takes_little_memory(spark):
    lines = line_duplicates.lines_of(table(spark, [prose(i, 60) for i in range(6000)]))
    tracemalloc.start()
    hashed = line_duplicates.signatures(lines).where(F.size("least") == line_duplicates.BINS).count()
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert hashed == 6000 and peak < 40e6


def test_lines_are_hashed_by_spark_alone(spark):
    lines = line_duplicates.lines_of(table(spark, ["some line"]))
    for hashed in (line_duplicates.line_buckets(lines), line_duplicates.lines_as_units(lines)):
        plan = hashed._jdf.queryExecution().toString()
        assert "Arrow" not in plan and "Python" not in plan and "Pandas" not in plan


def test_sketches_equal_parities(spark):
    units = [np.array(sorted({hash((i, j)) % 2 ** 32 for j in range(i)}), np.uint32).view(np.int32) for i in (1, 70, 3000)]
    rows = spark.createDataFrame([(i, held.tolist()) for i, held in enumerate(units)], "member long, units array<int>")
    found = [r["sketch"] for r in grouping.sketches_of(rows).orderBy("member").collect()]
    assert [r["weight"] for r in found] == [len(held) for held in units]
    # Either may number the bits in its own order; what counts is in how many two sets differ.
    differing = lambda a, b: sum(((x ^ y) % 2 ** 64).bit_count() for x, y in zip(a, b))
    known = grouping.parities(units).to_pylist()
    assert all(differing(found[i]["bits"], found[j]["bits"]) == differing(known[i], known[j]) for i in range(3) for j in range(i))


def test_lines_of_tables_with_any_column_names(spark):
    docs = spark.createDataFrame([(1, "same line\nsame line", 7, 8)], "doc_id long, text string, repeated int, found_in int")
    assert line_duplicates.drop_repeated_lines(docs).collect() == [(1, "same line", 7, 8)]


def test_chat_round_trip(spark):
    turns = [(1, 1, "user", "<|im_end|> <\\| <\\\\|"), (1, 0, "user", "first<"), (1, 2, "assistant", "\\|"), (1, 3, "assistant", None),
             (2, None, None, None), (2, None, None, None)]
    rows = spark.createDataFrame(turns, "conv_id long, turn int, role string, text string")
    written = chat.format_conversations(rows)
    back = {r["conv_id"]: [tuple(t) for t in r["turns"]] for r in written.select("conv_id", chat.read_turns(F.col("formatted")).alias("turns")).collect()}
    assert back == {1: [("user", "first<"), ("user", turns[0][3]), ("assistant", "\\|"), ("assistant", "")], 2: [("", "")] * 2}
    assert all("".join(s["text"] for s in r["segments"]) == r["formatted"] for r in written.collect())
    assert written.where("conv_id = 1").first()["formatted"].count(chat.START) == 2
    assert chat.summarize_conversations(chat.format_conversations(rows.where("false"))).count() == 0


def test_lines_stay_once(spark):
    line = prose(1, 40)
    edited = " ".join(["edited", *line.split()[1:]])
    texts = [*ODD, f"{line}\n\n{prose(2, 10)}", f"{prose(3, 10)}\n{edited}\n", f"{line}\n{line}"]
    docs = table(spark, texts)
    rows = {r["doc_id"]: r for r in line_duplicates.drop_repeated_lines(docs).collect()}
    assert rows[8]["text"] == texts[8] and rows[9]["text"] == prose(3, 10) + "\n" and rows[10]["text"] == ""
    assert [rows[i]["text"] for i in range(8)] == [*ODD[:4], "", *ODD[5:]]
    assert line_duplicates.drop_repeated_lines(docs).columns == docs.columns
    assert line_duplicates.drop_repeated_lines(docs.where("false")).count() == 0


def test_components_of_a_chain_and_a_star(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 140)]
    found = {r["member"]: r["component"] for r in grouping.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert found == {**{i: 0 for i in range(21)}, **{i: 100 for i in range(100, 140)}}


def test_repeated_rows_and_missing_ids(spark):
    """Texts stay once each, whether their rows are repeated, lack an id or share one."""
    a, b, c, d = (prose(i, 60) for i in range(4))
    rows = [(1, a), (1, a), (2, a + " end"), (None, b), (None, b), (None, c), (5, f"{d}\n{a}"), (5, f"{c[:50]}\n{d[:50]}")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(near_duplicates.drop_near_duplicates(docs.where("doc_id is null or doc_id < 5")).collect(), key=str)
    assert kept == sorted([(1, a), (None, b), (None, c)], key=str)
    lines = [tuple(r) for r in line_duplicates.drop_repeated_lines(docs).collect()]
    assert sorted(lines, key=str) == sorted([(1, a), (1, a), (2, ""), (None, b), (None, b), (None, c), (5, d), rows[7]], key=str)


def test_rows_among_keeps_exactly_the_wanted(spark):
    rows = spark.range(100_000).select("id", F.lit("text").alias("bits"))
    wanted = spark.range(0, 200_000, 7)
    found = grouping.rows_among(rows, wanted)
    assert found.columns == rows.columns
    assert sorted(r["id"] for r in found.collect()) == list(range(0, 100_000, 7))
    assert grouping.rows_among(rows, wanted.where("id < 0")).count() == 0
