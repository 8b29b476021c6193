"""Group spelling variants: words that differ by one inserted, deleted or replaced letter.

A word is a point: how often it holds each letter.  One edit moves it by one
letter more, one letter less, or both, so near words lie in a small box around
it.  Splits of a k-d tree, learned from a sample of the words, deal the space
into cells; a word lies in one cell and visits all that its box meets.  In each
cell, words of one length form a k-d tree of their own.  The visitors of the same
length and those one letter shorter search it, and the order of the letters
decides.  Which words were sampled has no influence on the result.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlens.llm.text import documents_of, store

# Words are runs of ASCII letters and those from À to ÿ.
LETTERS = np.array([*range(ord("a"), ord("z") + 1), *range(0xC0, 0x100)])

# Words that a cell should hold, those from which the splits are learned, and those in a leaf of a cell's tree.
CELL_WORDS, SAMPLED_WORDS, LEAF_WORDS = 10_000, 60_000, 16
# Different words that a task counts before it passes them on.
COUNTED_WORDS = 300_000
# Letters compared at once.
COMPARED = 4_000_000


def lowered(text: bytes) -> str:
    """A UTF-8 text with A to Z as a to z; other letters keep their case."""
    return text.lower().decode()


def count_words(docs: DataFrame, least_letters: int, least_places: int) -> DataFrame:
    """``word, n`` of all words with so many letters and places in all texts; A to Z count as a to z."""
    find = re.compile(f"[a-zÀ-ÿ]{{{least_letters},}}").findall

    def count(batches):
        held: Counter = Counter()
        rows = lambda: pa.RecordBatch.from_arrays([pa.array(held.keys(), pa.string()), pa.array(held.values(), pa.int64())], names=["word", "n"])
        for batch in batches:
            for text in batch["text"]:
                held.update(find(lowered(text.as_py())))
                if len(held) > COUNTED_WORDS:
                    yield rows()
                    held.clear()
        yield rows()

    texts = documents_of(docs).select(F.col("text").cast("binary").alias("text"))
    return texts.mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_places)


def letters_of(words: np.ndarray, length: int) -> np.ndarray:
    """The letters of ``words``, all of one length, as a row of their places in ``LETTERS`` each."""
    return np.searchsorted(LETTERS, words.astype(f"U{length}").view(np.uint32)).astype(np.uint8).reshape(len(words), length)


def letter_counts(words: np.ndarray) -> np.ndarray:
    """How often each word holds each of ``LETTERS``."""
    counts = np.zeros((len(words), len(LETTERS)), np.int32)
    lengths = np.array([len(word) for word in words])
    for length in np.unique(lengths):
        at = np.flatnonzero(lengths == length)
        np.add.at(counts, (np.repeat(at, length), letters_of(words[at], length).ravel()), 1)
    return counts


def split_points(points: np.ndarray, rows: np.ndarray, size: float, leaves: list[np.ndarray]):
    """A k-d tree over ``rows`` of ``points``: a leaf's number, or ``letter, most, below, above``.

    ``below`` holds the points with at most ``most`` of the letter.  Leaves have
    up to ``size`` rows, more if these are equal, and are added to ``leaves``.
    """
    if len(rows) > size:
        held = points[rows]
        for letter in np.argsort(-held.var(axis=0), kind="stable"):
            values = held[:, letter]
            if values.min() == values.max():
                break
            most = min(int(np.median(values)), int(values.max()) - 1)
            return (int(letter), most, split_points(points, rows[values <= most], size, leaves),
                    split_points(points, rows[values > most], size, leaves))
    leaves.append(rows)
    return len(leaves) - 1


def leaves_near(tree, points: np.ndarray, more: int, less: int) -> Iterator[tuple[int, np.ndarray]]:
    """Each leaf with the rows of ``points`` from which up to ``more`` letters more and ``less`` letters less lead to it."""
    unbounded = np.iinfo(np.int32).max

    def descend(node, rows, gained, dropped, bounds):
        if not len(rows):
            return
        if isinstance(node, int):
            yield node, rows
            return
        letter, most, below, above = node
        value = points[rows, letter]
        least_before, most_before = bounds.get(letter, (0, unbounded))
        # How far a point lies outside the box of a node, letter by letter.
        now = dropped + np.maximum(value - most, 0) - np.maximum(value - most_before, 0)
        near = now <= less
        yield from descend(below, rows[near], gained[near], now[near], bounds | {letter: (least_before, most)})
        now = gained + np.maximum(most + 1 - value, 0) - np.maximum(least_before - value, 0)
        near = now <= more
        yield from descend(above, rows[near], now[near], dropped[near], bounds | {letter: (most + 1, most_before)})

    none = np.zeros(len(points), np.int32)
    yield from descend(tree, np.arange(len(points)), none, none, {})


def one_edit_apart(some: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Whether letters, in the last axis, differ by one replaced letter, or by one that only ``others`` have."""
    length = some.shape[-1]
    if length == others.shape[-1]:
        return np.count_nonzero(some == others, axis=-1) == length - 1
    same_before = np.logical_and.accumulate(some == others[..., :-1], axis=-1)
    same_after = np.logical_and.accumulate((some == others[..., 1:])[..., ::-1], axis=-1)
    return np.count_nonzero(same_before, axis=-1) + np.count_nonzero(same_after, axis=-1) >= length


def near_pairs(visitors: np.ndarray, held: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Rows of ``visitors``, all of one length, and of ``held``, as long or one letter longer, that are one edit apart."""
    length, longer = len(visitors[0]), len(held[0])
    some, others = letters_of(visitors, length), letters_of(held, longer)
    leaves: list[np.ndarray] = []
    tree = split_points(letter_counts(held), np.arange(len(held)), LEAF_WORDS, leaves)
    for leaf, rows in leaves_near(tree, letter_counts(visitors), more=1, less=int(length == longer)):
        members = leaves[leaf]
        for part in np.array_split(rows, len(rows) * len(members) * longer // COMPARED + 1):
            a, b = np.nonzero(one_edit_apart(some[part][:, None], others[members]))
            yield part[a], members[b]


def nearest_in_cell(rows: pd.DataFrame) -> pd.DataFrame:
    """``word, n_near, less_n, form`` from the words held by a cell and its visitors, as far as this cell shows."""
    rows = rows.sort_values("word", ignore_index=True)
    words, lengths = rows["word"].to_numpy(object), rows["word"].str.len().to_numpy()
    own, pairs = np.flatnonzero(rows["held"]), []
    for length in np.unique(lengths) if len(own) else []:
        visitors = np.flatnonzero(~rows["held"] & (lengths == length))
        for a, b in near_pairs(words[visitors], words[own]) if len(visitors) else []:
            pairs.append((visitors[a], own[b]))
            # Words as long as each other visit each other's cells; longer ones don't visit shorter ones.
            if length < lengths[own[0]]:
                pairs.append((own[b], visitors[a]))
    word, near = (np.concatenate([p[side] for p in pairs] or [np.zeros(0, int)]) for side in (0, 1))
    # Rows are in the order of their words, which decides between near words of equal n.
    n = rows["n"].to_numpy()
    order = np.lexsort((near, -n[near], word))
    word, near = word[order], near[order]
    first = np.flatnonzero(np.diff(word, prepend=-1))
    return pd.DataFrame({"word": words[word[first]], "n_near": np.diff(first, append=len(word)),
                         "less_n": -n[near[first]], "form": words[near[first]]})


def split_lengths(words: np.ndarray, size: float) -> dict:
    """The splits of the words of each length into cells of about ``size``."""
    lengths = np.array([len(word) for word in words])
    return {int(length): split_points(letter_counts(held := words[lengths == length]), np.arange(len(held)), size, [])
            for length in np.unique(lengths)}


def cells_of(words: np.ndarray, splits: dict) -> Iterator[tuple[int, int, bool, np.ndarray]]:
    """``length, cell, held`` and the rows of ``words`` for each cell: those that it holds, and those that visit it."""
    lengths = np.array([len(word) for word in words])
    for length in map(int, np.unique(lengths)):
        rows = np.flatnonzero(lengths == length)
        points = letter_counts(words[rows])
        for other, held, more, less in ((length, True, 0, 0), (length, False, 1, 1), (length + 1, False, 1, 0)):
            # Words of a length that the sample lacks share one cell.
            for cell, near in leaves_near(splits.get(other, 0), points, more, less):
                yield other, cell, held, rows[near]


def nearest_words(counted: DataFrame) -> DataFrame:
    """``word, n_near, form, form_n``: how many words are near, and the most frequent of them; for words with any.

    ``counted`` has ``word, n``, each word once.
    """
    every = max(1, counted.count() // SAMPLED_WORDS)
    sampled = counted.where(F.pmod(F.xxhash64("word"), F.lit(every)) == 0).select("word").collect()
    # A cell's share of the sample, or a few words if there are more cells than the sample can tell apart.
    splits = split_lengths(np.array([r["word"] for r in sampled], object), max(20.0, CELL_WORDS / every))

    def deal(batches):
        for batch in batches:
            for length, cell, held, rows in cells_of(batch["word"].to_numpy(zero_copy_only=False), splits):
                taken = batch.take(pa.array(rows))
                same = [pa.array(np.full(len(rows), value)) for value in (np.int32(length), np.int32(cell), held)]
                yield pa.RecordBatch.from_arrays([*same, *taken.columns], names=["length", "cell", "held", "word", "n"])

    dealt = store(counted.select("word", "n").mapInArrow(deal, "length int, cell int, held boolean, word string, n long"))
    # Cells with too many words are compared in blocks: each part of the held words with each part of the visitors.
    parts = dealt.where("held").groupBy("length", "cell").agg(F.ceil(F.count("*") / (2 * CELL_WORDS)).cast("int").alias("parts"))
    part, each = F.pmod(F.xxhash64("word"), F.col("parts")).cast("int"), F.sequence(F.lit(0), F.col("parts") - 1)
    blocks = dealt.join(F.broadcast(parts), ["length", "cell"]).select(*dealt.columns, part.alias("part"), F.explode(each).alias("other"))
    held_part, visiting_part = F.when(F.col("held"), F.col("part")).otherwise(F.col("other")), F.when(F.col("held"), F.col("other")).otherwise(F.col("part"))
    found = (blocks.groupBy("length", "cell", held_part.alias("held_part"), visiting_part.alias("visiting_part"))
             .applyInPandas(nearest_in_cell, "word string, n_near long, less_n long, form string"))
    return (found.groupBy("word").agg(F.sum("n_near").alias("n_near"), F.min(F.struct("less_n", "form")).alias("nearest"))
            .select("word", "n_near", "nearest.form", (-F.col("nearest.less_n")).alias("form_n")))


def follow_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` from ``word, form``: where a chain of forms ends.  Each round doubles how far a word sees."""
    pointers = store(forms.select("word", F.col("form").alias("root")))
    while True:
        further = pointers.select(F.col("word").alias("root"), F.col("root").alias("beyond"))
        joined = store(pointers.join(further, "root", "left").select("word", F.coalesce("beyond", "root").alias("root"), F.col("beyond").isNotNull().alias("moved")))
        pointers = joined.select("word", "root")
        if joined.where("moved").isEmpty():
            return pointers


def group_spellings(docs: DataFrame, least_letters: int = 5, least_places: int = 3, least_ratio: int = 2) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` of all words with enough letters and places.

    ``n_near`` words are one edit away.  ``form`` is the most frequent of them,
    the first in code-point order of equals, if it is at least ``least_ratio``
    times as frequent as the word; ``root`` is where following forms ends, the
    word itself without a form.  NULL texts have no words; rows that repeat
    count again, and ids play no part.
    """
    counted = store(count_words(docs, least_letters, least_places))
    has_form = F.col("form_n") >= least_ratio * F.col("n")
    near = store(counted.join(nearest_words(counted), "word", "left").select(
        "word", F.when(has_form, F.col("form")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(has_form, F.col("form_n")).alias("form_n")))
    roots = follow_forms(near.where("form is not null"))
    return near.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
