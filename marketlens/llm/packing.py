"""Pack tokenized documents into as few fixed-length training sequences as possible.

Lengths are whole numbers up to the sequence length, so how many pieces have
each length is a table of at most ``capacity`` rows, however large the corpus
is.  The plan is made on that table alone, by linear grouping:

1. large lengths are sorted and split into groups of equal cardinality, and
   each is rounded up to the largest of its group, which leaves few sizes;
2. a linear program over configurations (sets of these sizes that fit into one
   sequence) finds how often each configuration is used;
3. the rounded sizes are substituted by the actual lengths of their group;
4. the few large pieces left by rounding the program's solution down, then all
   small pieces, go where they fit best.

Spark then numbers the pieces of each length and looks up the place of the
n-th piece of that length.
"""

from __future__ import annotations

import unicodedata
import zlib
from array import array
from bisect import bisect_left, insort
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import bucket_of, documents_of, shuffle_partitions
from marketlens.session import materialize

END_OF_DOCUMENT = 0
# Entries that a worker keeps of words already tokenized; about 100 MB.
CACHED_WORDS = 300_000
# Python splits words at these, the tokenizer does not.
SEPARATORS = "\x1c\x1d\x1e\x1f"
PUNCTUATION = "".join(c for c in map(chr, range(33, 127)) if not c.isalnum())


class WordTokens(dict):
    """Token ids of white-space separated words, as little-endian 32-bit values.

    For tokenizers that lower-case, drop white space and split letters from
    other characters before byte-level merges: there a text's tokens are the
    tokens of its words, and a word's are those of its letters, then of the
    punctuation behind them.  Most running words are then found here.
    """

    def __init__(self, path: str):
        from tokenizers import Tokenizer

        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.parts: dict[str, bytes] = {}
        # Byte-level merges work on printable stand-ins: a printable byte stands for itself, the others
        # follow from 256 on.
        printable = {*range(33, 127), *range(161, 173), *range(174, 256)}
        others = [b for b in range(256) if b not in printable]
        self.stand_ins = {b: 256 + i for i, b in enumerate(others)}

    def whole(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def letters(self, word: str) -> bytes:
        word = unicodedata.normalize("NFC", word)
        if not word.isascii():
            word = word.encode().decode("latin-1").translate(self.stand_ins)
        return array("I", [t.id for t in self.tokenizer.model.tokenize(word)]).tobytes()

    def part(self, text: str, make) -> bytes:
        ids = self.parts.get(text)
        if ids is None:
            if len(self.parts) >= CACHED_WORDS:
                self.parts.clear()
            ids = self.parts[text] = make(text)
        return ids

    def __missing__(self, word: str) -> bytes:
        if len(word) > 100:
            return self.whole(word)
        stem = word.rstrip(PUNCTUATION)
        lowered = stem.lower()
        if lowered.isalpha() and "Σ" not in stem:
            ids = self.part(lowered, self.letters)
            if len(stem) < len(word):
                ids += self.part(word[len(stem):], self.whole)
        else:
            ids = self.whole(word)
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if any(c in text for c in SEPARATORS):
            return self.whole(text)
        return b"".join(map(self.__getitem__, text.split()))


@lru_cache(maxsize=1)
def word_tokens(path: str) -> WordTokens:
    return WordTokens(path)


def token_pieces(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize each document, close it with id 0 and cut it every ``capacity`` ids.

    Returns per piece ``doc_id, piece, start, length, ids_crc32`` and, with
    ``with_ids``, the ids as little-endian unsigned 32-bit values.  An empty or
    NULL text is one piece of length 1.  The tokenizer file must be readable
    at the same path on every executor.
    """
    source = documents_of(docs)
    schema = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType),
                           T.StructField("piece", T.IntegerType()), T.StructField("start", T.LongType()),
                           T.StructField("length", T.LongType()), T.StructField("ids_crc32", T.LongType())]
                          + [T.StructField("ids", T.BinaryType())] * with_ids)

    def cut(batches):
        words = word_tokens(tokenizer_path)
        closing = array("I", [END_OF_DOCUMENT]).tobytes()
        for batch in batches:
            rows, piece, start, length, crc, ids = [], [], [], [], [], []
            for row, text in enumerate(batch.column("text")):
                tokens = words.encode(text.as_py()) + closing
                for n, at in enumerate(range(0, len(tokens), 4 * capacity)):
                    part = tokens[at:at + 4 * capacity]
                    rows.append(row)
                    piece.append(n)
                    start.append(at // 4)
                    length.append(len(part) // 4)
                    crc.append(zlib.crc32(part))
                    if with_ids:
                        ids.append(part)
            columns = [batch.column("doc_id").take(pa.array(rows, pa.int64())), pa.array(piece, pa.int32()),
                       pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())]
            yield pa.RecordBatch.from_arrays(columns + [pa.array(ids, pa.binary())] * with_ids,
                                             names=schema.fieldNames())

    return source.mapInArrow(cut, schema)


def best_configuration(values: np.ndarray, sizes: list[int], capacity: int) -> tuple[float, np.ndarray]:
    """The set of sizes of the highest total value that fits into one sequence."""
    best, choices = np.zeros(capacity + 1), []
    for _ in range(capacity // min(sizes)):
        longer, choice = best.copy(), np.full(capacity + 1, -1)
        for i, size in enumerate(sizes):
            candidate = best[:capacity + 1 - size] + values[i]
            better = candidate > longer[size:] + 1e-12
            longer[size:][better] = candidate[better]
            choice[size:][better] = i
        best = longer
        choices.append(choice)
    used, room = np.zeros(len(sizes)), capacity
    for choice in reversed(choices):
        if choice[room] >= 0:
            used[choice[room]] += 1
            room -= sizes[choice[room]]
    return float(best[capacity]), used


def solve_configurations(sizes: list[int], demand: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """How often to use which configuration, so that the demand is met by the fewest sequences.

    The linear program is solved by the simplex method; its next configuration
    is the one of the highest value at the current prices.
    """
    basis = np.diag([float(capacity // s) for s in sizes])
    for _ in range(200 * len(sizes)):
        prices = np.linalg.solve(basis.T, np.ones(len(sizes)))
        value, column = best_configuration(prices, sizes, capacity)
        if value <= 1 + 1e-7:
            break
        amounts, change = np.linalg.solve(basis, demand), np.linalg.solve(basis, column)
        ratio = np.where(change > 1e-9, np.maximum(amounts, 0) / np.where(change > 1e-9, change, 1), np.inf)
        basis[:, int(np.argmin(ratio))] = column
    amounts = np.linalg.solve(basis, demand)
    return [(basis[:, j].astype(int), float(amounts[j])) for j in range(len(sizes))]


def take(runs: list[list[int]], wanted: int) -> list[tuple[int, int]]:
    """Take ``wanted`` pieces off runs of ``[length, count]``, longest first."""
    taken = []
    while wanted and runs:
        n = min(wanted, runs[0][1])
        taken.append((runs[0][0], n))
        runs[0][1] -= n
        wanted -= n
        if not runs[0][1]:
            runs.pop(0)
    return taken


def plan_sequences(histogram: dict[int, int], capacity: int, groups: int = 48) -> list[tuple[int, tuple[int, ...]]]:
    """``(count, lengths)``: so many sequences hold pieces of these lengths.

    ``histogram`` has the number of pieces by length.  Which lengths count as
    large decides how much best fit can mend, so several bounds are tried and
    the plan with the fewest sequences is kept.
    """
    plans = (plan_with(histogram, capacity, groups, max(1, capacity // part)) for part in (8, 4, 3, 2))
    return min(plans, key=lambda plan: sum(n for n, _ in plan))


def plan_with(histogram: dict[int, int], capacity: int, groups: int, small: int) -> list[tuple[int, tuple[int, ...]]]:
    """The plan in which lengths of at most ``small`` are placed by best fit alone."""
    large = [[length, n] for length, n in sorted(histogram.items(), reverse=True) if length > small]
    total = sum(n for _, n in large)
    grouped: dict[int, list[list[int]]] = {}
    for g in range(groups):
        part = take(large, total * (g + 1) // groups - total * g // groups)
        if part:
            grouped.setdefault(part[0][0], []).extend(map(list, part))
    done: list[tuple[int, tuple[int, ...]]] = []
    if grouped:
        sizes = list(grouped)
        demand = np.array([sum(n for _, n in grouped[s]) for s in sizes], float)
        for configuration, amount in solve_configurations(sizes, demand, capacity):
            times = int(amount + 1e-6)
            slots = [take(grouped[s], times) for s, k in zip(sizes, configuration) for _ in range(k)]
            while times > 0 and slots:
                n = min(slot[0][1] for slot in slots if slot) if any(slots) else 0
                if not n:
                    break
                done.append((n, tuple(slot[0][0] for slot in slots if slot)))
                slots = [[(slot[0][0], slot[0][1] - n)] * (slot[0][1] > n) + slot[1:] for slot in slots if slot]
    rest = {length: n for length, n in histogram.items() if length <= small}
    for length, n in (run for runs in grouped.values() for run in runs):
        rest[length] = rest.get(length, 0) + n
    return best_fit(rest, done, capacity)


def best_fit(histogram: dict[int, int], begun: list[tuple[int, tuple[int, ...]]],
             capacity: int) -> list[tuple[int, tuple[int, ...]]]:
    """Put pieces, longest first, where the least room is left that still holds them."""
    by_room: dict[int, list[tuple[int, tuple[int, ...]]]] = {}
    rooms: list[int] = []

    def put(n: int, lengths: tuple[int, ...]) -> None:
        room = capacity - sum(lengths)
        if room not in by_room:
            by_room[room] = []
            insort(rooms, room)
        by_room[room].append((n, lengths))

    for n, lengths in begun:
        put(n, lengths)
    for length, n in sorted(histogram.items(), reverse=True):
        while n:
            at = bisect_left(rooms, length)
            if at == len(rooms):
                each = capacity // length
                if n >= each:
                    put(n // each, (length,) * each)
                if n % each:
                    put(1, (length,) * (n % each))
                break
            room = rooms[at]
            there, lengths = by_room[room].pop()
            if not by_room[room]:
                del by_room[room]
                rooms.pop(at)
            used = min(n, there)
            put(used, (*lengths, length))
            if there > used:
                put(there - used, lengths)
            n -= used
    return [run for runs in by_room.values() for run in runs]


def place_pieces(pieces: DataFrame, capacity: int = 2048, groups: int = 48) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces with ``doc_id, piece, length``.

    No sequence exceeds ``capacity``; its pieces follow each other without a
    gap.  An empty table stays empty.
    """
    pieces = materialize(pieces)
    counts = materialize(pieces.withColumn("bucket", bucket_of(shuffle_partitions(pieces), F.col("doc_id"), F.col("piece")))
                         .groupBy("length", "bucket").count())
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    if any(length > capacity for length in histogram):
        raise ValueError(f"a piece is longer than {capacity}")
    # Where the next pieces of each length go: from the n-th on, to these sequences at this offset.
    used: dict[int, int] = {}
    slots, first = [], 0
    for n, lengths in plan_sequences(histogram, capacity, groups):
        offset = 0
        for length in lengths:
            slots.append((length, used.get(length, 0), first, offset))
            used[length] = used.get(length, 0) + n
            offset += length
        first += n
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)
    keys = (table[:, 0] << 48) + table[:, 1]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, number: pd.Series) -> pd.DataFrame:
        at = np.searchsorted(keys, (length.to_numpy() << 48) + number.to_numpy(), side="right") - 1
        return pd.DataFrame({"sequence_id": table[at, 2] + number.to_numpy() - table[at, 1], "offset": table[at, 3]})

    before = counts.select("length", "bucket", (F.sum("count").over(Window.partitionBy("length").orderBy("bucket"))
                                                - F.col("count")).alias("before"))
    within = Window.partitionBy("length", "bucket").orderBy("doc_id", "piece")
    numbered = (pieces.withColumn("bucket", bucket_of(shuffle_partitions(pieces), F.col("doc_id"), F.col("piece")))
                .withColumn("number", F.row_number().over(within) - 1)
                .join(before, ["length", "bucket"]))
    return (numbered.withColumn("place", place("length", (F.col("number") + F.col("before")).cast("long")))
            .select(*pieces.columns, "place.sequence_id", "place.offset"))


def pack_documents(docs: DataFrame, tokenizer_path: str, capacity: int = 2048, with_ids: bool = False) -> DataFrame:
    """Tokenize ``docs`` and pack all their pieces; see :func:`token_pieces` and :func:`place_pieces`."""
    return place_pieces(token_pieces(docs, tokenizer_path, capacity, with_ids), capacity)
