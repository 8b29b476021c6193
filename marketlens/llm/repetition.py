"""Quality rules for documents, above all how much a document repeats itself.

Repetition is read from a suffix array over a document's words.  Neighbours in
that array share the longest prefixes, so the common-prefix lengths delimit the
maximal repeated passages.  Their spans are united; a document fails if they
cover too much of it or if a single one is too long.  Many documents are
sorted together as arrays; their words are told apart, so no repeat crosses
from one document to another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import documents_of

# Bytes that don't begin a character of a word: ASCII white space and UTF-8 continuation bytes.
NOT_IN_WORDS = b"\t\n\x0b\x0c\r " + bytes(range(0x80, 0xC0))
SYMBOLS = b"#*$%&|<>"
# Words sorted at once; a longer document is sorted alone.
BATCH_WORDS = 400_000


def first_of_run(starts: np.ndarray) -> np.ndarray:
    """For each element of runs marked by their starts, where its run starts."""
    return np.maximum.accumulate(np.where(starts, np.arange(len(starts)), 0))


def longest_repeats(words: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """For each word, how many words from there on occur elsewhere in its document too.

    ``words`` are numbers that differ between documents; ``ends`` has the end
    of each word's document.
    """
    n = len(words)
    order = np.argsort(words)
    starts = np.ones(n, bool)
    starts[1:] = words[order][1:] != words[order][:-1]
    rank = np.full(n + 1, -1)
    rank[order] = first_of_run(starts)
    levels = [rank]
    active, width = order[~(starts & np.append(starts[1:], True))], 1
    while len(active):
        behind = active + width
        follows = np.where(behind < ends[active], rank[np.minimum(behind, n)] + 1, 0)
        key = rank[active] * (n + 1) + follows
        order = np.argsort(key)
        active, key = active[order], key[order]
        before = rank[active]
        old, new = np.ones(len(active), bool), np.ones(len(active), bool)
        old[1:], new[1:] = before[1:] != before[:-1], key[1:] != key[:-1]
        rank = rank.copy()
        rank[active] = before + first_of_run(new) - first_of_run(old)
        levels.append(rank)
        active = active[~(new & np.append(new[1:], True))]
        width *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank[:n]] = np.arange(n)
    # Only neighbours that share their first word have a common prefix.
    pair = np.flatnonzero(levels[0][suffixes[1:]] == levels[0][suffixes[:-1]]) if n else np.empty(0, np.int64)
    one, other, common = suffixes[pair], suffixes[pair + 1], np.zeros(len(pair), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        step = np.where(levels[level][one] == levels[level][other], 1 << level, 0)
        one, other, common = one + step, other + step, common + step
    longest = np.zeros(n, np.int64)
    np.maximum.at(longest, suffixes[pair], common)
    np.maximum.at(longest, suffixes[pair + 1], common)
    return longest


def covered(repeats: np.ndarray, least: int, firsts: np.ndarray) -> np.ndarray:
    """Per document, the words inside repeated passages of at least ``least`` words."""
    reach = np.maximum.accumulate(np.where(repeats >= least, np.arange(len(repeats)) + repeats, 0))
    return np.diff(np.append(0, np.cumsum(reach > np.arange(len(repeats))))[firsts])


def measure_repetition(docs: DataFrame, least_words: int = 10, most_covered: float = 0.3,
                       most_repeated: int = 200) -> DataFrame:
    """Counts per document, and whether it passes.

    A document fails the base rules (``base_failed``) with fewer than 50 words
    or if over half its words lie in three-word windows that occur more than
    once.  Else it is kept unless repeated passages of at least ``least_words``
    words cover more than ``most_covered`` of it (``covered_fraction``) or one
    of them (``longest_repeat``) has over ``most_repeated`` words.  A NULL or
    empty text has no words and fails.
    """
    source = documents_of(docs)
    longs = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_covered", "longest_repeat"]
    schema = T.StructType([T.StructField("doc_id", source.schema["doc_id"].dataType)]
                          + [T.StructField(c, T.LongType()) for c in longs])

    def repeats_of(pending: list[tuple[int, np.ndarray]]) -> np.ndarray:
        """Per document of (number of words, their hashes): repeat words, covered words, longest repeat."""
        sizes = np.array([len(h) for h in pending])
        firsts = np.append(0, np.cumsum(sizes))
        which = np.repeat(np.arange(len(pending)), sizes)
        words = np.concatenate(pending) ^ (which + 1) * np.int64(0x5851F42D4C957F2D)
        repeats = longest_repeats(words, firsts[1:][which])
        longest = np.zeros(len(pending), np.int64)
        np.maximum.at(longest, which, repeats)
        return np.stack([covered(np.minimum(repeats, 3), 3, firsts), covered(repeats, least_words, firsts), longest])

    def measure(batches):
        for batch in batches:
            plain, pending, waiting, found = [], [], 0, []
            for text in batch.column("text").cast(pa.binary()):
                text = text.as_py()
                words = text.split()
                lines = [line for line in text.split(b"\n") if line.strip()]
                plain.append((len(words), len(text.translate(None, NOT_IN_WORDS)),
                              len(text) - len(text.translate(None, SYMBOLS)), len(lines) - len(set(lines))))
                pending.append(np.fromiter(map(hash, words), np.int64, len(words)))
                waiting += len(words)
                if waiting >= BATCH_WORDS:
                    found.append(repeats_of(pending))
                    pending, waiting = [], 0
            if pending:
                found.append(repeats_of(pending))
            if plain:
                numbers = np.vstack([np.array(plain, np.int64).T, np.hstack(found)])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *map(pa.array, numbers)],
                                                 names=schema.fieldNames())

    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    fraction = F.when(F.col("n_words") > 0, F.col("n_covered") / F.col("n_words")).otherwise(0.0)
    return (source.mapInArrow(measure, schema)
            .withColumn("covered_fraction", fraction)
            .withColumn("base_failed", failed)
            .withColumn("kept", ~failed & (fraction <= most_covered) & (F.col("longest_repeat") <= most_repeated))
            .drop("n_covered"))
