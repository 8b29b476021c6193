"""Remove passages that an earlier place of the corpus has too, byte for byte.

The corpus is too large for one suffix array over all bytes, so suffixes begin
only at tokens: places that the bytes around them choose.  Every string of
``length`` bytes holds such a place, at the same distance in each of its copies.
A suffix stands for all strings of that length whose token it is.

1. Sampled splitters deal suffixes into buckets by their leading token and what
   surrounds it.  In sorted order, a suffix equal to the one before repeats as a
   whole, and one whose token has no other surroundings can't repeat at all.
2. The few others repeat in part.  Their strings are split by the distance to the
   token, and dealt into buckets again by all bytes that a part has in common, so
   edited copies of one passage part where they differ.  Each bucket sorts the
   strings by multikey quicksort, eight bytes at a time, and compares neighbours.
3. Strings whose copies may lie in the next bucket are compared across buckets.

Hot passages spread over as many buckets as they fill.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import documents_of, store

TOKEN_BYTES = 24
# Bytes handled as arrays at once, and strings sorted at once.
BUFFER_BYTES = 1 << 20
SORTED_STRINGS = 200_000
# Neighbouring strings that are dealt out together once they repeat in part.
STRINGS_TOGETHER = 16

MULTIPLIER = 0x9E3779B97F4A7C15
KEY = ["doc_id", "text_hash"]


def mixed(x: np.ndarray) -> np.ndarray:
    """Well-spread 64-bit values of 64-bit values."""
    x = (x ^ x >> np.uint64(30)) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ x >> np.uint64(27)) * np.uint64(0x94D049BB133111EB)
    return x ^ x >> np.uint64(31)


@cache
def hashing_tables(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A number for each byte value, and the powers of the multiplier and of its inverse."""
    powers = lambda base: np.cumprod(np.concatenate([[np.uint64(1)], np.full(size, base, np.uint64)]))
    codes = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(MULTIPLIER))
    return codes, powers(MULTIPLIER), powers(pow(MULTIPLIER, -1, 2 ** 64))


def sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    span = 1
    while span * 2 <= width:
        values, span = np.minimum(values[:-span], values[span:]), span * 2
    return values if span == width else np.minimum(values[:span - width], values[width - span:])


def suffixes_in(pieces: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """``piece, start, strings, at, token, following`` of all suffixes of texts with ``length`` bytes or more.

    A string's token is the least of all in it by their hashes, the first one
    of equals.  ``strings`` that begin at ``start`` and after it have the same
    token, ``at`` bytes after ``start``; ``following`` is the hash of all their bytes.
    """
    buffer = np.frombuffer(b"".join(pieces), np.uint8)
    codes, powers, inverse = hashing_tables(2 * BUFFER_BYTES + 2 * length)
    total = np.zeros(len(buffer) + 1, np.uint64)
    np.cumsum(codes[buffer] * powers[:len(buffer)], out=total[1:])
    tokens = mixed((total[TOKEN_BYTES:] - total[:-TOKEN_BYTES]) * inverse[:len(buffer) - TOKEN_BYTES + 1])
    place = np.uint64(2 ** 24 - 1)
    least = sliding_minimum(tokens & ~place | np.arange(len(tokens), dtype=np.uint64), length - TOKEN_BYTES + 1) & place
    sizes = np.array([len(piece) for piece in pieces])
    piece = np.repeat(np.arange(len(pieces)), sizes - length + 1)
    begins = np.cumsum(sizes) - sizes
    skipped = np.arange(len(pieces)) * (length - 1)
    first = np.arange(len(piece)) + skipped[piece]
    token_at = least[first].astype(np.int64)
    new = np.flatnonzero(np.diff(token_at, prepend=-1))
    strings = np.diff(new, append=len(piece))
    start, at = first[new], token_at[new]
    surroundings = (total[start + strings + length - 1] - total[start]) * inverse[start]
    following = mixed(surroundings + ((at - start) * 65536 + strings).astype(np.uint64) * np.uint64(MULTIPLIER))
    return piece[new], start - begins[piece[new]], strings, at - start, tokens[at], following


def buffers_of(texts: list[bytes], length: int):
    """Lists of ``(text, offset, piece)`` that fill a buffer each; pieces of a long text overlap by ``length - 1`` bytes."""
    held, size = [], 0
    for number, text in enumerate(texts):
        for offset in range(0, len(text) - length + 1, BUFFER_BYTES):
            held.append((number, offset, text[offset:offset + BUFFER_BYTES + length - 1]))
            size += len(held[-1][2])
            if size >= BUFFER_BYTES:
                yield held
                held, size = [], 0
    if held:
        yield held


def find_suffixes(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, start, strings, at, token, following`` of all suffixes.

    What repeats within a text is joined into long rows without ``following``
    at once, so a text of one character repeated is no more work than others.
    """
    schema = T.StructType([*docs.select(KEY).schema, *T._parse_datatype_string(
        "start int, strings int, at int, token long, following long").fields])

    def scan(batches):
        for batch in batches:
            texts = batch.column("text").to_pylist()
            for held in buffers_of(texts, length):
                number, offset, pieces = zip(*held)
                piece, start, strings, at, token, following = suffixes_in(list(pieces), length)
                text = np.array(number)[piece]
                _, firsts = np.unique(mixed(token ^ following * np.uint64(3)) + text.astype(np.uint64) * np.uint64(MULTIPLIER), return_index=True)
                again = np.ones(len(token), bool)
                again[firsts] = False
                # Rows that go on in the next one, both being repeated, are joined.
                goes_on = np.zeros(len(token), bool)
                goes_on[1:] = again[1:] & again[:-1] & (piece[1:] == piece[:-1])
                row = np.flatnonzero(~goes_on)
                columns = [(start + np.array(offset)[piece])[row].astype(np.int32), np.add.reduceat(strings, row).astype(np.int32),
                           at[row].astype(np.int32), token[row].view(np.int64)]
                keys = batch.select(KEY).take(pa.array(text[row]))
                yield pa.RecordBatch.from_arrays([*keys.columns, *map(pa.array, columns),
                                                  pa.array(following[row].view(np.int64), mask=again[row])], names=schema.fieldNames())

    return docs.mapInArrow(scan, schema)


def compare_suffixes(suffixes: DataFrame) -> DataFrame:
    """``doc_id, text_hash, start, strings, at, token``: suffixes that repeat (``token`` is NULL) or may do so in part."""
    order = ["token", "following", *KEY, "start"]
    schema = T.StructType([field for field in suffixes.schema if field.name != "following"])

    def compare(batches):
        before, waiting, is_open = None, None, True
        # Batches of one stream must not differ in which columns may hold NULL.
        plain = lambda rows: pa.RecordBatch.from_arrays(rows.columns, names=schema.fieldNames())
        settle = lambda rows: pa.RecordBatch.from_arrays([*rows.columns[:5], pa.nulls(rows.num_rows, pa.int64())], names=schema.fieldNames())
        for batch in batches:
            yield settle(batch.filter(batch["following"].is_null()))
            batch = batch.filter(batch["following"].is_valid())
            if not batch.num_rows:
                continue
            both = np.column_stack([batch["token"].to_numpy(), batch["following"].to_numpy()])
            new = np.ones(len(both), bool)
            new[1:] = (both[1:] != both[:-1]).any(axis=1)
            new[0] = before is None or (both[0] != before).any()
            before = both[-1]
            batch = batch.drop_columns(["following"])
            yield settle(batch.filter(pa.array(~new)))
            firsts = pa.Table.from_batches([*([waiting] if waiting else []), batch.filter(pa.array(new))]).combine_chunks()
            if not firsts.num_rows:
                continue
            token = firsts["token"].to_numpy()
            shared = np.zeros(len(token), bool)
            shared[1:] = token[1:] == token[:-1]
            shared[:-1] |= shared[1:]
            # The token of a bucket's first and last suffix may go on in another bucket.
            shared[0] |= is_open
            yield from map(plain, firsts[:-1].filter(pa.array(shared[:-1])).to_batches())
            waiting, is_open = firsts[-1:].combine_chunks().to_batches()[0], shared[-1]
        if waiting:
            yield plain(waiting)

    return suffixes.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)


def equal_to_earlier(buffer: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Whether each string of ``length`` bytes equals one listed before it, by multikey quicksort.

    Strings are sorted by their first eight bytes; only those still tied with a
    neighbour are sorted by the next eight, and so on.
    """
    eight = np.lib.stride_tricks.sliding_window_view(buffer, 8).copy().view(">u8").ravel()
    order, group = np.arange(len(starts)), np.zeros(len(starts), np.int64)
    for offset in [*range(0, length - 8, 8), length - 8]:
        value = eight[starts[order] + offset].astype(np.uint64)
        by_value = np.lexsort((value, group))
        order, group, value = order[by_value], group[by_value], value[by_value]
        new = np.ones(len(order), bool)
        new[1:] = (group[1:] != group[:-1]) | (value[1:] != value[:-1])
        tied = ~new
        tied[:-1] |= ~new[1:]
        order, group = order[tied], np.cumsum(new)[tied]
    equal = np.zeros(len(starts), bool)
    equal[order[1:][group[1:] == group[:-1]]] = True
    return equal


def compare_strings(partly: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, start, strings, string``: repeated strings, or (with ``string``) single ones still to compare.

    ``partly`` has ``doc_id, text_hash, start, strings, token, bytes``.
    """
    order = ["token", *KEY, "start"]
    schema = T.StructType([*partly.select(*KEY, "start", "strings").schema, T.StructField("string", T.BinaryType())])

    def compare_rows(rows: pa.Table):
        token = rows["token"].to_numpy()
        # Strings that share their token with no others can't repeat, save at the ends.
        shared = np.ones(len(token), bool)
        shared[1:-1] = (token[1:-1] == token[:-2]) | (token[1:-1] == token[2:])
        rows, token = rows.filter(pa.array(shared)), token[shared]
        strings, begins = rows["strings"].to_numpy(), rows["start"].to_numpy()
        buffer = np.frombuffer(b"".join(rows["bytes"].to_pylist()), np.uint8)
        row = np.repeat(np.arange(len(strings)), strings)
        within = np.arange(len(row)) - np.repeat(np.cumsum(strings) - strings, strings)
        starts = np.arange(len(row)) + row * (length - 1)
        equal = equal_to_earlier(buffer, starts, length)
        # Strings of the first and last token may go on in the rows before or after these.
        still_open = np.flatnonzero(~equal & ((token == token[0]) | (token == token[-1]))[row])
        edge = np.ones(len(row), bool)
        edge[1:] = (equal[1:] != equal[:-1]) | (row[1:] != row[:-1])
        edge = np.flatnonzero(edge)
        together, edge = np.diff(edge, append=len(row))[equal[edge]], edge[equal[edge]]
        of_open = pa.array([buffer[s:s + length].tobytes() for s in starts[still_open]], pa.binary())
        for at, count, string in ((edge, together, pa.nulls(len(edge), pa.binary())),
                                  (still_open, np.ones(len(still_open)), of_open)):
            keys = rows.select(KEY).take(pa.array(row[at]))
            columns = [pa.array(values.astype(np.int32)) for values in (begins[row[at]] + within[at], count)]
            yield from pa.table([*keys.columns, *columns, string], names=schema.fieldNames()).to_batches()

    def compare(batches):
        held, size = [], 0
        for batch in batches:
            ends = np.cumsum(batch["strings"].to_numpy())
            while batch.num_rows:
                taken = int(np.searchsorted(ends, ends[0] + SORTED_STRINGS - size)) or 1
                held.append(batch[:taken])
                size += int(held[-1]["strings"].to_numpy().sum())
                batch, ends = batch[taken:], ends[taken:]
                if size >= SORTED_STRINGS:
                    yield from compare_rows(pa.Table.from_batches(held))
                    held, size = [], 0
        if held:
            yield from compare_rows(pa.Table.from_batches(held))

    return partly.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(compare, schema)


def with_bytes(docs: DataFrame, suffixes: DataFrame, length: int) -> DataFrame:
    """``doc_id, text_hash, start, strings, token, bytes``: the strings of ``suffixes`` in parts, with all their bytes.

    A part has up to ``STRINGS_TOGETHER`` strings.  Its ``token`` is now the hash of
    what they have in common, which is the same wherever one of them repeats.
    """
    of_text = suffixes.groupBy(*KEY).agg(F.collect_list(F.struct("start", "strings", "at", "token")).alias("suffixes"))
    schema = T.StructType([*suffixes.schema, T.StructField("bytes", T.BinaryType())])

    def cut(batches):
        for batch in batches:
            for i, (text, held) in enumerate(zip(batch["text"], batch["suffixes"])):
                text, held = text.as_py(), held.values
                fields = [held.field(name) for name in ("start", "strings", "at", "token")]
                bytes_of = [text[s:s + n + length - 1] for s, n in zip(fields[0].to_pylist(), fields[1].to_pylist())]
                keys = batch.select(KEY).take(pa.array(np.full(len(held), i)))
                yield pa.RecordBatch.from_arrays([*keys.columns, *fields, pa.array(bytes_of, pa.binary())], names=schema.fieldNames())

    # A string's distance is how many bytes before the token it begins; a part has those from ``nearest`` on.
    least = F.col("at") - F.col("strings") + 1
    part_of = lambda distance: F.floor(distance / STRINGS_TOGETHER).cast("int")
    parts = join_texts(docs, of_text, "inner").mapInArrow(cut, schema).withColumn(
        "nearest", F.explode(F.transform(F.sequence(part_of(least), part_of(F.col("at"))), lambda part: part * STRINGS_TOGETHER)))
    skipped = F.greatest(F.col("at") - F.col("nearest") - (STRINGS_TOGETHER - 1), F.lit(0))
    strings = F.col("at") - F.greatest("nearest", least) - skipped + 1
    common = F.substring("bytes", F.col("at") - F.col("nearest") + 1, F.lit(length - STRINGS_TOGETHER + 1))
    return parts.select(*KEY, (F.col("start") + skipped).alias("start"), strings.alias("strings"), F.xxhash64("nearest", common).alias("token"),
                        F.substring("bytes", skipped + 1, strings + (length - 1)).alias("bytes"))


def join_texts(docs: DataFrame, found: DataFrame, how: str) -> DataFrame:
    """``docs`` with what was found in each of its texts; ids may be NULL."""
    found = found.withColumnsRenamed({name: f"found_{name}" for name in KEY})
    same = F.col("doc_id").eqNullSafe(F.col("found_doc_id")) & (F.col("text_hash") == F.col("found_text_hash"))
    return docs.join(found, same, how).drop("found_doc_id", "found_text_hash")


def remove_repeated_passages(docs: DataFrame, length: int = 100) -> DataFrame:
    """``doc_id, n_bytes, removed, kept`` of every document.

    ``removed`` holds the spans (``start, end``, end exclusive) of all bytes
    covered by a string of ``length`` bytes that also begins earlier: in a
    document of smaller id, or before in the same one.  ``kept`` is the rest;
    it may cut a character in two.  Texts are UTF-8 bytes, and compared as they
    were, not as they are left.  NULL and empty texts have no bytes.
    Documents without an id come first.  Of different texts under one id, a
    hash decides which comes first; repeated rows count as one document and
    each lose the same.
    """
    if length < 2 * TOKEN_BYTES:
        raise ValueError(f"strings need {2 * TOKEN_BYTES} bytes or more")
    texts = documents_of(docs).select("doc_id", F.hash("text").alias("text_hash"), F.col("text").cast("binary").alias("text"))
    compared = store(compare_suffixes(find_suffixes(texts, length)))
    partly = with_bytes(texts, compared.where("token is not null"), length)
    strings = store(compare_strings(partly, length))
    earlier = F.row_number().over(Window.partitionBy("string").orderBy(*KEY, "start"))
    across = strings.where("string is not null").withColumn("nth", earlier).where("nth > 1").select(*KEY, "start", "strings")
    repeated = (compared.where("token is null").select(*KEY, "start", "strings")
                .unionByName(strings.where("string is null").select(*KEY, "start", "strings")).unionByName(across))
    spans = repeated.groupBy(*KEY).agg(F.sort_array(F.collect_list(F.struct(
        "start", (F.col("start") + F.col("strings") + (length - 1)).alias("end")))).alias("spans"))
    span = pa.struct([("start", pa.int32()), ("end", pa.int32())])
    schema = T.StructType([texts.schema["doc_id"], *T._parse_datatype_string(
        "n_bytes long, removed array<struct<start:int,end:int>>, kept binary").fields])

    def remove(batches):
        for batch in batches:
            removed, kept = [], []
            for text, spans in zip(batch["text"], batch["spans"]):
                text, merged = text.as_py(), []
                if spans.is_valid:
                    start, end = (spans.values.field(name).to_numpy() for name in ("start", "end"))
                    furthest = np.maximum.accumulate(end)
                    new = np.flatnonzero(np.append(True, start[1:] > furthest[:-1]))
                    merged = list(zip(start[new].tolist(), furthest[np.append(new[1:], len(end)) - 1].tolist()))
                removed.append([{"start": s, "end": e} for s, e in merged])
                edges = [0, *(edge for pair in merged for edge in pair), len(text)]
                kept.append(b"".join(text[a:b] for a, b in zip(edges[::2], edges[1::2])))
            sizes = pa.array([len(text) for text in batch["text"].to_pylist()], pa.int64())
            yield pa.RecordBatch.from_arrays([batch["doc_id"], sizes, pa.array(removed, pa.list_(span)), pa.array(kept, pa.binary())],
                                             names=schema.fieldNames())

    return join_texts(texts, spans, "left").mapInArrow(remove, schema)
