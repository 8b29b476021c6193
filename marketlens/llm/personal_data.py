"""Find personal data by fixed patterns, and further identifiers by the words in front of them.

Four kinds have a fixed form: e-mail and IP addresses, card and phone numbers.
Access keys of well-known forms join them as seeds.  Other identifiers have no
form to search for, but the same words or labels stand before them as before
known ones (``passport number ...``, ``token = "..."``).  The words before every
value, and what the value is made of, are its patterns.  Values and patterns
make a graph: a pattern is trusted by the values that it extracts, a value by
its patterns, and seeds always.  Trust is passed on a few times; what stands
behind trusted words is then reported too.
"""

from __future__ import annotations

import hashlib
import re
from collections import deque
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import documents_of
from marketlens.session import materialize

KINDS = ("email", "ip", "card", "phone", "key", "labelled")

LOCAL_PART = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
DIGIT = re.compile(r"[0-9]")
# A match cannot begin inside a run of digits: the run's first digit would have begun it.
IP = re.compile(r"(?<![0-9])[0-9]+\.[0-9]+\.[0-9]+\.[0-9]+")
CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
KEY = re.compile(r"(?<![0-9A-Za-z])(?:AKIA[0-9A-Z]{16}|[0-9a-f]{32,})(?![0-9A-Za-z])")

# Runs that may be identifiers, and the label or the two words in front of them.
VALUE = re.compile(r"[^\s\"',;=:<>()]{6,}")
CONTEXT = re.compile(r"([^\W\d_]+\s?[=:]|[^\W\d_]+\s[^\W\d_]+)[\s\"'(]*$")

SPAN = "struct<kind:string,start:int,end:int>"
MENTION = "struct<context:string,form:string,value:bigint,seed:boolean,start:int,end:int>"


def passes_luhn(digits: str) -> bool:
    doubled = [sum(divmod(2 * int(d), 10)) for d in digits[-2::-2]]
    return (sum(map(int, digits[-1::-2])) + sum(doubled)) % 10 == 0


def emails(text: str):
    """Spans of e-mail addresses, found from their @ signs so that long words cost no more than short ones."""
    after, at = 0, text.find("@")
    while at >= 0:
        local = text[after:at]
        start = after + len(local.rstrip(LOCAL_PART))
        domain = DOMAIN.match(text, at + 1)
        after = domain.end() if start < at and domain else at + 1
        if start < at and domain:
            yield start, after
        at = text.find("@", after)


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """``kind, start, end`` of all data of a fixed form; positions count characters."""
    found = [("email", *span) for span in emails(text)] if "@" in text else []
    if not DIGIT.search(text):
        return found
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(int(part[-4:]) <= 255 and len(part.lstrip("0")) <= 3
                                                                   for part in m.group().split("."))]
    for m in CARD.finditer(text):
        digits = m.group().replace(" ", "").replace("-", "")
        if 14 <= len(digits) <= 19 and passes_luhn(digits):
            found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in PHONE.finditer(text) if 10 <= sum(map(str.isdigit, m.group())) <= 15]
    found += [("key", *m.span()) for m in KEY.finditer(text)]
    return found


def form_of(value: str) -> str:
    """What a value is made of, such as hexadecimal digits; its length does not matter."""
    for form, allowed in (("digits", r"[0-9().+-]+"), ("hexadecimal", r"[0-9a-f]+"), ("capitals", r"[0-9A-Z]+"),
                          ("address", r".*@.*")):
        if re.fullmatch(allowed, value):
            return form
    return "mixed"


def mentions(text: str, spans: list[tuple[str, int, int]]) -> list[tuple[str, str, int, bool, int, int]]:
    """``context, form, value, seed, start, end`` of seeds and of runs with a digit or @, where words stand before them.

    ``value`` is a digest.
    """
    if not (DIGIT.search(text) or "@" in text):
        return []
    places = {(start, end): True for _, start, end in spans}
    taken = deque(sorted(places))
    for m in VALUE.finditer(text):
        value = m.group().rstrip(".!?")
        if len(value) >= 6 and (DIGIT.search(value) or "@" in value):
            end = m.start() + len(value)
            # Seeds are few and sorted; those that end before this run are done with.
            while taken and taken[0][1] <= m.start():
                taken.popleft()
            if not any(m.start() < stop for _, stop in takewhile(lambda seed: seed[0] < end, taken)):
                places[m.start(), end] = False
    found = []
    for (start, end), seed in places.items():
        before = CONTEXT.search(text[max(0, start - 40):start])
        if before:
            value = text[start:end]
            digest = int.from_bytes(hashlib.blake2b(value.encode("utf-8", "replace"), digest_size=8).digest(), "big", signed=True)
            found.append(("".join(before.group(1).lower().split()) if before.group(1)[-1] in "=:" else
                          " ".join(before.group(1).lower().split()), form_of(value), digest, seed, start, end))
    return found


def trusted_contexts(found: DataFrame, rounds: int = 6, least_trust: float = 0.5) -> DataFrame:
    """Words and labels whose values are personal data: ``context, trust``.

    ``found`` has ``context, form, value, seed``.  A pattern's trust is the mean
    trust of its distinct values, with two doubtful ones added, so one that
    extracts a single value is never trusted.  A value's trust is the mean of
    its patterns', and 1 for a seed.
    """
    patterns = F.explode(F.array(F.struct(F.lit(True).alias("is_context"), F.col("context").alias("pattern")),
                                 F.struct(F.lit(False).alias("is_context"), F.col("form").alias("pattern"))))
    edges = materialize(found.select("value", "seed", patterns.alias("p")).groupBy("value", "p.is_context", "p.pattern")
                        .agg(F.max("seed").alias("seed")))
    score = lambda trusts: trusts.groupBy("is_context", "pattern").agg((F.sum("trust") / (F.count("*") + 2)).alias("trust"))
    trust = score(edges.withColumn("trust", F.col("seed").cast("double")))
    for _ in range(rounds):
        values = (edges.join(trust, ["is_context", "pattern"]).groupBy("value")
                  .agg(F.when(F.max("seed"), 1.0).otherwise(F.avg("trust")).alias("trust")))
        trust = score(edges.join(values, "value"))
    return trust.where(F.col("is_context") & (F.col("trust") >= least_trust)).select(F.col("pattern").alias("context"), "trust")


def find_personal_data(docs: DataFrame, rounds: int = 6, least_trust: float = 0.5) -> DataFrame:
    """``doc_id`` and the ``spans`` (``kind, start, end``) found in each whole text.

    Spans are sorted by start, then by kind as listed in ``KINDS``; positions
    count characters and the end is exclusive.  ``known`` holds those of the
    four fixed kinds only.  A NULL or empty text has none.  Every row gets a
    row, also where ids are repeated or missing.
    """
    source = documents_of(docs)
    schema = T.StructType([source.schema["doc_id"], *T._parse_datatype_string(
        f"spans array<{SPAN}>, mentions array<{MENTION}>").fields])
    # Arrow types of the two lists, field by field.
    types = {"string": pa.string(), "int": pa.int32(), "bigint": pa.int64(), "boolean": pa.bool_()}
    lists = [[(f.name, types[f.dataType.simpleString()]) for f in schema[name].dataType.elementType] for name in ("spans", "mentions")]

    def scan(batches):
        for batch in batches:
            spans, near = [], []
            for text in batch.column("text"):
                text = text.as_py()
                spans.append(known_spans(text))
                near.append(mentions(text, spans[-1]))
            columns = [pa.array([[dict(zip(dict(fields), item)) for item in row] for row in rows], pa.list_(pa.struct(fields)))
                       for rows, fields in zip((spans, near), lists)]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), *columns], names=schema.fieldNames())

    # Stored with the rows' numbers, so that these stay the same.
    found = materialize(source.mapInArrow(scan, schema).withColumn("row", F.monotonically_increasing_id()))
    near = found.select("row", F.explode("mentions").alias("mention")).select("row", "mention.*")
    new = (near.where(~F.col("seed")).join(trusted_contexts(near, rounds, least_trust), "context")
           .groupBy("row").agg(F.collect_list(F.struct(F.lit("labelled").alias("kind"), "start", "end")).alias("new")))
    order = F.array(*map(F.lit, KINDS))
    in_order = lambda spans: F.transform(
        F.array_sort(F.transform(spans, lambda s: F.struct(s["start"], F.array_position(order, s["kind"]).alias("rank"), s["end"], s["kind"]))),
        lambda s: F.struct(s["kind"], s["start"], s["end"]))
    known = F.filter("spans", lambda s: s["kind"].isin(*KINDS[:4]))
    return (found.join(new, "row", "left")
            .select("doc_id", in_order(known).alias("known"),
                    in_order(F.concat("spans", F.coalesce("new", F.array().cast(f"array<{SPAN}>")))).alias("spans")))


def spans_text(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
