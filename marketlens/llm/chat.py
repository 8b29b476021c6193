"""Write conversations as single training texts with a loss mask, and read them back.

A speaker's adjacent turns share one header, and every turn's end stays marked:

    <|im_start|>user<|im_sep|>first<|im_sep|>second<|im_end|><|im_start|>assistant<|im_sep|>reply<|im_end|>

Every mark begins with ``<|``.  Inside roles and texts ``<|`` becomes ``<\\|``
and ``<\\`` becomes ``<\\\\``, so no text can pose as a mark and nothing is lost.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

START, SEPARATOR, END = "<|im_start|>", "<|im_sep|>", "<|im_end|>"


def escape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\"), F.lit("<\\\\")), F.lit("<|"), F.lit("<\\|"))


def unescape(text: Column) -> Column:
    return F.replace(F.replace(text, F.lit("<\\|"), F.lit("<|")), F.lit("<\\\\"), F.lit("<\\"))


def format_conversations(turns: DataFrame, learn_from: str = "assistant") -> DataFrame:
    """One row per conversation: ``conv_id, formatted, segments``.

    ``turns`` has ``conv_id, turn, role, text``.  Turns are ordered by ``turn``
    (NULL first), equal ones by role and text; repeated rows stay, and a NULL
    role or text is empty.  ``segments`` are the consecutive parts of
    ``formatted``, each with ``loss``: whether a model learns to write it.
    A conversation becomes one value, so it must fit into a row.
    """
    blank = F.lit("")
    collected = (turns.select("conv_id", F.struct("turn", escape(F.coalesce("role", blank)).alias("role"),
                                                  escape(F.coalesce("text", blank)).alias("text")).alias("said"))
                 .groupBy("conv_id").agg(F.array_sort(F.collect_list("said")).alias("turns")))
    # A block begins wherever the speaker changes and takes in all turns up to the next one.
    first = F.filter(F.sequence(F.lit(0), F.size("turns") - 1),
                     lambda i: (i == 0) | (F.get(F.col("turns.role"), i) != F.get(F.col("turns.role"), i - 1)))
    block = lambda start, n: F.struct(
        F.get(F.col("turns.role"), start).alias("role"),
        F.slice(F.col("turns.text"), start + 1,
                F.coalesce(F.get(F.col("first"), n + 1), F.size("turns")) - start).alias("texts"))
    part = lambda text, loss: F.struct(text.alias("text"), loss.alias("loss"))
    written = lambda b: F.concat(
        F.array(part(F.concat(F.lit(START), b["role"]), F.lit(False))),
        F.flatten(F.transform(b["texts"], lambda text: F.array(
            part(F.lit(SEPARATOR), F.lit(False)), part(text, b["role"] == learn_from)))),
        F.array(part(F.lit(END), F.lit(False))))
    return (collected.withColumn("first", first)
            .withColumn("blocks", F.transform("first", block))
            .withColumn("segments", F.flatten(F.transform("blocks", written)))
            .select("conv_id", F.array_join("segments.text", "").alias("formatted"), "segments"))


def read_turns(formatted: Column) -> Column:
    """The turns written in a formatted text, as an array of ``role, text``."""
    marked = lambda mark: f"\\Q{mark}\\E"
    # What precedes the first header is empty.
    blocks = F.slice(F.split(formatted, marked(START)), 2, F.length(formatted))
    parts = F.transform(blocks, lambda b: F.split(F.replace(b, F.lit(END), F.lit("")), marked(SEPARATOR)))
    return F.flatten(F.transform(parts, lambda p: F.transform(
        F.slice(p, 2, F.size(p)), lambda text: F.struct(unescape(p[0]).alias("role"), unescape(text).alias("text")))))


def summarize_conversations(formatted: DataFrame) -> DataFrame:
    """Counts and digests of what :func:`format_conversations` wrote, read back from it.

    ``turns_sha256`` covers role, newline, text, newline of every turn;
    ``loss_sha256`` and ``loss_chars`` the text that a model learns from.
    """
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    learned = F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
    return (formatted.withColumn("turns", read_turns(F.col("formatted")))
            .withColumn("learned", learned)
            .select("conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
                    F.length("learned").cast("long").alias("loss_chars"), F.sha2("learned", 256).alias("loss_sha256"),
                    F.length("formatted").cast("long").alias("formatted_chars")))
