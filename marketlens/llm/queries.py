"""The text operators applied to the tables of a data folder.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``documents.parquet`` and what else an operator needs, and returns its whole
result.  Digests of long values stand for the values themselves.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.llm import (decontamination, licenses, line_duplicates, near_duplicates, packing, passages,
                            personal_data, repetition, search, sharding, toxicity)
from marketlens.session import output_root

TOXIC_FROM = 0.7


def table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file() -> str:
    """The default tokenizer, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def new_folder(spark: SparkSession, name: str) -> str:
    """A path for one run's output, in shared storage."""
    return f"{output_root(spark)}/{name}/{uuid.uuid4().hex}"


def packed_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pieces of all documents with their places in training sequences of 2048 tokens."""
    return packing.pack_documents(table(spark, data_dir, "documents"), tokenizer_file())


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each document was written among 16 shuffled shards, and what was written there."""
    docs = table(spark, data_dir, "documents")
    written = sharding.write_shards(docs, new_folder(spark, "shards"))
    text = F.coalesce("record.text", F.lit(""))
    return sharding.with_slots(written.select(
        "shard", "bucket", "position", "record.doc_id", "grown_shard",
        (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"),
    )).select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts and repetition of each document, and whether it is fit for training."""
    return repetition.measure_repetition(table(spark, data_dir, "documents"))


def license_notices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence phrases and notices of each document."""
    return licenses.scan_licenses(table(spark, data_dir, "documents"))


def toxic_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """A toxicity score for each document, and whether it was held out from learning."""
    docs = table(spark, data_dir, "documents")
    model = toxicity.fit_toxicity(docs, table(spark, data_dir, "labels"))
    return toxicity.score_toxicity(docs, model).select(
        "doc_id", toxicity.held_out(F.col("doc_id")).alias("held_out"), "score",
        (F.col("score") >= TOXIC_FROM).cast("int").alias("predicted"))


def contaminated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents, with alignment scores."""
    return decontamination.find_contamination(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in each document: counts of the four fixed kinds, and the places of all."""
    found = personal_data.find_personal_data(table(spark, data_dir, "documents"))
    count = lambda kind: F.size(F.filter("known", lambda span: span["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(count, personal_data.KINDS[:4]),
                        F.sha2(personal_data.spans_text(F.col("known")), 256).alias("base_sha256"),
                        personal_data.spans_text(F.col("spans")).alias("spans"))


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The class of exact and near copies that each document belongs to."""
    return near_duplicates.group_near_duplicates(table(spark, data_dir, "documents"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which lines of each document repeat earlier ones, exactly or nearly; none for most."""
    docs = table(spark, data_dir, "documents")
    repeated = line_duplicates.repeated_lines(docs)
    return docs.select("doc_id").join(repeated, "doc_id", "left").select(
        "doc_id", F.coalesce(F.size("repeated"), F.lit(0)).alias("n_repeated"), F.col("repeated.at").alias("repeated"))


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats passages of 100 bytes or more from earlier places, and a digest of the rest."""
    found = passages.remove_repeated_passages(table(spark, data_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def ranked_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that share most with each benchmark item, rare terms counting most."""
    return search.rank_documents(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
