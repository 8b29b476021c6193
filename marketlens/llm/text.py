"""Column helpers shared by the text operators."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from marketlens.session import checkpoint_dir

ASCII_SPACE = "\t\n\x0b\x0c\r "


def documents_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Only the id and the text, under the names ``doc_id`` and ``text``; a NULL text becomes empty."""
    return docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))


def bucket_of(buckets: int, *columns: Column, seed: int = 0) -> Column:
    """A bucket from 0 to ``buckets - 1``, decided by the columns' values and the seed."""
    return F.pmod(F.xxhash64(F.lit(seed), *columns), F.lit(buckets)).cast("int")


def shuffle_partitions(df: DataFrame) -> int:
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def store(df: DataFrame) -> DataFrame:
    """Write ``df`` to the checkpoint folder as Parquet, which takes less room than a checkpoint, and read it back."""
    path = f"{checkpoint_dir(df.sparkSession)}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
