"""Shuffle a corpus that no machine can hold, and write it as shards.

Two passes: the first scatters records by seeded hashes into buckets small
enough for one task's memory; the second shuffles each bucket by Fisher-Yates
and writes it.  A shard is a number of whole buckets.  Which shard a record
belongs to is decided by its id and the number of shards alone, by the highest
of one hash per shard: with one more shard, records move into the new one only.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlens.llm.text import bucket_of

BUCKET_BYTES = 32 * 1024 * 1024


def assign_shards(df: DataFrame, shards: int, id_col: str = "doc_id", seed: int = 0) -> DataFrame:
    """``shard`` from 0 to ``shards - 1``, and ``grown_shard``: the shard if there were one more.

    Records without an id share one shard.
    """
    claim = lambda shard: F.struct(F.xxhash64(F.lit(seed), F.col(id_col), shard).alias("claim"), shard.alias("shard"))
    highest = F.array_max(F.transform(F.sequence(F.lit(0), F.lit(shards - 1)), claim))
    return (df.withColumn("highest", highest)
            .withColumn("shard", F.col("highest.shard"))
            .withColumn("grown_shard", F.greatest(F.col("highest"), claim(F.lit(shards)))["shard"])
            .drop("highest"))


def write_shards(docs: DataFrame, path: str, shards: int = 16, seed: int = 0, id_col: str = "doc_id",
                 text_col: str = "text", bucket_bytes: int = BUCKET_BYTES) -> DataFrame:
    """Write all records of ``docs``, shuffled, as ``path/shard=<n>`` and return what was written.

    Columns: ``record`` (all columns of ``docs``), ``grown_shard``, ``bucket``,
    ``position`` in the bucket, and ``shard``.  Ids should be unique; records
    that share an id share a shard, but different texts spread over its buckets.
    The path must not exist yet.  The same seed gives the same order again.
    """
    size = F.coalesce(F.octet_length(text_col), F.lit(0)) + 1
    total = docs.agg(F.sum(size.cast("long"))).first()[0] or 0
    per_shard = -(-total // (shards * bucket_bytes)) or 1
    records = assign_shards(docs.select(F.struct(*docs.columns).alias("record"), F.col(id_col).alias("id"),
                                        F.col(text_col).alias("text")), shards, "id", seed)
    scattered = records.select("record", "grown_shard", "shard",
                               bucket_of(per_shard, F.col("id"), F.col("text"), seed=seed + 1).alias("bucket"))
    schema = T.StructType(scattered.schema.fields + [T.StructField("position", T.LongType())])

    def shuffle(key: tuple, bucket: pa.Table) -> pa.Table:
        by_id = pc.sort_indices(pc.struct_field(bucket["record"].combine_chunks(), id_col)).to_numpy()
        order = np.random.default_rng([seed, key[0].as_py(), key[1].as_py()]).permutation(bucket.num_rows)
        return bucket.take(by_id[order]).append_column("position", pa.array(np.arange(bucket.num_rows)))

    scattered.groupBy("shard", "bucket").applyInArrow(shuffle, schema).write.partitionBy("shard").parquet(path)
    return docs.sparkSession.read.schema(schema).parquet(path)


def with_slots(written: DataFrame) -> DataFrame:
    """Add ``slot``, a record's place in its shard: gapless from 0, bucket after bucket."""
    buckets = written.groupBy("shard", "bucket").count()
    before = F.sum("count").over(Window.partitionBy("shard").orderBy("bucket")) - F.col("count")
    return (written.join(buckets.select("shard", "bucket", before.alias("before")), ["shard", "bucket"])
            .withColumn("slot", F.col("before") + F.col("position")).drop("before"))
