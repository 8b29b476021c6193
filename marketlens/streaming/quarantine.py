"""Stage order headers from a stream, quarantining rows that break the order rules.

Every raw row is checked against the rules below.  Rows with no problem are
staged and appended to the staged orders table; rows with problems go to the
quarantine table with their reasons and raw status and approval texts.  Both
tables are written per micro-batch into a folder named by the batch id, so a
batch replayed after a stop replaces its own output and each row lands once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import ORDER_STATUSES, parse_timestamp
from marketlens.plans import staging
from marketlens.sources.schemas import RAW_SCHEMAS


def order_problems(headers: DataFrame) -> Column:
    """Sorted, comma-joined names of the rules a raw header row breaks ('' if none)."""
    unreadable = F.lit(False)
    for c in staging.ORDER_TIMESTAMPS:
        unreadable = unreadable | (F.col(c).isNotNull() & parse_timestamp(c).isNull())
    status = F.col("order_status")
    checks = [
        ("bad_status", status.isNull() | ~status.isin(*ORDER_STATUSES)),
        ("bad_timestamp", unreadable),
        ("missing_customer_id", F.col("customer_id").isNull()),
        ("missing_order_id", F.col("order_id").isNull()),
        ("missing_purchase_time", F.col("order_purchase_timestamp").isNull()),
    ]
    flags = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return F.array_join(F.array_sort(F.filter(flags, lambda x: x.isNotNull())), ",")


def split_batch(staged_table: str, quarantine_table: str):
    """A ``foreachBatch`` function writing a batch's good and bad rows under its id."""
    def write(batch: DataFrame, batch_id: int) -> None:
        checked = batch.withColumn("reasons", order_problems(batch))
        good = staging.stage_orders(checked.where(F.col("reasons") == ""))
        bad = checked.where(F.col("reasons") != "").select(
            "order_id", "reasons", "order_status", "order_approved_at")
        good.write.mode("overwrite").parquet(f"{staged_table}/batch={batch_id}")
        bad.write.mode("overwrite").parquet(f"{quarantine_table}/batch={batch_id}")
    return write


def run_order_quarantine(spark: SparkSession, source_dir: str, state_dir: str,
                         files_per_batch: int = 1) -> DataFrame:
    """Consume every header file in ``source_dir`` and return the quarantine table."""
    headers = (spark.readStream.schema(RAW_SCHEMAS["order_headers"])
               .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    staged, quarantine = f"{state_dir}/staged_orders", f"{state_dir}/quarantine"
    query = (headers.writeStream
             .option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(split_batch(staged, quarantine))
             .trigger(availableNow=True)
             .start())
    query.awaitTermination()
    return read_quarantine(spark, quarantine)


def read_quarantine(spark: SparkSession, quarantine_table: str) -> DataFrame:
    return (spark.read.schema("order_id string, reasons string, order_status string, "
                              "order_approved_at string, batch bigint")
            .parquet(quarantine_table).drop("batch"))
