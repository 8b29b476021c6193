"""Daily completed orders maintained from a stream of order headers.

Headers mostly arrive in purchase order.  A day stays open until a purchase more
than thirty days later was seen; what a micro-batch brings for open days is counted
at once.  Rows further behind are set aside as they are, and correct their closed
days when the table is read.  No row is lost, however late, and the order of
arrival doesn't change the table.

Each micro-batch writes only what it adds, under its own number: a batch that is
repeated after a stop writes the same again, so nothing counts twice.  No day has
to be kept in memory.  Payments are a fixed table joined to each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from marketlens.functions import COMPLETED_STATUSES, money_sum
from marketlens.plans import staging, star
from marketlens.session import materialize
from marketlens.sources.schemas import RAW_SCHEMAS
from marketlens.sources.sinks import path_exists

OPEN_DAYS = 30

COUNTED = "order_purchase_date date, total_daily_orders bigint, total_daily_revenue decimal(18,2), latest date, batch bigint"
SET_ASIDE = "order_id string, order_purchase_date date, payment_value decimal(18,2), batch bigint"


def completed_orders(headers: DataFrame, payment_totals: DataFrame) -> DataFrame:
    """``order_id, order_purchase_date, payment_value`` of delivered or shipped headers that pass cleansing.

    Finalized orders need a payment row to pass cleansing, so completed orders
    are kept only when the fixed payment table knows them.
    """
    return (staging.stage_orders(headers)
            .where(F.col("order_status").isin(*COMPLETED_STATUSES))
            .join(payment_totals.select("order_id", "payment_value"), "order_id")
            .select("order_id", F.to_date("order_purchase_timestamp").alias("order_purchase_date"), "payment_value"))


def per_day(orders: DataFrame) -> DataFrame:
    return orders.groupBy("order_purchase_date").agg(F.count_distinct("order_id").alias("total_daily_orders"),
                                                     money_sum("payment_value").alias("total_daily_revenue"))


def _stored(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def count_batches(payment_totals: DataFrame, state_dir: str, open_days: int = OPEN_DAYS):
    """A ``foreachBatch`` function that counts orders of open days and sets others aside."""
    def count(headers: DataFrame, batch: int) -> None:
        spark = headers.sparkSession
        # Only earlier batches decide, so a repeated batch decides alike.
        latest = _stored(spark, f"{state_dir}/counted", COUNTED).where(F.col("batch") < batch).agg(F.max("latest")).first()[0]
        orders = materialize(completed_orders(headers, payment_totals))
        is_closed = F.coalesce(F.datediff(F.lit(latest), "order_purchase_date") > open_days, F.lit(False))
        orders.where(is_closed).write.mode("overwrite").parquet(f"{state_dir}/set_aside/batch={batch}")
        counted = per_day(orders.where(~is_closed)).withColumn("latest", F.greatest("order_purchase_date", F.lit(latest).cast("date")))
        counted.write.mode("overwrite").parquet(f"{state_dir}/counted/batch={batch}")
    return count


def read_days(spark: SparkSession, state_dir: str) -> DataFrame:
    """The daily table so far: counted days, corrected by the rows set aside.

    Completed orders without a readable purchase time form one row with a NULL date.
    """
    late = per_day(_stored(spark, f"{state_dir}/set_aside", SET_ASIDE))
    counted = _stored(spark, f"{state_dir}/counted", COUNTED).select(*late.columns)
    return counted.unionByName(late).groupBy("order_purchase_date").agg(
        F.sum("total_daily_orders").alias("total_daily_orders"), money_sum("total_daily_revenue").alias("total_daily_revenue"))


def run_daily_completed_orders(spark: SparkSession, source_dir: str, payments_raw: DataFrame,
                               state_dir: str, files_per_batch: int = 1) -> DataFrame:
    """Consume every header file in ``source_dir`` (oldest first) and return the daily table.

    Each order has one header.  Progress lives in ``state_dir/checkpoint``;
    rerunning resumes from it.
    """
    headers = (spark.readStream.schema(RAW_SCHEMAS["order_headers"])
               .option("maxFilesPerTrigger", files_per_batch).parquet(source_dir))
    # The payment table is fixed: total it once instead of in every micro-batch.
    payment_totals = materialize(star.order_payment_totals(staging.stage_order_payments(payments_raw)))
    query = (headers.writeStream.option("checkpointLocation", f"{state_dir}/checkpoint")
             .foreachBatch(count_batches(payment_totals, state_dir)).trigger(availableNow=True).start())
    query.awaitTermination()
    return read_days(spark, state_dir)
