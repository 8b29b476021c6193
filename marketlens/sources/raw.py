"""Read raw tables from a folder of Parquet files with declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.schemas import RAW_SCHEMAS


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One raw table with its declared schema; a missing table fails the job."""
    return spark.read.schema(RAW_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_csv_seed(spark: SparkSession, path: str, name: str = "state_names") -> DataFrame:
    """A UTF-8 CSV seed with a header row, read with the seed's declared schema."""
    return (spark.read.schema(RAW_SCHEMAS[name]).option("header", True)
            .option("encoding", "UTF-8").csv(path))


class RawTables:
    """Lazy access to the raw tables of one folder."""

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name in RAW_SCHEMAS:
            return read_raw(self.spark, self.data_dir, name)
        raise AttributeError(name)

    def table(self, name: str) -> DataFrame:
        return read_raw(self.spark, self.data_dir, name)
