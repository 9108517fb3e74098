"""Reading the ticker tables with their declared schemas."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickerscope import schemas
from tickerscope.sources import fs


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """``<folder>/<name>.parquet`` read with the table's declared schema."""
    return spark.read.schema(schemas.TABLES[name]).parquet(table_path(folder, name))


def tickers(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tickers")


def payloads(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "payloads")


def dump_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "dump_files")


def snapshot_listing(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_listing")


def pairs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pairs")


def snapshot_files(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "snapshot_files")


def path_exists(spark: SparkSession, path: str) -> bool:
    return fs.exists(spark, path)
