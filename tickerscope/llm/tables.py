"""Reading the corpus tables and keeping intermediate results where every executor can read them."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tickerscope.sources import fs
from tickerscope.workspace import run_folder


def read(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def stored(df: DataFrame, job: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Later steps then neither recompute it nor depend on the executors that made it, and
    Spark knows its real size, so it broadcasts the table only when it is small.
    """
    path = run_folder(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_shuffles(spark: SparkSession) -> None:
    """Let Spark remove the shuffle files of steps whose results are stored, but for the last job's.

    It does so when the garbage collector of its driver finds their plans unused, which it otherwise
    asks for every half hour (``spark.cleaner.periodicGC.interval``).
    """
    spark._jvm.java.lang.System.gc()


@contextmanager
def held(df: DataFrame, job: str, *folders: str) -> Iterator[DataFrame]:
    """As :func:`stored`, for a table that is removed again after the block; its results must be stored by then.

    Columns named in ``folders`` become folders, so that a filter on them reads only its part.
    """
    spark, path = df.sparkSession, run_folder(df.sparkSession, job)
    df.write.partitionBy(*folders).parquet(path)
    try:
        yield spark.read.schema(df.schema).parquet(path)
    finally:
        fs.delete(spark, path)
