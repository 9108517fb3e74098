"""Store upkeep: removing exact repeats and quarantining invalid rows."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.operators.quality import ticker_violations
from tickerscope.plans.store import read_store, write_store
from tickerscope.sources import tables
from tickerscope.workspace import run_folder


def snapshots_with_repeats(rows: DataFrame) -> list[str]:
    """Ids of snapshots holding at least one exact repeated row, found by a digest of each row."""
    values = F.to_json(F.struct(*schemas.STORE_COLUMNS), {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"})
    dup = rows.groupBy("batch_id", F.md5(values).alias("digest")).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    return [r["batch_id"] for r in dup.select("batch_id").distinct().collect()]


def deduplicate_store(spark: SparkSession, store_root: str, staging_root: str) -> list[str]:
    """Rewrite only the store partitions that hold exact repeats; returns their ids.

    The deduplicated rows are first written to ``staging_root`` so that the
    overwrite never reads the files it replaces.
    """
    changed = snapshots_with_repeats(read_store(spark, store_root))
    if changed:
        rows = read_store(spark, store_root).where(F.col("batch_id").isin(changed)).dropDuplicates()
        write_store(rows, staging_root, mode="overwrite_partitions")
        write_store(read_store(spark, staging_root), store_root, mode="overwrite_partitions")
    return changed


def history_dedup(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The history as a store partitioned by ``batch_id``, without exact repeated rows.

    Only snapshots that hold repeats are shuffled to remove them; all are written once.
    """
    store, rows = f"{run_folder(spark, 'history_dedup')}/store", tables.tickers(spark, sf_dir)
    repeats = F.col("batch_id").isin(snapshots_with_repeats(rows))
    write_store(rows.where(~repeats).unionByName(rows.where(repeats).dropDuplicates()), store)
    return read_store(spark, store)


def run_ticker_validate(tickers: DataFrame, quarantine_root: str) -> DataFrame:
    """Write violating rows with their rule names; return violations per snapshot and rule.

    The history is scanned once, for the quarantine; the counts are then
    taken from the quarantine written by this run, which holds only the
    violating rows.
    """
    spark = tickers.sparkSession
    run = uuid.uuid4().hex
    bad = ticker_violations(tickers).withColumn("run_id", F.lit(run))
    bad.hint("rebalance").write.mode("append").partitionBy("run_id").parquet(quarantine_root)
    mine = spark.read.parquet(f"{quarantine_root.rstrip('/')}/run_id={run}")
    return mine.select("batch_id", F.explode("rules").alias("rule")).groupBy("batch_id", "rule").agg(
        F.count(F.lit(1)).alias("violations"))


def ticker_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    return run_ticker_validate(tables.tickers(spark, sf_dir), f"{run_folder(spark, 'ticker_validate')}/quarantine")
