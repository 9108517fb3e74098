"""The newest row per pair, kept up to date from a stream of snapshot rows.

A streaming aggregation keeps, per symbol, the maximum of the ordering
struct (newest ``closeTime``, then ``lastId``, then ``batch_id``) in the
state store; late and out-of-order rows simply lose to the held row. In
update mode each micro-batch emits only the symbols whose newest row
changed, and ``foreachBatch`` merges them into the current-state table
(:mod:`tickerscope.plans.current_state`), writing the version numbered
after the micro-batch, so a retried micro-batch rewrites its own version.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.operators.latest import ORDER_FIELDS
from tickerscope.plans.current_state import merge_current, read_current
from tickerscope.streaming.common import AVAILABLE_NOW, start, stream_table
from tickerscope.workspace import run_folder


def newest_by_symbol(rows: DataFrame) -> DataFrame:
    rest = [c for c in schemas.STORE_COLUMNS if c not in ORDER_FIELDS and c != "symbol"]
    return rows.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.max(F.struct(*ORDER_FIELDS, *rest)).alias("best"))


def run_current_stream(rows: DataFrame, table_root: str, checkpoint: str, trigger: str = AVAILABLE_NOW):
    """Keep the current-state table at ``table_root`` up to date from ``rows``."""
    def upsert(batch: DataFrame, epoch_id: int) -> None:
        # The changed pairs (at most one row each) are read twice, so they are kept
        # rather than recomputed through the stateful aggregation.
        flat = batch.select(*[F.col("symbol") if c == "symbol" else F.col(f"best.{c}").alias(c)
                              for c in schemas.STORE_COLUMNS]).persist(StorageLevel.MEMORY_AND_DISK)
        try:
            if not flat.isEmpty():
                merge_current(flat, table_root)
        finally:
            flat.unpersist()

    writer = newest_by_symbol(rows).writeStream.outputMode("update").foreachBatch(upsert)
    return start(writer, checkpoint, trigger)


def current_tickers_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored history into a fresh current-state table and return it."""
    root = run_folder(spark, "current_tickers_stream")
    run_current_stream(stream_table(spark, sf_dir, "tickers"), f"{root}/current", f"{root}/checkpoint")
    return read_current(spark, f"{root}/current")
