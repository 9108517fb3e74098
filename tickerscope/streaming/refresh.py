"""Streaming refresh: fetch responses in, store rows and published KPIs out.

One streaming query. Each micro-batch of fetch responses is validated;
decoded rows are added to the snapshot store and rejects to the
quarantine, each as one load, so a retry adds nothing twice. Then every
snapshot the micro-batch touched is read back from its store partition and
republished, rankings first and stats last, so responses of one snapshot
that arrive in different micro-batches are combined.

With ``trigger="available_now"`` the job runs once over what has arrived (a
scheduler calls this hourly); with an interval it stays up.
"""

from __future__ import annotations

import argparse

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickerscope import schemas
from tickerscope.plans import publish
from tickerscope.plans.ingest import rejected_payloads, stamped_rows
from tickerscope.plans.kpi_job import publish_history, publish_ranking_history
from tickerscope.plans.store import add_load, read_store
from tickerscope.streaming.common import AVAILABLE_NOW, MAX_FILES, load_name, start, stream_files, stream_table
from tickerscope.workspace import run_folder


def refresh_micro_batch(payloads: DataFrame, epoch_id: int, root: str, store_root: str) -> None:
    """Store one micro-batch of fetch responses and republish the snapshots it touched."""
    spark = payloads.sparkSession
    load = load_name(spark, epoch_id)
    payloads = payloads.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = add_load(stamped_rows(payloads), store_root, load)
        add_load(rejected_payloads(payloads), f"{root}/quarantine", load, "day")
    finally:
        payloads.unpersist()
    if touched:
        rows = read_store(spark, store_root).where(F.col("batch_id").isin(touched))
        publish_ranking_history(rows, f"{root}/published")
        publish_history(rows, f"{root}/published")


def run_incremental_refresh(payloads: DataFrame, root: str, trigger: str = AVAILABLE_NOW,
                            store_root: str | None = None) -> StreamingQuery:
    """Keep the store and, under ``root``, quarantine and published tables up to date with ``payloads``.

    The store is ``root``/store unless ``store_root`` names another, which other jobs may write too.
    """
    store = store_root or f"{root}/store"
    writer = payloads.writeStream.foreachBatch(lambda batch, epoch: refresh_micro_batch(batch, epoch, root, store))
    return start(writer, f"{root}/checkpoints/refresh", trigger)


def incremental_refresh(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the fetch responses of ``sf_dir`` through intake and publishing; return stats."""
    root = run_folder(spark, "incremental_refresh")
    run_incremental_refresh(stream_table(spark, sf_dir, "payloads"), root)
    return publish.stats_as_kpis(publish.read_stats(spark, f"{root}/published")).drop("created_at")


def main(argv: list[str] | None = None) -> None:
    """Entry point: run the refresh once over new responses, or keep it running."""
    ap = argparse.ArgumentParser(description="Store fetch responses and keep per-snapshot KPIs published.")
    ap.add_argument("--payloads", required=True, help="folder where parquet files of fetch responses land")
    ap.add_argument("--root", required=True, help="folder for quarantine, published tables, checkpoint and by default the store")
    ap.add_argument("--store", default=None, help="snapshot store to add to, if not the one under --root")
    ap.add_argument("--trigger", default=AVAILABLE_NOW, help="'available_now' or an interval such as '1 hour'")
    ap.add_argument("--max-files-per-trigger", type=int, default=MAX_FILES)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickerscope-incremental-refresh").getOrCreate()
    payloads = stream_files(spark, args.payloads, schemas.PAYLOADS, max_files_per_trigger=args.max_files_per_trigger)
    query = run_incremental_refresh(payloads, args.root, args.trigger, args.store)
    if args.trigger != AVAILABLE_NOW:
        query.awaitTermination()


if __name__ == "__main__":
    main()
