"""Ingestion jobs: live fetch responses, replayed dump files, the hourly cycle.

* live ingestion validates every response, quarantines rejects with their
  reason, decodes accepted bodies into ticker rows stamped with the fetch
  time, and appends them to the store (rows counted during the write);
* dump replay keeps the newest version of each landing file, writes its
  rows as a ``_test`` snapshot (overwriting only those partitions), then
  archives each ingested file; rejected files stay in the landing area;
* the hourly cycle ingests the newest fetch and then runs the KPI job on
  the store, and stops before writing anything when nothing is accepted.
"""

from __future__ import annotations

import argparse
import logging
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.functions.timefmt import snapshot_id_text, utc_date_text
from tickerscope.plans.kpi_job import run_kpi_job
from tickerscope.plans.store import add_load, read_store, write_store
from tickerscope.sources import fs, tables
from tickerscope.sources.payloads import (
    decode_payloads, dump_status, newest_dump_versions, replay_rows, validate_payloads,
)
from tickerscope.workspace import run_folder

DEFAULT_TAG = "test_response_1_json"
log = logging.getLogger("tickerscope.ingest")


class NothingAccepted(RuntimeError):
    """No fetch response of the run was usable."""


def stamped_rows(payloads: DataFrame) -> DataFrame:
    """Store rows of the accepted payloads, stamped with their fetch time.

    A payload without a snapshot id gets one from its fetch time.
    """
    rows = decode_payloads(payloads)
    batch_id = F.coalesce(F.col("batch_id"), snapshot_id_text(F.col("fetched_at")))
    return rows.select(
        batch_id.alias("batch_id"), *schemas.TICKER_NAMES, F.col("fetched_at").alias("timestamp_ingestion"),
        utc_date_text(F.col("fetched_at")).alias("batch_date"), F.lit(None).cast("string").alias("source"),
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Rejected payloads with their reason and fetch day."""
    return validate_payloads(payloads).where(F.col("status") != "accepted").select(
        "payload_id", "batch_id", "fetched_at", "http_status", "body", F.col("status").alias("reason"),
        utc_date_text(F.col("fetched_at")).alias("day"))


def quarantine_payloads(payloads: DataFrame, quarantine_root: str) -> None:
    """Append rejected payloads with their reason, partitioned by fetch day."""
    rejected_payloads(payloads).write.mode("append").partitionBy("day").parquet(quarantine_root)


def run_live_ingest(payloads: DataFrame, store_root: str, quarantine_root: str) -> int:
    """Quarantine rejects, append accepted rows; returns rows written.

    Raises :class:`NothingAccepted` when no payload yields a row.
    """
    quarantine_payloads(payloads, quarantine_root)
    written = write_store(stamped_rows(payloads), store_root, mode="append")
    log.info("live ingestion wrote %d rows to %s", written, store_root)
    if written == 0:
        raise NothingAccepted("no fetch response was accepted")
    return written


def live_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Ingest every fetch response of ``sf_dir`` into a fresh store; return its rows."""
    root = run_folder(spark, "live_ingest")
    run_live_ingest(tables.payloads(spark, sf_dir), f"{root}/store", f"{root}/quarantine")
    return read_store(spark, f"{root}/store")


def payload_validate(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify every fetch response; rejects go to a quarantine table."""
    payloads = tables.payloads(spark, sf_dir)
    quarantine_payloads(payloads, f"{run_folder(spark, 'payload_validate')}/quarantine")
    return validate_payloads(payloads).select("payload_id", "batch_id", "status", "elements")


def archive_table(versions: DataFrame, archive_root: str) -> None:
    """Record ingested dump versions in the archive table (content kept)."""
    (versions.select("file_path", "modified_at", "size_bytes", "content",
                     utc_date_text(F.col("modified_at")).alias("day"))
     .write.mode("append").partitionBy("day").parquet(archive_root))


def archive_files(spark: SparkSession, paths: list[str], archive_dir: str) -> list[str]:
    """Move ingested landing files into ``archive_dir``; returns their new paths.

    A later version under an archived name gets the time of the move in front of its name.
    """
    moved = []
    for p in paths:
        name = p.rstrip("/").rsplit("/", 1)[-1]
        target = f"{archive_dir.rstrip('/')}/{name}"
        if fs.exists(spark, target):
            target = f"{archive_dir.rstrip('/')}/{datetime.now(timezone.utc):%Y%m%dT%H%M%S%f}-{name}"
        if not fs.rename(spark, p, target):
            raise OSError(f"could not move {p} to {target}")
        moved.append(target)
    return moved


def run_dump_replay(dumps: DataFrame, store_root: str, archive_root: str, tag: str = DEFAULT_TAG,
                    archive_dir: str | None = None, rejects_root: str | None = None) -> int:
    """Replay the newest version of each dump file into the store; returns rows written.

    The store write overwrites only the ``_test`` partitions it produces,
    and the archive is written only after the rows are committed. Files
    whose newest version is rejected are left out of both; ``rejects_root``
    gets a row for each, with the reason. With
    ``archive_dir`` (dumps read from a real landing folder) the ingested
    files themselves are moved there instead of being copied into the
    archive table.
    """
    spark = dumps.sparkSession
    newest = newest_dump_versions(dumps).withColumn("status", dump_status(F.col("content")))
    written = write_store(replay_rows(newest, tag), store_root, mode="overwrite_partitions")
    log.info("dump replay wrote %d rows to %s", written, store_root)
    if rejects_root:
        (newest.where(F.col("status") != "ingested").select("file_path", "modified_at", F.col("status").alias("reason"))
         .write.mode("append").parquet(rejects_root))
    ingested = newest.where(F.col("status") == "ingested")
    if archive_dir:
        archive_files(spark, [r["file_path"] for r in ingested.select("file_path").collect()], archive_dir)
    else:
        archive_table(ingested, archive_root)
    return written


def dump_replay_ingest(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Replay the landing dump files of ``sf_dir`` into a fresh store; return its rows."""
    root = run_folder(spark, "dump_replay_ingest")
    run_dump_replay(tables.dump_files(spark, sf_dir), f"{root}/store", f"{root}/archive",
                    rejects_root=f"{root}/rejects")
    return read_store(spark, f"{root}/store")


def add_fetch(payloads: DataFrame, store_root: str, quarantine_root: str) -> None:
    """Add the responses of one fetch, each as a load named after it, so that a rerun adds nothing.

    A fetch has a handful of responses: its retries and repeated deliveries, which all count.
    """
    for status, rows, root, partition in (("accepted", stamped_rows, store_root, "batch_id"), (None, rejected_payloads, quarantine_root, "day")):
        known = validate_payloads(payloads)
        known = known.where(F.col("status") == status) if status else known.where(F.col("status") != "accepted")
        for r in known.select("payload_id").distinct().collect():
            add_load(rows(payloads.where(F.col("payload_id") == r["payload_id"])), root, f"payload-{r['payload_id']}", partition)


def run_hourly_cycle(payloads: DataFrame, store_root: str, quarantine_root: str, out_root: str,
                     created_at: str | None = None, base: DataFrame | None = None) -> DataFrame:
    """Ingest the newest fetch, then publish KPIs of the newest stored snapshot.

    New rows are added under ``store_root``, once however often the cycle runs; the KPI job reads that
    store, plus ``base`` when the earlier history lives in another
    (read-only) table. When no payload of the cycle's fetch is accepted
    nothing is written and :class:`NothingAccepted` is raised.
    """
    spark = payloads.sparkSession
    cycle = payloads.agg(F.max("batch_id").alias("b")).first()["b"]
    if cycle is None:
        raise NothingAccepted("no fetch response to ingest")
    mine = payloads.where(F.col("batch_id") == F.lit(cycle))
    if validate_payloads(mine).where(F.col("status") == "accepted").isEmpty():
        raise NothingAccepted(f"no accepted response for {cycle}")
    add_fetch(mine, store_root, quarantine_root)
    after = read_store(spark, store_root)
    if base is not None:
        after = base.select(*schemas.STORE_COLUMNS).unionByName(after)
    return run_kpi_job(after, out_root, created_at)


def hourly_cycle(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_folder(spark, "hourly_cycle")
    return run_hourly_cycle(tables.payloads(spark, sf_dir), f"{root}/store", f"{root}/quarantine",
                            f"{root}/published", base=tables.tickers(spark, sf_dir))


def main(argv: list[str] | None = None) -> None:
    """Scheduled entry point: one ingestion-and-publish cycle."""
    ap = argparse.ArgumentParser(description="Ingest the newest fetch, then publish KPIs and rankings.")
    ap.add_argument("--payloads", required=True, help="parquet table of fetch responses")
    ap.add_argument("--store", required=True, help="snapshot store root")
    ap.add_argument("--quarantine", required=True)
    ap.add_argument("--out", required=True, help="folder of the stats, top_asc and top_desc tables")
    ap.add_argument("--created-at", default=datetime.now(timezone.utc).strftime("%Y-%m-%d %H:%M:%S"))
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickerscope-hourly-cycle").getOrCreate()
    payloads = spark.read.schema(schemas.PAYLOADS).parquet(args.payloads)
    run_hourly_cycle(payloads, args.store, args.quarantine, args.out, args.created_at).show(truncate=False)


if __name__ == "__main__":
    main()
