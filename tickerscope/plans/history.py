"""Bringing an older history over: delimited snapshot folders, and a store rebuilt from everything kept.

* the import writes the rows of every snapshot folder to the store and replaces only those snapshots;
* the KPI job can run on the newest folder as it is, without an import;
* a rebuild fills an empty store from kept fetch responses, dump files and old snapshot folders. Every
  snapshot comes whole from the first of these that has rows of it.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope import schemas
from tickerscope.plans import publish, versioned
from tickerscope.plans.ingest import DEFAULT_TAG, rejected_payloads, stamped_rows
from tickerscope.plans.kpi_job import publish_history, publish_ranking_history, run_kpi_job
from tickerscope.plans.store import read_store, write_store
from tickerscope.sources import tables
from tickerscope.sources.payloads import dump_status, newest_dump_versions, replay_rows
from tickerscope.sources.snapshot_text import data_files, read_snapshot_root, snapshot_rows
from tickerscope.workspace import run_folder

#: Where the files of the ``snapshot_files`` table were found.
FILES_ROOT = "/data/market/csv_history"
ORIGINS = T.StructType().add("batch_id", T.StringType()).add("origin", T.StringType())
log = logging.getLogger("tickerscope.history")


def import_history(files: DataFrame, store_root: str, root: str | None = None) -> int:
    """Write the snapshots in ``files`` to the store and return the number of rows; a rerun replaces them."""
    written = write_store(snapshot_rows(data_files(files, root)), store_root, mode="overwrite_partitions")
    log.info("imported %d rows to %s", written, store_root)
    return written


def csv_history_import(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Import the old snapshot folders of ``sf_dir`` into a fresh store and return its rows."""
    store = f"{run_folder(spark, 'csv_history_import')}/store"
    import_history(tables.snapshot_files(spark, sf_dir), store, FILES_ROOT)
    return read_store(spark, store)


def run_csv_kpi_job(files: DataFrame, out_root: str, created_at: str | None = None, exclude_replays: bool = False,
                    root: str | None = None, **sink) -> DataFrame:
    """Publish KPIs and rankings of the newest snapshot folder in ``files`` and return its stats row.

    The newest is the greatest folder name with a data file, even one with a header line only. Only its
    files are then read. ``sink`` takes ``mode``, ``fmt`` and ``options`` as :func:`run_kpi_job` does.
    """
    data = data_files(files, root)
    ids = data.where(~F.col("batch_id").endswith("_test")) if exclude_replays else data
    newest = ids.agg(F.max("batch_id")).first()[0]
    if newest is None:
        raise FileNotFoundError("no snapshot folder holds a data file")
    # Said of the path too, so that the filter reaches the scan.
    own = data_files(files.where(F.col("path").contains(f"/{newest}/")), root).where(F.col("batch_id") == newest)
    return run_kpi_job(snapshot_rows(own), out_root, created_at, newest=newest, **sink)


def csv_kpi_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The KPI job on the newest old snapshot folder of ``sf_dir``."""
    return run_csv_kpi_job(tables.snapshot_files(spark, sf_dir), run_folder(spark, "csv_kpi_job"), root=FILES_ROOT)


def origins(sources: dict[str, DataFrame]) -> DataFrame:
    """``batch_id, origin``: for every snapshot the first of ``sources`` with rows of it."""
    each = [rows.select("batch_id", F.struct(F.lit(i).alias("at"), F.lit(name).alias("name")).alias("own")).distinct()
            for i, (name, rows) in enumerate(sources.items())]
    together = each[0]
    for more in each[1:]:
        together = together.unionByName(more)
    return together.groupBy("batch_id").agg(F.min("own.at").alias("at"), F.min_by("own.name", "own.at").alias("origin")).drop("at")


def keep_rejects(payloads: DataFrame, dumps: DataFrame, quarantine_root: str) -> None:
    """Rejected responses and newest dump versions with a reason; a rerun replaces their days."""
    refused = dumps.withColumn("reason", dump_status(F.col("content"))).where(F.col("reason") != "ingested").select(
        "file_path", "modified_at", "size_bytes", "content", "reason", F.to_date("modified_at").cast("string").alias("day"))
    for name, rows in (("payloads", rejected_payloads(payloads)), ("dump_files", refused)):
        (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day")
         .parquet(f"{quarantine_root}/{name}"))


def rebuild_store(payloads: DataFrame, dumps: DataFrame, files: DataFrame, root: str, files_root: str | None = None,
                  tag: str = DEFAULT_TAG) -> DataFrame:
    """Rebuild ``root``/store from all that was kept, publish every snapshot's results, and say where each came from.

    Rejects go to ``root``/quarantine, results to ``root``/published. Nothing is deduplicated within a
    source. A source without rows adds nothing. Running the job again gives the same store and tables.
    """
    spark, store, published = payloads.sparkSession, f"{root}/store", f"{root}/published"
    newest = newest_dump_versions(dumps)
    sources = {"payloads": stamped_rows(payloads), "dump_files": replay_rows(newest, tag), "snapshot_files": snapshot_rows(data_files(files, files_root))}
    keep_rejects(payloads, newest, f"{root}/quarantine")
    # One row for each snapshot, so small that Spark sends it to every task.
    versioned.replace_snapshots(origins(sources), f"{published}/origins", ORIGINS)
    chosen = versioned.read_latest(spark, f"{published}/origins", ORIGINS)
    for name, rows in sources.items():
        own = rows.join(chosen.where(F.col("origin") == name), "batch_id", "left_semi")
        log.info("%d rows from %s", write_store(own, store, mode="overwrite_partitions"), name)
    rows = read_store(spark, store)
    publish_ranking_history(rows, published)
    kpis = publish_history(rows, published)
    counts = rows.groupBy("batch_id").agg(F.count("*").alias("stored_rows"))
    return chosen.join(counts, "batch_id").join(kpis, "batch_id").select("batch_id", "origin", "stored_rows", *schemas.KPI_COLUMNS)


def store_rebuild(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Rebuild a store from the responses, dump files and old snapshot folders of ``sf_dir``."""
    return rebuild_store(tables.payloads(spark, sf_dir), tables.dump_files(spark, sf_dir), tables.snapshot_files(spark, sf_dir),
                         run_folder(spark, "store_rebuild"), FILES_ROOT)


def differing_pairs(old: DataFrame, raw: DataFrame) -> DataFrame:
    """Pairs of each snapshot whose distinct field values differ between ``old`` and ``raw`` store rows.

    Both sides are taken apart into single values, which combine within each task, so a pair polled very often
    in one snapshot is no burden. NULL and empty text differ; a NULL symbol is a symbol of its own.
    """
    def values(rows: DataFrame, side: str) -> DataFrame:
        each = F.array(*[F.struct(F.lit(n).alias("field"), F.col(n).cast("string").alias("value")) for n in schemas.TICKER_NAMES])
        return rows.select("batch_id", "symbol", F.explode(each).alias("one"), F.lit(side).alias("side"))

    found = (values(old, "old").unionByName(values(raw, "raw")).groupBy("batch_id", "symbol", "one")
             .agg(F.bool_or(F.col("side") == "old").alias("in_old"), F.bool_or(F.col("side") == "raw").alias("in_raw")))
    unlike = F.sort_array(F.collect_set(F.when(F.col("in_old") != F.col("in_raw"), F.col("one.field"))))
    sides = found.groupBy("batch_id", "symbol").agg(F.bool_or("in_old").alias("in_old"), F.bool_or("in_raw").alias("in_raw"), unlike.alias("fields"))
    status = F.when(~F.col("in_old"), "missing").when(~F.col("in_raw"), "extra").otherwise("changed")
    return sides.where(F.size("fields") > 0).select(
        "batch_id", "symbol", status.alias("status"), F.when(F.col("in_old") & F.col("in_raw"), F.col("fields")).alias("fields"))


def verify_history(files: DataFrame, payloads: DataFrame, dumps: DataFrame, root: str | None = None, tag: str = DEFAULT_TAG) -> DataFrame:
    """Where old snapshot folders disagree with the raw responses still kept, for snapshots that have both."""
    data = data_files(files, root)
    raw = stamped_rows(payloads).unionByName(replay_rows(newest_dump_versions(dumps), tag))
    old = snapshot_rows(data).join(raw.select("batch_id").distinct(), "batch_id", "left_semi")
    return differing_pairs(old, raw.join(data.select("batch_id").distinct(), "batch_id", "left_semi"))


def csv_history_verify(spark: SparkSession, sf_dir: str) -> DataFrame:
    return verify_history(tables.snapshot_files(spark, sf_dir), tables.payloads(spark, sf_dir), tables.dump_files(spark, sf_dir), FILES_ROOT)


def main(argv: list[str] | None = None) -> None:
    """Import delimited snapshot folders into a store, or run the KPI job on the newest of them."""
    ap = argparse.ArgumentParser(description=main.__doc__)
    ap.add_argument("--snapshots", required=True, help="root of the snapshot folders")
    ap.add_argument("--store", help="store to import into")
    ap.add_argument("--out", help="folder or database for stats, top_asc and top_desc of the newest snapshot")
    ap.add_argument("--created-at", default=None)
    ap.add_argument("--exclude-replays", action="store_true")
    ap.add_argument("--format", default="parquet", help="a file format or a connector")
    ap.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="writer option; may be repeated")
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickerscope-history").getOrCreate()
    files = read_snapshot_root(spark, args.snapshots)
    if args.store:
        import_history(files, args.store)
    if args.out:
        mode = "overwrite" if args.format in publish.FILE_FORMATS else "append"
        run_csv_kpi_job(files, args.out, args.created_at, args.exclude_replays, mode=mode, fmt=args.format,
                        options=dict(o.split("=", 1) for o in args.option)).show(truncate=False)


if __name__ == "__main__":
    main()
