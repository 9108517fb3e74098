"""The scheduled KPI job: KPIs and rankings of the newest snapshot, published.

Reads only the newest snapshot (the greatest ``batch_id``; a literal filter
that prunes the store), computes the five KPIs in one aggregate and both
rankings in one windowed pass, then writes ``top_asc`` and ``top_desc``
and, last, the ``stats`` row that marks the run complete. A stats row is
written even for an empty snapshot; an empty ranking writes no rows.
"""

from __future__ import annotations

import argparse
import re

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.functions.timefmt import ID_PATTERN
from tickerscope.operators.kpis import kpi_history_frame, snapshot_kpis
from tickerscope.operators.rankings import rank_by_volume, ranking_history_frame
from tickerscope.operators.snapshots import newest_snapshot
from tickerscope.plans import publish
from tickerscope.plans.store import PARTITION_PREFIX, read_store, store_snapshot_ids
from tickerscope.sources import fs, tables
from tickerscope.sources.csv_store import read_snapshots_csv
from tickerscope.workspace import run_folder


def run_kpi_job(tickers: DataFrame, out_root: str, created_at: str | None = None, exclude_replays: bool = False,
                mode: str = "overwrite", fmt: str = "parquet", options: dict | None = None,
                newest: str | None = None) -> DataFrame:
    """Publish the newest snapshot's stats and rankings; return its stats row.

    ``newest`` may name the snapshot when the caller already knows it (for
    a partitioned store, from its folder names); otherwise it is the
    greatest ``batch_id`` of ``tickers``.
    """
    spark = tickers.sparkSession
    if newest is None:
        newest, rows = newest_snapshot(tickers, exclude_replays)
    else:
        rows = tickers.where(F.col("batch_id") == F.lit(newest))
    kpis = snapshot_kpis(rows).select(F.lit(newest).alias("batch_id"), "*")
    # At most 2 x 20 rows: kept for the two ranking writes.
    rankings = rank_by_volume(rows).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish.publish_rankings(rankings, out_root, mode, fmt, options, kpis.select("batch_id"))
    finally:
        rankings.unpersist()
    stats = publish.stats_frame(kpis, created_at)
    publish.publish_stats(stats, out_root, mode, fmt, options)
    if fmt not in publish.FILE_FORMATS:
        return publish.stats_as_kpis(stats)
    published = publish.read_stats(spark, out_root, fmt).where(F.col("batch_id") == newest)
    return publish.stats_as_kpis(published)


def kpi_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """KPI job over the stored history in ``sf_dir``, published under a fresh run folder."""
    return run_kpi_job(tables.tickers(spark, sf_dir), run_folder(spark, "kpi_job"))


def kpi_job_live_only(spark: SparkSession, sf_dir: str) -> DataFrame:
    """KPI job of the newest live snapshot: a late replay never becomes the published newest."""
    return run_kpi_job(tables.tickers(spark, sf_dir), run_folder(spark, "kpi_job_live_only"), exclude_replays=True)


def publish_history(tickers: DataFrame, out_root: str, exclude_replays: bool = False, mode: str = "overwrite",
                    fmt: str = "parquet") -> DataFrame:
    """Recompute and publish KPIs of every snapshot; return them."""
    spark = tickers.sparkSession
    kpis = kpi_history_frame(tickers, exclude_replays)
    publish.publish_stats(publish.stats_frame(kpis), out_root, mode, fmt)
    return publish.stats_as_kpis(publish.read_stats(spark, out_root, fmt)).drop("created_at")


def kpi_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """KPIs of every stored snapshot, published to a stats table."""
    return publish_history(tables.tickers(spark, sf_dir), run_folder(spark, "kpi_history"))


def publish_ranking_history(tickers: DataFrame, out_root: str, mode: str = "overwrite",
                            fmt: str = "parquet") -> DataFrame:
    """Recompute and publish both rankings of every snapshot; return them.

    The rankings (at most 40 rows per snapshot) are kept for the two table
    writes, so the history is scanned once.
    """
    spark = tickers.sparkSession
    rankings = ranking_history_frame(tickers).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        publish.publish_rankings(rankings, out_root, mode, fmt, snapshots=tickers.select("batch_id").distinct())
    finally:
        rankings.unpersist()
    asc = publish.read_ranking(spark, out_root, publish.TOP_ASC, fmt).withColumn("direction", F.lit("asc"))
    desc = publish.read_ranking(spark, out_root, publish.TOP_DESC, fmt).withColumn("direction", F.lit("desc"))
    return asc.unionByName(desc).select("batch_id", "direction", "rank", "symbol", "lastPrice", "quoteVolume")


def ranking_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Bottom and top 20 by volume of every stored snapshot, published."""
    return publish_ranking_history(tables.tickers(spark, sf_dir), run_folder(spark, "ranking_history"))


def newest_csv_snapshot(spark: SparkSession, root: str, exclude_replays: bool = False) -> tuple[str, DataFrame]:
    """Id and rows of the newest CSV snapshot folder under ``root`` that holds data; only that folder is read.

    Folders not named after a snapshot, such as a backup beside them, are no snapshots.
    """
    folders = {name.removeprefix(PARTITION_PREFIX): name for name, (_, size) in fs.folder_file_counts(spark, root).items()
               if size > 0 and re.match(ID_PATTERN, name.removeprefix(PARTITION_PREFIX))}
    ids = [i for i in folders if not (exclude_replays and i.endswith("_test"))]
    if not ids:
        raise FileNotFoundError(f"no snapshot in {root}")
    newest = max(ids)
    return newest, read_snapshots_csv(spark, f"{root.rstrip('/')}/{folders[newest]}").withColumn("batch_id", F.lit(newest))


def main(argv: list[str] | None = None) -> None:
    """Command-line entry point for a scheduler."""
    ap = argparse.ArgumentParser(description="Publish KPIs and rankings of the newest snapshot.")
    ap.add_argument("--store", required=True, help="snapshot store, one folder per snapshot")
    ap.add_argument("--store-format", default="parquet", choices=["parquet", "csv"])
    ap.add_argument("--out", required=True, help="folder holding the stats, top_asc and top_desc tables")
    ap.add_argument("--created-at", default=None)
    ap.add_argument("--exclude-replays", action="store_true")
    ap.add_argument("--mode", default=None, choices=["overwrite", "append"],
                    help="by default files are overwritten and connectors appended to")
    ap.add_argument("--format", default="parquet", help="a file format or a connector")
    ap.add_argument("--option", action="append", default=[], metavar="KEY=VALUE", help="writer option; may be repeated")
    args = ap.parse_args(argv)
    mode = args.mode or ("overwrite" if args.format in publish.FILE_FORMATS else "append")
    options = dict(o.split("=", 1) for o in args.option)
    spark = SparkSession.builder.appName("tickerscope-kpi-job").getOrCreate()
    if args.store_format == "csv":
        newest, rows = newest_csv_snapshot(spark, args.store, args.exclude_replays)
    else:
        ids = [i for i in store_snapshot_ids(spark, args.store) if not (args.exclude_replays and i.endswith("_test"))]
        if not ids:
            raise FileNotFoundError(f"no snapshot in {args.store}")
        newest, rows = max(ids), read_store(spark, args.store)
    run_kpi_job(rows, args.out, args.created_at, args.exclude_replays, mode, args.format, options, newest).show(truncate=False)


if __name__ == "__main__":
    main()
