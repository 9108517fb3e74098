"""Per-snapshot KPIs and rankings kept published while rows keep arriving.

Exact distinct counts and rankings are not streaming aggregates, so each
micro-batch is reduced to mergeable contributions, stored per snapshot day
and micro-batch (``epoch``) and read back pruned to the touched days:

* per ``(batch_id, symbol)``: rows, least non-zero price, greatest price,
  sum and count of non-zero prices, newest ingestion time;
* per ``(batch_id, direction)``: the micro-batch's top 20 by volume.

The published results of every snapshot touched by the micro-batch are
then recomputed from all its contributions (distinct symbols are the
distinct contribution keys; the top 20 of a union is within the union of
top 20s) and overwrite that snapshot's partitions: rankings first, stats
last. Contributions of a retried micro-batch overwrite their own epoch
partition, so retries and restarts neither lose nor double rows. The
contributions are far smaller than the rows: one per pair and snapshot
per micro-batch, plus 40 ranking candidates.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tickerscope import schemas
from tickerscope.functions.numbers import read_decimal
from tickerscope.functions.timefmt import utc_text
from tickerscope.operators.rankings import DIRECTIONS, rank_rows
from tickerscope.plans import publish
from tickerscope.streaming.common import AVAILABLE_NOW, start, stream_table
from tickerscope.workspace import run_folder


PARTIALS = T.StructType([
    T.StructField("symbol", T.StringType()), T.StructField("n", T.LongType()),
    T.StructField("min_priced", T.DoubleType()), T.StructField("max_price", T.DoubleType()),
    T.StructField("sum_priced", T.DoubleType()), T.StructField("n_priced", T.LongType()),
    T.StructField("max_ts", T.TimestampType()),
    T.StructField("batch_id", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("epoch", T.LongType()),
])
CANDIDATES = T.StructType([
    T.StructField("direction", T.StringType()), T.StructField("rank", T.LongType()),
    T.StructField("symbol", T.StringType()), T.StructField("lastPrice", T.DoubleType()),
    T.StructField("quoteVolume", T.DoubleType()),
    T.StructField("batch_id", T.StringType()), T.StructField("day", T.StringType()),
    T.StructField("epoch", T.LongType()),
])


def parsed_rows(rows: DataFrame) -> DataFrame:
    """The columns publishing needs, with price and volume read once."""
    return rows.select("batch_id", "symbol", read_decimal("lastPrice").alias("price"),
                       read_decimal("quoteVolume").alias("volume"), "timestamp_ingestion")


def partial_kpis(parsed: DataFrame) -> DataFrame:
    p = F.col("price")
    priced = F.when(p != 0, p)
    return parsed.groupBy("batch_id", "symbol").agg(
        F.count(F.lit(1)).alias("n"), F.min(priced).alias("min_priced"), F.max(p).alias("max_price"),
        F.sum(priced).alias("sum_priced"), F.count(priced).alias("n_priced"),
        F.max("timestamp_ingestion").alias("max_ts"))


def ranking_candidates(parsed: DataFrame) -> DataFrame:
    rows = parsed.where((F.col("price") != 0) & F.col("volume").isNotNull()).select(
        "batch_id", "symbol", F.col("price").alias("lastPrice"), F.col("volume").alias("quoteVolume"),
        F.explode(F.array(*[F.lit(d) for d in DIRECTIONS])).alias("direction"))
    return rank_rows(rows)


def kpis_from_partials(partials: DataFrame) -> DataFrame:
    return partials.groupBy("batch_id").agg(
        F.count_distinct("symbol").alias("count_cryptos"),
        F.min("min_priced").alias("last_price_min"),
        F.max("max_price").alias("last_price_max"),
        (F.sum("sum_priced") / F.sum("n_priced")).alias("last_price_avg"),
        utc_text(F.max("max_ts")).alias("latest_ingestion"),
    )


def _day(batch_id):
    return F.substring(batch_id, 1, 8)


def _write_epoch(df: DataFrame, path: str, epoch_id: int) -> None:
    """Contributions of one micro-batch, under ``day=<yyyyMMdd>/epoch=<id>``.

    A retry overwrites only its own epoch folders; readers prune to the
    days a micro-batch touched, so a long-running stream reads a day's
    contributions, not every micro-batch it ever ran.
    """
    (df.withColumn("day", _day(F.col("batch_id"))).withColumn("epoch", F.lit(epoch_id).cast("bigint"))
     .hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day", "epoch").parquet(path))


def publish_micro_batch(batch: DataFrame, epoch_id: int, state_root: str, out_root: str) -> None:
    """Fold one micro-batch of store rows into the published tables.

    The micro-batch is read and parsed once and kept for the two
    contribution writes (its size is bounded by the stream's trigger
    limits).
    """
    spark = batch.sparkSession
    parsed = parsed_rows(batch.select(*schemas.STORE_COLUMNS)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        touched = [r["batch_id"] for r in parsed.select("batch_id").distinct().collect()]
        if not touched:
            return
        _write_epoch(partial_kpis(parsed), f"{state_root}/partials", epoch_id)
        _write_epoch(ranking_candidates(parsed), f"{state_root}/candidates", epoch_id)
    finally:
        parsed.unpersist()

    days = sorted({b[:8] for b in touched})
    mine = F.col("day").isin(days) & F.col("batch_id").isin(touched)
    partials = spark.read.schema(PARTIALS).parquet(f"{state_root}/partials").where(mine)
    candidates = (spark.read.schema(CANDIDATES).parquet(f"{state_root}/candidates").where(mine)
                  .drop("day", "epoch", "rank"))
    publish.publish_rankings(rank_rows(candidates), out_root, snapshots=partials.select("batch_id"))
    publish.publish_stats(publish.stats_frame(kpis_from_partials(partials)), out_root)


def run_publish_stream(rows: DataFrame, state_root: str, out_root: str, checkpoint: str,
                       trigger: str = AVAILABLE_NOW):
    """Keep stats, top_asc and top_desc under ``out_root`` published from a stream of store rows."""
    writer = rows.writeStream.foreachBatch(
        lambda batch, epoch_id: publish_micro_batch(batch, epoch_id, state_root, out_root))
    return start(writer, checkpoint, trigger)


def kpi_history_stream(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored history through the publisher; return the stats table."""
    root = run_folder(spark, "kpi_history_stream")
    run_publish_stream(stream_table(spark, sf_dir, "tickers"), f"{root}/state", f"{root}/published",
                       f"{root}/checkpoint")
    return publish.stats_as_kpis(publish.read_stats(spark, f"{root}/published")).drop("created_at")
