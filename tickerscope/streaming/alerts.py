"""Alerts for pairs whose price swings within one clock hour, raised while snapshot rows arrive.

The state holds the least and the greatest price of every pair and hour, so a row counts however late it
comes, and repeats change nothing. A micro-batch adds the alerts that it raised or widened to the table as
one load named after it, so a retry adds none twice. Within an hour the least price only falls and the
greatest only rises; reading the table therefore combines the entries of an alert into its latest state.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from tickerscope import schemas
from tickerscope.functions.numbers import duckdb_read_decimal
from tickerscope.functions.timefmt import utc_date_text
from tickerscope.operators.candles import HOUR_MS, priced_rows
from tickerscope.plans.store import add_load
from tickerscope.sources import fs
from tickerscope.streaming.common import AVAILABLE_NOW, MAX_FILES, load_name, start, stream_files, stream_table
from tickerscope.workspace import run_folder

THRESHOLD = 0.01
ENTRIES = (T.StructType().add("symbol", T.StringType()).add("hour_start", T.TimestampType())
           .add("low", T.DoubleType()).add("high", T.DoubleType()))


def hourly_ranges(tickers: DataFrame) -> DataFrame:
    """``symbol, hour_start, low, high`` of the usable live rows, by the UTC clock hour of ``closeTime``."""
    hour = F.timestamp_millis((F.floor(F.col("closeTime") / HOUR_MS) * HOUR_MS).cast("long"))
    return priced_rows(tickers).groupBy("symbol", hour.alias("hour_start")).agg(F.min("price").alias("low"), F.max("price").alias("high"))


def with_swing(ranges: DataFrame, threshold: float) -> DataFrame:
    return ranges.withColumn("swing", F.col("high") / F.col("low") - 1).where(F.col("swing") >= threshold)


def run_swing_alerts(rows: DataFrame, table_root: str, checkpoint: str, threshold: float = THRESHOLD,
                     trigger: str = AVAILABLE_NOW) -> StreamingQuery:
    """Keep the alert table at ``table_root`` up to date with the stream of snapshot ``rows``."""
    def raise_alerts(batch: DataFrame, epoch_id: int) -> None:
        alerts = with_swing(batch, threshold).drop("swing")
        add_load(alerts.withColumn("day", utc_date_text(F.col("hour_start"))), table_root, load_name(batch.sparkSession, epoch_id), "day")

    return start(hourly_ranges(rows).writeStream.outputMode("update").foreachBatch(raise_alerts), checkpoint, trigger)


def read_alerts(spark: SparkSession, table_root: str, threshold: float = THRESHOLD) -> DataFrame:
    """The alerts raised so far, each in its latest state; none before the first."""
    if not any(e.name.startswith("day=") for e in fs.list_dir(spark, table_root)):
        return with_swing(spark.createDataFrame([], ENTRIES), threshold)
    # Loads lie in folders of their own within a day.
    entries = spark.read.schema(ENTRIES).option("recursiveFileLookup", "true").parquet(f"{table_root}/day=*")
    return with_swing(entries.groupBy("symbol", "hour_start").agg(F.min("low").alias("low"), F.max("high").alias("high")), threshold)


def price_swing_alerts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stream the stored history through a fresh alert table and return it."""
    root = run_folder(spark, "price_swing_alerts")
    run_swing_alerts(stream_table(spark, sf_dir, "tickers"), f"{root}/alerts", f"{root}/checkpoint")
    return read_alerts(spark, f"{root}/alerts")


PRICE_SWING_ALERTS_SQL = f"""
SELECT symbol, make_timestamp(closeTime // {HOUR_MS} * {HOUR_MS} * 1000)::TIMESTAMPTZ AS hour_start, min(price) AS low, max(price) AS high,
       max(price) / min(price) - 1 AS swing
FROM (SELECT *, {duckdb_read_decimal('lastPrice')} AS price FROM tickers WHERE batch_id NOT LIKE '%\\_test' ESCAPE '\\')
WHERE symbol IS NOT NULL AND closeTime >= 0 AND price > 0 AND isfinite(price)
GROUP BY ALL HAVING swing >= {THRESHOLD}"""


def main(argv: list[str] | None = None) -> None:
    """Raise alerts for the snapshot rows that arrive in a folder."""
    ap = argparse.ArgumentParser(description=main.__doc__)
    ap.add_argument("--rows", required=True, help="folder where parquet files of snapshot rows land")
    ap.add_argument("--root", required=True, help="folder for the alert table and the checkpoint")
    ap.add_argument("--threshold", type=float, default=THRESHOLD)
    ap.add_argument("--trigger", default=AVAILABLE_NOW, help="'available_now' or an interval such as '1 minute'")
    ap.add_argument("--max-files-per-trigger", type=int, default=MAX_FILES)
    args = ap.parse_args(argv)
    spark = SparkSession.builder.appName("tickerscope-alerts").getOrCreate()
    rows = stream_files(spark, args.rows, schemas.TICKERS, max_files_per_trigger=args.max_files_per_trigger)
    query = run_swing_alerts(rows, f"{args.root}/alerts", f"{args.root}/checkpoint", args.threshold, args.trigger)
    if args.trigger != AVAILABLE_NOW:
        query.awaitTermination()


if __name__ == "__main__":
    main()
