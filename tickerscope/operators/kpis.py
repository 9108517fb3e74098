"""Market KPIs of a snapshot, of every snapshot and of the newest one.

The five KPIs, over one snapshot's rows:

* ``count_cryptos``: distinct non-NULL symbols, compared exactly;
* ``last_price_min``: least price that is neither NULL nor 0;
* ``last_price_max``: greatest non-NULL price, zeros included;
* ``last_price_avg``: mean of prices neither NULL nor 0, repeats included;
* ``latest_ingestion``: greatest ingestion time as UTC text.

Prices are ``lastPrice`` read with :func:`read_decimal`; NaN ranks above
every number and makes the mean NaN. All five come from one aggregate, so
a snapshot is scanned once; per snapshot they are one ``groupBy``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.functions.numbers import duckdb_read_decimal, read_decimal
from tickerscope.functions.timefmt import duckdb_utc_text, id_date_text, utc_text
from tickerscope.operators.snapshots import live_only, newest_snapshot
from tickerscope.sources import tables


def price() -> Column:
    return read_decimal("lastPrice")


def kpi_aggregates() -> list[Column]:
    p = price()
    priced = F.when(p != 0, p)
    return [
        F.count_distinct("symbol").alias("count_cryptos"),
        F.min(priced).alias("last_price_min"),
        F.max(p).alias("last_price_max"),
        F.avg(priced).alias("last_price_avg"),
        utc_text(F.max("timestamp_ingestion")).alias("latest_ingestion"),
    ]


def snapshot_kpis(df: DataFrame) -> DataFrame:
    """One row of KPIs over all rows of ``df`` (count 0, rest NULL if empty)."""
    return df.agg(*kpi_aggregates())


def kpis_by_snapshot(df: DataFrame) -> DataFrame:
    """KPIs per ``batch_id``."""
    return df.groupBy("batch_id").agg(*kpi_aggregates())


def newest_kpis(tickers: DataFrame, exclude_replays: bool = False) -> DataFrame:
    """KPIs of the newest snapshot, with its ``batch_id``."""
    newest, rows = newest_snapshot(tickers, exclude_replays)
    return snapshot_kpis(rows).select(F.lit(newest).alias("batch_id"), "*")


def kpi_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pairs listed and lowest, highest and mean last price of the newest snapshot."""
    kpis = newest_kpis(tables.tickers(spark, sf_dir))
    return kpis.select("batch_id", "count_cryptos", "last_price_min", "last_price_max", "last_price_avg")


def kpi_history_frame(tickers: DataFrame, exclude_replays: bool = False) -> DataFrame:
    if exclude_replays:
        tickers = live_only(tickers)
    return kpis_by_snapshot(tickers)


def daily_kpis_frame(tickers: DataFrame) -> DataFrame:
    """KPIs of the last snapshot (greatest ``batch_id``) of each UTC day.

    The few last-of-day ids are found first; only their rows are then
    aggregated, through a filter that reaches the scan.
    """
    day = id_date_text(F.col("batch_id"))
    last_ids = [r["b"] for r in tickers.groupBy(day.alias("day")).agg(F.max("batch_id").alias("b")).collect()]
    rows = tickers.where(F.col("batch_id").isin(last_ids))
    return kpis_by_snapshot(rows).select(id_date_text(F.col("batch_id")).alias("day"), "*")


def daily_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return daily_kpis_frame(tables.tickers(spark, sf_dir))


def kpi_trend_frame(tickers: DataFrame) -> DataFrame:
    """Live KPI history with each snapshot compared to the previous one.

    The window runs over the per-snapshot KPI rows (one per snapshot), not
    over ticker rows.
    """
    hist = kpi_history_frame(tickers, exclude_replays=True).select("batch_id", "count_cryptos", "last_price_avg")
    w = Window.orderBy("batch_id")
    prev_count = F.lag("count_cryptos").over(w)
    prev_avg = F.lag("last_price_avg").over(w)
    return hist.select(
        "batch_id", "count_cryptos", "last_price_avg",
        F.lag("batch_id").over(w).alias("prev_batch_id"),
        (F.col("count_cryptos") - prev_count).alias("count_change"),
        F.when(prev_avg != 0, F.col("last_price_avg") / prev_avg).alias("avg_ratio"),
    )


def kpi_trend(spark: SparkSession, sf_dir: str) -> DataFrame:
    return kpi_trend_frame(tables.tickers(spark, sf_dir))


# Reference SQL (DuckDB, over views named like the tables) stating what the
# KPI queries return; the tests compare the Spark results with it.
def _kpi_select(src: str) -> str:
    return f"""
    SELECT batch_id,
           count(DISTINCT symbol) AS count_cryptos,
           min(price) FILTER (WHERE price <> 0) AS last_price_min,
           max(price) AS last_price_max,
           avg(price) FILTER (WHERE price <> 0) AS last_price_avg,
           {duckdb_utc_text('max(timestamp_ingestion)')} AS latest_ingestion
    FROM (SELECT batch_id, symbol, timestamp_ingestion, {duckdb_read_decimal('lastPrice')} AS price FROM {src})
    GROUP BY batch_id"""


KPI_HISTORY_SQL = _kpi_select("tickers")

KPI_SUMMARY_SQL = f"""
SELECT batch_id, count_cryptos, last_price_min, last_price_max, last_price_avg
FROM ({_kpi_select("(SELECT * FROM tickers WHERE batch_id = (SELECT max(batch_id) FROM tickers))")})"""

KPI_JOB_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS created_at
FROM ({_kpi_select("(SELECT * FROM tickers WHERE batch_id = (SELECT max(batch_id) FROM tickers))")})"""

KPI_JOB_LIVE_ONLY_SQL = f"""
SELECT *, CAST(NULL AS VARCHAR) AS created_at
FROM ({_kpi_select("(SELECT * FROM tickers WHERE batch_id = (SELECT max(batch_id) FROM tickers WHERE right(batch_id, 5) <> '_test'))")})"""

DAILY_KPIS_SQL = f"""
SELECT left(batch_id, 4) || '-' || substr(batch_id, 5, 2) || '-' || substr(batch_id, 7, 2) AS day, k.*
FROM ({_kpi_select('''(SELECT * FROM tickers WHERE batch_id IN
        (SELECT max(batch_id) FROM tickers GROUP BY left(batch_id, 8)))''')}) k"""

KPI_TREND_SQL = f"""
SELECT batch_id, count_cryptos, last_price_avg,
       lag(batch_id) OVER w AS prev_batch_id,
       count_cryptos - lag(count_cryptos) OVER w AS count_change,
       CASE WHEN lag(last_price_avg) OVER w <> 0 THEN last_price_avg / lag(last_price_avg) OVER w END AS avg_ratio
FROM ({_kpi_select("(SELECT * FROM tickers WHERE batch_id NOT LIKE '%\\_test' ESCAPE '\\')")})
WINDOW w AS (ORDER BY batch_id)"""
