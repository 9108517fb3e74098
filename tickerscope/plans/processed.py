"""A clean, typed table beside the raw store, with every poll once.

The raw store keeps what the exchange sent, as text and as often as it was stored. Analysts get numbers,
times and tidy symbols instead; rows that can't be placed go to a quarantine table with a reason.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.functions.numbers import duckdb_read_decimal, read_decimal, strip_ws
from tickerscope.functions.timefmt import utc_date_text
from tickerscope.operators.candles import publish_by_day
from tickerscope.sources import tables
from tickerscope.workspace import run_folder

#: The first millisecond of the year 3000; usable times lie between 1970 and it.
END_MS = 32_503_680_000_000
TIMES, COUNTS = ["openTime", "closeTime"], ["count", "firstId", "lastId"]
NUMBERS = [n for n in schemas.TICKER_NAMES if n not in ("symbol", *TIMES, *COUNTS)]
FIELDS = ["symbol", *TIMES, *COUNTS, *NUMBERS]


def in_range(ms: Column) -> Column:
    return F.coalesce((ms >= 0) & (ms < END_MS), F.lit(False))


def unusable_reason(tickers: DataFrame) -> Column:
    """Why a row can't be placed, or NULL: it has no symbol, or no time between 1970 and 2999."""
    blank = F.coalesce(strip_ws(tickers.symbol) == "", F.lit(True))
    return F.when(blank, "symbol_missing").when(~in_range(tickers.closeTime), "close_time_unusable")


def clean_fields(rows: DataFrame) -> DataFrame:
    """``batch_id`` and the 21 ticker fields in their proper types; symbols trimmed and in upper case."""
    def number(name: str) -> Column:
        value = read_decimal(name)
        return F.when(value == 0, F.lit(0.0)).otherwise(value).alias(name)

    times = [F.when(in_range(F.col(t)), F.timestamp_millis(t)).alias(t) for t in TIMES]
    return rows.select("batch_id", F.upper(strip_ws("symbol")).alias("symbol"), *times, *COUNTS, *[number(n) for n in NUMBERS])


def processed_frame(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """One row per distinct poll of the usable rows, with its assets, its first snapshot and how often it is stored."""
    polls = clean_fields(tickers.where(unusable_reason(tickers).isNull())).groupBy(*FIELDS).agg(
        F.min("batch_id").alias("first_batch_id"), F.count("*").alias("stored_rows"))
    return polls.join(pairs.select("symbol", "base_asset", "quote_asset"), "symbol", "left").select(
        "symbol", "base_asset", "quote_asset", *FIELDS[1:], "first_batch_id", "stored_rows")


def process_history(tickers: DataFrame, pairs: DataFrame, processed_root: str, quarantine_root: str) -> DataFrame:
    """Write the clean rows by day and the unusable ones by reason; return the clean table. A rerun replaces both."""
    clean = processed_frame(tickers, pairs)
    publish_by_day(clean.withColumn("day", utc_date_text(F.col("closeTime"))), processed_root)
    (tickers.withColumn("reason", unusable_reason(tickers)).where("reason is not null")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("reason").parquet(quarantine_root))
    return tickers.sparkSession.read.schema(clean.schema).parquet(processed_root).select(*clean.columns)


def processed_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    root = run_folder(spark, "processed_history")
    return process_history(tables.tickers(spark, sf_dir), tables.pairs(spark, sf_dir), f"{root}/processed", f"{root}/quarantine")


def _number_sql(name: str) -> str:
    value = duckdb_read_decimal(f'"{name}"')
    return f'CASE WHEN {value} = 0 THEN 0.0 ELSE {value} END AS "{name}"'


# Reference SQL (DuckDB) stating what the table holds.
PROCESSED_HISTORY_SQL = f"""
WITH clean AS (
  SELECT batch_id, upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g')) AS symbol,
         CASE WHEN openTime >= 0 AND openTime < {END_MS} THEN make_timestamp(openTime * 1000)::TIMESTAMPTZ END AS openTime,
         make_timestamp(closeTime * 1000)::TIMESTAMPTZ AS closeTime, "count", firstId, lastId, {", ".join(map(_number_sql, NUMBERS))}
  FROM tickers WHERE closeTime >= 0 AND closeTime < {END_MS} AND regexp_replace(symbol, '^\\s+|\\s+$', '', 'g') <> ''),
polls AS (SELECT * EXCLUDE batch_id, min(batch_id) AS first_batch_id, count(*) AS stored_rows FROM clean GROUP BY ALL)
SELECT p.symbol, base_asset, quote_asset, p.* EXCLUDE symbol FROM polls p LEFT JOIN pairs ON pairs.symbol = p.symbol"""
