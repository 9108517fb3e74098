"""Per-pair views of the history: presence, price range, spellings, counts.

Grouping by symbol meets the hot pair (one pair can hold a large share of
all rows). Every aggregate here is decomposable, so Spark combines rows in
each task before the shuffle and the hot pair costs one row per task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tickerscope.functions.numbers import duckdb_read_decimal, read_decimal, strip_ws
from tickerscope.operators.snapshots import live_only
from tickerscope.sources import tables


def normalized_symbol(c: Column) -> Column:
    """Symbol without surrounding white space, letters upper-cased."""
    return F.upper(strip_ws(c))


def symbol_presence_frame(tickers: DataFrame, exclude_replays: bool = True) -> DataFrame:
    """First and last snapshot of every pair, and how often it was seen."""
    rows = live_only(tickers) if exclude_replays else tickers
    bounds = rows.agg(F.min("batch_id").alias("lo"), F.max("batch_id").alias("hi")).first()
    per = rows.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.min("batch_id").alias("first_batch_id"),
        F.max("batch_id").alias("last_batch_id"),
        F.count_distinct("batch_id").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
    )
    return per.select("*", (F.col("first_batch_id") > F.lit(bounds["lo"])).alias("listed_late"),
                      (F.col("last_batch_id") < F.lit(bounds["hi"])).alias("gone_early"))


def symbol_presence(spark: SparkSession, sf_dir: str) -> DataFrame:
    return symbol_presence_frame(tables.tickers(spark, sf_dir))


def symbol_price_range_frame(tickers: DataFrame) -> DataFrame:
    """Lowest, highest and mean last price per pair, with the KPI rules for zeros."""
    p = read_decimal("lastPrice")
    priced = F.when(p != 0, p)
    return tickers.where(F.col("symbol").isNotNull()).groupBy("symbol").agg(
        F.count(F.lit(1)).alias("rows"), F.min(priced).alias("price_min"), F.max(p).alias("price_max"),
        F.avg(priced).alias("price_avg"))


def symbol_price_range(spark: SparkSession, sf_dir: str) -> DataFrame:
    return symbol_price_range_frame(tables.tickers(spark, sf_dir))


def symbol_case_conflicts_frame(tickers: DataFrame) -> DataFrame:
    """Pairs stored under several spellings differing only in case or white space.

    The distinct-snapshot count makes Spark aggregate ``(normalized,
    batch_id)`` partially first, so the spelling set per pair is built from
    a handful of rows per task.
    """
    rows = tickers.where(F.col("symbol").isNotNull()).select(
        normalized_symbol(F.col("symbol")).alias("normalized"), "symbol", "batch_id")
    out = rows.groupBy("normalized").agg(
        F.array_sort(F.collect_set("symbol")).alias("variants"),
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("batch_id").alias("snapshots"),
    )
    return out.where(F.size("variants") >= 2)


def symbol_case_conflicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return symbol_case_conflicts_frame(tables.tickers(spark, sf_dir))


def distinct_symbols_history_frame(tickers: DataFrame) -> DataFrame:
    """Exact distinct pairs ever stored, raw and normalised; snapshots; rows."""
    norm = normalized_symbol(F.col("symbol"))
    return tickers.agg(
        F.count_distinct("symbol").alias("symbols"),
        F.count_distinct(F.when(norm != "", norm)).alias("normalized_symbols"),
        F.count_distinct("batch_id").alias("snapshots"),
        F.count(F.lit(1)).alias("rows"),
    )


def distinct_symbols_history(spark: SparkSession, sf_dir: str) -> DataFrame:
    return distinct_symbols_history_frame(tables.tickers(spark, sf_dir))


APPROX_RSD = 0.01


def approx_distinct_symbols_frame(tickers: DataFrame, rsd: float = APPROX_RSD) -> DataFrame:
    """HyperLogLog++ estimate of distinct pairs per snapshot (fixed-size state per group)."""
    return tickers.groupBy("batch_id").agg(
        F.approx_count_distinct("symbol", rsd).cast("double").alias("approx_symbols"))


def approx_distinct_symbols(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_distinct_symbols_frame(tables.tickers(spark, sf_dir))


QUANTILE_ACCURACY = 10_000


def approx_price_quantiles_frame(tickers: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median, 90th and 99th percentile of finite non-zero prices per snapshot.

    A Greenwald-Khanna sketch per snapshot (rank error about n/accuracy),
    merged across tasks; each result is one of the input prices.
    """
    p = read_decimal("lastPrice")
    rows = tickers.select("batch_id", p.alias("p")).where(
        (F.col("p") != 0) & ~F.isnan("p") & (F.abs("p") != F.lit(float("inf"))))
    q = F.percentile_approx("p", [0.5, 0.9, 0.99], accuracy)
    out = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("n"), q.alias("q"))
    return out.select("batch_id", "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"),
                      F.col("q")[2].alias("p99"))


def approx_price_quantiles(spark: SparkSession, sf_dir: str) -> DataFrame:
    return approx_price_quantiles_frame(tables.tickers(spark, sf_dir))


# Reference SQL (DuckDB) for the per-pair queries.
def _sql():
    live = "(SELECT * FROM tickers WHERE batch_id NOT LIKE '%\\_test' ESCAPE '\\')"
    norm = "upper(regexp_replace(symbol, '^\\s+|\\s+$', '', 'g'))"
    presence = f"""
    SELECT symbol, min(batch_id) AS first_batch_id, max(batch_id) AS last_batch_id,
           count(DISTINCT batch_id) AS snapshots, count(*) AS rows,
           min(batch_id) > (SELECT min(batch_id) FROM {live}) AS listed_late,
           max(batch_id) < (SELECT max(batch_id) FROM {live}) AS gone_early
    FROM {live} WHERE symbol IS NOT NULL GROUP BY symbol"""
    price_range = f"""
    SELECT symbol, count(*) AS rows, min(p) FILTER (WHERE p <> 0) AS price_min, max(p) AS price_max,
           avg(p) FILTER (WHERE p <> 0) AS price_avg
    FROM (SELECT symbol, {duckdb_read_decimal('lastPrice')} AS p FROM tickers WHERE symbol IS NOT NULL)
    GROUP BY symbol"""
    conflicts = f"""
    SELECT {norm} AS normalized, list_sort(list(DISTINCT symbol)) AS variants, count(*) AS rows,
           count(DISTINCT batch_id) AS snapshots
    FROM tickers WHERE symbol IS NOT NULL GROUP BY 1 HAVING count(DISTINCT symbol) >= 2"""
    distinct = f"""
    SELECT count(DISTINCT symbol) AS symbols,
           count(DISTINCT CASE WHEN {norm} <> '' THEN {norm} END) AS normalized_symbols,
           count(DISTINCT batch_id) AS snapshots, count(*) AS rows
    FROM tickers"""
    return presence, price_range, conflicts, distinct


SYMBOL_PRESENCE_SQL, SYMBOL_PRICE_RANGE_SQL, SYMBOL_CASE_CONFLICTS_SQL, DISTINCT_SYMBOLS_HISTORY_SQL = _sql()
