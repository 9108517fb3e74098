"""Figures that keep currencies apart: prices and volumes are stated in a pair's quote asset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.functions.numbers import duckdb_read_decimal, is_finite, read_decimal
from tickerscope.functions.timefmt import duckdb_utc_text
from tickerscope.operators.kpis import kpi_aggregates
from tickerscope.operators.rankings import TOP_K
from tickerscope.sources import tables

COMMON_CURRENCY = "USDT"


def quote_asset_kpis_frame(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """The market KPIs per snapshot and quote asset; rows without a listed symbol form a group with NULL."""
    listed = tickers.join(pairs.select("symbol", "quote_asset"), "symbol", "left")
    return listed.groupBy("batch_id", "quote_asset").agg(*kpi_aggregates())


def quote_asset_kpis(spark: SparkSession, sf_dir: str) -> DataFrame:
    return quote_asset_kpis_frame(tables.tickers(spark, sf_dir), tables.pairs(spark, sf_dir))


def exchange_rates(priced: DataFrame) -> DataFrame:
    """``batch_id, quote_asset, rate`` from ``priced`` (``batch_id, base_asset, quote_asset, price``): units of the common currency.

    An asset traded in both currencies prices one in the other; the rate is the median over these assets.
    """
    common = priced.where(F.col("quote_asset") == COMMON_CURRENCY).select("batch_id", "base_asset", F.col("price").alias("common_price"))
    other = priced.where(F.col("quote_asset") != COMMON_CURRENCY)
    rates = other.join(common, ["batch_id", "base_asset"]).groupBy("batch_id", "quote_asset").agg(
        F.median(F.col("common_price") / F.col("price")).alias("rate"))
    return rates.unionByName(priced.select("batch_id").distinct().select("batch_id", F.lit(COMMON_CURRENCY).alias("quote_asset"), F.lit(1.0).alias("rate")))


def usdt_volume_ranking_frame(tickers: DataFrame, pairs: DataFrame, k: int = TOP_K) -> DataFrame:
    """The ``k`` most traded pairs of every snapshot by quote volume in one currency, ties by symbol.

    A pair counts with the medians of its usable prices and volumes in the snapshot; pairs without either, or
    whose quote asset has no rate there, are left out.
    """
    price, volume = read_decimal("lastPrice"), read_decimal("quoteVolume")
    rows = tickers.select("batch_id", "symbol", price.alias("price"), volume.alias("volume")).select(
        "batch_id", "symbol", F.when((F.col("price") > 0) & is_finite(F.col("price")), F.col("price")).alias("price"),
        F.when((F.col("volume") >= 0) & is_finite(F.col("volume")), F.col("volume")).alias("volume"))
    each = rows.groupBy("batch_id", "symbol").agg(F.median("price").alias("price"), F.median("volume").alias("volume")).join(pairs, "symbol")
    priced = each.where(F.col("price").isNotNull())
    valued = (priced.where(F.col("volume").isNotNull()).join(exchange_rates(priced), ["batch_id", "quote_asset"])
              .withColumn("volume_usdt", F.col("volume") * F.col("rate")))
    best = Window.partitionBy("batch_id").orderBy(F.desc("volume_usdt"), "symbol")
    return valued.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "batch_id", F.col("rank").cast("bigint").alias("rank"), "symbol", "quote_asset", "rate", "volume_usdt")


def usdt_volume_ranking(spark: SparkSession, sf_dir: str) -> DataFrame:
    return usdt_volume_ranking_frame(tables.tickers(spark, sf_dir), tables.pairs(spark, sf_dir))


# Reference SQL (DuckDB) stating what the queries return.
QUOTE_ASSET_KPIS_SQL = f"""
SELECT batch_id, quote_asset, count(DISTINCT symbol), min(price) FILTER (WHERE price <> 0), max(price),
       avg(price) FILTER (WHERE price <> 0), {duckdb_utc_text('max(timestamp_ingestion)')}
FROM (SELECT batch_id, quote_asset, t.symbol, timestamp_ingestion, {duckdb_read_decimal('lastPrice')} AS price
      FROM tickers t LEFT JOIN pairs p ON t.symbol = p.symbol)
GROUP BY batch_id, quote_asset"""

USDT_VOLUME_RANKING_SQL = f"""
WITH rows AS (SELECT batch_id, symbol, {duckdb_read_decimal('lastPrice')} AS p, {duckdb_read_decimal('quoteVolume')} AS v FROM tickers),
     each AS (SELECT batch_id, r.symbol, base_asset, quote_asset, median(p) FILTER (WHERE p > 0 AND isfinite(p)) AS price,
                     median(v) FILTER (WHERE v >= 0 AND isfinite(v)) AS volume
              FROM rows r JOIN pairs ON pairs.symbol = r.symbol GROUP BY ALL),
     rates AS (SELECT batch_id, o.quote_asset, median(u.price / o.price) AS rate FROM each u JOIN each o USING (batch_id, base_asset)
               WHERE u.quote_asset = 'USDT' AND o.quote_asset <> 'USDT' AND u.price > 0 AND o.price > 0 GROUP BY ALL),
     valued AS (SELECT e.*, CASE WHEN e.quote_asset = 'USDT' THEN 1.0 ELSE rate END AS rate
                FROM each e LEFT JOIN rates USING (batch_id, quote_asset))
SELECT batch_id, row_number() OVER (PARTITION BY batch_id ORDER BY volume * rate DESC, symbol) AS rank, symbol, quote_asset, rate, volume * rate
FROM valued WHERE price IS NOT NULL AND volume * rate IS NOT NULL QUALIFY rank <= 20"""
