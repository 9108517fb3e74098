"""Price series of pairs: daily candles, an index for each market, hourly prices, risk and halts.

Live rows alone count, as replays only repeat old prices. First and last prices are the least and the
greatest of a struct that starts with the time, so they are combined within each task before the shuffle
and a pair may hold any share of all rows. Windows run over the reduced rows alone: a row per pair and day,
hour or snapshot.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.functions.numbers import duckdb_read_decimal, is_finite, read_decimal
from tickerscope.functions.timefmt import utc_date_text
from tickerscope.operators.snapshots import live_only
from tickerscope.sources import tables
from tickerscope.workspace import run_folder

HOUR_MS = 3_600_000
#: The first millisecond of year 1 and of year 10000; other times have no date and are left out.
FIRST_MS, END_MS = -62_135_596_800_000, 253_402_300_800_000
INDEX_START = 100.0


def priced_rows(tickers: DataFrame) -> DataFrame:
    """``symbol, closeTime, lastId, price`` of live rows with a symbol, a time and a finite price above 0."""
    rows = live_only(tickers).select("symbol", "closeTime", "lastId", read_decimal("lastPrice").alias("price"))
    return rows.where(F.col("symbol").isNotNull() & (F.col("closeTime") >= FIRST_MS) & (F.col("closeTime") < END_MS)
                      & (F.col("price") > 0) & is_finite(F.col("price")))


def daily_candles_frame(tickers: DataFrame) -> DataFrame:
    """One row per pair and UTC day with usable rows: the first, greatest, least and last price.

    Rows are ordered by ``closeTime``, ``lastId`` (NULL lowest) and price. ``polls`` counts different times.
    """
    poll = F.struct("closeTime", "lastId", "price")
    return (priced_rows(tickers).groupBy("symbol", utc_date_text(F.timestamp_millis("closeTime")).alias("day"))
            .agg(F.min(poll).alias("first"), F.max("price").alias("high"), F.min("price").alias("low"), F.max(poll).alias("last"),
                 F.count_distinct("closeTime").alias("polls"))
            .select("symbol", "day", F.col("first.price").alias("open"), "high", "low", F.col("last.price").alias("close"), "polls"))


def publish_by_day(rows: DataFrame, root: str) -> None:
    """Write ``rows`` to a table partitioned by ``day``; the days written before are replaced."""
    (rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("day").parquet(root))


def daily_candles(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the candles of the whole history to a table for dashboards and return them."""
    candles = daily_candles_frame(tables.tickers(spark, sf_dir))
    root = f"{run_folder(spark, 'daily_candles')}/candles"
    publish_by_day(candles, root)
    return spark.read.schema(candles.schema).parquet(root).select(*candles.columns)


def daily_growth(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """``symbol, quote_asset, day, close, before``: closes, each with the one on its market's previous day.

    A market is a quote asset, and its previous day is the last one before with any close of it. ``before`` is
    NULL where the pair has none on that day.
    """
    closes = daily_candles_frame(tickers).select("symbol", "day", "close").join(pairs.select("symbol", "quote_asset"), "symbol")
    own = Window.partitionBy("symbol").orderBy("day")
    market = closes.select("quote_asset", "day").distinct().select(
        "quote_asset", "day", F.lag("day").over(Window.partitionBy("quote_asset").orderBy("day")).alias("previous"))
    with_last = closes.select("*", F.lag("day").over(own).alias("last_day"), F.lag("close").over(own).alias("last_close"))
    return with_last.join(market, ["quote_asset", "day"]).select(
        "symbol", "quote_asset", "day", "close", F.when(F.col("last_day") == F.col("previous"), F.col("last_close")).alias("before"))


def market_growth(growth: DataFrame) -> DataFrame:
    """Per market and day the pairs compared and the mean logarithm of their growth."""
    return growth.groupBy("quote_asset", "day").agg(F.count("before").alias("pairs_compared"),
                                                    F.avg(F.ln("close") - F.ln("before")).alias("log_growth"))


def market_index_frame(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """A chained daily index for each quote asset, 100 on its first day.

    ``growth`` is the geometric mean over the pairs with a close on the day and on the market's previous one,
    so a pair's price level doesn't matter; where no pair has both it is NULL and the index stays.
    """
    days = Window.partitionBy("quote_asset").orderBy("day")
    chained = F.lit(INDEX_START) * F.exp(F.sum(F.coalesce("log_growth", F.lit(0.0))).over(days))
    return market_growth(daily_growth(tickers, pairs)).select(
        "quote_asset", "day", "pairs_compared", F.exp("log_growth").alias("growth"), chained.alias("index_value"))


def market_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    return market_index_frame(tables.tickers(spark, sf_dir), tables.pairs(spark, sf_dir))


def pair_risk_frame(tickers: DataFrame, pairs: DataFrame) -> DataFrame:
    """Per pair: how much its daily returns swing, how they follow its market, and its worst fall.

    Returns are logarithms over the market's previous day. ``beta`` is NULL for fewer than two returns and
    where the market hardly moved (variance below 1e-12).
    """
    growth = daily_growth(tickers, pairs)
    peak = F.max("close").over(Window.partitionBy("symbol").orderBy("day"))
    own = growth.select("symbol", "quote_asset", "day", (F.ln("close") - F.ln("before")).alias("own"), (1 - F.col("close") / peak).alias("fall"))
    market = market_growth(growth).select("quote_asset", "day", F.col("log_growth").alias("market"))
    both = own.join(market, ["quote_asset", "day"]).withColumn("market", F.when(F.col("own").isNotNull(), F.col("market")))
    swing = F.var_samp("market")
    return both.groupBy("symbol", "quote_asset").agg(
        F.count("own").alias("returns"), F.stddev_samp("own").alias("volatility"),
        F.when(swing >= 1e-12, F.covar_samp("own", "market") / swing).alias("beta"), F.max("fall").alias("max_drawdown"))


def pair_risk(spark: SparkSession, sf_dir: str) -> DataFrame:
    return pair_risk_frame(tables.tickers(spark, sf_dir), tables.pairs(spark, sf_dir))


def trading_halts_frame(tickers: DataFrame) -> DataFrame:
    """Every longest run of live snapshots in which a pair had only zero prices.

    Negative, unreadable and non-finite prices are ignored. The prices before and after a halt are the last
    non-zero ones of the snapshots around it.
    """
    price = read_decimal("lastPrice")
    rows = live_only(tickers).select("symbol", "batch_id", "closeTime", "lastId", price.alias("price"))
    rows = rows.where(F.col("symbol").isNotNull() & (F.col("price") >= 0) & is_finite(F.col("price")))
    last = F.max(F.when(F.col("price") > 0, F.struct("closeTime", "lastId", "price")))
    seen = rows.groupBy("symbol", "batch_id").agg(last.alias("last")).select("symbol", "batch_id", F.col("last.price").alias("price"))
    order = Window.partitionBy("symbol").orderBy("batch_id")
    # A halt's snapshots share the number of trading snapshots before them.
    traded = seen.select("*", F.count("price").over(order).alias("run"), F.lag("price").over(order).alias("before"),
                         F.lead("price").over(order).alias("after"), F.lead("batch_id").over(order).alias("next"))
    return (traded.where("price is null").groupBy("symbol", "run")
            .agg(F.min("batch_id").alias("from_batch_id"), F.max("batch_id").alias("to_batch_id"), F.count("*").alias("snapshots"),
                 F.max(F.struct("batch_id", "next", "after")).alias("end"), F.min(F.struct("batch_id", "before")).alias("start"))
            .select("symbol", "from_batch_id", "to_batch_id", "snapshots", F.col("end.next").alias("resumed_batch_id"),
                    F.col("start.before").alias("price_before"), F.col("end.after").alias("price_after")))


def trading_halts(spark: SparkSession, sf_dir: str) -> DataFrame:
    return trading_halts_frame(tables.tickers(spark, sf_dir))


def hour_ends(time_ms: Column, until_ms: Column, max_age_hours: int) -> Column:
    """The full hours after ``time_ms``, up to ``max_age_hours`` later, for which a price of that time is the last.

    ``until_ms`` is the time of the next price: from the hour after it on, that one counts.
    """
    first = (F.floor(time_ms / HOUR_MS) + 1) * HOUR_MS
    last = F.least(F.floor((time_ms + max_age_hours * HOUR_MS) / HOUR_MS), F.coalesce(F.floor(until_ms / HOUR_MS), F.lit(END_MS))) * HOUR_MS
    return F.when(first <= last, F.sequence(first, last, F.lit(HOUR_MS).cast("long")))


def hourly_prices_frame(tickers: DataFrame, max_age_hours: int = 24) -> DataFrame:
    """An evenly spaced series per pair: at each full UTC hour the last price before it, if young enough.

    Prices are first reduced to the last of each hour; each then fills the hours up to the next one. Times before
    1970 or after 2999 are left out.
    """
    until = 32_503_680_000_000
    rows = priced_rows(tickers).where(F.col("closeTime").between(0, until - 1))
    last = (rows.groupBy("symbol", F.floor(F.col("closeTime") / HOUR_MS).alias("hour"))
            .agg(F.max(F.struct("closeTime", "lastId", "price")).alias("last")).select("symbol", "last.closeTime", "last.price"))
    following = F.lead("closeTime").over(Window.partitionBy("symbol").orderBy("closeTime"))
    filled = last.select("*", following.alias("following")).select(
        "symbol", "closeTime", "price", F.explode(hour_ends(F.col("closeTime"), F.col("following"), max_age_hours)).alias("end"))
    return filled.select("symbol", F.timestamp_millis("end").alias("hour_end"), "price",
                         ((F.col("end") - F.col("closeTime")) / 1000).alias("age_seconds"))


def hourly_prices(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Publish the hourly series of the whole history, partitioned by day, and return it."""
    prices = hourly_prices_frame(tables.tickers(spark, sf_dir))
    root = f"{run_folder(spark, 'hourly_prices')}/prices"
    publish_by_day(prices.withColumn("day", utc_date_text(F.col("hour_end"))), root)
    return spark.read.schema(prices.schema).parquet(root).select(*prices.columns)


# Reference SQL (DuckDB) stating what the queries return.
_PRICED = f"""
    SELECT * FROM (SELECT symbol, batch_id, closeTime, lastId, {duckdb_read_decimal('lastPrice')} AS price FROM tickers
                   WHERE batch_id NOT LIKE '%\\_test' ESCAPE '\\' AND symbol IS NOT NULL)
    WHERE closeTime >= {FIRST_MS} AND closeTime < {END_MS} AND price > 0 AND isfinite(price)"""

DAILY_CANDLES_SQL = f"""
SELECT symbol, strftime(make_timestamp(closeTime * 1000), '%Y-%m-%d') AS day,
       first(price ORDER BY closeTime, lastId NULLS FIRST, price) AS open, max(price) AS high, min(price) AS low,
       last(price ORDER BY closeTime, lastId NULLS FIRST, price) AS close, count(DISTINCT closeTime) AS polls
FROM ({_PRICED}) GROUP BY ALL"""

_MARKETS = f"""
    closes AS (SELECT quote_asset, c.symbol, day, close FROM ({DAILY_CANDLES_SQL}) c JOIN pairs p ON p.symbol = c.symbol),
    days AS (SELECT quote_asset, day, lag(day) OVER (PARTITION BY quote_asset ORDER BY day) AS previous
             FROM (SELECT DISTINCT quote_asset, day FROM closes)),
    grown AS (SELECT c.*, ln(c.close / b.close) AS own FROM closes c JOIN days USING (quote_asset, day)
              LEFT JOIN closes b ON b.symbol = c.symbol AND b.day = previous),
    market AS (SELECT quote_asset, day, count(own) AS pairs_compared, avg(own) AS log_growth FROM grown GROUP BY ALL)"""

MARKET_INDEX_SQL = f"""
WITH {_MARKETS}
SELECT quote_asset, day, pairs_compared, exp(log_growth) AS growth,
       100 * exp(sum(coalesce(log_growth, 0)) OVER (PARTITION BY quote_asset ORDER BY day)) AS index_value
FROM market"""

PAIR_RISK_SQL = f"""
WITH {_MARKETS},
    falls AS (SELECT *, 1 - close / max(close) OVER (PARTITION BY symbol ORDER BY day) AS fall FROM grown JOIN market USING (quote_asset, day))
SELECT symbol, quote_asset, count(own) AS returns, stddev_samp(own) AS volatility,
       CASE WHEN var_samp(log_growth) FILTER (WHERE own IS NOT NULL) >= 1e-12
            THEN covar_samp(own, log_growth) / var_samp(log_growth) FILTER (WHERE own IS NOT NULL) END AS beta, max(fall) AS max_drawdown
FROM falls GROUP BY ALL"""

HOURLY_PRICES_SQL = f"""
WITH rows AS (SELECT * FROM ({_PRICED}) WHERE closeTime >= 0 AND closeTime < 32503680000000),
     ends AS (SELECT DISTINCT symbol, (closeTime // {HOUR_MS} + h) * {HOUR_MS} AS e FROM rows, range(0, 26) r(h))
SELECT symbol, make_timestamp(e * 1000)::TIMESTAMPTZ AS hour_end, last(price ORDER BY closeTime, lastId NULLS FIRST, price) AS price,
       (e - max(closeTime)) / 1000 AS age_seconds
FROM ends JOIN rows USING (symbol) WHERE closeTime < e AND e - closeTime <= 24 * {HOUR_MS} GROUP BY symbol, e"""

TRADING_HALTS_SQL = f"""
WITH seen AS (
       SELECT symbol, batch_id, last(price ORDER BY closeTime NULLS FIRST, lastId NULLS FIRST, price) FILTER (WHERE price > 0) AS price
       FROM (SELECT *, {duckdb_read_decimal('lastPrice')} AS price FROM tickers
             WHERE batch_id NOT LIKE '%\\_test' ESCAPE '\\' AND symbol IS NOT NULL)
       WHERE price >= 0 AND isfinite(price) GROUP BY ALL),
     runs AS (SELECT *, row_number() OVER w - row_number() OVER (PARTITION BY symbol, price IS NULL ORDER BY batch_id) AS run,
                     lag(price) OVER w AS before, lead(price) OVER w AS after, lead(batch_id) OVER w AS next
              FROM seen WINDOW w AS (PARTITION BY symbol ORDER BY batch_id))
SELECT symbol, min(batch_id), max(batch_id), count(*), arg_max_null(next, batch_id), arg_min_null(before, batch_id), arg_max_null(after, batch_id)
FROM runs WHERE price IS NULL GROUP BY symbol, run"""
