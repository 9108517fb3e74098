"""Top and bottom rows by quote volume, per snapshot and for the newest one.

A row is rankable when its price (``lastPrice``) is neither NULL nor 0 and
its volume (``quoteVolume``) is not NULL; NULL symbols, zero volumes and
repeated rows stay. ``asc`` ranks by volume ascending and ``desc`` by
volume descending (NaN above every number in both), ties broken by symbol
ascending with NULLs last, then by price ascending.

Every ranking is ``row_number() <= k`` over a window, which Catalyst turns
into a partial per-task limit before the shuffle (``WindowGroupLimit``), so
even a huge snapshot sends only ``k`` rows per task and direction.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.functions.numbers import duckdb_read_decimal, is_finite, read_decimal
from tickerscope.operators.snapshots import newest_snapshot
from tickerscope.sources import tables
from tickerscope.workspace import checkpoint_root

TOP_K = 20
DIRECTIONS = ("asc", "desc")


def rankable(df: DataFrame) -> DataFrame:
    """batch_id, symbol, price and volume of the rankable rows."""
    p, v = read_decimal("lastPrice"), read_decimal("quoteVolume")
    return (
        df.select("batch_id", "symbol", p.alias("lastPrice"), v.alias("quoteVolume"))
        .where((F.col("lastPrice") != 0) & F.col("quoteVolume").isNotNull())
    )


def _order(direction: Column) -> list[Column]:
    vol = F.col("quoteVolume")
    return [
        F.when(direction == "asc", vol).asc_nulls_last(),
        F.when(direction == "desc", vol).desc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("lastPrice").asc(),
    ]


def rank_rows(rows: DataFrame, k: int = TOP_K) -> DataFrame:
    """Rank rows that already carry ``direction``, price and volume, keeping ``rank <= k``."""
    w = Window.partitionBy("batch_id", "direction").orderBy(*_order(F.col("direction")))
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("batch_id", "direction", F.col("rank").cast("bigint").alias("rank"),
                         "symbol", "lastPrice", "quoteVolume")


def rank_by_volume(df: DataFrame, k: int = TOP_K, directions=DIRECTIONS) -> DataFrame:
    """``batch_id, direction, rank, symbol, lastPrice, quoteVolume`` per snapshot.

    One scan serves both directions: each rankable row is emitted once per
    direction and ranked within ``(batch_id, direction)``.
    """
    rows = rankable(df).withColumn("direction", F.explode(F.array(*[F.lit(d) for d in directions])))
    return rank_rows(rows, k)


def newest_rankings(tickers: DataFrame, k: int = TOP_K, exclude_replays: bool = False) -> DataFrame:
    """Both rankings of the newest snapshot only."""
    _, rows = newest_snapshot(tickers, exclude_replays)
    return rank_by_volume(rows, k)


def _one_direction(spark: SparkSession, sf_dir: str, direction: str) -> DataFrame:
    _, rows = newest_snapshot(tables.tickers(spark, sf_dir))
    ranked = rank_by_volume(rows, TOP_K, directions=(direction,))
    return ranked.select("batch_id", "rank", "symbol", "lastPrice", "quoteVolume")


def top_by_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 rankable rows of the newest snapshot with the highest volume."""
    return _one_direction(spark, sf_dir, "desc")


def bottom_by_volume(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 rankable rows of the newest snapshot with the lowest volume."""
    return _one_direction(spark, sf_dir, "asc")


def ranking_history_frame(tickers: DataFrame, k: int = TOP_K) -> DataFrame:
    return rank_by_volume(tickers, k)


def top_movers_frame(tickers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Biggest gainers and losers of the newest snapshot by 24-hour change percent."""
    newest, rows = newest_snapshot(tickers)
    pct = read_decimal("priceChangePercent")
    rows = rows.select("symbol", "lastPrice", pct.alias("pct")).where(is_finite(F.col("pct")))
    rows = rows.withColumn("direction", F.explode(F.array(F.lit("gainers"), F.lit("losers"))))
    d = F.col("direction")
    w = Window.partitionBy("direction").orderBy(
        F.when(d == "gainers", F.col("pct")).desc_nulls_last(),
        F.when(d == "losers", F.col("pct")).asc_nulls_last(),
        F.col("symbol").asc_nulls_last(),
        F.col("lastPrice").asc_nulls_last(),
    )
    ranked = rows.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select(F.lit(newest).alias("batch_id"), "direction", F.col("rank").cast("bigint").alias("rank"),
                         "symbol", "pct")


def top_movers(spark: SparkSession, sf_dir: str) -> DataFrame:
    return top_movers_frame(tables.tickers(spark, sf_dir))


def volume_concentration_frame(tickers: DataFrame, k: int = TOP_K) -> DataFrame:
    """Share of each snapshot's quote volume held by its ``k`` largest rows.

    Counted rows: price neither NULL nor 0 and a finite volume. Totals are a
    hash aggregate; the top rows come from a per-task limited window; the
    two one-row-per-snapshot results are then joined.
    """
    rows = rankable(tickers).where(is_finite(F.col("quoteVolume")))
    totals = rows.groupBy("batch_id").agg(F.count(F.lit(1)).alias("counted_rows"),
                                          F.sum("quoteVolume").alias("total_volume"))
    w = Window.partitionBy("batch_id").orderBy(F.col("quoteVolume").desc())
    top = (rows.withColumn("r", F.row_number().over(w)).where(F.col("r") <= k)
           .groupBy("batch_id").agg(F.sum("quoteVolume").alias("top20_volume")))
    out = totals.join(top, "batch_id")
    return out.select("batch_id", "counted_rows", "total_volume", "top20_volume",
                      F.when(F.col("total_volume") != 0, F.col("top20_volume") / F.col("total_volume"))
                      .alias("top20_share"))


def volume_concentration(spark: SparkSession, sf_dir: str) -> DataFrame:
    return volume_concentration_frame(tables.tickers(spark, sf_dir))


def ranking_turnover_frame(tickers: DataFrame, k: int = TOP_K) -> DataFrame:
    """How the top-``k`` symbols by volume change from one snapshot to the next.

    Works on the small per-snapshot symbol sets (at most ``k`` each) and on
    the list of snapshot ids; no ticker row is shuffled more than once.
    """
    checkpoint_root(tickers.sparkSession)
    # Written once to the checkpoint folder: both joins below read it instead of re-ranking the history.
    top = (rank_by_volume(tickers, k, directions=("desc",))
           .where(F.col("symbol").isNotNull()).select("batch_id", "symbol").distinct()).checkpoint()
    ids = tickers.select("batch_id").distinct()
    pairs = (ids.withColumn("prev_batch_id", F.lag("batch_id").over(Window.orderBy("batch_id")))
             .where(F.col("prev_batch_id").isNotNull()))
    cur = pairs.join(top, "batch_id").select("batch_id", "prev_batch_id", "symbol", F.lit(1).alias("in_cur"),
                                              F.lit(0).alias("in_prev"))
    prev = pairs.join(top.withColumnRenamed("batch_id", "prev_batch_id"), "prev_batch_id").select(
        "batch_id", "prev_batch_id", "symbol", F.lit(0).alias("in_cur"), F.lit(1).alias("in_prev"))
    per_symbol = cur.unionByName(prev).groupBy("batch_id", "prev_batch_id", "symbol").agg(
        F.max("in_cur").alias("c"), F.max("in_prev").alias("p"))
    counts = per_symbol.groupBy("batch_id", "prev_batch_id").agg(
        F.count_if((F.col("c") == 1) & (F.col("p") == 1)).alias("kept"),
        F.count_if((F.col("c") == 1) & (F.col("p") == 0)).alias("entered"),
        F.count_if((F.col("c") == 0) & (F.col("p") == 1)).alias("left"),
    )
    out = pairs.join(counts, ["batch_id", "prev_batch_id"], "left")
    return out.select("batch_id", "prev_batch_id",
                      *[F.coalesce(F.col(c), F.lit(0)).cast("bigint").alias(c) for c in ("kept", "entered", "left")])


def ranking_turnover(spark: SparkSession, sf_dir: str) -> DataFrame:
    return ranking_turnover_frame(tables.tickers(spark, sf_dir))


# Reference SQL (DuckDB) for the ranking queries.
def _ranked_sql(src: str, directions=("asc", "desc")) -> str:
    parts = []
    for d in directions:
        vol = "quoteVolume ASC" if d == "asc" else "quoteVolume DESC"
        parts.append(f"""
        SELECT batch_id, '{d}' AS direction,
               row_number() OVER (PARTITION BY batch_id ORDER BY {vol}, symbol ASC NULLS LAST, lastPrice ASC) AS rank,
               symbol, lastPrice, quoteVolume
        FROM r""")
    return f"""
    WITH r AS (SELECT * FROM (SELECT batch_id, symbol, {duckdb_read_decimal('lastPrice')} AS lastPrice,
                                     {duckdb_read_decimal('quoteVolume')} AS quoteVolume FROM {src})
               WHERE lastPrice <> 0 AND quoteVolume IS NOT NULL)
    SELECT * FROM ({' UNION ALL '.join(parts)}) WHERE rank <= 20"""


_NEWEST = "(SELECT * FROM tickers WHERE batch_id = (SELECT max(batch_id) FROM tickers))"

RANKING_HISTORY_SQL = _ranked_sql("tickers")
TOP_BY_VOLUME_SQL = f"SELECT batch_id, rank, symbol, lastPrice, quoteVolume FROM ({_ranked_sql(_NEWEST, ('desc',))})"
BOTTOM_BY_VOLUME_SQL = f"SELECT batch_id, rank, symbol, lastPrice, quoteVolume FROM ({_ranked_sql(_NEWEST, ('asc',))})"


def _movers_sql() -> str:
    return f"""
    WITH r AS (SELECT * FROM (SELECT batch_id, symbol, lastPrice, {duckdb_read_decimal('priceChangePercent')} AS pct
                              FROM {_NEWEST}) WHERE isfinite(pct))
    SELECT * FROM (
      SELECT batch_id, 'gainers' AS direction,
             row_number() OVER (ORDER BY pct DESC, symbol ASC NULLS LAST, lastPrice ASC NULLS LAST) AS rank, symbol, pct
      FROM r
      UNION ALL
      SELECT batch_id, 'losers', row_number() OVER (ORDER BY pct ASC, symbol ASC NULLS LAST, lastPrice ASC NULLS LAST),
             symbol, pct
      FROM r) WHERE rank <= 20"""


TOP_MOVERS_SQL = _movers_sql()


def _concentration_sql() -> str:
    return f"""
    WITH r AS (SELECT * FROM (SELECT batch_id, {duckdb_read_decimal('lastPrice')} AS p,
                                     {duckdb_read_decimal('quoteVolume')} AS v FROM tickers)
               WHERE p <> 0 AND isfinite(v)),
    k AS (SELECT batch_id, v, row_number() OVER (PARTITION BY batch_id ORDER BY v DESC) AS rn FROM r),
    t AS (SELECT batch_id, sum(v) AS top20_volume FROM k WHERE rn <= 20 GROUP BY batch_id),
    a AS (SELECT batch_id, count(*) AS counted_rows, sum(v) AS total_volume FROM r GROUP BY batch_id)
    SELECT a.batch_id, counted_rows, total_volume, top20_volume,
           CASE WHEN total_volume <> 0 THEN top20_volume / total_volume END AS top20_share
    FROM a JOIN t USING (batch_id)"""


VOLUME_CONCENTRATION_SQL = _concentration_sql()

RANKING_TURNOVER_SQL = f"""
WITH top AS (SELECT DISTINCT batch_id, symbol FROM ({_ranked_sql("tickers", ("desc",))}) WHERE symbol IS NOT NULL),
ids AS (SELECT batch_id, lag(batch_id) OVER (ORDER BY batch_id) AS prev_batch_id
        FROM (SELECT DISTINCT batch_id FROM tickers))
SELECT batch_id, prev_batch_id,
  (SELECT count(*) FROM top a WHERE a.batch_id = ids.batch_id
     AND a.symbol IN (SELECT symbol FROM top b WHERE b.batch_id = ids.prev_batch_id)) AS kept,
  (SELECT count(*) FROM top a WHERE a.batch_id = ids.batch_id
     AND a.symbol NOT IN (SELECT symbol FROM top b WHERE b.batch_id = ids.prev_batch_id)) AS entered,
  (SELECT count(*) FROM top b WHERE b.batch_id = ids.prev_batch_id
     AND b.symbol NOT IN (SELECT symbol FROM top a WHERE a.batch_id = ids.batch_id)) AS "left"
FROM ids WHERE prev_batch_id IS NOT NULL"""
