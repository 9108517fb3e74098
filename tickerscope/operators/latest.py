"""Newest row per pair: across the history, per snapshot, and price moves.

"Newest" orders rows by ``closeTime`` (NULL oldest), then ``lastId`` (NULL
lowest), then ``batch_id``. The newest row per key is ``max`` of a struct
whose leading fields are that ordering: a decomposable aggregate, so each
task keeps one candidate per key before the shuffle. A pair holding a
third of all rows therefore sends one row per task, not a third of the
data to one task as a per-key window would.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.functions.numbers import duckdb_read_decimal, is_finite, read_decimal
from tickerscope.operators.snapshots import live_only
from tickerscope.sources import tables

ORDER_FIELDS = ["closeTime", "lastId", "batch_id"]


def newest_per(df: DataFrame, keys: list[str], order: list[str], extra: list | None = None) -> DataFrame:
    """One row per ``keys``: the row with the greatest ``order`` values, all 25 columns kept.

    ``extra`` aggregates (already aliased) are added after the columns.
    """
    rest = [c for c in schemas.STORE_COLUMNS if c not in order and c not in keys]
    best = F.max(F.struct(*[F.col(c) for c in order + rest])).alias("best")
    out = df.groupBy(*keys).agg(best, *(extra or []))
    cols = [F.col(c) if c in keys else F.col(f"best.{c}").alias(c) for c in schemas.STORE_COLUMNS]
    return out.select(*cols, *[c for c in out.columns if c not in keys and c != "best"])


def current_tickers_frame(tickers: DataFrame) -> DataFrame:
    """The newest row of every pair across the whole history."""
    return newest_per(tickers.where(F.col("symbol").isNotNull()), ["symbol"], ORDER_FIELDS)


def snapshot_symbol_latest_frame(tickers: DataFrame) -> DataFrame:
    """One row per snapshot and pair: its newest poll, with the number of polls."""
    rows = tickers.where(F.col("symbol").isNotNull())
    return newest_per(rows, ["batch_id", "symbol"], ["closeTime", "lastId"],
                      [F.count(F.lit(1)).alias("polls")])


def snapshot_symbol_latest(spark: SparkSession, sf_dir: str) -> DataFrame:
    return snapshot_symbol_latest_frame(tables.tickers(spark, sf_dir))


def _usable(c):
    return c.isNotNull() & (c != 0) & is_finite(c)


def price_moves_frame(tickers: DataFrame) -> DataFrame:
    """Change in last price between consecutive live snapshots of each pair.

    Rows are first reduced to one per (pair, snapshot) with a partial
    aggregate; the window per pair then holds one row per snapshot, so
    its size is bounded by the number of snapshots, not of rows.
    """
    rows = live_only(tickers).where(F.col("symbol").isNotNull())
    per = rows.groupBy("symbol", "batch_id").agg(
        F.max(F.struct("closeTime", "lastId", "lastPrice")).alias("best"))
    per = per.select("symbol", "batch_id", read_decimal(F.col("best.lastPrice")).alias("price"))
    w = Window.partitionBy("symbol").orderBy("batch_id")
    moves = per.select("symbol", "batch_id", F.lag("batch_id").over(w).alias("prev_batch_id"),
                       F.lag("price").over(w).alias("prev_price"), "price")
    change = F.when(_usable(F.col("price")) & _usable(F.col("prev_price")),
                    F.col("price") / F.col("prev_price") - 1)
    return moves.where(F.col("prev_batch_id").isNotNull()).select(
        "symbol", "batch_id", "prev_batch_id", "prev_price", "price", change.alias("change"))


def price_moves(spark: SparkSession, sf_dir: str) -> DataFrame:
    return price_moves_frame(tables.tickers(spark, sf_dir))


# Reference SQL (DuckDB). Ties on the ordering fields are broken by the
# remaining columns, largest first, as the struct maximum does.
def _newest_sql(keys: list[str], order: list[str], extra: str = "") -> str:
    rest = [c for c in schemas.STORE_COLUMNS if c not in order and c not in keys]
    ordering = ", ".join(f'"{c}" DESC NULLS LAST' for c in order + rest)
    cols = ", ".join(f'"{c}"' for c in schemas.STORE_COLUMNS)
    return f"""
    SELECT {cols}{extra} FROM (
      SELECT *, row_number() OVER (PARTITION BY {", ".join(keys)} ORDER BY {ordering}) AS rn_,
             count(*) OVER (PARTITION BY {", ".join(keys)}) AS polls
      FROM tickers WHERE symbol IS NOT NULL) WHERE rn_ = 1"""


CURRENT_TICKERS_SQL = _newest_sql(["symbol"], ORDER_FIELDS)
SNAPSHOT_SYMBOL_LATEST_SQL = _newest_sql(["batch_id", "symbol"], ["closeTime", "lastId"], ", polls")


def _price_moves_sql() -> str:
    return f"""
    WITH per AS (
      SELECT symbol, batch_id, {duckdb_read_decimal('lastPrice')} AS price FROM (
        SELECT *, row_number() OVER (PARTITION BY symbol, batch_id
                                     ORDER BY closeTime DESC NULLS LAST, lastId DESC NULLS LAST,
                                              lastPrice DESC NULLS LAST) AS rn_
        FROM tickers WHERE symbol IS NOT NULL AND batch_id NOT LIKE '%\\_test' ESCAPE '\\') WHERE rn_ = 1),
    m AS (SELECT symbol, batch_id, lag(batch_id) OVER w AS prev_batch_id, lag(price) OVER w AS prev_price, price
          FROM per WINDOW w AS (PARTITION BY symbol ORDER BY batch_id))
    SELECT *, CASE WHEN price <> 0 AND prev_price <> 0 AND isfinite(price) AND isfinite(prev_price)
                   THEN price / prev_price - 1 END AS change
    FROM m WHERE prev_batch_id IS NOT NULL"""


PRICE_MOVES_SQL = _price_moves_sql()
