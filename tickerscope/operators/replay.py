"""Replayed dumps against the live snapshots they were taken from.

A replay (``batch_id`` ending ``_test``) is an older full response stored
again later, so its id is the replay time, not the fetch time. The fetch
time shows in the rows: every 24-hour window ends when the response was
produced, so the dump time is the replay's newest ``closeTime``. Each
replay is matched to the live snapshot whose id time is nearest to it (an
as-of match over the small list of snapshot times), and the two are
compared pair by pair, symbols normalised for case and white space.

Per replay: the matched live snapshot and how far its id time is from the
dump time, row counts, pairs in both, pairs only in one of them, pairs
whose last price text differs, and replay symbols spelled differently
from their normalised form.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tickerscope.functions.numbers import strip_ws
from tickerscope.functions.timefmt import id_time, seconds_between
from tickerscope.operators.snapshots import is_replay
from tickerscope.operators.symbols import normalized_symbol
from tickerscope.sources import tables


def match_replays(tickers: DataFrame) -> DataFrame:
    """``replay_batch_id, live_batch_id, dump_time, offset_seconds`` per replay."""
    replays = tickers.where(is_replay()).groupBy("batch_id").agg(
        F.timestamp_millis(F.max("closeTime")).alias("t"))
    live = tickers.where(~is_replay()).select("batch_id").distinct().select(
        "batch_id", id_time(F.col("batch_id")).alias("t")).where(F.col("t").isNotNull())
    events = replays.select(F.col("batch_id").alias("replay"), F.lit(None).cast("string").alias("live"), "t") \
        .unionByName(live.select(F.lit(None).cast("string").alias("replay"), F.col("batch_id").alias("live"), "t"))
    order = Window.orderBy("t", F.col("live").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, 0)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    both = events.select(
        "replay", "t",
        F.last(F.when(F.col("live").isNotNull(), F.struct(F.col("t").alias("lt"), F.col("live").alias("id"))),
               ignorenulls=True).over(before).alias("prev"),
        F.first(F.when(F.col("live").isNotNull(), F.struct(F.col("t").alias("lt"), F.col("live").alias("id"))),
                ignorenulls=True).over(after).alias("next"),
    ).where(F.col("replay").isNotNull())
    gap_prev = F.abs(seconds_between(F.col("t"), F.col("prev.lt")))
    gap_next = F.abs(seconds_between(F.col("next.lt"), F.col("t")))
    pick_prev = F.col("next").isNull() | (F.col("prev").isNotNull() & (gap_prev <= gap_next))
    chosen = F.when(pick_prev, F.col("prev")).otherwise(F.col("next"))
    return both.select(F.col("replay").alias("replay_batch_id"), chosen["id"].alias("live_batch_id"),
                       F.col("t").alias("dump_time"), seconds_between(chosen["lt"], F.col("t")).alias("offset_seconds"))


def _per_pair(rows: DataFrame, id_col: str) -> DataFrame:
    """One row per snapshot and normalised pair: its newest row's price text and spelling."""
    best = F.max(F.struct("closeTime", "lastId", "lastPrice", "symbol")).alias("b")
    return rows.where(F.col("symbol").isNotNull()).groupBy(F.col("batch_id").alias(id_col), "norm").agg(
        best, F.count(F.lit(1)).alias("n"))


MATCH_SCHEMA = "replay_batch_id string, live_batch_id string, dump_time timestamp, offset_seconds double"


def replay_vs_live_frame(tickers: DataFrame) -> DataFrame:
    spark = tickers.sparkSession
    # One row per replay (snapshot ids and times only), computed once and reused by every join below.
    matches = spark.createDataFrame(match_replays(tickers).collect(), MATCH_SCHEMA)
    ids = [r["live_batch_id"] for r in matches.select("live_batch_id").distinct().collect() if r["live_batch_id"]]
    rows = tickers.withColumn("norm", normalized_symbol(F.col("symbol")))
    rep = _per_pair(rows.where(is_replay()), "replay_batch_id")
    # Each replay gets its own copy of the live pairs, so replays of one snapshot don't hide each other's gaps.
    live = (_per_pair(rows.where(F.col("batch_id").isin(ids)), "live_batch_id")
            .join(matches.select("replay_batch_id", "live_batch_id"), "live_batch_id"))
    pairs = rep.alias("r").join(live.alias("l"), ["replay_batch_id", "norm"], "full_outer")
    in_r, in_l = F.col("r.b").isNotNull(), F.col("l.b").isNotNull()
    price_diff = in_r & in_l & ~F.coalesce(strip_ws(F.col("r.b.lastPrice")) == strip_ws(F.col("l.b.lastPrice")),
                                           F.col("r.b.lastPrice").isNull() & F.col("l.b.lastPrice").isNull())
    per_replay = pairs.groupBy(F.col("replay_batch_id").alias("rid")).agg(
        F.count_if(in_r & in_l).alias("matched_pairs"),
        F.count_if(in_r & ~in_l).alias("only_in_replay"),
        F.count_if(~in_r & in_l).alias("only_in_live"),
        F.count_if(price_diff).alias("price_changed"),
        F.count_if(in_r & (F.col("r.b.symbol") != F.col("norm"))).alias("respelled"),
    )
    counts = tickers.where(is_replay() | F.col("batch_id").isin(ids)).groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("rows"))
    out = matches.join(per_replay, matches["replay_batch_id"] == per_replay["rid"], "left") \
        .join(counts.select(F.col("batch_id").alias("replay_batch_id"), F.col("rows").alias("replay_rows")),
              "replay_batch_id", "left") \
        .join(counts.select(F.col("batch_id").alias("live_batch_id"), F.col("rows").alias("live_rows")),
              "live_batch_id", "left")
    zero = F.lit(0).cast("bigint")
    return out.select(
        "replay_batch_id", "live_batch_id", "dump_time", "offset_seconds",
        F.coalesce("replay_rows", zero).alias("replay_rows"), F.coalesce("live_rows", zero).alias("live_rows"),
        *[F.coalesce(c, zero).cast("bigint").alias(c) for c in
          ("matched_pairs", "only_in_replay", "only_in_live", "price_changed", "respelled")])


def replay_vs_live(spark: SparkSession, sf_dir: str) -> DataFrame:
    return replay_vs_live_frame(tables.tickers(spark, sf_dir))
