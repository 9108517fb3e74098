"""Price series over made-up rows: order within a day, gaps between days, late rows and odd values."""

from __future__ import annotations

import math
from datetime import datetime, timezone

from tickerscope import schemas
from tickerscope.operators import candles, quotes
from tickerscope.plans import processed
from tickerscope.streaming import alerts, common

HOUR = 3_600_000
DAY = 24 * HOUR


def ticks(spark, rows: list[tuple]):
    """``(symbol, closeTime, lastPrice)`` and optionally ``lastId`` and ``batch_id`` as store rows."""
    full = [{"symbol": r[0], "closeTime": r[1], "lastPrice": r[2], "lastId": r[3] if len(r) > 3 else None,
             "batch_id": r[4] if len(r) > 4 else "20260101_000000"} for r in rows]
    return spark.createDataFrame([tuple(r.get(c) for c in schemas.STORE_COLUMNS) for r in full], schemas.TICKERS)


def pairs(spark, *symbols: str):
    return spark.createDataFrame([(s, s[:1], s[1:]) for s in symbols], schemas.PAIRS)


def test_candles_order_rows_by_time_id_and_price(spark):
    rows = ticks(spark, [("a", 5, "3", 1), ("a", 5, "2", None), ("a", 9, " 4 ", 7), ("a", 9, "5", 7), ("a", 9, "5", 7), ("a", 7, "9"),
                         ("a", DAY, "1"), ("a", -1, "8"), ("a", 6, "0"), ("a", 6, "NaN"), ("a", 6, "-1"), ("a", None, "6"), (None, 5, "6"),
                         ("a", 2 ** 62, "6"), ("a", -2 ** 62, "6"), ("a", 4, "99", 1, "20260101_000000_test"), ("A", 5, "7")])
    got = {(r.symbol, r.day): tuple(r)[2:] for r in candles.daily_candles_frame(rows).collect()}
    assert got == {("a", "1970-01-01"): (2, 9, 2, 5, 3), ("a", "1970-01-02"): (1, 1, 1, 1, 1), ("a", "1969-12-31"): (8, 8, 8, 8, 1),
                   ("A", "1970-01-01"): (7, 7, 7, 7, 1)}


def test_index_chains_over_the_days_that_a_market_has(spark):
    rows = ticks(spark, [("xM", 0, "1"), ("yM", 0, "10"), ("xM", 3 * DAY, "2"), ("yM", 3 * DAY, "80"), ("zM", 3 * DAY, "5"),
                         ("wM", 4 * DAY, "3"), ("xM", 5 * DAY, "9"), ("wM", 5 * DAY, "6"), ("xN", DAY, "4"), ("noM", 0, "1")])
    got = sorted(map(tuple, candles.market_index_frame(rows, pairs(spark, "xM", "yM", "zM", "wM", "xN")).collect()))
    assert [(q, d, n) for q, d, n, *_ in got] == [("M", "1970-01-01", 0), ("M", "1970-01-04", 2), ("M", "1970-01-05", 0),
                                                  ("M", "1970-01-06", 1), ("N", "1970-01-02", 0)]
    assert [g for *_, g, _ in got][::2] == [None, None, None] and math.isclose(got[1][3], 4)
    assert all(math.isclose(v, e) for (*_, v), e in zip(got, [100, 400, 400, 800, 100]))


def test_alerts_count_late_rows_across_restarts(spark, scratch):
    source, root = f"{scratch}/in", f"{scratch}/alerts"
    parts = [[("a", 0, "100"), ("b", 0, "1")], [("a", 10, "100.5")], [("a", HOUR, "300"), ("c", 0, "2")]]
    late = [[("a", 5, "102"), ("b", 1, "1.005")], [("c", HOUR - 1, "1"), ("a", 7, "99"), ("a", 7, "99")], [("b", 2, "5", None, "x_test")]]

    def run(batches: list) -> dict:
        for batch in batches:
            ticks(spark, batch).coalesce(1).write.mode("append").parquet(source)
        stream = common.stream_files(spark, source, schemas.TICKERS, max_files_per_trigger=1)
        alerts.run_swing_alerts(stream, root, f"{scratch}/checkpoint")
        return {(r.symbol, r.hour_start.timestamp()): (r.low, r.high, r.swing) for r in alerts.read_alerts(spark, root).collect()}

    assert alerts.read_alerts(spark, root).count() == 0
    assert run(parts) == {}
    expected = {("a", 0.0): (99, 102, 102 / 99 - 1), ("c", 0.0): (1, 2, 1)}
    assert run(late) == expected
    assert run([]) == expected


def test_hourly_prices_fill_gaps_up_to_an_age(spark):
    rows = ticks(spark, [("a", 0, "1"), ("a", 10, "2"), ("a", 3 * HOUR, "3"), ("a", 40 * HOUR + 1, "4")])
    got = [(r.hour_end.astimezone(timezone.utc), r.price, r.age_seconds) for r in candles.hourly_prices_frame(rows, 2).orderBy("hour_end").collect()]
    at = lambda h: datetime.fromtimestamp(h * 3600, timezone.utc)
    assert got == [(at(1), 2, 3599.99), (at(2), 2, 7199.99), (at(4), 3, 3600), (at(5), 3, 7200), (at(41), 4, 3599.999), (at(42), 4, 7199.999)]


def test_halts_are_runs_of_snapshots_with_zero_prices_only(spark):
    price = {"1": "5", "2": "0", "4": "0", "5": "n/a", "6": "0.0", "7": "7", "8": "0"}
    rows = ticks(spark, [("a", 1, p, 1, b) for b, p in price.items()] + [("a", 2, "0", 1, "1"), ("a", 0, "6", 1, "7"), ("b", 1, "0", 1, "3")])
    got = sorted(map(tuple, candles.trading_halts_frame(rows).collect()))
    assert got == [("a", "2", "6", 3, "7", 5, 7), ("a", "8", "8", 1, None, 7, None), ("b", "3", "3", 1, None, None, None)]


def test_volumes_are_compared_in_one_currency(spark):
    rows = [("xUSDT", "10", "50"), ("xEUR", "5", "40"), ("yUSDT", "9", "1"), ("yEUR", "3", "1"), ("zEUR", "1", "30"), ("zBTC", "1", "9"), ("xEUR", "0", "n/a")]
    df = spark.createDataFrame([("b", s, p, v) for s, p, v in rows], "batch_id string, symbol string, lastPrice string, quoteVolume string")
    got = [tuple(r)[1:] for r in quotes.usdt_volume_ranking_frame(df, pairs(spark, *{r[0] for r in rows}), k=3).orderBy("rank").collect()]
    assert got == [(1, "xEUR", "EUR", 2.5, 100), (2, "zEUR", "EUR", 2.5, 75), (3, "xUSDT", "USDT", 1, 50)]


def test_processed_rows_stand_for_every_stored_poll(spark, scratch):
    rows = ticks(spark, [(" ab ", 5, "1.0", 1, "2"), ("AB", 5, "1", 1, "1"), ("AB", 5, "-0", 1, "1"), ("AB", 5, "NaN", 1, "1"), ("AB", 5, "nan", 1, "3"),
                         (" ", 5, "1"), (None, 5, "1"), ("AB", -1, "1"), ("AB", None, "1"), ("AB", 2 ** 62, "1")])
    got = processed.process_history(rows, pairs(spark, "AB"), f"{scratch}/p", f"{scratch}/q").collect()
    assert sorted((r.symbol, r.quote_asset, str(r.lastPrice), r.first_batch_id, r.stored_rows) for r in got) == [
        ("AB", "B", "0.0", "1", 1), ("AB", "B", "1.0", "1", 2), ("AB", "B", "nan", "1", 2)]
    reasons = spark.read.parquet(f"{scratch}/q").groupBy("reason").count().collect()
    assert {r["reason"]: r["count"] for r in reasons} == {"symbol_missing": 2, "close_time_unusable": 3}
