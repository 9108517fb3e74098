"""KPI and ranking rules on a small hand-made snapshot with awkward rows."""

from __future__ import annotations

import math
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tickerscope import schemas
from tickerscope.operators import kpis, rankings

TS = datetime(2025, 1, 1, 10, 0, 0, tzinfo=timezone.utc)
TS_FRACTION = datetime(2025, 1, 1, 10, 0, 0, 120000, tzinfo=timezone.utc)

# A ten-row snapshot made up for the test: (symbol, lastPrice, quoteVolume, ingestion time).
EDGE_ROWS = [
    ("AAA", "100.0", "5000.0", TS),
    ("BBB", "0.5", "10.0", TS),
    ("CCC", "0.00000000", "0.00000000", TS),
    ("DDD", None, "70.0", TS),
    ("EEE", "n/a", "80.0", TS),
    ("FFF", "2.0", None, TS),
    ("GGG", "4.0", "0.00000000", None),
    ("HHH", "8.0", "10.0", TS),
    (None, "1.5", "20.0", TS),
    ("AAA", "10.0", "30.0", TS_FRACTION),
]


def snapshot(spark, rows, batch_id="20250101_100000"):
    full = []
    for sym, price, vol, ts in rows:
        r = {n: None for n in schemas.STORE_COLUMNS}
        r.update(batch_id=batch_id, symbol=sym, lastPrice=price, quoteVolume=vol, timestamp_ingestion=ts,
                 batch_date="2025-01-01")
        full.append(tuple(r[n] for n in schemas.STORE_COLUMNS))
    return spark.createDataFrame(full, schemas.TICKERS)


def test_edge_snapshot_kpis(spark):
    row = kpis.newest_kpis(snapshot(spark, EDGE_ROWS)).first()
    assert row["count_cryptos"] == 8
    assert row["last_price_min"] == 0.5
    assert row["last_price_max"] == 100.0
    assert row["last_price_avg"] == pytest.approx(18.0)
    assert row["latest_ingestion"] == "2025-01-01 10:00:00.120000"


def test_edge_snapshot_rankings(spark):
    ranked = rankings.rank_by_volume(snapshot(spark, EDGE_ROWS)).orderBy("direction", "rank").collect()
    asc = [(r["symbol"], r["lastPrice"]) for r in ranked if r["direction"] == "asc"]
    desc = [(r["symbol"], r["lastPrice"]) for r in ranked if r["direction"] == "desc"]
    assert asc == [("GGG", 4.0), ("BBB", 0.5), ("HHH", 8.0), (None, 1.5), ("AAA", 10.0), ("AAA", 100.0)]
    assert desc == [("AAA", 100.0), ("AAA", 10.0), (None, 1.5), ("BBB", 0.5), ("HHH", 8.0), ("GGG", 4.0)]
    assert [r["rank"] for r in ranked if r["direction"] == "asc"] == [1, 2, 3, 4, 5, 6]


def test_empty_snapshot_gives_count_zero_and_nulls(spark):
    empty = snapshot(spark, []).where(F.lit(False))
    row = kpis.snapshot_kpis(empty).first()
    assert row["count_cryptos"] == 0
    assert row["last_price_min"] is None and row["last_price_max"] is None
    assert row["last_price_avg"] is None and row["latest_ingestion"] is None


def test_all_zero_prices_keep_max_zero(spark):
    row = kpis.snapshot_kpis(snapshot(spark, [EDGE_ROWS[2]])).first()
    assert (row["count_cryptos"], row["last_price_min"], row["last_price_max"], row["last_price_avg"]) == \
        (1, None, 0.0, None)
    assert rankings.rank_by_volume(snapshot(spark, [EDGE_ROWS[2]])).count() == 0


def test_negative_and_nan_prices(spark):
    neg = kpis.snapshot_kpis(snapshot(spark, EDGE_ROWS + [("III", "-1", "1.0", TS)])).first()
    assert neg["last_price_min"] == -1.0
    nan = kpis.snapshot_kpis(snapshot(spark, EDGE_ROWS + [("JJJ", "NaN", "1.0", TS)])).first()
    assert math.isnan(nan["last_price_max"]) and math.isnan(nan["last_price_avg"])
    assert nan["last_price_min"] == 0.5
