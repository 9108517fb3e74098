"""Column functions: time text independent of the session zone, payload tails, ids."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import functions as F
from tickerscope.functions.timefmt import id_date_text, id_time, snapshot_id_text, utc_date_text, utc_text


def test_utc_text_ignores_session_time_zone(spark):
    ts = [datetime(2025, 1, 1, 10, 0, 0, tzinfo=timezone.utc),
          datetime(2025, 1, 1, 10, 0, 0, 120000, tzinfo=timezone.utc),
          datetime(1969, 12, 31, 23, 59, 59, 999999, tzinfo=timezone.utc),
          datetime(2026, 3, 29, 23, 59, 59, 5, tzinfo=timezone.utc)]
    df = spark.createDataFrame([(t,) for t in ts], "ts timestamp")
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        got = [tuple(r) for r in df.select(utc_text(F.col("ts")), utc_date_text(F.col("ts")),
                                           snapshot_id_text(F.col("ts"), "_test")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == [
        ("2025-01-01 10:00:00", "2025-01-01", "20250101_100000_test"),
        ("2025-01-01 10:00:00.120000", "2025-01-01", "20250101_100000_test"),
        ("1969-12-31 23:59:59.999999", "1969-12-31", "19691231_235959_test"),
        ("2026-03-29 23:59:59.000005", "2026-03-29", "20260329_235959_test"),
    ]


def test_id_time_accepts_only_real_times(spark):
    ids = ["20260301_020017", "20260301_020017_test", "20260231_250000", "20260101_246000",
           "20260101_235960", "2026030_020017", None]
    df = spark.createDataFrame([(i,) for i in ids], "b string")
    got = {r["b"]: r["t"] for r in df.select("b", id_time(F.col("b")).alias("t")).collect()}
    assert got["20260301_020017"] == datetime(2026, 3, 1, 2, 0, 17)
    assert got["20260301_020017_test"] == datetime(2026, 3, 1, 2, 0, 17)
    for bad in ["20260231_250000", "20260101_246000", "20260101_235960", "2026030_020017", None]:
        assert got[bad] is None, bad
    assert df.select(id_date_text(F.lit("20260301_020017"))).first()[0] == "2026-03-01"


def _reference_read(text):
    """The reading rule written directly: trimmed decimal, NaN or Infinity in any case."""
    import math
    import re

    if text is None:
        return None
    t = text.strip(" \t\n\x0b\f\r")
    if re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", t):
        return float(t)
    low = t.lower()
    if low in ("nan", "+nan", "-nan"):
        return math.nan
    if low in ("infinity", "+infinity"):
        return math.inf
    if low == "-infinity":
        return -math.inf
    return None


def test_read_decimal_matches_the_rule_on_random_text(spark):
    import math

    from hypothesis import HealthCheck, given, settings
    from hypothesis import strategies as st

    from tickerscope.functions.numbers import read_decimal

    alphabet = "0123456789.+-eE \tdfxpnaNIity_"
    texts = st.lists(st.text(alphabet=alphabet, max_size=8), min_size=50, max_size=50)

    @settings(max_examples=20, deadline=None, suppress_health_check=list(HealthCheck))
    @given(texts)
    def check(batch):
        df = spark.createDataFrame([(t,) for t in batch], "t string")
        got = {r["t"]: r["x"] for r in df.select("t", read_decimal("t").alias("x")).collect()}
        for t in batch:
            want, have = _reference_read(t), got[t]
            if want is None or have is None:
                assert want is None and have is None, (t, want, have)
            elif math.isnan(want):
                assert math.isnan(have), t
            else:
                assert have == want, (t, want, have)

    check()
