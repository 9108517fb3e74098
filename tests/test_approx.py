"""Approximate queries against exact answers, within their stated error."""

from __future__ import annotations

import math

import pytest

from tests.conftest import data_dir, duck
from tickerscope.functions.numbers import duckdb_read_decimal
from tickerscope.operators import symbols


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_distinct_symbols_within_bounds(spark, scale):
    folder = data_dir(scale)
    exact = dict(duck("SELECT batch_id, count(DISTINCT symbol) FROM tickers GROUP BY 1", folder))
    got = {r["batch_id"]: r["approx_symbols"] for r in symbols.approx_distinct_symbols(spark, folder).collect()}
    assert got.keys() == exact.keys()
    for b, n in exact.items():
        est = got[b]
        assert est >= 0
        if n == 0:
            assert est == 0
        else:
            assert abs(est - n) / n <= (0.02 if n < 1000 else 0.05), (b, n, est)


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1", "odd"])
def test_approx_price_quantiles_rank_error(spark, scale):
    folder = data_dir(scale)
    p = duckdb_read_decimal("lastPrice")
    rows = duck(f"SELECT batch_id, list_sort(list(p)) FROM (SELECT batch_id, {p} AS p FROM tickers) "
                f"WHERE p <> 0 AND isfinite(p) GROUP BY 1", folder)
    values = dict(rows)
    got = symbols.approx_price_quantiles(spark, folder).collect()
    assert {r["batch_id"] for r in got} == set(values)
    for r in got:
        vals = values[r["batch_id"]]
        n = len(vals)
        assert r["n"] == n
        assert r["p50"] <= r["p90"] <= r["p99"]
        tol = max(1, 0.01 * n)
        for q, v in ((0.5, r["p50"]), (0.9, r["p90"]), (0.99, r["p99"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks, (r["batch_id"], q, v)
            assert min(abs(k - target) for k in ranks) <= tol, (r["batch_id"], q, v, target)
