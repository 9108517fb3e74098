"""Physical plans: pushed filters, pruned columns, partial top-k, no Python evaluation."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerscope.operators import kpis, latest, rankings
from tickerscope.operators.snapshots import newest_snapshot
from tickerscope.sources import  tables


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_newest_snapshot_kpis_push_the_id_filter_and_prune_columns(spark):
    t = tables.tickers(spark, data_dir("sf0.01"))
    p = plan(kpis.newest_kpis(t))
    assert "PushedFilters: [IsNotNull(batch_id), EqualTo(batch_id," in p
    assert "ReadSchema: struct<batch_id:string,lastPrice:string,symbol:string,timestamp_ingestion:timestamp>" in p


@pytest.mark.parametrize("frame", [rankings.ranking_history_frame, rankings.top_movers_frame,
                                   rankings.volume_concentration_frame])
def test_rankings_limit_each_task_before_the_shuffle(spark, frame):
    p = plan(frame(tables.tickers(spark, data_dir("sf0.01"))))
    assert "WindowGroupLimit" in p and "Partial" in p


def test_newest_row_is_combined_before_the_shuffle(spark):
    p = plan(latest.current_tickers_frame(tables.tickers(spark, data_dir("sf0.01"))))
    assert "partial_max" in p


def test_newest_snapshot_rankings_read_one_snapshot(spark):
    _, rows = newest_snapshot(tables.tickers(spark, data_dir("sf0.01")))
    assert "EqualTo(batch_id," in plan(rankings.rank_by_volume(rows))
