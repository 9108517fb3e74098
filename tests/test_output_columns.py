"""Every registered query returns its documented columns, in order, with their types."""

from __future__ import annotations

import pytest

from tests.conftest import data_dir
from tickerscope.operators import candles, kpis, latest, quotes, rankings, replay, symbols
from tickerscope.plans import current_state, history, ingest, kpi_job, processed, upkeep
from tickerscope.sources import csv_store
from tickerscope.streaming import alerts, current, intake, publish, refresh

QUERIES = {
    "kpi_summary": kpis.kpi_summary, "kpi_job": kpi_job.kpi_job, "top_by_volume": rankings.top_by_volume,
    "bottom_by_volume": rankings.bottom_by_volume, "kpi_history": kpi_job.kpi_history,
    "ranking_history": kpi_job.ranking_history, "daily_kpis": kpis.daily_kpis, "kpi_trend": kpis.kpi_trend,
    "top_movers": rankings.top_movers, "volume_concentration": rankings.volume_concentration,
    "ranking_turnover": rankings.ranking_turnover, "current_tickers": current_state.current_tickers,
    "snapshot_symbol_latest": latest.snapshot_symbol_latest, "price_moves": latest.price_moves,
    "symbol_presence": symbols.symbol_presence, "symbol_price_range": symbols.symbol_price_range,
    "symbol_case_conflicts": symbols.symbol_case_conflicts,
    "distinct_symbols_history": symbols.distinct_symbols_history,
    "approx_distinct_symbols": symbols.approx_distinct_symbols,
    "approx_price_quantiles": symbols.approx_price_quantiles,
    "ticker_validate": upkeep.ticker_validate,
    
    
    "history_dedup": upkeep.history_dedup,
    
    "payload_validate": ingest.payload_validate,
    
    
    "live_ingest": ingest.live_ingest,
    "dump_replay_ingest": ingest.dump_replay_ingest, "hourly_cycle": ingest.hourly_cycle,
    "snapshot_csv_roundtrip": csv_store.snapshot_csv_roundtrip,
    "current_tickers_stream": current.current_tickers_stream, "kpi_history_stream": publish.kpi_history_stream,
    "incremental_refresh": refresh.incremental_refresh, "ingest_once": intake.ingest_once,
    "replay_vs_live": replay.replay_vs_live,
    "csv_history_import": history.csv_history_import,
    "csv_history_verify": history.csv_history_verify,
    "csv_kpi_job": history.csv_kpi_job,
    "store_rebuild": history.store_rebuild,
    "kpi_job_live_only": kpi_job.kpi_job_live_only,
    "quote_asset_kpis": quotes.quote_asset_kpis,
    "usdt_volume_ranking": quotes.usdt_volume_ranking,
    "daily_candles": candles.daily_candles,
    "hourly_prices": candles.hourly_prices,
    "market_index": candles.market_index,
    "pair_risk": candles.pair_risk,
    "trading_halts": candles.trading_halts,
    "processed_history": processed.processed_history,
    "price_swing_alerts": alerts.price_swing_alerts,
}

COLUMNS = {
    "kpi_summary": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double",
    "kpi_job": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string, created_at string",
    "top_by_volume": "batch_id string, rank bigint, symbol string, lastPrice double, quoteVolume double",
    "bottom_by_volume": "batch_id string, rank bigint, symbol string, lastPrice double, quoteVolume double",
    "kpi_history": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "ranking_history": "batch_id string, direction string, rank bigint, symbol string, lastPrice double, quoteVolume double",
    "daily_kpis": "day string, batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "kpi_trend": "batch_id string, count_cryptos bigint, last_price_avg double, prev_batch_id string, count_change bigint, avg_ratio double",
    "top_movers": "batch_id string, direction string, rank bigint, symbol string, pct double",
    "volume_concentration": "batch_id string, counted_rows bigint, total_volume double, top20_volume double, top20_share double",
    "ranking_turnover": "batch_id string, prev_batch_id string, kept bigint, entered bigint, left bigint",
    "current_tickers": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "snapshot_symbol_latest": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string, polls bigint",
    "price_moves": "symbol string, batch_id string, prev_batch_id string, prev_price double, price double, change double",
    "symbol_presence": "symbol string, first_batch_id string, last_batch_id string, snapshots bigint, rows bigint, listed_late boolean, gone_early boolean",
    "symbol_price_range": "symbol string, rows bigint, price_min double, price_max double, price_avg double",
    "symbol_case_conflicts": "normalized string, variants array<string>, rows bigint, snapshots bigint",
    "distinct_symbols_history": "symbols bigint, normalized_symbols bigint, snapshots bigint, rows bigint",
    "approx_distinct_symbols": "batch_id string, approx_symbols double",
    "approx_price_quantiles": "batch_id string, n bigint, p50 double, p90 double, p99 double",
    "ticker_validate": "batch_id string, rule string, violations bigint",
    "history_dedup": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "payload_validate": "payload_id bigint, batch_id string, status string, elements bigint",
    "live_ingest": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "dump_replay_ingest": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "hourly_cycle": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string, created_at string",
    "snapshot_csv_roundtrip": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "current_tickers_stream": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "kpi_history_stream": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "incremental_refresh": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "ingest_once": "file_path string, modified_at timestamp, batch_id string, status string, rows bigint",
    "replay_vs_live": "replay_batch_id string, live_batch_id string, dump_time timestamp, offset_seconds double, replay_rows bigint, live_rows bigint, matched_pairs bigint, only_in_replay bigint, only_in_live bigint, price_changed bigint, respelled bigint",
    "csv_history_import": "batch_id string, askPrice string, askQty string, bidPrice string, bidQty string, closeTime bigint, count bigint, firstId bigint, highPrice string, lastId bigint, lastPrice string, lastQty string, lowPrice string, openPrice string, openTime bigint, prevClosePrice string, priceChange string, priceChangePercent string, quoteVolume string, symbol string, volume string, weightedAvgPrice string, timestamp_ingestion timestamp, batch_date string, source string",
    "csv_history_verify": "batch_id string, symbol string, status string, fields array<string>",
    "csv_kpi_job": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string, created_at string",
    "store_rebuild": "batch_id string, origin string, stored_rows bigint, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "kpi_job_live_only": "batch_id string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string, created_at string",
    "quote_asset_kpis": "batch_id string, quote_asset string, count_cryptos bigint, last_price_min double, last_price_max double, last_price_avg double, latest_ingestion string",
    "usdt_volume_ranking": "batch_id string, rank bigint, symbol string, quote_asset string, rate double, volume_usdt double",
    "daily_candles": "symbol string, day string, open double, high double, low double, close double, polls bigint",
    "hourly_prices": "symbol string, hour_end timestamp, price double, age_seconds double",
    "market_index": "quote_asset string, day string, pairs_compared bigint, growth double, index_value double",
    "pair_risk": "symbol string, quote_asset string, returns bigint, volatility double, beta double, max_drawdown double",
    "trading_halts": "symbol string, from_batch_id string, to_batch_id string, snapshots bigint, resumed_batch_id string, price_before double, price_after double",
    "processed_history": "symbol string, base_asset string, quote_asset string, openTime timestamp, closeTime timestamp, count bigint, firstId bigint, lastId bigint, askPrice double, askQty double, bidPrice double, bidQty double, highPrice double, lastPrice double, lastQty double, lowPrice double, openPrice double, prevClosePrice double, priceChange double, priceChangePercent double, quoteVolume double, volume double, weightedAvgPrice double, first_batch_id string, stored_rows bigint",
    "price_swing_alerts": "symbol string, hour_start timestamp, low double, high double, swing double",
}

# The newest fetch of the smaller scales has no accepted response, so the cycle stops there by design.
SCALE = {"hourly_cycle": "sf0.1"}


def _split(columns: str) -> list[tuple[str, str]]:
    parts, depth, cur = [], 0, ""
    for ch in columns:
        depth += ch == "<"
        depth -= ch == ">"
        if ch == "," and depth == 0:
            parts.append(cur.strip())
            cur = ""
        else:
            cur += ch
    parts.append(cur.strip())
    return [tuple(p.split(" ", 1)) for p in parts]


def test_every_query_has_documented_columns():
    assert set(QUERIES) == set(COLUMNS)


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_output_columns(spark, name):
    df = QUERIES[name](spark, data_dir(SCALE.get(name, "sf0.001")))
    got = [(f.name, f.dataType.simpleString()) for f in df.schema.fields]
    assert got == _split(COLUMNS[name])
