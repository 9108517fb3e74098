"""All jobs that write snapshots share one store; the refresh also runs on a fixed trigger.

All rows here are made up for these tests.
"""

from __future__ import annotations

import json
import os
from datetime import datetime, timezone

from tickerscope import schemas
from tickerscope.operators.replay import replay_vs_live_frame
from tickerscope.plans import kpi_job, publish
from tickerscope.plans.ingest import run_dump_replay, run_hourly_cycle, run_live_ingest
from tickerscope.plans.store import add_load, read_store, store_snapshot_ids
from tickerscope.plans.upkeep import deduplicate_store
from tickerscope.sources.csv_store import read_snapshots_csv
from tickerscope.streaming.common import stream_files
from tickerscope.streaming.intake import run_ingest_once
from tickerscope.streaming.refresh import run_incremental_refresh

FETCHED = datetime(2026, 3, 1, 10, 0, 0, tzinfo=timezone.utc)


def responses(spark, *found):
    """Fetch responses of ``(payload_id, batch_id, {symbol: price})``; None makes a rejected one."""
    rows = []
    for payload_id, batch_id, prices in found:
        body = "oops" if prices is None else json.dumps([{"symbol": s, "lastPrice": p, "quoteVolume": "1"}
                                                         for s, p in prices.items()])
        row = {"payload_id": payload_id, "batch_id": batch_id, "fetched_at": FETCHED, "http_status": 200, "body": body}
        rows.append(tuple(row.get(n) for n in schemas.PAYLOADS.fieldNames()))
    return spark.createDataFrame(rows, schemas.PAYLOADS)


def dumps(spark, name, symbol):
    text = json.dumps([{"symbol": symbol, "lastPrice": "1"}])
    row = {"file_path": f"/landing/{name}", "modified_at": FETCHED, "size_bytes": len(text), "content": text}
    return spark.createDataFrame([tuple(row.get(n) for n in schemas.DUMP_FILES.fieldNames())], schemas.DUMP_FILES)


def stored_pairs(spark, store):
    return sorted((r.batch_id, r.symbol) for r in read_store(spark, store).collect())


def test_every_writer_shares_one_store(spark, scratch):
    store, landing, files = [os.path.join(scratch, d) for d in ("store", "landing", "files")]
    run_live_ingest(responses(spark, (1, "20260301_100000", {"AAA": "1", "BBB": "2"})), store, f"{scratch}/q")
    run_dump_replay(dumps(spark, "response_20260228_100000_x.json", "OLD"), store, f"{scratch}/archive")
    dumps(spark, "response_20260227_100000_x.json", "DDD").write.parquet(files)
    run_ingest_once(stream_files(spark, files, schemas.DUMP_FILES), f"{scratch}/intake", store_root=store)
    responses(spark, (2, "20260301_100000", {"AAA": "1"}), (3, "20260301_110000", {"CCC": "3"})).write.parquet(landing)
    run_incremental_refresh(stream_files(spark, landing, schemas.PAYLOADS), f"{scratch}/refresh", store_root=store)
    once = [("20260227_100000_test", "DDD"), ("20260228_100000_test", "OLD"), ("20260301_100000", "AAA"),
            ("20260301_100000", "BBB"), ("20260301_110000", "CCC")]
    assert stored_pairs(spark, store) == sorted([*once, ("20260301_100000", "AAA")])
    assert deduplicate_store(spark, store, f"{scratch}/staging") == ["20260301_100000"]
    assert stored_pairs(spark, store) == once
    # A replay replaces the snapshot that a stream added.
    run_dump_replay(dumps(spark, "response_20260227_100000_x.json", "NEW"), store, f"{scratch}/archive")
    assert stored_pairs(spark, store) == [("20260227_100000_test", "NEW"), *once[1:]]
    assert sorted(store_snapshot_ids(spark, store)) == sorted({b for b, _ in once})


def test_a_retried_load_adds_nothing(spark, scratch):
    rows = spark.createDataFrame([tuple({"batch_id": b, "symbol": "AAA"}.get(n) for n in schemas.STORE_COLUMNS)
                                  for b in ("s1", "s2")], schemas.TICKERS)
    assert sorted(add_load(rows, scratch, "stream-0")) == ["s1", "s2"]
    assert sorted(add_load(rows, scratch, "stream-0")) == ["s1", "s2"]
    assert stored_pairs(spark, scratch) == [("s1", "AAA"), ("s2", "AAA")]
    add_load(rows, scratch, "stream-1")
    assert read_store(spark, scratch).count() == 4


def test_refresh_on_an_interval_starts_empty_and_restarts(spark, scratch):
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    arriving = [responses(spark, (1, "20260301_100000", {"AAA": "1", "BBB": "2"}), (2, "20260301_100000", None)),
                responses(spark, (3, "20260301_100000", {"CCC": "6"}), (4, "20260301_110000", {"AAA": "5"}))]
    for part in arriving:
        part.coalesce(1).write.mode("append").parquet(landing)
        query = run_incremental_refresh(stream_files(spark, landing, schemas.PAYLOADS), root, "1 second")
        try:
            query.processAllAvailable()
        finally:
            query.stop()
    stats = {r.batch_id: (r.count_cryptos, r.last_price_min, r.last_price_max, r.last_price_avg)
             for r in publish.read_stats(spark, f"{root}/published").collect()}
    assert stats == {"20260301_100000": (3, 1.0, 6.0, 3.0), "20260301_110000": (1, 5.0, 5.0, 5.0)}
    assert [r.payload_id for r in spark.read.parquet(f"{root}/quarantine").collect()] == [2]
    assert len(stored_pairs(spark, f"{root}/store")) == 4


def test_kpi_job_reads_csv_snapshots_in_plain_folders(spark, scratch):
    root = os.path.join(scratch, "csv")
    for name, rows in (("20260301_090000", "AAA,9,2026-03-01T09:00:00.123Z\n"),
                       ("20260301_100000", "AAA,1,2026-03-01T10:00:00.123Z\nBBB,3,2026-03-01T10:00:00.123Z\n"),
                       ("old_backup", "CCC,9,\n")):
        os.makedirs(os.path.join(root, name))
        with open(os.path.join(root, name, "part-0.csv"), "w") as f:
            f.write("symbol,lastPrice,timestamp_ingestion\n" + rows)
    assert sorted((r.batch_id, r.symbol) for r in read_snapshots_csv(spark, root).collect()) == [
        ("20260301_090000", "AAA"), ("20260301_100000", "AAA"), ("20260301_100000", "BBB"), ("old_backup", "CCC")]
    kpi_job.main(["--store", root, "--store-format", "csv", "--out", f"{scratch}/out", "--option", "compression=gzip"])
    stats, = publish.read_stats(spark, f"{scratch}/out").collect()
    assert (stats.batch_id, stats.count_cryptos, stats.last_price_avg) == ("20260301_100000", 2, 2.0)
    assert stats.current_timestamp.startswith("2026-03-01 10:00:00")


def test_two_replays_of_one_snapshot_are_compared_apart(spark):
    close = int(FETCHED.timestamp() * 1000)
    found = [("20260301_100000", "AAA"), ("20260301_100000", "BBB"), ("20260305_100000_test", "AAA"),
             ("20260306_100000_test", "AAA"), ("20260306_100000_test", "BBB")]
    rows = [tuple({"batch_id": b, "symbol": s, "closeTime": close, "lastPrice": "1"}.get(n) for n in schemas.STORE_COLUMNS)
            for b, s in found]
    out = replay_vs_live_frame(spark.createDataFrame(rows, schemas.TICKERS)).collect()
    assert {r.replay_batch_id: (r.matched_pairs, r.only_in_live) for r in out} == {
        "20260305_100000_test": (1, 1), "20260306_100000_test": (2, 0)}


def test_an_hourly_cycle_that_runs_again_stores_its_fetch_once(spark, scratch):
    # Made-up responses: two equal deliveries, which both count, and a failed attempt.
    fetch = responses(spark, (1, "20260301_100000", {"AAA": "1"}), (2, "20260301_100000", {"AAA": "1"}), (3, "20260301_100000", None))
    for _ in range(2):
        run_hourly_cycle(fetch, f"{scratch}/store", f"{scratch}/quarantine", f"{scratch}/out")
        assert stored_pairs(spark, f"{scratch}/store") == [("20260301_100000", "AAA")] * 2
        assert [r.payload_id for r in spark.read.parquet(f"{scratch}/quarantine").collect()] == [3]
