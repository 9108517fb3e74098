"""Streaming jobs: split input, several micro-batches and a restart give the batch result."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, data_dir, duck, rows_of
from tickerscope import schemas
from tickerscope.operators import kpis, latest, rankings
from tickerscope.plans import publish
from tickerscope.plans.current_state import read_current
from tickerscope.plans.ingest import stamped_rows
from tickerscope.plans.store import read_store
from tickerscope.sources import tables
from tickerscope.streaming.common import stream_files
from tickerscope.streaming.current import run_current_stream
from tickerscope.streaming.intake import read_log, run_ingest_once, version_log
from tickerscope.streaming.publish import run_publish_stream
from tickerscope.streaming.refresh import run_incremental_refresh


def _land_in_parts(df, landing: str, seed: int = 7, parts: int = 3) -> list:
    """Split ``df`` into random parts, each written later as its own files."""
    return df.randomSplit([1.0] * parts, seed=seed)


def test_current_stream_survives_restart_and_equals_batch(spark, scratch):
    folder = data_dir("odd")
    rows = tables.tickers(spark, folder)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    first, second, third = _land_in_parts(rows, landing)
    # Newest parts first, so older rows arrive late.
    third.repartition(2).write.mode("append").parquet(landing)
    second.repartition(2).write.mode("append").parquet(landing)
    stream = stream_files(spark, landing, schemas.TICKERS, max_files_per_trigger=1)
    run_current_stream(stream, f"{root}/current", f"{root}/checkpoint")
    first.repartition(2).write.mode("append").parquet(landing)
    stream = stream_files(spark, landing, schemas.TICKERS, max_files_per_trigger=1)
    run_current_stream(stream, f"{root}/current", f"{root}/checkpoint")
    got = read_current(spark, f"{root}/current")
    assert_same_rows(rows_of(got), duck(latest.CURRENT_TICKERS_SQL, folder))


def test_publish_stream_combines_micro_batches(spark, scratch):
    folder = data_dir("odd")
    rows = tables.tickers(spark, folder)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    parts = _land_in_parts(rows, landing, seed=11)
    for i, part in enumerate(parts):
        part.repartition(2).write.mode("append").parquet(landing)
        stream = stream_files(spark, landing, schemas.TICKERS, max_files_per_trigger=1)
        run_publish_stream(stream, f"{root}/state", f"{root}/out", f"{root}/checkpoint")
    stats = publish.stats_as_kpis(publish.read_stats(spark, f"{root}/out")).drop("created_at")
    assert_same_rows(rows_of(stats), duck(kpis.KPI_HISTORY_SQL, folder))
    asc = publish.read_ranking(spark, f"{root}/out", publish.TOP_ASC).withColumn("direction", F.lit("asc"))
    desc = publish.read_ranking(spark, f"{root}/out", publish.TOP_DESC).withColumn("direction", F.lit("desc"))
    got = asc.unionByName(desc).select("batch_id", "direction", "rank", "symbol", "lastPrice", "quoteVolume")
    assert_same_rows(rows_of(got), duck(rankings.RANKING_HISTORY_SQL, folder))


def test_incremental_refresh_equals_batch_kpis_of_ingested_rows(spark, scratch):
    folder = data_dir("sf0.01")
    payloads = tables.payloads(spark, folder)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for part in payloads.randomSplit([1.0, 1.0], seed=3):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = stream_files(spark, landing, schemas.PAYLOADS, max_files_per_trigger=1)
        run_incremental_refresh(stream, root)
    got = publish.stats_as_kpis(publish.read_stats(spark, f"{root}/published")).drop("created_at")
    expected = kpis.kpis_by_snapshot(stamped_rows(payloads))
    assert_same_rows(rows_of(got), rows_of(expected))
    # The store holds every accepted row exactly once.
    assert_same_rows(rows_of(read_store(spark, f"{root}/store")), rows_of(stamped_rows(payloads)))


def test_ingest_once_logs_each_version_once(spark, scratch):
    folder = data_dir("sf0.01")
    dumps = tables.dump_files(spark, folder)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    for part in dumps.randomSplit([1.0, 1.0], seed=5):
        part.coalesce(1).write.mode("append").parquet(landing)
        stream = stream_files(spark, landing, schemas.DUMP_FILES, max_files_per_trigger=1)
        run_ingest_once(stream, root)
    # A third run with nothing new changes nothing.
    run_ingest_once(stream_files(spark, landing, schemas.DUMP_FILES), root)
    assert_same_rows(rows_of(read_log(spark, root)), rows_of(version_log(dumps)))
    ingested = version_log(dumps).where(F.col("status") == "ingested").agg(F.sum("rows")).first()[0]
    assert spark.read.schema(schemas.TICKERS).parquet(f"{root}/store").count() == ingested


def test_retried_micro_batches_do_not_double_count(spark, scratch):
    from tickerscope.plans.current_state import merge_current
    from tickerscope.streaming.publish import publish_micro_batch

    folder = data_dir("odd")
    rows = tables.tickers(spark, folder)
    first, second = rows.randomSplit([1.0, 1.0], seed=13)
    state, out = os.path.join(scratch, "state"), os.path.join(scratch, "out")
    publish_micro_batch(first, 0, state, out)
    publish_micro_batch(second, 1, state, out)
    # Micro-batch 1 is delivered again after a crash, as a restart does.
    publish_micro_batch(second, 1, state, out)
    stats = publish.stats_as_kpis(publish.read_stats(spark, out)).drop("created_at")
    assert_same_rows(rows_of(stats), duck(kpis.KPI_HISTORY_SQL, folder))
    current = os.path.join(scratch, "current")
    merge_current(first, current)
    merge_current(second, current)
    merge_current(second, current)
    assert_same_rows(rows_of(read_current(spark, current)), duck(latest.CURRENT_TICKERS_SQL, folder))


def test_retried_intake_micro_batch_writes_once(spark, scratch):
    from tickerscope.streaming.intake import ingest_micro_batch

    dumps = tables.dump_files(spark, data_dir("sf0.01"))
    root = os.path.join(scratch, "intake")
    ingest_micro_batch(dumps, 0, root)
    ingest_micro_batch(dumps, 0, root)
    assert_same_rows(rows_of(read_log(spark, root)), rows_of(version_log(dumps)))
    ingested = version_log(dumps).where(F.col("status") == "ingested").agg(F.sum("rows")).first()[0]
    assert spark.read.schema(schemas.TICKERS).parquet(f"{root}/store").count() == ingested


def test_refresh_entry_point_runs_once_over_landed_files(spark, scratch):
    from tickerscope.streaming import refresh

    folder = data_dir("sf0.01")
    payloads = tables.payloads(spark, folder)
    landing, root = os.path.join(scratch, "landing"), os.path.join(scratch, "job")
    payloads.coalesce(2).write.parquet(landing)
    refresh.main(["--payloads", landing, "--root", root, "--max-files-per-trigger", "1"])
    got = publish.stats_as_kpis(publish.read_stats(spark, f"{root}/published")).drop("created_at")
    assert_same_rows(rows_of(got), rows_of(kpis.kpis_by_snapshot(stamped_rows(payloads))))


def test_intake_entry_point(spark, scratch):
    from tickerscope.streaming import intake

    landing, archive, root = (os.path.join(scratch, n) for n in ("landing", "archive", "job"))
    os.makedirs(landing)
    # A made-up dump file.
    with open(os.path.join(landing, "response_20260310_080000_ee.json"), "w") as f:
        f.write('[{"symbol":"EEEUSDT","lastPrice":"3.0","closeTime":1773129600000}]\n')
    intake.main(["--landing", landing, "--root", root, "--archive", archive])
    assert [(r["status"], r["rows"]) for r in read_log(spark, root).collect()] == [("ingested", 1)]
    assert os.listdir(archive) == ["response_20260310_080000_ee.json"]
