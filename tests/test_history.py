"""Old snapshot folders and rebuilt stores, against Python's csv module and hand-built files."""

from __future__ import annotations

import os
import re
from datetime import datetime, timezone

import pytest

from tests.conftest import assert_same_rows, data_dir, rows_of
from tickerscope import schemas
from tickerscope.operators import kpis
from tickerscope.plans import history, ingest, publish
from tickerscope.plans.store import read_store
from tickerscope.sources import snapshot_text, tables

FILES = "path string, modified_at timestamp, size_bytes long, content string"


def fields(line: str) -> list[str | None]:
    """One line taken apart character by character."""
    out, text, quoted, inside = [], "", False, False
    for c in line + ",":
        if c == '"':
            quoted, inside = True, not inside
        elif c == "," and not inside:
            out.append(text if text or quoted else None)
            text, quoted = "", False
        else:
            text += c
    return out


def expected_rows(files: list) -> list[tuple]:
    rows = []
    for f in files:
        at = re.fullmatch(r"/data/market/csv_history/(\d{8}_\d{6}(?:_test)?)/[^_.][^/]*", f.path)
        if not at or not f.content:
            continue
        header, *lines = f.content.removesuffix("\n").split("\n")
        for line in lines:
            row = dict(zip(fields(header), fields(line)), batch_id=at[1])
            for name in schemas.INTEGER_FIELDS:
                value = row.get(name)
                row[name] = int(value) if value and re.fullmatch(r"\s*[+-]?\d+\s*", value) else None
            t = row.get("timestamp_ingestion")
            row["timestamp_ingestion"] = datetime.fromisoformat(t).astimezone(timezone.utc) if t else None
            rows.append(tuple(row.get(c) for c in schemas.STORE_COLUMNS))
    return rows


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_import_equals_a_plain_reading(spark, scale):
    files = tables.snapshot_files(spark, data_dir(scale)).collect()
    assert_same_rows(rows_of(history.csv_history_import(spark, data_dir(scale))), expected_rows(files))


def made_up(spark, files: dict[str, str]):
    return spark.createDataFrame([(f"/r/{p}", None, len(c), c) for p, c in files.items()], FILES)


def test_values_bind_by_name_and_stay_exact(spark):
    long = "<p class=\"\"x\"\">" * 20_000
    rows = snapshot_text.snapshot_rows(snapshot_text.data_files(made_up(spark, {
        "20260101_000000/a.csv": 'symbol,other,lastPrice,count\n A b ,z,"",7\n"x,y",,"1,5", 8 \n,,,x\n\n',
        "20260101_000000/b.csv": 'count,"lastPrice",symbol\r\n9,"say ""hi""",\r\n1,2\r\n',
        "20260102_000000/c.csv": f'lastPrice,timestamp_ingestion,symbol\n"{long}",2026-01-02T01:00:00.5+01:00,q\n1,yesterday,"q"',
        "20260102_000000/_d.csv": "symbol\nhidden", "20260102_000000/x/e.csv": "symbol\ndeep", "old_20260102_000000/f.csv": "symbol\nstray",
    }), "/r"))
    got = {(r.batch_id, r.symbol, r.lastPrice, r["count"]) for r in rows.collect()}
    assert got == {("20260101_000000", " A b ", "", 7), ("20260101_000000", "x,y", "1,5", 8), ("20260101_000000", None, None, None),
                   ("20260101_000000", None, 'say "hi"', 9), ("20260101_000000", None, "2", 1),
                   ("20260102_000000", "q", long.replace('""', '"'), None), ("20260102_000000", "q", "1", None)}
    times = [r.timestamp_ingestion for r in rows.where("batch_id = '20260102_000000'").collect()]
    assert sum(t is not None for t in times) == 1


def test_a_rerun_of_the_import_replaces_its_snapshots(spark, scratch):
    first = made_up(spark, {"20260101_000000/a.csv": "symbol\na\na\n", "20260102_000000/a.csv": "symbol\nb\n"})
    assert history.import_history(first, f"{scratch}/store") == 3
    assert history.import_history(first.where("path like '%0101%'"), f"{scratch}/store") == 2
    assert sorted(r.symbol for r in read_store(spark, f"{scratch}/store").collect()) == ["a", "a", "b"]


def test_kpi_job_takes_the_greatest_folder_name(spark, scratch):
    files = made_up(spark, {
        "20260101_000000/a.csv": "symbol,lastPrice\na,2\nb,4\n", "20260101_000000/b.csv": "lastPrice,symbol\n6,b\n",
        "20260102_000000_test/a.csv": "symbol,lastPrice\n", "old_backup/a.csv": "symbol,lastPrice\nz,1\n", "20260103_000000/_SUCCESS": "x"})
    live = history.run_csv_kpi_job(files, f"{scratch}/live", exclude_replays=True).first()
    assert tuple(live)[:5] == ("20260101_000000", 2, 2.0, 6.0, 4.0)
    assert publish.read_ranking(spark, f"{scratch}/live", publish.TOP_DESC).count() == 0
    replay = history.run_csv_kpi_job(files, f"{scratch}/all", "2026-01-03").first()
    assert tuple(replay) == ("20260102_000000_test", 0, None, None, None, None, "2026-01-03")
    with pytest.raises(FileNotFoundError):
        history.run_csv_kpi_job(files.where("path like '%backup%'"), f"{scratch}/none")


def test_jobs_read_real_folders(spark, scratch):
    for name, text in {"20260101_000000/a.csv": "symbol,lastPrice\na,2\n", "old_backup/a.csv": "symbol\nz\n"}.items():
        os.makedirs(os.path.dirname(f"{scratch}/in/{name}"), exist_ok=True)
        with open(f"{scratch}/in/{name}", "w") as f:
            f.write(text)
    history.main(["--snapshots", f"{scratch}/in", "--store", f"{scratch}/store", "--out", f"{scratch}/out"])
    assert [(r.batch_id, r.symbol) for r in read_store(spark, f"{scratch}/store").collect()] == [("20260101_000000", "a")]
    assert publish.read_stats(spark, f"{scratch}/out").first()["last_price_max"] == 2.0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_rebuilt_store_takes_each_snapshot_from_one_source(spark, scratch, scale):
    folder = data_dir(scale)
    sources = {"payloads": ingest.stamped_rows(tables.payloads(spark, folder)), "dump_files": ingest.dump_replay_ingest(spark, folder),
               "snapshot_files": history.csv_history_import(spark, folder)}
    expected: dict[str, tuple] = {}
    for name, rows in sources.items():
        counts = {r["batch_id"]: r["count"] for r in rows.groupBy("batch_id").count().collect()}
        for r in kpis.kpi_history_frame(rows).collect():
            expected.setdefault(r["batch_id"], (r["batch_id"], name, counts[r["batch_id"]], *tuple(r)[1:]))
    args = [t(spark, folder) for t in (tables.payloads, tables.dump_files, tables.snapshot_files)]
    assert len({e[1] for e in expected.values()}) > 1
    for _ in range(2):
        found = history.rebuild_store(*args, scratch, history.FILES_ROOT)
        assert_same_rows(rows_of(found), list(expected.values()))
    assert read_store(spark, f"{scratch}/store").count() == sum(e[2] for e in expected.values())
    rejects = spark.read.parquet(f"{scratch}/quarantine/payloads")
    assert rejects.count() == ingest.rejected_payloads(args[0]).count() > 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_differences_between_old_folders_and_raw_responses(spark, scale):
    folder = data_dir(scale)
    old: dict = {}
    raw: dict = {}
    for side, rows in ((old, history.csv_history_import(spark, folder)),
                       (raw, ingest.live_ingest(spark, folder)), (raw, ingest.dump_replay_ingest(spark, folder))):
        for r in rows.collect():
            pair = side.setdefault(r["batch_id"], {}).setdefault(r["symbol"], {n: set() for n in schemas.TICKER_NAMES})
            for n in schemas.TICKER_NAMES:
                pair[n].add(r[n])
    headers = {r["batch_id"] for r in snapshot_text.data_files(tables.snapshot_files(spark, folder), history.FILES_ROOT).collect()}
    expected = []
    for batch in headers & set(raw):
        mine, theirs = old.get(batch, {}), raw[batch]
        for symbol in set(mine) | set(theirs):
            if symbol not in mine or symbol not in theirs:
                expected.append((batch, symbol, "extra" if symbol in mine else "missing", None))
            elif fields_ := [n for n in sorted(schemas.TICKER_NAMES) if mine[symbol][n] != theirs[symbol][n]]:
                expected.append((batch, symbol, "changed", fields_))
    assert {e[2] for e in expected} >= {"changed"}
    assert_same_rows(rows_of(history.csv_history_verify(spark, folder)), expected)
