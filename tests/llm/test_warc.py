"""Archives are read back byte for byte, whatever the payloads hold."""

from __future__ import annotations

import gzip
import hashlib
import os

from tickerscope.llm import warc

# Made-up pages: odd line breaks, text that looks like a record, a long text cut inside characters, nulls and repeats.
LONG = "é€\r\n" * 700 + "x\r"
HTMLS = ["", None, "a", "\r\n", "\r\n\r\n", "a\r", "\n\r\r\n\r", "WARC/1.1\r\nContent-Length: 5\r\n\r\n", LONG, LONG, LONG + "y",
         "small", "small", "z" * 1000, "z" * 1000, "z" * 999, "z" * 999]
PAGES = [(i, f"http://a.example/{i}\r\nWARC-Type: x" if i % 2 else None, h) for i, h in enumerate(HTMLS)]


def test_archived_pages_equal_their_html(spark, tmp_path):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)
    df = df.selectExpr("*", "1 as sha1", "2 as original", "3 as part")
    df.select("page_id", "url", "html").write.parquet(str(tmp_path / "pages.parquet"))
    found = {r.page_id: r for r in warc.archived_pages(spark, str(tmp_path)).collect()}
    assert sorted(found) == list(range(len(PAGES)))
    for i, _, html in PAGES:
        payload = (html or "").encode()
        same = max(k for k, _, h in PAGES if (h or "") == (html or ""))
        refers_to = same if len(payload) >= 1000 and same != i else None
        assert tuple(found[i]) == (i, len(payload), hashlib.sha1(payload).hexdigest(),
                                   "response" if refers_to is None else "revisit", refers_to)
    warc.write_archives(df, str(tmp_path / "clashing"))
    assert warc.read_archives(spark, str(tmp_path / "clashing")).where("is_last").count() == len(PAGES)


def test_oversized_payloads_come_in_chunks_with_running_digests(spark, tmp_path):
    df = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    warc.write_archives(df, str(tmp_path / "archives"), segment=100)
    rows = warc.read_archives(spark, str(tmp_path / "archives"), chunk=64).orderBy("record_id", "chunk").collect()
    for i, _, html in PAGES:
        own = [r for r in rows if r.record_id == f"<urn:page:{i}>"]
        assert [r.chunk for r in own] == list(range(len(own))) and [r.is_last for r in own] == [False] * (len(own) - 1) + [True]
        if own[0].record_type == "response":
            so_far = b""
            for r in own:
                so_far += bytes(r.data)
                assert len(r.data) <= 64 and (r.payload_bytes, r.payload_sha1) == (len(so_far), hashlib.sha1(so_far).hexdigest())
            assert so_far == (html or "").encode()


def test_archives_of_other_writers(spark, tmp_path):
    # Made-up archive: an information record, a page with an HTTP header of its own, and a record that breaks off.
    info = b"software: test\r\n"
    http = b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n" + b"\xff\x00body"
    record = lambda kind, what, block: (f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{kind}>\r\nContent-Type: {what}\r\n"
                                        f"Content-Length: {len(block)}\r\n\r\n").encode() + block + b"\r\n\r\n"
    with open(tmp_path / "a.warc.gz", "wb") as f:
        f.write(gzip.compress(record("warcinfo", "application/warc-fields", info)))
        f.write(gzip.compress(record("response", "application/http; msgtype=response", http)))
        f.write(gzip.compress(record("resource", "text/plain", b"cut off")[:-8]))
    rows = {r.record_type: r for r in warc.read_archives(spark, str(tmp_path)).collect()}
    assert bytes(rows["response"].data) == b"\xff\x00body" and bytes(rows["warcinfo"].data) == info
    assert "resource" not in rows


def test_no_pages(spark, tmp_path):
    none = spark.createDataFrame([], "page_id long, url string, html string")
    warc.write_archives(none, str(tmp_path / "none"))
    assert os.path.isdir(tmp_path / "none") and warc.read_archives(spark, str(tmp_path / "none")).count() == 0
