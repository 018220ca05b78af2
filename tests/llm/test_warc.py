"""Web archives: exact round trips, foreign files, skipping and pushed-down filters."""

import base64
import gzip
import hashlib
import io
import random

import pyarrow as pa
import pytest

from martlake.llm import warc

SCHEMA = "page_id long, url string, html string, payload string, digest string"


def _pages():
    rng = random.Random(4)
    html = ["<p>" + "".join(rng.choice("abcé漢 \r\n") for _ in range(rng.randint(0, 3000))) for _ in range(40)]
    html += [html[0]] * 30 + [None, "", "\r\n\r\n", "WARC/1.1\r\n\r\n", "x" * 400_000]
    return [(i * 7 % 1000, None if i % 9 == 0 else f"http://example.org/{i} é\r\nX: {i}", h, "p", "d") for i, h in enumerate(html)]


def test_pages_come_back_with_their_digests(spark, tmp_path):
    rows = _pages()
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(4), str(tmp_path))
    largest = {}
    for i, _, html, *_ in rows:
        largest[html or ""] = max(i, largest.get(html or "", i))
    got = {r.page_id: tuple(r)[1:] for r in warc.read_pages(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for i, _, html, *_ in rows:
        data = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(data).digest()).decode()
        first = largest[html or ""]
        assert got[i] == (len(data), digest, "response" if i == first else "revisit", None if i == first else first)


def test_payloads_come_back_and_filters_are_pushed_down(spark, tmp_path):
    rows = _pages()
    warc.write_pages(spark.createDataFrame(rows, SCHEMA).repartition(2), str(tmp_path), min_revisit_bytes=10**9)
    archive = spark.read.format("warc").load(str(tmp_path))
    got = {r.record_id: r.payload for r in archive.filter("record_type = 'response'").collect()}
    assert got == {f"<urn:page:{i}>": (html or "").encode() for i, _, html, *_ in rows}
    some = archive.filter("record_id IN ('<urn:page:7>', '<urn:page:14>') AND payload_length >= 0 AND target_uri LIKE 'http:%'")
    assert {r.record_id for r in some.collect()} == {"<urn:page:7>", "<urn:page:14>"}
    urls = [r.target_uri for r in some.collect()]
    assert all("%0D%0AX: " in u for u in urls)
    plan = some._jdf.queryExecution().executedPlan().toString()
    left = [line for line in plan.splitlines() if "Filter " in line]
    assert len(left) == 1 and "payload_length" in left[0] and "record_id" not in left[0]
    with pytest.raises(Exception, match="no column"):
        spark.read.format("warc").schema("colour string").load(str(tmp_path)).collect()


def _records(data, **options):
    return list(warc.read_records(pa.PythonFile(io.BytesIO(data), mode="r"), **options))


def test_foreign_files_plain_and_compressed():
    pages = [(f"<urn:page:{i}>", (html or "").encode()) for i, _, html, *_ in _pages()]
    records = [warc.web_record(name, None, data, None, "2024-01-01T00:00:00Z") for name, data in pages]
    notes = warc._headers("WARC/1.0", {"WARC-Type": "metadata", "Content-Length": "5"}) + b"a: b\n" + b"\r\n\r\n"
    files = [b"".join([notes, *records]), b"".join(map(gzip.compress, [notes, *records])),
             b"".join(warc.gzip_member(r, 6) for r in [notes, *records])]
    for data in files:
        got = _records(data)
        assert [(r["record_id"], r["payload"]) for r in got[1:]] == pages and got[0]["payload"] == b"a: b\n"
        bare = _records(data, payload=False)
        assert [r["payload_length"] for r in bare] == [r["payload_length"] for r in got] and not any(r["payload"] for r in bare)
        assert len(_records(data, wanted=lambda f: f["warc-type"] == "metadata")) == 1
        with pytest.raises(ValueError):
            _records(data[:-9000] if data is files[0] else data[:-20])
    assert gzip.decompress(files[2]) == files[0]


def test_skipped_content_is_never_unpacked(monkeypatch):
    page = warc.web_record("<urn:page:1>", None, random.Random(1).randbytes(3_000_000), None, "2024-01-01T00:00:00Z")
    data = warc.gzip_member(page, 1) * 5
    file = pa.PythonFile(io.BytesIO(data), mode="r")
    read = []
    monkeypatch.setattr(warc._Record, "_add", lambda self, raw, add=warc._Record._add: (read.append(len(raw)), add(self, raw))[1])
    assert len(list(warc.read_records(file, payload=False))) == 5
    assert sum(read) <= 10 * warc.READ_BYTES


def test_empty_tables_and_failed_writes_leave_no_records(spark, tmp_path):
    warc.write_pages(spark.createDataFrame([], SCHEMA), str(tmp_path / "none"))
    assert warc.read_pages(spark, str(tmp_path / "none")).count() == 0
    pages = spark.createDataFrame([(None, None, "a", None, None), (3, None, "a", None, None), (3, None, "a", None, None)], SCHEMA)
    warc.write_pages(pages, str(tmp_path / "odd"))
    rows = warc.read_pages(spark, str(tmp_path / "odd")).collect()
    assert sorted((r.page_id or 0, r.record_type) for r in rows) == [(0, "response"), (3, "response"), (3, "response")]
    broken = pages.selectExpr("'x' AS record_id", "url AS target_uri", "CAST(html AS binary) AS payload", "raise_error('made up') AS refers_to")
    with pytest.raises(Exception, match="made up"):
        broken.write.format("warc").mode("append").save(str(tmp_path / "odd"))
    assert warc.read_pages(spark, str(tmp_path / "odd")).count() == 3
