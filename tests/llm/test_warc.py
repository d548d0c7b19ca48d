import gzip
import hashlib
import io
import random
import zlib

import pytest
from pyspark.sql import functions as F

from sparkids.llm.warc import archive_pages, archived_pages, read_archive, read_records


def _pages(spark):
    big, other = "é" * 600, "b" * 999
    rows = [(1, "http://a", big), (2, None, big), (9, "http://c\r\nX: y", big), (3, "d", other), (4, "e", other), (5, "f", None), (6, "g", ""), (7, "h", "\r\n\r\nWARC/1.1"), (9, "i", big), (None, "j", big), (0, "k", random.Random(1).randbytes(150_000).hex())]
    return rows, spark.createDataFrame([(*r, "x") for r in rows], "page_id long, url string, html string, type string")


def test_pages_come_back_with_full_sizes_and_digests(spark, tmp_path):
    rows, pages = _pages(spark)
    path = f"file://{tmp_path}/archive"
    archive_pages(pages, path)
    got = archived_pages(read_archive(spark, path)).collect()
    want = []
    for page, _, html in rows:
        data = (html or "").encode()
        revisit = len(data) == 1200 and page != 9
        want.append((page, len(data), hashlib.sha1(data).hexdigest(), "revisit" if revisit else "response", 9 if revisit else None))
    assert sorted(map(tuple, got), key=repr) == sorted(want, key=repr)
    payloads = read_archive(spark, path).where("type = 'response'").select("payload").collect()
    assert sorted(bytes(r.payload) for r in payloads) == sorted((h or "").encode() for p, _, h in rows if h is None or len(h) != 600 or p == 9)


def test_predicates_and_missing_columns_skip_payloads(spark, tmp_path):
    _, pages = _pages(spark)
    path = f"file://{tmp_path}/archive"
    archive_pages(pages, path)
    some = read_archive(spark, path, "type string, uri string").where((F.col("type") == "revisit") & F.col("uri").startswith("http"))
    assert [tuple(r) for r in some.collect()] == [("revisit", "http://a")]
    assert "Filter" not in some._jdf.queryExecution().executedPlan().toString().replace("RuntimeFilters", "")
    assert read_archive(spark, path).where("uri is null").count() == 1


def test_skipped_payloads_are_not_decompressed(spark, tmp_path):
    _, pages = _pages(spark)
    archive_pages(pages.where("page_id = 0"), f"file://{tmp_path}/archive")
    (file,) = (f for f in (tmp_path / "archive").glob("*.warc.gz") if f.stat().st_size)
    data = file.read_bytes()
    assert gzip.decompress(data).count(b"WARC-Type:") == 1  # any gzip reader can read it
    damaged = bytearray(data)
    damaged[-2000:-1000] = b"\xff" * 1000  # near the end of the compressed payload
    assert len(list(read_records(io.BytesIO(bytes(damaged)), payloads=False))) == 1
    with pytest.raises(zlib.error):
        list(read_records(io.BytesIO(bytes(damaged))))


def test_plain_and_foreign_archives():
    record = b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    page = b"WARC/1.0\r\nwarc-type: response\r\nContent-Type: application/http\r\nContent-Length: 26\r\n\r\nHTTP/1.1 200 OK\r\nA: b\r\n\r\nxy\r\n\r\n".replace(b"26", b"27")
    for data in (record + page + record, gzip.compress(record) + gzip.compress(page) + gzip.compress(record)):
        found = list(read_records(io.BytesIO(data)))
        assert [r["type"] for r in found] == ["warcinfo", "response", "warcinfo"]
        assert [r["payload"] for r in found] == [b"abc", b"xy", b"abc"]
        assert [r["type"] for r in read_records(io.BytesIO(data), lambda r: r["type"] == "response", False)] == ["response"]


def test_empty_table(spark, tmp_path):
    _, pages = _pages(spark)
    archive_pages(pages.where("false"), f"file://{tmp_path}/archive")
    assert read_archive(spark, f"file://{tmp_path}/archive").collect() == []
