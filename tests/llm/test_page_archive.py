"""WARC records: exact round trip, references between equal pages, damaged archives, and other readers' view."""

import gzip
import hashlib
import io

import pytest

from tallyspark.llm.page_archive import archived_pages, read_archives, write_archives
from tallyspark.llm.warc import page_record, read_records


def expected(rows):
    holders = {}
    for page, _, html in rows:
        holders[html or ""] = max(page, holders.get(html or "", page))
    out = {}
    for page, _, html in rows:
        data = (html or "").encode()
        holder = holders[html or ""] if len(data) >= 1000 else page
        out[page] = (len(data), hashlib.sha1(data).hexdigest(), "response" if holder == page else "revisit",
                     None if holder == page else holder)
    return out


def test_round_trip(spark, tmp_path):
    long = "<p>é漢\r\n\r\n</p>" * 100
    texts = [None, "", "\r\n\r\n", "x" * 999, "x" * 999, "x" * 1000, "x" * 1000, "é" * 500, "é" * 500, long, long, long,
             "WARC/1.1\r\n\r\n" * 9000]
    rows = [(i * 7 % 101, None if i == 3 else f"http://h/{i} \n?q=é", t) for i, t in enumerate(texts)]
    pages = spark.createDataFrame([(*r, 5) for r in rows], "page_id long, url string, html string, size int").repartition(4)
    archives = write_archives(pages, str(tmp_path / "a"))
    got = read_archives(archives, str(tmp_path / "a")).collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(rows)
    assert len(got) == len(rows) and all(r.verified for r in got)
    html = {page: (t or "").encode() for page, _, t in rows}
    assert all(bytes(r.payload) == html[r.page_id] for r in got if r.record_type == "response")
    assert all(r.payload is None for r in got if r.record_type == "revisit")
    first = archives.first().path
    assert gzip.open(first).read().count(b"WARC-Record-ID") == archives.first().records


def test_damage_is_noticed():
    good = page_record("urn:page:1", "2026-01-01T00:00:00Z", b"payload " * 9)
    assert [r.verified for r in read_records(io.BytesIO(good + good))] == [True, True]
    changed = gzip.compress(gzip.decompress(good).replace(b"payload", b"paYload", 1))
    assert [r.verified for r in read_records(io.BytesIO(changed))] == [False]
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(good[:-20])))
    with pytest.raises(ValueError):
        list(read_records(io.BytesIO(gzip.compress(gzip.decompress(good) + b"more"))))


def test_odd_and_empty_tables(spark, data_dir, tmp_path):
    rows = [(r.page_id, r.url, r.html) for r in spark.read.parquet(f"{data_dir}/odd/pages.parquet").collect()]
    got = archived_pages(spark, f"{data_dir}/odd").collect()
    assert {r.page_id: (r.payload_bytes, r.payload_digest, r.record_type, r.refers_to) for r in got} == expected(rows)
    none = spark.createDataFrame([], "page_id long, url string, html string")
    assert read_archives(write_archives(none, str(tmp_path / "b")), str(tmp_path / "b")).collect() == []


def test_rows_that_repeat_an_id_get_a_record_each(spark, tmp_path):
    same, other = "same page " * 200, "other page " * 200
    rows = [(1, None, same), (1, None, same), (1, None, other), (2, None, same), (2, None, same)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    folder = f"file://{tmp_path}/archives"
    found = read_archives(write_archives(pages, folder), folder).collect()
    assert sorted((r.page_id, r.record_type, r.refers_to) for r in found if r.payload_bytes == len(same)) == [
        (1, "revisit", 2), (1, "revisit", 2), (2, "response", None), (2, "response", None)]
    assert [(r.page_id, r.record_type) for r in found if r.payload_bytes == len(other)] == [(1, "response")]
