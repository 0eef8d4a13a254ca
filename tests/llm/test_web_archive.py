from __future__ import annotations

import base64
import hashlib

import zstandard

from tidyfeed.llm.web_archive import BundleReader, read_archive, write_archive

PAGES = "page_id long, url string, html string"


def test_pages_come_back_with_revisits_for_equal_payloads(spark, tmp_path):
    rows = [(1, "http://a", "<p>é</p>"), (2, "http://b c", "<p>é</p>"), (3, None, None), (4, "http://d", ""), (5, "http://e", "x\r\n\r\ny" * 300_000)]
    index = write_archive(spark.createDataFrame(rows, PAGES), str(tmp_path / "bundles"))
    found = {r.page_id: r for r in read_archive(index).collect()}
    payloads = {i: (html or "").encode() for i, _, html in rows}
    assert {i: (r.payload_bytes, r.payload_digest) for i, r in found.items()} == {
        i: (len(p), base64.b32encode(hashlib.sha1(p).digest()).decode()) for i, p in payloads.items()
    }
    assert {i: (r.record_type, r.refers_to) for i, r in found.items()} == {
        1: ("revisit", 2),
        2: ("response", None),
        3: ("revisit", 4),
        4: ("response", None),
        5: ("response", None),
    }
    assert found[5].html == rows[4][2]


def test_any_zstandard_reader_reads_a_bundle_and_frames_stand_alone(spark, tmp_path):
    index = write_archive(spark.range(50).selectExpr("id page_id", "'u' url", "repeat(id, 100000) html").coalesce(1), str(tmp_path / "b"))
    place = index.orderBy("frame", "offset").collect()
    assert place[-1].frame > 0
    reader = BundleReader(place[-1].bundle)
    record = reader.frame(place[-1].frame)[place[-1].offset :][: place[-1].length]
    with open(place[-1].bundle.removeprefix("file:"), "rb") as file:
        everything = zstandard.ZstdDecompressor().stream_reader(file, read_across_frames=True).read()
    assert record.startswith(b"WARC/1.1\r\n") and everything.endswith(record)


def test_small_payloads_may_stay_whole_and_an_empty_table_is_an_empty_archive(spark, tmp_path):
    pages = spark.createDataFrame([(1, "u", "same"), (2, "u", "same")], PAGES)
    kinds = read_archive(write_archive(pages, str(tmp_path / "a"), min_revisit_bytes=5)).select("record_type").distinct().collect()
    assert [k[0] for k in kinds] == ["response"]
    assert read_archive(write_archive(pages.limit(0), str(tmp_path / "b"))).count() == 0
