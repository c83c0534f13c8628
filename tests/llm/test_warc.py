"""Web archive: an exact round trip, and each payload stored once."""

from __future__ import annotations

from hashlib import sha1, sha256

import pytest

from strata.llm.warc import archive, archived_pages, original_record, read_archive, record_type, refers_to

SCHEMA = "page_id long, url string, html string, payload string"


def test_round_trip(spark):
    big, other = "é" * 600, "x" * 1000
    rows = [(1, "http://a/", big), (7, "http://b/", big), (3, None, big), (None, "http://c/", big), (4, "u\r\nX: 1", "small"), (5, "u", "small"),
            (6, "u", None), (8, "u", ""), (9, "u", other), (9, "u", other), (10, "u", "long " * 200_000)]
    pages = spark.createDataFrame([(*r, "clash") for r in rows], SCHEMA)
    location = archive(pages, "2026-01-01T00:00:00Z")
    got = read_archive(spark, location).select("page_id", "payload", record_type().alias("t"), refers_to().alias("r"), original_record().alias("whole")).collect()
    assert sorted((str(r.page_id), bytes(r.payload)) for r in got) == sorted((str(i), (h or "").encode()) for i, _, h in rows)
    assert {r.page_id: (r.t, r.r) for r in got if r.t == "revisit"} == {1: ("revisit", 7), 3: ("revisit", 7), None: ("revisit", 7)}
    for r in got:
        head, _, body = bytes(r.whole).partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
        assert body == (b"" if r.t == "revisit" else bytes(r.payload)) + b"\r\n\r\n" and int(fields["Content-Length"]) == len(body) - 4
        assert fields["WARC-Payload-Digest"] == "sha1:" + sha1(bytes(r.payload)).hexdigest() and "X" not in fields
    assert spark.read.parquet(f"{location}/payloads").count() == len({h or "" for _, _, h in rows})
    assert read_archive(spark, archive(pages.limit(0), "2026-01-01T00:00:00Z")).count() == 0


def test_report_digests_whole_records(spark, tmp_path):
    page = "<p>é</p>" * 200
    spark.createDataFrame([(1, "http://a/", page), (2, "http://a/", page)], "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    first, second = archived_pages(spark, str(tmp_path)).orderBy("page_id").collect()
    payload = page.encode()
    head = ("WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:2>\r\nWARC-Date: 2026-01-01T00:00:00Z\r\nWARC-Target-URI: http://a/\r\n"
            f"WARC-Payload-Digest: sha1:{sha1(payload).hexdigest()}\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n")
    record = head.encode() + payload + b"\r\n\r\n"
    assert (second.record_type, second.record_bytes, second.record_sha256) == ("response", len(record), sha256(record).hexdigest())
    assert (first.record_type, first.refers_to, first.payload_bytes) == ("revisit", 2, len(payload)) and first.record_bytes < len(payload)


def test_changed_payload_is_noticed(spark, tmp_path):
    spark.createDataFrame([(1, "00", b"head")], "page_id long, digest string, header binary").write.parquet(f"{tmp_path}/headers")
    spark.createDataFrame([("00", b"other")], "digest string, payload binary").write.parquet(f"{tmp_path}/payloads")
    with pytest.raises(Exception, match="changed payload"):
        read_archive(spark, str(tmp_path)).collect()
