"""Archives written and read back."""

import base64
import gzip
import hashlib
import io

import pytest

from delayline.llm import warc
from delayline.session import new_workspace

PAGES = [(1, "http://a.example/ü?q=1\r\nX: y", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "b", None), (4, "b", ""), (5, "c", "z" * 300_000),
         (None, "d", "<p>é</p>"), (1, "again", "<p>é</p>"), (6, "e", "\r\n\r\n")]


def test_round_trip(spark):
    pages = spark.createDataFrame(PAGES, "page_id long, url string, html string")
    archives = warc.write_archives(warc.with_revisits(pages), new_workspace(spark, "warc"), archive_bytes=400)
    got = warc.read_archives(archives).collect()
    assert len(got) == len(PAGES) and all(r["verified"] for r in got)
    expected = {(i, len((h or "").encode()), base64.b32encode(hashlib.sha1((h or "").encode()).digest()).decode()) for i, _, h in PAGES}
    assert {(r["page_id"], r["payload_bytes"], r["payload_digest"]) for r in got} == expected
    assert sorted((r["page_id"] or 0, r["refers_to"]) for r in got if r["record_type"] == "revisit") == [(0, 1), (2, 1), (4, 3)]
    assert {r["payload"].decode() for r in got if r["page_id"] in (5, 6)} == {"z" * 300_000, "\r\n\r\n"}


def test_damage_is_noticed():
    record = warc.encode_record(1, "u", b"payload", None, "2024-01-01T00:00:00Z")
    with pytest.raises(ValueError):
        list(warc.read_records(io.BytesIO(record[:-12])))
    assert [r.payload for r in warc.read_records(io.BytesIO(record * 3))] == [b"payload"] * 3


def test_archives_of_public_crawls_are_read(spark, tmp_path):
    """Made-up records as crawlers write them: one about the archive, a request, a response without digests."""
    http = "Content-Type: application/http; msgtype="
    records = [("warcinfo", "Content-Type: application/warc-fields", b"software: crawler\r\n"),
               ("request", f"{http}request\r\nWARC-Target-URI: http://a.example/", b"GET / HTTP/1.1\r\n\r\n"),
               ("response", f"{http}response\r\nWARC-Target-URI: http://a.example/", b"HTTP/1.1 200 OK\r\nServer: x\r\n\r\n<p>hello</p>"),
               ("response", f"{http}response\r\nWARC-Payload-Digest: sha1:WRONG", b"HTTP/1.1 200 OK\r\n\r\n")]
    path = tmp_path / "crawl.warc.gz"
    path.write_bytes(b"".join(gzip.compress(f"WARC/1.0\r\nWARC-Type: {kind}\r\n{more}\r\nContent-Length: {len(block)}\r\n\r\n".encode()
                                            + block + b"\r\n\r\n") for kind, more, block in records))
    archives = spark.createDataFrame([(f"file://{path}",)], "path string")
    good, bad = warc.read_archives(archives).collect()
    assert (good["url"], bytes(good["payload"]), good["verified"]) == ("http://a.example/", b"<p>hello</p>", True)
    assert good["payload_digest"] == base64.b32encode(hashlib.sha1(b"<p>hello</p>").digest()).decode()
    assert (bad["url"], bad["payload_bytes"], bad["verified"]) == (None, 0, False)
    about = warc.read_archives(archives, record_types=("warcinfo",)).first()
    assert about["payload"] == b"software: crawler\r\n" and about["page_id"] is None


def test_no_pages(spark):
    pages = spark.createDataFrame([], "page_id long, url string, html string")
    assert warc.read_archives(warc.write_archives(warc.with_revisits(pages), new_workspace(spark, "warc"))).count() == 0
