"""WARC archives: write pages as gzip-compressed records and read archives back record by record.

Every record is a gzip member of its own.  The reader walks an archive from front to back with
bounded memory: it inflates a block at a time, takes the record's extent from its content length and
checks the digests as the bytes pass.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from typing import BinaryIO, NamedTuple
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, text_of, written
from delayline.session import new_workspace

BLOCK_BYTES = 1 << 16
ARCHIVE_BYTES = 1 << 30
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def sha1_base32(*parts: bytes) -> str:
    """Upper-case base32 SHA-1 of the joined parts."""
    digest = hashlib.sha1()
    for part in parts:
        digest.update(part)
    return base64.b32encode(digest.digest()).decode()


def encode_record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None, date: str) -> bytes:
    """One page as one gzip member: a response, or a revisit of the page ``refers_to`` without its payload."""
    http = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n" % len(payload)
    revisit = refers_to is not None
    block = http if revisit else http + payload
    name = f"urn:page:{page_id}" if page_id is not None else f"urn:uuid:{uuid.uuid4()}"
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": f"<{name}>",
        "WARC-Date": date,
        "WARC-Target-URI": quote(url or "about:blank", safe="%:/?#[]@!$&'()*+,;=~"),
        "WARC-Payload-Digest": f"sha1:{sha1_base32(payload)}",
        "WARC-Block-Digest": f"sha1:{sha1_base32(block)}",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    if revisit:
        fields |= {"WARC-Profile": PROFILE, "WARC-Refers-To": f"<urn:page:{refers_to}>"}
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items()) + "\r\n"
    deflate = zlib.compressobj(6, zlib.DEFLATED, 31)
    return deflate.compress(head.encode()) + deflate.compress(block) + deflate.compress(b"\r\n\r\n") + deflate.flush()


class Record(NamedTuple):
    """What the reader returns of a record; ``payload`` is None unless asked for."""

    fields: dict[str, str]
    payload_bytes: int
    payload_digest: str
    verified: bool
    payload: bytes | None


class _Member:
    """The inflated bytes of one gzip member, read as needed."""

    def __init__(self, source: BinaryIO, ahead: bytes) -> None:
        self.source, self.inflate, self.waiting, self.data = source, zlib.decompressobj(31), ahead, b""

    def more(self) -> bool:
        """Inflate another block; False at the member's end."""
        while not self.inflate.eof:
            raw = self.inflate.unconsumed_tail or self.waiting or self.source.read(BLOCK_BYTES)
            self.waiting = b""
            if not raw:
                raise ValueError("the archive ends inside a record")
            got = self.inflate.decompress(raw, BLOCK_BYTES)
            if got:
                self.data += got
                return True
        return False

    def until(self, end: bytes) -> bytes:
        """The bytes up to and with ``end``."""
        while (at := self.data.find(end)) < 0:
            if not self.more():
                raise ValueError("a record's header has no end")
        head, self.data = self.data[:at + len(end)], self.data[at + len(end):]
        return head

    def take(self, size: int) -> Iterator[bytes]:
        """Exactly ``size`` bytes, in blocks."""
        while size:
            if not self.data and not self.more():
                raise ValueError("a record is shorter than its content length")
            part, self.data = self.data[:size], self.data[size:]
            size -= len(part)
            yield part


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (x.partition(":") for x in lines if x)}


def read_records(source: BinaryIO, keep_payload: bool = True) -> Iterator[Record]:
    """The records of one archive in order, of all types; a damaged frame raises ValueError, a wrong digest is reported.

    The payload is what follows the HTTP header, or the whole block of a record without one.  Only SHA-1
    digests are checked; a record that states none counts as verified.
    """
    ahead = b""
    while ahead or (ahead := source.read(BLOCK_BYTES)):
        member = _Member(source, ahead)
        fields = _fields(member.until(b"\r\n\r\n"))
        size, block, payload, kept, http, length = int(fields["content-length"]), hashlib.sha1(), hashlib.sha1(), [], b"", 0
        inside = not fields.get("content-type", "").lower().startswith("application/http")
        for part in member.take(size):
            block.update(part)
            if not inside:
                http += part
                if (at := http.find(b"\r\n\r\n")) < 0:
                    continue
                inside, part, http = True, http[at + 4:], http[:at + 4]
            payload.update(part)
            length += len(part)
            if keep_payload:
                kept.append(part)
        if b"".join(member.take(4)) != b"\r\n\r\n" or member.more() or member.data:
            raise ValueError("a record doesn't end where its content length says")
        ahead = member.inflate.unused_data
        found, revisit = base64.b32encode(payload.digest()).decode(), fields.get("warc-type") == "revisit"
        checks = {"warc-block-digest": base64.b32encode(block.digest()).decode()} | ({} if revisit else {"warc-payload-digest": found})
        verified = all(fields[k] == f"sha1:{v}" for k, v in checks.items() if fields.get(k, "").startswith("sha1:"))
        stated = fields.get("warc-payload-digest", "" if revisit else found).removeprefix("sha1:")
        if revisit:
            length = int(_fields(http).get("content-length", 0))
        yield Record(fields, length, stated, verified, b"".join(kept) if keep_payload else None)


def write_archives(pages: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES, date: str | None = None) -> DataFrame:
    """Write one record per row of (``page_id``, ``url``, ``payload``, ``refers_to``) into archives under ``folder``.

    Returns the archives that count (``path``, ``records``).  A task that is run again writes archives
    under new names, and only those of the attempt that succeeded are listed.
    """
    date = date or datetime.now(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    out, schema = arrow_schema("path string, records long")

    def archived(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, top = fs.FileSystem.from_uri(folder)
        store.create_dir(top, recursive=True)
        sink, name, records, size, done = None, "", 0, 0, []
        for batch in batches:
            for row in zip(*(batch[c] for c in ("page_id", "url", "payload", "refers_to")), strict=True):
                if sink is None:
                    name, records, size = f"{uuid.uuid4().hex}.warc.gz", 0, 0
                    sink = store.open_output_stream(f"{top}/{name}", compression=None)
                page_id, url, payload, refers_to = (x.as_py() for x in row)
                record = encode_record(page_id, url, payload, refers_to, date)
                sink.write(record)
                records, size = records + 1, size + len(record)
                if size >= archive_bytes:
                    sink.close()
                    done.append((name, records))
                    sink = None
        if sink is not None:
            sink.close()
            done.append((name, records))
        yield pa.RecordBatch.from_arrays([pa.array([f"{folder}/{n}" for n, _ in done], pa.string()),
                                          pa.array([r for _, r in done], pa.int64())], schema=out)

    return written(pages.select("page_id", "url", "payload", "refers_to").mapInArrow(archived, schema), "archives")


def read_archives(archives: DataFrame, keep_payload: bool = True, record_types: tuple[str, ...] = ("response", "revisit")) -> DataFrame:
    """The records of all archives listed in ``archives`` (``path``), one task per archive at most.

    Records of other types than ``record_types`` (``warcinfo`` and ``request`` in public crawls) are passed over.

    Columns: ``page_id``, ``payload_bytes``, ``payload_digest``, ``record_type``, ``refers_to``,
    ``verified`` (the digests match the bytes read), ``url`` and ``payload`` (NULL for revisits).
    """
    out, schema = arrow_schema("page_id long, payload_bytes long, payload_digest string, record_type string, "
                               "refers_to long, verified boolean, url string, payload binary")

    def page(name: str | None) -> int | None:
        found = re.fullmatch(r"<urn:page:(-?\d+)>", name or "")
        return int(found[1]) if found else None

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), out, strict=True)],
                                          schema=out)

    def read(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for path in (p for b in batches for p in b["path"].to_pylist()):
            store, place = fs.FileSystem.from_uri(path)
            rows, size = [], 0
            with store.open_input_stream(place, compression=None) as source:
                for r in read_records(source, keep_payload):
                    kind = r.fields.get("warc-type")
                    if kind not in record_types:
                        continue
                    rows.append((page(r.fields.get("warc-record-id")), r.payload_bytes, r.payload_digest, kind,
                                 page(r.fields.get("warc-refers-to")), r.verified, r.fields.get("warc-target-uri"),
                                 r.payload if kind != "revisit" else None))
                    size += len(r.payload or b"") + 200
                    if size > 1 << 22:
                        yield batch_of(rows)
                        rows, size = [], 0
            if rows:
                yield batch_of(rows)

    return archives.select("path").repartition(max(1, archives.count()), "path").mapInArrow(read, schema)


def with_revisits(pages: DataFrame, least_bytes: int = 0, id_column: str = "page_id", url_column: str = "url",
                  text_column: str = "html") -> DataFrame:
    """Pages ready to be archived (``page_id``, ``url``, ``payload``, ``refers_to``).

    ``refers_to`` is the smallest page id with the same payload, for payloads of at least
    ``least_bytes`` bytes; it is NULL for that page itself, also where rows repeat its id.  A NULL text
    is an empty payload.  A page without an id can refer to others but is never referred to.
    """
    pages = pages.select(pages[id_column].cast("long").alias("page_id"), pages[url_column].cast("string").alias("url"),
                         text_of(pages, text_column).cast("binary").alias("payload"))
    pages = pages.withColumn("digest", F.sha2("payload", 256))
    groups = (pages.filter(F.octet_length("payload") >= least_bytes).groupBy("digest")
              .agg(F.count("*").alias("n"), F.min("page_id").alias("first")).filter("n > 1 AND first IS NOT NULL"))
    joined = pages.join(written(groups.select("digest", "first"), "payloads"), "digest", "left")
    refers = F.when(F.col("page_id").isNull() | (F.col("page_id") != F.col("first")), F.col("first"))
    return joined.select("page_id", "url", "payload", refers.alias("refers_to"))


def archive_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive every crawled page, then read the archives back: one row per record, without its payload."""
    folder = new_workspace(spark, "warc")
    archives = write_archives(with_revisits(spark.read.parquet(f"{data_dir}/pages.parquet")), folder)
    return read_archives(archives, keep_payload=False).drop("url", "payload")
