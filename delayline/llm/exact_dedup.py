"""Exact deduplication by composable polynomial fingerprints.

A text is compared without its ASCII white space.  Its bytes are cut into chunks; each chunk is
hashed on its own, in any order, and the hashes are combined by shifting the hash on the left by
the length on its right, so the parts of a huge document can be hashed apart and joined later.
Texts with equal fingerprints are then compared chunk by chunk, by cryptographic digests that were
taken while the text streamed past, so that no text ever moves between machines.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, identified, text_of, written

WHITE_SPACE = b" \t\n\x0b\x0c\r"
CHUNK_BYTES = 1 << 14
# Two primes below 2^31 with a base each: products of a byte and a power stay below 2^39, so a sum
# over one chunk stays below 2^53 and is exact in a float64 dot product.
MODULI = ((2147483647, 1000003), (2147483629, 1566083))


@lru_cache
def _powers(modulus: int, base: int) -> np.ndarray:
    """base^(CHUNK_BYTES-1), ..., base, 1."""
    out = np.ones(CHUNK_BYTES)
    power = 1
    for i in range(CHUNK_BYTES - 2, -1, -1):
        power = power * base % modulus
        out[i] = power
    return out


def chunk_hash(chunk: bytes) -> tuple[int, int]:
    """Polynomial hash of at most ``CHUNK_BYTES`` bytes, one value for each modulus."""
    data = np.frombuffer(chunk, np.uint8).astype(np.float64) + 1
    return tuple(int(data @ _powers(m, b)[CHUNK_BYTES - len(data):]) % m for m, b in MODULI)


def combine(left: tuple[int, int], right: tuple[int, int], right_bytes: int) -> tuple[int, int]:
    """Hash of two adjacent parts from the parts' hashes and the length of the second."""
    return tuple((x * pow(b, right_bytes, m) + y) % m for x, y, (m, b) in zip(left, right, MODULI, strict=True))


def fingerprint(data: bytes) -> tuple[int, int]:
    """Hash of bytes of any length, chunk by chunk; the empty text gives zeros."""
    total = (0, 0)
    for i in range(0, len(data), CHUNK_BYTES):
        chunk = data[i:i + CHUNK_BYTES]
        total = combine(total, chunk_hash(chunk), len(chunk))
    return total


def chunk_digests(data: bytes) -> bytes:
    """A 16-byte cryptographic digest of every chunk, in order."""
    return b"".join(hashlib.blake2b(data[i:i + CHUNK_BYTES], digest_size=16).digest() for i in range(0, len(data), CHUNK_BYTES))


def text_fingerprints(docs: DataFrame) -> DataFrame:
    """One row per document (``_row``, ``id``, ``text``): both hashes, chunk digests, sizes and the text's SHA-256."""
    out, schema = arrow_schema("_row struct<file:long,row_index:long>, id long, hash_a long, hash_b long, bytes long, chunks binary, "
                               "points long, sha256 string")

    def hashed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [t.translate(None, WHITE_SPACE) for t in batch["data"].to_pylist()]
            hashes = [fingerprint(t) for t in texts]
            yield pa.RecordBatch.from_arrays([
                batch["_row"].cast(out.field("_row").type), batch["id"], pa.array([h[0] for h in hashes], pa.int64()),
                pa.array([h[1] for h in hashes], pa.int64()), pa.array([len(t) for t in texts], pa.int64()),
                pa.array([chunk_digests(t) for t in texts], pa.binary()), batch["points"],
                pa.array([hashlib.sha256(t).hexdigest() for t in texts], pa.string())], schema=out)

    rows = docs.select("_row", "id", F.char_length("text").cast("long").alias("points"),
                       F.col("text").cast("binary").alias("data"))
    return rows.mapInArrow(hashed, schema)


def exact_duplicates(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Groups of equal texts, one row per document.

    Returns ``_row`` (see :func:`identified`), ``doc_id``, ``keep_id`` (the document that stays: most code points, then smallest id),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space, in UTF-8).  NULL
    texts are empty, and empty texts are copies of each other.  Of rows that repeat an id, one
    stays.  A NULL id sorts last and stays only where no other copy is as long.  An empty table
    gives an empty result.
    """
    docs = docs if "_row" in docs.columns else identified(docs)
    docs = docs.select("_row", docs[id_column].cast("long").alias("id"), text_of(docs, text_column).alias("text"))
    prints = written(text_fingerprints(docs), "fingerprints")
    # Chunk digests are compared only between rows whose short fingerprints meet.
    key = ["hash_a", "hash_b", "bytes", "chunks"]
    best = F.min(F.struct((-F.col("points")).alias("p"), F.col("id").isNull().alias("none"), "id", "_row"))
    groups = prints.groupBy(*key).agg(F.count("*").alias("group_size"), best.alias("best")).filter("group_size > 1")
    return prints.join(written(groups, "groups"), key, "left").select(
        "_row", F.col("id").alias("doc_id"), F.when(F.col("best").isNull(), F.col("id")).otherwise(F.col("best.id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        F.coalesce(F.col("_row") == F.col("best._row"), F.lit(True)).alias("kept"), F.col("sha256").alias("text_sha256"))


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with the copy that stays in its place."""
    return exact_duplicates(documents(spark, data_dir)).drop("_row")
