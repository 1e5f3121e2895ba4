"""Packing token streams into training sequences: concatenate and cut.

All documents' token ids form one stream, each document closed by an end id, and the stream is cut
into windows of a fixed length.  A first pass tokenizes and writes the ids with their offset inside
their partition; the partitions' totals (one number each) are summed into global offsets; a second
pass cuts each document where a window ends.  Only the last window can be padded.
"""

from __future__ import annotations

import json
import os
import re
import unicodedata
import zlib
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delayline.llm.common import arrow_schema, documents, small_batches, text_of, visible_bytes, written

CACHED_WORDS = 200_000
BATCH_BYTES = 1 << 20
#: Words given to the slower of the two encoders at once.
SLOW_WORDS = 1000
WORD_END = "\x01"
#: Runs of words of Latin letters, each with a full stop or comma behind it at most.
PLAIN_WORDS = re.compile(r"((?:(?<![^\x01])[a-zß-öø-ÿœ]+[.,]?\x01)+)")


class WordEncoder:
    """Token ids of texts, for tokenizers that lower the case, split at white space and drop it, and mark the end of a word.

    Words of letters, also with a full stop or comma behind them, are merged by a fast encoder that takes the
    word's end for one more character; all others go to the tokenizer itself, each distinct one once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special, letters = {t["id"] for t in model["added_tokens"]}, visible_bytes()
        suffix, ids = model["model"]["end_of_word_suffix"], {}
        for token, i in model["model"]["vocab"].items():
            if i not in special:
                end = WORD_END if token.endswith(suffix) else ""
                ids[bytes(letters[c] for c in token.removesuffix(suffix)) + end.encode()] = i
        self.fast = tiktoken.Encoding("words", pat_str=f"[^{WORD_END}]+{WORD_END}", mergeable_ranks=ids, special_tokens={})
        self.odd: dict[str, bytes] = {}

    def encode(self, texts: list[bytes]) -> list[bytes]:
        """The ids of UTF-8 texts as little-endian unsigned 32-bit integers."""
        parts = [[] if WORD_END.encode() in t else self.parts(t) for t in texts]
        odd = {w for some in parts for p in some[::2] if p for w in p.split(WORD_END)}
        if len(self.odd) + len(odd) > CACHED_WORDS:
            self.odd.clear()
        for some in batched(odd.difference(self.odd), SLOW_WORDS):
            found = self.tokenizer.encode_batch_fast(list(some), add_special_tokens=False)
            self.odd.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(some, found, strict=True))
        return [b"".join([self.merged(p) if n % 2 else b"".join([self.odd[w] for w in p.split(WORD_END)])
                          for n, p in enumerate(some) if p]) if some else self.whole(text) for text, some in zip(texts, parts, strict=True)]

    def whole(self, text: bytes) -> bytes:
        """The ids of a text that holds the character which closes words."""
        return np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, "<u4").tobytes()

    def parts(self, text: bytes) -> list[str]:
        """A text as odd words and, between them, runs of plain ones; every word is closed by its end."""
        words = WORD_END.encode().join([*text.lower().split(), b""]).decode("utf-8", "replace")
        # The tokenizer lowers letter by letter, without the special form of a sigma that ends a word.
        return PLAIN_WORDS.split(words if words.isascii() else words.replace("\u03a3", "\u03c3").lower())

    def merged(self, words: str) -> bytes:
        """The ids of plain words."""
        return array("I", self.fast.encode_ordinary(words.replace(".", WORD_END + ".").replace(",", WORD_END + ","))).tobytes()


@lru_cache(1)
def word_encoder(path: str) -> WordEncoder:
    """One encoder per process, so that a worker keeps its words from task to task."""
    return WordEncoder(path)


def token_stream(docs: DataFrame, tokenizer_path: str, end_id: int = 1, id_column: str = "doc_id",
                 text_column: str = "text") -> DataFrame:
    """First pass: each document's ids (``ids``, bytes) and their place in its partition (``part``, ``start``)."""
    out, schema = arrow_schema("part int, doc_id long, start long, tokens long, ids binary")
    end = np.array([end_id], "<u4").tobytes()

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder, at = word_encoder(tokenizer_path), 0
        for batch in small_batches(batches, "text", BATCH_BYTES):
            ids = [found + end for found in encoder.encode(batch["text"].to_pylist())]
            lengths = [len(x) // 4 for x in ids]
            starts = list(accumulate(lengths, initial=at))
            at = starts.pop()
            yield pa.RecordBatch.from_arrays([batch["part"], batch["doc_id"], pa.array(starts, pa.int64()),
                                              pa.array(lengths, pa.int64()), pa.array(ids, pa.binary())], schema=out)

    return docs.select(F.spark_partition_id().alias("part"), docs[id_column].cast("long").alias("doc_id"),
                       text_of(docs, text_column).cast("binary").alias("text")).mapInArrow(encoded, schema)


def cut(stream: DataFrame, length: int) -> DataFrame:
    """Second pass: pieces of documents, none of which crosses the end of a window of ``length`` tokens."""
    totals = stream.groupBy("part").agg(F.sum("tokens")).orderBy("part").collect()  # one number per partition
    before = dict(zip((t[0] for t in totals), accumulate((t[1] for t in totals), initial=0), strict=False))
    out, schema = arrow_schema("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, offset long")

    def pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "ids", BATCH_BYTES):
            rows = []
            for part, doc, start, tokens, ids in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                place, done = before[part] + start, 0
                while done < tokens:
                    sequence, offset = divmod(place + done, length)
                    n = min(tokens - done, length - offset)
                    rows.append((doc, done, n, ids[4 * done:4 * (done + n)], tokens, sequence, offset))
                    done += n
            columns = zip(*rows, strict=True) if rows else [[]] * len(out)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, out, strict=True)], schema=out)

    return stream.select("part", "doc_id", "start", "tokens", "ids").mapInArrow(pieces, schema)


def pack(docs: DataFrame, tokenizer_path: str, length: int = 2048, end_id: int = 1, id_column: str = "doc_id",
         text_column: str = "text") -> DataFrame:
    """Pieces of documents placed in sequences of ``length`` tokens.

    Returns ``doc_id``, ``start`` (ids of its document before it), ``length``, ``ids`` (little-endian
    unsigned 32-bit integers), ``doc_tokens``, ``sequence_id`` and ``offset``.  A NULL or empty text is
    a document of one end id; rows that repeat an id or have none are packed like any other; an empty
    table gives no pieces.
    """
    return cut(written(token_stream(docs, tokenizer_path, end_id, id_column, text_column), "tokens"), length)


def piece_digests(pieces: DataFrame) -> DataFrame:
    """The pieces with a CRC-32 of their ids in place of the ids."""
    @F.pandas_udf("long")
    def crc(ids):
        return ids.map(zlib.crc32)

    return pieces.withColumn("ids", crc("ids")).withColumnRenamed("ids", "ids_crc32")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus in sequences of 2048 tokens, one row per piece of a document."""
    return piece_digests(pack(documents(spark, data_dir), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")))
