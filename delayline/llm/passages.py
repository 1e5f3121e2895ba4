"""Passages that repeat across documents: whole lines, exactly or nearly, and equal runs of words anywhere.

A line's MinHash signature is cut into many short bands, tuned for high recall; lines that meet in a
band are compared by their exact Jaccard similarity, and linked lines form components of which one
occurrence stays.  Runs don't depend on line breaks: windows of words are chosen by their hashes alone,
so that two texts with a long run in common choose the same windows inside it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, identified, small_batches, text_of, written
from delayline.llm.similar import BATCH_BYTES, Shingler, Shingles, hashed_words, similar_groups

LEAST_WORDS = 25
#: One of so many neighbouring windows is chosen at least.
NEIGHBOURS = 26
_BASE = 0x9E3779B97F4A7C15


def tuned_bands(threshold: float, recall: float = 0.999, rows: int = 3) -> int:
    """How many bands of ``rows`` samples find pairs at the threshold with the wanted probability."""
    return int(np.ceil(np.log(1 - recall) / np.log(1 - threshold ** rows)))


class MinHash:
    """The smallest value of each text's shingles under many hash functions."""

    def __init__(self, size: int, seed: int = 5) -> None:
        self.factors = np.random.default_rng(seed).integers(1, 2**63, size, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

    def __call__(self, sets: Shingles) -> np.ndarray:
        starts = (np.cumsum(sets.sizes) - sets.sizes)[sets.sizes > 0]
        out = np.empty((len(starts), len(self.factors)), np.uint32)
        for k, factor in enumerate(self.factors):
            out[:, k] = np.minimum.reduceat((sets.hashes ^ sets.hashes >> np.uint64(33)) * factor >> np.uint64(32), starts)
        return out


def paragraphs(docs: DataFrame, least_words: int = LEAST_WORDS, text_column: str = "text") -> DataFrame:
    """(``unit``, ``text``) per line with at least ``least_words`` words; ``unit`` is the row and the line's number."""
    lines = docs.select("_row", F.posexplode(F.split(text_of(docs, text_column), "\n")).alias("line", "text"))
    words = F.regexp_count("text", F.lit(r"[^\x20\t-\r]+"))
    long = lines.filter((F.length("text") >= 2 * least_words - 1) & (words >= least_words))
    return long.select(F.struct("_row", "line").alias("unit"), F.col("text").cast("binary").alias("text"))


def sliding(best: np.ufunc, values: np.ndarray, width: int) -> np.ndarray:
    """The minimum or maximum of every ``width`` neighbouring values."""
    have = 1
    while have < width:
        step = min(have, width - have)
        values, have = best(values[:-step], values[step:]), have + step
    return values


def chosen_windows(codes: np.ndarray, owner: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Where the chosen windows of ``size`` words start, and their hashes.

    A window is chosen if its hash is the smallest of ``NEIGHBOURS`` in a row, so every run of
    ``size + NEIGHBOURS - 1`` words holds one that depends on the run's words only.  Windows of one text
    with equal words never overlap.
    """
    n = len(codes)
    if n < size:
        return np.empty(0, np.int64), np.empty(0, np.uint64)
    powers, inverse = (np.multiply.accumulate(np.full(n, b, np.uint64)) for b in (_BASE, pow(_BASE, -1, 1 << 64)))
    sums = np.r_[np.uint64(0), np.cumsum(codes * powers, dtype=np.uint64)]
    hashes = (sums[size:] - sums[:-size]) * inverse[:n - size + 1]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    hashes ^= hashes >> np.uint64(32)
    inside = owner[:n - size + 1] == owner[size - 1:]
    edge = np.full(NEIGHBOURS - 1, ~np.uint64(0))
    least = sliding(np.minimum, np.r_[edge, np.where(inside, hashes, ~np.uint64(0)), edge], NEIGHBOURS)
    at = np.flatnonzero(inside & (sliding(np.maximum, least, NEIGHBOURS) == hashes))
    order = np.lexsort((at, hashes[at], owner[at]))
    at = at[order]
    same = (hashes[at[1:]] == hashes[at[:-1]]) & (owner[at[1:]] == owner[at[:-1]])
    stays, last = np.ones(len(at), bool), -1
    for i in np.flatnonzero(same & (np.diff(at) < size)) + 1:
        last = i - 1 if stays[i - 1] else last
        stays[i] = at[i] - at[last] >= size
    return at[stays], hashes[at[stays]]


def word_windows(docs: DataFrame, size: int, text_column: str = "text") -> DataFrame:
    """(``_row``, ``line``, ``word``, ``last_line``, ``key``) of every chosen window: where it starts and ends."""
    out, schema = arrow_schema(f"_row {docs.schema['_row'].dataType.simpleString()}, line int, word int, last_line int, key long")

    def found(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            texts = batch["text"].to_pylist()
            joined = b"\n".join(texts) + b"\n"
            codes, starts = hashed_words(joined)
            breaks = np.flatnonzero(np.frombuffer(joined, np.uint8) == 10)
            lines = np.diff(np.searchsorted(breaks, np.r_[0, np.cumsum([len(text) + 1 for text in texts])]))
            line_of = np.searchsorted(breaks, starts)  # numbered through the whole batch
            lengths, text_of_line = np.bincount(line_of, minlength=len(breaks)), np.repeat(np.arange(len(lines)), lines)
            at, keys = chosen_windows(codes, text_of_line[line_of], size)
            first, last = line_of[at], line_of[at + size - 1]
            text = text_of_line[first]
            before = (np.cumsum(lines) - lines)[text]
            places = (first - before, at - (np.cumsum(lengths) - lengths)[first], last - before)
            yield pa.RecordBatch.from_arrays([batch["_row"].take(pa.array(text)), *(pa.array(p.astype(np.int32)) for p in places),
                                              pa.array(keys.view(np.int64))], schema=out)

    return docs.select("_row", text_of(docs, text_column).cast("binary").alias("text")).mapInArrow(found, schema)


def repeated_runs(docs: DataFrame, lines: DataFrame, size: int, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Occurrences of equal windows of ``size`` words that removing the repeated ``lines`` leaves in several places."""
    windows = written(word_windows(docs, size, text_column), "windows")
    counts = written(windows.groupBy("key").agg(F.count("*").alias("occurrences")).filter("occurrences > 1"), "repeated")
    gone = lines.select("_row", "line", F.col("removed").alias("gone"))
    # What goes with its line can't be the occurrence that stays; what stays with its line comes first.
    rank = F.when((F.col("line") != F.col("last_line")) | F.col("gone").isNull(), 1).when(F.col("gone"), 2).otherwise(0)
    found = (windows.join(counts, "key").join(gone, ["_row", "line"], "left").withColumn("rank", rank)
             .join(docs.select("_row", F.col(id_column).alias("doc_id")), "_row"))
    found = written(found.select("_row", "doc_id", "line", "word", "key", "occurrences", "rank"), "runs")
    first = F.min(F.struct("rank", F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "line", "word"))
    kept = written(found.groupBy("key").agg(first.alias("first"), F.count_if(F.col("rank") < 2).alias("left")).filter("left > 1"), "kept")
    stays = (F.col("_row") == F.col("first._row")) & (F.col("line") == F.col("first.line")) & (F.col("word") == F.col("first.word"))
    return found.join(kept, "key").select("_row", "doc_id", "line", "word", F.lit(size).alias("words"), F.col("key").alias("passage_id"),
                                          "occurrences", (~stays).alias("removed"))


def repeated_passages(docs: DataFrame, threshold: float = 0.8, least_words: int = LEAST_WORDS, rows: int = 3,
                      id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Every occurrence of a passage that occurs more than once, with what to remove.

    Returns ``_row`` (see :func:`identified`), ``doc_id``, ``line`` and ``word`` where it starts (from 0),
    ``words`` (NULL: the whole line), ``passage_id``, ``occurrences`` and ``removed`` (all but one
    occurrence, for lines that in the smallest document id).  Lines are linked by a Jaccard similarity of
    ``threshold`` or more over their five-word shingles.  What repeats apart from such lines is given as
    windows of ``least_words`` words, which may overlap and run over line breaks; every equal run of
    ``least_words + NEIGHBOURS - 1`` words holds one.  Anything under ``least_words`` words, and so NULL
    and empty texts, never counts.  Repeats inside one document count too.  An empty table gives no rows.
    """
    docs = docs if "_row" in docs.columns else identified(docs)
    size = rows * tuned_bands(threshold, rows=rows)
    groups = similar_groups(paragraphs(docs, least_words, text_column), Shingler, lambda: MinHash(size), rows, threshold)
    groups = written(groups.select(F.col("unit._row").alias("_row"), F.col("unit.line").alias("line"), "component"), "passages")
    repeated = written(groups.groupBy("component").agg(F.count("*").alias("occurrences")).filter("occurrences > 1"), "repeated")
    found = written(groups.join(repeated, "component").join(docs.select("_row", F.col(id_column).alias("doc_id")), "_row"), "occurrences")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row", "line"))
    kept = written(found.groupBy("component").agg(first.alias("first")), "kept")
    stays = (F.col("_row") == F.col("first._row")) & (F.col("line") == F.col("first.line"))
    lines = written(found.join(kept, "component").select(
        "_row", "doc_id", "line", F.lit(0).alias("word"), F.lit(None).cast("int").alias("words"), F.col("component").alias("passage_id"),
        "occurrences", (~stays).alias("removed")), "lines")
    return lines.unionByName(repeated_runs(docs, lines, least_words, id_column, text_column))


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of the corpus that repeats, one row per occurrence."""
    return repeated_passages(documents(spark, data_dir)).drop("_row")
