"""Near-duplicate documents by consistent weighted sampling.

A document is a weighted set of five-word shingles: how often a shingle occurs times how rare its words
are in the corpus.  Improved consistent weighted sampling draws from each set so that two documents
draw the same sample with a probability equal to their weighted Jaccard similarity.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, identified, small_batches, text_of, written
from delayline.llm.similar import (BATCH_BYTES, SHINGLE_WORDS, WORD_PLACES, Shingler, Shingles, joined_words, similar_groups,
                                   word_places)

BANDS, ROWS = 12, 4
#: The weight of a word that every text holds; the rarest have 12 more.
COMMON_WEIGHT = 48
#: Shingles whose hashes begin alike share their random draws (a power of two).
DRAWS = 1 << 14


class WeightedSampler:
    """Draws ``BANDS * ROWS`` samples from each weighted set; no weight may be under that of five common words.

    What a shingle draws depends on its hash and changes at few weights only.  So the draws at the lightest
    weight are kept, and only heavier shingles beyond the first change are drawn anew.
    """

    def __init__(self, seed: int = 3) -> None:
        draw, size = np.random.default_rng(seed), (BANDS * ROWS, DRAWS)
        self.r = draw.gamma(2.0, 1.0, size).astype(np.float32)
        self.log_c = np.log(draw.gamma(2.0, 1.0, size)).astype(np.float32)
        self.beta = draw.random(size, np.float32)
        lightest, places = np.full(DRAWS, math.log(COMMON_WEIGHT * SHINGLE_WORDS), np.float32), np.arange(DRAWS)
        self.change = (np.floor(lightest / self.r + self.beta) + 1 - self.beta) * self.r
        self.first = np.stack([self.drawn(k, places, lightest) for k in range(len(self.r))])

    def drawn(self, k: int, place: np.ndarray, log_weight: np.ndarray) -> np.ndarray:
        """The rank of each shingle in the upper half and the step of its weight, hashed, in the lower."""
        r, beta = self.r[k][place], self.beta[k][place]
        t = np.floor(log_weight / r + beta)
        rank = np.maximum(self.log_c[k][place] - r * (t - beta + 1) + np.float32(256), 0)  # positive, so its bits sort like it
        step = t.astype(np.int64).view(np.uint64) * np.uint64(2654435761) & np.uint64(0xFFFFFFFF)
        return rank.view(np.uint32).astype(np.uint64) << np.uint64(32) | step

    def __call__(self, sets: Shingles) -> np.ndarray:
        starts = (np.cumsum(sets.sizes) - sets.sizes)[sets.sizes > 0]
        place, name = (sets.hashes >> np.uint64(64 - DRAWS.bit_length() + 1)).astype(np.int64), sets.hashes & np.uint64(0xFFFFFFFF)
        log_weight, out = np.log(sets.weights), np.empty((len(starts), len(self.r)), np.uint32)
        drawn, change, beyond = np.empty(len(place), np.uint64), np.empty(len(place), np.float32), np.empty(len(place), bool)
        for k in range(len(self.r)):
            np.take(self.first[k], place, out=drawn, mode="clip")
            np.take(self.change[k], place, out=change, mode="clip")
            heavier = np.flatnonzero(np.greater_equal(log_weight, change, out=beyond))
            drawn[heavier] = self.drawn(k, place[heavier], log_weight[heavier])
            out[:, k] = np.minimum.reduceat(np.bitwise_xor(drawn, name, out=drawn), starts) & np.uint64(0xFFFFFFFF)
        return out


def word_weights(texts: DataFrame) -> np.ndarray:
    """Inverse document frequencies in whole steps from ``COMMON_WEIGHT`` on, by the places of hashed words.

    Words that share a place share a weight: that of all texts that hold one of them.
    """
    out, schema = arrow_schema("place int, n long")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(WORD_PLACES, np.int64)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            codes, lengths = joined_words(batch["text"].to_pylist())
            held = np.sort(np.repeat(np.arange(len(lengths)) * WORD_PLACES, lengths) + word_places(codes))
            held = held[np.diff(held, prepend=-1) > 0]  # once a text
            counts += np.bincount(held % WORD_PLACES, minlength=WORD_PLACES)
        at = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(at.astype(np.int32)), pa.array(counts[at])], schema=out)

    n, frequency = texts.count(), np.ones(WORD_PLACES)
    for place, held in texts.select("text").mapInArrow(counted, schema).groupBy("place").agg(F.sum("n")).collect():  # bounded by WORD_PLACES
        frequency[place] = held
    return (COMMON_WEIGHT + np.round(12 * np.log((n + 1) / frequency) / max(1.0, math.log1p(n)))).astype(np.uint8)


def near_duplicates(docs: DataFrame, threshold: float = 0.8, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The group of every document, one row per row of ``docs``.

    Returns ``_row`` (see :func:`identified`), ``doc_id``, ``group_id`` (the smallest id in the group),
    ``group_size`` and ``kept`` (one row of each group, with the smallest id).  Documents are linked by
    a weighted Jaccard similarity of ``threshold`` or more.  NULL, empty and blank texts form one group.
    A row without an id stays only where its group has no ids.  An empty table gives no rows.
    """
    docs = docs if "_row" in docs.columns else identified(docs)
    units = docs.select(F.col("_row").alias("unit"), text_of(docs, text_column).cast("binary").alias("text"))
    shared = docs.sparkSession.sparkContext.broadcast(word_weights(units))
    groups = similar_groups(units, lambda: Shingler(shared.value), WeightedSampler, ROWS, threshold)
    rows = written(docs.select("_row", docs[id_column].alias("doc_id")).join(groups.withColumnRenamed("unit", "_row"), "_row"), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), "doc_id", "_row"))
    kept = written(rows.groupBy("component").agg(first.alias("first"), F.count("*").alias("group_size")), "kept")
    return rows.join(kept, "component").select("_row", "doc_id", F.col("first.doc_id").alias("group_id"), "group_size",
                                               (F.col("_row") == F.col("first._row")).alias("kept"))


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with its group of near duplicates."""
    return near_duplicates(documents(spark, data_dir)).drop("_row")
