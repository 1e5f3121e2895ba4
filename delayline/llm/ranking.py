"""The best documents for each of many queries, by posting lists cut into blocks of similar documents.

Each task indexes the documents it reads.  A term's posting list is cut into blocks of documents that
resemble each other, and a block's summary holds the largest weight of every term in it.  A query's score
can't exceed what the summary gives, so a block is skipped only if no document in it can reach the
results; the ranking is exact.  Spark merges the best documents of all tasks.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator
from itertools import batched, chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, text_of, written

#: Queries that are answered in one pass over the documents; more take several passes.
QUERIES_AT_ONCE = 10_000
#: Terms of documents that a task indexes at once, about.
INDEXED_TERMS = 2_000_000
SKETCH = 32
#: Keeps ASCII letters, in lower case, and digits, and all bytes beyond ASCII; the rest parts terms.
TERM_BYTES = bytes(ord(chr(b).lower()) if b > 127 or chr(b).isalnum() else 32 for b in range(128)) + bytes(range(128, 256))


def terms_of(text: bytes) -> list[bytes]:
    """The terms of a UTF-8 text: runs of letters, digits and characters beyond ASCII, with A-Z in lower case."""
    return text.translate(TERM_BYTES).split()


class Query:
    """A query's terms as numbers in the vocabulary, and how often it holds each."""

    def __init__(self, terms: Counter) -> None:
        self.terms, self.times = np.array(list(terms), np.int64), np.array(list(terms.values()), np.int64)


class Best:
    """The ``most`` best documents so far: highest score first, then smallest id."""

    def __init__(self, most: int) -> None:
        self.most, self.scores, self.ids = most, np.empty(0, np.int64), np.empty(0, np.int64)

    @property
    def least(self) -> int:
        """The score that a document needs to get in, if only by its id."""
        return int(self.scores[-1]) if len(self.scores) == self.most else 1

    def add(self, scores: np.ndarray, ids: np.ndarray) -> None:
        """Take in documents that weren't added before."""
        fits = scores >= self.least
        scores, ids = np.r_[self.scores, scores[fits]], np.r_[self.ids, ids[fits]]
        order = np.lexsort((ids, -scores))[:self.most]
        self.scores, self.ids = scores[order], ids[order]


class BlockedIndex:
    """Documents as weighted terms, with posting lists in blocks of similar documents."""

    def __init__(self, ids: np.ndarray, sizes: np.ndarray, terms: np.ndarray, weights: np.ndarray, vocabulary: int) -> None:
        self.ids, self.sizes, self.terms, self.weights, self.vocabulary = ids, sizes, terms, weights, vocabulary
        self.starts = np.cumsum(sizes) - sizes
        owner, order = np.repeat(np.arange(len(ids)), sizes), np.argsort(terms, kind="stable")
        self.postings, self.lists = owner[order], np.searchsorted(terms[order], np.arange(vocabulary + 1))
        self.most = np.zeros(vocabulary, np.int64)  # a term's largest weight
        held = np.flatnonzero(np.diff(self.lists))
        if len(held):
            self.most[held] = np.maximum.reduceat(weights[order], self.lists[held])
        # A short sketch of each document: the terms' weights added up in a few places, with random signs.
        draw = np.random.default_rng(7)
        place, sign = draw.integers(0, SKETCH, vocabulary), draw.choice((-1.0, 1.0), vocabulary)
        sketch = np.bincount(owner * SKETCH + place[terms], weights * sign[terms], len(ids) * SKETCH).reshape(-1, SKETCH)
        self.sketch = (sketch / np.maximum(np.linalg.norm(sketch, axis=1), 1e-9)[:, None]).astype(np.float32)

    def entries(self, members: np.ndarray) -> np.ndarray:
        """Where all terms of some documents stand, document by document."""
        sizes = self.sizes[members]
        return np.repeat(self.starts[members] - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())

    def blocks(self, term: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """A posting list in blocks: its documents, where each block starts, and each block's largest weight of every term."""
        members = self.postings[self.lists[term]:self.lists[term + 1]]
        number = math.isqrt(len(members))
        centres = members[np.arange(number) * len(members) // number]
        nearest = np.argmax(self.sketch[members] @ self.sketch[centres].T, axis=1)
        order = np.argsort(nearest, kind="stable")
        members, nearest = members[order], nearest[order]
        starts = np.flatnonzero(np.r_[True, nearest[1:] != nearest[:-1]])
        block = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(members)]))
        at, summary = self.entries(members), np.zeros(len(starts) * self.vocabulary, np.int64)
        np.maximum.at(summary, np.repeat(block * self.vocabulary, self.sizes[members]) + self.terms[at], self.weights[at])
        return members, starts, summary.reshape(-1, self.vocabulary)

    def scores(self, query: np.ndarray, members: np.ndarray) -> np.ndarray:
        """Exact scores of documents, given how often the query holds each term of the vocabulary."""
        at = self.entries(members)
        return np.add.reduceat(query[self.terms[at]] * self.weights[at], np.cumsum(self.sizes[members]) - self.sizes[members])

    def needed(self, query: Query, least: int) -> np.ndarray:
        """The terms of which a document must hold one to score ``least``, those with the most to give."""
        gives = query.times * self.most[query.terms]
        order = np.argsort(gives)
        return query.terms[order][np.cumsum(gives[order]) >= least]

    def search(self, queries: list[Query], best: list[Best]) -> None:
        """Add this index's documents to the ``best`` of each query."""
        seen, dense = [], []
        for query, found in zip(queries, best, strict=True):
            dense.append(np.bincount(query.terms, query.times, self.vocabulary).astype(np.int64))
            # First the documents with the query's rarest terms, so that most blocks fall short from the start.
            lists, first = sorted((self.postings[self.lists[t]:self.lists[t + 1]] for t in query.terms), key=len), []
            for members in lists:
                first.append(members)
                if sum(map(len, first)) > 4 * found.most:
                    break
            seen.append(np.unique(np.concatenate(first)) if first else np.empty(0, np.int64))
            if len(seen[-1]):
                found.add(self.scores(dense[-1], seen[-1]), self.ids[seen[-1]])
        asked: dict[int, list[int]] = {}
        for number, (query, found) in enumerate(zip(queries, best, strict=True)):
            for term in self.needed(query, found.least):
                asked.setdefault(int(term), []).append(number)
        open_blocks: list[list] = [[] for _ in queries]  # (bounds, documents of each block)
        for term, numbers in asked.items():
            if self.lists[term] == self.lists[term + 1]:
                continue
            members, starts, summary = self.blocks(term)
            ends = np.r_[starts[1:], len(members)]
            for number in numbers:
                bounds = summary[:, queries[number].terms] @ queries[number].times
                open_blocks[number] += [(bounds[i], members[starts[i]:ends[i]]) for i in np.flatnonzero(bounds >= best[number].least)]
        for number, found in enumerate(best):
            blocks, fresh = sorted(open_blocks[number], key=lambda b: -b[0]), np.ones(len(self.ids), bool)
            fresh[seen[number]] = False
            at, size = 0, 8
            while at < len(blocks) and blocks[at][0] >= found.least:
                members = np.unique(np.concatenate([m for bound, m in blocks[at:at + size] if bound >= found.least]))
                members = members[fresh[members]]
                if len(members):
                    fresh[members] = False
                    found.add(self.scores(dense[number], members), self.ids[members])
                at, size = at + size, size * 2


def term_vectors(docs: DataFrame, vocabulary: dict[bytes, int], id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """(``doc_id``, ``n``, ``terms``, ``times``): each document's number of terms, and how often it holds those of the vocabulary."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)  # bounded: the terms of QUERIES_AT_ONCE queries
    out, schema = arrow_schema("doc_id long, n long, terms array<int>, times array<int>")

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            lengths, sizes, terms, times = [], [0], [], []
            for text in batch["text"]:
                found = Counter(terms_of(text.as_py()))
                lengths.append(found.total())
                held = found.keys() & known.keys()
                terms += [known[t] for t in held]
                times += [found[t] for t in held]
                sizes.append(len(terms))
            lists = (pa.ListArray.from_arrays(pa.array(sizes, pa.int32()), pa.array(v, pa.int32())) for v in (terms, times))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(lengths, pa.int64()), *lists], schema=out)

    return docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).cast("binary").alias("text")).mapInArrow(counted, schema)


def _ranked(docs: DataFrame, queries: list[tuple], most: int, id_column: str, text_column: str) -> DataFrame:
    """(``query``, ``doc_id``, ``score``): the best documents for some queries, given as their terms."""
    vocabulary = {t: i for i, t in enumerate(dict.fromkeys(chain.from_iterable(queries)))}
    asked = [Query(Counter(vocabulary[t] for t in terms)) for terms in queries]
    vectors = written(term_vectors(docs, vocabulary, id_column, text_column), "vectors")
    total = vectors.agg(F.count_if(F.col("n") > 0).alias("documents"), F.coalesce(F.sum("n"), F.lit(0)).alias("terms")).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # the vocabulary at most
        held[term] = n
    rarity = np.array([math.floor(1000 * math.log((2 * total["documents"] + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    out, schema = arrow_schema("query int, doc_id long, score long")

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best, part, size = [Best(most) for _ in asked], [], 0

        def index() -> None:
            ids, n = (np.concatenate([b[c].fill_null(NO_ID).to_numpy() for b in part]) for c in ("doc_id", "n"))
            sizes = np.concatenate([b["terms"].value_lengths().to_numpy() for b in part]).astype(np.int64)
            terms, times = (np.concatenate([b[c].flatten().to_numpy() for b in part]).astype(np.int64) for c in ("terms", "times"))
            length = np.repeat(75 + 25 * n * total["documents"] // total["terms"], sizes)
            weights = rarity[terms] * (1_000_000_000 * times // (1000 * times + 12 * length))
            full = sizes > 0
            BlockedIndex(ids[full], sizes[full], terms, weights, len(vocabulary)).search(asked, best)

        for batch in batches:
            for start in range(0, batch.num_rows, 2000):
                part.append(batch.slice(start, 2000))
                size += len(part[-1]["terms"].flatten())
                if size > INDEXED_TERMS:
                    index()
                    part, size = [], 0
        if size:
            index()
        rows = [np.concatenate(c) for c in ([np.full(len(b.ids), q, np.int32) for q, b in enumerate(best)], [b.ids for b in best], [b.scores for b in best])]
        yield pa.RecordBatch.from_arrays([pa.array(rows[0]), pa.array(rows[1], mask=rows[1] == NO_ID), pa.array(rows[2])], schema=out)

    return vectors.filter("size(terms) > 0").mapInArrow(searched, schema)


NO_ID = np.iinfo(np.int64).max


def rank_documents(docs: DataFrame, queries: DataFrame, most: int = 20, id_column: str = "doc_id", text_column: str = "text",
                   query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``most`` highest-scoring documents for every query, or all with a score above 0 if there are fewer.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score``.  A term scores by how rare it is and how
    often the document holds it for its length, once for each time the query holds it.  Equal scores are
    ranked by id, a NULL id last.  Rows that repeat an id are ranked apart, and so are queries that do.  NULL
    and empty texts match nothing, as queries or as documents; empty tables give no rows.
    """
    spark, found = docs.sparkSession, []
    rows = queries.select(F.col(query_id).alias("id"), text_of(queries, query_text).cast("binary").alias("text"))
    names = rows.schema["id"].dataType.simpleString()
    for some in batched(rows.toLocalIterator(), QUERIES_AT_ONCE):
        best = _ranked(docs, [terms_of(bytes(q["text"])) for q in some], most, id_column, text_column)
        rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id")))
        ids = spark.createDataFrame([(i, q["id"]) for i, q in enumerate(some)], f"query int, item_id {names}")
        found.append(best.withColumn("rank", rank).filter(F.col("rank") <= most).join(F.broadcast(ids), "query")  # QUERIES_AT_ONCE rows
                     .select("item_id", "rank", "doc_id", "score"))
    result = spark.createDataFrame([], f"item_id {names}, rank int, doc_id long, score long")
    for part in found:
        result = result.unionByName(part)
    return result


def benchmark_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 documents of the corpus that match each benchmark item best."""
    return rank_documents(documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet"))
