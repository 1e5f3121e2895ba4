"""Ranked search against a plain version that scores every document for every query."""

from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np

from delayline.llm import ranking

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text: str | None) -> list[str]:
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERM.findall(text or "")]


def plain_version(docs: list[tuple], queries: list[tuple], most: int) -> list[tuple]:
    bags = [(i, Counter(terms(t))) for i, t in docs]
    number, total = sum(bool(b) for _, b in bags), sum(b.total() for _, b in bags)
    held, rows = Counter(t for _, b in bags for t in b), []
    for name, text in queries:
        found = []
        for i, bag in bags:
            score = sum(math.floor(1000 * math.log((2 * number + 2) / (2 * held[t] + 1)))
                        * (1000000000 * bag[t] // (1000 * bag[t] + 12 * (75 + 25 * bag.total() * number // total))) for t in terms(text) if bag[t])
            found += [(-score, math.inf if i is None else i)] if score else []
        rows += [(name, r, None if i == math.inf else i, -s) for r, (s, i) in enumerate(sorted(found)[:most], 1)]
    return rows


def made_up_text(draw: np.random.Generator, family: int) -> str:
    """Words with a long tail; texts of one family share many."""
    words = np.minimum(draw.zipf(1.3, draw.integers(1, 120)), 900)
    return " ".join(f"W{w}" if w % 3 else f"f{family}é{w % 40}" for w in words)


def compared(spark, docs, queries, most):
    found = ranking.rank_documents(spark.createDataFrame(docs, "doc_id long, text string").repartition(3),
                                   spark.createDataFrame(queries, "item_id string, text string"), most)
    assert sorted(map(tuple, found.collect()), key=str) == sorted(plain_version(docs, queries, most), key=str)


def test_equals_plain_version(spark, monkeypatch):
    monkeypatch.setattr(ranking, "INDEXED_TERMS", 3000)  # several indexes a task
    draw = np.random.default_rng(4)
    docs = [(i, made_up_text(draw, i % 7)) for i in range(1500)]
    docs += [(2000 + i, docs[5][1]) for i in range(30)]  # more ties than places
    queries = [(f"q{i}", made_up_text(draw, i % 7)) for i in range(25)] + [("copy", docs[5][1])]
    compared(spark, docs, queries, 20)


def test_odd_rows(spark):
    docs = [(1, None), (2, ""), (3, "a-b A\tb"), (3, "a-b A\tb"), (None, "a b"), (None, "a b"), (5, "ß\x7fa naïve  "), (6, "!!"), (7, "a " * 9000)]
    queries = [("q", "A b"), ("q", "a"), ("none", None), ("empty", " ,"), ("absent", "zzz"), (None, "naïve naïve")]
    compared(spark, docs, queries, 3)


def test_empty_tables(spark):
    docs, queries = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert ranking.rank_documents(docs, queries).count() == 0
    assert ranking.rank_documents(docs.union(spark.createDataFrame([(1, "a b")], docs.schema)), queries.limit(0)).count() == 0


def test_blocks_are_skipped():
    """Bounds do their work: far fewer documents are scored than hold a term of the query."""
    draw, scored = np.random.default_rng(5), []
    sizes = np.full(20000, 20)
    family = np.repeat(np.arange(20000) % 50, 20)
    terms = np.concatenate([np.sort(draw.choice(40, 20, replace=False)) for _ in range(20000)]) + 40 * family
    index = ranking.BlockedIndex(np.arange(20000), sizes, terms, draw.integers(1, 100, len(terms)) * (1 + terms % 40), 2000)
    whole = index.scores
    index.scores = lambda query, members: scored.append(len(members)) or whole(query, members)
    query, best = ranking.Query(Counter({t: 1 for t in range(40)} | {t: 1 for t in range(40, 60)})), ranking.Best(10)
    index.search([query], [best])
    everyone = whole(np.bincount(query.terms, query.times, 2000).astype(np.int64), np.arange(20000))
    order = np.lexsort((np.arange(20000), -everyone))[:10]
    assert best.ids.tolist() == order.tolist() and sum(scored) < np.count_nonzero(everyone) / 1.5
