"""Groups of similar texts: banded signatures propose pairs, exact similarity confirms them.

Texts with the same shingles are one node from the start.  Nodes that share a band's key are compared
with two members of that band's bucket first, chosen anew for every band, which joins most groups in
linear work.  In buckets that still hold several groups, all members are then compared block by block, and
each block gives only links that join two groups.  So what is written grows with the members, not with their pairs.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, components, small_batches, written

SHINGLE_WORDS = 5
#: How many weights words share, by their hashes.
WORD_PLACES = 1 << 16
EQUAL_WEIGHTS = np.ones(WORD_PLACES, np.uint8)
#: Bytes that are hashed in one go.
STRETCH = 1 << 16
BATCH_BYTES = 1 << 20
#: Members of a bucket that are compared with each other in one piece of work, and their shingles, about.
BLOCK, BLOCK_SHINGLES = 512, 1 << 20
_MIX = np.random.default_rng(11).integers(1, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_SPACE = np.isin(np.arange(256), [*range(9, 14), 32])
_LETTERS = np.random.default_rng(13).integers(0, 2**64, 256, dtype=np.uint64)
_LETTERS[65:91] = _LETTERS[97:123]
_BASE = 0x9E3779B97F4A7C15


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.full(n, base, np.uint64))


_POWERS, _INVERSE = _powers(_BASE, STRETCH), _powers(pow(_BASE, -1, 1 << 64), STRETCH)


def word_places(codes: np.ndarray) -> np.ndarray:
    """Where the weights of hashed words stand."""
    return (codes >> np.uint64(48)).astype(np.int64)


class Shingles(NamedTuple):
    """Distinct shingles of several texts: their hashes and weights, text by text, and each text's number."""

    hashes: np.ndarray
    weights: np.ndarray
    sizes: np.ndarray


def hashed_words(text: bytes) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every word (A-Z lower-cased, between ASCII white space) and where it starts."""
    data = np.frombuffer(text, np.uint8)
    edges = np.diff(np.r_[True, _SPACE[data], True].view(np.int8))
    starts, ends = np.flatnonzero(edges == -1), np.flatnonzero(edges == 1)
    codes, low = np.empty(len(starts), np.uint64), 0
    while low < len(starts):
        at = starts[low]
        high = max(low + 1, int(np.searchsorted(ends, at + STRETCH, "right")))
        letters = _LETTERS[data[at:ends[high - 1]]]
        powers = _POWERS if len(letters) <= STRETCH else _powers(_BASE, len(letters))  # one very long word
        sums, first = np.r_[np.uint64(0), np.cumsum(letters * powers[:len(letters)], dtype=np.uint64)], starts[low:high] - at
        codes[low:high] = (sums[ends[low:high] - at] - sums[first]) * _INVERSE[first]
        low = high
    return (codes ^ codes >> np.uint64(32)) * _MIX[7], starts


def joined_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The hashes of all words, text by text, and how many words each text has."""
    codes, starts = hashed_words(b"\n".join(texts))
    ends = np.cumsum([len(text) + 1 for text in texts])
    return codes, np.diff(np.searchsorted(starts, np.r_[0, ends]))


class Shingler:
    """Cuts texts into weighted shingles of five words; a shorter text is one shingle, an empty one none.

    ``word_weights`` holds whole numbers; a word's hash says which is its own.
    """

    def __init__(self, word_weights: np.ndarray = EQUAL_WEIGHTS) -> None:
        self.word_weights = word_weights.astype(np.float32)

    def __call__(self, texts: list[bytes]) -> Shingles:
        codes, lengths = joined_words(texts)
        short = np.where((lengths > 0) & (lengths < SHINGLE_WORDS), SHINGLE_WORDS - lengths, 0)
        codes, lengths = np.insert(codes, np.repeat(np.cumsum(lengths), short), np.uint64(0)), lengths + short
        owner, n = np.repeat(np.arange(len(texts)), lengths), max(0, len(codes) - SHINGLE_WORDS + 1)
        fits, weight = owner[:n] == owner[len(codes) - n:], self.word_weights[word_places(codes)]
        hashes, weights = np.zeros(n, np.uint64), np.zeros(n, np.float32)
        for i in range(SHINGLE_WORDS):
            hashes += codes[i:i + n] * _MIX[i]
            weights += weight[i:i + n]
        hashes, weights, owner = ((hashes ^ hashes >> np.uint64(32)) * _MIX[8])[fits], weights[fits], owner[:n][fits]
        if not len(hashes):
            return Shingles(hashes, weights, np.zeros(len(texts), np.int64))
        bits = len(texts).bit_length()
        order = np.argsort(owner.astype(np.uint64) << np.uint64(64 - bits) | hashes >> np.uint64(bits))
        hashes, weights, owner = hashes[order], weights[order], owner[order]
        first = np.flatnonzero(np.r_[True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])])
        return Shingles(hashes[first], np.add.reduceat(weights, first), np.bincount(owner[first], minlength=len(texts)))


Sampler = Callable[[Shingles], np.ndarray]  # (texts with shingles, signature length) unsigned 32-bit samples


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets of (hashes, weights)."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    common = float(np.minimum(a[1][i], b[1][j]).sum())
    return common / max(1e-9, float(a[1].sum() + b[1].sum()) - common)


def _signatures(units: DataFrame, shingler: Callable[[], Shingler], sampler: Callable[[], Sampler], rows: int) -> DataFrame:
    """(``unit``, ``node``, ``bands``, ``sketch``, ``shingles``): a hash of all shingles, the bands' keys, a byte per sample, their number."""
    out, schema = arrow_schema(f"unit {units.schema['unit'].dataType.simpleString()}, node long, bands array<long>, sketch binary, shingles long")

    def signed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle, sample = shingler(), sampler()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = shingle(batch["text"].to_pylist())
            full, node = np.flatnonzero(found.sizes), np.zeros(batch.num_rows, np.int64)
            bands, sketches = [None] * batch.num_rows, [None] * batch.num_rows
            if len(full):
                starts = (np.cumsum(found.sizes) - found.sizes)[full]
                mixed = (found.hashes ^ found.weights.astype(np.uint64) * _MIX[9]) * _MIX[10]
                node[full] = np.add.reduceat(mixed ^ mixed >> np.uint64(31), starts).view(np.int64)
                samples = sample(found)
                keys = (samples.astype(np.uint64).reshape(len(full), -1, rows) * _MIX[16:16 + rows]).sum(2)
                keys = ((keys ^ keys >> np.uint64(29)) * _MIX[12]).view(np.int64)
                for i, k, s in zip(full, keys.tolist(), samples.astype(np.uint8), strict=True):
                    bands[i], sketches[i] = k, s.tobytes()
            yield pa.RecordBatch.from_arrays([batch["unit"], pa.array(node), pa.array(bands, out.field("bands").type),
                                              pa.array(sketches, pa.binary()), pa.array(found.sizes, pa.int64())], schema=out)

    return units.mapInArrow(signed, schema)


def _members(nodes: DataFrame) -> DataFrame:
    """(``node``, ``band``, ``key``) of all nodes that share a band's key with another."""
    members = nodes.select("node", F.posexplode("bands").alias("band", "key"))
    shared = members.groupBy("band", "key").agg(F.count("*").alias("size")).filter("size > 1")
    return written(members.join(written(shared, "shared"), ["band", "key"]), "members")


def _likely(pairs: DataFrame, nodes: DataFrame, least: float) -> DataFrame:
    """(``a``, ``b``, ``guess``): the pairs whose similarity, guessed from their sketches, is ``least`` or more."""
    out, schema = arrow_schema("a long, b long, guess double")

    def guessed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            x, y = (np.frombuffer(b"".join(batch[c].to_pylist()), np.uint8).reshape(batch.num_rows, -1) for c in ("x", "y"))
            guess = (x == y).mean(1)
            near = pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(guess)], schema=out)
            yield near.filter(pa.array(guess >= least))

    sides = (nodes.select(F.col("node").alias(side), F.col("sketch").alias(sketch)) for side, sketch in (("a", "x"), ("b", "y")))
    return pairs.join(next(sides), "a").join(next(sides), "b").select("a", "b", "x", "y").mapInArrow(guessed, schema)


def _candidates(members: DataFrame) -> DataFrame:
    """(``a``, ``b``): every bucket's members with two of them, chosen anew for each band."""
    pick = F.struct(F.xxhash64("node", "band"), "node")
    chosen = members.groupBy("band", "key").agg(F.min(pick).alias("x"), F.max(pick).alias("y"))
    chosen = chosen.select("band", "key", F.explode(F.array("x.node", "y.node")).alias("one"))
    return members.join(chosen, ["band", "key"]).filter("node <> one").select(
        F.least("node", "one").alias("a"), F.greatest("node", "one").alias("b")).distinct()


CELL = ["band", "key", "i", "j"]


def _apart(members: DataFrame, nodes: DataFrame, groups: DataFrame, least: float) -> DataFrame:
    """Members of buckets that hold several groups, cell by cell, if they are likely similar to one of another group.

    A cell is two blocks of a bucket (or one with itself); every two members of a bucket meet in some cell.
    """
    kind = "band int, key long, i int, j int, node long, component long, block int"
    out, schema = arrow_schema(kind)
    placed = members.filter("size > 3").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    placed = written(placed.join(nodes.select("node", "shingles"), "node"), "placed")
    mixed = (placed.groupBy("band", "key").agg(F.count("*").alias("n"), F.sum("shingles").alias("s"), F.min("component").alias("x"),
                                               F.max("component").alias("y")).filter("x <> y")
             .select("band", "key", F.ceil(F.greatest(F.col("n") / BLOCK, F.col("s") / BLOCK_SHINGLES)).cast("int").alias("blocks")))
    placed = placed.join(written(mixed, "mixed"), ["band", "key"]).withColumn("block", F.pmod(F.xxhash64("node", "band"), "blocks").cast("int"))
    placed = placed.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).join(nodes.select("node", "sketch"), "node")
    cells = placed.select("band", "key", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "node", "component",
                          "block", "sketch")

    def compared(cell: pa.Table) -> pa.Table:
        component, block = cell["component"].to_numpy(), cell["block"].to_numpy()
        sketch = np.frombuffer(b"".join(cell["sketch"].to_pylist()), np.uint8).reshape(len(cell), -1)
        alone, likely = cell["i"][0].as_py() == cell["j"][0].as_py(), np.zeros(len(cell), bool)
        for k in _outside(component):
            at = np.flatnonzero((component != component[k]) & (alone | (block != block[k])))
            near = at[(sketch[at] == sketch[k]).mean(1) >= least]
            likely[near] = True
            likely[k] |= len(near) > 0
        return cell.filter(pa.array(likely)).select(out.names)

    return cells.groupBy(*CELL).applyInArrow(compared, schema)


def _outside(component: np.ndarray) -> np.ndarray:
    """Where a cell's members stand that aren't in its largest group; every pair of two groups has one of them."""
    names, of, sizes = np.unique(component, return_inverse=True, return_counts=True)
    return np.flatnonzero(of != np.argmax(sizes)) if len(names) > 1 else np.empty(0, np.int64)


def _joining(cells: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """(``a``, ``b``): in every cell, links of exact similarity that join its groups, one for each two that it joins."""
    out, schema = arrow_schema("a long, b long")

    def linked(cell: pa.Table) -> pa.Table:
        node, component = cell["node"].to_numpy(), cell["component"].to_numpy().copy()
        hashes, weights = (np.frombuffer(b"".join(cell[c].to_pylist()), t) for c, t in (("hashes", np.uint64), ("weights", np.float32)))
        sizes = np.array([len(h) // 8 for h in cell["hashes"].to_pylist()])
        names, code = np.unique(hashes, return_inverse=True)
        starts, total = np.cumsum(sizes) - sizes, np.add.reduceat(weights.astype(np.float64), np.cumsum(sizes) - sizes)
        mine, links = np.zeros(len(names), np.float32), []
        for k in _outside(component):
            if (component == component[k]).all():
                continue
            own = slice(starts[k], starts[k] + sizes[k])
            mine[code[own]] = weights[own]
            common = np.add.reduceat(np.minimum(weights, mine[code]).astype(np.float64), starts)
            mine[code[own]] = 0
            for at in np.flatnonzero((common >= threshold * (total + total[k] - common)) & (component != component[k])):
                if component[at] != component[k]:  # not joined by a link just found
                    links.append((min(node[k], node[at]), max(node[k], node[at])))
                    component[component == component[at]] = component[k]
        return pa.table([pa.array([x[i] for x in links], pa.int64()) for i in (0, 1)], schema=out)

    return cells.join(vectors, "node").select(*CELL, "node", "component", "hashes", "weights").groupBy(*CELL).applyInArrow(linked, schema)


def _vectors(units: DataFrame, leaders: DataFrame, shingler: Callable[[], Shingler]) -> DataFrame:
    """(``node``, ``hashes``, ``weights``) of the nodes in ``leaders`` (``unit``, ``node``)."""
    out, schema = arrow_schema("node long, hashes binary, weights binary")

    def measured(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingle = shingler()
        for batch in small_batches(batches, "text", BATCH_BYTES):
            found = shingle(batch["text"].to_pylist())
            cuts = np.cumsum(found.sizes)[:-1]
            parts = [pa.array([x.tobytes() for x in np.split(v, cuts)], pa.binary()) for v in (found.hashes, found.weights)]
            yield pa.RecordBatch.from_arrays([batch["node"], *parts], schema=out)

    # Always a merge join: texts are dealt out alike at every size.
    return units.join(leaders.hint("merge"), "unit").select("node", "text").mapInArrow(measured, schema)


def _confirmed(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The pairs whose exact similarity reaches the threshold."""
    out, schema = arrow_schema("a long, b long")

    def checked(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = [[np.frombuffer(x, kind) for x in batch[c].to_pylist()]
                     for c, kind in (("ha", np.uint64), ("wa", np.float32), ("hb", np.uint64), ("wb", np.float32))]
            near = [similarity((ha, wa), (hb, wb)) >= threshold for ha, wa, hb, wb in zip(*sides, strict=True)]
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], schema=out).filter(pa.array(near, pa.bool_()))

    left, right = (vectors.select(F.col("node").alias(s), F.col("hashes").alias(f"h{s}"), F.col("weights").alias(f"w{s}"))
                   for s in "ab")
    return pairs.select("a", "b").join(left, "a").join(right, "b").mapInArrow(checked, schema)


def _linked(pairs: DataFrame, vectors: DataFrame, threshold: float) -> DataFrame:
    """The links among likely ``pairs``: every node with its likeliest partner first, then what would still join two groups."""
    best = (pairs.select("a", "b", "guess", F.explode(F.array("a", "b")).alias("node")).groupBy("node")
            .agg(F.max(F.struct("guess", "a", "b")).alias("best")).select("best.a", "best.b").distinct())
    links = written(_confirmed(best, vectors, threshold), "links")
    groups = written(components(links), "groups")
    side = [groups.select(F.col("node").alias(s), F.col("component").alias(f"c{s}")) for s in "ab"]
    rest = (pairs.join(side[0], "a", "left").join(side[1], "b", "left")
            .filter(F.coalesce("ca", "a") != F.coalesce("cb", "b")).select("a", "b"))
    return links.unionByName(written(_confirmed(rest, vectors, threshold), "links"))


def similar_groups(units: DataFrame, shingler: Callable[[], Shingler], sampler: Callable[[], Sampler], rows: int,
                   threshold: float) -> DataFrame:
    """(``unit``, ``node``, ``component``) for every row of ``units`` (``unit``, ``text`` as bytes).

    Units with equal shingles share their node; nodes linked by a similarity of ``threshold`` or more,
    directly or through others, share their component.  Texts without words are one node.
    """
    signed = written(_signatures(units, shingler, sampler, rows), "signatures")
    nodes = signed.filter("bands IS NOT NULL").groupBy("node").agg(F.min(F.struct("unit", "bands", "sketch", "shingles")).alias("one"))
    nodes, least = nodes.select("node", "one.*"), threshold - 0.25
    members = _members(nodes)
    nodes = written(nodes.drop("bands").join(members.select("node").distinct(), "node", "left_semi"), "nodes")
    vectors = written(_vectors(units, nodes.select("unit", "node"), shingler), "vectors")  # the texts are read and dealt out once
    links = _linked(written(_likely(_candidates(members), nodes, least), "pairs"), vectors, threshold)
    groups = written(components(links), "groups")
    apart = written(_apart(members, nodes, groups, least), "apart")
    if not apart.isEmpty():
        links = links.unionByName(written(_joining(apart, vectors, threshold), "links"))
        groups = written(components(links), "groups")
    return signed.select("unit", "node").join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
