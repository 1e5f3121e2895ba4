"""A hidden Markov language model over a corpus.

The model is a chain of latent states, each with its own distribution over word classes.  The
commonest words have a class each; all other words share classes by their last letters, and a word's
share of its class follows its count in the whole training corpus, with a discounted rest for words
that training never saw.  So the model covers the entire vocabulary while its parameters stay
bounded.  Baum-Welch runs over all training texts: every partition returns expected counts, which
Spark sums.  The scaled forward recursion gives a text's exact likelihood.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, commonest, documents, text_of, word_counts, words_of, written

COMMON = 61_439  # words with a class of their own; class 0 is the end of a text
RARE = 4_096  # classes of all other words
CLASSES = 1 + COMMON + RARE
DISCOUNT = 0.5
UNSEEN = 0.1
BATCH_TOKENS = 1 << 20


class Model(NamedTuple):
    """Start and transition probabilities, and each state's probability of every class."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def rare_class(word: bytes) -> int:
    """The shared class of a word outside the common ones, by its last three bytes."""
    return 1 + COMMON + zlib.crc32(word[-3:]) % RARE


def encode(texts: DataFrame, common: dict[bytes, int]) -> DataFrame:
    """Per text: its class ids (unsigned 16-bit, ending with class 0) and its words outside the common ones."""
    shared = texts.sparkSession.sparkContext.broadcast(common)
    out, schema = arrow_schema("row long, doc_id long, training boolean, n_tokens long, ids binary, rare array<binary>")

    def encoded(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        for batch in batches:
            ids, rare, sizes = [], [], []
            for text in batch["text"].to_pylist():
                words = words_of(text)
                found = [known.get(w, 0) for w in words]
                other = [w for w, i in zip(words, found, strict=True) if not i]
                codes = np.array([*found, 0], np.uint16)
                codes[np.flatnonzero(codes[:-1] == 0)] = [rare_class(w) for w in other]
                ids.append(codes.tobytes())
                rare.append(other)
                sizes.append(len(codes))
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], batch["training"], pa.array(sizes, pa.int64()),
                                              pa.array(ids, pa.binary()), pa.array(rare, out.field("rare").type)], schema=out)

    return texts.mapInArrow(encoded, schema)


class Batch:
    """Sequences laid out by time: the classes at each position stand together, longest sequences first."""

    def __init__(self, sequences: list[np.ndarray]) -> None:
        lengths = np.array([len(s) for s in sequences])
        self.order = np.argsort(-lengths, kind="stable")
        self.sizes = np.searchsorted(-lengths[self.order], -np.arange(lengths.max()), side="left")
        self.offsets = np.concatenate([[0], np.cumsum(self.sizes)])
        rank = np.empty(len(sequences), np.int64)
        rank[self.order] = np.arange(len(sequences))
        tokens = np.concatenate(sequences)
        position = np.arange(len(tokens)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
        owner = np.repeat(np.arange(len(sequences)), lengths)
        place = self.offsets[position] + rank[owner]
        self.tokens, self.owner = np.empty(len(tokens), np.int64), np.empty(len(tokens), np.int64)
        self.tokens[place], self.owner[place] = tokens, owner

    def forward(self, model: Model) -> tuple[np.ndarray, np.ndarray]:
        """Scaled forward probabilities and the scales, whose product is each sequence's likelihood."""
        seen, scales = model.emits[self.tokens], np.empty(len(self.tokens), np.float32)
        ones, state, cuts = np.ones(len(model.start), np.float32), None, self.offsets.tolist()
        for start, end in zip(cuts, cuts[1:], strict=False):
            now = seen[start:end]
            now *= model.start if state is None else state[:end - start] @ model.moves
            scales[start:end] = scale = now @ ones
            now /= scale[:, None]
            state = now
        return seen, scales

    def sums(self, values: np.ndarray) -> np.ndarray:
        """The sum over each sequence of a value per token."""
        return np.bincount(self.owner, values, len(self.order))

    def expected(self, model: Model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Expected starts, moves and states at each token, by the forward-backward recursion."""
        alpha, scales = self.forward(model)
        beta, later, after = np.ones_like(alpha), model.emits[self.tokens], None
        later /= scales[:, None]
        back, cuts = np.ascontiguousarray(model.moves.T), self.offsets.tolist()
        for start, end in zip(cuts[-2::-1], cuts[:0:-1], strict=True):
            if after is not None:
                np.matmul(after, back, out=beta[start:start + len(after)])
            after = later[start:end]
            after *= beta[start:end]
        before = np.arange(self.sizes[0], len(self.tokens)) - np.repeat(self.sizes[:-1], self.sizes[1:])
        moves = alpha[before].T @ later[self.sizes[0]:] * model.moves
        alpha *= beta
        return alpha[:self.sizes[0]].sum(0), moves, alpha


def _batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[list[int], Batch]]:
    """Encoded texts in groups of about ``BATCH_TOKENS`` tokens, each of texts of similar length.

    A group takes as many steps as its longest text has tokens, so long texts wait for others.
    """
    waiting: dict[int, tuple[list[int], list[np.ndarray]]] = {}
    sizes: dict[int, int] = {}
    for batch in batches:
        for row, ids in zip(batch["row"].to_pylist(), batch["ids"].to_pylist(), strict=True):
            length = len(ids) // 2
            kind = length.bit_length() // 2
            rows, sequences = waiting.setdefault(kind, ([], []))
            rows.append(row)
            sequences.append(np.frombuffer(ids, np.uint16))
            sizes[kind] = sizes.get(kind, 0) + length
            if sizes[kind] >= BATCH_TOKENS:
                yield rows, Batch(sequences)
                del waiting[kind], sizes[kind]
    for rows, sequences in waiting.values():
        yield rows, Batch(sequences)


def initial_model(shares: np.ndarray, states: int, seed: int = 7) -> Model:
    """States that tend to stay, with the corpus's class shares disturbed differently in each."""
    noise = np.random.default_rng(seed).gamma(1.0, 1.0, (CLASSES, states)) + 0.05
    emits = shares[:, None] * noise
    moves = np.full((states, states), 0.1 / max(1, states - 1))
    np.fill_diagonal(moves, 0.9)
    return Model(*(x.astype(np.float32) for x in (np.full(states, 1 / states), moves / moves.sum(1, keepdims=True),
                                                  emits / emits.sum(0))))


def baum_welch_step(encoded: DataFrame, model: Model, shares: np.ndarray, prior: float = 5.0) -> Model:
    """One pass of expectation-maximization over all training texts.

    Each state's class counts are smoothed with ``prior`` tokens spread like the whole corpus.
    """
    shared, states = encoded.sparkSession.sparkContext.broadcast(model), len(model.start)
    names = [f"s{k}" for k in range(states)]
    out, schema = arrow_schema("kind int, id int, " + ", ".join(f"{n} double" for n in names))

    def rows(kind: int, table: np.ndarray) -> pa.RecordBatch:
        used = np.flatnonzero(table.any(1))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(used), kind, np.int32)), pa.array(used.astype(np.int32)),
                                           *(pa.array(table[used, k]) for k in range(states))], schema=out)

    def counted(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        start, moves, emits = np.zeros((1, states)), np.zeros((states, states)), np.zeros((CLASSES, states))
        for _, batch in _batches(batches):
            s, m, gamma = batch.expected(shared.value)
            start += s
            moves += m
            for k in range(states):
                emits[:, k] += np.bincount(batch.tokens, gamma[:, k], CLASSES)
        yield from (rows(0, start), rows(1, moves), rows(2, emits))

    counts = (encoded.filter("training").select("row", "ids").mapInArrow(counted, schema)
              .groupBy("kind", "id").agg(*(F.sum(n).alias(n) for n in names)).toPandas())  # a row per class at most
    tables = []
    for kind, size in enumerate((1, states, CLASSES)):
        part, table = counts[counts["kind"] == kind], np.zeros((size, states))
        table[part["id"]] = part[names]
        tables.append(table)
    start, moves, emits = tables[0][0] + 1e-3, tables[1] + 1e-3, tables[2] + prior * shares[:, None]
    shared.unpersist()
    return Model(*(x.astype(np.float32) for x in (start / start.sum(), moves / moves.sum(1, keepdims=True),
                                                  emits / emits.sum(0))))


class Vocabulary(NamedTuple):
    """What the training texts say about words, by class where the corpus has too many of them."""

    tokens: int
    types: int
    common: dict[bytes, int]
    shares: np.ndarray  # of all tokens, by class
    base: np.ndarray  # log10(count + UNSEEN) by class; words outside the common ones count as unseen
    within: np.ndarray  # log10 share of its class that an unseen word has; 0 where a class is one word


def learn_vocabulary(counts: DataFrame, n_texts: int) -> tuple[Vocabulary, DataFrame]:
    """The vocabulary, and for each word outside the common ones what it adds over an unseen word.

    ``counts`` (``word``, ``n``) covers all training texts; the driver gets the ``COMMON`` commonest
    words and a row for each shared class.
    """
    top, cut = commonest(counts, COMMON)
    tokens, types = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    words = sorted(top)
    common = {w: i + 1 for i, w in enumerate(words)}
    n_common = np.zeros(CLASSES)
    n_common[0], n_common[1:len(words) + 1] = n_texts, [top[w] for w in words]
    rare = counts.filter(F.col("n") < cut)
    rare = rare.withColumn("class", 1 + COMMON + F.crc32(F.substring("word", -3, 3)) % RARE)
    by_class = rare.groupBy("class").agg(F.sum("n").alias("n"), F.count("*").alias("types"))
    n_rare, v_rare = np.zeros(CLASSES), np.zeros(CLASSES)
    for c, n, v in by_class.collect():
        n_rare[c], v_rare[c] = n, v
    total = n_common + n_rare + np.where(np.arange(CLASSES) > COMMON, UNSEEN, 0)
    within = np.where(np.arange(CLASSES) > COMMON, np.log10((DISCOUNT * v_rare + UNSEEN) / (n_rare + UNSEEN)), 0)
    known = Vocabulary(tokens + n_texts, types + (n_texts > 0), common, total / total.sum(), np.log10(n_common + UNSEEN), within)
    sizes = F.broadcast(by_class.select("class", F.col("types").alias("v")))  # RARE rows at most
    gains = rare.join(sizes, "class").select(
        "word", F.log10((F.col("n") + UNSEEN) / UNSEEN).alias("base_gain"),
        F.log10((F.col("n") - DISCOUNT) / (DISCOUNT * F.col("v") + UNSEEN)).alias("gain"))
    return known, gains


def forward_scores(encoded: DataFrame, model: Model, known: Vocabulary) -> DataFrame:
    """Per text (``row``): its log10 likelihood, its unigram score's numerators and its known tokens.

    Words outside the common ones count as unseen here.
    """
    shared = encoded.sparkSession.sparkContext.broadcast((model, known.base, known.within))
    out, schema = arrow_schema("row long, likelihood double, base double, known long")

    def scored(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, base, within = shared.value
        for rows, batch in _batches(batches):
            likelihood = batch.sums(np.log10(batch.forward(model)[1]) + within[batch.tokens])
            value = base[batch.tokens]
            known = batch.sums(value > np.log10(UNSEEN) + 1e-9)
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.int64()), pa.array(likelihood), pa.array(batch.sums(value)),
                                              pa.array(known.astype(np.int64))], schema=out)

    return encoded.select("row", "ids").mapInArrow(scored, schema)


def score(docs: DataFrame, training: Column, states: int = 8, passes: int = 8, id_column: str = "doc_id",
          text_column: str = "text") -> DataFrame:
    """Train on the rows where ``training`` holds and score every text.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (with the end), ``n_known`` (tokens seen in
    training), ``train_tokens``, ``base_score`` (log10 probability under smoothed unigram counts) and
    ``score`` (log10 probability under the hidden Markov model).  NULL texts are empty: a single end
    token.  Rows that repeat an id, or have none, are scored one by one; where ``training`` is NULL a
    row is held out.  Without training rows every word is equally unseen; an empty table gives no rows.
    """
    texts = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].cast("long").alias("doc_id"),
                        F.coalesce(training, F.lit(False)).alias("training"), text_of(docs, text_column).cast("binary").alias("text"))
    counts = written(word_counts(texts.filter("training")), "words")
    known, gains = learn_vocabulary(counts, texts.filter("training").count())
    encoded = written(encode(texts, known.common), "encoded")
    model = initial_model(known.shares, states)
    for _ in range(passes):
        model = baum_welch_step(encoded, model, known.shares)
    words = encoded.select("row", F.explode("rare").alias("word"))
    gained = words.join(gains, "word").groupBy("row").agg(F.sum("base_gain").alias("base_gain"), F.sum("gain").alias("gain"),
                                                          F.count("*").alias("more"))
    scored = encoded.select("row", "doc_id", "training", "n_tokens").join(forward_scores(encoded, model, known), "row")
    size = float(np.log10(known.tokens + UNSEEN * (known.types + 1)))
    part = {c: F.coalesce(F.col(c), F.lit(0)) for c in ("base_gain", "gain", "more")}
    return scored.join(gained, "row", "left").select(
        "doc_id", (~F.col("training")).alias("held_out"), "n_tokens", (F.col("known") + part["more"]).alias("n_known"),
        F.lit(known.tokens).cast("long").alias("train_tokens"),
        (F.col("base") + part["base_gain"] - size * F.col("n_tokens")).alias("base_score"),
        (F.col("likelihood") + part["gain"]).alias("score"))


def corpus_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's log10 probability; a tenth of the documents, by a hash of their id, is held out."""
    docs = documents(spark, data_dir)
    return score(docs, F.crc32(F.col("doc_id").cast("string")) % 10 != 0)
