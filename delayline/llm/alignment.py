"""Which tokens of two tokenizers cover the same bytes, and how often each pair of ids meets in a corpus.

Both tokenizers spell out the same bytes, so their tokens can be laid over each other.  Everything runs on
flat Arrow arrays: lists of ids are flattened with the number of their document, running sums of token
lengths give the byte at which each token ends, and a join on (document, end) finds where tokens of both end
together.  Counts of id pairs are summed inside each batch, then by Spark.
"""

from __future__ import annotations

import hashlib
import json
import os
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tiktoken
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from delayline.llm.common import arrow_schema, documents, small_batches, text_of, visible_bytes, written

BATCH_BYTES = 2 << 20
#: Pairs of ids that are sent to every machine at most; more are joined by a shuffle.
BROADCAST_PAIRS = 2_000_000
#: How byte-level tokenizers split a text before they merge bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONG_BLANK = re.compile(r"\s{10000}")
#: A blank at which a text can't be cut without changing its tokens.
WIDE_BLANK = re.compile(r" \s")
JOINED_WORDS = 500


class ByteTokens:
    """A byte-level tokenizer file: ids of texts and the bytes of every id."""

    def __init__(self, path: str) -> None:
        with open(path, encoding="utf-8") as file:
            model = json.load(file)
        special, letters = {t["id"] for t in model["added_tokens"]}, visible_bytes()
        ids = {bytes(letters[c] for c in token): i for token, i in model["model"]["vocab"].items() if i not in special}
        self.fast = tiktoken.Encoding("ids", pat_str=SPLIT, mergeable_ranks=ids, special_tokens={})
        self.path = path
        self.spelled = [b""] * (max(ids.values()) + 1)
        for token, i in ids.items():
            self.spelled[i] = token
        self.sizes = np.array([len(t) for t in self.spelled])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of a blank and each text; the strings of special tokens are plain text."""
        return [self.plain(" " + t) if LONG_BLANK.search(t) else self.fast.encode_ordinary(" " + t) for t in texts]

    def plain(self, text: str) -> list[int]:
        """The same ids from a slower encoder, for texts with blanks too long for the fast one."""
        tokenizer = Tokenizer.from_file(self.path)
        tokenizer.encode_special_tokens = True
        return tokenizer.encode(text, add_special_tokens=False).ids


class PieceTokens:
    """A sentence-piece model: ids of texts and the bytes of every id."""

    def __init__(self, path: str) -> None:
        self.model = sentencepiece.SentencePieceProcessor(model_file=path)
        pieces = [self.model.id_to_piece(i) for i in range(len(self.model))]
        self.spelled = [bytes([int(p[3:5], 16)]) if self.model.is_byte(i) else p.replace("▁", " ").encode() for i, p in enumerate(pieces)]
        self.sizes = np.array([len(t) for t in self.spelled])

    def encode(self, texts: list[str]) -> list[list[int]]:
        """The ids of a blank, which the model adds, and each text."""
        return self.model.encode(texts, num_threads=1)


def encoded(texts: list[str], *tokenizers: ByteTokens | PieceTokens) -> list[pa.ListArray]:
    """The ids of a blank and each text from every tokenizer, encoding each distinct word once.

    No token crosses a single blank, so the ids of a text are those of its words one after another.  If a
    tokenizer changes a word, it encodes each text as it stands.
    """
    parts = pc.split_pattern(pa.array(texts, pa.string()), " ")
    words = pc.list_flatten(parts).dictionary_encode()
    distinct, word_ends = words.dictionary.to_pylist(), np.cumsum(pc.binary_length(words.dictionary).to_numpy() + 1)
    joined = [" ".join(distinct[i:i + JOINED_WORDS]) for i in range(0, len(distinct), JOINED_WORDS)]
    starts, lists = parts.offsets.to_numpy(), []
    for tokens in tokenizers:
        flat = np.fromiter(chain.from_iterable(tokens.encode(joined)), np.int32)
        token_ends = np.cumsum(tokens.sizes[flat])
        last = np.searchsorted(token_ends, word_ends)
        if len(last) and (last[-1] != len(flat) - 1 or (token_ends[last] != word_ends).any()):
            lists.append(pa.array(tokens.encode(texts), pa.list_(pa.int32())))
            continue
        ids = pa.ListArray.from_arrays(pa.array(np.r_[0, last + 1], pa.int32()), pa.array(flat)).take(words.indices)
        lists.append(pa.ListArray.from_arrays(ids.offsets.take(pa.array(starts)), ids.values))
    return lists


def encoded_apart(texts: list[str], *tokenizers: ByteTokens | PieceTokens) -> list[pa.ListArray]:
    """:func:`encoded` for texts of any kind: those with wide blanks or characters that stand for blanks go one by one."""
    odd = np.array([not t or t[0].isspace() or t[-1] == " " or "▁" in t or WIDE_BLANK.search(t) is not None for t in texts], bool)
    if not odd.any():
        return encoded(texts, *tokenizers)
    plain = encoded([t for t, o in zip(texts, odd, strict=True) if not o], *tokenizers)
    others = [t for t, o in zip(texts, odd, strict=True) if o]
    place = pa.array(np.where(odd, len(texts) - len(others) + np.cumsum(odd) - 1, np.cumsum(~odd) - 1))
    return [pa.concat_arrays([ids, pa.array(tokens.encode(others), ids.type)]).take(place)
            for ids, tokens in zip(plain, tokenizers, strict=True)]


class Aligner:
    """Lays the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) over each other."""

    def __init__(self, byte_path: str, piece_path: str) -> None:
        self.a, self.b = ByteTokens(byte_path), PieceTokens(piece_path)
        self.spelled = [pa.array(t.spelled, pa.binary()) for t in (self.a, self.b)]
        self.width = len(self.b.spelled)  # a pair of ids is stored as a * width + b
        self.most = max(map(len, self.spelled))
        self.written = pa.array([mark + str(i) for mark in ",;|" for i in range(self.most)], pa.string())

    def tokens(self, ids: pa.ListArray, side: int) -> pa.Table:
        """One row per token: its ``document``, ``id``, number, and the byte where it ends in its document (``end``) and the batch (``place``)."""
        document, flat = pc.list_parent_indices(ids), pc.list_flatten(ids)
        place = pc.cumulative_sum(pc.cast(pc.binary_length(self.spelled[side].take(flat)), pa.int64()))
        before = np.r_[np.int64(0), place.to_numpy()][ids.offsets.to_numpy()[:-1]]  # bytes of all documents before this one
        return pa.table({"document": document, "end": pc.subtract(place, pa.array(before).take(document)), "id": flat, "place": place,
                         f"at_{'ab'[side]}": pa.array(np.arange(len(flat)))})

    def same_bytes(self, texts: list[bytes], lists: list[pa.ListArray]) -> np.ndarray:
        """Whether the tokens of both sides spell a blank and the text."""
        same = np.array([len(t) > 0 for t in texts])
        for spelled, ids in zip(self.spelled, lists, strict=True):
            joined = spelled.take(ids.values)
            _, offsets, data = joined.buffers()
            at = np.frombuffer(offsets, np.int32)[ids.offsets.to_numpy()] if len(joined) else np.zeros(len(texts) + 1, np.int32)
            data = data.to_pybytes() if data else b""
            same &= [data[i:j] == b" " + t for t, i, j in zip(texts, at[:-1], at[1:], strict=True)]
        return same

    def __call__(self, texts: list[bytes]) -> tuple[np.ndarray, dict[str, pa.Array]]:
        """Which texts have tokens, and for these the columns of :func:`aligned`."""
        lists = encoded_apart([t.decode("utf-8", "replace") for t in texts], self.a, self.b)
        same = self.same_bytes(texts, lists)
        lists = [ids.filter(pa.array(same)) for ids in lists]
        a, b = (self.tokens(ids, side) for side, ids in enumerate(lists))
        sizes = [pc.list_value_length(ids).to_numpy() for ids in lists]
        documents = int(same.sum())
        # Ends that both sides share close a group; the last token of a text always does.
        shared = a.select(["document", "end", "at_a"]).join(b.select(["document", "end", "at_b"]), ["document", "end"], join_type="inner",
                                                           use_threads=False).sort_by("at_a")
        last_a, last_b = (shared[c].to_numpy() for c in ("at_a", "at_b"))
        groups = np.bincount(shared["document"].to_numpy(), minlength=documents)
        columns = {"n_a": sizes[0], "n_b": sizes[1], "n_groups": groups}
        digests = self.digests(a["id"].to_numpy(), b["id"].to_numpy(), last_a, last_b, sizes[0] + sizes[1])
        links = self.links(a, b, documents)
        return same, {k: pa.array(v, pa.int64()) for k, v in columns.items()} | {"groups_sha256": pa.array(digests, pa.string())} | links

    def digests(self, a: np.ndarray, b: np.ndarray, last_a: np.ndarray, last_b: np.ndarray, sizes: np.ndarray) -> list[str]:
        """The SHA-256 of each document's groups, written as ``a1,a2|b1;a3|b2,b3``."""
        text = np.empty(len(a) + len(b), np.int32)
        for side, ids, last, shift in ((";", a, last_a, np.r_[0, last_b[:-1] + 1]), ("|", b, last_b, last_a + 1)):
            mark = np.zeros(len(ids), np.int32)
            mark[np.r_[0, last[:-1] + 1][:len(last)]] = self.most * ",;|".index(side)
            # Ids of one group stand behind all ids of the other side that are written before it.
            text[np.arange(len(ids)) + np.repeat(shift[:len(last)], np.diff(last, prepend=-1))] = ids + mark
        joined = self.written.take(pa.array(text))
        _, offsets, data = joined.buffers()
        at = np.frombuffer(offsets, np.int32)[np.r_[0, np.cumsum(sizes)]] if len(text) else []
        return [hashlib.sha256(memoryview(data)[i + 1:j]).hexdigest() for i, j in zip(at[:-1], at[1:], strict=True)]

    def links(self, a: pa.Table, b: pa.Table, documents: int) -> dict[str, pa.Array]:
        """Per document the pairs of ids whose bytes overlap (``pairs``), how often (``times``), and their sum (``n_links``)."""
        # Between two neighbouring ends of any kind lies one overlap of one token of each side.
        ends = np.zeros(int(a["place"][-1].as_py()) + 1 if len(a) else 0, np.uint8)
        ends[a["place"].to_numpy()] = 1
        ends[b["place"].to_numpy()] += 2
        kind = ends[ends > 0]
        at_a, at_b = (np.cumsum(k) - k for k in ((kind & 1).astype(np.int64), (kind >> 1).astype(np.int64)))
        links = pa.table({"document": a["document"].to_numpy()[at_a],
                          "pair": a["id"].to_numpy()[at_a] * np.int64(self.width) + b["id"].to_numpy()[at_b]})
        counted = links.group_by(["document", "pair"], use_threads=False).aggregate([([], "count_all")])
        counted = counted.sort_by([("document", "ascending"), ("pair", "ascending")])
        offsets = np.searchsorted(counted["document"].to_numpy(), np.arange(documents + 1)).astype(np.int32)
        pairs, times = (pa.ListArray.from_arrays(pa.array(offsets), counted[c].combine_chunks()) for c in ("pair", "count_all"))
        return {"n_links": pa.array(np.bincount(links["document"].to_numpy(), minlength=documents), pa.int64()), "pairs": pairs, "times": times}


@lru_cache(1)
def aligner(byte_path: str, piece_path: str) -> Aligner:
    """One aligner per process, so that a worker keeps its tokenizers from task to task."""
    return Aligner(byte_path, piece_path)


def aligned(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per document: its tokens, groups and links counted, and the pairs of ids that its links join.

    Returns ``row`` (a number of this table's row), ``doc_id``, ``n_a``, ``n_b``, ``n_groups``, ``groups_sha256``,
    ``n_links``, ``pairs`` and ``times``.  A pair is ``a * size of B's vocabulary + b``.
    """
    out, schema = arrow_schema("row long, doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, n_links long, "
                               "pairs array<long>, times array<long>")

    def laid_over(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = aligner(byte_path, piece_path)
        for batch in small_batches(batches, "text", BATCH_BYTES):
            same, columns = align(batch["text"].to_pylist())
            # Documents without tokens take no row of the columns and get NULL here.
            place = pa.array(np.cumsum(same) - 1, mask=~same)
            columns = [columns[f.name].take(place).cast(f.type) for f in out if f.name in columns]
            yield pa.RecordBatch.from_arrays([batch["row"], batch["doc_id"], *columns], schema=out)

    rows = docs.select(F.monotonically_increasing_id().alias("row"), docs[id_column].cast("long").alias("doc_id"),
                       text_of(docs, text_column).cast("binary").alias("text"))
    return rows.mapInArrow(laid_over, schema)


def pair_counts(texts: DataFrame, width: int) -> DataFrame:
    """(``pair``, ``count``, ``best``): how often a pair of ids is linked, and whether no other pair with its B id is linked more often."""
    out, schema = arrow_schema("pair long, count long")

    def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            links = pa.table({"pair": pc.list_flatten(batch["pairs"]), "times": pc.list_flatten(batch["times"])})
            part = links.group_by("pair", use_threads=False).aggregate([("times", "sum")]).select(["pair", "times_sum"])
            yield from part.rename_columns(out.names).cast(out).to_batches()

    counts = written(texts.select("pairs", "times").mapInArrow(summed, schema).groupBy("pair").agg(F.sum("count").alias("count")), "pairs")
    b = F.col("pair") % width
    most = counts.groupBy(b.alias("b")).agg(F.max("count").alias("most"))
    return counts.join(most, b == F.col("b")).select("pair", "count", (F.col("count") == F.col("most")).alias("best"))


def align_tokenizers(docs: DataFrame, byte_path: str, piece_path: str, id_column: str = "doc_id", text_column: str = "text",
                     broadcast_pairs: int = BROADCAST_PAIRS) -> DataFrame:
    """How the tokens of a byte-level tokenizer (A) and a sentence-piece model (B) overlap, one row per row of ``docs``.

    Tokens are those of a blank followed by the text.  Returns ``doc_id``; ``n_a`` and ``n_b`` tokens;
    ``n_groups``, the parts between bytes where tokens of both end; ``groups_sha256``, a digest of the ids
    in them; ``n_links``, pairs of tokens that share bytes; ``n_best``, links of a B token to the A token
    that its id meets most often in the corpus (or as often as any other); and ``count_sum``, how often the
    ids of each link meet in the corpus, summed.  NULL and empty texts, and texts that a tokenizer changes,
    have no tokens: zeros and an empty digest.  An empty table gives no rows.
    """
    texts = written(aligned(docs, byte_path, piece_path, id_column, text_column), "aligned")
    counts = written(pair_counts(texts, len(PieceTokens(piece_path).spelled)), "counts")
    counts = F.broadcast(counts) if counts.count() <= broadcast_pairs else counts
    links = texts.filter("n_links > 0").select("row", F.explode(F.arrays_zip("pairs", "times")).alias("link")).select(
        "row", F.col("link.pairs").alias("pair"), F.col("link.times").alias("times"))
    sums = links.join(counts, "pair").groupBy("row").agg(
        F.sum(F.when(F.col("best"), F.col("times")).otherwise(0)).alias("n_best"), F.sum(F.col("times") * F.col("count")).alias("count_sum"))
    numbers = ("n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum")
    return texts.drop("pairs", "times").join(sums, "row", "left").select(
        "doc_id", *(F.coalesce(n, F.lit(0)).cast("long").alias(n) for n in numbers), F.coalesce("groups_sha256", F.lit("")).alias("groups_sha256"))


def tokenizer_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document of the corpus with the overlaps of a byte-level and a sentence-piece tokenizer."""
    folder = os.environ["TOKENIZER_DIR"]
    return align_tokenizers(documents(spark, data_dir), os.path.join(folder, "byte_bpe_50k.json"), os.path.join(folder, "piece_bpe_32k.model"))
