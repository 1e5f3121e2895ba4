"""Tokenizer alignment against a plain version that compares every two tokens."""

from __future__ import annotations

import hashlib
import os
from collections import Counter

import pytest
import sentencepiece
from tokenizers import Tokenizer

from delayline.llm.alignment import align_tokenizers

FOLDER = os.environ["TOKENIZER_DIR"]
PATHS = [os.path.join(FOLDER, name) for name in ("byte_bpe_50k.json", "piece_bpe_32k.model")]
TEXTS = [None, "", " ", "the cat sat on the mat", "The  cat\n\tsat.", "naïve café — 日本語 🙂", "<|endoftext|> is text here, as is <s>",
         "the cat sat on the mat", "▁ drawn as a blank", "a" * 300, " " * 10001 + "x", "zero\x00byte", "don't  stop   now   "]


def plain_version(texts: list[str | None]) -> list[tuple]:
    a_tokens, b_tokens = Tokenizer.from_file(PATHS[0]), sentencepiece.SentencePieceProcessor(model_file=PATHS[1])
    a_tokens.encode_special_tokens = True
    letters = {i: t for t, i in a_tokens.get_vocab().items()}
    codes = {c: b for b, c in byte_letters().items()}
    rows, counts = [], Counter()
    for text in texts:
        whole = (" " + (text or "")).encode()
        a = a_tokens.encode(whole.decode(), add_special_tokens=False).ids
        b = b_tokens.encode(text or "")
        spelled = [[bytes(codes[c] for c in letters[i]) for i in a],
                   [bytes([int(b_tokens.id_to_piece(i)[1:-1], 16)]) if b_tokens.is_byte(i) else b_tokens.id_to_piece(i).replace("▁", " ").encode() for i in b]]
        if not text or any(b"".join(side) != whole for side in spelled):
            rows.append(None)
            continue
        spans = []
        for side in spelled:
            at, found = 0, []
            for token in side:
                found.append((at, at + len(token)))
                at += len(token)
            spans.append(found)
        links = [(x, y) for x, (s, e) in zip(a, spans[0], strict=True) for y, (t, f) in zip(b, spans[1], strict=True) if s < f and t < e]
        cuts, groups, start = sorted({e for _, e in spans[0]} & {e for _, e in spans[1]}), [], 0
        for cut in cuts:
            sides = [[str(i) for i, (s, e) in zip(ids, span, strict=True) if start <= s and e <= cut] for ids, span in ((a, spans[0]), (b, spans[1]))]
            groups.append("|".join(",".join(side) for side in sides))
            start = cut
        counts.update(links)
        rows.append((len(a), len(b), len(groups), links, hashlib.sha256(";".join(groups).encode()).hexdigest()))
    most = Counter()
    for (_, y), n in counts.items():
        most[y] = max(most[y], n)
    return [(0, 0, 0, 0, 0, 0, "") if r is None else
            (*r[:3], len(r[3]), sum(counts[k] == most[k[1]] for k in r[3]), sum(counts[k] for k in r[3]), r[4]) for r in rows]


def byte_letters() -> dict[int, str]:
    shown = set("!\"#$%&'()*+,-./0123456789:;<=>?@ABCDEFGHIJKLMNOPQRSTUVWXYZ[\\]^_`abcdefghijklmnopqrstuvwxyz{|}~") | {chr(c) for c in range(161, 256) if c != 173}
    out, extra = {}, 256
    for b in range(256):
        out[b] = chr(b) if chr(b) in shown else chr(extra)
        extra += chr(b) not in shown
    return out


@pytest.mark.parametrize("broadcast_pairs", [1_000_000, 0])
def test_equals_plain_version(spark, broadcast_pairs):
    rows = [(i if i != 4 else 3, t, "x") for i, t in enumerate(TEXTS)]  # one repeated id
    docs = spark.createDataFrame(rows, "doc_id long, text string, pairs string").repartition(3)
    found = align_tokenizers(docs, *PATHS, broadcast_pairs=broadcast_pairs).collect()
    wanted = sorted((r[0], *p) for r, p in zip(rows, plain_version(TEXTS), strict=True))
    assert sorted(tuple(r) for r in found) == wanted


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert align_tokenizers(docs, *PATHS).count() == 0
