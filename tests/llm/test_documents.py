"""Corpus operators on small tables built here: exact answers, odd rows and empty tables."""

import hashlib
import os
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from delayline.llm import decontaminate, exact_dedup, hmm, licences, near_dedup, packing, passages, quality
from delayline.llm.similar import hashed_words, similarity

SCHEMA = "doc_id long, text string, label string, score double, _id long"
WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ter", "an") for b in ("ri", "sto", "ven", "du") for c in ("", "n", "sh", "ble")]


def prose(seed: int, n: int) -> str:
    """Invented words, the same for the same seed."""
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def table(spark, texts):
    """Documents with ids from 0 and columns whose names the operators use themselves."""
    rows = [(i, t, "x", 0.5, 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \t\n", "one", "one", "a b c d", prose(1, 3000), "x" * 5000, "Ünï cödé \x1c  z\x00", None]


def test_exact_duplicates_match_a_plain_grouping(spark):
    texts = [*ODD, "a b\tc\nd ", "o n e", prose(2, 60), prose(2, 60) + " "]
    got = {r["doc_id"]: r for r in exact_dedup.exact_duplicates(table(spark, texts)).collect()}
    plain = [re.sub(r"[\x20\x09-\x0D]", "", t or "") for t in texts]
    for i, p in enumerate(plain):
        group = [j for j, q in enumerate(plain) if q == p]
        keep = min(group, key=lambda j: (-len(texts[j] or ""), j))
        assert (got[i]["keep_id"], got[i]["group_size"], got[i]["kept"]) == (keep, len(group), i == keep)
        assert got[i]["text_sha256"] == hashlib.sha256(p.encode()).hexdigest()


def test_fingerprints_compose():
    data = os.urandom(3 * exact_dedup.CHUNK_BYTES + 77)
    for cut in (0, 1, exact_dedup.CHUNK_BYTES, len(data)):
        left, right = exact_dedup.fingerprint(data[:cut]), exact_dedup.fingerprint(data[cut:])
        assert exact_dedup.combine(left, right, len(data) - cut) == exact_dedup.fingerprint(data)


def test_word_encoder_equals_the_tokenizer():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer, encoder = Tokenizer.from_file(path), packing.WordEncoder(path)
    odd = ["don't stop", "Ünï CÖDÉ ß", "a\u0301 \u00e1 \u212b", "x" * 500, "co-op 12th 3.14 ...", "end. stop, ,. .", "ΣΑΣ ǅ ﬁ", "日本語。", "\x01 a\x01b", "<|endoftext|>", "é.", "ª º ʰ"]
    texts = [*odd, prose(5, 4000), " ".join(f"{w}{v}" for w in WORDS for v in WORDS)]
    found = [np.frombuffer(i, "<u4").tolist() for i in encoder.encode([t.encode() for t in texts])]
    for text, ids in zip(texts, found, strict=True):
        assert ids == [i for w in text.split() for i in tokenizer.encode(w, add_special_tokens=False).ids], text[:40]
        if not text.isspace() and "<|" not in text:
            assert ids == tokenizer.encode(text, add_special_tokens=False).ids


def test_packing_gives_every_token_once(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    texts = [*ODD, prose(3, 900)]
    pieces = sorted(packing.pack(table(spark, texts).repartition(3), path, length=64).collect(), key=lambda r: (r["doc_id"], r["start"]))
    tokenizer, found = Tokenizer.from_file(path), {}
    for r in pieces:
        assert r["start"] == len(found.get(r["doc_id"], [])) and r["offset"] + r["length"] <= 64
        found.setdefault(r["doc_id"], []).extend(np.frombuffer(r["ids"], "<u4").tolist())
    assert found == {i: [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1] for i, t in enumerate(texts)}
    places = sorted((r["sequence_id"], r["offset"], r["length"]) for r in pieces)
    assert [s * 64 + o for s, o, _ in places] == np.cumsum([0, *(n for _, _, n in places)])[:-1].tolist()


def test_near_duplicates_link_changed_copies_only(spark):
    base = prose(4, 300).split()
    changed = [" ".join("changed" if i in (40 + k, 200) else w for i, w in enumerate(base)) for k in range(4)]
    texts = [*ODD, " ".join(base), *changed, prose(5, 300), " ".join(base[:100])]
    got = {r["doc_id"]: r for r in near_dedup.near_duplicates(table(spark, texts)).collect()}
    n = len(ODD)
    assert {got[i]["group_id"] for i in range(n, n + 5)} == {n}
    assert [got[i]["group_size"] for i in (n + 5, n + 6)] == [1, 1]
    assert {got[i]["group_id"] for i in (0, 1, 2, 9)} == {0} and got[3]["group_id"] == got[4]["group_id"] == 3
    assert sum(r["kept"] for r in got.values()) == len({r["group_id"] for r in got.values()})


def test_close_pairs_are_found_among_many_texts_on_one_template(spark):
    template = prose(60, 280)
    texts = [f"{template} {prose(1000 + i // 2, 30)} {prose(2000 + i, 30)}" for i in range(300)]
    got = near_dedup.near_duplicates(table(spark, texts)).collect()
    assert {r["doc_id"]: r["group_id"] for r in got} == {i: i // 2 * 2 for i in range(300)}


def test_weighted_samples_agree_as_often_as_sets_are_similar():
    sampler, shingle = near_dedup.WeightedSampler(), near_dedup.Shingler(np.full(near_dedup.WORD_PLACES, 50))
    words = prose(6, 4000).split()
    a, b = (shingle([" ".join(w).encode()]) for w in (words[:3000], words[600:3600]))
    exact = similarity((a.hashes, a.weights), (b.hashes, b.weights))
    assert abs((sampler(a) == sampler(b)).mean() - exact) < 0.2


def test_kept_draws_equal_fresh_ones():
    sampler, places = near_dedup.WeightedSampler(), np.arange(near_dedup.DRAWS)
    for weight in (240, 260, 300, 3000):
        log_weight = np.full(len(places), np.log(weight), np.float32)
        for k in range(0, len(sampler.r), 9):
            kept = log_weight < sampler.change[k]
            assert (sampler.drawn(k, places, log_weight) == sampler.first[k])[kept].mean() > 0.999  # but for rounding


def test_words_are_hashed_alike_wherever_they_stand():
    long = b"x" * 200_000
    text = b"One two\tTHREE\r\none " + long + b" two " + b"word " * 40_000 + b"\x0bthree" + long
    codes, starts = hashed_words(text)
    words = text.lower().split()
    assert len(codes) == len(words) and [text[s:s + 1].lower() for s in starts[:5]] == [w[:1] for w in words[:5]]
    assert len(set(zip(codes.tolist(), words, strict=True))) == len(set(words)) == len(set(codes.tolist()))
    assert not len(hashed_words(b"")[0]) and not len(hashed_words(b" \n")[0])


def test_repeated_passages_keep_one_occurrence(spark):
    shared = prose(7, 60)
    texts = [*ODD, f"{prose(8, 40)}\n{shared}", f"{shared}\n{prose(9, 40)}", f"short line\n{shared.replace(' ', '  ', 1)}\nshort line"]
    got = passages.repeated_passages(table(spark, texts)).collect()
    assert sorted((r["doc_id"], r["line"], r["removed"]) for r in got) == [(10, 1, False), (11, 0, True), (12, 1, True)]


def test_repeated_passages_are_found_across_line_breaks(spark):
    shared = prose(7, 60).split()
    wrapped = "\n".join(" ".join(shared[i:i + 9]) for i in range(0, 60, 9))
    texts = [f"{prose(50, 80)} {' '.join(shared)} {prose(51, 80)}", wrapped, prose(52, 200), " ".join(["same"] * 200)]
    got = passages.repeated_passages(table(spark, texts)).collect()
    assert {(r["doc_id"], r["removed"]) for r in got if r["doc_id"] != 3} == {(0, False), (1, True)}
    for r in got:
        words = [w for line in texts[r["doc_id"]].split("\n")[r["line"]:] for w in line.split()][r["word"]:][:r["words"]]
        assert " ".join(words) in " ".join(shared) or set(words) == {"same"}


def test_equal_windows_of_a_text_never_overlap():
    codes = np.tile(np.arange(1, 4, dtype=np.uint64), 100)
    at, keys = passages.chosen_windows(codes, np.zeros(300, int), 25)
    assert len(at) > 5 and all(np.diff(np.sort(at[keys == k])).min(initial=99) >= 25 for k in set(keys))


def test_benchmark_passages_are_found_despite_changed_words(spark):
    items = [prose(20 + i, 30) for i in range(3)]
    hidden = items[1].split()
    hidden[4], hidden[13], hidden[22] = "other", "words", "here"
    texts = [*ODD, f"{prose(10, 50)} {items[0]} {prose(11, 50)}", f"{prose(12, 9)} {' '.join(hidden)}", prose(13, 200)]
    benchmark = spark.createDataFrame([*enumerate(items), (3, None), (4, "")], "item_id long, text string")
    got = decontaminate.contaminated(table(spark, texts), benchmark).collect()
    assert {(r["doc_id"], r["item_id"]) for r in got} == {(10, 0), (11, 1)}


def test_benchmark_parts_are_found_apart_from_each_other(spark):
    item = prose(25, 55).split()
    text = " ".join([*item[:20], *(f"other{i}" for i in range(15)), *item[35:]])
    benchmark = spark.createDataFrame([(0, " ".join(item))], "item_id long, text string")
    got = decontaminate.contaminated(table(spark, [text, prose(26, 90)]), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["words"] >= 20, r["similarity"] >= 0.8) for r in got] == [(0, 0, True, True)]


def test_licence_families_are_told_apart(spark):
    texts = [*ODD, "Intro\nReleased under the MIT License.", "Licensed under the Apache License, Version 2.0.", "All rights reserved.",
             "The licence of the house was under review.", *(prose(30 + i, 50) for i in range(20))]
    got = licences.licence_notices(table(spark, texts)).collect()
    assert {(r["doc_id"], r["line"], r["family"]) for r in got} == {(10, 1, "mit"), (11, 0, "apache"), (12, 0, "proprietary")}


def test_language_model_is_normalised_and_its_base_exact(spark):
    texts = [*ODD, *(prose(40 + i, 80) for i in range(12))]
    training = F.col("doc_id") % 5 != 0
    got = {r["doc_id"]: r for r in hmm.score(table(spark, texts), training, passes=3).collect()}
    tokens = [re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + [""] for t in texts]
    known = [w for i, t in enumerate(tokens) if i % 5 for w in t]
    for i, t in enumerate(tokens):
        base = sum(np.log10((known.count(w) + 0.1) / (len(known) + 0.1 * (len(set(known)) + 1))) for w in t)
        assert got[i]["base_score"] == pytest.approx(base) and got[i]["score"] < 0
        assert (got[i]["n_tokens"], got[i]["n_known"]) == (len(t), sum(w in known for w in t))


def test_forward_recursion_sums_over_all_paths():
    from itertools import product
    model = hmm.initial_model(np.full(hmm.CLASSES, 1 / hmm.CLASSES), 2)
    sequences = [np.array(x, np.uint16) for x in ([5, 9, 0], [7, 0], [0], [3, 3, 8, 0])]
    batch = hmm.Batch(sequences)
    got = np.exp(batch.sums(np.log(batch.forward(model)[1])))
    for s, value in zip(sequences, got, strict=True):
        total = sum(np.prod([(model.start[p[0]] if t == 0 else model.moves[p[t - 1], p[t]]) * model.emits[w, p[t]] for t, w in enumerate(s)])
                    for p in product(range(2), repeat=len(s)))
        assert value == pytest.approx(total, rel=1e-4)


def labelled(spark, bad):
    """A corpus of 200 texts, half of them altered by ``bad``, and its labels (1: altered)."""
    texts = [prose(100 + i, 60) if i % 2 else bad(prose(100 + i, 60)) for i in range(200)]
    labels = spark.createDataFrame([(i, 1 - i % 2) for i in range(200)] + [(None, 1), (5000, None)], "doc_id long, flag int")
    return table(spark, texts), labels


def test_corpus_run_drops_toxic_texts_by_every_label(spark, tmp_path):
    # An invented insult, only in the last hundred texts with a usable label and in one without.
    usable = spark.range(26_000).filter(F.crc32(F.col("id").cast("string")) % 5 != 0)
    last = {r["id"] for r in usable.orderBy(F.xxhash64("id")).tail(100)} | {26_000}
    docs = table(spark, [f"{prose(i, 12)} grumblor" if i in last else f"kari {WORDS[i % 80]} lodun" for i in range(26_001)])
    docs.filter("doc_id < 26000").select("doc_id", F.col("text").endswith("grumblor").cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path))
    assert kept.count() == 26_001 - len(last) and kept.filter(F.col("text").contains("grumblor")).isEmpty()


def test_corpus_run_learns_from_the_labels_of_all_ids(spark, tmp_path):
    # An invented insult, only in texts whose labels are held out where scores are measured.
    toxic = {i for i in range(600) if zlib.crc32(str(i).encode()) % 5 == 0}
    docs = table(spark, [prose(i, 12) + " grumblor" * (i in toxic) for i in range(600)])
    docs.filter("doc_id < 500").select("doc_id", F.col("text").endswith("grumblor").cast("int").alias("toxic")).write.parquet(
        f"{tmp_path}/labels.parquet")
    kept = corpus_pipeline.drop_toxic(spark, docs, str(tmp_path)).select("doc_id").collect()
    assert {r["doc_id"] for r in kept} == set(range(600)) - toxic


def test_quality_rules_separate_shouting(spark):
    docs, labels = labelled(spark, str.upper)
    got = quality.score_quality(docs, labels, F.col("doc_id") >= 100, "flag").filter("doc_id >= 100").collect()
    assert len(got) == 100 and all(r["predicted"] == 1 - r["doc_id"] % 2 for r in got)


def test_piece_digest_is_the_crc_of_its_ids(spark):
    ids = np.array([3, 1], "<u4").tobytes()
    row = packing.piece_digests(spark.createDataFrame([(1, bytearray(ids))], "doc_id long, ids binary")).first()
    assert row["ids_crc32"] == zlib.crc32(ids)


def test_near_duplicates_equal_all_pairs(spark):
    """Groups against a comparison of every two texts, with a crowd of texts on one template."""
    draw, texts = np.random.default_rng(9), []
    for family in range(12):
        words = prose(100 + family, 120).split()
        for _ in range(6):
            changed = list(words)
            for at in draw.integers(0, 120, draw.integers(0, 6)):
                changed[at] = WORDS[draw.integers(len(WORDS))]
            texts.append(" ".join(changed))
    template = prose(77, 100).split()
    texts += [" ".join([*template, *prose(1000 + i // 2, 14).split(), *(["more"] * (i % 2))]) for i in range(120)]
    docs = table(spark, texts)
    weights = near_dedup.word_weights(docs.select(F.col("text").cast("binary").alias("text")))
    sets = near_dedup.Shingler(weights)([t.encode() for t in texts])
    cuts = np.cumsum(sets.sizes)[:-1]
    vectors = list(zip(np.split(sets.hashes, cuts), np.split(sets.weights, cuts), strict=True))
    group = list(range(len(texts)))
    for i, x in enumerate(vectors):
        for j, y in enumerate(vectors[:i]):
            if group[i] != group[j] and similarity(x, y) >= 0.8:
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: r["group_id"] for r in near_dedup.near_duplicates(docs).collect()}
    assert len(set(group)) > 20
    assert [found[i] for i in range(len(texts))] == group


def test_lines_count_words_whatever_parts_them(spark):
    line = "\t".join(prose(8, 40).split())
    docs = table(spark, [line, "x\n" + line, "two" + " " * 40 + "words", "two" + " " * 40 + "words"])
    assert {r["doc_id"] for r in passages.repeated_passages(docs).collect()} == {0, 1}
