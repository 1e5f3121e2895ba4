"""Personal data: undisguised finds against plain patterns, disguised ones by their place in the source.

All names and numbers are made up for these tests.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
import pyarrow.compute as pc
from hypothesis import given, settings
from hypothesis import strategies as st

from delayline.llm.personal import disguised, hints, identifiers, personal_data, written_spans

PATTERNS = [r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            r"[0-9]([\x20-]?[0-9])+", r"\+[0-9][\x20().0-9-]+[0-9]"]


def holds(kind: int, text: str) -> bool:
    digits = [int(c) for c in text if c.isdigit()]
    if kind == 1:
        return all(int(p) <= 255 for p in text.split("."))
    if kind == 2:
        doubled = [d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(reversed(digits))]
        return 12 <= len(digits) <= 19 and sum(doubled) % 10 == 0
    return kind == 0 or 9 <= len(digits) <= 15


def by_patterns(text: str) -> list[tuple]:
    return sorted((m.start(), k, m.end()) for k, p in enumerate(PATTERNS) for m in re.finditer(p, text) if holds(k, m[0]))


@settings(max_examples=600, deadline=None)
@given(st.lists(st.sampled_from(["a", "b.c", "@", "@", ".", "-", "+", "1", "23", "255", "256", " ", "(", ")", "é", "4111111111111111", "%", "\n", "٣"]), max_size=40))
def test_plain_finds_equal_the_patterns(parts):
    text = "".join(parts)
    assert identifiers(text) == by_patterns(text)


def found(text: str) -> list[tuple[str, str]]:
    base = identifiers(text)
    return [(written_spans([(s, k, e)]).split(":")[0], text[s:e]) for s, k, e in sorted(disguised(text, base))]


def test_disguises_are_undone_in_place():
    for text, kind, span in [
            ("write to jo.doe [at] mail (dot) example {dot} com now", "email", "jo.doe [at] mail (dot) example {dot} com"),
            ("write to jo at example dot com, please", "email", "jo at example dot com"),
            ("ask jo.doe at mail3.example.com today", "email", "jo.doe at mail3.example.com"),
            ("é jo＠example．com", "email", "jo＠example．com"),
            ("é jо@exаmple.cоm", "email", "jо@exаmple.cоm"),  # Cyrillic letters
            ("jo@exam​ple.com", "email", "jo@exam​ple.com"),
            ("host one nine two dot one six eight dot 1 dot two!", "ip", "one nine two dot one six eight dot 1 dot two"),
            ("call plus one four one five 555 two six seven one.", "phone", "plus one four one five 555 two six seven one"),
            ("card ４１１１ １１１１ １１１１ １１１１ end", "card", "４１１１ １１１１ １１１１ １１１１"),
            ("Karte vier eins eins eins 1111 1111 1111", "card", "vier eins eins eins 1111 1111 1111")]:
        assert (kind, span) in found(text), text
        assert pc.match_substring_regex(pa.array([text]), hints(), ignore_case=True)[0].as_py(), text


def test_ordinary_texts_hold_nothing():
    for text in ["Look at example.com for more.", "Meet at noon. Then one or two of us go.", "The dot com boom at its height, version 2.0 at best.",
                 "un deux trois quatre cinq", "see (at) the end", "naïve – 12—13 and 4111111111111112"]:
        assert identifiers(text) == found(text) == [], text


def test_whole_table(spark):
    texts = [None, "", "a.b@c.de and 10.0.0.1", "a.b@c.de and 10.0.0.1", "x" * 200_000 + "@", "1" * 200_000, "+1" + " " * 100_000, "@" * 50_000,
             "🙂 jo [at] example.com or a@b.cd"]
    rows = [(min(i, 7), t, "x") for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, spans string")
    got = personal_data(docs).collect()
    assert sorted(r["doc_id"] for r in got) == sorted(r[0] for r in rows)
    for text in texts:
        digest = hashlib.sha256(written_spans(identifiers(text or "")).encode()).hexdigest()
        assert digest in {r["base_sha256"] for r in got}
    last = next(r for r in got if r["n_email"] == 2)
    assert last["spans"] == "email:2:21,email:25:31"
    assert personal_data(docs.limit(0)).count() == 0
