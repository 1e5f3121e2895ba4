"""Personal data in texts, also where it is disguised, with its place in the original text.

A text is rewritten into plain characters: look-alikes and digits of other scripts one for one, spelled-out
digits and written "at" and "dot" by rules.  The rewriting remembers where every character came from, so
what is detected in the plain form is reported by its place in the source.
"""

from __future__ import annotations

import hashlib
import re
import sys
import unicodedata
from bisect import bisect_right
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.llm.common import arrow_schema, documents, small_batches, text_of

KINDS = ("email", "ip", "card", "phone")
BATCH_BYTES = 4 << 20
# Letters of other alphabets and the Latin letters they look like.
LOOK_ALIKES = {
    "а": "a", "в": "b", "с": "c", "ԁ": "d", "е": "e", "һ": "h", "і": "i", "ј": "j", "к": "k", "м": "m", "о": "o", "р": "p", "ѕ": "s",
    "т": "t", "у": "y", "х": "x", "А": "A", "В": "B", "С": "C", "Е": "E", "Н": "H", "І": "I", "Ј": "J", "К": "K", "М": "M", "О": "O",
    "Р": "P", "Ѕ": "S", "Т": "T", "У": "Y", "Х": "X", "α": "a", "ε": "e", "ι": "i", "κ": "k", "ν": "v", "ο": "o", "ρ": "p", "τ": "t",
    "υ": "u", "χ": "x", "Α": "A", "Β": "B", "Ε": "E", "Ζ": "Z", "Η": "H", "Ι": "I", "Κ": "K", "Μ": "M", "Ν": "N", "Ο": "O", "Ρ": "P",
    "Τ": "T", "Υ": "Y", "Χ": "X", "ı": "i", "﹫": "@", "․": ".", "‧": ".", "。": ".", "｡": ".", "‐": "-", "‑": "-", "‒": "-", "–": "-",
    "—": "-", "−": "-"}
# Digits as words: English, German, French, Spanish.
DIGIT_WORDS = {
    "0": ("zero", "oh", "null", "zéro", "cero"), "1": ("one", "eins", "un", "uno"), "2": ("two", "zwei", "deux", "dos"),
    "3": ("three", "drei", "trois", "tres"), "4": ("four", "vier", "quatre", "cuatro"), "5": ("five", "fünf", "cinq", "cinco"),
    "6": ("six", "sechs", "seis"), "7": ("seven", "sieben", "sept", "siete"), "8": ("eight", "acht", "huit", "ocho"),
    "9": ("nine", "neun", "neuf", "nueve")}
AT_WORDS, DOT_WORDS = ("at", "arobase", "arroba"), ("dot", "punkt", "point", "punto")

#: Characters that take no room: soft hyphen, zero-width blanks and joiners, direction marks.
HIDDEN = "\u00ad\u200b\u200c\u200d\u200e\u200f\u2060\ufeff"

LOCAL = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-"
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
ADDRESS = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
NO_DIGITS = {c: None for c in map(ord, " ().+-")}
DOUBLED = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)  # twice a digit, its own digits added up

Span = tuple[int, int, int]  # start, number of the kind, end


@lru_cache(1)
def plain_characters() -> dict[int, str]:
    """What stands for a single character: look-alikes, full-width forms, blanks and the digits of all scripts."""
    table = {i: str(unicodedata.decimal(chr(i))) for i in range(128, sys.maxunicode + 1) if unicodedata.decimal(chr(i), None) is not None}
    table |= {i: chr(i - 0xFEE0) for i in range(0xFF01, 0xFF5F)}
    table |= {i: " " for i in range(128, 0x3001) if unicodedata.category(chr(i)) == "Zs"}
    return table | {ord(k): v for k, v in LOOK_ALIKES.items()}


def luhn(digits: str) -> bool:
    """Whether a card number's check digit is right."""
    return (sum(map(int, digits[-1::-2])) + sum(DOUBLED[int(d)] for d in digits[-2::-2])) % 10 == 0


def emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost matches of ``[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\\.[A-Za-z0-9-]+)+``, in linear time."""
    done, at = 0, text.find("@")
    while at >= 0:
        found = DOMAIN.match(text, at)
        if found:
            width = 64
            while True:  # the characters before the @, looked at in growing pieces
                low = max(done, at - width)
                start = low + len(text[low:at].rstrip(LOCAL))
                if start > low or low == done:
                    break
                width *= 8
            if start < at:
                done = found.end()
                yield start, done
        at = text.find("@", max(at + 1, done))


def identifiers(text: str) -> list[Span]:
    """E-mail addresses, IPv4 addresses, payment card numbers and international phone numbers, leftmost first per kind."""
    spans = [(s, 0, e) for s, e in emails(text)]
    for m in ADDRESS.finditer(text):
        if all(len(p) < 4 and int(p) < 256 for p in (part.lstrip("0") or "0" for part in m[0].split("."))):
            spans.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if m.end() - m.start() >= 12:
            digits = m[0].translate(NO_DIGITS)
            if 12 <= len(digits) <= 19 and luhn(digits):
                spans.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= len(m[0].translate(NO_DIGITS)) <= 15:
            spans.append((m.start(), 3, m.end()))
    return sorted(spans)


def _rules() -> re.Pattern:
    digit = "|".join(w for words in DIGIT_WORDS.values() for w in words)
    at, dot = "|".join(AT_WORDS), "|".join(DOT_WORDS)
    opening, closing, label = r"\s{0,3}[\[({<]\s{0,3}", r"\s{0,3}[\])}>]\s{0,3}", "[a-z0-9-]{1,63}"
    any_dot = rf"(?:\.|\s{{1,3}}(?:{dot})\s{{1,3}}|{opening}(?:{dot}|\.){closing})"
    return re.compile(
        rf"(?P<at>{opening}(?:{at}|@){closing}|\s{{1,3}}(?:{at}|@)\s{{1,3}}(?={label}{any_dot.replace(chr(92) + '.|', '', 1)}[a-z0-9]))"
        rf"|(?P<bare>\s{{1,3}}(?:{at})\s{{1,3}}(?={label}\.[a-z0-9]))"
        rf"|(?P<dot>{opening}(?:{dot}|\.){closing}|(?<=[a-z0-9])\s{{1,3}}(?:{dot})\s{{1,3}}(?=[a-z0-9]))"
        rf"|(?P<plus>\bplus\s{{1,3}}(?=[0-9]|(?:{digit})\b))"
        rf"|(?P<digit>\b(?:{digit})\b)(?:[\s,-]{{1,3}}(?=(?:{digit})\b))?"
        rf"|(?P<hidden>[{HIDDEN}]+)", re.IGNORECASE)


@lru_cache(1)
def hints() -> str:
    """A pattern for Arrow's linear-time search; only texts that match it can hold a disguised identifier."""
    digit = "|".join(["[0-9]", *(rf"\b{w}\b" for words in DIGIT_WORDS.values() for w in words)])
    word, at, dot = digit.removeprefix("[0-9]|"), "|".join(AT_WORDS), "|".join(DOT_WORDS)
    bracketed = r"[\[({<]\s*(?:%s)\s*[\])}>]"
    any_dot = rf"(?:\.[a-z0-9]|\s+(?:{dot})\s|\s*{bracketed % (dot + '|[.]')})"
    special = "".join(f"\\x{{{c:X}}}" for c in [*plain_characters(), *map(ord, HIDDEN)])
    return "|".join([bracketed % f"{at}|@|{dot}|[.]", rf"\s(?:{at}|@)\s+[a-z0-9-]+{any_dot}", rf"@[a-z0-9.-]+\s+(?:{dot})\s",
                     rf"(?:{digit})\s+(?:{dot})\s+(?:{digit})", rf"\bplus\s+(?:{digit})", rf"(?:{word})[\s,-]+(?:{digit})|[0-9][\s,-]+(?:{word})",
                     f"[{special}]"])


RULES = _rules()
SPELLED = {w: d for d, words in DIGIT_WORDS.items() for w in words}
#: A name before a bare "at" that isn't an ordinary word: parts joined by a sign, or letters and digits.
NAME = re.compile(r"(?:[a-z0-9]+(?:[._+-][a-z0-9]+)+|[a-z]+[0-9]+)$", re.IGNORECASE)


class Plain(NamedTuple):
    """A text in plain characters, in pieces: where each starts in the plain and in the source text, and how long it is in the source."""

    text: str
    starts: list[int]
    sources: list[int]
    lengths: list[int]
    copied: list[bool]

    def source(self, start: int, end: int) -> tuple[int, int]:
        """The source characters that a span of the plain text came from."""
        i, j = bisect_right(self.starts, start) - 1, bisect_right(self.starts, end - 1) - 1
        first = self.sources[i] + (start - self.starts[i] if self.copied[i] else 0)
        return first, self.sources[j] + (end - self.starts[j] if self.copied[j] else self.lengths[j])


def plain_text(text: str) -> Plain | None:
    """The text with disguises undone; None if there is nothing to undo."""
    same = text if text.isascii() else text.translate(plain_characters())
    out, starts, sources, lengths, copied, done, size = [], [], [], [], [], 0, 0

    def piece(written: str, source: int, length: int, copy: bool) -> None:
        nonlocal size
        if written:
            for values, value in ((out, written), (starts, size), (sources, source), (lengths, length), (copied, copy)):
                values.append(value)
            size += len(written)

    for m in RULES.finditer(same):
        kind = m.lastgroup
        if kind == "bare" and not NAME.search(same, max(done, m.start() - 64), m.start()):
            continue
        written = {"at": "@", "bare": "@", "dot": ".", "plus": "+", "hidden": ""}.get(kind)
        length = len(m["digit"]) if kind == "digit" else m.end() - m.start()
        piece(same[done:m.start()], done, m.start() - done, True)
        piece(SPELLED[m["digit"].lower()] if written is None else written, m.start(), length, False)
        done = m.end()
    if not done and same == text:
        return None
    piece(same[done:], done, len(same) - done, True)
    return Plain("".join(out), starts, sources, lengths, copied)


def disguised(text: str, known: list[Span]) -> list[Span]:
    """Identifiers that only the plain form of a text shows, apart from the ``known`` ones of the same kind."""
    plain = plain_text(text)
    if plain is None:
        return []
    found = []
    taken = [[(s, e) for s, k, e in known if k == kind] for kind in range(len(KINDS))]
    for start, kind, end in identifiers(plain.text):
        start, end = plain.source(start, end)
        before = bisect_right(taken[kind], (start, sys.maxsize)) - 1
        clear = before < 0 or taken[kind][before][1] <= start
        if clear and (before + 1 == len(taken[kind]) or taken[kind][before + 1][0] >= end):
            found.append((start, kind, end))
    return found


def written_spans(spans: list[Span]) -> str:
    """Spans as ``kind:start:end``, by start and kind, joined by commas."""
    return ",".join(f"{KINDS[k]}:{s}:{e}" for s, k, e in sorted(spans))


def personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Where each document holds personal data, one row per row of ``docs``.

    Returns ``doc_id``; ``n_email``, ``n_ip``, ``n_card`` and ``n_phone``, the spans of each kind;
    ``base_sha256``, a digest of those that stand in the text undisguised; and ``spans``, all of them as
    ``kind:start:end`` in code points of the original text.  NULL and empty texts hold none.  Rows that repeat
    an id are searched apart; an empty table gives no rows.
    """
    out, schema = arrow_schema("doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")

    def searched(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in small_batches(batches, "text", BATCH_BYTES):
            rows, texts = [], [t.decode("utf-8", "replace") for t in batch["text"].to_pylist()]
            hinted = pc.match_substring_regex(pa.array(texts, pa.string()), hints(), ignore_case=True).to_pylist()
            for text, hint in zip(texts, hinted, strict=True):
                base = identifiers(text)
                spans = base + disguised(text, base) if hint else base
                kinds = [k for _, k, _ in spans]
                digest = hashlib.sha256(written_spans(base).encode()).hexdigest()
                rows.append((*(kinds.count(k) for k in range(len(KINDS))), digest, written_spans(spans)))
            columns = zip(*rows, strict=True) if rows else [[]] * (len(out) - 1)
            yield pa.RecordBatch.from_arrays([batch["doc_id"], *(pa.array(c, f.type) for c, f in zip(columns, list(out)[1:], strict=True))], schema=out)

    return docs.select(docs[id_column].cast("long").alias("doc_id"), text_of(docs, text_column).cast("binary").alias("text")).mapInArrow(searched, schema)


def personal_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document of the corpus."""
    return personal_data(documents(spark, data_dir))
