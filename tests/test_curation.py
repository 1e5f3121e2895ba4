"""Cleaned facts, recovered messages and safe republishing, against plain-Python versions of the rules."""

from __future__ import annotations

import datetime as dt
import math
import re
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from delayline.jobs import flows
from delayline.plans.publish import missing_facts
from delayline.schema import FACT_COLUMNS
from delayline.sources.tables import read_facts, read_messages
from tests import brute

NUMBER = re.compile(r"-?(0|[1-9]\d*)(\.\d+)?([eE][+-]?\d+)?")


def _repaired(value):
    """The fields of one message after repair, with time in epoch microseconds; None where nothing changed."""
    old, text = brute.decode(value), brute.as_text(value)
    pairs = brute.parse_object(text)
    if pairs is None and text and text.strip().startswith("["):
        pairs = brute.parse_object(text.strip()[1:-1])
    if pairs is None:
        return None
    exact, folded, new = dict(pairs), {k.lower(): v for k, v in pairs}, dict(old)
    for name in brute.FIELDS:
        v = exact[name] if name in exact else folded.get(name)
        if isinstance(v, str) and name not in brute.STRINGS and NUMBER.fullmatch(v):
            v = float(v) if re.search("[.eE]", v) else int(v)
        number = isinstance(v, (int, float)) and not isinstance(v, bool) and not (isinstance(v, float) and math.isnan(v))
        if name == "timestamp" and number and v >= 1e11:
            new[name] = int(v) // 1000 * 1_000_000
        elif old[name] is None and name == "timestamp" and number:
            new[name] = int(v) * 1_000_000
        elif old[name] is None:
            t = brute.typed_value(name, int(v) if name == "vehicle" and number and v == int(v) else v)
            new[name] = None if t is brute.REJECT else t
    return None if all(brute.same(new[n], old[n]) for n in brute.FIELDS) else new


def test_only_missing_facts_are_published(spark, odd_dir):
    facts, log = read_facts(spark, odd_dir), read_messages(spark, odd_dir)
    new = flows.publish_missing_facts(spark, odd_dir)
    assert new.count() == missing_facts(facts, log).count() > 0
    per = new.groupBy("partition").agg(F.count("*").alias("n"), F.min("offset").alias("lo"), F.max("offset").alias("hi"))
    ends = {r[0]: r[1] for r in log.groupBy("partition").agg(F.max("offset")).collect()}
    assert all(r["lo"] == ends[r["partition"]] + 1 and r["hi"] - r["lo"] + 1 == r["n"] for r in per.collect())
    sent = new.select(F.to_json(F.struct(*(F.unix_seconds(c).alias(c) if c == "timestamp" else F.col(c) for c in FACT_COLUMNS)))
                      .cast("binary").alias("value"))
    assert missing_facts(facts, log.select("value").unionByName(sent)).count() == 0
    assert missing_facts(facts, log.limit(0)).count() == facts.count()
