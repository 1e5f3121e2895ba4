"""Publish and ingest flows: delivery laws, streaming equals batch, recovery, routing."""

from __future__ import annotations

import collections
import math

import pytest
from pyspark.sql import functions as F

from delayline.functions.codec import decode_messages
from delayline.functions.timefn import ntz_to_instant_seconds
from delayline.jobs import flows
from delayline.plans import publish
from delayline.schema import FACT_COLUMNS, POSITION_COLUMNS
from delayline.session import new_workspace
from delayline.sources.tables import read_facts, read_ledger, read_messages
from delayline.sources.topic import FileTopic
from tests import brute


def _key(row, cols):
    out = []
    for c in cols:
        v = row[c]
        out.append("NaN" if isinstance(v, float) and math.isnan(v) else v)
    return tuple(out)


def _multiset(df, cols):
    # Far-future times (year 56,000) do not fit Python datetimes: compare epoch microseconds.
    sel = [F.unix_micros(c).alias(c) if c == "timestamp" else F.col(c) for c in cols]
    return collections.Counter(_key(r, cols) for r in df.select(*sel).collect())


def _split_topic(spark, odd_dir, files=4):
    """A copy of the odd message log spread over several files, for multi-batch streams."""
    ws = new_workspace(spark, "topic-copy")
    (read_messages(spark, odd_dir).repartitionByRange(files, "partition", "offset")
     .write.parquet(f"{ws}/topic"))
    return FileTopic(f"{ws}/topic"), ws


def _facts_as_landed(facts):
    return facts.select(*[c for c in FACT_COLUMNS if c != "timestamp"],
                        ntz_to_instant_seconds("timestamp").alias("timestamp"))


def test_publish_assigns_gapless_offsets_and_parses_back(spark, odd_dir):
    facts = read_facts(spark, odd_dir)
    ws = new_workspace(spark, "publish-test")
    topic = FileTopic(f"{ws}/topic", partitions=3)
    publish.publish_with_report(facts, topic, ws)
    publish.publish_topic(facts.limit(10), topic, ws)
    msgs = topic.read(spark)
    n = facts.count()
    assert msgs.count() == n + 10
    per = msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                        F.max("offset").alias("hi"),
                                        F.countDistinct("offset").alias("d")).collect()
    for r in per:
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    assert msgs.where(F.col("key").isNotNull()).count() == 0
    landed = decode_messages(msgs)
    want = _multiset(_facts_as_landed(facts), FACT_COLUMNS)
    got = _multiset(landed, FACT_COLUMNS)
    extra = _multiset(_facts_as_landed(facts.limit(10)), FACT_COLUMNS)
    assert got == want + extra
    report = spark.read.parquet(f"{ws}/delivery_report")
    assert report.agg(F.sum("messages")).collect()[0][0] == n
    assert report.agg(F.min("bytes")).collect()[0][0] > 0
    first = msgs.agg(F.min("timestamp")).first()[0]
    assert {(r["first_publish"], r["last_publish"]) for r in report.collect()} == {(first, first)}


def test_restart_from_ledger_lands_only_uncommitted(spark, odd_dir):
    out = flows.ingest_restart_from_ledger(spark, odd_dir)
    led = read_ledger(spark, odd_dir).where(F.col("committed_at").isNotNull())
    resume = {(r["topic"], r["partition"]): r["m"] for r in
              led.groupBy("topic", "partition").agg(F.max("end_offset").alias("m")).collect()}
    msgs = read_messages(spark, odd_dir).collect()
    want = {(m["topic"], m["partition"], m["offset"]) for m in msgs
            if m["offset"] >= resume.get((m["topic"], m["partition"]), -1)}
    got = [(r["topic"], r["partition"], r["offset"]) for r in out.select(*POSITION_COLUMNS).collect()]
    assert len(got) == len(set(got)) and set(got) == want


def test_quarantine_reasons_match_brute_force(spark, odd_dir):
    out = {(r["partition"], r["offset"]): r for r in flows.quarantine_bad_messages(spark, odd_dir).collect()}
    want = {}
    for m in read_messages(spark, odd_dir).collect():
        v = m["value"]
        if v is None:
            reason = "tombstone"
        elif len(v) == 0:
            reason = "empty"
        elif brute.parse_object(brute.as_text(bytes(v))) is None:
            reason = "malformed"
        elif brute.rejected_fields(bytes(v)):
            reason = "type_mismatch"
        else:
            continue
        want[(m["partition"], m["offset"])] = reason
    assert {k: r["reason"] for k, r in out.items()} == want
    assert all(r["payload"] is None for r in out.values() if r["reason"] == "tombstone")


def test_end_to_end_lands_every_fact_row(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "America/Toronto")
    try:
        landed = flows.publish_and_ingest_end_to_end(spark, odd_dir)
        want = _multiset(_facts_as_landed(read_facts(spark, odd_dir)), FACT_COLUMNS)
        assert _multiset(landed, FACT_COLUMNS) == want
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_replay_topic_bounds(spark, odd_dir):
    from delayline.sources.topic import replay_topic

    topic, _ = _split_topic(spark, odd_dir)
    all_msgs = topic.read(spark).select("partition", "offset").collect()
    got = replay_topic(spark, topic, start={0: 50, 1: 10}, end=120).select("partition", "offset").collect()
    want = {(r["partition"], r["offset"]) for r in all_msgs
            if r["offset"] < 120 and r["offset"] >= {0: 50, 1: 10}.get(r["partition"], -1)}
    assert {(r["partition"], r["offset"]) for r in got} == want


def test_kafka_offset_bounds_use_the_connector_json_form():
    import json

    from delayline.sources.topic import _offsets_option

    assert _offsets_option("t", "earliest") == "earliest"
    assert json.loads(_offsets_option("ingestion_data", {0: 5, 3: 17})) == {"ingestion_data": {"0": 5, "3": 17}}


def test_publish_without_staging_gives_the_same_gapless_offsets(spark, odd_dir):
    facts = read_facts(spark, odd_dir)
    ws = new_workspace(spark, "publish-stable")
    topic = FileTopic(f"{ws}/topic", partitions=3)
    publish.publish_topic(facts, topic, ws, stable_input=True)
    publish.publish_topic(facts.limit(7), topic, ws)
    msgs = topic.read(spark)
    assert msgs.count() == facts.count() + 7
    for r in msgs.groupBy("partition").agg(F.count(F.lit(1)).alias("n"), F.min("offset").alias("lo"),
                                           F.max("offset").alias("hi"), F.countDistinct("offset").alias("d")).collect():
        assert r["lo"] == 0 and r["hi"] == r["n"] - 1 and r["d"] == r["n"]
    got = _multiset(decode_messages(msgs), FACT_COLUMNS)
    assert got == _multiset(_facts_as_landed(facts), FACT_COLUMNS) + _multiset(_facts_as_landed(facts.limit(7)),
                                                                               FACT_COLUMNS)
