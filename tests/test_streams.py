"""Streaming reports: the final state after several micro-batches equals a brute-force count."""

from __future__ import annotations

import collections
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from delayline.functions.codec import decode_messages
from delayline.jobs.streams import drain_to_table
from delayline.session import new_workspace
from delayline.sources.tables import read_messages
from delayline.sources.topic import FileTopic
from delayline.streaming import aggregates as agg
from tests import brute

HOUR = 3_600_000_000


def _topic(spark, odd_dir):
    ws = new_workspace(spark, "stream-topic")
    read_messages(spark, odd_dir).repartitionByRange(4, "partition", "offset").write.parquet(f"{ws}/t")
    return FileTopic(f"{ws}/t")


def _messages(odd_dir):
    out = []
    for m in pq.read_table(f"{odd_dir}/feed_messages.parquet").to_pylist():
        d = brute.decode(m["value"])
        d["publish_us"] = int(m["timestamp"].timestamp() * 1_000_000) if m["timestamp"] else None
        out.append(d)
    return out


def _real(v):
    return v is not None and not (isinstance(v, float) and math.isnan(v))


def _close(a, b):
    return (a is None and b is None) or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9))


def test_hourly_incident_counts(spark, odd_dir):
    parsed = agg.parsed_stream(spark, _topic(spark, odd_dir), max_per_trigger=1)
    out = drain_to_table(spark, "t-hourly", agg.hourly_incident_counts(parsed))
    got = {(r["h"], r["incident"]): (r["messages"], r["delay_sum"])
           for r in out.select(F.unix_micros("hour").alias("h"), "incident", "messages", "delay_sum").collect()}
    want = collections.defaultdict(lambda: [0, None])
    for d in _messages(odd_dir):
        if d["timestamp"] is None:
            continue
        w = want[(d["timestamp"] - d["timestamp"] % HOUR, d["incident"])]
        w[0] += 1
        if _real(d["delay"]):
            w[1] = (w[1] or 0.0) + d["delay"]
    assert set(got) == set(want)
    for k, (n, s) in want.items():
        assert got[k][0] == n and _close(got[k][1], s)


def test_running_totals_and_lateness(spark, odd_dir):
    topic = _topic(spark, odd_dir)
    totals = drain_to_table(spark, "t-totals", agg.running_incident_totals(
        agg.parsed_stream(spark, topic, max_per_trigger=1)))
    want = collections.Counter(d["incident"] for d in _messages(odd_dir))
    assert {r["incident"]: r["messages"] for r in totals.collect()} == dict(want)

    stream = topic.stream(spark, max_files_per_trigger=1).withColumnRenamed("timestamp", "publish_time")
    late = drain_to_table(spark, "t-late", agg.publish_lateness(decode_messages(stream, keep=["publish_time"])))
    buckets = collections.Counter()
    for d in _messages(odd_dir):
        if d["timestamp"] is None:
            b = "unknown"
        else:
            s = (d["publish_us"] - d["timestamp"]) / 1e6
            b = "negative" if s < 0 else "<1m" if s < 60 else "1m-1h" if s < 3600 else "1h-1d" if s < 86400 else ">=1d"
        buckets[b] += 1
    assert {r["bucket"]: r["messages"] for r in late.collect()} == dict(buckets)


def test_sliding_windows(spark, odd_dir):
    out = drain_to_table(spark, "t-slide", agg.sliding_delay_mean(
        agg.parsed_stream(spark, _topic(spark, odd_dir), max_per_trigger=1)))
    got = {r["s"]: r["messages"] for r in out.select(F.unix_micros("w.start").alias("s"), "messages").collect()}
    q = 15 * 60 * 1_000_000
    want = collections.Counter()
    for d in _messages(odd_dir):
        t = d["timestamp"]
        if t is None:
            continue
        last = t - t % q
        for k in range(4):
            want[last - k * q] += 1
    assert got == dict(want)


def test_vehicle_sessions(spark, odd_dir):
    out = drain_to_table(spark, "t-sessions", agg.vehicle_sessions(
        agg.parsed_stream(spark, _topic(spark, odd_dir), max_per_trigger=1)))
    got = {(r["vehicle"], r["s"]): (r["e"], r["messages"]) for r in out.select(
        "vehicle", F.unix_micros("s.start").alias("s"), F.unix_micros("s.end").alias("e"), "messages").collect()}
    gap = 30 * 60 * 1_000_000
    per = collections.defaultdict(list)
    for d in _messages(odd_dir):
        if d["vehicle"] is not None and d["timestamp"] is not None:
            per[d["vehicle"]].append(d["timestamp"])
    want = {}
    for v, ts in per.items():
        ts.sort()
        start, last, n = ts[0], ts[0], 1
        for t in ts[1:]:
            if t - last < gap:
                last, n = t, n + 1
            else:
                want[(v, start)] = (last + gap, n)
                start, last, n = t, t, 1
        want[(v, start)] = (last + gap, n)
    assert got == want


def test_watermarked_hours_are_emitted_once(spark, odd_dir):
    stream = _topic(spark, odd_dir).stream(spark, max_files_per_trigger=1).withColumnRenamed("timestamp", "publish_time")
    parsed = decode_messages(stream, keep=["publish_time"])
    out = drain_to_table(spark, "t-wm", agg.hourly_counts_watermarked(parsed), mode="append")
    rows = out.select(F.unix_micros("w.start").alias("h"), "messages").collect()
    hours = [r["h"] for r in rows]
    assert len(hours) == len(set(hours)) and len(hours) > 0
    full = collections.Counter()
    for d in _messages(odd_dir):
        if d["timestamp"] is not None:
            full[d["timestamp"] - d["timestamp"] % HOUR] += 1
    for r in rows:
        assert 0 < r["messages"] <= full[r["h"]]


def test_complete_results_are_versioned_and_survive_a_restart(spark, odd_dir):
    topic = _topic(spark, odd_dir)
    ws = new_workspace(spark, "t-versions")
    for _ in range(2):
        parsed = agg.parsed_stream(spark, topic, max_per_trigger=1)
        q = agg.write_state(agg.running_incident_totals(parsed), f"{ws}/state", f"{ws}/checkpoint")
        q.awaitTermination(600)
    versions = agg.committed_versions(spark, f"{ws}/state")
    assert versions and len(versions) <= 2
    final = {r["incident"]: r["messages"] for r in agg.read_state(spark, f"{ws}/state").collect()}
    want = collections.Counter(d["incident"] for d in _messages(odd_dir))
    assert final == dict(want)


def test_cluster_state_store_setting_works(spark, odd_dir):
    from delayline.session import CLUSTER_SETTINGS

    key = "spark.sql.streaming.stateStore.providerClass"
    before = spark.conf.get(key)
    spark.conf.set(key, CLUSTER_SETTINGS[key])
    try:
        out = drain_to_table(spark, "t-rocksdb", agg.running_incident_totals(
            agg.parsed_stream(spark, _topic(spark, odd_dir), max_per_trigger=2)))
        want = collections.Counter(d["incident"] for d in _messages(odd_dir))
        assert {r["incident"]: r["messages"] for r in out.collect()} == dict(want)
    finally:
        spark.conf.set(key, before)
