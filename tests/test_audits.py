"""Log, topic and ledger audits against brute-force Python over the same rows."""

from __future__ import annotations

import collections
import re

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from delayline.jobs import audits, reports
from delayline.operators import producer_log
from delayline.operators.payload_keys import key_census
from delayline.sources.tables import read_facts, read_messages, read_producer_log
from tests import brute

DELIVERY = re.compile(r"INFO:ingestion_data:Message sent to ([^ ]+) on partition (-?[0-9]+) with offset (-?[0-9]+)")
LEVEL = re.compile(r"(DEBUG|INFO|WARNING|ERROR|CRITICAL):([^:]*):(.*)", re.S)


def _log(odd_dir):
    return sorted(pq.read_table(f"{odd_dir}/producer_log.parquet").to_pylist(), key=lambda r: r["line_no"])


def _delivered(line):
    m = DELIVERY.fullmatch(line)
    if not m:
        return None
    p, o = int(m.group(2)), int(m.group(3))
    if not (-2**31 <= p < 2**31 and -2**63 <= o < 2**63):
        return None
    return m.group(1), p, o


def test_parse_producer_log(spark, odd_dir):
    got = {r["line_no"]: r for r in audits.parse_producer_log(spark, odd_dir).collect()}
    lines = _log(odd_dir)
    assert len(got) == len(lines)
    for r in lines:
        g = got[r["line_no"]]
        m = LEVEL.fullmatch(r["line"])
        want = (m.group(1), m.group(2), m.group(3)) if m else (None, None, r["line"])
        assert (g["level"], g["logger"], g["message"]) == want
        d = _delivered(r["line"])
        assert (g["topic"], g["partition"], g["offset"]) == (d or (None, None, None))


def test_parse_producer_log_edge_lines(spark):
    # Log lines made up for the test.
    rows = [(0, "INFO:ingestion_data:Message sent to t on partition 99999999999 with offset 1"),
            (1, "INFO:ingestion_data:Message sent to t on partition 1 with offset 2 "),
            (2, "no colon here"), (3, "WARNING:kafka.client:a:b:c"), (4, "ERROR:x")]
    got = {r["line_no"]: r for r in producer_log.parse_producer_log(
        spark.createDataFrame(rows, "line_no long, line string")).collect()}
    assert got[0]["partition"] is None and got[0]["level"] == "INFO"
    assert got[1]["offset"] is None
    assert got[2]["level"] is None and got[2]["message"] == "no colon here"
    assert (got[3]["logger"], got[3]["message"]) == ("kafka.client", "a:b:c")
    assert got[4]["level"] is None


def _error_name(line):
    if ": " not in line:
        return "unknown"
    prefix = line.split(": ", 1)[0]
    return prefix if prefix and " " not in prefix and ":" not in prefix else "unknown"


def test_send_error_summary_matches_sequential_scan(spark, odd_dir):
    lines = _log(odd_dir)
    want = collections.Counter()
    for i, r in enumerate(lines):
        if r["line"] == producer_log.SEND_ERROR_LINE:
            name = "unknown"
            for later in lines[i + 1:]:
                if not later["line"].startswith("Traceback") and not re.match(r"\s", later["line"]):
                    name = _error_name(later["line"])
                    break
            want[name] += 1
    log = read_producer_log(spark, odd_dir)
    for chunk in [1_000_000, 97]:
        got = {r["error_name"]: r["failures"] for r in producer_log.send_error_summary(log, chunk_rows=chunk).collect()}
        assert got == dict(want), chunk


def test_delivery_log_reconcile(spark, odd_dir):
    logged = {d for r in _log(odd_dir) if (d := _delivered(r["line"]))}
    msgs = pq.read_table(f"{odd_dir}/feed_messages.parquet", columns=["topic", "partition", "offset"]).to_pylist()
    present = {(m["topic"], m["partition"], m["offset"]) for m in msgs}
    first = {}
    for t, p, o in present:
        first[(t, p)] = min(o, first.get((t, p), o))
    want = collections.defaultdict(lambda: [0, 0, 0, 0, 0])
    for t, p, o in logged:
        w = want[(t, p)]
        w[0] += 1
        if (t, p, o) in present:
            w[1] += 1
        elif (t, p) not in first or o < first[(t, p)]:
            w[2] += 1
        else:
            w[3] += 1
    for t, p, o in present:
        if (t, p, o) not in logged:
            want[(t, p)][4] += 1
    got = {(r["topic"], r["partition"]): [r["logged"], r["present"], r["expired"], r["lost"], r["unlogged"]]
           for r in audits.delivery_log_reconcile(spark, odd_dir).collect()}
    assert got == dict(want)


def test_payload_field_mismatches(spark, odd_dir):
    want = collections.Counter()
    for m in pq.read_table(f"{odd_dir}/feed_messages.parquet", columns=["value"]).to_pylist():
        for n in brute.rejected_fields(m["value"]):
            want[n] += 1
    got = {r["field"]: r["mismatches"] for r in audits.payload_field_mismatches_job(spark, odd_dir).collect()}
    assert list(got) == brute.FIELDS
    assert got == {n: want.get(n, 0) for n in brute.FIELDS}


def test_payload_key_census(spark, odd_dir):
    want = collections.Counter()
    for m in pq.read_table(f"{odd_dir}/feed_messages.parquet", columns=["value"]).to_pylist():
        pairs = brute.parse_object(brute.as_text(m["value"]))
        if pairs is not None:
            want.update({k for k, _ in pairs})
    got = {r["key_name"]: (r["messages"], r["in_schema"]) for r in audits.payload_key_census(spark, odd_dir).collect()}
    assert got == {k: (n, k in brute.FIELDS) for k, n in want.items()}


def test_key_census_counts_duplicate_keys_once(spark):
    # Payloads made up for the test.
    msgs = spark.createDataFrame([(b'{"a":1,"a":2,"delay":NaN}',), (b'[1]',), (b'{}',), (None,),
                                  (b'{"b":1} trailing',), (b'{"b":1}{"c":2}',), (b"{'b':1}",),
                                  (b'{"b":1},{"c":2}',), (b' {"e":{"x":1}} ',), (b'null',), (b'{"f":NaN} x',)],
                                 "value binary")
    got = {r["key_name"]: r["messages"] for r in key_census(msgs).collect()}
    assert got == {"a": 1, "delay": 1, "e": 1}


def test_fact_late_rows_matches_sequential_scan(spark, odd_dir):
    rows = pq.read_table(f"{odd_dir}/delay_facts.parquet", columns=["timestamp"]).to_pylist()
    want = {}
    best = None
    for i, r in enumerate(rows):
        t = r["timestamp"]
        if t is not None and best is not None and (best - t).total_seconds() > 3600:
            want[i] = int((best - t).total_seconds())
        if t is not None and (best is None or t > best):
            best = t
    facts = read_facts(spark, odd_dir)
    for chunk in [None, 1000]:
        got = {r["row_index"]: r["lag_seconds"] for r in reports.late_rows(facts, chunk_rows=chunk).collect()}
        assert got == want, chunk


def test_replay_range_bounds(spark, odd_dir):
    out = audits.replay_topic_range(spark, odd_dir)
    assert out.where((F.col("offset") < 100) | (F.col("offset") >= 200)).count() == 0
    msgs = read_messages(spark, odd_dir)
    assert out.count() == msgs.where((F.col("offset") >= 100) & (F.col("offset") < 200)).count()


def test_topic_vs_landed_hourly_counts(spark, odd_dir):
    hour = 3_600_000_000
    msgs = collections.Counter()
    for m in pq.read_table(f"{odd_dir}/feed_messages.parquet", columns=["value"]).to_pylist():
        t = brute.decode(m["value"])["timestamp"]
        if t is not None:
            msgs[t - t % hour] += 1
    landed = collections.Counter()
    served = spark.read.parquet(f"{odd_dir}/served_rows.parquet").select(F.unix_micros("timestamp").alias("t"))
    for r in served.collect():
        if r["t"] is not None:
            landed[r["t"] - r["t"] % hour] += 1
    out = audits.topic_vs_landed_hourly_counts(spark, odd_dir).select(
        F.unix_micros("hour").alias("h"), "messages", "landed", "difference").collect()
    got = {r["h"]: (r["messages"], r["landed"], r["difference"]) for r in out}
    hours = set(msgs) | set(landed)
    assert got == {h: (msgs[h], landed[h], msgs[h] - landed[h]) for h in hours}
