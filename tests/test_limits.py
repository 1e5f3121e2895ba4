"""Damaged input, far-future times, huge values and empty clusters: what must not be lost or hidden."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from delayline.functions.codec import parse_record, read_record
from delayline.operators import analytics, payload_keys, vehicles

# Deliberately broken messages, made up for this test.
BROKEN = ['{"delay":1.0} trailing', '{"delay":1.0}{"delay":2.0}', '{"delay":1.0}]', "{'delay':1.0}", '{"delay":1.0},0', '{"delay":1.0},{}]', '{"delay":1.0}],"a":[{}', '{"delay":1.0}],"a":[{},{"delay":1.0},{}', '[{"delay":1.0}]']


def test_only_one_whole_object_decodes(spark):
    rows = spark.createDataFrame([(t,) for t in [*BROKEN, ' {"delay":1.0} ']], "t string")
    got = rows.select(parse_record(F.col("t"))["delay"], read_record(F.col("t")).isNotNull()).collect()
    assert [tuple(r) for r in got] == [(None, False)] * len(BROKEN) + [(1.0, True)]
    census = payload_keys.key_census(rows.select(F.col("t").cast("binary").alias("value"))).collect()
    assert [(r["key_name"], r["messages"]) for r in census] == [("delay", 1)]


def test_a_huge_delay_leaves_later_windows_alone(spark):
    start = dt.datetime(2024, 1, 1)
    rows = [(1, start, 1e17), *((1, start + dt.timedelta(days=8 + i), 5.0) for i in range(4))]
    facts = spark.createDataFrame(rows, "vehicle int, timestamp timestamp_ntz, delay double")
    got = sorted(vehicles.vehicle_rolling_delay(facts).collect(), key=lambda r: r["timestamp"])
    assert [r["window_mean_delay"] for r in got] == [1e17, 5.0, 5.0, 5.0, 5.0]


def test_empty_clusters_are_all_filled(spark):
    points = [(45.0 + i // 2 * 1e-6, -70.0) for i in range(40)] + [(10.0 * i, 5.0) for i in range(1, 8)]
    facts = spark.createDataFrame(points, "latitude double, longitude double")
    got = analytics.incident_hotspot_clusters(facts).collect()
    assert [r["cluster"] for r in got] == list(range(8)) and sum(r["members"] for r in got) == len(points)
    assert all(r["members"] > 0 for r in got)


def quarters(messages):
    """The messages in four parts, in the order they were published."""
    time = F.unix_micros("timestamp")
    edges = [-(1 << 62), *messages.select(F.percentile_approx(time, [0.25, 0.5, 0.75])).first()[0], 1 << 62]
    return [messages.filter((time > a) & (time <= b)) for a, b in zip(edges, edges[1:], strict=False)]
