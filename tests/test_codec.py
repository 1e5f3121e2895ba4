"""Wire format: epoch conversion, JSON encoding and permissive decoding."""

from __future__ import annotations

import json
import math

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from delayline.functions.codec import (
    decode_messages,
    decode_payload,
    encode_json,
    flatten_record,
    from_epoch_seconds,
    pack_records,
    parse_records,
    payload_text,
    to_epoch_seconds,
)
from delayline.functions.timefn import ntz_seconds
from delayline.operators.codec_checks import round_trip_mismatches
from delayline.operators.payload_keys import key_census
from delayline.schema import FACT_COLUMNS, FACT_SCHEMA
from delayline.sources.tables import read_facts, read_messages
from tests import brute

EPOCH_CASES = [
    ("2024-01-01 00:00:00.999999", 1704067200),
    ("2024-03-10 02:30:00.7", 1710037800),
    ("2024-07-01 00:00:00.7", 1719792000),
    ("1969-12-31 23:59:59.5", 0),
    ("1969-12-31 23:59:58.5", -1),
    ("2038-01-19 03:14:08", 2147483648),
    (None, None),
]


def test_epoch_seconds_truncate_toward_zero_in_any_zone(spark):
    df = spark.createDataFrame([(s,) for s, _ in EPOCH_CASES], "s string").select(
        F.col("s").cast("timestamp_ntz").alias("timestamp"))
    for zone in ["UTC", "America/Toronto", "Asia/Kolkata"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        got = [r["timestamp"] for r in to_epoch_seconds(df).collect()]
        assert got == [e for _, e in EPOCH_CASES], zone
    spark.conf.set("spark.sql.session.timeZone", "UTC")


# Payloads made up for the test: each covers one decoding rule.
DECODING_CASES = [
    (b'{"delay":1,"vehicle":7}', {"delay": 1.0, "vehicle": 7}),
    (b'{"delay":1,"route":2}', {"delay": 1.0}),
    (b'{"Delay":1,"gap":2}', {"gap": 2.0}),
    (b'{"delay":1,"delay":2}', {"delay": 2.0}),
    (b'{"vehicle":7.0,"delay":1}', {"delay": 1.0}),
    (b'{"vehicle":"7","delay":1}', {"delay": 1.0}),
    (b'{"vehicle":3000000000,"delay":1}', {"delay": 1.0}),
    (b'{"delay":"1.5","gap":2}', {"gap": 2.0}),
    (b'{"delay":NaN,"gap":"NaN"}', {"delay": math.nan, "gap": math.nan}),
    (b'{"delay":Infinity}', {"delay": math.inf}),
    (b'{"direction":12}', {"direction": "12"}),
    (b'{"incident":{"x":1}}', {"incident": '{"x":1}'}),
    (b'{"timestamp":1704067200}', {"timestamp": 1704067200}),
    (b'{"timestamp":"2024-01-01T01:00:00+01:00"}', {"timestamp": 1704067200}),
    (b'{"timestamp":1704067200000}', {"timestamp": 1704067200000}),
    (b'{"timestamp":"2024-01-01T01:00:00","delay":1}', {"delay": 1.0}),
    (b'{"timestamp":"2024-01-01T00:00Z"}', {"timestamp": 1704067200}),
    (b'{"timestamp":"2024-01-01","delay":1}', {"delay": 1.0}),
    (b'{"timestamp":1704067200.5,"delay":1}', {"delay": 1.0}),
    (b'{"timestamp":"1704067200","delay":1}', {"delay": 1.0}),
    (b'{"timestamp":"2024-01-01T01:00:00+0100"}', {"timestamp": 1704067200}),
    (b'{"timestamp":"2024-01-01T01:00:00.25+01"}', {"timestamp": 1704067200}),
    (b'{"timestamp":1709251200000000,"delay":1}', {"delay": 1.0}),
    (b'{"timestamp":-1704067200000}', {"timestamp": -1704067200000}),
    (b'{"delay":"Infinity","gap":2}', {"gap": 2.0}),
    (b'{"delay":"-INF","gap":-Infinity}', {"gap": -math.inf}),
    (b'{"vehicle":5,"vehicle":"x"}', {}),
    (b'{"vehicle":5,"vehicle":"5","delay":1}', {"delay": 1.0}),
    (b'{"vehicle":"x","vehicle":5}', {"vehicle": 5}),
    (b'{"delay":1.0},{}]', {}),
    (b'{}', {}),
    (b'oops', {}),
    (b'{"delay":1,"direction":"N"', {}),
    (b'[{"delay":1}]', {}),
    (b'null', {}),
    (b'', {}),
    (None, {}),
    (b'{"incident":"D\xc3\xa9tour \xff ok"}', {"incident": "Détour � ok"}),
]


def _check_row(row, expected):
    for n in FACT_COLUMNS:
        got = row[n]
        want = expected.get(n)
        if isinstance(want, float) and math.isnan(want):
            assert got is not None and math.isnan(got), n
        else:
            assert got == want, (n, got, want)


def test_decoding_rules(spark):
    msgs = spark.createDataFrame([(v,) for v, _ in DECODING_CASES], "value binary")
    decoded = decode_messages(msgs).withColumn("timestamp", F.unix_seconds("timestamp")).collect()
    assert len(decoded) == len(DECODING_CASES)
    for row, (_, expected) in zip(decoded, DECODING_CASES):
        _check_row(row, expected)


def test_decoding_matches_brute_force_on_topic(spark, odd_dir):
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    decoded = decode_messages(read_messages(spark, odd_dir), keep=["partition", "offset"])
    got = {(r["partition"], r["offset"]): r for r in
           decoded.withColumn("timestamp", F.unix_micros("timestamp")).collect()}
    raw = pq.read_table(f"{odd_dir}/feed_messages.parquet").to_pylist()
    assert len(got) == len(raw)
    for m in raw:
        want = brute.decode(m["value"])
        row = got[(m["partition"], m["offset"])]
        for n in FACT_COLUMNS:
            if n in brute.STRINGS and want[n] is not None and row[n] is not None:
                # Non-string JSON values keep their original spelling; compare parsed.
                if want[n] != row[n]:
                    assert json.loads(want[n]) == json.loads(row[n])
                continue
            assert brute.same(row[n], want[n]), (m["value"][:120], n, row[n], want[n])


def test_encoding_keeps_nulls_and_parses_back(spark, odd_dir):
    facts = read_facts(spark, odd_dir)
    encoded = encode_json(facts).select(*FACT_COLUMNS, ntz_seconds("timestamp").alias("secs"), "payload")
    for r in encoded.limit(3000).collect():
        obj = json.loads(r["payload"])
        assert list(obj) == FACT_COLUMNS
        for n in FACT_COLUMNS:
            want = r["secs"] if n == "timestamp" else r[n]
            got = obj[n]
            if n in brute.DOUBLES and isinstance(got, str):
                got = float(got)
            assert brute.same(got, want), (n, got, want)


def test_round_trip_is_lossless(spark, odd_dir):
    assert round_trip_mismatches(read_facts(spark, odd_dir)).count() == 0


def test_payload_text_replaces_invalid_bytes(spark):
    df = spark.createDataFrame([(b"ok \xff\xfe end",), (None,)], "value binary")
    got = [r[0] for r in df.select(payload_text(F.col("value"))).collect()]
    assert got == [b"ok \xff\xfe end".decode("utf-8", "replace"), None]


def test_step_operators_compose_to_the_decoder(spark, odd_dir):
    msgs = read_messages(spark, odd_dir)
    stepped = flatten_record(parse_records(decode_payload(msgs), "value"), "record")
    direct = decode_messages(msgs)
    key = [F.unix_micros("timestamp").alias("t"), *[c for c in FACT_COLUMNS if c != "timestamp"]]
    assert sorted(map(repr, stepped.select(*key).collect())) == sorted(map(repr, direct.select(*key).collect()))
    packed = pack_records(spark.createDataFrame([(1704067200,)], "timestamp long"))
    assert packed.columns == ["record"]
    restored = from_epoch_seconds(spark.createDataFrame([(1704067200,)], "timestamp long"))
    assert restored.select(F.unix_seconds("timestamp")).first()[0] == 1704067200


# Made up for the test: the message, why it can't land, and the fields whose values are rejected.
ROUTED = [
    (b'{"delay":1.0},{}]', "malformed", []), (b'{"delay":"Infinity"}', "type_mismatch", ["delay"]),
    (b'{"vehicle":5,"vehicle":"x"}', "type_mismatch", ["vehicle"]), (b'{"vehicle":"x","vehicle":5}', None, []),
    (b'{"timestamp":"2024-03-01T12:00:00+0000"}', None, []), (b'{"timestamp":"2024-03-01T12:00:00+01"}', None, []),
    (b'{"timestamp":1709251200000000}', None, []), (b'{"timestamp":"2024-03-01T12:00:00"}', "type_mismatch", ["timestamp"]),
    (b'{"delay":Infinity,"gap":null,"incident":[1]}', None, []), (b"", "empty", []), (None, "tombstone", [])]


def test_infinities_survive_the_round_trip(spark):
    row = {"delay": math.inf, "gap": -math.inf, "windspeed": math.nan, "incident": 'said "delay":"Infinity"'}
    facts = spark.createDataFrame([tuple(row.get(n) for n in FACT_COLUMNS)], FACT_SCHEMA).withColumn("timestamp", F.col("timestamp").cast("timestamp_ntz"))
    assert round_trip_mismatches(facts).count() == 0
