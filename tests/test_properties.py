"""Property tests: random rows survive the wire format, epoch seconds match exact
arithmetic, and the chunked ordered scans match a sequential scan for any chunk size."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from delayline.functions.ordered import next_match_value, prefix_max_before
from delayline.functions.timefn import ntz_seconds
from delayline.operators.codec_checks import round_trip_mismatches
from delayline.schema import FACT_FILE_SCHEMA

doubles = st.one_of(st.none(), st.floats(allow_nan=True, allow_infinity=True, width=64))
texts = st.one_of(st.none(), st.text(alphabet=st.characters(blacklist_categories=("Cs",)), max_size=40))
times = st.one_of(st.none(), st.datetimes(min_value=dt.datetime(1900, 1, 1), max_value=dt.datetime(2200, 12, 31)))
vehicles = st.one_of(st.none(), st.integers(min_value=-2**31, max_value=2**31 - 1))
rows = st.tuples(doubles, doubles, texts, vehicles, doubles, doubles, doubles, doubles, doubles, doubles,
                 texts, doubles, doubles, times)

SLOW = settings(max_examples=6, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])


@SLOW
@given(st.lists(rows, min_size=1, max_size=60))
def test_random_rows_round_trip(spark, batch):
    facts = spark.createDataFrame(batch, FACT_FILE_SCHEMA)
    bad = round_trip_mismatches(facts).select("field").collect()
    assert bad == []


@SLOW
@given(st.lists(st.datetimes(min_value=dt.datetime(1600, 1, 1), max_value=dt.datetime(2400, 1, 1)),
                min_size=1, max_size=80))
def test_epoch_seconds_match_exact_arithmetic(spark, stamps):
    df = spark.createDataFrame([(t,) for t in stamps], "t timestamp_ntz")
    got = [r[0] for r in df.select(ntz_seconds("t")).collect()]
    epoch = dt.datetime(1970, 1, 1)
    want = []
    for t in stamps:
        d = t - epoch
        micros = (d.days * 86400 + d.seconds) * 1_000_000 + d.microseconds
        whole = abs(micros) // 1_000_000  # truncate toward zero
        want.append(whole if micros >= 0 else -whole)
    assert got == want


def test_truncation_direction(spark):
    df = spark.createDataFrame([(dt.datetime(1969, 12, 31, 23, 59, 58, 500000),)], "t timestamp_ntz")
    assert df.select(ntz_seconds("t")).first()[0] == -1


@SLOW
@given(st.lists(st.one_of(st.none(), st.integers(-1000, 1000)), min_size=1, max_size=120),
       st.integers(min_value=1, max_value=25))
def test_chunked_prefix_max_matches_a_sequential_scan(spark, values, chunk):
    df = spark.createDataFrame(list(enumerate(values)), "pos long, v int")
    got = {r["pos"]: r["m"] for r in prefix_max_before(df, "pos", "v", "m", chunk_rows=chunk).collect()}
    best, want = None, {}
    for i, v in enumerate(values):
        want[i] = best
        if v is not None and (best is None or v > best):
            best = v
    assert got == want


@SLOW
@given(st.lists(st.tuples(st.booleans(), st.integers(0, 9)), min_size=1, max_size=120),
       st.integers(min_value=1, max_value=25))
def test_chunked_next_match_matches_a_sequential_scan(spark, rows, chunk):
    df = spark.createDataFrame([(i, m, v) for i, (m, v) in enumerate(rows)], "pos long, m boolean, v int")
    got = {r["pos"]: r["n"] for r in next_match_value(df, "pos", F.col("m"), F.col("v"), "n",
                                                      chunk_rows=chunk).collect()}
    want = {}
    for i in range(len(rows)):
        want[i] = next((v for m, v in rows[i + 1:] if m), None)
    assert got == want
