"""Plan properties: decoding and encoding stay narrow and JVM-side; filters reach the scan;
results do not depend on how the input is partitioned."""

from __future__ import annotations

import collections
import math

from delayline.functions.codec import decode_messages
from delayline.jobs import reports
from delayline.plans import publish
from delayline.sources.tables import read_facts, read_messages, read_served
from delayline.operators import summaries


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_decode_and_encode_are_narrow_and_jvm_side(spark, odd_dir):
    for df in [decode_messages(read_messages(spark, odd_dir)), publish.encode_fact_payloads(read_facts(spark, odd_dir))]:
        plan = _plan(df)
        assert "Exchange" not in plan
        assert "EvalPython" not in plan and "PythonUDF" not in plan


def test_decode_parses_each_message_once(spark, odd_dir):
    plan = _plan(decode_messages(read_messages(spark, odd_dir)))
    # One parse for every message, and one in a branch for those with a value that its type can't take.
    assert plan.count("from_json") == 2


def test_time_range_filter_reaches_the_scan(spark, odd_dir):
    df = reports.read_landed_time_range(spark, odd_dir)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "GreaterThanOrEqual(timestamp" in text and "LessThan(timestamp" in text


def test_results_do_not_depend_on_partitioning(spark, odd_dir):
    served = read_served(spark, odd_dir)

    def rows(df):
        out = collections.Counter()
        for r in df.collect():
            out[tuple("NaN" if isinstance(v, float) and math.isnan(v) else
                      (round(v, 9) if isinstance(v, float) else v) for v in r)] += 1
        return out

    base = rows(summaries.landed_group_summary(served))
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        one = rows(summaries.landed_group_summary(served.repartition(1)))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    many = rows(summaries.landed_group_summary(served.repartition(13, "delay")))
    assert base == one == many
