"""Per-vehicle operators on a table the test builds, where one vehicle holds most rows.

The rows are made up for the test: vehicle 7 has about nine in ten incidents over
two months, others are sparse, and some rows have no vehicle, no time, equal
times or are exact copies.
"""

from __future__ import annotations

import datetime as dt
import random

from delayline.operators import vehicles
from delayline.schema import FACT_FILE_SCHEMA
from tests.oracle import assert_matches_sql


def _rows(n: int = 2500, seed: int = 5):
    rnd = random.Random(seed)
    start = dt.datetime(2024, 3, 1)
    out = []
    for i in range(n):
        vehicle = 7 if rnd.random() < 0.9 else rnd.choice([None, 0, 11, 12, 13])
        t = None if rnd.random() < 0.02 else start + dt.timedelta(minutes=rnd.randrange(0, 60 * 24 * 60),
                                                                  microseconds=rnd.choice([0, 0, 250000]))
        delay = rnd.choice([None, float("nan"), float(rnd.randrange(0, 90))])
        row = (delay, None, "N", vehicle, None, None, None, None, None, None, "Crew", None, None, t)
        out.append(row)
        if rnd.random() < 0.05:
            out.append(row)  # an exact copy
    return out


def test_hot_vehicle_windows_match_sql(spark, tmp_path):
    facts = spark.createDataFrame(_rows(), FACT_FILE_SCHEMA)
    folder = str(tmp_path)
    facts.coalesce(1).write.parquet(f"{folder}/delay_facts.parquet")
    stored = spark.read.parquet(f"{folder}/delay_facts.parquet")
    for chunk in [3_600_000_000, 86_400_000_000, 900_000_000]:
        assert_matches_sql(vehicles.vehicle_incident_intervals(stored, chunk_us=chunk), folder,
                           vehicles.VEHICLE_INCIDENT_INTERVALS_SQL)
        assert_matches_sql(vehicles.vehicle_rolling_delay(stored, chunk_us=chunk), folder,
                           vehicles.VEHICLE_ROLLING_DELAY_SQL)
    assert_matches_sql(vehicles.vehicle_delay_totals(stored), folder, vehicles.VEHICLE_DELAY_TOTALS_SQL)
