"""Per-vehicle reports.

One vehicle may hold a large share of all incidents, so nothing here partitions
raw rows by vehicle alone.  Totals are map-side-combined aggregations.  Ordered
work (consecutive intervals, trailing windows) is split into (vehicle, time chunk)
partitions and stitched across chunk boundaries through a much smaller table of
per-chunk summaries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.functions.measures import measure_stats, value_or_null
from delayline.functions.timefn import ntz_micros

DAY_US = 86_400_000_000
HOUR_US = 3_600_000_000


def vehicle_delay_totals(facts: DataFrame) -> DataFrame:
    """Per vehicle (NULL and 0 included): incidents, delay totals, first and last time."""
    return facts.groupBy("vehicle").agg(
        F.count(F.lit(1)).alias("incidents"),
        *measure_stats("delay", {"sum": "total_delay", "mean": "mean_delay", "max": "max_delay"}),
        F.min("timestamp").alias("first_seen"),
        F.max("timestamp").alias("last_seen"),
    )


VEHICLE_DELAY_TOTALS_SQL = """
SELECT vehicle, count(*) AS incidents,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS total_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay,
       max(CASE WHEN NOT isnan(delay) THEN delay END) AS max_delay,
       min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM delay_facts GROUP BY vehicle
"""


def top_delayed_vehicles(facts: DataFrame, top: int = 10) -> DataFrame:
    """The vehicles (not NULL, not 0) with the most total delay; ties by smaller number."""
    totals = (facts.where(F.col("vehicle").isNotNull() & (F.col("vehicle") != 0))
              .groupBy("vehicle")
              .agg(F.coalesce(F.sum(value_or_null("delay")), F.lit(0.0)).alias("total_delay"),
                   F.count(F.lit(1)).alias("incidents")))
    best = totals.orderBy(F.col("total_delay").desc(), F.col("vehicle").asc()).limit(top)
    w = Window.orderBy(F.col("total_delay").desc(), F.col("vehicle").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "vehicle", "total_delay", "incidents")


TOP_DELAYED_VEHICLES_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, vehicle) AS INTEGER) AS rank, vehicle, total_delay, incidents
FROM (SELECT vehicle, coalesce(sum(CASE WHEN NOT isnan(delay) THEN delay END), 0) AS total_delay,
             count(*) AS incidents
      FROM delay_facts WHERE vehicle IS NOT NULL AND vehicle <> 0 GROUP BY vehicle)
ORDER BY total_delay DESC, vehicle LIMIT 10
"""


def vehicle_incident_intervals(facts: DataFrame, chunk_us: int = HOUR_US) -> DataFrame:
    """Per vehicle, the time between consecutive incidents: count, mean, shortest, longest.

    Intervals inside a (vehicle, hour) chunk come from a window over that chunk; the
    interval that crosses into a chunk comes from the previous non-empty chunk's
    last time, found by a window over the per-chunk summaries.  The mean needs no
    ordering at all: consecutive intervals telescope to (last - first).
    """
    rows = (facts.where(F.col("vehicle").isNotNull() & (F.col("vehicle") != 0) & F.col("timestamp").isNotNull())
            .select("vehicle", ntz_micros("timestamp").alias("us")))
    rows = rows.withColumn("chunk", F.floor(F.col("us") / F.lit(chunk_us)).cast("long"))
    w_in = Window.partitionBy("vehicle", "chunk").orderBy("us")
    inner = rows.withColumn("d", (F.col("us") - F.lag("us").over(w_in)).cast("double") / 1e6)
    chunks = inner.groupBy("vehicle", "chunk").agg(
        F.count(F.lit(1)).alias("n"), F.min("us").alias("first_us"), F.max("us").alias("last_us"),
        F.min("d").alias("min_d"), F.max("d").alias("max_d"))
    w_chunks = Window.partitionBy("vehicle").orderBy("chunk")
    chunks = chunks.withColumn(
        "cross_d", (F.col("first_us") - F.lag("last_us").over(w_chunks)).cast("double") / 1e6)
    per = chunks.groupBy("vehicle").agg(
        F.sum("n").cast("long").alias("incidents"),
        F.min("first_us").alias("first_us"), F.max("last_us").alias("last_us"),
        F.least(F.min("min_d"), F.min("cross_d")).alias("min_interval_s"),
        F.greatest(F.max("max_d"), F.max("cross_d")).alias("max_interval_s"),
    )
    intervals = F.col("incidents") - 1
    return per.select(
        "vehicle", "incidents", intervals.alias("intervals"),
        F.when(intervals > 0, (F.col("last_us") - F.col("first_us")).cast("double") / 1e6 / intervals)
        .alias("mean_interval_s"),
        F.when(intervals > 0, F.col("min_interval_s")).alias("min_interval_s"),
        F.when(intervals > 0, F.col("max_interval_s")).alias("max_interval_s"),
    )


VEHICLE_INCIDENT_INTERVALS_SQL = """
WITH d AS (
  SELECT vehicle,
         (epoch_us("timestamp") - lag(epoch_us("timestamp")) OVER (PARTITION BY vehicle ORDER BY "timestamp")) / 1e6
           AS iv
  FROM delay_facts WHERE vehicle IS NOT NULL AND vehicle <> 0 AND "timestamp" IS NOT NULL
)
SELECT vehicle, count(*) AS incidents, count(*) - 1 AS intervals, avg(iv) AS mean_interval_s,
       min(iv) AS min_interval_s, max(iv) AS max_interval_s
FROM d GROUP BY vehicle
"""


def vehicle_rolling_delay(facts: DataFrame, window_days: int = 7, chunk_us: int = HOUR_US) -> DataFrame:
    """For each (vehicle, time), incidents and mean delay over the vehicle's trailing window.

    The window is ``(t - window_days, t]``, so its sums are S(t) - S(t - window) for
    the vehicle's running sums S.  Rows are reduced to one per (vehicle, time); each
    such point also emits a probe at ``t - window``.  Running sums over points and
    probes are computed per (vehicle, hour) chunk and carried across chunks through
    one row per chunk, so no task holds more than an hour of one vehicle.  A probe
    sorts after points at the same time, so points exactly one window back drop out.
    Infinite delays, and those of 1e29 minutes or more, have no part in the mean.
    """
    width = window_days * DAY_US
    # Decimal sums are exact, so the difference of two running sums holds nothing from outside the window.
    exact = value_or_null("delay").try_cast("decimal(38,9)")
    zero = F.lit(0).cast("decimal(38,9)")
    points = (facts.where(F.col("vehicle").isNotNull() & F.col("timestamp").isNotNull())
              .groupBy("vehicle", "timestamp")
              .agg(F.count(F.lit(1)).alias("n"), F.sum(exact).alias("s"), F.count(exact).alias("k"))
              .withColumn("ref", ntz_micros("timestamp")))
    own = points.select("vehicle", F.col("ref").alias("t"), F.lit(0).alias("kind"), "ref", "timestamp", "n",
                        F.coalesce("s", zero).alias("s"), "k")
    probe = points.select("vehicle", (F.col("ref") - F.lit(width)).alias("t"), F.lit(1).alias("kind"), "ref",
                          F.lit(None).cast("timestamp_ntz").alias("timestamp"),
                          F.lit(0).cast("long").alias("n"), zero.alias("s"), F.lit(0).cast("long").alias("k"))
    events = own.unionByName(probe).withColumn("chunk", F.floor(F.col("t") / F.lit(chunk_us)).cast("long"))
    w_in = (Window.partitionBy("vehicle", "chunk").orderBy("t", "kind")
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.select("vehicle", "chunk", "t", "kind", "ref", "timestamp",
                            F.sum("n").over(w_in).alias("rn"), F.sum("s").over(w_in).alias("rs"),
                            F.sum("k").over(w_in).alias("rk"))
    # A chunk's totals are its last running sums.
    last = F.max_by(F.struct("rn", "rs", "rk"), F.struct("t", "kind"))
    totals = running.groupBy("vehicle", "chunk").agg(last.alias("tot"))
    w_c = Window.partitionBy("vehicle").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("vehicle", "chunk", F.coalesce(F.sum("tot.rn").over(w_c), F.lit(0)).alias("cn"),
                          F.coalesce(F.sum("tot.rs").over(w_c), zero).alias("cs"),
                          F.coalesce(F.sum("tot.rk").over(w_c), F.lit(0)).alias("ck"))
    sums = running.join(carry, ["vehicle", "chunk"]).select(
        "vehicle", "kind", "ref", "timestamp", (F.col("rn") + F.col("cn")).alias("S_n"),
        (F.col("rs") + F.col("cs")).alias("S_s"), (F.col("rk") + F.col("ck")).alias("S_k"))
    # Each point meets its probe in one two-row group: no self-join, one pass over the sums.
    at, bt = F.col("kind") == 0, F.col("kind") == 1
    paired = sums.groupBy("vehicle", "ref").agg(
        F.max(F.when(at, F.col("timestamp"))).alias("timestamp"),
        F.max(F.when(at, F.col("S_n"))).alias("S_n"), F.max(F.when(bt, F.col("S_n"))).alias("B_n"),
        F.max(F.when(at, F.col("S_s"))).alias("S_s"), F.max(F.when(bt, F.col("S_s"))).alias("B_s"),
        F.max(F.when(at, F.col("S_k"))).alias("S_k"), F.max(F.when(bt, F.col("S_k"))).alias("B_k"))
    k = F.col("S_k") - F.col("B_k")
    return paired.select("vehicle", "timestamp", (F.col("S_n") - F.col("B_n")).cast("long").alias("window_incidents"),
                         F.when(k > 0, (F.col("S_s") - F.col("B_s")).cast("double") / k).alias("window_mean_delay"))


VEHICLE_ROLLING_DELAY_SQL = """
WITH p AS (
  SELECT vehicle, "timestamp", epoch_us("timestamp") AS us, count(*) AS n,
         sum(CASE WHEN NOT isnan(delay) THEN delay END) AS s, count(CASE WHEN NOT isnan(delay) THEN delay END) AS k
  FROM delay_facts WHERE vehicle IS NOT NULL AND "timestamp" IS NOT NULL GROUP BY vehicle, "timestamp"
), w AS (
  SELECT vehicle, "timestamp",
         sum(n) OVER win AS wn, sum(s) OVER win AS ws, sum(k) OVER win AS wk
  FROM p
  WINDOW win AS (PARTITION BY vehicle ORDER BY us RANGE BETWEEN 604799999999 PRECEDING AND CURRENT ROW)
)
SELECT vehicle, "timestamp", CAST(wn AS BIGINT) AS window_incidents,
       CASE WHEN wk > 0 THEN ws / wk END AS window_mean_delay
FROM w
"""
