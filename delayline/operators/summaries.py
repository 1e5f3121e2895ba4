"""Dashboard summaries over the serving table: time series and grouped statistics.

All groupings are plain ``groupBy`` aggregations, so Spark combines partial
aggregates on the map side and shuffles only one row per group and task; a hot
group (one incident label holding a third of the rows) never reaches a single
task as raw rows.  Time buckets are computed on epoch microseconds, so results do
not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from delayline.functions.measures import measure_stats, value_or_null
from delayline.functions.repeats import repeated_groups
from delayline.functions.timefn import floor_micros, utc_date, utc_hour
from delayline.schema import DOUBLE_COLUMNS, FACT_COLUMNS

DELAY_STATS = {"n": "n_delay", "sum": "sum_delay", "mean": "mean_delay", "min": "min_delay", "max": "max_delay"}


def time_series(df: DataFrame, time_column: str, every_us: int, stats: dict[str, str],
                by: Sequence[str] = (), bucket_name: str = "bucket", measure: str = "delay",
                rows_name: str = "rows") -> DataFrame:
    """Row count and delay statistics per epoch-aligned time bucket (and ``by`` columns).

    Rows with a NULL time are left out; empty buckets give no row.
    """
    micros = F.unix_micros(F.col(time_column))
    bucket = F.timestamp_micros(floor_micros(micros, every_us)).alias(bucket_name)
    return (
        df.where(F.col(time_column).isNotNull())
        .groupBy(bucket, *by)
        .agg(F.count(F.lit(1)).alias(rows_name), *measure_stats(measure, stats))
    )


def group_summary(df: DataFrame, by: Sequence[str | Column], stats: dict[str, str],
                  measure: str = "delay", rows_name: str = "rows") -> DataFrame:
    """Row count and measure statistics per group; NULL is a group, empty ``by`` gives totals."""
    grouped = df.groupBy(*by) if by else df.groupBy()
    return grouped.agg(F.count(F.lit(1)).alias(rows_name), *measure_stats(measure, stats))


# ---------------------------------------------------------------------------
# Reports over the serving table


def dashboard_hourly_delay(served: DataFrame) -> DataFrame:
    """Hourly incident count and mean delay per incident label, the dashboard's first panel."""
    return time_series(served, "timestamp", 3_600_000_000, {"mean": "mean_delay"},
                       by=["incident"], bucket_name="hour").select("hour", "incident", "rows", "mean_delay")


DASHBOARD_HOURLY_DELAY_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour,
       incident,
       count(*) AS rows,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay
FROM served_rows
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def daily_delay_by_incident(served: DataFrame) -> DataFrame:
    """Daily rows and delay per stored incident label (UTC dates)."""
    return (
        served.where(F.col("timestamp").isNotNull())
        .groupBy(utc_date("timestamp").alias("day"), "incident")
        .agg(F.count(F.lit(1)).alias("rows"),
             *measure_stats("delay", {"n": "n_delay", "sum": "total_delay", "mean": "mean_delay"}))
    )


DAILY_DELAY_BY_INCIDENT_SQL = """
SELECT CAST(make_timestamp(epoch_us("timestamp") // 86400000000 * 86400000000) AS DATE) AS day,
       incident,
       count(*) AS rows,
       count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS total_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay
FROM served_rows
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def landed_daily_series_by_direction(served: DataFrame) -> DataFrame:
    """Daily count and delay statistics per stored direction; day is the UTC bucket start."""
    return time_series(served, "timestamp", 86_400_000_000, DELAY_STATS, by=["direction"],
                       bucket_name="day").select("day", "direction", "rows", *DELAY_STATS.values())


LANDED_DAILY_SERIES_BY_DIRECTION_SQL = """
SELECT make_timestamp(epoch_us("timestamp") // 86400000000 * 86400000000) AS day,
       direction,
       count(*) AS rows,
       count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS sum_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay,
       min(CASE WHEN NOT isnan(delay) THEN delay END) AS min_delay,
       max(CASE WHEN NOT isnan(delay) THEN delay END) AS max_delay
FROM served_rows
WHERE "timestamp" IS NOT NULL
GROUP BY ALL
"""


def landed_group_summary(served: DataFrame) -> DataFrame:
    """Delay and gap statistics per (incident, direction) over all served rows."""
    return served.groupBy("incident", "direction").agg(
        F.count(F.lit(1)).alias("rows"),
        *measure_stats("delay", DELAY_STATS),
        F.avg(value_or_null("gap")).alias("mean_gap"),
    )


LANDED_GROUP_SUMMARY_SQL = """
SELECT incident, direction,
       count(*) AS rows,
       count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS sum_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay,
       min(CASE WHEN NOT isnan(delay) THEN delay END) AS min_delay,
       max(CASE WHEN NOT isnan(delay) THEN delay END) AS max_delay,
       avg(CASE WHEN NOT isnan(gap) THEN gap END) AS mean_gap
FROM served_rows
GROUP BY ALL
"""


def landed_totals(served: DataFrame) -> DataFrame:
    """Whole-table totals: exactly one row, also for an empty table."""
    return served.agg(
        F.count(F.lit(1)).alias("rows"),
        *measure_stats("delay", DELAY_STATS),
        F.min("timestamp").alias("first_time"),
        F.max("timestamp").alias("last_time"),
    )


LANDED_TOTALS_SQL = """
SELECT count(*) AS rows,
       count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS sum_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay,
       min(CASE WHEN NOT isnan(delay) THEN delay END) AS min_delay,
       max(CASE WHEN NOT isnan(delay) THEN delay END) AS max_delay,
       min("timestamp") AS first_time,
       max("timestamp") AS last_time
FROM served_rows
"""


def read_time_range(served: DataFrame, start: dt.datetime, end: dt.datetime,
                    time_column: str = "timestamp") -> DataFrame:
    """Rows whose time lies in ``[start, end)``; both bounds are instants.

    The predicate compares against ``TIMESTAMP`` literals built from epoch
    microseconds, so it is zone-independent and reaches the Parquet (or JDBC)
    scan as a pushed filter.
    """
    lo = F.timestamp_micros(F.lit(_epoch_us(start)))
    hi = F.timestamp_micros(F.lit(_epoch_us(end)))
    return served.where((F.col(time_column) >= lo) & (F.col(time_column) < hi))


def _epoch_us(t: dt.datetime) -> int:
    if t.tzinfo is None:
        t = t.replace(tzinfo=dt.timezone.utc)
    delta = t - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds


READ_LANDED_TIME_RANGE_SQL = """
SELECT * FROM served_rows
WHERE epoch_us("timestamp") >= 1709251200000000 AND epoch_us("timestamp") < 1709856000000000
"""


def delay_incident_cube(served: DataFrame) -> DataFrame:
    """Rows and total delay by incident and direction, with subtotals and a grand total.

    The rows are first reduced to one per (incident, direction); the four grouping
    levels are then taken over that small result instead of expanding every row
    four times.
    """
    base = served.groupBy("incident", "direction").agg(
        F.count(F.lit(1)).alias("rows"), F.sum(value_or_null("delay")).alias("total_delay"))
    level = (F.when(F.grouping_id() == 0, "incident,direction")
             .when(F.grouping_id() == 1, "incident")
             .when(F.grouping_id() == 2, "direction")
             .otherwise("all"))
    return base.cube("incident", "direction").agg(
        level.alias("level"), F.sum("rows").alias("rows"), F.sum("total_delay").alias("total_delay")
    ).select("level", "incident", "direction", "rows", "total_delay")


DELAY_INCIDENT_CUBE_SQL = """
SELECT CASE GROUPING(incident, direction) WHEN 0 THEN 'incident,direction' WHEN 1 THEN 'incident'
            WHEN 2 THEN 'direction' ELSE 'all' END AS level,
       incident, direction,
       count(*) AS rows,
       sum(CASE WHEN NOT isnan(delay) THEN delay END) AS total_delay
FROM served_rows
GROUP BY CUBE (incident, direction)
"""


def incident_rank_per_day(served: DataFrame, top: int = 3) -> DataFrame:
    """The most frequent stored incident labels of each UTC day; ties share a rank.

    The window runs over the per-(day, label) counts, one small partition per day.
    """
    counts = (served.where(F.col("timestamp").isNotNull())
              .groupBy(utc_date("timestamp").alias("day"), "incident")
              .agg(F.count(F.lit(1)).alias("rows")))
    w = Window.partitionBy("day").orderBy(F.col("rows").desc())
    return counts.withColumn("rank", F.rank().over(w).cast("int")).where(F.col("rank") <= top)


INCIDENT_RANK_PER_DAY_SQL = """
SELECT * FROM (
  SELECT day, incident, rows, CAST(rank() OVER (PARTITION BY day ORDER BY rows DESC) AS INTEGER) AS rank
  FROM (SELECT CAST(make_timestamp(epoch_us("timestamp") // 86400000000 * 86400000000) AS DATE) AS day,
               incident, count(*) AS rows
        FROM served_rows WHERE "timestamp" IS NOT NULL GROUP BY ALL)
) WHERE rank <= 3
"""


def worst_hours(served: DataFrame, top: int = 10) -> DataFrame:
    """The UTC hours with the most total delay, ranked 1..top (ties by earlier hour)."""
    hourly = (served.where(F.col("timestamp").isNotNull())
              .groupBy(utc_hour("timestamp").alias("hour"))
              .agg(F.coalesce(F.sum(value_or_null("delay")), F.lit(0.0)).alias("total_delay"),
                   F.count(F.lit(1)).alias("incidents")))
    # A top-k: Spark keeps the best rows per task and merges them (TakeOrderedAndProject).
    best = hourly.orderBy(F.col("total_delay").desc(), F.col("hour").asc()).limit(top)
    w = Window.orderBy(F.col("total_delay").desc(), F.col("hour").asc())
    return best.select(F.row_number().over(w).cast("int").alias("rank"), "hour", "total_delay", "incidents")


WORST_HOURS_TOP10_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_delay DESC, hour) AS INTEGER) AS rank, hour, total_delay, incidents
FROM (SELECT make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour,
             coalesce(sum(CASE WHEN NOT isnan(delay) THEN delay END), 0) AS total_delay,
             count(*) AS incidents
      FROM served_rows WHERE "timestamp" IS NOT NULL GROUP BY ALL)
ORDER BY total_delay DESC, hour LIMIT 10
"""

FAR_FUTURE_US = 253_402_300_799_000_000  # 9999-12-31 23:59:59 UTC in epoch microseconds


def served_row_health(served: DataFrame) -> DataFrame:
    """One row summarizing damage: empty rows, lost vehicles, NaN measures, far times, repeats.

    The per-row flags are one global aggregate.  Repeats come from grouping only
    the rows whose fingerprint repeats (see ``functions.repeats``), so rows that
    occur once never shuffle.  NaN groups with NaN and NULL with NULL.
    """
    any_nan = F.lit(False)
    for c in DOUBLE_COLUMNS:
        any_nan = any_nan | F.coalesce(F.isnan(F.col(c)), F.lit(False))
    all_null = F.lit(True)
    for c in FACT_COLUMNS:
        all_null = all_null & F.col(c).isNull()
    far = F.coalesce(F.unix_micros("timestamp") > F.lit(FAR_FUTURE_US), F.lit(False))
    per_row = served.select(
        F.lit(1).cast("long").alias("rows"), all_null.cast("long").alias("all_null_rows"),
        F.col("vehicle").isNull().cast("long").alias("null_vehicle_rows"), any_nan.cast("long").alias("nan_rows"),
        far.cast("long").alias("far_time_rows"), F.lit(0).cast("long").alias("repeated_rows"))
    zero = F.lit(0).cast("long")
    repeats = repeated_groups(served, FACT_COLUMNS, "n").select(
        zero.alias("rows"), zero.alias("all_null_rows"), zero.alias("null_vehicle_rows"), zero.alias("nan_rows"),
        zero.alias("far_time_rows"), (F.col("n") - 1).cast("long").alias("repeated_rows"))
    # One global sum over per-row flags and per-group repeat counts: no join needed.
    names = ["rows", "all_null_rows", "null_vehicle_rows", "nan_rows", "far_time_rows", "repeated_rows"]
    return per_row.unionByName(repeats).agg(*[F.coalesce(F.sum(n), F.lit(0)).cast("long").alias(n) for n in names])


SERVED_ROW_HEALTH_SQL = """
WITH g AS (
  SELECT delay, gap, direction, vehicle, temperature, humidity, precipitation, rain, snowfall, windspeed,
         incident, latitude, longitude, "timestamp", count(*) AS n
  FROM served_rows GROUP BY ALL
)
SELECT CAST(coalesce(sum(n), 0) AS BIGINT) AS rows,
       CAST(coalesce(sum(CASE WHEN delay IS NULL AND gap IS NULL AND direction IS NULL AND vehicle IS NULL
                    AND temperature IS NULL AND humidity IS NULL AND precipitation IS NULL AND rain IS NULL
                    AND snowfall IS NULL AND windspeed IS NULL AND incident IS NULL AND latitude IS NULL
                    AND longitude IS NULL AND "timestamp" IS NULL THEN n ELSE 0 END), 0) AS BIGINT) AS all_null_rows,
       CAST(coalesce(sum(CASE WHEN vehicle IS NULL THEN n ELSE 0 END), 0) AS BIGINT) AS null_vehicle_rows,
       CAST(coalesce(sum(CASE WHEN coalesce(isnan(delay) OR isnan(gap) OR isnan(temperature) OR isnan(humidity)
                    OR isnan(precipitation) OR isnan(rain) OR isnan(snowfall) OR isnan(windspeed)
                    OR isnan(latitude) OR isnan(longitude), false) THEN n ELSE 0 END), 0) AS BIGINT) AS nan_rows,
       CAST(coalesce(sum(CASE WHEN epoch_us("timestamp") > 253402300799000000 THEN n ELSE 0 END), 0) AS BIGINT)
         AS far_time_rows,
       CAST(coalesce(sum(n - 1), 0) AS BIGINT) AS repeated_rows
FROM g
"""
