"""Reports and data-quality checks over the fact file.

The fact file stores time as a UTC wall clock (``TIMESTAMP_NTZ``); bucketing uses
zone-free field extraction on it.  Every report is a map-side-combined ``groupBy``
or a join against a small per-group result, never a window over raw rows keyed by a
label that may hold a third of the table.
"""

from __future__ import annotations

import sys
import unicodedata

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayline.functions.measures import is_value, measure_stats, value_or_null
from delayline.functions.repeats import repeated_groups
from delayline.functions.timefn import ntz_hour, ntz_to_instant_seconds
from delayline.functions.udfs import ship_by_value
from delayline.schema import FACT_COLUMNS, FACT_FIELDS, WEATHER_COLUMNS

ship_by_value(sys.modules[__name__])


def hour_of_week_profile(facts: DataFrame) -> DataFrame:
    """Incidents and mean delay by ISO weekday (1 = Monday) and hour of day."""
    t = F.col("timestamp")
    return (facts.where(t.isNotNull())
            .groupBy((F.weekday(t) + 1).cast("int").alias("weekday"), F.hour(t).cast("int").alias("hour"))
            .agg(F.count(F.lit(1)).alias("incidents"), *measure_stats("delay", {"mean": "mean_delay"})))


HOUR_OF_WEEK_PROFILE_SQL = """
SELECT CAST(isodow("timestamp") AS INTEGER) AS weekday, CAST(hour("timestamp") AS INTEGER) AS hour,
       count(*) AS incidents, avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay
FROM delay_facts WHERE "timestamp" IS NOT NULL GROUP BY ALL
"""


def map_cell_delay_summary(facts: DataFrame, cell_degrees_inverse: int = 100) -> DataFrame:
    """Incidents and delay per map cell of 1/``cell_degrees_inverse`` degree."""
    scale = F.lit(float(cell_degrees_inverse))
    return (facts.where(is_value("latitude") & is_value("longitude"))
            .groupBy(F.floor(F.col("latitude") * scale).cast("long").alias("lat_cell"),
                     F.floor(F.col("longitude") * scale).cast("long").alias("lon_cell"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 *measure_stats("delay", {"mean": "mean_delay", "max": "max_delay"})))


MAP_CELL_DELAY_SUMMARY_SQL = """
SELECT CAST(floor(latitude * 100.0) AS BIGINT) AS lat_cell, CAST(floor(longitude * 100.0) AS BIGINT) AS lon_cell,
       count(*) AS incidents,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay,
       max(CASE WHEN NOT isnan(delay) THEN delay END) AS max_delay
FROM delay_facts
WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT isnan(latitude) AND NOT isnan(longitude)
GROUP BY ALL
"""


def weather_condition_delay(facts: DataFrame) -> DataFrame:
    """Delay under snow, rain and dry hours; a missing or NaN value decides nothing."""
    snow, rain = F.col("snowfall"), F.col("rain")
    condition = (F.when(is_value(snow) & (snow > 0), "snow")
                 .when(is_value(rain) & (rain > 0), "rain")
                 .when((snow == 0) & (rain == 0), "dry"))
    return (facts.groupBy(condition.alias("condition"))
            .agg(F.count(F.lit(1)).alias("incidents"),
                 *measure_stats("delay", {"n": "n_delay", "mean": "mean_delay"})))


WEATHER_CONDITION_DELAY_SQL = """
SELECT CASE WHEN snowfall > 0 AND NOT isnan(snowfall) THEN 'snow'
            WHEN rain > 0 AND NOT isnan(rain) THEN 'rain'
            WHEN snowfall = 0 AND rain = 0 THEN 'dry' END AS condition,
       count(*) AS incidents,
       count(CASE WHEN NOT isnan(delay) THEN delay END) AS n_delay,
       avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay
FROM delay_facts GROUP BY ALL
"""


def temperature_band_delay(facts: DataFrame, band: int = 5) -> DataFrame:
    """Incidents and mean delay per ``band``-degree temperature band; NULL/NaN is a group."""
    t = value_or_null("temperature")
    start = (F.floor(t / F.lit(float(band))) * band).cast("int")
    return (facts.groupBy(start.alias("band_start"))
            .agg(F.count(F.lit(1)).alias("incidents"), *measure_stats("delay", {"mean": "mean_delay"})))


TEMPERATURE_BAND_DELAY_SQL = """
SELECT CAST(5 * floor(CASE WHEN NOT isnan(temperature) THEN temperature END / 5.0) AS INTEGER) AS band_start,
       count(*) AS incidents, avg(CASE WHEN NOT isnan(delay) THEN delay END) AS mean_delay
FROM delay_facts GROUP BY ALL
"""


def monthly_incident_trend(facts: DataFrame) -> DataFrame:
    """Monthly incidents per stored label and the change from the previous calendar month.

    The previous month is found by joining the monthly counts to themselves shifted
    by one month (a small table: months x labels), with a NULL-safe label match.
    """
    monthly = (facts.where(F.col("timestamp").isNotNull())
               .groupBy(F.trunc(F.to_date("timestamp"), "month").alias("month"), "incident")
               .agg(F.count(F.lit(1)).alias("incidents")))
    prev = monthly.select(F.add_months("month", 1).alias("p_month"), F.col("incident").alias("p_incident"),
                          F.col("incidents").alias("prev_incidents"))
    joined = monthly.join(prev, (monthly["month"] == prev["p_month"])
                          & monthly["incident"].eqNullSafe(prev["p_incident"]), "left")
    return joined.select("month", "incident", "incidents", "prev_incidents",
                         (F.col("incidents") - F.col("prev_incidents")).alias("change"))


MONTHLY_INCIDENT_TREND_SQL = """
WITH m AS (
  SELECT CAST(date_trunc('month', "timestamp") AS DATE) AS month, incident, count(*) AS incidents
  FROM delay_facts WHERE "timestamp" IS NOT NULL GROUP BY ALL
)
SELECT a.month, a.incident, a.incidents, b.incidents AS prev_incidents, a.incidents - b.incidents AS change
FROM m a LEFT JOIN m b
  ON b.month = CAST(a.month - INTERVAL 1 MONTH AS DATE) AND a.incident IS NOT DISTINCT FROM b.incident
"""


def delay_anomaly_flags(facts: DataFrame, sigmas: float = 3.0) -> DataFrame:
    """Fact rows whose delay is more than ``sigmas`` population deviations above their label's mean.

    Per-label statistics are a small aggregate joined back to the facts; AQE
    broadcasts it when its measured size allows and splits a skewed label
    otherwise.  A window over the label would put a hot label into one task.
    """
    stats = (facts.groupBy(F.col("incident").alias("s_incident"))
             .agg(F.avg(value_or_null("delay")).alias("s_mean"),
                  F.stddev_pop(value_or_null("delay")).alias("s_std")))
    joined = facts.join(stats, facts["incident"].eqNullSafe(stats["s_incident"]), "inner")
    flagged = joined.where(is_value("delay") & (F.col("s_std") > 0)
                           & (F.col("delay") > F.col("s_mean") + F.lit(sigmas) * F.col("s_std")))
    return flagged.select(*FACT_COLUMNS, ((F.col("delay") - F.col("s_mean")) / F.col("s_std")).alias("z"))


DELAY_ANOMALY_FLAGS_SQL = """
WITH s AS (
  SELECT incident, avg(CASE WHEN NOT isnan(delay) THEN delay END) AS m,
         stddev_pop(CASE WHEN NOT isnan(delay) THEN delay END) AS sd
  FROM delay_facts GROUP BY incident
)
SELECT f.*, (f.delay - s.m) / s.sd AS z
FROM delay_facts f JOIN s ON f.incident IS NOT DISTINCT FROM s.incident
WHERE f.delay IS NOT NULL AND NOT isnan(f.delay) AND s.sd > 0 AND f.delay > s.m + 3 * s.sd
"""

VALID_DIRECTIONS = ["N", "S", "E", "W", "B"]  # travel directions: north, south, east, west, both ways


def strip_space(c):
    """Remove leading and trailing white space (any Unicode space, not only ' ')."""
    return F.regexp_replace(c, r"^[\s\p{Z}]+|[\s\p{Z}]+$", "")


def direction_code_census(facts: DataFrame) -> DataFrame:
    """Stored direction codes, their rows, normalized form and whether it is valid."""
    counts = facts.groupBy("direction").agg(F.count(F.lit(1)).alias("rows"))
    normalized = F.upper(strip_space(F.col("direction")))
    return counts.select("direction", "rows", normalized.alias("normalized"),
                         F.coalesce(normalized.isin(VALID_DIRECTIONS), F.lit(False)).alias("valid"))


DIRECTION_CODE_CENSUS_SQL = """
SELECT direction, count(*) AS rows, upper(trim(direction)) AS normalized,
       coalesce(upper(trim(direction)) IN ('N', 'S', 'E', 'W', 'B'), false) AS valid
FROM delay_facts GROUP BY direction
"""


def invalid_positions(facts: DataFrame) -> DataFrame:
    """Rows whose position is missing, a 0/0 placeholder or outside valid coordinates."""
    lat, lon = F.col("latitude"), F.col("longitude")
    kind = (F.when(~is_value(lat) | ~is_value(lon), "missing")
            .when((lat == 0) & (lon == 0), "zero")
            .when((lat < -90) | (lat > 90) | (lon < -180) | (lon > 180), "out_of_range"))
    return (facts.select(kind.alias("kind")).where(F.col("kind").isNotNull())
            .groupBy("kind").agg(F.count(F.lit(1)).alias("rows")))


INVALID_POSITIONS_SQL = """
SELECT kind, count(*) AS rows FROM (
  SELECT CASE WHEN latitude IS NULL OR longitude IS NULL OR isnan(latitude) OR isnan(longitude) THEN 'missing'
              WHEN latitude = 0 AND longitude = 0 THEN 'zero'
              WHEN latitude < -90 OR latitude > 90 OR longitude < -180 OR longitude > 180 THEN 'out_of_range'
         END AS kind
  FROM delay_facts) WHERE kind IS NOT NULL GROUP BY kind
"""


def fact_column_profile(facts: DataFrame) -> DataFrame:
    """One row per column: non-NULL and NULL counts, NaNs, distinct values, numeric range, longest text.

    A wide one-pass aggregate gives counts and ranges; distinct counts come from
    one single-column scan per column (column pruning keeps the total read equal
    to one scan), each shuffling only partial distinct values.
    """
    numeric = [n for n, t in FACT_FIELDS if isinstance(t, (T.DoubleType, T.IntegerType))]
    aggs = []
    for n, t in FACT_FIELDS:
        c = F.col(n)
        aggs.append(F.count(c).alias(f"{n}__nn"))
        nans = F.count_if(F.isnan(c)) if isinstance(t, T.DoubleType) else F.lit(0)
        aggs.append(nans.cast("long").alias(f"{n}__nan"))
        if n in numeric:
            v = F.when(~F.isnan(c), c) if isinstance(t, T.DoubleType) else c
            aggs.append(F.min(v).cast("double").alias(f"{n}__min"))
            aggs.append(F.max(v).cast("double").alias(f"{n}__max"))
        else:
            aggs.append(F.lit(None).cast("double").alias(f"{n}__min"))
            aggs.append(F.lit(None).cast("double").alias(f"{n}__max"))
        if isinstance(t, T.StringType):
            aggs.append(F.max(F.char_length(c)).cast("int").alias(f"{n}__chars"))
        else:
            aggs.append(F.lit(None).cast("int").alias(f"{n}__chars"))
    wide = facts.agg(F.count(F.lit(1)).alias("__rows"), *aggs)
    stack_args = ", ".join(
        f"'{n}', `{n}__nn`, `{n}__nan`, `{n}__min`, `{n}__max`, `{n}__chars`" for n in FACT_COLUMNS)
    stats = wide.select(
        "__rows",
        F.expr(f"stack({len(FACT_COLUMNS)}, {stack_args}) AS (column, non_null, nans, min_value, max_value, max_chars)"))

    # Distinct non-NULL values per column: one branch per column, each reading only that
    # column from Parquet and shuffling only its distinct values (NaN groups as one value).
    branches = [facts.where(F.col(n).isNotNull()).groupBy(n).agg(F.lit(1).alias("one"))
                .agg(F.count(F.lit(1)).alias("distinct_values")).select(F.lit(n).alias("column"), "distinct_values")
                for n in FACT_COLUMNS]
    distinct_values = branches[0]
    for b in branches[1:]:
        distinct_values = distinct_values.unionByName(b)
    out = stats.join(distinct_values, "column", "left")
    return out.select(
        "column",
        F.col("non_null").cast("long").alias("non_null"),
        (F.col("__rows") - F.col("non_null")).cast("long").alias("nulls"),
        F.col("nans").cast("long").alias("nans"),
        F.coalesce("distinct_values", F.lit(0)).cast("long").alias("distinct_values"),
        "min_value", "max_value", "max_chars",
    )


def fact_exact_duplicates(facts: DataFrame) -> DataFrame:
    """Distinct fact rows occurring more than once, with their number of copies.

    Rows are counted by fingerprint first, so only hashes cross the network for
    rows that occur once; candidate rows are then grouped on all 14 columns
    (map-side partial counts collapse copies of a hot row before the shuffle).
    """
    return repeated_groups(facts, FACT_COLUMNS, "copies")


FACT_EXACT_DUPLICATES_SQL = """
SELECT delay, gap, direction, vehicle, temperature, humidity, precipitation, rain, snowfall, windspeed,
       incident, latitude, longitude, "timestamp", count(*) AS copies
FROM delay_facts GROUP BY ALL HAVING count(*) > 1
"""


def weather_hour_consistency(facts: DataFrame) -> DataFrame:
    """Hours whose fact rows disagree on the hourly weather they were enriched with."""
    complete = F.lit(True)
    for c in WEATHER_COLUMNS:
        complete = complete & is_value(c)
    combos = (facts.where(F.col("timestamp").isNotNull() & complete)
              .groupBy(ntz_hour("timestamp").alias("hour"), *WEATHER_COLUMNS)
              .agg(F.count(F.lit(1)).alias("n")))
    return (combos.groupBy("hour")
            .agg(F.sum("n").cast("long").alias("rows"), F.count(F.lit(1)).alias("variants"),
                 F.max("n").cast("long").alias("majority_rows"))
            .where(F.col("variants") > 1))


WEATHER_HOUR_CONSISTENCY_SQL = """
WITH c AS (
  SELECT date_trunc('hour', "timestamp") AS hour, temperature, humidity, precipitation, rain, snowfall, windspeed,
         count(*) AS n
  FROM delay_facts
  WHERE "timestamp" IS NOT NULL
    AND temperature IS NOT NULL AND NOT isnan(temperature) AND humidity IS NOT NULL AND NOT isnan(humidity)
    AND precipitation IS NOT NULL AND NOT isnan(precipitation) AND rain IS NOT NULL AND NOT isnan(rain)
    AND snowfall IS NOT NULL AND NOT isnan(snowfall) AND windspeed IS NOT NULL AND NOT isnan(windspeed)
  GROUP BY ALL
)
SELECT hour, CAST(sum(n) AS BIGINT) AS rows, count(*) AS variants, CAST(max(n) AS BIGINT) AS majority_rows
FROM c GROUP BY hour HAVING count(*) > 1
"""


@F.pandas_udf(T.StringType())
def normalize_label(labels: pd.Series) -> pd.Series:
    """NFC, outer white space removed, full Unicode lower case (a per-value helper)."""
    return labels.map(lambda s: None if s is None else unicodedata.normalize("NFC", s).strip().lower())


def incident_label_variants(facts: DataFrame) -> DataFrame:
    """Labels that differ only in case, outer white space or Unicode form, with their variants.

    Labels are first reduced to distinct spellings with their row counts, so the
    Python normalizer sees each spelling once per task, not every fact row.
    """
    spellings = (facts.where(F.col("incident").isNotNull())
                 .groupBy("incident").agg(F.count(F.lit(1)).alias("n")))
    return (spellings.withColumn("normalized", normalize_label("incident"))
            .groupBy("normalized")
            .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").cast("long").alias("rows"))
            .where(F.col("variants") > 1))


def delay_weather_correlation(facts: DataFrame) -> DataFrame:
    """Pearson correlation between delay and each weather measure, in one pass.

    Each field's pairs are the rows where both sides are real values; NULL when
    fewer than two pairs or either side has zero variance.
    """
    aggs = []
    for c in WEATHER_COLUMNS:
        ok = is_value("delay") & is_value(c)
        x, y = F.when(ok, F.col("delay")), F.when(ok, F.col(c))
        aggs += [F.count_if(ok).alias(f"{c}__n"), F.corr(x, y).alias(f"{c}__r"),
                 F.var_pop(x).alias(f"{c}__vx"), F.var_pop(y).alias(f"{c}__vy")]
    wide = facts.agg(*aggs)
    stack_args = ", ".join(f"'{c}', `{c}__n`, `{c}__r`, `{c}__vx`, `{c}__vy`" for c in WEATHER_COLUMNS)
    long = wide.select(F.expr(f"stack({len(WEATHER_COLUMNS)}, {stack_args}) AS (field, pairs, r, vx, vy)"))
    corr = F.when((F.col("pairs") >= 2) & (F.col("vx") > 0) & (F.col("vy") > 0), F.col("r"))
    return long.select("field", F.col("pairs").cast("long").alias("pairs"), corr.alias("correlation"))


def landed_vs_source_diff(facts: DataFrame, served: DataFrame) -> DataFrame:
    """Rows whose count in the fact file (time cut to whole seconds) differs from the serving table.

    Both sides are tagged and unioned, then grouped once on all 14 columns; NULL
    matches NULL and NaN matches NaN because Spark normalizes grouping keys.
    """
    src = facts.select(*[c for c in FACT_COLUMNS if c != "timestamp"],
                       ntz_to_instant_seconds("timestamp").alias("timestamp"),
                       F.lit(1).alias("s"), F.lit(0).alias("l"))
    land = served.select(*FACT_COLUMNS, F.lit(0).alias("s"), F.lit(1).alias("l"))
    return (src.unionByName(land).groupBy(*FACT_COLUMNS)
            .agg(F.sum("s").cast("long").alias("source_rows"), F.sum("l").cast("long").alias("landed_rows"))
            .where(F.col("source_rows") != F.col("landed_rows")))


LANDED_VS_SOURCE_DIFF_SQL = """
WITH u AS (
  SELECT delay, gap, direction, vehicle, temperature, humidity, precipitation, rain, snowfall, windspeed,
         incident, latitude, longitude,
         make_timestamp(CAST(trunc(epoch_us("timestamp") / 1000000.0) AS BIGINT) * 1000000) AS ts, 1 AS s, 0 AS l
  FROM delay_facts
  UNION ALL
  SELECT delay, gap, direction, vehicle, temperature, humidity, precipitation, rain, snowfall, windspeed,
         incident, latitude, longitude, make_timestamp(epoch_us("timestamp")) AS ts, 0 AS s, 1 AS l
  FROM served_rows
)
SELECT delay, gap, direction, vehicle, temperature, humidity, precipitation, rain, snowfall, windspeed,
       incident, latitude, longitude, ts AS "timestamp",
       CAST(sum(s) AS BIGINT) AS source_rows, CAST(sum(l) AS BIGINT) AS landed_rows
FROM u GROUP BY ALL HAVING sum(s) <> sum(l)
"""

