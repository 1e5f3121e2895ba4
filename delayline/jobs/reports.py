"""Batch reports over the fact file and the serving table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.ordered import prefix_max_before, with_file_row_index
from delayline.functions.timefn import ntz_micros
from delayline.operators import analytics, facts as fact_ops, summaries, vehicles
from delayline.session import new_workspace
from delayline.sources.tables import read_facts, read_served

# The dashboard view the time-range read serves: the first week of March 2024, UTC.
DASHBOARD_WEEK_START = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)
DASHBOARD_WEEK_END = dt.datetime(2024, 3, 8, tzinfo=dt.timezone.utc)


# -- serving table -----------------------------------------------------------------

def daily_delay_by_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily incidents and delay per stored incident label over the served rows."""
    return summaries.daily_delay_by_incident(read_served(spark, data_dir))


def dashboard_hourly_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hourly incident count and mean delay per incident label: the dashboard's first panel."""
    return summaries.dashboard_hourly_delay(read_served(spark, data_dir))


def delay_incident_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and total delay by incident and direction with subtotals and a grand total."""
    return summaries.delay_incident_cube(read_served(spark, data_dir))


def incident_rank_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """The three most frequent stored incident labels of each day, ties sharing a rank."""
    return summaries.incident_rank_per_day(read_served(spark, data_dir))


def landed_daily_series_by_direction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily count and delay statistics per stored direction over the served rows."""
    return summaries.landed_daily_series_by_direction(read_served(spark, data_dir))


def landed_group_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay and gap statistics per incident and direction over all served rows."""
    return summaries.landed_group_summary(read_served(spark, data_dir))


def landed_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole-table totals of the served rows."""
    return summaries.landed_totals(read_served(spark, data_dir))


def read_landed_time_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """The served rows of one dashboard week, [2024-03-01, 2024-03-08) UTC."""
    return summaries.read_time_range(read_served(spark, data_dir), DASHBOARD_WEEK_START, DASHBOARD_WEEK_END)


def served_row_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Damage in the serving table: empty rows, lost vehicles, NaNs, far times, repeats."""
    return summaries.served_row_health(read_served(spark, data_dir))


def worst_hours_top10(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten UTC hours with the most total delay in the served table."""
    return summaries.worst_hours(read_served(spark, data_dir), 10)


def landed_vs_source_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose multiplicity differs between the fact file and the serving table."""
    return fact_ops.landed_vs_source_diff(read_facts(spark, data_dir), read_served(spark, data_dir))


# -- fact file ---------------------------------------------------------------------

def hour_of_week_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean delay and incidents by weekday and hour of day."""
    return fact_ops.hour_of_week_profile(read_facts(spark, data_dir))


def map_cell_delay_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and delay per 0.01-degree map cell."""
    return fact_ops.map_cell_delay_summary(read_facts(spark, data_dir))


def weather_condition_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delay under snow, rain and dry hours."""
    return fact_ops.weather_condition_delay(read_facts(spark, data_dir))


def temperature_band_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incidents and mean delay per 5-degree temperature band."""
    return fact_ops.temperature_band_delay(read_facts(spark, data_dir))


def monthly_incident_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly incidents per stored label with the change from the previous month."""
    return fact_ops.monthly_incident_trend(read_facts(spark, data_dir))


def delay_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows more than three deviations above their label's mean delay."""
    return fact_ops.delay_anomaly_flags(read_facts(spark, data_dir))


def direction_code_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored direction codes and whether each is valid once normalized."""
    return fact_ops.direction_code_census(read_facts(spark, data_dir))


def invalid_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with a missing, 0/0 or out-of-range position, by kind."""
    return fact_ops.invalid_positions(read_facts(spark, data_dir))


def fact_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column profile of the fact file."""
    return fact_ops.fact_column_profile(read_facts(spark, data_dir))


def fact_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows occurring more than once, with their copies."""
    return fact_ops.fact_exact_duplicates(read_facts(spark, data_dir))


def weather_hour_consistency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hours whose rows disagree on the hourly weather."""
    return fact_ops.weather_hour_consistency(read_facts(spark, data_dir))


def incident_label_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Labels differing only in case, outer space or Unicode form."""
    return fact_ops.incident_label_variants(read_facts(spark, data_dir))


def delay_weather_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation between delay and each weather measure."""
    return fact_ops.delay_weather_correlation(read_facts(spark, data_dir))


def late_rows(facts: DataFrame, lag_us: int = 3_600_000_000, chunk_rows: int | None = None) -> DataFrame:
    """Rows more than ``lag_us`` behind the latest time already seen in file order.

    The running maximum is a chunked prefix scan over file positions, so no single
    task sees the whole file.
    """
    indexed = with_file_row_index(facts.select("timestamp"))
    kwargs = {"chunk_rows": chunk_rows} if chunk_rows else {}
    scanned = prefix_max_before(indexed, "row_index", "timestamp", "running_max", **kwargs)
    lag = ntz_micros("running_max") - ntz_micros("timestamp")
    late = scanned.where(F.col("timestamp").isNotNull() & (lag > F.lit(lag_us)))
    return late.select("row_index", "timestamp", "running_max",
                       (lag / F.lit(1_000_000)).cast("long").alias("lag_seconds"))


def fact_late_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows arriving more than an hour behind the latest time already seen."""
    return late_rows(read_facts(spark, data_dir))


# -- vehicles ----------------------------------------------------------------------

def vehicle_delay_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle: incidents, delay totals, first and last incident."""
    return vehicles.vehicle_delay_totals(read_facts(spark, data_dir))


def top_delayed_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten vehicles with the most total delay."""
    return vehicles.top_delayed_vehicles(read_facts(spark, data_dir))


def vehicle_incident_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle, statistics of the time between consecutive incidents."""
    return vehicles.vehicle_incident_intervals(read_facts(spark, data_dir))


def vehicle_rolling_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per vehicle and time, incidents and mean delay over the preceding seven days."""
    return vehicles.vehicle_rolling_delay(read_facts(spark, data_dir))


# -- statistics and models ---------------------------------------------------------

def approx_delay_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate delay percentiles per stored label."""
    return analytics.approx_delay_quantiles(read_facts(spark, data_dir))


def approx_distinct_vehicles_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate distinct vehicles per day."""
    return analytics.approx_distinct_vehicles_daily(read_facts(spark, data_dir))


def approx_heavy_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Vehicles with at least one percent of all incidents."""
    return analytics.approx_heavy_vehicles(read_facts(spark, data_dir))


def delay_median_by_incident(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact median delay per stored label."""
    return analytics.delay_median_by_incident(read_facts(spark, data_dir))


def delay_weather_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares fit of delay on the six weather measures."""
    return analytics.delay_weather_regression(read_facts(spark, data_dir))


def incident_hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Eight incident hotspots at a k-means fixed point."""
    return analytics.incident_hotspot_clusters(read_facts(spark, data_dir))


def severe_delay_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Held-out fact rows scored by a model of delay >= 30 minutes; the model is saved in a new workspace."""
    model_path = f"{new_workspace(spark, 'severe-delay-model')}/model"
    return analytics.severe_delay_classifier(read_facts(spark, data_dir), model_path=model_path)
