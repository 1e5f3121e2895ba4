"""Reports that SQL can state, checked against DuckDB on the small odd tables and on sf0.01."""

from __future__ import annotations

import pytest

from delayline.jobs import audits, reports
from delayline.operators import analytics, facts, ledger, summaries, topic_audit, vehicles
from tests.oracle import assert_matches_sql

CASES = [
    (reports.daily_delay_by_incident, summaries.DAILY_DELAY_BY_INCIDENT_SQL),
    (reports.dashboard_hourly_delay, summaries.DASHBOARD_HOURLY_DELAY_SQL),
    (reports.landed_daily_series_by_direction, summaries.LANDED_DAILY_SERIES_BY_DIRECTION_SQL),
    (reports.landed_group_summary, summaries.LANDED_GROUP_SUMMARY_SQL),
    (reports.landed_totals, summaries.LANDED_TOTALS_SQL),
    (reports.read_landed_time_range, summaries.READ_LANDED_TIME_RANGE_SQL),
    (reports.delay_incident_cube, summaries.DELAY_INCIDENT_CUBE_SQL),
    (reports.incident_rank_per_day, summaries.INCIDENT_RANK_PER_DAY_SQL),
    (reports.worst_hours_top10, summaries.WORST_HOURS_TOP10_SQL),
    (reports.served_row_health, summaries.SERVED_ROW_HEALTH_SQL),
    (reports.hour_of_week_profile, facts.HOUR_OF_WEEK_PROFILE_SQL),
    (reports.map_cell_delay_summary, facts.MAP_CELL_DELAY_SUMMARY_SQL),
    (reports.weather_condition_delay, facts.WEATHER_CONDITION_DELAY_SQL),
    (reports.temperature_band_delay, facts.TEMPERATURE_BAND_DELAY_SQL),
    (reports.monthly_incident_trend, facts.MONTHLY_INCIDENT_TREND_SQL),
    (reports.delay_anomaly_flags, facts.DELAY_ANOMALY_FLAGS_SQL),
    (reports.direction_code_census, facts.DIRECTION_CODE_CENSUS_SQL),
    (reports.invalid_positions, facts.INVALID_POSITIONS_SQL),
    (reports.fact_exact_duplicates, facts.FACT_EXACT_DUPLICATES_SQL),
    (reports.weather_hour_consistency, facts.WEATHER_HOUR_CONSISTENCY_SQL),
    (reports.landed_vs_source_diff, facts.LANDED_VS_SOURCE_DIFF_SQL),
    (reports.vehicle_delay_totals, vehicles.VEHICLE_DELAY_TOTALS_SQL),
    (reports.top_delayed_vehicles, vehicles.TOP_DELAYED_VEHICLES_SQL),
    (reports.vehicle_incident_intervals, vehicles.VEHICLE_INCIDENT_INTERVALS_SQL),
    (reports.vehicle_rolling_delay, vehicles.VEHICLE_ROLLING_DELAY_SQL),
    (reports.delay_median_by_incident, analytics.DELAY_MEDIAN_BY_INCIDENT_SQL),
    (audits.delivery_report, topic_audit.DELIVERY_REPORT_SQL),
    (audits.topic_offset_gaps, topic_audit.TOPIC_OFFSET_GAPS_SQL),
    (audits.republished_messages, topic_audit.REPUBLISHED_MESSAGES_SQL),
    (audits.consumer_lag_by_partition, topic_audit.CONSUMER_LAG_BY_PARTITION_SQL),
    (audits.ledger_replayed_batches, ledger.LEDGER_REPLAYED_BATCHES_SQL),
    (audits.ledger_resume_offsets, ledger.LEDGER_RESUME_OFFSETS_SQL),
    (audits.ingest_batch_throughput, ledger.INGEST_BATCH_THROUGHPUT_SQL),
    (audits.topic_hourly_publish_load, topic_audit.TOPIC_HOURLY_PUBLISH_LOAD_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_odd_tables(spark, odd_dir, job, sql):
    assert_matches_sql(job(spark, odd_dir), odd_dir, sql)


@pytest.mark.parametrize("job,sql", CASES[:12], ids=[c[0].__name__ for c in CASES[:12]])
def test_sf001(spark, sf_dir, job, sql):
    assert_matches_sql(job(spark, sf_dir), sf_dir, sql)


def test_results_do_not_depend_on_session_zone(spark, odd_dir):
    for zone in ["America/Toronto", "Asia/Tokyo"]:
        spark.conf.set("spark.sql.session.timeZone", zone)
        try:
            assert_matches_sql(reports.daily_delay_by_incident(spark, odd_dir), odd_dir,
                               summaries.DAILY_DELAY_BY_INCIDENT_SQL)
            assert_matches_sql(reports.read_landed_time_range(spark, odd_dir), odd_dir,
                               summaries.READ_LANDED_TIME_RANGE_SQL)
            assert_matches_sql(reports.weather_hour_consistency(spark, odd_dir), odd_dir,
                               facts.WEATHER_HOUR_CONSISTENCY_SQL)
        finally:
            spark.conf.set("spark.sql.session.timeZone", "UTC")


def test_chunked_vehicle_windows_match_sql(spark, odd_dir):
    from delayline.sources.tables import read_facts

    f = read_facts(spark, odd_dir)
    assert_matches_sql(vehicles.vehicle_incident_intervals(f, chunk_us=3_600_000_000), odd_dir,
                       vehicles.VEHICLE_INCIDENT_INTERVALS_SQL)
    for chunk in [3_600_000_000, 600_000_000, 86_400_000_000]:
        assert_matches_sql(vehicles.vehicle_rolling_delay(f, window_days=7, chunk_us=chunk), odd_dir,
                           vehicles.VEHICLE_ROLLING_DELAY_SQL)


def test_chunked_offset_gaps_match_sql(spark, odd_dir):
    from delayline.sources.tables import read_messages

    for chunk in [1_000_000, 7, 50]:
        assert_matches_sql(topic_audit.topic_offset_gaps(read_messages(spark, odd_dir), chunk_offsets=chunk),
                           odd_dir, topic_audit.TOPIC_OFFSET_GAPS_SQL)



def test_generic_time_series_and_group_summary(spark, odd_dir):
    from delayline.operators.summaries import DELAY_STATS, group_summary, time_series
    from delayline.sources.tables import read_served

    served = read_served(spark, odd_dir)
    totals = group_summary(served, [], DELAY_STATS).collect()[0]
    direct = summaries.landed_totals(served).collect()[0]
    assert [totals[c] for c in ["rows", *DELAY_STATS.values()]] == [direct[c] for c in ["rows", *DELAY_STATS.values()]]
    hourly = time_series(served, "timestamp", 3_600_000_000, {"mean": "mean_delay"}, by=["incident"],
                         bucket_name="hour").select("hour", "incident", "rows", "mean_delay")
    assert_matches_sql(hourly, odd_dir, summaries.DASHBOARD_HOURLY_DELAY_SQL)
