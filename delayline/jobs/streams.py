"""Streaming reports over the topic.  Each runs a Structured Streaming query with
its state in a checkpoint, drains what is available and returns the final state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.codec import decode_messages
from delayline.jobs.flows import message_log_topic
from delayline.plans.ingest import run_to_completion
from delayline.session import new_workspace
from delayline.sources.tables import folder_exists
from delayline.streaming import aggregates as agg


def drain_to_table(spark: SparkSession, name: str, aggregate: DataFrame, mode: str = "complete") -> DataFrame:
    """Run a streaming aggregate until the topic is drained; return its final state."""
    ws = new_workspace(spark, name)
    query = agg.write_state(aggregate, f"{ws}/state", f"{ws}/checkpoint", mode=mode)
    run_to_completion(query)
    if mode == "complete":
        state = agg.read_state(spark, f"{ws}/state")
        return state if state is not None else spark.createDataFrame([], aggregate.schema)
    if not folder_exists(spark, f"{ws}/state"):
        return spark.createDataFrame([], aggregate.schema)
    return spark.read.parquet(f"{ws}/state").drop("batch")


def _mean(sum_col: str, n_col: str):
    return F.when(F.col(n_col) > 0, F.col(sum_col) / F.col(n_col))


def stream_hourly_incident_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly messages and mean delay per parsed incident label."""
    parsed = agg.parsed_stream(spark, message_log_topic(data_dir))
    out = drain_to_table(spark, "hourly-incidents", agg.hourly_incident_counts(parsed))
    return out.select("hour", "incident", "messages", _mean("delay_sum", "delay_n").alias("mean_delay"))


def stream_running_incident_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming running totals of messages and delay per parsed incident label."""
    parsed = agg.parsed_stream(spark, message_log_topic(data_dir))
    return drain_to_table(spark, "running-totals", agg.running_incident_totals(parsed)).select(
        "incident", "messages", "total_delay")


def stream_publish_lateness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming distribution of publish time minus incident time."""
    # The envelope's publish time shares its name with the fact time; rename before decoding.
    stream = message_log_topic(data_dir).stream(spark).withColumnRenamed("timestamp", "publish_time")
    parsed = decode_messages(stream, keep=["publish_time"])
    return drain_to_table(spark, "lateness", agg.publish_lateness(parsed)).select("bucket", "messages")


def stream_sliding_delay_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming one-hour windows sliding every 15 minutes: messages and mean delay."""
    parsed = agg.parsed_stream(spark, message_log_topic(data_dir))
    out = drain_to_table(spark, "sliding", agg.sliding_delay_mean(parsed))
    return out.select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                      "messages", _mean("delay_sum", "delay_n").alias("mean_delay"))


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming per-vehicle incident sessions (messages less than 30 minutes apart)."""
    parsed = agg.parsed_stream(spark, message_log_topic(data_dir))
    out = drain_to_table(spark, "sessions", agg.vehicle_sessions(parsed))
    return out.select("vehicle", F.col("s.start").alias("session_start"), F.col("s.end").alias("session_end"),
                      "messages", "total_delay")


def stream_hourly_counts_watermarked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaming hourly counts closed behind a two-hour watermark; each hour emitted once.

    Messages more than two hours behind the latest event time seen are dropped, and
    hours still open when the topic is drained are not emitted yet.  Messages dated more
    than a day after they were published are left out of the counts.
    """
    stream = message_log_topic(data_dir).stream(spark, max_files_per_trigger=1).withColumnRenamed("timestamp", "publish_time")
    parsed = decode_messages(stream, keep=["publish_time"])
    out = drain_to_table(spark, "watermarked", agg.hourly_counts_watermarked(parsed), mode="append")
    return out.select(F.col("w.start").alias("hour"), "messages",
                      _mean("delay_sum", "delay_n").alias("mean_delay"))

