"""Audits of the topic, the sink's ledger and the publisher's log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.codec import (
    bind,
    decode_messages,
    payload_text,
    read_record,
)
from delayline.functions.timefn import utc_hour
from delayline.operators import ledger as ledger_ops, producer_log, topic_audit
from delayline.operators.payload_keys import key_census
from delayline.schema import FACT_COLUMNS, POSITION_COLUMNS
from delayline.sources.tables import read_ledger, read_messages, read_producer_log, read_served

REPLAY_START, REPLAY_END = 100, 200  # default per-partition bounds for a delivery spot check


def delivery_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages and offset range per topic partition."""
    return topic_audit.delivery_report(read_messages(spark, data_dir))


def topic_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of missing offsets inside each topic partition."""
    return topic_audit.topic_offset_gaps(read_messages(spark, data_dir))


def republished_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Payloads published more than once, byte for byte."""
    return topic_audit.republished_messages(read_messages(spark, data_dir))


def replay_topic_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw messages with offsets in [100, 200) of every partition."""
    return topic_audit.replay_topic_range(read_messages(spark, data_dir), REPLAY_START, REPLAY_END)


def consumer_lag_by_partition(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far the ingest's committed offsets trail the end of each partition."""
    return topic_audit.consumer_lag_by_partition(read_messages(spark, data_dir), read_ledger(spark, data_dir))


def ledger_replayed_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Micro-batches attempted more than once or never committed."""
    return ledger_ops.ledger_replayed_batches(read_ledger(spark, data_dir))


def ledger_resume_offsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per query and partition, where a restarted ingest continues."""
    return ledger_ops.ledger_resume_offsets(read_ledger(spark, data_dir))


def parse_producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publisher log lines split into level, logger, message and delivered position."""
    return producer_log.parse_producer_log(read_producer_log(spark, data_dir))


def send_error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed sends in the publisher log by error name."""
    return producer_log.send_error_summary(read_producer_log(spark, data_dir))


def delivery_log_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logged deliveries against the topic, per partition."""
    return producer_log.delivery_log_reconcile(read_producer_log(spark, data_dir), read_messages(spark, data_dir))


def parse_topic_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every message decoded into typed fact columns, with its position."""
    return decode_messages(read_messages(spark, data_dir), keep=POSITION_COLUMNS)


def payload_field_mismatches(messages: DataFrame) -> DataFrame:
    """Per fact field, the messages whose value has a JSON type the schema rejects."""
    flags = bind(read_record(payload_text(F.col("value")))["rejected"], lambda names: F.struct(*[
        F.array_contains(names, n).cast("int").alias(n) for n in FACT_COLUMNS]))
    wide = messages.select(flags.alias("f")).agg(*[F.sum(f"f.{n}").alias(n) for n in FACT_COLUMNS])
    stack_args = ", ".join(f"'{n}', CAST(coalesce(`{n}`, 0) AS BIGINT)" for n in FACT_COLUMNS)
    return wide.select(F.expr(f"stack({len(FACT_COLUMNS)}, {stack_args}) AS (field, mismatches)"))


def payload_field_mismatches_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per fact field, messages whose value type the schema rejects."""
    return payload_field_mismatches(read_messages(spark, data_dir))


def payload_key_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many messages carry each top-level JSON key, flagging keys outside the schema."""
    return key_census(read_messages(spark, data_dir))


def topic_vs_landed_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per incident hour, messages in the topic against rows in the serving table."""
    parsed = decode_messages(read_messages(spark, data_dir)).select("timestamp")
    topic_hours = (parsed.where(F.col("timestamp").isNotNull())
                   .groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("messages")))
    served = read_served(spark, data_dir)
    served_hours = (served.where(F.col("timestamp").isNotNull())
                    .groupBy(utc_hour("timestamp").alias("hour")).agg(F.count(F.lit(1)).alias("landed")))
    both = topic_hours.join(served_hours, "hour", "full_outer")
    m, landed = F.coalesce("messages", F.lit(0)), F.coalesce("landed", F.lit(0))
    return both.select("hour", m.alias("messages"), landed.alias("landed"), (m - landed).alias("difference"))


def ingest_batch_throughput(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, duration and rows per second of each committed ingest micro-batch."""
    return ledger_ops.ingest_batch_throughput(read_ledger(spark, data_dir))


def topic_hourly_publish_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Messages, bytes and share per topic partition and publish hour."""
    return topic_audit.topic_hourly_publish_load(read_messages(spark, data_dir))

