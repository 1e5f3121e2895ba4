"""Publish: fact table to topic, one keyless UTF-8 JSON message per row.

One lazy plan from the scan to the topic write: convert time to epoch seconds,
encode each row as JSON keeping NULL fields, append to the topic.  The write job
returns only after every task's sends are acknowledged and fails on a broker error.
Oversized payloads can be routed to a rejects table instead of the topic.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayline.functions.codec import encode_value, parse_record, payload_column, payload_text
from delayline.functions.measures import value_or_null
from delayline.functions.timefn import instant_seconds, ntz_to_instant_seconds
from delayline.operators.topic_audit import delivery_report
from delayline.schema import DOUBLE_COLUMNS, FACT_COLUMNS, FACT_FIELDS
from delayline.sources.serving import ParquetTable
from delayline.sources.topic import FileTopic, KafkaTopic

REJECT_REASON = "payload larger than max_bytes"
COPIES_AT_ONCE = 100_000


def encode_fact_payloads(facts: DataFrame) -> DataFrame:
    """The 14 fact columns unchanged plus ``payload``, the JSON text the topic carries."""
    dtype = facts.schema["timestamp"].dataType
    return facts.select(*FACT_COLUMNS, payload_column(FACT_COLUMNS, "timestamp", dtype).alias("payload"))


def to_messages(facts: DataFrame) -> DataFrame:
    """Keyless messages: ``key`` NULL, ``value`` the UTF-8 bytes of the payload."""
    dtype = facts.schema["timestamp"].dataType
    return facts.select(F.lit(None).cast("binary").alias("key"),
                        encode_value(payload_column(FACT_COLUMNS, "timestamp", dtype)).alias("value"))


def split_undeliverable(facts: DataFrame, max_bytes: int) -> DataFrame:
    """Each fact row with its payload, size and route: 'topic', or 'rejected' above ``max_bytes``."""
    encoded = encode_fact_payloads(facts)
    size = F.octet_length("payload").cast("int")
    too_big = size > F.lit(max_bytes)
    return encoded.select(*FACT_COLUMNS, "payload", size.alias("payload_bytes"),
                          F.when(too_big, "rejected").otherwise("topic").alias("route"),
                          F.when(too_big, F.lit(REJECT_REASON)).alias("reason"))


def publish_topic(facts: DataFrame, topic: FileTopic | KafkaTopic, workspace: str,
                  stable_input: bool = False) -> DataFrame | None:
    """Append every fact row to ``topic``; for a file topic, returns the published envelope rows."""
    messages = to_messages(facts)
    if isinstance(topic, KafkaTopic):
        topic.append(messages)
        return None
    return topic.append(messages, staging_dir=workspace, stable_input=stable_input)


def publish_with_report(facts: DataFrame, topic: FileTopic | KafkaTopic, workspace: str,
                        stable_input: bool = False) -> DataFrame:
    """Publish, then write a delivery report to ``<workspace>/delivery_report``; returns the published messages.

    For a file topic the report has one row per partition (messages, offset range
    and bytes of this append).  A Kafka writer does not return offsets, so there it has one
    row, and the messages are first written to ``workspace``: what is counted are the very
    rows that were sent, also where a task was retried or the facts have changed since.
    Offsets can be confirmed later with ``replay_topic`` and ``delivery_report``.
    """
    size = F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes")
    if isinstance(topic, FileTopic):
        published = publish_topic(facts, topic, workspace, stable_input)
        report = delivery_report(published).join(published.groupBy("topic", "partition").agg(size), ["topic", "partition"])
    else:
        staged = f"{workspace.rstrip('/')}/messages-{uuid.uuid4().hex[:12]}"
        to_messages(facts).write.parquet(staged)
        published = facts.sparkSession.read.parquet(staged)
        topic.append(published)
        report = published.agg(F.count(F.lit(1)).alias("messages"), size).select(F.lit(topic.name).alias("topic"), "messages", "bytes")
    report.write.mode("overwrite").parquet(f"{workspace}/delivery_report")
    return published


def publish_routed(facts: DataFrame, max_bytes: int, topic: FileTopic | KafkaTopic, rejects: ParquetTable,
                   workspace: str) -> DataFrame:
    """Route rows by payload size: publish the deliverable ones, write rejects with their reason.

    Rows are encoded once into a routed table in ``workspace``; the topic, the
    rejects table and the returned DataFrame all read that table.
    """
    spark = facts.sparkSession
    path = f"{workspace.rstrip('/')}/routed"
    split_undeliverable(facts, max_bytes).write.mode("overwrite").parquet(path)
    routed = spark.read.parquet(path)
    deliverable = routed.where(F.col("route") == "topic")
    messages = deliverable.select(F.lit(None).cast("binary").alias("key"), encode_value("payload").alias("value"))
    if isinstance(topic, KafkaTopic):
        topic.append(messages)
    else:
        topic.append(messages, staging_dir=workspace, stable_input=True)
    rejects.append(routed.where(F.col("route") == "rejected"))
    return routed


def missing_facts(facts: DataFrame, messages: DataFrame) -> DataFrame:
    """Fact rows that ``messages`` don't hold yet, each as often as it is missing.

    Both sides are counted by all 14 fields in one aggregate: times in whole seconds, NaN like NULL, and
    vehicles also where they were sent as floats.  Messages that aren't one JSON object match nothing.
    """
    schema = T.StructType([T.StructField(n, T.DoubleType() if n == "vehicle" else t) for n, t in FACT_FIELDS])
    record = parse_record(payload_text(F.col("value")), schema)
    sent = messages.select(F.inline(F.array_compact(F.array(record))))
    vehicle = F.col("vehicle")
    whole = F.when((vehicle == F.floor(vehicle)) & vehicle.between(-2**31, 2**31 - 1), vehicle.cast("int"))
    sent = sent.withColumn("vehicle", whole).withColumn("timestamp", F.timestamp_seconds(instant_seconds("timestamp")))
    facts = facts.withColumn("timestamp", ntz_to_instant_seconds("timestamp"))

    def counted(rows: DataFrame, n: int) -> DataFrame:
        return rows.select(*(value_or_null(c).alias(c) if c in DOUBLE_COLUMNS else F.col(c) for c in FACT_COLUMNS), F.lit(n).alias("n"))

    missing = counted(facts, 1).unionByName(counted(sent, -1)).groupBy(*FACT_COLUMNS).agg(F.sum("n").alias("n")).where("n > 0")
    # Copies are made in blocks, so that no row ever holds an array as long as a large group.
    blocks = missing.select("*", F.explode(F.expr(f"sequence(0L, (n - 1) div {COPIES_AT_ONCE})")).alias("block"))
    return blocks.select(*FACT_COLUMNS, F.explode(F.expr(
        f"sequence(1L, least({COPIES_AT_ONCE}L, n - block * {COPIES_AT_ONCE}))")).alias("copy")).drop("copy")
