"""Publish and ingest jobs.  Each run writes into a fresh workspace folder under the
session's checkpoint directory: the topic it publishes to, the serving table it
lands rows in, the stream checkpoint and any ledger, rejects or quarantine table.
The returned DataFrame reads the written table back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from delayline.functions.codec import decode_messages, payload_text, to_epoch_seconds
from delayline.operators import codec_checks, curation
from delayline.plans import ingest, publish
from delayline.schema import FACT_FILE_SCHEMA, FACT_SCHEMA, POSITION_COLUMNS
from delayline.session import new_workspace
from delayline.sources.serving import ParquetTable
from delayline.sources.tables import read_facts, read_ledger, read_messages
from delayline.sources.topic import FileTopic

TOPIC_NAME = "ingestion_data"
MAX_PAYLOAD_BYTES = 16384


def message_log_topic(data_dir: str) -> FileTopic:
    """The topic kept as the ``feed_messages`` message log of a data folder."""
    return FileTopic(path=data_dir.rstrip("/"), name=TOPIC_NAME, files="feed_messages.parquet")


def fact_epoch_seconds(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact rows with time replaced by integer epoch seconds, as the publisher sends it."""
    return to_epoch_seconds(read_facts(spark, data_dir), "timestamp")


def encode_fact_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each fact row with the JSON text the topic carries."""
    return publish.encode_fact_payloads(read_facts(spark, data_dir))


def round_trip_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fact rows that do not come back unchanged after encoding and decoding."""
    return codec_checks.round_trip_mismatches(read_facts(spark, data_dir))


def publish_facts_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish every fact row to a new topic and report delivery; returns the published messages."""
    ws = new_workspace(spark, "publish")
    topic = FileTopic(f"{ws}/topic", TOPIC_NAME)
    # Staged: the JSON encoding runs once, and counting, writing and reporting read the copy.
    publish.publish_with_report(read_facts(spark, data_dir), topic, ws)
    return topic.read(spark).select("topic", "partition", "offset", "key",
                                    payload_text(F.col("value")).alias("payload"))


def reject_oversized_payloads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split fact rows into published ones and rejects above 16 KiB, writing both."""
    ws = new_workspace(spark, "reject")
    topic = FileTopic(f"{ws}/topic", TOPIC_NAME)
    rejects = ParquetTable(f"{ws}/rejects")
    return publish.publish_routed(read_facts(spark, data_dir), MAX_PAYLOAD_BYTES, topic, rejects, ws)


def ingest_topic_to_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ingest job: stream the topic from the earliest offset into an empty serving table."""
    ws = new_workspace(spark, "ingest")
    table = ParquetTable(f"{ws}/served")
    query = ingest.ingest_topic(spark, message_log_topic(data_dir), table, f"{ws}/checkpoint")
    ingest.run_to_completion(query)
    return table.read(spark, FACT_SCHEMA)


def ingest_exactly_once(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the whole topic so that each message lands exactly once, with its position."""
    ws = new_workspace(spark, "exactly-once")
    table, ledger = ParquetTable(f"{ws}/served"), ParquetTable(f"{ws}/ledger")
    query = ingest.ingest_exactly_once(spark, message_log_topic(data_dir), table, ledger, f"{ws}/checkpoint")
    ingest.run_to_completion(query)
    return table.read(spark, ingest.POSITIONED_SCHEMA)


def ingest_restart_from_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restart the stopped ingest after each partition's last committed batch."""
    ws = new_workspace(spark, "restart")
    table, ledger = ParquetTable(f"{ws}/served"), ParquetTable(f"{ws}/ledger")
    query = ingest.ingest_from_ledger(spark, message_log_topic(data_dir), read_ledger(spark, data_dir),
                                      table, ledger, f"{ws}/checkpoint")
    ingest.run_to_completion(query)
    return table.read(spark, ingest.POSITIONED_SCHEMA)


def quarantine_bad_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the topic, routing undecodable messages to a quarantine table; returns the quarantine."""
    ws = new_workspace(spark, "quarantine")
    table, quarantine = ParquetTable(f"{ws}/served"), ParquetTable(f"{ws}/quarantine")
    query = ingest.ingest_with_quarantine(spark, message_log_topic(data_dir), table, quarantine,
                                          f"{ws}/checkpoint")
    ingest.run_to_completion(query)
    return quarantine.read(spark, ingest.QUARANTINE_SCHEMA)


def publish_and_ingest(spark: SparkSession, facts: DataFrame, stable_input: bool = False) -> DataFrame:
    """Fact rows to a new topic, then streamed into a new serving table; returns the landed rows.

    ``stable_input`` states that ``facts`` recomputes to the same rows per task (a
    Parquet scan), which lets the publisher skip its staging copy.
    """
    ws = new_workspace(spark, "end-to-end")
    topic = FileTopic(f"{ws}/topic", TOPIC_NAME)
    publish.publish_with_report(facts, topic, ws, stable_input=stable_input)
    table = ParquetTable(f"{ws}/served")
    query = ingest.ingest_topic(spark, topic, table, f"{ws}/checkpoint")
    ingest.run_to_completion(query)
    return table.read(spark, FACT_SCHEMA)


def publish_and_ingest_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run fact file to topic to typed stream to serving table and return the landed rows."""
    return publish_and_ingest(spark, read_facts(spark, data_dir))


def publish_missing_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rerun the publisher safely: send only the facts that the topic doesn't hold yet; returns the new messages."""
    ws, log = new_workspace(spark, "publish-missing"), message_log_topic(data_dir)
    last = log.end_offsets(spark).agg(F.max("partition")).first()[0]
    topic = FileTopic(f"{ws}/topic", TOPIC_NAME, partitions=(last or 0) + 1)
    missing = publish.missing_facts(read_facts(spark, data_dir), log.read(spark))
    topic.append(publish.to_messages(missing), staging_dir=ws, after=log)
    return decode_messages(topic.read(spark), keep=POSITION_COLUMNS)


def recover_lost_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land messages whose fields the typed parse lost, after repair, in a table of their own."""
    table = ParquetTable(f"{new_workspace(spark, 'recover')}/recovered")
    table.append(curation.recovered_messages(read_messages(spark, data_dir)))
    return table.read(spark, ingest.POSITIONED_SCHEMA)


def curate_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned fact table that dashboards and models read."""
    table = ParquetTable(f"{new_workspace(spark, 'curate')}/facts")
    table.append(curation.curated_facts(read_facts(spark, data_dir)))
    return table.read(spark, FACT_FILE_SCHEMA)
