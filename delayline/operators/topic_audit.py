"""Audits of the topic as a message log: delivery, gaps, republished payloads, lag.

Messages are identified by (topic, partition, offset).  A topic partition can hold
a large share of the messages, so per-position work is done with joins on the full
position (uniformly hashed) and per-partition summaries, not with windows over a
partition's messages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from delayline.functions.repeats import repeat_candidates
from delayline.functions.timefn import utc_hour


def delivery_report(messages: DataFrame) -> DataFrame:
    """Messages and their offset and publish-time range per topic partition."""
    return (messages.groupBy("topic", "partition")
            .agg(F.count(F.lit(1)).alias("messages"), F.min("offset").alias("first_offset"),
                 F.max("offset").alias("last_offset"), F.min("timestamp").alias("first_publish"),
                 F.max("timestamp").alias("last_publish"))
            .select("topic", "partition", "messages", "first_offset", "last_offset",
                    (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing_offsets"),
                    "first_publish", "last_publish"))


DELIVERY_REPORT_SQL = """
SELECT topic, "partition", count(*) AS messages, min("offset") AS first_offset, max("offset") AS last_offset,
       max("offset") - min("offset") + 1 - count(*) AS missing_offsets,
       min("timestamp") AS first_publish, max("timestamp") AS last_publish
FROM feed_messages GROUP BY topic, "partition"
"""


def topic_offset_gaps(messages: DataFrame, chunk_offsets: int = 1_000_000) -> DataFrame:
    """Every maximal run of missing offsets between a partition's first and last offset.

    A gap ends at a present offset whose predecessor among present offsets is more
    than one below it.  Predecessors come from a window over chunks of
    ``chunk_offsets`` consecutive offsets of one topic partition; the first offset
    of a chunk takes the previous non-empty chunk's largest offset, found by a window
    over one summary row per chunk.  No task holds more than one chunk, however large
    a partition is.
    """
    key = ["topic", "partition"]
    pos = (messages.select(*key, "offset").distinct()
           .withColumn("chunk", F.floor(F.col("offset") / F.lit(chunk_offsets)).cast("long")))
    w_in = Window.partitionBy(*key, "chunk").orderBy("offset")
    local = pos.withColumn("prev", F.lag("offset").over(w_in))
    chunks = pos.groupBy(*key, "chunk").agg(F.max("offset").alias("last"))
    w_chunks = Window.partitionBy(*key).orderBy("chunk")
    carry = chunks.select(*key, "chunk", F.lag("last").over(w_chunks).alias("carry"))
    prev = F.coalesce(F.col("prev"), F.col("carry"))
    return (local.join(carry, [*key, "chunk"])
            .where(prev.isNotNull() & (F.col("offset") - prev > 1))
            .select(*key, (prev + 1).alias("gap_start"), F.col("offset").alias("gap_end"),
                    (F.col("offset") - prev - 1).alias("missing")))


TOPIC_OFFSET_GAPS_SQL = """
SELECT topic, "partition", "offset" + 1 AS gap_start, nxt AS gap_end, nxt - "offset" - 1 AS missing
FROM (SELECT topic, "partition", "offset",
             lead("offset") OVER (PARTITION BY topic, "partition" ORDER BY "offset") AS nxt
      FROM (SELECT DISTINCT topic, "partition", "offset" FROM feed_messages))
WHERE nxt > "offset" + 1
"""


def republished_messages(messages: DataFrame) -> DataFrame:
    """Payloads published more than once, byte for byte, anywhere in a topic (keys ignored).

    Payloads are counted by fingerprint first; only messages whose fingerprint
    repeats are grouped on their exact bytes, so unique payloads never shuffle.
    """
    v = F.col("value")
    present = messages.where(v.isNotNull() & (F.octet_length(v) > 0)).select(
        "topic", "value", "partition", "offset", "timestamp")
    candidates = repeat_candidates(present, ["topic", "value"])
    return (candidates.groupBy("topic", "value")
            .agg(F.min(F.struct("partition", "offset")).alias("first"), F.count(F.lit(1)).alias("copies"),
                 F.min("timestamp").alias("first_publish"), F.max("timestamp").alias("last_publish"))
            .where(F.col("copies") > 1)
            .select("topic", F.col("first.partition").alias("first_partition"),
                    F.col("first.offset").alias("first_offset"), "copies", "first_publish", "last_publish"))


REPUBLISHED_MESSAGES_SQL = """
SELECT topic, min_by("partition", ("partition", "offset")) AS first_partition,
       min_by("offset", ("partition", "offset")) AS first_offset, count(*) AS copies,
       min("timestamp") AS first_publish, max("timestamp") AS last_publish
FROM feed_messages WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY topic, value HAVING count(*) > 1
"""


def replay_topic_range(messages: DataFrame, start: int | None = None, end: int | None = None,
                       bounds: dict[int, tuple[int | None, int | None]] | None = None) -> DataFrame:
    """Raw messages with ``start <= offset < end`` per partition, key and value as UTF-8 text.

    ``bounds`` maps a partition to its own (start, end); other partitions use the
    defaults; ``None`` means unbounded.  Offset predicates reach the scan as
    pushed filters (and become per-partition offsets against a Kafka source).
    """
    def cond(lo, hi):
        c = F.lit(True)
        if lo is not None:
            c = c & (F.col("offset") >= F.lit(lo))
        if hi is not None:
            c = c & (F.col("offset") < F.lit(hi))
        return c

    keep = cond(start, end)
    if bounds:
        listed = F.col("partition").isin(list(bounds))
        keep = ~listed & keep
        for p, (lo, hi) in bounds.items():
            keep = keep | ((F.col("partition") == F.lit(p)) & cond(lo, hi))
    return messages.where(keep).select(
        "topic", "partition", "offset", F.col("timestamp").alias("publish_time"),
        F.make_valid_utf8(F.col("key").cast("string")).alias("key"),
        F.make_valid_utf8(F.col("value").cast("string")).alias("value"))


def consumer_lag_by_partition(messages: DataFrame, ledger: DataFrame) -> DataFrame:
    """Per topic partition: end offset, committed offset, messages pending and the oldest one."""
    committed = (ledger.where(F.col("committed_at").isNotNull())
                 .groupBy("topic", "partition").agg(F.max("end_offset").alias("committed_offset")))
    # One row per topic partition, so broadcasting it is bounded; a hot partition never shuffles.
    m = messages.select("topic", "partition", "offset", "timestamp").join(
        F.broadcast(committed), ["topic", "partition"], "left")
    pending = F.col("committed_offset").isNull() | (F.col("offset") >= F.col("committed_offset"))
    return m.groupBy("topic", "partition").agg(
        (F.max("offset") + 1).alias("end_offset"),
        F.max("committed_offset").alias("committed_offset"),
        F.count_if(pending).alias("lag_messages"),
        F.min(F.when(pending, F.col("timestamp"))).alias("oldest_pending"),
    )


CONSUMER_LAG_BY_PARTITION_SQL = """
WITH c AS (
  SELECT topic, "partition", max(end_offset) AS committed_offset
  FROM batch_ledger WHERE committed_at IS NOT NULL GROUP BY ALL
)
SELECT m.topic, m."partition", max(m."offset") + 1 AS end_offset, max(c.committed_offset) AS committed_offset,
       count(*) FILTER (WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset) AS lag_messages,
       min(m."timestamp") FILTER (WHERE c.committed_offset IS NULL OR m."offset" >= c.committed_offset)
         AS oldest_pending
FROM feed_messages m LEFT JOIN c ON m.topic = c.topic AND m."partition" = c."partition"
GROUP BY m.topic, m."partition"
"""


def topic_hourly_publish_load(messages: DataFrame) -> DataFrame:
    """Per topic partition and UTC publish hour: messages, payload bytes and the partition's share.

    Shows how evenly publishing spreads over partitions.  Both aggregates are
    map-side combined; the per-hour totals are a small table joined back.
    """
    hourly = (messages.groupBy("topic", "partition", utc_hour("timestamp").alias("hour"))
              .agg(F.count(F.lit(1)).alias("messages"),
                   F.coalesce(F.sum(F.octet_length("value")), F.lit(0)).cast("long").alias("bytes")))
    totals = hourly.groupBy("topic", "hour").agg(F.sum("messages").alias("hour_messages"))
    return (hourly.join(totals, ["topic", "hour"])
            .select("topic", "partition", "hour", "messages", "bytes",
                    (F.col("messages") / F.col("hour_messages")).alias("share")))


TOPIC_HOURLY_PUBLISH_LOAD_SQL = """
WITH h AS (
  SELECT topic, "partition", make_timestamp(epoch_us("timestamp") // 3600000000 * 3600000000) AS hour,
         count(*) AS messages, CAST(coalesce(sum(octet_length(value)), 0) AS BIGINT) AS bytes
  FROM feed_messages GROUP BY ALL
)
SELECT topic, "partition", hour, messages, bytes,
       messages / sum(messages) OVER (PARTITION BY topic, hour) AS share
FROM h
"""

