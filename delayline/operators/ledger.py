"""The sink's micro-batch ledger: replayed batches and resume offsets.

One ledger row per attempt, batch and topic partition; a failed attempt has no
``committed_at``.  Both reports aggregate the ledger in two levels (per batch and
partition, then per batch or per partition), so they scale with the number of
batches, not with the data they carried.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def ledger_replayed_batches(ledger: DataFrame) -> DataFrame:
    """Micro-batches attempted more than once or never committed."""
    committed = F.col("committed_at").isNotNull()
    per_part = ledger.groupBy("query_id", "batch_id", "partition").agg(
        F.count(F.lit(1)).alias("attempts"), F.max(committed.cast("int")).alias("c"),
        F.sum(F.when(committed, F.col("row_count"))).alias("rc"),
        F.min("written_at").alias("fw"), F.max("written_at").alias("lw"))
    per_batch = per_part.groupBy("query_id", "batch_id").agg(
        F.max("attempts").alias("attempts"), (F.max("c") == 1).alias("committed"),
        F.count("partition").alias("partitions"),
        F.coalesce(F.sum("rc"), F.lit(0)).cast("long").alias("rows_committed"),
        F.min("fw").alias("first_written"), F.max("lw").alias("last_written"))
    return per_batch.where((F.col("attempts") > 1) | ~F.col("committed"))


LEDGER_REPLAYED_BATCHES_SQL = """
WITH p AS (
  SELECT query_id, batch_id, "partition", count(*) AS attempts
  FROM batch_ledger GROUP BY ALL
), b AS (
  SELECT query_id, batch_id, bool_or(committed_at IS NOT NULL) AS committed,
         count(DISTINCT "partition") AS partitions,
         CAST(coalesce(sum(row_count) FILTER (WHERE committed_at IS NOT NULL), 0) AS BIGINT) AS rows_committed,
         min(written_at) AS first_written, max(written_at) AS last_written
  FROM batch_ledger GROUP BY ALL
)
SELECT b.query_id, b.batch_id, (SELECT max(attempts) FROM p WHERE p.query_id = b.query_id AND p.batch_id = b.batch_id)
         AS attempts,
       b.committed, b.partitions, b.rows_committed, b.first_written, b.last_written
FROM b
WHERE NOT b.committed
   OR (SELECT max(attempts) FROM p WHERE p.query_id = b.query_id AND p.batch_id = b.batch_id) > 1
"""


def ledger_resume_offsets(ledger: DataFrame) -> DataFrame:
    """Per (query, topic, partition): where a restarted ingest must continue."""
    committed = F.col("committed_at").isNotNull()
    per_batch = ledger.groupBy("query_id", "topic", "partition", "batch_id").agg(
        F.max(committed.cast("int")).alias("c"),
        F.max(F.when(committed, F.col("end_offset"))).alias("committed_end"),
        F.min("start_offset").alias("first_start"))
    key = ["query_id", "topic", "partition"]
    summary = per_batch.groupBy(*key).agg(
        F.coalesce(F.max("committed_end"), F.min("first_start")).alias("resume_offset"),
        F.max(F.when(F.col("c") == 1, F.col("batch_id"))).alias("last_committed_batch"))
    counted = per_batch.join(summary, key).groupBy(*key).agg(
        F.count_if(F.col("last_committed_batch").isNull()
                   | (F.col("batch_id") > F.col("last_committed_batch"))).alias("pending_batches"))
    return summary.join(counted, key).select(*key, "resume_offset", "last_committed_batch", "pending_batches")


LEDGER_RESUME_OFFSETS_SQL = """
WITH s AS (
  SELECT query_id, topic, "partition",
         coalesce(max(end_offset) FILTER (WHERE committed_at IS NOT NULL), min(start_offset)) AS resume_offset,
         max(batch_id) FILTER (WHERE committed_at IS NOT NULL) AS last_committed_batch
  FROM batch_ledger GROUP BY ALL
)
SELECT s.query_id, s.topic, s."partition", s.resume_offset, s.last_committed_batch,
       (SELECT count(DISTINCT l.batch_id) FROM batch_ledger l
        WHERE l.query_id = s.query_id AND l.topic = s.topic AND l."partition" = s."partition"
          AND (s.last_committed_batch IS NULL OR l.batch_id > s.last_committed_batch)) AS pending_batches
FROM s
"""


def committed_resume_offsets(ledger: DataFrame) -> DataFrame:
    """Per (topic, partition), the largest committed end offset over all queries."""
    return (ledger.where(F.col("committed_at").isNotNull())
            .groupBy("topic", "partition").agg(F.max("end_offset").alias("resume_offset")))


def ingest_batch_throughput(ledger: DataFrame) -> DataFrame:
    """Per committed micro-batch: partitions, rows, time from first write to last commit, rows per second.

    Only committed attempts count; a batch's duration runs from its earliest
    committed write to its latest commit.
    """
    committed = ledger.where(F.col("committed_at").isNotNull())
    per = committed.groupBy("query_id", "batch_id").agg(
        F.countDistinct("partition").alias("partitions"),
        F.sum("row_count").cast("long").alias("rows"),
        F.min("written_at").alias("started"),
        F.max("committed_at").alias("committed"))
    seconds = (F.unix_micros("committed") - F.unix_micros("started")).cast("double") / 1e6
    return per.select("query_id", "batch_id", "partitions", "rows", "started", "committed",
                      seconds.alias("seconds"),
                      F.when(seconds > 0, F.col("rows") / seconds).alias("rows_per_second"))


INGEST_BATCH_THROUGHPUT_SQL = """
SELECT query_id, batch_id, count(DISTINCT "partition") AS partitions, CAST(sum(row_count) AS BIGINT) AS rows,
       min(written_at) AS started, max(committed_at) AS committed,
       (epoch_us(max(committed_at)) - epoch_us(min(written_at))) / 1e6 AS seconds,
       CASE WHEN epoch_us(max(committed_at)) > epoch_us(min(written_at))
            THEN sum(row_count) / ((epoch_us(max(committed_at)) - epoch_us(min(written_at))) / 1e6) END
         AS rows_per_second
FROM batch_ledger WHERE committed_at IS NOT NULL
GROUP BY query_id, batch_id
"""

