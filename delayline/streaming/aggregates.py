"""Structured Streaming aggregations over the topic.

Each report is a streaming ``groupBy`` whose state lives in the query's checkpoint,
so a restart continues the counts instead of starting over.  Results are written by
``foreachBatch``: complete-mode reports replace a result table with the current
state each trigger; the watermarked report appends each closed hour once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from delayline.functions.codec import decode_messages
from delayline.functions.measures import value_or_null
from delayline.functions.timefn import utc_hour
from delayline.sources.topic import FileTopic, KafkaTopic


def parsed_stream(spark: SparkSession, topic: FileTopic | KafkaTopic, max_per_trigger: int | None = None,
                  keep: list[str] | None = None) -> DataFrame:
    """The topic as a stream of parsed fact rows (plus ``keep`` envelope columns)."""
    if isinstance(topic, KafkaTopic):
        raw = topic.stream(spark, max_offsets_per_trigger=max_per_trigger)
    else:
        raw = topic.stream(spark, max_files_per_trigger=max_per_trigger)
    return decode_messages(raw, keep=keep)


def hourly_incident_counts(parsed: DataFrame) -> DataFrame:
    """Messages and delay sums per (UTC hour, parsed incident); no message dropped for lateness."""
    return (parsed.where(F.col("timestamp").isNotNull())
            .groupBy(utc_hour("timestamp").alias("hour"), "incident")
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(value_or_null("delay")).alias("delay_sum"),
                 F.count(value_or_null("delay")).alias("delay_n")))


def running_incident_totals(parsed: DataFrame) -> DataFrame:
    """Running messages and total delay per parsed incident (unparsed messages are the NULL group)."""
    return parsed.groupBy("incident").agg(F.count(F.lit(1)).alias("messages"),
                                          F.sum(value_or_null("delay")).alias("total_delay"))


LATENESS_BUCKETS = ["unknown", "negative", "<1m", "1m-1h", "1h-1d", ">=1d"]


def publish_lateness(parsed_with_publish: DataFrame) -> DataFrame:
    """Messages per bucket of publish time minus incident time."""
    lateness = (F.unix_micros("publish_time") - F.unix_micros("timestamp")).cast("double") / 1e6
    bucket = (F.when(F.col("timestamp").isNull(), "unknown")
              .when(lateness < 0, "negative").when(lateness < 60, "<1m").when(lateness < 3600, "1m-1h")
              .when(lateness < 86400, "1h-1d").otherwise(">=1d"))
    return parsed_with_publish.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("messages"))


def sliding_delay_mean(parsed: DataFrame, width: str = "1 hour", slide: str = "15 minutes") -> DataFrame:
    """Messages and delay per epoch-aligned sliding window (each message in every window holding it)."""
    return (parsed.where(F.col("timestamp").isNotNull())
            .groupBy(F.window("timestamp", width, slide).alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(value_or_null("delay")).alias("delay_sum"),
                 F.count(value_or_null("delay")).alias("delay_n")))


def vehicle_sessions(parsed: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """Per-vehicle sessions: a message joins the previous one's session when it is less
    than ``gap_minutes`` after it; the session ends ``gap_minutes`` after its last message.

    Spark merges session windows that touch, so the window gap is one microsecond
    short of the rule's gap (making "less than" strict) and the end is moved back out.
    """
    gap_us = gap_minutes * 60 * 1_000_000
    windowed = (parsed.where(F.col("vehicle").isNotNull() & F.col("timestamp").isNotNull())
                .groupBy("vehicle", F.session_window("timestamp", f"{gap_us - 1} microseconds").alias("s"))
                .agg(F.count(F.lit(1)).alias("messages"), F.sum(value_or_null("delay")).alias("total_delay")))
    return windowed.select("vehicle", F.struct(F.col("s.start").alias("start"),
                                               (F.col("s.end") + F.expr("INTERVAL 1 MICROSECOND")).alias("end"))
                           .alias("s"), "messages", "total_delay")


MOST_AHEAD = "1 day"


def is_ahead(most_ahead: str = MOST_AHEAD):
    """True for a message whose time lies more than ``most_ahead`` after it was published (``publish_time``)."""
    return F.coalesce(F.col("timestamp") > F.col("publish_time") + F.expr(f"INTERVAL {most_ahead}"), F.lit(False))


def hourly_counts_watermarked(parsed: DataFrame, delay_threshold: str = "2 hours", most_ahead: str = MOST_AHEAD) -> DataFrame:
    """Hourly counts closed behind a watermark: each hour is emitted once, later messages dropped.

    Messages with impossible future times (see :func:`is_ahead`) don't count: one of them would
    move the watermark past all others.
    """
    return (parsed.where(F.col("timestamp").isNotNull() & ~is_ahead(most_ahead))
            .withWatermark("timestamp", delay_threshold)
            .groupBy(F.window("timestamp", "1 hour").alias("w"))
            .agg(F.count(F.lit(1)).alias("messages"), F.sum(value_or_null("delay")).alias("delay_sum"),
                 F.count(value_or_null("delay")).alias("delay_n")))


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def committed_versions(spark: SparkSession, path: str) -> list[int]:
    """Batch ids of the complete result versions under ``path`` (folders with a _SUCCESS marker)."""
    fs, root = _fs(spark, path)
    if not fs.exists(root):
        return []
    out = []
    for status in fs.listStatus(root):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith("version="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), "_SUCCESS")
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def read_state(spark: SparkSession, path: str) -> DataFrame | None:
    """The newest complete result written by :func:`write_state`, or None before the first trigger."""
    versions = committed_versions(spark, path)
    if not versions:
        return None
    return spark.read.parquet(f"{path.rstrip('/')}/version={versions[-1]}")


def write_state(aggregate: DataFrame, path: str, checkpoint: str, mode: str = "complete",
                available_now: bool = True) -> StreamingQuery:
    """Keep ``path`` holding the aggregate.

    Complete mode writes each trigger's full result to a new ``version=<batch id>``
    folder; a reader takes the newest folder whose write committed, so a failure
    mid-write never exposes a partial result, and a replayed batch rewrites its
    own version.  Versions this query replaced during the same run are removed.
    Append mode adds each trigger's closed rows to ``path`` under the batch's own
    folder, so a replayed batch replaces its rows.
    """
    spark = aggregate.sparkSession
    written: list[int] = []

    def sink(batch: DataFrame, batch_id: int) -> None:
        if mode != "complete":
            batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch={batch_id}")
            return
        batch.write.mode("overwrite").parquet(f"{path.rstrip('/')}/version={batch_id}")
        fs, _ = _fs(spark, path)
        for old in [v for v in written if v < batch_id]:
            fs.delete(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path.rstrip('/')}/version={old}"), True)
            written.remove(old)
        if batch_id not in written:
            written.append(batch_id)

    writer = aggregate.writeStream.outputMode(mode).foreachBatch(sink).option("checkpointLocation", checkpoint)
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()
