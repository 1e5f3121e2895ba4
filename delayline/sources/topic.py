"""Message topics: Kafka in production, or a folder of Parquet files with the Kafka envelope.

Both descriptors expose the same operations, so publishing, ingest and audits run
unchanged against either:

* ``read(spark)``: the retained messages as a batch DataFrame (envelope columns);
* ``stream(spark, ...)``: the topic as a streaming DataFrame from the earliest offsets;
* ``append(messages)``: publish a DataFrame with ``key`` and ``value`` columns.

The Parquet form is a message log for offline runs: offsets are assigned per
partition at append time, continuing from the partition's previous end.  It assumes
one writer at a time; it is not a broker.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from delayline.sources.tables import folder_exists
from delayline.schema import ENVELOPE_SCHEMA

ENVELOPE_COLUMNS = [f.name for f in ENVELOPE_SCHEMA.fields]


@dataclass(frozen=True)
class KafkaTopic:
    """A Kafka topic reached through Spark's Kafka connector."""

    bootstrap_servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def _opts(self) -> dict[str, str]:
        return {"kafka.bootstrap.servers": self.bootstrap_servers, **self.options}

    def bounds(self, spark: SparkSession) -> dict[int, tuple[int, int]]:
        """Per partition, its earliest retained offset and its end, as the brokers give them now."""
        jvm = spark.sparkContext._jvm
        admin_api, kafka = jvm.org.apache.kafka.clients.admin, jvm.org.apache.kafka.common
        settings = jvm.java.util.HashMap()
        for key, value in self._opts().items():
            if key.startswith("kafka."):
                settings.put(key.removeprefix("kafka."), value)
        admin = admin_api.AdminClient.create(settings)
        try:
            names = jvm.java.util.Collections.singletonList(self.name)
            partitions = [p.partition() for p in admin.describeTopics(names).allTopicNames().get().get(self.name).partitions()]
            ends = []
            for spec in (admin_api.OffsetSpec.earliest(), admin_api.OffsetSpec.latest()):
                asked = jvm.java.util.HashMap()
                for p in partitions:
                    asked.put(kafka.TopicPartition(self.name, p), spec)
                found = admin.listOffsets(asked).all().get()
                ends.append({p: found.get(kafka.TopicPartition(self.name, p)).offset() for p in partitions})
        finally:
            admin.close()
        return {p: (ends[0][p], ends[1][p]) for p in partitions}

    def batch_options(self, spark: SparkSession, start: int | dict | None = None, end: int | dict | None = None) -> dict[str, str]:
        """The connector's options for messages with ``start <= offset < end``, see :func:`replay_topic`."""
        if start is None and end is None:
            return {**self._opts(), "subscribe": self.name, "startingOffsets": "earliest", "endingOffsets": "latest"}
        first, last = planned_range(self.bounds(spark), start, end)
        return {**self._opts(), "subscribe": self.name, "startingOffsets": _offsets_option(self.name, first),
                "endingOffsets": _offsets_option(self.name, last)}

    def stream_options(self, spark: SparkSession, starting: str | dict = "earliest", max_offsets_per_trigger: int | None = None) -> dict[str, str]:
        """The connector's options for a stream; partitions that ``starting`` leaves out begin at their earliest offset."""
        if isinstance(starting, dict):
            starting = planned_start(self.bounds(spark), starting)
        limit = {"maxOffsetsPerTrigger": str(max_offsets_per_trigger)} if max_offsets_per_trigger else {}
        return {**self._opts(), "subscribe": self.name, "startingOffsets": _offsets_option(self.name, starting), **limit}

    def read(self, spark: SparkSession, start: int | dict | None = None, end: int | dict | None = None) -> DataFrame:
        return spark.read.format("kafka").options(**self.batch_options(spark, start, end)).load()

    def stream(self, spark: SparkSession, starting: str | dict = "earliest",
               max_offsets_per_trigger: int | None = None) -> DataFrame:
        return spark.readStream.format("kafka").options(**self.stream_options(spark, starting, max_offsets_per_trigger)).load()

    def append(self, messages: DataFrame) -> None:
        """Send every row; the job finishes once the producers have flushed, and fails on a send error."""
        (messages.select("key", "value").write.format("kafka").options(**self._opts())
         .option("topic", self.name).save())


EARLIEST = -2  # what the connector takes for a partition's earliest retained offset


def planned_start(bounds: dict[int, tuple[int, int]], starting: dict) -> dict[int, int]:
    """An offset for every partition of a topic; the connector refuses maps that leave one out.

    Partitions new since the map was made start at their earliest offset, as do those whose offset has
    expired; partitions that are gone are dropped.
    """
    given = {int(p): int(o) for p, o in starting.items()}
    return {p: given[p] if given.get(p, EARLIEST) >= first else EARLIEST for p, (first, _) in bounds.items()}


def planned_range(bounds: dict[int, tuple[int, int]], start: int | dict | None, end: int | dict | None) -> tuple[dict, dict]:
    """First and last (exclusive) offsets of every partition, within what the topic retains.

    A number counts for all partitions; a partition that a map leaves out has no bound.
    """
    def bound(given: int | dict | None, partition: int, default: int) -> int:
        if isinstance(given, dict):
            given = {int(p): o for p, o in given.items()}.get(partition)
        return default if given is None else int(given)

    first = {p: min(max(bound(start, p, low), low), high) for p, (low, high) in bounds.items()}
    return first, {p: min(max(bound(end, p, high), first[p]), high) for p, (_, high) in bounds.items()}


def _offsets_option(topic: str, offsets: str | dict) -> str:
    """``earliest``/``latest`` or a per-partition offset map in the connector's JSON form."""
    if isinstance(offsets, str):
        return offsets
    return json.dumps({topic: {str(p): int(o) for p, o in offsets.items()}})


@dataclass(frozen=True)
class FileTopic:
    """A topic kept as Parquet files with the Kafka envelope columns in one folder.

    ``files`` is a glob of file names that belong to the topic (all Parquet files by
    default), which lets an existing message-log file in a shared data folder act as
    a topic.  ``partitions`` is the number of partitions new messages are spread over.
    """

    path: str
    name: str = "ingestion_data"
    files: str | None = None
    partitions: int = 4

    def _reader(self, reader):
        reader = reader.schema(ENVELOPE_SCHEMA)
        if self.files:
            reader = reader.option("pathGlobFilter", self.files)
        return reader

    def read(self, spark: SparkSession) -> DataFrame:
        return self._reader(spark.read).parquet(self.path).select(*ENVELOPE_COLUMNS)

    def stream(self, spark: SparkSession, starting: str | dict = "earliest",
               max_files_per_trigger: int | None = None) -> DataFrame:
        """The topic as a stream of its files; ``starting`` may map partitions to first offsets."""
        reader = self._reader(spark.readStream)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        df = reader.parquet(self.path).select(*ENVELOPE_COLUMNS)
        if isinstance(starting, dict) and starting:
            listed = F.col("partition").isin([int(p) for p in starting])
            keep = ~listed
            for p, o in starting.items():
                keep = keep | ((F.col("partition") == F.lit(int(p))) & (F.col("offset") >= F.lit(int(o))))
            df = df.where(keep)
        return df

    def end_offsets(self, spark: SparkSession) -> DataFrame:
        """Per partition, the offset the next message gets (one row per partition)."""
        if not folder_exists(spark, self.path):
            return spark.createDataFrame([], "partition INT, next_offset BIGINT")
        return self.read(spark).where(F.col("topic") == self.name).groupBy("partition").agg(
            (F.max("offset") + 1).alias("next_offset"))

    def append(self, messages: DataFrame, staging_dir: str, stable_input: bool = False,
               after: FileTopic | None = None) -> DataFrame:
        """Publish ``key``/``value`` rows; returns the published envelope rows (lazily re-read).

        Each task's rows go to partition ``task % partitions``; offsets continue
        from each partition's end, counted from a table with one row per task.
        The rows are staged once with their task and position, which fixes them
        under retries.  ``stable_input=True`` skips the staging copy for inputs
        that recompute to the same rows per task (a Parquet scan and projections
        of it): a counting pass then gives the per-task counts.  ``after`` names an
        earlier, closed log of the same topic whose offsets this one continues.
        """
        spark = messages.sparkSession
        tagged = messages.select("key", "value", F.spark_partition_id().alias("__task"),
                                 F.monotonically_increasing_id().alias("__id"))
        if stable_input:
            staged = tagged
        else:
            stage = f"{staging_dir.rstrip('/')}/stage-{uuid.uuid4().hex[:12]}"
            tagged.write.parquet(stage)
            staged = spark.read.parquet(stage)
        # Position inside the task: the id's low 33 bits.
        staged = staged.withColumn("__pos", F.col("__id").bitwiseAND(F.lit((1 << 33) - 1)))
        staged = staged.withColumn("partition", F.pmod(F.col("__task"), F.lit(self.partitions)).cast("int"))
        counts = staged.groupBy("partition", "__task").agg(F.count(F.lit(1)).alias("__n"))
        w = Window.partitionBy("partition").orderBy("__task").rowsBetween(Window.unboundedPreceding, -1)
        starts = counts.select("partition", "__task", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__before"))
        ends = self.end_offsets(spark)
        if after is not None:
            ends = ends.unionByName(after.end_offsets(spark)).groupBy("partition").agg(F.max("next_offset").alias("next_offset"))
        starts = (starts.join(ends, "partition", "left")
                  .select("partition", "__task",
                          (F.coalesce("next_offset", F.lit(0)) + F.col("__before")).alias("__base")))
        now = dt.datetime.now(dt.timezone.utc)  # fixed here, so that reading the rows again gives the times written
        # One row per task: a proven small side.  A broadcast join keeps the big side's
        # task layout, so positions computed above stay valid.
        published = (staged.join(F.broadcast(starts), ["partition", "__task"])
                     .select("key", "value", F.lit(self.name).alias("topic"), "partition",
                             (F.col("__base") + F.col("__pos")).cast("long").alias("offset"),
                             F.lit(now).alias("timestamp"), F.lit(0).alias("timestampType")))
        published.write.mode("append").parquet(self.path)
        return published


def replay_topic(spark: SparkSession, topic: FileTopic | KafkaTopic, start: int | dict | None = None,
                 end: int | dict | None = None) -> DataFrame:
    """Raw messages of ``topic`` with ``start <= offset < end``, read in batch.

    ``start`` and ``end`` are one offset for every partition or a map from
    partition to offset; ``None`` means the earliest retained offset or the end.
    From Kafka only that range is read: every partition gets its own first and
    last offset.  The Parquet form pushes the bounds into its scan as predicates.
    """
    if isinstance(topic, KafkaTopic):
        return topic.read(spark, start, end)
    df = topic.read(spark)

    def bound(b, op):
        if b is None:
            return F.lit(True)
        if isinstance(b, dict):
            cond = F.lit(True)
            for p, o in b.items():
                cond = cond & ((F.col("partition") != F.lit(int(p))) | op(F.col("offset"), F.lit(int(o))))
            return cond
        return op(F.col("offset"), F.lit(int(b)))

    return df.where(bound(start, lambda a, b: a >= b) & bound(end, lambda a, b: a < b))

