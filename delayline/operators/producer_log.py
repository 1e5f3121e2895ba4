"""The publisher's log: parsing, failed sends, and reconciliation with the topic.

Lines look like ``LEVEL:logger:message``.  Delivery confirmations read
``INFO:ingestion_data:Message sent to <topic> on partition <p> with offset <o>``;
a failed send is ``ERROR:ingestion_data:Error sending message`` followed by a
traceback whose last line names the error.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.ordered import DEFAULT_CHUNK_ROWS, next_match_value

LEVELS = ["DEBUG", "INFO", "WARNING", "ERROR", "CRITICAL"]  # standard Python logging level names
_LINE = r"(?s)^(" + "|".join(LEVELS) + r"):([^:]*):(.*)\z"
# A delivery confirmation, exactly: topic without spaces, decimal partition and offset.
_DELIVERY = r"^INFO:ingestion_data:Message sent to ([^ ]+) on partition (-?[0-9]+) with offset (-?[0-9]+)\z"
SEND_ERROR_LINE = "ERROR:ingestion_data:Error sending message"


def parse_producer_log(log: DataFrame) -> DataFrame:
    """Split each line into level, logger and message, and extract delivered positions."""
    line = F.col("line")
    is_structured = line.rlike(_LINE)
    is_delivery = line.rlike(_DELIVERY)
    partition = F.regexp_extract(line, _DELIVERY, 2).try_cast("int")
    offset = F.regexp_extract(line, _DELIVERY, 3).try_cast("long")
    delivered = is_delivery & partition.isNotNull() & offset.isNotNull()
    return log.select(
        "line_no",
        F.when(is_structured, F.regexp_extract(line, _LINE, 1)).alias("level"),
        F.when(is_structured, F.regexp_extract(line, _LINE, 2)).alias("logger"),
        F.when(is_structured, F.regexp_extract(line, _LINE, 3)).otherwise(line).alias("message"),
        F.when(delivered, F.regexp_extract(line, _DELIVERY, 1)).alias("topic"),
        F.when(delivered, partition).alias("partition"),
        F.when(delivered, offset).alias("offset"),
    )


def delivered_offsets(log: DataFrame) -> DataFrame:
    """Distinct (topic, partition, offset) positions the log confirms (repeats count once)."""
    parsed = parse_producer_log(log)
    return parsed.where(F.col("offset").isNotNull()).select("topic", "partition", "offset").distinct()


def error_name(line) -> F.Column:
    """The error name on a traceback's last line: the text before ': ', if it is one word."""
    prefix = F.substring_index(line, ": ", 1)
    ok = F.instr(line, ": ") > 0
    ok = ok & (F.length(prefix) > 0) & ~prefix.contains(" ") & ~prefix.contains(":")
    return F.when(ok, prefix).otherwise(F.lit("unknown"))


def send_error_summary(log: DataFrame, chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Failed sends per error name, reading each error's name from the first later line
    that starts with neither 'Traceback' nor white space."""
    line = F.col("line")
    is_name_line = ~line.startswith("Traceback") & ~line.rlike(r"^\s")
    scanned = next_match_value(log.select("line_no", "line"), "line_no", is_name_line, error_name(line),
                               "error_name", chunk_rows=chunk_rows)
    return (scanned.where(line == SEND_ERROR_LINE)
            .groupBy(F.coalesce("error_name", F.lit("unknown")).alias("error_name"))
            .agg(F.count(F.lit(1)).alias("failures")))


def delivery_log_reconcile(log: DataFrame, messages: DataFrame) -> DataFrame:
    """Per topic partition: logged, present, expired, lost and unlogged offsets.

    One full outer join on the unique message position (uniformly hashed, so no
    partition of the topic lands in a single task), and a small per-partition
    table of first retained offsets.
    """
    logged = delivered_offsets(log).withColumn("l", F.lit(True))
    present = messages.select("topic", "partition", "offset").distinct().withColumn("p", F.lit(True))
    first = messages.groupBy("topic", "partition").agg(F.min("offset").alias("first_offset"))
    # ``first`` has one row per topic partition: broadcast, bounded by the partition count.
    both = logged.join(present, ["topic", "partition", "offset"], "full_outer").join(
        F.broadcast(first), ["topic", "partition"], "left")
    l, p = F.coalesce("l", F.lit(False)), F.coalesce("p", F.lit(False))
    missing = l & ~p
    expired = missing & (F.col("first_offset").isNull() | (F.col("offset") < F.col("first_offset")))
    return both.groupBy("topic", "partition").agg(
        F.count_if(l).alias("logged"),
        F.count_if(l & p).alias("present"),
        F.count_if(expired).alias("expired"),
        F.count_if(missing & ~expired).alias("lost"),
        F.count_if(p & ~l).alias("unlogged"),
    )
