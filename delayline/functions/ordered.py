"""Scans in a total order (file order, log line order) without a single-task window.

A window with no ``partitionBy`` moves every row into one task.  These helpers cut
the order into chunks of ``chunk_rows`` consecutive positions, run the window per
chunk, and carry state across chunks through a table with one row per chunk.
Frames only grow (``unboundedPreceding`` to ``-1``), which Spark evaluates
incrementally.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_CHUNK_ROWS = 1_000_000


def with_file_row_index(df: DataFrame, name: str = "row_index") -> DataFrame:
    """Add the 0-based position of each row in file order (files by path, rows as stored).

    Uses the Parquet reader's ``_metadata.row_index``; per-file row counts (one row
    per file) give each file's starting position.
    """
    located = df.select("*", F.col("_metadata.file_path").alias("__file"),
                        F.col("_metadata.row_index").alias("__pos"))
    files = located.groupBy("__file").agg(F.count(F.lit(1)).alias("__n"))
    w = Window.orderBy("__file").rowsBetween(Window.unboundedPreceding, -1)
    starts = files.select("__file", F.coalesce(F.sum("__n").over(w), F.lit(0)).alias("__start"))
    # One row per file: no larger than the file listing the driver already plans with,
    # so it is broadcast and the rows keep their scan layout (no shuffle by file).
    return (located.join(F.broadcast(starts), "__file")
            .withColumn(name, (F.col("__start") + F.col("__pos")).cast("long"))
            .drop("__file", "__pos", "__start"))


def prefix_max_before(df: DataFrame, order: str, value: str, out: str,
                      chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: the largest ``value`` among rows strictly earlier in ``order`` (NULLs ignored)."""
    chunked = df.withColumn("__chunk", F.floor(F.col(order) / F.lit(chunk_rows)).cast("long"))
    per_chunk = chunked.groupBy("__chunk").agg(F.max(value).alias("__cmax"))
    w_chunks = Window.orderBy("__chunk").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("__chunk", F.max("__cmax").over(w_chunks).alias("__carry"))
    w_in = Window.partitionBy("__chunk").orderBy(order).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("__local", F.max(value).over(w_in))
    return (local.join(carried, "__chunk", "left")
            .withColumn(out, F.greatest("__local", "__carry"))
            .drop("__chunk", "__local", "__carry"))


def next_match_value(df: DataFrame, order: str, is_match: Column, value: Column, out: str,
                     chunk_rows: int = DEFAULT_CHUNK_ROWS) -> DataFrame:
    """Add ``out``: ``value`` of the first later row in ``order`` for which ``is_match`` holds."""
    chunked = (df.withColumn("__chunk", F.floor(F.col(order) / F.lit(chunk_rows)).cast("long"))
               .withColumn("__mv", F.when(is_match, value)))
    # One row per chunk: its first match (NULL when it has none).
    per_chunk = chunked.groupBy("__chunk").agg(
        F.min_by("__mv", F.when(is_match, F.col(order))).alias("__first"))
    # Descending order turns "first later match" into "last match so far", a growing frame.
    w_chunks = Window.orderBy(F.col("__chunk").desc()).rowsBetween(Window.unboundedPreceding, -1)
    carried = per_chunk.select("__chunk", F.last("__first", ignorenulls=True).over(w_chunks).alias("__carry"))
    w_in = Window.partitionBy("__chunk").orderBy(F.col(order).desc()).rowsBetween(Window.unboundedPreceding, -1)
    local = chunked.withColumn("__local", F.last("__mv", ignorenulls=True).over(w_in))
    return (local.join(carried, "__chunk", "left")
            .withColumn(out, F.coalesce("__local", "__carry"))
            .drop("__chunk", "__mv", "__local", "__carry"))
