"""Named Parquet tables in a data folder (``<data_dir>/<name>.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan a table; Catalyst prunes columns and pushes filters into the Parquet reader."""
    return spark.read.parquet(table_path(data_dir, name))


def scan_parquet(spark: SparkSession, path: str) -> DataFrame:
    """Read every row and column of a Parquet table at ``path``."""
    return spark.read.parquet(path)


def read_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fact file: 14 nullable columns, time as a UTC wall clock."""
    return read_table(spark, data_dir, "delay_facts")


def folder_exists(spark: SparkSession, path: str) -> bool:
    """True when ``path`` exists and holds data files; errors other than absence are raised."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    fs = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(folder) and any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(folder))


def read_served(spark: SparkSession, data_dir: str) -> DataFrame:
    """The serving table the ingest job appends to."""
    return read_table(spark, data_dir, "served_rows")


def read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The topic as a message log with the Kafka envelope columns."""
    return read_table(spark, data_dir, "feed_messages")


def read_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sink's micro-batch ledger."""
    return read_table(spark, data_dir, "batch_ledger")


def read_producer_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """The publisher's log, one row per line."""
    return read_table(spark, data_dir, "producer_log")
