"""Fact and envelope schemas shared by the publisher, the ingest job and the reports."""

from __future__ import annotations

from pyspark.sql import types as T

# The 14 fact fields in wire order, with the types the ingest job declares.
FACT_FIELDS: list[tuple[str, T.DataType]] = [
    ("delay", T.DoubleType()),
    ("gap", T.DoubleType()),
    ("direction", T.StringType()),
    ("vehicle", T.IntegerType()),
    ("temperature", T.DoubleType()),
    ("humidity", T.DoubleType()),
    ("precipitation", T.DoubleType()),
    ("rain", T.DoubleType()),
    ("snowfall", T.DoubleType()),
    ("windspeed", T.DoubleType()),
    ("incident", T.StringType()),
    ("latitude", T.DoubleType()),
    ("longitude", T.DoubleType()),
    ("timestamp", T.TimestampType()),
]

FACT_COLUMNS: list[str] = [name for name, _ in FACT_FIELDS]

# Wire schema: what a decoded message holds.  timestamp is an instant (UTC).
FACT_SCHEMA = T.StructType([T.StructField(n, t, True) for n, t in FACT_FIELDS])

# The fact file stores its time as a wall clock that means UTC.
FACT_FILE_SCHEMA = T.StructType(
    [T.StructField(n, T.TimestampNTZType() if n == "timestamp" else t, True) for n, t in FACT_FIELDS]
)

DOUBLE_COLUMNS: list[str] = [n for n, t in FACT_FIELDS if isinstance(t, T.DoubleType)]
STRING_COLUMNS: list[str] = [n for n, t in FACT_FIELDS if isinstance(t, T.StringType)]
WEATHER_COLUMNS: list[str] = ["temperature", "humidity", "precipitation", "rain", "snowfall", "windspeed"]

# Columns of a message as a Kafka source returns it.
ENVELOPE_SCHEMA = T.StructType(
    [
        T.StructField("key", T.BinaryType(), True),
        T.StructField("value", T.BinaryType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("offset", T.LongType(), True),
        T.StructField("timestamp", T.TimestampType(), True),
        T.StructField("timestampType", T.IntegerType(), True),
    ]
)

POSITION_COLUMNS: list[str] = ["topic", "partition", "offset"]

# Columns of a micro-batch ledger row: one per attempt, batch and topic partition.
LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("query_id", T.StringType(), True),
        T.StructField("batch_id", T.LongType(), True),
        T.StructField("topic", T.StringType(), True),
        T.StructField("partition", T.IntegerType(), True),
        T.StructField("start_offset", T.LongType(), True),
        T.StructField("end_offset", T.LongType(), True),
        T.StructField("row_count", T.LongType(), True),
        T.StructField("written_at", T.TimestampType(), True),
        T.StructField("committed_at", T.TimestampType(), True),
    ]
)
