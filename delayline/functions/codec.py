"""The wire format: fact rows as UTF-8 JSON objects, and their decoding.

Encoding writes the 14 fields in wire order, keeps NULL fields as ``null`` and sends
time as integer epoch seconds.  Decoding follows Spark's permissive JSON reader:
no message is dropped, anything but one JSON object gives an all-NULL row, and a
value of the wrong JSON type nulls only its own field.  Both directions are single
projections, so they stay inside the scan's stage with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayline.functions.timefn import to_epoch_seconds_col
from delayline.schema import DOUBLE_COLUMNS, FACT_COLUMNS, FACT_SCHEMA

# Text times must be ISO-8601 with an offset (or Z); integers are epoch seconds.  Without an
# explicit pattern Spark would also accept zone-less text and read it in a session zone.
ISO_WITH_OFFSET = "yyyy-MM-dd'T'HH:mm[:ss][.SSSSSSSSS]XXX"
ISO_PATTERNS = [ISO_WITH_OFFSET, ISO_WITH_OFFSET[:-1], ISO_WITH_OFFSET[:-2]]  # +01:00, +0100, +01
JSON_OPTIONS = {"timeZone": "UTC", "timestampFormat": ISO_WITH_OFFSET}
STRICT_JSON = {"allowSingleQuotes": "false"}
CORRUPT, MARK = "_corrupt_record", "\x01"
LAST_SECOND = 9_223_372_036_854  # that fits a TIMESTAMP


def to_epoch_seconds(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Replace a timestamp column in place with integer epoch seconds (truncated toward zero)."""
    dtype = df.schema[column].dataType
    return df.withColumn(column, to_epoch_seconds_col(column, dtype))


def from_epoch_seconds(df: DataFrame, column: str = "timestamp") -> DataFrame:
    """Restore a ``TIMESTAMP`` from integer epoch seconds."""
    return df.withColumn(column, F.timestamp_seconds(F.col(column)))


def pack_records(df: DataFrame, columns: list[str] | None = None, name: str = "record") -> DataFrame:
    """Pack each row's columns into one struct, keeping column order."""
    columns = columns or df.columns
    return df.select(F.struct(*[F.col(c) for c in columns]).alias(name))


def payload_column(columns: list[str] | None = None, time_column: str = "timestamp",
                   time_type: T.DataType | None = None) -> Column:
    """JSON text of the fact fields with time as epoch seconds and NULL fields kept; infinities are written bare."""
    columns = columns or FACT_COLUMNS
    fields = []
    for c in columns:
        if c == time_column:
            fields.append(to_epoch_seconds_col(c, time_type or T.TimestampNTZType()).alias(c))
        else:
            fields.append(F.col(c))
    text = F.to_json(F.struct(*fields), {"ignoreNullFields": "false"})
    doubles = [c for c in columns if c in DOUBLE_COLUMNS]
    endless = F.lit(False)
    for c in doubles:
        endless = endless | F.coalesce(F.abs(F.col(c)) == float("inf"), F.lit(False))
    # A quote inside a text value is escaped, so the pattern meets keys only.
    return F.when(endless, F.regexp_replace(text, f'"({"|".join(doubles)})":"(-?Infinity)"', '"$1":$2')).otherwise(text) if doubles else text


def encode_json(df: DataFrame, column: str = "payload", time_column: str = "timestamp") -> DataFrame:
    """Add ``column``: each fact row encoded as the JSON text the topic carries."""
    dtype = df.schema[time_column].dataType
    return df.withColumn(column, payload_column(FACT_COLUMNS, time_column, dtype))


def encode_value(payload: Column) -> Column:
    """The message value: UTF-8 bytes of the payload text."""
    return F.encode(payload, "UTF-8")


def decode_payload(df: DataFrame, column: str = "value", name: str = "value") -> DataFrame:
    """Keep only the message value, as text; invalid UTF-8 bytes become U+FFFD."""
    return df.select(payload_text(F.col(column)).alias(name))


def payload_text(value: Column) -> Column:
    """A binary value as UTF-8 text with invalid bytes replaced (a cast never fails)."""
    return F.make_valid_utf8(value.cast("string"))


def _mark(text: Column) -> Column:
    """A value that only this very text gives, so that no text can hold its own mark."""
    return F.xxhash64(text).cast("string")


def single_object(text: Column) -> Column:
    """The text where it is exactly one JSON object, else NULL.

    Spark's parser stops after the first value and so ignores what follows it.  Here the text must be the
    second of three elements of an array, between two marks made from the text itself.
    """
    mark = F.concat(F.lit('"'), _mark(text), F.lit('"'))
    wrapped = F.from_json(F.concat(F.lit("["), mark, F.lit(","), text, F.lit(","), mark, F.lit("]")), T.ArrayType(T.StringType()), STRICT_JSON)
    return bind(wrapped, lambda w: F.when((F.size(w) == 3) & (F.get(w, F.lit(0)) == _mark(text)) & (F.get(w, F.lit(2)) == _mark(text))
                                          & F.get(w, F.lit(1)).startswith("{"), text))


def read_record(text: Column, schema: T.StructType = FACT_SCHEMA) -> Column:
    """(``record``, ``rejected``): the typed fields, and the names of those whose value their type can't take.

    NULL unless the text is exactly one JSON object.  Keys are case-sensitive and the last of equal keys
    counts.  One parse reads the typed fields between two marks (see :func:`single_object`) and tells
    whether any value was rejected; only then are the fields looked at one by one.
    """
    mark = F.concat(F.lit('{"\\u0001":"'), _mark(text), F.lit('"}'))
    element = T.StructType([*schema.fields, T.StructField(MARK, T.StringType())])
    whole = T.StructType([T.StructField("a", T.ArrayType(element)), T.StructField(CORRUPT, T.StringType())])
    wrapped = F.concat(F.lit('{"a":['), mark, F.lit(","), text, F.lit(","), mark, F.lit("]}"))
    doubles = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]

    def read(parsed: Column) -> Column:
        one = F.get(parsed["a"], F.lit(1))
        single = (F.size(parsed["a"]) == 3) & one.isNotNull()
        for end in (0, 2):
            single = single & (F.get(parsed["a"], F.lit(end))[MARK] == _mark(text))
        # Spark's parser also takes infinities as text, and times that overflow.
        unsure = parsed[CORRUPT].isNotNull() | text.rlike(r'"timestamp"\s*:\s*-?[0-9]{13}')
        for name in doubles:
            unsure = unsure | F.coalesce(F.abs(one[name]) == float("inf"), F.lit(False))
        plain = F.struct(F.struct(*(one[f.name].alias(f.name) for f in schema.fields)).alias("record"),
                         F.array().cast("array<string>").alias("rejected"))
        return F.when(single, F.when(unsure, _read_singly(text, schema)).otherwise(plain))

    return bind(F.from_json(wrapped, whole, {**JSON_OPTIONS, **STRICT_JSON}), read)


def _read_singly(text: Column, schema: T.StructType) -> Column:
    """:func:`read_record` for one JSON object, from the text of every field's last value."""
    as_text = T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields])

    def read(raw: Column) -> Column:
        fields = F.struct(*(_read_value(text, raw[f.name], f).alias(f.name) for f in schema.fields))
        return bind(fields, lambda new: F.struct(
            F.struct(*(new[f.name]["value"].alias(f.name) for f in schema.fields)).alias("record"),
            F.array_compact(F.array(*(F.when(new[f.name]["rejected"], F.lit(f.name)) for f in schema.fields))).alias("rejected")))

    return bind(F.from_json(text, as_text, STRICT_JSON), read)


def _read_value(text: Column, raw: Column, field: T.StructField) -> Column:
    """(``value``, ``rejected``) of one field, given its last value as text."""
    if isinstance(field.dataType, T.StringType):
        return F.struct(raw.alias("value"), F.lit(False).alias("rejected"))
    quoted = F.regexp_extract(text, rf'(?s).*"{field.name}"\s*:\s*(.)', 1) == '"'
    integer = ~quoted & raw.rlike(r"\A-?[0-9]+\z")
    taken = F.lit(False)  # values that a type takes, although nothing can stand for them
    if isinstance(field.dataType, T.DoubleType):
        # Spark puts a bare NaN or infinity into quotes when it gives it as text.
        value = F.when(~quoted | (raw == "NaN"), F.btrim(raw, F.lit('"')).try_cast("double"))
    elif isinstance(field.dataType, T.TimestampType):
        seconds = F.when(integer, raw).try_cast("decimal(38,0)")
        times = [F.when(quoted, F.try_to_timestamp(raw, F.lit(p))) for p in ISO_PATTERNS]
        value = F.coalesce(F.timestamp_seconds(F.when(seconds.between(-LAST_SECOND, LAST_SECOND), seconds.cast("long"))), *times)
        taken = integer
    else:
        value = F.when(integer, raw.try_cast(field.dataType))
    return F.struct(value.alias("value"), (raw.isNotNull() & value.isNull() & ~taken).alias("rejected"))


def parse_record(text: Column, schema: T.StructType = FACT_SCHEMA) -> Column:
    """JSON text as a struct under ``schema``: NULL unless it is exactly one object, see :func:`read_record`."""
    return read_record(text, schema)["record"]


def parse_records(df: DataFrame, column: str = "value", schema: T.StructType = FACT_SCHEMA,
                  name: str = "record") -> DataFrame:
    """Add ``name``: each message parsed into a struct; one row out per row in."""
    return df.withColumn(name, parse_record(F.col(column), schema))


def flatten_record(df: DataFrame, column: str = "record", keep: list[str] | None = None) -> DataFrame:
    """Expand the struct into top-level columns in schema order (plus ``keep`` columns first)."""
    keep = keep or []
    return df.select(*keep, *[F.col(f"{column}.{n}").alias(n) for n in FACT_COLUMNS])


def decode_messages(messages: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Messages to typed fact columns: value as text, parsed, flattened; ``keep`` columns kept."""
    keep = keep or []
    rec = parse_record(payload_text(F.col("value")))
    return messages.select(*keep, rec.alias("__r")).select(
        *keep, *[F.col(f"__r.{n}").alias(n) for n in FACT_COLUMNS])


def bind(value: Column, fn) -> Column:
    """``fn(value)`` with ``value`` evaluated once per row.

    The value goes through a one-element array and a lambda, so the optimizer
    cannot copy an expensive expression (a JSON parse) into each of ``fn``'s
    references, for example when it pushes a filter below the projection.
    """
    return F.transform(F.array(value), fn)[0]
