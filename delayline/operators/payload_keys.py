"""Top-level keys of JSON payloads.

A payload counts when it is exactly one JSON object.  Spark checks that by parsing
the text wrapped in brackets as an array of one element (trailing text after an
object then fails to parse) and reads the keys with ``json_object_keys``.  That function rejects bare
``NaN``, which one of the topic's encoders writes for a missing number, so only the
objects it cannot read go to Python's JSON parser in an Arrow-batched UDF (a
per-value helper); counting and grouping stay in Spark.
"""

from __future__ import annotations

import json
import sys

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from delayline.functions.codec import payload_text, single_object
from delayline.functions.udfs import ship_by_value
from delayline.schema import FACT_COLUMNS

ship_by_value(sys.modules[__name__])


class _Pairs(list):
    """A parsed JSON object kept as its (key, value) pairs, duplicates included."""


def _keys(text: str | None) -> list[str] | None:
    if text is None:
        return None
    try:
        parsed = json.loads(text, object_pairs_hook=_Pairs)
    except ValueError:
        return None
    if not isinstance(parsed, _Pairs):
        return None
    return list(dict.fromkeys(k for k, _ in parsed))


@F.pandas_udf(T.ArrayType(T.StringType()))
def object_keys(texts: pd.Series) -> pd.Series:
    """Distinct top-level keys of a text that is exactly one JSON object, else NULL."""
    return texts.map(_keys)


def key_census(messages: DataFrame) -> DataFrame:
    """Messages per top-level key (each message once per key) and whether the key is a fact field."""
    text = payload_text(F.col("value"))
    one_object = single_object(text).isNotNull()
    checked = messages.select(text.alias("text"), one_object.alias("one")).select(
        "text", "one", F.when(F.col("one"), F.array_distinct(F.json_object_keys("text"))).alias("spark_keys"))
    # Python sees text only where Spark could not list the keys of a valid object; NULL elsewhere.
    fallback = object_keys(F.when(F.col("one") & F.col("spark_keys").isNull(), F.col("text")))
    keys = checked.select(F.explode(F.coalesce("spark_keys", fallback)).alias("key_name"))
    return (keys.groupBy("key_name").agg(F.count(F.lit(1)).alias("messages"))
            .withColumn("in_schema", F.col("key_name").isin(FACT_COLUMNS)))
