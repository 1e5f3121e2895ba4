"""Wire-format checks: does a fact row survive encoding and decoding unchanged?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from delayline.functions.codec import bind, parse_record
from delayline.functions.timefn import ntz_to_instant_seconds
from delayline.plans.publish import encode_fact_payloads
from delayline.schema import DOUBLE_COLUMNS, FACT_COLUMNS


def _same(a, b, is_double: bool):
    both_nan = (F.isnan(a) & F.isnan(b)) if is_double else F.lit(False)
    return F.coalesce(a.eqNullSafe(b) | both_nan, F.lit(False))


def round_trip_mismatches(facts: DataFrame) -> DataFrame:
    """Fact rows whose decoded payload differs from the row, with the first differing field.

    NULL equals NULL, NaN equals NaN, and the time is compared after truncating the
    original to whole seconds.  An empty result means the codec is lossless.
    """
    encoded = encode_fact_payloads(facts)

    def first_difference(r):
        first = None
        for n in reversed(FACT_COLUMNS):
            original = ntz_to_instant_seconds("timestamp") if n == "timestamp" else F.col(n)
            same = _same(original, r[n], n in DOUBLE_COLUMNS)
            first = F.when(~same, F.lit(n)) if first is None else F.when(~same, F.lit(n)).otherwise(first)
        return first

    field = bind(parse_record(F.col("payload")), first_difference)
    return encoded.select(*FACT_COLUMNS, field.alias("field")).where(F.col("field").isNotNull())
