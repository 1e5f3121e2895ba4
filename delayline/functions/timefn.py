"""Time arithmetic that does not depend on the session time zone.

The fact file keeps its time as ``TIMESTAMP_NTZ`` (a wall clock meaning UTC); the
wire and the serving table use ``TIMESTAMP`` instants.  For NTZ values we subtract
the NTZ epoch, which Spark computes on the wall clock alone; ``unix_seconds`` or a
cast to ``TIMESTAMP`` would go through the session zone and shift by an hour inside
daylight-saving gaps.  Instants are bucketed on integer epoch microseconds, exact
also for far-future values (a millisecond epoch read as seconds lands near year
56,000).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOUR_US = 3_600_000_000
DAY_US = 86_400_000_000
_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def ntz_micros(name: str) -> Column:
    """Exact epoch microseconds of the ``TIMESTAMP_NTZ`` column ``name`` read as UTC."""
    return F.expr(f"(`{name}` - {_EPOCH_NTZ}) div INTERVAL '0.000001' SECOND")


def ntz_seconds(name: str) -> Column:
    """Whole epoch seconds of an NTZ column, truncated toward zero (-1.5 s gives -1)."""
    # An interval cast to BIGINT counts whole seconds, truncating toward zero.
    return F.expr(f"CAST(`{name}` - {_EPOCH_NTZ} AS BIGINT)")


def instant_seconds(name: str) -> Column:
    """Whole epoch seconds of a ``TIMESTAMP`` column, truncated toward zero."""
    # Java long division truncates toward zero, unlike unix_seconds (floor).
    return F.expr(f"unix_micros(`{name}`) div 1000000")


def to_epoch_seconds_col(name: str, data_type: T.DataType) -> Column:
    """Whole epoch seconds of a TIMESTAMP or TIMESTAMP_NTZ column."""
    if isinstance(data_type, T.TimestampNTZType):
        return ntz_seconds(name)
    return instant_seconds(name)


def floor_micros(micros: Column, unit: int) -> Column:
    """Largest multiple of ``unit`` not above ``micros`` (exact integer arithmetic)."""
    return micros - F.pmod(micros, F.lit(unit))


def utc_hour(ts: Column | str) -> Column:
    """The UTC hour (as ``TIMESTAMP``) containing an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), HOUR_US))


def utc_day_start(ts: Column | str) -> Column:
    """The start of the UTC day (as ``TIMESTAMP``) containing an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.timestamp_micros(floor_micros(F.unix_micros(ts), DAY_US))


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    days = (floor_micros(F.unix_micros(ts), DAY_US) / F.lit(DAY_US)).cast("int")
    return F.date_from_unix_date(days)


def ntz_hour(name: str) -> Column:
    """The hour (as ``TIMESTAMP_NTZ``) containing a wall-clock time."""
    c = F.col(name)
    return F.make_timestamp_ntz(F.year(c), F.month(c), F.dayofmonth(c), F.hour(c), F.lit(0), F.lit(0))


def ntz_to_instant(name: str) -> Column:
    """Read an NTZ wall clock as UTC and return the ``TIMESTAMP`` instant (microseconds kept)."""
    return F.timestamp_micros(ntz_micros(name))


def ntz_to_instant_seconds(name: str) -> Column:
    """Read an NTZ wall clock as UTC, truncate toward zero to whole seconds, as ``TIMESTAMP``."""
    return F.timestamp_seconds(ntz_seconds(name))
