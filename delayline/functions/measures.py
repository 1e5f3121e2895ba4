"""NaN-aware measure helpers.

Measures in the fact stream can be NULL or NaN; statistics ignore both, and a
statistic with no remaining value is NULL.  These helpers keep that rule in one
place so every report applies it the same way.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_value(c: Column | str) -> Column:
    """True when the value is neither NULL nor NaN."""
    c = _col(c)
    return c.isNotNull() & ~F.isnan(c)


def value_or_null(c: Column | str) -> Column:
    """The value, or NULL when it is NULL or NaN."""
    c = _col(c)
    return F.when(is_value(c), c)


def measure_stats(c: str, prefix_or_names: dict[str, str]) -> list[Column]:
    """Aggregate expressions over the non-NULL, non-NaN values of column ``c``.

    ``prefix_or_names`` maps a statistic (``n``, ``sum``, ``mean``, ``min``, ``max``)
    to its output column name; only the listed statistics are produced.
    """
    v = value_or_null(c)
    builders = {
        "n": lambda: F.count(v),
        "sum": lambda: F.sum(v),
        "mean": lambda: F.avg(v),
        "min": lambda: F.min(v),
        "max": lambda: F.max(v),
    }
    return [builders[k]().alias(name) for k, name in prefix_or_names.items()]
