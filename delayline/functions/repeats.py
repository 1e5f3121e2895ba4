"""Exact repeated-row detection that shuffles hashes, not rows.

Rows are first counted by a 96-bit hash of the compared columns (two independent
Spark hashes); only rows whose hash occurs more than once can be repeats, so only
those are grouped on their full values.  The result is exact: every real group of
repeats is a group of equal hashes, and the final grouping compares the values
themselves.  Spark's hashes treat NaN as one value and -0.0 as 0.0, like its
grouping, so the prefilter never separates rows the grouping would join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def row_hash(cols: Sequence[str]) -> Column:
    """A 96-bit fingerprint of ``cols`` (64-bit xxHash and 32-bit Murmur3)."""
    return F.struct(F.xxhash64(*cols).alias("x"), F.hash(*cols).alias("m"))


def repeat_candidates(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The rows of ``df`` whose fingerprint occurs more than once (a superset of all repeats)."""
    keyed = df.withColumn("__h", row_hash(cols))
    hot = keyed.groupBy("__h").agg(F.count(F.lit(1)).alias("__n")).where(F.col("__n") > 1).select("__h")
    return keyed.join(hot, "__h", "left_semi").drop("__h")


def repeated_groups(df: DataFrame, cols: Sequence[str], count_name: str = "copies") -> DataFrame:
    """One row per distinct value of ``cols`` occurring more than once, with its count."""
    return (repeat_candidates(df.select(*cols), cols).groupBy(*cols)
            .agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1))
