"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["delay_facts", "feed_messages", "served_rows", "batch_ledger", "producer_log"]


def _spark_rows(df: DataFrame) -> tuple[list[str], list[dict]]:
    sel = []
    for f in df.schema.fields:
        if isinstance(f.dataType, T.TimestampType):
            sel.append(F.unix_micros(F.col(f.name)).alias(f.name))
        elif isinstance(f.dataType, T.TimestampNTZType):
            sel.append(F.expr(f"(`{f.name}` - TIMESTAMP_NTZ'1970-01-01 00:00:00') div INTERVAL '0.000001' SECOND")
                       .alias(f.name))
        elif isinstance(f.dataType, T.DateType):
            sel.append(F.unix_date(F.col(f.name)).alias(f.name))
        else:
            sel.append(F.col(f.name))
    tab = df.select(*sel).toArrow()
    return tab.column_names, tab.to_pylist()


def _duck_rows(data_dir: str, sql: str) -> list[dict]:
    con = duckdb.connect()
    con.sql("SET TimeZone='UTC'")
    for t in TABLES:
        if os.path.exists(f"{data_dir}/{t}.parquet"):
            con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    rel = con.sql(sql)
    exprs = []
    for c, t in zip(rel.columns, rel.types):
        ts = str(t)
        if ts.startswith("TIMESTAMP"):
            exprs.append(f'epoch_us("{c}") AS "{c}"')
        elif ts == "DATE":
            exprs.append(f"CAST(date_diff('day', DATE '1970-01-01', \"{c}\") AS INTEGER) AS \"{c}\"")
        else:
            exprs.append(f'"{c}"')
    out = con.sql("SELECT " + ", ".join(exprs) + " FROM (" + sql + ")").arrow()
    out = out.read_all() if hasattr(out, "read_all") else out
    return out.to_pylist()


def _norm(v):
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    return v


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    cols, got = _spark_rows(df)
    want = _duck_rows(data_dir, sql)
    a = sorted((tuple(_norm(r[c]) for c in cols) for r in got), key=repr)
    b = sorted((tuple(_norm(r[c]) for c in cols) for r in want), key=repr)
    assert len(a) == len(b), (len(a), len(b))
    assert a == b, (list(set(a) - set(b))[:3], list(set(b) - set(a))[:3])
    return len(a)
