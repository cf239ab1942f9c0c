"""Compare a Spark result with DuckDB SQL over the same parquet tables.

Rows are compared as multisets; timestamps on both sides become epoch
microseconds so neither engine's time-zone handling can hide a difference.
"""

from __future__ import annotations

import collections

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ["user_behavior", "access_log", "marketing_events", "login_events", "order_events",
          "receipt_events", "log_lines", "topic_messages", "topic_commits"]


def connect(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    return con


def spark_rows(df: DataFrame, cols: list[str]) -> collections.Counter:
    exprs = []
    for c in cols:
        if isinstance(df.schema[c].dataType, (T.TimestampType, T.TimestampNTZType)):
            exprs.append(F.unix_micros(F.col(c).cast("timestamp")).alias(c))
        else:
            exprs.append(F.col(c))
    return collections.Counter(tuple(r) for r in df.select(*exprs).collect())


def sql_rows(con: duckdb.DuckDBPyConnection, sql: str, cols: list[str]) -> collections.Counter:
    rel = con.sql(sql)
    kinds = dict(zip(rel.columns, (str(t) for t in rel.types)))
    sel = [f'epoch_us("{c}") AS "{c}"' if kinds[c].startswith("TIMESTAMP") else f'"{c}"' for c in cols]
    return collections.Counter(con.sql(f"SELECT {', '.join(sel)} FROM ({sql}) q").fetchall())


def assert_matches_sql(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str) -> int:
    """Assert df holds exactly the rows of `sql` on the SQL's columns; return the row count."""
    cols = [c for c in con.sql(sql).columns if c in df.columns]
    assert cols, "no common columns"
    got = spark_rows(df, cols)
    want = sql_rows(con, sql, cols)
    missing, extra = want - got, got - want
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}")
    return sum(want.values())
