"""Comparing Spark results with DuckDB results as multisets of rows.

Spark writes its result to Parquet; DuckDB reads it back and compares it with the
reference SQL by ``EXCEPT ALL`` both ways, so large results never pass through Python.
"""

from __future__ import annotations

import tempfile
import uuid

import duckdb

TABLES = ("watch_log", "videos", "watchers", "categories", "log_exports", "lineitem", "part", "orders")


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def compare(con: duckdb.DuckDBPyConnection, df, sql: str, scratch: str | None = None) -> str:
    """Empty when the Spark DataFrame and the SQL hold the same rows, else a description."""
    path = f"{scratch or tempfile.mkdtemp(prefix='cmp-')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    con.execute(f"CREATE OR REPLACE TEMP TABLE s AS SELECT * FROM read_parquet('{path}/*.parquet')")
    con.execute(f"CREATE OR REPLACE TEMP TABLE o AS {sql}")
    ns = con.execute("SELECT count(*) FROM s").fetchone()[0]
    no = con.execute("SELECT count(*) FROM o").fetchone()[0]
    only_s = con.execute("SELECT * FROM (SELECT * FROM s EXCEPT ALL SELECT * FROM o) LIMIT 3").fetchall()
    only_o = con.execute("SELECT * FROM (SELECT * FROM o EXCEPT ALL SELECT * FROM s) LIMIT 3").fetchall()
    if ns == no and not only_s and not only_o:
        return ""
    return f"rows {ns} vs {no}; only spark {only_s}; only sql {only_o}"
