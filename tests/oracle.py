"""Runs equivalent SQL in DuckDB over the Parquet tables of a folder, registered as views."""

import glob
import os

import duckdb


def run_sql(root, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    out = [dict(zip(cols, (_structs_as_tuples(v) for v in r))) for r in cur.fetchall()]
    con.close()
    return out


def _structs_as_tuples(v):
    """DuckDB returns structs as dicts; Spark returns them as rows of values in field order."""
    if isinstance(v, dict):
        return tuple(_structs_as_tuples(x) for x in v.values())
    if isinstance(v, list):
        return [_structs_as_tuples(x) for x in v]
    return v
