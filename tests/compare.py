"""Compare a Spark result with a DuckDB reference statement as multisets of rows."""

from __future__ import annotations

import math
import os

import duckdb

TABLES = ("contacts", "registrations", "lots", "violations", "neighborhood_zips")


def duck_connection(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 9)
    if hasattr(v, "item"):
        return _norm(v.item())
    if hasattr(v, "isoformat"):
        return v.isoformat()[:10] if len(v.isoformat()) >= 10 else v.isoformat()
    return v


def rows_of_spark(df) -> tuple[list[str], list[tuple]]:
    cols = df.columns
    return cols, [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def _key(r):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in r)


def diff(spark_df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal; else a short description of the first differences."""
    sc, sr = rows_of_spark(spark_df)
    dc, dr = rows_of_duck(con, sql)
    if sc != dc:
        return f"columns differ: spark={sc} duck={dc}"
    from collections import Counter

    a, b = Counter(sr), Counter(dr)
    if a == b:
        return None
    only_s = list((a - b).elements())
    only_d = list((b - a).elements())
    return (
        f"rows spark={len(sr)} duck={len(dr)}; only in spark ({len(only_s)}): "
        f"{sorted(only_s, key=_key)[:limit]}; only in duck ({len(only_d)}): {sorted(only_d, key=_key)[:limit]}"
    )
