"""Order-insensitive comparison of a Spark result with a DuckDB statement."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

FEEDS = ("claim_records", "payment_records", "premium_records", "claim_documents")


def duckdb_rows(sql: str, feed_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in FEEDS:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{feed_dir}/{name}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return cols, rows


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=_key)


def diff(spark_df, sql: str, feed_dir: str, rel_tol: float = 1e-9) -> list[str]:
    """Differences between the Spark DataFrame and the DuckDB statement (empty when equal)."""
    cols, expected = duckdb_rows(sql, feed_dir)
    problems = []
    if list(spark_df.columns) != cols:
        problems.append(f"columns differ: {spark_df.columns} vs {cols}")
        return problems
    got = normalized([tuple(r) for r in spark_df.collect()])
    exp = normalized(expected)
    if len(got) != len(exp):
        problems.append(f"row counts differ: spark {len(got)} vs duckdb {len(exp)}")
    for g, e in zip(got, exp):
        for c, a, b in zip(cols, g, e):
            if isinstance(a, float) and isinstance(b, float):
                if not math.isclose(a, b, rel_tol=rel_tol, abs_tol=1e-6):
                    problems.append(f"{c}: {a} vs {b} in {g}")
            elif a != b:
                problems.append(f"{c}: {a!r} vs {b!r} in {g} / {e}")
        if len(problems) > 10:
            break
    return problems
