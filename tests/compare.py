"""Comparing a Spark result with a DuckDB result, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("corpus_files", "doc_messages", "export_lines", "gold_labels")


def duckdb_rows(tables_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v.isoformat())
    if isinstance(v, (list, tuple)):
        return ("arr", tuple(_norm(x) for x in v))
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if isinstance(v, bool):
        return ("b", v)
    if isinstance(v, int):
        return ("i", v)
    if v is None:
        return ("null",)
    return ("s", str(v))


def _key(row):
    # Floats are left out of the sort key so that tiny differences do not reorder rows.
    return tuple(("f",) if x[0] == "f" else x for x in row)


def _close(a, b, rel=1e-9, abs_tol=1e-9):
    if a[0] == "f" and b[0] in ("f", "i"):
        return math.isclose(a[1], float(b[1]), rel_tol=rel, abs_tol=abs_tol)
    if b[0] == "f" and a[0] == "i":
        return math.isclose(float(a[1]), b[1], rel_tol=rel, abs_tol=abs_tol)
    if a[0] == "arr" and b[0] == "arr":
        return len(a[1]) == len(b[1]) and all(_close(x, y) for x, y in zip(a[1], b[1]))
    return a == b


def differences(spark_rows: list[tuple], sql_rows: list[tuple], limit: int = 5) -> list[str]:
    """Human-readable differences between two row lists (empty when they match)."""
    a = sorted((tuple(_norm(v) for v in r) for r in spark_rows), key=_key)
    b = sorted((tuple(_norm(v) for v in r) for r in sql_rows), key=_key)
    if len(a) != len(b):
        return [f"row counts differ: spark {len(a)}, sql {len(b)}"]
    out = []
    for x, y in zip(a, b):
        if len(x) != len(y) or not all(_close(p, q) for p, q in zip(x, y)):
            out.append(f"spark {x} != sql {y}")
            if len(out) >= limit:
                break
    return out
