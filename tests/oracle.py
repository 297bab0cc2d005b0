"""Compare a job's rows with DuckDB's answer to the SQL stored beside the job's code."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os
from pathlib import Path

import duckdb

import trackport

SQL_ROOT = Path(trackport.__file__).parent


def sql_files() -> dict[str, Path]:
    return {p.stem: p for p in sorted(SQL_ROOT.rglob("*.sql"))}


def duckdb_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(root, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW \"{name}\" AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(value):
    if isinstance(value, (list, tuple)):
        return tuple(norm(v) for v in value)
    if isinstance(value, decimal.Decimal):
        return int(value) if value == value.to_integral_value() else float(value)
    if isinstance(value, float):
        return round(value, 9)
    if isinstance(value, dt.datetime):
        return value.replace(tzinfo=None).isoformat()
    if isinstance(value, dt.date):
        return value.isoformat()
    return value


def sort_key(row: tuple):
    return tuple((v is None, repr(v)) for v in row)


def normalised(rows) -> list[tuple]:
    return sorted((tuple(norm(v) for v in row) for row in rows), key=sort_key)


def assert_same_rows(spark_rows, duck_rows, label: str = "") -> None:
    a, b = normalised(spark_rows), normalised(duck_rows)
    if a != b:
        only_a = [r for r in a if r not in b][:5]
        only_b = [r for r in b if r not in a][:5]
        raise AssertionError(f"{label}: {len(a)} rows vs {len(b)} expected\n"
                             f"only in job: {only_a}\nonly in SQL: {only_b}")
