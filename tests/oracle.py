"""Compare a Spark result with reference SQL run by DuckDB over the same parquet tables."""

from __future__ import annotations

import math
import os

import duckdb

INPUT_TABLES = ("contests", "parties", "candidates", "result_pages", "precinct_reports", "ballots",
                "contest_districts", "recount_ballots")


def duck_rows(base: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in INPUT_TABLES:
        path = os.path.join(base, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(value):
    if isinstance(value, float):
        if math.isnan(value):
            return "nan"
        if math.isinf(value):
            return "inf" if value > 0 else "-inf"
        return round(value, 9)
    if isinstance(value, (list, tuple)):
        return tuple(_norm(v) for v in value)
    return value


def _sort_key(row):
    return tuple((v is None, str(v)) for v in row)


def normalized(rows) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in row) for row in rows), key=_sort_key)


def assert_matches_sql(df, base: str, sql: str) -> None:
    """Same column names and the same bag of rows (floats to 9 decimals)."""
    cols, expected = duck_rows(base, sql)
    assert list(df.columns) == cols, (df.columns, cols)
    got = normalized(tuple(r) for r in df.collect())
    want = normalized(expected)
    assert len(got) == len(want), (len(got), len(want))
    mismatches = [(g, w) for g, w in zip(got, want) if g != w]
    assert not mismatches, mismatches[:5]
