"""Compare a Spark DataFrame with a DuckDB query over the same Parquet tables, as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from collections import Counter
from pathlib import Path

import duckdb


def normalise(value, digits: int = 6):
    if value is None:
        return None
    if isinstance(value, bool):
        return value
    if isinstance(value, decimal.Decimal):
        value = float(value)
    if isinstance(value, float):
        if value != value:
            return "nan"
        r = round(value, digits)
        return 0.0 if r == 0 else r
    if isinstance(value, dt.timedelta):
        return round(value.total_seconds(), 6)
    if isinstance(value, (dt.datetime, dt.date, dt.time)):
        return value.isoformat()
    return value


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for p in sorted(Path(folder).glob("*.parquet")):
        con.execute(f"CREATE VIEW {p.stem} AS SELECT * FROM read_parquet('{p}')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    rows = cur.fetchall()
    con.close()
    return names, rows


def as_multiset(rows, digits: int = 6) -> Counter:
    return Counter(tuple(normalise(v, digits) for v in row) for row in rows)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6)
    return a == b


def _close_match(got_rows, expected_rows) -> bool:
    """Pairwise match after sorting on coarsely rounded values, floats within tolerance."""
    if len(got_rows) != len(expected_rows):
        return False

    def key(row):
        return tuple((v is None, str(normalise(v, 2))) for v in row)

    a = sorted((tuple(normalise(v, 12) for v in r) for r in got_rows), key=key)
    b = sorted((tuple(normalise(v, 12) for v in r) for r in expected_rows), key=key)
    return all(all(_close(x, y) for x, y in zip(ra, rb)) for ra, rb in zip(a, b))


def diff_with_sql(df, folder: str, sql: str, digits: int = 6) -> str | None:
    """None when equal, else a short description of the first differences."""
    names, expected = duckdb_rows(folder, sql)
    got_names = df.columns
    if [n.lower() for n in names] != [n.lower() for n in got_names]:
        return f"columns differ: spark={got_names} sql={names}"
    got_rows = df.collect()
    got = as_multiset(got_rows, digits)
    want = as_multiset(expected, digits)
    if got == want:
        return None
    if _close_match(got_rows, expected):
        return None
    extra = list((got - want).items())[:3]
    missing = list((want - got).items())[:3]
    return f"rows differ: spark={sum(got.values())} sql={sum(want.values())}; only spark {extra}; only sql {missing}"
