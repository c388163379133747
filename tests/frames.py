"""Comparison of a Spark result with a reference result, row by row on a key."""

from __future__ import annotations

import math

import datetime as dt


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None) if v.tzinfo is None else \
            v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if hasattr(v, "__float__") and not isinstance(v, (int, float, bool)):
        return float(v)
    if isinstance(v, bool):
        return int(v)
    return v


def _same(a, b, rel=1e-7, abs_=1e-7) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, str) or isinstance(b, str):
        return str(a) == str(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        if math.isinf(a) or math.isinf(b):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def to_pandas_rows(df_spark):
    return [r.asDict() for r in df_spark.collect()]


def assert_rows_match(actual: list[dict], expected: list[dict], key: list[str],
                      rel: float = 1e-7, abs_: float = 1e-7) -> None:
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not expected:
        return
    cols = list(expected[0].keys())
    missing = [c for c in cols if c not in actual[0]]
    assert not missing, f"missing columns {missing}"

    def k(r):
        return tuple("\0" if r[c] is None else str(_norm(r[c])) for c in key)

    a_sorted = sorted(actual, key=k)
    e_sorted = sorted(expected, key=k)
    bad = []
    for ra, re_ in zip(a_sorted, e_sorted):
        for c in cols:
            if not _same(ra[c], re_[c], rel, abs_):
                bad.append((k(re_), c, ra[c], re_[c]))
    assert not bad, f"{len(bad)} mismatches, first: {bad[:5]}"


def sql_rows(con, sql: str) -> list[dict]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return [dict(zip(names, row)) for row in cur.fetchall()]


def assert_matches_sql(df_spark, con, sql: str, key: list[str], rel: float = 1e-7,
                       abs_: float = 1e-7) -> None:
    assert_rows_match(to_pandas_rows(df_spark), sql_rows(con, sql), key, rel, abs_)
