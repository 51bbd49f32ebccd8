"""Compare a Spark query with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ("reviews", "tastings", "catalog", "members", "requests", "record_lines",
          "trade_pages", "friend_edges", "play_log", "lexicon", "genre_rules")


def run_sql(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.ndarray, list, tuple)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return _norm(v.item())
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, list) or isinstance(b, list):
        return (isinstance(a, list) and isinstance(b, list) and len(a) == len(b)
                and all(_close(x, y, rel, abs_) for x, y in zip(a, b)))
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "isoformat") and hasattr(b, "isoformat"):
        width = 19 if (hasattr(a, "hour") and hasattr(b, "hour")) else 10
        return str(a)[:width] == str(b)[:width]
    return a == b


def _sort_key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            out.append((1, round(float(v), 9), ""))
        else:
            out.append((2, 0.0, str(v)))
    return tuple(out)


def assert_same(spark_df, expected: pd.DataFrame, keys: list[str] | None = None,
                rel: float = 1e-6, abs_: float = 1e-9) -> None:
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    assert len(got) == len(expected), (len(got), len(expected))
    cols = list(got.columns)
    order = keys or cols
    g_rows = [[_norm(v) for v in r] for r in got[cols].itertuples(index=False, name=None)]
    e_rows = [[_norm(v) for v in r] for r in expected[cols].itertuples(index=False, name=None)]
    idx = [cols.index(k) for k in order]
    g_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    e_rows.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    bad = []
    for g, e in zip(g_rows, e_rows):
        for c, a, b in zip(cols, g, e):
            if not _close(a, b, rel, abs_):
                bad.append((c, a, b, [g[i] for i in idx]))
                break
        if len(bad) >= 5:
            break
    assert not bad, f"mismatches: {bad}"
