"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import glob
import math
import os

import duckdb
import pandas as pd


def duck_frame(sql: str, folder: str) -> pd.DataFrame:
    """Run ``sql`` with every table of ``folder`` registered as a view."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.splitext(os.path.basename(path))[0]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and (math.isnan(v)):
        return None
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            v = v.item()
        except (ValueError, AttributeError):
            pass
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime()
    if v is pd.NaT:
        return None
    return v


def _close(a, b, rel: float, abs_: float) -> bool:
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if hasattr(a, "year") and hasattr(b, "year") and not isinstance(a, str):
        return pd.Timestamp(a) == pd.Timestamp(b)
    return a == b


def mismatches(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
               rel: float = 1e-7, abs_: float = 1e-9, limit: int = 10) -> list[str]:
    """Differences between two frames matched on ``key`` (empty when equal)."""
    problems = []
    if sorted(actual.columns) != sorted(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    if actual.duplicated(key).any():
        problems.append(f"actual repeats a key: {actual[actual.duplicated(key)].head(3)}")
    if len(actual) != len(expected):
        problems.append(f"row counts differ: {len(actual)} vs {len(expected)}")

    def keyed(df):
        out = {}
        for rec in df.to_dict("records"):
            k = tuple(str(pd.Timestamp(rec[c]).date()) if hasattr(rec[c], "year")
                      and not isinstance(rec[c], str) else _norm(rec[c]) for c in key)
            out[k] = rec
        return out

    a, e = keyed(actual), keyed(expected)
    for k in sorted(set(e) - set(a), key=str)[:limit]:
        problems.append(f"missing key {k}")
    for k in sorted(set(a) - set(e), key=str)[:limit]:
        problems.append(f"extra key {k}")
    for k in sorted(set(a) & set(e), key=str):
        for c in expected.columns:
            if not _close(a[k][c], e[k][c], rel, abs_):
                problems.append(f"{k} {c}: {a[k][c]!r} vs {e[k][c]!r}")
                if len(problems) >= limit:
                    return problems
    return problems
