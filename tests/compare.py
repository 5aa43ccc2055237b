"""Comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import math

import duckdb
import numpy as np
import pandas as pd

TABLES = ["card_transactions", "export_lines", "us_states", "card_feed"]


def duckdb_result(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        con.sql(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con.sql(sql).df()


def _norm(v):
    if isinstance(v, np.generic):
        v = v.item()
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in list(v))
    if isinstance(v, (pd.Timestamp, datetime.datetime, datetime.date)):
        return str(pd.Timestamp(v))
    if v is pd.NA:
        return None
    return v


def _rows(df: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in df[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _key(row: tuple):
    return tuple((v is None, str(type(v)), v if not isinstance(v, float) else round(v, 6)) for v in row)


def diff_frames(got: pd.DataFrame, want: pd.DataFrame, rel: float = 1e-9, abs_tol: float = 1e-9) -> list[str]:
    """Differences between two results as multisets of rows (order ignored)."""
    problems = []
    if list(got.columns) != list(want.columns):
        return [f"columns differ: {list(got.columns)} != {list(want.columns)}"]
    if len(got) != len(want):
        problems.append(f"row counts differ: {len(got)} != {len(want)}")
    cols = list(got.columns)
    g = sorted(_rows(got, cols), key=_key)
    w = sorted(_rows(want, cols), key=_key)
    for a, b in zip(g, w):
        for c, x, y in zip(cols, a, b):
            if isinstance(x, float) and isinstance(y, (float, int)) and y is not None:
                if not math.isclose(x, float(y), rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {x} != {y} in {a}")
            elif isinstance(y, float) and isinstance(x, int):
                if not math.isclose(float(x), y, rel_tol=rel, abs_tol=abs_tol):
                    problems.append(f"{c}: {x} != {y}")
            elif x != y:
                problems.append(f"{c}: {x!r} != {y!r}")
        if len(problems) > 20:
            break
    return problems
