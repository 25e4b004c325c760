"""Compare a Spark result with a DuckDB statement over the same Parquet tables, as multisets."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["posts", "post_refs", "messages", "telemetry", "device_events", "connections", "track_terms"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return v
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return int(v.value // 1000)
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        return tuple(_norm_value(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm_value(x) for x in v)
    if isinstance(v, (bool,)):
        return bool(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    return v


def _rows(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    pdf = pdf[columns].astype(object)
    out = []
    for rec in pdf.itertuples(index=False, name=None):
        vals = []
        for v in rec:
            vals.append(_norm_value(v))
        out.append(tuple(vals))
    return out


def _key(row):
    return tuple((x is None, isinstance(x, (int, float)) and not isinstance(x, bool),
                  round(x, 3) if isinstance(x, float) else (x if x is not None else 0))
                 if not isinstance(x, (int, float)) or isinstance(x, bool)
                 else (False, True, round(float(x), 3)) for x in row)


def _same(a, b) -> bool:
    if len(a) != len(b):
        return False
    for x, y in zip(a, b):
        if isinstance(x, (int, float)) and isinstance(y, (int, float)) \
                and not isinstance(x, bool) and not isinstance(y, bool):
            if not math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9):
                return False
        elif x != y:
            return False
    return True


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, _rows(df.toPandas(), df.columns)


def compare(df, con: duckdb.DuckDBPyConnection, sql: str) -> tuple[bool, str]:
    cols, got = spark_rows(df)
    exp_pdf = con.execute(sql).df()
    if list(exp_pdf.columns) != cols:
        return False, f"columns differ: spark {cols} vs sql {list(exp_pdf.columns)}"
    exp = _rows(exp_pdf, cols)
    got_s, exp_s = sorted(got, key=_key), sorted(exp, key=_key)
    if len(got_s) == len(exp_s) and all(_same(a, b) for a, b in zip(got_s, exp_s)):
        return True, f"{len(got)} rows"
    exp_set, got_set = set(exp_s), set(got_s)
    extra = [r for r in got_s if r not in exp_set][:3]
    missing = [r for r in exp_s if r not in got_set][:3]
    return False, f"spark {len(got)} vs sql {len(exp)} rows; extra {extra}; missing {missing}"
