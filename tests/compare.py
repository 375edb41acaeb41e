"""Order-insensitive comparison of query results with reference results."""

import datetime
import math
import os

import duckdb
import pandas as pd

TABLES = ["landing_files", "payment_lines", "file_tracker", "dq_metrics"]


def run_reference(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(data_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    columns = [d[0] for d in cur.description]
    return pd.DataFrame(cur.fetchall(), columns=columns, dtype=object)


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return value
    if isinstance(value, pd.Timestamp):
        value = value.to_pydatetime()
    if isinstance(value, datetime.datetime):
        value = value.replace(tzinfo=None)
        if value.time() == datetime.time(0):
            return value.date().isoformat()
        return value.isoformat()
    if isinstance(value, datetime.date):
        return value.isoformat()
    if hasattr(value, "item"):
        return _norm(value.item())
    return value


def _rows(frame: pd.DataFrame) -> list[tuple]:
    out = []
    for rec in frame.astype(object).itertuples(index=False, name=None):
        out.append(tuple(None if (v is pd.NA or v is pd.NaT or (isinstance(v, float) and math.isnan(v) and False)) else _norm(v) for v in rec))
    return out


def _sort_key(row):
    key = []
    for v in row:
        if v is None:
            key.append((0, 0.0, ""))
        elif isinstance(v, (int, float)) and not isinstance(v, bool):
            key.append((1, round(float(v), 6), ""))
        else:
            key.append((2, 0.0, str(v)))
    return tuple(key)


def _close(a, b, rel=1e-9, abs_tol=1e-6) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None or isinstance(a, str) or isinstance(b, str):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, rel=1e-9, abs_tol=1e-6) -> None:
    assert list(actual.columns) == list(expected.columns), (list(actual.columns), list(expected.columns))
    assert len(actual) == len(expected), f"row counts differ: {len(actual)} vs {len(expected)}"
    got = sorted(_rows(actual), key=_sort_key)
    want = sorted(_rows(expected), key=_sort_key)
    for i, (g, w) in enumerate(zip(got, want)):
        for c, a, b in zip(actual.columns, g, w):
            assert _close(a, b, rel, abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n{g}\n{w}"


def spark_rows(df) -> pd.DataFrame:
    rows = df.collect()
    return pd.DataFrame([tuple(r) for r in rows], columns=df.columns, dtype=object)
