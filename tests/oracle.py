"""Compare a Spark result with the same result computed by DuckDB SQL."""

from __future__ import annotations

import datetime as dt
import glob
import math
import os
import tempfile

import duckdb
import numpy as np
import pandas as pd


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every parquet table of a folder as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(data_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Normalise one cell for comparison (floats kept for tolerance checks)."""
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (np.floating,)):
        v = float(v)
        return None if math.isnan(v) else v
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.bool_,)):
        return bool(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, np.ndarray):
        return tuple(_norm(x) for x in v.tolist())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple((k, _norm(x)) for k, x in sorted(v.items()))
    if hasattr(v, "asDict"):
        return tuple((k, _norm(x)) for k, x in sorted(v.asDict().items()))
    return v


def _sort_key(row, float_digits=4):
    def k(v):
        if v is None:
            return (0, "")
        if isinstance(v, float):
            return (1, f"{round(v, float_digits):.{float_digits}f}")
        if isinstance(v, tuple):
            return (2, str(tuple(k(x) for x in v)))
        return (3, str(v))
    return tuple(k(v) for v in row)


def _close(a, b, rel, abs_):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) or isinstance(b, float):
        if isinstance(a, bool) or isinstance(b, bool):
            return a == b
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel, abs_) for x, y in zip(a, b))
    if isinstance(a, dt.datetime) and isinstance(b, dt.date) and not isinstance(b, dt.datetime):
        return a.date() == b
    if isinstance(b, dt.datetime) and isinstance(a, dt.date) and not isinstance(a, dt.datetime):
        return b.date() == a
    return a == b


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(_norm(v) for v in rec) for rec in pdf[columns].itertuples(index=False, name=None)]


def spark_rows(sdf) -> tuple[list[str], list[tuple]]:
    cols = sdf.columns
    return cols, [tuple(_norm(r[c]) for c in cols) for r in sdf.collect()]


def _assert_same_large(sdf, sql: str, data_dir: str) -> int:
    """Bag comparison inside DuckDB for large results (no floating-point columns)."""
    out = tempfile.mkdtemp(prefix="oracle-")
    path = os.path.join(out, "result")
    sdf.write.parquet(path)
    con = duck(data_dir)
    con.execute(f"CREATE VIEW result AS SELECT * FROM read_parquet('{path}/*.parquet')")
    cols = ", ".join(sdf.columns)
    n_a = con.sql("SELECT count(*) FROM result").fetchall()[0][0]
    n_e = con.sql(f"SELECT count(*) FROM ({sql})").fetchall()[0][0]
    assert n_a == n_e, f"row count {n_a} != {n_e}"
    extra = con.sql(f"SELECT count(*) FROM (SELECT {cols} FROM result EXCEPT ALL SELECT {cols} FROM ({sql}))")
    missing = con.sql(f"SELECT count(*) FROM (SELECT {cols} FROM ({sql}) EXCEPT ALL SELECT {cols} FROM result)")
    assert extra.fetchall()[0][0] == 0 and missing.fetchall()[0][0] == 0, "rows differ"
    return n_a


def assert_same(sdf, sql: str, data_dir: str, rel: float = 1e-6, abs_: float = 1e-6,
                ordered: bool = False, large: bool = False) -> int:
    """Assert a Spark DataFrame equals the SQL result as a bag of rows.

    Columns are matched by name; floats compare with a tolerance. Returns the
    number of rows compared. ``large`` compares inside DuckDB instead (exact,
    for results without floating-point columns).
    """
    if large:
        return _assert_same_large(sdf, sql, data_dir)
    cols, actual = spark_rows(sdf)
    expected_df = duck(data_dir).sql(sql).df()
    missing = set(cols) ^ set(expected_df.columns)
    assert not missing, f"column names differ: {missing}"
    expected = rows_of(expected_df, cols)
    assert len(actual) == len(expected), f"row count {len(actual)} != {len(expected)}"
    if not ordered:
        actual = sorted(actual, key=_sort_key)
        expected = sorted(expected, key=_sort_key)
    for i, (a, e) in enumerate(zip(actual, expected)):
        for c, x, y in zip(cols, a, e):
            assert _close(x, y, rel, abs_), f"row {i} column {c}: spark={x!r} sql={y!r}\n{a}\n{e}"
    return len(actual)
