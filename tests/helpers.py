"""Shared test helpers: locating the test tables, DuckDB oracles, frame comparison."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ["payment_messages", "cardholders", "labelled_payments", "model_scores",
          "triage_updates", "cities"]


def data_dir(scale: str) -> str:
    """Folder of one scale (``sf0.001``, ``sf0.01``, ``sf0.1``, ``odd``) under TEST_DATA_DIR."""
    root = os.environ["TEST_DATA_DIR"]
    return os.path.join(root, scale)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """In-process DuckDB with every table of ``folder`` as a view, times in UTC."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for name in TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    # Parquet timestamps with a zone come back as TIMESTAMPTZ; compare as plain UTC.
    for name in ["payment_messages", "model_scores", "triage_updates"]:
        cols = con.execute(f"DESCRIBE {name}").fetchall() if _has(con, name) else []
        sel = ", ".join(
            f"timezone('UTC', \"{c[0]}\") AS \"{c[0]}\"" if c[1].startswith("TIMESTAMP WITH")
            else f"\"{c[0]}\"" for c in cols)
        if sel:
            path = os.path.join(folder, f"{name}.parquet")
            con.execute(f"CREATE OR REPLACE VIEW {name} AS SELECT {sel} FROM read_parquet('{path}')")
    return con


def _has(con, name):
    return bool(con.execute(
        "SELECT 1 FROM information_schema.tables WHERE table_name = ?", [name]).fetchall())


def to_pandas(df) -> pd.DataFrame:
    return pd.DataFrame([r.asDict() for r in df.collect()], columns=df.columns)


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        return v.tz_localize(None) if v.tzinfo else v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return v.item()
        except (ValueError, AttributeError):
            return v
    return v


def assert_same_rows(actual: pd.DataFrame, expected: pd.DataFrame, key: list[str],
                     rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Same columns (in order), same keys, and equal values (floats within tolerance)."""
    assert list(actual.columns) == list(expected.columns), (list(actual.columns),
                                                            list(expected.columns))
    assert len(actual) == len(expected), (len(actual), len(expected))
    a = actual.copy()
    e = expected.copy()
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    e = e.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        for i, (x, y) in enumerate(zip(a[c], e[c])):
            x, y = _norm(x), _norm(y)
            if x is None or y is None:
                assert x is None and y is None, (c, i, x, y, a.loc[i, key].tolist())
            elif isinstance(x, float) or isinstance(y, float):
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=abs_tol), (
                    c, i, x, y, a.loc[i, key].tolist())
            else:
                xx = pd.Timestamp(x) if hasattr(x, "year") and not isinstance(x, str) else x
                yy = pd.Timestamp(y) if hasattr(y, "year") and not isinstance(y, str) else y
                assert xx == yy, (c, i, x, y, a.loc[i, key].tolist())
