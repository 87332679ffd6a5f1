"""Helpers to compare query results with expected results."""

from __future__ import annotations

import decimal

import duckdb
import numpy as np
import pandas as pd

from freightlens.sources.tables import REQUIRED_TABLES


def duckdb_frame(data_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for name in REQUIRED_TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{data_dir}/{name}.parquet')")
    return con.execute(sql).df()


def _normal(s: pd.Series) -> pd.Series:
    if s.dtype == object and s.map(lambda v: isinstance(v, decimal.Decimal)).any():
        return s.map(lambda v: None if v is None else float(v)).astype("float64")
    if pd.api.types.is_datetime64_any_dtype(s):
        return pd.to_datetime(s).dt.tz_localize(None) if getattr(s.dt, "tz", None) else pd.to_datetime(s)
    if s.dtype == object and s.map(lambda v: hasattr(v, "isoformat") and not isinstance(v, str)).any():
        return pd.to_datetime(s)
    if pd.api.types.is_bool_dtype(s) or pd.api.types.is_numeric_dtype(s):
        return s.astype("float64")
    return s


def _last_digit(values: np.ndarray) -> float:
    """One unit in the last digit when every value is rounded to at most two decimals, else 0.

    Two engines may round a value that sits exactly on a rounding boundary in
    different directions; that is the only difference this allows.
    """
    finite = values[np.isfinite(values)]
    if np.all(finite == np.round(finite)):
        return 0.0  # counts, ranks and flags are compared exactly
    for digits in (1, 2):
        if finite.size and np.allclose(finite, np.round(finite, digits), atol=1e-9, rtol=0):
            return 10.0 ** -digits + 1e-9
    return 0.0


def _integral(s: pd.Series) -> bool:
    v = s.to_numpy(dtype="float64")
    v = v[np.isfinite(v)]
    return bool(np.all(v == np.round(v)))


def _text(s: pd.Series) -> pd.Series:
    if pd.api.types.is_float_dtype(s):
        return s.map(lambda v: "" if pd.isna(v) else f"{v:.4f}")
    return s.astype(str)


def _sorted(df: pd.DataFrame, keys: list[str]) -> pd.DataFrame:
    text = pd.DataFrame({c: _text(df[c]) for c in keys})
    return df.iloc[np.lexsort([text[c] for c in reversed(keys)])].reset_index(drop=True)


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, atol: float = 1e-6, rtol: float = 1e-9) -> None:
    """Same columns and the same multiset of rows (floats within tolerance)."""
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    g = got.apply(_normal).copy()
    w = want.apply(_normal).copy()
    keys = [c for c in g.columns if not pd.api.types.is_float_dtype(g[c]) or _integral(g[c])] or list(g.columns)
    g = _sorted(g, keys)
    w = _sorted(w, keys)
    for c in g.columns:
        if pd.api.types.is_float_dtype(g[c]) or pd.api.types.is_float_dtype(w[c]):
            a, b = g[c].astype("float64").to_numpy(), w[c].astype("float64").to_numpy()
            same = np.isclose(a, b, atol=max(atol, _last_digit(b)), rtol=rtol, equal_nan=True)
            assert same.all(), f"column {c}: {a[~same][:5]} vs {b[~same][:5]}"
        elif pd.api.types.is_datetime64_any_dtype(g[c]):
            assert ((g[c] == w[c]) | (g[c].isna() & w[c].isna())).all(), f"column {c}"
        else:
            ga = g[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            wa = w[c].map(lambda v: None if v is None or (isinstance(v, float) and np.isnan(v)) else v)
            diff = [(x, y) for x, y in zip(ga, wa) if x != y]
            assert not diff, f"column {c}: {diff[:5]}"
