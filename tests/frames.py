"""Compare a Spark result with a DuckDB result: same columns, same rows, doubles within tolerance."""

from __future__ import annotations

import duckdb
import numpy as np
import pandas as pd

PROJECT_TABLES = ["ticks", "minute_bars", "bar_responses", "asset_configs", "source_pages",
                  "ticker_details", "progress_files", "stored_bars"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in PROJECT_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    return con


def _text(v):
    if v is None:
        return None
    if isinstance(v, float) and np.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        v = v.tz_convert(None) if v.tzinfo is not None else v
        return v.strftime("%Y-%m-%d") if v == v.normalize() and v.microsecond == 0 else v.isoformat(sep=" ")
    if hasattr(v, "isoformat") and not isinstance(v, str):
        if hasattr(v, "hour"):
            v = pd.Timestamp(v)
            return _text(v)
        return v.isoformat()
    if isinstance(v, (list, np.ndarray)):
        return str(list(v))
    return str(v)


def frames_match(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-9) -> str | None:
    """None when equal; otherwise a description of the first difference."""
    if list(got.columns) != list(want.columns):
        return f"columns differ: {list(got.columns)} vs {list(want.columns)}"
    if len(got) != len(want):
        return f"row counts differ: {len(got)} vs {len(want)}"
    floats = [c for c in got.columns if pd.api.types.is_float_dtype(got[c]) or pd.api.types.is_float_dtype(want[c])]
    others = [c for c in got.columns if c not in floats]

    def prep(df):
        out = pd.DataFrame({c: df[c].astype(object).map(_text) for c in others})
        for c in floats:
            out[c] = pd.to_numeric(df[c], errors="coerce").astype(float)
        return out.sort_values(others + floats, na_position="first", key=lambda s: s.fillna("\x00") if s.dtype == object else s).reset_index(drop=True)

    a, b = prep(got), prep(want)
    for c in others:
        bad = ~((a[c] == b[c]) | (a[c].isna() & b[c].isna()))
        if bad.any():
            i = int(bad.to_numpy().argmax())
            return f"column {c} differs at row {i}: {a.iloc[i].to_dict()} vs {b.iloc[i].to_dict()}"
    for c in floats:
        x, y = a[c].to_numpy(), b[c].to_numpy()
        ok = np.isclose(x, y, rtol=rtol, atol=1e-12) | (np.isnan(x) & np.isnan(y))
        if not ok.all():
            i = int(np.argmin(ok))
            return f"double column {c} differs at row {i}: {x[i]} vs {y[i]}"
    return None
