"""Helpers shared by the tests: data location and result comparison with reference SQL."""

from __future__ import annotations

import math
import os
from datetime import date

import duckdb
import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

RAW = ("applicant_profiles", "credit_applications", "credit_history", "loan_details", "economic_indicators")


def data_dir(scale: str) -> str:
    """Folder of one scale's tables under TEST_DATA_DIR (which has no default)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def run_sql(sql: str, folder: str) -> pd.DataFrame:
    """Run reference SQL with each raw table registered as a view of its Parquet file."""
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in RAW:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con.execute(sql).df()


def _normalise(frame: pd.DataFrame) -> pd.DataFrame:
    out = frame.copy()
    for c in out.columns:
        s = out[c]
        if isinstance(s.dtype, pd.DatetimeTZDtype):
            out[c] = s.dt.tz_convert("UTC").dt.tz_localize(None)
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            out[c] = out[c].astype("datetime64[us]")
        if len(s) and isinstance(s.iloc[0], (list, np.ndarray)):
            out[c] = [", ".join(map(str, v)) for v in s]
        if len(s) and type(s.iloc[0]) is date:
            out[c] = pd.to_datetime(s).astype("datetime64[us]")
    return out


def _cell_equal(a, b, rel: float, abs_tol: float) -> bool:
    a_null = a is None or (isinstance(a, float) and math.isnan(a)) or a is pd.NaT
    b_null = b is None or (isinstance(b, float) and math.isnan(b)) or b is pd.NaT
    try:
        a_null = a_null or bool(pd.isna(a))
        b_null = b_null or bool(pd.isna(b))
    except (TypeError, ValueError):
        pass
    if a_null or b_null:
        return a_null and b_null
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_tol)
    return a == b


def _sorted(frame: pd.DataFrame) -> pd.DataFrame:
    """Rows in a canonical order (by their text form) so two results compare row by row."""
    keys = frame.map(_sort_text).apply(tuple, axis=1).tolist()
    order = sorted(range(len(keys)), key=keys.__getitem__)
    return frame.iloc[order].reset_index(drop=True)


def _sort_text(v) -> str:
    try:
        if pd.isna(v):
            return "\uffff"
    except (TypeError, ValueError):
        pass
    if isinstance(v, float):
        return str(int(v)) if v.is_integer() else f"{v:.6g}"
    return str(v)


def assert_same(spark_df: DataFrame, expected: pd.DataFrame, ignore: tuple[str, ...] = (),
                rel: float = 1e-9, abs_tol: float = 1e-9) -> None:
    """Spark result equals the expected rows as a multiset, columns matched by name."""
    cols = [c for c in spark_df.columns if c not in ignore]
    got = _normalise(spark_df.select(*cols).toPandas())
    exp = _normalise(expected[[c for c in cols]])
    assert len(got) == len(exp), f"row count {len(got)} != {len(exp)}"
    got = _sorted(got)
    exp = _sorted(exp)
    for i in range(len(got)):
        for c in cols:
            a, b = got.at[i, c], exp.at[i, c]
            assert _cell_equal(a, b, rel, abs_tol), f"row {i} column {c}: {a!r} != {b!r}\n{got.iloc[i]}\n{exp.iloc[i]}"
