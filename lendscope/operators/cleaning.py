"""Reusable cleaning operators, each ``DataFrame -> DataFrame`` for ``DataFrame.transform``.

All are lazy projections or a single keyed shuffle; none collects data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.functions.text import normalize, parse_decimal, parse_integer


def find_column(df: DataFrame, name: str) -> str | None:
    """The stored spelling of ``name``, matched case-insensitively, or None."""
    lowered = name.lower()
    for existing in df.columns:
        if existing.lower() == lowered:
            return existing
    return None


def rename_key(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns; a column that is absent is skipped."""
    present = {old: new for old, new in mapping.items() if find_column(df, old)}
    return df.withColumnsRenamed(present) if present else df


def project_columns(df: DataFrame, columns: Sequence[str | Column] | Mapping[str, str | Column]) -> DataFrame:
    """Select columns in order; a mapping gives output name -> source column (or expression)."""
    if isinstance(columns, Mapping):
        return df.select(*[(F.col(src) if isinstance(src, str) else src).alias(out) for out, src in columns.items()])
    return df.select(*columns)


def cast_safe(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast to ``double`` or ``int`` without failing: unreadable values become NULL.

    Text is read as a decimal number with surrounding whitespace ignored; an int
    target takes the integer part (360.5 gives 360).  Other types use ``try_cast``.
    """
    exprs: dict[str, Column] = {}
    stored = dict(df.dtypes)
    for name, dtype in types.items():
        col = F.col(name)
        if dtype == "double":
            exprs[name] = parse_decimal(col) if stored[name] == "string" else col.try_cast("double")
        elif dtype == "int":
            exprs[name] = parse_integer(col) if stored[name] == "string" else col.try_cast("int")
        else:
            exprs[name] = col.try_cast(dtype)
    return df.withColumns(exprs)


def null_negative(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Negative values become NULL; zero stays."""
    return df.withColumns({c: F.when(F.col(c) >= 0, F.col(c)) for c in cols})


def null_out_of_range(df: DataFrame, bounds: Mapping[str, tuple[float | None, float | None]]) -> DataFrame:
    """Values outside inclusive bounds become NULL; a None bound is open."""
    exprs = {}
    for c, (lo, hi) in bounds.items():
        col = F.col(c)
        ok = F.lit(True)
        if lo is not None:
            ok = ok & (col >= lo)
        if hi is not None:
            ok = ok & (col <= hi)
        exprs[c] = F.when(ok, col)
    return df.withColumns(exprs)


def fill_constant(df: DataFrame, defaults: Mapping[str, object], mark: bool = False) -> DataFrame:
    """Replace NULLs with constants, keeping each column's type.

    ``mark`` adds ``<column>_imputed``: whether the constant stands in for a missing value.
    """
    stored = dict(df.dtypes)
    if mark:
        df = df.withColumns({f"{c}_imputed": F.col(c).isNull() for c in defaults})
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(v).cast(stored[c])) for c, v in defaults.items()})


def filter_required_key(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Drop rows whose key columns hold NULL."""
    cond = F.lit(True)
    for c in cols:
        cond = cond & F.col(c).isNotNull()
    return df.filter(cond)


def normalize_columns(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Strip spaces and upper-case text columns."""
    return df.withColumns({c: normalize(c) for c in cols})


def normalize_if_present(df: DataFrame, cols: Iterable[str]) -> DataFrame:
    """Normalise the listed columns that exist (matched case-insensitively)."""
    present = [find_column(df, c) for c in cols]
    return normalize_columns(df, [c for c in present if c])


def ensure_columns(df: DataFrame, defaults: Mapping[str, object]) -> DataFrame:
    """Append each absent column as a constant; present columns keep their values.

    Presence is tested case-insensitively, since Spark resolves names that way.
    """
    present = {c.lower() for c in df.columns}
    missing = {c: F.lit(v) for c, v in defaults.items() if c.lower() not in present}
    return df.withColumns(missing) if missing else df


def stamp_metadata(df: DataFrame, now: datetime | None = None, column: str = "processing_timestamp",
                   extra: Mapping[str, object] | None = None) -> DataFrame:
    """Append the run time (one value per query) and optional constant columns."""
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    out = df.withColumn(column, ts)
    if extra:
        out = out.withColumns({k: F.lit(v) for k, v in extra.items()})
    return out


LINEAGE_COLUMNS = ("source_path", "ingestion_time")


def dedup_by_key(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column] | None = None) -> DataFrame:
    """Keep one whole row per key; NULL keys count as one key.

    The kept row is the first by ``order_by`` (default: the non-key columns in
    schema order, ascending, NULLs last; run-constant lineage columns are
    skipped), so the choice is the same on every run.  ``row_number() == 1`` is planned with a per-partition group limit
    before the shuffle, so a hot key sends at most one row per map task.
    """
    if order_by is None:
        order_by = [F.col(c).asc_nulls_last() for c in df.columns if c not in keys and c not in LINEAGE_COLUMNS]
    window = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn("_dedup_rank", F.row_number().over(window))
              .filter(F.col("_dedup_rank") == 1)
              .drop("_dedup_rank"))


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop exact repeated rows (a hash aggregate with map-side combine)."""
    return df.distinct()
