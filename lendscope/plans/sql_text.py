"""Building blocks for the reference SQL that tests compare the Spark jobs against.

The reference SQL restates each rule independently in portable SQL (it runs on
an embedded engine over the same raw tables).  These helpers spell the shared
text rules once so every statement reads them the same way.
"""

from __future__ import annotations

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_REGEX = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def norm(col: str) -> str:
    """SQL for: strip U+0020 at both ends, Unicode upper case, ß as SS."""
    return f"upper(replace(regexp_replace({col}, '^ +| +$', '', 'g'), 'ß', 'SS'))"


def dec(col: str) -> str:
    """SQL for: read text as a decimal number, surrounding whitespace ignored, else NULL."""
    t = f"regexp_replace(CAST({col} AS VARCHAR), '^\\s+|\\s+$', '', 'g')"
    return f"(CASE WHEN regexp_matches({t}, '{DECIMAL_REGEX}') THEN TRY_CAST({t} AS DOUBLE) END)"


def integer_part(col: str) -> str:
    """SQL for: integer part of the decimal reading."""
    return f"TRY_CAST(trunc({dec(col)}) AS INTEGER)"


def order_list(cols: list[str]) -> str:
    return ", ".join(f"{c} ASC NULLS LAST" for c in cols)
