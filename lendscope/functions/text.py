"""Text normalisation and safe parsing, as JVM-side column expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# A plain decimal number: optional sign, digits with an optional fraction, optional exponent.
DECIMAL_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def normalize(c: ColumnOrName) -> Column:
    """Strip U+0020 at both ends, then upper-case (Unicode rules, so ß becomes SS).

    Tabs and U+00A0 are not spaces here and stay; NULL stays NULL.
    """
    return F.upper(F.trim(_col(c)))


def recode_sentinel(c: ColumnOrName, sentinel: str, replacement: str) -> Column:
    """Replace a value matching ``sentinel`` exactly (before any trimming), normalise the rest."""
    col = _col(c)
    return F.when(col == F.lit(sentinel), F.lit(replacement)).otherwise(normalize(col))


def blank_to_unknown(c: ColumnOrName, unknown: str = "UNKNOWN") -> Column:
    """NULL, or empty once U+0020 is stripped, becomes ``unknown``."""
    col = _col(c)
    return F.when(col.isNull() | (F.trim(col) == F.lit("")), F.lit(unknown)).otherwise(col)


def parse_decimal(c: ColumnOrName) -> Column:
    """Read text as a decimal number; surrounding whitespace is ignored.

    Exponent form is accepted; anything else ('5,400', 'n/a', '', 'NaN') gives NULL.
    Numeric columns pass through as doubles.
    """
    col = _col(c)
    text = F.regexp_replace(col.cast("string"), r"^\s+|\s+$", "")
    return F.when(text.rlike(DECIMAL_PATTERN), text.try_cast("double"))


def parse_integer(c: ColumnOrName) -> Column:
    """Integer part of a decimal reading of the text (360.5 gives 360); NULL when unreadable."""
    return parse_decimal(c).try_cast("int")
