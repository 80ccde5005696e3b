"""Risk rules as column expressions.

Each rule is a ``when`` chain tried in order.  A NULL input makes every
comparison false, so it falls through to the last label; callers that want a
separate label for missing data pass ``unknown_label``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str

# Credit score band labels, lowest band first, in the silver and the gold spelling.
SILVER_BAND_LABELS = ("POOR", "FAIR", "GOOD", "VERY_GOOD", "EXCELLENT")
GOLD_BAND_LABELS = ("Poor", "Fair", "Good", "Very Good", "Excellent")
# Upper score bounds of the first four bands: below 580, up to 669, up to 739, up to 799.
BAND_BOUNDS = (580, 669, 739, 799)

# Risk category labels (high, medium, low) in the silver and the fact spelling.
SILVER_RISK_LABELS = ("HIGH_RISK", "MEDIUM_RISK", "LOW_RISK")
FACT_RISK_LABELS = ("High", "Medium", "Low")
# High risk below this score or above this DTI; medium risk up to the medium score bound.
HIGH_RISK_SCORE_BELOW = 600
HIGH_RISK_DTI_ABOVE = 40
MEDIUM_RISK_SCORE_UPTO = 700

# Expected default probability per risk category: high, medium, low.
DEFAULT_PROBABILITIES = (0.35, 0.20, 0.05)

# Loan size: below 100000 small, below 500000 medium, else large.
LOAN_SIZE_LABELS = ("SMALL", "MEDIUM", "LARGE")
LOAN_SIZE_BOUNDS = (100000, 500000)
# Regional average interest rate: below 3 low, below 6 medium, else high.
RATE_LABELS = ("LOW_RATE", "MEDIUM_RATE", "HIGH_RATE")
RATE_BOUNDS = (3, 6)
# Regional average property value: below 100000 low, below 500000 medium, else high.
PROPERTY_VALUE_LABELS = ("LOW_VALUE", "MEDIUM_VALUE", "HIGH_VALUE")
PROPERTY_VALUE_BOUNDS = (100000, 500000)


def _col(c: ColumnOrName) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _three_way(value: Column, bounds: tuple[float, float], labels: tuple[str, str, str],
               unknown_label: str | None) -> Column:
    expr = F.when(value < bounds[0], F.lit(labels[0])).when(value < bounds[1], F.lit(labels[1]))
    if unknown_label is not None:
        expr = expr.when(value.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(labels[2]))


def credit_score_band(score: ColumnOrName, labels: tuple[str, ...] = SILVER_BAND_LABELS,
                      unknown_label: str | None = None) -> Column:
    """Band a credit score: < 580, <= 669, <= 739, <= 799, else the top band."""
    s = _col(score)
    expr = (F.when(s < BAND_BOUNDS[0], F.lit(labels[0]))
            .when(s <= BAND_BOUNDS[1], F.lit(labels[1]))
            .when(s <= BAND_BOUNDS[2], F.lit(labels[2]))
            .when(s <= BAND_BOUNDS[3], F.lit(labels[3])))
    if unknown_label is not None:
        expr = expr.when(s.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(labels[4]))


def risk_category(score: ColumnOrName, dti: ColumnOrName, labels: tuple[str, ...] = SILVER_RISK_LABELS,
                  unknown_label: str | None = None) -> Column:
    """High when score < 600 or DTI > 40; else medium when score <= 700; else low."""
    s, d = _col(score), _col(dti)
    expr = (F.when((s < HIGH_RISK_SCORE_BELOW) | (d > HIGH_RISK_DTI_ABOVE), F.lit(labels[0]))
            .when(s <= MEDIUM_RISK_SCORE_UPTO, F.lit(labels[1])))
    if unknown_label is not None:
        expr = expr.when(s.isNull(), F.lit(unknown_label))
    return expr.otherwise(F.lit(labels[2]))


def loan_size_category(amount: ColumnOrName) -> Column:
    """SMALL below 100000, MEDIUM below 500000, else LARGE (NULL and NaN are LARGE)."""
    return _three_way(_col(amount), LOAN_SIZE_BOUNDS, LOAN_SIZE_LABELS, None)


def interest_rate_category(rate: ColumnOrName) -> Column:
    """LOW_RATE below 3, MEDIUM_RATE below 6, else HIGH_RATE."""
    return _three_way(_col(rate), RATE_BOUNDS, RATE_LABELS, None)


def property_value_category(value: ColumnOrName) -> Column:
    """LOW_VALUE below 100000, MEDIUM_VALUE below 500000, else HIGH_VALUE."""
    return _three_way(_col(value), PROPERTY_VALUE_BOUNDS, PROPERTY_VALUE_LABELS, None)


def loan_to_income_ratio(amount: ColumnOrName, income: ColumnOrName) -> Column:
    """amount / income when income > 0, else 0.0; not rounded.  NULL amount stays NULL."""
    a, i = _col(amount), _col(income)
    return F.when(i > 0, a.cast("double") / i.cast("double")).otherwise(F.lit(0.0))


def expected_default_probability(category: ColumnOrName,
                                 labels: tuple[str, ...] = SILVER_RISK_LABELS) -> Column:
    """A lookup by risk category (0.35, 0.20, 0.05), not a model."""
    c = _col(category)
    return (F.when(c == F.lit(labels[0]), F.lit(DEFAULT_PROBABILITIES[0]))
            .when(c == F.lit(labels[1]), F.lit(DEFAULT_PROBABILITIES[1]))
            .otherwise(F.lit(DEFAULT_PROBABILITIES[2])))


def risk_score(score: ColumnOrName, dti: ColumnOrName) -> Column:
    """An uncalibrated 0..100 risk index.

    70 points scale linearly from a score of 850 (0) down to 300 (70); up to 30
    more come from DTI, half a point per percent, capped at 60%.  Lower scores
    and higher DTI never lower the index.  Scores are clamped to 300..850 and a
    missing DTI counts as 0.
    """
    s = F.least(F.greatest(_col(score).cast("double"), F.lit(300.0)), F.lit(850.0))
    d = F.least(F.greatest(F.coalesce(_col(dti).cast("double"), F.lit(0.0)), F.lit(0.0)), F.lit(60.0))
    return F.floor(F.lit(70.0) * (F.lit(850.0) - s) / F.lit(550.0) + d / F.lit(2.0)).cast("int")


def previous_default_flag(predicate: Column) -> Column:
    """1 where the predicate holds, else 0 (NULL counts as 0)."""
    return F.when(predicate, F.lit(1)).otherwise(F.lit(0))


def surrogate_key(dimension: str, *natural_key: ColumnOrName) -> Column:
    """Stable string key: md5 of the dimension name and the natural key; NULL if any part of that is missing.

    A pure function of the natural key, so a fact row can compute the key of
    its dimension row without joining to the dimension.
    """
    parts = [x for k in natural_key for x in (F.lit("|"), _col(k).cast("string"))]
    return F.md5(F.concat(F.lit(dimension), *parts))
