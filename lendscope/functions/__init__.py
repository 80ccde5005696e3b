"""Column-level functions: text normalisation, safe parsing and risk rules."""

from lendscope.functions.risk import (credit_score_band, expected_default_probability, interest_rate_category,
                                      loan_size_category, loan_to_income_ratio, previous_default_flag,
                                      property_value_category, risk_category, risk_score, surrogate_key)
from lendscope.functions.text import blank_to_unknown, normalize, parse_decimal, parse_integer, recode_sentinel

__all__ = [
    "blank_to_unknown", "credit_score_band", "expected_default_probability", "interest_rate_category",
    "loan_size_category", "loan_to_income_ratio", "normalize", "parse_decimal", "parse_integer",
    "previous_default_flag", "property_value_category", "recode_sentinel", "risk_category", "risk_score",
    "surrogate_key",
]
