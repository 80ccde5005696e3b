"""Declared raw schemas of the five landed lending tables.

These are the column names and Spark types a source is expected to carry.  They
drive schema conformance checks and the streaming reader, which must not infer
a schema from whatever files happen to be present.
"""

from __future__ import annotations

from pyspark.sql.types import (DoubleType, IntegerType, LongType, StringType, StructField, StructType,
                               TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


APPLICANT_PROFILES = _schema(
    ("applicant_id", LongType()), ("gender", StringType()), ("age", StringType()), ("income", StringType()),
    ("region", StringType()), ("business_or_commercial", StringType()), ("occupancy_type", StringType()),
    ("construction_type", StringType()), ("total_units", StringType()),
)

CREDIT_APPLICATIONS = _schema(
    ("application_id", LongType()), ("year", IntegerType()), ("loan_amount", DoubleType()),
    ("rate_of_interest", DoubleType()), ("interest_rate_spread", DoubleType()), ("upfront_charges", DoubleType()),
    ("term", StringType()), ("application_status", IntegerType()), ("loan_type", StringType()),
    ("loan_purpose", StringType()), ("submission_of_application", StringType()), ("region", StringType()),
    ("approv_in_adv", StringType()), ("loan_limit", StringType()), ("received_at", TimestampType()),
)

CREDIT_HISTORY = _schema(
    ("applicant_id", LongType()), ("credit_score", IntegerType()), ("debt_to_income_ratio", DoubleType()),
    ("credit_worthiness", StringType()), ("open_credit", StringType()), ("credit_type", StringType()),
    ("co_applicant_credit_type", StringType()), ("negative_amortization", StringType()),
    ("interest_only", StringType()), ("lump_sum_payment", StringType()),
)

LOAN_DETAILS = _schema(
    ("applicant_id", LongType()), ("loan_amount", DoubleType()), ("loan_term", IntegerType()),
    ("property_value", DoubleType()), ("loan_to_value", DoubleType()), ("loan_type", StringType()),
    ("loan_purpose", StringType()), ("interest_only", StringType()), ("secured_by", StringType()),
)

ECONOMIC_INDICATORS = _schema(
    ("region", StringType()), ("year", IntegerType()), ("avg_property_value", DoubleType()),
    ("avg_interest_rate", DoubleType()), ("interest_rate_spread", DoubleType()),
)

RAW_SCHEMAS: dict[str, StructType] = {
    "applicant_profiles": APPLICANT_PROFILES,
    "credit_applications": CREDIT_APPLICATIONS,
    "credit_history": CREDIT_HISTORY,
    "loan_details": LOAN_DETAILS,
    "economic_indicators": ECONOMIC_INDICATORS,
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Id column of each applicant-keyed raw table (applications call it application_id).
RAW_ID_COLUMN = {
    "applicant_profiles": "applicant_id",
    "credit_applications": "application_id",
    "credit_history": "applicant_id",
    "loan_details": "applicant_id",
}
