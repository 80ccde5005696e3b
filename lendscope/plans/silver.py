"""Silver layer: deduplicated, typed, imputed and flagged tables.

Bad rows are flagged, never filtered (applications alone drop their NULL-id
row, after the medians).  Steps run in the order below because order changes
results: medians see deduplicated rows after range checks.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.risk import (credit_score_band, interest_rate_category, loan_size_category,
                                      property_value_category, risk_category)
from lendscope.functions.text import blank_to_unknown, recode_sentinel
from lendscope.operators.cleaning import (LINEAGE_COLUMNS, cast_safe, dedup_by_key, dedup_rows, ensure_columns, fill_constant,
                                          filter_required_key, normalize_columns, normalize_if_present,
                                          null_negative, null_out_of_range, rename_key, stamp_metadata)
from lendscope.operators.quality import dq_flag
from lendscope.operators.stats import DEFAULT_SKETCH_K, impute_median
from lendscope.plans.bronze import bronze_table
from lendscope.plans.sql_text import dec, integer_part, norm, order_list
from lendscope.session import scratch_dir
from lendscope.sources.parquet import scan_table

SILVER_COMMENTS = {
    "applicant_profiles": "Applicant profiles: one row per id, typed income, normalised text, quality flag",
    "credit_applications": "Credit applications: one row per applicant, rates validated, medians imputed, flagged",
    "credit_history": "Credit history: one row per applicant, score checked and imputed, band, risk and flag",
    "loan_details": "Loan details: one row per applicant, LTV and term checked, medians imputed, sized, flagged",
    "economic_indicators": "Regional economic indicators: distinct rows, rates validated, medians, categories, flag",
}

UNKNOWN = "UNKNOWN"


@dataclass(frozen=True)
class CleaningOptions:
    """Run time and median sketch size shared by the silver builders.

    ``mark_imputed`` adds a ``<column>_imputed`` marker for each measure that cleaning fills in.
    """

    now: datetime | None = None
    sketch_k: int = DEFAULT_SKETCH_K
    mark_imputed: bool = False


def _latest_first(df: DataFrame, key: str) -> list:
    """Dedup order for applications: the latest landed version first, then the rest."""
    order = []
    if "received_at" in df.columns:
        order.append(F.col("received_at").desc_nulls_last())
    order += [F.col(c).asc_nulls_last() for c in df.columns
              if c not in (key, "received_at") and c not in LINEAGE_COLUMNS]
    return order


def _deciding_columns(bronze: DataFrame, key: str, measures: Sequence[str]) -> DataFrame:
    """The key and the columns that decide which row of a key is kept, up to the last of the measures.

    Rows that only later columns tell apart have equal measures, so the medians of the kept rows can be taken from
    these columns alone, and the others are moved once only.
    """
    last = max(bronze.columns.index(m) for m in measures)
    return bronze.select(*[c for i, c in enumerate(bronze.columns)
                           if c in (key, "received_at") or i <= last and c not in LINEAGE_COLUMNS])


def clean_applicant_profiles(bronze: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Dedup on id, read income as a number (missing is 0), recode gender, normalise text, flag."""
    df = dedup_by_key(bronze, ["applicant_id"])
    df = cast_safe(df, {"income": "double"})
    df = fill_constant(df, {"income": 0.0}, options.mark_imputed)
    df = df.withColumn("gender", recode_sentinel("gender", "Sex Not Available", UNKNOWN))
    df = normalize_columns(df, ["age", "region", "business_or_commercial", "occupancy_type", "construction_type",
                                "total_units"])
    df = dq_flag(df, [
        (F.col("income") <= 0, "INVALID_INCOME", "Income is zero or negative"),
        (F.col("applicant_id").isNull(), "MISSING_ID", "Applicant ID is missing"),
    ])
    return stamp_metadata(df, options.now)


APPLICATION_MEASURES = ["rate_of_interest", "interest_rate_spread", "upfront_charges", "loan_amount", "term"]


def checked_measures(df: DataFrame) -> DataFrame:
    """Applications with typed measures; unreadable values and negative rates and charges become NULL."""
    df = cast_safe(df, {"loan_amount": "double", "rate_of_interest": "double", "interest_rate_spread": "double",
                        "upfront_charges": "double", "term": "int"})
    return null_negative(df, ["rate_of_interest", "interest_rate_spread", "upfront_charges"])


def typed_applications(df: DataFrame) -> DataFrame:
    """Applications with typed columns and checked measures."""
    return checked_measures(cast_safe(df, {"application_status": "int", "year": "int"}))


def standardised_applications(df: DataFrame, now: datetime | None = None) -> DataFrame:
    """Typed applications with their medians filled in: drop the NULL id, standardise and flag."""
    df = filter_required_key(df, ["applicant_id"])
    df = fill_constant(df, {"year": 2019, "application_status": 0})
    df = normalize_columns(df, ["loan_type", "loan_purpose", "submission_of_application", "region",
                                "approv_in_adv", "loan_limit"])
    df = df.withColumns({c: blank_to_unknown(c, UNKNOWN) for c in ("approv_in_adv", "loan_limit")})
    df = ensure_columns(df, {"Neg_ammortization": UNKNOWN, "interest_only": UNKNOWN, "lump_sum_payment": UNKNOWN,
                             "business_or_commercial": UNKNOWN})
    df = dq_flag(df, [
        (F.col("rate_of_interest") <= 0, "INVALID_RATE", "Interest rate invalid"),
        (F.col("loan_amount") <= 0, "INVALID_LOAN", "Loan amount invalid"),
    ])
    return stamp_metadata(df, now)


def clean_credit_applications(bronze: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Rename the id, dedup, type, null negative rates, impute medians, drop NULL ids, standardise, flag."""
    df = rename_key(bronze, {"application_id": "applicant_id"})
    deciding = _deciding_columns(df, "applicant_id", APPLICATION_MEASURES)
    kept, values = (dedup_by_key(d, ["applicant_id"], _latest_first(d, "applicant_id")) for d in (df, deciding))
    df = impute_median(typed_applications(kept), APPLICATION_MEASURES, options.sketch_k, options.mark_imputed,
                       checked_measures(values))
    return standardised_applications(df, options.now)


HISTORY_TEXT = ("credit_worthiness", "open_credit", "credit_type", "co_applicant_credit_type",
                "negative_amortization", "interest_only", "lump_sum_payment")


def clean_credit_history(bronze: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Dedup, type, normalise, range-check and impute the score, default DTI, band, rate and flag."""
    def scored(rows: DataFrame) -> DataFrame:
        return null_out_of_range(cast_safe(dedup_by_key(rows, ["applicant_id"]), {"credit_score": "int"}), {"credit_score": (300, 850)})

    df = cast_safe(scored(bronze), {"debt_to_income_ratio": "double"})
    df = normalize_columns(df, HISTORY_TEXT)
    df = df.withColumn("open_credit", blank_to_unknown("open_credit", UNKNOWN))
    df = impute_median(df, ["credit_score"], options.sketch_k, options.mark_imputed,
                       scored(_deciding_columns(bronze, "applicant_id", ["credit_score"])))
    df = fill_constant(df, {"debt_to_income_ratio": 0.0}, options.mark_imputed)
    df = df.withColumns({
        "credit_score_band": credit_score_band("credit_score"),
        "risk_category": risk_category("credit_score", "debt_to_income_ratio"),
    })
    df = dq_flag(df, [
        (F.col("credit_score").isNull(), "INVALID_SCORE", "Credit score missing or invalid"),
        (F.col("debt_to_income_ratio") < 0, "INVALID_DTI", "DTI cannot be negative"),
    ])
    return stamp_metadata(df, options.now)


def clean_loan_details(bronze: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Dedup, type, range-check LTV and term, impute medians, normalise, size, flag, backfill."""
    measures = ["loan_amount", "loan_term", "loan_to_value", "property_value"]

    def checked(rows: DataFrame) -> DataFrame:
        typed = cast_safe(dedup_by_key(rows, ["applicant_id"]), {"loan_amount": "double", "loan_term": "int",
                                                                "property_value": "double", "loan_to_value": "double"})
        return null_out_of_range(typed, {"loan_to_value": (0, 100), "loan_term": (1, 600)})

    df = impute_median(checked(bronze), measures, options.sketch_k, options.mark_imputed,
                       checked(_deciding_columns(bronze, "applicant_id", measures)))
    df = normalize_columns(df, ["loan_type", "loan_purpose"])
    df = normalize_if_present(df, ["interest_only", "neg_amortization"])
    df = df.withColumn("loan_size_category", loan_size_category("loan_amount"))
    df = dq_flag(df, [
        (F.col("loan_amount") <= 0, "INVALID_LOAN", "Loan amount invalid"),
        (F.col("loan_term").isNull(), "INVALID_TERM", "Loan term invalid"),
        (F.col("loan_to_value").isNull(), "INVALID_LTV", "Loan to value invalid"),
    ])
    df = ensure_columns(df, {"construction_type": UNKNOWN, "occupancy_type": UNKNOWN, "total_units": UNKNOWN,
                             "security_type": UNKNOWN, "secured_by": UNKNOWN})
    return stamp_metadata(df, options.now)


def clean_economic_indicators(bronze: DataFrame, options: CleaningOptions = CleaningOptions()) -> DataFrame:
    """Drop identical rows, normalise region, null negative rates, impute global medians, categorise, flag."""
    df = dedup_rows(bronze)
    df = normalize_columns(df, ["region"])
    df = cast_safe(df, {"avg_property_value": "double", "avg_interest_rate": "double",
                        "interest_rate_spread": "double"})
    df = null_negative(df, ["avg_interest_rate", "interest_rate_spread"])
    df = impute_median(df, ["avg_property_value", "avg_interest_rate", "interest_rate_spread"], options.sketch_k, options.mark_imputed)
    df = df.withColumns({
        "interest_rate_category": interest_rate_category("avg_interest_rate"),
        "property_value_category": property_value_category("avg_property_value"),
    })
    df = null_out_of_range(df, {"year": (1990, None)})
    df = dq_flag(df, [
        (F.col("region").isNull(), "INVALID_REGION", "Region is missing"),
        (F.col("year").isNull(), "INVALID_YEAR", "Year is invalid"),
        (F.col("avg_property_value") < 0, "INVALID_PROPERTY_VALUE", "Negative property value"),
        (F.col("avg_interest_rate") < 0, "INVALID_INTEREST_RATE", "Negative interest rate"),
    ])
    return stamp_metadata(df, options.now, extra={"data_source": "economic_indicators"})


CLEANERS = {
    "applicant_profiles": clean_applicant_profiles,
    "credit_applications": clean_credit_applications,
    "credit_history": clean_credit_history,
    "loan_details": clean_loan_details,
    "economic_indicators": clean_economic_indicators,
}


class Silver:
    """The five silver tables of one run.

    ``table`` gives a silver table by its raw table's name; it is asked only for tables that are
    used, and once for each, so a query plans no more cleaning than it needs.
    """

    def __init__(self, table: Callable[[str], DataFrame]):
        self._table = cache(table)

    @property
    def profiles(self) -> DataFrame:
        return self._table("applicant_profiles")

    @property
    def applications(self) -> DataFrame:
        return self._table("credit_applications")

    @property
    def history(self) -> DataFrame:
        return self._table("credit_history")

    @property
    def loans(self) -> DataFrame:
        return self._table("loan_details")

    @property
    def indicators(self) -> DataFrame:
        return self._table("economic_indicators")

    def as_table(self, table: str) -> DataFrame:
        return self._table(table)

    def as_dict(self) -> dict[str, DataFrame]:
        return {f"silver_{t}": self._table(t) for t in CLEANERS}


def silver_from_bronze(bronze: Mapping[str, DataFrame], options: CleaningOptions = CleaningOptions()) -> Silver:
    """Silver tables from bronze frames (keyed by raw table name)."""
    return Silver(lambda t: CLEANERS[t](bronze[t], options))


def build_silver(spark: SparkSession, source_dir: str, options: CleaningOptions = CleaningOptions()) -> Silver:
    """Silver tables straight from the raw sources (bronze computed lazily on the way)."""
    return Silver(lambda t: CLEANERS[t](bronze_table(spark, source_dir, t, options.now), options))


def stored_silver(spark: SparkSession, database: str | None = None) -> Silver:
    """The silver tables of an earlier run, by name: what reports, checks and gold tables can start from."""
    return Silver(lambda t: scan_table(spark, f"silver_{t}", database))


def written_once(spark: SparkSession, silver: Silver) -> Silver:
    """The same tables, each cleaned once when it is first used and read from its written copy from then on."""
    def written(table: str) -> DataFrame:
        path = scratch_dir(spark, f"silver_{table}")
        silver.as_table(table).write.parquet(path)
        return spark.read.parquet(path)

    return Silver(written)


def silver_applicant_profiles(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned applicant profiles."""
    return clean_applicant_profiles(bronze_table(spark, source_dir, "applicant_profiles", now), CleaningOptions(now))


def silver_credit_applications(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned credit applications."""
    return clean_credit_applications(bronze_table(spark, source_dir, "credit_applications", now),
                                     CleaningOptions(now))


def silver_credit_history(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned credit history."""
    return clean_credit_history(bronze_table(spark, source_dir, "credit_history", now), CleaningOptions(now))


def silver_loan_details(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned loan details."""
    return clean_loan_details(bronze_table(spark, source_dir, "loan_details", now), CleaningOptions(now))


def silver_economic_indicators(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Cleaned economic indicators."""
    return clean_economic_indicators(bronze_table(spark, source_dir, "economic_indicators", now),
                                     CleaningOptions(now))


def risk_band_matrix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicants per risk category and credit score band, from cleaned credit history.

    One grouped count over the silver rows (the NULL-id row included).
    """
    history = silver_credit_history(spark, source_dir)
    return (history.groupBy("risk_category", "credit_score_band")
                   .agg(F.count(F.lit(1)).alias("applicants")))


# Reference SQL for the five silver tables as a chain of common table expressions
# over the raw tables (run-time lineage and timestamp columns left out).  Tests
# run it on an embedded SQL engine and compare with the Spark builders.
_P_ORDER = order_list(["gender", "age", "income", "region", "business_or_commercial", "occupancy_type",
                       "construction_type", "total_units"])
_A_ORDER = "received_at DESC NULLS LAST, " + order_list(
    ["year", "loan_amount", "rate_of_interest", "interest_rate_spread", "upfront_charges", "term",
     "application_status", "loan_type", "loan_purpose", "submission_of_application", "region", "approv_in_adv",
     "loan_limit"])
_H_ORDER = order_list(["credit_score", "debt_to_income_ratio", *HISTORY_TEXT])
_L_ORDER = order_list(["loan_amount", "loan_term", "property_value", "loan_to_value", "loan_type", "loan_purpose",
                       "interest_only", "secured_by"])

SILVER_TABLES_SQL = f"""
sap_dedup AS (
  SELECT * FROM applicant_profiles
  QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY {_P_ORDER}) = 1
),
sap_typed AS (
  SELECT applicant_id, gender, age, coalesce({dec('income')}, 0.0) AS income, region, business_or_commercial,
         occupancy_type, construction_type, total_units
  FROM sap_dedup
),
silver_applicant_profiles AS (
  SELECT applicant_id,
         CASE WHEN gender = 'Sex Not Available' THEN 'UNKNOWN' ELSE {norm('gender')} END AS gender,
         {norm('age')} AS age, income, {norm('region')} AS region,
         {norm('business_or_commercial')} AS business_or_commercial, {norm('occupancy_type')} AS occupancy_type,
         {norm('construction_type')} AS construction_type, {norm('total_units')} AS total_units,
         CASE WHEN income <= 0 THEN 'INVALID_INCOME' WHEN applicant_id IS NULL THEN 'MISSING_ID'
              ELSE 'VALID' END AS data_quality_flag,
         CASE WHEN income <= 0 THEN 'Income is zero or negative'
              WHEN applicant_id IS NULL THEN 'Applicant ID is missing' END AS error_message
  FROM sap_typed
),
sca_dedup AS (
  SELECT * FROM credit_applications
  QUALIFY row_number() OVER (PARTITION BY application_id ORDER BY {_A_ORDER}) = 1
),
sca_typed AS (
  SELECT application_id AS applicant_id, year, CAST(loan_amount AS DOUBLE) AS loan_amount,
         CASE WHEN rate_of_interest >= 0 THEN rate_of_interest END AS rate_of_interest,
         CASE WHEN interest_rate_spread >= 0 THEN interest_rate_spread END AS interest_rate_spread,
         CASE WHEN upfront_charges >= 0 THEN upfront_charges END AS upfront_charges,
         {integer_part('term')} AS term, application_status, loan_type, loan_purpose, submission_of_application,
         region, approv_in_adv, loan_limit, received_at
  FROM sca_dedup
),
sca_medians AS (
  SELECT quantile_disc(rate_of_interest, 0.5) AS m_rate, quantile_disc(interest_rate_spread, 0.5) AS m_spread,
         quantile_disc(upfront_charges, 0.5) AS m_charges, quantile_disc(loan_amount, 0.5) AS m_amount,
         quantile_disc(term, 0.5) AS m_term
  FROM sca_typed
),
sca_filled AS (
  SELECT t.applicant_id, coalesce(t.year, 2019) AS year, coalesce(t.loan_amount, m.m_amount) AS loan_amount,
         coalesce(t.rate_of_interest, m.m_rate) AS rate_of_interest,
         coalesce(t.interest_rate_spread, m.m_spread) AS interest_rate_spread,
         coalesce(t.upfront_charges, m.m_charges) AS upfront_charges, coalesce(t.term, m.m_term) AS term,
         coalesce(t.application_status, 0) AS application_status, {norm('t.loan_type')} AS loan_type,
         {norm('t.loan_purpose')} AS loan_purpose,
         {norm('t.submission_of_application')} AS submission_of_application, {norm('t.region')} AS region,
         CASE WHEN t.approv_in_adv IS NULL OR {norm('t.approv_in_adv')} = '' THEN 'UNKNOWN'
              ELSE {norm('t.approv_in_adv')} END AS approv_in_adv,
         CASE WHEN t.loan_limit IS NULL OR {norm('t.loan_limit')} = '' THEN 'UNKNOWN'
              ELSE {norm('t.loan_limit')} END AS loan_limit,
         t.received_at
  FROM sca_typed t CROSS JOIN sca_medians m
  WHERE t.applicant_id IS NOT NULL
),
silver_credit_applications AS (
  SELECT *, 'UNKNOWN' AS Neg_ammortization, 'UNKNOWN' AS interest_only, 'UNKNOWN' AS lump_sum_payment,
         'UNKNOWN' AS business_or_commercial,
         CASE WHEN rate_of_interest <= 0 THEN 'INVALID_RATE' WHEN loan_amount <= 0 THEN 'INVALID_LOAN'
              ELSE 'VALID' END AS data_quality_flag,
         CASE WHEN rate_of_interest <= 0 THEN 'Interest rate invalid'
              WHEN loan_amount <= 0 THEN 'Loan amount invalid' END AS error_message
  FROM sca_filled
),
sch_dedup AS (
  SELECT * FROM credit_history
  QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY {_H_ORDER}) = 1
),
sch_typed AS (
  SELECT applicant_id, CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END AS credit_score,
         debt_to_income_ratio, {norm('credit_worthiness')} AS credit_worthiness,
         CASE WHEN open_credit IS NULL OR {norm('open_credit')} = '' THEN 'UNKNOWN'
              ELSE {norm('open_credit')} END AS open_credit,
         {norm('credit_type')} AS credit_type, {norm('co_applicant_credit_type')} AS co_applicant_credit_type,
         {norm('negative_amortization')} AS negative_amortization, {norm('interest_only')} AS interest_only,
         {norm('lump_sum_payment')} AS lump_sum_payment
  FROM sch_dedup
),
sch_filled AS (
  SELECT t.applicant_id, coalesce(t.credit_score, m.m_score) AS credit_score,
         coalesce(t.debt_to_income_ratio, 0.0) AS debt_to_income_ratio, t.credit_worthiness, t.open_credit,
         t.credit_type, t.co_applicant_credit_type, t.negative_amortization, t.interest_only, t.lump_sum_payment
  FROM sch_typed t CROSS JOIN (SELECT quantile_disc(credit_score, 0.5) AS m_score FROM sch_typed) m
),
silver_credit_history AS (
  SELECT *,
         CASE WHEN credit_score < 580 THEN 'POOR' WHEN credit_score <= 669 THEN 'FAIR'
              WHEN credit_score <= 739 THEN 'GOOD' WHEN credit_score <= 799 THEN 'VERY_GOOD'
              ELSE 'EXCELLENT' END AS credit_score_band,
         CASE WHEN credit_score < 600 OR debt_to_income_ratio > 40 THEN 'HIGH_RISK'
              WHEN credit_score <= 700 THEN 'MEDIUM_RISK' ELSE 'LOW_RISK' END AS risk_category,
         CASE WHEN credit_score IS NULL THEN 'INVALID_SCORE' WHEN debt_to_income_ratio < 0 THEN 'INVALID_DTI'
              ELSE 'VALID' END AS data_quality_flag,
         CASE WHEN credit_score IS NULL THEN 'Credit score missing or invalid'
              WHEN debt_to_income_ratio < 0 THEN 'DTI cannot be negative' END AS error_message
  FROM sch_filled
),
sld_dedup AS (
  SELECT * FROM loan_details
  QUALIFY row_number() OVER (PARTITION BY applicant_id ORDER BY {_L_ORDER}) = 1
),
sld_typed AS (
  SELECT applicant_id, loan_amount, CASE WHEN loan_term BETWEEN 1 AND 600 THEN loan_term END AS loan_term,
         property_value, CASE WHEN loan_to_value BETWEEN 0 AND 100 THEN loan_to_value END AS loan_to_value,
         loan_type, loan_purpose, interest_only, secured_by
  FROM sld_dedup
),
sld_medians AS (
  SELECT quantile_disc(loan_amount, 0.5) AS m_amount, quantile_disc(loan_term, 0.5) AS m_term,
         quantile_disc(loan_to_value, 0.5) AS m_ltv, quantile_disc(property_value, 0.5) AS m_value
  FROM sld_typed
),
sld_filled AS (
  SELECT t.applicant_id, coalesce(t.loan_amount, m.m_amount) AS loan_amount,
         coalesce(t.loan_term, m.m_term) AS loan_term, coalesce(t.property_value, m.m_value) AS property_value,
         coalesce(t.loan_to_value, m.m_ltv) AS loan_to_value, {norm('t.loan_type')} AS loan_type,
         {norm('t.loan_purpose')} AS loan_purpose, {norm('t.interest_only')} AS interest_only, t.secured_by
  FROM sld_typed t CROSS JOIN sld_medians m
),
silver_loan_details AS (
  SELECT *,
         CASE WHEN loan_amount < 100000 THEN 'SMALL' WHEN loan_amount < 500000 THEN 'MEDIUM'
              ELSE 'LARGE' END AS loan_size_category,
         CASE WHEN loan_amount <= 0 THEN 'INVALID_LOAN' WHEN loan_term IS NULL THEN 'INVALID_TERM'
              WHEN loan_to_value IS NULL THEN 'INVALID_LTV' ELSE 'VALID' END AS data_quality_flag,
         CASE WHEN loan_amount <= 0 THEN 'Loan amount invalid' WHEN loan_term IS NULL THEN 'Loan term invalid'
              WHEN loan_to_value IS NULL THEN 'Loan to value invalid' END AS error_message,
         'UNKNOWN' AS construction_type, 'UNKNOWN' AS occupancy_type, 'UNKNOWN' AS total_units,
         'UNKNOWN' AS security_type
  FROM sld_filled
),
sei_typed AS (
  SELECT {norm('region')} AS region, year, avg_property_value,
         CASE WHEN avg_interest_rate >= 0 THEN avg_interest_rate END AS avg_interest_rate,
         CASE WHEN interest_rate_spread >= 0 THEN interest_rate_spread END AS interest_rate_spread
  FROM (SELECT DISTINCT region, year, avg_property_value, avg_interest_rate, interest_rate_spread
        FROM economic_indicators)
),
sei_filled AS (
  SELECT t.region, CASE WHEN t.year >= 1990 THEN t.year END AS year,
         coalesce(t.avg_property_value, m.m_value) AS avg_property_value,
         coalesce(t.avg_interest_rate, m.m_rate) AS avg_interest_rate,
         coalesce(t.interest_rate_spread, m.m_spread) AS interest_rate_spread
  FROM sei_typed t CROSS JOIN (
    SELECT quantile_disc(avg_property_value, 0.5) AS m_value, quantile_disc(avg_interest_rate, 0.5) AS m_rate,
           quantile_disc(interest_rate_spread, 0.5) AS m_spread FROM sei_typed) m
),
silver_economic_indicators AS (
  SELECT *,
         CASE WHEN avg_interest_rate < 3 THEN 'LOW_RATE' WHEN avg_interest_rate < 6 THEN 'MEDIUM_RATE'
              ELSE 'HIGH_RATE' END AS interest_rate_category,
         CASE WHEN avg_property_value < 100000 THEN 'LOW_VALUE' WHEN avg_property_value < 500000 THEN 'MEDIUM_VALUE'
              ELSE 'HIGH_VALUE' END AS property_value_category,
         CASE WHEN region IS NULL THEN 'INVALID_REGION' WHEN year IS NULL THEN 'INVALID_YEAR'
              WHEN avg_property_value < 0 THEN 'INVALID_PROPERTY_VALUE'
              WHEN avg_interest_rate < 0 THEN 'INVALID_INTEREST_RATE' ELSE 'VALID' END AS data_quality_flag,
         CASE WHEN region IS NULL THEN 'Region is missing' WHEN year IS NULL THEN 'Year is invalid'
              WHEN avg_property_value < 0 THEN 'Negative property value'
              WHEN avg_interest_rate < 0 THEN 'Negative interest rate' END AS error_message
  FROM sei_filled
)"""

# Applicants per risk category and score band over the reference silver history.
RISK_BAND_MATRIX_SQL = f"""WITH {SILVER_TABLES_SQL}
SELECT risk_category, credit_score_band, count(*) AS applicants
FROM silver_credit_history GROUP BY risk_category, credit_score_band"""
