"""Star schema: seven dimensions and the loan application fact.

Surrogate keys are md5 digests of the dimension name and natural key, so they
are stable across runs and a fact row computes its keys from its own natural
keys; the fact never joins back to the large dimensions.  Only the small
region-by-year economic dimension is joined (broadcast behind a row check) to
learn whether a key exists.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.risk import (FACT_RISK_LABELS, SILVER_RISK_LABELS, loan_to_income_ratio,
                                      previous_default_flag, risk_score, surrogate_key)
from lendscope.operators.cleaning import dedup_by_key
from lendscope.operators.joins import broadcast_if_small
from lendscope.plans.silver import CleaningOptions, Silver, build_silver
from lendscope.sources.parquet import scan_table

DIMENSION_COMMENTS = {
    "dim_applicant": "Applicant dimension: demographics per known applicant",
    "dim_loan": "Loan dimension: type, purpose, term and size per loan",
    "dim_credit": "Credit dimension: score, band, worthiness and credit type per scored applicant",
    "dim_economic": "Economic dimension: cleaned indicator measures per region and year",
    "dim_time": "Time dimension: years of applications and indicators",
    "dim_property": "Property dimension: value and security per loan with the applicant's property attributes",
    "dim_location": "Location dimension: normalised regions",
    "fact_loan_application": "Loan application fact: keys to every dimension and risk measures",
}

FACT_COLUMNS = [
    "applicant_key", "loan_key", "credit_key", "property_key", "time_key", "location_key", "economic_key",
    "applicant_id", "year", "loan_amount", "rate_of_interest", "LTV", "loan_to_income_ratio",
    "debt_to_income_ratio", "previous_default_flag", "risk_score", "risk_category",
]

# Dimension attributes carried next to the fact for reporting (same values a join by key returns).
REPORT_ATTRIBUTES = ["age", "income", "region", "loan_type", "loan_purpose", "loan_term", "loan_size_category",
                     "credit_score", "credit_score_band", "market_rate", "property_value"]


def applicant_key(col: str = "applicant_id"):
    return surrogate_key("applicant", col)


def loan_key(col: str = "applicant_id"):
    return surrogate_key("loan", col)


def credit_key(col: str = "applicant_id"):
    return surrogate_key("credit", col)


def property_key(col: str = "applicant_id"):
    return surrogate_key("property", col)


def time_key(col: str = "year"):
    return surrogate_key("time", col)


def location_key(col: str = "region"):
    return surrogate_key("location", col)


def economic_key(region: str = "region", year: str = "year"):
    return surrogate_key("economic", region, year)


def _known(df: DataFrame) -> DataFrame:
    return df.filter(F.col("applicant_id").isNotNull())


def dim_applicant_from(silver: Silver) -> DataFrame:
    return _known(silver.profiles).select(
        applicant_key().alias("applicant_key"), "applicant_id", "gender", "age", "income", "region",
        "business_or_commercial")


def dim_loan_from(silver: Silver) -> DataFrame:
    return _known(silver.loans).select(
        loan_key().alias("loan_key"), "applicant_id", "loan_type", "loan_purpose", "loan_term",
        "loan_size_category")


def dim_credit_from(silver: Silver) -> DataFrame:
    return (_known(silver.history).filter(F.col("credit_score").isNotNull())
            .select(credit_key().alias("credit_key"), "applicant_id", "credit_score", "credit_score_band",
                    "credit_worthiness", "credit_type", "open_credit"))


def dim_economic_from(silver: Silver) -> DataFrame:
    measures = ["avg_property_value", "avg_interest_rate", "interest_rate_spread", "interest_rate_category",
                "property_value_category"]
    rows = (silver.indicators.filter(F.col("region").isNotNull() & F.col("year").isNotNull())
            .select("region", "year", *measures))
    one = dedup_by_key(rows, ["region", "year"], [F.col(c).asc_nulls_last() for c in measures])
    return one.select(economic_key().alias("economic_key"), "region", "year", *measures)


def dim_time_from(silver: Silver) -> DataFrame:
    years = (silver.applications.select("year").unionByName(silver.indicators.select("year"))
             .filter(F.col("year").isNotNull()).distinct())
    return years.select(time_key().alias("time_key"), "year")


def dim_property_from(silver: Silver) -> DataFrame:
    loans = _known(silver.loans).select("applicant_id", "property_value", "secured_by", "security_type")
    profiles = _known(silver.profiles).select("applicant_id", "construction_type", "occupancy_type", "total_units")
    return (loans.join(profiles, "applicant_id", "left")
            .select(property_key().alias("property_key"), "applicant_id", "property_value", "secured_by",
                    "security_type", "construction_type", "occupancy_type", "total_units"))


def dim_location_from(silver: Silver) -> DataFrame:
    regions = (silver.profiles.select("region").unionByName(silver.indicators.select("region"))
               .filter(F.col("region").isNotNull()).distinct())
    return regions.select(location_key().alias("location_key"), "region")


def fact_with_attributes(silver: Silver, *more: str) -> DataFrame:
    """Fact rows plus the dimension attributes reports group by, and ``more`` columns of the profiles.

    Inner joins on applicant_id of applications, profiles, loans and scored
    history: every side is already one row per id and hash-partitioned on it,
    so the joins are one-to-one and skew-free.
    """
    apps = silver.applications.select("applicant_id", "year", "rate_of_interest", "application_status")
    profiles = _known(silver.profiles).select("applicant_id", "age", "income", "region", *more)
    loans = _known(silver.loans).select("applicant_id", "loan_amount", "loan_to_value", "property_value", "loan_type",
                                        "loan_purpose", "loan_term", "loan_size_category")
    history = (_known(silver.history).filter(F.col("credit_score").isNotNull())
               .select("applicant_id", "credit_score", "credit_score_band", "debt_to_income_ratio",
                       F.col("risk_category").alias("history_risk")))
    joined = apps.join(profiles, "applicant_id").join(loans, "applicant_id").join(history, "applicant_id")
    economic = dim_economic_from(silver).select("region", "year", "economic_key",
                                                F.col("avg_interest_rate").alias("market_rate"))
    joined = joined.join(broadcast_if_small(economic), ["region", "year"], "left")
    risk = (F.when(F.col("history_risk") == SILVER_RISK_LABELS[0], F.lit(FACT_RISK_LABELS[0]))
             .when(F.col("history_risk") == SILVER_RISK_LABELS[1], F.lit(FACT_RISK_LABELS[1]))
             .when(F.col("history_risk") == SILVER_RISK_LABELS[2], F.lit(FACT_RISK_LABELS[2])))
    return joined.select(
        applicant_key().alias("applicant_key"), loan_key().alias("loan_key"), credit_key().alias("credit_key"),
        property_key().alias("property_key"), time_key().alias("time_key"),
        F.when(F.col("region").isNotNull(), location_key()).alias("location_key"), "economic_key",
        "applicant_id", "year", "loan_amount", "rate_of_interest", F.col("loan_to_value").alias("LTV"),
        loan_to_income_ratio("loan_amount", "income").alias("loan_to_income_ratio"), "debt_to_income_ratio",
        previous_default_flag(F.col("application_status") == 1).alias("previous_default_flag"),
        risk_score("credit_score", "debt_to_income_ratio").alias("risk_score"), risk.alias("risk_category"),
        *REPORT_ATTRIBUTES, *more)


def fact_from(silver: Silver) -> DataFrame:
    return fact_with_attributes(silver).select(*FACT_COLUMNS)


@dataclass(frozen=True)
class Star:
    """The seven dimensions and the fact of one run."""

    dim_applicant: DataFrame
    dim_loan: DataFrame
    dim_credit: DataFrame
    dim_economic: DataFrame
    dim_time: DataFrame
    dim_property: DataFrame
    dim_location: DataFrame
    fact_loan_application: DataFrame

    def as_dict(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in DIMENSION_COMMENTS}


def star_from(silver: Silver) -> Star:
    return Star(dim_applicant_from(silver), dim_loan_from(silver), dim_credit_from(silver),
                dim_economic_from(silver), dim_time_from(silver), dim_property_from(silver),
                dim_location_from(silver), fact_from(silver))


def stored_star(spark: SparkSession, database: str | None = None) -> Star:
    """The dimensions and fact of an earlier run, by name."""
    return Star(*[scan_table(spark, name, database) for name in DIMENSION_COMMENTS])


def facts_of(star: Star) -> DataFrame:
    """Fact measures with the dimension attributes that reports group by, without the surrogate keys.

    The keys of an applicant's dimension rows all derive from the applicant id, which is a quarter as long and by which
    one shuffle serves all four joins.
    """
    attributes = [
        (star.dim_applicant, ["age", "income", "region"]),
        (star.dim_loan, ["loan_type", "loan_purpose", "loan_term", "loan_size_category"]),
        (star.dim_credit, ["credit_score", "credit_score_band"]),
        (star.dim_property, ["property_value"]),
    ]
    measures = [c for c in FACT_COLUMNS if not c.endswith("_key")]
    rates = star.dim_economic.select("economic_key", F.col("avg_interest_rate").alias("market_rate"))
    facts = star.fact_loan_application.select("economic_key", *measures).join(broadcast_if_small(rates), "economic_key", "left").drop("economic_key")
    for dimension, columns in attributes:
        facts = facts.join(dimension.select("applicant_id", *columns), "applicant_id", "left")
    return facts.select(*measures, *REPORT_ATTRIBUTES)


def _silver(spark: SparkSession, source_dir: str, now: datetime | None = None) -> Silver:
    return build_silver(spark, source_dir, CleaningOptions(now))


def dim_applicant(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applicant dimension from the raw sources."""
    return dim_applicant_from(_silver(spark, source_dir))


def dim_loan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan dimension from the raw sources."""
    return dim_loan_from(_silver(spark, source_dir))


def dim_credit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit dimension from the raw sources."""
    return dim_credit_from(_silver(spark, source_dir))


def dim_economic(spark: SparkSession, source_dir: str) -> DataFrame:
    """Economic dimension from the raw sources."""
    return dim_economic_from(_silver(spark, source_dir))


def dim_time(spark: SparkSession, source_dir: str) -> DataFrame:
    """Time dimension from the raw sources."""
    return dim_time_from(_silver(spark, source_dir))


def dim_property(spark: SparkSession, source_dir: str) -> DataFrame:
    """Property dimension from the raw sources."""
    return dim_property_from(_silver(spark, source_dir))


def dim_location(spark: SparkSession, source_dir: str) -> DataFrame:
    """Location dimension from the raw sources."""
    return dim_location_from(_silver(spark, source_dir))


def fact_loan_application(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan application fact from the raw sources."""
    return fact_from(_silver(spark, source_dir))


def _key(dimension: str, *parts: str) -> str:
    cast = ", ".join(f"coalesce(CAST({p} AS VARCHAR), chr(0))" for p in parts)
    return f"md5(concat_ws('|', '{dimension}', {cast}))"


# Reference SQL for the dimensions and fact, appended to the silver CTEs.
STAR_SQL_CTES = f"""
dim_applicant AS (
  SELECT {_key('applicant', 'applicant_id')} AS applicant_key, applicant_id, gender, age, income, region,
         business_or_commercial
  FROM silver_applicant_profiles WHERE applicant_id IS NOT NULL
),
dim_loan AS (
  SELECT {_key('loan', 'applicant_id')} AS loan_key, applicant_id, loan_type, loan_purpose, loan_term,
         loan_size_category
  FROM silver_loan_details WHERE applicant_id IS NOT NULL
),
dim_credit AS (
  SELECT {_key('credit', 'applicant_id')} AS credit_key, applicant_id, credit_score, credit_score_band,
         credit_worthiness, credit_type, open_credit
  FROM silver_credit_history WHERE applicant_id IS NOT NULL AND credit_score IS NOT NULL
),
dim_economic AS (
  SELECT {_key('economic', 'region', 'year')} AS economic_key, region, year, avg_property_value, avg_interest_rate,
         interest_rate_spread, interest_rate_category, property_value_category
  FROM silver_economic_indicators WHERE region IS NOT NULL AND year IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY region, year ORDER BY avg_property_value ASC NULLS LAST,
          avg_interest_rate ASC NULLS LAST, interest_rate_spread ASC NULLS LAST,
          interest_rate_category ASC NULLS LAST, property_value_category ASC NULLS LAST) = 1
),
dim_time AS (
  SELECT {_key('time', 'year')} AS time_key, year FROM (
    SELECT year FROM silver_credit_applications UNION SELECT year FROM silver_economic_indicators)
  WHERE year IS NOT NULL
),
dim_property AS (
  SELECT {_key('property', 'l.applicant_id')} AS property_key, l.applicant_id, l.property_value, l.secured_by,
         l.security_type, p.construction_type, p.occupancy_type, p.total_units
  FROM silver_loan_details l LEFT JOIN silver_applicant_profiles p ON l.applicant_id = p.applicant_id
  WHERE l.applicant_id IS NOT NULL
),
dim_location AS (
  SELECT {_key('location', 'region')} AS location_key, region FROM (
    SELECT region FROM silver_applicant_profiles UNION SELECT region FROM silver_economic_indicators)
  WHERE region IS NOT NULL
),
fact_wide AS (
  SELECT {_key('applicant', 'a.applicant_id')} AS applicant_key, {_key('loan', 'a.applicant_id')} AS loan_key,
         {_key('credit', 'a.applicant_id')} AS credit_key, {_key('property', 'a.applicant_id')} AS property_key,
         t.time_key, loc.location_key, e.economic_key, a.applicant_id, a.year, l.loan_amount, a.rate_of_interest,
         l.loan_to_value AS LTV,
         CASE WHEN p.income > 0 THEN l.loan_amount / p.income ELSE 0.0 END AS loan_to_income_ratio,
         h.debt_to_income_ratio,
         CASE WHEN a.application_status = 1 THEN 1 ELSE 0 END AS previous_default_flag,
         CAST(floor(70.0 * (850.0 - least(greatest(h.credit_score, 300), 850)) / 550.0
                    + least(greatest(coalesce(h.debt_to_income_ratio, 0.0), 0.0), 60.0) / 2.0) AS INTEGER)
           AS risk_score,
         CASE h.risk_category WHEN 'HIGH_RISK' THEN 'High' WHEN 'MEDIUM_RISK' THEN 'Medium'
              WHEN 'LOW_RISK' THEN 'Low' END AS risk_category,
         p.age, p.income, p.region, l.loan_type, l.loan_purpose, l.loan_term, l.loan_size_category, h.credit_score,
         h.credit_score_band, e.avg_interest_rate AS market_rate
  FROM silver_credit_applications a
  JOIN silver_applicant_profiles p ON a.applicant_id = p.applicant_id
  JOIN silver_loan_details l ON a.applicant_id = l.applicant_id
  JOIN silver_credit_history h ON a.applicant_id = h.applicant_id AND h.credit_score IS NOT NULL
  LEFT JOIN dim_time t ON a.year = t.year
  LEFT JOIN dim_location loc ON p.region = loc.region
  LEFT JOIN dim_economic e ON p.region = e.region AND a.year = e.year
),
fact_loan_application AS (
  SELECT applicant_key, loan_key, credit_key, property_key, time_key, location_key, economic_key, applicant_id,
         year, loan_amount, rate_of_interest, LTV, loan_to_income_ratio, debt_to_income_ratio,
         previous_default_flag, risk_score, risk_category
  FROM fact_wide
)"""
