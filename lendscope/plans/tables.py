"""Publishing jobs: build one table from the raw sources, replace its stored copy, return it.

Tables are written (overwrite) as Parquet under ``target`` (default: the table
root in the session's shared checkpoint folder) and registered under their own
names with a descriptive comment.  Adaptive execution sizes their files; bucketing
on applicant_id is an option.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lendscope.plans import bronze, gold, insights, silver, star, timelines
from lendscope.plans.bronze import BRONZE_COMMENTS
from lendscope.plans.gold import GOLD_COMMENT
from lendscope.operators.quality import dq_expectations
from lendscope.plans.insights import INDICATOR_EXPECTATIONS, QUARANTINE_COMMENT
from lendscope.plans.refresh import APPLICANT_KEYED, default_target
from lendscope.plans.silver import SILVER_COMMENTS
from lendscope.plans.star import DIMENSION_COMMENTS
from lendscope.sources.parquet import sink_table

EXPECTATIONS_TABLE = "silver_economic_indicators_expectations"
EXPECTATIONS_COMMENT = "Expectation results of the stored silver economic indicators, recorded with each write"


def publish(spark: SparkSession, name: str, df: DataFrame, comment: str, target: str | None = None,
            bucket_col: str | None = None, buckets: int | None = None) -> DataFrame:
    """Replace table ``name`` with ``df`` and return the stored table."""
    root = (target or default_target(spark)).rstrip("/")
    return sink_table(df, name, comment, path=f"{root}/{name}",
                      bucket_by=(buckets, bucket_col) if buckets and bucket_col else None)


def _bronze(spark: SparkSession, source_dir: str, table: str, target: str | None) -> DataFrame:
    return publish(spark, f"bronze_{table}", bronze.bronze_table(spark, source_dir, table), BRONZE_COMMENTS[table],
                   target)


def bronze_applicant_profiles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return bronze applicant profiles."""
    return _bronze(spark, source_dir, "applicant_profiles", target)


def bronze_credit_applications(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return bronze credit applications."""
    return _bronze(spark, source_dir, "credit_applications", target)


def bronze_credit_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return bronze credit history."""
    return _bronze(spark, source_dir, "credit_history", target)


def bronze_loan_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return bronze loan details."""
    return _bronze(spark, source_dir, "loan_details", target)


def bronze_economic_indicators(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return bronze economic indicators."""
    return _bronze(spark, source_dir, "economic_indicators", target)


def _silver(spark: SparkSession, source_dir: str, table: str, target: str | None) -> DataFrame:
    built = getattr(silver, f"silver_{table}")(spark, source_dir)
    stored = publish(spark, f"silver_{table}", built, SILVER_COMMENTS[table], target,
                     "applicant_id" if table in APPLICANT_KEYED else None)
    if table == "economic_indicators":
        publish(spark, EXPECTATIONS_TABLE, dq_expectations(stored, INDICATOR_EXPECTATIONS), EXPECTATIONS_COMMENT,
                target)
    return stored


def silver_applicant_profiles(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return silver applicant profiles."""
    return _silver(spark, source_dir, "applicant_profiles", target)


def silver_credit_applications(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return silver credit applications."""
    return _silver(spark, source_dir, "credit_applications", target)


def silver_credit_history(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return silver credit history."""
    return _silver(spark, source_dir, "credit_history", target)


def silver_loan_details(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return silver loan details."""
    return _silver(spark, source_dir, "loan_details", target)


def silver_economic_indicators(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return silver economic indicators."""
    return _silver(spark, source_dir, "economic_indicators", target)


def gold_risk_features(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the risk feature table (also reachable as the view ``risk_features``)."""
    stored = publish(spark, "gold_risk_features", gold.gold_risk_features(spark, source_dir), GOLD_COMMENT, target)
    spark.sql("CREATE OR REPLACE VIEW risk_features AS SELECT * FROM gold_risk_features")
    return stored


def _dimension(spark: SparkSession, source_dir: str, name: str, target: str | None) -> DataFrame:
    return publish(spark, name, getattr(star, name)(spark, source_dir), DIMENSION_COMMENTS[name], target)


def dim_applicant(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the applicant dimension."""
    return _dimension(spark, source_dir, "dim_applicant", target)


def dim_loan(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the loan dimension."""
    return _dimension(spark, source_dir, "dim_loan", target)


def dim_credit(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the credit dimension."""
    return _dimension(spark, source_dir, "dim_credit", target)


def dim_economic(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the economic dimension."""
    return _dimension(spark, source_dir, "dim_economic", target)


def dim_time(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the time dimension."""
    return _dimension(spark, source_dir, "dim_time", target)


def dim_property(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the property dimension."""
    return _dimension(spark, source_dir, "dim_property", target)


def dim_location(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the location dimension."""
    return _dimension(spark, source_dir, "dim_location", target)


def fact_loan_application(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the loan application fact (partitioned files are not needed at this grain)."""
    return _dimension(spark, source_dir, "fact_loan_application", target)


def flagged_rows_quarantine(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the quarantine of flagged silver rows."""
    return publish(spark, "quarantine", insights.flagged_rows_quarantine(spark, source_dir), QUARANTINE_COMMENT,
                   target)


def application_history_periods(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Write and return the history of each application, which ``timelines.state_at`` reads as of any day."""
    return publish(spark, "application_history", timelines.application_history_periods(spark, source_dir),
                   timelines.HISTORY_COMMENT, target)
