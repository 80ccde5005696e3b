"""Bronze layer: raw rows landed unchanged, plus lineage columns."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lendscope.sources.parquet import ingest_lineage, scan_parquet, table_path

# Comment stored with each bronze table.
BRONZE_COMMENTS = {
    "applicant_profiles": "Raw applicant profiles as landed, with source path and ingestion time",
    "credit_applications": "Raw credit applications as landed, with source path and ingestion time",
    "credit_history": "Raw credit history as landed, with source path and ingestion time",
    "loan_details": "Raw loan details as landed, with source path and ingestion time",
    "economic_indicators": "Raw regional economic indicators as landed, with source path and ingestion time",
}


def land(spark: SparkSession, path: str, now: datetime | None = None) -> DataFrame:
    """Read a raw source as stored and append lineage; no value is cast or trimmed."""
    return ingest_lineage(scan_parquet(spark, path), path, now)


def bronze_table(spark: SparkSession, source_dir: str, table: str, now: datetime | None = None) -> DataFrame:
    """The bronze frame of one raw table in ``source_dir``."""
    return land(spark, table_path(source_dir, table), now)


def bronze_applicant_profiles(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw applicant profiles with lineage."""
    return bronze_table(spark, source_dir, "applicant_profiles", now)


def bronze_credit_applications(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw credit applications with lineage."""
    return bronze_table(spark, source_dir, "credit_applications", now)


def bronze_credit_history(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw credit history with lineage."""
    return bronze_table(spark, source_dir, "credit_history", now)


def bronze_loan_details(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw loan details with lineage."""
    return bronze_table(spark, source_dir, "loan_details", now)


def bronze_economic_indicators(spark: SparkSession, source_dir: str, now: datetime | None = None) -> DataFrame:
    """Raw economic indicators with lineage."""
    return bronze_table(spark, source_dir, "economic_indicators", now)
