"""Contract checks on sources, silver tables and the star schema.

Each check table has rows (table_name, check_name, failed, passed); every
table's checks are evaluated in one aggregate pass.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lendscope.operators.joins import join_orphans_anti
from lendscope.operators.quality import (ACCEPTED_FLAGS, check_table, fail_accepted_values, fail_non_empty,
                                         fail_not_null, fail_unique_key, missing_columns)
from lendscope.plans.silver import CleaningOptions, Silver, build_silver, written_once
from lendscope.plans.star import Star, star_from
from lendscope.schemas import RAW_SCHEMAS, RAW_TABLES
from lendscope.sources.parquet import check_sources, scan_parquet, table_path
from lendscope.sources.parquet import schema_conformance as conformance

AUDIT_COLUMNS = ("data_quality_flag", "error_message", "processing_timestamp")
KEYED_SILVER = ("silver_applicant_profiles", "silver_credit_applications", "silver_credit_history",
                "silver_loan_details")


def source_checks(spark: SparkSession, source_dir: str, extra: Iterable[tuple[str, str]] = ()) -> DataFrame:
    """Existence, readability and non-emptiness of each raw source (plus any extra pairs)."""
    pairs = [(t, table_path(source_dir, t)) for t in RAW_TABLES] + list(extra)
    return check_sources(spark, pairs)


def schema_conformance(spark: SparkSession, source_dir: str, declared: Mapping[str, StructType] | None = None,
                       strict: bool = False) -> DataFrame:
    """Missing, extra and mistyped columns of each raw table against its declared schema."""
    schemas = dict(declared or RAW_SCHEMAS)
    tables = {t: (scan_parquet(spark, table_path(source_dir, t)), s) for t, s in schemas.items()}
    return conformance(spark, tables, strict)


def silver_checks(silver: Silver) -> DataFrame:
    """Audit columns, unique applicant ids and accepted flags on each silver table."""
    parts = []
    for name, df in silver.as_dict().items():
        checks = {"non_empty": fail_non_empty(),
                  "required_columns": F.lit(missing_columns(df, AUDIT_COLUMNS))}
        if name in KEYED_SILVER:
            checks["unique_key"] = fail_unique_key("applicant_id")
        checks["accepted_flags"] = (fail_accepted_values("data_quality_flag", ACCEPTED_FLAGS)
                                    if "data_quality_flag" in df.columns else F.count(F.lit(1)))
        parts.append(check_table(df, name, checks))
    return _union(parts)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def silver_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver layer contract checks (19 rows)."""
    return silver_checks(build_silver(spark, source_dir, CleaningOptions()))


# Not-NULL checks of the star schema: table -> columns.
GOLD_NOT_NULL = {
    "dim_applicant": ["applicant_id"], "dim_loan": ["applicant_id"], "dim_credit": ["credit_score"],
    "dim_economic": ["region"], "dim_time": ["year"],
    "fact_loan_application": ["applicant_key", "loan_key", "credit_key", "loan_amount"],
}


def gold_checks(star: Star) -> DataFrame:
    """Non-empty tables, non-NULL keys, LTV range, risk labels and no orphan applicants."""
    parts = []
    for name, df in star.as_dict().items():
        checks = {"non_empty": fail_non_empty()}
        for col in GOLD_NOT_NULL.get(name, []):
            checks[f"not_null_{col}"] = fail_not_null(col)
        if name == "fact_loan_application":
            checks["ltv_non_negative"] = F.count_if(F.col("LTV") < 0)
            checks["risk_category_values"] = fail_accepted_values("risk_category", ["High", "Medium", "Low"])
        parts.append(check_table(df, name, checks))
    orphans = join_orphans_anti(star.fact_loan_application.select("applicant_key"),
                                star.dim_applicant.select("applicant_key"), "applicant_key")
    parts.append(check_table(orphans, "fact_loan_application", {"no_orphan_applicant": F.count(F.lit(1))}))
    return _union(parts)


def gold_contract_checks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Gold layer contract checks on the dimensions and fact; each raw table is cleaned once."""
    return gold_checks(star_from(written_once(spark, build_silver(spark, source_dir, CleaningOptions()))))


def _check_sql(table: str, check: str, failed: str, source: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{check}' AS check_name, CAST({failed} AS BIGINT) AS failed, "
            f"CAST({failed} AS BIGINT) = 0 AS passed FROM {source}")


_FLAG_LIST = ", ".join(f"'{f}'" for f in ACCEPTED_FLAGS)

# Reference SQL of the contract checks, appended to the silver and star CTEs.
SILVER_CONTRACT_CHECKS_SELECT = "\nUNION ALL\n".join(
    [_check_sql(t, "non_empty", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", t) for t in
     ("silver_applicant_profiles", "silver_credit_applications", "silver_credit_history", "silver_loan_details",
      "silver_economic_indicators")]
    + [_check_sql(t, "required_columns", "coalesce(min(0), 0)", t) for t in
       ("silver_applicant_profiles", "silver_credit_applications", "silver_credit_history", "silver_loan_details",
        "silver_economic_indicators")]
    + [_check_sql(t, "unique_key", "count(*) - count(DISTINCT applicant_id) - "
                  "max(CASE WHEN applicant_id IS NULL THEN 1 ELSE 0 END)", t) for t in KEYED_SILVER]
    + [_check_sql(t, "accepted_flags", f"count(*) FILTER (WHERE data_quality_flag IS NOT NULL AND "
                  f"data_quality_flag NOT IN ({_FLAG_LIST}))", t) for t in
       ("silver_applicant_profiles", "silver_credit_applications", "silver_credit_history", "silver_loan_details",
        "silver_economic_indicators")])

GOLD_CONTRACT_CHECKS_SELECT = "\nUNION ALL\n".join(
    [_check_sql(t, "non_empty", "CASE WHEN count(*) = 0 THEN 1 ELSE 0 END", t) for t in
     ("dim_applicant", "dim_loan", "dim_credit", "dim_economic", "dim_time", "dim_property", "dim_location",
      "fact_loan_application")]
    + [_check_sql(t, f"not_null_{c}", f"count(*) FILTER (WHERE {c} IS NULL)", t)
       for t, cols in GOLD_NOT_NULL.items() for c in cols]
    + [_check_sql("fact_loan_application", "ltv_non_negative", "count(*) FILTER (WHERE LTV < 0)",
                  "fact_loan_application"),
       _check_sql("fact_loan_application", "risk_category_values",
                  "count(*) FILTER (WHERE risk_category IS NOT NULL AND risk_category NOT IN ('High', 'Medium', 'Low'))",
                  "fact_loan_application"),
       _check_sql("fact_loan_application", "no_orphan_applicant",
                  "count(*) FILTER (WHERE applicant_key IS NULL OR applicant_key NOT IN "
                  "(SELECT applicant_key FROM dim_applicant WHERE applicant_key IS NOT NULL))",
                  "fact_loan_application")])
