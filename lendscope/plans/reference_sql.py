"""Reference SQL for every query whose result is fully determined by its inputs.

Each statement runs on an embedded SQL engine with the five raw tables
registered as views under their own names, and restates the query's rules
independently of the Spark code.  Queries that carry a run time, estimate
(approximate sketches) or stream state have no entry here.
"""

from __future__ import annotations

from lendscope.plans import applications, audits, checks, insights, portfolio, publishing, reconciliation, reports, silver, star, timelines
from lendscope.streaming import current_applications, monitors, ratings

_SILVER = f"WITH {silver.SILVER_TABLES_SQL}"
_STAR = f"WITH {silver.SILVER_TABLES_SQL}, {star.STAR_SQL_CTES}"


def reference_sql() -> dict[str, str]:
    """Query name -> SQL."""
    sql = {
        "risk_band_matrix": silver.RISK_BAND_MATRIX_SQL,
        "raw_column_medians": audits.RAW_COLUMN_MEDIANS_SQL,
        "duplicate_key_counts": audits.DUPLICATE_KEY_COUNTS_SQL,
        "column_null_counts": audits.COLUMN_NULL_COUNTS_SQL,
        "orphan_key_counts": audits.ORPHAN_KEY_COUNTS_SQL,
        "orphan_applications": audits.ORPHAN_APPLICATIONS_SQL,
        "category_value_profile": audits.CATEGORY_VALUE_PROFILE_SQL,
        "region_match_audit": audits.REGION_MATCH_AUDIT_SQL,
        "indicator_case_duplicates": audits.INDICATOR_CASE_DUPLICATES_SQL,
        "range_violations": audits.RANGE_VIOLATIONS_SQL,
        "imputation_audit": audits.IMPUTATION_AUDIT_SQL,
        "application_resend_history": audits.APPLICATION_RESEND_HISTORY_SQL,
        "application_version_diffs": applications.APPLICATION_VERSION_DIFFS_SQL,
        "default_vintage_curve": applications.DEFAULT_VINTAGE_CURVE_SQL,
        "application_anomalies": applications.APPLICATION_ANOMALIES_SQL,
        "application_history_periods": timelines.APPLICATION_HISTORY_PERIODS_SQL,
        "application_indicators_as_of": f"{_STAR} {timelines.APPLICATION_INDICATORS_AS_OF_SELECT}",
        "time_to_default_curves": f"{_SILVER}{timelines.TIME_TO_DEFAULT_CURVES_SELECT}",
        "population_stability_by_year": f"{_STAR}{portfolio.POPULATION_STABILITY_BY_YEAR_SELECT}",
        "unexpected_default_groups": f"{_STAR}{portfolio.UNEXPECTED_DEFAULT_GROUPS_SELECT}",
        "collateral_revaluation": f"{_STAR}{portfolio.COLLATERAL_REVALUATION_SELECT}",
        "stored_report_refresh": f"{_STAR} {publishing.stored_report_refresh_select()}",
        "row_reconciliation": f"{_STAR}{reconciliation.ROW_RECONCILIATION_SELECT}",
        "streaming_risk_ratings": f"{_SILVER} {ratings.STREAMING_RISK_RATINGS_SELECT}",
        "late_arrivals": audits.LATE_ARRIVALS_SQL,
        "quality_flag_counts": f"{_SILVER} {insights.QUALITY_FLAG_COUNTS_SELECT}",
        "indicator_expectations": f"{_SILVER} {insights.INDICATOR_EXPECTATIONS_SELECT}",
        "applicant_wide": f"{_SILVER} {insights.APPLICANT_WIDE_SELECT}",
        "application_loan_mismatch": f"{_SILVER} {insights.APPLICATION_LOAN_MISMATCH_SELECT}",
        "portfolio_by_region_year": f"{_STAR} {insights.PORTFOLIO_BY_REGION_YEAR_SELECT}",
        "indicator_trend_by_region": f"{_STAR} {insights.INDICATOR_TREND_BY_REGION_SELECT}",
        "silver_contract_checks": f"{_SILVER} {checks.SILVER_CONTRACT_CHECKS_SELECT}",
        "gold_contract_checks": f"{_STAR} {checks.GOLD_CONTRACT_CHECKS_SELECT}",
        "yearly_intake_by_region": monitors.YEARLY_INTAKE_BY_REGION_SQL,
        "daily_landing_counts": monitors.DAILY_LANDING_COUNTS_SQL,
        "streaming_flag_counts": monitors.STREAMING_FLAG_COUNTS_SQL,
    }
    for name in ("dim_applicant", "dim_loan", "dim_credit", "dim_economic", "dim_time", "dim_property",
                 "dim_location", "fact_loan_application"):
        sql[name] = f"{_STAR} SELECT * FROM {name}"
    for name, select in reports.REPORT_SELECTS.items():
        sql[name] = f"{_STAR} {select}"
    return sql
