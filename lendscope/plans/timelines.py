"""What was known when: regional indicators at the time of each application, the history of each
application as periods, and how long loans go without default."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.cleaning import dedup_by_key
from lendscope.operators.joins import join_as_of
from lendscope.operators.survival import survival_curve
from lendscope.plans.audits import read_raw
from lendscope.plans.silver import CleaningOptions, Silver, build_silver, silver_credit_history
from lendscope.plans.star import dim_economic_from
from lendscope.schemas import CREDIT_APPLICATIONS

INDICATORS = ["avg_property_value", "avg_interest_rate", "interest_rate_spread"]
STATE = [f.name for f in CREDIT_APPLICATIONS.fields if f.name not in ("application_id", "received_at")]
HISTORY_COMMENT = "Application history: one row per application and period in which nothing about it changed"
DAY = 86_400_000_000  # microseconds


def indicators_as_of(silver: Silver) -> DataFrame:
    """Each application with the indicators of its applicant's region for the latest year up to its own.

    Unlike a join on the region alone this gives one row per application, and indicators of later years, which nobody
    knew then, never reach it.
    """
    regions = silver.profiles.filter(F.col("applicant_id").isNotNull()).select("applicant_id", "region")
    applications = silver.applications.select("applicant_id", "year").join(regions, "applicant_id", "left")
    known = dim_economic_from(silver).select("region", F.col("year").alias("indicator_year"), *INDICATORS)
    return join_as_of(applications, known, "region", "year", "indicator_year", ["indicator_year", *INDICATORS])


def application_indicators_as_of(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regional indicators as they were known in each application's year."""
    return indicators_as_of(build_silver(spark, source_dir, CleaningOptions()))


def history_periods(applications: DataFrame) -> DataFrame:
    """One row per application and period in which its values stayed the same; the last period has no end.

    Of versions that landed at the same time the last one counts (by their columns in table order, NULL after every
    value). Versions that repeat the values before them prolong the period. An id's versions are put in order
    in one task, after repeated rows are gone.
    """
    last_first = [F.col(c).desc_nulls_first() for c in STATE]
    versions = dedup_by_key(applications.filter(F.col("application_id").isNotNull()), ["application_id", "received_at"], last_first)
    in_order = Window.partitionBy("application_id").orderBy("received_at")
    begins = ~F.lag(F.struct(*STATE)).over(in_order).eqNullSafe(F.struct(*STATE))
    starts = versions.withColumn("_begins", begins).filter("_begins")
    until = F.lead("received_at").over(in_order)
    return starts.select("application_id", F.col("received_at").alias("valid_from"), until.alias("valid_to"),
                         until.isNull().alias("is_current"), *STATE)


def state_at(periods: DataFrame, time: datetime) -> DataFrame:
    """The applications known at a time, with the values they had then."""
    moment = F.lit(time).cast("timestamp")
    return periods.filter((F.col("valid_from") <= moment) & (F.col("valid_to").isNull() | (F.col("valid_to") > moment)))


def application_history_periods(spark: SparkSession, source_dir: str) -> DataFrame:
    """The history of each application as periods of validity."""
    return history_periods(read_raw(spark, source_dir, "credit_applications"))


def default_times(applications: DataFrame) -> DataFrame:
    """Per application: whole days from its first landing to its first reported default, or to the end of the data."""
    time = F.unix_micros("received_at")
    seen = applications.filter(F.col("application_id").isNotNull()).groupBy("application_id").agg(
        F.min(time).alias("start"), F.min(F.when(F.col("application_status") == 1, time)).alias("defaulted_at"))
    end = applications.agg(F.max(time).alias("end"))
    days = F.floor((F.coalesce("defaulted_at", "end") - F.col("start")) / DAY).cast("int")
    return seen.crossJoin(F.broadcast(end)).select("application_id", days.alias("day"), F.col("defaulted_at").isNotNull().alias("defaults"))


def time_to_default(applications: DataFrame, history: DataFrame) -> DataFrame:
    """Share of loans still free of default after each number of days, per risk category.

    Loans without a default so far count for as long as they have been watched. Applicants without a credit
    history are in category UNKNOWN.
    """
    rated = history.filter(F.col("applicant_id").isNotNull()).select(F.col("applicant_id").alias("application_id"), "risk_category")
    lives = default_times(applications).join(rated, "application_id", "left").withColumn(
        "risk_category", F.coalesce("risk_category", F.lit("UNKNOWN")))
    return survival_curve(lives, "risk_category", "day", "defaults")


def time_to_default_curves(spark: SparkSession, source_dir: str) -> DataFrame:
    """How likely loans of each risk category are to stay free of default over time."""
    return time_to_default(read_raw(spark, source_dir, "credit_applications"), silver_credit_history(spark, source_dir))


# Reference SQL over the raw tables and the reference silver tables and dimensions.
APPLICATION_INDICATORS_AS_OF_SELECT = """SELECT a.applicant_id, a.year, a.region, e.year AS indicator_year,
       e.avg_property_value, e.avg_interest_rate, e.interest_rate_spread
FROM (SELECT a.applicant_id, a.year, p.region FROM silver_credit_applications a
      LEFT JOIN silver_applicant_profiles p ON a.applicant_id = p.applicant_id) a
ASOF LEFT JOIN dim_economic e ON a.region = e.region AND a.year >= e.year"""

_STATE = ", ".join(STATE)
APPLICATION_HISTORY_PERIODS_SQL = f"""WITH v AS (
  SELECT * FROM credit_applications WHERE application_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY application_id, received_at
                             ORDER BY {", ".join(f"{c} DESC NULLS FIRST" for c in STATE)}) = 1),
starts AS (SELECT * FROM v WINDOW w AS (PARTITION BY application_id ORDER BY received_at)
           QUALIFY row_number() OVER w = 1 OR {" OR ".join(f"{c} IS DISTINCT FROM lag({c}) OVER w" for c in STATE)})
SELECT application_id, received_at AS valid_from, lead(received_at) OVER w AS valid_to,
       lead(received_at) OVER w IS NULL AS is_current, {_STATE}
FROM starts WINDOW w AS (PARTITION BY application_id ORDER BY received_at)"""

TIME_TO_DEFAULT_CURVES_SELECT = """, a AS (
  SELECT application_id AS id, min(epoch_us(received_at)) AS start, min(epoch_us(received_at)) FILTER (WHERE application_status = 1) AS bad
  FROM credit_applications WHERE application_id IS NOT NULL GROUP BY 1),
lives AS (SELECT coalesce(h.risk_category, 'UNKNOWN') AS risk_category, bad IS NOT NULL AS bad,
                 (coalesce(bad, (SELECT max(epoch_us(received_at)) FROM credit_applications)) - start) // 86400000000 AS day
          FROM a LEFT JOIN silver_credit_history h ON a.id = h.applicant_id),
days AS (SELECT risk_category, day, count(*) AS defaults FROM lives WHERE bad GROUP BY ALL),
risk AS (SELECT d.*, (SELECT count(*) FROM lives l WHERE l.risk_category = d.risk_category AND l.day >= d.day) AS at_risk FROM days d)
SELECT risk_category, CAST(day AS INTEGER) AS day, at_risk, defaults,
       product(1 - defaults / at_risk) OVER (PARTITION BY risk_category ORDER BY day) AS survival FROM risk"""
