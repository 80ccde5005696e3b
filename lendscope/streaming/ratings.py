"""Risk ratings of credit applications as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.risk import loan_to_income_ratio
from lendscope.plans.silver import silver_applicant_profiles, silver_credit_history
from lendscope.session import keep_state_on_disk, scratch_dir, stream_dir
from lendscope.sources.parquet import table_path
from lendscope.streaming.ingest import read_application_stream

RATED = ["application_id", "received_at", "loan_amount"]


def applicant_risks(history: DataFrame, profiles: DataFrame) -> DataFrame:
    """What a rating needs to know of each applicant with a credit history or a profile."""
    known = F.col("applicant_id").isNotNull()
    scores = history.filter(known).select("applicant_id", "credit_score", "debt_to_income_ratio", "risk_category")
    incomes = profiles.filter(known).select("applicant_id", "income", F.lit(True).alias("has_profile"))
    return scores.join(incomes, "applicant_id", "full")


def rate_applications(applications: DataFrame, risks: DataFrame) -> DataFrame:
    """Rate each version of an application once; an unknown applicant rates as UNKNOWN.

    There is no watermark: a late application is rated like any other, so the stream remembers
    every version that it has rated.
    """
    versions = applications.filter(F.col("application_id").isNotNull()).select(*RATED).dropDuplicates(RATED)
    ratio = F.when(F.col("has_profile"), loan_to_income_ratio("loan_amount", "income"))
    return versions.join(risks, versions["application_id"] == risks["applicant_id"], "left").select(
        *RATED, "credit_score", "debt_to_income_ratio", F.coalesce("risk_category", F.lit("UNKNOWN")).alias("risk_category"),
        ratio.alias("loan_to_income_ratio"))


def streaming_risk_ratings(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Append ratings of the applications that landed since the last run, and return all ratings."""
    run = stream_dir(spark, "streaming_risk_ratings", source_dir)
    path = scratch_dir(spark, "applicant_risks")
    applicant_risks(silver_credit_history(spark, source_dir), silver_applicant_profiles(spark, source_dir)).write.parquet(path)
    stream = read_application_stream(spark, table_path(source_dir, "credit_applications"), max_files_per_trigger)
    keep_state_on_disk(spark)
    rated = rate_applications(stream, spark.read.parquet(path))
    (rated.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start(f"{run}/ratings").awaitTermination())
    return spark.read.schema(rated.schema).parquet(f"{run}/ratings")


# Reference SQL of the final ratings, over the reference silver tables.
STREAMING_RISK_RATINGS_SELECT = """SELECT a.application_id, a.received_at, a.loan_amount, h.credit_score, h.debt_to_income_ratio,
       coalesce(h.risk_category, 'UNKNOWN') AS risk_category,
       CASE WHEN p.applicant_id IS NULL THEN NULL WHEN p.income > 0 THEN a.loan_amount / p.income ELSE 0.0 END
         AS loan_to_income_ratio
FROM (SELECT DISTINCT application_id, received_at, loan_amount FROM credit_applications WHERE application_id IS NOT NULL) a
LEFT JOIN silver_credit_history h ON a.application_id = h.applicant_id
LEFT JOIN silver_applicant_profiles p ON a.application_id = p.applicant_id"""
