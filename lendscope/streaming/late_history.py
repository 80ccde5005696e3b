"""Rate applications as they arrive, and again once the applicant's credit history lands.

Two streams are joined on the applicant. An application without a history is rated UNKNOWN at once and then waits
for one in Spark's state store; a history stays there, as it also rates later applications. Ratings are
appended per batch, and a batch that is repeated after a restart replaces its own output only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.session import keep_state_on_disk

UNKNOWN = "UNKNOWN"
KEY = ["application_id", "received_at", "rated_at"]
WAIT_DAYS = 20


def rating_events(applications: DataFrame, histories: DataFrame, wait_days: int = WAIT_DAYS, lateness: str | None = None) -> DataFrame:
    """Ratings as a stream, from streams of (application_id, received_at) and (applicant_id, landed_at, risk_category, credit_score).

    A history that landed by the time of the application rates it at that time; one that lands up to ``wait_days`` later
    rates it when it lands. Each application also gives an UNKNOWN rating, which counts unless a history has one for the
    same time. With ``lateness`` (such as '3 days') applications stop waiting once histories are that much further on,
    and rows that come later than that are ignored; without it every row counts, in whatever order files arrive.
    """
    versions = applications.filter(F.col("application_id").isNotNull()).select("application_id", "received_at")
    known = histories.filter(F.col("applicant_id").isNotNull()).select("applicant_id", "landed_at", "risk_category", "credit_score")
    if lateness:
        versions, known = versions.withWatermark("received_at", lateness), known.withWatermark("landed_at", lateness)
    same = (F.col("application_id") == F.col("applicant_id")) & (
        F.col("landed_at") <= F.col("received_at") + F.expr(f"INTERVAL {wait_days * 24} HOURS"))
    rated = versions.join(known, same).select(
        "application_id", "received_at", F.greatest("received_at", "landed_at").alias("rated_at"), "risk_category", "credit_score")
    first = versions.select("application_id", "received_at", F.col("received_at").alias("rated_at"), F.lit(UNKNOWN).alias("risk_category"),
                            F.lit(None).cast("int").alias("credit_score"))
    return first.unionByName(rated)


def _settled(ratings: DataFrame) -> DataFrame:
    """One row per rating: that of a history before UNKNOWN."""
    known = F.struct((F.col("risk_category") != UNKNOWN).alias("known"), "risk_category", "credit_score")
    return ratings.groupBy(*KEY).agg(F.max(known).alias("r")).select(*KEY, "r.risk_category", "r.credit_score")


def rate_with_late_history(applications: DataFrame, histories: DataFrame, target: str, checkpoint: str, wait_days: int = WAIT_DAYS,
                           lateness: str | None = None) -> DataFrame:
    """Take in what both streams have, append the ratings that arise to ``target``, and return all ratings so far."""
    spark = applications.sparkSession
    keep_state_on_disk(spark)

    def append(batch: DataFrame, batch_id: int) -> None:
        _settled(batch).write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    events = rating_events(applications, histories, wait_days, lateness)
    (events.writeStream.outputMode("append").foreachBatch(append).option("checkpointLocation", checkpoint)
     .trigger(availableNow=True).start().awaitTermination())
    return all_ratings(spark, target)


def all_ratings(spark: SparkSession, target: str) -> DataFrame:
    """The ratings written so far; a history that arrived after an application, but had landed before it, corrects its first rating."""
    ratings = "application_id long, received_at timestamp, rated_at timestamp, risk_category string, credit_score int, batch_id long"
    return _settled(spark.read.schema(ratings).parquet(target))
