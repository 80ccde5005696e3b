"""Running monitors over arriving application rows.

The current version of each application is kept in a table that every batch merges its rows into.
Each other monitor is a streaming aggregation whose state lives in Spark's
checkpointed state store, so a restart neither loses nor double-counts rows.
In update mode every micro-batch emits the groups it changed; ``foreachBatch``
writes them under ``batch_id=N`` (overwriting only that batch's folder, so a
replayed batch rewrites the same output).  Readers take each key's row from
the latest batch that emitted it.  Late rows are never dropped: there is no
watermark, so old groups stay updatable.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.text import normalize
from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.session import keep_state_on_disk, stream_dir
from lendscope.sources.parquet import table_path
from lendscope.streaming.current_applications import current_folder
from lendscope.streaming.ingest import read_application_stream


def run_update_stream(updates: DataFrame, target: str, checkpoint: str) -> None:
    """Drive an update-mode aggregation until caught up, writing each batch's changed groups."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{target}/batch_id={batch_id}")

    keep_state_on_disk(updates.sparkSession)
    query = (updates.writeStream.outputMode("update").foreachBatch(write_batch)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def read_latest(spark: SparkSession, target: str, keys: Sequence[str], empty_schema) -> DataFrame:
    """Current value of every key: its row from the latest batch that changed it."""
    try:
        changes = spark.read.parquet(target)
    except AnalysisException as exc:
        if exc.getCondition() != "PATH_NOT_FOUND":  # anything else is a damaged change log
            raise
        return spark.createDataFrame([], empty_schema)
    values = [c for c in changes.columns if c not in keys and c != "batch_id"]
    latest = changes.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def _folders(spark: SparkSession, name: str, source: str, target: str | None, checkpoint: str | None) -> tuple[str, str]:
    """Where a monitor keeps its values and its progress.

    The two belong together: a stream that goes on from its checkpoint only writes what is new, so both
    folders are given or neither.  By default each source has a fixed pair.
    """
    if (target is None) != (checkpoint is None):
        raise ValueError("give both target and checkpoint, or neither")
    if target is None:
        run = stream_dir(spark, name, source)
        return f"{run}/changes", f"{run}/checkpoint"
    return target, checkpoint


def _run(spark: SparkSession, name: str, source: str, updates: DataFrame, keys: Sequence[str], target: str | None,
         checkpoint: str | None) -> DataFrame:
    """Catch up with the source and return the current values."""
    target, checkpoint = _folders(spark, name, source, target, checkpoint)
    run_update_stream(updates, target, checkpoint)
    return read_latest(spark, target, keys, updates.schema)


VERSION = ["received_at", *[f.name for f in CREDIT_APPLICATIONS.fields if f.name not in ("application_id", "received_at")]]


def latest_versions(rows: DataFrame) -> DataFrame:
    """Per application id: the row that landed last, and the sum of ``versions``.

    Among different rows of the same landing time, the greatest by the other columns is taken.
    """
    latest = (rows.filter(F.col("application_id").isNotNull()).groupBy("application_id")
              .agg(F.max(F.struct(*VERSION)).alias("latest"), F.sum("versions").alias("versions")))
    order = [f.name for f in CREDIT_APPLICATIONS.fields if f.name != "application_id"]
    return latest.select("application_id", *[F.col(f"latest.{c}").alias(c) for c in order], "versions")


def upsert_applications(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge arriving rows into the table of current applications under ``target``.

    Each batch reads the folder that the batch before it left and replaces the other one.  So the table never
    takes more room than two copies, and a batch that was interrupted starts again from an untouched table.
    """
    spark, folder = batch.sparkSession, f"{target}/{batch_id % 2}"
    rows = batch.withColumn("versions", F.lit(1).cast("long"))
    if batch_id:
        rows = rows.unionByName(spark.read.parquet(f"{target}/{(batch_id - 1) % 2}/applications"))
    latest_versions(rows).write.mode("overwrite").parquet(f"{folder}/applications")
    # Written last: from now on this folder is the current one.
    spark.createDataFrame([(batch_id, folder)], "batch long, folder string").write.mode("overwrite").parquet(f"{folder}/done")


def latest_application_state(spark: SparkSession, source_dir: str, target: str | None = None,
                             checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Current version of every application, merged as rows arrive (latest landing wins)."""
    target, checkpoint = _folders(spark, "current_applications", source_dir, target, checkpoint)
    stream = read_application_stream(spark, table_path(source_dir, "credit_applications"), max_files_per_trigger)
    (stream.writeStream.foreachBatch(lambda batch, number: upsert_applications(batch, number, target))
     .option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination())
    folder = current_folder(spark, target)
    if folder is None:
        return latest_versions(spark.createDataFrame([], CREDIT_APPLICATIONS).withColumn("versions", F.lit(1).cast("long")))
    return spark.read.parquet(f"{folder}/applications")


def intake_updates(stream: DataFrame) -> DataFrame:
    """Running applications and amounts per application year and normalised region."""
    return (stream.filter(F.col("application_id").isNotNull())
            .groupBy("year", normalize("region").alias("region"))
            .agg(F.count(F.lit(1)).alias("applications"), F.sum("loan_amount").alias("total_amount")))


def yearly_intake_by_region(spark: SparkSession, source_dir: str, target: str | None = None,
                            checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Applications and amounts per year and region, updated as (late) rows arrive."""
    stream = read_application_stream(spark, table_path(source_dir, "credit_applications"), max_files_per_trigger)
    return _run(spark, "yearly_intake_by_region", source_dir, intake_updates(stream), ["year", "region"], target, checkpoint)


def landing_updates(stream: DataFrame, watermark: str | None = None) -> DataFrame:
    """Rows per UTC landing day (tumbling window on received_at) and application id.

    With ``watermark`` (e.g. "3 days") the state of days older than the
    watermark is dropped, which bounds state on a long-running stream; rows
    whose landing time is older than the watermark are then ignored, so leave
    it unset when files may land far out of order.
    """
    if watermark:
        stream = stream.withWatermark("received_at", watermark)
    return (stream.groupBy(F.window("received_at", "1 day"), "application_id").agg(F.count(F.lit(1)).alias("rows"))
            .select(F.col("window.start").alias("day_start"), "application_id", "rows"))


def daily_landing_counts(spark: SparkSession, source_dir: str, target: str | None = None,
                         checkpoint: str | None = None, max_files_per_trigger: int | None = None,
                         watermark: str | None = None) -> DataFrame:
    """Rows, distinct applications and NULL-id rows landing per UTC day.

    The stream keeps one running count per (day, application id); the distinct
    count per day is then a plain aggregate over that compact state.
    """
    stream = read_application_stream(spark, table_path(source_dir, "credit_applications"), max_files_per_trigger)
    per_id = _run(spark, "daily_landing_counts", f"{source_dir} {watermark}", landing_updates(stream, watermark),
                  ["day_start", "application_id"], target, checkpoint)
    return per_id.groupBy("day_start").agg(
        F.sum("rows").alias("rows"), F.count("application_id").alias("distinct_applications"),
        F.coalesce(F.sum(F.when(F.col("application_id").isNull(), F.col("rows"))), F.lit(0)).alias("null_id_rows"))


def row_flag() -> F.Column:
    """The silver application flag on a raw row's own values (NULL and negative rates count as VALID)."""
    return (F.when(F.col("rate_of_interest") == 0, F.lit("INVALID_RATE"))
            .when(F.col("loan_amount") <= 0, F.lit("INVALID_LOAN")).otherwise(F.lit("VALID")))


def flag_updates(stream: DataFrame) -> DataFrame:
    """Running row counts per normalised region and quality flag."""
    return (stream.filter(F.col("application_id").isNotNull())
            .groupBy(normalize("region").alias("region"), row_flag().alias("data_quality_flag"))
            .agg(F.count(F.lit(1)).alias("row_count")))


def streaming_flag_counts(spark: SparkSession, source_dir: str, target: str | None = None,
                          checkpoint: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Running count of application quality flags per region, every version counted."""
    stream = read_application_stream(spark, table_path(source_dir, "credit_applications"), max_files_per_trigger)
    return _run(spark, "streaming_flag_counts", source_dir, flag_updates(stream), ["region", "data_quality_flag"],
                target, checkpoint)


# Reference SQL of the final state of the deterministic monitors, over the raw table.
_NORM_REGION = "upper(replace(regexp_replace(region, '^ +| +$', '', 'g'), 'ß', 'SS'))"

YEARLY_INTAKE_BY_REGION_SQL = f"""SELECT year, {_NORM_REGION} AS region, count(*) AS applications,
       sum(loan_amount) AS total_amount
FROM credit_applications WHERE application_id IS NOT NULL GROUP BY ALL"""

DAILY_LANDING_COUNTS_SQL = """SELECT date_trunc('day', received_at AT TIME ZONE 'UTC') AS day_start, count(*) AS rows,
       count(DISTINCT application_id) AS distinct_applications,
       count(*) FILTER (WHERE application_id IS NULL) AS null_id_rows
FROM credit_applications GROUP BY 1"""

STREAMING_FLAG_COUNTS_SQL = f"""SELECT {_NORM_REGION} AS region,
       CASE WHEN rate_of_interest = 0 THEN 'INVALID_RATE' WHEN loan_amount <= 0 THEN 'INVALID_LOAN'
            ELSE 'VALID' END AS data_quality_flag, count(*) AS row_count
FROM credit_applications WHERE application_id IS NOT NULL GROUP BY ALL"""
