"""Incremental, restartable landing of credit application files into bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.session import stream_dir
from lendscope.sources.parquet import table_path


def _stream_location(spark: SparkSession, landing: str) -> tuple[str, str | None]:
    """A file stream reads a folder: a single landed file is read as its folder, filtered to its name."""
    stripped = landing.rstrip("/")
    path = spark._jvm.org.apache.hadoop.fs.Path(stripped)
    files = path.getFileSystem(spark._jsc.hadoopConfiguration())
    if files.exists(path) and files.getFileStatus(path).isFile():
        folder, name = stripped.rsplit("/", 1)
        return folder or "/", name
    return stripped, None


def read_application_stream(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Application files as a stream, with the declared raw schema (never inferred)."""
    folder, name = _stream_location(spark, landing)
    reader = spark.readStream.schema(CREDIT_APPLICATIONS)
    if name:
        reader = reader.option("pathGlobFilter", name)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def ingest_applications(spark: SparkSession, landing: str, target: str, checkpoint: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Append every not-yet-taken file under ``landing`` to the bronze files at ``target``.

    Runs until caught up (available-now trigger) and stops.  The checkpoint
    records which files were taken and the file sink commits each batch
    atomically, so a rerun adds nothing new and a run stopped at any point
    resumes without losing or duplicating rows.  Rows already written are never
    rewritten.  Returns the bronze rows committed so far.
    """
    stream = read_application_stream(spark, landing, max_files_per_trigger)
    landed = stream.withColumns({"source_path": F.lit(landing), "ingestion_time": F.current_timestamp()})
    query = (landed.writeStream.format("parquet").outputMode("append")
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start(target))
    query.awaitTermination()
    return spark.read.parquet(target)


def applications_incremental_ingest(spark: SparkSession, source_dir: str) -> DataFrame:
    """Append credit application files that landed since the last run to bronze and return it.

    Output and progress of a source stay in one folder, so a run without new files adds nothing.
    The rows can be read by name as ``landed.bronze_credit_applications``.
    """
    landing = table_path(source_dir, "credit_applications")
    run = stream_dir(spark, "applications_incremental_ingest", landing)
    bronze = ingest_applications(spark, landing, f"{run}/bronze_credit_applications", f"{run}/checkpoint")
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    spark.sql("CREATE OR REPLACE VIEW landed.bronze_credit_applications AS "
              f"SELECT * FROM parquet.`{run}/bronze_credit_applications`")
    return bronze
