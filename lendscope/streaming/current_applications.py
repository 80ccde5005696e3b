"""Cleaned credit applications that stay current while new files land.

What is kept between runs is the latest version of each application and, for each measure, how
often each value occurs among them. A new file changes only these: a re-sent application takes
its predecessor's place, its old values are counted out and its new ones in, and the medians
follow. Files taken in before are never read again.

Each batch reads what the batch before it left in one of two folders and writes to the other, so
a batch that was interrupted starts again from an untouched state.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.cleaning import LINEAGE_COLUMNS, dedup_by_key
from lendscope.operators.stats import median_of_counts
from lendscope.plans.silver import APPLICATION_MEASURES, SILVER_TABLES_SQL, standardised_applications, typed_applications
from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.session import stream_dir
from lendscope.sources.parquet import table_path
from lendscope.streaming.ingest import read_application_stream

ID = "application_id"
OTHERS = [f.name for f in CREDIT_APPLICATIONS.fields if f.name not in (ID, "received_at")]
COLUMNS = [ID, "received_at", *OTHERS, *LINEAGE_COLUMNS]
SILVER = "silver_credit_applications"


def _age(row: str) -> Column:
    """Orders versions: by landing time, then by the other columns, NULL after every value."""
    return F.struct(F.col(f"{row}.received_at"), *[x for c in OTHERS for x in (F.col(f"{row}.{c}").isNull(), F.col(f"{row}.{c}"))])


def merge_versions(kept: DataFrame, arrived: DataFrame) -> DataFrame:
    """The latest version of each application (a missing id being one), as ``row``.

    ``is_new`` tells the versions that have just arrived, and ``before`` holds what they replace. Repeated and
    older versions change nothing.
    """
    newest_first = [F.col(c).desc_nulls_first() for c in ["received_at", *OTHERS]]
    new = dedup_by_key(arrived.select(*COLUMNS), [ID], newest_first).select(F.struct(*COLUMNS).alias("new"))
    old = kept.select(F.struct(*COLUMNS).alias("old"))
    both = old.join(new, F.col(f"old.{ID}").eqNullSafe(F.col(f"new.{ID}")), "full")
    newer = F.col("new").isNotNull() & (F.col("old").isNull() | (_age("new") > _age("old")))
    return both.select(F.when(newer, F.col("new")).otherwise(F.col("old")).alias("row"), newer.alias("is_new"),
                       F.when(newer, F.col("old")).alias("before"))


def count_values(rows: DataFrame, times: int) -> DataFrame:
    """(measure, value, n) of typed rows, counted ``times`` each; -1 takes them out again."""
    pairs = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in APPLICATION_MEASURES])
    values = typed_applications(rows).select(F.explode(pairs).alias("p")).select("p.*").filter(F.col("value").isNotNull())
    return values.groupBy("measure", "value").agg((F.count(F.lit(1)) * times).alias("n"))


def fill_medians(kept: DataFrame, counts: DataFrame) -> DataFrame:
    """Cleaned applications: measures without a value take their median."""
    found = {r["measure"]: r["median"] for r in median_of_counts(counts, "measure").collect()}  # one row per measure
    typed = typed_applications(kept.withColumnRenamed(ID, "applicant_id"))
    types = dict(typed.dtypes)
    filled = typed.withColumns({m: F.coalesce(m, F.lit(found.get(m)).cast(types[m])) for m in APPLICATION_MEASURES})
    order = ["applicant_id", *[f.name for f in CREDIT_APPLICATIONS.fields if f.name != ID], *LINEAGE_COLUMNS]
    return standardised_applications(filled.select(*order))


def take_in(batch: DataFrame, batch_id: int, root: str) -> None:
    """Merge one batch of raw applications into the state under ``root`` and write the cleaned table."""
    spark = batch.sparkSession
    before, after = f"{root}/{(batch_id - 1) % 2}", f"{root}/{batch_id % 2}"
    kept = spark.read.parquet(f"{before}/versions").select("row.*") if batch_id else batch.limit(0)
    merge_versions(kept, batch).write.mode("overwrite").parquet(f"{after}/versions")
    merged = spark.read.parquet(f"{after}/versions")
    changed = merged.filter("is_new")
    parts = count_values(changed.select("row.*"), 1).unionByName(
        count_values(changed.filter(F.col("before").isNotNull()).select("before.*"), -1))
    if batch_id:
        parts = parts.unionByName(spark.read.parquet(f"{before}/counts"))
    parts.groupBy("measure", "value").agg(F.sum("n").alias("n")).filter("n > 0").write.mode("overwrite").parquet(f"{after}/counts")
    fill_medians(merged.select("row.*"), spark.read.parquet(f"{after}/counts")).write.mode("overwrite").parquet(f"{after}/{SILVER}")
    # Written last: from now on this folder is the current one.
    spark.createDataFrame([(batch_id, after)], "batch long, folder string").write.mode("overwrite").parquet(f"{after}/done")


def current_folder(spark: SparkSession, root: str) -> str | None:
    """The folder that the last complete batch wrote; None before the first."""
    try:
        return spark.read.parquet(f"{root}/*/done").orderBy(F.desc("batch")).first()["folder"]
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def silver_applications_incremental(spark: SparkSession, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Take in the application files that landed since the last run, and return all cleaned applications.

    The result equals a full rebuild that keeps each application's last version and fills in exact medians, however
    the rows are spread over files. It can be read by name as ``landed.silver_credit_applications``.
    """
    landing = table_path(source_dir, "credit_applications")
    run = stream_dir(spark, "silver_applications_incremental", landing)
    stream = read_application_stream(spark, landing, max_files_per_trigger)
    landed = stream.withColumns({"source_path": F.lit(landing), "ingestion_time": F.current_timestamp()})
    (landed.writeStream.foreachBatch(lambda batch, number: take_in(batch, number, run)).option("checkpointLocation", f"{run}/checkpoint")
     .trigger(availableNow=True).start().awaitTermination())
    folder = current_folder(spark, run)
    if folder is None:
        nothing = spark.createDataFrame([], CREDIT_APPLICATIONS).withColumns({"source_path": F.lit(""), "ingestion_time": F.current_timestamp()})
        return fill_medians(nothing, count_values(nothing, 1))
    spark.sql("CREATE DATABASE IF NOT EXISTS landed")
    spark.sql(f"CREATE OR REPLACE VIEW landed.{SILVER} AS SELECT * FROM parquet.`{folder}/{SILVER}`")
    return spark.read.parquet(f"{folder}/{SILVER}")


# Reference SQL: the cleaning of all raw rows at once, keeping each application's last version.
_LAST_VERSION = ", ".join(["received_at DESC", *[f"{c} DESC NULLS FIRST" for c in OTHERS]])
SILVER_APPLICATIONS_INCREMENTAL_SQL = "WITH " + SILVER_TABLES_SQL.replace(
    "PARTITION BY application_id ORDER BY received_at DESC NULLS LAST, " + ", ".join(f"{c} ASC NULLS LAST" for c in OTHERS),
    f"PARTITION BY application_id ORDER BY {_LAST_VERSION}") + " SELECT * FROM silver_credit_applications"
