"""Silver builds that record a failure as one typed PIPELINE_ERROR row instead of failing."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from lendscope.operators.quality import PIPELINE_ERROR, error_record
from lendscope.plans.bronze import bronze_table
from lendscope.plans.silver import CLEANERS, CleaningOptions
from lendscope.schemas import RAW_SCHEMAS
from lendscope.session import checkpoint_root
from lendscope.sources.parquet import ingest_lineage, sink_table

FALLBACK_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("row_count", LongType(), False),
    StructField("error_rows", LongType(), False), StructField("error_message", StringType(), True),
    StructField("processing_timestamp", TimestampType(), True),
])


def silver_schema(spark: SparkSession, table: str) -> StructType:
    """Schema of a silver table, planned over an empty frame of the declared raw schema."""
    empty = ingest_lineage(spark.createDataFrame([], RAW_SCHEMAS[table]), "")
    return CLEANERS[table](empty, CleaningOptions()).schema


def build_silver_or_error(spark: SparkSession, source_dir: str, table: str, target: str,
                          now: datetime | None = None) -> DataFrame:
    """Write the silver table; if reading, planning or writing fails, write one PIPELINE_ERROR row.

    The write is inside the guard, so failures that only surface while the
    data is processed are recorded too.  Returns the stored table.
    """
    name = f"silver_{table}"
    run_time = now or datetime.now(timezone.utc)
    try:
        built = CLEANERS[table](bronze_table(spark, source_dir, table, run_time), CleaningOptions(run_time))
        return sink_table(built, name, f"Silver {table}", path=f"{target}/{name}")
    except Exception as exc:
        record = error_record(spark, silver_schema(spark, table), f"{type(exc).__name__}: {exc}", run_time)
        return sink_table(record, name, f"Silver {table} (build failed)", path=f"{target}/{name}")


def silver_error_fallback(spark: SparkSession, source_dir: str, target: str | None = None) -> DataFrame:
    """Build all five silver tables with the error fallback; one summary row per table."""
    root = target or f"{checkpoint_root(spark)}/lendscope/tables"
    parts = []
    for table in CLEANERS:
        stored = build_silver_or_error(spark, source_dir, table, root)
        parts.append(stored.agg(
            F.lit(f"silver_{table}").alias("table_name"), F.count(F.lit(1)).alias("row_count"),
            F.count_if(F.col("data_quality_flag") == PIPELINE_ERROR).alias("error_rows"),
            F.max(F.when(F.col("data_quality_flag") == PIPELINE_ERROR, F.col("error_message"))).alias("error_message"),
            F.max("processing_timestamp").alias("processing_timestamp")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
