"""The medallion refresh: bronze, then silver from bronze, then gold from silver.

Each layer is written (overwrite) before the next one reads it back, so every
layer starts from stored files rather than a growing lineage, and a failure
leaves the earlier layers in place.
"""

from __future__ import annotations

from collections.abc import Mapping
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lendscope.plans.bronze import BRONZE_COMMENTS, bronze_table
from lendscope.plans.gold import GOLD_COMMENT, risk_features
from lendscope.operators.quality import dq_expectations
from lendscope.plans.insights import INDICATOR_EXPECTATIONS
from lendscope.plans.silver import CLEANERS, SILVER_COMMENTS, CleaningOptions, stored_silver
from lendscope.plans.star import DIMENSION_COMMENTS, star_from
from lendscope.schemas import RAW_ID_COLUMN
from lendscope.session import checkpoint_root
from lendscope.sources.parquet import gather_by_key, sink_table

REFRESH_SCHEMA = StructType([StructField("layer", StringType(), False),
                             StructField("table_name", StringType(), False),
                             StructField("row_count", LongType(), False)])

APPLICANT_KEYED = ("applicant_profiles", "credit_applications", "credit_history", "loan_details")

# Rows per bucket: enough for all cores on small tables, files of some tens of MB on large ones.
SMALL_BUCKET_ROWS, BUCKET_ROWS = 50_000, 1_000_000


def bucket_count(spark: SparkSession, rows: int) -> int:
    """Buckets for tables of which the longest has so many rows."""
    return max(1, min(spark.sparkContext.defaultParallelism, rows // SMALL_BUCKET_ROWS), rows // BUCKET_ROWS)


def default_target(spark: SparkSession) -> str:
    """Table root under the shared folder the session names for checkpoints."""
    return f"{checkpoint_root(spark)}/lendscope/tables"


def medallion_refresh(spark: SparkSession, source_dir: str, target: str | None = None,
                      database: str | Mapping[str, str] | None = None, buckets: int | None = None,
                      now: datetime | None = None) -> DataFrame:
    """Rebuild all 19 tables in layer order and report the rows written per table.

    Writes replace earlier contents, so a rerun on unchanged input gives the
    same counts.  The applicant-keyed bronze and silver tables are stored in
    ``buckets`` by id (default: by their number of rows).  So each raw row is
    shuffled once, when it lands: cleaning, the gold joins and later joins of
    stored tables find the rows of an id together.
    ``database`` holds all tables, or maps each layer (bronze, silver, gold) to its own.
    """
    databases = dict(database) if isinstance(database, Mapping) else dict.fromkeys(("bronze", "silver", "gold"), database)
    root = (target or default_target(spark)).rstrip("/")
    run_time = now or datetime.now(timezone.utc)
    landing = {t: bronze_table(spark, source_dir, t, run_time) for t in CLEANERS}
    buckets = buckets or bucket_count(spark, max(landing[t].count() for t in APPLICANT_KEYED))
    written: list[tuple[str, str, int]] = []

    def write(layer: str, name: str, df: DataFrame, comment: str, bucket_col: str | None = None) -> DataFrame:
        stored = sink_table(df, name, comment, database=databases[layer], path=f"{root}/{name}",
                            bucket_by=(buckets, bucket_col) if bucket_col else None)
        written.append((layer, name, stored.count()))
        return stored

    for t, key in RAW_ID_COLUMN.items():
        landing[t] = gather_by_key(landing[t], buckets, key)
    bronze = {t: write("bronze", f"bronze_{t}", df, BRONZE_COMMENTS[t], RAW_ID_COLUMN.get(t)) for t, df in landing.items()}
    options = CleaningOptions(run_time)
    silver_tables = {}
    for t, clean in CLEANERS.items():
        silver_tables[t] = write("silver", f"silver_{t}", clean(bronze[t], options), SILVER_COMMENTS[t],
                                 "applicant_id" if t in APPLICANT_KEYED else None)
    # Expectations are counted on the stored indicators (a fixed-size table) right after their write.
    sink_table(dq_expectations(silver_tables["economic_indicators"], INDICATOR_EXPECTATIONS),
               "silver_economic_indicators_expectations",
               "Expectation results of the stored silver economic indicators, recorded with each write",
               database=databases["silver"], path=f"{root}/silver_economic_indicators_expectations")
    silver = stored_silver(spark, databases["silver"])
    write("gold", "gold_risk_features", risk_features(silver, run_time), GOLD_COMMENT)
    gold = f"{databases['gold']}." if databases["gold"] else ""
    spark.sql(f"CREATE OR REPLACE VIEW {gold}risk_features AS SELECT * FROM {gold}gold_risk_features")
    for name, df in star_from(silver).as_dict().items():
        write("gold", name, df, DIMENSION_COMMENTS[name])
    return spark.createDataFrame(written, REFRESH_SCHEMA)
