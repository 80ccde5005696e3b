"""Data-quality operators: row verdicts, expectations and table checks.

Row verdicts keep every row and add ``data_quality_flag``/``error_message``.
Checks return rows of (table_name, check_name, failed, passed) so they can be
stored and reported like any other table.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

VALID = "VALID"
PIPELINE_ERROR = "PIPELINE_ERROR"

# Every flag a silver table may carry.
ACCEPTED_FLAGS = (
    "VALID", "MISSING_ID", "INVALID_INCOME", "INVALID_RATE", "INVALID_LOAN", "INVALID_SCORE", "INVALID_DTI",
    "INVALID_REGION", "INVALID_YEAR", "INVALID_PROPERTY_VALUE", "INVALID_INTEREST_RATE", "INVALID_TERM",
    "INVALID_LTV",
)

CHECK_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("check_name", StringType(), False),
    StructField("failed", LongType(), False), StructField("passed", BooleanType(), False),
])

Rule = tuple[Column, str, str]


def dq_flag(df: DataFrame, rules: Sequence[Rule], flag_col: str = "data_quality_flag",
            message_col: str = "error_message") -> DataFrame:
    """The first rule whose predicate holds sets flag and message; else VALID and NULL.

    A predicate that is NULL does not fire.
    """
    flag = None
    message = None
    for predicate, name, text in rules:
        flag = (F.when(predicate, F.lit(name)) if flag is None else flag.when(predicate, F.lit(name)))
        message = (F.when(predicate, F.lit(text)) if message is None else message.when(predicate, F.lit(text)))
    if flag is None:
        return df.withColumns({flag_col: F.lit(VALID), message_col: F.lit(None).cast("string")})
    return df.withColumns({flag_col: flag.otherwise(F.lit(VALID)),
                           message_col: message.otherwise(F.lit(None).cast("string"))})


def dq_expectations(df: DataFrame, expectations: Mapping[str, str]) -> DataFrame:
    """Count rows passing and failing each named SQL predicate; a NULL result fails.

    One aggregate pass over the table, whatever the number of expectations.
    """
    names = list(expectations)
    counts = df.agg(*[F.count_if(F.coalesce(F.expr(expectations[n]), F.lit(False))).alias(f"p{i}")
                      for i, n in enumerate(names)], F.count(F.lit(1)).alias("total"))
    stacked = F.explode(F.array(*[F.struct(F.lit(n).alias("expectation"), F.col(f"p{i}").alias("passed_rows"))
                                  for i, n in enumerate(names)]))
    return (counts.select(stacked.alias("e"), "total")
                  .select(F.col("e.expectation").alias("expectation"), F.col("e.passed_rows").alias("passed_rows"),
                          (F.col("total") - F.col("e.passed_rows")).alias("failed_rows")))


def error_record(spark: SparkSession, schema: StructType, message: str, now: datetime | None = None,
                 flag_col: str = "data_quality_flag", message_col: str = "error_message",
                 time_col: str = "processing_timestamp") -> DataFrame:
    """One typed row with NULL data, flag PIPELINE_ERROR, the message and the time."""
    ts = now or datetime.now(timezone.utc)
    cols = []
    for field in schema.fields:
        if field.name == flag_col:
            cols.append(F.lit(PIPELINE_ERROR).cast(field.dataType).alias(field.name))
        elif field.name == message_col:
            cols.append(F.lit(message).cast(field.dataType).alias(field.name))
        elif field.name == time_col:
            cols.append(F.lit(ts).cast(field.dataType).alias(field.name))
        else:
            cols.append(F.lit(None).cast(field.dataType).alias(field.name))
    return spark.range(1).select(*cols)


def with_error_fallback(build: Callable[[], DataFrame], spark: SparkSession, schema: StructType,
                        on_error: str = "raise", now: datetime | None = None) -> DataFrame:
    """Run ``build``; on failure raise (default) or return one PIPELINE_ERROR row."""
    try:
        return build()
    except Exception as exc:
        if on_error != "record":
            raise
        return error_record(spark, schema, f"{type(exc).__name__}: {exc}", now)


def check_table(df: DataFrame, table_name: str, checks: Mapping[str, Column]) -> DataFrame:
    """Evaluate named failure counts on one table in a single aggregate pass.

    ``checks`` maps a check name to an aggregate column that counts failures.
    """
    names = list(checks)
    agg = df.agg(*[checks[n].cast("long").alias(f"c{i}") for i, n in enumerate(names)])
    rows = F.explode(F.array(*[F.struct(F.lit(n).alias("check_name"), F.col(f"c{i}").alias("failed"))
                               for i, n in enumerate(names)]))
    return (agg.select(rows.alias("r"))
               .select(F.lit(table_name).alias("table_name"), F.col("r.check_name").alias("check_name"),
                       F.col("r.failed").alias("failed"), (F.col("r.failed") == 0).alias("passed")))


def fail_non_empty() -> Column:
    """1 when the table has no rows, else 0."""
    return F.when(F.count(F.lit(1)) == 0, F.lit(1)).otherwise(F.lit(0))


def fail_not_null(*cols: str) -> Column:
    """Rows with a NULL in any of ``cols``."""
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return F.count_if(cond)


def fail_unique_key(*keys: str) -> Column:
    """Rows minus distinct key values, NULL counting as one value."""
    return F.count(F.lit(1)) - F.count_distinct(F.struct(*keys))


def fail_accepted_values(col: str, values: Sequence[str]) -> Column:
    """Rows whose value is not NULL and not in ``values``."""
    return F.count_if(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))


def fail_range(col: str, lo: float | None = None, hi: float | None = None) -> Column:
    """Rows whose non-NULL value lies outside the inclusive bounds."""
    c = F.col(col)
    bad = F.lit(False)
    if lo is not None:
        bad = bad | (c < lo)
    if hi is not None:
        bad = bad | (c > hi)
    return F.count_if(bad)


def check_non_empty(spark: SparkSession, name: str) -> DataFrame:
    """A stored table exists and has at least one row (reads at most one row)."""
    exists = spark.catalog.tableExists(name)
    failed = 1 if not exists or spark.table(name).limit(1).count() == 0 else 0
    return spark.createDataFrame([(name, "non_empty", failed, failed == 0)], CHECK_SCHEMA)


def missing_columns(df: DataFrame, cols: Sequence[str]) -> int:
    """How many of ``cols`` are absent from the schema (a schema lookup, no data read)."""
    present = {c.lower() for c in df.columns}
    return sum(1 for c in cols if c.lower() not in present)
