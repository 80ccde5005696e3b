"""Reading raw Parquet sources and writing named tables."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (BooleanType, IntegerType, LongType, StringType, StructField, StructType)


class SourceError(RuntimeError):
    """A raw source is missing or unreadable; the message names the path."""


def table_path(source_dir: str, table: str) -> str:
    """Location of a raw table inside a landing folder."""
    return f"{source_dir.rstrip('/')}/{table}.parquet"


def scan_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """Read a Parquet file or directory; the schema is taken from the files unless given.

    Failures to find or read the source are raised with the path in the message.
    """
    try:
        reader = spark.read.schema(schema) if schema is not None else spark.read
        return reader.parquet(path)
    except Exception as exc:
        raise SourceError(f"cannot read source {path}: {exc}") from exc


def ingest_lineage(df: DataFrame, path: str, now: datetime | None = None) -> DataFrame:
    """Append ``source_path`` (the directory as given) and ``ingestion_time`` (one value per run)."""
    ts = F.lit(now).cast("timestamp") if now is not None else F.current_timestamp()
    return df.withColumns({"source_path": F.lit(path), "ingestion_time": ts})


def gather_by_key(df: DataFrame, parts: int, key: str) -> DataFrame:
    """The same rows, dealt to ``parts`` partitions by a hash of ``key``.

    Short texts take more room in a shuffled row than they are long, so all texts of a row travel as one,
    which about halves what is moved. In it, ``\\x01`` parts the texts, ``\\x02`` alone is NULL, and either
    character within a text is escaped.
    """
    texts = [c for c, t in df.dtypes if t == "string" and c != key]
    if len(texts) < 2:
        return df.repartition(parts, key)
    sep, mark = F.lit("\x01"), F.lit("\x02")

    def escaped(c: str) -> Column:
        return F.coalesce(F.replace(F.replace(c, mark, F.lit("\x02b")), sep, F.lit("\x02a")), mark)

    def restored(i: int) -> Column:
        text = F.split_part("_texts", sep, F.lit(i + 1))
        return F.when(text != mark, F.replace(F.replace(text, F.lit("\x02a"), sep), F.lit("\x02b"), mark))

    joined = df.withColumn("_texts", F.concat_ws("\x01", *[escaped(c) for c in texts])).drop(*texts)
    return joined.repartition(parts, key).select(
        *[restored(texts.index(c)).alias(c) if c in texts else F.col(c) for c in df.columns])


def scan_table(spark: SparkSession, name: str, database: str | None = None) -> DataFrame:
    """Read an upstream table by (qualified) name."""
    return spark.table(f"{database}.{name}" if database else name)


def sink_table(df: DataFrame, name: str, comment: str, database: str | None = None, path: str | None = None,
               fmt: str = "parquet", partition_by: Iterable[str] = (),
               bucket_by: tuple[int, str] | None = None) -> DataFrame:
    """Replace a named table with ``df`` and attach a comment; returns the stored table.

    ``path`` places the table's files in a shared location (an external table);
    without it the session's warehouse is used.  ``bucket_by`` = (buckets,
    column) stores rows hash-bucketed and sorted on the column, so later joins
    on it between tables with the same bucket count need no shuffle.
    """
    spark = df.sparkSession
    qualified = f"{database}.{name}" if database else name
    if database:
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    if bucket_by:
        # One task per bucket, so each bucket is one file rather than one file per task and bucket.
        df = df.repartition(bucket_by[0], bucket_by[1])
    writer = df.write.mode("overwrite").format(fmt)
    if fmt == "parquet":
        writer = writer.option("compression", "zstd")  # halves keys in hexadecimal digits, which snappy leaves as they are
    parts = list(partition_by)
    if parts:
        writer = writer.partitionBy(*parts)
    if bucket_by:
        writer = writer.bucketBy(bucket_by[0], bucket_by[1]).sortBy(bucket_by[1])
    if path:
        writer = writer.option("path", path)
    writer.saveAsTable(qualified)
    escaped = comment.replace("'", "\\'")
    spark.sql(f"COMMENT ON TABLE {qualified} IS '{escaped}'")
    return spark.table(qualified)


def table_comment(spark: SparkSession, name: str) -> str | None:
    """The comment stored with a table, if any."""
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {name}").filter(F.col("col_name") == "Comment").collect()
    return rows[0]["data_type"] if rows else None


SOURCE_CHECK_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("path", StringType(), False),
    StructField("exists", BooleanType(), False), StructField("readable", BooleanType(), False),
    StructField("row_count", LongType(), True), StructField("column_count", IntegerType(), True),
    StructField("passed", BooleanType(), False),
])


def check_sources(spark: SparkSession, sources: Iterable[tuple[str, str]]) -> DataFrame:
    """One row per (table, path): exists, readable, row and column counts, passed.

    A missing or corrupt path gives a failing row rather than an error.  Row
    counts come from Parquet footers, so no data pages are read.
    """
    rows = []
    for table, path in sources:
        exists, readable, n_rows, n_cols = True, False, None, None
        try:
            df = spark.read.parquet(path)
            n_cols = len(df.columns)
            n_rows = df.count()
            readable = n_cols > 0
        except AnalysisException as exc:
            if getattr(exc, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(exc):
                exists = False
            n_rows, n_cols = None, None
        except Exception:
            n_rows, n_cols = None, None
        if not readable:
            n_rows, n_cols = None, None
        passed = bool(exists and readable and (n_rows or 0) > 0 and (n_cols or 0) > 0)
        rows.append((table, path, exists, readable, n_rows, n_cols, passed))
    return spark.createDataFrame(rows, SOURCE_CHECK_SCHEMA)


CONFORMANCE_SCHEMA = StructType([
    StructField("table_name", StringType(), False), StructField("column_name", StringType(), False),
    StructField("problem", StringType(), False), StructField("expected_type", StringType(), True),
    StructField("actual_type", StringType(), True),
])


class SchemaMismatch(ValueError):
    """Raised by strict schema conformance when a table does not match its declaration."""


def schema_problems(table: str, stored: StructType, declared: StructType) -> list[tuple]:
    """MISSING, EXTRA and TYPE problems of one table; names compare case-insensitively."""
    stored_by = {f.name.lower(): f for f in stored.fields}
    declared_by = {f.name.lower(): f for f in declared.fields}
    problems = []
    for f in declared.fields:
        got = stored_by.get(f.name.lower())
        if got is None:
            problems.append((table, f.name, "MISSING", f.dataType.simpleString(), None))
        elif got.dataType != f.dataType:
            problems.append((table, f.name, "TYPE", f.dataType.simpleString(), got.dataType.simpleString()))
    for f in stored.fields:
        if f.name.lower() not in declared_by:
            problems.append((table, f.name, "EXTRA", None, f.dataType.simpleString()))
    return problems


def enforce_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Reorder and cast a source to its declared schema (by name), dropping extra columns.

    A declared column that is missing raises ``SchemaMismatch``; a column that
    cannot be cast safely fails when the plan is analysed.
    """
    missing = [p for p in schema_problems("source", df.schema, schema) if p[2] == "MISSING"]
    if missing:
        raise SchemaMismatch("missing columns: " + ", ".join(p[1] for p in missing))
    return df.to(schema)


def schema_conformance(spark: SparkSession, tables: Mapping[str, tuple[DataFrame, StructType]],
                       strict: bool = False) -> DataFrame:
    """One row per missing, extra or mistyped column; strict mode raises on any problem.

    Only schemas are compared (footer metadata), so the check costs no data scan.
    """
    problems = []
    for table, (df, declared) in tables.items():
        problems.extend(schema_problems(table, df.schema, declared))
    if strict and problems:
        listed = "; ".join(f"{t}.{c}: {p}" for t, c, p, _, _ in problems)
        raise SchemaMismatch(f"schema mismatch: {listed}")
    return spark.createDataFrame(problems, CONFORMANCE_SCHEMA)
