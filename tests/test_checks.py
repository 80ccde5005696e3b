"""Contract checks pass on clean tables and fail on bad ones; source and schema checks."""

import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from lendscope.operators.quality import (check_table, fail_accepted_values, fail_non_empty, fail_not_null,
                                         fail_range, fail_unique_key)
from lendscope.plans.checks import schema_conformance, silver_contract_checks, source_checks
from lendscope.schemas import RAW_SCHEMAS
from lendscope.sources.parquet import SchemaMismatch


def test_silver_checks_all_pass(spark, testdata):
    rows = silver_contract_checks(spark, os.path.join(testdata, "sf0.001")).collect()
    assert len(rows) == 19 and all(r.passed for r in rows)


def test_checks_fail_on_bad_rows(spark):
    df = spark.createDataFrame([(1, "VALID", 5.0), (1, "BOGUS", -1.0), (None, None, None), (None, "VALID", 1.0)],
                               "applicant_id long, flag string, ltv double")
    got = {r.check_name: r.failed for r in check_table(df, "t", {
        "non_empty": fail_non_empty(), "unique": fail_unique_key("applicant_id"),
        "flags": fail_accepted_values("flag", ["VALID"]), "not_null": fail_not_null("applicant_id"),
        "range": fail_range("ltv", 0, None)}).collect()}
    assert got == {"non_empty": 0, "unique": 2, "flags": 1, "not_null": 2, "range": 1}
    empty = check_table(df.limit(0), "t", {"non_empty": fail_non_empty()}).collect()[0]
    assert empty.failed == 1 and not empty.passed


def test_source_checks_report_missing_and_corrupt_paths(spark, testdata, tmp_path):
    corrupt = tmp_path / "corrupt.parquet"
    # A deliberately corrupt file, made up for the test.
    corrupt.write_bytes(b"made up for the test: not parquet")
    rows = source_checks(spark, os.path.join(testdata, "sf0.001"),
                         extra=[("missing", str(tmp_path / "nothing")), ("corrupt", str(corrupt))]).collect()
    by_name = {r.table_name: r for r in rows}
    assert all(by_name[t].passed for t in RAW_SCHEMAS)
    assert not by_name["missing"].exists and not by_name["missing"].passed
    assert by_name["corrupt"].exists and not by_name["corrupt"].readable and by_name["corrupt"].row_count is None


def test_schema_conformance(spark, testdata):
    path = os.path.join(testdata, "sf0.001")
    assert schema_conformance(spark, path).count() == 0
    declared = dict(RAW_SCHEMAS)
    declared["loan_details"] = StructType([StructField("APPLICANT_ID", StringType()),
                                           StructField("absent_col", LongType())])
    rows = {(r.column_name, r.problem) for r in schema_conformance(spark, path, declared).collect()}
    assert ("APPLICANT_ID", "TYPE") in rows and ("absent_col", "MISSING") in rows
    assert ("loan_amount", "EXTRA") in rows
    with pytest.raises(SchemaMismatch):
        schema_conformance(spark, path, declared, strict=True)


def test_schema_enforcement_casts_by_name_and_rejects_missing_columns(spark):
    from lendscope.sources.parquet import enforce_schema
    df = spark.createDataFrame([("x", 1)], "region string, year int")
    target = StructType([StructField("year", LongType()), StructField("region", StringType())])
    out = enforce_schema(df, target)
    assert out.dtypes == [("year", "bigint"), ("region", "string")]
    with pytest.raises(SchemaMismatch):
        enforce_schema(df, StructType([StructField("absent", StringType())]))
