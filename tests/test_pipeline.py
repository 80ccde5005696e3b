"""Bronze landing, the medallion refresh and the error fallback, written to a scratch folder."""

import os

import pytest
from pyspark.sql import functions as F

from lendscope.plans.bronze import bronze_credit_applications
from lendscope.plans.fallback import silver_error_fallback
from lendscope.plans.refresh import medallion_refresh
from lendscope.sources.parquet import SourceError


def test_bronze_keeps_every_row_and_appends_lineage(spark, testdata):
    path = os.path.join(testdata, "sf0.001")
    raw = spark.read.parquet(f"{path}/credit_applications.parquet")
    landed = bronze_credit_applications(spark, path)
    assert landed.columns == raw.columns + ["source_path", "ingestion_time"]
    assert landed.count() == raw.count()
    assert landed.select("source_path").distinct().collect()[0][0] == f"{path}/credit_applications.parquet"
    assert landed.select("ingestion_time").distinct().count() == 1
    assert landed.drop("source_path", "ingestion_time").exceptAll(raw).count() == 0


def test_missing_source_names_the_path(spark, tmp_path):
    with pytest.raises(SourceError, match=str(tmp_path)):
        bronze_credit_applications(spark, str(tmp_path))


def test_error_fallback_records_a_typed_row(spark, tmp_path):
    out = {r.table_name: r for r in silver_error_fallback(spark, str(tmp_path / "missing"),
                                                          target=str(tmp_path / "tables")).collect()}
    assert len(out) == 5
    assert all(r.row_count == 1 and r.error_rows == 1 for r in out.values())
    assert "missing" in out["silver_loan_details"].error_message
    stored = spark.table("silver_loan_details")
    assert dict(stored.dtypes)["loan_amount"] == "double"
    assert stored.filter(F.col("data_quality_flag") == "PIPELINE_ERROR").count() == 1
