"""Streams that go on where they stopped, complete error rows, and reports on hand-worked rows."""

import glob

import pytest

from lendscope.plans.audits import raw_column_medians
from lendscope.plans.fallback import build_silver_or_error
from lendscope.plans.reports import risk_correlation
from lendscope.streaming.ingest import applications_incremental_ingest
from lendscope.streaming.monitors import read_latest, yearly_intake_by_region
from tests.support import data_dir


def test_registered_streams_take_each_file_once(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/credit_applications.parquet")
    source = tmp_path / "credit_applications.parquet"
    rows.limit(200).coalesce(1).write.parquet(str(source))
    assert applications_incremental_ingest(spark, str(tmp_path)).count() == 200
    assert applications_incremental_ingest(spark, str(tmp_path)).count() == 200
    first = {tuple(r) for r in yearly_intake_by_region(spark, str(tmp_path)).collect()}
    rows.limit(20).coalesce(1).write.mode("append").parquet(str(source))
    assert applications_incremental_ingest(spark, str(tmp_path)).count() == 220
    assert spark.table("landed.bronze_credit_applications").count() == 220
    again = yearly_intake_by_region(spark, str(tmp_path)).collect()
    assert sum(r["applications"] for r in again) == sum(r[2] for r in first) + rows.limit(20).where("application_id is not null").count()


def test_monitor_folders_go_together_and_damage_shows(spark, tmp_path):
    with pytest.raises(ValueError):
        yearly_intake_by_region(spark, data_dir("sf0.001"), checkpoint=str(tmp_path / "only"))
    schema = spark.range(1).schema
    assert read_latest(spark, str(tmp_path / "none"), ["id"], schema).count() == 0
    spark.range(3).write.parquet(str(tmp_path / "log/batch_id=0"))
    for file in glob.glob(str(tmp_path / "log/batch_id=0/*.parquet")):
        with open(file, "wb") as out:
            out.write(b"damaged on purpose by this test")
    with pytest.raises(Exception):
        read_latest(spark, str(tmp_path / "log"), ["id"], schema).collect()


def test_error_row_keeps_the_whole_message(spark, tmp_path):
    folder = str(tmp_path / ("missing" * 30) / ("missing" * 30))
    row = build_silver_or_error(spark, folder, "loan_details", str(tmp_path)).first()
    assert row["error_message"].count(folder) >= 1 and row["data_quality_flag"] == "PIPELINE_ERROR"


def test_correlation_of_hand_worked_rows(spark):
    schema = "credit_score int, debt_to_income_ratio double, LTV double, previous_default_flag int"
    rows = [(600, 10.0, 80.0, 0), (700, 20.0, 80.0, None), (800, 30.0, 80.0, 1), (None, 5.0, 1.0, 1)]
    assert tuple(risk_correlation(spark.createDataFrame(rows, schema)).first()) == (pytest.approx(1.0), None, pytest.approx(1.0))
    assert tuple(risk_correlation(spark.createDataFrame(rows[:1], schema)).first()) == (None, None, None)


def test_median_row_of_a_column_without_values(spark, tmp_path):
    for name in ("applicant_profiles", "credit_applications", "credit_history", "loan_details", "economic_indicators"):
        table = spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet").limit(9)
        if name == "applicant_profiles":
            table = table.selectExpr("* except (income)", "cast(null as double) as income")
        table.write.parquet(str(tmp_path / f"{name}.parquet"))
    rows = {(r["table_name"], r["column_name"]): r for r in raw_column_medians(spark, str(tmp_path)).collect()}
    assert len(rows) == 15
    assert (rows["applicant_profiles", "income"]["non_null_count"], rows["applicant_profiles", "income"]["median"]) == (0, None)
