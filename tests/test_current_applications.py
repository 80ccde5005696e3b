"""Applications cleaned file by file equal a full rebuild."""

import random
from datetime import datetime

import pytest

from lendscope.operators.stats import median_of_counts
from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.streaming import current_applications
from lendscope.streaming.current_applications import SILVER_APPLICATIONS_INCREMENTAL_SQL, silver_applications_incremental
from tests.support import assert_same, data_dir, run_sql

RUN_COLUMNS = ("source_path", "ingestion_time", "processing_timestamp")


def rebuilt(spark, source, tmp_path, name):
    """The reference result over all files that have landed so far."""
    folder = tmp_path / name
    for t in ("applicant_profiles", "credit_history", "loan_details", "economic_indicators"):
        spark.read.parquet(f"{data_dir('sf0.001')}/{t}.parquet").limit(0).toPandas().to_parquet(_made(folder) / f"{t}.parquet")
    spark.read.parquet(f"{source}/credit_applications.parquet").toPandas().to_parquet(folder / "credit_applications.parquet", coerce_timestamps="us")
    return run_sql(SILVER_APPLICATIONS_INCREMENTAL_SQL, str(folder))


def _made(folder):
    folder.mkdir(exist_ok=True)
    return folder


def test_equals_a_full_rebuild_after_every_run(spark, tmp_path):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/credit_applications.parquet").collect()
    random.Random(4).shuffle(rows)  # versions arrive in any order
    landing = str(tmp_path / "credit_applications.parquet")
    for number, part in enumerate([rows[:700], rows[700:1500] + rows[:50], rows[1500:]]):
        spark.createDataFrame(part, CREDIT_APPLICATIONS).repartition(2).write.mode("append").parquet(landing)
        result = silver_applications_incremental(spark, str(tmp_path), max_files_per_trigger=1)
        assert_same(result, rebuilt(spark, tmp_path, tmp_path, f"all{number}"), ignore=RUN_COLUMNS)
    stamped = result.select("processing_timestamp").distinct().collect()
    again = silver_applications_incremental(spark, str(tmp_path))
    assert again.select("processing_timestamp").distinct().collect() == stamped
    assert spark.table("landed.silver_credit_applications").count() == result.count()


def test_an_interrupted_batch_is_neither_lost_nor_doubled(spark, tmp_path, monkeypatch):
    rows = spark.read.parquet(f"{data_dir('sf0.001')}/credit_applications.parquet")
    landing = str(tmp_path / "credit_applications.parquet")
    first, second = rows.randomSplit([0.5, 0.5], seed=1)
    first.coalesce(1).write.parquet(landing)
    silver_applications_incremental(spark, str(tmp_path))
    second.coalesce(1).write.mode("append").parquet(landing)
    whole = current_applications.fill_medians

    def stops(*_):
        raise RuntimeError("stopped on purpose by this test")

    monkeypatch.setattr(current_applications, "fill_medians", stops)
    with pytest.raises(Exception, match="stopped on purpose"):
        silver_applications_incremental(spark, str(tmp_path))
    monkeypatch.setattr(current_applications, "fill_medians", whole)
    result = silver_applications_incremental(spark, str(tmp_path))
    assert_same(result, rebuilt(spark, tmp_path, tmp_path, "all"), ignore=RUN_COLUMNS)


def test_hand_worked_replacement(spark, tmp_path):
    def row(number, day, rate, amount):
        values = {"application_id": number, "rate_of_interest": rate, "loan_amount": amount}
        return tuple(datetime(2024, 1, day) if f.name == "received_at" else values.get(f.name) for f in CREDIT_APPLICATIONS.fields)

    def run(*rows):
        spark.createDataFrame(list(rows), CREDIT_APPLICATIONS).coalesce(1).write.mode("append").parquet(str(tmp_path / "credit_applications.parquet"))
        return {r["applicant_id"]: r["rate_of_interest"] for r in silver_applications_incremental(spark, str(tmp_path)).collect()}

    assert run(row(1, 1, 2.0, 10.0), row(2, 1, None, 10.0), row(3, 1, 4.0, 10.0)) == {1: 2.0, 2: 2.0, 3: 4.0}
    # Application 1 is corrected to 6: the values are now 4 and 6, so application 2 follows to 4.
    assert run(row(1, 5, 6.0, 10.0)) == {1: 6.0, 2: 4.0, 3: 4.0}
    # An older version that comes late changes nothing; a row without an id counts in the median only.
    assert run(row(1, 3, 1.0, 10.0), row(None, 3, 9.0, 10.0)) == {1: 6.0, 2: 6.0, 3: 4.0}


def test_median_of_counts(spark):
    rows = [("a", 1.0, 2), ("a", 5.0, 1), ("a", -3.0, 2), ("b", float("nan"), 3), ("b", 7.0, 1), ("c", float("inf"), 1), ("c", 1e300, 1),
            ("d", 0.0, 1), ("d", 0.001, 1), ("d", 0.002, 1)]
    got = {r["g"]: r["median"] for r in median_of_counts(spark.createDataFrame(rows, "g string, value double, n long"), "g").collect()}
    assert got["a"] == 1.0 and got["b"] != got["b"] and got["c"] == 1e300 and got["d"] == 0.001
