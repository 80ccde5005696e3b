"""Streaming ingest and monitors over application files that land in several batches.

The landing files are cut here from the shipped application table, by landing
year, so that rows arrive over several micro-batches (late rows included).
"""

import os
from datetime import datetime

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.streaming.ingest import ingest_applications
from lendscope.streaming.monitors import (daily_landing_counts, latest_application_state, streaming_flag_counts,
                                          upsert_applications, yearly_intake_by_region)
from tests.support import assert_same


def land(spark, testdata, folder, years):
    """Write one Parquet file per landing year into ``folder`` (a flat landing folder)."""
    raw = spark.read.parquet(os.path.join(testdata, "sf0.001", "credit_applications.parquet"))
    os.makedirs(folder, exist_ok=True)
    for y in years:
        part = raw.filter(F.year("received_at") == y).toArrow()
        pq.write_table(part, f"{folder}/landed_{y}.parquet")
    return raw


def test_ingest_takes_each_file_once_and_resumes(spark, testdata, tmp_path):
    landing = str(tmp_path / "landing")
    raw = land(spark, testdata, landing, range(2016, 2021))
    target, ckpt = str(tmp_path / "bronze"), str(tmp_path / "ckpt")
    first = ingest_applications(spark, landing, target, ckpt, max_files_per_trigger=2).count()
    land(spark, testdata, landing, range(2021, 2026))
    again = ingest_applications(spark, landing, target, ckpt, max_files_per_trigger=2)
    assert first < again.count() == raw.count()
    assert ingest_applications(spark, landing, target, ckpt).count() == raw.count()
    assert again.drop("source_path", "ingestion_time").exceptAll(raw).count() == 0
    assert again.select("source_path").distinct().collect()[0][0] == landing


def test_monitors_match_batch_results_after_a_restart(spark, testdata, tmp_path):
    source = str(tmp_path / "source")
    landing = f"{source}/credit_applications.parquet"
    raw = land(spark, testdata, landing, range(2016, 2021))
    jobs = {"state": latest_application_state, "intake": yearly_intake_by_region, "daily": daily_landing_counts,
            "flags": streaming_flag_counts}
    for name, fn in jobs.items():
        fn(spark, source, target=str(tmp_path / name), checkpoint=str(tmp_path / f"{name}_ckpt"),
           max_files_per_trigger=2)
    land(spark, testdata, landing, range(2021, 2026))
    out = {name: fn(spark, source, target=str(tmp_path / name), checkpoint=str(tmp_path / f"{name}_ckpt"),
                    max_files_per_trigger=2) for name, fn in jobs.items()}
    known = raw.filter(F.col("application_id").isNotNull())
    region = F.upper(F.trim("region"))
    intake = known.groupBy("year", region.alias("region")).agg(F.count("*").alias("applications"),
                                                              F.sum("loan_amount").alias("total_amount"))
    assert_same(out["intake"], intake.toPandas())
    daily = raw.groupBy(F.window("received_at", "1 day").start.alias("day_start")).agg(
        F.count("*").alias("rows"), F.count_distinct("application_id").alias("distinct_applications"),
        F.count_if(F.col("application_id").isNull()).alias("null_id_rows"))
    assert_same(out["daily"], daily.toPandas())
    state = out["state"]
    assert state.count() == known.select("application_id").distinct().count()
    latest = known.groupBy("application_id").agg(F.max("received_at").alias("m"), F.count("*").alias("v"))
    joined = state.join(latest, "application_id")
    assert joined.filter((F.col("received_at") != F.col("m")) | (F.col("versions") != F.col("v"))).count() == 0
    flags = out["flags"].groupBy().sum("row_count").collect()[0][0]
    assert flags == known.count()


def test_daily_counts_with_a_watermark_on_ordered_landings(spark, testdata, tmp_path):
    source = str(tmp_path / "source")
    raw = land(spark, testdata, f"{source}/credit_applications.parquet", range(2016, 2026))
    out = daily_landing_counts(spark, source, target=str(tmp_path / "daily"), checkpoint=str(tmp_path / "ckpt"),
                               max_files_per_trigger=1, watermark="3 days")
    assert out.agg(F.sum("rows")).collect()[0][0] == raw.count()


def test_current_applications_are_one_table_whatever_the_number_of_batches(spark, tmp_path):
    source, table = tmp_path / "source", tmp_path / "table"
    landing = source / "credit_applications.parquet"

    def deliver(*rows):
        typed = spark.createDataFrame([(i, float(amount), datetime(2020, 1, day)) for i, amount, day in rows],
                                      "application_id long, loan_amount double, received_at timestamp")
        others = [F.lit(None).cast(f.dataType).alias(f.name) for f in CREDIT_APPLICATIONS.fields if f.name not in typed.columns]
        typed.select("*", *others).select(*CREDIT_APPLICATIONS.names).coalesce(1).write.mode("append").parquet(str(landing))
        state = latest_application_state(spark, str(source), str(table), str(tmp_path / "progress"))
        return {tuple(r) for r in state.select("application_id", "loan_amount", "versions").collect()}

    assert deliver((1, 10, 5), (2, 20, 5), (None, 1, 1)) == {(1, 10, 1), (2, 20, 1)}
    assert deliver((1, 11, 4), (2, 21, 6)) == {(1, 10, 2), (2, 21, 2)}  # the older version arrives late
    assert deliver((1, 10, 5), (3, 30, 1)) == {(1, 10, 3), (2, 21, 2), (3, 30, 1)}
    upsert_applications(spark.read.parquet(str(landing)).limit(0), 3, str(table))
    upsert_applications(spark.read.parquet(str(landing)).limit(0), 3, str(table))  # an interrupted batch runs twice
    assert {p.name for p in table.iterdir()} == {"0", "1"}
    assert spark.read.parquet(f"{table}/1/applications").count() == 3
