"""Physical plan shapes the design relies on at scale, read from ``explain``."""

import os

import pytest

from lendscope.operators.cleaning import dedup_by_key
from lendscope.plans import silver, star
from lendscope.plans.refresh import medallion_refresh
from lendscope.schemas import RAW_ID_COLUMN, RAW_SCHEMAS
from lendscope.sources.parquet import gather_by_key


def plan_text(df, capsys):
    capsys.readouterr()
    df.explain("formatted")
    return capsys.readouterr().out


def test_dedup_limits_each_key_before_the_shuffle(spark, testdata, capsys):
    text = plan_text(silver.silver_credit_history(spark, os.path.join(testdata, "sf0.001")), capsys)
    assert "WindowGroupLimit" in text and "Partial" in text
    assert "kll_sketch_agg" in text
    assert "BroadcastNestedLoopJoin" in text


def test_key_filter_reaches_the_parquet_scan(spark, testdata, capsys):
    text = plan_text(silver.silver_credit_applications(spark, os.path.join(testdata, "sf0.001")), capsys)
    assert "PushedFilters: [IsNotNull(application_id)]" in text


def test_fact_broadcasts_the_small_economic_dimension(spark, testdata, capsys):
    text = plan_text(star.fact_loan_application(spark, os.path.join(testdata, "sf0.001")), capsys)
    assert "BroadcastHashJoin" in text and "LeftOuter" in text
    assert "CartesianProduct" not in text


@pytest.fixture
def raw_tables(spark, tmp_path):
    """Small raw tables: id 1 twice alike, id 3 without a profile, and a row without an id."""
    values = {"string": "360", "int": 600, "double": 5.0}
    for table, schema in RAW_SCHEMAS.items():
        ids = [1, 1, 2, None] + [3] * (table != "applicant_profiles")
        key = RAW_ID_COLUMN.get(table)
        rows = [tuple(i if f.name == key else values.get(f.dataType.simpleString()) for f in schema.fields) for i in ids]
        spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/raw/{table}.parquet")
    return f"{tmp_path}/raw"


def test_refresh_gathers_the_rows_of_an_id_when_they_land(spark, raw_tables, tmp_path, capsys):
    medallion_refresh(spark, raw_tables, target=f"{tmp_path}/tables")
    for table, key in RAW_ID_COLUMN.items():
        stored = spark.table(f"bronze_{table}").drop("source_path", "ingestion_time")
        assert stored.exceptAll(spark.read.parquet(f"{raw_tables}/{table}.parquet")).count() == 0
        assert "Exchange" not in plan_text(dedup_by_key(stored, [key]), capsys)
        assert "Exchange" not in plan_text(spark.table(f"silver_{table}").groupBy("applicant_id").count(), capsys)


def test_gathered_rows_keep_their_texts(spark):
    texts = [None, "", " ", "\x01", "\x02", "\x02a", "\x02b\x01", "Île\x02", "a,b"]  # made up to hold the characters that part texts
    df = spark.createDataFrame([(i % 3, a, 1.5, b) for i, a in enumerate(texts) for b in texts], "id long, a string, x double, b string")
    gathered = gather_by_key(df, 4, "id")
    assert gathered.schema.simpleString() == df.schema.simpleString()
    assert sorted(gathered.collect(), key=repr) == sorted(df.collect(), key=repr)
