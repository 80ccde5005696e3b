"""Properties that must hold whatever the data: partitioning independence, untouched valid values,
one fact row per application."""

import os

from pyspark.sql import functions as F

from lendscope.operators.stats import exact_lower_median
from lendscope.plans.bronze import bronze_table
from lendscope.plans.silver import CleaningOptions, build_silver, clean_loan_details
from lendscope.plans.star import fact_from


def test_silver_rows_do_not_depend_on_input_partitioning(spark, testdata):
    path = os.path.join(testdata, "sf0.001")
    raw = bronze_table(spark, path, "loan_details").drop("ingestion_time")
    once = clean_loan_details(raw.coalesce(1)).drop("processing_timestamp")
    spread = clean_loan_details(raw.repartition(13)).drop("processing_timestamp")
    assert once.exceptAll(spread).count() == 0 and spread.exceptAll(once).count() == 0


def test_exact_median_does_not_depend_on_partitioning(spark):
    df = spark.range(0, 5001).select((F.col("id") * 7919 % 1013).cast("double").alias("v"))
    a = exact_lower_median(df.repartition(1), "v").collect()[0]
    b = exact_lower_median(df.repartition(17), "v").collect()[0]
    assert a == b
    values = sorted(r.v for r in df.collect())
    assert a.median == values[-(-len(values) // 2) - 1]


def test_imputation_leaves_valid_values_alone(spark, testdata):
    path = os.path.join(testdata, "sf0.001")
    raw = spark.read.parquet(f"{path}/loan_details.parquet")
    single = (raw.groupBy("applicant_id").agg(F.count("*").alias("n"), F.first("loan_to_value").alias("ltv"),
                                              F.first("loan_term").alias("term"))
              .filter((F.col("n") == 1) & F.col("applicant_id").isNotNull()))
    cleaned = build_silver(spark, path, CleaningOptions()).loans
    joined = single.join(cleaned, "applicant_id")
    valid_ltv = F.col("ltv").between(0, 100)
    valid_term = F.col("term").between(1, 600)
    assert joined.filter(valid_ltv & (F.col("loan_to_value") != F.col("ltv"))).count() == 0
    assert joined.filter(valid_term & (F.col("loan_term") != F.col("term"))).count() == 0
    assert joined.filter(F.col("loan_to_value").isNull() | F.col("loan_term").isNull()).count() == 0


def test_fact_has_one_row_per_application(spark, testdata):
    path = os.path.join(testdata, "odd") if os.path.isdir(os.path.join(testdata, "odd")) else os.path.join(
        testdata, "sf0.001")
    fact = fact_from(build_silver(spark, path, CleaningOptions()))
    stats = fact.agg(F.count("*").alias("rows"), F.count_distinct("applicant_id").alias("ids"),
                     F.count_if(F.col("applicant_id").isNull()).alias("null_ids")).collect()[0]
    assert stats.rows == stats.ids and stats.null_ids == 0
    assert fact.filter((F.col("risk_score") < 0) | (F.col("risk_score") > 100)).count() == 0
