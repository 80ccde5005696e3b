"""Operators on small made-up rows: joins, counts, group medians, projections and checks."""

from pyspark.sql import functions as F

from lendscope.operators.cleaning import dedup_by_key, ensure_columns, normalize_if_present, project_columns
from lendscope.operators.joins import broadcast_if_small, fits_broadcast, join_orphans_anti, join_region_left
from lendscope.operators.quality import check_non_empty, dq_expectations, dq_flag
from lendscope.operators.stats import agg_counts, agg_median, impute_median_by


def test_orphans_keep_null_keys_and_repeats(spark):
    fact = spark.createDataFrame([(1,), (2,), (2,), (None,), (None,), (3,)], "k long")
    dim = spark.createDataFrame([(1,), (None,), (3,)], "k long")
    got = sorted((r.k for r in join_orphans_anti(fact, dim, "k").collect()), key=lambda v: (v is None, v))
    assert got == [2, 2, None, None]


def test_counts_treat_null_as_one_key(spark):
    df = spark.createDataFrame([(1,), (1,), (None,), (None,), (2,)], "k long")
    row = agg_counts(df, "k", {"nulls": F.col("k").isNull()}).collect()[0]
    assert (row.total_rows, row.distinct_keys, row.nulls) == (5, 3, 2)


def test_group_medians_fill_per_group_with_null_groups(spark):
    rows = [("a", 1.0), ("a", 2.0), ("a", 3.0), ("a", None), ("b", 10.0), ("b", 20.0), ("b", None),
            (None, 5.0), (None, None)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = sorted(((r.g, r.v) for r in impute_median_by(df, ["v"], by=["g"]).collect()),
                 key=lambda t: (t[0] is None, t[0] or "", t[1]))
    assert got == [("a", 1.0), ("a", 2.0), ("a", 2.0), ("a", 3.0), ("b", 10.0), ("b", 10.0), ("b", 20.0),
                   (None, 5.0), (None, 5.0)]
    whole = impute_median_by(df, ["v"]).filter(F.col("g") == "a").agg(F.sum("v")).collect()[0][0]
    assert whole == 1.0 + 2.0 + 3.0 + 3.0


def test_median_keeps_the_column_type(spark):
    df = spark.createDataFrame([(500,), (600,), (700,), (800,), (None,)], "s int")
    row = agg_median(df, ["s"]).collect()[0]
    assert row.median_s == 600 and dict(agg_median(df, ["s"]).dtypes)["median_s"] == "int"


def test_dedup_is_one_whole_row_per_key(spark):
    df = spark.createDataFrame([(1, "b"), (1, "a"), (None, "z"), (None, "y"), (2, None), (2, "c")], "k long, v string")
    got = {r.k: r.v for r in dedup_by_key(df, ["k"]).collect()}
    assert got == {1: "a", None: "y", 2: "c"}


def test_projection_backfill_and_optional_normalisation(spark):
    df = spark.createDataFrame([(1, " yes ", "x")], "id long, Interest_Only string, keep string")
    out = ensure_columns(normalize_if_present(df, ["interest_only", "absent"]),
                         {"interest_only": "UNKNOWN", "security_type": "UNKNOWN"})
    row = out.collect()[0]
    assert row.Interest_Only == "YES" and row.security_type == "UNKNOWN" and "interest_only" not in out.columns
    assert project_columns(out, {"key": "id", "flag": F.lit("ok")}).columns == ["key", "flag"]


def test_flags_take_the_first_matching_rule(spark):
    df = spark.createDataFrame([(-1.0, None), (5.0, None), (None, 1)], "x double, y int")
    out = dq_flag(df, [(F.col("x") < 0, "NEG", "negative"), (F.col("y").isNull(), "NOY", "no y")]).collect()
    assert [(r.data_quality_flag, r.error_message) for r in out] == [("NEG", "negative"), ("NOY", "no y"),
                                                                     ("VALID", None)]


def test_expectations_count_null_as_failure(spark):
    df = spark.createDataFrame([(1.0,), (-1.0,), (None,)], "v double")
    row = dq_expectations(df, {"non_negative": "v >= 0"}).collect()[0]
    assert (row.passed_rows, row.failed_rows) == (1, 2)


def test_broadcast_is_hinted_only_below_the_bound(spark):
    small = spark.range(10)
    assert fits_broadcast(small, 10) and not fits_broadcast(small, 9)
    left = spark.createDataFrame([("n", 1), ("s", 2)], "region string, id int")
    ind = spark.createDataFrame([("n", 2020), ("n", 2021)], "region string, year int")
    assert join_region_left(left, ind, max_broadcast_rows=1).count() == 3
    assert join_region_left(left, ind).count() == 3
    assert broadcast_if_small(ind, 1).count() == 2


def test_table_non_empty_check(spark, tmp_path):
    spark.range(3).write.mode("overwrite").option("path", str(tmp_path / "t")).saveAsTable("tiny_table")
    assert check_non_empty(spark, "tiny_table").collect()[0].passed
    assert not check_non_empty(spark, "no_such_table").collect()[0].passed
