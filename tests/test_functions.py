"""Boundary cases of the column rules and cleaning steps, on small rows built here."""

import math

from pyspark.sql import functions as F

from lendscope.functions import (blank_to_unknown, credit_score_band, interest_rate_category, loan_size_category,
                                 loan_to_income_ratio, normalize, parse_decimal, parse_integer, recode_sentinel,
                                 risk_category, risk_score)
from lendscope.functions.risk import GOLD_BAND_LABELS


def _values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_score_bands_at_every_boundary(spark):
    scores = [579, 580, 669, 670, 739, 740, 799, 800, None]
    got = _values(spark, [(s,) for s in scores], "s int", credit_score_band("s"))
    assert got == ["POOR", "FAIR", "FAIR", "GOOD", "GOOD", "VERY_GOOD", "VERY_GOOD", "EXCELLENT", "EXCELLENT"]
    gold = _values(spark, [(s,) for s in scores], "s int", credit_score_band("s", GOLD_BAND_LABELS))
    assert gold[3] == "Good" and gold[5] == "Very Good" and gold[-1] == "Excellent"


def test_risk_category_boundaries(spark):
    rows = [(599, 0.0), (600, 40.0), (700, 40.0), (701, 40.0), (850, 40.5), (None, 10.0)]
    got = _values(spark, rows, "s int, d double", risk_category("s", "d"))
    assert got == ["HIGH_RISK", "MEDIUM_RISK", "MEDIUM_RISK", "LOW_RISK", "HIGH_RISK", "LOW_RISK"]


def test_loan_size_and_rate_categories(spark):
    amounts = [-5.0, 99999.0, 100000.0, 500000.0, None, float("nan")]
    assert _values(spark, [(a,) for a in amounts], "a double", loan_size_category("a")) == [
        "SMALL", "SMALL", "MEDIUM", "LARGE", "LARGE", "LARGE"]
    assert _values(spark, [(2.99,), (3.0,), (6.0,)], "r double", interest_rate_category("r")) == [
        "LOW_RATE", "MEDIUM_RATE", "HIGH_RATE"]


def test_normalise_keeps_tabs_and_nbsp_and_upper_cases_sharp_s(spark):
    rows = [(" north ",), ("\tnorth",), ("north ",), ("Großburg",), (None,)]
    assert _values(spark, rows, "s string", normalize("s")) == ["NORTH", "\tNORTH", "NORTH ", "GROSSBURG", None]


def test_gender_sentinel_is_matched_before_trimming(spark):
    rows = [("Sex Not Available",), ("sex not available",), (" Sex Not Available",), (None,)]
    got = _values(spark, rows, "g string", recode_sentinel("g", "Sex Not Available", "UNKNOWN"))
    assert got == ["UNKNOWN", "SEX NOT AVAILABLE", "SEX NOT AVAILABLE", None]


def test_blank_to_unknown(spark):
    rows = [(None,), ("",), ("  ",), ("\t",), ("YES",)]
    assert _values(spark, rows, "s string", blank_to_unknown("s")) == ["UNKNOWN", "UNKNOWN", "UNKNOWN", "\t", "YES"]


def test_decimal_text_parsing(spark):
    rows = [("5400",), (" 5400 ",), ("5400.0",), ("5,400",), ("1.20e+04",), ("n/a",), ("",), ("-12",),
            ("NaN",), ("5400d",), (None,)]
    got = _values(spark, rows, "s string", parse_decimal("s"))
    assert got == [5400.0, 5400.0, 5400.0, None, 12000.0, None, None, -12.0, None, None, None]
    terms = _values(spark, [("360",), ("360.5",), (" 180.0 ",), ("n/a",)], "s string", parse_integer("s"))
    assert terms == [360, 360, 180, None]


def test_loan_to_income_ratio(spark):
    rows = [(100.0, 0.0), (100.0, 10.0), (None, 10.0), (100.0, None)]
    assert _values(spark, rows, "a double, i double", loan_to_income_ratio("a", "i")) == [0.0, 10.0, None, 0.0]


def test_risk_score_is_monotone_and_bounded(spark):
    rows = [(s, d) for s in (300, 450, 600, 750, 850) for d in (0.0, 20.0, 40.0, 60.0, 90.0)]
    df = spark.createDataFrame(rows, "s int, d double").select("s", "d", risk_score("s", "d").alias("r"))
    got = {(r.s, r.d): r.r for r in df.collect()}
    assert all(0 <= v <= 100 for v in got.values())
    for (s, d), v in got.items():
        for (s2, d2), v2 in got.items():
            if s2 <= s and d2 >= d:
                assert v2 >= v
    assert math.isclose(got[(300, 90.0)], 100)


def test_distributed_rank_matches_a_window_rank(spark):
    import random

    from pyspark.sql import Window

    from lendscope.operators.stats import rank_descending
    rnd = random.Random(3)
    rows = [(i, rnd.choice([None, 0.0, 0.5, 1.0, rnd.random()])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, v double")
    got = {r.id: r.rank for r in rank_descending(df, "v", partitions=7).collect()}
    bucketed = {r.id: r.rank for r in rank_descending(df, "v", domain=(0.0, 1.0), buckets=5).collect()}
    expected = {r.id: r.rank for r in df.select(
        "id", F.rank().over(Window.orderBy(F.col("v").desc_nulls_last())).alias("rank")).collect()}
    assert got == expected
    assert bucketed == expected
