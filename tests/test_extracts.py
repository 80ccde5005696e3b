"""The anonymised extract against a row-by-row version, on made-up loans."""

import random
from collections import Counter

from pyspark.sql import functions as F

from lendscope.plans.extracts import hide_rare_people


def hidden_by_hand(rows, least):
    left, out = [tuple(None if v is None else str(v) for v in r[:4]) for r in rows], []
    for hidden in range(5):
        shown = [("*",) * hidden + r[hidden:] for r in left]
        often = Counter(shown)
        out += [s for s in shown if often[s] >= least]
        left = [r for r, s in zip(left, shown) if often[s] < least]
    return out


def test_equals_a_row_by_row_version(spark):
    rng = random.Random(7)
    schema = "region string, year int, age string, gender string, loan_size_category string, risk_category string, previous_default_flag int"
    for count, least in ((900, 8), (30, 20), (5, 20)):
        rows = [(rng.choice(["N", "N", "S", None, f"r{rng.randrange(30)}"]), rng.choice([2019, 2020, None]), rng.choice("abc"),
                 rng.choice(["F", "M"]), "SMALL", "Low", i % 2) for i in range(count)]
        got = Counter(tuple(r)[:4] for r in hide_rare_people(spark.createDataFrame(rows, schema), least).collect())
        assert got == Counter(hidden_by_hand(rows, least)) and all(n >= least for n in got.values())
        assert count - sum(got.values()) < least


def test_loans_are_read_once(spark):
    # Regions that differ each time they are read, made up to tell a second reading.
    fresh = F.udf(lambda _: str(random.random()), "string").asNondeterministic()
    loans = spark.range(40).select(fresh("id").alias("region"), F.lit(2019).alias("year"), F.lit("a").alias("age"), F.lit("F").alias("gender"),
                                   F.lit("SMALL").alias("loan_size_category"), F.lit("Low").alias("risk_category"), F.lit(0).alias("previous_default_flag"))
    assert hide_rare_people(loans).count() == 40
