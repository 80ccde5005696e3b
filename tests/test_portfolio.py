"""Portfolio and application questions on small made-up rows with results worked out by hand."""

import random
from datetime import datetime, timedelta, timezone

import pytest

from lendscope.plans.applications import version_diffs, vintage_curve
from lendscope.plans.landing import land_loans
from lendscope.plans.portfolio import accuracy_by_group, revalue_collateral
from lendscope.schemas import CREDIT_APPLICATIONS

START = datetime(2020, 2, 1, tzinfo=timezone.utc)


def application(number, days, **values):
    row = dict.fromkeys(CREDIT_APPLICATIONS.fieldNames())
    return tuple((row | {"application_id": number, "received_at": START + timedelta(days=days)} | values).values())


def test_versions_list_what_changed(spark):
    nan = float("nan")
    rows = [application(1, 0, loan_amount=nan, region="a"), application(1, 0, loan_amount=nan, region="a"),
            application(1, 5, loan_amount=nan, region="A", year=2020), application(1, 9, loan_amount=nan, region="A", year=2020),
            application(2, 0), application(None, 0), application(None, 1)]
    got = version_diffs(spark.createDataFrame(rows, CREDIT_APPLICATIONS)).orderBy("version").collect()
    assert [(r.application_id, r.version, r.changed_columns) for r in got] == [(1, 2, ["year", "region"]), (1, 3, [])]


def test_default_rate_follows_corrections_and_the_end_of_the_data(spark):
    rows = [application(1, 0, application_status=0), application(1, 30, application_status=1),
            application(1, 61, application_status=0), application(2, 60, application_status=1), application(2, 95)]
    got = vintage_curve(spark.createDataFrame(rows, CREDIT_APPLICATIONS)).orderBy("vintage", "months_on_book").collect()
    assert [(str(r.vintage), r.months_on_book, r.applications, r.defaulted) for r in got] == [
        ("2020-01-01", 0, 1, 0), ("2020-01-01", 1, 1, 1), ("2020-01-01", 2, 1, 1), ("2020-01-01", 3, 1, 0),
        ("2020-04-01", 0, 1, 1), ("2020-04-01", 1, 1, 1)]


def test_collateral_follows_regional_values(spark):
    facts = spark.createDataFrame([(1, "N", 2020, 90.0, 100.0), (2, "N", 2021, 90.0, 100.0), (3, "S", 2020, 90.0, 100.0),
                                   (4, None, 2020, 90.0, 100.0), (5, "N", 2020, None, float("nan"))],
                                  "applicant_id long, region string, year int, loan_amount double, property_value double")
    economic = spark.createDataFrame([("N", 2020, 200.0), ("N", 2021, 100.0), ("N", 2022, 0.0), ("S", 2021, 5.0)],
                                     "region string, year int, avg_property_value double")
    got = {r.applicant_id: (r.current_year, r.current_value, r.underwater) for r in revalue_collateral(facts, economic).collect()}
    assert got == {1: (2021, 50.0, True), 2: (2021, 100.0, False), 3: (2021, None, None), 4: (None, None, None),
                   5: (2021, None, None)}


def test_group_accuracy_matches_all_pairs(spark):
    rnd = random.Random(3)
    rows = [(rnd.choice(["F", "M", None]), "25-34", "N", float(rnd.random() < 0.3), rnd.choice([0.0, 1.0, rnd.random(), 0.5]))
            for _ in range(400)] + [("X", "25-34", "N", 1.0, 0.4)]
    df = spark.createDataFrame(rows, "gender string, age string, region string, label double, default_probability double")
    got = {r.group_value: r for r in accuracy_by_group(df, parts=7).filter("attribute = 'gender'").collect()}
    assert sum(r.test_rows for r in got.values()) == len(rows) and got["X"].auc is None
    for gender in ("F", "M", None):
        bad = [r[4] for r in rows if r[0] == gender and r[3] == 1]
        good = [r[4] for r in rows if r[0] == gender and r[3] == 0]
        wins = sum((b > g) + (b == g) / 2 for b in bad for g in good)
        assert got[gender].auc == pytest.approx(wins / len(bad) / len(good))
        assert got[gender].calibration_gap == pytest.approx((sum(bad) + sum(good) - len(bad)) / len(bad + good))


def test_loan_deliveries_with_other_columns_share_a_table(spark, tmp_path):
    spark.createDataFrame([(1, 360, None)], "applicant_id long, loan_term int, secured_by string").write.parquet(str(tmp_path / "a"))
    spark.createDataFrame([(2, "180", "site")], "applicant_id long, loan_term string, construction_type string").write.parquet(
        str(tmp_path / "b"))
    columns = {"loan_amount": "double", "property_value": "double", "loan_to_value": "double", "loan_type": "string",
               "loan_purpose": "string"}
    for part in ("a", "b"):
        df = spark.read.parquet(str(tmp_path / part))
        df.selectExpr("*", *[f"CAST(NULL AS {t}) AS {c}" for c, t in columns.items()]).write.parquet(str(tmp_path / f"{part}_full"))
    landed = land_loans(spark, {0: str(tmp_path / "a_full"), 1: str(tmp_path / "b_full")}, str(tmp_path / "out"), "loans_in_one_schema")
    got = [(r.loan_term, r.secured_by, r.construction_type, r.interest_only) for r in landed.orderBy("delivery").collect()]
    assert got == [(360, None, "UNKNOWN", None), (180, "UNKNOWN", "site", None)]
