"""As-of joins, periods of validity and survival curves on hand-worked rows."""

import random
from datetime import datetime

import pytest

from lendscope.operators.joins import fits_broadcast, join_as_of
from lendscope.operators.survival import survival_curve
from lendscope.plans import tables, timelines
from lendscope.schemas import CREDIT_APPLICATIONS
from tests.support import data_dir


@pytest.mark.parametrize("max_broadcast_rows", [1000, 0])
def test_as_of_join_both_ways(spark, max_broadcast_rows):
    rng = random.Random(8)
    # Two thirds of the left rows share one key and many share a time; some have no key or no time.
    left = [(i, rng.choice(["hot", "hot", "a", "b", "c", None][: 6]) if i % 3 else "hot", rng.choice([None, *range(12)])) for i in range(900)]
    right = [(k, t, f"{k}{t}") for k in ("hot", "a", "c", "d") for t in (2, 3, 7, 11) if (k, t) != ("a", 2)] + [(None, 1, "x"), ("b", None, "y")]
    got = join_as_of(spark.createDataFrame(left, "id int, k string, year int"), spark.createDataFrame(right, "k string, t int, v string"),
                     "k", "year", "t", ["t", "v"], max_broadcast_rows).collect()
    assert len(got) == len(left)
    for r in got:
        known = [t for k, t, _ in right if k is not None and k == r["k"] and t is not None and r["year"] is not None and t <= r["year"]]
        assert (r["t"], r["v"]) == ((max(known), f"{r['k']}{max(known)}") if known else (None, None))


def test_broadcast_bound_counts_bytes(spark):
    texts = spark.createDataFrame([("x" * 1000,)] * 5 + [(None,)], "t string")
    assert fits_broadcast(texts, 6, 5000) and not fits_broadcast(texts, 6, 4999) and not fits_broadcast(texts, 5)
    assert fits_broadcast(texts.limit(0), 0, 0)


def application(number, day, rate=None, status=0):
    values = {"application_id": number, "rate_of_interest": rate, "application_status": status, "received_at": datetime(2024, 1, day)}
    return tuple(values.get(f.name) for f in CREDIT_APPLICATIONS.fields)


def test_history_periods(spark):
    rows = [application(1, 1, 2.0), application(1, 3, 2.0), application(1, 5, 3.0), application(1, 5, 3.0), application(1, 9, 2.0),
            application(2, 4, None), application(2, 4, 7.0), application(None, 1, 1.0)]
    periods = timelines.history_periods(spark.createDataFrame(rows, CREDIT_APPLICATIONS))
    got = sorted((r["application_id"], r["valid_from"].day, r["valid_to"] and r["valid_to"].day, r["is_current"], r["rate_of_interest"])
                 for r in periods.collect())
    # Of the two versions of application 2 that landed together, the one without a rate is the last.
    assert got == [(1, 1, 5, False, 2.0), (1, 5, 9, False, 3.0), (1, 9, None, True, 2.0), (2, 4, None, True, None)]
    assert {r["application_id"]: r["rate_of_interest"] for r in timelines.state_at(periods, datetime(2024, 1, 5)).collect()} == {1: 3.0, 2: None}


def test_stored_history_gives_every_past_state(spark):
    folder = data_dir("sf0.001")
    periods = tables.application_history_periods(spark, folder)
    rows = spark.read.parquet(f"{folder}/credit_applications.parquet").where("application_id is not null").toPandas()
    for day in (datetime(2018, 5, 1), datetime(2025, 7, 1)):
        known = rows[rows.received_at.dt.tz_localize(None) <= day] if rows.received_at.dt.tz else rows[rows.received_at <= day]
        state = timelines.state_at(spark.table("application_history"), day)
        assert state.count() == state.select("application_id").distinct().count() == known.application_id.nunique()
    assert periods.where("is_current").count() == rows.application_id.nunique()


def test_survival_by_hand(spark):
    # Group a: one ends at 2, one is watched until 2, one ends at 5. Group b: nothing ends.
    lives = spark.createDataFrame([("a", 2, True), ("a", 2, False), ("a", 5, True), ("b", 1, False)], "g string, day int, ended boolean")
    got = sorted(tuple(r) for r in survival_curve(lives, "g", "day", "ended").collect())
    assert got == [("a", 2, 3, 1, pytest.approx(2 / 3)), ("a", 5, 1, 1, 0.0)]


def test_default_times_by_hand(spark):
    # Application 1 defaults after two days and is corrected later; 2 is watched for nine days.
    rows = [application(1, 1), application(1, 3, status=1), application(1, 6), application(2, 1), application(None, 10)]
    times = {tuple(r) for r in timelines.default_times(spark.createDataFrame(rows, CREDIT_APPLICATIONS)).collect()}
    assert times == {(1, 2, True), (2, 9, False)}
