"""Ratings of made-up applications whose histories land before, after, too late or never."""

from datetime import datetime, timedelta

import pytest

from lendscope.streaming.late_history import rate_with_late_history

START = datetime(2024, 3, 1)
APPLICATIONS = "application_id long, received_at timestamp"
HISTORIES = "applicant_id long, landed_at timestamp, risk_category string, credit_score int"


def on(day):
    return START + timedelta(days=day)


APPLIED = [(1, on(0)), (1, on(40)), (2, on(0)), (3, on(0)), (4, on(0)), (5, on(0)), (None, on(0)), (2, on(0))]
LANDED = [(1, on(5), "LOW_RISK", 800), (2, on(0), "HIGH_RISK", 500), (3, on(20), "MEDIUM_RISK", 650), (4, on(21), "LOW_RISK", 790),
          (9, on(1), "LOW_RISK", 800)]
EXPECTED = {
    (1, on(0), on(0), "UNKNOWN", None), (1, on(0), on(5), "LOW_RISK", 800), (1, on(40), on(40), "LOW_RISK", 800),
    (2, on(0), on(0), "HIGH_RISK", 500), (3, on(0), on(0), "UNKNOWN", None), (3, on(0), on(20), "MEDIUM_RISK", 650),
    (4, on(0), on(0), "UNKNOWN", None), (5, on(0), on(0), "UNKNOWN", None),
}


@pytest.mark.parametrize("order", ["applications first", "histories first", "mixed"])
def test_any_order_of_arrival_and_restarts(spark, tmp_path, order):
    def land(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(tmp_path / name))

    def run():
        feeds = [spark.readStream.schema(s).parquet(str(tmp_path / n)) for n, s in (("applications", APPLICATIONS), ("histories", HISTORIES))]
        return rate_with_late_history(*feeds, str(tmp_path / "ratings"), str(tmp_path / "checkpoint"))

    steps = {"applications first": [(APPLIED, []), ([], LANDED)], "histories first": [([], LANDED), (APPLIED, [])],
             "mixed": [(APPLIED[::2], LANDED[::2]), (APPLIED[1::2] + APPLIED[:1], LANDED[1::2])]}[order]
    for applied, landed in steps:  # each run goes on where the one before stopped
        land("applications", applied, APPLICATIONS)
        land("histories", landed, HISTORIES)
        result = run()
    assert sorted(map(str, map(tuple, result.collect()))) == sorted(map(str, EXPECTED))
    assert run().count() == len(EXPECTED)


def test_waiting_ends_with_a_bound_on_lateness(spark, tmp_path):
    spark.createDataFrame(APPLIED, APPLICATIONS).write.parquet(str(tmp_path / "applications"))
    spark.createDataFrame(LANDED, HISTORIES).write.parquet(str(tmp_path / "histories"))
    feeds = [spark.readStream.schema(s).parquet(str(tmp_path / n)) for n, s in (("applications", APPLICATIONS), ("histories", HISTORIES))]
    result = rate_with_late_history(*feeds, str(tmp_path / "ratings"), str(tmp_path / "checkpoint"), lateness="3 days")
    assert result.count() == len(EXPECTED)
