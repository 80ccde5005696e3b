"""Each report on a few made-up fact rows, with results worked out by hand."""

import pytest

from lendscope.plans import reports, silver, star
from lendscope.plans.silver import CleaningOptions, build_silver

COLUMNS = ("applicant_id long, year int, region string, risk_category string, loan_amount double, previous_default_flag int, "
           "credit_score int, credit_score_band string, debt_to_income_ratio double, LTV double, loan_type string, "
           "loan_purpose string, loan_term int, risk_score int, age string, income double, loan_to_income_ratio double, "
           "loan_size_category string, rate_of_interest double, market_rate double")
ROWS = [
    (1, 2019, "N", "High", 100.0, 1, 500, "POOR", 50.0, 80.0, "A", "x", 360, 70, "25-34", 10.0, 10.0, "SMALL", 5.0, 4.0),
    (2, 2019, "N", "Low", 300.0, 0, 800, "EXCELLENT", 10.0, 80.0, "A", "x", 360, 10, "25-34", 30.0, 10.0, "LARGE", 3.0, 4.0),
    (3, 2021, "S", "High", None, 0, 500, "POOR", 50.0, 80.0, "A", None, 180, 70, None, None, None, "SMALL", 5.0, None),
    (4, 2021, None, "Medium", 200.0, 0, 650, "FAIR", 30.0, 80.0, None, None, 180, 40, None, 0.0, 0.0, "SMALL", None, 4.0),
]


@pytest.fixture(scope="module")
def facts(spark):
    return spark.createDataFrame(ROWS, COLUMNS)


def rows(df, *keys):
    """Rows by key columns; the values are the other columns in order."""
    return {tuple(r[k] for k in keys): tuple(r[c] for c in df.columns if c not in keys) for r in df.collect()}


def test_distribution_and_trend(facts):
    assert rows(reports.risk_distribution(facts).select("risk_category", "loan_count", "loan_share", "total_loan_amount"),
                "risk_category") == {("High",): (2, 0.5, 100.0), ("Low",): (1, 0.25, 300.0), ("Medium",): (1, 0.25, 200.0)}
    assert rows(reports.loan_trend(facts), "year") == {(2019,): (2, 400.0, 200.0, None, None), (2021,): (2, 200.0, 200.0, 0, -200.0)}
    assert rows(reports.loan_size_mix(facts).select("year", "loan_size_category", "loan_count", "share_of_year"),
                "year", "loan_size_category") == {(2019, "SMALL"): (1, 0.5), (2019, "LARGE"): (1, 0.5), (2021, "SMALL"): (2, 1.0)}


def test_defaults_and_repayment(facts):
    assert rows(reports.default_patterns(facts), "loan_type", "loan_purpose") == {
        ("A", "x"): (2, 1, 0.5), ("A", None): (1, 0, 0.0), (None, None): (1, 0, 0.0)}
    assert rows(reports.repayment_trend(facts), "year", "loan_term") == {(2019, 360): (2, 0.5), (2021, 180): (2, 1.0)}
    estimate = rows(reports.default_estimate(facts), "risk_category")
    assert estimate[("High",)] == pytest.approx((2, 0.7, 35.0, 0.5)) and estimate[("Low",)] == pytest.approx((1, 0.05, 15.0, 0.0))


def test_scores_and_correlation(facts):
    assert rows(reports.score_distribution(facts), "credit_score_band")[("POOR",)] == (2, 500, 500.0, 500)
    row = reports.risk_correlation(facts).collect()[0]
    # The debt ratios lie on a falling line; the flags give -112.5 / sqrt(61875 * 0.75); LTV is constant.
    assert row.corr_score_dti == pytest.approx(-1.0) and row.corr_score_default == pytest.approx(-0.52223, abs=1e-5)
    assert row.corr_score_ltv is None
    assert reports.risk_correlation(facts.limit(1)).collect()[0].corr_score_dti is None


def test_regions_borrowers_and_rates(facts):
    ranks = rows(reports.regional_risk(facts).select("region", "high_share", "risk_rank"), "region")
    assert ranks == {("S",): (1.0, 1), ("N",): (0.5, 2), (None,): (0.0, 3)}
    assert [(r["rank"], r.applicant_id) for r in reports.high_risk_borrowers(facts, 5).collect()] == [(1, 1), (2, 3)]
    assert rows(reports.credit_behavior(facts), "age", "credit_score_band")[(None, "POOR")] == (1, None, 50.0, None)
    market = rows(reports.rate_vs_market(facts), "risk_category")
    assert market == {("High",): (2, 1, 1.0, 1.0), ("Low",): (1, 1, -1.0, 0.0), ("Medium",): (1, 0, None, None)}


def test_a_dimension_cleans_only_the_tables_it_uses(spark, testdata, monkeypatch):
    cleaned = []
    monkeypatch.setattr(silver, "CLEANERS", {t: lambda *a, t=t, clean=clean: cleaned.append(t) or clean(*a)
                                             for t, clean in silver.CLEANERS.items()})
    star.dim_applicant_from(build_silver(spark, f"{testdata}/sf0.001", CleaningOptions()))
    assert cleaned == ["applicant_profiles"]


def test_small_regions_are_ranked_fairly(spark):
    # One loan in Tiny is high-risk. Large regions differ for real: 300 of 1,000 and 100 of 1,000.
    groups = [("Tiny", 1, 1), ("North", 1000, 300), ("South", 1000, 100), ("East", 1000, 200)]
    loans = [(region, "High" if i < high else "Low") for region, count, high in groups for i in range(count)]
    got = {r["region"]: r for r in reports.fair_regional_ranks(spark.createDataFrame(loans, "region string, risk_category string")).collect()}
    assert [got[r]["fair_rank"] for r in ("North", "Tiny", "East", "South")] == [1, 2, 3, 4]
    assert abs(got["North"]["fair_share"] - 0.3) < 0.01 and got["Tiny"]["high_share"] == 1.0 and got["Tiny"]["fair_share"] < 0.3
    alike = [(r, "High" if i % 5 == 0 else "Low") for r in "ab" for i in range(10)]
    same = reports.fair_regional_ranks(spark.createDataFrame(alike, "region string, risk_category string")).collect()
    assert {(r["fair_share"], r["fair_rank"]) for r in same} == {(0.2, 1)}
