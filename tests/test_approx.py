"""Approximate queries against exact brute-force answers, within their stated error bounds."""

import math
import os

from lendscope.plans.audits import (approx_distinct_applicants_by_region, approx_income_quantiles_by_region,
                                    approx_score_deciles)
from lendscope.plans.sql_text import dec, norm
from lendscope.plans.silver import SILVER_TABLES_SQL
from tests.support import run_sql

SCALE = "sf0.01"


def test_distinct_applications_within_ten_percent(spark, testdata):
    path = os.path.join(testdata, SCALE)
    exact = run_sql(f"SELECT {norm('region')} AS region, count(DISTINCT application_id) AS n "
                    f"FROM credit_applications GROUP BY 1", path)
    exact = {r.region if isinstance(r.region, str) else None: r.n for r in exact.itertuples()}
    got = {r.region: r.distinct_applications for r in approx_distinct_applicants_by_region(spark, path).collect()}
    assert set(got) == set(exact)
    for region, n in exact.items():
        assert got[region] >= 0
        assert abs(got[region] - n) <= 0.1 * n, region


def _rank_window(values, v):
    below = sum(1 for x in values if x < v)
    upto = sum(1 for x in values if x <= v)
    return below + 1, upto


def test_income_quantiles_within_one_percent_of_rank(spark, testdata):
    path = os.path.join(testdata, SCALE)
    incomes = run_sql(f"SELECT {norm('region')} AS region, {dec('income')} AS income FROM applicant_profiles", path)
    incomes = incomes[incomes.income.notna()]
    groups = {}
    for r in incomes.itertuples():
        groups.setdefault(r.region if isinstance(r.region, str) else None, []).append(r.income)
    got = {r.region: r for r in approx_income_quantiles_by_region(spark, path).collect()}
    assert set(got) == set(groups)
    for region, values in groups.items():
        row = got[region]
        n = len(values)
        assert row.incomes == n
        for q, v in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            lo, hi = _rank_window(values, v)
            target = math.ceil(q * n)
            assert v in values
            assert lo - 0.01 * n - 1e-9 <= target <= hi + 0.01 * n + 1e-9, (region, q)


def test_score_deciles_within_a_thousandth_of_rank(spark, testdata):
    path = os.path.join(testdata, SCALE)
    scores = run_sql("SELECT credit_score FROM credit_history WHERE credit_score BETWEEN 300 AND 850", path)
    values = sorted(int(s) for s in scores.credit_score)
    n = len(values)
    rows = sorted(approx_score_deciles(spark, path).collect())
    assert [r.decile for r in rows] == list(range(1, 10))
    previous = None
    for r in rows:
        lo, hi = _rank_window(values, r.score)
        target = math.ceil(r.decile * n / 10)
        assert lo - n / 1000 <= target <= hi + n / 1000
        assert previous is None or r.score >= previous
        previous = r.score
