"""The silver cleaning rules on hand-made rows (edge cases, NULLs, repeats).

Every applicant, application and loan row here is made up for the test.
"""

from datetime import datetime

from pyspark.sql import functions as F

from lendscope.operators.stats import exact_lower_median
from lendscope.plans.silver import (CleaningOptions, clean_applicant_profiles, clean_credit_applications,
                                    clean_credit_history, clean_economic_indicators, clean_loan_details)
from lendscope.schemas import (APPLICANT_PROFILES, CREDIT_APPLICATIONS, CREDIT_HISTORY, ECONOMIC_INDICATORS,
                               LOAN_DETAILS)
from lendscope.sources.parquet import ingest_lineage

NOW = datetime(2025, 1, 1)


def bronze(spark, rows, schema):
    return ingest_lineage(spark.createDataFrame(rows, schema), "/landing/test", NOW)


def history_row(i, score, dti=10.0):
    return (i, score, dti, "standard", "yes", "bureau_a", "none", "no", "no", "no")


def test_scores_outside_range_take_the_lower_median(spark):
    rows = [history_row(1, 500), history_row(2, 600), history_row(3, 700), history_row(4, 800),
            history_row(5, None), history_row(6, 299), history_row(7, 851)]
    out = {r.applicant_id: r for r in clean_credit_history(bronze(spark, rows, CREDIT_HISTORY)).collect()}
    assert out[5].credit_score == 600 and out[6].credit_score == 600 and out[7].credit_score == 600
    assert out[1].credit_score_band == "POOR" and out[1].risk_category == "HIGH_RISK"


def test_all_null_scores_flag_invalid_and_fall_to_the_last_labels(spark):
    rows = [history_row(1, None), history_row(2, None, None), history_row(3, None, -1.0)]
    out = {r.applicant_id: r for r in clean_credit_history(bronze(spark, rows, CREDIT_HISTORY)).collect()}
    assert out[1].credit_score is None and out[1].credit_score_band == "EXCELLENT"
    assert out[1].risk_category == "LOW_RISK" and out[1].data_quality_flag == "INVALID_SCORE"
    assert out[2].debt_to_income_ratio == 0.0


def test_dti_default_and_negative_flag(spark):
    rows = [history_row(1, 700, None), history_row(2, 700, -1.0)]
    out = {r.applicant_id: r for r in clean_credit_history(bronze(spark, rows, CREDIT_HISTORY)).collect()}
    assert out[1].debt_to_income_ratio == 0.0 and out[1].data_quality_flag == "VALID"
    assert out[2].debt_to_income_ratio == -1.0 and out[2].data_quality_flag == "INVALID_DTI"


def profile_row(i, income, gender="Male"):
    return (i, gender, "25-34", income, " north ", "personal", "primary", "site", "1U")


def test_profiles_flags_and_repeats(spark):
    rows = [profile_row(None, None), profile_row(1, "5,400"), profile_row(1, "5,400"), profile_row(2, " 1.2e+04 ")]
    out = clean_applicant_profiles(bronze(spark, rows, APPLICANT_PROFILES), CleaningOptions(NOW)).collect()
    by_id = {r.applicant_id: r for r in out}
    assert len(out) == 3
    assert by_id[None].data_quality_flag == "INVALID_INCOME"
    assert by_id[1].income == 0.0 and by_id[2].income == 12000.0 and by_id[2].data_quality_flag == "VALID"
    assert by_id[2].region == "NORTH"
    missing = clean_applicant_profiles(bronze(spark, [profile_row(None, "5")], APPLICANT_PROFILES)).collect()
    assert missing[0].data_quality_flag == "MISSING_ID" and missing[0].error_message == "Applicant ID is missing"


def app_row(i, rate, amount=1000.0, received=datetime(2020, 1, 1), term="360"):
    return (i, 2020, amount, rate, 0.5, 100.0, term, 0, "type1", "purchase", "direct", " north", "", None, received)


def test_applications_median_includes_the_null_id_row_before_it_is_dropped(spark):
    rows = [app_row(None, 1.0), app_row(1, 5.0), app_row(2, None)]
    out = {r.applicant_id: r for r in clean_credit_applications(bronze(spark, rows, CREDIT_APPLICATIONS)).collect()}
    assert set(out) == {1, 2}
    assert out[2].rate_of_interest == 1.0
    assert out[1].approv_in_adv == "UNKNOWN" and out[1].loan_limit == "UNKNOWN"
    assert out[1].Neg_ammortization == "UNKNOWN" and out[1].business_or_commercial == "UNKNOWN"


def test_application_rates_and_flags(spark):
    rows = [app_row(1, -1.0), app_row(2, 0.0), app_row(3, 0.0, 0.0), app_row(4, 4.0, -5.0), app_row(5, 3.0),
            app_row(6, 3.0), app_row(7, 3.0)]
    out = {r.applicant_id: r for r in clean_credit_applications(bronze(spark, rows, CREDIT_APPLICATIONS)).collect()}
    assert out[1].rate_of_interest == 3.0 and out[1].data_quality_flag == "VALID"
    assert out[2].data_quality_flag == "INVALID_RATE" and out[3].data_quality_flag == "INVALID_RATE"
    assert out[4].data_quality_flag == "INVALID_LOAN"


def test_application_dedup_keeps_the_latest_landed_version(spark):
    rows = [app_row(1, 3.0, received=datetime(2020, 1, 1)), app_row(1, 4.0, received=datetime(2020, 3, 1)),
            app_row(1, 2.0, received=datetime(2020, 2, 1))]
    out = clean_credit_applications(bronze(spark, rows, CREDIT_APPLICATIONS)).collect()
    assert len(out) == 1 and out[0].rate_of_interest == 4.0


def loan_row(i, amount, term, ltv):
    return (i, amount, term, 200000.0, ltv, "type1", "purchase", " yes", "land")


def test_loan_ranges_and_sizes(spark):
    rows = [loan_row(1, -5.0, 0, -1.0), loan_row(2, 99999.0, 1, 0.0), loan_row(3, 100000.0, 600, 100.0),
            loan_row(4, 500000.0, 601, 101.0), loan_row(5, float("nan"), 360, 50.0)]
    out = {r.applicant_id: r for r in clean_loan_details(bronze(spark, rows, LOAN_DETAILS)).collect()}
    median_term = out[1].loan_term
    assert median_term == out[4].loan_term and median_term in (1, 360, 600)
    assert out[1].loan_to_value == out[4].loan_to_value
    assert out[2].loan_term == 1 and out[3].loan_to_value == 100.0
    assert [out[i].loan_size_category for i in (1, 2, 3, 4, 5)] == ["SMALL", "SMALL", "MEDIUM", "LARGE", "LARGE"]
    assert out[1].data_quality_flag == "INVALID_LOAN" and out[5].data_quality_flag == "VALID"
    assert out[1].secured_by == "land" and out[1].interest_only == "YES" and out[1].security_type == "UNKNOWN"


def test_indicator_case_variants_both_survive_and_years_are_checked(spark):
    rows = [("north", 2020, 100.0, 2.99, 0.5), ("NORTH", 2020, 100.0, 2.99, 0.5), ("north", 2020, 100.0, 2.99, 0.5),
            ("south", 1989, 100.0, 3.0, 0.5), ("south", 1990, -1.0, 6.0, -0.5), (None, 2000, 1.0, None, 0.1)]
    out = clean_economic_indicators(bronze(spark, rows, ECONOMIC_INDICATORS)).collect()
    assert sum(1 for r in out if r.region == "NORTH") == 2
    south = sorted((r for r in out if r.region == "SOUTH"), key=lambda r: r.avg_property_value)
    assert south[1].year is None and south[1].data_quality_flag == "INVALID_YEAR"
    assert south[0].year == 1990 and south[0].data_quality_flag == "INVALID_PROPERTY_VALUE"
    assert south[0].interest_rate_category == "HIGH_RATE" and south[0].interest_rate_spread is not None
    assert [r for r in out if r.region is None][0].data_quality_flag == "INVALID_REGION"
    assert {r.data_source for r in out} == {"economic_indicators"}


def test_exact_lower_median_matches_brute_force(spark):
    import random
    rnd = random.Random(7)
    values = [rnd.choice([rnd.randint(0, 50), None, 7]) for _ in range(2001)] + [float("nan")] * 3
    df = spark.createDataFrame([(("a" if i % 3 else None), v if v is None else float(v))
                                for i, v in enumerate(values)], "g string, v double")
    got = {r.g: (r.non_null_count, r.median) for r in exact_lower_median(df, "v", by=["g"]).collect()}
    for g in ("a", None):
        vals = [float(v) for i, v in enumerate(values) if v is not None and ("a" if i % 3 else None) == g]
        vals.sort(key=lambda x: (x != x, x))
        expected = vals[-(-len(vals) // 2) - 1]
        assert got[g][0] == len(vals)
        assert got[g][1] == expected or (got[g][1] != got[g][1] and expected != expected)
    empty = spark.createDataFrame([(None,)], "v double")
    row = exact_lower_median(empty, "v").collect()[0]
    assert row.non_null_count == 0 and row.median is None


def test_exact_median_when_both_sketch_levels_are_approximate(spark):
    import random
    rnd = random.Random(11)
    rows = [(g, float(rnd.randint(0, 5000)) if rnd.random() > 0.05 else None)
            for g in ("x", "y") for _ in range(20000)]
    df = spark.createDataFrame(rows, "g string, v double")
    got = {r.g: r.median for r in exact_lower_median(df, "v", by=["g"], k=200, margin=0.05, grid=100).collect()}
    for g in ("x", "y"):
        vals = sorted(v for gg, v in rows if gg == g and v is not None)
        assert got[g] == vals[-(-len(vals) // 2) - 1]


def test_medians_of_kept_rows_come_from_the_deciding_columns(spark, tmp_path, capsys):
    spark.createDataFrame([], CREDIT_HISTORY).write.parquet(f"{tmp_path}/history")
    clean_credit_history(spark.read.parquet(f"{tmp_path}/history")).explain()
    assert "ReadSchema: struct<applicant_id:bigint,credit_score:int>" in capsys.readouterr().out
