"""Portfolio reports over the loan application fact and its dimensions.

Every report is one grouped aggregate over the fact (map-side partial
aggregation, then a shuffle of one partial row per group and task).  Windows
used for shares, ranks and year-over-year changes run on the aggregated rows,
whose number is bounded by the grouping (categories, bands, regions, years).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.risk import DEFAULT_PROBABILITIES, FACT_RISK_LABELS
from lendscope.operators.stats import rank_descending
from lendscope.session import checkpoint_root
from lendscope.plans.silver import CleaningOptions, build_silver
from lendscope.plans.star import fact_with_attributes

DEFAULT_TOP_K = 100


def _facts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fact_with_attributes(build_silver(spark, source_dir, CleaningOptions()))


def _safe_ratio(num, den):
    return F.try_divide(num.cast("double"), den.cast("double"))


def risk_distribution(facts: DataFrame) -> DataFrame:
    """Loans, share of all loans, total and mean amount per risk category."""
    per = facts.groupBy("risk_category").agg(F.count(F.lit(1)).alias("loan_count"),
                                              F.sum("loan_amount").alias("total_loan_amount"),
                                              F.avg("loan_amount").alias("avg_loan_amount"))
    total = F.sum("loan_count").over(Window.partitionBy())
    return per.select("risk_category", "loan_count", _safe_ratio(F.col("loan_count"), total).alias("loan_share"),
                      "total_loan_amount", "avg_loan_amount")


def loan_trend(facts: DataFrame) -> DataFrame:
    """Per year: loans, total and mean amount, and the change from the previous year present."""
    per = facts.groupBy("year").agg(F.count(F.lit(1)).alias("loan_count"),
                                     F.sum("loan_amount").alias("total_loan_amount"),
                                     F.avg("loan_amount").alias("avg_loan_amount"))
    w = Window.orderBy("year")
    return per.select("year", "loan_count", "total_loan_amount", "avg_loan_amount",
                      (F.col("loan_count") - F.lag("loan_count").over(w)).alias("count_change"),
                      (F.col("total_loan_amount") - F.lag("total_loan_amount").over(w)).alias("amount_change"))


def default_patterns(facts: DataFrame) -> DataFrame:
    """Default-flag rate by loan type and purpose."""
    per = facts.groupBy("loan_type", "loan_purpose").agg(
        F.count(F.lit(1)).alias("loan_count"), F.count_if(F.col("previous_default_flag") == 1).alias("default_count"))
    return per.withColumn("default_rate", _safe_ratio(F.col("default_count"), F.col("loan_count")))


def score_distribution(facts: DataFrame) -> DataFrame:
    """Count and min, mean, max credit score per score band."""
    return facts.groupBy("credit_score_band").agg(
        F.count(F.lit(1)).alias("loan_count"), F.min("credit_score").alias("min_score"),
        F.avg("credit_score").alias("avg_score"), F.max("credit_score").alias("max_score"))


def _pearson(x: str, y: str):
    both = F.col(x).isNotNull() & F.col(y).isNotNull()
    xv = F.when(both, F.col(x).cast("double"))
    yv = F.when(both, F.col(y).cast("double"))
    return F.try_divide(F.covar_pop(xv, yv), F.stddev_pop(xv) * F.stddev_pop(yv))


def risk_correlation(facts: DataFrame) -> DataFrame:
    """Population Pearson correlation of credit score with DTI, LTV and the default flag.

    NULL where a side is constant or fewer than two rows remain (no division by zero).
    """
    def bounded(c):
        return F.when(c.isNotNull(), F.least(F.greatest(c, F.lit(-1.0)), F.lit(1.0)))
    return facts.agg(bounded(_pearson("credit_score", "debt_to_income_ratio")).alias("corr_score_dti"),
                     bounded(_pearson("credit_score", "LTV")).alias("corr_score_ltv"),
                     bounded(_pearson("credit_score", "previous_default_flag")).alias("corr_score_default"))


def regional_risk(facts: DataFrame) -> DataFrame:
    """Risk mix per region, ranked by high-risk share (ties share a rank).

    The number of distinct regions grows with dirty data, so the rank is
    computed distributed rather than in a single-task window.
    """
    high, medium, low = FACT_RISK_LABELS
    per = facts.groupBy("region").agg(
        F.count(F.lit(1)).alias("loan_count"), F.count_if(F.col("risk_category") == high).alias("high_count"),
        F.count_if(F.col("risk_category") == medium).alias("medium_count"),
        F.count_if(F.col("risk_category") == low).alias("low_count"))
    per = per.withColumn("high_share", _safe_ratio(F.col("high_count"), F.col("loan_count")))
    # The ranking reads the per-region rows several times; store them once (one row per region)
    # in the shared checkpoint folder instead of recomputing the fact for every read.
    checkpoint_root(per.sparkSession)
    per = per.checkpoint(eager=True)
    return rank_descending(per, "high_share", "risk_rank", domain=(0.0, 1.0))


def fair_regional_ranks(facts: DataFrame) -> DataFrame:
    """Regions ranked by high-risk share, with the shares of small regions drawn towards the overall one.

    A region with few loans easily has an extreme share by chance. ``fair_share`` adds to each region some loans with the
    overall share. Their number, the same for all regions, comes from how much regions differ beyond chance: the less
    they do, the more is added, and if they do not at all, each region has the overall share.
    """
    per = facts.groupBy("region").agg(F.count(F.lit(1)).alias("loan_count"),
                                      F.count_if(F.col("risk_category") == FACT_RISK_LABELS[0]).alias("high_count"))
    checkpoint_root(per.sparkSession)
    per = per.checkpoint()  # read three times: one row per region
    n, overall = F.col("loan_count"), F.col("overall")
    totals = per.agg((F.sum("high_count") / F.sum("loan_count")).alias("overall"), F.sum("loan_count").alias("loans"),
                     F.sum(n.cast("double") * n).alias("squares"), (F.count(F.lit(1)) - 1).alias("others"))
    spread = per.crossJoin(F.broadcast(totals)).agg(F.sum(n * (F.col("high_count") / n - overall) ** 2).alias("spread"))
    chance = overall * (1 - overall)
    # Variance of the regions' true shares: what their shares spread beyond the spread of equal regions.
    between = F.try_divide(F.col("spread") - F.col("others") * chance, F.col("loans") - F.col("squares") / F.col("loans") - F.col("others"))
    prior = totals.crossJoin(spread).select("overall", F.when((between > 0) & (chance > 0), F.greatest(chance / between - 1, F.lit(0.0))).alias("added"))
    fair = F.when(F.col("added").isNull(), overall).otherwise((F.col("high_count") + F.col("added") * overall) / (n + F.col("added")))
    shares = per.crossJoin(F.broadcast(prior)).select(
        "region", "loan_count", "high_count", (F.col("high_count") / n).alias("high_share"), fair.alias("fair_share"))
    return rank_descending(shares, "fair_share", "fair_rank", domain=(0.0, 1.0))


def high_risk_borrowers(facts: DataFrame, k: int = DEFAULT_TOP_K) -> DataFrame:
    """The k high-risk rows with the greatest risk score, ties by ascending applicant id.

    A distributed top-k: each task keeps its best k rows before one merge.
    """
    order = [F.col("risk_score").desc(), F.col("applicant_id").asc()]
    top = (facts.filter(F.col("risk_category") == FACT_RISK_LABELS[0])
           .select("applicant_id", "risk_score", "credit_score_band", "debt_to_income_ratio", "loan_amount")
           .orderBy(*order).limit(k))
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "applicant_id",
                      "risk_score", "credit_score_band", "debt_to_income_ratio", "loan_amount")


def repayment_trend(facts: DataFrame) -> DataFrame:
    """Share of loans without the default flag per year and loan term (a repayment proxy)."""
    return facts.groupBy("year", "loan_term").agg(
        F.count(F.lit(1)).alias("loan_count"),
        F.avg(F.when(F.col("previous_default_flag") == 0, 1.0).otherwise(0.0)).alias("repaid_share"))


def default_estimate(facts: DataFrame) -> DataFrame:
    """Expected defaults and probability-weighted amount per risk category, with the observed rate."""
    p = (F.when(F.col("risk_category") == FACT_RISK_LABELS[0], F.lit(DEFAULT_PROBABILITIES[0]))
          .when(F.col("risk_category") == FACT_RISK_LABELS[1], F.lit(DEFAULT_PROBABILITIES[1]))
          .when(F.col("risk_category") == FACT_RISK_LABELS[2], F.lit(DEFAULT_PROBABILITIES[2])))
    return facts.withColumn("_p", p).groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("loan_count"), F.sum("_p").alias("expected_defaults"),
        F.sum(F.col("loan_amount") * F.col("_p")).alias("expected_default_amount"),
        F.avg(F.col("previous_default_flag").cast("double")).alias("observed_default_rate"))


def credit_behavior(facts: DataFrame) -> DataFrame:
    """Mean income, DTI and loan-to-income per age band and credit score band."""
    return facts.groupBy("age", "credit_score_band").agg(
        F.count(F.lit(1)).alias("loan_count"), F.avg("income").alias("avg_income"),
        F.avg("debt_to_income_ratio").alias("avg_dti"), F.avg("loan_to_income_ratio").alias("avg_loan_to_income"))


def loan_size_mix(facts: DataFrame) -> DataFrame:
    """Loans and amounts per year and loan size category, with each category's share of the year."""
    per = facts.groupBy("year", "loan_size_category").agg(F.count(F.lit(1)).alias("loan_count"),
                                                           F.sum("loan_amount").alias("total_loan_amount"))
    year_total = F.sum("loan_count").over(Window.partitionBy("year"))
    return per.withColumn("share_of_year", _safe_ratio(F.col("loan_count"), year_total))


def rate_vs_market(facts: DataFrame) -> DataFrame:
    """Per risk category: how application rates compare with the region's market rate that year.

    priced_count counts rows with a market rate; the gap and above-market share are over those rows.
    """
    priced = F.col("market_rate").isNotNull() & F.col("rate_of_interest").isNotNull()
    gap = F.when(priced, F.col("rate_of_interest") - F.col("market_rate"))
    return facts.groupBy("risk_category").agg(
        F.count(F.lit(1)).alias("loan_count"), F.count_if(priced).alias("priced_count"),
        F.avg(gap).alias("avg_rate_gap"),
        _safe_ratio(F.count_if(priced & (F.col("rate_of_interest") > F.col("market_rate"))),
                    F.count_if(priced)).alias("above_market_share"))


def report_loan_size_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loan size mix per year."""
    return loan_size_mix(_facts(spark, source_dir))


def report_rate_vs_market(spark: SparkSession, source_dir: str) -> DataFrame:
    """Application rates against regional market rates per risk category."""
    return rate_vs_market(_facts(spark, source_dir))


def report_risk_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Loans and amounts per risk category."""
    return risk_distribution(_facts(spark, source_dir))


def report_loan_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Yearly loan volume and amount with changes."""
    return loan_trend(_facts(spark, source_dir))


def report_default_patterns(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default-flag rate by loan type and purpose."""
    return default_patterns(_facts(spark, source_dir))


def report_score_distribution(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score statistics per band among financed applications."""
    return score_distribution(_facts(spark, source_dir))


def report_risk_correlation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Correlations of credit score with DTI, LTV and defaults."""
    return risk_correlation(_facts(spark, source_dir))


def report_regional_risk(spark: SparkSession, source_dir: str) -> DataFrame:
    """Risk mix and rank per region."""
    return regional_risk(_facts(spark, source_dir))


def report_fair_regional_ranks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regions by risk, with small regions judged fairly."""
    return fair_regional_ranks(_facts(spark, source_dir))


def report_high_risk_borrowers(spark: SparkSession, source_dir: str, k: int = DEFAULT_TOP_K) -> DataFrame:
    """Top k high-risk borrowers."""
    return high_risk_borrowers(_facts(spark, source_dir), k)


def report_repayment_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Repayment proxy per year and term."""
    return repayment_trend(_facts(spark, source_dir))


def report_default_estimate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expected defaults per risk category."""
    return default_estimate(_facts(spark, source_dir))


def report_credit_behavior(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credit behaviour per age and score band."""
    return credit_behavior(_facts(spark, source_dir))


# Reference SQL of each report, as the final SELECT over the silver and star CTEs.
REPORT_SELECTS = {
    "report_loan_size_mix": """
SELECT year, loan_size_category, count(*) AS loan_count, sum(loan_amount) AS total_loan_amount,
       count(*) / sum(count(*)) OVER (PARTITION BY year) AS share_of_year
FROM fact_wide GROUP BY year, loan_size_category""",
    "report_rate_vs_market": """
SELECT risk_category, count(*) AS loan_count,
       count(*) FILTER (WHERE market_rate IS NOT NULL AND rate_of_interest IS NOT NULL) AS priced_count,
       avg(CASE WHEN market_rate IS NOT NULL AND rate_of_interest IS NOT NULL
                THEN rate_of_interest - market_rate END) AS avg_rate_gap,
       count(*) FILTER (WHERE market_rate IS NOT NULL AND rate_of_interest > market_rate)
         / nullif(count(*) FILTER (WHERE market_rate IS NOT NULL AND rate_of_interest IS NOT NULL), 0)
         AS above_market_share
FROM fact_wide GROUP BY risk_category""",
    "report_risk_distribution": """
SELECT risk_category, count(*) AS loan_count, count(*) / sum(count(*)) OVER () AS loan_share,
       sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount
FROM fact_wide GROUP BY risk_category""",
    "report_loan_trend": """
SELECT year, loan_count, total_loan_amount, avg_loan_amount,
       loan_count - lag(loan_count) OVER (ORDER BY year) AS count_change,
       total_loan_amount - lag(total_loan_amount) OVER (ORDER BY year) AS amount_change
FROM (SELECT year, count(*) AS loan_count, sum(loan_amount) AS total_loan_amount, avg(loan_amount) AS avg_loan_amount
      FROM fact_wide GROUP BY year)""",
    "report_default_patterns": """
SELECT loan_type, loan_purpose, count(*) AS loan_count, count(*) FILTER (WHERE previous_default_flag = 1)
       AS default_count,
       count(*) FILTER (WHERE previous_default_flag = 1) / count(*) AS default_rate
FROM fact_wide GROUP BY loan_type, loan_purpose""",
    "report_score_distribution": """
SELECT credit_score_band, count(*) AS loan_count, min(credit_score) AS min_score, avg(credit_score) AS avg_score,
       max(credit_score) AS max_score
FROM fact_wide GROUP BY credit_score_band""",
    "report_risk_correlation": """
SELECT corr(CASE WHEN debt_to_income_ratio IS NOT NULL THEN credit_score END,
            CASE WHEN credit_score IS NOT NULL THEN debt_to_income_ratio END) AS corr_score_dti,
       corr(CASE WHEN LTV IS NOT NULL THEN credit_score END,
            CASE WHEN credit_score IS NOT NULL THEN LTV END) AS corr_score_ltv,
       corr(credit_score, previous_default_flag) AS corr_score_default
FROM fact_wide""",
    "report_regional_risk": """
SELECT region, loan_count, high_count, medium_count, low_count, high_share,
       CAST(rank() OVER (ORDER BY high_share DESC) AS INTEGER) AS risk_rank
FROM (SELECT region, count(*) AS loan_count, count(*) FILTER (WHERE risk_category = 'High') AS high_count,
             count(*) FILTER (WHERE risk_category = 'Medium') AS medium_count,
             count(*) FILTER (WHERE risk_category = 'Low') AS low_count,
             count(*) FILTER (WHERE risk_category = 'High') / count(*) AS high_share
      FROM fact_wide GROUP BY region)""",
    "report_high_risk_borrowers": """
SELECT CAST(row_number() OVER (ORDER BY risk_score DESC, applicant_id) AS INTEGER) AS rank, applicant_id,
       risk_score, credit_score_band, debt_to_income_ratio, loan_amount
FROM fact_wide WHERE risk_category = 'High'
ORDER BY risk_score DESC, applicant_id LIMIT 100""",
    "report_repayment_trend": """
SELECT year, loan_term, count(*) AS loan_count, avg(CASE WHEN previous_default_flag = 0 THEN 1.0 ELSE 0.0 END)
       AS repaid_share
FROM fact_wide GROUP BY year, loan_term""",
    "report_default_estimate": """
SELECT risk_category, count(*) AS loan_count, sum(p) AS expected_defaults, sum(loan_amount * p)
       AS expected_default_amount, avg(previous_default_flag) AS observed_default_rate
FROM (SELECT *, CASE risk_category WHEN 'High' THEN 0.35 WHEN 'Medium' THEN 0.20 WHEN 'Low' THEN 0.05 END::DOUBLE
             AS p FROM fact_wide)
GROUP BY risk_category""",
    "report_credit_behavior": """
SELECT age, credit_score_band, count(*) AS loan_count, avg(income) AS avg_income,
       avg(debt_to_income_ratio) AS avg_dti, avg(loan_to_income_ratio) AS avg_loan_to_income
FROM fact_wide GROUP BY age, credit_score_band""",
}
