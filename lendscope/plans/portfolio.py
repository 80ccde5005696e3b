"""Portfolio questions over the star schema: shifts in the borrower mix, today's collateral values,
the evidence behind each risk rating, and the default model's accuracy per borrower group."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.risk import GOLD_BAND_LABELS, credit_score_band, expected_default_probability, risk_category
from lendscope.operators.joins import broadcast_if_small, join_applicant_left
from lendscope.operators.subgroups import sql_for_groups, unexpected_groups
from lendscope.plans.model import score, train
from lendscope.plans.silver import CleaningOptions, Silver, build_silver
from lendscope.plans.star import dim_economic_from, fact_with_attributes

MIX_ATTRIBUTES = ["risk_category", "credit_score_band", "loan_type", "loan_purpose", "loan_size_category", "age", "region"]
LEAST_SHARE = 0.0001


def population_stability(facts: DataFrame) -> DataFrame:
    """Population stability index of each attribute and year against the year before it in the data.

    The facts are counted once per attribute, year and value.  Each count then serves twice, for its
    own year and as the comparison for the next one, so no join is needed.
    """
    long = facts.select("year", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).cast("string").alias("value")) for a in MIX_ATTRIBUTES])).alias("a"))
    counts = long.groupBy("a.attribute", "year", "a.value").agg(F.count(F.lit(1)).alias("n"))
    later = Window.partitionBy("attribute").orderBy("year").rangeBetween(1, Window.unboundedFollowing)
    counts = counts.withColumn("next_year", F.min("year").over(later))
    own = F.struct("year", F.col("n").alias("now"), F.lit(0).cast("long").alias("then"), F.lit(None).cast("int").alias("previous_year"))
    following = F.struct(F.col("next_year").alias("year"), F.lit(0).cast("long").alias("now"), F.col("n").alias("then"),
                         F.col("year").alias("previous_year"))
    both = (counts.select("attribute", "value", F.explode(F.array(own, following)).alias("c"))
            .select("attribute", "value", "c.*").filter(F.col("year").isNotNull())
            .groupBy("attribute", "year", "value")
            .agg(F.sum("now").alias("now"), F.sum("then").alias("then"), F.max("previous_year").alias("previous_year")))
    whole = Window.partitionBy("attribute", "year")

    def share(count: str):
        return F.greatest(F.try_divide(F.col(count), F.sum(count).over(whole)), F.lit(LEAST_SHARE))

    shares = both.withColumns({"p": share("now"), "q": share("then")})
    return (shares.groupBy("attribute", "year")
            .agg(F.max("previous_year").alias("previous_year"), F.sum("now").alias("loan_count"),
                 F.sum((F.col("p") - F.col("q")) * F.log(F.col("p") / F.col("q"))).alias("stability_index"),
                 F.count_if(F.col("then") == 0).alias("new_values"))
            .filter(F.col("previous_year").isNotNull()))


def population_stability_by_year(spark: SparkSession, source_dir: str) -> DataFrame:
    """How far each application year's borrower mix has moved from the year before."""
    return population_stability(fact_with_attributes(build_silver(spark, source_dir, CleaningOptions())))


def _positive(column: str):
    """The value where it is a number above 0, else NULL."""
    return F.when((F.col(column) > 0) & ~F.isnan(column), F.col(column))


def revalue_collateral(facts: DataFrame, economic: DataFrame) -> DataFrame:
    """Each fact's property at its region's latest known price level, and the loan against it."""
    levels = (economic.select("region", "year", _positive("avg_property_value").alias("level"))
              .filter(F.col("level").isNotNull()))
    latest = levels.groupBy("region").agg(F.max("year").alias("current_year"), F.max_by("level", "year").alias("current_level"))
    level_then = levels.withColumnRenamed("level", "level_then")
    joined = (facts.select("applicant_id", "region", "year", "loan_amount", "property_value")
              .join(broadcast_if_small(latest), "region", "left")
              .join(broadcast_if_small(level_then), ["region", "year"], "left"))
    value = F.nanvl(F.col("property_value") * (F.col("current_level") / F.col("level_then")), F.lit(None).cast("double"))
    ltv = F.nanvl(100 * F.col("loan_amount") / _positive("current_value"), F.lit(None).cast("double"))
    return (joined.withColumn("current_value", value).withColumn("current_ltv", ltv)
            .select("applicant_id", "region", "year", "loan_amount", "property_value", "current_year", "current_value",
                    "current_ltv", (F.col("current_ltv") > 100).alias("underwater")))


def collateral_revaluation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Financed properties at current regional values, and the loans that now exceed them."""
    silver = build_silver(spark, source_dir, CleaningOptions())
    return revalue_collateral(fact_with_attributes(silver), dim_economic_from(silver))


def rating_evidence(silver: Silver) -> DataFrame:
    """Inputs of each applicant's risk rating, and whether cleaning filled them in.

    Needs silver tables built with ``mark_imputed``.  Without a credit score the rating is unknown.
    """
    def measures(df: DataFrame, *columns: str) -> DataFrame:
        return df.select("applicant_id", *[c for name in columns for c in (name, f"{name}_imputed")])

    inputs = join_applicant_left(
        measures(silver.profiles, "income").filter(F.col("applicant_id").isNotNull()),
        measures(silver.history, "credit_score", "debt_to_income_ratio"),
        measures(silver.loans, "loan_amount", "loan_to_value"), measures(silver.applications, "rate_of_interest"))
    scored = F.col("credit_score").isNotNull()
    category = risk_category("credit_score", "debt_to_income_ratio")
    return inputs.select(
        "*", F.when(scored, credit_score_band("credit_score", GOLD_BAND_LABELS)).otherwise("UNKNOWN").alias("credit_score_band"),
        F.when(scored, category).otherwise("UNKNOWN").alias("risk_category"),
        F.when(scored, expected_default_probability(category)).alias("expected_default_probability"))


def risk_rating_evidence(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which inputs of each applicant's risk rating were reported, filled in or absent."""
    return rating_evidence(build_silver(spark, source_dir, CleaningOptions(mark_imputed=True)))


BORROWER_GROUPS = ["gender", "age", "region"]


def accuracy_by_group(scored: DataFrame, parts: int = 1000) -> DataFrame:
    """Calibration and ranking quality of ``default_probability`` per borrower attribute and value.

    The area under the ROC curve is exact: labels are counted per distinct probability, and ranked
    within ``parts`` ordered ranges so that no task ranks a whole group.
    """
    group = ["attribute", "group_value"]
    p = F.col("default_probability")
    long = scored.select("label", "default_probability", F.explode(F.array(*[
        F.struct(F.lit(a).alias("attribute"), F.col(a).alias("group_value")) for a in BORROWER_GROUPS])).alias("g"))
    counts = (long.groupBy("g.attribute", "g.group_value", F.floor(p * parts).alias("part"), "default_probability")
              .agg(F.sum("label").alias("bad"), F.sum(1 - F.col("label")).alias("good")))
    lower = Window.partitionBy(*group, "part").orderBy("default_probability").rowsBetween(Window.unboundedPreceding, -1)
    ahead = F.coalesce(F.sum("good").over(lower), F.lit(0.0)) + F.col("good") / 2
    ranges = counts.withColumn("ahead", ahead).groupBy(*group, "part").agg(
        F.sum("bad").alias("bad"), F.sum("good").alias("good"), F.sum(F.col("bad") * F.col("ahead")).alias("won"),
        F.sum((F.col("bad") + F.col("good")) * p).alias("probability"))
    earlier = Window.partitionBy(*group).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    won = F.col("won") + F.col("bad") * F.coalesce(F.sum("good").over(earlier), F.lit(0.0))
    totals = ranges.withColumn("won", won).groupBy(*group).agg(
        *[F.sum(c).alias(c) for c in ("bad", "good", "won", "probability")])
    rows = F.col("bad") + F.col("good")
    return totals.select(
        *group, rows.cast("long").alias("test_rows"), (F.col("bad") / rows).alias("observed_rate"),
        (F.col("probability") / rows).alias("mean_probability"),
        ((F.col("probability") - F.col("bad")) / rows).alias("calibration_gap"),
        F.try_divide("won", F.col("bad") * F.col("good")).alias("auc"))


def default_model_by_group(spark: SparkSession, source_dir: str) -> DataFrame:
    """Accuracy of the default model on held-out applications, per gender, age band and region."""
    silver = build_silver(spark, source_dir, CleaningOptions())
    scored = score(train(fact_with_attributes(silver))).filter("held_out")
    return accuracy_by_group(scored.join(silver.profiles.select("applicant_id", *BORROWER_GROUPS), "applicant_id"))


GROUP_ATTRIBUTES = ["gender", "age", "region", "loan_type", "loan_purpose", "loan_size_category", "credit_score_band", "risk_category"]


def default_groups(silver: Silver, least_loans: int = 100, least_surprise: float = 4.0) -> DataFrame:
    """Borrower groups whose default rate none of their wider groups explains."""
    facts = fact_with_attributes(silver, "gender")
    found = unexpected_groups(facts, GROUP_ATTRIBUTES, F.col("previous_default_flag") == 1, least_loans, least_surprise)
    return found.withColumnsRenamed({"row_count": "loan_count", "event_count": "default_count"})


def unexpected_default_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Borrower groups, by any combination of attributes, with unusual default rates."""
    return default_groups(build_silver(spark, source_dir, CleaningOptions()))


# Reference SQL over the reference fact and dimensions.
UNEXPECTED_DEFAULT_GROUPS_SELECT = """, borrowers AS (
  SELECT f.*, p.gender FROM fact_wide f JOIN silver_applicant_profiles p ON f.applicant_id = p.applicant_id),
""" + sql_for_groups("borrowers", GROUP_ATTRIBUTES, "previous_default_flag = 1", 100, 4.0).replace(
    "row_count", "loan_count").replace("event_count", "default_count")

POPULATION_STABILITY_BY_YEAR_SELECT = f""", long AS (
  SELECT year, unnest({MIX_ATTRIBUTES}) AS attribute,
         unnest([{", ".join(f"CAST({a} AS VARCHAR)" for a in MIX_ATTRIBUTES)}]) AS value FROM fact_wide),
years AS (SELECT year, lag(year) OVER (ORDER BY year) AS previous_year, n FROM (SELECT year, count(*) AS n FROM fact_wide GROUP BY year)),
pairs AS (SELECT DISTINCT attribute, y.year, y.previous_year, y.n, v.value, p.n AS previous_n
          FROM long v JOIN years y ON v.year = y.year OR v.year = y.previous_year JOIN years p ON p.year = y.previous_year),
counted AS (SELECT q.*, (SELECT count(*) FROM long l WHERE l.attribute = q.attribute AND l.year = q.year
                         AND l.value IS NOT DISTINCT FROM q.value) AS now,
                   (SELECT count(*) FROM long l WHERE l.attribute = q.attribute AND l.year = q.previous_year
                         AND l.value IS NOT DISTINCT FROM q.value) AS before FROM pairs q),
shares AS (SELECT *, greatest(now / n, 0.0001) AS p, greatest(before / previous_n, 0.0001) AS q FROM counted)
SELECT attribute, year, previous_year, any_value(n) AS loan_count, sum((p - q) * ln(p / q)) AS stability_index,
       count(*) FILTER (WHERE before = 0) AS new_values
FROM shares GROUP BY attribute, year, previous_year"""

COLLATERAL_REVALUATION_SELECT = """, level AS (
  SELECT region, year, avg_property_value AS v FROM dim_economic WHERE avg_property_value > 0 AND NOT isnan(avg_property_value)),
latest AS (SELECT region, max(year) AS current_year, arg_max(v, year) AS v FROM level GROUP BY region),
valued AS (SELECT f.applicant_id, f.region, f.year, f.loan_amount, p.property_value, l.current_year,
                  p.property_value * (l.v / t.v) AS raw_value
           FROM fact_wide f JOIN dim_property p ON f.property_key = p.property_key
           LEFT JOIN latest l ON f.region = l.region LEFT JOIN level t ON f.region = t.region AND f.year = t.year),
current AS (SELECT * EXCLUDE raw_value, CASE WHEN NOT isnan(raw_value) THEN raw_value END AS current_value FROM valued),
rated AS (SELECT *, CASE WHEN current_value > 0 AND NOT isnan(loan_amount) THEN 100 * loan_amount / current_value END
                 AS current_ltv FROM current)
SELECT *, current_ltv > 100 AS underwater FROM rated"""
