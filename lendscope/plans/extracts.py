"""Loan records for people outside, in which nobody can be singled out."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.plans.silver import CleaningOptions, build_silver
from lendscope.plans.star import fact_with_attributes
from lendscope.plans.tables import publish
from lendscope.session import scratch_dir

IDENTIFYING = ["region", "year", "age", "gender"]  # in the order in which they are hidden
PUBLISHED = ["loan_size_category", "risk_category", "previous_default_flag"]
EXTRACT_COMMENT = "Loans without ids; each combination of region, year, age and gender occurs often enough to hide a person"
HIDDEN = "*"


def hide_rare_people(facts: DataFrame, least: int = 20) -> DataFrame:
    """One row per loan, with as many identifying values hidden as needed for at least ``least`` rows to share the rest.

    Rows that share all values with enough others stay as they are. Those left over hide the first attribute and are
    counted among themselves, and so on; if fewer than ``least`` remain in the end, they are left out. A missing value is
    a value. All this is decided on the counts of the combinations, and the rows follow in one join. Rows come in
    random order, so their place tells nothing.
    """
    spark = facts.sparkSession
    path = scratch_dir(spark, "identifying_values")
    facts.select(*[F.col(c).cast("string").alias(c) for c in IDENTIFYING], *PUBLISHED).write.parquet(f"{path}/rows")
    rows = spark.read.parquet(f"{path}/rows")  # read twice, so the facts are built once
    rows.groupBy(*IDENTIFYING).agg(F.count(F.lit(1)).alias("n")).withColumn("hidden", F.lit(None).cast("int")).write.parquet(f"{path}/0")
    counts = spark.read.parquet(f"{path}/0")
    for hidden in range(len(IDENTIFYING) + 1):
        left_over = F.col("hidden").isNull()
        together = F.sum("n").over(Window.partitionBy(left_over, *IDENTIFYING[hidden:]))
        counts = counts.withColumn("hidden", F.when(left_over & (together >= least), hidden).otherwise(F.col("hidden")))
    counts.filter("hidden is not null").write.parquet(f"{path}/decided")
    decided = spark.read.parquet(f"{path}/decided").select(*[F.col(c).alias(f"_{c}") for c in IDENTIFYING], "hidden")
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in IDENTIFYING]
    shown = [F.when(F.col("hidden") > i, HIDDEN).otherwise(F.col(c)).alias(c) for i, c in enumerate(IDENTIFYING)]
    out = rows.join(broadcast_if_small(decided), same).select(*shown, *PUBLISHED, F.rand().alias("_place"))
    return out.repartition("_place").sortWithinPartitions("_place").drop("_place")


def anonymised_loan_extract(spark: SparkSession, source_dir: str, target: str | None = None, least: int = 20) -> DataFrame:
    """Write and return the extract as a table of its own."""
    facts = fact_with_attributes(build_silver(spark, source_dir, CleaningOptions()), "gender")
    return publish(spark, "anonymised_loan_extract", hide_rare_people(facts, least), EXTRACT_COMMENT, target)
