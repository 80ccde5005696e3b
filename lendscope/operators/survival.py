"""How long things last when some of them are still going on."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def survival_curve(lives: DataFrame, by: str, time: str, ended: str) -> DataFrame:
    """Share of each ``by`` group that lasts beyond each time (the product-limit estimate).

    ``lives`` has one row per case: how long it was watched, and whether it had ``ended`` by then. A case that had not
    counts as at risk for as long as it was watched. Returns (by, time, at_risk, ended, survival) for the times at which
    cases end. Rows are counted per group and time first, so the windows hold one row per group and time.
    """
    counts = lives.groupBy(by, time).agg(F.count(F.lit(1)).alias("_cases"), F.count_if(F.col(ended)).alias("_ended"))
    later = Window.partitionBy(by).orderBy(F.desc(time)).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    so_far = Window.partitionBy(by).orderBy(time).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    at_risk = counts.withColumn("at_risk", F.sum("_cases").over(later)).filter(F.col("_ended") > 0)
    return at_risk.select(by, time, "at_risk", F.col("_ended").alias(ended),
                          F.product(1 - F.col("_ended") / F.col("at_risk")).over(so_far).alias("survival"))
