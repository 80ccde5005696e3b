"""Landing loan deliveries whose columns differ in one table."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.operators.cleaning import cast_safe, ensure_columns
from lendscope.schemas import LOAN_DETAILS
from lendscope.sources.parquet import sink_table

# What an absent column is filled with; a NULL in a column that a delivery has stays NULL.
ABSENT_LOAN_COLUMNS = {"interest_only": None, "secured_by": "UNKNOWN", "construction_type": "UNKNOWN"}


def land_loans(spark: SparkSession, deliveries: Mapping[int, str], path: str, name: str = "landed_loans") -> DataFrame:
    """Write the deliveries (number -> folder) to one table with the declared column types.

    Each delivery is read with its own schema.  Columns beyond the declared ones are kept.
    """
    declared = {f.name: f.dataType.simpleString() for f in LOAN_DETAILS.fields}
    landed = None
    for number, folder in deliveries.items():
        loans = ensure_columns(spark.read.parquet(folder), ABSENT_LOAN_COLUMNS)
        changed = {c: t for c, t in declared.items() if dict(loans.dtypes).get(c, t) != t}
        loans = cast_safe(loans, changed).withColumn("delivery", F.lit(number))
        landed = loans if landed is None else landed.unionByName(loans, allowMissingColumns=True)
    extra = [c for c in landed.columns if c not in declared and c != "delivery"]
    return sink_table(landed.select(*declared, *extra, "delivery"), name, "Loan deliveries in one schema", path=path)
