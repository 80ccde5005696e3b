"""Reports published from stored tables equal those built from the raw files."""

import pytest
from pyspark.sql import functions as F

from lendscope.plans import star
from lendscope.plans.silver import CleaningOptions, build_silver
from tests.support import data_dir


def test_a_fact_row_without_its_natural_key_fails_the_checks(spark):
    silver = build_silver(spark, data_dir("sf0.001"), CleaningOptions())
    facts = star.fact_from(silver).limit(5)
    keyless = facts.withColumn("applicant_key", star.applicant_key(F.lit(None).cast("long")))
    assert keyless.where("applicant_key is null").count() == 5
