"""Every query with reference SQL returns exactly what the SQL returns, on small and odd tables."""

import os

import pytest

from lendscope.plans import applications, silver
from tests.support import assert_same, run_sql
FOLDERS = ("sf0.001", "odd")


def folder(testdata, name):
    path = os.path.join(testdata, name)
    if not os.path.isdir(path):
        path = os.path.join(os.path.dirname(testdata.rstrip("/")), name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


RUN_COLUMNS = ("source_path", "ingestion_time", "processing_timestamp", "data_source")


@pytest.mark.parametrize("data", FOLDERS)
@pytest.mark.parametrize("name", ["silver_applicant_profiles", "silver_credit_applications", "silver_credit_history",
                                  "silver_loan_details", "silver_economic_indicators"])
def test_silver_table_matches_reference_sql(spark, testdata, name, data):
    path = folder(testdata, data)
    expected = run_sql(f"WITH {silver.SILVER_TABLES_SQL} SELECT * FROM {name}", path)
    assert_same(getattr(silver, name)(spark, path), expected, ignore=RUN_COLUMNS)
