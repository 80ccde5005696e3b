"""Table plans: bronze landing, silver cleaning, gold features, star schema and reports.

Each table has a pure ``DataFrame -> DataFrame`` builder and a job function
``(spark, source_dir)`` that reads the raw Parquet sources and returns the
table's DataFrame, lazily, for the caller to write or inspect.
"""
