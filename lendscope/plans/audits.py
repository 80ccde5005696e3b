"""Raw-data audits: medians, duplicates, NULLs, orphans, categories, ranges and imputation.

Each audit reads the raw tables (or the cleaned ones) and returns a small
report.  Wide per-column audits unpivot a table into (column, value) pairs so
one scan and one aggregation cover every column; all aggregations combine
map-side, so a hot key or value never piles up in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lendscope.functions.text import normalize, parse_decimal
from lendscope.operators.cleaning import dedup_by_key, dedup_rows
from lendscope.operators.dependencies import find_dependencies
from lendscope.operators.joins import broadcast_if_small, join_orphans_anti
from lendscope.operators.stats import agg_median, exact_lower_median, quantile_sketches, sketch_quantile
from lendscope.plans.silver import SILVER_TABLES_SQL, _latest_first
from lendscope.plans.sql_text import dec, integer_part, norm
from lendscope.schemas import RAW_ID_COLUMN, RAW_SCHEMAS, RAW_TABLES
from lendscope.sources.parquet import scan_parquet, table_path


def read_raw(spark: SparkSession, source_dir: str, table: str) -> DataFrame:
    """A raw table exactly as stored."""
    return scan_parquet(spark, table_path(source_dir, table))


def unpivot(df: DataFrame, columns: dict[str, Column], name: str = "column_name", value: str = "value") -> DataFrame:
    """Long form: one (name, value) row per input row and listed column."""
    pairs = F.explode(F.array(*[F.struct(F.lit(n).alias(name), c.alias(value)) for n, c in columns.items()]))
    return df.select(pairs.alias("_pair")).select(f"_pair.{name}", f"_pair.{value}")


# Numeric measures the cleaning step imputes, per raw table.
IMPUTED_MEASURES = {
    "applicant_profiles": ["income"],
    "credit_applications": ["loan_amount", "rate_of_interest", "interest_rate_spread", "upfront_charges", "term"],
    "credit_history": ["credit_score", "debt_to_income_ratio"],
    "loan_details": ["loan_amount", "loan_term", "property_value", "loan_to_value"],
    "economic_indicators": ["avg_property_value", "avg_interest_rate", "interest_rate_spread"],
}


def raw_column_medians(spark: SparkSession, source_dir: str) -> DataFrame:
    """Exact lower median and non-NULL count of each imputed measure over all raw rows.

    A measure without any value has its row too, with a count of 0 and no median.
    """
    keys = ["table_name", "column_name"]
    long = _union([unpivot(read_raw(spark, source_dir, table), {m: parse_decimal(m) for m in measures})
                   .withColumn("table_name", F.lit(table)) for table, measures in IMPUTED_MEASURES.items()])
    listed = spark.createDataFrame([(t, m) for t, measures in IMPUTED_MEASURES.items() for m in measures],
                                   "table_name string, column_name string")
    return listed.join(exact_lower_median(long, "value", by=keys), keys, "left").select(
        *keys, F.coalesce("non_null_count", F.lit(0)).alias("non_null_count"), "median")


def _version_counts(df: DataFrame) -> DataFrame:
    """Distinct whole rows with the number of times each is stored, as ``repeats``."""
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("repeats"))


def duplicate_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per applicant-keyed raw table: rows, distinct ids, NULL ids, exact repeats, conflicting ids.

    Grouping by whole row first takes out repeats map-side, so an id sent many times is small afterwards.
    """
    parts = []
    for table, id_col in RAW_ID_COLUMN.items():
        per_id = (_version_counts(read_raw(spark, source_dir, table)).groupBy(F.col(id_col).alias("id"))
                  .agg(F.sum("repeats").alias("rows"), F.count(F.lit(1)).alias("versions")))
        known = F.col("id").isNotNull()
        totals = per_id.agg(F.coalesce(F.sum("rows"), F.lit(0)).alias("total_rows"),
                            F.count(F.lit(1)).alias("distinct_ids"),
                            F.coalesce(F.sum(F.when(~known, F.col("rows"))), F.lit(0)).alias("null_id_rows"),
                            F.coalesce(F.sum(F.col("rows") - F.col("versions")), F.lit(0)).alias("exact_repeat_rows"),
                            F.count_if(known & (F.col("versions") >= 2)).alias("conflicting_ids"))
        parts.append(totals.select(F.lit(table).alias("table_name"), "*",
                                   (F.col("total_rows") == F.col("distinct_ids")).alias("unique_key_passed")))
    return _union(parts)


def _union(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def column_null_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """NULL and blank counts of every stored column of every raw table; one scan per table."""
    parts = []
    for table in RAW_TABLES:
        raw = read_raw(spark, source_dir, table)
        types = dict(raw.dtypes)
        any_null = F.lit(False)
        for c in raw.columns:
            any_null = any_null | F.col(c).isNull()
        exprs = [F.count(F.lit(1)).alias("_rows"), F.count_if(any_null).alias("_any_null")]
        for i, c in enumerate(raw.columns):
            exprs.append(F.count_if(F.col(c).isNull()).alias(f"n{i}"))
            blank = F.count_if(F.trim(F.col(c)) == F.lit("")) if types[c] == "string" else F.lit(0).cast("long")
            exprs.append(blank.alias(f"b{i}"))
        agg = raw.agg(*exprs)
        rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"n{i}").alias("null_count"),
                                            F.col(f"b{i}").cast("long").alias("blank_count"))
                                   for i, c in enumerate(raw.columns)]))
        parts.append(agg.select(rows.alias("r"), "_rows", "_any_null").select(
            F.lit(table).alias("table_name"), F.col("r.column_name").alias("column_name"),
            F.col("_rows").alias("row_count"), F.col("r.null_count").alias("null_count"),
            F.col("r.blank_count").alias("blank_count"), F.col("_any_null").alias("any_null_rows")))
    return _union(parts)


def _profile_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_raw(spark, source_dir, "applicant_profiles").select("applicant_id")


def orphan_applications(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw application rows whose id matches no applicant profile (NULL ids included), repeats kept."""
    apps = read_raw(spark, source_dir, "credit_applications")
    return join_orphans_anti(apps, _profile_ids(spark, source_dir), "application_id", "applicant_id")


def orphan_key_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per child table: rows, orphan rows, distinct orphan ids and NULL-id rows."""
    profiles = _profile_ids(spark, source_dir)
    parts = []
    for table in ("credit_applications", "credit_history", "loan_details"):
        id_col = RAW_ID_COLUMN[table]
        child = read_raw(spark, source_dir, table).select(id_col)
        totals = child.agg(F.count(F.lit(1)).alias("total_rows"),
                           F.count_if(F.col(id_col).isNull()).alias("null_id_rows"))
        orphans = join_orphans_anti(child, profiles, id_col, "applicant_id").agg(
            F.count(F.lit(1)).alias("orphan_rows"), F.count_distinct(id_col).alias("orphan_ids"))
        parts.append(totals.crossJoin(orphans).select(F.lit(table).alias("table_name"), "total_rows",
                                                      "orphan_rows", "orphan_ids", "null_id_rows"))
    return _union(parts)


# Text columns that hold numbers rather than categories.
NUMERIC_TEXT = {("applicant_profiles", "income"), ("credit_applications", "term")}


def category_value_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per categorical column and normalised value: raw rows and distinct raw spellings."""
    parts = []
    for table in RAW_TABLES:
        raw = read_raw(spark, source_dir, table)
        cols = [c for c, t in raw.dtypes if t == "string" and (table, c) not in NUMERIC_TEXT]
        if not cols:
            continue
        long = unpivot(raw, {c: F.col(c) for c in cols}, value="raw")
        spellings = long.groupBy("column_name", "raw").agg(F.count(F.lit(1)).alias("rows"))
        per_value = spellings.groupBy("column_name", normalize("raw").alias("value")).agg(
            F.sum("rows").alias("row_count"), F.count(F.lit(1)).alias("spellings"))
        parts.append(per_value.select(F.lit(table).alias("table_name"), "column_name", "value", "row_count",
                                      "spellings"))
    return _union(parts)


def region_match_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per normalised region of profiles and applications: row counts and indicator coverage."""
    prof = (read_raw(spark, source_dir, "applicant_profiles").select(normalize("region").alias("region"))
            .groupBy("region").agg(F.count(F.lit(1)).alias("profile_rows")))
    apps = (read_raw(spark, source_dir, "credit_applications").select(normalize("region").alias("region"))
            .groupBy("region").agg(F.count(F.lit(1)).alias("application_rows")))
    ind = (read_raw(spark, source_dir, "economic_indicators")
           .select(normalize("region").alias("region"), "year").filter(F.col("region").isNotNull())
           .groupBy("region").agg(F.count_distinct("year").alias("indicator_years")))
    regions = prof.join(apps, "region", "full").filter(F.col("region").isNotNull())
    out = regions.join(broadcast_if_small(ind), "region", "left")
    return out.select("region", F.coalesce("profile_rows", F.lit(0)).alias("profile_rows"),
                      F.coalesce("application_rows", F.lit(0)).alias("application_rows"),
                      F.col("indicator_years").isNotNull().alias("has_indicators"),
                      F.coalesce("indicator_years", F.lit(0)).alias("indicator_years"))


def indicator_case_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Indicator rows distinct as stored but identical once the region is normalised."""
    raw = dedup_rows(read_raw(spark, source_dir, "economic_indicators"))
    keys = [normalize("region").alias("region"), "year", "avg_property_value", "avg_interest_rate",
            "interest_rate_spread"]
    return (raw.groupBy(*keys).agg(F.count(F.lit(1)).alias("variants")).filter(F.col("variants") >= 2))


# Ranges the cleaning rules enforce: (table, column, rule text, SQL predicate of a violation).
RANGE_RULES = [
    ("credit_history", "credit_score", "outside 300..850", "credit_score < 300 OR credit_score > 850"),
    ("loan_details", "loan_to_value", "outside 0..100", "loan_to_value < 0 OR loan_to_value > 100"),
    ("loan_details", "loan_term", "outside 1..600", "loan_term < 1 OR loan_term > 600"),
    ("economic_indicators", "year", "below 1990", "year < 1990"),
    ("credit_applications", "rate_of_interest", "negative", "rate_of_interest < 0"),
    ("credit_applications", "interest_rate_spread", "negative", "interest_rate_spread < 0"),
    ("credit_applications", "upfront_charges", "negative", "upfront_charges < 0"),
    ("economic_indicators", "avg_interest_rate", "negative", "avg_interest_rate < 0"),
    ("economic_indicators", "interest_rate_spread", "negative", "interest_rate_spread < 0"),
    ("economic_indicators", "avg_property_value", "negative", "avg_property_value < 0"),
    ("credit_history", "debt_to_income_ratio", "below 0", "debt_to_income_ratio < 0"),
    ("credit_applications", "loan_amount", "at or below 0", "loan_amount <= 0"),
    ("loan_details", "loan_amount", "at or below 0", "loan_amount <= 0"),
]


def discovered_table_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Which sets of up to two columns determine another one in each raw table, with at most 1 % of the rows against it."""
    rules = [(table, ",".join(determinants), dependent, broken) for table in RAW_TABLES
             for determinants, dependent, broken in find_dependencies(read_raw(spark, source_dir, table))]
    return spark.createDataFrame(rules, "table_name string, determinants string, dependent string, violations long")


def range_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    """Raw values outside enforced ranges per table and column; one scan per table."""
    parts = []
    for table in dict.fromkeys(r[0] for r in RANGE_RULES):
        rules = [r for r in RANGE_RULES if r[0] == table]
        raw = read_raw(spark, source_dir, table)
        exprs = []
        for i, (_, col, _, bad) in enumerate(rules):
            c = F.col(col)
            exprs += [F.count_if(c.isNotNull() & F.expr(bad)).alias(f"v{i}"), F.count(c).alias(f"c{i}")]
        agg = raw.agg(*exprs)
        rows = F.explode(F.array(*[F.struct(F.lit(col).alias("column_name"), F.lit(text).alias("rule"),
                                            F.col(f"v{i}").alias("violations"), F.col(f"c{i}").alias("checked"))
                                   for i, (_, col, text, _) in enumerate(rules)]))
        parts.append(agg.select(rows.alias("r")).select(
            F.lit(table).alias("table_name"), "r.column_name", "r.rule", "r.violations", "r.checked"))
    return _union(parts)


def _audit_table(table: str, deduped: DataFrame, validated: dict[str, tuple[Column, Column]]) -> DataFrame:
    """Counts of invalidated and filled values and the median fill value per measure."""
    cols = list(validated)
    typed = deduped.select(*[validated[c][0].alias(f"raw_{c}") for c in cols],
                           *[validated[c][1].alias(c) for c in cols])
    counts = typed.agg(F.count(F.lit(1)).alias("rows"),
                       *[F.count_if(F.col(f"raw_{c}").isNotNull() & F.col(c).isNull()).alias(f"i_{c}")
                         for c in cols],
                       *[F.count_if(F.col(c).isNull()).alias(f"f_{c}") for c in cols])
    medians = agg_median(typed, cols, prefix="m_")
    both = counts.crossJoin(medians)
    rows = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"i_{c}").alias("invalidated"),
                                        F.col(f"f_{c}").alias("filled"),
                                        F.col(f"m_{c}").cast("double").alias("fill_value")) for c in cols]))
    return both.select(rows.alias("r"), "rows").select(
        F.lit(table).alias("table_name"), "r.column_name", "rows", "r.invalidated", "r.filled", "r.fill_value")


def _between(c: Column, lo: float | None, hi: float | None) -> Column:
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (c >= lo)
    if hi is not None:
        ok = ok & (c <= hi)
    return F.when(ok, c)


def _nonneg(name: str) -> Column:
    return F.when(F.col(name) >= 0, F.col(name).cast("double"))


def imputation_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per cleaned table and imputed measure: rows, invalidated, filled and the median used."""
    apps = read_raw(spark, source_dir, "credit_applications").withColumnRenamed("application_id", "applicant_id")
    apps = dedup_by_key(apps, ["applicant_id"], _latest_first(apps, "applicant_id"))
    parts = [_audit_table("silver_credit_applications", apps, {
        "loan_amount": (F.col("loan_amount"), F.col("loan_amount").cast("double")),
        "rate_of_interest": (F.col("rate_of_interest"), _nonneg("rate_of_interest")),
        "interest_rate_spread": (F.col("interest_rate_spread"), _nonneg("interest_rate_spread")),
        "upfront_charges": (F.col("upfront_charges"), _nonneg("upfront_charges")),
        "term": (F.col("term"), parse_decimal("term").try_cast("int")),
    })]
    history = dedup_by_key(read_raw(spark, source_dir, "credit_history"), ["applicant_id"])
    score = F.col("credit_score").try_cast("int")
    parts.append(_audit_table("silver_credit_history", history,
                              {"credit_score": (F.col("credit_score"), _between(score, 300, 850))}))
    loans = dedup_by_key(read_raw(spark, source_dir, "loan_details"), ["applicant_id"])
    parts.append(_audit_table("silver_loan_details", loans, {
        "loan_amount": (F.col("loan_amount"), F.col("loan_amount").cast("double")),
        "loan_term": (F.col("loan_term"), _between(F.col("loan_term").try_cast("int"), 1, 600)),
        "loan_to_value": (F.col("loan_to_value"), _between(F.col("loan_to_value").cast("double"), 0, 100)),
        "property_value": (F.col("property_value"), F.col("property_value").cast("double")),
    }))
    indicators = dedup_rows(read_raw(spark, source_dir, "economic_indicators"))
    parts.append(_audit_table("silver_economic_indicators", indicators, {
        "avg_property_value": (F.col("avg_property_value"), F.col("avg_property_value").cast("double")),
        "avg_interest_rate": (F.col("avg_interest_rate"), _nonneg("avg_interest_rate")),
        "interest_rate_spread": (F.col("interest_rate_spread"), _nonneg("interest_rate_spread")),
    }))
    return _union(parts)


def approx_distinct_applicants_by_region(spark: SparkSession, source_dir: str, rsd: float = 0.02) -> DataFrame:
    """Estimated distinct application ids per normalised region (HyperLogLog++, relative error ``rsd``)."""
    apps = read_raw(spark, source_dir, "credit_applications")
    return (apps.groupBy(normalize("region").alias("region"))
            .agg(F.approx_count_distinct("application_id", rsd).cast("long").alias("distinct_applications")))


def approx_income_quantiles_by_region(spark: SparkSession, source_dir: str, k: int = 4096) -> DataFrame:
    """10th, 50th and 90th income percentiles per normalised region, from merged KLL sketches."""
    profiles = read_raw(spark, source_dir, "applicant_profiles").select(
        normalize("region").alias("region"), parse_decimal("income").alias("income"))
    incomes = profiles.filter(F.col("income").isNotNull())
    sketches = quantile_sketches(incomes, ["income"], k, by=["region"])
    return sketches.select("region", F.col("income__n").alias("incomes"),
                           *[sketch_quantile("income", "double", q).alias(f"p{int(q * 100)}")
                             for q in (0.1, 0.5, 0.9)])


def approx_score_deciles(spark: SparkSession, source_dir: str, k: int = 16384) -> DataFrame:
    """Deciles 1..9 of valid raw credit scores (300..850) from one merged KLL sketch."""
    scores = (read_raw(spark, source_dir, "credit_history")
              .select(F.col("credit_score").cast("int").alias("score"))
              .filter(F.col("score").between(300, 850)))
    sketch = quantile_sketches(scores, ["score"], k)
    deciles = F.explode(F.array(*[F.struct(F.lit(d).alias("decile"),
                                           sketch_quantile("score", "int", d / 10).cast("int").alias("score"))
                                  for d in range(1, 10)]))
    return sketch.select(deciles.alias("d")).select("d.decile", "d.score")


def application_resend_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per application id: versions, distinct versions, first and last landing, what changed."""
    apps = read_raw(spark, source_dir, "credit_applications").filter(F.col("application_id").isNotNull())

    def varies(column: str) -> Column:
        some_null = F.count(column).between(1, F.count(F.lit(1)) - 1)
        return some_null | F.coalesce(F.min(column) != F.max(column), F.lit(False))

    return _version_counts(apps).groupBy("application_id").agg(
        F.sum("repeats").alias("versions"), F.count(F.lit(1)).alias("distinct_versions"),
        F.min("received_at").alias("first_received_at"), F.max("received_at").alias("last_received_at"),
        varies("application_status").alias("status_changed"), varies("rate_of_interest").alias("rate_changed"),
        varies("upfront_charges").alias("charges_changed"))


def late_arrivals(spark: SparkSession, source_dir: str, late_days: int = 365) -> DataFrame:
    """Per application year: rows, rows landing at least ``late_days`` after the year ended, and
    the greatest whole days from year end to landing."""
    apps = read_raw(spark, source_dir, "credit_applications").filter(F.col("year").isNotNull())
    year_end = F.make_timestamp(F.col("year") + 1, F.lit(1), F.lit(1), F.lit(0), F.lit(0), F.lit(0), F.lit("UTC"))
    micros = F.unix_micros("received_at") - F.unix_micros(year_end)
    day = 86_400_000_000
    per = apps.select("year", micros.alias("after")).groupBy("year").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(F.col("after") >= late_days * day).alias("late_rows"),
        F.max("after").alias("max_after"))
    return per.select("year", "rows", "late_rows",
                      F.try_divide(F.col("late_rows").cast("double"), F.col("rows").cast("double")).alias("late_share"),
                      F.floor(F.col("max_after") / day).cast("int").alias("max_days_after_year_end"))


# Reference SQL of the audits over the raw tables (registered as views under their names).
def _union_sql(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


RAW_COLUMN_MEDIANS_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{m}' AS column_name, count(v) AS non_null_count, quantile_disc(v, 0.5) AS median "
    f"FROM (SELECT {dec(m)} AS v FROM {t})"
    for t, ms in IMPUTED_MEASURES.items() for m in ms])

DUPLICATE_KEY_COUNTS_SQL = _union_sql([
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows,
       count(DISTINCT {i}) + max(CASE WHEN {i} IS NULL THEN 1 ELSE 0 END) AS distinct_ids,
       count(*) FILTER (WHERE {i} IS NULL) AS null_id_rows,
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM {t})) AS exact_repeat_rows,
       (SELECT count(*) FROM (SELECT {i} FROM (SELECT DISTINCT * FROM {t}) WHERE {i} IS NOT NULL
                              GROUP BY {i} HAVING count(*) >= 2)) AS conflicting_ids,
       count(*) = count(DISTINCT {i}) + max(CASE WHEN {i} IS NULL THEN 1 ELSE 0 END) AS unique_key_passed
FROM {t}""" for t, i in RAW_ID_COLUMN.items()])


def _any_null(t: str) -> str:
    return " OR ".join(f"{f.name} IS NULL" for f in RAW_SCHEMAS[t].fields)


COLUMN_NULL_COUNTS_SQL = _union_sql([
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, count(*) AS row_count,
       count(*) FILTER (WHERE {f.name} IS NULL) AS null_count,
       {"count(*) FILTER (WHERE regexp_replace(" + f.name + ", '^ +| +$', '', 'g') = '')"
        if f.dataType.simpleString() == "string" else "0"} AS blank_count,
       (SELECT count(*) FROM {t} WHERE {_any_null(t)}) AS any_null_rows
FROM {t}""" for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields])

ORPHAN_APPLICATIONS_SQL = """SELECT * FROM credit_applications a
WHERE a.application_id IS NULL
   OR NOT EXISTS (SELECT 1 FROM applicant_profiles p WHERE p.applicant_id = a.application_id)"""

ORPHAN_KEY_COUNTS_SQL = _union_sql([
    f"""SELECT '{t}' AS table_name, count(*) AS total_rows, count(*) FILTER (WHERE orphan) AS orphan_rows,
       count(DISTINCT {i}) FILTER (WHERE orphan) AS orphan_ids, count(*) FILTER (WHERE {i} IS NULL) AS null_id_rows
FROM (SELECT {i}, {i} IS NULL OR NOT EXISTS (SELECT 1 FROM applicant_profiles p WHERE p.applicant_id = c.{i})
             AS orphan FROM {t} c)""" for t, i in RAW_ID_COLUMN.items() if t != "applicant_profiles"])

CATEGORY_VALUE_PROFILE_SQL = _union_sql([
    f"""SELECT '{t}' AS table_name, '{f.name}' AS column_name, {norm(f.name)} AS value, count(*) AS row_count,
       count(DISTINCT {f.name}) + max(CASE WHEN {f.name} IS NULL THEN 1 ELSE 0 END) AS spellings
FROM {t} GROUP BY {norm(f.name)}"""
    for t in RAW_TABLES for f in RAW_SCHEMAS[t].fields
    if f.dataType.simpleString() == "string" and (t, f.name) not in NUMERIC_TEXT])

REGION_MATCH_AUDIT_SQL = f"""WITH p AS (SELECT {norm('region')} AS r, count(*) AS n FROM applicant_profiles GROUP BY 1),
a AS (SELECT {norm('region')} AS r, count(*) AS n FROM credit_applications GROUP BY 1),
i AS (SELECT {norm('region')} AS r, count(DISTINCT year) AS y FROM economic_indicators
      WHERE region IS NOT NULL GROUP BY 1)
SELECT coalesce(p.r, a.r) AS region, coalesce(p.n, 0) AS profile_rows, coalesce(a.n, 0) AS application_rows,
       i.r IS NOT NULL AS has_indicators, coalesce(i.y, 0) AS indicator_years
FROM p FULL JOIN a ON p.r = a.r LEFT JOIN i ON coalesce(p.r, a.r) = i.r
WHERE coalesce(p.r, a.r) IS NOT NULL"""

INDICATOR_CASE_DUPLICATES_SQL = f"""SELECT {norm('region')} AS region, year, avg_property_value, avg_interest_rate,
       interest_rate_spread, count(*) AS variants
FROM (SELECT DISTINCT * FROM economic_indicators)
GROUP BY {norm('region')}, year, avg_property_value, avg_interest_rate, interest_rate_spread
HAVING count(*) >= 2"""

RANGE_VIOLATIONS_SQL = _union_sql([
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, '{text}' AS rule, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND ({bad})) AS violations, count({c}) AS checked FROM {t}"
    for t, c, text, bad in RANGE_RULES])


def _audit_sql(table: str, source: str, column: str, raw: str, valid: str, median: str) -> str:
    return (f"SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS rows, "
            f"count(*) FILTER (WHERE {raw} IS NOT NULL AND {valid} IS NULL) AS invalidated, "
            f"count(*) FILTER (WHERE {valid} IS NULL) AS filled, "
            f"(SELECT CAST({median} AS DOUBLE) FROM {median.split('.')[0]}) AS fill_value FROM {source}")


IMPUTATION_AUDIT_SQL = f"""WITH {SILVER_TABLES_SQL},
sld_m AS (SELECT * FROM sld_medians),
sca_m AS (SELECT * FROM sca_medians),
sch_m AS (SELECT quantile_disc(credit_score, 0.5) AS m_score FROM sch_typed),
sei_m AS (SELECT quantile_disc(avg_property_value, 0.5) AS m_value, quantile_disc(avg_interest_rate, 0.5) AS m_rate,
                 quantile_disc(interest_rate_spread, 0.5) AS m_spread FROM sei_typed),
sei_raw AS (SELECT DISTINCT * FROM economic_indicators)
""" + _union_sql([
    _audit_sql("silver_credit_applications", "sca_dedup", "loan_amount", "loan_amount", "loan_amount",
               "sca_m.m_amount"),
    _audit_sql("silver_credit_applications", "sca_dedup", "rate_of_interest", "rate_of_interest",
               "CASE WHEN rate_of_interest >= 0 THEN rate_of_interest END", "sca_m.m_rate"),
    _audit_sql("silver_credit_applications", "sca_dedup", "interest_rate_spread", "interest_rate_spread",
               "CASE WHEN interest_rate_spread >= 0 THEN interest_rate_spread END", "sca_m.m_spread"),
    _audit_sql("silver_credit_applications", "sca_dedup", "upfront_charges", "upfront_charges",
               "CASE WHEN upfront_charges >= 0 THEN upfront_charges END", "sca_m.m_charges"),
    _audit_sql("silver_credit_applications", "sca_dedup", "term", "term", integer_part("term"), "sca_m.m_term"),
    _audit_sql("silver_credit_history", "sch_dedup", "credit_score", "credit_score",
               "CASE WHEN credit_score BETWEEN 300 AND 850 THEN credit_score END", "sch_m.m_score"),
    _audit_sql("silver_loan_details", "sld_dedup", "loan_amount", "loan_amount", "loan_amount", "sld_m.m_amount"),
    _audit_sql("silver_loan_details", "sld_dedup", "loan_term", "loan_term",
               "CASE WHEN loan_term BETWEEN 1 AND 600 THEN loan_term END", "sld_m.m_term"),
    _audit_sql("silver_loan_details", "sld_dedup", "loan_to_value", "loan_to_value",
               "CASE WHEN loan_to_value BETWEEN 0 AND 100 THEN loan_to_value END", "sld_m.m_ltv"),
    _audit_sql("silver_loan_details", "sld_dedup", "property_value", "property_value", "property_value",
               "sld_m.m_value"),
    _audit_sql("silver_economic_indicators", "sei_raw", "avg_property_value", "avg_property_value",
               "avg_property_value", "sei_m.m_value"),
    _audit_sql("silver_economic_indicators", "sei_raw", "avg_interest_rate", "avg_interest_rate",
               "CASE WHEN avg_interest_rate >= 0 THEN avg_interest_rate END", "sei_m.m_rate"),
    _audit_sql("silver_economic_indicators", "sei_raw", "interest_rate_spread", "interest_rate_spread",
               "CASE WHEN interest_rate_spread >= 0 THEN interest_rate_spread END", "sei_m.m_spread"),
])

APPLICATION_RESEND_HISTORY_SQL = """WITH d AS (
  SELECT application_id, count(*) AS distinct_versions
  FROM (SELECT DISTINCT * FROM credit_applications) GROUP BY application_id)
SELECT a.application_id, count(*) AS versions, any_value(d.distinct_versions) AS distinct_versions,
       min(received_at) AS first_received_at, max(received_at) AS last_received_at,
       count(DISTINCT application_status) + max(CASE WHEN application_status IS NULL THEN 1 ELSE 0 END) > 1
         AS status_changed,
       count(DISTINCT rate_of_interest) + max(CASE WHEN rate_of_interest IS NULL THEN 1 ELSE 0 END) > 1
         AS rate_changed,
       count(DISTINCT upfront_charges) + max(CASE WHEN upfront_charges IS NULL THEN 1 ELSE 0 END) > 1
         AS charges_changed
FROM credit_applications a JOIN d ON a.application_id = d.application_id
WHERE a.application_id IS NOT NULL
GROUP BY a.application_id"""

LATE_ARRIVALS_SQL = """SELECT year, count(*) AS rows, count(*) FILTER (WHERE after >= 365 * 86400000000) AS late_rows,
       count(*) FILTER (WHERE after >= 365 * 86400000000) / count(*) AS late_share,
       CAST(floor(max(after) / 86400000000) AS INTEGER) AS max_days_after_year_end
FROM (SELECT year, epoch_us(received_at) - epoch_us(make_timestamp(year + 1, 1, 1, 0, 0, 0)) AS after
      FROM credit_applications WHERE year IS NOT NULL)
GROUP BY year"""
