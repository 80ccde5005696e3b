"""Questions about single credit applications: what each new version changed, how defaults become
known with age, and which amounts, rates or charges are far from those of comparable applications."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lendscope.functions.text import normalize
from lendscope.operators.cleaning import dedup_rows
from lendscope.operators.joins import broadcast_if_small
from lendscope.operators.stats import exact_lower_median
from lendscope.plans.audits import read_raw
from lendscope.plans.sql_text import norm
from lendscope.schemas import CREDIT_APPLICATIONS
from lendscope.session import scratch_dir

DAY = 86_400_000_000  # microseconds
MONTH_ON_BOOK = 30 * DAY
COMPARED_COLUMNS = [f.name for f in CREDIT_APPLICATIONS.fields if f.name not in ("application_id", "received_at")]


def version_diffs(applications: DataFrame) -> DataFrame:
    """One row per version of an application after its first, with the columns that changed.

    Identical rows are one version.  Versions follow each other by landing time, then by their
    other columns; NULL equals only NULL.
    """
    versions = dedup_rows(applications.filter(F.col("application_id").isNotNull()))
    order = Window.partitionBy("application_id").orderBy(
        "received_at", *[F.col(c).asc_nulls_last() for c in COMPARED_COLUMNS])
    numbered = versions.withColumns({"version": F.row_number().over(order),
                                     "before": F.lag(F.struct("received_at", *COMPARED_COLUMNS)).over(order)})
    changed = F.array_compact(F.array(*[F.when(~F.col(c).eqNullSafe(F.col(f"before.{c}")), F.lit(c))
                                        for c in COMPARED_COLUMNS]))
    return numbered.filter(F.col("version") > 1).select(
        "application_id", "version", F.col("before.received_at").alias("previous_received_at"), "received_at",
        changed.alias("changed_columns"))


def application_version_diffs(spark: SparkSession, source_dir: str) -> DataFrame:
    """What each re-sent version of an application changed."""
    return version_diffs(read_raw(spark, source_dir, "credit_applications"))


def vintage_curve(applications: DataFrame) -> DataFrame:
    """Share of each quarter's new applications known as defaulted, per 30 days of age.

    An application counts at an age only if the data reach that far.  Each one adds a few steps
    (start, end, changes of its status), which are summed per quarter and age; the running sums
    then cover one row per quarter and age, however many applications there are.
    """
    time = F.unix_micros("received_at")
    landed = (applications.filter(F.col("application_id").isNotNull()).groupBy("application_id", time.alias("time"))
              .agg(F.max(F.coalesce(F.col("application_status") == 1, F.lit(False))).cast("int").alias("defaulted")))
    starts = landed.groupBy("application_id").agg(F.min("time").alias("start"))
    end = landed.agg(F.max("time").alias("end"))
    aged = (landed.join(starts, "application_id").crossJoin(F.broadcast(end))
            .withColumn("last_age", F.expr(f"(end - start) div {MONTH_ON_BOOK}"))
            .withColumn("age", F.expr(f"(time - start + {MONTH_ON_BOOK - 1}) div {MONTH_ON_BOOK}"))
            .filter(F.col("age") <= F.col("last_age")))
    per_age = aged.groupBy("application_id", "start", "last_age", "age").agg(
        F.max_by("defaulted", "time").alias("defaulted"))
    by_age = Window.partitionBy("application_id").orderBy("age")
    steps = per_age.withColumns({"change": F.col("defaulted") - F.lag("defaulted", 1, 0).over(by_age),
                                 "is_last": F.lead("age").over(by_age).isNull()})

    def step(age, applications, defaulted):
        return F.struct(age.alias("months_on_book"), applications.alias("applications"), defaulted.alias("defaulted"))

    entry = step(F.col("age"), (F.col("age") == 0).cast("int"), F.col("change"))
    leaving = step(F.col("last_age") + 1, F.lit(-1), -F.col("defaulted"))
    quarter = F.trunc(F.date_from_unix_date(F.floor(F.col("start") / DAY).cast("int")), "quarter")
    sums = (steps.select(quarter.alias("vintage"), F.explode(
                F.when(F.col("is_last"), F.array(entry, leaving)).otherwise(F.array(entry))).alias("step"))
            .select("vintage", "step.*").groupBy("vintage", "months_on_book")
            .agg(F.sum("applications").alias("applications"), F.sum("defaulted").alias("defaulted")))
    upto = Window.partitionBy("vintage").orderBy("months_on_book")
    known = sums.select("vintage", "months_on_book", F.lead("months_on_book").over(upto).alias("next"),
                        F.sum("applications").over(upto).alias("applications"),
                        F.sum("defaulted").over(upto).alias("defaulted"))
    every_age = F.explode(F.sequence(F.col("months_on_book").cast("int"), (F.col("next") - 1).cast("int")))
    return (known.filter(F.col("applications") > 0)
            .select("vintage", every_age.alias("months_on_book"), "applications", "defaulted",
                    (F.col("defaulted") / F.col("applications")).alias("default_rate")))


def default_vintage_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    """Default rate by age of the applications that first landed in each quarter."""
    return vintage_curve(read_raw(spark, source_dir, "credit_applications"))


ANOMALY_MEASURES = ["loan_amount", "rate_of_interest", "upfront_charges"]


def find_anomalies(applications: DataFrame, k: float = 10.0) -> DataFrame:
    """Values further from their peers' median than ``k`` times the peers' median distance.

    Peers share loan type and purpose.  Both medians are exact.  NaN and infinite values are
    always listed, without a deviation; with a median distance of 0 no other value is.
    """
    rows = dedup_rows(applications).withColumns({c: normalize(c) for c in ("loan_type", "loan_purpose")})
    kept = ["application_id", "received_at", "loan_type", "loan_purpose"]
    measures = F.array(*[F.struct(F.lit(m).alias("measure"), F.col(m).alias("value")) for m in ANOMALY_MEASURES])
    path = scratch_dir(rows.sparkSession, "application_measures")
    rows.select(*kept, F.explode(measures).alias("m")).select(*kept, "m.*").filter("value IS NOT NULL").write.parquet(path)
    long = rows.sparkSession.read.parquet(path)

    peers = ["loan_type", "loan_purpose", "measure"]
    usual = F.abs("value") < float("inf")

    def with_median(df: DataFrame, value: str, name: str) -> DataFrame:
        medians = exact_lower_median(df.filter(usual), value, by=peers).select(
            *[F.col(p).alias(f"_{p}") for p in peers], ((F.col("median") + F.col("upper_median")) / 2).alias(name))
        same = [F.col(p).eqNullSafe(F.col(f"_{p}")) for p in peers]
        return df.join(broadcast_if_small(medians), same, "left").drop(*[f"_{p}" for p in peers])

    centred = with_median(long, "value", "peer_median").withColumn("distance", F.abs(F.col("value") - F.col("peer_median")))
    spread = with_median(centred, "distance", "spread")
    deviation = F.when(usual, F.try_divide("distance", "spread"))
    return (spread.withColumn("deviation", deviation).filter(~usual | (F.col("deviation") > k))
            .select(*kept, "measure", "value", "peer_median", "deviation"))


def application_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    """Applications whose amount, rate or charges lie far outside those of comparable ones."""
    return find_anomalies(read_raw(spark, source_dir, "credit_applications"))


# Reference SQL over the raw applications.
_VERSION_ORDER = ", ".join(["received_at", *[f"{c} ASC NULLS LAST" for c in COMPARED_COLUMNS]])
APPLICATION_VERSION_DIFFS_SQL = f"""SELECT application_id, version, previous_received_at, received_at, changed_columns
FROM (SELECT application_id, received_at, row_number() OVER w AS version, lag(received_at) OVER w AS previous_received_at,
             list_filter([{", ".join(f"CASE WHEN {c} IS DISTINCT FROM lag({c}) OVER w THEN '{c}' END"
                                     for c in COMPARED_COLUMNS)}], lambda x: x IS NOT NULL) AS changed_columns
      FROM (SELECT DISTINCT * FROM credit_applications WHERE application_id IS NOT NULL)
      WINDOW w AS (PARTITION BY application_id ORDER BY {_VERSION_ORDER}))
WHERE version > 1"""

DEFAULT_VINTAGE_CURVE_SQL = """WITH a AS (SELECT application_id AS id, epoch_us(received_at) AS t, application_status AS s
           FROM credit_applications WHERE application_id IS NOT NULL),
b AS (SELECT id, min(t) AS start FROM a GROUP BY id),
ages AS (SELECT id, start, unnest(range(0, ((SELECT max(t) FROM a) - start) // 2592000000000 + 1)) AS m FROM b),
latest AS (SELECT ages.id, start, m, arg_max(flag, t) AS flag
           FROM ages JOIN (SELECT id, t, max(CASE WHEN s = 1 THEN 1 ELSE 0 END) AS flag FROM a GROUP BY id, t) v
             ON ages.id = v.id AND v.t <= start + m * 2592000000000
           GROUP BY ages.id, start, m)
SELECT CAST(date_trunc('quarter', make_timestamp(start)) AS DATE) AS vintage, CAST(m AS INTEGER) AS months_on_book,
       count(*) AS applications, sum(flag) AS defaulted, sum(flag) / count(*) AS default_rate
FROM latest GROUP BY ALL"""

APPLICATION_ANOMALIES_SQL = f"""WITH a AS (
  SELECT application_id, received_at, {norm('loan_type')} AS loan_type, {norm('loan_purpose')} AS loan_purpose,
         unnest({ANOMALY_MEASURES}) AS measure, unnest([{", ".join(ANOMALY_MEASURES)}]) AS value
  FROM (SELECT DISTINCT * FROM credit_applications)),
m AS (SELECT loan_type, loan_purpose, measure, median(value) AS peer_median FROM a WHERE isfinite(value) GROUP BY ALL),
d AS (SELECT a.*, peer_median, CASE WHEN isfinite(value) THEN abs(value - peer_median) END AS distance
      FROM a LEFT JOIN m ON a.loan_type IS NOT DISTINCT FROM m.loan_type
        AND a.loan_purpose IS NOT DISTINCT FROM m.loan_purpose AND a.measure = m.measure
      WHERE value IS NOT NULL),
s AS (SELECT *, median(distance) OVER (PARTITION BY loan_type, loan_purpose, measure) AS spread FROM d)
SELECT application_id, received_at, loan_type, loan_purpose, measure, value, peer_median,
       distance / nullif(spread, 0) AS deviation
FROM s WHERE NOT isfinite(value) OR distance / nullif(spread, 0) > 10"""
