"""Find groups of rows that behave unlike every wider group they belong to."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lendscope.session import scratch_dir

OPEN, RARE = "*", "?"  # known values are written '=value', a missing one ''


def unexpected_groups(rows: DataFrame, attributes: Sequence[str], event: Column, least_rows: int = 100,
                      least_surprise: float = 4.0) -> DataFrame:
    """Groups, by any combination of attributes, whose event rate no wider group explains.

    A group's wider groups leave one of its attributes open. Its surprise is the least number of standard deviations by
    which its events depart from a wider group's rate. Returns the attributes ('*' where open, NULL being a value),
    ``row_count``, ``event_count`` and ``surprise`` of groups with ``least_rows`` rows or more.

    A value that fewer rows have cannot be part of such a group. All of these count as one value, which keeps the
    number of combinations small however many odd values there are. Rows are counted per combination first;
    all further steps work on the counts.
    """
    spark = rows.sparkSession
    names = [f"_{i}" for i in range(len(attributes))]
    text = [F.coalesce(F.concat(F.lit("="), F.col(a).cast("string")), F.lit("")).alias(n) for a, n in zip(attributes, names)]
    path = scratch_dir(spark, "group_counts")
    rows.select(*text, F.coalesce(event, F.lit(False)).cast("long").alias("d")).groupBy(*names).agg(
        F.count(F.lit(1)).alias("n"), F.sum("d").alias("d")).write.parquet(f"{path}/values")
    counted = spark.read.parquet(f"{path}/values")
    for name in names:
        frequent = counted.groupBy(name).agg(F.sum("n").alias("_n")).filter(F.col("_n") >= least_rows).select(name, F.lit(True).alias("_often"))
        counted = counted.join(frequent, name, "left").withColumn(name, F.when(F.col("_often"), F.col(name)).otherwise(RARE)).drop("_often")
    counted = counted.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("d").alias("d"))

    groups = frequent_groups(counted, names, least_rows, path)
    groups.select(F.array(*names).alias("key"), "n", "d").write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    opened = [F.when(F.col("key")[i] != OPEN, F.concat(F.slice("key", 1, i), F.array(F.lit(OPEN)), F.slice("key", i + 2, len(names))))
              for i in range(len(names))]
    wider = groups.select(F.col("key").alias("wider"), (F.col("d") / F.col("n")).alias("q"))
    departure = F.when((F.col("q") > 0) & (F.col("q") < 1), F.abs(F.col("d") - F.col("n") * F.col("q"))
                       / F.sqrt(F.col("n") * F.col("q") * (1 - F.col("q")))).otherwise(0.0)
    judged = (groups.select("*", F.explode(F.array_compact(F.array(*opened))).alias("wider")).join(wider, "wider")
              .groupBy("key", "n", "d").agg(F.min(departure).alias("surprise")).filter(F.col("surprise") >= least_surprise))
    value = lambda k: F.when(k == OPEN, OPEN).when(k != "", F.substring(k, 2, 2**31 - 1))
    return judged.select(*[value(F.col("key")[i]).alias(a) for i, a in enumerate(attributes)],
                         F.col("n").alias("row_count"), F.col("d").alias("event_count"), "surprise")


def frequent_groups(counted: DataFrame, names: Sequence[str], least_rows: int, path: str) -> DataFrame:
    """Counts of all groups with ``least_rows`` rows or more, from the counts per combination of values.

    Attributes are opened two at a time, and combinations that become equal are added up before the next two. A
    combination is left behind once the attributes done so far already make too small a group, as closing more of them
    only makes it smaller. A cube would instead hold every combination in 2^attributes groups, most of them too small.
    """
    for i in range(0, len(names), 2):
        now, later = names[i:i + 2], names[i + 2:]
        if others := [*names[:i], *later]:
            counted = counted.repartition(*others)  # what becomes equal is together before rows are multiplied
        for name in now:
            counted = counted.withColumn(name, F.explode(F.array(name, F.lit(OPEN)))).filter(F.col(name) != RARE)
        counted = counted.groupBy(*names).agg(F.sum("n").alias("n"), F.sum("d").alias("d"))
        if later:
            counted.write.parquet(f"{path}/opened_{i}")
            counted, done = counted.sparkSession.read.parquet(f"{path}/opened_{i}"), names[:i + 2]
            frequent = counted.groupBy(*done).agg(F.sum("n").alias("_n")).filter(F.col("_n") >= least_rows)
            counted = counted.join(frequent, done, "left_semi")
    return counted.filter(F.col("n") >= least_rows)


def sql_for_groups(source: str, attributes: Sequence[str], event: str, least_rows: int, least_surprise: float) -> str:
    """Reference SQL for the same groups, by full enumeration."""
    closed = [f"1 - grouping({a})" for a in attributes]
    same = reduce(lambda a, b: f"{a} AND {b}", [f"(w.c{i} = 0 OR g.v{i} IS NOT DISTINCT FROM w.v{i}) AND w.c{i} <= g.c{i}" for i in range(len(attributes))])
    columns = ", ".join(f"{c} AS c{i}, {a} AS v{i}" for i, (a, c) in enumerate(zip(attributes, closed)))
    return f"""groups AS MATERIALIZED (SELECT {columns}, {" + ".join(closed)} AS width, count(*) AS n, count(*) FILTER (WHERE {event}) AS d
  FROM {source} GROUP BY CUBE ({", ".join(attributes)}) HAVING count(*) >= {least_rows}),
departures AS (SELECT g.*, CASE WHEN w.d IN (0, w.n) THEN 0 ELSE abs(g.d - g.n * w.d / w.n) / sqrt(g.n * w.d / w.n * (1 - w.d / w.n)) END AS departure
  FROM groups g JOIN groups w ON g.width = w.width + 1 AND {same})
SELECT {", ".join(f"CASE WHEN c{i} = 0 THEN '*' ELSE v{i} END AS {a}" for i, a in enumerate(attributes))},
       n AS row_count, d AS event_count, min(departure) AS surprise
FROM departures GROUP BY ALL HAVING min(departure) >= {least_surprise}"""
