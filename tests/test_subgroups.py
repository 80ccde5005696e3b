"""Unusual groups against a full enumeration."""

import random
from itertools import combinations

from pyspark.sql import functions as F

from lendscope.operators.subgroups import OPEN, RARE, frequent_groups, unexpected_groups


def enumerated(rows, least_rows, least_surprise):
    """Every combination of attributes, counted row by row."""
    def counted(group):
        hits = [r for r in rows if all(v == "*" or r[i] == v[0] for i, v in enumerate(group))]
        return len(hits), sum(r[3] for r in hits)

    out = {}
    for n in (1, 2, 3):
        for places in combinations(range(3), n):
            for values in {tuple(r[i] for i in places) for r in rows}:
                group = ["*"] * 3
                for i, v in zip(places, values):
                    group[i] = (v,)
                size, events = counted(group)
                if size >= least_rows:
                    departures = []
                    for i in places:
                        whole, all_events = counted([*group[:i], "*", *group[i + 1:]])
                        q = all_events / whole
                        departures.append(abs(events - size * q) / (size * q * (1 - q)) ** 0.5 if 0 < q < 1 else 0.0)
                    if min(departures) >= least_surprise:
                        out[tuple("*" if v == "*" else v[0] for v in group)] = (size, events, round(min(departures), 9))
    return out


def test_equals_a_full_enumeration(spark):
    rng = random.Random(1)
    rows = []
    for i in range(3000):
        a, b, c = rng.choice(["x", "y", None]), rng.choice(["p", "q"]), rng.choice(["m", "n", "=", "", f"odd{i}"])
        rows.append((a, b, c, int(rng.random() < (0.5 if (a, b) == (None, "q") else 0.8 if c == "" and b == "p" else 0.1))))
    table = spark.createDataFrame(rows, "a string, b string, c string, bad int")
    got = {tuple(r)[:3]: (r["row_count"], r["event_count"], round(r["surprise"], 9))
           for r in unexpected_groups(table, ["a", "b", "c"], F.col("bad") == 1, 50, 3.0).collect()}
    assert got == enumerated(rows, 50, 3.0) and (None, "q", "*") in got and ("*", "p", "") in got
    assert unexpected_groups(table.limit(0), ["a", "b", "c"], F.col("bad") == 1).count() == 0


def test_frequent_groups_equal_a_cube_without_holding_it(spark, tmp_path):
    rng = random.Random(2)
    values = ["", RARE, *[f"={i}" for i in range(8)]]  # a missing value, odd ones as one, and known ones
    names = ["a", "b", "c", "x", "y"]
    rows = [(*[rng.choice(values) for _ in names], rng.randrange(1, 3), rng.randrange(2)) for _ in range(4000)]
    counted = spark.createDataFrame(rows + rows[:50], [*names, "n", "d"])
    cube = counted.cube(*names).agg(F.sum("n").alias("n"), F.sum("d").alias("d")).cache()
    expected = {tuple(OPEN if v is None else v for v in r[:5]) + r[5:] for r in cube.where("n >= 100").collect()}
    found = frequent_groups(counted, names, 100, str(tmp_path)).collect()
    assert len(found) == len({*found}) and {tuple(r) for r in found} == {r for r in expected if RARE not in r}
    # No two attributes together make a group of this size, so few combinations are left for the last attribute.
    assert spark.read.parquet(f"{tmp_path}/opened_2").count() < cube.count() / 3


def test_a_single_attribute(spark):
    rows = spark.createDataFrame([("x", i < 60) for i in range(100)] + [(None, i < 5) for i in range(100)], "a string, bad boolean")
    assert {r["a"]: (r["row_count"], r["event_count"]) for r in unexpected_groups(rows, ["a"], F.col("bad"), 100, 3.0).collect()} == {
        "x": (100, 60), None: (100, 5)}
