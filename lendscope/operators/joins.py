"""Join operators with a checked broadcast and a shuffle fallback."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lendscope.session import checkpoint_root

# Largest side, in rows and in bytes of text, that may be broadcast to every task.
DEFAULT_BROADCAST_ROWS = 1_000_000
DEFAULT_BROADCAST_BYTES = 256_000_000


def fits_broadcast(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS, max_bytes: int = DEFAULT_BROADCAST_BYTES) -> bool:
    """True when ``df`` has at most ``max_rows`` rows, with at most ``max_bytes`` of text.

    Reads at most ``max_rows + 1`` rows, so the check stays cheap even when the
    side turns out to be large.
    """
    texts = [F.coalesce(F.octet_length(c), F.lit(0)) for c, t in df.dtypes if t == "string"]
    size = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("n"), F.sum(sum(texts, F.lit(0)).cast("long")).alias("bytes")).first()
    return size["n"] <= max_rows and (size["bytes"] or 0) <= max_bytes


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Hint a broadcast only behind a proven bound; otherwise leave the side to a
    shuffle join (adaptive execution still splits skewed partitions)."""
    return F.broadcast(df) if fits_broadcast(df, max_rows) else df


def join_applicant_left(base: DataFrame, *others: DataFrame, key: str = "applicant_id") -> DataFrame:
    """Left-join each frame on the applicant key; NULL keys match nothing.

    All sides are hash-partitioned on the same key, so a chain of joins shuffles
    each input once and reuses that partitioning for every later join.
    """
    out = base
    for other in others:
        out = out.join(other, on=key, how="left")
    return out


def join_region_left(df: DataFrame, indicators: DataFrame, on: Sequence[str] | str = "region",
                     max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach indicator rows on ``on``; a row repeats once per matching indicator row."""
    return df.join(broadcast_if_small(indicators, max_broadcast_rows), on=on, how="left")


def join_orphans_anti(fact: DataFrame, dim: DataFrame, key: str, dim_key: str | None = None) -> DataFrame:
    """Rows of ``fact`` whose key has no equal key in ``dim``; NULL keys are always orphans.

    NULL-key rows bypass the join: they can never match, and sending them
    through the shuffle would put every one of them in the same task.
    """
    dk = dim_key or key
    keys = dim.select(F.col(dk).alias("_orphan_key")).filter(F.col("_orphan_key").isNotNull()).distinct()
    known = fact.filter(F.col(key).isNotNull()).join(keys, F.col(key) == keys["_orphan_key"], "left_anti")
    return known.unionByName(fact.filter(F.col(key).isNull()))


def join_as_of(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str, columns: Sequence[str],
               max_broadcast_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """Attach to each row of ``left`` the latest row of ``right`` with the same key that isn't later than it.

    Every left row comes back once, with ``columns`` of ``right``, which are NULL if there is no such row or the key
    or time is missing. ``right`` holds one row per key and time at most.

    A small right side is sent to all tasks as one sorted list per key, so ``left`` stays where it is. Otherwise both
    sides are sorted together (see ``_merged_as_of``).
    """
    known = right.filter(F.col(key).isNotNull() & F.col(right_time).isNotNull())
    if not fits_broadcast(known, max_broadcast_rows):
        return _merged_as_of(left, known, key, left_time, right_time, columns)
    entry = F.struct(F.col(right_time).alias("_time"), *columns)
    listed = known.groupBy(F.col(key).alias("_key")).agg(F.sort_array(F.collect_list(entry), asc=False).alias("_entries"))
    joined = left.join(F.broadcast(listed), F.col(key) == F.col("_key"), "left")
    latest = F.get(F.filter("_entries", lambda e: e["_time"] <= F.col(left_time)), F.lit(0))
    return joined.withColumn("_latest", latest).select(*left.columns, *[F.col(f"_latest.{c}").alias(c) for c in columns])


def _merged_as_of(left: DataFrame, right: DataFrame, key: str, left_time: str, right_time: str,
                  columns: Sequence[str]) -> DataFrame:
    """As-of join of two large sides.

    Rows of both sides are dealt out in ranges of (key, time), right rows first at equal times, and each left row takes
    the last right row before it in its range. Ranges that begin in the middle of a key get the last right row of the
    ranges before, of which there is one each. Left rows of one key and time are told apart by a hash, so a hot key
    spreads over many ranges.
    """
    checkpoint_root(left.sparkSession)
    given, found = F.struct(*left.columns), F.struct(*columns)
    both = (left.select(F.col(key).alias("k"), F.col(left_time).alias("t"), F.lit(1).alias("side"), given.alias("given"))
            .withColumns({"found": F.lit(None).cast(right.select(found.alias("f")).schema["f"].dataType), "spread": F.xxhash64("given")})
            .unionByName(right.select(F.col(key).alias("k"), F.col(right_time).alias("t"), F.lit(0).alias("side"),
                                      F.lit(None).cast(left.select(given.alias("g")).schema["g"].dataType).alias("given"),
                                      found.alias("found"), F.lit(0).cast("long").alias("spread"))))
    order = ["k", "t", "side", "spread"]
    placed = both.repartitionByRange(*order).withColumn("part", F.spark_partition_id()).checkpoint()
    is_right = F.col("side") == 0
    last = (placed.filter(is_right).groupBy("part").agg(F.max_by(F.struct("k", "found"), F.struct("k", "t")).alias("last")))
    parts = placed.select("part").distinct().join(last, "part", "left")  # one row per range
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = parts.select("part", F.last("last", ignorenulls=True).over(earlier).alias("carried"))
    so_far = Window.partitionBy("part").orderBy(*order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    here = F.last(F.when(is_right, F.struct("k", "found")), ignorenulls=True).over(so_far)
    merged = placed.withColumn("here", here).filter(F.col("side") == 1).join(F.broadcast(carried), "part")
    latest = F.coalesce("here", "carried")
    matched = F.when((latest["k"] == F.col("k")) & F.col("t").isNotNull(), latest["found"])
    return merged.select("given.*", matched.alias("_latest")).select(*left.columns, *[F.col(f"_latest.{c}").alias(c) for c in columns])
