"""Medians and counts as single-pass distributed aggregates."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lendscope.operators.joins import broadcast_if_small
from lendscope.session import checkpoint_root

# KLL sketch size: a quantile's normalised rank error is about 5e-5 (99% confidence),
# inside the n/10000 rank tolerance the cleaning rules allow for an imputed median.
DEFAULT_SKETCH_K = 65535
# Sketches are merged in a two-level tree: one per map task, then this many groups.
DEFAULT_MERGE_FANOUT = 1024

_INTEGRAL = {"tinyint", "smallint", "int", "bigint"}


def _kll_functions(dtype: str):
    if dtype in _INTEGRAL:
        return F.kll_sketch_agg_bigint, F.kll_merge_agg_bigint, F.kll_sketch_get_quantile_bigint, "bigint"
    return F.kll_sketch_agg_double, F.kll_merge_agg_double, F.kll_sketch_get_quantile_double, "double"


def quantile_sketches(df: DataFrame, cols: Sequence[str], k: int = DEFAULT_SKETCH_K,
                      fanout: int = DEFAULT_MERGE_FANOUT, by: Sequence[str] = ()) -> DataFrame:
    """Merged KLL quantile sketches, one column per input column, one row per ``by`` group.

    Each map task builds one sketch per column and group (the task salt is
    constant within a task, so partial aggregation emits one buffer per task);
    the sketches are merged within ``fanout`` salt groups and then once more.  No
    reducer receives a sketch from every task, even for a group holding a large
    share of the rows.  NULLs (and NaN) are ignored; ``<column>__n`` counts the values in
    the sketch, ``<column>__all`` counts NaN too.
    """
    dtypes = dict(df.dtypes)
    salt = (F.spark_partition_id() % fanout).alias("_sketch_group")
    level1 = df.groupBy(*by, salt).agg(
        *[_kll_functions(dtypes[c])[0](F.col(c).cast(_kll_functions(dtypes[c])[3]), k).alias(c) for c in cols],
        *[F.count_if(F.col(c).isNotNull() & ~F.isnan(F.col(c).cast("double"))).alias(f"{c}__n") for c in cols],
        *[F.count(c).alias(f"{c}__all") for c in cols])
    merge = [_kll_functions(dtypes[c])[1](c, k).alias(c) for c in cols]
    merge += [F.sum(f"{c}__{n}").alias(f"{c}__{n}") for c in cols for n in ("n", "all")]
    return level1.groupBy(*by).agg(*merge) if by else level1.agg(*merge)


def sketch_quantile(sketch: str, dtype: str, q: float) -> Column:
    """A stored value at normalised rank ``q`` of a merged sketch column built from a ``dtype``
    column; NULL when the sketch holds no values."""
    return F.when(F.col(f"{sketch}__n") > 0, _kll_functions(dtype)[2](sketch, F.lit(q)))


def agg_median(df: DataFrame, cols: Sequence[str], k: int = DEFAULT_SKETCH_K, prefix: str = "median_") -> DataFrame:
    """One row holding an approximate lower median of each column, NULLs ignored.

    The median is a stored value whose rank is within about 5e-5 * n of
    ceil(n/2) (exact while the column fits the sketch).  Each result keeps its
    column's type.
    """
    dtypes = dict(df.dtypes)
    sketches = quantile_sketches(df, cols, k)
    return sketches.select(*[sketch_quantile(c, dtypes[c], 0.5).cast(dtypes[c]).alias(f"{prefix}{c}")
                             for c in cols])


def impute_median(df: DataFrame, cols: Sequence[str], k: int = DEFAULT_SKETCH_K, mark: bool = False,
                  values: DataFrame | None = None) -> DataFrame:
    """Fill NULLs in ``cols`` with the column's table-wide median.

    ``values`` may give the same rows' columns from a source that is cheaper to read a second time.

    The one-row median table is joined back by broadcast (its size is one row by
    construction), so the large side is never shuffled for it.  ``mark`` adds
    ``<column>_imputed``: whether the median stands in for a missing value.
    """
    if not cols:
        return df
    medians = agg_median(df if values is None else values, cols, k, prefix="_median_")
    filled = df.crossJoin(F.broadcast(medians))
    if mark:
        filled = filled.withColumns({f"{c}_imputed": F.col(c).isNull() & F.col(f"_median_{c}").isNotNull() for c in cols})
    return (filled.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols})
                  .drop(*[f"_median_{c}" for c in cols]))


def _join_null_safe(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` where NULL matches NULL; the left side's key columns are kept."""
    renamed = right.withColumnsRenamed({k: f"_right_{k}" for k in keys})
    cond = [F.col(k).eqNullSafe(F.col(f"_right_{k}")) for k in keys]
    return left.join(renamed, cond, how).drop(*[f"_right_{k}" for k in keys])


def impute_median_by(df: DataFrame, cols: Sequence[str], by: Sequence[str] = (), k: int = DEFAULT_SKETCH_K,
                     max_broadcast_rows: int = 1_000_000) -> DataFrame:
    """Fill NULLs with the median of the row's group (or of the whole table when ``by`` is empty).

    This replaces a median over a window partitioned by ``by``: a window sends
    each group (the whole table when unpartitioned) through one task, while
    tree-merged sketches keep every group's work spread out.  The per-group
    medians are broadcast back when their row count is proven small, else
    joined by shuffle.  NULL group keys form their own group.
    """
    if not by:
        return impute_median(df, cols, k)
    dtypes = dict(df.dtypes)
    sketches = quantile_sketches(df, cols, k, by=by)
    medians = sketches.select(*by, *[sketch_quantile(c, dtypes[c], 0.5).cast(dtypes[c]).alias(f"_median_{c}")
                                     for c in cols])
    joined = _join_null_safe(df, broadcast_if_small(medians, max_broadcast_rows), by, "left")
    return (joined.withColumns({c: F.coalesce(F.col(c), F.col(f"_median_{c}")) for c in cols})
                  .drop(*[f"_median_{c}" for c in cols]).select(*df.columns))


def exact_lower_median(df: DataFrame, value: str, by: Sequence[str] = (), k: int = DEFAULT_SKETCH_K,
                       margin: float = 2e-4, grid: int = 1000) -> DataFrame:
    """Exact medians and non-NULL count per group, reading ``df`` twice.

    The first pass merges one quantile sketch per group, read at ``grid`` + 1 ranks.  It
    brackets the middle ranks between two values (``margin``, four times the sketch's error,
    either side).  The second pass counts the values below the bracket and each distinct value
    inside it; both results are checkpointed.  The counted values are then summed in up to
    ``grid`` ordered parts, so no task ranks more than a small part of one group.

    NaN ranks above every number.  Returns ``by`` + (non_null_count, median, upper_median):
    the values at ascending ranks ceil(n/2) and floor(n/2) + 1, NULL for n = 0.
    """
    keys = list(by)

    def join(left: DataFrame, right: DataFrame, on: Sequence[str], how: str = "inner") -> DataFrame:
        return _join_null_safe(left, right, on, how) if on else left.join(right, how=how)

    checkpoint_root(df.sparkSession)
    vals = df.select(*keys, F.col(value).cast("double").alias("v")).filter(F.col("v").isNotNull())
    ranks = F.expr(f"array({', '.join(f'{i / grid}D' for i in range(grid + 1))})")
    numbers, n = F.col("v__n"), F.col("v__all")
    first, last = F.ceil(n / 2), F.floor(n / 2) + 1

    def at(rank: Column) -> Column:
        return F.element_at("qs", F.least(F.greatest(rank, F.lit(0)), F.lit(grid)).cast("int") + 1)

    highest = F.ceil((last / numbers + margin) * grid)
    bracket = (quantile_sketches(vals, ["v"], k, by=keys)
               .withColumn("qs", F.when(numbers > 0, F.kll_sketch_get_quantile_double("v", ranks)))
               .select(*keys, F.coalesce(n, F.lit(0)).alias("n"), numbers.alias("numbers"),
                       first.alias("first"), last.alias("last"),
                       F.when(numbers > 0, at(F.floor((first / numbers - margin) * grid))).alias("lo"),
                       F.when(numbers > 0, at(highest)).alias("hi"),
                       F.when(numbers > 0, highest >= grid).alias("open"))
               .checkpoint())

    marked = join(vals.filter(~F.isnan("v")), broadcast_if_small(bracket), keys)
    width = (F.col("hi") - F.col("lo")) / grid
    part = F.least(F.coalesce(F.floor(F.try_divide(F.col("v") - F.col("lo"), width)), F.lit(0)), F.lit(grid))
    below = F.col("v") < F.col("lo")
    counted = (marked.filter(F.col("open") | (F.col("v") <= F.col("hi")))
               .groupBy(*keys, F.when(below, F.lit(-1)).otherwise(part).alias("part"),
                        F.when(~below, F.col("v")).alias("v"))
               .agg(F.count(F.lit(1)).alias("cnt")).checkpoint())

    before = F.coalesce(F.sum("size").over(Window.partitionBy(*keys).orderBy("part").rowsBetween(
        Window.unboundedPreceding, -1)), F.lit(0))
    parts = counted.groupBy(*keys, "part").agg(F.sum("cnt").alias("size")).withColumn("before", before)
    middle = (join(parts, bracket.select(*keys, "first", "last"), keys)
              .filter((F.col("part") >= 0) & (F.col("before") < F.col("last"))
                      & (F.col("before") + F.col("size") >= F.col("first"))))
    upto = F.col("before") + F.sum("cnt").over(Window.partitionBy(*keys, "part").orderBy("v").rowsBetween(
        Window.unboundedPreceding, Window.currentRow))
    found = (join(counted, middle, [*keys, "part"]).withColumn("upto", upto).groupBy(*keys)
             .agg(F.min(F.when(F.col("upto") >= F.col("first"), F.col("v"))).alias("lower"),
                  F.min(F.when(F.col("upto") >= F.col("last"), F.col("v"))).alias("upper")))
    nan = F.lit(float("nan"))
    return join(bracket, found, keys, "left").select(
        *keys, F.col("n").alias("non_null_count"),
        F.when(F.col("first") > F.col("numbers"), F.when(F.col("n") > 0, nan)).otherwise(F.col("lower")).alias("median"),
        F.when(F.col("last") > F.col("numbers"), F.when(F.col("n") > 0, nan)).otherwise(F.col("upper"))
         .alias("upper_median"))


def median_of_counts(counts: DataFrame, by: str, value: str = "value", count: str = "n") -> DataFrame:
    """Exact lower median per group of values that are given with how often they occur.

    Values are summed in ordered parts that are narrow for small values and wide for large ones, at most some
    150,000 in all, so only the part that holds the middle is put in order. NaN ranks above every number.
    """
    v = F.col(value)
    size = F.least(F.floor(F.ln(1 + F.abs(v)) * 100), F.lit(100_000))
    part = F.when(F.isnan(v), F.lit(200_000)).when(F.abs(v) == float("inf"), F.signum(v) * 150_000).otherwise(F.signum(v) * size)
    placed = counts.select(by, v.alias("v"), F.col(count).alias("n"), part.cast("int").alias("part"))
    so_far = Window.partitionBy(by).orderBy("part").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = placed.groupBy(by, "part").agg(F.sum("n").alias("size")).withColumns(
        {"upto": F.sum("size").over(so_far), "middle": F.ceil(F.sum("size").over(Window.partitionBy(by)) / 2)})
    middle = parts.filter((F.col("upto") >= F.col("middle")) & (F.col("upto") - F.col("size") < F.col("middle"))).select(
        by, "part", (F.col("middle") - F.col("upto") + F.col("size")).alias("rank"))
    reached = F.sum("n").over(Window.partitionBy(by).orderBy("v").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (placed.join(F.broadcast(middle), [by, "part"]).withColumn("reached", reached)
            .filter(F.col("reached") >= F.col("rank")).groupBy(by).agg(F.min("v").alias("median")))


def agg_counts(df: DataFrame, key: Sequence[str] | str, predicates: dict[str, Column] | None = None) -> DataFrame:
    """Total rows, distinct keys (a NULL key counts as one value) and named filtered counts."""
    keys = [key] if isinstance(key, str) else list(key)
    exprs = [F.count(F.lit(1)).alias("total_rows"),
             F.count_distinct(F.struct(*keys)).alias("distinct_keys")]
    for name, pred in (predicates or {}).items():
        exprs.append(F.count_if(pred).alias(name))
    return df.agg(*exprs)


def rank_descending(df: DataFrame, value: str, out: str = "rank", partitions: int = 64,
                    domain: tuple[float, float] | None = None, buckets: int = 1024) -> DataFrame:
    """Add ``out`` = 1 + the number of rows with a strictly greater ``value`` (ties share a rank).

    A global ``rank()`` window runs in one task.  Here the distinct values are
    counted and split into ordered parts, ranked within each part, and shifted
    by the row count of all higher parts (a table with one row per part,
    broadcast back).  With a known ``domain`` the parts are equal-width value
    buckets; otherwise they come from a descending range partitioning (which
    samples its input once).  NULL ranks after every number, NaN before.
    """
    counts = df.groupBy(value).agg(F.count(F.lit(1)).alias("_rank_n"))
    v = F.col(value)
    if domain is not None:
        lo, hi = domain
        width = (hi - lo) / buckets
        bucket = F.least(F.greatest(F.floor((v - F.lit(lo)) / F.lit(width)), F.lit(0)), F.lit(buckets - 1))
        part = (F.when(v.isNull(), F.lit(-1)).when(F.isnan(v), F.lit(buckets))
                .otherwise(bucket).cast("int"))
        ranged = counts.withColumn("_rank_part", part)
        part_order = F.col("_rank_part").desc()
    else:
        ranged = (counts.repartitionByRange(partitions, v.desc_nulls_last())
                  .withColumn("_rank_part", F.spark_partition_id()))
        part_order = F.col("_rank_part").asc()
    within = Window.partitionBy("_rank_part").orderBy(v.desc_nulls_last()).rowsBetween(
        Window.unboundedPreceding, -1)
    local = ranged.withColumn("_rank_before", F.coalesce(F.sum("_rank_n").over(within), F.lit(0)))
    per_part = ranged.groupBy("_rank_part").agg(F.sum("_rank_n").alias("_rank_part_n"))
    offsets = per_part.withColumn("_rank_offset", F.coalesce(F.sum("_rank_part_n").over(
        Window.orderBy(part_order).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)))
    ranks = (local.join(F.broadcast(offsets.select("_rank_part", "_rank_offset")), "_rank_part")
             .select(F.col(value).alias("_rank_value"),
                     (F.lit(1) + F.col("_rank_offset") + F.col("_rank_before")).cast("int").alias(out)))
    joined = df.join(ranks, df[value].eqNullSafe(ranks["_rank_value"]))
    return joined.drop("_rank_value")
