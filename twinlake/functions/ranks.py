"""Running totals and exact rank selection without gathering a group in one task.

A window partitioned only by column name would put every distinct value of a column
into a single task. Instead the (already aggregated) value counts are range
partitioned on (group, order key) into balanced slices; each slice computes local
running sums, and a small table of per-slice totals supplies the offsets. The number
of slices is independent of the data, so the offsets table stays small
(groups x slices rows).
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from twinlake.functions.runtime import shuffle_partitions, stored


def _null_safe_on(left: DataFrame, right: DataFrame, cols: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def join_on(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` with NULL equal to NULL, keeping one copy of each key."""
    r = right.select(*[F.col(k).alias("_r_" + k) for k in keys],
                     *[c for c in right.columns if c not in keys])
    cond = reduce(lambda a, b: a & b, [left[k].eqNullSafe(r["_r_" + k]) for k in keys])
    return left.join(r, cond, how).drop(*["_r_" + k for k in keys])


def running_totals(df: DataFrame, by: list[str], order: list[Column], sums: list[str],
                   slices: int | None = None) -> DataFrame:
    """Add ``cum_<c>`` (inclusive running sum of ``c`` within ``by`` in ``order``) and
    ``total_<c>`` (the group's total) for every ``c`` in ``sums``.

    Rows tied in ``order`` are summed in an arbitrary but consistent order, so callers
    pass rows that are unique in (by, order) or do not care about the order of ties.
    """
    n = slices or shuffle_partitions(df.sparkSession)
    keep = df.columns
    ranged = (df.repartitionByRange(n, *[F.col(b) for b in by], *order)
              .withColumn("_slice", F.spark_partition_id()))
    w_local = (Window.partitionBy(*by, "_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = stored(ranged.select(
        "*", *[F.sum(c).over(w_local).alias("_run_" + c) for c in sums]))
    per_slice = local.groupBy(*by, "_slice").agg(*[F.sum(c).alias("_tot_" + c) for c in sums])
    w_before = (Window.partitionBy(*by).orderBy("_slice")
                .rowsBetween(Window.unboundedPreceding, -1))
    w_all = Window.partitionBy(*by)
    offsets = per_slice.select(
        *by, "_slice",
        *[F.coalesce(F.sum("_tot_" + c).over(w_before), F.lit(0)).alias("_off_" + c) for c in sums],
        *[F.sum("_tot_" + c).over(w_all).alias("total_" + c) for c in sums])
    o = offsets.alias("o")
    joined = local.alias("l").join(
        o, _null_safe_on(local.alias("l"), o, [*by, "_slice"]) if by else
        F.col("l._slice") == F.col("o._slice"))
    return joined.select(
        *[F.col("l." + c) for c in keep],
        *[(F.col("l._run_" + c) + F.col("o._off_" + c)).alias("cum_" + c) for c in sums],
        *[F.col("o.total_" + c) for c in sums])


def at_ranks(cum: DataFrame, by: list[str], value: str, count: str,
             ranks: dict[str, Column]) -> DataFrame:
    """Pick, per group, the value whose cumulative interval (cum - count, cum]
    contains each rank. ``cum`` comes from :func:`running_totals`; each rank is an
    expression over ``total_<count>`` (1-based). Returns one row per group."""
    lo = F.col("cum_" + count) - F.col(count)
    hi = F.col("cum_" + count)
    picks = [F.max(F.when((lo < r) & (r <= hi), F.col(value))).alias(name)
             for name, r in ranks.items()]
    return cum.groupBy(*by).agg(*picks)


def int_div(a: Column, b: int | Column) -> Column:
    """floor(a / b) for non-negative bigint ``a`` and positive ``b``, exactly."""
    b = b if isinstance(b, Column) else F.lit(b)
    return ((a - a % b) / b).cast("long")


def ceil_share(total: Column, num: int, den: int) -> Column:
    """ceil(num / den * total) in exact integer arithmetic."""
    return int_div(total * F.lit(num) + F.lit(den - 1), den)
