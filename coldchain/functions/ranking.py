"""Rank with ties (SQL ``RANK``) without sorting a whole group in one task.

``Window.orderBy(x)`` with no partition sends every row to one task, and a
window per month sends a whole month to one task. :func:`rank` gives the
same numbers in a distributed way:

1. count rows per distinct value (a hash aggregate with map-side combine,
   so a value shared by many rows becomes one row);
2. cut the line of numbers into slices, each a thousandth of a power of
   two, and number the values within each slice with a running count;
3. add the rows of all earlier slices, of which there are few thousand;
4. join the ranks back to the rows on the value (NULL matches NULL).

Ascending order with NULLs first and NaN last; tied values share a rank and leave gaps.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_PER_POWER = 1024


def value_slice(x: Column) -> Column:
    """A whole number that never falls as ``x`` grows; values within 0.1% of each other share few of them."""
    size = F.abs(x)
    power = F.floor(F.log2(size))
    steps = (power + 1100) * _PER_POWER + F.floor((size / F.pow(F.lit(2.0), power) - 1) * _PER_POWER)
    return (F.when(x.isNull(), F.lit(-10**9)).when(F.isnan(x), F.lit(10**9))
            .when(size == float("inf"), F.signum(x).cast("long") * 10**8)
            .when(x == 0, F.lit(0)).otherwise(F.signum(x).cast("long") * steps))


def rank(df: DataFrame, value: str, out: str, within: Sequence[str] = ()) -> DataFrame:
    """Add ``out``: the rank of ``value`` (a double; ascending, NULLs first) among rows with equal ``within``."""
    keys = list(within)
    counts = (df.groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_rk_n"))
              .withColumn("_rk_slice", value_slice(F.col(value))))
    in_slice = Window.partitionBy(*keys, "_rk_slice").orderBy(F.col(value).asc_nulls_first()).rowsBetween(
        Window.unboundedPreceding, -1)
    numbered = counts.withColumn("_rk_before", F.coalesce(F.sum("_rk_n").over(in_slice), F.lit(0)))
    sizes = numbered.groupBy(*keys, "_rk_slice").agg(F.sum("_rk_n").alias("_rk_size"))
    earlier = Window.partitionBy(*keys).orderBy("_rk_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*[F.col(k).alias(f"_rk_o_{k}") for k in keys], F.col("_rk_slice").alias("_rk_o"),
                           F.coalesce(F.sum("_rk_size").over(earlier), F.lit(0)).alias("_rk_offset"))
    same = F.col("_rk_slice") == F.col("_rk_o")
    for k in keys:
        same = same & F.col(k).eqNullSafe(F.col(f"_rk_o_{k}"))
    ranks = (numbered.join(offsets, same, "inner")
             .select(*[F.col(k).alias(f"_rk_k_{k}") for k in keys], F.col(value).alias("_rk_v"),
                     (F.col("_rk_offset") + F.col("_rk_before") + 1).cast("long").alias(out)))
    cond = df[value].eqNullSafe(ranks["_rk_v"])
    for k in keys:
        cond = cond & df[k].eqNullSafe(ranks[f"_rk_k_{k}"])
    return df.join(ranks, cond, "inner").drop("_rk_v", *[f"_rk_k_{k}" for k in keys])
