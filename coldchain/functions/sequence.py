"""Ordered per-site computations that stay parallel when one site is huge.

A plain ``Window.partitionBy(site).orderBy(time)`` sends every row of a site
to one task. The default id of unprovisioned gateways can carry a third of
all readings, so that task would hold a third of the table. The helpers here
split each site's sequence into time buckets, work inside each bucket in
parallel, and carry what the earlier buckets contribute through a small
per-bucket table. A bucket is a clock hour of a site; hours with very many
rows are cut further into equal spans of time.

* :func:`running_sum` — exact running sum in a total order.
* :func:`position` — 1-based position of each row in its site's order.
* :func:`steps` — each row with the row before it.
* :func:`trailing_mean` — mean over a row and the ``preceding`` rows before it
  in that order, whatever the time gaps. Its buckets are days; only the first
  rows of a bucket need others, the last rows of the buckets before.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_BUCKET = "_seq_bucket"
_SLICE = "_seq_slice"
_POS = "_seq_pos"

#: Rows of a site's day beyond which :func:`trailing_mean` cuts it; bounds the rows a task sorts.
DEFAULT_BLOCK_ROWS = 1 << 16


#: Rows of a site's hour beyond which it is cut; bounds the rows a task sorts.
DEFAULT_BUCKET_ROWS = 1 << 20
#: Hours that are cut at most, the busiest: any other then holds less than this share of all rows.
_CUT_HOURS = 100_000
_SECONDS = {"hour": 3600, "day": 86400}


def _bucketed(df: DataFrame, key: str, ts: str, bucket_rows: int, unit: str = "hour") -> DataFrame:
    """Add the hour (or day) of each row and its slice of it (0 unless the site's hour has very many rows).

    The hours to cut are found by counting; they are at most 100,000, so they can be broadcast.
    """
    hours = df.groupBy(key, F.date_trunc(unit, ts).alias(_BUCKET)).agg(F.count(F.lit(1)).alias("_seq_n"))
    busy = (hours.filter(F.col("_seq_n") > bucket_rows).orderBy(F.desc("_seq_n"), key, _BUCKET).limit(_CUT_HOURS)
            .select(key, _BUCKET, F.ceil(F.col("_seq_n") / bucket_rows).alias("_seq_cuts")))
    into_hour = (F.unix_micros(ts) - F.unix_micros(_BUCKET)) / F.lit(_SECONDS[unit] * 1_000_000)
    return (df.withColumn(_BUCKET, F.date_trunc(unit, ts))
            .join(F.broadcast(busy), [key, _BUCKET], "left")
            .withColumn(_SLICE, F.coalesce(F.floor(into_hour * F.col("_seq_cuts")), F.lit(0)))
            .drop("_seq_cuts"))


def _order_cols(order: Sequence[str]) -> list[Column]:
    return [F.col(c).asc_nulls_first() for c in order]


def running_sum(df: DataFrame, key: str, order: Sequence[str], value: str,
                out: str, time_col: str | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the sum of ``value`` over the key's rows up to this row.

    ``order`` must start with the time column (``time_col``, default the
    first of ``order``), which defines the buckets. NULL values add
    nothing; ``out`` is NULL until the key's first non-NULL value.
    """
    ts = time_col or order[0]
    b = _bucketed(df, key, ts, bucket_rows)
    in_bucket = Window.partitionBy(key, _BUCKET, _SLICE).orderBy(*_order_cols(order)).rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    local = b.withColumn("_seq_local", F.sum(value).over(in_bucket))
    # Totals from the bucketed rows reuse their shuffle, so the input is scanned once.
    totals = local.groupBy(key, _BUCKET, _SLICE).agg(F.sum(value).alias("_seq_total"))
    earlier = Window.partitionBy(key).orderBy(_BUCKET, _SLICE).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(key, _BUCKET, _SLICE, F.sum("_seq_total").over(earlier).alias("_seq_before"))
    joined = local.join(offsets, [key, _BUCKET, _SLICE], "left")
    both_null = F.col("_seq_before").isNull() & F.col("_seq_local").isNull()
    total = F.when(both_null, F.lit(None)).otherwise(
        F.coalesce(F.col("_seq_before"), F.lit(0.0)) + F.coalesce(F.col("_seq_local"), F.lit(0.0)))
    return joined.withColumn(out, total).drop(_BUCKET, _SLICE, "_seq_local", "_seq_before")


def position(df: DataFrame, key: str, order: Sequence[str], out: str = _POS,
             time_col: str | None = None, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Add ``out``: the 1-based position of each row within its key's order.

    Rows that tie on every ``order`` column get distinct positions in an
    arbitrary order among themselves.
    """
    ts = time_col or order[0]
    b = _bucketed(df, key, ts, bucket_rows)
    in_bucket = Window.partitionBy(key, _BUCKET, _SLICE).orderBy(*_order_cols(order))
    local = b.withColumn("_seq_rank", F.row_number().over(in_bucket))
    # Sizes from the bucketed rows reuse their shuffle, so the input is scanned once.
    sizes = local.groupBy(key, _BUCKET, _SLICE).agg(F.max("_seq_rank").alias("_seq_n"))
    earlier = Window.partitionBy(key).orderBy(_BUCKET, _SLICE).rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select(key, _BUCKET, _SLICE, F.coalesce(F.sum("_seq_n").over(earlier), F.lit(0)).alias("_seq_start"))
    joined = local.join(starts, [key, _BUCKET, _SLICE], "inner")
    return joined.withColumn(out, F.col("_seq_start") + F.col("_seq_rank")).drop(
        _BUCKET, _SLICE, "_seq_rank", "_seq_start")


def trailing_mean(df: DataFrame, key: str, order: Sequence[str], value: str, out: str,
                  preceding: int, block_rows: int = DEFAULT_BLOCK_ROWS,
                  time_col: str | None = None, where: Column | None = None) -> DataFrame:
    """Add ``out``: mean of ``value`` over this row and ``preceding`` rows before it.

    The frame counts rows in the key's order, not time. NULL values are
    skipped and an all-NULL frame gives NULL. Rows without a key or time are left out.
    ``where`` may use ``out``: only rows that meet it are returned, and few others are shuffled twice.
    """
    if block_rows <= preceding:
        raise ValueError("block_rows must exceed preceding")
    ts = time_col or order[0]
    b = _bucketed(df.filter(F.col(key).isNotNull() & F.col(ts).isNotNull()), key, ts, block_rows, "day")
    in_bucket = Window.partitionBy(key, _BUCKET, _SLICE).orderBy(*_order_cols(order))
    local = (b.withColumn(out, F.avg(value).over(in_bucket.rowsBetween(-preceding, Window.currentRow)))
             .withColumn(_POS, F.row_number().over(in_bucket)).withColumn("_seq_first", F.col(_POS) <= preceding)
             .withColumn("_seq_last", F.lead(F.lit(True), preceding).over(in_bucket).isNull()))
    # The frames of a bucket's first rows begin in earlier buckets, and lie within the first and last rows of all.
    edge = F.col("_seq_first") | F.col("_seq_last")
    if where is not None:
        local = local.filter(edge | where)
    inner = F.when(~edge, F.struct(_BUCKET, _SLICE))
    edges = Window.partitionBy(key, inner).orderBy(_BUCKET, _SLICE, _POS).rowsBetween(-preceding, Window.currentRow)
    whole = local.withColumn(out, F.when(F.col("_seq_first"), F.avg(value).over(edges)).otherwise(F.col(out)))
    return (whole if where is None else whole.filter(where)).drop(_BUCKET, _SLICE, _POS, "_seq_first", "_seq_last")


def steps(df: DataFrame, key: str, ts: str, value: str, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Pairs of successive rows of each key: key, from_time, from_value, to_time and to_value.

    ``df`` has at most one row per key and time. Pairs that cross buckets come from a table of each
    bucket's first and last row.
    """
    b = _bucketed(df, key, ts, bucket_rows)
    this = F.struct(F.col(ts).alias("time"), F.col(value).alias("value")).alias("_to")
    bucket = [key, _BUCKET, _SLICE]
    inside = b.select(key, F.lag(this).over(Window.partitionBy(*bucket).orderBy(ts)).alias("_from"), this)
    ends = b.groupBy(*bucket).agg(F.min(this).alias("_to"), F.max(this).alias("_last"))
    across = ends.select(key, F.lag("_last").over(Window.partitionBy(key).orderBy(_BUCKET, _SLICE)).alias("_from"), "_to")
    both = inside.unionByName(across).filter(F.col("_from").isNotNull())
    return both.select(key, *(F.col(f"_{side}.{part}").alias(f"{side}_{part}") for side in ("from", "to") for part in ("time", "value")))
