"""Laws the preparation operators keep on random batches with odd rows."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from coldchain.operators import prepare as P
from rows import T0, readings

AS_OF = dt.datetime(2025, 2, 24, tzinfo=dt.timezone.utc)


def _random_batch(spark, seed: int, n: int = 300):
    rnd = random.Random(seed)
    rows = []
    for i in range(n):
        rows.append({
            "installation_id": rnd.choice(["A", "B", "site-a", None]) or "A",
            "minute": rnd.randint(-3_000_000, 100_000),
            "temp_cabinet": rnd.choice([None, float("nan"), -127.0, 85.0, -40.0, 10.0, 4.2]),
            "power_consumption_kw": rnd.choice([None, float("nan"), -0.2, 0.0, 3.5]),
            "data_quality": rnd.choice(["good", "suspect", "bad", "GOOD", "good ", None]),
        })
    df = readings(spark, rows)
    # Some readings are repeated whole, as a batch loaded twice would be.
    return df.unionByName(df.filter(F.col("temp_cabinet") == 4.2))


def _rows(df):
    return sorted(map(str, map(tuple, df.collect())))


def test_quality_filter_is_idempotent_and_distributes_over_union(spark):
    a, b = _random_batch(spark, 1), _random_batch(spark, 2)
    once = P.quality_filter(a, AS_OF)
    assert _rows(P.quality_filter(once, AS_OF)) == _rows(once)
    assert _rows(P.quality_filter(a.unionByName(b), AS_OF)) == _rows(once.unionByName(P.quality_filter(b, AS_OF)))


def test_deduplicate_is_idempotent_and_keeps_every_id(spark):
    a = _random_batch(spark, 3)
    once = P.deduplicate_readings(a)
    assert _rows(P.deduplicate_readings(once)) == _rows(once)
    assert once.select("measurement_id").distinct().count() == once.count() == a.select("measurement_id").distinct().count()


def test_combine_keeps_every_row(spark):
    a, b = _random_batch(spark, 4), _random_batch(spark, 5).withColumn("firmware_version", F.lit("x"))
    both = P.combine_batches(a, b)
    assert both.count() == a.count() + b.count()
    assert both.filter(F.col("firmware_version").isNull()).count() == a.count()


def test_conform_splits_every_row_exactly_once(spark):
    a = _random_batch(spark, 6).withColumn(
        "measurement_id", F.when(F.col("measurement_id").endswith("7"), F.lit(None)).otherwise(F.col("measurement_id")))
    ok, bad = P.conform_readings(a, now=T0)
    assert ok.count() + bad.count() == a.count()
    assert ok.filter(F.isnan("temp_cabinet") | F.isnan("power_consumption_kw")).count() == 0


def test_phase_currents_are_equal(spark):
    cur = P.estimate_phase_currents(_random_batch(spark, 7))
    assert cur.filter(~(F.col("current_phase_a").eqNullSafe(F.col("current_phase_b"))
                        & F.col("current_phase_b").eqNullSafe(F.col("current_phase_c")))).count() == 0
