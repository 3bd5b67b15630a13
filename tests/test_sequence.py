"""Skew-safe ordered computations against a brute-force pandas version."""

from __future__ import annotations

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from coldchain.functions.sequence import _bucketed, position, running_sum, trailing_mean


def _frame(spark, n=2000, seed=7):
    rnd = random.Random(seed)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    rows = []
    for i in range(n):
        # One hot site holds most rows, many per minute; others are sparse with gaps.
        site = "HOT" if rnd.random() < 0.6 else f"S{rnd.randint(0, 4)}"
        minute = rnd.randint(0, 600) if site == "HOT" else rnd.randint(0, 3000)
        value = None if rnd.random() < 0.05 else round(rnd.uniform(-2, 10), 3)
        rows.append((site, t0 + dt.timedelta(minutes=minute, seconds=rnd.randint(0, 59)), f"id{i:05d}", value))
    return spark.createDataFrame(rows, "site string, ts timestamp, id string, v double")


def _expected(pdf):
    pdf = pdf.sort_values(["site", "ts", "id"]).copy()
    pdf["pos"] = pdf.groupby("site").cumcount() + 1
    pdf["csum"] = pdf.groupby("site")["v"].transform(lambda s: s.fillna(0).cumsum().where(s.notna().cumsum() > 0))
    pdf["mean"] = pdf.groupby("site")["v"].transform(lambda s: s.rolling(31, min_periods=1).mean())
    return pdf.set_index("id")


def test_position_running_sum_and_trailing_mean_match_brute_force(spark):
    df = _frame(spark)
    exp = _expected(df.toPandas())
    pos = {r.id: r.p for r in position(df, "site", ["ts", "id"], "p").collect()}
    assert pos == exp["pos"].to_dict()
    sums = {r.id: r.s for r in running_sum(df, "site", ["ts", "id"], "v", "s").collect()}
    for k, want in exp["csum"].items():
        got = sums[k]
        assert (got is None and pd.isna(want)) or got == pytest.approx(want, abs=1e-9)
    means = {r.id: r.m for r in trailing_mean(df, "site", ["ts", "id"], "v", "m", 30, block_rows=64).collect()}
    for k, want in exp["mean"].items():
        got = means[k]
        assert (got is None and pd.isna(want)) or got == pytest.approx(want, abs=1e-9)


def test_busy_hours_are_cut(spark):
    df = _frame(spark, n=900, seed=5)
    exp = _expected(df.toPandas())
    for rows in (1, 7, 50):
        cut = _bucketed(df, "site", "ts", rows)
        largest = cut.groupBy("site", "_seq_bucket", "_seq_slice").count().agg({"count": "max"}).first()[0]
        assert largest <= 3 * rows + 6  # rows are spread over the hour at random
        pos = {r.id: r.p for r in position(df, "site", ["ts", "id"], "p", bucket_rows=rows).collect()}
        assert pos == exp["pos"].to_dict()
        sums = {r.id: r.s for r in running_sum(df, "site", ["ts", "id"], "v", "s", bucket_rows=rows).collect()}
        assert all((sums[k] is None and pd.isna(w)) or sums[k] == pytest.approx(w, abs=1e-9) for k, w in exp["csum"].items())


def test_ranks_of_odd_numbers(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from coldchain.functions.ranking import rank

    values = [None, float("nan"), float("inf"), float("-inf"), 0.0, -0.0, 5e-324, -5e-324, 1.7e308, -1.7e308]
    values += [s * 2.0**e * (1 + d) for s in (1, -1) for e in (-1000, -3, 0, 1, 2, 900) for d in (-1e-16, -1e-15, 0, 1e-15, 0.5, 0.001, 0.0009)]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values * 2)], "id int, x double")
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("x").asc_nulls_first())))
    assert sorted((r.id, r.r) for r in rank(df, "x", "r").collect()) == sorted((r.id, r.r) for r in want.collect())


def test_trailing_mean_block_size_does_not_change_results(spark):
    df = _frame(spark, n=600, seed=3)
    a = sorted((r.id, r.m) for r in trailing_mean(df, "site", ["ts", "id"], "v", "m", 30, block_rows=31).collect())
    b = sorted((r.id, r.m) for r in trailing_mean(df, "site", ["ts", "id"], "v", "m", 30).collect())
    assert [x for x, _ in a] == [x for x, _ in b]
    for (_, x), (_, y) in zip(a, b):
        assert (x is None and y is None) or x == pytest.approx(y, abs=1e-9)


def test_trailing_mean_of_chosen_rows_over_sparse_and_busy_days(spark):
    rnd = random.Random(4)
    t0 = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    days = [0, 1, 1, 1, 5, 5, 6, 9, 9, 9, 9, 9, 9, 9, 9, 9]  # days with few rows, and one that is cut
    rows = [(site, t0 + dt.timedelta(days=rnd.choice(days), seconds=rnd.randrange(86400)), f"id{i:05d}", rnd.uniform(0, 20))
            for i, site in enumerate(["A"] * 300 + ["B"] * 40 + ["C"])]
    df = spark.createDataFrame(rows, "site string, ts timestamp, id string, v double")
    want = {k: m for k, m, v in _expected(df.toPandas())[["mean", "v"]].itertuples() if v - m > 5}
    for rows_a_day in (31, 1 << 16):
        got = trailing_mean(df, "site", ["ts", "id"], "v", "m", 30, block_rows=rows_a_day, where=F.col("v") - F.col("m") > 5)
        assert got.columns == ["site", "ts", "id", "v", "m"]
        assert {r.id: r.m for r in got.collect()} == pytest.approx(want, abs=1e-9)


def test_only_spikes_and_the_ends_of_days_are_shuffled_twice(spark):
    from coldchain.operators.operations import rolling_spikes
    from rows import readings

    plan = rolling_spikes(readings(spark, [{"temp_cabinet": 4.0}]))._jdf.queryExecution().executedPlan().toString()
    last, *earlier = plan.split("Exchange hashpartitioning(installation_id")[1:]
    assert earlier and "Filter" in last and "abs(" in last


def test_distributed_rank_matches_window_rank(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from coldchain.functions.ranking import rank

    rnd = random.Random(11)
    rows = [(rnd.choice(["2024-10", "2024-11", "2024-12"]),
             None if rnd.random() < 0.1 else float(rnd.randint(0, 40)) / 4) for _ in range(500)]
    df = spark.createDataFrame(rows, "month string, x double").withColumn("rid", F.monotonically_increasing_id())
    want = df.withColumn("r", F.rank().over(Window.orderBy(F.col("x").asc_nulls_first())))
    got = rank(df, "x", "r")
    assert sorted((r.rid, r.r) for r in got.collect()) == sorted((r.rid, r.r) for r in want.collect())
    want_m = df.withColumn("r", F.rank().over(Window.partitionBy("month").orderBy(F.col("x").asc_nulls_first())))
    got_m = rank(df, "x", "r", within=["month"])
    assert sorted((r.rid, r.r) for r in got_m.collect()) == sorted((r.rid, r.r) for r in want_m.collect())


def test_rank_does_not_depend_on_exchange_reuse(spark):
    from pyspark.sql import Window
    from pyspark.sql import functions as F
    from coldchain.functions.ranking import rank

    df = spark.range(50_000).select("id", F.rand(3).alias("x"))
    want = df.select("id", F.rank().over(Window.orderBy("x")).alias("want"))
    before = spark.conf.get("spark.sql.exchange.reuse")
    spark.conf.set("spark.sql.exchange.reuse", "false")
    try:
        assert rank(df, "x", "r").join(want, "id").where("r != want").count() == 0
    finally:
        spark.conf.set("spark.sql.exchange.reuse", before)
