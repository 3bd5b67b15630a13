"""Streams: restarts and replays give the batch result, each reading once."""

from __future__ import annotations

import datetime as dt
import random

import pytest
from pyspark.sql import functions as F

from coldchain.operators import operations as O
from coldchain.session import new_run_dir
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse
from coldchain.streaming import streams as ST
from rows import T0, readings


def _land(df, folder: str, name: str) -> None:
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}")


def _batches(spark, n_files=4, seed=1):
    rnd = random.Random(seed)
    rows = []
    for i in range(240):
        rows.append({"installation_id": rnd.choice("AB"), "minute": rnd.randint(0, 300),
                     "temp_cabinet": rnd.choice([4.0, 4.5, 12.0, -3.0, None])})
    df = readings(spark, rows).withColumn("_f", F.pmod(F.hash("measurement_id"), F.lit(n_files)))
    return [df.filter(F.col("_f") == k).drop("_f") for k in range(n_files)]


def test_spike_stream_restart_equals_batch(spark):
    parts = _batches(spark)
    run = new_run_dir(spark, "test-spikes")
    landing, store, out, ckpt = (f"{run}/{x}" for x in ("landing", "store", "out", "ckpt"))
    _land(parts[0], landing, "f0")
    _land(parts[1], landing, "f1")
    ST.rolling_spikes_stream(spark, f"{landing}/*", store, out, ckpt, files_per_batch=1)
    # The stream stops here; later files arrive, some stamped before rows already seen.
    _land(parts[2], landing, "f2")
    _land(parts[3], landing, "f3")
    got = ST.rolling_spikes_stream(spark, f"{landing}/*", store, out, ckpt, files_per_batch=1)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    want = O.rolling_spikes(whole)

    def key(r):
        return r.measurement_id, round(r.temp_30min_avg, 9)
    assert sorted(map(key, got.collect())) == sorted(map(key, want.collect()))


def test_old_and_late_rows_redo_only_their_days(spark):
    rnd = random.Random(6)
    day = dt.timedelta(days=1)
    at = lambda d: T0 + d * day + dt.timedelta(seconds=rnd.randrange(86400))
    row = lambda d, site="A": {"installation_id": site, "timestamp": at(d), "temp_cabinet": rnd.choice([4.0, 12.0, -3.0])}
    first = [row(d, s) for d in range(8) for s in "AB" for _ in range(12 if d < 4 else 50)]
    second = [row(-9000), row(5), row(5)]  # a reset clock, and rows that came late
    run = new_run_dir(spark, "test-spike-days")
    args = (spark, f"{run}/landing/*", f"{run}/store", f"{run}/out", f"{run}/ckpt")

    def files():
        found = spark.read.parquet(f"{run}/out").select("event_date", "_metadata.file_path").distinct().collect()
        return {r.event_date: r.file_path for r in found}
    _land(readings(spark, first), f"{run}/landing", "f0")
    ST.rolling_spikes_stream(*args)
    before = files()
    both = readings(spark, first + second)
    _land(both.where(F.expr(f"measurement_id >= 'm{len(first):06d}'")), f"{run}/landing", "f1")
    got = ST.rolling_spikes_stream(*args)
    key = lambda r: (r.measurement_id, round(r.temp_30min_avg, 9))
    assert sorted(map(key, got.collect())) == sorted(map(key, O.rolling_spikes(both).collect()))
    after = files()
    # The old row is in the frames of the first 30 rows after it, those of three days; the late ones in those of two days.
    changed = {(d - T0.date()).days for d in before if after[d] != before[d]}
    assert changed == {0, 1, 2, 5, 6}


def test_hours_are_final_once_their_allowance_has_passed(spark):
    run = new_run_dir(spark, "test-final")
    hour = dt.timedelta(hours=1)
    at = lambda *hours: readings(spark, [{"timestamp": T0 + h * hour, "temp_cabinet": 4.0} for h in hours])

    def read():
        ST.hourly_metrics_stream(spark, f"{run}/landing/*", f"{run}/out", f"{run}/ckpt")
        found = spark.read.parquet(f"{run}/out").selectExpr("*", "_metadata.file_path").collect()
        return {int((r.hour - T0.replace(tzinfo=None)) / hour): (r.is_final, r.file_path) for r in found}
    _land(at(0, 1, 5), f"{run}/landing", "f0")
    assert {h: f for h, (f, _) in read().items()} == {0: False, 1: False, 5: False}
    _land(at(7 * 24 + 2.5), f"{run}/landing", "f1")
    second = read()
    assert {h: f for h, (f, _) in second.items()} == {0: True, 1: True, 5: False, 170: False}
    _land(at(1, 5, 170), f"{run}/landing", "f2")  # the first is too late
    third = read()
    assert {h: f for h, (f, _) in third.items()} == {0: True, 1: True, 5: False, 170: False}
    assert second[0] == third[0] and second[1] == third[1]


def test_a_copy_without_an_ingestion_time_is_the_earliest(spark):
    wh = Warehouse.fresh(spark, "test-ingest-null")
    wh.create_tables()
    run = new_run_dir(spark, "test-ingest-null")
    args = (f"{run}/landing/*", wh, f"{run}/ckpt", f"{run}/quarantine", f"{run}/ledger")
    copies = [{"ingestion_timestamp": None, "temp_cabinet": 1.0}, {"ingestion_timestamp": T0, "temp_cabinet": 2.0}, {"ingestion_timestamp": None, "temp_cabinet": 3.0}]
    for name, copy in enumerate(copies):
        _land(readings(spark, [copy]), f"{run}/landing", f"f{name}")
        got = ST.ingest_readings(spark, *args).collect()
        assert [r.temp_cabinet for r in got] == [min(copy["temp_cabinet"], 2.0)]


def test_ingest_stream_adds_each_id_once_across_restart_and_replay(spark):
    wh = Warehouse.fresh(spark, "test-ingest")
    wh.create_tables()
    wh.append(S.READINGS_TABLE, readings(spark, [{}]))  # m000000 is already stored
    batch = readings(spark, [{}, {}, {}, {"temp_cabinet": float("nan")}])
    later = batch.filter("measurement_id = 'm000001'").withColumn(
        "ingestion_timestamp", F.lit(T0 + dt.timedelta(days=1))).withColumn("temp_cabinet", F.lit(7.0))
    missing_id = batch.limit(1).withColumn("measurement_id", F.lit(None).cast("string"))
    run = new_run_dir(spark, "test-ingest")
    landing = f"{run}/landing"
    args = (wh, f"{run}/ckpt", f"{run}/quarantine", f"{run}/ledger")

    def staged(df):
        return (df.withColumn("firmware_version", F.lit("1.0"))
                .withColumn("compressor_speed_pct", F.lit(None).cast("double")))

    _land(staged(batch), landing, "f0")
    ST.ingest_readings(spark, f"{landing}/*", *args, files_per_batch=1)
    _land(staged(batch), landing, "f1")          # the same batch landed again
    _land(staged(later.unionByName(missing_id)), landing, "f2")
    got = ST.ingest_readings(spark, f"{landing}/*", *args, files_per_batch=1).collect()
    ids = sorted(r.measurement_id for r in got)
    assert ids == ["m000001", "m000002", "m000003"]
    by_id = {r.measurement_id: r for r in got}
    assert by_id["m000001"].temp_cabinet == 7.0          # the later copy wins
    assert by_id["m000003"].temp_cabinet is None         # NaN became NULL
    stored = wh.table(S.READINGS_TABLE).groupBy("measurement_id").count().collect()
    assert all(r["count"] == 1 for r in stored) and len(stored) == 4
    quarantined = spark.read.parquet(f"{run}/quarantine").count()
    assert quarantined == 1


@pytest.mark.parametrize("lateness", ["7 days"])
def test_hourly_stream_equals_batch_for_in_order_rows(spark, lateness):
    parts = _batches(spark, seed=4)
    run = new_run_dir(spark, "test-hourly")
    for i, p in enumerate(parts):
        _land(p, f"{run}/landing", f"f{i}")
    got = ST.hourly_metrics_stream(spark, f"{run}/landing/*", f"{run}/out", f"{run}/ckpt", files_per_batch=1,
                                   lateness=lateness)
    whole = parts[0].unionByName(parts[1]).unionByName(parts[2]).unionByName(parts[3])
    want = O.hourly_metrics(whole, every=None, energy="delta")
    assert sorted(map(tuple, got.collect())) == sorted(map(tuple, want.collect()))


def test_ingest_stream_moves_a_row_to_the_day_of_its_later_copy(spark):
    wh = Warehouse.fresh(spark, "test-ingest-days")
    wh.create_tables()
    first = readings(spark, [{}])
    moved = readings(spark, [{"timestamp": T0 + dt.timedelta(days=1)}])
    run = new_run_dir(spark, "test-ingest-days")
    args = (f"{run}/landing/*", wh, f"{run}/ckpt", f"{run}/quarantine", f"{run}/ledger")
    for name, batch in (("f0", first), ("f1", moved), ("f2", first)):
        _land(batch, f"{run}/landing", name)
        got = ST.ingest_readings(spark, *args, files_per_batch=1).collect()
    assert [r.timestamp.day for r in got] == [11]
    assert wh.partition_values(S.READINGS_TABLE) == ["2025-01-11"]
