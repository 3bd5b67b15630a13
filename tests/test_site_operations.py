"""Energy, equipment cycles, sensors and sites against plain Python, minute by minute."""

from __future__ import annotations

import datetime as dt
import math
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from coldchain.operators import energy, equipment, reliability, sites
from coldchain.plans import maintenance as M
from coldchain.session import new_run_dir
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse
from coldchain.streaming import streams
from rows import T0, readings, registry

MINUTE, DAY = dt.timedelta(minutes=1), dt.timedelta(days=1)
NAN = float("nan")
OLD = {"timestamp": dt.datetime(2000, 1, 2, tzinfo=dt.timezone.utc)}


def close(a, b):
    return a == b or (a is not None and b is not None and math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9))


def meter_rows(seed):
    r = random.Random(seed)
    rows = []
    for site in ("A", "B", "X"):
        at, value = T0, 50.0
        for _ in range(150):
            at += dt.timedelta(seconds=r.choice([1, 60, 60, 3600, 90_000, 300_000]))
            value = r.choice([value + r.random() * 9, value + 1, value - 0.5, r.random() * 3])
            rows.append({"installation_id": site, "timestamp": at, "energy_consumption_kwh": value})
            if r.random() < 0.1:
                rows.append({**rows[-1], "energy_consumption_kwh": r.choice([None, NAN, value - 1])})
    return rows + rows[:20] + [{**OLD, "energy_consumption_kwh": 7.0}]


@pytest.mark.parametrize("bucket_rows", [1, 1 << 20])
def test_energy_ledger(spark, bucket_rows):
    rows = meter_rows(3)
    want = defaultdict(lambda: [0.0, 0])
    for site in "AB":
        best = {}
        for x in rows:
            v = x["energy_consumption_kwh"]
            if x.get("installation_id") == site and v is not None and v == v:
                best[x["timestamp"]] = max(v, best.get(x["timestamp"], v))
        seen = sorted(best.items())
        for (a, v), (b, w) in zip(seen, seen[1:]):
            day = a.date()
            want[site, day][1] += w < v / 2
            while dt.datetime.combine(day, dt.time(), dt.timezone.utc) < b:
                begin = dt.datetime.combine(day, dt.time(), dt.timezone.utc)
                want[site, day][0] += (w if w < v / 2 else w - v) * ((min(b, begin + DAY) - max(a, begin)) / (b - a))
                day += DAY
    found = energy.energy_ledger(readings(spark, rows), registry(spark, [{}, {}, {"installation_id": "B"}]), bucket_rows).collect()
    assert len(found) == len(want) > 50
    for x in found:
        assert close(x.energy_kwh, want[x.installation_id, x.date][0]) and x.meter_resets == want[x.installation_id, x.date][1], x


def test_operating_cycles(spark):
    r = random.Random(4)
    rows = []
    for site in ("A", "X"):
        for m in range(700):
            for _ in range(r.choice([0, 1, 1, 1, 1, 1, 2])):
                on = (m // 9) % 2 == 0
                rows.append({"installation_id": site, "timestamp": T0 + m * MINUTE + dt.timedelta(seconds=r.randrange(60)), "compressor_status": r.choice([on] * 9 + [None]),
                             "defrost_cycle_active": r.choice([True, False, None]), "door_open": None, "power_consumption_kw": r.choice([None, NAN, 3.0, 5.5]),
                             "temp_cabinet": r.choice([None, NAN, 10.0, 10.5, -41.0, 3.0])})
    want = set()
    minutes = defaultdict(list)
    for x in rows:
        if x["installation_id"] == "A":
            minutes[x["timestamp"].replace(second=0)].append(x)
    for name, flag in equipment.EQUIPMENT.items():
        state = {m: True if any(x[flag] for x in xs) else False if any(x[flag] is False for x in xs) else None for m, xs in minutes.items()}
        for start in sorted(m for m, on in state.items() if on and not state.get(m - MINUTE)):
            run = [start]
            while state.get(run[-1] + MINUTE):
                run.append(run[-1] + MINUTE)
            power = [max((x["power_consumption_kw"] for x in minutes[m] if x["power_consumption_kw"] in (3.0, 5.5)), default=None) for m in run]
            power = [p for p in power if p]
            cabinet = [x["temp_cabinet"] for m in run for x in minutes[m] if x["temp_cabinet"] in (10.0, 3.0)]
            complete = state.get(start - MINUTE) is False and state.get(run[-1] + MINUTE) is False
            want.add((name, start.replace(tzinfo=None), run[-1].replace(tzinfo=None), len(run), complete, round(sum(power) / 60, 9) if power else None, max(cabinet, default=None)))
    found = equipment.operating_cycles(readings(spark, rows + rows[:50] + [OLD]), registry(spark, [{}, {}])).drop("installation_id").collect()
    assert {(*x[:5], x[5] if x[5] is None else round(x[5], 9), x[6]) for x in found} == want and len(found) == len(want) > 50


def test_sensor_health(spark):
    r = random.Random(5)
    rows = [{"minute": r.randrange(300), "voltage": r.choice([1.0, 1.0, 1.0, 2.0, None, NAN]), "temp_cabinet": None, "temp_ambient": float(i)} for i in range(400)]
    found = {x.sensor: x for x in equipment.sensor_health(readings(spark, rows)).collect()}
    assert len(found) == 14 and {x.readings for x in found.values()} == {400}
    best, length, last = 0, 0, None
    for m in range(300):
        values = {x["voltage"] for x in rows if x["minute"] == m and x["voltage"] in (1.0, 2.0)}
        if values:
            length = 0 if len(values) > 1 else length + 1 if values == last else 1
            best, last = max(best, length), values
    assert found["voltage"].stuck_minutes == best > 3
    assert found["voltage"].missing == sum(x["voltage"] not in (1.0, 2.0) for x in rows)
    assert (found["temp_cabinet"].missing, found["temp_cabinet"].stuck_minutes, found["temp_ambient"].stuck_minutes) == (400, 0, 1)


def test_minutes_with_several_values_are_no_standstill(spark):
    values = [(0, 1.0), (0, 2.0), (1, 3.0), (1, 4.0), (2, None), (3, 5.0), (5, None), (6, 5.0), (7, NAN)]
    rows = equipment.sensor_health(readings(spark, [{"minute": m, "voltage": v} for m, v in values]))
    assert [(x.readings, x.missing, x.stuck_minutes) for x in rows.collect() if x.sensor == "voltage"] == [(9, 3, 2)]


def test_sensors_of_a_minute_are_shuffled_in_one_row(spark):
    plan = equipment.sensor_health(readings(spark, [{}]))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange") == 2 and plan.rindex("Generate") < plan.index("Exchange")  # the last step is printed first


def test_weather_adjusted_power(spark):
    rows = [{"minute": 1440 * d, "temp_ambient": t, "power_consumption_kw": p} for d, (t, p) in enumerate([(10.0, 4.0), (20.0, 7.0), (30.0, 7.0), (NAN, 99.0), (5.0, None)])]
    rows += [{"installation_id": "B", "minute": 1440 * d, "temp_ambient": 10 + d / 1000, "power_consumption_kw": p} for d, p in enumerate([1.0, -1.0])]
    found = {(x.installation_id, (x.date - T0.date()).days): x for x in energy.weather_adjusted_power(readings(spark, rows)).collect()}
    assert {k: round(x.expected_power_kw, 9) for k, x in found.items()} == {("A", 0): 4.5, ("A", 1): 6.0, ("A", 2): 7.5, ("B", 0): 0.0, ("B", 1): 0.0}
    assert close(found["A", 0].power_ratio, 4 / 4.5) and found["B", 0].power_ratio is None


def test_ingestion_delays(spark):
    late = [{"timestamp": T0, "ingestion_timestamp": T0 + dt.timedelta(hours=h / 10), "source_system": None} for h in range(-100, 101)]
    lost = {"timestamp": T0 - 8 * DAY, "ingestion_timestamp": T0}
    found = {(x.arrival_date, x.source_system): x for x in reliability.ingestion_delays(readings(spark, late + [lost, {**lost, "timestamp": T0 - 7 * DAY}, {**lost, **OLD}, {"ingestion_timestamp": None}])).collect()}
    assert [(x.readings, x.beyond_lookback) for _, x in sorted(found.items(), key=str)] == [(2, 1), (101, 0), (100, 0)]
    x = found[T0.date(), None]
    assert close(x.median_delay_hours, 5.0) and x.max_delay_hours == 10.0 and 9.8 <= x.p99_delay_hours <= 9.9


def test_site_dimension(spark):
    wh = Warehouse.fresh(spark, "sites")
    wh.create_tables()
    rows = [{"installation_id": "A", "cabinet_type": " Meat ", "updated_at": T0, "created_at": T0 - DAY, "city": "Salta", "square_meters": NAN},
            {"installation_id": "A", "cabinet_type": "fish", "updated_at": T0, "created_at": T0 - DAY, "city": None, "notes": "b"},
            {"installation_id": "A", "cabinet_type": "old", "updated_at": None, "created_at": T0 - 9 * DAY}, {"installation_id": "A", "updated_at": T0, "created_at": None},
            {"installation_id": "B", "is_active": False}]
    wh.append(S.REGISTRY_TABLE, registry(spark, rows + rows[:1]))
    for _ in range(2):
        found = {x.installation_id: x for x in M.build_site_dimension(wh).collect()}
    a, b = found["A"], found["B"]
    assert (a.cabinet_type, a.city, a.square_meters, a.notes, a.registrations) == ("meat", "Salta", 100.0, "b", 5)
    assert a.registered_at == (T0 - 9 * DAY).replace(tzinfo=None) and (b.is_active, b.registered_at, b.registrations) == (False, None, 1)


def test_site_status_in_any_order(spark):
    r = random.Random(7)
    rows = [{"installation_id": s, "minute": r.randrange(40), "ingestion_timestamp": r.choice([None, T0, T0 + DAY]), "temp_cabinet": r.choice([1.0, NAN, 5.0]), "measurement_id": r.choice("abc"),
             "door_open": r.choice([True, False, None])} for s in "ABX" for _ in range(80)]
    wrong_clock = [{"installation_id": s, "timestamp": t, "measurement_id": "z"} for s in "AC" for t in (T0 + 90 * DAY, OLD["timestamp"])]
    everything = readings(spark, rows + rows[:9] + wrong_clock)
    run = new_run_dir(spark, "test-status")
    known = registry(spark, [{"installation_id": i} for i in "AABC"])
    for part in (1, 0, 2):
        everything.where(F.pmod(F.xxhash64("*"), F.lit(3)) == part).coalesce(1).write.parquet(f"{run}/landing/f{part}")
        found = streams.site_status_stream(spark, f"{run}/landing/*", known, f"{run}/board", f"{run}/ckpt", T0 + 2 * DAY)
    found = {x.installation_id: x for x in found.collect()}
    assert len(found) == 3 and found["C"].last_seen is None and found["C"].door_open is None
    for site in "AB":
        key = lambda x: (x["minute"], (x["ingestion_timestamp"] or OLD["timestamp"]), x["measurement_id"])
        mine = [x for x in rows if x["installation_id"] == site]
        top = [x for x in mine if key(x) == max(map(key, mine))]
        assert found[site].last_seen == (T0 + top[0]["minute"] * MINUTE).replace(tzinfo=None)
        assert found[site].temp_cabinet == max((x["temp_cabinet"] for x in top if x["temp_cabinet"] == x["temp_cabinet"]), default=None)
        assert found[site].door_open == max((x["door_open"] for x in top if x["door_open"] is not None), default=None)


def test_stored_results_do_not_grow(spark):
    wh = Warehouse.fresh(spark, "derived")
    wh.create_tables()
    wh.append(S.REGISTRY_TABLE, registry(spark, [{}]))
    wh.append(S.READINGS_TABLE, readings(spark, [{"minute": 700 * i, "energy_consumption_kwh": float(i)} for i in range(9)]))
    for job in (M.energy_ledger, M.operating_cycles):
        first = sorted(map(str, job(wh).collect()))
        assert first and sorted(map(str, job(wh).collect())) == first
