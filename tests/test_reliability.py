"""Outages and alarms before failures, minute by minute in plain Python."""

from __future__ import annotations

import datetime as dt
import random

from coldchain.operators import reliability as L
from coldchain.sources import schemas as S
from rows import T0, readings, registry

MINUTE = dt.timedelta(minutes=1)


def naive(t):
    return t.replace(tzinfo=None)


def test_outages(spark):
    r = random.Random(8)
    stored = [(s, m) for s in ("A", "b", "X") for m in r.sample(range(400), 250)]
    landed = [(s, m) for s in ("a", "B", "X") for m in r.sample(range(-20, 440), 200)]
    row = lambda s, m: {"installation_id": s, "timestamp": T0 + m * MINUTE + dt.timedelta(seconds=m % 50)}
    clock_reset = {"installation_id": "A", "timestamp": dt.datetime(2000, 1, 2, tzinfo=dt.timezone.utc)}
    have = readings(spark, [row(*x) for x in stored + stored[:40]] + [clock_reset, {"installation_id": None}])
    new = readings(spark, [row(*x) for x in landed + landed[:9]] + [clock_reset])
    want = set()
    for site in ("A", "B"):
        covered = sorted({m for s, m in stored if s.upper() == site})
        replay = {m for s, m in landed if s.upper() == site}
        for a, b in zip(covered, covered[1:]):
            if b > a + 1:
                want.add((site, naive(T0 + (a + 1) * MINUTE), naive(T0 + (b - 1) * MINUTE), b - a - 1, sum(a < m < b for m in replay)))
    found = L.gateway_outages(have, new, registry(spark, [{"installation_id": i} for i in ("a", "A", "B", "C", None)])).collect()
    assert len(want) > 50 and {tuple(x) for x in found} == want and len(found) == len(want)


def test_alarms_before_failures(spark):
    r = random.Random(9)
    rows = []
    for site in ("A", "B"):
        for _ in range(900):
            flags = {f: r.choice([True, False, False, False, None]) for f in ("alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure")}
            rows.append({"installation_id": site, "timestamp": T0 + dt.timedelta(seconds=r.randrange(3 * 86400)), **flags})
    day = dt.timedelta(hours=24)
    at = rows[5]["timestamp"]  # a reading exactly at the failure, and one exactly a day before another
    failed = [(1, "A", at, at + dt.timedelta(hours=5)), (2, "A", at, at), (3, "A", rows[6]["timestamp"] + day, None), (3, "A", rows[6]["timestamp"] + day, None),
              (4, "B", T0 + dt.timedelta(hours=30, seconds=7), T0), (5, "B", T0 - day, None), (6, "C", T0, None), (7, None, T0, None), (8, "A", None, T0)]
    table = spark.createDataFrame([(i, s, f, "fan", t, None) for i, s, f, t in failed], S.FAILURES)
    want = []
    for i, site, end, repaired in failed:
        if end is None:
            continue
        seen = [x for x in rows if x["installation_id"] == site and end - day <= x["timestamp"] < end]
        minutes = lambda *flags: len({x["timestamp"].replace(second=0) for x in seen if not flags or any(x[f] for f in flags)})
        alarms = [x["timestamp"] for x in seen if x["alarm_high_temp"] or x["alarm_low_pressure"] or x["alarm_high_pressure"]]
        hours = lambda d: d.total_seconds() / 3600
        want.append((i, site, naive(end), "fan", hours(repaired - end) if repaired and repaired >= end else None, minutes(), minutes("alarm_high_temp"),
                     minutes("alarm_low_pressure"), minutes("alarm_high_pressure"), hours(end - min(alarms)) if alarms else None))
    found = L.alarms_before_failures(table, readings(spark, rows + rows[:30])).collect()
    key = lambda x: str(x[:3])
    assert len(found) == len(want)
    for a, b in zip(sorted(map(tuple, found), key=key), sorted(want, key=key)):
        assert all(x == y or abs(x - y) < 1e-9 for x, y in zip(a, b)), (a, b)


def test_phase_imbalance(spark):
    phases = [(10.0, 10.0, 13.0), (13.0, 10.0, 10.0), (5.0, 5.0, 5.0), (None, 1.0, 1.0), (float("nan"), 1.0, 1.0), (0.0, 0.0, 0.0), (-9.0, 1.0, 1.0)]
    rows = [dict(zip(("current_phase_a", "current_phase_b", "current_phase_c"), p)) for p in phases]
    (x,) = L.phase_imbalance(readings(spark, rows)).collect()
    assert x.readings == 3 and abs(x.max_imbalance_pct - 200 / 11) < 1e-9 and abs(x.avg_imbalance_pct - 400 / 33) < 1e-9
    assert abs(x.avg_phase_a - 28 / 3) < 1e-9
