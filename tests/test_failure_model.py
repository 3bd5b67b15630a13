"""The failure model on made-up sites: its signs by hand, and failures it was not trained on."""

from __future__ import annotations

import datetime as dt
import random

from pyspark.sql import functions as F

from coldchain.operators import failure_model as FM
from coldchain.sources import schemas as S
from rows import T0, readings

HOUR = dt.timedelta(hours=1)


def failed(spark, rows):
    return spark.createDataFrame([(i, s, t, "fan", None, None) for i, (s, t) in enumerate(rows)], S.FAILURES)


def test_signs(spark):
    r = readings(spark, [{"timestamp": T0 + h * HOUR, "alarm_low_pressure": h < 30} for h in range(40)] + [{"installation_id": "B"}])
    found = {x.hour: x for x in FM.signs_of_failure(r, failed(spark, [("A", T0 + 60 * HOUR), ("A", T0 - 24 * HOUR), ("A", None)])).where("installation_id = 'A'").collect()}
    at = lambda h: found[(T0 + h * HOUR).replace(tzinfo=None)]
    assert len(found) == 40 and not at(11).fails and at(12).fails
    assert round(2.718281828459045 ** at(39).alarm_low_pressure_day) == 1 + 14
    assert round(2.718281828459045 ** at(23).since_failure, 6) == 3.0


def test_failures_of_the_held_out_days_are_found(spark):
    r = random.Random(1)
    rows, failures = [], []
    for site in range(12):
        fails = {d for d in range(4, 40) if r.random() < 0.12}
        failures += [(f"S{site}", T0 + d * 24 * HOUR) for d in fails]
        for h in range(40 * 24):
            soon = any(0 < d * 24 - h <= 36 for d in fails)
            rows.append({"installation_id": f"S{site}", "timestamp": T0 + h * HOUR, "alarm_low_pressure": r.random() < (0.6 if soon else 0.05)})
    signs = FM.signs_of_failure(readings(spark, rows), failed(spark, failures)).cache()
    cut = T0 + 25 * 24 * HOUR
    model = FM.fit(signs, cut)
    held_out = FM.forecast(signs, model, cut)
    assert held_out.agg(F.min("hour")).first()[0] == cut.replace(tzinfo=None)
    quality = FM.forecast_quality(held_out).first()
    assert quality.recall > 0.6 and quality.precision > 2 * quality.failing_share, quality
