"""Hand-computed cases for the KPI and report formulas, bands and boundaries."""

from __future__ import annotations

import datetime as dt

import pytest

from coldchain.operators import gold_reports as G
from coldchain.operators import kpis as K
from coldchain.operators import operations as O
from coldchain.operators import prepare as P
from rows import T0, kpis, readings, registry


def one(df):
    rows = df.collect()
    assert len(rows) == 1, rows
    return rows[0]


def test_cycle_counts_round_half_away(spark):
    # 180 compressor minutes -> 1.5 cycles -> 2; 300 -> 2.5 -> 3; 30 defrost minutes -> 1.5 -> 2.
    reg = registry(spark, [{"installation_id": "A"}, {"installation_id": "B"}])
    r = readings(spark, [{"installation_id": "A", "defrost_cycle_active": i < 30} for i in range(180)]
                 + [{"installation_id": "B"} for _ in range(300)])
    got = {x.installation_id: x for x in K.monthly_kpis(r, reg).collect()}
    assert got["A"].compressor_cycles == 2 and got["B"].compressor_cycles == 3
    assert got["A"].defrost_cycles_count == 2


def test_defrost_count_is_fractional_in_daily_and_monthly_defrost(spark):
    reg = registry(spark, [{"installation_id": "A"}])
    r = readings(spark, [{"defrost_cycle_active": i < 30} for i in range(100)])
    assert one(O.daily_defrost(r, reg)).defrost_count == 1.5
    assert one(O.defrost_efficiency_monthly(r, reg)).defrost_cycles_count == 1.5


def test_out_of_range_is_strict_and_null_counts_in_denominator(spark):
    reg = registry(spark, [{"target_operation_temp": 4.0}])
    r = readings(spark, [{"temp_cabinet": 6.0}, {"temp_cabinet": 6.25}, {"temp_cabinet": None}])
    row = one(O.temp_compliance_monthly(r, reg))
    assert row.temp_out_of_range_pct == pytest.approx(33.33)


@pytest.mark.parametrize("n_out, status, impact", [(1, "acceptable", "adequate"), (2, "problem", "monitor")])
def test_compliance_boundaries_at_5_and_10_percent(spark, n_out, status, impact):
    reg = registry(spark, [{"target_operation_temp": 4.0}])
    r = readings(spark, [{"temp_cabinet": 10.0 if i < n_out else 4.0} for i in range(20)])
    row = one(O.temp_compliance_monthly(r, reg))
    assert (row.compliance_status, row.impact_assessment) == (status, impact)
    summary = {m.metric: m.value for m in O.temp_compliance_summary(r, reg).collect()}
    assert summary["sites_compliant"] == "0" and summary["sites_needing_attention"] == "0"


def test_compressor_never_on(spark):
    reg = registry(spark, [{}])
    r = readings(spark, [{"compressor_status": False, "power_consumption_kw": 0.0} for _ in range(10)])
    assert one(K.monthly_kpis(r, reg)).cop_estimated is None
    row = one(O.defrost_efficiency_monthly(r, reg))
    assert row.defrost_efficiency_ratio is None and row.efficiency_status == "inefficient"


def test_day_without_defrost(spark):
    reg = registry(spark, [{}])
    r = readings(spark, [{"energy_consumption_kwh": float(i)} for i in range(10)])
    e = one(O.defrost_energy_daily(r))
    assert e.defrost_energy_kwh is None and e.energy_impact_assessment == "low"
    d = one(O.daily_defrost(r, reg))
    assert d.defrost_count == 0 and d.defrost_evaluation == "too_few"


def test_meter_reset_gives_full_range(spark):
    reg = registry(spark, [{}])
    r = readings(spark, [{"energy_consumption_kwh": v} for v in (100.0, 110.0, 0.0, 5.0)])
    assert one(K.monthly_kpis(r, reg)).total_energy_kwh == 110.0


def test_hourly_view_sums_the_meter_and_keeps_every_sixth_hour(spark):
    r = readings(spark, [{"minute": 360 + i, "energy_consumption_kwh": v} for i, v in enumerate((10.0, 11.0, 12.0))]
                 + [{"minute": 420 + i, "energy_consumption_kwh": 20.0} for i in range(3)])
    row = one(O.hourly_metrics(r))
    assert row.total_energy_kwh == 33.0
    hours = O.hourly_metrics(r, every=None, energy="delta").orderBy("hour").collect()
    assert [h.total_energy_kwh for h in hours] == [2.0, 0.0]


def test_zscore_single_outlier(spark):
    r = readings(spark, [{"power_consumption_kw": 4.0} for _ in range(10)] + [{"power_consumption_kw": 40.0}])
    row = one(O.zscore_anomalies(r))
    assert row.power_zscore == 3.02 and row.anomaly_type == "power"


def test_zscore_constant_series_has_no_anomaly(spark):
    r = readings(spark, [{} for _ in range(10)])
    assert O.zscore_anomalies(r).count() == 0


def test_rolling_spike_uses_the_row_and_30_before(spark):
    r = readings(spark, [{"temp_cabinet": 0.0} for _ in range(30)] + [{"temp_cabinet": 6.0}])
    row = one(O.rolling_spikes(r))
    assert row.temp_deviation == pytest.approx(6.0 - 6.0 / 31)
    assert round(row.temp_deviation, 2) == 5.81


def test_benchmark_ties_share_rank_and_single_site_month(spark):
    reg = registry(spark, [{"installation_id": s} for s in "ABCD"])
    k = kpis(spark, [{"installation_id": "A", "energy_per_sqm": 1.0}, {"installation_id": "B", "energy_per_sqm": 1.0},
                     {"installation_id": "C", "energy_per_sqm": 2.0},
                     {"installation_id": "D", "energy_per_sqm": 5.0, "report_month": dt.date(2024, 11, 1)}])
    got = {x.installation_id: x for x in G.benchmarking(k, reg).collect()}
    assert [got[s].efficiency_rank for s in "ABC"] == [1, 1, 3]
    assert got["A"].performance_status == got["B"].performance_status == "leader"
    assert got["D"].efficiency_rank == 1 and got["D"].z_score is None


def test_single_site_month_ratio_is_one(spark):
    reg = registry(spark, [{}])
    r = readings(spark, [{"energy_consumption_kwh": float(i)} for i in range(5)])
    assert one(K.monthly_kpis(r, reg)).energy_efficiency_ratio == 1.0


def test_improvement_recommendations_in_order(spark):
    reg = registry(spark, [{"installation_id": f"S{i}"} for i in range(6)])
    cases = [(6, 11, 101, 1), (5, 11, 101, 1), (5, 10, 101, 1), (5, 10, 100, 1), (5, 10, 100, 2)]
    rows = [{"installation_id": "S5", "energy_per_sqm": 0.5}]
    rows += [{"installation_id": f"S{i}", "energy_per_sqm": 1.0 + i, "alarm_count": a, "temp_deviation_hours": float(d),
              "compressor_cycles": c, "cop_estimated": float(cop)} for i, (a, d, c, cop) in enumerate(cases)]
    got = {x.installation_id: x.recommendation for x in G.improvement_opportunities(kpis(spark, rows), reg).collect()}
    assert [got[f"S{i}"] for i in range(5)] == ["many_alarms", "adjust_setpoint", "too_many_cycles", "low_cop", "normal"]


@pytest.mark.parametrize("counts, expected", [((3, 3, 0), "low_pressure"), ((3, 0, 3), "high_pressure"),
                                              ((3, 2, 2), "temperature")])
def test_primary_alarm_type_ties(spark, counts, expected):
    ht, lp, hp = counts
    rows = ([{"alarm_high_temp": True} for _ in range(ht)] + [{"alarm_low_pressure": True} for _ in range(lp)]
            + [{"alarm_high_pressure": True} for _ in range(hp)])
    r = readings(spark, rows)
    assert one(O.alarm_analysis(r, registry(spark, [{}]))).primary_alarm_type == expected


def test_one_row_with_all_three_alarms_counts_once(spark):
    r = readings(spark, [{"alarm_high_temp": True, "alarm_low_pressure": True, "alarm_high_pressure": True}])
    assert one(O.alarm_analysis(r, registry(spark, [{}]))).total_alarms == 1
    assert one(K.monthly_kpis(r, registry(spark, [{}]))).alarm_count == 1


def test_shifts(spark):
    hours = [5, 6, 14, 15, 22, 23]
    r = readings(spark, [{"minute": h * 60, "alarm_low_pressure": True} for h in hours])
    got = {x.hour_of_day: x.shift for x in O.alarm_analysis(r, registry(spark, [{}])).collect()}
    assert [got[h] for h in hours] == ["night", "morning", "morning", "afternoon", "afternoon", "night"]


def test_site_scopes(spark):
    reg = registry(spark, [{"installation_id": "ACTIVE"}, {"installation_id": "INACTIVE", "is_active": False}])
    r = readings(spark, [{"installation_id": s, "alarm_low_pressure": True} for s in ("ACTIVE", "INACTIVE", "ORPHAN")])
    assert {x.installation_id for x in K.monthly_kpis(r, reg).collect()} == {"ACTIVE"}
    assert {x.installation_id for x in O.hourly_profile(r, reg).collect()} == {"ACTIVE", "INACTIVE"}
    assert {x.installation_id for x in O.alarm_analysis(r, reg).collect()} == {"ACTIVE", "INACTIVE", "ORPHAN"}
    assert {m.metric: m.value for m in O.defrost_summary(r).collect()}["sites_analyzed"] == "3"


def test_month_boundary_is_utc(spark):
    reg = registry(spark, [{}])
    r = readings(spark, [{"timestamp": dt.datetime(2025, 1, 31, 23, 59, tzinfo=dt.timezone.utc)},
                         {"timestamp": dt.datetime(2025, 2, 1, 0, 0, tzinfo=dt.timezone.utc)}])
    assert K.monthly_kpis(r, reg).count() == 2


def test_empty_input_summaries(spark):
    r = readings(spark, [{}]).limit(0)
    reg = registry(spark, [{}])
    for df in (O.temp_compliance_summary(r, reg), O.defrost_summary(r)):
        values = [m.value for m in df.collect()]
        assert values == ["0", "0", "0", None]
    assert O.temp_compliance_monthly(r, reg).count() == 0


def test_summary_text_has_no_trailing_zero(spark):
    # 20 defrost minutes at each of two sites: mean cycles 1 -> "1"; then 1.5 -> "1.5".
    r = readings(spark, [{"installation_id": s, "defrost_cycle_active": True} for s in "AB" for _ in range(20)])
    assert {m.metric: m.value for m in O.defrost_summary(r).collect()}["avg_defrost_cycles"] == "1"
    r2 = readings(spark, [{"installation_id": "A", "defrost_cycle_active": True} for _ in range(30)])
    assert {m.metric: m.value for m in O.defrost_summary(r2).collect()}["avg_defrost_cycles"] == "1.5"


def test_quality_filter_bounds_and_exact_labels(spark):
    as_of = dt.datetime(2025, 2, 24, tzinfo=dt.timezone.utc)
    rows = [{"temp_cabinet": -40.0}, {"temp_cabinet": 10.0}, {"temp_cabinet": 10.5}, {"temp_cabinet": float("nan")},
            {"power_consumption_kw": -0.1}, {"data_quality": "GOOD"}, {"data_quality": "good "},
            {"data_quality": "suspect"}, {"data_quality": None},
            {"timestamp": dt.datetime(2000, 1, 3, tzinfo=dt.timezone.utc)}, {"timestamp": as_of}]
    kept = P.quality_filter(readings(spark, rows), as_of).count()
    assert kept == 4
    twice = P.quality_filter(P.quality_filter(readings(spark, rows), as_of), as_of).count()
    assert twice == kept


def test_phase_currents_equal_and_floored(spark):
    r = readings(spark, [{"power_consumption_kw": 10.0}, {"power_consumption_kw": -1.0}, {"power_consumption_kw": None}])
    got = sorted(P.estimate_phase_currents(r).collect(), key=lambda x: x.measurement_id)
    assert got[0].current_phase_a == pytest.approx(10_000 / (3 ** 0.5 * 220 * 0.88) / 3)
    assert got[0].current_phase_a == got[0].current_phase_b == got[0].current_phase_c
    assert got[1].current_phase_a == 0.0 and got[2].current_phase_a is None


def test_derive_alarms_two_sided_and_suction_based(spark):
    reg = registry(spark, [{"target_operation_temp": 4.0}])
    r = readings(spark, [{"temp_cabinet": -1.5, "pressure_suction": 1.4}, {"temp_cabinet": 9.5, "pressure_suction": 4.6},
                         {"installation_id": "ORPHAN"}])
    got = sorted(P.derive_alarms(r, reg).collect(), key=lambda x: x.measurement_id)
    assert (got[0].alarm_high_temp, got[0].alarm_low_pressure, got[0].alarm_high_pressure) == (True, True, False)
    assert (got[1].alarm_high_temp, got[1].alarm_low_pressure, got[1].alarm_high_pressure) == (True, False, True)
    assert got[2].alarm_high_temp is None


def test_integrate_energy_meter_never_falls_for_nonnegative_power(spark):
    r = readings(spark, [{"power_consumption_kw": float(i % 5)} for i in range(200)]
                 + [{"power_consumption_kw": None, "minute": 500}])
    rows = sorted(P.integrate_energy(r).collect(), key=lambda x: (x.timestamp, x.measurement_id))
    meters = [x.energy_consumption_kwh for x in rows]
    assert all(a <= b for a, b in zip(meters, meters[1:]))
    assert meters[-1] == pytest.approx(sum(i % 5 for i in range(200)) / 60)


def test_deduplicate_keeps_latest_and_is_idempotent(spark):
    base = readings(spark, [{"temp_cabinet": 1.0}, {"temp_cabinet": 2.0}])
    later = base.limit(1).withColumn("ingestion_timestamp", base.ingestion_timestamp + dt.timedelta(hours=1)) \
        .withColumn("temp_cabinet", base.temp_cabinet * 0 + 9.0)
    both = base.unionByName(later).unionByName(base)
    once = P.deduplicate_readings(both)
    got = {x.measurement_id: x.temp_cabinet for x in once.collect()}
    assert got == {"m000000": 9.0, "m000001": 2.0}
    assert sorted(map(tuple, P.deduplicate_readings(once).collect())) == sorted(map(tuple, once.collect()))


def test_merge_is_insert_only_and_repeatable(spark):
    stored = readings(spark, [{"temp_cabinet": 1.0}])
    # m000000 is stored already; m000001 arrives twice in the batch.
    batch = readings(spark, [{"temp_cabinet": 5.0}, {}, {}])
    batch = batch.unionByName(batch.filter("measurement_id = 'm000001'"))
    new = P.new_readings(batch, stored)
    assert sorted(x.measurement_id for x in new.collect()) == ["m000001", "m000002"]
    again = P.new_readings(batch, stored.unionByName(new.select(*stored.columns)))
    assert again.count() == 0


def test_select_incremental_batch_first_run_and_watermark(spark):
    from coldchain.sources import schemas as S
    staged = readings(spark, [{"timestamp": T0 + dt.timedelta(days=d)} for d in range(10)])
    empty = spark.createDataFrame([(1, None, 0, T0)], S.WATERMARK)
    as_of = (T0 + dt.timedelta(days=9)).date()
    assert P.select_incremental_batch(staged, empty, as_of, lookback_days=3).count() == 4
    mark = spark.createDataFrame([(1, T0 + dt.timedelta(days=8), 0, T0)], S.WATERMARK)
    assert P.select_incremental_batch(staged, mark, as_of, lookback_days=3).count() == 2


def test_kpi_scorecard_checks(spark):
    reg = registry(spark, [{"installation_id": "M", "cabinet_type": "meat"}])
    r = readings(spark, [{"installation_id": "M", "compressor_status": i < 92, "temp_cabinet": 4.0} for i in range(100)])
    row = one(K.kpi_scorecard(r, reg))
    assert row.intensity_ok is None and row.temp_ok is True and row.uptime_ok is True
    assert row.uptime_pct == 92.0


def test_efficiency_ratios_average_one_per_month(spark):
    reg = registry(spark, [{"installation_id": s, "square_meters": a} for s, a in (("A", 10.0), ("B", 20.0), ("C", 40.0))])
    r = readings(spark, [{"installation_id": s, "energy_consumption_kwh": float(i * (k + 1))}
                         for k, s in enumerate("ABC") for i in range(10)])
    ratios = [x.energy_efficiency_ratio for x in K.monthly_kpis(r, reg).collect()]
    assert sum(ratios) / len(ratios) == pytest.approx(1.0)


def test_results_do_not_depend_on_partitioning(spark):
    reg = registry(spark, [{"installation_id": s} for s in "AB"])
    r = readings(spark, [{"installation_id": "AB"[i % 2], "power_consumption_kw": float(i % 7),
                          "energy_consumption_kwh": float(i)} for i in range(300)])
    a = sorted(map(tuple, K.monthly_kpis(r, reg).collect()))
    b = sorted(map(tuple, K.monthly_kpis(r.repartition(7), reg).collect()))
    assert a == b


def _episodes_brute_force(pdf, gap):
    out = []
    for (site, kind), g in pdf.groupby(["installation_id", "alarm_type"]):
        times = sorted(g["timestamp"])
        start = prev = times[0]
        n = 1
        for t in times[1:]:
            if (t - prev).total_seconds() <= gap * 60:
                n += 1
            else:
                out.append((site, kind, start, prev, n))
                start, n = t, 1
            prev = t
        out.append((site, kind, start, prev, n))
    return sorted(out)


def test_alarm_episodes_match_brute_force(spark):
    import random
    rnd = random.Random(5)
    rows = []
    for i in range(400):
        rows.append({"installation_id": rnd.choice("AB"), "minute": rnd.randint(0, 600),
                     "alarm_high_temp": rnd.random() < 0.3, "alarm_low_pressure": rnd.random() < 0.2,
                     "alarm_high_pressure": None if rnd.random() < 0.1 else rnd.random() < 0.1})
    r = readings(spark, rows)
    got = sorted((x.installation_id, x.alarm_type, x.episode_start, x.episode_last, x.alarm_minutes)
                 for x in O.alarm_episodes(r, registry(spark, [{"installation_id": "A"}])).collect())
    pdf = r.toPandas()
    long = []
    for flag, kind in (("alarm_high_temp", "temperature"), ("alarm_low_pressure", "low_pressure"),
                       ("alarm_high_pressure", "high_pressure")):
        sel = pdf[pdf[flag].eq(True)]
        long += [{"installation_id": s, "alarm_type": kind, "timestamp": t}
                 for s, t in zip(sel["installation_id"], sel["timestamp"])]
    import pandas as pd
    want = _episodes_brute_force(pd.DataFrame(long), 5)
    assert [(a, b, c.replace(tzinfo=None) if c.tzinfo else c, d.replace(tzinfo=None) if d.tzinfo else d, e)
            for a, b, c, d, e in got] == [(a, b, c.to_pydatetime().replace(tzinfo=None),
                                           d.to_pydatetime().replace(tzinfo=None), e) for a, b, c, d, e in want]


@pytest.mark.parametrize("values, digits, want", [
    ([-19.78] * 120 + [-19.79] * 120 + [None], 2, -19.79),  # the mean -19.785 is a tie
    ([2e9, 4e9], 2, 3e9),
    ([1e-8, 1e-8], 8, 1e-8),
    ([1.0, float("nan")], 2, float("nan")),
    ([None], 2, None),
])
def test_reported_means_round_ties_at_any_magnitude(spark, values, digits, want):
    from coldchain.functions.columns import mean, round_half_away

    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = df.agg(round_half_away(mean("x"), digits)).first()[0]
    assert got == want or (got != got and want != want)


def test_failure_risk_matches_brute_force(spark):
    import random
    import numpy as np
    import pandas as pd
    from coldchain.operators.health import INDICATORS, daily_health, failure_risk

    rnd = random.Random(9)
    rows = []
    for day in range(30):
        for m in range(0, 1440, 60):
            worse = day >= 25
            rows.append({"minute": day * 1440 + m, "compressor_status": rnd.random() < (0.95 if worse else 0.6),
                         "power_consumption_kw": rnd.uniform(4, 5) + (3 if worse else 0),
                         "temp_cabinet": 4 + rnd.uniform(-0.5, 0.5) + (2 if worse else 0),
                         "pressure_discharge": 13 + rnd.uniform(0, 1), "pressure_suction": 2.5,
                         "alarm_high_temp": worse and rnd.random() < 0.5})
    r = readings(spark, rows)
    reg = registry(spark, [{"target_operation_temp": 4.0}])
    got = failure_risk(r, reg).toPandas().sort_values("day").reset_index(drop=True)
    d = daily_health(r, reg).toPandas().sort_values("day").reset_index(drop=True)
    score = np.zeros(len(d), dtype=int)
    for ind in INDICATORS:
        prev = d[ind].shift(1).rolling(14, min_periods=1)
        mu, sd, n = prev.mean(), prev.std(), d[ind].shift(1).rolling(14, min_periods=1).count()
        zs = ((d[ind] - mu) / sd).where((n >= 7) & (sd > 0))
        assert np.allclose(got[f"{ind}_z"].astype(float), zs.astype(float), equal_nan=True)
        score += (zs > 2).fillna(False).astype(int).to_numpy()
    assert list(got["risk_score"]) == list(score)
    onset = pd.Timestamp(2025, 2, 4).date()  # the first degraded day
    assert got.loc[got.day == onset, "risk_level"].item() == "at_risk"
    assert (got.loc[got.day < onset, "risk_level"] != "at_risk").all()


def test_failure_risk_ignores_a_repeated_registration_and_counts_days(spark):
    from coldchain.operators.health import failure_risk
    rows = [{"timestamp": T0 + dt.timedelta(days=d), "temp_cabinet": 4.0 + d % 3} for d in (*range(10), 40)]
    r = readings(spark, rows)
    once = sorted(map(str, failure_risk(r, registry(spark, [{}])).collect()))
    assert sorted(map(str, failure_risk(r, registry(spark, [{}, {"city": "D"}])).collect())) == once
    last = failure_risk(r, registry(spark, [{}])).orderBy("day").collect()
    assert last[9].temp_drift_c_z is not None and last[10].temp_drift_c_z is None  # no days within the baseline
