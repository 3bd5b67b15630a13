"""Small reading, registry and KPI frames built from a few fields per row."""

from __future__ import annotations

import datetime as dt

from coldchain.sources import schemas as S

T0 = dt.datetime(2025, 1, 10, 0, 0, tzinfo=dt.timezone.utc)

_READING_DEFAULTS = dict(
    installation_id="A", temp_evaporator=-1.0, temp_suction=-3.0, temp_discharge=70.0, temp_ambient=20.0,
    temp_cabinet=4.0, pressure_suction=2.5, pressure_discharge=13.0, power_consumption_kw=4.0,
    energy_consumption_kwh=0.0, current_phase_a=6.0, current_phase_b=6.0, current_phase_c=6.0, voltage=220.0,
    power_factor=0.88, compressor_status=True, defrost_cycle_active=False, door_open=False,
    alarm_high_temp=False, alarm_low_pressure=False, alarm_high_pressure=False, data_quality="good",
    gateway_connection_status="online", source_system="test",
)


def readings(spark, rows: list[dict]):
    """One reading per dict; ``minute`` sets the time (minutes after T0)."""
    out = []
    for i, r in enumerate(rows):
        r = dict(r)
        minute = r.pop("minute", i)
        ts = r.pop("timestamp", T0 + dt.timedelta(minutes=minute))
        full = {**_READING_DEFAULTS, "measurement_id": f"m{i:06d}", "timestamp": ts,
                "ingestion_timestamp": (ts or T0) + dt.timedelta(minutes=1), **r}
        out.append(tuple(full[c] for c in S.READING_COLUMNS))
    return spark.createDataFrame(out, S.READINGS)


def registry(spark, rows: list[dict]):
    defaults = dict(installation_id="A", cabinet_type="fruit", target_operation_temp=4.0, square_meters=100.0, city="C",
                    is_active=True)
    out = [tuple({**defaults, **r}.get(c) for c in S.REGISTRY_COLUMNS) for r in rows]
    return spark.createDataFrame(out, S.REGISTRY)


def kpis(spark, rows: list[dict]):
    defaults = dict(report_month=dt.date(2024, 10, 1), energy_per_sqm=1.0, total_energy_kwh=100.0,
                    avg_power_kw=4.0, compressor_runtime_hours=100.0, compressor_cycles=50,
                    temp_deviation_hours=1.0, cop_estimated=3.0, energy_efficiency_ratio=1.0,
                    data_completeness_pct=99.0, alarm_count=0, calculation_source="test")
    out = []
    for i, r in enumerate(rows):
        full = {**defaults, "kpi_id": f"k{i}", "calculated_at": T0, **r}
        out.append(tuple(full.get(c) for c in S.KPI_COLUMNS))
    return spark.createDataFrame(out, S.KPI)
