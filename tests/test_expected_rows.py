"""Reports on a few rows whose results were worked out by hand.

Site A is registered twice, B lacks a city, a target and an area, and C isn't registered at all.
"""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from coldchain.operators import gold_reports as G
from coldchain.operators import operations as O
from coldchain.plans import reports as R
from coldchain.session import shared_dir
from coldchain.sources import schemas as S
from rows import T0, kpis, readings, registry

OCT, SEP = dt.date(2024, 10, 1), dt.date(2024, 9, 1)


@pytest.fixture()
def sites(spark):
    return registry(spark, [
        {"installation_id": "A", "cabinet_type": "meat", "city": "Salta"},
        {"installation_id": "A", "cabinet_type": "meat", "city": "Jujuy", "square_meters": 300.0, "target_operation_temp": None},
        {"installation_id": "B", "city": None, "square_meters": 0.0, "is_active": None, "target_operation_temp": 1.0}])


@pytest.fixture()
def stored(spark):
    return kpis(spark, [
        {"installation_id": "A", "energy_per_sqm": 10.0, "compressor_runtime_hours": 84.0, "energy_efficiency_ratio": 0.95, "total_energy_kwh": 100.126},
        {"installation_id": "B", "energy_per_sqm": None, "energy_efficiency_ratio": None, "total_energy_kwh": None},
        {"installation_id": "B", "report_month": SEP, "energy_per_sqm": 10.9, "energy_efficiency_ratio": 0.9499, "alarm_count": None},
        {"installation_id": "C", "report_month": SEP, "energy_per_sqm": 1.005, "energy_efficiency_ratio": 1.05}])


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_registry_reports(sites):
    assert rows(G.list_installations(sites)) == rows(sites) and G.list_installations(sites).count() == 3
    assert rows(G.cabinet_summary(sites)) == [("meat", 2, 200.0, 4.0)]


def test_kpi_overview(stored):
    assert [tuple(r) for r in G.kpi_overview(stored).collect()] == [
        ("B", SEP, 10.9, 100.0, 100.0, None), ("C", SEP, 1.0, 100.0, 100.0, 0),
        ("A", OCT, 10.0, 100.13, 84.0, 0), ("B", OCT, None, None, 100.0, 0)]


def test_kpi_performance(stored):
    assert [tuple(r) for r in G.kpi_performance(stored).collect()] == [
        ("B", None, None, "inefficient"), ("C", 1.0, 1.05, "inefficient"), ("A", 10.0, 0.95, "normal"), ("B", 10.9, 0.95, "excellent")]


def test_efficiency_ranking(stored, sites):
    found = G.efficiency_ranking(stored, sites)
    got = rows(found.select("installation_id", "city", "kWh_per_sqm_month", "efficiency_rank", "ratio_vs_best", "uptime_percentage", "performance_category"))
    assert got == [("A", "Jujuy", 10.0, 2, 1.0, 50.0, "normal"), ("A", "Salta", 10.0, 2, 1.0, 50.0, "normal"),
                   ("B", None, 10.9, 4, 1.09, 59.5, "normal"), ("B", None, None, 1, None, 59.5, "inefficient")]


def test_dashboard_totals(stored, sites):
    view = G.kpis_with_metadata(stored, sites)
    assert rows(G.energy_by_city(view)) == [("Jujuy", "Jujuy, Argentina", 100.126), ("Salta", "Salta, Argentina", 100.126), (None, None, 200.0)]
    assert rows(G.intensity_trend(view)) == [(OCT, 10.0), (SEP, pytest.approx(5.9525))]


def test_hourly_temperature_compliance(spark, sites):
    warm = [{"temp_cabinet": 6.5}] + [{"temp_cabinet": 6.0}] * 8 + [{"temp_cabinet": None}] * 2
    other = [{"installation_id": "B", "minute": 24 * 60 + i, "temp_cabinet": t} for i, t in enumerate([3.5, 1.0])]
    found = O.temp_compliance_hourly(readings(spark, warm + other + [{"installation_id": "C"}]), sites)
    assert rows(found) == [
        ("A", 0, 6.06, 4.0, 2.06, 9.09, "attention"), ("A", 0, 6.06, None, None, 0.0, "normal"), ("B", 0, 2.25, 1.0, 1.25, 50.0, "critical")]


def test_daily_reports(spark, sites):
    r = readings(spark, [
        {"minute": 0, "power_consumption_kw": 60.0, "energy_consumption_kwh": 5.0}, {"minute": 1, "power_consumption_kw": None, "energy_consumption_kwh": 9.0, "compressor_status": False},
        {"minute": 1440, "power_consumption_kw": 30.0, "compressor_status": None}, {"installation_id": "B"}, {"installation_id": "C", "energy_consumption_kwh": None}])
    day, after = T0.date(), T0.date() + dt.timedelta(days=1)
    assert rows(O.daily_energy_intensity(r, sites)) == [
        ("A", day, pytest.approx(1 / 300)), ("A", day, 0.01), ("A", after, pytest.approx(0.5 / 300)), ("A", after, 0.005), ("B", day, None)]
    assert rows(O.period_report(r, day, day)) == [("A", day, 4.0, 1 / 60, 1 / 60, 2), ("B", day, 0.0, 1 / 60, 0.0, 1), ("C", day, None, 1 / 60, 0.0, 1)]


def test_row_counts(spark, tmp_path, sites, stored):
    tables = {S.REGISTRY_TABLE: sites, S.KPI_TABLE: stored, S.READINGS_TABLE: readings(spark, [{}, {}]).union(readings(spark, [{}]))}
    for name in S.ALL_TABLES:
        tables.get(name, spark.createDataFrame([], S.SCHEMAS[name])).write.parquet(f"{tmp_path}/{name}.parquet")
    assert dict(rows(R.table_row_counts(spark, str(tmp_path)))) == {
        S.REGISTRY_TABLE: 3, S.KPI_TABLE: 4, S.READINGS_TABLE: 3, S.STAGING_TABLE: 0, S.WATERMARK_TABLE: 0}


def test_building_a_ranking_writes_nothing(spark, stored, sites):
    files = lambda: set(Path(shared_dir(spark).removeprefix("file:")).rglob("*"))
    before = files()
    for df in (G.efficiency_ranking(stored, sites), G.benchmarking(stored, sites)):
        assert df.count() > 0
    assert files() == before
