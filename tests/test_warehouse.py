"""Round trips through stored tables: loads, promotion, refresh, expiry, restatement."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coldchain.plans import maintenance as M
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse
from rows import T0, kpis, readings, registry


@pytest.fixture()
def wh(spark):
    w = Warehouse.fresh(spark, "test")
    w.create_tables()
    return w


def test_setup_is_idempotent_and_declares_layout(spark, wh):
    first = sorted(map(tuple, M.setup_tables(wh).collect()))
    second = sorted(map(tuple, M.setup_tables(wh).collect()))
    assert first == second
    cols = {(r.table_name, r.column_name): r for r in M.setup_tables(wh).collect()}
    assert cols[("sensor_measurements", "event_date")].is_partition_column
    assert cols[("sensor_measurements_staging", "event_date")].is_partition_column
    assert cols[("kpi_energy_monthly", "report_month")].is_partition_column
    assert cols[("installation_metadata", "square_meters")].is_required
    assert not cols[("installation_metadata", "city")].is_required
    assert cols[("sensor_measurements", "timestamp")].data_type == "timestamp"
    described = {r.column_name: r.description for r in M.describe_columns(wh).collect()}
    assert described["power_consumption_kw"] == "Instantaneous power in kW"


def test_load_twice_doubles_rows(spark, wh):
    batch = readings(spark, [{"temp_cabinet": float(i)} for i in range(20)])
    first = M.load_readings_batch(wh, batch).first()
    second = M.load_readings_batch(wh, batch).first()
    assert (first.rows_loaded, first.total_rows, second.total_rows) == (20, 20, 40)
    assert first.avg_temp_cabinet == second.avg_temp_cabinet == 9.5


def test_register_refuses_missing_required_value(spark, wh):
    ok = registry(spark, [{"installation_id": "A"}])
    M.register_installations(wh, ok, T0)
    bad = registry(spark, [{"installation_id": "B"}, {"installation_id": None}])
    with pytest.raises(M.RequiredValueMissing):
        M.register_installations(wh, bad, T0)
    rows = wh.table(S.REGISTRY_TABLE).collect()
    assert [r.installation_id for r in rows] == ["A"]
    assert rows[0].gateway_model == "SIMATIC IOT2040" and rows[0].created_at == T0.replace(tzinfo=None)


def test_promote_once_with_new_columns(spark, wh):
    wh.append(S.READINGS_TABLE, readings(spark, [{}]))
    staged = readings(spark, [{}, {}, {"temp_cabinet": 50.0}]).withColumn("firmware_version", F.lit("2.1")) \
        .withColumn("compressor_speed_pct", F.lit(80.0))
    as_of = T0 + dt.timedelta(days=1)
    first = M.promote_staged_readings(wh, as_of, staged)
    assert sorted(r.measurement_id for r in first.collect()) == ["m000001"]
    assert M.promote_staged_readings(wh, as_of, staged).count() == 0
    stored = {r.measurement_id: r.firmware_version for r in wh.table(S.READINGS_TABLE).collect()}
    assert stored == {"m000000": None, "m000001": "2.1"}


def test_monthly_job_replaces_only_computed_months(spark, wh):
    wh.append(S.REGISTRY_TABLE, registry(spark, [{}]))
    wh.append(S.READINGS_TABLE, readings(spark, [{"energy_consumption_kwh": float(i)} for i in range(10)]))
    wh.append(S.KPI_TABLE, kpis(spark, [{"installation_id": "A", "report_month": dt.date(2025, 1, 1)},
                                        {"installation_id": "X", "report_month": dt.date(2024, 10, 1)},
                                        {"installation_id": "X", "report_month": dt.date(2024, 10, 1)}]))
    M.monthly_kpi_job(wh, T0)
    M.monthly_kpi_job(wh, T0)
    rows = wh.table(S.KPI_TABLE).collect()
    jan = [r for r in rows if r.report_month == dt.date(2025, 1, 1)]
    assert len(jan) == 1 and jan[0].calculation_source == "spark" and jan[0].total_energy_kwh == 9.0
    assert len([r for r in rows if r.report_month == dt.date(2024, 10, 1)]) == 2


def test_restate_touches_one_month(spark, wh):
    wh.append(S.KPI_TABLE, kpis(spark, [
        {"installation_id": "A", "energy_per_sqm": 1.0, "energy_efficiency_ratio": 7.0},
        {"installation_id": "B", "energy_per_sqm": 3.0, "energy_efficiency_ratio": 7.0},
        {"installation_id": "A", "report_month": dt.date(2024, 9, 1), "energy_efficiency_ratio": 7.0}]))
    got = {(r.installation_id, r.report_month): r.energy_efficiency_ratio for r in M.restate_kpi_month(wh).collect()}
    assert got[("A", dt.date(2024, 10, 1))] == 0.5 and got[("B", dt.date(2024, 10, 1))] == 1.5
    assert got[("A", dt.date(2024, 9, 1))] == 7.0


def test_retention_drops_old_days(spark, wh):
    old = dt.datetime(2000, 1, 3, tzinfo=dt.timezone.utc)
    wh.append(S.READINGS_TABLE, readings(spark, [{"timestamp": old}, {}, {}]))
    stats = M.retention_maintenance(wh, dt.date(2025, 2, 24)).collect()
    assert [(s.partition_id, s.total_rows) for s in stats] == [("20250110", 2)]
    assert wh.table(S.READINGS_TABLE).count() == 2


def test_dedupe_history_keeps_latest_and_is_idempotent(spark, wh):
    wh.append(S.KPI_TABLE, kpis(spark, [{"installation_id": "A", "calculated_at": T0, "total_energy_kwh": 1.0},
                                        {"installation_id": "A", "calculated_at": T0 + dt.timedelta(days=1),
                                         "total_energy_kwh": 2.0}]))
    once = [r.total_energy_kwh for r in M.dedupe_kpi_history(wh).collect()]
    assert once == [2.0]
    assert [r.total_energy_kwh for r in M.dedupe_kpi_history(wh).collect()] == [2.0]


def test_export_round_trip(spark, tmp_path):
    r = readings(spark, [{"energy_consumption_kwh": float(i)} for i in range(5)])
    back = M.export_report_csv(r, str(tmp_path / "report"), T0.date(), T0.date()).collect()
    assert len(back) == 1 and back[0].readings == 5 and back[0].total_energy_kwh == 4.0
    header = next((tmp_path / "report").glob("part-*.csv")).read_text().splitlines()[0]
    assert header == "installation_id,date,total_energy_kwh,compressor_on_hours,compressor_off_hours,readings"


def test_update_month_assigns_columns_in_one_partition(spark, wh):
    wh.append(S.KPI_TABLE, kpis(spark, [{"installation_id": "A"},
                                        {"installation_id": "A", "report_month": dt.date(2024, 9, 1)}]))
    out = M.update_month(wh, dt.date(2024, 10, 1), {"calculation_source": F.lit("manual")}).collect()
    got = {r.report_month: r.calculation_source for r in out}
    assert got == {dt.date(2024, 10, 1): "manual", dt.date(2024, 9, 1): "test"}


def test_land_batch_adds_new_columns(spark, wh):
    batch = readings(spark, [{}]).withColumn("firmware_version", F.lit("3.0"))
    M.land_batch(wh, batch)
    assert wh.table(S.STAGING_TABLE).first().firmware_version == "3.0"


def test_rejected_rows_are_kept_as_often_as_they_landed(spark, wh):
    batch = readings(spark, [{}, {"temp_cabinet": 11.0, "data_quality": "GOOD"}, {"measurement_id": "m000001"}, {"power_consumption_kw": float("nan")}])
    batch = batch.union(batch).withColumn("pressure_oil", F.lit(1.5)).withColumn(
        "installation_id", F.when(F.col("measurement_id") == "m000000", F.lit(None)).otherwise(F.col("installation_id")))
    want = sorted(2 * [("m000000", "missing_key"), ("m000001", "temp_cabinet,data_quality"), ("m000003", "power")])
    as_of = T0 + dt.timedelta(days=1)
    for _ in range(2):
        M.promote_staged_readings(wh, as_of, batch)
        assert sorted((r.measurement_id, r.reasons) for r in M.rejected_readings(wh, as_of, batch).collect()) == want
    kept = spark.table(wh.name(M.REJECTED_TABLE)).collect()
    assert sorted((r.measurement_id, r.reasons) for r in kept) == want and {r.pressure_oil for r in kept} == {1.5}
    M.rejected_readings(wh, as_of, readings(spark, [{"timestamp": None}]))
    assert spark.table(wh.name(M.REJECTED_TABLE)).count() == 7


def test_conforming_stores_rows_without_a_key(spark, wh):
    M.land_batch(wh, readings(spark, [{}, {"measurement_id": None}, {"timestamp": None}]))
    for _ in range(2):
        assert [r.measurement_id for r in M.conform_readings(wh, T0).collect()] == ["m000000"]
    assert {r.reasons for r in spark.table(wh.name(M.REJECTED_TABLE)).collect()} == {"missing_key"}
    assert spark.table(wh.name(M.REJECTED_TABLE)).count() == 2


def test_landing_twice_keeps_one_batch(spark, wh):
    for n in (3, 2, 2):
        M.land_batch(wh, readings(spark, [{"minute": 2000 * i} for i in range(n)]))
        assert wh.table(S.STAGING_TABLE).count() == n


def test_silver_holds_one_valid_reading_per_minute(spark, wh):
    late = T0 + dt.timedelta(days=2)
    wh.append(S.REGISTRY_TABLE, registry(spark, [{}, {}, {"installation_id": "B"}]))
    wh.append(S.READINGS_TABLE, readings(spark, [
        {"minute": 0, "ingestion_timestamp": None}, {"minute": 0, "temp_ambient": float("nan")}, {"minute": 0, "temp_cabinet": 99.0, "ingestion_timestamp": late},
        {"installation_id": "X"}, {"installation_id": "B", "minute": 3000}, {"installation_id": "B", "minute": 3000}, {"minute": 3001, "data_quality": "bad"}]))
    want = {("A", "m000001"), ("B", "m000005")}
    for _ in range(2):
        got = M.build_silver_readings(wh, late + dt.timedelta(days=9)).collect()
        assert {(r.installation_id, r.measurement_id) for r in got} == want and len(got) == 2
    assert {r.temp_ambient for r in got} == {None, 20.0}
    new = readings(spark, [{"measurement_id": "new", "minute": 3002, "installation_id": "B"}])
    wh.append(S.READINGS_TABLE, new)
    before = {r[0] for r in spark.table(wh.name(M.SILVER_TABLE)).select("_metadata.file_path").distinct().collect()}
    M.build_silver_readings(wh, late + dt.timedelta(days=9), new.select(F.to_date("timestamp").alias("event_date")))
    after = {r[0] for r in spark.table(wh.name(M.SILVER_TABLE)).select("_metadata.file_path").distinct().collect()}
    assert spark.table(wh.name(M.SILVER_TABLE)).count() == 3 and len(before & after) == 1


def test_refresh_recomputes_promoted_months_only(spark, wh, monkeypatch):
    day = dt.date(2025, 3, 1)
    wh.append(S.REGISTRY_TABLE, registry(spark, [{}]))
    wh.append(S.KPI_TABLE, kpis(spark, [{}, {"report_month": dt.date(2025, 1, 1)}]))
    M.land_batch(wh, readings(spark, [{"energy_consumption_kwh": float(i), "timestamp": T0 + dt.timedelta(days=30 + i)} for i in range(3)]))
    with monkeypatch.context() as m:  # the first run stops after the rows were promoted
        m.setattr(M, "monthly_kpi_job", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            M.end_to_end_refresh(wh, day, T0)
    assert wh.table(S.WATERMARK_TABLE).count() == 0
    counts = [{r.table_name: r.row_count for r in M.end_to_end_refresh(wh, day, T0).collect()} for _ in range(2)]
    assert counts[0] == counts[1] and counts[0][S.READINGS_TABLE] == 3
    stored = {r.report_month: r.calculation_source for r in wh.table(S.KPI_TABLE).collect()}
    assert stored == {dt.date(2024, 10, 1): "test", dt.date(2025, 1, 1): "test", dt.date(2025, 2, 1): "spark"}
    (mark,) = wh.table(S.WATERMARK_TABLE).collect()
    assert mark.rows_loaded == 3 and mark.last_processed == (T0 + dt.timedelta(days=32, minutes=1)).replace(tzinfo=None)


def test_month_without_readings_loses_its_kpis(spark, wh):
    wh.append(S.REGISTRY_TABLE, registry(spark, [{}]))
    wh.append(S.KPI_TABLE, kpis(spark, [{"installation_id": "A"}]))
    M.monthly_kpi_job(wh, T0, spark.createDataFrame([(dt.date(2024, 10, 1),)], "report_month date"))
    assert wh.table(S.KPI_TABLE).count() == 0


def test_export_keeps_white_space_and_quotes(spark, tmp_path):
    names = ["A ", " A", 'A "b", c']
    r = readings(spark, [{"installation_id": n} for n in names])
    back = M.export_report_csv(r, str(tmp_path / "report"), T0.date(), T0.date()).collect()
    assert sorted(x.installation_id for x in back) == sorted(names)


def test_dedupe_rewrites_only_days_with_repeats(spark, wh):
    day = dt.timedelta(days=1)
    rows = [{"timestamp": T0}, {"timestamp": T0 + day}, {"timestamp": T0 + 2 * day, "measurement_id": "m000001"}]
    wh.append(S.READINGS_TABLE, readings(spark, rows))

    def files():
        found = wh.table(S.READINGS_TABLE).select("event_date", "_metadata.file_path").distinct().collect()
        return {r.event_date: r.file_path for r in found}
    before = files()
    got = M.deduplicate_readings(wh).collect()
    assert sorted((r.measurement_id, r.timestamp.day) for r in got) == [("m000000", 10), ("m000001", 12)]
    after = files()
    assert after[T0.date()] == before[T0.date()] and len(after) == 2


@pytest.mark.parametrize("at_hand", [0, 10])
def test_dedupe_leaves_other_rows_where_they_are(spark, wh, monkeypatch, at_hand):
    monkeypatch.setattr(M, "REPEATS_AT_HAND", at_hand)
    rows = [{"minute": i, "installation_id": f"S{i % 3}"} for i in range(30)]
    later = [{**r, "ingestion_timestamp": T0 + dt.timedelta(days=9), "temp_cabinet": 9.0} for r in rows[:2]]
    wh.append(S.READINGS_TABLE, readings(spark, rows))
    wh.append(S.READINGS_TABLE, readings(spark, later))
    real, laid_out = Warehouse._layout, []
    monkeypatch.setattr(Warehouse, "_layout", lambda self, table, df: laid_out.append(table) or real(self, table, df))
    got = M.deduplicate_readings(wh).collect()
    assert sorted((r.measurement_id, r.temp_cabinet) for r in got) == [(f"m{i:06d}", 9.0 if i < 2 else 4.0) for i in range(30)]
    assert bool(laid_out) == (at_hand < 2)  # all rows are dealt anew only if too many are repeated


def test_load_keeps_nan_and_runs_get_their_own_id(spark, wh):
    M.load_readings_batch(wh, readings(spark, [{"temp_cabinet": float("nan")}]))
    assert wh.table(S.READINGS_TABLE).filter("isnan(temp_cabinet)").count() == 1
    for _ in range(2):
        M.record_watermark(wh, T0, 1, T0)
    assert wh.table(S.WATERMARK_TABLE).select("run_id").distinct().count() == 2
