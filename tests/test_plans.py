"""Physical plan checks: one scan, broadcast dimension, pushed filters, no Python UDFs."""

from __future__ import annotations

import datetime as dt
import inspect

import pytest

from coldchain.plans import reports as R


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_monthly_kpis_scans_readings_once_and_broadcasts_registry(spark, data_dir):
    plan = _plan(R.monthly_kpis(spark, f"{data_dir}/sf0.01"))
    assert plan.count("sensor_measurements.parquet") == 1
    assert "BroadcastHashJoin" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_period_report_pushes_time_range_to_parquet(spark, data_dir):
    df = R.period_report(spark, f"{data_dir}/sf0.01", dt.date(2025, 2, 1), dt.date(2025, 2, 7))
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in plan


def test_reports_read_only_needed_columns(spark, data_dir):
    plan = _plan(R.defrost_summary(spark, f"{data_dir}/sf0.01"))
    read = plan[plan.index("ReadSchema:"):].split("\n")[0]
    assert "temp_cabinet" not in read and "defrost_cycle_active" in read


_PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                 "FlatMapCoGroupsInPandas", "PythonUDF")
# Reports that write files when called are left out; the rest only build a plan here.
_WRITES = {"export_report_csv"}
_REPORTS = sorted(
    name for name, fn in inspect.getmembers(R, inspect.isfunction)
    if fn.__module__ == R.__name__ and not name.startswith("_") and name not in _WRITES)


@pytest.mark.parametrize("name", _REPORTS)
def test_reports_run_on_the_jvm(spark, data_dir, name):
    plan = _plan(getattr(R, name)(spark, f"{data_dir}/sf0.01"))
    assert not [node for node in _PYTHON_NODES if node in plan]
