"""Known dashboard figures of a noise-free demo week.

Three sites (fruit 850 m² at 4 °C, meat 720 m² at 2 °C, frozen 950 m² at -18 °C) report one
reading per minute for seven days from 2024-01-01. The compressor is off every 20th minute;
power is the site's base load (4, 5 or 10 kW) while it runs and 0 otherwise; defrost runs
for the first 20 minutes of every 360; the cabinet stays at its base temperature (5, 2.5 and
-18 °C). The dashboard shows 3,035 kWh, 1.18 kWh/m², 455 USD and a COP of 3.87 for that week.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from coldchain.operators import gold_reports as G
from coldchain.operators import kpis as K
from coldchain.operators import operations as O
from coldchain.operators import prepare as P
from coldchain.sources import schemas as S

SITES = [("STORE_ARG_001", "fruit", 4.0, 850.0, 5.0, 4.0),
         ("STORE_ARG_002", "meat", 2.0, 720.0, 2.5, 5.0),
         ("STORE_ARG_003", "frozen", -18.0, 950.0, -18.0, 10.0)]


@pytest.fixture(scope="module")
def demo(spark):
    start = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    sites = spark.createDataFrame([(s, base_t, kw) for s, _, _, _, base_t, kw in SITES],
                                  "installation_id string, base_temp double, base_kw double")
    minutes = spark.range(7 * 24 * 60).withColumnRenamed("id", "m")
    on = (F.col("m") % 20) != 19
    rows = (minutes.crossJoin(F.broadcast(sites))
            .select(F.concat(F.col("installation_id"), F.lit("-"), F.col("m").cast("string")).alias("measurement_id"),
                    "installation_id",
                    (F.lit(start) + F.make_dt_interval(mins=F.col("m"))).alias("timestamp"),
                    F.col("base_temp").alias("temp_cabinet"),
                    F.when(on, F.col("base_kw")).otherwise(F.lit(0.0)).alias("power_consumption_kw"),
                    on.alias("compressor_status"),
                    ((F.col("m") % 360) < 20).alias("defrost_cycle_active"),
                    F.lit(2.5).alias("pressure_suction"), F.lit("good").alias("data_quality"),
                    F.lit(start).alias("ingestion_timestamp")))
    metered = P.integrate_energy(rows).select("measurement_id", "energy_consumption_kwh")
    full = rows.join(metered, "measurement_id")
    reg = spark.createDataFrame([(s, c, t, a) for s, c, t, a, _, _ in SITES],
                                "installation_id string, cabinet_type string, target_operation_temp double, "
                                "square_meters double")
    alarms = P.derive_alarms(full, reg).select("measurement_id", *S.READING_COLUMNS[20:23])
    readings = P.conform(full.join(alarms, "measurement_id"), S.READINGS, keep_extra=False)
    registry = P.conform(reg.withColumn("is_active", F.lit(True)), S.REGISTRY, now=start, keep_extra=False)
    return readings, registry


def test_published_dashboard_figures(spark, demo):
    readings, registry = demo
    k = K.monthly_kpis(readings, registry)
    cards = G.fleet_totals(G.kpis_with_metadata(k, registry)).first()
    assert cards.total_energy_kwh == pytest.approx(3032.4, rel=0.01)
    assert cards.total_energy_kwh == pytest.approx(3035, rel=0.01)
    assert round(cards.avg_energy_intensity, 2) == 1.18
    assert cards.total_cost_usd == pytest.approx(455, rel=0.01)
    assert round(cards.avg_cop, 2) == pytest.approx(3.87, abs=0.01)
    assert cards.cop_target == 3.5


def test_demo_cycle_counts_and_views(spark, demo):
    readings, registry = demo
    k = K.monthly_kpis(readings, registry).collect()
    assert {r.compressor_cycles for r in k} == {80}
    assert {r.defrost_cycles_count for r in k} == {28}
    assert O.hourly_metrics(readings).count() == 84
    assert G.improvement_opportunities(K.monthly_kpis(readings, registry), registry).count() == 0
