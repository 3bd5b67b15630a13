"""Read-only report jobs: each takes a session and a folder of tables.

The folder holds ``<table>.parquet`` for the five telemetry tables. Every
job reads whole tables and returns a lazy DataFrame; nothing is collected.
Parameters that the reports take (an ``as_of`` clock, a period) default to
the end of the loaded data's span and can be passed explicitly.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coldchain.operators import energy as E
from coldchain.operators import equipment as Q
from coldchain.operators import failure_model as FM
from coldchain.operators import gold_reports as G
from coldchain.operators import health as H
from coldchain.operators import kpis as K
from coldchain.operators import operations as O
from coldchain.operators import prepare as P
from coldchain.operators import reliability as L
from coldchain.plans.maintenance import export_report_csv as export_csv
from coldchain.session import new_run_dir
from coldchain.sources import schemas as S
from coldchain.sources.tables import Tables

#: Clock of the loaded data: readings run up to the start of this day (UTC).
AS_OF_DATE = dt.date(2025, 2, 24)
AS_OF = dt.datetime(2025, 2, 24, tzinfo=dt.timezone.utc)
#: Default period of the daily operation report.
PERIOD = (dt.date(2025, 1, 13), dt.date(2025, 2, 23))


# Monthly KPIs -------------------------------------------------------------

def monthly_kpis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.monthly_kpis(t.readings, t.registry)


def quality_gated_monthly_kpis(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    t = Tables(spark, folder)
    return K.monthly_kpis(P.quality_filter(t.readings, as_of), t.registry)


def kpi_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return K.kpi_scorecard(t.readings, t.registry)


# Registry and stored KPIs ---------------------------------------------------

def list_installations(spark: SparkSession, folder: str) -> DataFrame:
    return G.list_installations(Tables(spark, folder).registry)


def cabinet_summary(spark: SparkSession, folder: str) -> DataFrame:
    return G.cabinet_summary(Tables(spark, folder).registry)


def kpi_overview(spark: SparkSession, folder: str) -> DataFrame:
    return G.kpi_overview(Tables(spark, folder).kpis)


def kpi_performance(spark: SparkSession, folder: str) -> DataFrame:
    return G.kpi_performance(Tables(spark, folder).kpis)


def efficiency_ranking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return G.efficiency_ranking(t.kpis, t.registry)


def improvement_opportunities(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return G.improvement_opportunities(t.kpis, t.registry)


def kpis_with_metadata(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return G.kpis_with_metadata(t.kpis, t.registry)


def benchmarking(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return G.benchmarking(t.kpis, t.registry)


def fleet_totals(spark: SparkSession, folder: str) -> DataFrame:
    return G.fleet_totals(kpis_with_metadata(spark, folder))


def energy_by_city(spark: SparkSession, folder: str) -> DataFrame:
    return G.energy_by_city(kpis_with_metadata(spark, folder))


def intensity_trend(spark: SparkSession, folder: str) -> DataFrame:
    return G.intensity_trend(kpis_with_metadata(spark, folder))


# Operations over readings -----------------------------------------------------

def hourly_profile(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.hourly_profile(t.readings, t.registry)


def daily_defrost(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.daily_defrost(t.readings, t.registry)


def zscore_anomalies(spark: SparkSession, folder: str) -> DataFrame:
    return O.zscore_anomalies(Tables(spark, folder).readings)


def temp_compliance_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.temp_compliance_monthly(t.readings, t.registry)


def temp_compliance_hourly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.temp_compliance_hourly(t.readings, t.registry)


def temp_compliance_summary(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.temp_compliance_summary(t.readings, t.registry)


def defrost_efficiency_monthly(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.defrost_efficiency_monthly(t.readings, t.registry)


def defrost_energy_daily(spark: SparkSession, folder: str) -> DataFrame:
    return O.defrost_energy_daily(Tables(spark, folder).readings)


def defrost_summary(spark: SparkSession, folder: str) -> DataFrame:
    return O.defrost_summary(Tables(spark, folder).readings)


def rolling_spikes(spark: SparkSession, folder: str) -> DataFrame:
    return O.rolling_spikes(Tables(spark, folder).readings)


def hourly_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return O.hourly_metrics(Tables(spark, folder).readings)


def hourly_metrics_all_hours(spark: SparkSession, folder: str) -> DataFrame:
    return O.hourly_metrics(Tables(spark, folder).readings, every=None, energy="delta")


def alarm_analysis(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.alarm_analysis(t.readings, t.registry)


def daily_energy_intensity(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return O.daily_energy_intensity(t.readings, t.registry)


def period_report(spark: SparkSession, folder: str, start: dt.date = PERIOD[0],
                  end: dt.date = PERIOD[1]) -> DataFrame:
    return O.period_report(Tables(spark, folder).readings, start, end)


# Preparing readings -------------------------------------------------------------

def quality_filter(spark: SparkSession, folder: str, as_of: dt.datetime = AS_OF) -> DataFrame:
    return P.quality_filter(Tables(spark, folder).readings, as_of)


def derive_alarms(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.derive_alarms(t.readings, t.registry)


def integrate_energy(spark: SparkSession, folder: str) -> DataFrame:
    return P.integrate_energy(Tables(spark, folder).readings)


def estimate_phase_currents(spark: SparkSession, folder: str) -> DataFrame:
    return P.estimate_phase_currents(Tables(spark, folder).readings)


def enrich_raw_readings(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.enrich_raw_readings(t.readings, t.registry)


def combine_batches(spark: SparkSession, folder: str) -> DataFrame:
    t = Tables(spark, folder)
    return P.combine_batches(t.readings, t.staging)


def deduplicate_readings(spark: SparkSession, folder: str) -> DataFrame:
    return P.deduplicate_readings(Tables(spark, folder).readings)


def select_incremental_batch(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE,
                             lookback_days: int = 7) -> DataFrame:
    t = Tables(spark, folder)
    return P.select_incremental_batch(t.staging, t.watermarks, as_of, lookback_days=lookback_days)


def months_to_recompute(spark: SparkSession, folder: str, as_of: dt.date = AS_OF_DATE,
                        lookback_days: int = 7) -> DataFrame:
    return P.months_touched(select_incremental_batch(spark, folder, as_of, lookback_days))


def dedupe_kpi_history_rows(spark: SparkSession, folder: str) -> DataFrame:
    """The repaired KPI rows, without writing them."""
    return G.latest_per_site_month(Tables(spark, folder).kpis)


# Exports and counts -----------------------------------------------------------

def export_report_csv(spark: SparkSession, folder: str, start: dt.date = PERIOD[0], end: dt.date = PERIOD[1],
                      path: str | None = None) -> DataFrame:
    """Export the period report as CSV under ``path`` (default: a new run folder)."""
    out = path or f"{new_run_dir(spark, 'export')}/period_report"
    return export_csv(Tables(spark, folder).readings, out, start, end)


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Rows of each table of the folder, every repeated row counted."""
    t = Tables(spark, folder)
    parts = [t.table(n).agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(n).alias("table_name"), "row_count")
             for n in S.ALL_TABLES]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def automatic_alerts(spark: SparkSession, folder: str, gap_minutes: int = 5) -> DataFrame:
    """Alarm episodes per site and type, the rows an alerting service pushes to operators."""
    t = Tables(spark, folder)
    return O.alarm_episodes(t.readings, t.registry, gap_minutes=gap_minutes)


def failure_prediction(spark: SparkSession, folder: str) -> DataFrame:
    """Daily failure-risk score per registered site from its own trailing baseline."""
    t = Tables(spark, folder)
    return H.failure_risk(t.readings, t.registry)


# Gateways, alarms and failures ---------------------------------------------------

def gateway_outages(spark: SparkSession, folder: str) -> DataFrame:
    """Stretches without readings per registered site, and how much of each the landed batch fills."""
    t = Tables(spark, folder)
    return L.gateway_outages(t.readings, t.staging, t.registry)


def alarms_before_failures(spark: SparkSession, folder: str) -> DataFrame:
    """Alarms of the site in the day before each equipment failure."""
    t = Tables(spark, folder)
    return L.alarms_before_failures(t.failures, t.readings)


def phase_imbalance(spark: SparkSession, folder: str) -> DataFrame:
    """How unevenly each site's three phases are loaded, per day."""
    return L.phase_imbalance(Tables(spark, folder).readings)


def failure_forecast(spark: SparkSession, folder: str, known_at: dt.datetime = AS_OF - dt.timedelta(days=14)) -> DataFrame:
    """Hourly risk of a failure within two days, by a model trained on what was known at ``known_at``.

    Covers the site-hours from then on, none of which the model has seen.
    """
    t = Tables(spark, folder)
    registered = t.readings.join(t.registry.select("installation_id").distinct(), "installation_id", "left_semi")
    signs = FM.signs_of_failure(registered, t.failures)
    return FM.forecast(signs, FM.fit(signs, known_at), known_at)


def ingestion_delays(spark: SparkSession, folder: str) -> DataFrame:
    """How late readings arrive, per day and source."""
    return L.ingestion_delays(Tables(spark, folder).readings)


def sensor_health(spark: SparkSession, folder: str) -> DataFrame:
    """Missing values and standstill of each site's sensors."""
    return Q.sensor_health(Tables(spark, folder).readings)


def weather_adjusted_power(spark: SparkSession, folder: str) -> DataFrame:
    """Each site's daily power against its own baseline for the day's temperature."""
    return E.weather_adjusted_power(Tables(spark, folder).readings)
