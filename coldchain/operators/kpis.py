"""Monthly energy KPIs per active site, and the target scorecard.

Plan shape: scan readings (only the columns used) -> join the active
registry rows (Spark broadcasts the registry when its size is under the
broadcast threshold, or plans a shuffle join with skew splitting when it is
not) -> partial aggregate per site and month -> shuffle -> final aggregate.
The month's fleet mean is a window over those aggregated rows, so the
readings are scanned once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.columns import (
    any_alarm, meter_delta, out_of_range, per_hour, ratio, round_to_long, share_pct, utc_month,
)

#: Output columns of :func:`monthly_kpis`, in order.
MONTHLY_KPI_COLUMNS = (
    "installation_id", "report_month", "total_energy_kwh", "energy_per_sqm", "avg_power_kw",
    "peak_power_kw", "min_power_kw", "compressor_runtime_hours", "compressor_cycles",
    "defrost_cycles_count", "avg_temp_cabinet", "temp_deviation_hours", "data_completeness_pct",
    "alarm_count", "cop_estimated", "energy_efficiency_ratio",
)

_READING_INPUTS = (
    "installation_id", "timestamp", "energy_consumption_kwh", "power_consumption_kw",
    "compressor_status", "defrost_cycle_active", "temp_cabinet", "data_quality",
    *("alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure"),
)


def active_sites(registry: DataFrame, *extra: str) -> DataFrame:
    """Registry rows with ``is_active`` true (NULL is not active)."""
    cols = ["installation_id", *dict.fromkeys(extra)]
    return registry.filter(F.col("is_active")).select(*cols)


def with_fleet_ratio(k: DataFrame, month: str = "report_month", value: str = "energy_per_sqm",
                     out: str = "energy_efficiency_ratio", *, materialized: bool = False) -> DataFrame:
    """Add ``out``: ``value`` over the unweighted mean of ``value`` in its month.

    By default the mean is a window over the month's site rows: the input is
    already aggregated (one row per site and month), the shuffle is small and
    the readings are scanned once (a separate aggregate joined back would make
    Spark scan them a second time). When ``k`` is ``materialized`` (staged by
    the caller), the month means are an aggregate of it, one row per month
    and broadcast back, so no task holds a whole month.
    """
    if materialized:
        means = k.groupBy(month).agg(F.avg(value).alias("_fleet_mean"))
        return (k.join(F.broadcast(means), month, "left")
                .withColumn(out, ratio(value, "_fleet_mean")).drop("_fleet_mean"))
    mean = F.avg(value).over(Window.partitionBy(month))
    return k.withColumn(out, ratio(F.col(value), mean))


#: Grouping keys of the site-month aggregate behind the monthly KPIs.
SITE_MONTH_KEYS = ("installation_id", "report_month", "square_meters", "target_operation_temp")


def site_month_aggregate(readings: DataFrame, registry: DataFrame, *group_extra: str) -> DataFrame:
    """Readings of active sites aggregated per site, UTC month, area and target.

    Works on a batch or a streaming frame (the registry is a table).
    """
    sites = active_sites(registry, "square_meters", "target_operation_temp", *group_extra)
    joined = readings.select(*_READING_INPUTS).join(sites, "installation_id", "inner")
    keys = ["installation_id", utc_month().alias("report_month"), "square_meters",
            "target_operation_temp", *group_extra]
    return joined.groupBy(*keys).agg(
        meter_delta().alias("total_energy_kwh"),
        F.avg("power_consumption_kw").alias("avg_power_kw"),
        F.max("power_consumption_kw").alias("peak_power_kw"),
        F.min("power_consumption_kw").alias("min_power_kw"),
        F.count_if(F.col("compressor_status")).alias("_on"),
        F.count_if(F.col("defrost_cycle_active")).alias("_defrost"),
        F.count(F.col("compressor_status")).alias("_status_known"),
        F.avg("temp_cabinet").alias("avg_temp_cabinet"),
        F.count_if(out_of_range()).alias("_out"),
        F.count_if(F.col("data_quality") == F.lit("good")).alias("_good"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(any_alarm()).alias("alarm_count"),
    )


def _cop(ambient_c: float = 20.0):
    return F.when(F.col("avg_power_kw") > 0,
                  (F.lit(ambient_c) - F.col("avg_temp_cabinet")) / F.col("avg_power_kw"))


def monthly_kpis(readings: DataFrame, registry: DataFrame, *, cycle_hours: float = 2.0,
                 defrost_minutes: float = 20.0, ambient_c: float = 20.0) -> DataFrame:
    """Fourteen KPIs per active site and UTC month.

    Readings join every active registry row of their exact id, so a site
    registered twice counts each reading twice; unmatched readings drop.
    Groups are (site, month, area, target). ``energy_efficiency_ratio`` is the
    site's intensity over the unweighted mean intensity of the month's rows.
    """
    return finish_monthly_kpis(site_month_aggregate(readings, registry), cycle_hours=cycle_hours,
                               defrost_minutes=defrost_minutes, ambient_c=ambient_c)


def finish_monthly_kpis(agg: DataFrame, *, cycle_hours: float = 2.0, defrost_minutes: float = 20.0,
                        ambient_c: float = 20.0, materialized: bool = False) -> DataFrame:
    """KPI formulas over :func:`site_month_aggregate` rows, with the fleet ratio.

    ``materialized`` says ``agg`` was staged by the caller (see
    :func:`with_fleet_ratio`).
    """
    runtime = per_hour("_on")
    k = agg.select(
        "installation_id", "report_month", "total_energy_kwh",
        ratio("total_energy_kwh", "square_meters").alias("energy_per_sqm"),
        "avg_power_kw", "peak_power_kw", "min_power_kw",
        runtime.alias("compressor_runtime_hours"),
        round_to_long(runtime / F.lit(cycle_hours)).alias("compressor_cycles"),
        round_to_long(F.col("_defrost") / F.lit(defrost_minutes)).alias("defrost_cycles_count"),
        "avg_temp_cabinet",
        per_hour("_out").alias("temp_deviation_hours"),
        share_pct("_good", "_n").alias("data_completeness_pct"),
        "alarm_count",
        _cop(ambient_c).alias("cop_estimated"),
    )
    return with_fleet_ratio(k, materialized=materialized).select(*MONTHLY_KPI_COLUMNS)


def kpi_scorecard(readings: DataFrame, registry: DataFrame, *, ambient_c: float = 20.0) -> DataFrame:
    """Check each active site-month against the published KPI targets.

    Targets: intensity below 30 (fruit) or 40 (frozen), none for other
    types; more than 95% of time in range; defrost time under a tenth of
    compressor time; uptime between 90% and 95% of rows with a known
    compressor state; COP above 2.5. A check on a NULL value is NULL.
    """
    agg = site_month_aggregate(readings, registry, "cabinet_type")
    eps = ratio("total_energy_kwh", "square_meters")
    cop = _cop(ambient_c)
    in_range = share_pct(F.col("_n") - F.col("_out"), "_n")
    defrost_ratio = ratio("_defrost", "_on")
    uptime = share_pct("_on", "_status_known")
    base = agg.select(
        "installation_id", "report_month", "cabinet_type",
        eps.alias("energy_per_sqm"), cop.alias("cop_estimated"),
        in_range.alias("in_range_pct"), defrost_ratio.alias("defrost_ratio"),
        uptime.alias("uptime_pct"),
    )
    ct = F.col("cabinet_type")
    intensity_ok = (F.when(ct == "fruit", F.col("energy_per_sqm") < 30)
                    .when(ct == "frozen", F.col("energy_per_sqm") < 40))
    c = F.col("cop_estimated")
    return base.select(
        "*",
        intensity_ok.alias("intensity_ok"),
        (F.col("in_range_pct") > 95).alias("temp_ok"),
        (F.col("defrost_ratio") < 0.1).alias("defrost_ok"),
        F.col("uptime_pct").between(90, 95).alias("uptime_ok"),
        (c > 2.5).alias("cop_ok"),
        F.when(c >= 3.5, "efficient").when(c >= 2.5, "acceptable").otherwise("inefficient").alias("cop_band"),
    )
