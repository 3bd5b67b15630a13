"""Reports on the site registry and on stored monthly KPI rows.

The KPI table holds one row per site and month, tens of thousands of times
smaller than the readings, so these reports are cheap. The registry join
is left to Spark's size-checked broadcast. Fleet statistics are aggregates
joined back (per month: a table bounded by the number of months, broadcast).
Ranks are distributed (see :mod:`coldchain.functions.ranking`), so neither
the global rank nor a month's rank is computed in a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.columns import bands, ratio, round_half_away as r
from coldchain.functions.ranking import rank
from coldchain.sources.schemas import KPI_COLUMNS


def list_installations(registry: DataFrame) -> DataFrame:
    """The registry exactly as stored."""
    return registry.select("*")


def cabinet_summary(registry: DataFrame) -> DataFrame:
    """Active registrations per cabinet type, with mean area and target."""
    return (registry.filter(F.col("is_active"))
            .groupBy("cabinet_type")
            .agg(F.count(F.lit(1)).alias("num_installations"),
                 F.avg("square_meters").alias("avg_square_meters"),
                 F.avg("target_operation_temp").alias("avg_target_temp"))
            .orderBy("cabinet_type"))


def kpi_overview(k: DataFrame) -> DataFrame:
    """Rounded listing of stored KPIs, by month and site."""
    return (k.orderBy("report_month", "installation_id")
            .select("installation_id", "report_month",
                    r("energy_per_sqm", 2).alias("kWh_per_sqm"),
                    r("total_energy_kwh", 2).alias("total_kwh"),
                    r("compressor_runtime_hours", 1).alias("runtime_hours"),
                    "alarm_count"))


def kpi_performance(k: DataFrame, *, band: float = 0.05) -> DataFrame:
    """Band each KPI row by its efficiency ratio, ``band`` either side of 1."""
    perf = bands("energy_efficiency_ratio", [("<", 1 - band, "excellent"), ("<", 1 + band, "normal")],
                 "inefficient")
    return (k.orderBy(F.col("energy_per_sqm").asc_nulls_first())
            .select("installation_id",
                    r("energy_per_sqm", 2).alias("kWh_per_sqm"),
                    r("energy_efficiency_ratio", 3).alias("efficiency_ratio"),
                    perf.alias("performance")))


def efficiency_ranking(k: DataFrame, registry: DataFrame, *, period_hours: float = 168.0,
                       band: float = 0.10) -> DataFrame:
    """Rank every stored site-month by intensity across all months.

    ``uptime_percentage`` assumes a reporting period of ``period_hours``
    (one week, as the monthly job was first run on weekly data).
    """
    reg = registry.select("installation_id", "cabinet_type", "city")
    j = k.join(reg, "installation_id", "inner")
    best = j.agg(F.min("energy_per_sqm").alias("_best"))
    eps = F.col("energy_per_sqm")
    ranked = (rank(j, "energy_per_sqm", "efficiency_rank")
              .crossJoin(F.broadcast(best))
              .withColumn("_ratio", ratio(eps, "_best")))
    perf = bands("_ratio", [("<", 1 - band, "excellent"), ("<", 1 + band, "normal")], "inefficient")
    return (ranked.orderBy(eps.asc_nulls_first())
            .select("installation_id", "cabinet_type", "city",
                    r(eps, 2).alias("kWh_per_sqm_month"),
                    "efficiency_rank",
                    r("_ratio", 2).alias("ratio_vs_best"),
                    r("compressor_runtime_hours", 1).alias("runtime_hours"),
                    "compressor_cycles",
                    r(F.col("compressor_runtime_hours") * 100 / F.lit(period_hours), 1).alias("uptime_percentage"),
                    "alarm_count",
                    r("temp_deviation_hours", 1).alias("hours_out_of_range"),
                    r("data_completeness_pct", 1).alias("data_quality_pct"),
                    perf.alias("performance_category"),
                    r("avg_power_kw", 2).alias("avg_power_kw"),
                    r("cop_estimated", 2).alias("cop_estimated")))


def improvement_opportunities(k: DataFrame, registry: DataFrame) -> DataFrame:
    """Gap of each site-month to the best intensity of its cabinet type."""
    reg = registry.select("installation_id", "cabinet_type", "square_meters")
    j = k.join(reg, "installation_id", "inner")
    best = j.groupBy("cabinet_type").agg(F.min("energy_per_sqm").alias("_best"))
    gap = F.col("energy_per_sqm") - F.col("_best")
    rec = (F.when(F.col("alarm_count") > 5, "many_alarms")
           .when(F.col("temp_deviation_hours") > 10, "adjust_setpoint")
           .when(F.col("compressor_cycles") > 100, "too_many_cycles")
           .when(F.col("cop_estimated") < 2, "low_cop")
           .otherwise("normal"))
    out = (j.join(best, "cabinet_type", "inner")
           .filter(F.col("energy_per_sqm") > F.col("_best"))
           .select("installation_id", "cabinet_type",
                   r("energy_per_sqm", 2).alias("current_kWh_per_sqm"),
                   r("_best", 2).alias("best_practice_kWh_per_sqm"),
                   r(gap, 2).alias("improvement_potential"),
                   r(gap * F.col("square_meters"), 2).alias("monthly_savings_kwh"),
                   rec.alias("recommendation")))
    return out.orderBy(F.col("improvement_potential").desc())


KPIS_WITH_METADATA_COLUMNS = (
    "installation_id", "month", "total_energy_kwh", "energy_per_sqm", "avg_power_kw",
    "peak_power_kw", "compressor_runtime_hours", "compressor_cycles", "defrost_cycles_count",
    "alarm_count", "temp_deviation_hours", "cop_estimated", "energy_efficiency_ratio", "city",
    "country", "location_full", "cabinet_type", "floor_area_sqm", "target_operation_temp",
    "refrigerant_type", "compressor_model", "installation_date", "energy_intensity",
    "efficiency_category", "estimated_cost_usd",
)


def kpis_with_metadata(k: DataFrame, registry: DataFrame, *, tariff_usd: float = 0.15,
                       country: str = "Argentina") -> DataFrame:
    """Stored KPIs with site details, an intensity band and the energy cost."""
    reg = registry.select("installation_id", "city", "cabinet_type", "square_meters",
                          "target_operation_temp", "controller_model", "installation_date")
    j = k.join(reg, "installation_id", "left")
    category = bands("energy_per_sqm", [("<", 30, "excellent"), ("<", 40, "good"), ("<", 50, "fair")],
                     "improvable")
    return j.select(
        "installation_id", F.col("report_month").alias("month"), "total_energy_kwh", "energy_per_sqm",
        "avg_power_kw", "peak_power_kw", "compressor_runtime_hours", "compressor_cycles",
        "defrost_cycles_count", "alarm_count", "temp_deviation_hours", "cop_estimated",
        "energy_efficiency_ratio", "city",
        F.lit(country).alias("country"),
        F.concat(F.col("city"), F.lit(", " + country)).alias("location_full"),
        "cabinet_type",
        F.col("square_meters").alias("floor_area_sqm"),
        "target_operation_temp",
        F.col("controller_model").alias("refrigerant_type"),
        F.col("controller_model").alias("compressor_model"),
        "installation_date",
        r("energy_per_sqm", 2).alias("energy_intensity"),
        category.alias("efficiency_category"),
        r(F.col("total_energy_kwh") * F.lit(tariff_usd), 2).alias("estimated_cost_usd"),
    )


def benchmarking(k: DataFrame, registry: DataFrame, *, tariff_usd: float = 0.15) -> DataFrame:
    """Benchmark each stored site-month against its month's fleet.

    Month statistics (one row per month, a bounded table) are broadcast
    back; the rank within the month is distributed.
    """
    x = F.col("energy_per_sqm")
    stats = k.groupBy("report_month").agg(
        F.avg(x).alias("_mean"), F.min(x).alias("_best"), F.stddev_samp(x).alias("_sd"))
    ranked = (rank(k, "energy_per_sqm", "efficiency_rank", within=["report_month"])
              .join(F.broadcast(stats), "report_month", "inner"))
    reg = registry.select("installation_id", "city", "cabinet_type", "square_meters")
    j = ranked.join(reg, "installation_id", "left")
    mean, best, sd = F.col("_mean"), F.col("_best"), F.col("_sd")
    savings = (x - best) * F.col("square_meters")
    status = (F.when(F.col("efficiency_rank") == 1, "leader")
              .when(x <= mean, "above_average")
              .when(x <= mean + sd, "below_average")
              .otherwise("needs_attention"))
    return j.select(
        "installation_id", F.col("report_month").alias("month"), "energy_per_sqm", "total_energy_kwh",
        "compressor_runtime_hours", "cop_estimated", "alarm_count", "city", "cabinet_type",
        F.col("square_meters").alias("floor_area_sqm"), "efficiency_rank",
        r(mean, 2).alias("market_avg_energy_per_sqm"),
        r(best, 2).alias("best_performer_energy_per_sqm"),
        r(ratio(x - mean, mean) * 100, 1).alias("variance_from_avg_pct"),
        r(savings, 2).alias("potential_savings_kwh"),
        r(savings * F.lit(tariff_usd), 2).alias("potential_savings_usd"),
        status.alias("performance_status"),
        r(ratio(x - mean, sd), 2).alias("z_score"),
    )


def fleet_totals(v: DataFrame, *, cop_target: float = 3.5) -> DataFrame:
    """Dashboard cards over :func:`kpis_with_metadata` rows (unweighted means)."""
    return v.agg(F.sum("total_energy_kwh").alias("total_energy_kwh"),
                 F.avg("energy_per_sqm").alias("avg_energy_intensity"),
                 F.sum("estimated_cost_usd").alias("total_cost_usd"),
                 F.avg("cop_estimated").alias("avg_cop"),
                 F.lit(cop_target).cast("double").alias("cop_target"))


def energy_by_city(v: DataFrame) -> DataFrame:
    """Total KPI energy per city and full location."""
    return v.groupBy("city", "location_full").agg(F.sum("total_energy_kwh").alias("total_energy_kwh"))


def intensity_trend(v: DataFrame) -> DataFrame:
    """Mean intensity of the KPI rows per month."""
    return v.groupBy("month").agg(F.avg("energy_per_sqm").alias("avg_energy_intensity"))


def latest_per_site_month(k: DataFrame) -> DataFrame:
    """One stored row per (site, month): the one computed last.

    The max of a struct led by ``calculated_at`` is a hash aggregate with
    map-side combine, so a month computed many times shrinks before the
    shuffle and no group is ever collected into one task. Ties on
    ``calculated_at`` are broken by the remaining fields.
    """
    rest = [c for c in KPI_COLUMNS if c not in ("installation_id", "report_month", "calculated_at")]
    latest = F.max(F.struct("calculated_at", *rest)).alias("_row")
    return (k.groupBy("installation_id", "report_month").agg(latest)
            .select("installation_id", "report_month", "_row.*")
            .select(*KPI_COLUMNS))


def restate_efficiency_ratio(k: DataFrame) -> DataFrame:
    """Recompute ``energy_efficiency_ratio`` from the stored intensities of each month.

    Every stored row counts once in its month's unweighted mean.
    """
    x = F.col("energy_per_sqm")
    mean = F.avg(x).over(Window.partitionBy("report_month"))
    return k.withColumn("energy_efficiency_ratio", ratio(x, mean)).select(*KPI_COLUMNS)
