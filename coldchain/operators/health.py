"""Equipment health: a daily failure-risk score per site.

Failing refrigeration equipment shows up in its readings before it stops:
the compressor runs longer for the same job, draws more power while
running, the cabinet drifts from its target, alarms accumulate, and the
discharge-to-suction pressure ratio climbs (fouled condenser, refrigerant
loss). Each day's values of these five indicators are compared with the
same site's previous ``baseline_days`` days; an indicator is raised when
it is more than ``z`` standard deviations worse than that baseline. The
count of raised indicators is the day's risk score.

Days are aggregated first (one row per site and day), so the baseline
window runs over a few hundred rows per site, never over readings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.columns import any_alarm, ratio, share_pct

#: Daily indicators; larger values are worse for every one of them.
INDICATORS = ("duty_pct", "running_power_kw", "temp_drift_c", "alarm_minutes", "pressure_ratio")

RISK_COLUMNS = ("installation_id", "day", "cabinet_type", *INDICATORS,
                *(f"{i}_z" for i in INDICATORS), "risk_score", "risk_level")


def daily_health(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per registered site and UTC day with the five indicators.

    A site registered twice with the same type and target counts once.
    """
    on = F.col("compressor_status")
    g = (readings.groupBy("installation_id", F.to_date("timestamp").alias("day"))
         .agg(F.count_if(on).alias("_on"), F.count(on).alias("_known"),
              F.avg(F.when(on, F.col("power_consumption_kw"))).alias("running_power_kw"),
              F.avg("temp_cabinet").alias("_temp"),
              F.count_if(any_alarm()).alias("alarm_minutes"),
              F.avg("pressure_discharge").alias("_pd"), F.avg("pressure_suction").alias("_ps")))
    j = g.join(registry.select("installation_id", "cabinet_type", "target_operation_temp").distinct(), "installation_id")
    return j.select(
        "installation_id", "day", "cabinet_type", "target_operation_temp",
        share_pct("_on", "_known").alias("duty_pct"),
        "running_power_kw",
        F.abs(F.col("_temp") - F.col("target_operation_temp")).alias("temp_drift_c"),
        F.col("alarm_minutes").cast("double").alias("alarm_minutes"),
        ratio("_pd", "_ps").alias("pressure_ratio"))


def failure_risk(readings: DataFrame, registry: DataFrame, *, baseline_days: int = 14, z: float = 2.0,
                 min_baseline_days: int = 7) -> DataFrame:
    """Daily failure-risk score per registered site.

    For each indicator: its z-score against the site's previous
    ``baseline_days`` days (NULL with fewer than ``min_baseline_days`` days
    of baseline or a zero deviation). ``risk_score`` counts indicators with
    z above ``z``; ``risk_level`` is 'normal' (0), 'watch' (1) or 'at_risk' (2+).
    """
    d = daily_health(readings, registry)
    keys = ["installation_id", "cabinet_type", "target_operation_temp"]
    base = Window.partitionBy(*keys).orderBy(F.unix_date("day")).rangeBetween(-baseline_days, -1)
    cols, flags = [], []
    for ind in INDICATORS:
        mu, sd, n = F.avg(ind).over(base), F.stddev_samp(ind).over(base), F.count(ind).over(base)
        score = F.when((n >= min_baseline_days) & (sd > 0), (F.col(ind) - mu) / sd)
        cols.append(score.alias(f"{ind}_z"))
    scored = d.select("*", *cols)
    for ind in INDICATORS:
        flags.append(F.when(F.col(f"{ind}_z") > z, 1).otherwise(0))
    risk = sum(flags[1:], flags[0])
    level = F.when(risk >= 2, "at_risk").when(risk == 1, "watch").otherwise("normal")
    return scored.select(*RISK_COLUMNS[:-2], risk.alias("risk_score"), level.alias("risk_level"))
