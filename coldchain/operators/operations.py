"""Operational reports over the readings.

Where a report's formulas do not need the registry on each reading, the
readings are aggregated first (map-side partial aggregation, then one
shuffle of small partial rows) and the aggregate joins the registry, which
is far smaller than joining every reading. Reports that compare each
reading with its site's target join first; the registry side is broadcast
by Spark when its size is under the threshold.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.columns import (
    any_alarm, bands, exact_quotient, mean, meter_delta, number_text, out_of_range, per_hour, ratio, round_half_away as r,
    round_to_long, share_pct, utc_hour, utc_month,
)
from coldchain.functions.sequence import trailing_mean
from coldchain.operators.kpis import active_sites
from coldchain.sources.schemas import READING_COLUMNS

#: A site's reading order: time, then id; ingestion time and temperature
#: only settle repeated readings that differ (NULLs first).
SPIKE_ORDER = ("timestamp", "measurement_id", "ingestion_timestamp", "temp_cabinet")

_TEMPS = ("temp_cabinet", "temp_evaporator", "temp_suction", "temp_discharge", "temp_ambient")


def hourly_profile(readings: DataFrame, registry: DataFrame, *, peak_factor: float = 1.2,
                   drift_c: float = 3.0) -> DataFrame:
    """Hour-of-day load and temperature profile per registered site."""
    g = (readings.groupBy("installation_id", F.hour("timestamp").alias("hour_of_day"))
         .agg(mean("power_consumption_kw").alias("_power"),
              mean("temp_cabinet").alias("_temp"),
              mean("temp_ambient").alias("_ambient"),
              F.count_if(any_alarm()).alias("_alarms"),
              F.count(F.lit(1)).alias("_n")))
    g = g.withColumn("_site_mean", F.avg("_power").over(Window.partitionBy("installation_id")))
    j = g.join(registry.select("installation_id", "cabinet_type", "target_operation_temp"),
               "installation_id", "inner")
    pattern = F.when(F.col("_power") > F.lit(peak_factor) * F.col("_site_mean"), "peak").otherwise("normal")
    status = F.when(F.abs(F.col("_temp") - F.col("target_operation_temp")) > drift_c, "deviation").otherwise("ok")
    return (j.orderBy("installation_id", "hour_of_day")
            .select("installation_id", "cabinet_type", "hour_of_day",
                    r("_power", 2).alias("avg_power_kw"),
                    r("_temp", 2).alias("avg_temp_cabinet"),
                    r("_ambient", 2).alias("avg_temp_ambient"),
                    r(share_pct("_alarms", "_n"), 2).alias("alarm_rate_pct"),
                    pattern.alias("consumption_pattern"),
                    status.alias("temp_status")))


def daily_defrost(readings: DataFrame, registry: DataFrame, *, defrost_minutes: float = 20.0) -> DataFrame:
    """Daily defrost count per registered site, with power and temperature effects."""
    on = F.col("defrost_cycle_active")
    g = (readings.groupBy("installation_id", F.to_date("timestamp").alias("date"))
         .agg((F.count_if(on) / F.lit(defrost_minutes)).alias("defrost_count"),
              mean(F.when(on, F.col("power_consumption_kw"))).alias("_during"),
              mean(F.when(~on, F.col("power_consumption_kw"))).alias("_normal"),
              mean(F.when(on, F.col("temp_cabinet"))).alias("_temp")))
    j = g.join(registry.select("installation_id", "cabinet_type"), "installation_id", "inner")
    evaluation = F.when(F.col("defrost_count") < 3, "too_few").when(F.col("defrost_count") > 5, "too_many") \
        .otherwise("normal")
    return (j.orderBy("installation_id", "date")
            .select("installation_id", "cabinet_type", "date", "defrost_count",
                    r("_during", 2).alias("power_during_defrost_kw"),
                    r("_normal", 2).alias("power_normal_kw"),
                    r(F.col("_during") - F.col("_normal"), 2).alias("power_increase_kw"),
                    r("_temp", 2).alias("temp_during_defrost"),
                    evaluation.alias("defrost_evaluation")))


def zscore_scores(readings: DataFrame) -> DataFrame:
    """Each reading with its power and temperature z-scores against its site.

    Site statistics are one row per site; Spark broadcasts them when they
    fit the threshold and shuffle-joins (with skew splitting) otherwise.
    """
    stats = readings.groupBy("installation_id").agg(
        F.avg("power_consumption_kw").alias("_pm"), F.stddev_samp("power_consumption_kw").alias("_ps"),
        F.avg("temp_cabinet").alias("_tm"), F.stddev_samp("temp_cabinet").alias("_ts"))
    j = readings.select("installation_id", "timestamp", "measurement_id", "power_consumption_kw",
                        "temp_cabinet").join(stats, "installation_id", "inner")
    return (j.withColumn("power_zscore", ratio(F.col("power_consumption_kw") - F.col("_pm"), "_ps"))
            .withColumn("temp_zscore", ratio(F.col("temp_cabinet") - F.col("_tm"), "_ts")))


def zscore_anomalies(readings: DataFrame, *, z: float = 3.0, limit: int | None = 100) -> DataFrame:
    """Readings more than ``z`` standard deviations from their site's mean.

    Returns the first ``limit`` by site and time (a top-k: each task keeps
    its first ``limit`` and only those are merged), or all with ``limit=None``.
    """
    s = zscore_scores(readings)
    hit = (F.abs(F.col("power_zscore")) > z) | (F.abs(F.col("temp_zscore")) > z)
    kind = F.when(F.abs(F.col("power_zscore")) > z, "power").otherwise("temperature")
    out = s.filter(hit).select(
        "installation_id", "timestamp", "measurement_id",
        r("power_consumption_kw", 2).alias("power_kw"),
        r("temp_cabinet", 2).alias("temp"),
        r("power_zscore", 2).alias("power_zscore"),
        r("temp_zscore", 2).alias("temp_zscore"),
        kind.alias("anomaly_type"))
    out = out.orderBy("installation_id", "timestamp", "measurement_id")
    if limit is not None:
        out = out.limit(limit)
    return out.drop("measurement_id")


def temp_compliance_monthly(readings: DataFrame, registry: DataFrame, *, band_c: float = 2.0) -> DataFrame:
    """Share of time each active site spends outside target +/- ``band_c``, per month."""
    sites = active_sites(registry, "target_operation_temp", "cabinet_type", "city")
    j = readings.select("installation_id", "timestamp", "temp_cabinet").join(sites, "installation_id")
    dev = F.abs(F.col("temp_cabinet") - F.col("target_operation_temp"))
    g = (j.groupBy("installation_id", utc_month().alias("report_month"), "target_operation_temp",
                   "cabinet_type", "city")
         .agg(F.count(F.lit(1)).alias("_n"), F.count_if(out_of_range(band_c)).alias("_out"),
              mean("temp_cabinet").alias("_avg"), mean(dev).alias("_dev"),
              F.stddev_samp("temp_cabinet").alias("_sd")))
    pct = share_pct("_out", "_n")
    hours = per_hour("_out")
    status = bands(pct, [("<", 5, "excellent"), ("<", 10, "acceptable")], "problem")
    impact = (F.when(pct > 10, F.concat(F.lit("product_loss_risk ("), round_to_long(hours).cast("string"),
                                        F.lit(" h)")))
              .when(pct > 5, "monitor").otherwise("adequate"))
    return (g.withColumn("_pct", pct)
            .orderBy(F.col("_pct").desc(), "installation_id")
            .select("installation_id", "cabinet_type", "city", "report_month",
                    r("_pct", 2).alias("temp_out_of_range_pct"),
                    status.alias("compliance_status"),
                    r(hours, 1).alias("hours_out_of_range"),
                    r("_avg", 2).alias("avg_temp_actual"),
                    "target_operation_temp",
                    r("_dev", 2).alias("avg_deviation_celsius"),
                    r("_sd", 2).alias("temp_variability"),
                    impact.alias("impact_assessment")))


def temp_compliance_hourly(readings: DataFrame, registry: DataFrame, *, band_c: float = 2.0) -> DataFrame:
    """Temperature compliance of each registered site by hour of day."""
    sites = registry.select("installation_id", "target_operation_temp")
    j = readings.select("installation_id", "timestamp", "temp_cabinet").join(sites, "installation_id")
    g = (j.groupBy("installation_id", F.hour("timestamp").alias("hour_of_day"), "target_operation_temp")
         .agg(mean("temp_cabinet").alias("_avg"), F.count(F.lit(1)).alias("_n"),
              F.count_if(out_of_range(band_c)).alias("_out")))
    pct = share_pct("_out", "_n")
    status = bands(pct, [(">", 15, "critical"), (">", 8, "attention")], "normal")
    return (g.orderBy("installation_id", "hour_of_day")
            .select("installation_id", "hour_of_day",
                    r("_avg", 2).alias("avg_temp_cabinet"),
                    r("target_operation_temp", 2).alias("target_temp"),
                    r(F.col("_avg") - F.col("target_operation_temp"), 2).alias("deviation"),
                    r(pct, 2).alias("out_of_range_pct"),
                    status.alias("hour_status")))


def _metric_rows(one_row: DataFrame, metrics: list[str]) -> DataFrame:
    """Turn a one-row frame of text columns into (metric, value) rows."""
    return one_row.unpivot([], metrics, "metric", "value")


def temp_compliance_summary(readings: DataFrame, registry: DataFrame, *, band_c: float = 2.0) -> DataFrame:
    """Four fleet compliance figures over all history of the active sites."""
    sites = active_sites(registry, "target_operation_temp")
    j = readings.select("installation_id", "temp_cabinet").join(sites, "installation_id")
    per_site = (j.groupBy("installation_id")
                .agg(F.count(F.lit(1)).alias("_n"), F.count_if(out_of_range(band_c)).alias("_out"))
                .select(share_pct("_out", "_n").alias("share"), "_out"))
    one = per_site.agg(
        F.count(F.lit(1)).cast("string").alias("sites_analyzed"),
        F.count_if(F.col("share") < 5).cast("string").alias("sites_compliant"),
        F.count_if(F.col("share") > 10).cast("string").alias("sites_needing_attention"),
        number_text(exact_quotient(F.sum("_out"), F.count(F.lit(1)) * 60), 1).alias("avg_hours_out_of_range"))
    return _metric_rows(one, ["sites_analyzed", "sites_compliant", "sites_needing_attention",
                              "avg_hours_out_of_range"])


def _defrost_split(on):
    return (mean(F.when(on, F.col("power_consumption_kw"))).alias("_pd"),
            mean(F.when(~on, F.col("power_consumption_kw"))).alias("_pn"))


def defrost_efficiency_monthly(readings: DataFrame, registry: DataFrame, *,
                               defrost_minutes: float = 20.0) -> DataFrame:
    """Defrost time against compressor time per active site and month."""
    sites = active_sites(registry, "cabinet_type", "city")
    cols = ("installation_id", "timestamp", "defrost_cycle_active", "compressor_status", "power_consumption_kw")
    j = readings.select(*cols).join(sites, "installation_id")
    on = F.col("defrost_cycle_active")
    g = (j.groupBy("installation_id", utc_month().alias("report_month"), "cabinet_type", "city")
         .agg(F.count_if(on).alias("_d"), F.count_if(F.col("compressor_status")).alias("_c"), *_defrost_split(on)))
    ratio_ = ratio(per_hour("_d"), per_hour("_c"))
    cycles = F.col("_d") / F.lit(defrost_minutes)
    duration = F.lit(float(defrost_minutes))
    status = bands(ratio_, [("<", 0.1, "excellent"), ("<", 0.2, "normal")], "inefficient")
    frequency = bands(cycles, [("<", 21, "too_few"), (">", 35, "too_many")], "adequate")
    length = bands(duration, [("<", 15, "too_short"), (">", 30, "too_long")], "adequate")
    out = g.select(
        "installation_id", "cabinet_type", "city", "report_month",
        r(ratio_, 3).alias("defrost_efficiency_ratio"),
        status.alias("efficiency_status"),
        r(per_hour("_d"), 2).alias("total_defrost_hours"),
        r(per_hour("_c"), 1).alias("compressor_runtime_hours"),
        cycles.alias("defrost_cycles_count"),
        duration.alias("avg_defrost_duration_min"),
        r("_pd", 2).alias("avg_power_defrost_kw"),
        r("_pn", 2).alias("avg_power_normal_kw"),
        r(F.col("_pd") - F.col("_pn"), 2).alias("power_increase_during_defrost_kw"),
        frequency.alias("cycle_frequency_assessment"),
        length.alias("cycle_duration_assessment"))
    return out.orderBy(F.col("defrost_efficiency_ratio").desc_nulls_last(), "installation_id")


def defrost_energy_daily(readings: DataFrame) -> DataFrame:
    """Share of each site's daily energy spent in defrost."""
    on = F.col("defrost_cycle_active")
    g = (readings.groupBy("installation_id", F.to_date("timestamp").alias("date"))
         .agg(meter_delta().alias("_total"), F.count_if(on).alias("_d"),
              mean(F.when(on, F.col("power_consumption_kw"))).alias("_pd")))
    hours = per_hour("_d")
    energy = F.col("_pd") * hours
    pct = ratio(energy, "_total") * 100
    impact = bands(pct, [(">", 15, "high"), (">", 10, "moderate")], "low")
    return (g.orderBy("installation_id", "date")
            .select("installation_id", "date",
                    r("_total", 2).alias("total_energy_kwh"),
                    r(energy, 2).alias("defrost_energy_kwh"),
                    r(pct, 2).alias("defrost_energy_pct"),
                    r(hours, 2).alias("defrost_hours"),
                    impact.alias("energy_impact_assessment")))


def defrost_summary(readings: DataFrame, *, defrost_minutes: float = 20.0) -> DataFrame:
    """Four fleet defrost figures over all history of every reporting site."""
    per_site = (readings.groupBy("installation_id")
                .agg(F.count_if(F.col("defrost_cycle_active")).alias("_d"),
                     F.count_if(F.col("compressor_status")).alias("_c"))
                .select(ratio(per_hour("_d"), per_hour("_c")).alias("ratio"), "_d"))
    one = per_site.agg(
        F.count(F.lit(1)).cast("string").alias("sites_analyzed"),
        F.count_if(F.col("ratio") < 0.1).cast("string").alias("sites_excellent"),
        F.count_if(F.col("ratio") > 0.2).cast("string").alias("sites_inefficient"),
        number_text(exact_quotient(F.sum("_d"), F.count(F.lit(1)) * F.lit(defrost_minutes)), 1)
        .alias("avg_defrost_cycles"))
    return _metric_rows(one, ["sites_analyzed", "sites_excellent", "sites_inefficient", "avg_defrost_cycles"])


def rolling_spikes(readings: DataFrame, *, preceding: int = 30, threshold_c: float = 5.0) -> DataFrame:
    """Readings more than ``threshold_c`` from the mean of their trailing frame.

    The frame is the row and the ``preceding`` rows before it in the site's
    order by timestamp then measurement_id, whatever the time gaps. It is
    computed on bounded parts of each site's sequence, so a site with a
    huge share of the rows is spread over many tasks.
    """
    dev = F.col("temp_cabinet") - F.col("temp_30min_avg")
    spikes = trailing_mean(readings.select(*READING_COLUMNS), "installation_id",
                           SPIKE_ORDER, "temp_cabinet", "temp_30min_avg",
                           preceding, where=F.abs(dev) > threshold_c)
    return spikes.select(*READING_COLUMNS, "temp_30min_avg", dev.alias("temp_deviation"))


HOURLY_METRIC_COLUMNS = (
    "installation_id", "hour", "avg_temp_cabinet", "avg_temp_evaporator", "avg_temp_suction",
    "avg_temp_discharge", "avg_temp_ambient", "avg_pressure_suction", "avg_pressure_discharge",
    "avg_power_kw", "total_energy_kwh", "compressor_utilization", "defrost_minutes", "alarm_count",
)


def _hour_key(streaming: bool):
    """The clock-hour grouping key: a tumbling window when streaming, so the
    watermark can close it; the truncated hour otherwise."""
    return F.window("timestamp", "1 hour") if streaming else utc_hour().alias("hour")


def _hour_out(streaming: bool):
    return F.col("window.start").alias("hour") if streaming else F.col("hour")


def hourly_metrics(readings: DataFrame, *, every: int | None = 6, energy: str = "sum",
                   streaming: bool = False) -> DataFrame:
    """Per site and clock hour: means, meter energy, utilisation, defrost, alarms.

    ``every=6`` keeps hours 0, 6, 12 and 18 as the dashboard view does; use
    ``None`` for every hour. ``energy="sum"`` sums the cumulative meter as the
    dashboard defines it; ``energy="delta"`` takes the meter's rise instead.
    """
    r_ = readings
    if every and every > 1:
        r_ = r_.filter(F.hour("timestamp") % every == 0)
    meter = F.col("energy_consumption_kwh")
    total = F.sum(meter) if energy == "sum" else meter_delta()
    g = r_.groupBy("installation_id", _hour_key(streaming)).agg(
        *(F.avg(c).alias(f"avg_{c}") for c in _TEMPS),
        F.avg("pressure_suction").alias("avg_pressure_suction"),
        F.avg("pressure_discharge").alias("avg_pressure_discharge"),
        F.avg("power_consumption_kw").alias("avg_power_kw"),
        total.alias("total_energy_kwh"),
        ratio(F.count_if(F.col("compressor_status")), F.count(F.lit(1))).alias("compressor_utilization"),
        F.count_if(F.col("defrost_cycle_active")).alias("defrost_minutes"),
        F.count_if(any_alarm()).alias("alarm_count"))
    return g.select("installation_id", _hour_out(streaming), *HOURLY_METRIC_COLUMNS[2:])


ALARM_ANALYSIS_COLUMNS = (
    "installation_id", "hour", "date", "hour_of_day", "day_name", "city", "cabinet_type",
    "alarm_high_temp_count", "alarm_low_pressure_count", "alarm_high_pressure_count", "total_alarms",
    "alarm_hours", "alarm_severity", "primary_alarm_type", "temp_during_alarm", "pressure_during_alarm",
    "avg_power_kw", "compressor_uptime_pct", "defrost_minutes", "shift",
)


def alarm_hour_aggregates(readings: DataFrame, *, streaming: bool = False) -> DataFrame:
    """Per site and clock hour: alarm counts and conditions (all hours)."""
    ht, lp, hp = (F.col(c) for c in ("alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure"))
    g = readings.groupBy("installation_id", _hour_key(streaming)).agg(
        F.count_if(ht).alias("alarm_high_temp_count"),
        F.count_if(lp).alias("alarm_low_pressure_count"),
        F.count_if(hp).alias("alarm_high_pressure_count"),
        F.count_if(any_alarm()).alias("total_alarms"),
        mean(F.when(ht, F.col("temp_cabinet"))).alias("_temp"),
        mean(F.when(lp, F.col("pressure_suction"))).alias("_pressure"),
        mean("power_consumption_kw").alias("_power"),
        F.count_if(F.col("compressor_status")).alias("_on"),
        F.count(F.lit(1)).alias("_n"),
        F.count_if(F.col("defrost_cycle_active")).alias("defrost_minutes"))
    keep = [c for c in g.columns if c not in ("installation_id", "hour", "window")]
    return g.select("installation_id", _hour_out(streaming), *keep)


def alarm_report(hours: DataFrame, registry: DataFrame) -> DataFrame:
    """Shape per-hour alarm aggregates into the alarm view's rows."""
    g = hours.filter(F.col("total_alarms") > 0)
    j = g.join(registry.select("installation_id", "city", "cabinet_type"), "installation_id", "left")
    total = F.col("total_alarms")
    a, b, c = (F.col(x) for x in ("alarm_high_temp_count", "alarm_low_pressure_count", "alarm_high_pressure_count"))
    primary = F.when((a > b) & (a > c), "temperature").when(b > c, "low_pressure").otherwise("high_pressure")
    hod = F.hour("hour")
    shift = F.when(hod.between(6, 14), "morning").when(hod.between(15, 22), "afternoon").otherwise("night")
    return j.select(
        "installation_id", "hour", F.to_date("hour").alias("date"), hod.alias("hour_of_day"),
        F.date_format("hour", "EEEE").alias("day_name"), "city", "cabinet_type",
        "alarm_high_temp_count", "alarm_low_pressure_count", "alarm_high_pressure_count", "total_alarms",
        r(per_hour(total), 2).alias("alarm_hours"),
        bands(total, [("<=", 5, "minor"), ("<=", 15, "moderate")], "critical").alias("alarm_severity"),
        primary.alias("primary_alarm_type"),
        r("_temp", 2).alias("temp_during_alarm"),
        r("_pressure", 2).alias("pressure_during_alarm"),
        r("_power", 2).alias("avg_power_kw"),
        r(share_pct("_on", "_n"), 1).alias("compressor_uptime_pct"),
        "defrost_minutes",
        shift.alias("shift"))


def alarm_analysis(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every site-hour with at least one alarm, for the maintenance dashboard."""
    return alarm_report(alarm_hour_aggregates(readings), registry)


def daily_energy_intensity(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Daily energy per square metre from instantaneous power (sum / 60)."""
    g = (readings.groupBy("installation_id", F.to_date("timestamp").alias("day"))
         .agg((F.sum("power_consumption_kw") / F.lit(60.0)).alias("_kwh")))
    j = g.join(registry.select("installation_id", "square_meters"), "installation_id", "inner")
    return j.select("installation_id", "day", ratio("_kwh", "square_meters").alias("energy_per_sqm"))


def _day_start(d: dt.date | str) -> F.Column:
    day = dt.date.fromisoformat(d) if isinstance(d, str) else d
    return F.lit(dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc))


def in_days(start: dt.date | str, end: dt.date | str, ts: str = "timestamp") -> F.Column:
    """UTC date of ``ts`` in [start, end], as a range on the raw timestamp.

    A range on the column itself reaches the Parquet reader as a pushed
    filter (row groups are skipped); ``to_date(ts)`` would not.
    """
    end_day = (dt.date.fromisoformat(end) if isinstance(end, str) else end) + dt.timedelta(days=1)
    return (F.col(ts) >= _day_start(start)) & (F.col(ts) < _day_start(end_day))


def period_report(readings: DataFrame, start: dt.date | str, end: dt.date | str) -> DataFrame:
    """Daily energy and compressor on/off time per site for [start, end]."""
    on = F.col("compressor_status")
    return (readings.filter(in_days(start, end))
            .groupBy("installation_id", F.to_date("timestamp").alias("date"))
            .agg(meter_delta().alias("total_energy_kwh"),
                 per_hour(F.count_if(on)).alias("compressor_on_hours"),
                 per_hour(F.count_if(~on)).alias("compressor_off_hours"),
                 F.count(F.lit(1)).alias("readings")))


ALERT_COLUMNS = ("installation_id", "alarm_type", "episode_start", "episode_last", "alarm_minutes",
                 "severity", "city", "cabinet_type")


def alarm_episodes(readings: DataFrame, registry: DataFrame, *, gap_minutes: int = 5) -> DataFrame:
    """Alarm episodes to alert operators: runs of alarm minutes per site and alarm type.

    Alarm rows of one type at one site belong to one episode while each
    follows the previous within ``gap_minutes``. Each episode gives its first
    and last alarm reading, the alarm rows in it and a severity with the
    alarm view's bands (<= 5 minor, <= 15 moderate, else critical).

    Alarm rows are first collapsed to one row per site, type and minute (a
    hash aggregate that combines on the map side, so a site sending many
    rows per minute shrinks before any shuffle); rows of one minute are
    always in one episode. Episodes are then found on the collapsed rows,
    at most one per minute of history, with a lag over the site and type.
    Sites join the registry as in the alarm view.
    """
    kinds = F.array_compact(F.array(
        F.when(F.col("alarm_high_temp"), F.lit("temperature")),
        F.when(F.col("alarm_low_pressure"), F.lit("low_pressure")),
        F.when(F.col("alarm_high_pressure"), F.lit("high_pressure"))))
    typed = readings.select("installation_id", "timestamp", F.explode(kinds).alias("alarm_type"))
    minutes = (typed.groupBy("installation_id", "alarm_type", F.date_trunc("minute", "timestamp").alias("_minute"))
               .agg(F.min("timestamp").alias("_first"), F.max("timestamp").alias("_last"),
                    F.count(F.lit(1)).alias("_n")))
    w = Window.partitionBy("installation_id", "alarm_type").orderBy("_minute")
    prev_last = F.lag("_last").over(w)
    starts = F.when(prev_last.isNull() | (F.col("_first") > prev_last + F.expr(f"INTERVAL {gap_minutes} MINUTES")), 1) \
        .otherwise(0)
    numbered = minutes.withColumn("_start", starts).withColumn(
        "_episode", F.sum("_start").over(w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
    episodes = (numbered.groupBy("installation_id", "alarm_type", "_episode")
                .agg(F.min("_first").alias("episode_start"), F.max("_last").alias("episode_last"),
                     F.sum("_n").alias("alarm_minutes")))
    severity = bands("alarm_minutes", [("<=", 5, "minor"), ("<=", 15, "moderate")], "critical")
    j = episodes.join(registry.select("installation_id", "city", "cabinet_type"), "installation_id", "left")
    return j.select("installation_id", "alarm_type", "episode_start", "episode_last", "alarm_minutes",
                    severity.alias("severity"), "city", "cabinet_type")
