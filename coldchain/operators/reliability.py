"""Gateways, alarms and failures: where readings are missing, and what preceded a breakdown."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from coldchain.functions.columns import any_alarm
from coldchain.operators.prepare import QUALITY_START


def gateway_outages(readings: DataFrame, landed: DataFrame, registry: DataFrame) -> DataFrame:
    """Runs of minutes without a reading between two minutes with one, per registered site.

    ``replayed_minutes`` counts the missing minutes that ``landed`` holds. Site ids are compared in
    upper case; rows from before 2024 (reset clocks) don't count. Both tables become one sequence of
    distinct minutes per site, in which each row knows the last covered minute before it, so an
    outage and its replayed minutes are one group. A sequence holds at most one row per minute,
    however many devices report under one id.
    """
    site, minute = F.upper("installation_id").alias("installation_id"), F.date_trunc("minute", "timestamp").alias("minute")
    sites = registry.select(site).distinct()

    def minutes(rows: DataFrame, covered: bool) -> DataFrame:
        dated = rows.where(F.col("timestamp") >= F.lit(QUALITY_START))
        return dated.select(site, minute, F.lit(covered).alias("covered")).join(sites, "installation_id", "left_semi")

    known = minutes(readings, True).union(minutes(landed, False)).groupBy("installation_id", "minute").agg(F.max("covered").alias("covered"))
    earlier = Window.partitionBy("installation_id").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    covered = F.when(F.col("covered"), F.col("minute"))
    runs = (known.withColumn("last", F.max(covered).over(earlier)).where("last IS NOT NULL")
            .groupBy("installation_id", "last").agg(F.min(covered).alias("next"), F.count_if(~F.col("covered")).alias("replayed_minutes"))
            .withColumn("missing_minutes", F.expr("timestampdiff(MINUTE, last, next) - 1")).where("missing_minutes > 0"))
    a_minute = F.expr("INTERVAL 1 MINUTE")
    return runs.select("installation_id", (F.col("last") + a_minute).alias("first_missing"), (F.col("next") - a_minute).alias("last_missing"),
                       "missing_minutes", "replayed_minutes")


def _hours(start: Column | str, end: Column | str) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / F.lit(3_600_000_000)


def alarms_before_failures(failures: DataFrame, readings: DataFrame, hours: int = 24) -> DataFrame:
    """Alarm minutes of the site in the ``hours`` before each failure, and how early the first alarm came.

    Windows are joined to the readings by site and day, so stored readings (with ``event_date``) are
    read for the days of failures only. Equal windows are evaluated once, and readings are reduced to
    minutes before they are counted. A failure without readings has 0 minutes.
    """
    dated = failures.where("failed_at IS NOT NULL")
    begin = F.col("failed_at") - F.expr(f"INTERVAL {hours} HOURS")
    days = F.explode(F.sequence(F.to_date(begin), F.to_date("failed_at")))
    windows = dated.select("installation_id", "failed_at").distinct().withColumn("event_date", days)
    if "event_date" not in readings.columns:
        readings = readings.withColumn("event_date", F.to_date("timestamp"))
    flags = ("alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure")
    before = (readings.select("installation_id", "event_date", "timestamp", *flags).join(windows, ["installation_id", "event_date"])
              .where((F.col("timestamp") >= begin) & (F.col("timestamp") < F.col("failed_at"))))
    minutes = before.groupBy("installation_id", "failed_at", F.date_trunc("minute", "timestamp")).agg(
        *(F.max(f).alias(f) for f in flags), F.min(F.when(any_alarm(), F.col("timestamp"))).alias("first_alarm"))
    found = minutes.groupBy("installation_id", "failed_at").agg(
        F.count("*").alias("reading_minutes"), *(F.count_if(f).alias(f) for f in flags), F.min("first_alarm").alias("first_alarm"))
    count = lambda c: F.coalesce(c, F.lit(0))
    return dated.join(found, ["installation_id", "failed_at"], "left").select(
        "failure_id", "installation_id", "failed_at", "component",
        F.when(F.col("repaired_at") >= F.col("failed_at"), _hours("failed_at", "repaired_at")).alias("repair_hours"),
        count("reading_minutes").alias("reading_minutes"), count("alarm_high_temp").alias("temperature_minutes"),
        count("alarm_low_pressure").alias("low_pressure_minutes"), count("alarm_high_pressure").alias("high_pressure_minutes"),
        _hours("first_alarm", "failed_at").alias("warning_hours"))


def phase_imbalance(readings: DataFrame) -> DataFrame:
    """How unevenly the three phases are loaded per site and UTC day.

    The imbalance of a reading is the greatest distance of a phase current from the mean of the three,
    in percent of that mean. Readings without all three currents, or with a mean of 0 or less, don't count.
    """
    phases = [F.col(f"current_phase_{p}") for p in "abc"]
    a, b, c = phases
    average = (a + b + c) / 3
    used = readings.where((average > 0) & ~F.isnan(average))
    imbalance = F.greatest(*(F.abs(p - average) for p in phases)) / average * 100
    return used.groupBy("installation_id", F.to_date("timestamp").alias("date")).agg(
        F.count("*").alias("readings"), *(F.avg(p).alias(f"avg_phase_{n}") for n, p in zip("abc", phases, strict=True)),
        F.avg(imbalance).alias("avg_imbalance_pct"), F.max(imbalance).alias("max_imbalance_pct"))


def ingestion_delays(readings: DataFrame, lookback_days: int = 7) -> DataFrame:
    """How late readings arrive, per UTC day of arrival and source, in hours.

    The median and the 99th percentile are delays that occur, exact to 0.01% of the rows.
    ``beyond_lookback`` counts readings that a load looking back ``lookback_days`` would miss.
    """
    used = readings.where((F.col("timestamp") >= F.lit(QUALITY_START)) & F.col("ingestion_timestamp").isNotNull())
    arrived = F.to_date("ingestion_timestamp")
    rows = used.select(arrived.alias("arrival_date"), "source_system", _hours("timestamp", "ingestion_timestamp").alias("delay"),
                       (F.date_diff(arrived, F.to_date("timestamp")) > lookback_days).alias("missed"))
    return rows.groupBy("arrival_date", "source_system").agg(
        F.count("*").alias("readings"), F.percentile_approx("delay", 0.5, 10_000).alias("median_delay_hours"),
        F.percentile_approx("delay", 0.99, 10_000).alias("p99_delay_hours"), F.max("delay").alias("max_delay_hours"),
        F.count_if("missed").alias("beyond_lookback"))
