"""Energy that sites really drew, and power that the weather doesn't explain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.functions.columns import ratio
from coldchain.functions.sequence import DEFAULT_BUCKET_ROWS, steps
from coldchain.operators.prepare import QUALITY_START


def energy_ledger(readings: DataFrame, registry: DataFrame, bucket_rows: int = DEFAULT_BUCKET_ROWS) -> DataFrame:
    """Energy per registered site and UTC day, from the rise of the meter between successive readings.

    A rise spreads evenly over its time, so outages and midnights lose nothing and days without
    readings get their share. A meter that falls below half was reset, and what it shows since counts;
    smaller falls are negative energy. Of several values at one time the greatest counts.
    ``meter_resets`` counts the resets whose step began that day.
    """
    meter = F.col("energy_consumption_kwh")
    used = readings.where((F.col("timestamp") >= F.lit(QUALITY_START)) & meter.isNotNull() & ~F.isnan(meter))
    sites = registry.select("installation_id").distinct()
    values = (used.join(sites, "installation_id", "left_semi").groupBy("installation_id", "timestamp").agg(F.max(meter).alias("meter")))
    step = steps(values, "installation_id", "timestamp", "meter", bucket_rows)
    reset = F.col("to_value") < F.col("from_value") / 2
    begin, end = F.unix_micros("from_time"), F.unix_micros("to_time")
    spread = step.select("installation_id", F.when(reset, F.col("to_value")).otherwise(F.col("to_value") - F.col("from_value")).alias("energy"), reset.alias("reset"),
                         begin.alias("begin"), end.alias("end"), F.to_date("from_time").alias("first"),
                         F.explode(F.sequence(F.to_date("from_time"), F.to_date(F.timestamp_micros(end - 1)))).alias("date"))
    midnight = F.unix_micros(F.col("date").cast("timestamp"))
    share = (F.least("end", midnight + 86_400_000_000) - F.greatest("begin", midnight)) / (F.col("end") - F.col("begin"))
    return spread.groupBy("installation_id", "date").agg(
        F.sum(F.col("energy") * share).alias("energy_kwh"), F.count_if(F.col("reset") & (F.col("first") == F.col("date"))).alias("meter_resets"))


def weather_adjusted_power(readings: DataFrame) -> DataFrame:
    """Each site's daily power against what its own days suggest for the day's ambient temperature.

    The expectation is the line that fits the site's daily means best by least squares; with days
    within 0.01 degrees of each other it is their mean power.
    """
    power, ambient = F.col("power_consumption_kw"), F.col("temp_ambient")
    known = power.isNotNull() & ambient.isNotNull() & ~F.isnan(power) & ~F.isnan(ambient)
    used = readings.where((F.col("timestamp") >= F.lit(QUALITY_START)) & known)
    days = used.groupBy("installation_id", F.to_date("timestamp").alias("date")).agg(F.avg(power).alias("avg_power_kw"), F.avg(ambient).alias("avg_temp_ambient"))
    line = days.groupBy("installation_id").agg(
        F.avg("avg_power_kw").alias("_power"), F.avg("avg_temp_ambient").alias("_ambient"), F.regr_slope("avg_power_kw", "avg_temp_ambient").alias("_slope"),
        (F.max("avg_temp_ambient") - F.min("avg_temp_ambient") >= 0.01).alias("_varies"))
    rise = F.when(F.col("_varies"), F.col("_slope") * (F.col("avg_temp_ambient") - F.col("_ambient"))).otherwise(0.0)
    return (days.join(line, "installation_id").withColumn("expected_power_kw", F.col("_power") + rise)
            .select("installation_id", "date", "avg_power_kw", "avg_temp_ambient", "expected_power_kw", ratio("avg_power_kw", "expected_power_kw").alias("power_ratio")))
