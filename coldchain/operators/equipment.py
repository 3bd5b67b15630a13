"""Runs of equipment and sensors, minute by minute.

Readings are reduced to one row per site and UTC minute before anything is put in order, so however many
devices report under one id, an ordered sequence holds at most one row per minute of history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.operators.prepare import QUALITY_START
from coldchain.sources.schemas import READINGS

#: Equipment and the flag that tells whether it is on.
EQUIPMENT = {"compressor": "compressor_status", "defrost": "defrost_cycle_active", "door": "door_open"}
SENSORS = tuple(f.name for f in READINGS.fields if isinstance(f.dataType, T.DoubleType))


def operating_cycles(readings: DataFrame, registry: DataFrame) -> DataFrame:
    """Every compressor run, defrost and door opening of the registered sites.

    A minute is on if any reading has the flag true, off if any has it false, else unknown. A cycle is an
    unbroken run of on minutes; ``is_complete`` tells that the minutes just before and after are off, so
    no missing data cut it. Energy is the sum of each minute's greatest power / 60.
    """
    power, cabinet = F.col("power_consumption_kw"), F.col("temp_cabinet")
    sites = registry.select("installation_id").distinct()
    minutes = (readings.where(F.col("timestamp") >= F.lit(QUALITY_START)).join(sites, "installation_id", "left_semi")
               .groupBy("installation_id", F.date_trunc("minute", "timestamp").alias("minute"))
               .agg(*(F.max(flag).alias(name) for name, flag in EQUIPMENT.items()),
                    F.max(F.nanvl(power, F.lit(None))).alias("power"), F.max(F.when(cabinet.between(-40, 10), cabinet)).alias("cabinet")))
    order = Window.partitionBy("installation_id").orderBy("minute")
    a_minute = F.expr("INTERVAL 1 MINUTE")

    def off(neighbour, name: str, minute):
        """Whether ``name`` was off in the neighbouring row, and that is the very next minute."""
        return F.coalesce((neighbour("minute").over(order) == minute) & ~neighbour(name).over(order), F.lit(False))

    states = F.array(*(F.struct(F.lit(name).alias("equipment"), F.col(name).alias("is_on"), F.col(f"{name}_before").alias("before"), F.col(f"{name}_after").alias("after"))
                       for name in EQUIPMENT))
    known = minutes.withColumns({f"{n}_before": off(F.lag, n, F.col("minute") - a_minute) for n in EQUIPMENT}
                                | {f"{n}_after": off(F.lead, n, F.col("minute") + a_minute) for n in EQUIPMENT})
    on = known.select("installation_id", "minute", "power", "cabinet", F.inline(states)).where("is_on")
    place = F.row_number().over(Window.partitionBy("installation_id", "equipment").orderBy("minute"))
    runs = on.withColumn("run", F.unix_seconds("minute") / 60 - place)  # the same throughout a run
    return runs.groupBy("installation_id", "equipment", "run").agg(
        F.min("minute").alias("started_at"), F.max("minute").alias("ended_at"), F.count("*").alias("minutes"),
        (F.min_by("before", "minute") & F.max_by("after", "minute")).alias("is_complete"),
        (F.sum("power") / 60).alias("energy_kwh"), F.max("cabinet").alias("max_temp_cabinet")).drop("run")


def sensor_health(readings: DataFrame) -> DataFrame:
    """Missing values of each site's sensors, and the longest time each stood still.

    ``stuck_minutes`` is the length of the longest series of successive minutes in which all values are
    the same number; minutes without a value are passed over. All sensors of a minute stay in one row.
    """
    minute = ["installation_id", "minute"]
    values = (readings.select("installation_id", F.date_trunc("minute", "timestamp").alias("minute"), *(F.nanvl(s, F.lit(None).cast("double")).alias(s) for s in SENSORS))
              .repartition(*minute))  # most minutes hold one reading, so summing up before this would only widen the rows
    ranges = values.groupBy(*minute).agg(F.count("*").alias("n"), *(f(s).alias(f"{s}_{name}") for name, f in (("n", F.count), ("low", F.min), ("high", F.max)) for s in SENSORS))
    # The number that a sensor showed throughout the minute; NaN if it showed several, NULL if none.
    shown = {s: F.when(F.col(f"{s}_low") == F.col(f"{s}_high"), F.col(f"{s}_low")).when(F.col(f"{s}_n") > 0, float("nan")) for s in SENSORS}
    minutes = ranges.select(*minute, "n", *(f"{s}_n" for s in SENSORS), *(c.alias(s) for s, c in shown.items()))
    order = Window.partitionBy("installation_id").orderBy("minute")
    so_far, before = (order.rowsBetween(Window.unboundedPreceding, end) for end in (Window.currentRow, -1))
    placed = minutes.select("*", *(F.count(s).over(so_far).alias(f"{s}_place") for s in SENSORS), *(F.last(s, ignorenulls=True).over(before).alias(f"{s}_last") for s in SENSORS))
    # A run begins where the number changes; its length so far is counted from the place before.
    begins = {s: F.when(F.col(s).isNotNull() & ~F.col(s).eqNullSafe(F.col(f"{s}_last")), F.col(f"{s}_place") - 1) for s in SENSORS}
    runs = placed.select("*", *(F.max(c).over(so_far).alias(f"{s}_begin") for s, c in begins.items()))
    length = {s: F.when(F.col(s) != float("nan"), F.col(f"{s}_place") - F.col(f"{s}_begin")) for s in SENSORS}
    sites = runs.groupBy("installation_id").agg(F.sum("n").alias("readings"), *(F.sum(f"{s}_n").alias(f"{s}_n") for s in SENSORS), *(F.max(c).alias(f"{s}_stuck") for s, c in length.items()))
    per_sensor = (F.struct(F.lit(s).alias("sensor"), "readings", (F.col("readings") - F.col(f"{s}_n")).alias("missing"), F.coalesce(f"{s}_stuck", F.lit(0)).alias("stuck_minutes")) for s in SENSORS)
    return sites.select("installation_id", F.inline(F.array(*per_sensor)))
