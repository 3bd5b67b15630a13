"""Preparing readings: conform, validate, derive and deduplicate.

All row-wise steps are single ``select``/``filter`` passes. Deduplication
keeps one row per id with a struct max, a hash aggregate that combines on
the map side, so an id repeated many times never lands in one task whole.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.functions.columns import nan_to_null
from coldchain.functions.sequence import running_sum
from coldchain.sources import schemas as S

QUALITY_START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)

#: A site's reading order: time, then id; ingestion time and power only
#: settle repeated readings that differ (NULLs first).
METER_ORDER = ("timestamp", "measurement_id", "ingestion_timestamp", "power_consumption_kw")


def _lit_ts(value: dt.datetime | str) -> Column:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return F.lit(value)


def conform(df: DataFrame, schema: T.StructType, *, now: dt.datetime | str | None = None,
            defaults: dict[str, object] | None = None, keep_extra: bool = True,
            keep_nan: bool = False) -> DataFrame:
    """Cast ``df`` to ``schema`` by column name.

    Declared columns the batch lacks take their default (``S.NOW`` means
    ``now``) or NULL; an explicit NULL stays NULL. NaN in double columns
    becomes NULL unless ``keep_nan``. Columns beyond the schema are kept after it when
    ``keep_extra`` (they are new nullable columns), else dropped.
    """
    defaults = defaults or {}
    now_col = _lit_ts(now) if now is not None else F.current_timestamp()
    present = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name in present:
            c = F.col(f.name).cast(f.dataType)
        else:
            d = defaults.get(f.name)
            c = now_col if d is S.NOW else F.lit(d)
            c = c.cast(f.dataType)
        if isinstance(f.dataType, T.DoubleType) and not keep_nan:
            c = nan_to_null(c)
        cols.append(c.alias(f.name))
    declared = {f.name for f in schema.fields}
    if keep_extra:
        for name, dtype in df.dtypes:
            if name not in declared:
                c = F.col(name)
                cols.append((nan_to_null(c) if dtype == "double" and not keep_nan else c).alias(name))
    return df.select(*cols)


def required_present(required: tuple[str, ...]) -> Column:
    cond = F.lit(True)
    for c in required:
        cond = cond & F.col(c).isNotNull()
    return cond


def split_required(df: DataFrame, required: tuple[str, ...]) -> tuple[DataFrame, DataFrame]:
    """(rows with every required column set, quarantined rows)."""
    ok = required_present(required)
    return df.filter(ok), df.filter(~ok)


def conform_readings(batch: DataFrame, *, now: dt.datetime | str | None = None) -> tuple[DataFrame, DataFrame]:
    """Conform a landed batch to the readings schema.

    Returns (conformed rows, quarantined rows). The firmware columns are
    kept as extra nullable columns; any other extra column is dropped.
    """
    for f in S.FIRMWARE_COLUMNS.fields:
        if f.name not in batch.columns:
            batch = batch.withColumn(f.name, F.lit(None).cast(f.dataType))
    full = conform(batch, S.STAGING, now=now, defaults=S.DEFAULTS[S.READINGS_TABLE], keep_extra=False)
    return split_required(full, S.REQUIRED[S.READINGS_TABLE])


def _checks(as_of: dt.datetime | str, start: dt.datetime | str, temp_range: tuple[float, float],
            qualities: tuple[str, ...]) -> dict[str, Column]:
    """Sanity checks of a reading by name; NULL and NaN give NULL or false."""
    t, p = F.col("temp_cabinet"), F.col("power_consumption_kw")
    return {
        "timestamp": (F.col("timestamp") >= _lit_ts(start)) & (F.col("timestamp") <= _lit_ts(as_of)),
        "temp_cabinet": t.between(*temp_range) & ~F.isnan(t),
        "power": (p >= 0) & ~F.isnan(p),
        "data_quality": F.col("data_quality").isin(*qualities),
    }


def quality_filter(r: DataFrame, as_of: dt.datetime | str, *, start: dt.datetime | str = QUALITY_START,
                   temp_range: tuple[float, float] = (-40.0, 10.0),
                   qualities: tuple[str, ...] = ("good", "suspect")) -> DataFrame:
    """Keep readings that pass the sanity checks.

    Time in [start, as_of], cabinet temperature in ``temp_range``, power at
    least 0 and quality exactly one of ``qualities``; bounds inclusive. NULL
    or NaN in any of these drops the row. The time bounds are plain
    comparisons on the column, so they reach the Parquet reader.
    """
    time, temperature, power, quality = _checks(as_of, start, temp_range, qualities).values()
    return r.filter(time & temperature & power & quality)


def rejected_readings(batch: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Rows that lack a key or fail a check of :func:`quality_filter`, as landed, with ``reasons``.

    Reasons are the names of the failed checks, ``missing_key`` first, joined by commas.
    """
    checks = {"missing_key": required_present(S.REQUIRED[S.READINGS_TABLE]),
              **_checks(as_of, QUALITY_START, (-40.0, 10.0), ("good", "suspect"))}
    failed = [F.when(~F.coalesce(passes, F.lit(False)), F.lit(name)) for name, passes in checks.items()]
    return batch.withColumn("reasons", F.concat_ws(",", *failed)).filter("reasons != ''")


def silver_readings(r: DataFrame, registry: DataFrame, as_of: dt.datetime | str) -> DataFrame:
    """Validated readings of registered sites, one per site and UTC minute, with ``event_date``.

    Of the readings that pass the checks, the one ingested last counts (NULL is earliest), then the one
    with the greatest id. The choice is a max, so a minute with very many readings shrinks before
    the shuffle. NaN becomes NULL.
    """
    clean = conform(quality_filter(r, as_of), S.READINGS, keep_extra=False)
    sites = registry.select("installation_id").distinct()
    order = ("ingestion_timestamp", "measurement_id")
    rest = [c for c in S.READING_COLUMNS if c not in (*order, "installation_id")]
    best = (clean.join(sites, "installation_id", "left_semi")
            .groupBy("installation_id", F.date_trunc("minute", "timestamp").alias("_minute"))
            .agg(F.max(F.struct(*order, *rest)).alias("_row")))
    return (best.select("installation_id", "_row.*").select(*S.READING_COLUMNS)
            .withColumn("event_date", F.to_date("timestamp")))


def _alarm_flags(temp_band: float = 5.0, low_bar: float = 1.5, high_bar: float = 4.5) -> list[Column]:
    return [
        (F.abs(F.col("temp_cabinet") - F.col("target_operation_temp")) > temp_band).alias("alarm_high_temp"),
        (F.col("pressure_suction") < low_bar).alias("alarm_low_pressure"),
        (F.col("pressure_suction") > high_bar).alias("alarm_high_pressure"),
    ]


def derive_alarms(r: DataFrame, registry: DataFrame, *, temp_band: float = 5.0,
                  low_bar: float = 1.5, high_bar: float = 4.5) -> DataFrame:
    """Recompute the three alarm flags from temperature, target and suction pressure.

    Each reading meets every registry row of its id (a reading without one
    keeps a NULL target). The temperature alarm fires on both sides of the
    target; both pressure alarms read suction pressure.
    """
    reg = registry.select("installation_id", "target_operation_temp")
    j = r.join(reg, "installation_id", "left")
    return j.select("measurement_id", "installation_id", "timestamp", "temp_cabinet", "pressure_suction",
                    "target_operation_temp", *_alarm_flags(temp_band, low_bar, high_bar))


def integrate_energy(r: DataFrame) -> DataFrame:
    """Rebuild each site's meter as the running sum of power / 60, then floor power at 0.

    The running sum is exact in the order (timestamp, measurement_id) and is
    computed per site and hour in parallel, plus the sum of the site's
    earlier hours, so one very large site does not become one task.
    """
    base = r.select("measurement_id", "installation_id", "timestamp", "power_consumption_kw",
                    "ingestion_timestamp")
    summed = running_sum(base, "installation_id", METER_ORDER, "power_consumption_kw", "_power_sum")
    p = F.col("power_consumption_kw")
    return summed.select(
        "measurement_id", "installation_id", "timestamp",
        F.when(p < 0, F.lit(0.0)).otherwise(p).alias("power_consumption_kw"),
        (F.col("_power_sum") / F.lit(60.0)).alias("energy_consumption_kwh"))


def phase_current(power_kw: Column, voltage: float = 220.0, power_factor: float = 0.88) -> Column:
    """Per-phase current: kW x 1000 / (sqrt(3) x V x pf) / 3, floored at 0."""
    each = power_kw * F.lit(1000.0) / F.lit(math.sqrt(3) * voltage * power_factor) / F.lit(3.0)
    return F.when(each < 0, F.lit(0.0)).otherwise(each)


def estimate_phase_currents(r: DataFrame, *, voltage: float = 220.0, power_factor: float = 0.88) -> DataFrame:
    """Three equal phase currents per reading, from power at a fixed voltage and power factor."""
    cur = phase_current(F.col("power_consumption_kw"), voltage, power_factor)
    return r.select("measurement_id", "installation_id", "timestamp",
                    cur.alias("current_phase_a"), cur.alias("current_phase_b"), cur.alias("current_phase_c"))


def enrich_raw_readings(r: DataFrame, registry: DataFrame, *, voltage: float = 220.0,
                        power_factor: float = 0.88) -> DataFrame:
    """Meter, floored power, phase currents and alarm flags derived in one plan.

    The meter is :func:`integrate_energy`'s running sum, the currents are
    :func:`estimate_phase_currents` of the stored power and the flags are
    :func:`derive_alarms` against every registry row of the site.
    """
    base = r.select("measurement_id", "installation_id", "timestamp", "power_consumption_kw",
                    "ingestion_timestamp", "temp_cabinet", "pressure_suction")
    # Repeated readings that differ in temperature or pressure get their flags from
    # those values, so they also settle the order among otherwise tied rows.
    order = (*METER_ORDER, "temp_cabinet", "pressure_suction")
    summed = running_sum(base, "installation_id", order, "power_consumption_kw", "_power_sum")
    p = F.col("power_consumption_kw")
    cur = phase_current(p, voltage, power_factor)
    enriched = summed.select(
        "measurement_id", "installation_id", "timestamp",
        F.when(p < 0, F.lit(0.0)).otherwise(p).alias("power_consumption_kw"),
        (F.col("_power_sum") / F.lit(60.0)).alias("energy_consumption_kwh"),
        cur.alias("current_phase_a"), cur.alias("current_phase_b"), cur.alias("current_phase_c"),
        "temp_cabinet", "pressure_suction")
    reg = registry.select("installation_id", "target_operation_temp")
    return enriched.join(reg, "installation_id", "left").select(
        "measurement_id", "installation_id", "timestamp", "power_consumption_kw", "energy_consumption_kwh",
        "current_phase_a", "current_phase_b", "current_phase_c", *_alarm_flags())


def combine_batches(*dfs: DataFrame) -> DataFrame:
    """Concatenate batches by column name, keeping duplicates; missing columns read NULL."""
    out = dfs[0]
    for d in dfs[1:]:
        out = out.unionByName(d, allowMissingColumns=True)
    return out


def batch_summary(r: DataFrame) -> DataFrame:
    """One-row profile of a batch: mean power and temperature, uptime, temperature alarms."""
    return r.agg(
        F.avg("power_consumption_kw").alias("avg_power_kw"),
        F.avg("temp_cabinet").alias("avg_temp_cabinet"),
        (F.avg(F.col("compressor_status").cast("int")) * 100).alias("compressor_uptime_pct"),
        F.count_if(F.col("alarm_high_temp")).alias("total_alarms_temp"))


def latest_per_id(df: DataFrame, key: str = "measurement_id", order: str = "ingestion_timestamp") -> DataFrame:
    """One row per ``key``: the one with the greatest ``order`` (ties: any one).

    A max over a struct led by ``order`` combines on the map side, so a
    heavily repeated id shrinks before the shuffle.
    """
    rest = [c for c in df.columns if c not in (key, order)]
    best = F.max(F.struct(F.col(order), *[F.col(c) for c in rest])).alias("_row")
    return df.groupBy(key).agg(best).select(key, "_row.*").select(*df.columns)


def deduplicate_readings(r: DataFrame) -> DataFrame:
    """One row per measurement_id, the latest ingested."""
    return latest_per_id(r.select(*S.READING_COLUMNS))


def not_stored(batch: DataFrame, stored: DataFrame, key: str = "measurement_id") -> DataFrame:
    """Rows of ``batch`` whose ``key`` does not occur in ``stored``.

    The stored keys are first narrowed to the batch's keys with a semi join,
    whose build side is the batch (Spark broadcasts it when it fits the
    threshold), so the stored table is scanned column-wise instead of being
    shuffled; the batch then anti-joins the few keys that matched.
    """
    keys = batch.select(key).distinct()
    seen = stored.select(key).join(keys, key, "left_semi")
    return batch.join(seen, key, "left_anti")


def new_readings(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Insert-only merge: valid batch rows whose id is not stored, one per id."""
    ok = batch.filter(required_present(S.REQUIRED[S.READINGS_TABLE]))
    return not_stored(latest_per_id(ok), stored).select(*batch.columns)


def latest_watermark(watermarks: DataFrame) -> DataFrame:
    """One row: the greatest non-NULL ``last_processed`` (NULL if none)."""
    return watermarks.agg(F.max("last_processed").alias("_watermark"))


def select_incremental_batch(staging: DataFrame, watermarks: DataFrame, as_of: dt.date | str, *,
                             lookback_days: int = 7) -> DataFrame:
    """Staged rows dated on or after ``as_of - lookback_days`` and ingested after the watermark.

    With no watermark (a first run) only the date condition applies. The
    watermark is a one-row aggregate, cross-joined by broadcast.
    """
    day = dt.date.fromisoformat(as_of) if isinstance(as_of, str) else as_of
    first = day - dt.timedelta(days=lookback_days)
    since = F.lit(dt.datetime(first.year, first.month, first.day, tzinfo=dt.timezone.utc))
    w = latest_watermark(watermarks)
    after = F.col("_watermark").isNull() | (F.col("ingestion_timestamp") > F.col("_watermark"))
    cols = staging.columns
    return (staging.filter(F.col("timestamp") >= since)
            .crossJoin(F.broadcast(w))
            .filter(F.coalesce(after, F.lit(False)))
            .select(*cols))


def months_touched(rows: DataFrame) -> DataFrame:
    """Report months (first of the UTC month) of ``rows``, with row counts."""
    return (rows.groupBy(F.trunc(F.to_date("timestamp"), "month").alias("report_month"))
            .agg(F.count(F.lit(1)).alias("selected_rows")))
