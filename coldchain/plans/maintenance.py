"""Table jobs: create, load, promote, refresh, restate, expire and publish.

Each job works on a :class:`~coldchain.sources.warehouse.Warehouse` whose
tables already exist (see :func:`setup_tables`) and returns a DataFrame
describing its result. Jobs are safe to rerun: loads that must happen once
anti-join on ``measurement_id``, KPI months are replaced whole, and the
watermark row is written only after every other write has succeeded, so a
run stopped half-way and started again ends in the same state.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from importlib import resources

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldchain.operators import energy as E
from coldchain.operators import equipment as Q
from coldchain.operators import gold_reports as G
from coldchain.operators import kpis as K
from coldchain.operators import operations as O
from coldchain.operators import prepare as P
from coldchain.operators import sites as ST
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse

#: Repeated ids that are sent to every task, some 100 bytes each; more are compared by a shuffle of all rows.
REPEATS_AT_HAND = 2_000_000
VIEW_NAMES = ("vw_hourly_metrics", "vw_kpis_with_metadata", "vw_benchmarking", "vw_alarm_analysis")


class RequiredValueMissing(ValueError):
    """A batch row lacks a required column; nothing was written."""


def _utc(d: dt.datetime | dt.date | str) -> dt.datetime:
    if isinstance(d, str):
        d = dt.datetime.fromisoformat(d)
    if not isinstance(d, dt.datetime):
        d = dt.datetime(d.year, d.month, d.day)
    return d if d.tzinfo else d.replace(tzinfo=dt.timezone.utc)


def end_of_day(day: dt.date) -> dt.datetime:
    """Last microsecond of a UTC day."""
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc) + dt.timedelta(days=1, microseconds=-1)


# creation and catalog ------------------------------------------------------------

def setup_tables(wh: Warehouse, schemas: dict | None = None) -> DataFrame:
    """Create missing tables and report their columns.

    Output: table_name, column_name, data_type, is_required, is_partition_column.
    """
    wh.create_tables(schemas)
    return wh.columns().drop("description")


def describe_columns(wh: Warehouse, table: str = S.READINGS_TABLE) -> DataFrame:
    """Columns of a stored table with types and stored comments, by name."""
    return wh.describe(table)


def table_row_counts(wh: Warehouse) -> DataFrame:
    return wh.row_counts()


def partition_stats(wh: Warehouse, limit: int = 10) -> DataFrame:
    return wh.partition_stats(S.READINGS_TABLE, limit)


# loads --------------------------------------------------------------------------------

def register_installations(wh: Warehouse, rows: DataFrame, now: dt.datetime) -> DataFrame:
    """Append site registrations given the seed columns; defaults fill the rest.

    Fails with :class:`RequiredValueMissing` and writes nothing if any row
    lacks installation_id, cabinet_type or square_meters.
    """
    seed = rows.select(*[c for c in S.REGISTRATION_COLUMNS if c in rows.columns])
    batch = P.conform(seed, S.REGISTRY, now=_utc(now), defaults=S.DEFAULTS[S.REGISTRY_TABLE], keep_extra=False)
    missing = batch.filter(~P.required_present(S.REQUIRED[S.REGISTRY_TABLE])).limit(1).count()
    if missing:
        raise RequiredValueMissing("registration batch has a NULL required column; nothing written")
    wh.append(S.REGISTRY_TABLE, batch)
    return wh.table(S.REGISTRY_TABLE)


def load_readings_batch(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Append a batch of readings as it is and report its profile and the stored count.

    NaN is stored as it came; the profile leaves it out.
    """
    wh.append(S.READINGS_TABLE, P.conform(batch, S.READINGS, keep_extra=False, keep_nan=True))
    batch = P.conform(batch, S.READINGS, keep_extra=False)
    profile = batch.agg(F.count(F.lit(1)).alias("rows_loaded")).crossJoin(P.batch_summary(batch))
    stored = wh.table(S.READINGS_TABLE).agg(F.count(F.lit(1)).alias("total_rows"))
    return profile.crossJoin(stored).select(
        "rows_loaded", "total_rows", "avg_power_kw", "avg_temp_cabinet", "compressor_uptime_pct",
        "total_alarms_temp")


#: Tables that jobs derive from the readings, beside the declared ones.
REJECTED_TABLE = "rejected_readings"
SILVER_TABLE = "silver_readings"
LEDGER_TABLE = "energy_ledger"
CYCLES_TABLE = "operating_cycles"
SITES_TABLE = "sites"
#: Promoted rows whose KPI months are still to be recomputed.
PENDING_TABLE = "pending_refresh"


def store_rejected(wh: Warehouse, rejected: DataFrame) -> None:
    """Keep rejected rows with all landed columns and their reasons, as often as they landed.

    Rows are stored under a fingerprint of all of them, so running a batch again, also after a stop,
    replaces its own rows and adds none.
    """
    rows = wh.stage(rejected, "rejected")
    sums = rows.agg(F.count("*"), F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))).first()
    if sums[0]:
        batch = f"{sums[0]}-{sums[1]}"
        wh.store(REJECTED_TABLE, rows.withColumn("batch", F.lit(batch)), "batch", within=[batch])


def rejected_readings(wh: Warehouse, as_of: dt.datetime, batch: DataFrame | None = None) -> DataFrame:
    """Store the landed rows that validation refuses and return them with their reasons."""
    landed = wh.table(S.STAGING_TABLE).drop("event_date") if batch is None else batch
    rejected = P.rejected_readings(landed, _utc(as_of))
    store_rejected(wh, rejected)
    return rejected.select("measurement_id", "installation_id", "timestamp", "temp_cabinet", "power_consumption_kw",
                           "data_quality", "ingestion_timestamp", "reasons")


def conform_readings(wh: Warehouse, now: dt.datetime, batch: DataFrame | None = None) -> DataFrame:
    """Conform the landed batch to the readings schema; rows that lack a key are stored as rejected."""
    landed = wh.table(S.STAGING_TABLE).drop("event_date") if batch is None else batch
    ok, bad = P.conform_readings(landed, now=_utc(now))
    store_rejected(wh, bad.withColumn("reasons", F.lit("missing_key")))
    return ok


def promote_staged_readings(wh: Warehouse, as_of: dt.datetime, batch: DataFrame | None = None) -> DataFrame:
    """Validate the landed batch and promote its new, plausible readings once.

    Rows that lack a key or fail :func:`coldchain.operators.prepare.quality_filter` are stored as
    rejected. Of the others one row per id is kept (latest ingested) and ids already stored are
    skipped. The firmware columns are added to the readings table. What is promoted is noted first in
    the table of pending refreshes, so a run that stops later still has its months recomputed. Returns
    the promoted rows with ``event_date``.
    """
    if batch is None:
        batch = wh.table(S.STAGING_TABLE).drop("event_date")
    wh.add_columns(S.READINGS_TABLE, S.FIRMWARE_COLUMNS.fields)
    rejected_readings(wh, as_of, batch)
    ok, _ = P.conform_readings(batch)
    new = P.new_readings(P.quality_filter(ok, _utc(as_of)), wh.table(S.READINGS_TABLE))
    staged = wh.stage(new.withColumn("event_date", F.to_date("timestamp")), "promote")
    top = staged.agg(F.count("*").alias("n"), F.max("ingestion_timestamp").alias("w")).first()
    if top["n"]:
        wh.spark.sql(f"CREATE TABLE IF NOT EXISTS {wh.name(PENDING_TABLE)} (report_month DATE, last_processed TIMESTAMP, rows_loaded BIGINT) USING parquet")
        P.months_touched(staged).select("report_month", F.lit(top["w"]), F.lit(top["n"])).write.insertInto(wh.name(PENDING_TABLE))
        wh.append(S.READINGS_TABLE, staged)
    return staged.select(*S.STAGING_COLUMNS, "event_date")


def build_silver_readings(wh: Warehouse, as_of: dt.datetime, days: DataFrame | None = None) -> DataFrame:
    """Build the silver table: validated readings of registered sites, one per site and minute.

    With ``days`` (a frame with ``event_date``, such as promoted rows), only those days are read and
    replaced. Building again leaves the same table. Returns the stored table.
    """
    stored = wh.table(S.READINGS_TABLE)
    within = None
    if days is not None:  # at most one value per stored day
        touched = {r[0] for r in days.select("event_date").distinct().collect()}
        stored, within = stored.filter(_among("event_date", touched)), [str(d) for d in touched]
    wh.store(SILVER_TABLE, P.silver_readings(stored, wh.table(S.REGISTRY_TABLE), as_of), "event_date", within)
    return wh.spark.table(wh.name(SILVER_TABLE))


def energy_ledger(wh: Warehouse) -> DataFrame:
    """Store the energy that each site drew per day, replacing the days computed. Returns the stored ledger."""
    wh.store(LEDGER_TABLE, E.energy_ledger(wh.table(S.READINGS_TABLE), wh.table(S.REGISTRY_TABLE)), "date")
    return wh.spark.table(wh.name(LEDGER_TABLE)).select("installation_id", "date", "energy_kwh", "meter_resets")


def operating_cycles(wh: Warehouse) -> DataFrame:
    """Store every compressor run, defrost and door opening by the day it began. Returns the stored cycles."""
    cycles = Q.operating_cycles(wh.table(S.READINGS_TABLE), wh.table(S.REGISTRY_TABLE))
    wh.store(CYCLES_TABLE, cycles.withColumn("started_on", F.to_date("started_at")), "started_on")
    return wh.spark.table(wh.name(CYCLES_TABLE)).drop("started_on")


def build_site_dimension(wh: Warehouse) -> DataFrame:
    """Store one current row per site, to join in place of the registry. Returns the stored table."""
    wh.store_whole(SITES_TABLE, ST.site_dimension(wh.table(S.REGISTRY_TABLE)))
    return wh.spark.table(wh.name(SITES_TABLE))


def merge_new_readings(wh: Warehouse, batch: DataFrame) -> DataFrame:
    """Insert-only merge: append each unseen, valid measurement_id once."""
    ok, _quarantine = P.conform_readings(batch)
    wh.add_columns(S.READINGS_TABLE, S.FIRMWARE_COLUMNS.fields)
    new = P.new_readings(ok, wh.table(S.READINGS_TABLE))
    staged = wh.stage(new, "merge")
    wh.append(S.READINGS_TABLE, staged)
    return staged.select(*S.STAGING_COLUMNS)


def _among(column: str, values: set) -> F.Column:
    """Whether a partition column has one of ``values``, which may include NULL."""
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else known


def deduplicate_readings(wh: Warehouse) -> DataFrame:
    """Rewrite the readings table with one row per measurement_id (latest ingested).

    Only days that hold a repeated id are rewritten, from a staged copy; a
    day left with no rows is dropped. Unless very many ids are repeated, only
    their rows are compared, and all others stay in the order they are stored in.
    """
    stored = wh.table(S.READINGS_TABLE)
    counts = stored.groupBy(F.col("measurement_id").alias("_id")).agg(F.count("*").alias("_n"))
    repeated = wh.stage(counts.filter("_n > 1").select("_id"), "repeated")
    few = repeated.count() <= REPEATS_AT_HAND
    if few:
        repeated = F.broadcast(repeated)
    is_repeated = F.col("measurement_id").eqNullSafe(F.col("_id"))
    held = stored.join(repeated, is_repeated, "left_semi")
    days = {r[0] for r in held.select("event_date").distinct().collect()}  # at most one value per stored day
    if not days:
        return stored.select(*S.READING_COLUMNS)
    stored = stored.filter(_among("event_date", days))
    columns = [*S.READING_COLUMNS, *(c for c in stored.columns if c not in S.READING_COLUMNS and c != "event_date")]
    if few:
        latest = P.latest_per_id(held.select(*columns))
        kept = stored.join(repeated, is_repeated, "left_anti").select(*columns).unionByName(latest)
    else:
        kept = P.latest_per_id(stored.select(*columns))
    written = wh.replace_partitions(S.READINGS_TABLE, kept, laid_out=few)
    emptied = days - {r[0] for r in written.select("event_date").distinct().collect()} - {None}
    wh.drop_partitions(S.READINGS_TABLE, sorted(d.isoformat() for d in emptied))
    return wh.table(S.READINGS_TABLE).select(*S.READING_COLUMNS)


# KPI jobs -----------------------------------------------------------------------------------

def _kpi_rows(k: DataFrame, run_time: dt.datetime) -> DataFrame:
    return (k.withColumn("kpi_id", F.expr("uuid()"))
            .withColumn("calculated_at", F.lit(_utc(run_time)))
            .withColumn("calculation_source", F.lit("spark"))
            .select(*S.KPI_COLUMNS))


def month_days(months: DataFrame) -> F.Column | None:
    """A filter on ``event_date`` selecting whole UTC months.

    The months are few (a distinct list, one value per month touched), so
    they are brought to the driver and become a static range filter that
    prunes day partitions before any file is read.
    """
    values = sorted({r[0] for r in months.select("report_month").distinct().collect() if r[0] is not None})
    if not values:
        return None
    cond = None
    for m in values:
        nxt = dt.date(m.year + (m.month == 12), m.month % 12 + 1, 1)
        c = (F.col("event_date") >= F.lit(m)) & (F.col("event_date") < F.lit(nxt))
        cond = c if cond is None else cond | c
    return cond


def monthly_kpi_job(wh: Warehouse, run_time: dt.datetime, months: DataFrame | None = None) -> DataFrame:
    """Compute monthly KPIs from the stored readings and replace those months.

    With ``months`` (a frame with ``report_month``), only those months are
    computed, reading only their day partitions. Returns the written rows
    (with kpi_id, calculated_at and calculation_source).
    """
    readings = wh.table(S.READINGS_TABLE)
    if months is not None:
        days = month_days(months)
        if days is None:
            return wh.spark.createDataFrame([], S.KPI)
        readings = readings.filter(days)
    # The site-month aggregate is staged once, so the fleet means are a small
    # aggregate of the staged rows rather than a window holding whole months.
    agg = wh.stage(K.site_month_aggregate(readings, wh.table(S.REGISTRY_TABLE)), "site-months")
    k = K.finish_monthly_kpis(agg, materialized=True)
    written = wh.replace_partitions(S.KPI_TABLE, _kpi_rows(k, run_time)).select(*S.KPI_COLUMNS)
    if months is not None:  # a month that has no rows any more goes too
        found = {r[0] for r in written.select("report_month").distinct().collect()}
        asked = {r[0] for r in months.select("report_month").distinct().collect()} - {None}
        wh.drop_partitions(S.KPI_TABLE, sorted(m.isoformat() for m in asked - found))
    return written


def dedupe_kpi_history(wh: Warehouse) -> DataFrame:
    """Keep the latest computation of each site and month; rewrite affected months."""
    stored = wh.table(S.KPI_TABLE)
    repeated = stored.groupBy("installation_id", "report_month").agg(F.count("*").alias("n")).filter("n > 1")
    months = {r[0] for r in repeated.select("report_month").distinct().collect()}
    if months:
        wh.replace_partitions(S.KPI_TABLE, G.latest_per_site_month(stored.filter(_among("report_month", months))))
    return wh.table(S.KPI_TABLE)


def update_month(wh: Warehouse, month: dt.date,
                 change: Callable[[DataFrame], DataFrame] | dict[str, F.Column]) -> DataFrame:
    """Rewrite the stored KPI rows of one month; other months are untouched.

    ``change`` maps the month's rows to their new version, or assigns
    columns (name to expression). Only that month's partition is rewritten,
    from a staged copy. Returns the whole table after the update.
    """
    rows = wh.table(S.KPI_TABLE).filter(F.col("report_month") == F.lit(month))
    updated = change(rows) if callable(change) else rows.withColumns(change)
    wh.replace_partitions(S.KPI_TABLE, updated.select(*S.KPI_COLUMNS))
    return wh.table(S.KPI_TABLE)


def restate_kpi_month(wh: Warehouse, month: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Recompute the efficiency ratio of one stored month in place."""
    return update_month(wh, month, G.restate_efficiency_ratio)


def land_batch(wh: Warehouse, batch: DataFrame) -> None:
    """Land a batch in the staging table for checks, in place of the batch before it.

    Columns newer gateways send are added to the staging table first.
    """
    extra = [f for f in batch.schema.fields if f.name not in wh.table(S.STAGING_TABLE).columns]
    wh.add_columns(S.STAGING_TABLE, extra)
    wh.replace_all(S.STAGING_TABLE, batch)


def incremental_kpi_refresh(wh: Warehouse, as_of: dt.date, run_time: dt.datetime, *,
                            lookback_days: int = 7) -> DataFrame:
    """Append staged rows that arrived after the watermark and refresh their months.

    Selected rows: :func:`~coldchain.operators.prepare.select_incremental_batch`
    with the required columns present. New ids are appended once; the UTC
    months of the selected rows are recomputed over all stored readings and
    replaced. The watermark advances only after both writes.
    """
    staging = wh.table(S.STAGING_TABLE).drop("event_date")
    selected = P.select_incremental_batch(staging, wh.table(S.WATERMARK_TABLE), as_of,
                                          lookback_days=lookback_days)
    selected = wh.stage(selected.filter(P.required_present(S.REQUIRED[S.READINGS_TABLE])), "selected")
    top = selected.agg(F.count(F.lit(1)).alias("n"), F.max("ingestion_timestamp").alias("w")).first()
    if not top["n"]:
        return wh.spark.createDataFrame([], K.monthly_kpis(wh.table(S.READINGS_TABLE),
                                                           wh.table(S.REGISTRY_TABLE)).schema)
    wh.add_columns(S.READINGS_TABLE, S.FIRMWARE_COLUMNS.fields)
    new = wh.stage(P.new_readings(selected, wh.table(S.READINGS_TABLE)), "new")
    wh.append(S.READINGS_TABLE, new)
    rows = monthly_kpi_job(wh, run_time, P.months_touched(selected))
    record_watermark(wh, top["w"], new.count(), run_time)
    return rows.select(*K.MONTHLY_KPI_COLUMNS)


def record_watermark(wh: Warehouse, last_processed: dt.datetime | None, rows_loaded: int,
                     run_time: dt.datetime) -> None:
    """Append one load run to the watermark table, under an id greater than all before it."""
    run = _utc(run_time)
    newest = wh.table(S.WATERMARK_TABLE).agg(F.max("run_id")).first()[0] or 0
    row = [(max(int(run.timestamp() * 1_000_000), newest + 1), last_processed, int(rows_loaded), run)]
    wh.append(S.WATERMARK_TABLE, wh.spark.createDataFrame(row, S.WATERMARK))


# retention, views, exports ---------------------------------------------------------------

def retention_maintenance(wh: Warehouse, as_of: dt.date, *, days: int = 730, limit: int = 10) -> DataFrame:
    """Drop reading days older than the retention and list the newest partitions."""
    wh.expire_partitions(S.READINGS_TABLE, as_of, days)
    return wh.partition_stats(S.READINGS_TABLE, limit)


def publish_dashboard_views(wh: Warehouse) -> DataFrame:
    """Define the four dashboard views in the warehouse database.

    Their SQL (``plans/views``) is stored in the catalog, so every session reads them, in UTC, on the
    tables as they are then. Output: view_name and the row count read right after publishing.
    """
    tables = {"readings": wh.name(S.READINGS_TABLE), "registry": wh.name(S.REGISTRY_TABLE), "kpis": wh.name(S.KPI_TABLE)}
    counts = []
    for name in VIEW_NAMES:
        text = resources.files("coldchain.plans").joinpath("views", f"{name}.sql").read_text(encoding="utf-8")
        wh.spark.sql(f"CREATE OR REPLACE VIEW {wh.name(name)} AS\n{text.format(**tables)}")
        counts.append(wh.spark.table(wh.name(name)).agg(F.count(F.lit(1)).alias("row_count"))
                      .select(F.lit(name).alias("view_name"), "row_count"))
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export_report_csv(readings: DataFrame, path: str, start: dt.date, end: dt.date) -> DataFrame:
    """Write the period report as a folder of CSV files with a header; read it back."""
    report = O.period_report(readings, start, end)
    text = {"header": True, "encoding": "UTF-8", "dateFormat": "yyyy-MM-dd", "escape": '"',
            "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False}
    report.write.mode("errorifexists").options(nullValue="", **text).csv(path)
    return readings.sparkSession.read.schema(report.schema).options(**text).csv(path)


def end_to_end_refresh(wh: Warehouse, as_of: dt.date, run_time: dt.datetime) -> DataFrame:
    """Scheduled refresh: create tables, promote the landed batch, refresh months, publish views.

    The months of the promoted rows are recomputed, and those that an earlier run promoted but stopped
    before finishing; a run that promotes nothing changes no month and records no load. The
    watermark row is written after every other write succeeded; any failing step raises and the later
    steps are not run.
    """
    wh.create_tables()
    promote_staged_readings(wh, end_of_day(as_of))
    pending = None
    if wh.exists(PENDING_TABLE):
        pending = wh.stage(wh.spark.table(wh.name(PENDING_TABLE)).distinct(), "pending")
        loads = pending.select("last_processed", "rows_loaded").distinct()
        load = loads.agg(F.max("last_processed").alias("w"), F.sum("rows_loaded").alias("n")).first()
    if pending is not None and load["n"]:
        monthly_kpi_job(wh, run_time, pending)
    publish_dashboard_views(wh).collect()
    if pending is not None and load["n"]:
        record_watermark(wh, load["w"], load["n"], run_time)
        pending.limit(0).write.insertInto(wh.name(PENDING_TABLE), overwrite=True)
    return wh.row_counts()
