"""Structured Streaming jobs over readings landed as Parquet files.

Every job reads a landing folder with the declared schema, keeps its
progress in a checkpoint folder (so a stopped job resumes where it left off
and a replayed micro-batch changes nothing), and writes through the
idempotent sinks of :mod:`coldchain.streaming.sinks`. ``run`` drives a job
over everything landed so far (``availableNow``) and waits for it; on a
cluster the same queries run with a processing-time trigger.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.operators import kpis as K
from coldchain.operators import operations as O
from coldchain.operators import prepare as P
from coldchain.operators import sites
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse
from coldchain.streaming.sinks import overwrite_partitions, read_parquet_if_any, stored, upsert_partitions, write_batch_folder

#: Rows more than this far behind the latest event time seen are late.
LATENESS = "7 days"


def landed(spark: SparkSession, landing: str, schema: T.StructType = S.READINGS,
           files_per_batch: int | None = None) -> DataFrame:
    """A stream of the Parquet files landed in ``landing``."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(landing)


def run(stream: DataFrame, checkpoint: str, on_batch: Callable[[DataFrame, int], None],
        output_mode: str = "append", name: str | None = None) -> dt.datetime | None:
    """Process everything available through ``on_batch`` and wait for the end.

    Returns the watermark at the end: no later row dated before it will be counted. None if the
    stream has none or nothing new was read.
    """
    writer = (stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
              .foreachBatch(on_batch).trigger(availableNow=True))
    if name:
        writer = writer.queryName(name)
    query = writer.start()
    query.awaitTermination()
    progress = query.lastProgress
    mark = progress and progress["eventTime"].get("watermark")
    return dt.datetime.fromisoformat(mark) if mark else None


# ingestion ---------------------------------------------------------------------

def ingest_readings(spark: SparkSession, landing: str, wh: Warehouse, checkpoint: str, quarantine: str,
                    ledger: str, files_per_batch: int | None = None) -> DataFrame:
    """Append each new measurement_id of the landed batches to the readings once.

    Per micro-batch: conform (NaN to NULL), quarantine rows missing a
    required value, keep the latest copy of each id, and append ids not yet
    stored. ``ledger`` records the ids this stream appended with their
    ingestion time; a later copy with a greater ingestion time replaces the
    appended row by rewriting the day partitions of both. Returns the rows this
    stream appended (current versions).
    """
    wh.add_columns(S.READINGS_TABLE, S.FIRMWARE_COLUMNS.fields)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        ok, bad = P.conform_readings(batch)
        write_batch_folder(bad, quarantine, batch_id)
        latest = wh.stage(P.latest_per_id(ok).withColumn("event_date", F.to_date("timestamp")),
                          f"ingest-{batch_id}")
        stored = wh.table(S.READINGS_TABLE)
        mine_path = f"{ledger}/batch_id={batch_id}"
        mine = read_parquet_if_any(spark, mine_path)
        if mine is None:
            # First attempt of this batch: decide once which ids it adds or supersedes.
            earlier = read_parquet_if_any(spark, ledger)
            fresh = P.not_stored(latest, stored)
            decided = fresh.select("measurement_id", "ingestion_timestamp", "event_date",
                                   F.lit("new").alias("kind"))
            if earlier is not None:
                owned = (earlier.filter(F.col("batch_id") != batch_id).groupBy("measurement_id")
                         .agg(F.max("ingestion_timestamp").alias("_prev")))
                newer = (latest.join(owned, "measurement_id", "inner")
                         .filter((F.col("ingestion_timestamp") > F.col("_prev"))  # NULL counts as earliest
                                 | (F.col("_prev").isNull() & F.col("ingestion_timestamp").isNotNull())))
                decided = decided.unionByName(newer.select("measurement_id", "ingestion_timestamp", "event_date",
                                                           F.lit("newer").alias("kind")))
            write_batch_folder(decided, ledger, batch_id)
            mine = spark.read.parquet(mine_path)
        add = P.not_stored(latest.join(mine.filter(F.col("kind") == "new").select("measurement_id"),
                                       "measurement_id", "left_semi"), stored)
        wh.append(S.READINGS_TABLE, add)
        newer = latest.join(mine.filter(F.col("kind") == "newer").select("measurement_id"), "measurement_id",
                            "left_semi")
        if newer.limit(1).count():
            # A later copy may be dated on another day than the row it replaces: rewrite both days.
            stored = wh.table(S.READINGS_TABLE)
            held = stored.join(newer.select("measurement_id"), "measurement_id", "left_semi").select("event_date")
            days = wh.stage(newer.select("event_date").union(held).distinct(), "ingest-days")
            keep = (stored.join(F.broadcast(days), "event_date", "left_semi")
                    .join(newer.select("measurement_id"), "measurement_id", "left_anti"))
            written = wh.replace_partitions(S.READINGS_TABLE, keep.unionByName(newer.select(*keep.columns)))
            emptied = days.join(written.select("event_date").distinct(), "event_date", "left_anti").collect()
            wh.drop_partitions(S.READINGS_TABLE, [r[0].isoformat() for r in emptied])

    run(landed(spark, landing, S.STAGING, files_per_batch), checkpoint, on_batch, name=None)
    ids = read_parquet_if_any(spark, ledger)
    cols = [*S.STAGING_COLUMNS, "event_date"]
    if ids is None:
        return wh.table(S.READINGS_TABLE).select(*cols).limit(0)
    return wh.table(S.READINGS_TABLE).join(ids.select("measurement_id").distinct(), "measurement_id",
                                           "left_semi").select(*cols)


# windowed views ------------------------------------------------------------------

def close_windows(spark: SparkSession, out: str, until: dt.datetime, scratch: str) -> None:
    """Mark the stored hours that ended by ``until`` as final, each once.

    Hours marked before are left alone: their files say so in their statistics and aren't read.
    """
    last = int((until - dt.timedelta(hours=1)).strftime("%Y%m%d%H"))
    ended = spark.read.parquet(out).where(F.col("hour_key") <= last)
    due = ended.where("NOT is_final").select("hour_key").distinct()
    closed = ended.join(F.broadcast(due), "hour_key", "left_semi").withColumn("is_final", F.lit(True))
    overwrite_partitions(stored(closed, f"{scratch}/closed"), out, "hour_key")


def hourly_metrics_stream(spark: SparkSession, landing: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """Hourly site metrics (every hour, meter rise) in tumbling one-hour windows.

    Rows later than ``lateness`` behind the latest event time are dropped by the watermark, which also
    closes windows so their state is freed. Windows are upserted into ``out``, partitioned by hour, as
    they change, so the table always holds every window. ``is_final`` tells those that the watermark
    has closed: such a window is marked once, at the end of a run, and never changes again.
    """
    stream = landed(spark, landing, S.READINGS, files_per_batch).withWatermark("timestamp", lateness)
    metrics = O.hourly_metrics(stream, every=None, energy="delta", streaming=True)
    scratch = f"{checkpoint}-scratch"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = batch.withColumns({"is_final": F.lit(False), "hour_key": F.date_format("hour", "yyyyMMddHH")})
        upsert_partitions(rows, out, ["installation_id", "hour"], "hour_key", scratch)

    closed_until = run(metrics, checkpoint, on_batch, output_mode="update")
    if closed_until:
        close_windows(spark, out, closed_until, scratch)
    return _read_result(spark, out, O.HOURLY_METRIC_COLUMNS)


def alarm_hours_stream(spark: SparkSession, landing: str, registry: DataFrame, out: str, checkpoint: str,
                       files_per_batch: int | None = None, lateness: str = LATENESS) -> DataFrame:
    """The alarm view kept current from the readings stream."""
    stream = landed(spark, landing, S.READINGS, files_per_batch).withWatermark("timestamp", lateness)
    hours = O.alarm_hour_aggregates(stream, streaming=True)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        rows = O.alarm_report(batch, registry).withColumn("hour_key", F.date_format("hour", "yyyyMMddHH"))
        upsert_partitions(rows, out, ["installation_id", "hour"], "hour_key", f"{checkpoint}-scratch")

    run(hours, checkpoint, on_batch, output_mode="update")
    return _read_result(spark, out, O.ALARM_ANALYSIS_COLUMNS)


def _read_result(spark: SparkSession, out: str, columns) -> DataFrame:
    df = read_parquet_if_any(spark, out)
    if df is None:
        raise RuntimeError(f"stream wrote no output to {out}")
    return df.select(*columns)


# site status -----------------------------------------------------------------------

def site_status_stream(spark: SparkSession, landing: str, registry: DataFrame, board: str, checkpoint: str,
                       as_of: dt.datetime, files_per_batch: int | None = None) -> DataFrame:
    """A board with the latest reading of every registered site, kept current as readings arrive.

    Readings outside 2024 to ``as_of`` come from wrong clocks and are ignored. Each micro-batch is
    reduced to one row per site and merged with the board of the batch before, which has a folder of its
    own under ``board``; so a replayed batch gives the same board, in whatever order readings arrive.
    A site without a reading has NULL in all columns.
    """
    columns = ("timestamp", "ingestion_timestamp", "measurement_id", *sites.STATUS_COLUMNS)
    schema = T.StructType([S.READINGS["installation_id"], *(S.READINGS[c] for c in columns), T.StructField("batch_id", T.LongType())])

    def latest(before: int | None = None) -> DataFrame:
        boards = read_parquet_if_any(spark, board, schema)
        if boards is None:
            return spark.createDataFrame([], schema).drop("batch_id")
        boards = boards if before is None else boards.where(F.col("batch_id") < before)
        newest = boards.agg(F.max("batch_id").alias("newest"))
        return boards.join(F.broadcast(newest), F.col("batch_id") == F.col("newest"), "left_semi").drop("batch_id")

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        dated = batch.where((F.col("timestamp") >= F.lit(P.QUALITY_START)) & (F.col("timestamp") <= F.lit(as_of)))
        rows = dated.select("installation_id", *columns).unionByName(latest(before=batch_id))
        write_batch_folder(sites.latest_status(rows), board, batch_id)

    run(landed(spark, landing, S.READINGS, files_per_batch), checkpoint, on_batch)
    return (registry.select("installation_id").distinct().join(latest(), "installation_id", "left")
            .select("installation_id", F.col("timestamp").alias("last_seen"), *sites.STATUS_COLUMNS))


# monthly KPIs ----------------------------------------------------------------------

def monthly_kpis_stream(spark: SparkSession, landing: str, registry: DataFrame, base: str, out: str,
                        checkpoint: str, files_per_batch: int | None = None) -> DataFrame:
    """Monthly KPIs per active site kept current as readings arrive.

    The site-month aggregate is streaming state (no lateness limit: a row of
    any month updates it). Each micro-batch upserts its changed site-months
    into ``base`` and recomputes the KPI rows of the touched months, whose
    fleet mean involves every site of the month, into ``out``.
    """
    stream = landed(spark, landing, S.READINGS, files_per_batch)
    agg = K.site_month_aggregate(stream, registry)
    keys = list(K.SITE_MONTH_KEYS)

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        batch = upsert_partitions(batch, base, keys, "report_month", f"{checkpoint}-scratch")
        months = batch.select("report_month").distinct()
        rows = spark.read.parquet(base).join(F.broadcast(months), "report_month", "left_semi")
        kpis = K.finish_monthly_kpis(rows)
        overwrite_partitions(kpis, out, "report_month")

    run(agg, checkpoint, on_batch, output_mode="update")
    return _read_result(spark, out, K.MONTHLY_KPI_COLUMNS)


# spikes ------------------------------------------------------------------------------

_SPIKE_COLUMNS = [*S.READING_COLUMNS, "temp_30min_avg", "temp_deviation"]


def affected_days(counts: DataFrame, preceding: int) -> DataFrame:
    """Which site-days have frames that new rows change, and which are needed to compute those.

    ``counts`` has the rows of every day (n) of the sites concerned, and whether the day has new rows
    (is_new). A new row is in the frames of the ``preceding`` rows after it. Returns installation_id,
    event_date and redo, which is false for days that only give the rows before.
    """
    site = Window.partitionBy("installation_id").orderBy("event_date")
    so_far = site.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = (counts.withColumn("end", F.sum("n").over(so_far)).withColumn("start", F.col("end") - F.col("n"))
              .withColumn("redo", F.coalesce(F.col("start") < F.max(F.when(F.col("is_new"), F.col("end"))).over(so_far) + preceding, F.lit(False))))
    following = site.rowsBetween(1, Window.unboundedFollowing)
    next_redo = F.min(F.when(F.col("redo"), F.col("start"))).over(following)
    return (placed.withColumn("before", F.coalesce(F.col("end") > next_redo - preceding, F.lit(False)))
            .where("redo OR before").select("installation_id", "event_date", "redo"))


def rolling_spikes_stream(spark: SparkSession, landing: str, store: str, out: str, checkpoint: str,
                          files_per_batch: int | None = None, preceding: int = 30,
                          threshold_c: float = 5.0) -> DataFrame:
    """Temperature spikes over a site's trailing 31 readings, kept exact as rows arrive.

    Each micro-batch is stored under ``store/batch_id=<id>`` by day (a replay overwrites its own copy),
    and its rows per site and day beside it. These counts tell which days hold frames that the new
    rows change (:func:`affected_days`), mostly the day itself and the next; only they are read, with the
    days that hold the rows before, and only their spikes are replaced in ``out``. A row with a reset
    clock from years ago so redoes its own days and no others.
    """
    scratch = f"{checkpoint}-scratch"
    stored_schema = T.StructType(S.READINGS.fields + [T.StructField("batch_id", T.LongType()),
                                                      T.StructField("event_date", T.DateType())])
    count_schema = "installation_id string, event_date date, n long, batch_id long"

    def on_batch(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("event_date", F.to_date("timestamp")).write.mode("overwrite")
         .partitionBy("event_date").parquet(f"{store}/rows/batch_id={batch_id}"))
        history = read_parquet_if_any(spark, f"{store}/rows", stored_schema)
        mine = history.where(F.col("batch_id") == batch_id).groupBy("installation_id", "event_date").agg(F.count("*").alias("n"))
        write_batch_folder(mine, f"{store}/counts", batch_id)
        counts = spark.read.schema(count_schema).parquet(f"{store}/counts").where(F.col("batch_id") <= batch_id)
        is_mine = F.col("batch_id") == batch_id
        sites = counts.where(is_mine).select("installation_id").distinct()
        per_day = (counts.join(sites, "installation_id", "left_semi").groupBy("installation_id", "event_date")
                   .agg(F.sum("n").alias("n"), F.max(is_mine).alias("is_new")))
        work = f"{scratch}/batch-{batch_id}"
        needed = stored(affected_days(per_day, preceding), f"{work}/days")
        dates = {r[0]: r[1] for r in needed.groupBy("event_date").agg(F.max("redo")).collect()}  # at most the stored days
        if not dates:
            return
        scope = (history.where((F.col("batch_id") <= batch_id) & F.col("event_date").isin(list(dates)))
                 .join(needed, ["installation_id", "event_date"], "left_semi"))
        redo = needed.where("redo").select("installation_id", "event_date")
        fresh = (O.rolling_spikes(scope.select(*S.READING_COLUMNS), preceding=preceding, threshold_c=threshold_c)
                 .withColumn("event_date", F.to_date("timestamp")).join(redo, ["installation_id", "event_date"], "left_semi")
                 .select(*_SPIKE_COLUMNS, "event_date"))
        redone = [d for d, again in dates.items() if again]
        old = read_parquet_if_any(spark, out, fresh.schema)
        if old is not None:
            kept = old.where(F.col("event_date").isin(redone)).join(redo, ["installation_id", "event_date"], "left_anti")
            fresh = fresh.unionByName(kept)
        merged = stored(fresh, f"{work}/merged")
        written = {r[0] for r in merged.select("event_date").distinct().collect()}
        overwrite_partitions(merged, out, "event_date")
        for day in sorted(set(redone) - written):
            merged.limit(0).drop("event_date").write.mode("overwrite").parquet(f"{out}/event_date={day.isoformat()}")

    run(landed(spark, landing, S.READINGS, files_per_batch), checkpoint, on_batch)
    return _read_result(spark, out, _SPIKE_COLUMNS)
