"""Upkeep of the day-partitioned readings: few, large, ordered files per day.

Every load appends files of its own, so a day that is loaded many times ends as many small files whose
site ranges overlap. :func:`compact_readings` rewrites such days. While a day's own folder is being
rewritten the table reads a complete copy, to which it is switched, and back, by one catalog change
each; a run that stops at any point leaves every row in the table once.
"""

from __future__ import annotations

import datetime as dt
import math
from collections.abc import Iterator
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from coldchain.session import discard, scratch_dir
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse

TARGET_MB = 128
#: Files that one job writes; days are rewritten in groups of about this many.
FILES_AT_ONCE = 2000
#: Days are cut for files this much larger than asked for, as sizes shift a little when files are cut anew.
_SLACK = 1.05
_ORDER = ("event_date", "installation_id", "timestamp")


class Day(NamedTuple):
    """Stored files of one day: their number, rows and bytes, and whether they lie in the day's own folder."""

    event_date: dt.date | None
    rows: int
    files: int
    size: int
    at_home: bool


def _root(wh: Warehouse) -> str:
    details = wh.spark.sql(f"DESCRIBE TABLE EXTENDED {wh.name(S.READINGS_TABLE)}")
    return details.where("col_name = 'Location'").first()["data_type"].rstrip("/")


def stored_days(readings: DataFrame, root: str) -> list[Day]:
    """Files, rows and bytes per day, read from file metadata and footers; one entry per stored day."""
    name = F.col("_metadata.file_path").alias("path")
    files = readings.groupBy("event_date", name).agg(F.count("*").alias("rows"), F.max("_metadata.file_size").alias("size"))
    home = F.col("path").contains(F.concat(F.lit(f"{root.removeprefix('file:').lstrip('/')}/event_date="), F.col("event_date").cast("string"), F.lit("/")))
    days = files.groupBy("event_date").agg(F.sum("rows").alias("rows"), F.count("*").alias("files"), F.sum("size").alias("size"), F.coalesce(F.bool_and(home), F.lit(True)).alias("at_home"))
    return [Day(*r) for r in days.orderBy("event_date").collect()]


def _laid_out(readings: DataFrame, files: dict[dt.date, int]) -> DataFrame:
    """The rows of some days dealt to tasks so that each day gives its number of files, each an ordered range.

    Ranges are cut between the hours of a site where the day's rows so far reach an equal share. Only the
    hours at which a range begins are sent to the rows, so these are shuffled once.
    """
    first, begin = {}, 0
    for day, n in files.items():
        first[day], begin = begin, begin + n
    plan = readings.sparkSession.createDataFrame([(d, files[d], first[d]) for d in files], "event_date date, _files int, _first int")
    hour = F.date_trunc("hour", "timestamp").alias("_hour")
    several = [d for d, n in files.items() if n > 1]
    hours = readings.where(F.col("event_date").isin(several)).groupBy("event_date", "installation_id", hour).agg(F.count("*").alias("_n"))
    day = Window.partitionBy("event_date")
    before = F.sum("_n").over(day.orderBy("installation_id", "_hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)) - F.col("_n")
    share = F.floor(before * F.col("_files") / F.sum("_n").over(day))
    place = F.struct("installation_id", "_hour")
    begins = (hours.join(F.broadcast(plan), "event_date").select("event_date", share.alias("_share"), place.alias("_place"))
              .groupBy("event_date", "_share").agg(F.min("_place").alias("_begin"))
              .where("_share > 0").groupBy("event_date").agg(F.collect_list("_begin").alias("_begins")))
    cuts = plan.join(F.broadcast(begins), "event_date", "left").select("event_date", "_first", F.coalesce("_begins", F.array()).alias("_begins"))
    here = F.struct("installation_id", hour)
    slot = F.col("_first") + F.size(F.filter("_begins", lambda b: b <= here))
    dealt = readings.join(F.broadcast(cuts), "event_date").withColumn("_slot", slot.cast("int"))
    return dealt.repartitionById(begin, "_slot").sortWithinPartitions(*_ORDER).select(*readings.columns)


def _groups(files: dict[dt.date, int]) -> Iterator[dict[dt.date, int]]:
    group: dict[dt.date, int] = {}
    for day, n in files.items():
        if group and sum(group.values()) + n > FILES_AT_ONCE:
            yield group
            group = {}
        group[day] = n
    if group:
        yield group


def _move(wh: Warehouse, days: dict[dt.date, int], folder: str) -> None:
    """Let the table read these days from ``folder``, one catalog change per day."""
    for day in days:
        wh.spark.sql(f"ALTER TABLE {wh.name(S.READINGS_TABLE)} PARTITION (event_date = '{day}') SET LOCATION '{folder}/event_date={day}'")
    wh.spark.catalog.refreshTable(wh.name(S.READINGS_TABLE))


def compact_readings(wh: Warehouse, target_mb: float = TARGET_MB) -> DataFrame:
    """Merge the files of every day that has more than its size needs, ordered by site and time.

    A day smaller than ``target_mb`` ends as one file, a larger one as files of about that size. Days
    that have no more files than that stay untouched, so a second run rewrites nothing. Returns
    event_date, row_count, files_before and files_after of every stored day.

    The copies that a run makes are deleted at its end; one that a stopped run left in the shared folder
    serves the table until the next run has put its day back in place.
    """
    root, target = _root(wh), target_mb * 1e6
    readings = wh.table(S.READINGS_TABLE)

    def wanted(size: int) -> int:
        return max(math.ceil(size / target / _SLACK), 1)

    before = stored_days(readings, root)
    due = {d.event_date: wanted(d.size) for d in before if d.event_date and (d.files > math.ceil(d.size / target) or not d.at_home)}
    for group in _groups(due):
        copy = scratch_dir(wh.spark, "compaction")
        _laid_out(readings.where(F.col("event_date").isin(list(group))), group).write.partitionBy("event_date").parquet(f"{copy}/days")
        copied = wh.spark.read.schema(readings.schema).parquet(f"{copy}/days")
        made = stored_days(copied, root)
        if {d.event_date: d.rows for d in made} != {d.event_date: d.rows for d in before if d.event_date in group}:
            raise RuntimeError("readings changed while their files were merged; nothing was replaced for these days")
        _move(wh, group, f"{copy}/days")
        again = _laid_out(copied, {d.event_date: wanted(d.size) for d in made})
        again.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_date").parquet(root)
        _move(wh, group, root)
        discard(wh.spark, copy)
    after = {d.event_date: d.files for d in (stored_days(wh.table(S.READINGS_TABLE), root) if due else before)}
    rows = [(d.event_date, d.rows, d.files, after[d.event_date]) for d in before]
    return wh.spark.createDataFrame(rows, "event_date date, row_count long, files_before long, files_after long")
