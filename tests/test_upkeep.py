"""Compaction of the stored readings: same rows, fewer ordered files, safe at every stop."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from coldchain.plans import upkeep
from coldchain.sources import schemas as S
from coldchain.sources.warehouse import Warehouse
from rows import readings


@pytest.fixture()
def wh(spark):
    w = Warehouse.fresh(spark, "upkeep")
    w.create_tables()
    for load in range(4):
        sites = [{"installation_id": f"S{i % 7}", "minute": 37 * i + load, "temp_cabinet": None if i % 5 else float(i)} for i in range(200)]
        w.append(S.READINGS_TABLE, readings(spark, sites + sites[:3]))
    return w


def rows_of(wh):
    return sorted(map(str, wh.table(S.READINGS_TABLE).collect()))


def files_in_order(wh):
    """Whether each file's rows are ordered by site and time."""
    t = wh.table(S.READINGS_TABLE).select("_metadata.file_path", "_metadata.row_index", "installation_id", "timestamp")
    for _, part in t.toPandas().groupby("file_path"):
        part = part.sort_values("row_index")
        assert part[["installation_id", "timestamp"]].apply(tuple, axis=1).is_monotonic_increasing


def test_days_end_as_one_ordered_file(wh):
    stored = rows_of(wh)
    first = upkeep.compact_readings(wh).collect()
    assert len(first) > 3 and all(r.files_before >= 4 and r.files_after == 1 for r in first)
    assert sum(r.row_count for r in first) == len(stored) and rows_of(wh) == stored
    files_in_order(wh)
    paths = {r[0] for r in wh.table(S.READINGS_TABLE).select("_metadata.file_path").distinct().collect()}
    second = upkeep.compact_readings(wh).collect()
    assert [(r.event_date, r.row_count, r.files_after, r.files_after) for r in first] == [tuple(r) for r in second]
    assert paths == {r[0] for r in wh.table(S.READINGS_TABLE).select("_metadata.file_path").distinct().collect()}
    wh.append(S.READINGS_TABLE, wh.table(S.READINGS_TABLE).where("event_date = date'2025-01-10'").drop("event_date"))
    third = {r.event_date: r for r in upkeep.compact_readings(wh).collect()}
    assert sum(r.files_before > 1 for r in third.values()) == 1


def test_large_days_are_cut_into_ranges(wh, monkeypatch):
    monkeypatch.setattr(upkeep, "FILES_AT_ONCE", 5)
    stored, target = rows_of(wh), 0.012
    done = upkeep.compact_readings(wh, target).collect()
    assert max(r.files_after for r in done) > 1 and rows_of(wh) == stored
    files_in_order(wh)
    assert all(r.files_before == r.files_after for r in upkeep.compact_readings(wh, target).collect())


@pytest.mark.parametrize("stop", ["first copy", "switch", "second copy", "switch back", "clean-up"])
def test_a_stop_loses_and_doubles_nothing(wh, monkeypatch, stop):
    stored = rows_of(wh)
    steps = {"first copy": ("_laid_out", 1), "switch": ("_move", 1), "second copy": ("_laid_out", 2), "switch back": ("_move", 2), "clean-up": ("discard", 1)}
    name, at = steps[stop]
    real, calls = getattr(upkeep, name), []

    def stopping(*args):
        calls.append(1)
        if len(calls) == at:
            if name == "_move":  # half-way through the days
                real(args[0], dict(list(args[1].items())[:2]), args[2])
            raise KeyboardInterrupt
        return real(*args)

    with monkeypatch.context() as m:
        m.setattr(upkeep, name, stopping)
        with pytest.raises(KeyboardInterrupt):
            upkeep.compact_readings(wh)
    assert rows_of(wh) == stored
    done = upkeep.compact_readings(wh).collect()
    assert rows_of(wh) == stored and {r.files_after for r in done} == {1}
    assert all(d.at_home for d in upkeep.stored_days(wh.table(S.READINGS_TABLE), upkeep._root(wh)))


def test_rows_are_shuffled_once_however_many_sites_a_day_has(wh):
    stored = wh.table(S.READINGS_TABLE)
    before = wh.spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    wh.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")  # as if the table of site-hours were large
    try:
        plan = upkeep._laid_out(stored, {r[0]: 2 for r in stored.select("event_date").distinct().collect()})._jdf.queryExecution().executedPlan().toString()
    finally:
        wh.spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert "SortMergeJoin" not in plan


def test_empty_table(spark):
    w = Warehouse.fresh(spark, "upkeep")
    w.create_tables()
    assert upkeep.compact_readings(w).count() == 0
