"""Dashboard views: the same rows as the reports, from any session, on the tables as they are."""

from __future__ import annotations

from compare import diff
from coldchain.operators import gold_reports as G
from coldchain.operators import operations as O
from coldchain.plans import maintenance as M
from coldchain.sources import schemas as S
from coldchain.sources.tables import Tables
from coldchain.sources.warehouse import Warehouse


def check(spark, wh):
    readings, registry, kpis = (wh.table(t) for t in (S.READINGS_TABLE, S.REGISTRY_TABLE, S.KPI_TABLE))
    reports = {"vw_hourly_metrics": O.hourly_metrics(readings), "vw_kpis_with_metadata": G.kpis_with_metadata(kpis, registry),
               "vw_benchmarking": G.benchmarking(kpis, registry), "vw_alarm_analysis": O.alarm_analysis(readings, registry)}
    other = spark.newSession()
    other.conf.set("spark.sql.session.timeZone", "America/Buenos_Aires")  # a dashboard's own zone
    counts = {}
    for name, report in reports.items():
        rows = other.table(wh.name(name))
        assert diff(rows.columns, [tuple(r) for r in rows.collect()], report.columns, [tuple(r) for r in report.collect()]) == [], name
        assert [f.dataType for f in rows.schema] == [f.dataType for f in report.schema]
        counts[name] = rows.count()
    return counts


def test_views_follow_later_loads(spark, data_dir):
    wh = Warehouse.fresh(spark, "views")
    wh.create_tables()
    published = {r.view_name: r.row_count for r in M.publish_dashboard_views(wh).collect()}
    assert published == dict.fromkeys(M.VIEW_NAMES, 0)
    for folder in ("odd", "sf0.001"):
        t = Tables(spark, f"{data_dir}/{folder}")
        for table, rows in ((S.READINGS_TABLE, t.readings), (S.REGISTRY_TABLE, t.registry), (S.KPI_TABLE, t.kpis)):
            wh.append(table, rows)
        counts = check(spark, wh)
        assert min(counts.values()) > 0
    assert {r.view_name: r.row_count for r in M.publish_dashboard_views(wh).collect()} == counts
