"""Each report job against its reference SQL, run by DuckDB on the same files."""

from __future__ import annotations

import pytest

from coldchain.plans import reports as R
from coldchain.sql import oracle_queries
from compare import diff, duckdb_rows

SQL = oracle_queries()
JOBS = sorted(n for n in SQL if hasattr(R, n))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", JOBS)
def test_job_matches_reference_sql(spark, data_dir, folder, name):
    path = f"{data_dir}/{folder}"
    df = getattr(R, name)(spark, path)
    rows = [tuple(r) for r in df.collect()]
    cols, expected = duckdb_rows(path, SQL[name])
    assert diff(df.columns, rows, cols, expected) == []


STREAM_JOBS = {"stream_ingest_readings": "ingest_readings", "stream_monthly_kpis": "monthly_kpis_stream",
               "stream_rolling_spikes": "rolling_spikes_stream"}


def test_every_sql_file_has_a_query():
    from coldchain.plans import maintenance as M
    from coldchain.streaming import streams as ST
    missing = [n for n in SQL if not hasattr(R, n) and not hasattr(M, n)
               and not hasattr(ST, STREAM_JOBS.get(n, n))]
    assert missing == []
