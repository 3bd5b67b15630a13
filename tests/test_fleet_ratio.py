"""The fleet ratio does not depend on how the month's mean is computed.

The lazy KPI operator takes the month mean with a window over site-month rows;
the KPI job stages the site-month aggregate and broadcasts per-month means.
Both must give the same rows, including NULL areas, NaN readings and months
with a single site.
"""

from __future__ import annotations

import pytest

from coldchain.operators import kpis as K
from coldchain.session import new_run_dir
from coldchain.sources.tables import Tables
from compare import diff


@pytest.mark.parametrize("folder", ["odd", "sf0.01"])
def test_windowed_and_staged_month_means_agree(spark, data_dir, folder):
    t = Tables(spark, f"{data_dir}/{folder}")
    agg = K.site_month_aggregate(t.readings, t.registry)
    lazy = K.finish_monthly_kpis(agg)
    path = f"{new_run_dir(spark, 'fleet-ratio-test')}/site_month"
    agg.write.parquet(path)
    staged = K.finish_monthly_kpis(spark.read.schema(agg.schema).parquet(path), materialized=True)
    assert lazy.columns == staged.columns == list(K.MONTHLY_KPI_COLUMNS)
    staged_rows = staged.collect()
    assert staged_rows
    assert diff(lazy.columns, lazy.collect(), staged.columns, staged_rows) == []
