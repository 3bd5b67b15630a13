"""Reference SQL (DuckDB dialect) stating what several queries return.

Each ``coldchain/operators/sql/<query>.sql`` computes one query's rows over
the tables registered as views under their table names. The test suite
runs them with DuckDB on the same Parquet files and compares the results
with the Spark jobs of the same name.
"""

from __future__ import annotations

from importlib import resources


def oracle_queries() -> dict[str, str]:
    """Map query name to its reference SQL text."""
    folder = resources.files("coldchain.operators").joinpath("sql")
    return {p.name.removesuffix(".sql"): p.read_text(encoding="utf-8")
            for p in sorted(folder.iterdir(), key=lambda p: p.name) if p.name.endswith(".sql")}
