"""Compare a Spark result with DuckDB rows as multisets, floats within tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("installation_metadata", "sensor_measurements", "sensor_measurements_staging",
          "kpi_energy_monthly", "etl_watermark", "equipment_failures")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("f", v)
    if hasattr(v, "as_tuple"):  # Decimal
        return ("f", float(v))
    return ("v", v)


def _key(row):
    out = []
    for v in row:
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float) and not math.isnan(v):
            out.append((1, f"{round(v, 6):.6f}"))
        else:
            out.append((2, str(_norm(v))))
    return tuple(out)


def _close(a, b, rel=1e-9, abs_=1e-9):
    na, nb = _norm(a) if a is not None else None, _norm(b) if b is not None else None
    if na is None or nb is None:
        return na is None and nb is None
    if na[0] == "f" and nb[0] == "f":
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if na[0] == "f" and nb[0] == "v" and isinstance(nb[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    if nb[0] == "f" and na[0] == "v" and isinstance(na[1], int):
        return math.isclose(na[1], nb[1], rel_tol=rel, abs_tol=abs_)
    return na == nb


def diff(spark_cols, spark_rows, duck_cols, duck_rows, rel=1e-9, abs_=1e-7, limit=5) -> list[str]:
    """Differences between two results, as readable lines (empty when equal)."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: spark {len(spark_rows)} vs duckdb {len(duck_rows)}")
    a = sorted((tuple(r) for r in spark_rows), key=_key)
    b = sorted((tuple(r) for r in duck_rows), key=_key)
    for ra, rb in zip(a, b):
        bad = [i for i, (x, y) in enumerate(zip(ra, rb)) if not _close(x, y, rel, abs_)]
        if bad:
            problems.append("row differs in " + ", ".join(
                f"{spark_cols[i]}: {ra[i]!r} vs {rb[i]!r}" for i in bad[:4]))
            if len(problems) >= limit:
                break
    return problems
