"""Stored tables of one warehouse (a Spark database) and the writes to them.

Tables are Parquet data source tables in the session catalog, created with
column comments, ``NOT NULL`` flags and partitioning:

* ``sensor_measurements`` and ``sensor_measurements_staging`` by
  ``event_date`` (UTC day of the reading), files sorted by site and time so
  Parquet statistics let time-range scans skip row groups;
* ``kpi_energy_monthly`` by ``report_month``;
* the registry and watermark unpartitioned.

Appends go through ``insertInto`` (by position, so frames are first put in
the table's column order). Replacing whole partitions uses dynamic
partition overwrite, set on the session around the write, and the new rows
are first written to a staging folder of the run, so a failed job never
leaves a half-replaced partition and a table can be rewritten from itself.
"""

from __future__ import annotations

import datetime as dt
import re
import uuid
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.session import discard, ensure_utc, new_run_dir, scratch_dir
from coldchain.sources import schemas as S

_LAYERS = {
    S.REGISTRY_TABLE: "silver",
    S.READINGS_TABLE: "bronze",
    S.STAGING_TABLE: "staging",
    S.KPI_TABLE: "gold",
    S.WATERMARK_TABLE: "control",
}


def _quote(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _ddl_columns(schema: T.StructType, required: Iterable[str]) -> str:
    req = set(required)
    parts = []
    for f in schema.fields:
        comment = f.metadata.get("comment")
        piece = f"`{f.name}` {f.dataType.simpleString()}"
        if f.name in req:
            piece += " NOT NULL"
        if comment:
            piece += f" COMMENT {_quote(comment)}"
        parts.append(piece)
    return ",\n  ".join(parts)


def _with_comments(schema: T.StructType, declared: T.StructType) -> T.StructType:
    """``schema``'s columns and types, with the declared comments where names match."""
    notes = {f.name: f.metadata.get("comment") for f in declared.fields}
    return T.StructType([T.StructField(f.name, f.dataType, True,
                                       {"comment": notes[f.name]} if notes.get(f.name) else {})
                         for f in schema.fields])


class Warehouse:
    """The telemetry tables of one Spark database."""

    def __init__(self, spark: SparkSession, database: str, location: str | None = None):
        ensure_utc(spark)
        self.spark = spark
        self.database = database
        self.location = location
        loc = f" LOCATION {_quote(location)}" if location else ""
        spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`{loc}")

    @classmethod
    def fresh(cls, spark: SparkSession, label: str = "warehouse") -> "Warehouse":
        """A new, empty warehouse in a run folder under the shared folder."""
        path = new_run_dir(spark, label)
        safe = re.sub(r"[^0-9A-Za-z_]", "_", label)
        return cls(spark, f"coldchain_{safe}_{uuid.uuid4().hex[:10]}", path)

    # names and reads -----------------------------------------------------

    def name(self, table: str) -> str:
        return f"`{self.database}`.`{table}`"

    def exists(self, table: str) -> bool:
        return self.spark.catalog.tableExists(f"{self.database}.{table}")

    def table(self, table: str) -> DataFrame:
        """A stored table; the KPI table in its declared column order."""
        df = self.spark.table(self.name(table))
        if table == S.KPI_TABLE:
            df = df.select(*S.KPI_COLUMNS)
        return df

    # creation --------------------------------------------------------------

    def create_tables(self, schemas: dict[str, T.StructType] | None = None) -> None:
        """Create the five tables if absent; existing tables are left as they are.

        ``schemas`` may give the columns and types of each table (for
        example those of tables being migrated); the staging table takes the
        readings' columns. Defaults are the declared schemas.
        """
        schemas = dict(schemas or {})
        for table in S.ALL_TABLES:
            if self.exists(table):
                continue
            source = S.READINGS_TABLE if table == S.STAGING_TABLE else table
            schema = _with_comments(schemas.get(source, S.SCHEMAS[source]), S.SCHEMAS[source])
            part = S.PARTITION_COLUMN[table]
            if part == "event_date":
                schema = T.StructType(schema.fields + [T.StructField(
                    "event_date", T.DateType(), True, {"comment": "UTC date of timestamp; partition column"})])
            cols = _ddl_columns(schema, S.REQUIRED[table])
            part_sql = f"\nPARTITIONED BY (`{part}`)" if part else ""
            required = ",".join(S.REQUIRED[table])
            props = f"TBLPROPERTIES ('layer' = {_quote(_LAYERS[table])}, 'required_columns' = {_quote(required)})"
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} (\n  {cols}\n) USING parquet"
                           f"{part_sql}\n{props}")

    def columns(self, tables: Iterable[str] = S.ALL_TABLES) -> DataFrame:
        """One row per stored column: type, required flag, partition flag, description."""
        rows = []
        for table in tables:
            required = set(self.required_columns(table))
            for c in self.spark.catalog.listColumns(f"{self.database}.{table}"):
                rows.append((table, c.name, c.dataType.lower(), c.name in required or not c.nullable,
                             bool(c.isPartition), c.description))
        schema = ("table_name string, column_name string, data_type string, is_required boolean, "
                  "is_partition_column boolean, description string")
        return self.spark.createDataFrame(rows, schema)

    def required_columns(self, table: str) -> list[str]:
        """Columns declared required. Parquet tables accept but do not keep
        ``NOT NULL``, so the list is also stored as a table property; loads
        enforce it (see :func:`coldchain.operators.prepare.split_required`)."""
        props = {r.key: r.value for r in self.spark.sql(f"SHOW TBLPROPERTIES {self.name(table)}").collect()}
        value = props.get("required_columns", "")
        return [c for c in value.split(",") if c]

    def add_columns(self, table: str, fields: Iterable[T.StructField]) -> None:
        """Add nullable columns the table lacks; stored rows read NULL in them."""
        have = set(self.spark.table(self.name(table)).columns)
        new = [f for f in fields if f.name not in have]
        if new:
            cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}"
                             + (f" COMMENT {_quote(f.metadata['comment'])}" if f.metadata.get("comment") else "")
                             for f in new)
            self.spark.sql(f"ALTER TABLE {self.name(table)} ADD COLUMNS ({cols})")

    # writes ------------------------------------------------------------------

    def _ordered(self, table: str, df: DataFrame) -> DataFrame:
        cols = self.spark.table(self.name(table)).columns
        if S.PARTITION_COLUMN[table] == "event_date" and "event_date" not in df.columns:
            df = df.withColumn("event_date", F.to_date("timestamp"))
        present = set(df.columns)
        return df.select(*[F.col(c) if c in present else F.lit(None).alias(c) for c in cols])

    def _layout(self, table: str, df: DataFrame) -> DataFrame:
        part = S.PARTITION_COLUMN[table]
        if part == "event_date":
            # Ranges of (day, site, time): a site with a huge share of a day's
            # rows is split over several files; rows sorted by site and time.
            return (df.repartitionByRange("event_date", "installation_id", "timestamp")
                    .sortWithinPartitions("event_date", "installation_id", "timestamp"))
        if part:
            # Ranges of (month, site): a month is spread over many files, clustered by site.
            return (df.repartitionByRange(part, "installation_id")
                    .sortWithinPartitions(part, "installation_id"))
        return df

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows as they are (repeats stay)."""
        out = self._layout(table, self._ordered(table, df))
        out.write.insertInto(self.name(table), overwrite=False)

    def stage(self, df: DataFrame, label: str = "stage") -> DataFrame:
        """Write ``df`` to a new folder of this run and read it back.

        Cuts the lineage to the source tables, so the result can replace
        partitions of a table it was read from, and a failure before the
        replace loses nothing.
        """
        path = new_run_dir(self.spark, label)
        df.write.mode("overwrite").parquet(path)
        return self.spark.read.schema(df.schema).parquet(path)

    def replace_partitions(self, table: str, df: DataFrame, laid_out: bool = False) -> DataFrame:
        """Replace every partition that ``df`` has rows for; others stay untouched.

        ``laid_out`` tells that the rows of ``df`` come from the files of a day-partitioned table, which
        hold ranges of sites already: then each task only sorts its rows. Returns the staged rows that
        were written.
        """
        staged = self.stage(self._ordered(table, df), f"{table}-replace")
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            rows = staged.sortWithinPartitions("event_date", "installation_id", "timestamp") if laid_out else self._layout(table, staged)
            rows.write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(key, before)
        return staged

    def replace_all(self, table: str, df: DataFrame) -> None:
        """Replace all rows of a table by those of ``df``, which must not read that table."""
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, "static")
        try:
            self._layout(table, self._ordered(table, df)).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(key, before)

    def store_whole(self, table: str, df: DataFrame) -> None:
        """Store derived rows as a table without partitions, in place of the rows it held."""
        if not self.exists(table):
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} (\n  {_ddl_columns(df.schema, ())}\n) USING parquet")
        df.select(*self.spark.table(self.name(table)).columns).write.insertInto(self.name(table), overwrite=True)

    def store(self, table: str, df: DataFrame, partition: str, within: Iterable[str] | None = None) -> None:
        """Store derived rows by ``partition``, replacing what the table held there.

        The table is made with the columns of ``df`` if absent, and gets columns it lacks. ``within``
        names the partitions that ``df`` covers (default: all that exist); those without rows now are
        dropped, all others stay. Storing the same rows again leaves the same table.
        """
        if not self.exists(table):
            fields = [f for f in df.schema.fields if f.name != partition] + [df.schema[partition]]
            self.spark.sql(f"CREATE TABLE IF NOT EXISTS {self.name(table)} (\n  {_ddl_columns(T.StructType(fields), ())}\n) "
                           f"USING parquet PARTITIONED BY (`{partition}`)")
        self.add_columns(table, df.schema.fields)
        path = scratch_dir(self.spark, table)
        df.write.partitionBy(partition).parquet(f"{path}/rows")
        staged = self.spark.read.schema(df.schema).parquet(f"{path}/rows")
        made = {r[0] if isinstance(r[0], str) else str(r[0]) for r in staged.select(partition).distinct().collect()}
        columns = self.spark.table(self.name(table)).columns
        rows = staged.select(*[F.col(c) if c in df.columns else F.lit(None).alias(c) for c in columns])
        key = "spark.sql.sources.partitionOverwriteMode"
        before = self.spark.conf.get(key)
        self.spark.conf.set(key, "dynamic")
        try:
            rows.repartitionByRange(partition, *columns[:2]).sortWithinPartitions(partition, *columns[:2]).write.insertInto(self.name(table), overwrite=True)
        finally:
            self.spark.conf.set(key, before)
        covered = self.partition_values(table) if within is None else [v for v in self.partition_values(table) if v in set(within)]
        self.drop_partitions(table, [v for v in covered if v not in made], partition)
        discard(self.spark, path)

    def partition_values(self, table: str) -> list[str]:
        """Stored partition values (metadata only, one entry per partition)."""
        rows = self.spark.sql(f"SHOW PARTITIONS {self.name(table)}").collect()
        return [r[0].split("=", 1)[1] for r in rows]

    def drop_partitions(self, table: str, values: Iterable[str], part: str | None = None) -> None:
        part = part or S.PARTITION_COLUMN[table]
        specs = ", ".join(f"PARTITION (`{part}` = {_quote(v)})" for v in values)
        if specs:
            self.spark.sql(f"ALTER TABLE {self.name(table)} DROP IF EXISTS {specs}")

    def expire_partitions(self, table: str, as_of: dt.date, days: int = 730) -> list[str]:
        """Drop day partitions dated before ``as_of - days``; returns the dropped values."""
        cutoff = (as_of - dt.timedelta(days=days)).isoformat()
        expired = [v for v in self.partition_values(table) if v < cutoff]
        self.drop_partitions(table, expired)
        return expired

    # checks --------------------------------------------------------------------

    def row_counts(self, tables: Iterable[str] = S.ALL_TABLES) -> DataFrame:
        """Stored rows of each table, as (table_name, row_count)."""
        parts = [self.spark.table(self.name(t)).agg(F.count(F.lit(1)).alias("row_count"))
                 .select(F.lit(t).alias("table_name"), "row_count") for t in tables]
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def partition_stats(self, table: str = S.READINGS_TABLE, limit: int = 10) -> DataFrame:
        """Rows and stored bytes (in 10^9) of the newest ``limit`` partitions.

        Sizes come from the file metadata column: one row per file first,
        then per partition, so no row data is shuffled.
        """
        part = S.PARTITION_COLUMN[table]
        df = self.spark.table(self.name(table))
        per_file = df.groupBy(part, F.col("_metadata.file_path").alias("_file")).agg(
            F.count(F.lit(1)).alias("_rows"), F.max("_metadata.file_size").alias("_bytes"))
        per_part = per_file.groupBy(part).agg(F.sum("_rows").alias("total_rows"),
                                              (F.sum("_bytes") / F.lit(1e9)).alias("size_gb"))
        return (per_part.orderBy(F.col(part).desc()).limit(limit)
                .select(F.date_format(part, "yyyyMMdd").alias("partition_id"), "total_rows", "size_gb"))

    def describe(self, table: str) -> DataFrame:
        """Columns of a stored table with their types and comments, by name."""
        return (self.columns([table]).select("column_name", "data_type", "description")
                .orderBy("column_name"))
