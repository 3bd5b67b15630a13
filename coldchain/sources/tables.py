"""Reading the telemetry tables.

A *folder* holds one Parquet dataset per table, named ``<table>.parquet``
(a file or a directory of files). Tables are read with their declared schema,
so Spark does not infer one and the scan reads only the columns a plan uses.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from coldchain.session import ensure_utc
from coldchain.sources import schemas as S


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one table of ``folder`` with its declared schema."""
    ensure_utc(spark)
    return spark.read.schema(S.SCHEMAS[name]).parquet(table_path(folder, name))


@dataclass(frozen=True)
class Tables:
    """The tables of one folder, read lazily."""

    spark: SparkSession
    folder: str

    def __post_init__(self) -> None:
        ensure_utc(self.spark)

    @property
    def readings(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.READINGS_TABLE)

    @property
    def staging(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.STAGING_TABLE)

    @property
    def registry(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.REGISTRY_TABLE)

    @property
    def kpis(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.KPI_TABLE)

    @property
    def watermarks(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.WATERMARK_TABLE)

    @property
    def failures(self) -> DataFrame:
        return read_table(self.spark, self.folder, S.FAILURES_TABLE)

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)
