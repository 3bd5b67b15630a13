"""Idempotent sinks for ``foreachBatch``.

Structured Streaming replays a micro-batch after a failure with the same
batch id, so every sink here can be applied twice with the same result:

* :func:`write_batch_folder` overwrites one folder per batch id;
* :func:`upsert_partitions` rewrites, from a staged copy, only the
  partitions that the batch's keys fall in, replacing rows with the same key.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException


def read_parquet_if_any(spark: SparkSession, path: str, schema=None) -> DataFrame | None:
    """The Parquet dataset at ``path``, or None when nothing was written there yet."""
    reader = spark.read.schema(schema) if schema is not None else spark.read
    try:
        df = reader.parquet(path)
        df.schema  # resolves the path
        return df
    except AnalysisException:
        return None


def write_batch_folder(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch under ``path/batch_id=<id>``, replacing a replay's copy."""
    df.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def overwrite_partitions(df: DataFrame, path: str, partition: str) -> None:
    """Replace the partitions at ``path`` that ``df`` has rows for."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(partition).parquet(path))


def stored(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` to ``path`` and read it back, so later steps reuse the result."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def upsert_partitions(df: DataFrame, path: str, keys: list[str], partition: str, scratch: str) -> DataFrame:
    """Merge ``df`` into the Parquet dataset at ``path``, partitioned by ``partition``.

    Rows of ``df`` replace stored rows with equal ``keys`` (NULL equals NULL); other stored rows
    of the touched partitions stay. ``df`` is stored under ``scratch`` before it is used, so the plan of
    a micro-batch runs once, and so is the merged result, from which only touched partitions are
    rewritten. Returns the stored ``df``.
    """
    spark = df.sparkSession
    stage = f"{scratch}/upsert-{uuid.uuid4().hex[:12]}"
    df = stored(df, f"{stage}/new")
    # Read with the batch's schema, so partition values keep their type.
    old = read_parquet_if_any(spark, path, df.schema)
    merged = df
    if old is not None:
        touched = df.select(partition).distinct()
        new_keys = df.select(*[F.col(k).alias(f"_new_{k}") for k in keys])
        same = None
        for k in keys:
            c = old[k].eqNullSafe(new_keys[f"_new_{k}"])
            same = c if same is None else same & c
        kept = (old.join(F.broadcast(touched), partition, "left_semi")
                .join(new_keys, same, "left_anti"))
        merged = kept.unionByName(df.select(*old.columns))
    overwrite_partitions(stored(merged, f"{stage}/merged"), path, partition)
    return df
