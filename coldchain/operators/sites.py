"""One row per site: its current registration and its latest reading."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from coldchain.functions.columns import nan_to_null
from coldchain.sources.schemas import REGISTRY_COLUMNS

STATUS_COLUMNS = ("temp_cabinet", "power_consumption_kw", "compressor_status", "defrost_cycle_active", "door_open",
                  "alarm_high_temp", "alarm_low_pressure", "alarm_high_pressure", "gateway_connection_status")


def latest_row(df: DataFrame, key: str, order: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Per ``key`` the row with the greatest ``order`` (NULL is least); among equal ones the greatest value of each column.

    Both steps are hash aggregates that combine before they shuffle, so a key may have any number of rows.
    """
    tied = df.groupBy(key, *order).agg(*(F.max(c).alias(c) for c in columns))
    return tied.groupBy(key).agg(F.max(F.struct(*order, *columns)).alias("_row")).select(key, "_row.*")


def site_dimension(registry: DataFrame) -> DataFrame:
    """The current registration of every site, with its first registration time and how many there are.

    The one updated last counts, then the one created last. Cabinet types are put in lower case without
    spaces around them, and NaN becomes NULL.
    """
    doubles = [f.name for f in registry.schema.fields if isinstance(f.dataType, T.DoubleType)]
    clean = registry.withColumns({c: nan_to_null(c) for c in doubles} | {"cabinet_type": F.lower(F.trim("cabinet_type"))})
    order = ("updated_at", "created_at")
    current = latest_row(clean, "installation_id", order, tuple(c for c in REGISTRY_COLUMNS if c not in ("installation_id", *order)))
    counts = clean.groupBy(F.col("installation_id").alias("_id")).agg(F.min("created_at").alias("registered_at"), F.count("*").alias("registrations"))
    return current.join(counts, F.col("installation_id").eqNullSafe(F.col("_id"))).select(*REGISTRY_COLUMNS, "registered_at", "registrations")


def latest_status(readings: DataFrame) -> DataFrame:
    """The latest reading of every site: greatest time, then ingestion time, then id. NaN becomes NULL."""
    clean = readings.withColumns({c: nan_to_null(c) for c in STATUS_COLUMNS[:2]})
    return latest_row(clean, "installation_id", ("timestamp", "ingestion_timestamp", "measurement_id"), STATUS_COLUMNS)
