"""Declared schemas of the five telemetry tables.

Each table has one flat ``StructType`` in declared column order, the set of
required columns (Parquet accepts ``NOT NULL`` but does not enforce it, so
:func:`coldchain.operators.prepare.conform` does), column defaults applied when a
loader omits a column, and a one-line description per column that is stored
as the column comment when the table is created.
"""

from __future__ import annotations

from pyspark.sql import types as T

READINGS_TABLE = "sensor_measurements"
STAGING_TABLE = "sensor_measurements_staging"
REGISTRY_TABLE = "installation_metadata"
KPI_TABLE = "kpi_energy_monthly"
WATERMARK_TABLE = "etl_watermark"
FAILURES_TABLE = "equipment_failures"

ALL_TABLES = (REGISTRY_TABLE, READINGS_TABLE, STAGING_TABLE, KPI_TABLE, WATERMARK_TABLE)

_S, _D, _B, _L = T.StringType(), T.DoubleType(), T.BooleanType(), T.LongType()
_TS, _DT = T.TimestampType(), T.DateType()


def _struct(cols: list[tuple[str, T.DataType, str]]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True, {"comment": c}) for n, t, c in cols])


_READING_COLUMNS = [
    ("measurement_id", _S, "UUID of the reading"),
    ("installation_id", _S, "Site key; refers to installation_metadata"),
    ("timestamp", _TS, "UTC instant of the reading, one per minute"),
    ("temp_evaporator", _D, "Evaporator temperature in degrees Celsius"),
    ("temp_suction", _D, "Suction line temperature in degrees Celsius"),
    ("temp_discharge", _D, "Discharge line temperature in degrees Celsius"),
    ("temp_ambient", _D, "Ambient temperature in degrees Celsius"),
    ("temp_cabinet", _D, "Cabinet temperature in degrees Celsius"),
    ("pressure_suction", _D, "Suction pressure in bar"),
    ("pressure_discharge", _D, "Discharge pressure in bar"),
    ("power_consumption_kw", _D, "Instantaneous power in kW"),
    ("energy_consumption_kwh", _D, "Cumulative energy meter in kWh"),
    ("current_phase_a", _D, "Phase A current in A"),
    ("current_phase_b", _D, "Phase B current in A"),
    ("current_phase_c", _D, "Phase C current in A"),
    ("voltage", _D, "Line voltage in V"),
    ("power_factor", _D, "Power factor, 0 to 1"),
    ("compressor_status", _B, "Compressor running"),
    ("defrost_cycle_active", _B, "Defrost cycle running"),
    ("door_open", _B, "Cabinet door open"),
    ("alarm_high_temp", _B, "Cabinet temperature more than 5 degrees from target"),
    ("alarm_low_pressure", _B, "Suction pressure below 1.5 bar"),
    ("alarm_high_pressure", _B, "Suction pressure above 4.5 bar"),
    ("data_quality", _S, "good, suspect or bad"),
    ("gateway_connection_status", _S, "online, offline or intermittent"),
    ("ingestion_timestamp", _TS, "When the reading was loaded"),
    ("source_system", _S, "System that sent the reading"),
]

READINGS = _struct(_READING_COLUMNS)

#: Columns that newer gateway firmware adds to a landed batch.
FIRMWARE_COLUMNS = _struct([
    ("firmware_version", _S, "Gateway firmware version"),
    ("compressor_speed_pct", _D, "Compressor speed in percent; NULL from older gateways"),
])

STAGING = T.StructType(READINGS.fields + FIRMWARE_COLUMNS.fields)

REGISTRY = _struct([
    ("installation_id", _S, "Site key"),
    ("cabinet_type", _S, "fruit, meat or frozen"),
    ("target_operation_temp", _D, "Target cabinet temperature in degrees Celsius"),
    ("square_meters", _D, "Store floor area in square metres"),
    ("geographic_location", _S, "City and province"),
    ("city", _S, "City"),
    ("country", _S, "Country"),
    ("gateway_model", _S, "Gateway hardware model"),
    ("controller_model", _S, "Refrigeration controller model"),
    ("energy_meter_model", _S, "Energy meter model"),
    ("installation_date", _DT, "Date the site went live"),
    ("is_active", _B, "Site currently monitored"),
    ("notes", _S, "Free text"),
    ("created_at", _TS, "Row creation time"),
    ("updated_at", _TS, "Last update time"),
])

KPI = _struct([
    ("kpi_id", _S, "UUID of the KPI row"),
    ("installation_id", _S, "Site key"),
    ("report_month", _DT, "First day of the UTC month"),
    ("energy_per_sqm", _D, "Energy intensity in kWh per square metre"),
    ("total_energy_kwh", _D, "Meter rise over the month in kWh"),
    ("avg_power_kw", _D, "Mean power in kW"),
    ("peak_power_kw", _D, "Maximum power in kW"),
    ("min_power_kw", _D, "Minimum power in kW"),
    ("compressor_runtime_hours", _D, "Compressor running minutes divided by 60"),
    ("compressor_cycles", _L, "Runtime hours divided by 2, rounded"),
    ("defrost_cycles_count", _L, "Defrost minutes divided by 20, rounded"),
    ("avg_temp_cabinet", _D, "Mean cabinet temperature"),
    ("temp_deviation_hours", _D, "Hours more than 2 degrees from target"),
    ("cop_estimated", _D, "Estimated coefficient of performance"),
    ("energy_efficiency_ratio", _D, "Intensity over the month's fleet mean; lower is better"),
    ("data_completeness_pct", _D, "Share of rows of good quality, in percent"),
    ("alarm_count", _L, "Minutes with any alarm"),
    ("calculated_at", _TS, "When the row was computed"),
    ("calculation_source", _S, "Job that computed the row"),
])

WATERMARK = _struct([
    ("run_id", _L, "Load run id"),
    ("last_processed", _TS, "Greatest ingestion time covered by the run"),
    ("rows_loaded", _L, "Rows loaded by the run"),
    ("recorded_at", _TS, "When the run was recorded"),
])

FAILURES = _struct([
    ("failure_id", _L, "Failure report id"),
    ("installation_id", _S, "Site key; refers to installation_metadata"),
    ("failed_at", _TS, "When the equipment failed"),
    ("component", _S, "Component that failed"),
    ("repaired_at", _TS, "When it worked again"),
    ("report", _S, "Technician's report"),
])

SCHEMAS: dict[str, T.StructType] = {
    FAILURES_TABLE: FAILURES,
    READINGS_TABLE: READINGS,
    STAGING_TABLE: STAGING,
    REGISTRY_TABLE: REGISTRY,
    KPI_TABLE: KPI,
    WATERMARK_TABLE: WATERMARK,
}

#: Columns that must never be NULL.
REQUIRED: dict[str, tuple[str, ...]] = {
    READINGS_TABLE: ("measurement_id", "installation_id", "timestamp"),
    STAGING_TABLE: ("measurement_id", "installation_id", "timestamp"),
    REGISTRY_TABLE: ("installation_id", "cabinet_type", "square_meters"),
    KPI_TABLE: ("kpi_id", "installation_id", "report_month"),
    WATERMARK_TABLE: (),
}

#: Partition column of each stored table, if any.
PARTITION_COLUMN: dict[str, str | None] = {
    READINGS_TABLE: "event_date",
    STAGING_TABLE: "event_date",
    REGISTRY_TABLE: None,
    KPI_TABLE: "report_month",
    WATERMARK_TABLE: None,
}

#: Literal defaults of omitted columns. ``NOW`` stands for the load's clock.
NOW = object()
DEFAULTS: dict[str, dict[str, object]] = {
    READINGS_TABLE: {"ingestion_timestamp": NOW, "source_system": "IoT_Gateway"},
    STAGING_TABLE: {"ingestion_timestamp": NOW, "source_system": "IoT_Gateway"},
    REGISTRY_TABLE: {
        "country": "Argentina",
        "gateway_model": "SIMATIC IOT2040",
        "controller_model": "EWCM9100",
        "energy_meter_model": "CVM-MINI",
        "is_active": True,
        "created_at": NOW,
        "updated_at": NOW,
    },
    KPI_TABLE: {"calculated_at": NOW, "calculation_source": "spark"},
    WATERMARK_TABLE: {},
}

#: The seed columns a site registration supplies; the rest take defaults.
REGISTRATION_COLUMNS = (
    "installation_id", "cabinet_type", "target_operation_temp", "square_meters",
    "geographic_location", "city", "country", "installation_date", "is_active",
)

READING_COLUMNS = tuple(f.name for f in READINGS.fields)
STAGING_COLUMNS = tuple(f.name for f in STAGING.fields)
KPI_COLUMNS = tuple(f.name for f in KPI.fields)
REGISTRY_COLUMNS = tuple(f.name for f in REGISTRY.fields)
