"""Column names of a three-phase reading, and the declared schemas of the input tables."""

from collections.abc import Iterable

PHASES = ("a", "b", "c")


def _phase_columns(prefix: str) -> tuple[str, ...]:
    return tuple(f"{prefix}_phase_{phase}" for phase in PHASES)


def columns_ddl(names: Iterable[str], data_type: str) -> str:
    """Return the DDL for columns that share a type."""
    return ", ".join(f"`{name}` {data_type}" for name in names)


VOLTAGES = _phase_columns("line_to_neutral_voltage")
CURRENTS = _phase_columns("line_current_overall")
ACTIVE_POWERS = _phase_columns("active_power_overall")
REACTIVE_POWERS = _phase_columns("reactive_power_overall")
POWER_FACTORS = _phase_columns("power_factor_overall")
CURRENT_DISTORTIONS = _phase_columns("total_harmonic_distortion_current")
PHASE_VALUES = VOLTAGES + CURRENTS + ACTIVE_POWERS + REACTIVE_POWERS + POWER_FACTORS

# The meter's cumulative kWh counter.
ENERGY_REGISTER = "import_active_energy_overall_total"
ANALOG_INPUTS = ("analog_input_channel_1", "analog_input_channel_2")
NAME_COLUMNS = ("gateway_name", "gateway_model", "device_name", "device_serial")

# Measures sent by streaming meters.
CORE_MEASURES = (
    *PHASE_VALUES,
    "line_current_overall_neutral",
    "active_power_overall_total",
    "reactive_power_overall_total",
    "apparent_power_overall_total",
    ENERGY_REGISTER,
    "frequency",
    *ANALOG_INPUTS,
)

# Additional measures recorded by data loggers.
LOGGER_MEASURES = (
    "power_factor_overall",
    "voltage_unbalance_factor",
    "current_unbalance_factor",
    *CURRENT_DISTORTIONS,
    *_phase_columns("third_harmonic"),
    *_phase_columns("fifth_harmonic"),
)

# Measures backfilled from the lake. The content hash depends on this column order.
BACKFILL_MEASURES = (
    *VOLTAGES,
    "active_power_overall_total",
    ENERGY_REGISTER,
    *ANALOG_INPUTS,
    *POWER_FACTORS,
    *ACTIVE_POWERS,
)

# Columns derived during enrichment.
CALENDAR_COLUMNS = ("local_date", "local_month", "local_year")
DERIVED_METRICS = (
    "load_kw",
    "reactive_power_overall",
    "power_factor_overall",
    "energy",
    "distributed_electricity",
    "voltage_unbalance_factor",
    "current_unbalance_factor",
    "transformer_capacity",
    "transformer_load_percentage",
)

# Readings are keyed by gateway and timestamp: a UTC instant in the lake, local wall-clock time in the serving table.
LAKE_KEY = ("gateway_serial", "ts")
SERVING_KEY = ("gateway_serial", "local_ts")

INPUT_SCHEMAS = {
    "device_messages": "seq bigint, topic string, arrived_at timestamp, payload string",
    "message_formats": (
        "format_name string, format_order int, target_table string, num_columns int, has_columns array<string>, "
        "field_map array<struct<source_key: string, target_column: string, target_type: string, "
        "time_unit: string, default_value: string, column_comment: string>>"
    ),
    "parsed_messages": "seq bigint, stream_key string, arrived_at timestamp, payload string",
    "lake_readings": (
        "reading_id bigint, timestamp_extracted timestamp, date_extracted string, reading_date date, ts timestamp, "
        f"gateway_serial string, {columns_ddl(NAME_COLUMNS, 'string')}, {columns_ddl(CORE_MEASURES, 'double')}"
    ),
    "serving_readings": (
        "row_id bigint, gateway_serial string, local_ts timestamp_ntz, company_id string, "
        f"{columns_ddl(NAME_COLUMNS, 'string')}, {columns_ddl(CORE_MEASURES + LOGGER_MEASURES, 'double')}"
    ),
    "logger_files": "file_path string, modified_at timestamp, body string",
    "gateways": "gateway_serial string, asset_name string, transformer_capacity double, company_id string",
    "sites": "gateway_serial string, site_order bigint, asset_id string, tier string, enabled boolean",
    "config_documents": "doc_id bigint, doc_kind string, saved_at timestamp, body string",
    "metric_samples": (
        "metric_name string, gateway_serial string, ts timestamp, metric_value double, metric_unit string, "
        "published_at timestamp"
    ),
    "alarm_rules": "alarm_name string, metric_name string, gateway_serial string, threshold double",
    "job_logs": "job_name string, logged_at timestamp, run_id string, message string",
}
