"""Parse data logger CSV files, using each file's own header.

Spark's CSV reader applies one header to all files and would silently swap columns between layouts. Here each file is
a row ``(file_path, body)``, and its header is resolved to an array of column positions attached to each of its lines.
Any mix of layouts can then be read in one pass without a shuffle.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    LOCAL_ZONE,
    LOGGER_ZONE,
    ntz_to_micros,
    is_dst_transition,
    instant_to_ntz,
)
from meterflow.functions.expressions import typed_literal
from meterflow.functions.numbers import parse_doubles
from meterflow.functions.serials import serial_from_file_name
from meterflow.operators.columns import unpack_array, with_columns_computed_once

# Accepted headers for the timestamp column, in priority order.
TIME_HEADERS = (
    "Time",
    "time",
    "TIMESTAMP",
    "Timestamp",
    "timestamp",
    "DATE",
    "Date",
    "date",
    "DATETIME",
    "Datetime",
    "datetime",
)

# Maps logger CSV headers to measure column names.
MEASURE_HEADERS = {
    "V1": "line_to_neutral_voltage_phase_a",
    "V2": "line_to_neutral_voltage_phase_b",
    "V3": "line_to_neutral_voltage_phase_c",
    "I1": "line_current_overall_phase_a",
    "I2": "line_current_overall_phase_b",
    "I3": "line_current_overall_phase_c",
    "P1": "active_power_overall_phase_a",
    "P2": "active_power_overall_phase_b",
    "P3": "active_power_overall_phase_c",
    "Q1": "reactive_power_overall_phase_a",
    "Q2": "reactive_power_overall_phase_b",
    "Q3": "reactive_power_overall_phase_c",
    "PF1": "power_factor_overall_phase_a",
    "PF2": "power_factor_overall_phase_b",
    "PF3": "power_factor_overall_phase_c",
    "Iavg_A": "line_current_overall_neutral",
    "Psum_kW": "active_power_overall_total",
    "Qsum_kvar": "reactive_power_overall_total",
    "Ssum_kVA": "apparent_power_overall_total",
    "EP_IMP_kWh": "import_active_energy_overall_total",
    "Freq_Hz": "frequency",
    "AI1": "analog_input_channel_1",
    "AI2": "analog_input_channel_2",
    "PF": "power_factor_overall",
    "Unbl_U": "voltage_unbalance_factor",
    "Unbl_I": "current_unbalance_factor",
    "THD_Ia": "total_harmonic_distortion_current_phase_a",
    "THD_Ib": "total_harmonic_distortion_current_phase_b",
    "THD_Ic": "total_harmonic_distortion_current_phase_c",
    "Har3_Va": "third_harmonic_phase_a",
    "Har3_Vb": "third_harmonic_phase_b",
    "Har3_Vc": "third_harmonic_phase_c",
    "Har5_Va": "fifth_harmonic_phase_a",
    "Har5_Vb": "fifth_harmonic_phase_b",
    "Har5_Vc": "fifth_harmonic_phase_c",
}

_PLAIN_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_US_TIME_PATTERN = r"\A(\d\d)/(\d\d)/(\d{4}) (\d\d:\d\d)\z"
_OFFSET_TIME_PATTERN = r"\A\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d[+-]\d{4}\z"


@dataclass(frozen=True)
class LoggerDialect:
    """CSV settings for a logger type: its header names, its time zone, and the target zone for local timestamps."""

    headers: Mapping[str, str] = field(default_factory=lambda: MEASURE_HEADERS)
    time_headers: Sequence[str] = TIME_HEADERS
    logger_zone: str = LOGGER_ZONE
    local_zone: str = LOCAL_ZONE

    @property
    def measures(self) -> list[str]:
        return list(dict.fromkeys(self.headers.values()))


def parse_lines(
    files_df: DataFrame, dialect: LoggerDialect = LoggerDialect()
) -> DataFrame:
    """Parse files into one row per data line. A file that is rejected or has no data yields a row with null ``row_no``.

    ``outcome`` is the file-level status: ``not_csv``, ``no_serial``, ``unreadable``, ``no_time_header`` or ``ok``.
    ``reject_reason`` is the outcome of a rejected file, or else a line-level error: ``bad_time``, or
    ``clock_change_time`` for a naive timestamp in a DST gap or overlap of the logger's zone. The arrays ``values`` and
    ``supplied`` align with ``dialect.measures``: the parsed numbers, and whether each measure is in the file's header.
    """
    passthrough_cols = [
        name for name in files_df.columns if name not in ("body", "content")
    ]
    lines_df = _with_header(files_df, dialect).select(
        *passthrough_cols,
        "gateway_serial",
        "outcome",
        "_time_cell",
        "_cells",
        F.posexplode_outer(
            F.expr("if(outcome = 'ok', slice(_lines, 2, size(_lines)), null)")
        ).alias("_index", "_line"),
    )
    split_df = with_columns_computed_once(lines_df, _row=_split_cells(F.col("_line")))
    time_text = F.try_element_at("_row", "_time_cell")
    timestamped_df = with_columns_computed_once(
        split_df,
        _shown=_parse_naive_time_as_utc(time_text),
        _with_offset=F.when(time_text.rlike(_OFFSET_TIME_PATTERN), time_text).try_cast(
            "timestamp"
        ),
    ).withColumn(
        "ts",
        F.coalesce(F.to_utc_timestamp("_shown", dialect.logger_zone), "_with_offset"),
    )
    reason = (
        F.when(F.col("outcome") != "ok", F.col("outcome"))
        .when(F.col("_index").isNotNull() & F.col("ts").isNull(), "bad_time")
        .when(
            is_dst_transition(F.col("_shown"), dialect.logger_zone), "clock_change_time"
        )
    )
    validated_df = with_columns_computed_once(
        timestamped_df,
        reject_reason=reason,
        local_ts=instant_to_ntz(F.col("ts"), dialect.local_zone),
    )
    return validated_df.select(
        *passthrough_cols,
        "gateway_serial",
        "outcome",
        (F.col("_index") + 1).alias("row_no"),
        "reject_reason",
        F.when(F.col("reject_reason").isNotNull(), F.col("_line")).alias(
            "rejected_line"
        ),
        "ts",
        "local_ts",
        parse_doubles(
            F.transform("_cells", lambda position: F.try_element_at("_row", position))
        ).alias("values"),
        F.transform("_cells", lambda position: position.isNotNull()).alias("supplied"),
    )


def accepted_lines(lines_df: DataFrame) -> DataFrame:
    """Return the parsed data lines that passed validation."""
    return lines_df.filter("row_no is not null and reject_reason is null")


def scan_readings(
    files_df: DataFrame, dialect: LoggerDialect = LoggerDialect()
) -> DataFrame:
    """Return the readings from all files as one typed table in local time, without deduplicating."""
    return accepted_lines(parse_lines(files_df, dialect)).select(
        "file_path",
        "row_no",
        "gateway_serial",
        "local_ts",
        *unpack_array("values", dialect.measures),
    )


def audit_files(
    files_df: DataFrame, dialect: LoggerDialect = LoggerDialect()
) -> DataFrame:
    """Return each file's outcome and, if it is ``ok``, counts of its measure headers and accepted and rejected lines."""
    reason = F.col("reject_reason")
    counts = {
        "measure_headers": F.max(F.size(F.array_remove("supplied", False))),
        "data_lines": F.count("row_no"),
        "bad_times": F.count_if(reason == "bad_time"),
        "clock_change_times": F.count_if(reason == "clock_change_time"),
        "accepted_lines": F.count(F.when(reason.isNull(), F.col("row_no"))),
    }
    return (
        parse_lines(files_df, dialect)
        .groupBy("file_path", "outcome")
        .agg(
            *(
                F.when(F.col("outcome") == "ok", count.cast("int")).alias(name)
                for name, count in counts.items()
            )
        )
    )


def _with_header(files_df: DataFrame, dialect: LoggerDialect) -> DataFrame:
    """Add each file's non-empty lines, its outcome, and the 1-based positions of its time and measure columns."""
    text = F.replace(
        F.concat(F.ltrim("body", F.lit("\ufeff")), F.lit("\n")),
        F.lit("\r\n"),
        F.lit("\n"),
    )
    split_df = with_columns_computed_once(
        files_df, _lines=F.array_remove(F.split(text, "\n"), "")
    )
    header_df = with_columns_computed_once(
        split_df, _header=_split_cells(F.get("_lines", 0))
    )

    def find_position(candidates: Column) -> Column:
        positions = F.transform(
            candidates, lambda name: F.array_position("_header", name).cast("int")
        )
        return F.get(F.array_remove(positions, 0), 0)

    aliases = [
        [header for header, measure in dialect.headers.items() if measure == name]
        for name in dialect.measures
    ]
    resolved_df = with_columns_computed_once(
        header_df,
        gateway_serial=serial_from_file_name(F.col("file_path")),
        _time_cell=find_position(typed_literal(dialect.time_headers, "array<string>")),
        _cells=F.transform(
            typed_literal(aliases, "array<array<string>>"), find_position
        ),
    )
    outcome = (
        F.when(~F.col("file_path").endswith(".csv"), "not_csv")
        .when(F.col("gateway_serial").isNull(), "no_serial")
        .when(F.col("_header").isNull(), "unreadable")
        .when(F.col("_time_cell").isNull(), "no_time_header")
        .otherwise("ok")
    )
    return resolved_df.withColumn("outcome", outcome)


def _split_cells(line: Column) -> Column:
    """Split a CSV line into unquoted cells. Most lines have no quotes and only need a plain split on commas."""

    def unquote(cell: Column) -> Column:
        unescaped = F.replace(
            F.regexp_replace(cell, r'\A"|"\z', ""), F.lit('""'), F.lit('"')
        )
        return F.when(cell.startswith('"'), unescaped).otherwise(cell)

    cells = F.regexp_extract_all(
        F.concat(F.lit(","), line), F.lit(r',((?:"[^"]*+"?)*+[^,]*+)')
    )
    return F.when(line.contains('"'), F.transform(cells, unquote)).otherwise(
        F.split(line, ",")
    )


def _parse_naive_time_as_utc(text: Column) -> Column:
    """Parse a timestamp that has no offset as UTC. Return null for any other input."""
    reordered = F.regexp_replace(text, _US_TIME_PATTERN, "$3-$1-$2 $4:00")
    normalized = F.when(text.rlike(_PLAIN_TIME_PATTERN), text).when(
        text.rlike(_US_TIME_PATTERN), reordered
    )
    return F.timestamp_micros(ntz_to_micros(normalized.try_cast("timestamp_ntz")))
