"""Convert readings to monitoring metric points: three phase voltages and their two-sided unbalance."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import power
from meterflow.operators.logger_csv import LoggerDialect, accepted_lines, parse_lines
from meterflow.schemas import VOLTAGES

# Metric names and units expected by the monitoring service.
VOLTAGE_METRICS = ("VoltagePhase_A", "VoltagePhase_B", "VoltagePhase_C")
VOLTAGE_UNIT = "None"
UNBALANCE_METRIC = "VoltageUnbalanceCalculated"
UNBALANCE_UNIT = "Percent"

POINT_SCHEMA = "metric_name string, gateway_serial string, ts timestamp, metric_value double, metric_unit string"


def build_metric_points(readings_df: DataFrame, *source_cols: str) -> DataFrame:
    """Build four points per reading that has a gateway and three finite voltages, keeping ``source_cols``."""

    def make_point(name: str, value: Column, unit: str) -> Column:
        return F.struct(
            F.lit(name).alias("metric_name"),
            value.alias("metric_value"),
            F.lit(unit).alias("metric_unit"),
        )

    voltages = power.voltages()
    points = [
        make_point(name, voltage, VOLTAGE_UNIT)
        for name, voltage in zip(VOLTAGE_METRICS, voltages)
    ]
    points.append(
        make_point(
            UNBALANCE_METRIC, power.two_sided_unbalance(voltages), UNBALANCE_UNIT
        )
    )
    return (
        readings_df.filter(
            F.col("gateway_serial").isNotNull() & power.has_all_voltages()
        )
        .select(*source_cols, "gateway_serial", "ts", F.inline(F.array(*points)))
        .select(
            *source_cols,
            "metric_name",
            "gateway_serial",
            "ts",
            "metric_value",
            "metric_unit",
        )
    )


def build_lake_points(lake_df: DataFrame) -> DataFrame:
    """Build metric points from lake readings, using the event time and falling back to the ingestion time."""
    return build_metric_points(
        lake_df.withColumn("ts", F.coalesce("ts", "timestamp_extracted")), "reading_id"
    )


def build_logger_points(
    files_df: DataFrame, dialect: LoggerDialect = LoggerDialect()
) -> DataFrame:
    """Build metric points from logger files. A voltage column that is missing from a file defaults to 0."""
    dialect = replace(
        dialect,
        headers={
            header: name for header, name in dialect.headers.items() if name in VOLTAGES
        },
    )
    voltages = {
        name: F.expr(f"if(supplied[{i}], values[{i}], 0d)")
        for i, name in enumerate(dialect.measures)
    }
    return build_metric_points(
        accepted_lines(parse_lines(files_df, dialect)).withColumns(voltages),
        "file_path",
        "row_no",
    )
