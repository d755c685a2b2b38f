"""Publish readings to the parsed stream and to monitoring, and bulk load them into the serving table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import calendar_parts, utc_date
from meterflow.functions.serials import serial_from_file_name
from meterflow.operators.frames import PUBLISHED_SCHEMA, encode_frames
from meterflow.operators.logger_csv import LoggerDialect, scan_readings
from meterflow.operators.metric_points import (
    POINT_SCHEMA,
    build_lake_points,
    build_logger_points,
)
from meterflow.operators.sites import NON_CRITICAL, is_active_in_tier
from meterflow.schemas import CORE_MEASURES, NAME_COLUMNS
from meterflow.sources.folders import IncrementalFileProcessor
from meterflow.sources.reports import write_rejected_rows
from meterflow.sources.serving import ServingTable, with_origin
from meterflow.sources.tables import BatchTable

BULK_CHUNK_ROWS = 10_000


def parsed_stream_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the parsed stream table, a folder with one subfolder per batch that consumers read as a file stream."""
    return BatchTable(spark, path, PUBLISHED_SCHEMA)


def metric_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of metric points, partitioned by measurement date, each with its source lake row or logger line."""
    schema = f"reading_id bigint, file_path string, row_no int, {POINT_SCHEMA}"
    return BatchTable(spark, path, schema, "day", utc_date(F.col("ts")))


def publish_readings(
    lake: DataFrame, stream: BatchTable, report_path: str, label: str | None = None
) -> int:
    """Publish lake readings as frames keyed by gateway. Report rows without a gateway as rejects and return their count."""
    keyed = lake.filter("gateway_serial is not null").withColumns(
        {
            "seq": F.col("reading_id"),
            "stream_key": F.col("gateway_serial"),
            "arrived_at": F.col("timestamp_extracted"),
        }
    )
    stream.append(
        encode_frames(keyed, ["ts", "gateway_serial", *NAME_COLUMNS, *CORE_MEASURES]),
        label,
    )
    rejected = lake.filter("gateway_serial is null").select(
        "reading_id", "ts", F.lit("no_key").alias("reject_reason")
    )
    return write_rejected_rows(rejected, report_path, "readings without a gateway")


def publish_lake_metrics(
    lake: DataFrame, metrics: BatchTable, label: str | None = None
) -> None:
    """Append metric points built from lake readings."""
    metrics.append(build_lake_points(lake), label)


def publish_logger_metrics(
    files: DataFrame,
    sites: DataFrame,
    metrics: BatchTable,
    dialect: LoggerDialect = LoggerDialect(),
) -> None:
    """Append metric points from the files of non-critical sites, which don't stream. Skip files already published."""

    def publish_batch(batch_df: DataFrame, label: str) -> None:
        metrics.append(build_logger_points(batch_df, dialect), label)

    IncrementalFileProcessor(
        metrics.spark, f"{metrics.path}/_files", publish_batch
    ).from_rows(filter_non_streaming_files(files, sites))


def filter_non_streaming_files(files: DataFrame, sites: DataFrame) -> DataFrame:
    """Return the logger files that belong to enabled non-critical sites."""
    site_serials = sites.filter(is_active_in_tier(NON_CRITICAL)).select(
        F.col("gateway_serial").alias("owner")
    )
    return files.join(
        site_serials,
        serial_from_file_name(F.col("file_path")) == F.col("owner"),
        "left_semi",
    )


def bulk_append(
    files: DataFrame, serving: ServingTable, dialect: LoggerDialect = LoggerDialect()
) -> None:
    """Append logger readings in chunks without checking for existing keys. Use for time ranges not yet in the table."""
    readings = scan_readings(files, dialect).withColumns(
        calendar_parts(F.col("local_ts"))
    )
    serving.append(with_origin(readings, "appended"), rows_per_file=BULK_CHUNK_ROWS)
