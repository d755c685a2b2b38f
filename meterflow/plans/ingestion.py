"""Queries on the raw device stream and the parsed stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.flat_records import flatten_json
from meterflow.functions.payloads import (
    json_number,
    json_string,
    payload_bytes,
    try_decode_utf8,
)
from meterflow.jobs.dead_letters import dead_letter_table, write_dead_letters
from meterflow.jobs.publishing import parsed_stream_table, publish_readings
from meterflow.operators import nested
from meterflow.operators.columns import conform_to_schema
from meterflow.operators.formats import Registry
from meterflow.operators.frames import decode_frames
from meterflow.operators.messages import detect_formats, profile_keys
from meterflow.schemas import (
    ANALOG_INPUTS,
    CORE_MEASURES,
    CURRENT_DISTORTIONS,
    NAME_COLUMNS,
    columns_ddl,
)
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table, get_table_path
from meterflow.sources.reports import split_and_write_rejects, clear_accepted_payloads
from meterflow.streaming.ingest import IngestOutput, start_ingest
from meterflow.streaming.routing import (
    raw_message_table,
    routes_from_control_documents,
    start_routing,
)

_INGESTED_SCHEMA = (
    "timestamp_extracted timestamp, date_extracted string, reading_date date, seq bigint, target_table string, "
    f"format_name string, ts timestamp, gateway_serial string, {columns_ddl(NAME_COLUMNS, 'string')}, "
    f"{columns_ddl(CORE_MEASURES + CURRENT_DISTORTIONS, 'double')}, firmware string, uptime_seconds int, signal_dbm int"
)

_EXPLODED_COLUMNS = {
    "gw": json_string,
    "fw": json_string,
    "flags": json_string,
    "phases_v": json_number,
    "phases_i": json_number,
    "totals_kw": json_number,
    "gateway_serial": json_string,
    "device_name": json_string,
    "metrics_name": json_string,
    "metrics_value": json_number,
}


def read_registry(spark: SparkSession, data_dir: str) -> Registry:
    """Read the message format registry from a data directory."""
    return Registry.from_table(read_table(spark, data_dir, "message_formats"))


def _read_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "device_messages", spread=True)


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return _read_messages(spark, data_dir).select(
        "seq", try_decode_utf8(payload_bytes(F.col("payload"))).alias("text")
    )


def topic_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward messages from devices with a routing rule to the raw stream, keyed by device."""
    work_dir = new_workspace_path(spark, "topic_route")
    routes = routes_from_control_documents(
        spark, get_table_path(data_dir, "config_documents")
    )
    source = get_table_path(data_dir, "device_messages")
    start_routing(
        spark, routes, source, f"{work_dir}/raw", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return (
        raw_message_table(spark, f"{work_dir}/raw")
        .read()
        .select("seq", "stream_key", "arrived_at", "payload")
    )


def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the raw stream into typed lake tables, the parsed stream and dead letters, and return the lake rows."""
    work_dir = new_workspace_path(spark, "stream_ingest")
    registry = read_registry(spark, data_dir)
    source = get_table_path(data_dir, "device_messages")
    start_ingest(
        spark, registry, source, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    lake_df = IngestOutput(spark, work_dir, registry).lake.read()
    return conform_to_schema(
        lake_df.withColumnRenamed("reading_id", "seq"), _INGESTED_SCHEMA
    )


def format_detect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the format of each raw message, or report why none matched."""
    detected_df = detect_formats(
        _read_messages(spark, data_dir), read_registry(spark, data_dir)
    )
    return detected_df.select(
        "seq", "outcome", "key_count", "format_name", "target_table"
    )


def dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write messages that cannot be ingested to the dead-letter table, with their reject reason."""
    table = dead_letter_table(spark, new_workspace_path(spark, "dead_letters"))
    write_dead_letters(
        _read_messages(spark, data_dir), read_registry(spark, data_dir), table
    )
    return table.read().drop("flat_record")


def payload_key_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the flattened keys observed in device payloads, to help define field mappings."""
    return profile_keys(_read_messages(spark, data_dir), read_registry(spark, data_dir))


def json_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten messages to one row per JSON leaf, skipping firmware details and replacing ``_`` in keys with ``-``."""
    return nested.explode_json_leaves(
        _read_documents(spark, data_dir), "text", skip_root=["fw"], replacement="-"
    )


def explode_lists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode messages into tabular form: object fields become columns and array elements become rows."""
    exploded_df = nested.explode_json(_read_documents(spark, data_dir), "text")
    return exploded_df.select(
        "seq",
        *(
            parse(F.col("cells")[name]).alias(name)
            for name, parse in _EXPLODED_COLUMNS.items()
        ),
    )


def nest_arrays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild each message as nested JSON, including arrays, from its flattened record."""
    return nested.nest_records(
        _read_documents(spark, data_dir), flatten_json(F.col("text")), ["seq"]
    )


def nest_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the lake's underscore-separated columns into nested structs."""
    columns = [
        "gateway_serial",
        *NAME_COLUMNS,
        *(name for name in CORE_MEASURES if name not in ANALOG_INPUTS),
    ]
    return nested.nest_columns(
        read_table(spark, data_dir, "lake_readings").select("reading_id", *columns),
        columns,
    )


def parsed_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the lake's readings to the parsed stream as frames keyed by gateway."""
    work_dir = new_workspace_path(spark, "parsed_publish")
    stream = parsed_stream_table(spark, f"{work_dir}/parsed")
    publish_readings(
        read_table(spark, data_dir, "lake_readings", spread=True),
        stream,
        f"{work_dir}/unkeyed",
    )
    frame = F.unbase64("payload").cast("string").alias("frame")
    return stream.read().select(
        F.col("seq").alias("reading_id"),
        "stream_key",
        frame,
        "timestamp_ms",
        "null_cells",
    )


def parsed_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the parsed stream's frames into typed readings, writing all other messages as rejects."""
    decoded_df = decode_frames(
        read_table(spark, data_dir, "parsed_messages", spread=True)
    )
    reject_reason = F.when(F.col("row_no").isNull(), "not_a_frame")
    flagged_df = clear_accepted_payloads(
        decoded_df.withColumn("reject_reason", reject_reason)
    )
    readings = split_and_write_rejects(
        flagged_df,
        new_workspace_path(spark, "parsed_decode"),
        "messages that aren't frames",
    )
    return readings.select(
        "seq", "row_no", "ts", "gateway_serial", "gateway_model", *CORE_MEASURES
    )
