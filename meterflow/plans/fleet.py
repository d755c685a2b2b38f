"""Streaming queries that maintain live views of the fleet from its readings."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.schemas import LAKE_KEY, VOLTAGES
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table, get_table_path
from meterflow.streaming import fleet


def _make_stream_paths(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, str, str]:
    work_dir = new_workspace_path(spark, name)
    return (
        get_table_path(data_dir, "lake_readings"),
        f"{work_dir}/output",
        f"{work_dir}/checkpoint",
    )


def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate an at-least-once stream so that each reading is emitted exactly once."""
    source, output, checkpoint = _make_stream_paths(spark, data_dir, "stream_dedupe")
    fleet.start_deduplication(spark, source, output, checkpoint).awaitTermination()
    return (
        fleet.unique_reading_table(spark, output)
        .read()
        .select(*LAKE_KEY, "reading_id", *VOLTAGES)
    )


def stream_latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the latest reading per gateway for the status view."""
    source, output, checkpoint = _make_stream_paths(
        spark, data_dir, "stream_latest_state"
    )
    fleet.start_status_tracking(spark, source, output, checkpoint).awaitTermination()
    return fleet.status_table(spark, output).read()


def stream_outage_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the stream's zero-voltage readings into outages."""
    source, output, checkpoint = _make_stream_paths(
        spark, data_dir, "stream_outage_sessions"
    )
    fleet.start_outage_sessions(spark, source, output, checkpoint).awaitTermination()
    return fleet.outage_session_table(spark, output).read()


def stream_peak_loading(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each transformer's peak loading over a one-hour sliding window."""
    source, output, checkpoint = _make_stream_paths(
        spark, data_dir, "stream_peak_loading"
    )
    gateways = read_table(spark, data_dir, "gateways")
    fleet.start_peak_loading(
        spark, gateways, source, output, checkpoint
    ).awaitTermination()
    return fleet.read_peak_loading(spark, output)
