"""Queries that enrich readings and write to the serving table. Writes go to a copy of the existing table."""

from datetime import datetime, timezone

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.expressions import typed_literal
from meterflow.jobs import backfill
from meterflow.jobs.publishing import bulk_append
from meterflow.operators.dedupe import keep_first
from meterflow.operators.enrichment import (
    VALIDATED_MEASURES,
    validate_messages,
    recompute_metrics,
    summarise_deliveries,
)
from meterflow.plans.ingestion import read_registry
from meterflow.schemas import (
    ACTIVE_POWERS,
    BACKFILL_MEASURES,
    CALENDAR_COLUMNS,
    CORE_MEASURES,
    CURRENTS,
    DERIVED_METRICS,
    LOGGER_MEASURES,
    NAME_COLUMNS,
    ENERGY_REGISTER,
    SERVING_KEY,
    VOLTAGES,
)
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import Pace, read_stream, read_table, get_table_path
from meterflow.sources.serving import ServingTable
from meterflow.streaming.batches import await_all_streams
from meterflow.streaming.enrich import reject_table, resume_enrichment, start_enrichment
from meterflow.streaming.live_path import LivePipeline
from meterflow.streaming.logger_load import start_logger_load
from meterflow.streaming.routing import routes_from_control_documents

RESUMED_AT = datetime(2025, 3, 11, 6, tzinfo=timezone.utc)


def transformer_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive load, energy, unbalance and percentage of rated capacity for every reading in the lake."""
    return recompute_metrics(
        read_table(spark, data_dir, "lake_readings"),
        read_table(spark, data_dir, "gateways"),
    )


def metric_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the rows rejected by enrichment so that outages and unknown gateways stay visible."""
    rejects = reject_table(spark, new_workspace_path(spark, "metric_rejects"))
    rejects.append(
        _read_validated_messages(spark, data_dir).filter("reject_reason is not null")
    )
    return rejects.read().select(
        "seq", "row_no", "reject_reason", "gateway_serial", "ts"
    )


def enrich_run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise enrichment successes and failures per minute of delivered messages."""
    return summarise_deliveries(_read_validated_messages(spark, data_dir))


def reading_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the readings in the serving table as a health check."""
    return read_table(spark, data_dir, "serving_readings").agg(
        F.count("*").alias("number_of_readings")
    )


def stream_enrich(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich the parsed stream and write it to the serving table, one row per gateway and timestamp."""
    work_dir, serving = _copy_serving(spark, data_dir, "stream_enrich")
    _run_enrichment(data_dir, work_dir, serving)
    return serving.read().select(
        *SERVING_KEY, _row_origin(), *CALENDAR_COLUMNS, *DERIVED_METRICS, *CORE_MEASURES
    )


def device_to_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline from device topics to the serving table, and return the inserted rows."""
    inserted_df = (
        _run_live_path(spark, data_dir, "device_to_serving")
        .serving.read()
        .filter("origin = 'stream'")
    )
    return inserted_df.select(
        *SERVING_KEY, "seq", "asset_name", *CALENDAR_COLUMNS, *DERIVED_METRICS
    )


def message_end_states(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the live pipeline and count device messages by end state."""
    counts = _run_live_path(spark, data_dir, "message_end_states").end_states()
    return spark.range(1).select(
        F.explode(typed_literal(counts, "map<string, bigint>")).alias(
            "end_state", "messages"
        )
    )


def pause_resume_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute and save the timestamp from which a backfill must start after a pause."""
    return backfill.pause(
        read_table(spark, data_dir, "serving_readings"),
        new_workspace_path(spark, "pause_resume_point"),
    )


def resume_backfill(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Save a resume point, then backfill the serving table from the lake between that point and ``now``."""
    work_dir, serving = _copy_serving(spark, data_dir, "resume_backfill")
    _run_backfill(data_dir, work_dir, serving, now)
    value_cols = [*NAME_COLUMNS, *BACKFILL_MEASURES, *CURRENTS, "frequency"]
    return serving.read().select(
        *SERVING_KEY, _row_origin(), "reading_id", "local_date", *value_cols
    )


def backfill_beside_stream(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Restart enrichment after a pause, and backfill from the lake concurrently with the streaming writes."""
    work_dir = new_workspace_path(spark, "backfill_beside_stream")
    deduped_df = keep_first(
        read_table(spark, data_dir, "serving_readings"), SERVING_KEY, ["row_id"]
    )
    serving = ServingTable(spark, f"{work_dir}/serving").adopt(deduped_df)
    backfill.pause(serving, f"{work_dir}/resume_state")
    gateways = read_table(spark, data_dir, "gateways")
    lake = read_table(spark, data_dir, "lake_readings", spread=True)
    resume_enrichment(
        gateways,
        get_table_path(data_dir, "parsed_messages"),
        serving,
        lake,
        work_dir,
        now,
    ).awaitTermination()
    local_date = F.expr("date(local_ts) as local_date")
    writer = F.expr("nullif(origin, 'stored') as writer")
    value_cols = [
        *VOLTAGES,
        *ACTIVE_POWERS,
        ENERGY_REGISTER,
        "frequency",
        "load_kw",
        "transformer_load_percentage",
    ]
    return serving.read().select(
        *SERVING_KEY, _row_origin(), local_date, writer, *value_cols
    )


def logger_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert logger readings into the serving table, inserting new rows and repairing existing all-zero rows."""
    work_dir, serving = _copy_serving(spark, data_dir, "logger_file_load")
    _load_logger_files(data_dir, work_dir, serving)
    return serving.read().select(
        *SERVING_KEY, _row_origin(), "company_id", *CORE_MEASURES, *LOGGER_MEASURES
    )


def serving_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bulk-append logger readings to the serving table, without conflict handling."""
    _, serving = _copy_serving(spark, data_dir, "serving_append")
    bulk_append(read_table(spark, data_dir, "logger_files", spread=True), serving)
    return serving.read().select(
        *SERVING_KEY, "origin", *CORE_MEASURES, *LOGGER_MEASURES
    )


def serving_all_writers(
    spark: SparkSession, data_dir: str, now: datetime = RESUMED_AT
) -> DataFrame:
    """Run backfill, enrichment and logger load sequentially against one serving table, then validate its key."""
    work_dir, serving = _copy_serving(spark, data_dir, "serving_all_writers")
    _run_backfill(data_dir, work_dir, serving, now)
    _run_enrichment(data_dir, work_dir, serving)
    _load_logger_files(data_dir, work_dir, serving)
    serving.verify_key()
    value_cols = [
        *VOLTAGES,
        *ACTIVE_POWERS,
        "frequency",
        "load_kw",
        "transformer_load_percentage",
    ]
    return serving.read().select(*SERVING_KEY, "origin", "repaired", *value_cols)


def _read_validated_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    messages = read_table(spark, data_dir, "parsed_messages", spread=True)
    return validate_messages(
        messages, read_table(spark, data_dir, "gateways"), VALIDATED_MEASURES
    )


def _copy_serving(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[str, ServingTable]:
    work_dir = new_workspace_path(spark, name)
    return work_dir, ServingTable(spark, f"{work_dir}/serving").adopt(
        read_table(spark, data_dir, "serving_readings")
    )


def _run_live_path(spark: SparkSession, data_dir: str, name: str) -> LivePipeline:
    work_dir, serving = _copy_serving(spark, data_dir, name)
    pipeline = LivePipeline(
        spark,
        read_registry(spark, data_dir),
        routes_from_control_documents(
            spark, get_table_path(data_dir, "config_documents")
        ),
        read_table(spark, data_dir, "gateways"),
        get_table_path(data_dir, "device_messages"),
        serving.path,
        work_dir,
    )
    await_all_streams(pipeline.start())
    return pipeline


def _row_origin() -> Column:
    outcome = (
        F.when(F.col("origin") != "stored", "inserted")
        .when(F.col("repaired"), "repaired")
        .otherwise("stored")
    )
    return outcome.alias("origin")


def _run_backfill(
    data_dir: str, work_dir: str, serving: ServingTable, now: datetime
) -> None:
    backfill.pause(serving, f"{work_dir}/resume_state")
    lake = read_table(serving.spark, data_dir, "lake_readings", spread=True)
    backfill.resume(
        serving, lake, f"{work_dir}/resume_state", f"{work_dir}/snapshots", now
    )


def _run_enrichment(data_dir: str, work_dir: str, serving: ServingTable) -> None:
    gateways = read_table(serving.spark, data_dir, "gateways")
    source_path = get_table_path(data_dir, "parsed_messages")
    checkpoint_dir = f"{work_dir}/checkpoints/enrich"
    start_enrichment(
        serving.spark, gateways, source_path, serving.path, work_dir, checkpoint_dir
    ).awaitTermination()


def _load_logger_files(data_dir: str, work_dir: str, serving: ServingTable) -> None:
    # Part files aren't ordered by modification time, so read them all in one micro-batch and let the loader split it.
    spark = serving.spark
    source_path = get_table_path(data_dir, "logger_files")
    files = read_stream(
        spark, source_path, "logger_files", Pace(max_bytes=None), spread=True
    )
    output_paths = (
        serving.path,
        f"{work_dir}/quarantine",
        f"{work_dir}/checkpoints/logger",
    )
    start_logger_load(
        spark, read_table(spark, data_dir, "gateways"), files, *output_paths
    ).awaitTermination()
