"""Enrich the parsed stream and upsert its readings into the serving table."""

import logging
from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions.clock import (
    LOCAL_ZONE,
    MINUTE_SECONDS,
    floor_instant,
    instant_to_ntz,
)
from meterflow.jobs import backfill
from meterflow.operators.dedupe import keep_last
from meterflow.operators.enrichment import validate_messages, enrich
from meterflow.schemas import LAKE_KEY, NAME_COLUMNS, SERVING_KEY
from meterflow.session import cached, checkpoint_dataframe, run_concurrently
from meterflow.sources.inputs import (
    Dimension,
    Pace,
    Source,
    resolve_dimension,
    read_stream,
)
from meterflow.sources.reports import clear_accepted_payloads
from meterflow.sources.serving import ServingTable, with_origin
from meterflow.sources.tables import BatchTable, KeyedTable, utc_day_partitioning
from meterflow.streaming.batches import start_foreach_batch

log = logging.getLogger(__name__)


def reject_table(spark: SparkSession, audit_path: str) -> KeyedTable:
    """Return the table of rejected messages and rows not yet recovered by a replay, with reason and original payload."""
    schema = (
        "seq bigint, row_no int, reject_reason string, gateway_serial string, ts timestamp, arrived_at timestamp, "
        "payload string"
    )
    return KeyedTable(
        spark,
        f"{audit_path}/rejects",
        schema,
        ["seq", "row_no"],
        **utc_day_partitioning("arrived_at"),
    )


def batch_report_table(spark: SparkSession, audit_path: str) -> BatchTable:
    """Return the table of per-batch counts. ``processed`` counts a reading once per message; ``failed`` counts rejects."""
    return BatchTable(
        spark,
        f"{audit_path}/batches",
        "label string, messages bigint, processed bigint, failed bigint",
    )


def start_enrichment(
    spark: SparkSession,
    gateways: Dimension,
    source: Source,
    serving_path: str,
    audit_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    zone: str = LOCAL_ZONE,
) -> StreamingQuery:
    """Derive the metrics of each accepted reading and insert it into the serving table, unless its key already exists.

    There is no watermark or executor state: readings are deduplicated against the table itself, so they may arrive
    any number of days late. Rejects and batch reports are written under ``audit_path``.
    """
    serving = ServingTable(spark, serving_path)
    rejects = reject_table(spark, audit_path)
    reports = batch_report_table(spark, audit_path)

    def write_report(validated: DataFrame, label: str) -> None:
        counts = reports.read_batch(
            reports.append(_build_batch_report(validated, label), label)
        ).first()
        log.info(
            "batch %s: %d readings processed, %d failed",
            label,
            counts["processed"],
            counts["failed"],
        )

    def process_batch(messages: DataFrame, label: str) -> None:
        with cached(
            clear_accepted_payloads(
                validate_messages(messages, resolve_dimension(gateways))
            )
        ) as validated:
            # Write rejects first, so that a batch retried after a gateway has been added can't lose a reading.
            rejects.append(validated.filter("reject_reason is not null"), label)
            upsert = partial(
                _upsert_readings,
                serving,
                validated.filter("reject_reason is null"),
                label,
                zone,
            )
            run_concurrently(spark, upsert, partial(write_report, validated, label))

    return start_foreach_batch(
        read_stream(spark, source, "parsed_messages", trigger, spread=True),
        process_batch,
        checkpoint,
        trigger,
    )


def resume_enrichment(
    gateways: Dimension,
    source: Source,
    serving: ServingTable,
    lake: DataFrame,
    folder: str,
    now: datetime,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Restart enrichment after a pause, backfill the gap while it runs, and return the running query.

    ``folder`` holds the ``resume_state`` saved at the pause, the backfill's ``snapshots``, and the stream's audit
    tables and checkpoint.
    """
    checkpoint = f"{folder}/checkpoints/enrich"
    query = start_enrichment(
        serving.spark, gateways, source, serving.path, folder, checkpoint, trigger
    )
    backfill.resume(serving, lake, f"{folder}/resume_state", f"{folder}/snapshots", now)
    return query


def replay_rejects(
    gateways: DataFrame, serving: ServingTable, audit_path: str, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Reprocess ``zero_capacity`` rejects whose gateway now has a rating, and return their ``seq`` and ``row_no``.

    Key conflicts are resolved by the original delivery order. Rows are upserted into the serving table before they
    are deleted from the rejects, so an interrupted replay is safe to retry. The stream can keep running meanwhile.
    """
    rejects = reject_table(serving.spark, audit_path)
    candidates = (
        rejects.read()
        .filter("reject_reason = 'zero_capacity'")
        .join(gateways, "gateway_serial", "left_semi")
    )
    messages = keep_last(candidates, ["seq"], ["row_no"]).select(
        "seq", "arrived_at", "payload"
    )
    accepted = (
        validate_messages(messages, gateways)
        .filter("reject_reason is null")
        .drop("payload")
    )
    recovered = checkpoint_dataframe(
        accepted.join(candidates, rejects.key, "left_semi")
    )
    _upsert_readings(serving, recovered, None, zone)
    rejects.append(recovered.withColumn("change", F.lit("delete")))
    return recovered.select(*rejects.key)


def compute_serving_changes(existing: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the serving table inserts and updates for enriched readings, given the existing rows for their keys.

    For each key, keep the last delivery within the earliest arrival minute. Rows from other writers are never
    overwritten. A row written by the stream is replaced by a higher-priority delivery, which can only occur when a
    minute spans two batches, so the result doesn't depend on batch boundaries.
    """
    deliveries = readings.withColumn(
        "arrival_minute", floor_instant(F.col("arrived_at"), MINUTE_SECONDS)
    )
    deduplicated = keep_last(
        deliveries.withColumn("_rank", _delivery_priority()), SERVING_KEY, ["_rank"]
    )
    existing_ranks = existing.select(
        *SERVING_KEY,
        F.col("origin").alias("_held_by"),
        _delivery_priority().alias("_held_rank"),
    )
    change_type = F.when(F.col("_held_rank").isNull(), "insert").when(
        (F.col("_held_by") == "stream") & (F.col("_rank") > F.col("_held_rank")),
        "update",
    )
    changes = (
        deduplicated.join(existing_ranks, list(SERVING_KEY), "left")
        .withColumn("change", change_type)
        .filter("change is not null")
    )
    return with_origin(changes.drop(*NAME_COLUMNS), "stream")


def _upsert_readings(
    serving: ServingTable, accepted: DataFrame, label: str | None, zone: str
) -> None:
    keys = accepted.select(
        "gateway_serial", instant_to_ntz(F.col("ts"), zone).alias("local_ts")
    )
    serving.append(
        lambda: compute_serving_changes(serving.matching(keys), enrich(accepted, zone)),
        label,
    )


def _delivery_priority() -> Column:
    return F.struct(
        (-F.unix_seconds("arrival_minute")).alias("earliness"), "seq", "row_no"
    )


def _build_batch_report(validated: DataFrame, label: str) -> DataFrame:
    accepted_seq = F.when(F.col("reject_reason").isNull(), F.col("seq"))
    return validated.agg(
        F.lit(label).alias("label"),
        F.count_if("opens_message").alias("messages"),
        F.count_distinct(accepted_seq, *LAKE_KEY).alias("processed"),
        F.count("reject_reason").alias("failed"),
    )
