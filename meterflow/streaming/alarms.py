"""Streaming jobs that maintain the alarm tables.

Late data may raise, update or retract an alarm, so windows are never finalized. Window aggregates are stored in tables
partitioned by day rather than in the state store, and each micro-batch reads back only the time ranges it affects.
Changes to rules and sites take effect from the next micro-batch.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import power
from meterflow.functions.clock import floor_instant
from meterflow.functions.numbers import exceeds
from meterflow.jobs.alerting import AlarmWindowAggregates, event_table
from meterflow.operators.alarms import PERIOD_SECONDS
from meterflow.operators.dedupe import has_non_null_key, keep_last
from meterflow.operators.frames import frame_rows
from meterflow.operators.job_logs import count_errors_per_minute
from meterflow.operators.sites import NON_CRITICAL
from meterflow.schemas import LAKE_KEY, VOLTAGES
from meterflow.session import cached
from meterflow.sources.inputs import (
    Dimension,
    Pace,
    Source,
    resolve_dimension,
    read_stream,
)
from meterflow.sources.tables import BatchTable, KeyedTable, utc_day_partitioning
from meterflow.streaming.batches import start_foreach_batch

_GATEWAY_WINDOW_KEY = ["gateway_serial", "window_start"]


def alarm_event_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of windows that breach an alarm rule."""
    return event_table(spark, f"{output_path}/events")


def start_metric_alarms(
    spark: SparkSession,
    rules: Dimension,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    period_seconds: int = PERIOD_SECONDS,
) -> StreamingQuery:
    """Start a stream that adds samples to their window aggregates and re-evaluates the rules for those windows."""
    aggregates = AlarmWindowAggregates(spark, f"{output_path}/totals", period_seconds)
    events = alarm_event_table(spark, output_path)

    def write_batch(samples_df: DataFrame, label: str) -> None:
        evaluated_df, span = aggregates.judge(
            samples_df, resolve_dimension(rules), label
        )
        events.merge(evaluated_df, label, keep=F.col("fires"), span=span)

    return start_foreach_batch(
        read_stream(spark, source, "metric_samples", trigger),
        write_batch,
        checkpoint,
        trigger,
    )


def unbalance_alarm_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of windows in which a gateway's mean voltage unbalance exceeds the limit."""
    schema = "gateway_serial string, window_start timestamp, readings bigint, mean_unbalance double"
    return KeyedTable(
        spark,
        f"{output_path}/alarms",
        schema,
        _GATEWAY_WINDOW_KEY,
        **utc_day_partitioning("window_start"),
    )


def start_unbalance_alarms(
    spark: SparkSession,
    sites: Dimension,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    limit_pct: float = power.UNBALANCE_LIMIT_PCT,
) -> StreamingQuery:
    """Start a stream that monitors parsed messages for voltage unbalance, excluding non-critical and disabled sites.

    Readings are deduplicated to their latest delivery, so a correction can retract an alarm.
    """
    schema = "gateway_serial string, window_start timestamp, ts timestamp, seq bigint, row_no int, unbalance double"
    deliveries = BatchTable(
        spark,
        f"{output_path}/deliveries",
        schema,
        "day",
        **utc_day_partitioning("window_start"),
    )
    alarms = unbalance_alarm_table(spark, output_path)

    def write_batch(messages_df: DataFrame, label: str) -> None:
        muted_sites_df = resolve_dimension(sites).filter(
            (F.col("tier") == NON_CRITICAL) | ~F.col("enabled")
        )
        readings_df = frame_rows(messages_df, VOLTAGES).filter(
            has_non_null_key(LAKE_KEY) & power.has_all_voltages()
        )
        unbalance_df = readings_df.join(
            muted_sites_df, "gateway_serial", "left_anti"
        ).withColumns(
            {
                "window_start": floor_instant(F.col("ts"), PERIOD_SECONDS),
                "unbalance": power.two_sided_unbalance(power.voltages()),
            }
        )
        batch_df = deliveries.read_batch(deliveries.append(unbalance_df, label))
        span = deliveries.span_of(batch_df)
        affected_df = deliveries.read(*span).join(
            batch_df.select(*_GATEWAY_WINDOW_KEY).distinct(),
            _GATEWAY_WINDOW_KEY,
            "left_semi",
        )
        windows_df = (
            keep_last(affected_df, LAKE_KEY, ["seq", "row_no"])
            .groupBy(*_GATEWAY_WINDOW_KEY)
            .agg(
                F.count("*").alias("readings"),
                F.avg("unbalance").alias("mean_unbalance"),
            )
        )
        alarms.merge(
            windows_df,
            label,
            keep=exceeds(F.col("mean_unbalance"), limit_pct),
            span=span,
        )

    return start_foreach_batch(
        read_stream(spark, source, "parsed_messages", trigger, spread=True),
        write_batch,
        checkpoint,
        trigger,
    )


def log_alarm_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of alarm states for every job and minute that has log entries."""
    schema = "job_name string, window_start timestamp, entries bigint, errors bigint, alarm_state string"
    return KeyedTable(
        spark,
        output_path,
        schema,
        ["job_name", "window_start"],
        **utc_day_partitioning("window_start"),
    )


def start_log_alarms(
    spark: SparkSession,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Start a stream that counts log entries and errors per job and minute. Late entries are always counted."""
    alarms = log_alarm_table(spark, output_path)

    def write_batch(logs_df: DataFrame, label: str) -> None:
        with cached(count_errors_per_minute(logs_df)) as counts_df:
            alarms.accumulate(
                counts_df,
                label,
                entries=F.sum,
                errors=F.sum,
                alarm_state=partial(F.max_by, ord="errors"),
            )

    return start_foreach_batch(
        read_stream(spark, source, "job_logs", trigger),
        write_batch,
        checkpoint,
        trigger,
    )
