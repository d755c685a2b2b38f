"""Evaluate alarm rules and persist the resulting alerts, either as a full snapshot or incrementally."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import LOCAL_ZONE, instant_to_ntz
from meterflow.operators.alarms import (
    EVENT_KEY,
    PERIOD_SECONDS,
    WINDOW_KEY,
    build_alerts_by_tier,
    apply_rules,
    evaluate_alarms,
    summary_aggregates,
    aggregate_windows,
)
from meterflow.session import cached
from meterflow.sources.tables import (
    BatchTable,
    KeyedTable,
    ScanBounds,
    utc_day_partitioning,
)

ALARM_SCHEMA = (
    "alarm_name string, gateway_serial string, window_start timestamp, metric_name string, samples bigint, "
    "mean_value double, alarm_state string"
)
ALERT_SCHEMA = (
    "alarm_name string, gateway_serial string, first_window timestamp, delivery string, local_date date, "
    "last_window timestamp, firing_windows bigint, peak_value double"
)


def write_alarms(
    samples: DataFrame, rules: DataFrame, path: str, period: int = PERIOD_SECONDS
) -> DataFrame:
    """Write and return the state of every rule in every window that has samples."""
    table = BatchTable(samples.sparkSession, path, ALARM_SCHEMA)
    return table.read_batch(table.append(evaluate_alarms(samples, rules, period)))


def write_alerts(
    samples: DataFrame, rules: DataFrame, sites: DataFrame, path: str
) -> DataFrame:
    """Write and return immediate alerts and daily summaries, partitioned by delivery type."""
    table = BatchTable(samples.sparkSession, path, ALERT_SCHEMA, "delivery")
    return table.read_batch(
        table.append(build_alerts_by_tier(evaluate_alarms(samples, rules), sites))
    )


def event_table(spark: SparkSession, path: str) -> KeyedTable:
    """Return the alarm event table, which stores the windows that breach a rule."""
    schema = (
        "alarm_name string, gateway_serial string, window_start timestamp, samples bigint, mean_value double, "
        "threshold double"
    )
    return KeyedTable(
        spark, path, schema, EVENT_KEY, **utc_day_partitioning("window_start")
    )


class AlarmWindowAggregates(KeyedTable):
    """Running totals per metric, gateway and window. Windows never close, so late samples are always counted."""

    def __init__(self, spark: SparkSession, path: str, period: int = PERIOD_SECONDS):
        schema = "metric_name string, gateway_serial string, window_start timestamp, samples bigint, total double"
        super().__init__(
            spark, path, schema, WINDOW_KEY, **utc_day_partitioning("window_start")
        )
        self._period = period

    def judge(
        self, samples: DataFrame, rules: DataFrame, label: str
    ) -> tuple[DataFrame, ScanBounds]:
        """Accumulate a batch of samples and return the updated windows with rules applied, plus their scan bounds."""
        with cached(aggregate_windows(samples, self._period)) as partial_aggregates:
            span = self.span_of(partial_aggregates)
            updated_windows = self.read_batch(
                self.accumulate(
                    partial_aggregates, label, span, samples=F.sum, total=F.sum
                )
            )
        return apply_rules(updated_windows, rules), span


class DailySummaries(KeyedTable):
    """Daily alarm summaries, with one row per rule, gateway and local date that has firing windows."""

    def __init__(self, spark: SparkSession, folder: str, zone: str = LOCAL_ZONE):
        schema = (
            "alarm_name string, gateway_serial string, local_date date, firing_windows bigint, samples bigint, "
            "first_window timestamp, last_window timestamp, peak_value double"
        )
        key = ["alarm_name", "gateway_serial", "local_date"]
        super().__init__(spark, f"{folder}/summaries", schema, key, F.col("local_date"))
        self._events = event_table(spark, f"{folder}/events")
        self._zone = zone

    def update(
        self, evaluated_windows: DataFrame, span: ScanBounds, label: str
    ) -> None:
        """Merge the result of ``AlarmWindowAggregates.judge`` into the event table and recompute affected summaries."""
        batch_number = self._events.merge(
            evaluated_windows, label, keep=F.col("fires"), span=span
        )
        # A local day can overlap the UTC day before or after that of any of its windows, so scan those partitions too.
        changed_days = map(date.fromisoformat, self._events.days_in(batch_number))
        days = sorted(
            {
                str(day + timedelta(offset))
                for day in changed_days
                for offset in (-1, 0, 1)
            }
        )
        local_date = instant_to_ntz(F.col("window_start"), self._zone).cast("date")
        changed_keys = (
            self._events.read_batch(batch_number)
            .withColumn("local_date", local_date)
            .select(*self.key)
            .distinct()
        )
        events = changed_keys.join(
            self._events.read(days).withColumn("local_date", local_date),
            self.key,
            "left",
        )
        with cached(
            events.groupBy(*self.key).agg(
                *summary_aggregates(), F.sum("samples").alias("samples")
            )
        ) as summaries:
            self.merge(
                summaries,
                label,
                keep=F.col("firing_windows") > 0,
                span=ScanBounds(days),
            )
