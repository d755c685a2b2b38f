"""Queries that publish metrics, raise alarms and monitor job health."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.alerting import write_alarms, write_alerts
from meterflow.jobs.publishing import (
    metric_table,
    publish_lake_metrics,
    publish_logger_metrics,
)
from meterflow.operators.alarms import audit_rules, evaluate_alarms, find_state_changes
from meterflow.operators.job_logs import summarise_run_health
from meterflow.plans.sites import build_updated_registry
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table, get_table_path
from meterflow.streaming import alarms
from meterflow.streaming.batches import await_all_streams
from meterflow.streaming.routing import routes_from_control_documents
from meterflow.streaming.site_switch import SiteStreamRouter


def _read_samples_and_rules(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "metric_samples"), read_table(
        spark, data_dir, "alarm_rules"
    )


def metric_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish each lake reading's phase voltages and voltage unbalance as metric data points."""
    metrics = metric_table(spark, new_workspace_path(spark, "metric_publish"))
    publish_lake_metrics(read_table(spark, data_dir, "lake_readings"), metrics)
    return metrics.read().drop("file_path", "row_no")


def logger_metric_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish metric data points from the logger files of non-streaming sites."""
    metrics = metric_table(spark, new_workspace_path(spark, "logger_metric_publish"))
    files = read_table(spark, data_dir, "logger_files", spread=True)
    sites = read_table(spark, data_dir, "sites")
    publish_logger_metrics(files, sites, metrics)
    return metrics.read().drop("reading_id")


def threshold_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every alarm rule on the five-minute means of its metric."""
    return write_alarms(
        *_read_samples_and_rules(spark, data_dir),
        new_workspace_path(spark, "threshold_alarms"),
    )


def tiered_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Generate immediate alerts for critical sites and daily summaries for non-critical sites."""
    sites = read_table(spark, data_dir, "sites")
    return write_alerts(
        *_read_samples_and_rules(spark, data_dir),
        sites,
        new_workspace_path(spark, "tiered_alerts"),
    )


def alarm_state_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alarm state transitions that trigger notifications."""
    return find_state_changes(
        evaluate_alarms(*_read_samples_and_rules(spark, data_dir))
    )


def alarm_rule_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag rules that never or always fire, e.g. because of a misspelt metric name or a default threshold."""
    return audit_rules(*_read_samples_and_rules(spark, data_dir))


def stream_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor the metric stream and write an alarm event for every window that breaches a rule."""
    work_dir = new_workspace_path(spark, "stream_alarms")
    rules = read_table(spark, data_dir, "alarm_rules")
    source_path = get_table_path(data_dir, "metric_samples")
    alarms.start_metric_alarms(
        spark, rules, source_path, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return alarms.alarm_event_table(spark, work_dir).read()


def stream_reading_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raise voltage unbalance alarms for critical sites directly from the parsed message stream."""
    work_dir = new_workspace_path(spark, "stream_reading_alarms")
    sites = read_table(spark, data_dir, "sites")
    source_path = get_table_path(data_dir, "parsed_messages")
    alarms.start_unbalance_alarms(
        spark, sites, source_path, work_dir, f"{work_dir}/checkpoint"
    ).awaitTermination()
    return alarms.unbalance_alarm_table(spark, work_dir).read()


def live_site_switch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route messages and deliver alerts by each site's point-in-time tier, and count both per gateway."""
    work_dir = new_workspace_path(spark, "live_site_switch")
    registry = build_updated_registry(spark, data_dir, f"{work_dir}/registry")
    routes = routes_from_control_documents(
        spark, get_table_path(data_dir, "config_documents")
    )
    router = SiteStreamRouter(
        registry, routes, partial(read_table, spark, data_dir, "alarm_rules"), work_dir
    )
    await_all_streams(
        router.start(
            get_table_path(data_dir, "device_messages"),
            get_table_path(data_dir, "metric_samples"),
        )
    )
    return router.tallies()


def log_error_alarm(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monitor job logs and raise an alarm for every one-minute window that contains an error."""
    work_dir = new_workspace_path(spark, "log_error_alarm")
    source_path = get_table_path(data_dir, "job_logs")
    alarms.start_log_alarms(
        spark, source_path, f"{work_dir}/alarms", f"{work_dir}/checkpoint"
    ).awaitTermination()
    return alarms.log_alarm_table(spark, f"{work_dir}/alarms").read()


def job_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise job runs per hour: failures, unfinished runs and durations."""
    return summarise_run_health(read_table(spark, data_dir, "job_logs"))
