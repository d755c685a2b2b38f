"""End-to-end pipeline for non-streaming sites: file sync, serving table load, metric points and daily summaries."""

from pyspark.sql import DataFrame

from meterflow.jobs.alerting import AlarmWindowAggregates, DailySummaries
from meterflow.jobs.file_sync import sync_folders
from meterflow.jobs.publishing import metric_table, filter_non_streaming_files
from meterflow.operators.metric_points import build_logger_points
from meterflow.operators.sites import CRITICAL, NON_CRITICAL
from meterflow.session import run_concurrently
from meterflow.sources.folders import IncrementalFileProcessor
from meterflow.sources.inputs import Pace
from meterflow.sources.serving import ServingTable
from meterflow.streaming.logger_load import QuarantineTable, load_files


def run_file_pipeline(
    sites: DataFrame,
    gateways: DataFrame,
    rules: DataFrame,
    remote: str,
    landing: str,
    serving: ServingTable,
    output: str,
    trigger: Pace = Pace(),
) -> DataFrame:
    """Sync and load files for both tiers, evaluate alarms for non-critical sites, and return all daily summaries.

    ``output`` holds the quarantine table, metric points, summaries and the log of processed files. Each run
    processes only new files, and a late-arriving file updates the summaries for the dates it covers.
    """
    spark = serving.spark
    quarantine = QuarantineTable(spark, f"{output}/quarantine")
    metrics = metric_table(spark, f"{output}/metrics")
    windows = AlarmWindowAggregates(spark, f"{output}/totals")
    summaries = DailySummaries(spark, f"{output}/daily")

    def process_batch(files: DataFrame, label: str) -> None:
        def update_alerts() -> None:
            points = metrics.read_batch(
                metrics.append(
                    build_logger_points(filter_non_streaming_files(files, sites)), label
                )
            )
            summaries.update(*windows.judge(points, rules, label), label)

        run_concurrently(
            spark,
            lambda: load_files(files, gateways, serving, quarantine, label),
            update_alerts,
        )

    for tier in (CRITICAL, NON_CRITICAL):
        sync_folders(sites, tier, remote, landing)
    IncrementalFileProcessor(
        spark, f"{output}/files", process_batch, trigger
    ).from_folder(landing)
    return summaries.read()
