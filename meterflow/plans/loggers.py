"""Queries on the data loggers' CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.jobs.file_sync import sync_file_contents
from meterflow.operators.columns import union_by_name
from meterflow.operators.logger_csv import audit_files, parse_lines, scan_readings
from meterflow.operators.sites import CRITICAL, NON_CRITICAL, tag_files
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table
from meterflow.sources.reports import write_rejected_rows
from meterflow.streaming.logger_load import QuarantineTable

REMOTE, LANDED = "remote/", "landed/"


def logger_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read logger files with differing headers into one typed table in local time."""
    return scan_readings(read_table(spark, data_dir, "logger_files", spread=True))


def logger_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each logger file's validation outcome and how many lines a load would accept or reject."""
    return audit_files(read_table(spark, data_dir, "logger_files", spread=True))


def logger_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine rejected CSV files and lines so they can be corrected and resubmitted."""
    quarantine = QuarantineTable(spark, new_workspace_path(spark, "logger_quarantine"))
    quarantine.keep_refused(
        parse_lines(read_table(spark, data_dir, "logger_files", spread=True)),
        "all-files",
    )
    return quarantine.read().filter("reject_reason <> 'not_csv'")


def file_tier_tagging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tag each file with the gateway serial in its path and the site's tier, and report files without a serial."""
    tagged_df, rejected_df = tag_files(
        read_table(spark, data_dir, "logger_files"),
        read_table(spark, data_dir, "sites"),
    )
    write_rejected_rows(
        rejected_df,
        new_workspace_path(spark, "file_tier_tagging"),
        "files without a serial",
    )
    return tagged_df


def logger_file_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sync remote files for critical sites, then non-critical sites, skipping files that have already landed."""
    files = read_table(spark, data_dir, "logger_files")
    sites = read_table(spark, data_dir, "sites")

    def list_files(prefix: str) -> DataFrame:
        name = F.substr("file_path", F.lit(len(prefix) + 1))
        return files.filter(F.col("file_path").startswith(prefix)).select(
            name.alias("file_name"), "modified_at", "body"
        )

    landing_dir = f"{new_workspace_path(spark, 'logger_file_sync')}/landed"
    runs = [
        sync_file_contents(
            list_files(REMOTE), sites, tier, landing_dir, list_files(LANDED)
        )
        for tier in (CRITICAL, NON_CRITICAL)
    ]
    return union_by_name(run.files for run in runs).select(
        "site_tier",
        "file_name",
        "gateway_serial",
        F.concat(F.lit(LANDED), "file_name").alias("landed_path"),
        "action",
    )
