"""Queries that read, validate and rewrite the lake."""

from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession

from meterflow.jobs.backfill import between, save_snapshot
from meterflow.jobs.lake_maintenance import add_hashes, compact, migrate_to_natural_key
from meterflow.operators.dedupe import find_key_violations
from meterflow.schemas import CORE_MEASURES, LAKE_KEY
from meterflow.session import new_workspace_path
from meterflow.sources.csv_archive import read_csv
from meterflow.sources.inputs import read_table
from meterflow.sources.lake import query_lake

ONE_DAY_STATEMENT = "SELECT * FROM lake_readings WHERE reading_date = :day"


def lake_sql(
    spark: SparkSession, data_dir: str, day: date = date(2025, 3, 9)
) -> DataFrame:
    """Select one day's readings from the lake with a parameterised SQL query."""
    result_df, _ = query_lake(
        read_table(spark, data_dir, "lake_readings"), ONE_DAY_STATEMENT, {"day": day}
    )
    return result_df


def backfill_snapshot(
    spark: SparkSession,
    data_dir: str,
    first: datetime = datetime(2025, 3, 9, 11, tzinfo=timezone.utc),
    last: datetime = datetime(2025, 3, 11, 6, tzinfo=timezone.utc),
) -> DataFrame:
    """Export the readings in a time range to a CSV snapshot and read it back."""
    lake_df = read_table(spark, data_dir, "lake_readings", spread=True)
    snapshot_df = between(lake_df, int(first.timestamp()), int(last.timestamp()))
    return read_csv(
        spark,
        save_snapshot(
            snapshot_df, new_workspace_path(spark, "backfill_snapshot"), last
        ),
        snapshot_df.schema,
    )


def row_hash(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the lake with a content hash on every row, so that duplicate readings can be identified."""
    lake_df = read_table(spark, data_dir, "lake_readings", spread=True)
    return add_hashes(lake_df, new_workspace_path(spark, "row_hash")).select(
        "reading_id", "hash_id"
    )


def unique_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the duplicate keys that would violate a unique constraint on gateway and timestamp."""
    return find_key_violations(
        read_table(spark, data_dir, "lake_readings"),
        LAKE_KEY,
        "reading_id",
        CORE_MEASURES,
    )


def rekey_migration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Migrate the readings to the natural key of gateway and timestamp, keeping the first row per key."""
    lake_df = read_table(spark, data_dir, "lake_readings")
    return migrate_to_natural_key(
        lake_df, new_workspace_path(spark, "rekey_migration")
    ).rows


def lake_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the lake to the most recently ingested row per reading, partitioned by reading date."""
    return compact(
        read_table(spark, data_dir, "lake_readings"),
        new_workspace_path(spark, "lake_compaction"),
    )
