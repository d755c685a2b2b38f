"""Full-table rewrites of reading tables. Each job writes to a new location and leaves the source table unchanged."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.hashing import HASHED_COLUMNS, content_hash
from meterflow.operators.columns import quoted
from meterflow.operators.dedupe import (
    deduplicate_with_counts,
    has_non_null_key,
    keep_first,
    require_unique,
)
from meterflow.schemas import LAKE_KEY
from meterflow.sources.tables import BatchTable

log = logging.getLogger(__name__)


class MigrationResult(NamedTuple):
    rows: DataFrame
    removed: int


def add_hashes(readings: DataFrame, target_path: str) -> DataFrame:
    """Write the table with each row's content hash as ``hash_id``, and return it."""
    hashed = readings.withColumn("hash_id", content_hash())
    table = BatchTable(readings.sparkSession, target_path, hashed.schema)
    table.append(hashed, "hashed")
    return table.read()


def backfill_by_hash(readings: DataFrame, target_path: str) -> DataFrame:
    """Insert the first reading for each content hash missing from the target table, and return the inserted rows.

    Unlike a backfill keyed on gateway and timestamp, this keeps both a correction and the original reading.
    """
    hashed = readings.select(
        "reading_id", *HASHED_COLUMNS, content_hash().alias("hash_id")
    )
    deduplicated = deduplicate_with_counts(hashed, ["hash_id"], ["reading_id"])
    table = BatchTable(
        readings.sparkSession, target_path, deduplicated.schema, "reading_date"
    )
    days = table.days_of(readings) if table.batch_count() else []
    return table.read_batch(table.append_new(deduplicated, ["hash_id"], days=days))


def migrate_to_natural_key(
    source_df: DataFrame,
    target_path: str,
    view: str | None = None,
    row_id: str = "reading_id",
) -> MigrationResult:
    """Deduplicate by gateway and timestamp, keeping the first row, and drop the content hash. Null keys compare equal.

    The new table is committed only after its key passes a uniqueness check. If readers use a catalog ``view``,
    it is then repointed to the new location, which replaces the old table atomically.
    """
    spark = source_df.sparkSession
    deduplicated = keep_first(source_df.drop("hash_id"), LAKE_KEY, [row_id])
    table = BatchTable(spark, target_path, deduplicated.schema)
    table.append(
        deduplicated,
        "migrated",
        verify=lambda written_df: require_unique(written_df, LAKE_KEY),
    )
    migrated_df = table.read()
    migrated_count = migrated_df.count()
    removed_count = source_df.count() - migrated_count
    if view and migrated_count:
        view_query = f"SELECT {', '.join(map(quoted, migrated_df.columns))} FROM parquet.{quoted(table.path)}"
        spark.sql(
            f"CREATE OR REPLACE VIEW {'.'.join(map(quoted, view.split('.')))} AS {view_query}"
        )
    log.info("migrated to %s, removing %d duplicate rows", target_path, removed_count)
    return MigrationResult(migrated_df, removed_count)


def compact(lake: DataFrame, target_path: str) -> DataFrame:
    """Write the latest record of each reading with its number of ``copies``, partitioned by reading date.

    Rows with a null gateway or timestamp can't be identified as duplicates, so they are all kept.
    """
    keyed = lake.withColumn(
        "_unkeyed", F.when(~has_non_null_key(LAKE_KEY), F.col("reading_id"))
    )
    latest = deduplicate_with_counts(
        keyed, [*LAKE_KEY, "_unkeyed"], ["timestamp_extracted", "reading_id"], last=True
    )
    compacted = latest.select(*lake.drop("copies").columns, "copies")
    table = BatchTable(lake.sparkSession, target_path, compacted.schema, "reading_date")
    table.append(compacted, "compacted")
    return table.read()
