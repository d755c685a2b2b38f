"""Sync the logger files of one tier's sites to the landing folder.

The source folder is never modified. A file stays pending until the sync status table records it as copied, which
happens only after the copy completes.
"""

import logging
import posixpath
import uuid
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa
from pyarrow.fs import FileSystem as ArrowFileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.columns import conform_to_schema
from meterflow.operators.sites import is_active_in_tier, match_file_names
from meterflow.session import checkpoint_dataframe
from meterflow.sources.files import FileSystem
from meterflow.sources.folders import (
    INTERNAL_SUBFOLDER,
    get_folder_uri,
    list_folder,
    sync_status_table,
)

log = logging.getLogger(__name__)

_PARTIAL_COPIES = f"{INTERNAL_SUBFOLDER}/partial"
_OUTCOME_SCHEMA = (
    "file_name string, modified_at timestamp, gateway_serial string, action string"
)


class SyncResult(NamedTuple):
    """The result of a sync: one row per matched file, the site count, and the file count per action."""

    files: DataFrame
    site_count: int
    actions: dict[str, int]


def sync_folders(
    sites: DataFrame, tier: str | None, remote: str, landing: str
) -> SyncResult:
    """Copy pending files of a tier's enabled sites from ``remote`` to ``landing``, or all pending files if no tier is set."""
    spark = sites.sparkSession
    pending_files = checkpoint_dataframe(list_folder(spark, remote)).select(
        F.col("file_path").alias("file_name"),
        "modified_at",
        F.lit(None).cast("binary").alias("content"),
        F.lit(get_folder_uri(spark, remote)).alias("source"),
    )
    return _sync_files(pending_files, sites, tier, landing)


def sync_file_contents(
    pending_files: DataFrame,
    sites: DataFrame,
    tier: str | None,
    landing: str,
    landed_files: DataFrame | None = None,
) -> SyncResult:
    """Like ``sync_folders``, for rows ``(file_name, modified_at, body)``. ``landed_files`` lists extra files to skip."""
    schema = "file_name string, modified_at timestamp, content binary, source string"
    contents = conform_to_schema(
        pending_files.withColumnRenamed("body", "content"), schema
    )
    return _sync_files(contents, sites, tier, landing, landed_files)


def _sync_files(
    pending_files: DataFrame,
    sites: DataFrame,
    tier: str | None,
    landing: str,
    landed_files: DataFrame | None = None,
) -> SyncResult:
    spark = sites.sparkSession
    FileSystem(spark, landing).make_folder(f"{landing}/{_PARTIAL_COPIES}")
    status_table = sync_status_table(spark, landing)
    existing_files = list_folder(spark, landing).select(
        F.col("file_path").alias("file_name")
    )
    if landed_files is not None:
        existing_files = existing_files.union(
            landed_files.select("file_name")
        ).distinct()

    file_names = pending_files.select("file_name").join(
        status_table.read().filter("action = 'copied'"), "file_name", "left_anti"
    )
    if tier is None:
        matched = file_names.withColumn("gateway_serial", F.lit(None).cast("string"))
    else:
        sites = sites.filter(is_active_in_tier(tier))
        matched = match_file_names(file_names, sites)
    plan = checkpoint_dataframe(
        matched.join(
            existing_files.withColumn("action", F.lit("skipped")), "file_name", "left"
        )
    )
    copy_results = _copy(
        pending_files.join(plan.filter("action is null"), "file_name"),
        get_folder_uri(spark, landing),
    )
    outcomes = (
        plan.filter("action is not null")
        .unionByName(copy_results, True)
        .withColumn("site_tier", F.lit(tier))
    )

    saved_outcomes = status_table.read_batch(status_table.append(outcomes))
    result = SyncResult(
        saved_outcomes,
        sites.count(),
        dict(saved_outcomes.groupBy("action").count().collect()),
    )
    log.info(
        "synced tier %s: %d sites, files %s", tier, result.site_count, result.actions
    )
    return result


def _copy(files: DataFrame, landing: str) -> DataFrame:
    """Copy files on the executors. A file that can't be read or written is marked ``failed`` and stays pending."""

    def copy_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        target_fs, target_root = ArrowFileSystem.from_uri(landing)

        def read_bytes(fs: ArrowFileSystem, path: str) -> bytes:
            with fs.open_input_stream(path, compression=None) as stream:
                return stream.read()

        def copy_file(
            file_name: str, content: bytes | None, source_uri: str | None
        ) -> str:
            if (content is None and source_uri is None) or ".." in file_name.split("/"):
                return "failed"
            target_path = f"{target_root}/{file_name}"
            # Write to a temporary path and rename, so the loader never sees a partial file.
            temp_path = f"{target_root}/{_PARTIAL_COPIES}/{uuid.uuid4().hex}"
            try:
                if source_uri:
                    source_fs, source_root = ArrowFileSystem.from_uri(source_uri)
                    content = read_bytes(source_fs, f"{source_root}/{file_name}")
                if target_fs.get_file_info(target_path).is_file:
                    # Either an earlier attempt of this task copied it, or another writer created it after the listing.
                    return (
                        "copied"
                        if read_bytes(target_fs, target_path) == content
                        else "skipped"
                    )
                target_fs.create_dir(posixpath.dirname(target_path))
                with target_fs.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content)
                target_fs.move(temp_path, target_path)
            except OSError:
                return "failed"
            return "copied"

        for batch in batches:
            actions = [
                copy_file(file["file_name"], file["content"], file["source"])
                for file in batch.to_pylist()
            ]
            file_metadata = batch.select(["file_name", "modified_at", "gateway_serial"])
            yield file_metadata.append_column("action", pa.array(actions, pa.string()))

    return files.mapInArrow(copy_partition, _OUTCOME_SCHEMA)
