"""Distributed listing and reading of logger file directories.

Spark's built-in file sources skip empty files and names that start with ``.`` or ``_``. This module includes every
file except those under ``INTERNAL_SUBFOLDER``, which is reserved for job metadata.
"""

import math
import uuid
from collections.abc import Callable, Iterator
from functools import partial
from urllib.parse import quote

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.payloads import try_decode_utf8
from meterflow.operators.columns import conform_to_schema
from meterflow.session import checkpoint_dataframe, configure_session, scratch_folder
from meterflow.sources.files import FileSystem
from meterflow.sources.inputs import Pace, repartition_large_files
from meterflow.sources.tables import BatchTable

INTERNAL_SUBFOLDER = ".meterflow"

_LISTING_SCHEMA = (
    "file_path string, modified_at timestamp, bytes bigint, is_folder boolean"
)
_FILE_POSITION_TYPE = "struct<modified_micros: bigint, file_path: string>"


def get_folder_uri(spark: SparkSession, folder: str) -> str:
    """Return the URI that tasks use to open ``folder`` with ``pyarrow.fs``."""
    return quote(FileSystem(spark, folder).qualified(folder), safe=":/@")


def sync_status_table(spark: SparkSession, folder: str) -> BatchTable:
    """Return the table that records the outcome for each file to be synced into ``folder``."""
    schema = "site_tier string, file_name string, modified_at timestamp, gateway_serial string, action string"
    return BatchTable(
        spark, f"{folder.rstrip('/')}/{INTERNAL_SUBFOLDER}/ledger", schema
    )


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """List files recursively, returning ``file_path`` (relative to ``folder``), ``modified_at`` and ``bytes``.

    Subdirectories are listed in parallel on the executors. Synced files report their source's modification time.
    """
    uri = get_folder_uri(configure_session(spark), folder)

    def expand_directories(entries_df: DataFrame, recursive: bool) -> DataFrame:
        def list_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            filesystem, root = fs.FileSystem.from_uri(uri)
            for batch in batches:
                yield batch.filter(pc.invert(batch["is_folder"]))
                for path in batch.filter(batch["is_folder"])["file_path"].to_pylist():
                    file_infos = filesystem.get_file_info(
                        fs.FileSelector(
                            f"{root}/{path}".rstrip("/"), recursive=recursive
                        )
                    )
                    columns = [
                        [entry.path[len(root) + 1 :] for entry in file_infos],
                        [entry.mtime for entry in file_infos],
                        [entry.size for entry in file_infos],
                        [entry.type == fs.FileType.Directory for entry in file_infos],
                    ]
                    yield pa.record_batch(columns, schema=batch.schema)

        return entries_df.mapInArrow(list_partition, _LISTING_SCHEMA)

    root_df = conform_to_schema(
        spark.sql("SELECT '' AS file_path, true AS is_folder"), _LISTING_SCHEMA
    )
    top_level_df = expand_directories(root_df, recursive=False).filter(
        F.col("file_path") != INTERNAL_SUBFOLDER
    )
    repartitioned_df = top_level_df.repartition(
        spark.sparkContext.defaultParallelism, "file_path"
    )
    files_df = expand_directories(repartitioned_df, recursive=True).filter(
        "NOT is_folder"
    )
    copied_df = sync_status_table(spark, folder).read().filter("action = 'copied'")
    source_mtimes_df = copied_df.groupBy(F.col("file_name").alias("file_path")).agg(
        F.min("modified_at").alias("original_at")
    )
    modified_at = F.coalesce("original_at", "modified_at").alias("modified_at")
    return files_df.join(source_mtimes_df, "file_path", "left").select(
        "file_path", modified_at, "bytes"
    )


def read_files(listed: DataFrame, folder: str) -> DataFrame:
    """Read the listed files, returning ``file_path``, ``modified_at`` and ``body``.

    ``body`` is null if the file is missing, unreadable or not valid UTF-8.
    """
    uri = get_folder_uri(listed.sparkSession, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root = fs.FileSystem.from_uri(uri)
        for file_row in (
            batch[i : i + 1] for batch in batches for i in range(len(batch))
        ):
            try:
                with filesystem.open_input_stream(
                    f"{root}/{file_row['file_path'][0]}", compression=None
                ) as stream:
                    content = stream.read()
            except (FileNotFoundError, PermissionError):
                content = None
            yield file_row.append_column("content", pa.array([content], pa.binary()))

    num_partitions = listed.sparkSession.sparkContext.defaultParallelism
    repartitioned_df = listed.select("file_path", "modified_at").repartition(
        num_partitions, "file_path"
    )
    files_df = repartitioned_df.mapInArrow(
        read_partition, "file_path string, modified_at timestamp, content binary"
    )
    return files_df.select(
        "file_path", "modified_at", try_decode_utf8(F.col("content")).alias("body")
    )


def read_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder``, with the same output schema as ``read_files``."""
    return read_files(list_folder(spark, folder), folder)


class IncrementalFileProcessor:
    """Processes each file once, in bounded batches ordered by ``(modified_at, file_path)``.

    Each batch's files are recorded in a write-ahead log at ``path``. An interrupted batch is replayed with the same
    files and label, so the target tables can skip writes that they have already committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        process_batch: Callable[[DataFrame, str], object],
        trigger_config: Pace = Pace(),
    ):
        self._steps = BatchTable(
            spark, path, "file_path string, modified_at timestamp, label string"
        )
        self._work = process_batch
        self._pace = trigger_config
        self._may_be_unfinished = self._steps.batch_count() > 0

    def from_folder(self, folder: str) -> None:
        """Process the new files in ``folder``."""
        read_batch = partial(read_files, folder=folder)
        self._repeat_unfinished(read_batch)
        self._work_off(
            checkpoint_dataframe(self._new(list_folder(self._steps.spark, folder))),
            read_batch,
        )

    def from_rows(self, files_df: DataFrame) -> None:
        """Process the new files in a DataFrame of ``(file_path, modified_at, body)``."""
        self._repeat_unfinished(
            lambda batch_df: files_df.join(batch_df, "file_path", "left_semi")
        )
        self._work_off(
            self._new(files_df).withColumn("bytes", F.octet_length("body")),
            lambda batch_df: batch_df.drop("bytes"),
        )

    def _new(self, files_df: DataFrame) -> DataFrame:
        return files_df.join(self._steps.read(), "file_path", "left_anti")

    def _repeat_unfinished(self, read_batch: Callable[[DataFrame], DataFrame]) -> None:
        if self._may_be_unfinished and (
            last_batch_row := self._steps.read_latest().first()
        ):
            self._work(read_batch(self._steps.read_latest()), last_batch_row["label"])

    def _work_off(
        self, new_files_df: DataFrame, read_batch: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._may_be_unfinished = True
        with scratch_folder(self._steps.spark, "file-steps") as scratch_dir:
            for batch_df in self._cut(new_files_df, f"{scratch_dir}/files"):
                label = uuid.uuid4().hex
                self._steps.append(batch_df.withColumn("label", F.lit(label)))
                self._work(read_batch(batch_df), label)
        self._may_be_unfinished = False

    def _cut(self, files_df: DataFrame, path: str) -> list[DataFrame]:
        """Range-partition files into batches with similar file counts that stay within the trigger limit on average.

        Multiple batches are written as partitions under ``path`` in one pass, so no batch scans the whole backlog.
        File bodies compress into few Parquet files and are expensive to parse, so each batch is repartitioned on read.
        """
        (file_count, total_bytes), config = (
            files_df.agg(F.count("*"), F.sum("bytes")).first(),
            self._pace,
        )
        estimated_batches = (
            file_count / config.max_files
            if config.max_files
            else (total_bytes or 0) / (config.max_bytes or math.inf)
        )
        if (num_batches := min(math.ceil(estimated_batches), file_count)) <= 1:
            return [files_df] if file_count else []
        sort_key = F.struct(F.unix_micros("modified_at"), "file_path").cast(
            _FILE_POSITION_TYPE
        )
        range_partitioned_df = files_df.select(
            sort_key.alias("place")
        ).repartitionByRange(num_batches, "place")
        min_keys = (
            range_partitioned_df.withColumn("range", F.spark_partition_id())
            .groupBy("range")
            .agg(F.min("place"))
            .collect()
        )
        lower_bounds = F.array(
            *(
                F.struct(*map(F.lit, min_key)).cast(_FILE_POSITION_TYPE)
                for _, min_key in min_keys
            )
        )
        batched_df = files_df.withColumn(
            "step", F.size(F.filter(lower_bounds, lambda bound: bound <= sort_key)) - 1
        )
        batched_df.hint("rebalance", "step").write.parquet(path, partitionBy="step")
        reader = files_df.sparkSession.read.schema(files_df.schema)
        batch_dirs = (
            f"{path}/step={batch_index}" for batch_index in range(len(min_keys))
        )
        return [
            repartition_large_files(reader.parquet(batch_dir), batch_dir)
            for batch_dir in batch_dirs
        ]
