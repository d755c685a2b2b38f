"""Parquet tables with atomic, idempotent batch writes.

A plain append is unsafe to retry because its outcome is unknown after a crash. Here each batch is written to a hidden
staging directory, renamed into the table and given a commit marker, and a committed label is never written again.
Nothing is overwritten or deleted, and the result is ordinary partitioned Parquet::

    <table>/<partition column>=<day>/batch=<n>/part-*.parquet
    <table>/_claims/<n>/              a staged batch claims the next free batch ID by being renamed to this path
    <table>/_labels/<label>/<n>/
    <table>/_receipts/<n>/            commit marker, created once all of the batch's directories are in place

Multiple jobs may write to one table using optimistic concurrency control. A concurrent commit conflicts with a batch
only if that batch was derived from the table's contents and the two share a key.
"""

import re
import uuid
from collections import defaultdict
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from itertools import pairwise
from operator import or_
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.clock import (
    HOUR_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_micros,
    utc_date,
)
from meterflow.operators.columns import to_struct_type, conform_to_schema, quoted
from meterflow.operators.dedupe import keep_last, require_unique
from meterflow.operators.ranges import repartition_by_slot
from meterflow.sources.files import FileSystem

# A keyed table compacts a day partition once reading it requires more than this many directories.
MAX_DAY_FOLDERS = 64
FILE_BYTES = 128 << 20

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_UNNUMBERED = "new"

# Maximum number of time ranges in a batch's scan bounds. Beyond this, the closest ranges are merged.
_TIME_RANGES = 16

# Partition values to read, as strings. None selects all partitions.
PartitionDays = Sequence[str | None] | None


class ScanBounds(NamedTuple):
    """The day partitions and inclusive microsecond ranges that may contain a set of keys. None means unbounded."""

    days: PartitionDays = None
    times: Sequence[tuple[int, int]] | None = None


class BatchTable:
    """An append-only table, usually partitioned by day.

    :param partition_by: the name of the partition column.
    :param day: the expression that computes the partition column, if it is not in the schema.
    :param time: a non-null expression for the row's time in microseconds. It is stored for Parquet data skipping.
    """

    key: Sequence[str] = ()
    _PARTS = ("",)

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        partition_by: str | None = None,
        day: Column | None = None,
        time: Column | None = None,
    ):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = to_struct_type(schema)
        self.partition_by = partition_by
        self._day = F.col(partition_by) if partition_by and day is None else day
        self._time = time
        self._files = FileSystem(spark, path)
        self._known_batches = 0

    def batch_count(self) -> int:
        """Return the number of committed batches. IDs are contiguous from 0, so exponential search finds the last."""
        count, step = self._known_batches, 1
        while step:
            if self._files.exists(f"{self.path}/_receipts/{count + step - 1}"):
                count, step = count + step, 2 * step
            else:
                step //= 2
        self._known_batches = count
        return count

    def batch_of(self, label: str) -> int | None:
        """Return the ID of the committed batch with this label, or None if there is none."""
        if not re.fullmatch(r"\w[\w.-]*", label, re.ASCII):
            raise ValueError(
                f"a batch label is a word of letters, digits, '_', '.' and '-': {label!r}"
            )
        batch_ids = map(int, self._files.find(f"{self.path}/_labels/{label}", "*"))
        return next(
            (batch_id for batch_id in batch_ids if batch_id < self.batch_count()), None
        )

    def days(self) -> list[str]:
        """Return the table's sorted partition values, excluding the null partition."""
        listings = (
            self._files.find(f"{self.path}/{part}", f"{self.partition_by}=*")
            for part in self._PARTS
        )
        return sorted(
            {folder.partition("=")[2] for folders in listings for folder in folders}
            - {_NULL_PARTITION}
        )

    def days_in(self, batch_id: int) -> list[str]:
        """Return the partition values that a batch wrote to."""
        return sorted(
            set(
                map(
                    _parse_partition_day,
                    self._written_partitions(f"{self.path}/_claims/{batch_id}"),
                )
            )
        )

    def days_of(self, df: DataFrame) -> PartitionDays:
        """Return the distinct partition values of ``df``, at most one per calendar day."""
        if not self.partition_by:
            return None
        return [
            day for (day,) in df.select(self._day.cast("string")).distinct().collect()
        ]

    def span_of(self, df: DataFrame) -> ScanBounds:
        """Return scan bounds covering the times in ``df``. A late row adds only its timestamp, not its whole day."""
        if self._time is None:
            return ScanBounds(self.days_of(df))
        by_hour = df.groupBy(
            self._day.cast("string"), floor_micros(self._time, HOUR_SECONDS)
        )
        bounds = by_hour.agg(F.min(self._time), F.max(self._time)).collect()
        return ScanBounds(
            sorted({day for day, *_ in bounds}),
            _merge_closest_ranges(sorted(row[2:] for row in bounds)),
        )

    def read(
        self,
        days: PartitionDays = None,
        time_ranges: Sequence[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Read all committed rows, or those within a ``ScanBounds``. Other partitions are pruned before listing."""
        partitions = self._partitions("", days)
        folders = [""] if days is None and partitions else partitions
        return self._visible(
            self._load(self.path, folders).filter(
                self._selects(self.batch_count(), time_ranges)
            )
        )

    def read_batch(self, batch_id: int) -> DataFrame:
        """Read the rows of a single batch."""
        return self._load_batches([batch_id]).drop("batch", "key_time")

    def read_latest(self) -> DataFrame:
        """Read the latest batch. If every batch is a full snapshot, this is the current state."""
        return self.read_batch(self.batch_count() - 1)

    def append(
        self,
        data: DataFrame | Callable[[], DataFrame],
        label: str | None = None,
        *,
        key: Sequence[str] = (),
        rows_per_file: int = 0,
        verify: Callable[[DataFrame], None] | None = None,
        note: str | None = None,
    ) -> int:
        """Atomically append one batch, unless its label is already committed, and return the batch ID.

        Pass a callable if the rows depend on the table's contents. It is not called for a replayed label, and is
        called again if a concurrent batch commits any of the same keys or, without a key, any of the same partitions.
        ``verify`` receives the staged rows and may raise to abort the commit. ``note`` is stored in the claim as a
        hidden directory, for whichever writer publishes the batch.
        """
        label = label or uuid.uuid4().hex
        staging_dir = None
        seen_count = 0
        while True:
            count = self._publish()
            if (committed_id := self.batch_of(label)) is not None:
                return committed_id
            if not staging_dir or (
                callable(data)
                and self._collides(
                    staging_dir, range(seen_count, count), key or self.key
                )
            ):
                staging_dir = self._stage(
                    data() if callable(data) else data, label, rows_per_file
                )
                if note:
                    self._files.make_folder(f"{staging_dir}/_{note}")
                if verify:
                    verify(self._load_staged(staging_dir))
            seen_count = count
            self._files.move(staging_dir, f"{self.path}/_claims/{count}")

    def append_new(
        self,
        df: DataFrame,
        key: Sequence[str],
        label: str | None = None,
        days: PartitionDays = None,
    ) -> int:
        """Append rows with new keys, scanning only their partitions. The key must determine the partition."""
        return self.append(
            lambda: self._missing(df, key, None if days is None else ScanBounds(days)),
            label,
            key=key,
        )

    def _missing(
        self, df: DataFrame, key: Sequence[str], span: ScanBounds | None
    ) -> DataFrame:
        if not self.batch_count():
            return df
        return df.join(
            self.read(*(span or self.span_of(df))).select(*key), list(key), "left_anti"
        )

    def _stored_schema(self) -> StructType:
        schema = StructType(list(self.schema))
        return schema if self._time is None else schema.add("key_time", "long")

    def _visible(self, df: DataFrame) -> DataFrame:
        return df.drop(*(set(df.columns) - set(self.schema.names)))

    def _selects(
        self, batch_count: int, time_ranges: Sequence[tuple[int, int]] | None
    ) -> Column:
        in_ranges = reduce(
            or_,
            (F.col("key_time").between(*r) for r in time_ranges or ()),
            F.lit(time_ranges is None),
        )
        return (F.col("batch") < batch_count) & in_ranges

    def _lay_out(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        """Return the DataFrame in its storage layout, along with its partition columns."""
        schema = self._stored_schema()
        df = df if self._time is None else df.withColumn("key_time", self._time)
        if not self.partition_by:
            return conform_to_schema(df, schema), []
        rebalanced_df = self._gather(df.withColumn("_day", self._day))
        return conform_to_schema(rebalanced_df, schema).withColumn(
            self.partition_by, self._day
        ), [self.partition_by]

    def _gather(self, df: DataFrame) -> DataFrame:
        """Rebalance by day so that a small partition becomes one file and a large one is split across tasks."""
        return df.hint("rebalance", "_day")

    def _stage(self, df: DataFrame, label: str, rows_per_file: int = 0) -> str:
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        output_df, partition_cols = self._lay_out(df)
        writer = output_df.withColumn("batch", F.lit(_UNNUMBERED)).write.option(
            "maxRecordsPerFile", rows_per_file
        )
        writer.parquet(
            staging_dir, partitionBy=[*partition_cols, "batch"], compression="snappy"
        )
        self._files.make_folder(f"{staging_dir}/_@{label}")
        return staging_dir

    def _rivals(self, root: str, batch_ids: range) -> list[int]:
        """Return the ``batch_ids`` that share a partition with the staged or claimed batch at ``root``."""
        days = set(map(_parse_partition_day, self._written_partitions(root)))
        return [
            batch_id
            for batch_id in batch_ids
            if days.intersection(self.days_in(batch_id))
        ]

    def _collides(self, staging_dir: str, batch_ids: range, key: Sequence[str]) -> bool:
        overlap_ids = self._rivals(staging_dir, batch_ids)
        if not overlap_ids or not key:
            return bool(overlap_ids)
        return (
            not self._load_staged(staging_dir)
            .join(self._load_batches(overlap_ids), list(key), "left_semi")
            .isEmpty()
        )

    def _publish(self) -> int:
        """Commit all claimed batches, including those of crashed writers, and return the next free batch ID."""
        batch_id = self.batch_count()
        while markers := self._files.find(
            claim_dir := f"{self.path}/_claims/{batch_id}", "_@*"
        ):
            self._settle(claim_dir, batch_id)
            for partition in self._written_partitions(claim_dir):
                self._files.move(
                    f"{claim_dir}/{partition}batch={_UNNUMBERED}",
                    f"{self.path}/{partition}batch={batch_id}",
                )
            self._files.make_folder(
                f"{self.path}/_labels/{markers[0].removeprefix('_@')}/{batch_id}"
            )
            self._files.make_folder(f"{self.path}/_receipts/{batch_id}")
            batch_id += 1
        return batch_id

    def _settle(self, claim_dir: str, batch_id: int) -> None:
        """Hook for subclasses to finalize a claimed batch before it is committed."""

    def _partitions(self, part: str, days: PartitionDays) -> list[str]:
        """Return the existing partition directories for ``days`` under ``part``, each with a trailing slash."""
        root = f"{self.path}/{part}"
        if not self.partition_by:
            return [""] if self._files.exists(root) else []
        if days is None:
            return [
                f"{folder}/"
                for folder in self._files.find(root, f"{self.partition_by}=*")
            ]
        candidates = (
            f"{self.partition_by}={_NULL_PARTITION if day is None else day}/"
            for day in days
        )
        return [folder for folder in candidates if self._files.exists(root + folder)]

    def _written_partitions(self, root: str) -> list[str]:
        """Return a staged or claimed batch's partition directories. They remain in the claim after the data moves."""
        if not self.partition_by:
            is_empty = self._PARTS == ("",) and not self._holds_rows(root)
            return (
                []
                if is_empty
                else [
                    part for part in self._PARTS if self._files.exists(f"{root}/{part}")
                ]
            )
        return [
            f"{p}/"
            for part in self._PARTS
            for p in self._files.find(root, f"{part}{self.partition_by}=*")
        ]

    def _holds_rows(self, root: str) -> bool:
        data_dirs = (
            f"{root}/batch={_UNNUMBERED}",
            f"{self.path}/batch={root.rpartition('/')[2]}",
        )
        return any(map(self._files.exists, data_dirs))

    def _load_staged(self, root: str) -> DataFrame:
        folders = [
            f"{root}/{partition}batch={_UNNUMBERED}"
            for partition in self._written_partitions(root)
        ]
        return self.spark.read.schema(self._stored_schema()).parquet(*folders)

    def _load_batches(self, batch_ids: Iterable[int]) -> DataFrame:
        batches = (
            (batch_id, self._written_partitions(f"{self.path}/_claims/{batch_id}"))
            for batch_id in batch_ids
        )
        return self._load(
            self.path,
            [
                f"{p}batch={batch_id}"
                for batch_id, partitions in batches
                for p in partitions
            ],
        )

    def _load(self, root: str, folders: Sequence[str]) -> DataFrame:
        schema = self._stored_schema().add("batch", "long")
        if not folders:
            return conform_to_schema(self.spark.range(0), schema).limit(0)
        df = (
            self.spark.read.schema(schema)
            .option("basePath", root)
            .parquet(*(f"{root}/{f}" for f in folders))
        )
        return df.selectExpr(*map(quoted, schema.names))


class KeyedTable(BatchTable):
    """A merge-on-read table with one current row per key, which later batches may update or delete.

    Copy-on-write would rewrite a whole day partition to change a few rows. Instead, inserts go to ``part=rows`` and
    updates and deletes to ``part=revisions``, and reads apply the latest revisions to the base rows. Compaction
    periodically writes a day's current rows to ``part=folded``, superseding its batches up to that batch ID.
    """

    _PARTS = _ROWS, _REVISIONS = ("part=rows/", "part=revisions/")
    _FOLDED = "part=folded/"

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str,
        key: Sequence[str],
        day: Column | None = None,
        time: Column | None = None,
    ):
        super().__init__(spark, path, schema, None if day is None else "day", day, time)
        self.key = list(key)

    def read(
        self,
        days: PartitionDays = None,
        time_ranges: Sequence[tuple[int, int]] | None = None,
    ) -> DataFrame:
        """Read all current rows, or those within a ``ScanBounds``."""
        count = self.batch_count()
        return self._visible(
            self._current(
                self._live_folders(days, count), self._selects(count, time_ranges)
            )
        )

    def matching(self, df: DataFrame, span: ScanBounds | None = None) -> DataFrame:
        """Return the current rows whose key appears in ``df``.

        Only the scan bounds of ``df`` are read. Spark broadcasts a small batch's keys, so stored rows aren't shuffled.
        """
        existing_df = self.read(
            *(span or (self.span_of(df) if self.batch_count() else ScanBounds()))
        )
        return existing_df.join(df.select(*self.key).distinct(), self.key, "left_semi")

    def append(
        self,
        data: DataFrame | Callable[[], DataFrame],
        label: str | None = None,
        **options,
    ) -> int:
        """Write rows whose ``change`` is ``insert`` (default), ``update`` or ``delete``, then compact if needed."""
        batch_id = super().append(data, label, **options)
        self._fold_crowded_days(batch_id)
        return batch_id

    def insert_new(
        self,
        df: DataFrame,
        label: str | None = None,
        day_range: tuple[str, str] | None = None,
    ) -> int:
        """Insert rows whose key is not in the table. They are staged only once, regardless of concurrent commits.

        If a concurrent batch commits the same key first, a revision in this batch restores that batch's row.

        :param day_range: the first and last possible day of the rows. It avoids a pass to compute their scan bounds.
        """
        seen_count = self._publish()
        if label and (committed_id := self.batch_of(label)) is not None:
            return committed_id
        span = day_range and ScanBounds(
            [day for day in self.days() if day_range[0] <= day <= day_range[1]]
        )
        return self.append(
            self._missing(df, self.key, span), label, note=f"yields-from/{seen_count}"
        )

    def merge(
        self,
        df: DataFrame,
        label: str | None = None,
        keep: Column | None = None,
        span: ScanBounds | None = None,
    ) -> int:
        """Upsert each row by key, or delete its key where ``keep`` is false."""

        def build_changes() -> DataFrame:
            existing_df = self.matching(df, span).select(
                *self.key, F.lit(True).alias("_stored")
            )
            is_upsert = F.lit(True) if keep is None else keep
            exists = F.col("_stored").isNotNull()
            change = (
                F.when(is_upsert & exists, "update")
                .when(is_upsert, "insert")
                .when(exists, "delete")
            )
            return (
                df.join(existing_df, self.key, "left")
                .withColumn("change", change)
                .filter("change is not null")
            )

        return self.append(build_changes, label)

    def accumulate(
        self,
        partials_df: DataFrame,
        label: str,
        span: ScanBounds | None = None,
        **agg_funcs: Callable[[str], Column],
    ) -> int:
        """Merge partial aggregates into the stored ones, using a function per column such as ``F.sum`` or ``F.max``."""

        def build_changes() -> DataFrame:
            existing_df = self.matching(partials_df, span).withColumn(
                "_stored", F.lit(True)
            )
            grouped = partials_df.unionByName(
                existing_df, allowMissingColumns=True
            ).groupBy(*self.key)
            change = (
                F.when(F.count("_stored") > 0, "update")
                .otherwise("insert")
                .alias("change")
            )
            return grouped.agg(
                change,
                *(agg_func(name).alias(name) for name, agg_func in agg_funcs.items()),
            )

        return self.append(build_changes, label)

    def fold(self, days: PartitionDays = None, file_bytes: int = FILE_BYTES) -> None:
        """Compact partitions with new batches into time-sorted files of about ``file_bytes``, with one row per key.

        Compaction is invisible to readers and doesn't block writers. Each partition is committed with one rename,
        after the row count and key uniqueness of the whole output are verified. Superseded directories are kept but
        no longer read. If cores would otherwise be idle, files are smaller, down to a quarter of the target size.
        """
        count = self.batch_count()
        pending = {
            p: dirs
            for p, dirs in self._live_folders(days, count).items()
            if dirs and self._FOLDED not in dirs[-1]
        }
        if not pending:
            return
        current_df = (
            self._current(pending, self._selects(count, None))
            .withColumn("change", F.lit("insert"))
            .drop("batch")
        )
        size = sum(
            self._files.usage(f"{self.path}/{folder}")[1]
            for folders in pending.values()
            for folder in folders
        )
        sort_cols = [
            "day",
            *(self.key if self._time is None else ["key_time", *self.key]),
        ]
        dated_df = current_df.withColumn(
            "day", F.lit(0) if self._day is None else self._day
        )
        staging_dir = f"{self.path}/_staging/{uuid.uuid4().hex}"
        num_tasks = max(
            size // file_bytes + 1,
            min(self.spark.sparkContext.defaultParallelism, 4 * size // file_bytes),
        )
        if self._time is None:
            output_df = dated_df.repartitionByRange(num_tasks, *sort_cols)
        else:
            output_df = repartition_by_slot(
                dated_df,
                num_tasks,
                floor_micros(F.col("key_time"), QUARTER_HOUR_SECONDS),
                self.key,
            )
        output_df.sortWithinPartitions(*sort_cols).write.parquet(
            staging_dir, partitionBy="day", compression="snappy"
        )

        staged_df = self.spark.read.schema(current_df.schema).parquet(staging_dir)
        require_unique(staged_df, self.key)
        if staged_df.count() != current_df.count():
            raise OSError(
                f"{staging_dir} doesn't hold all the rows that were written to it"
            )
        for partition in pending:
            # A partition whose rows have all been deleted is compacted to an empty directory.
            self._files.make_folder(
                compacted_dir := f"{staging_dir}/{partition or 'day=0'}"
            )
            self._files.move(
                compacted_dir, f"{self.path}/{self._FOLDED}{partition}batch={count - 1}"
            )

    def _fold_crowded_days(self, batch_id: int) -> None:
        if 2 * (batch_id + 1) > MAX_DAY_FOLDERS:
            live_dirs = self._live_folders(self.days_in(batch_id), self.batch_count())
            if days_to_compact := [
                _parse_partition_day(p)
                for p, dirs in live_dirs.items()
                if len(dirs) > MAX_DAY_FOLDERS
            ]:
                self.fold(days_to_compact)

    def _live_folders(
        self, days: PartitionDays, batch_count: int
    ) -> dict[str, list[str]]:
        """Map each partition to its live directories: the latest compaction, if any, and all later batches."""

        def list_batch_ids(folder: str) -> list[int]:
            batch_ids = (
                int(name.partition("=")[2])
                for name in self._files.find(f"{self.path}/{folder}", "batch=*")
            )
            return [batch_id for batch_id in batch_ids if batch_id < batch_count]

        live_dirs = defaultdict(list)
        for day in {
            partition
            for part in self._PARTS
            for partition in self._partitions(part, days)
        }:
            if (
                compacted_id := max(list_batch_ids(self._FOLDED + day), default=-1)
            ) >= 0:
                live_dirs[day].append(f"{self._FOLDED}{day}batch={compacted_id}")
            live_dirs[day] += (
                f"{part}{day}batch={i}"
                for part in self._PARTS
                for i in list_batch_ids(part + day)
                if i > compacted_id
            )
        return live_dirs

    def _current(self, live_dirs: dict[str, list[str]], predicate: Column) -> DataFrame:
        all_dirs = [folder for folders in live_dirs.values() for folder in folders]
        revision_dirs = [
            folder for folder in all_dirs if folder.startswith(self._REVISIONS)
        ]
        base_df = self._load(
            self.path, sorted(set(all_dirs) - set(revision_dirs))
        ).filter(predicate)
        if not revision_dirs:
            return base_df
        revisions_df = self._load(self.path, revision_dirs).filter(predicate)
        key_conditions = [
            F.col(f"old.{name}") == F.col(f"new.{name}") for name in self.key
        ]
        unchanged_df = base_df.alias("old").join(
            revisions_df.alias("new"),
            [*key_conditions, F.col("old.batch") <= F.col("new.batch")],
            "left_anti",
        )
        return unchanged_df.unionByName(
            keep_last(revisions_df, self.key, ["batch"]).filter("change = 'update'")
        )

    def _settle(self, claim_dir: str, batch_id: int) -> None:
        """Resolve key conflicts for an ``insert_new`` batch by adding revisions that restore rows committed first.

        The batch ID is fixed by now, so no new conflicts can arise. Any subsequent writer may also run this step.
        """
        first_unseen_id = min(
            map(int, self._files.find(f"{claim_dir}/_yields-from", "*")),
            default=batch_id,
        )
        revisions_dir = f"{claim_dir}/{self._REVISIONS}"
        overlap_ids = (
            self._rivals(claim_dir, range(first_unseen_id, batch_id))
            if first_unseen_id < batch_id
            else []
        )
        if not overlap_ids or self._files.exists(revisions_dir):
            return
        try:
            conflicts_df = self._load_batches(overlap_ids).join(
                self._load_staged(claim_dir), self.key, "left_semi"
            )
            staging_dir = self._stage(
                self.matching(conflicts_df).withColumn("change", F.lit("update")),
                "settlement",
            )
        except (Py4JJavaError, PySparkException):
            # A concurrent writer may have resolved the conflicts first and moved the claim's files into the table.
            if self._files.exists(revisions_dir):
                return
            raise
        self._files.make_folder(f"{staging_dir}/{self._REVISIONS}")
        self._files.move(f"{staging_dir}/{self._REVISIONS}", revisions_dir)

    def _stored_schema(self) -> StructType:
        return super()._stored_schema().add("change", "string")

    def _lay_out(self, df: DataFrame) -> tuple[DataFrame, list[str]]:
        if "change" not in df.columns:
            df = df.withColumn("change", F.lit("insert"))
        df, partition_cols = super()._lay_out(df)
        return df.withColumn(
            "part", F.expr("if(change = 'insert', 'rows', 'revisions')")
        ), ["part", *partition_cols]


def utc_day_partitioning(column: str) -> dict[str, Column]:
    """Return the ``day`` and ``time`` arguments for a table partitioned by the UTC date of ``column``."""
    return {"day": utc_date(F.col(column)), "time": F.unix_micros(column)}


def _parse_partition_day(partition: str) -> str:
    return partition.rstrip("/").rpartition("=")[2]


def _merge_closest_ranges(ranges: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge sorted, disjoint ranges into at most ``_TIME_RANGES`` ranges, preserving the widest gaps."""
    indices_by_gap = sorted(
        range(1, len(ranges)), key=lambda i: ranges[i - 1][1] - ranges[i][0]
    )
    split_points = sorted({0, len(ranges), *indices_by_gap[: _TIME_RANGES - 1]})
    return [
        (ranges[start][0], ranges[end - 1][1]) for start, end in pairwise(split_points)
    ]
