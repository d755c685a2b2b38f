"""Batch and streaming readers for the input tables, always with an explicit schema."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from meterflow.operators.columns import conform_to_schema
from meterflow.schemas import INPUT_SCHEMAS
from meterflow.session import configure_session
from meterflow.sources.files import FileSystem, escape_glob

# Payloads are highly compressible, so even this little Parquet data justifies a separate task.
_REPARTITION_BYTES_PER_TASK = 64 << 10

# The path of a Parquet file or landing directory, or a streaming DataFrame from any other connector.
Source = str | DataFrame

# A lookup table for a stream. A callable is invoked for every micro-batch, so changes apply without a restart.
Dimension = DataFrame | Callable[[], DataFrame]


@dataclass(frozen=True)
class Pace:
    """Trigger interval and micro-batch size limits for a stream.

    :param every: the trigger interval, such as ``"60 seconds"``. If omitted, the stream processes all available
        data and stops.
    :param max_files: the maximum number of files per batch. Takes precedence over ``max_bytes``.
    :param max_bytes: the maximum input size per batch, so that a backlog is processed in bounded batches.
    """

    every: str | None = None
    max_files: int | None = None
    max_bytes: int | None = 256 << 30

    def source_options(self) -> dict[str, int]:
        if self.max_files:
            return {"maxFilesPerTrigger": self.max_files}
        return {"maxBytesPerTrigger": self.max_bytes} if self.max_bytes else {}

    def trigger(self) -> dict:
        return {"processingTime": self.every} if self.every else {"availableNow": True}


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of the named input table in ``data_dir``."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_path(
    spark: SparkSession, path: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read a Parquet file or directory with the schema of the named input table.

    Set ``spread`` for rows that are expensive to decode. It repartitions to use all cores even with only a few files.
    """
    df = configure_session(spark).read.schema(INPUT_SCHEMAS[name]).parquet(path)
    return repartition_large_files(df, path) if spread else df


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read the named input table from ``data_dir``."""
    return read_path(spark, get_table_path(data_dir, name), name, spread=spread)


def read_stream(
    spark: SparkSession,
    source: Source,
    name: str,
    trigger_config: Pace,
    *,
    spread: bool = False,
) -> DataFrame:
    """Open a source as a stream with the schema of the named input table."""
    if isinstance(source, DataFrame):
        configure_session(spark)
        return conform_to_schema(source, INPUT_SCHEMAS[name])
    path = source
    filesystem = FileSystem(spark, source)
    reader = (
        configure_session(spark)
        .readStream.schema(INPUT_SCHEMAS[name])
        .options(**_build_stream_options(trigger_config))
    )
    if filesystem.is_file(path):
        # The streaming file source accepts a directory or a glob pattern, but not a plain file path.
        parent_dir, _, file_name = filesystem.qualified(path).rpartition("/")
        df = reader.parquet(f"{escape_glob(parent_dir)}/{{{escape_glob(file_name)}}}")
    else:
        df = reader.parquet(path)
    return repartition_large_files(df, path) if spread else df


def resolve_dimension(dimension: Dimension) -> DataFrame:
    """Return the current DataFrame for a dimension, invoking it if it is a callable."""
    return dimension() if callable(dimension) else dimension


def _build_stream_options(trigger_config: Pace) -> dict:
    # By default the file source skips files more than a week older than the newest one it has seen.
    return {
        "recursiveFileLookup": True,
        "maxFileAge": "36500d",
        **trigger_config.source_options(),
    }


def repartition_large_files(df: DataFrame, path: str) -> DataFrame:
    """Repartition ``df`` by its first column if ``path`` holds a few large files. Otherwise return it unchanged."""
    spark = df.sparkSession
    file_count, total_bytes = FileSystem(spark, path).usage(path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism,
        total_bytes // _REPARTITION_BYTES_PER_TASK,
    )
    return (
        df.repartition(num_partitions, df.columns[0])
        if 0 < 2 * file_count <= num_partitions
        else df
    )
