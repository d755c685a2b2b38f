"""Spark session setup, and helpers for keeping intermediate data in the shared checkpoint directory."""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

# Settings that the operators rely on. They can be changed on a running session.
_RUNTIME_SETTINGS = {
    # Split skewed join partitions even when this introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # JSON objects may contain duplicate keys; the last value is kept.
    "spark.sql.variant.allowDuplicateKeys": "true",
    # Readings have many columns. JIT-compiling one huge generated method is so slow that split code is faster.
    "spark.sql.codegen.hugeMethodLimit": "2000",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can skip row groups.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Large values would otherwise be sent to Python workers in 64 MB Arrow batches.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}

_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    # One micro-batch generates more classes than the default cache holds, so every batch would recompile them all.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording a Python call site for every expression makes wide projections slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    name: str = "meterflow", master: str | None = None, settings: dict | None = None
) -> SparkSession:
    """Return a session configured for meterflow jobs. If ``master`` is omitted, it is taken from spark-submit."""
    builder = SparkSession.builder.appName(name).config(
        map={**_STARTUP_SETTINGS, **(settings or {})}
    )
    if master:
        builder = builder.master(master)
    return configure_session(builder.getOrCreate())


def configure_session(spark: SparkSession) -> SparkSession:
    """Apply the runtime settings to an existing session without overriding values that are already set."""
    for key, value in _RUNTIME_SETTINGS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the directory set in ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="meterflow-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_workspace_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the checkpoint directory for one job run."""
    return f"{get_checkpoint_dir(spark)}/meterflow/{name}-{uuid.uuid4().hex}"


@contextmanager
def scratch_folder(spark: SparkSession, name: str) -> Iterator[str]:
    """Create a temporary workspace for intermediate tables and delete it on exit."""
    folder = new_workspace_path(spark, name)
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    filesystem = path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    filesystem.mkdirs(path)
    try:
        yield folder
    finally:
        filesystem.delete(path, True)


def stored(rows: DataFrame, folder: str | None = None) -> DataFrame:
    """Materialise ``rows`` as a Parquet table and read it back.

    Like ``checkpoint_dataframe``, but with compression, column pruning and size statistics for join planning. The
    table is written under ``folder``, or to a new workspace by default. Upstream shuffle files are deleted
    immediately instead of at a later garbage collection.
    """
    spark = rows.sparkSession
    path = (
        f"{folder}/{uuid.uuid4().hex}" if folder else new_workspace_path(spark, "table")
    )
    is_cleanup_unset = spark.conf.get(_SHUFFLE_CLEANUP_KEY, None) is None
    if is_cleanup_unset:
        spark.conf.set(_SHUFFLE_CLEANUP_KEY, "true")
    try:
        rows.write.parquet(path)
    finally:
        if is_cleanup_unset:
            spark.conf.unset(_SHUFFLE_CLEANUP_KEY)
    return spark.read.schema(rows.schema).parquet(path)


def checkpoint_dataframe(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory, truncating lineage. The data survives executor loss."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for reuse across actions and unpersist on exit. Lost blocks are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def run_concurrently(spark: SparkSession, *jobs: Callable[[], object]) -> None:
    """Run independent Spark jobs concurrently, since running small jobs sequentially underutilises the cluster.

    Waits for all jobs to finish before raising the first failure, if any.
    """
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(inheritable_thread_target(spark)(job)) for job in jobs]
    for future in futures:
        future.result()
