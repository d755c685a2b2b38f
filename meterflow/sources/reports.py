"""Quarantine rejected rows with their ``reject_reason`` so that no data is dropped silently."""

import logging

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


def clear_accepted_payloads(df: DataFrame) -> DataFrame:
    """Set the payload of accepted rows to null. Only rejected rows still need it, and it dominates row size."""
    return df.withColumn(
        "payload", F.when(F.col("reject_reason").isNotNull(), F.col("payload"))
    )


def write_rejected_rows(rejected_df: DataFrame, path: str, description: str) -> int:
    """Write rejected rows to a new directory, then log and return the row count."""
    observation = Observation()
    rejected_df.observe(observation, F.count("*").alias("refused")).write.parquet(path)
    return _log_rejected_count(observation, description, path)


def split_and_write_rejects(df: DataFrame, folder: str, description: str) -> DataFrame:
    """Write accepted and rejected rows to separate partitions, log the rejected count, and read back the accepted rows.

    Use this when validation is expensive: both outputs are written in a single pass.
    """
    observation = Observation()
    flagged_df = df.withColumn("refused", F.col("reject_reason").isNotNull())
    flagged_df.observe(
        observation, F.count_if("refused").alias("refused")
    ).write.parquet(folder, partitionBy="refused")
    _log_rejected_count(observation, description, f"{folder}/refused=true")
    return (
        df.sparkSession.read.schema(flagged_df.schema)
        .parquet(folder)
        .filter("not refused")
        .drop("refused")
    )


def _log_rejected_count(observation: Observation, description: str, path: str) -> int:
    rejected_count = observation.get["refused"]
    if rejected_count:
        log.warning("refused %d %s; see %s", rejected_count, description, path)
    return rejected_count
