"""Time series helpers for stored readings. Column ``t`` holds the local time in microseconds to simplify arithmetic.

Order-dependent reports take ``slice_seconds``, the time range of one gateway's data that a single task sorts. It
never affects results. Reduce it for high-frequency gateways where an hour of data is too large for one task.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import (
    DAY_SECONDS,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    QUARTER_HOUR_SECONDS,
    micros_to_ntz,
    ntz_to_micros,
    floor_micros,
)
from meterflow.operators.series import SLICE_SECONDS, with_lag_lead

GATEWAY_KEY = ["gateway_serial"]

# The slowest gateways report at this interval, so a longer gap means that readings are missing.
MAX_STEP_SECONDS = QUARTER_HOUR_SECONDS
MAX_STEP_MICROS = MAX_STEP_SECONDS * MICROS_PER_SECOND


def select_time_series(serving: DataFrame, **value_cols: Column) -> DataFrame:
    """Select only the gateway key, the time ``t`` and the given value columns, to minimize shuffle size."""
    time_micros = ntz_to_micros(F.col("local_ts")).alias("t")
    return serving.select(
        *GATEWAY_KEY,
        time_micros,
        *(column.alias(name) for name, column in value_cols.items())
    )


def with_duration(series: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Add ``lasts``, the time until the next reading, capped at ``MAX_STEP_MICROS``. It is 0 for the last reading."""
    duration = F.least(F.coalesce("next_t", "t") - F.col("t"), F.lit(MAX_STEP_MICROS))
    with_next = with_lag_lead(
        series, GATEWAY_KEY, "t", following=["t"], slice_seconds=slice_seconds
    )
    return with_next.withColumn("lasts", duration)


def local_date(time_col: str = "t") -> Column:
    """Convert a local time in microseconds to a date aliased as ``local_date``."""
    epoch_days = floor_micros(F.col(time_col), DAY_SECONDS) / (
        DAY_SECONDS * MICROS_PER_SECOND
    )
    return F.date_from_unix_date(epoch_days.cast("int")).alias("local_date")


def as_local_time(time_col: str, alias: str) -> Column:
    """Convert a local time in microseconds to a ``timestamp_ntz`` with the given alias."""
    return micros_to_ntz(F.col(time_col)).alias(alias)


def micros_to_minutes(duration: Column) -> Column:
    """Convert a duration in microseconds to fractional minutes."""
    return duration / (MINUTE_SECONDS * MICROS_PER_SECOND)
