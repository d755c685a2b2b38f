"""Transformer load reports: summary statistics, hourly profiles, peak demand and resampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    local_date,
    as_local_time,
    select_time_series,
)
from meterflow.functions.clock import (
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    QUARTER_HOUR_SECONDS,
    floor_micros,
    week_of_month,
)
from meterflow.functions.numbers import quantize_for_ranking
from meterflow.functions.power import is_dead, load_kw
from meterflow.operators.medians import exact_medians
from meterflow.operators.series import SLICE_SECONDS, with_lag_lead, with_trailing_mean


def _peak_record(value_col: str, *extra_cols: str) -> Column:
    """Build an aggregate that returns the row with the highest value as a struct. Ties go to the earliest ``t``."""
    return F.min(
        F.struct(-quantize_for_ranking(F.col(value_col)), "t", value_col, *extra_cols)
    ).alias("peak")


def daily_load(serving: DataFrame, gateways: DataFrame) -> DataFrame:
    """Return the min, max and mean load and the peak time per gateway and day, excluding dead readings."""
    daily_stats = (
        select_time_series(serving.filter(~is_dead()), load=load_kw())
        .groupBy(*GATEWAY_KEY, local_date())
        .agg(
            F.count("*").alias("readings"),
            F.min("load").alias("min_load_kw"),
            F.max("load").alias("max_load_kw"),
            F.avg("load").alias("mean_load_kw"),
            _peak_record("load"),
        )
    )
    metrics = [
        "readings",
        "min_load_kw",
        "max_load_kw",
        "mean_load_kw",
        as_local_time("peak.t", "peak_ts"),
    ]
    return daily_stats.join(gateways, GATEWAY_KEY, "left").select(
        *GATEWAY_KEY, "local_date", "asset_name", *metrics
    )


def weekly_load(serving: DataFrame) -> DataFrame:
    """Return mean and max load per gateway and week of the month. Pre-aggregates to derive date parts once per day."""
    daily_stats = (
        serving.select(
            *GATEWAY_KEY,
            F.col("local_ts").cast("date").alias("day"),
            load_kw().alias("load"),
        )
        .groupBy(*GATEWAY_KEY, "day")
        .agg(
            F.count("*").alias("readings"),
            F.sum("load").alias("total"),
            F.max("load").alias("peak"),
        )
    )
    return daily_stats.groupBy(
        *GATEWAY_KEY,
        F.year("day").alias("local_year"),
        F.month("day").alias("local_month"),
        week_of_month(F.col("day")).alias("week_of_month"),
    ).agg(
        F.sum("readings").alias("readings"),
        (F.sum("total") / F.sum("readings")).alias("mean_load_kw"),
        F.max("peak").alias("max_load_kw"),
    )


def hourly_profile(serving: DataFrame) -> DataFrame:
    """Return the mean and exact median load per gateway and hour of the day, excluding dead readings."""
    keys = [*GATEWAY_KEY, "local_hour"]
    loads = serving.filter(~is_dead()).select(
        *GATEWAY_KEY, F.hour("local_ts").alias("local_hour"), load_kw().alias("load")
    )
    means = loads.groupBy(*keys).agg(
        F.count("*").alias("readings"), F.avg("load").alias("mean_load_kw")
    )
    share = F.try_divide(
        "mean_load_kw", F.max("mean_load_kw").over(Window.partitionBy(*GATEWAY_KEY))
    )
    return means.join(exact_medians(loads, keys, "load"), keys).select(
        *keys,
        "readings",
        "mean_load_kw",
        F.col("median").alias("median_load_kw"),
        share.alias("share_of_peak"),
    )


def daily_maximum_demand(
    serving: DataFrame, window_seconds: int = 30 * MINUTE_SECONDS
) -> DataFrame:
    """Return the highest trailing mean load per gateway and day. The window may extend into the previous day."""
    demands = with_trailing_mean(
        select_time_series(serving, load=load_kw()),
        GATEWAY_KEY,
        "t",
        "load",
        window_seconds,
    )
    return (
        demands.groupBy(*GATEWAY_KEY, local_date())
        .agg(_peak_record("trailing_mean", "trailing_rows"))
        .select(
            *GATEWAY_KEY,
            "local_date",
            F.col("peak.trailing_mean").alias("demand_kw"),
            as_local_time("peak.t", "demand_ts"),
            F.col("peak.trailing_rows").alias("readings"),
        )
    )


def find_coincident_peaks(serving: DataFrame, gateways: DataFrame) -> DataFrame:
    """Find each company's peak 15-minute slot per day, along with the sum of its transformers' individual peaks."""
    slot_loads = (
        select_time_series(serving, load=load_kw())
        .groupBy(
            *GATEWAY_KEY, floor_micros(F.col("t"), QUARTER_HOUR_SECONDS).alias("t")
        )
        .agg(F.avg("load").alias("load"))
        .join(gateways.filter("company_id is not null"), GATEWAY_KEY)
        .select("company_id", local_date(), *GATEWAY_KEY, "t", "load")
    )
    keys = ["company_id", "local_date"]
    coincident_peaks = (
        slot_loads.groupBy(*keys, "t")
        .agg(F.sum("load").alias("load"))
        .groupBy(*keys)
        .agg(_peak_record("load"))
    )
    noncoincident_peaks = (
        slot_loads.groupBy(*keys, *GATEWAY_KEY)
        .agg(F.max("load").alias("load"))
        .groupBy(*keys)
        .agg(F.count("*").alias("gateway_count"), F.sum("load").alias("own_peaks_kw"))
    )
    return coincident_peaks.join(noncoincident_peaks, keys).select(
        *keys,
        as_local_time("peak.t", "peak_slot"),
        F.col("peak.load").alias("peak_kw"),
        "gateway_count",
        "own_peaks_kw",
    )


def resample_load(
    serving: DataFrame,
    step_seconds: int = 10 * MINUTE_SECONDS,
    max_gap_seconds: int = 30 * MINUTE_SECONDS,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Resample load to a regular grid, interpolating linearly between readings at most ``max_gap_seconds`` apart."""
    loads = select_time_series(serving, load=load_kw())
    lagged = with_lag_lead(
        loads, GATEWAY_KEY, "t", previous=["t", "load"], slice_seconds=slice_seconds
    )
    current_t = F.col("t")
    previous_t = F.col("previous_t")
    step = step_seconds * MICROS_PER_SECOND
    # Each reading emits the grid points in (previous_t, t]. After too long a gap it emits only t, if t is on the grid.
    lower_bound = F.when(
        current_t - previous_t <= max_gap_seconds * MICROS_PER_SECOND, previous_t
    ).otherwise(current_t - 1)
    first = floor_micros(lower_bound, step_seconds) + step
    last = floor_micros(current_t, step_seconds)
    grid = lagged.select(
        "*",
        F.explode(F.when(first <= last, F.sequence(first, last, F.lit(step)))).alias(
            "grid"
        ),
    )
    fraction = (F.col("grid") - previous_t) / (current_t - previous_t)
    interpolated_load = (
        F.col("previous_load") + (F.col("load") - F.col("previous_load")) * fraction
    )
    is_interpolated = F.col("grid") != current_t
    return grid.select(
        *GATEWAY_KEY,
        as_local_time("grid", "grid_ts"),
        F.when(is_interpolated, interpolated_load)
        .otherwise(F.col("load"))
        .alias("load_kw"),
        is_interpolated.alias("interpolated"),
    )
