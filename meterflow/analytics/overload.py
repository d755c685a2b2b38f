"""Transformer loading relative to rated capacity. Loading is undefined without a rating or at a power factor of 0."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    MAX_STEP_SECONDS,
    local_date,
    as_local_time,
    micros_to_minutes,
    select_time_series,
    with_duration,
)
from meterflow.functions.numbers import quantize_for_ranking, exceeds
from meterflow.functions.power import RATED_LOADING_PCT, load_kva, loading_pct
from meterflow.operators.enrichment import filter_rated_gateways
from meterflow.operators.series import SLICE_SECONDS, find_runs


def _with_loading(df: DataFrame, gateways: DataFrame) -> DataFrame:
    rated = df.join(filter_rated_gateways(gateways), GATEWAY_KEY)
    return rated.withColumn(
        "loading", loading_pct(F.col("kva"), F.col("transformer_capacity"))
    )


def _is_overloaded() -> Column:
    return exceeds(F.col("loading"), RATED_LOADING_PCT)


def rank_by_peak_loading(
    serving: DataFrame, gateways: DataFrame, places: int = 10
) -> DataFrame:
    """Return the top ``places`` transformers per day, ranked by peak loading. Ties go to the lower serial."""
    day = F.col("local_ts").cast("date").alias("local_date")
    peaks = (
        serving.groupBy(*GATEWAY_KEY, day)
        .agg(F.max(load_kva()).alias("kva"))
        .filter("kva is not null")
    )
    rank_window = Window.partitionBy("local_date").orderBy(
        quantize_for_ranking(F.col("loading")).desc(), *GATEWAY_KEY
    )
    ranked = _with_loading(peaks, gateways).withColumn(
        "place", F.row_number().over(rank_window)
    )
    top_n = ranked.filter(F.col("place") <= places).withColumnRenamed(
        "loading", "peak_loading_pct"
    )
    return top_n.select(
        "local_date",
        "place",
        *GATEWAY_KEY,
        "asset_name",
        "transformer_capacity",
        "peak_loading_pct",
    )


def find_overloads(
    serving: DataFrame, gateways: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Find continuous periods above rated capacity. A data gap or a normal reading ends a period."""
    runs = find_runs(
        _with_loading(select_time_series(serving, kva=load_kva()), gateways),
        GATEWAY_KEY,
        "t",
        F.when(_is_overloaded(), True),
        max_gap_seconds=MAX_STEP_SECONDS,
        totals={"peak_loading_pct": (F.max, "loading"), "total": (F.sum, "loading")},
        slice_seconds=slice_seconds,
    )
    return runs.select(
        *GATEWAY_KEY,
        as_local_time("start", "start_ts"),
        as_local_time("end", "end_ts"),
        "readings",
        "peak_loading_pct",
        (F.col("total") / F.col("readings")).alias("mean_loading_pct"),
    )


def compute_overload_minutes(
    serving: DataFrame, gateways: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Compute each transformer's minutes above rated capacity per day, with a running total."""
    durations = with_duration(
        select_time_series(serving, kva=load_kva()), slice_seconds
    )
    readings = _with_loading(durations.filter("kva is not null"), gateways)
    overload_micros = F.sum(F.when(_is_overloaded(), F.col("lasts")).otherwise(0))
    daily_totals = readings.groupBy(*GATEWAY_KEY, local_date()).agg(
        overload_micros.alias("overload")
    )
    running_total = F.sum("overload").over(
        Window.partitionBy(*GATEWAY_KEY).orderBy("local_date")
    )
    return daily_totals.select(
        *GATEWAY_KEY,
        "local_date",
        micros_to_minutes(F.col("overload")).alias("overload_minutes"),
        micros_to_minutes(running_total).alias("cumulative_minutes"),
    )
