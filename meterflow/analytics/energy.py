"""Energy reports based on the meters' cumulative registers, which keep counting through gaps in the readings."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    MAX_STEP_MICROS,
    local_date,
    select_time_series,
)
from meterflow.functions.clock import HOUR_SECONDS, MICROS_PER_SECOND
from meterflow.functions.numbers import finite, is_finite
from meterflow.functions.power import load_kw, one_minute_energy, ten_minute_energy
from meterflow.operators.series import SLICE_SECONDS, with_lag_lead
from meterflow.schemas import ENERGY_REGISTER


def daily_energy(serving: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Sum register deltas into energy per gateway and day. A negative delta counts as a reset and contributes 0."""
    registers = select_time_series(
        serving.filter(is_finite(ENERGY_REGISTER)), register=F.col(ENERGY_REGISTER)
    )
    lagged = with_lag_lead(
        registers, GATEWAY_KEY, "t", previous=["register"], slice_seconds=slice_seconds
    )
    delta = F.col("register") - F.col("previous_register")
    return (
        lagged.filter(delta.isNotNull())
        .groupBy(*GATEWAY_KEY, local_date())
        .agg(
            F.count("*").alias("register_steps"),
            F.count_if(delta < 0).alias("resets"),
            F.sum(F.greatest(delta, F.lit(0.0))).alias("energy_kwh"),
        )
    )


def monthly_energy_rollup(
    serving: DataFrame, gateways: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Roll up monthly energy by asset, company and fleet. Each level sums to the same total."""
    dimensions = ["company_id", "asset_name"]
    monthly_energy = (
        daily_energy(serving, slice_seconds)
        .groupBy(*GATEWAY_KEY, F.trunc("local_date", "month").alias("month_start"))
        .agg(F.sum("energy_kwh").alias("energy_kwh"))
        .join(gateways, GATEWAY_KEY, "left")
        .fillna("(none)", dimensions)
    )
    grouping_sets = [
        ["month_start", *dimensions],
        ["month_start", "company_id"],
        ["month_start"],
    ]
    totals = monthly_energy.groupingSets(grouping_sets, *grouping_sets[0]).agg(
        F.count("*").alias("gateway_count"), F.sum("energy_kwh").alias("energy_kwh")
    )
    level = F.when(F.col("company_id").isNull(), "fleet").when(
        F.col("asset_name").isNull(), "company"
    )
    labeled = totals.withColumn("rollup_level", level.otherwise("asset")).fillna(
        "(all)", dimensions
    )
    return labeled.select(
        "month_start", "rollup_level", *dimensions, "gateway_count", "energy_kwh"
    )


def cross_check_energy(
    serving: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Compare metered energy with three load-based estimates, using consecutive readings for which all are available.

    A ratio far from 1 indicates a faulty meter. The fixed-interval estimates are valid only for gateways that report
    at that interval.
    """
    # Use NaN for a missing register value, because the lag would skip over a null.
    readings = select_time_series(
        serving, load=load_kw(), register=finite(ENERGY_REGISTER).otherwise(math.nan)
    )
    lagged = with_lag_lead(
        readings,
        GATEWAY_KEY,
        "t",
        previous=["t", "load", "register"],
        slice_seconds=slice_seconds,
    )
    elapsed = F.col("t") - F.col("previous_t")
    delta = F.col("register") - F.col("previous_register")
    load = F.col("load")
    daily_totals = (
        lagged.filter((elapsed <= MAX_STEP_MICROS) & ~F.isnan(delta) & (delta >= 0))
        .groupBy(*GATEWAY_KEY, local_date())
        .agg(
            F.count("*").alias("pairs"),
            F.sum(delta).alias("register_kwh"),
            F.sum(
                (load + F.col("previous_load"))
                / 2
                * (elapsed / (HOUR_SECONDS * MICROS_PER_SECOND))
            ).alias("integrated_kwh"),
            F.sum(ten_minute_energy(load)).alias("ten_minute_kwh"),
            F.sum(one_minute_energy(load)).alias("one_minute_kwh"),
        )
    )
    return daily_totals.withColumn(
        "integrated_ratio", F.try_divide("integrated_kwh", "register_kwh")
    )
