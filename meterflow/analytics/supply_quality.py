"""Power quality reports on the voltage, frequency and harmonics delivered to customers."""

from collections.abc import Callable
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    MAX_STEP_SECONDS,
    as_local_time,
    select_time_series,
)
from meterflow.functions import power
from meterflow.functions.numbers import exceeds, finite, is_finite
from meterflow.operators.series import SLICE_SECONDS, find_runs
from meterflow.schemas import CURRENT_DISTORTIONS, CURRENTS, PHASES, VOLTAGES

# Supply tolerance bands: 230 V +/- 6% and 50 Hz +/- 1%.
VOLTAGE_BAND = (216, 244)
FREQUENCY_BAND = (49.5, 50.5)

# Voltages outside this range are faults or spikes and do not reflect the voltage drop under load.
PLAUSIBLE_VOLTAGE_RANGE = (100, 300)
MIN_FIT_READINGS = 10

# Accuracy for percentile_approx. The relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 1000


def _gateway_day_keys() -> list[Column]:
    return [F.col("gateway_serial"), F.col("local_ts").cast("date").alias("local_date")]


def _aggregate_per_phase(
    serving: DataFrame, build_aggregates: Callable[[Column, Column], dict[str, Column]]
) -> DataFrame:
    """Aggregate voltage and current into one row per gateway and phase, covering all three phases in one pass."""
    phase_structs = []
    for phase, voltage, current in zip(PHASES, VOLTAGES, CURRENTS):
        aggregates = (
            value.alias(name)
            for name, value in build_aggregates(F.col(voltage), F.col(current)).items()
        )
        phase_structs.append(F.struct(F.lit(phase).alias("phase"), *aggregates))
    gateway_stats = serving.groupBy("gateway_serial").agg(
        F.array(*phase_structs).alias("phases")
    )
    return gateway_stats.select("gateway_serial", F.inline_outer("phases"))


def daily_quality(serving: DataFrame) -> DataFrame:
    """Summarize live readings per gateway and day: phase loss and out-of-band counts, and current distortion (THD)."""

    def count_if_any_phase(predicate: Callable[[Column], Column]) -> Column:
        return F.count_if(reduce(or_, (predicate(F.col(name)) for name in VOLTAGES)))

    low, high = VOLTAGE_BAND
    cleaned = serving.filter(~power.is_dead()).select(
        *_gateway_day_keys(),
        *(F.abs(finite(name)).alias(name) for name in VOLTAGES),
        *(finite(name).alias(name) for name in ("frequency", *CURRENT_DISTORTIONS)),
    )
    distortion_total = power.total(
        [F.coalesce(F.sum(name), F.lit(0.0)) for name in CURRENT_DISTORTIONS]
    )
    return cleaned.groupBy("gateway_serial", "local_date").agg(
        F.count("*").alias("readings"),
        count_if_any_phase(lambda volts: volts == 0).alias("phase_lost"),
        count_if_any_phase(lambda volts: (volts > 0) & (volts < low)).alias(
            "under_voltage"
        ),
        count_if_any_phase(lambda volts: volts > high).alias("over_voltage"),
        F.count_if(~F.col("frequency").between(*FREQUENCY_BAND)).alias("off_frequency"),
        F.try_divide(
            distortion_total,
            power.total([F.count(name) for name in CURRENT_DISTORTIONS]),
        ).alias("mean_thd"),
        F.max(F.greatest(*CURRENT_DISTORTIONS)).alias("max_thd"),
    )


def find_voltage_excursions(
    serving: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Find continuous periods with a live phase ``under`` or ``over`` the voltage band. ``under`` takes precedence."""
    live_voltages = [
        F.when(is_finite(name) & (F.col(name) != 0), F.abs(name)) for name in VOLTAGES
    ]
    low, high = VOLTAGE_BAND
    runs = find_runs(
        select_time_series(
            serving, lowest=F.least(*live_voltages), highest=F.greatest(*live_voltages)
        ),
        GATEWAY_KEY,
        "t",
        F.when(F.col("lowest") < low, "under").when(F.col("highest") > high, "over"),
        max_gap_seconds=MAX_STEP_SECONDS,
        totals={"lowest_volts": (F.min, "lowest"), "highest_volts": (F.max, "highest")},
        slice_seconds=slice_seconds,
    )
    period_cols = [as_local_time("start", "start_ts"), as_local_time("end", "end_ts")]
    return runs.select(
        *GATEWAY_KEY,
        *period_cols,
        F.col("state").alias("kind"),
        "readings",
        "lowest_volts",
        "highest_volts",
    )


def compare_unbalance(
    serving: DataFrame, limit_pct: float = power.UNBALANCE_LIMIT_PCT
) -> DataFrame:
    """Compare one-sided (serving table) and two-sided (alarm) voltage unbalance per gateway and day."""
    valid_readings = serving.filter(
        power.has_all_voltages()
        & (F.least(*VOLTAGES) >= 0)
        & (F.greatest(*VOLTAGES) > 0)
    )
    formulas = {"upper": power.upper_unbalance, "two_sided": power.two_sided_unbalance}
    unbalance_cols = [
        formula(power.voltages()).alias(name) for name, formula in formulas.items()
    ]
    unbalances = valid_readings.select(*_gateway_day_keys(), *unbalance_cols)
    return unbalances.groupBy("gateway_serial", "local_date").agg(
        F.count("*").alias("readings"),
        *(F.avg(name).alias(f"mean_{name}") for name in formulas),
        *(
            F.count_if(exceeds(F.col(name), limit_pct)).alias(f"{name}_breaches")
            for name in formulas
        ),
    )


def estimate_voltage_percentiles(serving: DataFrame) -> DataFrame:
    """Estimate the 5th, 50th and 95th percentiles of each live phase's voltage using mergeable sketches."""

    def build_aggregates(voltage: Column, _current: Column) -> dict[str, Column]:
        volts = F.when(is_finite(voltage) & (voltage != 0), F.abs(voltage))
        return {
            "readings": F.count(volts),
            "p": F.percentile_approx(volts, [0.05, 0.5, 0.95], PERCENTILE_ACCURACY),
        }

    phase_stats = _aggregate_per_phase(serving, build_aggregates).filter("readings > 0")
    return phase_stats.selectExpr(
        "gateway_serial",
        "phase",
        "readings",
        "p[0] as p05",
        "p[1] as p50",
        "p[2] as p95",
    )


def fit_voltage_drop(serving: DataFrame) -> DataFrame:
    """Fit a linear regression of voltage on current per phase. A steep slope indicates a weak transformer or joint."""

    def build_aggregates(voltage: Column, current: Column) -> dict[str, Column]:
        is_valid = (
            voltage.between(*PLAUSIBLE_VOLTAGE_RANGE)
            & is_finite(current)
            & (current > 0)
        )
        volts = F.when(is_valid, voltage)
        amps = F.when(is_valid, current)
        return {
            "readings": F.count(volts),
            "no_load_volts": F.regr_intercept(volts, amps),
            "volts_per_amp": F.regr_slope(volts, amps),
            "r_squared": F.when(F.min(volts) < F.max(volts), F.regr_r2(volts, amps)),
            "current_varies": F.min(amps) < F.max(amps),
        }

    fits = _aggregate_per_phase(serving, build_aggregates)
    return fits.filter(
        (F.col("readings") >= MIN_FIT_READINGS) & F.col("current_varies")
    ).drop("current_varies")
