"""Three-phase electrical quantities per reading. Functions without arguments read the standard columns."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.numbers import is_finite, magnitude
from meterflow.schemas import ACTIVE_POWERS, POWER_FACTORS, VOLTAGES

# The serving table has two energy columns: one assumes a ten-minute reading interval, the other a one-minute interval.
HOURS_PER_TEN_MINUTES = 0.166667
MINUTES_PER_HOUR = 60

UNBALANCE_LIMIT_PCT = 3.0
RATED_LOADING_PCT = 100.0


def phase_magnitudes(columns: Sequence[str]) -> list[Column]:
    """Return the absolute value of each phase, treating missing values as 0."""
    return [magnitude(name) for name in columns]


def total(phases: Sequence[Column]) -> Column:
    """Sum the three phase values."""
    a, b, c = phases
    return a + b + c


def load_kw() -> Column:
    """Return the total active power across all phases, ignoring sensor polarity."""
    return total(phase_magnitudes(ACTIVE_POWERS))


def power_factor() -> Column:
    """Return the mean power factor across phases. A missing phase is included in the mean as 0."""
    return total(phase_magnitudes(POWER_FACTORS)) / 3


def load_kva() -> Column:
    """Compute apparent power from load and power factor; null if the power factor is 0."""
    return F.try_divide(load_kw(), power_factor())


def loading_pct(kva: Column, capacity_kva: Column) -> Column:
    """Return apparent power as a percentage of the transformer's rated capacity; null if the capacity is 0."""
    return F.try_divide(kva, capacity_kva) * 100


def ten_minute_energy(load: Column) -> Column:
    """Return the energy in kWh of a constant load over ten minutes."""
    return load * HOURS_PER_TEN_MINUTES


def one_minute_energy(load: Column) -> Column:
    """Return the energy in kWh of a constant load over one minute."""
    return load / MINUTES_PER_HOUR


def upper_unbalance(phases: Sequence[Column]) -> Column:
    """Return the percentage by which the highest phase exceeds the mean. Understates a single-phase sag by half."""
    mean = total(phases) / 3
    return F.try_divide(F.greatest(*phases) - mean, mean) * 100


def two_sided_unbalance(phases: Sequence[Column]) -> Column:
    """Return the maximum absolute deviation from the mean as a percentage; 0 unless the mean is positive."""
    mean = total(phases) / 3
    deviation = F.greatest(F.greatest(*phases) - mean, mean - F.least(*phases))
    return F.when(mean > 0, deviation / mean * 100).otherwise(0.0)


def voltages() -> list[Column]:
    """Return the three raw phase voltage columns."""
    return [F.col(name) for name in VOLTAGES]


def has_all_voltages() -> Column:
    """Check whether all three voltages are finite."""
    a, b, c = (is_finite(name) for name in VOLTAGES)
    return a & b & c


def is_dead() -> Column:
    """Check whether all three voltages are 0, as in an outage. Null does not count as 0; the result is never null."""
    a, b, c = (voltage.eqNullSafe(0.0) for voltage in voltages())
    return a & b & c
