"""Queries on load, energy and overload."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import energy, load, overload
from meterflow.sources.inputs import read_table


def _read_serving_and_gateways(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return read_table(spark, data_dir, "serving_readings"), read_table(
        spark, data_dir, "gateways"
    )


def daily_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transformer's daily minimum, maximum and mean load, and the time of its peak."""
    return load.daily_load(*_read_serving_and_gateways(spark, data_dir))


def week_of_month_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise each gateway's load by week of the month."""
    return load.weekly_load(read_table(spark, data_dir, "serving_readings"))


def hourly_load_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each gateway's load profile by hour of the day."""
    return load.hourly_profile(read_table(spark, data_dir, "serving_readings"))


def maximum_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each gateway's highest trailing 30-minute mean load per day."""
    return load.daily_maximum_demand(read_table(spark, data_dir, "serving_readings"))


def company_coincident_peak(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's daily coincident peak, when the combined load of its transformers is highest."""
    return load.find_coincident_peaks(*_read_serving_and_gateways(spark, data_dir))


def regular_load_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample every gateway's load onto a common ten-minute grid, interpolating across short gaps."""
    return load.resample_load(read_table(spark, data_dir, "serving_readings"))


def daily_register_energy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive each gateway's daily energy from its cumulative register, handling gaps and resets."""
    return energy.daily_energy(read_table(spark, data_dir, "serving_readings"))


def energy_cross_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare metered energy with integrated load to detect faulty meters and incorrect sampling intervals."""
    return energy.cross_check_energy(read_table(spark, data_dir, "serving_readings"))


def company_energy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up monthly energy at the transformer, company and fleet levels."""
    return energy.monthly_energy_rollup(*_read_serving_and_gateways(spark, data_dir))


def top_loaded_transformers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each day's ten most heavily loaded transformers."""
    return overload.rank_by_peak_loading(*_read_serving_and_gateways(spark, data_dir))


def overload_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the contiguous periods in which a transformer ran above its rated capacity."""
    return overload.find_overloads(*_read_serving_and_gateways(spark, data_dir))


def cumulative_overload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transformer's daily overload minutes and their running total."""
    return overload.compute_overload_minutes(
        *_read_serving_and_gateways(spark, data_dir)
    )
