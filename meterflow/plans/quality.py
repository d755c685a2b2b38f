"""Power quality and data quality queries."""

from pyspark.sql import DataFrame, SparkSession

from meterflow.analytics import data_health, outages, supply_quality
from meterflow.session import new_workspace_path
from meterflow.sources.inputs import read_table


def _read_serving(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "serving_readings")


def _read_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "lake_readings")


def outage_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive all-zero readings into outages with start, end and restoration times."""
    return outages.find_outages(_read_serving(spark, data_dir))


def transformer_uptime(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transformer's daily uptime as a percentage of observed time."""
    return outages.daily_uptime(_read_serving(spark, data_dir))


def shared_outage_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group transformers with simultaneous outages, which suggest a shared feeder."""
    return outages.infer_feeder_groups(
        _read_serving(spark, data_dir), read_table(spark, data_dir, "gateways")
    )


def power_quality_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each gateway's daily voltage, frequency and harmonic quality."""
    return supply_quality.daily_quality(_read_serving(spark, data_dir))


def voltage_excursions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of undervoltage or overvoltage for each gateway."""
    return supply_quality.find_voltage_excursions(_read_serving(spark, data_dir))


def unbalance_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare one-sided and two-sided voltage unbalance to show breaches that the one-sided metric misses."""
    return supply_quality.compare_unbalance(_read_serving(spark, data_dir))


def voltage_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the low, median and high voltage percentiles per gateway and phase."""
    return supply_quality.estimate_voltage_percentiles(_read_serving(spark, data_dir))


def voltage_drop_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of voltage on current per phase to identify weak transformers."""
    return supply_quality.fit_voltage_drop(_read_serving(spark, data_dir))


def reading_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """List time series gaps in the serving table and count the readings recoverable from the lake."""
    return data_health.find_gaps(
        _read_serving(spark, data_dir), _read_lake(spark, data_dir)
    )


def stuck_meter_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods in which a meter repeatedly reported identical voltages."""
    return data_health.find_stuck_meters(_read_serving(spark, data_dir))


def silent_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """List enabled sites that have sent no readings to the lake for over an hour."""
    return data_health.find_silent_sites(
        _read_lake(spark, data_dir), read_table(spark, data_dir, "sites")
    )


def reversed_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find phases with a reversed current sensor, using lake readings because enrichment masks the fault."""
    return data_health.find_reversed_sensors(_read_lake(spark, data_dir))


def reporting_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each gateway's actual reporting interval and the correction factor for its ten-minute energy values."""
    return data_health.infer_reporting_intervals(_read_serving(spark, data_dir))


def lake_serving_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the lake with the serving table by gateway and day."""
    return data_health.reconcile_readings(
        _read_lake(spark, data_dir), _read_serving(spark, data_dir)
    )


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of device-to-lake ingestion latency."""
    return data_health.summarize_ingest_delays(_read_lake(spark, data_dir))


def distinct_readings_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save a sketch per ingestion date, and estimate distinct reading and gateway counts from the sketches alone."""
    sketches = data_health.sketch_table(
        spark, new_workspace_path(spark, "distinct_readings_estimate")
    )
    sketches.append(data_health.build_daily_sketches(_read_lake(spark, data_dir)))
    return data_health.estimate_distinct_counts(sketches.read())
