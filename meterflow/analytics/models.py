"""Per-transformer load models. Each model is a DataFrame, so it scales with the fleet."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions import power
from meterflow.functions.clock import (
    HOUR_SECONDS,
    LOCAL_ZONE,
    floor_ntz,
    instant_to_ntz,
)
from meterflow.schemas import CURRENTS, POWER_FACTORS, VOLTAGES

# Minimum sample size and standard deviation for a baseline, and the absolute z-score above which load is anomalous.
MIN_BASELINE_READINGS = 4
MIN_DEVIATION_KW = 0.001
ANOMALY_LIMIT = 3

# Kernel weight of an adjacent hour of the day in the forecast.
NEIGHBOUR_WEIGHT = 0.05


def is_before(local_time: datetime) -> Column:
    """Return whether a reading was taken before the given wall-clock time."""
    return F.col("local_ts") < F.lit(local_time.isoformat()).cast("timestamp_ntz")


def aggregate_hourly_load(serving: DataFrame) -> DataFrame:
    """Average the positive load readings per gateway and clock hour into ``actual_kw``."""
    return (
        serving.select("gateway_serial", "local_ts", power.load_kw().alias("load"))
        .filter("load > 0")
        .groupBy(
            "gateway_serial",
            floor_ntz(F.col("local_ts"), HOUR_SECONDS).alias("hour_start"),
        )
        .agg(F.avg("load").alias("actual_kw"))
    )


def train_forecast(serving: DataFrame) -> DataFrame:
    """Fit each gateway's ``hourly_kw`` for the 24 hours of the day using circular kernel regression.

    Weights decay geometrically with the distance in hours. An observed hour is forecast almost entirely from its own
    history, and an unobserved hour from the nearest observed ones.
    """
    history = (
        aggregate_hourly_load(serving)
        .groupBy("gateway_serial", F.hour("hour_start").alias("hour"))
        .agg(F.count("*").alias("days"), F.sum("actual_kw").alias("total"))
        .groupBy("gateway_serial")
        .agg(
            F.sum("days").alias("training_hours"),
            F.sort_array(F.collect_list(F.struct("hour", "days", "total"))).alias(
                "hours"
            ),
        )
    )

    def estimate_load(hour: Column) -> Column:
        def weighted_sum(field: str) -> Column:
            def accumulate(acc: Column, observation: Column) -> Column:
                distance = F.least(
                    F.pmod(hour - observation["hour"], 24),
                    F.pmod(observation["hour"] - hour, 24),
                )
                return acc + observation[field] * F.pow(NEIGHBOUR_WEIGHT, distance)

            return F.aggregate("hours", F.lit(0.0), accumulate)

        # Round off floating-point noise, which depends on the order in which tasks finish.
        return F.round(weighted_sum("total") / weighted_sum("days"), 6)

    hourly_kw = F.transform(F.sequence(F.lit(0), F.lit(23)), estimate_load)
    return history.select(
        "gateway_serial", "training_hours", hourly_kw.alias("hourly_kw")
    )


def forecast(hours: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted_kw`` to rows with a gateway and an ``hour_start``. Gateways without a model are dropped."""
    predicted = F.get("hourly_kw", F.hour("hour_start"))
    return (
        hours.join(model, "gateway_serial")
        .withColumn("predicted_kw", predicted)
        .drop("hourly_kw")
    )


def train_baselines(serving: DataFrame) -> DataFrame:
    """Compute mean load and sample stddev per gateway and hour of the day, dropping sparse or near-constant groups."""
    baselines = (
        serving.select(
            "gateway_serial",
            F.hour("local_ts").alias("local_hour"),
            power.load_kw().alias("load"),
        )
        .filter("load > 0")
        .groupBy("gateway_serial", "local_hour")
        .agg(
            F.count("*").alias("readings"),
            F.avg("load").alias("expected_kw"),
            F.stddev("load").alias("deviation_kw"),
        )
    )
    return baselines.filter(
        (F.col("readings") >= MIN_BASELINE_READINGS)
        & (F.col("deviation_kw") > MIN_DEVIATION_KW)
    )


def score_anomalies(
    readings: DataFrame, baselines: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the z-score of each frame row's load against its baseline. The score is null if there is no baseline."""
    id_cols = ["seq", "row_no", "gateway_serial", "ts"]
    hour = F.hour(instant_to_ntz(F.col("ts"), zone))
    loads = readings.select(
        *id_cols, power.load_kw().alias("load_kw"), hour.alias("local_hour")
    )
    z_score = F.round(
        (F.col("load_kw") - F.col("expected_kw")) / F.col("deviation_kw"), 6
    )
    joined = loads.join(baselines, ["gateway_serial", "local_hour"], "left")
    return joined.select(
        *id_cols, "load_kw", "expected_kw", z_score.alias("score")
    ).withColumn("is_anomaly", F.abs("score") > ANOMALY_LIMIT)


def score_power_balance(readings: DataFrame, tolerance_pct: float = 10.0) -> DataFrame:
    """Check each frame row's load against the power implied by its voltages, currents and power factors.

    No training is required. A mismatch indicates a wrong sensor ratio, a missing channel or a corrupt value.
    """
    phases = zip(
        *(
            power.phase_magnitudes(columns)
            for columns in (VOLTAGES, CURRENTS, POWER_FACTORS)
        )
    )
    implied_kw = (
        power.total(
            [volts * amps * power_factor for volts, amps, power_factor in phases]
        )
        / 1000
    )
    loads = readings.select(
        "seq",
        "row_no",
        "gateway_serial",
        "ts",
        power.load_kw().alias("load_kw"),
        implied_kw.alias("predicted_kw"),
    )
    mismatch = F.try_divide(
        F.abs(F.col("load_kw") - F.col("predicted_kw")),
        F.greatest("load_kw", "predicted_kw"),
    )
    scored = loads.withColumn("mismatch_pct", F.coalesce(mismatch * 100, F.lit(0.0)))
    return scored.withColumn("is_suspect", F.col("mismatch_pct") > tolerance_pct)


def save_model(model: DataFrame, path: str) -> None:
    """Write a forecast model or baselines as Parquet. The path must not already exist."""
    model.write.parquet(path)


def load_model(spark: SparkSession, path: str) -> DataFrame:
    """Read a saved model for reuse without retraining."""
    return spark.read.parquet(path)
