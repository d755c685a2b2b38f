"""Reading validation and enrichment with load, energy, unbalance and transformer loading metrics.

The gateway table grows with the fleet, so joins to it have no broadcast hint. Spark broadcasts it while it is below
the broadcast threshold, and otherwise uses a shuffle join and splits the skewed partitions of hot gateways.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions import power
from meterflow.functions.clock import (
    LOCAL_ZONE,
    MINUTE_SECONDS,
    calendar_parts,
    floor_instant,
    instant_to_ntz,
)
from meterflow.functions.numbers import finite_or_zero, is_finite, magnitude
from meterflow.operators.dedupe import has_non_null_key, keep_last
from meterflow.operators.frames import decode_frames
from meterflow.schemas import (
    ACTIVE_POWERS,
    CALENDAR_COLUMNS,
    CORE_MEASURES,
    CURRENTS,
    DERIVED_METRICS,
    LAKE_KEY,
    PHASE_VALUES,
    POWER_FACTORS,
    REACTIVE_POWERS,
    SERVING_KEY,
    VOLTAGES,
)

# The metrics divide by the mean of each column group, so a reading is rejected if any group is all zeros.
_DIVISORS_BY_REJECT_REASON = {
    "zero_voltage": VOLTAGES,
    "zero_current": CURRENTS,
    "zero_power_factor": POWER_FACTORS,
}
VALIDATED_MEASURES = VOLTAGES + CURRENTS + POWER_FACTORS

# These columns keep their sign, but missing values are stored as 0.
_ZERO_FILLED_COLUMNS = (
    "line_current_overall_neutral",
    "apparent_power_overall_total",
    "frequency",
)


def filter_rated_gateways(gateways: DataFrame) -> DataFrame:
    """Return the gateways with a finite, positive transformer capacity."""
    rated = gateways.filter(
        is_finite("transformer_capacity") & (F.col("transformer_capacity") > 0)
    )
    return rated.select("gateway_serial", "asset_name", "transformer_capacity")


def reading_reject_reason() -> Column:
    """Return the reason for the first failed check on a reading's own columns, or null if all checks pass."""
    reject_reason = F.when(~has_non_null_key(LAKE_KEY), "no_key")
    for reason, columns in _DIVISORS_BY_REJECT_REASON.items():
        reject_reason = reject_reason.when(
            power.total(power.phase_magnitudes(columns)) == 0, reason
        )
    return reject_reason


def validate_messages(
    messages: DataFrame, gateways: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Decode parsed messages, join transformer details and add ``reject_reason``, which is null for valid rows.

    A message with no frame rows is rejected as ``bad_message`` with row number -1.
    """
    readings = decode_frames(messages, measures).join(
        _select_transformers(gateways), "gateway_serial", "left"
    )
    reject_reason = F.coalesce(
        F.when(F.col("row_no").isNull(), "bad_message"),
        reading_reject_reason(),
        F.when(F.col("transformer_capacity").isNull(), "zero_capacity"),
    )
    return readings.withColumns(
        {"reject_reason": reject_reason, "row_no": F.coalesce("row_no", F.lit(-1))}
    )


def enrich(valid_readings: DataFrame, time_zone: str = LOCAL_ZONE) -> DataFrame:
    """Clean the measures of valid readings and add derived metrics, local time and calendar columns."""
    cleaned = valid_readings.withColumns(
        {name: finite_or_zero(name) for name in _ZERO_FILLED_COLUMNS}
    )
    return _with_local_time(_with_load_metrics(_with_phase_metrics(cleaned)), time_zone)


def recompute_metrics(
    lake_readings: DataFrame, gateways: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Recompute the derived metrics for each reading in the lake from its latest valid record.

    Invalid records are dropped before deduplication so that a bad redelivery can't replace a good reading. Only five
    metrics per reading are shuffled, and the join runs afterwards so that the shuffle is by reading, not by gateway.
    """
    valid_readings = _with_phase_metrics(
        lake_readings.filter(reading_reject_reason().isNull())
    )
    latest = keep_last(valid_readings, LAKE_KEY, ["reading_id"]).join(
        _select_transformers(gateways), "gateway_serial"
    )
    return _with_local_time(_with_load_metrics(latest), time_zone).select(
        *SERVING_KEY, "reading_id", "asset_name", *CALENDAR_COLUMNS, *DERIVED_METRICS
    )


def summarise_deliveries(
    validated: DataFrame, batch_seconds: int = MINUTE_SECONDS
) -> DataFrame:
    """Count messages, failures and readings per delivery batch, by default a one-minute window of arrival time.

    ``processed`` counts a reading once per message that contained it, and ``distinct_keys`` counts it once per batch.
    """
    reject_reason = F.col("reject_reason")
    count_columns = ["messages", "bad_messages", "rejected_rows"]
    delivery_key = [
        F.when(reject_reason.isNull(), F.col(name)).alias(name)
        for name in (*LAKE_KEY, "seq")
    ]
    batch_start = floor_instant(F.col("arrived_at"), batch_seconds).alias("batch_start")
    per_delivery = validated.groupBy(batch_start, *delivery_key).agg(
        F.count_if("opens_message").alias("messages"),
        F.count_if(reject_reason == "bad_message").alias("bad_messages"),
        F.count_if(reject_reason != "bad_message").alias("rejected_rows"),
    )
    per_reading = per_delivery.groupBy("batch_start", *LAKE_KEY).agg(
        *(F.sum(name).alias(name) for name in count_columns),
        F.count("seq").alias("processed")
    )
    return per_reading.groupBy("batch_start").agg(
        *(F.sum(name).alias(name) for name in (*count_columns, "processed")),
        F.count("ts").alias("distinct_keys")
    )


def _select_transformers(gateways: DataFrame) -> DataFrame:
    valid_gateways = gateways.filter(
        is_finite("transformer_capacity") & (F.col("transformer_capacity") != 0)
    )
    return valid_gateways.select("gateway_serial", "asset_name", "transformer_capacity")


def _with_phase_metrics(readings: DataFrame) -> DataFrame:
    def to_columns(names: Sequence[str]) -> list[Column]:
        return [F.col(name) for name in names]

    return readings.withColumns(
        {name: magnitude(name) for name in PHASE_VALUES}
    ).withColumns(
        {
            "load_kw": power.total(to_columns(ACTIVE_POWERS)),
            "reactive_power_overall": power.total(to_columns(REACTIVE_POWERS)),
            "power_factor_overall": power.total(to_columns(POWER_FACTORS)) / 3,
            "voltage_unbalance_factor": power.upper_unbalance(to_columns(VOLTAGES)),
            "current_unbalance_factor": power.upper_unbalance(to_columns(CURRENTS)),
        }
    )


def _with_load_metrics(readings: DataFrame) -> DataFrame:
    load = F.col("load_kw")
    kva = F.try_divide(load, "power_factor_overall")
    return readings.withColumns(
        {
            "energy": power.ten_minute_energy(load),
            "distributed_electricity": power.one_minute_energy(load),
            "transformer_load_percentage": power.loading_pct(
                kva, F.col("transformer_capacity")
            ),
        }
    )


def _with_local_time(readings: DataFrame, time_zone: str) -> DataFrame:
    return readings.withColumn(
        "local_ts", instant_to_ntz(F.col("ts"), time_zone)
    ).withColumns(calendar_parts(F.col("local_ts")))
