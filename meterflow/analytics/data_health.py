"""Data quality checks for the completeness, timeliness and plausibility of readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.analytics.supply_quality import PERCENTILE_ACCURACY
from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    MAX_STEP_MICROS,
    as_local_time,
    micros_to_minutes,
    select_time_series,
)
from meterflow.functions.clock import (
    HOUR_SECONDS,
    LOCAL_ZONE,
    MICROS_PER_SECOND,
    MINUTE_SECONDS,
    utc_date,
    instant_to_ntz,
)
from meterflow.functions.numbers import finite, magnitude
from meterflow.functions.power import has_all_voltages, is_dead, phase_magnitudes
from meterflow.operators.dedupe import has_non_null_key
from meterflow.operators.series import SLICE_SECONDS, find_runs, with_lag_lead
from meterflow.schemas import ACTIVE_POWERS, LAKE_KEY, PHASES, SERVING_KEY, VOLTAGES
from meterflow.session import checkpoint_dataframe
from meterflow.sources.tables import BatchTable

# Maximum device-to-lake latency. A backfill could miss readings that arrive later than this.
MAX_INGEST_DELAY_SECONDS = 180

# Log2 of the number of HyperLogLog buckets. Gives a standard error below 1% with an 8 KiB sketch.
HLL_PRECISION = 14


def find_gaps(
    serving: DataFrame,
    lake: DataFrame,
    zone: str = LOCAL_ZONE,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Find gaps in each gateway's serving data and count the distinct timestamps recoverable from the lake.

    Avoids a range join by unioning the timestamps of both tables and forward-filling the latest serving timestamp.
    """
    lake_time = F.unix_micros(F.from_utc_timestamp("ts", zone))
    lake_times = lake.filter(has_non_null_key(LAKE_KEY)).select(
        *GATEWAY_KEY, lake_time.alias("t")
    )
    serving_times = select_time_series(serving).withColumn("stored_t", F.col("t"))
    # Serving rows sort first on ties, so a lake row is new if and only if the previous row has an earlier timestamp.
    is_lake_row = F.col("stored_t").isNull()
    all_times = serving_times.unionByName(lake_times, True).withColumn(
        "place", 2 * F.col("t") + is_lake_row.cast("int")
    )
    is_new = is_lake_row & (F.col("previous_t") < F.col("t"))
    intervals = (
        with_lag_lead(
            all_times,
            GATEWAY_KEY,
            "place",
            previous=["t", "stored_t"],
            slice_seconds=2 * slice_seconds,
        )
        .filter(
            is_new | (F.col("stored_t") - F.col("previous_stored_t") > MAX_STEP_MICROS)
        )
        .groupBy(*GATEWAY_KEY, F.col("previous_stored_t").alias("start"))
        .agg(F.max("stored_t").alias("end"), F.count_if(is_new).alias("recoverable"))
    )
    duration = F.col("end") - F.col("start")
    return intervals.filter(duration > MAX_STEP_MICROS).select(
        *GATEWAY_KEY,
        as_local_time("start", "gap_start"),
        as_local_time("end", "gap_end"),
        micros_to_minutes(duration).alias("gap_minutes"),
        "recoverable",
    )


def find_stuck_meters(
    serving: DataFrame, min_readings: int = 4, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Find periods in which a live meter repeated exactly the same three voltages."""
    readings = select_time_series(
        serving, voltages=F.when(has_all_voltages() & ~is_dead(), F.struct(*VOLTAGES))
    )
    runs = find_runs(
        readings, GATEWAY_KEY, "t", F.col("voltages"), slice_seconds=slice_seconds
    )
    stuck_runs = runs.filter(F.col("readings") >= min_readings)
    return stuck_runs.select(
        *GATEWAY_KEY,
        as_local_time("start", "start_ts"),
        as_local_time("end", "end_ts"),
        "readings",
        "state.*",
    )


def find_silent_sites(
    lake: DataFrame, sites: DataFrame, max_silence_seconds: int = HOUR_SECONDS
) -> DataFrame:
    """Find enabled sites that have never reported or have been silent for more than ``max_silence_seconds``.

    Silence is measured up to the lake's latest ingest time. Threshold alarms miss an offline gateway because its
    windows have no samples.
    """
    max_ingest_time = F.max(F.unix_micros("timestamp_extracted"))
    last_seen = checkpoint_dataframe(
        lake.groupBy(*GATEWAY_KEY).agg(max_ingest_time.alias("heard"))
    )
    (as_of_micros,) = last_seen.agg(F.max("heard")).first()
    silence_micros = F.lit(as_of_micros).cast("bigint") - F.col("heard")
    return (
        sites.filter("enabled is not false")
        .join(last_seen, GATEWAY_KEY, "left")
        .filter(
            silence_micros.isNull()
            | (silence_micros > max_silence_seconds * MICROS_PER_SECOND)
        )
        .withColumns(
            {
                "last_heard": F.timestamp_micros("heard"),
                "silent_minutes": micros_to_minutes(silence_micros),
            }
        )
        .select(*GATEWAY_KEY, "tier", "last_heard", "silent_minutes")
    )


def find_reversed_sensors(lake: DataFrame) -> DataFrame:
    """Find days on which a phase had mostly negative active power, which indicates a reversed current sensor.

    Enrichment takes absolute values, which masks the fault in the serving table, but the meter's own totals stay wrong.
    """
    phase_counts = [
        F.struct(
            F.lit(phase).alias("phase"),
            F.count_if(magnitude(name) > 0).alias("readings"),
            F.count_if(finite(name) < 0).alias("negative_readings"),
        )
        for phase, name in zip(PHASES, ACTIVE_POWERS)
    ]
    by_day = lake.filter(has_non_null_key(LAKE_KEY)).groupBy(
        *GATEWAY_KEY, utc_date(F.col("ts")).alias("reading_date")
    )
    daily_counts = by_day.agg(F.array(*phase_counts).alias("phases")).select(
        *GATEWAY_KEY, "reading_date", F.inline("phases")
    )
    return daily_counts.filter("2 * negative_readings > readings")


def infer_reporting_intervals(
    serving: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Infer each gateway's reporting interval as the mean of the intervals that round to the modal number of seconds.

    Ties go to the shortest interval. The stored ``energy`` assumes a ten-minute interval, and ``energy_factor`` is
    the multiplier that would correct it.
    """
    lagged = with_lag_lead(
        select_time_series(serving),
        GATEWAY_KEY,
        "t",
        previous=["t"],
        slice_seconds=slice_seconds,
    )
    interval_seconds = (F.col("t") - F.col("previous_t")) / MICROS_PER_SECOND
    gateway_intervals = (
        lagged.filter("previous_t is not null")
        .groupBy(*GATEWAY_KEY, F.floor(interval_seconds + 0.5))
        .agg(F.count("*").alias("count"), F.avg(interval_seconds).alias("seconds"))
        .groupBy(*GATEWAY_KEY)
        .agg(
            F.min_by("seconds", F.struct(-F.col("count"), "seconds")).alias(
                "interval_seconds"
            ),
            F.sum("count").alias("steps"),
            F.max("count").alias("regular_steps"),
        )
    )
    return gateway_intervals.withColumn(
        "energy_factor", F.col("interval_seconds") / (10 * MINUTE_SECONDS)
    )


def reconcile_readings(
    lake: DataFrame, serving: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count voltage matches, mismatches, lake-only readings and serving-only readings per gateway and day."""
    deduplicated_lake = (
        lake.filter(has_non_null_key(LAKE_KEY))
        .groupBy("gateway_serial", instant_to_ntz(F.col("ts"), zone).alias("local_ts"))
        .agg(
            F.array(
                *(F.min_by(magnitude(name), "reading_id") for name in VOLTAGES)
            ).alias("in_lake")
        )
    )
    serving_readings = serving.select(
        *SERVING_KEY, F.array(*phase_magnitudes(VOLTAGES)).alias("in_serving")
    )
    lake_voltages = F.col("in_lake")
    serving_voltages = F.col("in_serving")
    return (
        deduplicated_lake.join(serving_readings, list(SERVING_KEY), "full")
        .groupBy("gateway_serial", F.col("local_ts").cast("date").alias("local_date"))
        .agg(
            F.count_if(lake_voltages == serving_voltages).alias("same_voltages"),
            F.count_if(lake_voltages != serving_voltages).alias("other_voltages"),
            F.count_if(serving_voltages.isNull()).alias("lake_only"),
            F.count_if(lake_voltages.isNull()).alias("serving_only"),
        )
    )


def summarize_ingest_delays(
    lake: DataFrame, max_delay_seconds: int = MAX_INGEST_DELAY_SECONDS
) -> DataFrame:
    """Return counts of late and future-dated readings, and approximate delay percentiles, per ingest date."""
    delay = (
        F.unix_micros("timestamp_extracted") - F.unix_micros("ts")
    ) / MICROS_PER_SECOND
    counts = {
        "readings": F.count("*"),
        "over_allowance": F.count_if(delay > max_delay_seconds),
        "from_future": F.count_if(delay < 0),
    }
    by_day = lake.filter("ts is not null").groupBy("date_extracted")
    return by_day.agg(
        *(count.alias(name) for name, count in counts.items()),
        F.percentile_approx(delay, [0.5, 0.9, 0.99], PERCENTILE_ACCURACY).alias("p"),
    ).selectExpr("date_extracted", *counts, "p[0] as p50", "p[1] as p90", "p[2] as p99")


def sketch_table(spark: SparkSession, path: str) -> BatchTable:
    """Return the table of persisted sketches. A date may have several rows, for example one per ingest batch."""
    return BatchTable(
        spark,
        path,
        "date_extracted string, row_count bigint, readings binary, gateways binary",
    )


def build_daily_sketches(lake: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of the readings and gateways for each ingest date."""
    return (
        lake.filter(has_non_null_key(LAKE_KEY))
        .groupBy("date_extracted")
        .agg(
            F.count("*").alias("row_count"),
            F.hll_sketch_agg(F.xxhash64(*LAKE_KEY), HLL_PRECISION).alias("readings"),
            F.hll_sketch_agg(F.xxhash64("gateway_serial"), HLL_PRECISION).alias(
                "gateways"
            ),
        )
    )


def estimate_distinct_counts(
    sketches: DataFrame, first_day: str | None = None, last_day: str | None = None
) -> DataFrame:
    """Estimate distinct readings and gateways per day of an inclusive ``yyyyMMdd`` range, plus an ``(all)`` total."""
    ingest_date = F.col("date_extracted")
    totals = (
        sketches.filter(
            ingest_date.between(first_day or ingest_date, last_day or ingest_date)
        )
        .rollup(ingest_date)
        .agg(
            F.sum("row_count").alias("row_count"),
            F.hll_sketch_estimate(F.hll_union_agg("readings")).alias(
                "distinct_readings"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("gateways")).alias(
                "distinct_gateways"
            ),
        )
    )
    return totals.fillna("(all)", ["date_extracted"])
