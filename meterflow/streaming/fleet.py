"""Live fleet views maintained from the stream of lake readings. Late-arriving readings are never dropped."""

import sys

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from meterflow.functions import power
from meterflow.functions.clock import (
    QUARTER_HOUR_SECONDS,
    floor_instant,
    shift,
    utc_date,
    utc_day_stamp,
)
from meterflow.functions.numbers import exceeds
from meterflow.operators.dedupe import has_non_null_key, keep_first
from meterflow.operators.enrichment import filter_rated_gateways
from meterflow.operators.series import merge_intervals
from meterflow.schemas import INPUT_SCHEMAS, LAKE_KEY
from meterflow.session import cached
from meterflow.sources.inputs import (
    Dimension,
    Pace,
    Source,
    resolve_dimension,
    read_stream,
)
from meterflow.sources.tables import KeyedTable, utc_day_partitioning
from meterflow.streaming.batches import start_foreach_batch

OUTAGE_GAP_SECONDS = QUARTER_HOUR_SECONDS


def _read_keyed_readings(
    spark: SparkSession, source: Source, trigger: Pace
) -> DataFrame:
    """Stream readings with a non-null key, deriving ``date_extracted``, which a partitioned lake's files omit."""
    readings = read_stream(spark, source, "lake_readings", trigger).filter(
        has_non_null_key(LAKE_KEY)
    )
    ingest_date = F.coalesce(
        "date_extracted", utc_day_stamp(F.col("timestamp_extracted"))
    )
    return readings.withColumn("date_extracted", ingest_date)


def unique_reading_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of deduplicated readings, partitioned by measurement date."""
    return KeyedTable(
        spark,
        output_path,
        INPUT_SCHEMAS["lake_readings"],
        LAKE_KEY,
        **utc_day_partitioning("ts"),
    )


def start_deduplication(
    spark: SparkSession,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Deduplicate the stream, keeping the first occurrence of each reading.

    Duplicates may arrive days apart and device clocks may be years off, which rules out a watermark. Instead, each
    batch is checked against the output rows in the time ranges it covers.
    """
    unique_readings = unique_reading_table(spark, output_path)

    def process_batch(readings: DataFrame, label: str) -> None:
        with cached(keep_first(readings, LAKE_KEY, ["reading_id"])) as deduplicated:
            unique_readings.insert_new(deduplicated, label)

    return start_foreach_batch(
        _read_keyed_readings(spark, source, trigger), process_batch, checkpoint, trigger
    )


def status_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the table of each gateway's latest reading."""
    schema = "gateway_serial string, ts timestamp, reading_id bigint, load_kw double, is_dead boolean"
    return KeyedTable(spark, output_path, schema, ["gateway_serial"])


def start_status_tracking(
    spark: SparkSession,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Track each gateway's latest reading, ignoring future-dated ones. The state is one row per gateway."""
    reading = F.struct(
        "ts",
        "reading_id",
        power.load_kw().alias("load_kw"),
        power.is_dead().alias("is_dead"),
    )
    latest_readings = (
        _read_keyed_readings(spark, source, trigger)
        .filter("ts <= timestamp_extracted")
        .groupBy("gateway_serial")
        .agg(F.max(reading).alias("reading"))
        .select("gateway_serial", "reading.*")
    )
    status = status_table(spark, output_path)

    def process_batch(updates: DataFrame, _label: str) -> None:
        # Updates are idempotent. Writing without a label means the batch always runs, so its state is committed.
        status.append(updates.withColumn("change", F.lit("update")))

    return start_foreach_batch(
        latest_readings, process_batch, checkpoint, trigger, "update"
    )


def outage_session_table(spark: SparkSession, output_path: str) -> KeyedTable:
    """Return the outage table, partitioned by end date so that new readings only affect the latest partitions."""
    schema = (
        "gateway_serial string, start_ts timestamp, end_ts timestamp, readings bigint"
    )
    return KeyedTable(
        spark,
        f"{output_path}/sessions",
        schema,
        ["gateway_serial", "end_ts"],
        **utc_day_partitioning("end_ts"),
    )


def start_outage_sessions(
    spark: SparkSession,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
    gap_seconds: int = OUTAGE_GAP_SECONDS,
) -> StreamingQuery:
    """Sessionize dead readings at most ``gap_seconds`` apart into outages. A late reading may merge two outages."""
    schema = "gateway_serial string, ts timestamp"
    seen_keys = KeyedTable(
        spark,
        f"{output_path}/dead_times",
        schema,
        LAKE_KEY,
        **utc_day_partitioning("ts"),
    )
    sessions = outage_session_table(spark, output_path)

    def read_candidate_sessions(new_readings: DataFrame) -> DataFrame:
        lower_bound = shift(F.min("ts"), -gap_seconds)
        upper_bound = shift(F.max("ts"), gap_seconds)
        min_date, min_micros, max_micros = new_readings.agg(
            utc_date(lower_bound),
            F.unix_micros(lower_bound),
            F.unix_micros(upper_bound),
        ).first()
        if min_micros is None:
            return sessions.read([])
        candidates = sessions.read(
            [day for day in sessions.days() if day >= str(min_date)],
            [(min_micros, sys.maxsize)],
        )
        return candidates.filter(F.unix_micros("start_ts") <= max_micros)

    def process_batch(dead_readings: DataFrame, label: str) -> None:
        new_readings = seen_keys.read_batch(
            seen_keys.insert_new(dead_readings.distinct(), label)
        )
        sessions.append(
            lambda: _compute_session_changes(
                read_candidate_sessions(new_readings), new_readings, gap_seconds
            ),
            label,
        )

    dead_readings = (
        _read_keyed_readings(spark, source, trigger)
        .filter(power.is_dead())
        .select(*LAKE_KEY)
    )
    return start_foreach_batch(dead_readings, process_batch, checkpoint, trigger)


def _compute_session_changes(
    sessions: DataFrame, new_readings: DataFrame, gap_seconds: int
) -> DataFrame:
    """Return the changes that merge new dead readings into their gateways' existing sessions.

    Readings in the same ``gap_seconds`` time bucket always share a session, so they are pre-aggregated to one
    interval per gateway and bucket.
    """
    new_intervals = new_readings.groupBy(
        "gateway_serial", floor_instant(F.col("ts"), gap_seconds).alias("slice")
    ).agg(
        F.min("ts").alias("start_ts"),
        F.max("ts").alias("end_ts"),
        F.count("*").alias("readings"),
    )
    existing = sessions.join(
        new_readings.select("gateway_serial").distinct(), "gateway_serial", "left_semi"
    )
    intervals = new_intervals.unionByName(
        existing, allowMissingColumns=True
    ).withColumns(
        {
            "is_new": F.col("slice").isNotNull(),
            "start": F.unix_micros("start_ts"),
            "end": F.unix_micros("end_ts"),
        }
    )
    session_window = Window.partitionBy("gateway_serial", "session")
    # A merged session takes the key of its last interval. Other existing sessions merged into it are deleted.
    is_last = F.col("end") == F.max("end").over(session_window)
    change_type = (
        F.when(is_last & F.col("is_new"), "insert")
        .when(is_last, "update")
        .when(~F.col("is_new"), "delete")
    )
    merged = merge_intervals(
        intervals, ["gateway_serial"], "start", "end", gap_seconds
    ).select(
        "gateway_serial",
        F.min("start_ts").over(session_window).alias("start_ts"),
        "end_ts",
        F.sum("readings").over(session_window).alias("readings"),
        F.when(F.max("is_new").over(session_window), change_type).alias("change"),
    )
    return merged.filter("change is not null")


def _peak_table(spark: SparkSession, output_path: str) -> KeyedTable:
    schema = "gateway_serial string, window_start timestamp, peak_loading_pct double"
    return KeyedTable(
        spark,
        output_path,
        schema,
        ["gateway_serial", "window_start"],
        **utc_day_partitioning("window_start"),
    )


def read_peak_loading(spark: SparkSession, output_path: str) -> DataFrame:
    """Return each transformer's peak loading per one-hour sliding window, with an ``overloaded`` flag."""
    peaks = _peak_table(spark, output_path).read()
    return peaks.withColumn(
        "overloaded", exceeds(F.col("peak_loading_pct"), power.RATED_LOADING_PCT)
    )


def start_peak_loading(
    spark: SparkSession,
    gateways: Dimension,
    source: Source,
    output_path: str,
    checkpoint: str,
    trigger: Pace = Pace(),
) -> StreamingQuery:
    """Track peak loading over one-hour windows that slide every 15 minutes.

    Readings are pre-aggregated to one peak per 15 minutes before they are joined and expanded into their four windows.
    """
    peaks = _peak_table(spark, output_path)

    def process_batch(readings: DataFrame, label: str) -> None:
        loading = power.loading_pct(F.col("kva"), F.col("transformer_capacity"))
        window_peaks = (
            readings.groupBy(
                "gateway_serial",
                floor_instant(F.col("ts"), QUARTER_HOUR_SECONDS).alias("quarter"),
            )
            .agg(F.max("kva").alias("kva"))
            .filter("kva is not null")
            .join(filter_rated_gateways(resolve_dimension(gateways)), "gateway_serial")
            .groupBy(
                "gateway_serial",
                F.window("quarter", "1 hour", "15 minutes")["start"].alias(
                    "window_start"
                ),
            )
            .agg(F.max(loading).alias("peak_loading_pct"))
        )
        with cached(window_peaks):
            peaks.accumulate(window_peaks, label, peak_loading_pct=F.max)

    loads = _read_keyed_readings(spark, source, trigger).select(
        *LAKE_KEY, power.load_kva().alias("kva")
    )
    return start_foreach_batch(loads, process_batch, checkpoint, trigger)
