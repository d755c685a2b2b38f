"""Outage reports. An outage appears as dead readings, in which all three voltages are 0."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.analytics.timeline import (
    GATEWAY_KEY,
    local_date,
    as_local_time,
    micros_to_minutes,
    select_time_series,
    with_duration,
)
from meterflow.functions.clock import QUARTER_HOUR_SECONDS, floor_micros
from meterflow.functions.power import is_dead
from meterflow.operators.graph import connected_components, link_by_shared_items
from meterflow.operators.series import SLICE_SECONDS, find_runs


def _find_dead_runs(serving: DataFrame, slice_seconds: int) -> DataFrame:
    readings = select_time_series(serving, dead=is_dead())
    return find_runs(
        readings,
        GATEWAY_KEY,
        "t",
        F.when(F.col("dead"), True),
        slice_seconds=slice_seconds,
    )


def find_outages(serving: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Find each run of dead readings and its restoration time. Only a live reading ends an outage, not a data gap."""
    return _find_dead_runs(serving, slice_seconds).select(
        *GATEWAY_KEY,
        as_local_time("start", "start_ts"),
        as_local_time("end", "end_ts"),
        "readings",
        as_local_time("after", "restored_ts"),
        micros_to_minutes(F.col("after") - F.col("start")).alias("outage_minutes"),
    )


def daily_uptime(serving: DataFrame, slice_seconds: int = SLICE_SECONDS) -> DataFrame:
    """Return the percentage of each day's observed time during which a transformer was live."""
    daily_minutes = (
        with_duration(select_time_series(serving, dead=is_dead()), slice_seconds)
        .groupBy(*GATEWAY_KEY, local_date())
        .agg(
            micros_to_minutes(F.sum("lasts")).alias("observed_minutes"),
            micros_to_minutes(
                F.sum(F.when(F.col("dead"), 0).otherwise(F.col("lasts")))
            ).alias("live_minutes"),
        )
    )
    return daily_minutes.withColumn(
        "uptime_pct", F.try_divide("live_minutes", "observed_minutes") * 100
    )


def infer_feeder_groups(
    serving: DataFrame, gateways: DataFrame, slice_seconds: int = SLICE_SECONDS
) -> DataFrame:
    """Group transformers into likely feeders by finding the connected components of simultaneous outages.

    Two gateways of the same company are linked if their outages start in the same 15-minute slot at least twice.
    A single dead reading is ignored because it is more likely a meter dropout.
    """
    outages = _find_dead_runs(serving, slice_seconds).filter("readings >= 2")
    company_outages = outages.join(
        gateways.filter("company_id is not null"), GATEWAY_KEY
    )
    slot = F.struct(
        "company_id", floor_micros(F.col("start"), QUARTER_HOUR_SECONDS).alias("slot")
    )
    links, edges = link_by_shared_items(
        company_outages.select(
            F.col("gateway_serial").alias("member"), slot.alias("item")
        ).distinct()
    )
    components = connected_components(edges)
    groups = components.groupBy("component").agg(
        F.min("member").alias("group_id"), F.count("*").alias("group_size")
    )
    memberships = (
        components.join(groups, "component")
        .join(links, "member")
        .withColumnRenamed("member", "gateway_serial")
    )
    return (
        serving.select(*GATEWAY_KEY)
        .distinct()
        .join(memberships, GATEWAY_KEY, "left")
        .select(
            *GATEWAY_KEY,
            F.coalesce("group_id", *GATEWAY_KEY).alias("group_id"),
            "group_size",
            "links",
        )
        .fillna({"group_size": 1, "links": 0})
    )
