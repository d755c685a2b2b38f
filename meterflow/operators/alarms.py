"""Threshold alarms on five-minute metric averages.

Samples are aggregated to one row per metric, gateway and window before the join with rules, so downstream data
volume is bounded by the number of windows rather than by a gateway's reporting rate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import LOCAL_ZONE, floor_instant, shift, instant_to_ntz
from meterflow.functions.numbers import exceeds, is_finite
from meterflow.operators.sites import NON_CRITICAL

PERIOD_SECONDS = 300
ALARM = "ALARM"
OK = "OK"
NO_DATA = "INSUFFICIENT_DATA"

WINDOW_KEY = ("metric_name", "gateway_serial", "window_start")
EVENT_KEY = ("alarm_name", "gateway_serial", "window_start")


def aggregate_windows(
    samples: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Count and sum the finite samples per metric, gateway and epoch-aligned window."""
    return (
        samples.filter(F.col("gateway_serial").isNotNull() & is_finite("metric_value"))
        .groupBy(
            "metric_name",
            "gateway_serial",
            floor_instant(F.col("ts"), period_seconds).alias("window_start"),
        )
        .agg(F.count("*").alias("samples"), F.sum("metric_value").alias("total"))
    )


def apply_rules(totals: DataFrame, rules: DataFrame) -> DataFrame:
    """Return one row per rule and matching window, with ``mean_value``, ``fires`` and ``alarm_state``.

    A rule without a gateway is evaluated for each gateway independently. These fleet-wide rules are few and use only
    the metric as their join key, so they are joined separately from the many gateway-specific rules.
    """
    fleet_rules = rules.filter("gateway_serial is null").drop("gateway_serial")
    matched = totals.join(rules, ["metric_name", "gateway_serial"]).unionByName(
        totals.join(fleet_rules, "metric_name")
    )
    return (
        matched.withColumn("mean_value", F.col("total") / F.col("samples"))
        .withColumn("fires", exceeds(F.col("mean_value"), F.col("threshold")))
        .withColumn("alarm_state", F.when(F.col("fires"), ALARM).otherwise(OK))
    )


def evaluate_alarms(
    samples: DataFrame, rules: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Evaluate every rule on every window in which its metric has samples."""
    return apply_rules(aggregate_windows(samples, period_seconds), rules)


def build_alerts_by_tier(
    evaluations: DataFrame, sites: DataFrame, time_zone: str = LOCAL_ZONE
) -> DataFrame:
    """Build alerts from firing windows according to site tier.

    Non-critical sites get one ``daily`` summary per rule and local day. Others get one ``immediate`` alert per window.
    """
    firing = evaluations.filter("fires").join(
        sites.select("gateway_serial", "tier"), "gateway_serial", "left"
    )
    is_daily = F.col("tier").eqNullSafe(NON_CRITICAL)
    alert_groups = firing.groupBy(
        "alarm_name",
        "gateway_serial",
        F.when(is_daily, "daily").otherwise("immediate").alias("delivery"),
        instant_to_ntz(F.col("window_start"), time_zone)
        .cast("date")
        .alias("local_date"),
        F.when(~is_daily, F.col("window_start")).alias("own_window"),
    )
    return alert_groups.agg(*summary_aggregates()).drop("own_window")


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise a group of firing windows."""
    return [
        F.min("window_start").alias("first_window"),
        F.max("window_start").alias("last_window"),
        F.count("window_start").alias("firing_windows"),
        F.max("mean_value").alias("peak_value"),
    ]


def find_state_changes(
    evaluations: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return the windows whose state differs from the previous one. Empty windows count as ``INSUFFICIENT_DATA``."""
    window_spec = Window.partitionBy("alarm_name", "gateway_serial").orderBy(
        "window_start"
    )
    start = F.col("window_start")
    state = F.col("alarm_state")
    no_data = F.lit(NO_DATA)
    is_consecutive = F.lag(start).over(window_spec) == shift(start, -period_seconds)
    with_neighbours = evaluations.withColumns(
        {
            "previous": F.when(
                is_consecutive, F.lag(state).over(window_spec)
            ).otherwise(no_data),
            "goes_on": F.lead(start)
            .over(window_spec)
            .eqNullSafe(shift(start, period_seconds)),
        }
    )

    def build_transition(
        window_start: Column, old_state: Column, new_state: Column
    ) -> Column:
        return F.struct(
            window_start.alias("window_start"),
            old_state.alias("previous_state"),
            new_state.alias("alarm_state"),
        )

    start_transition = build_transition(start, F.col("previous"), state)
    end_transition = build_transition(
        shift(start, period_seconds), state, F.when(~F.col("goes_on"), no_data)
    )
    transitions = with_neighbours.select(
        "alarm_name",
        "gateway_serial",
        F.inline(F.array(start_transition, end_transition)),
    )
    return transitions.filter("previous_state <> alarm_state")


def audit_rules(
    samples: DataFrame, rules: DataFrame, period_seconds: int = PERIOD_SECONDS
) -> DataFrame:
    """Return each rule's evaluation counts and a verdict on how often it fires.

    The verdict is ``unknown_metric``, ``no_data``, ``never``, ``always`` or ``sometimes``.
    """
    per_gateway = (
        evaluate_alarms(samples, rules, period_seconds)
        .groupBy("alarm_name", "gateway_serial")
        .agg(F.count("*").alias("evaluated"), F.count_if("fires").alias("firing"))
    )
    per_rule = per_gateway.groupBy("alarm_name").agg(
        F.count("*").alias("gateway_count"),
        F.sum("evaluated").alias("evaluated_windows"),
        F.sum("firing").alias("firing_windows"),
    )
    count_columns = ["gateway_count", "evaluated_windows", "firing_windows"]
    metrics = (
        samples.select("metric_name").distinct().withColumn("published", F.lit(True))
    )
    verdict = (
        F.when(F.col("published").isNull(), "unknown_metric")
        .when(F.col("evaluated_windows") == 0, "no_data")
        .when(F.col("firing_windows") == 0, "never")
        .when(F.col("firing_windows") == F.col("evaluated_windows"), "always")
        .otherwise("sometimes")
    )
    audited = (
        rules.join(metrics, "metric_name", "left")
        .join(per_rule, "alarm_name", "left")
        .fillna(0, count_columns)
    )
    return audited.select("alarm_name", *count_columns, verdict.alias("verdict"))
