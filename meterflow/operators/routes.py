"""Routing rules of the message broker. A device's messages reach the raw stream only if it has a rule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.sites import CRITICAL, is_active_in_tier

# Rule names and topics consist of these prefixes followed by the device serial.
RULE_PREFIX = "write_to_kinesis_data_stream_"
TOPIC_PREFIX = "meters/"


def with_route(
    messages_df: DataFrame, rules_df: DataFrame, topic_prefix: str = TOPIC_PREFIX
) -> DataFrame:
    """Add ``stream_key``: the device serial if the topic exactly matches a device with a rule, otherwise null."""
    serial = F.substr("rule_name", F.lit(len(RULE_PREFIX) + 1))
    routes_df = (
        rules_df.filter(F.col("rule_name").startswith(RULE_PREFIX))
        .select("rule_name")
        .distinct()
    )
    topics_df = routes_df.select(
        F.concat(F.lit(topic_prefix), serial).alias("topic"), serial.alias("stream_key")
    )
    return messages_df.join(topics_df, "topic", "left")


def compute_route_changes(sites_df: DataFrame, rules_df: DataFrame) -> DataFrame:
    """Return the rules to ``create`` or ``delete`` so that a listed site streams exactly when enabled and critical."""
    desired_df = sites_df.select(
        "gateway_serial",
        F.concat(F.lit(RULE_PREFIX), "gateway_serial").alias("rule_name"),
        is_active_in_tier(CRITICAL).alias("streams"),
    )
    existing_df = (
        rules_df.select("rule_name").distinct().withColumn("routed", F.lit(True))
    )
    return (
        desired_df.join(existing_df, "rule_name", "left")
        .filter(F.col("streams") != F.col("routed").isNotNull())
        .select(
            "gateway_serial",
            F.when(F.col("streams"), "create").otherwise("delete").alias("action"),
            "rule_name",
        )
    )


def apply_route_changes(rules_df: DataFrame, changes_df: DataFrame) -> DataFrame:
    """Return the rule names after applying the changes. Rules with no matching change are preserved."""
    merged_df = (
        rules_df.select("rule_name").distinct().join(changes_df, "rule_name", "full")
    )
    return merged_df.filter(~F.col("action").eqNullSafe("delete")).select("rule_name")
