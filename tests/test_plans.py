"""Scalability checks on physical query plans: joins, shuffles, scans and partitioning."""

import re

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.functions.payloads import parse_json
from meterflow.operators.series import with_lag_lead
from meterflow.plans.catalog import discover_queries
from meterflow.sources.inputs import read_table
from meterflow.sources.serving import ServingTable
from tests.builders import serving_row, table

QUERIES = discover_queries()


def get_query_plan(df: DataFrame) -> str:
    return df.sparkSession._jvm.PythonSQLUtils.explainString(
        df._jdf.queryExecution(), "formatted"
    )


def nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


@pytest.fixture
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture
def without_broadcasts(spark):
    """Disable automatic broadcast joins, as if every table exceeded the size threshold."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


@pytest.mark.parametrize(
    "name",
    [
        "transformer_metrics",
        "enrich_run_summary",
        "explode_lists",
        "logger_csv_scan",
        "site_lookup",
        "alarm_state_changes",
        "alarm_rule_audit",
        "hourly_load_profile",
        "company_coincident_peak",
        "overload_episodes",
        "reading_gaps",
    ],
)
def test_no_forced_broadcast_cartesian_join_single_partition_or_python_udf(
    spark, small, without_broadcasts, name
):
    assert not re.search(
        "Broadcast|Cartesian|SinglePartition|Python",
        get_query_plan(QUERIES[name](spark, small)),
    )


def test_metrics_prune_columns_and_deduplicate_before_single_shuffle(spark, small):
    plan = get_query_plan(QUERIES["transformer_metrics"](spark, small))
    assert (nodes(plan, "Exchange"), nodes(plan, "WindowGroupLimit")) == (1, 2)
    assert re.search(r"\) Exchange\nInput \[8\]", plan) and "gateway_name" not in plan


@pytest.mark.parametrize(
    "name", ["format_detect", "payload_key_profile", "json_flatten", "nest_arrays"]
)
def test_python_udf_is_evaluated_once_per_message(spark, small, name):
    plan = get_query_plan(QUERIES[name](spark, small))
    assert (
        nodes(plan, "ArrowEvalPython"),
        nodes(plan, "BatchEvalPython"),
        plan.count("flatten("),
    ) == (1, 0, 1)


def test_frame_is_parsed_once(spark, small):
    baseline_plan = get_query_plan(
        read_table(spark, small, "parsed_messages").select(
            parse_json(F.col("payload")).alias("it")
        )
    )
    assert (
        get_query_plan(QUERIES["enrich_run_summary"](spark, small)).count("parseJson")
        == baseline_plan.count("parseJson")
        > 0
    )


def test_gateway_join_does_not_determine_series_partitioning(
    spark, small, without_broadcasts
):
    plan = get_query_plan(QUERIES["overload_episodes"](spark, small))
    assert len(re.findall(r"hashpartitioning\(gateway_serial#\d+, _slice", plan)) == 2


def test_skewed_series_is_distributed_across_partitions(spark, without_broadcasts):
    series_df = spark.range(200_000).select(
        F.lit("hot").alias("k"), (F.col("id") * 2_000_000).alias("t")
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    try:
        lagged_df = with_lag_lead(series_df, ["k"], "t", previous=["t"]).withColumn(
            "task", F.spark_partition_id()
        )
        partition_sizes = [
            size
            for _, size in lagged_df.groupBy("task")
            .agg(F.count("previous_t"))
            .collect()
        ]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert sum(partition_sizes) == 199_999 and max(partition_sizes) < 50_000


@pytest.mark.parametrize(
    "name, scans",
    [("daily_register_energy", 2), ("outage_episodes", 1), ("maximum_demand", 1)],
)
def test_time_series_report_scans_source_at_most_twice(spark, small, name, scans):
    assert nodes(get_query_plan(QUERIES[name](spark, small)), "Scan") == scans


def test_writer_reads_only_day_partitions_in_batch(spark, tmp_path):
    rows = [serving_row(day * 1440) for day in range(3)]
    serving = ServingTable(spark, str(tmp_path)).adopt(
        table(spark, "serving_readings", rows)
    )
    input_files = serving.matching(
        table(spark, "serving_readings", rows[:1])
    ).inputFiles()
    assert input_files and all("day=2025-03-05" in path for path in input_files)
