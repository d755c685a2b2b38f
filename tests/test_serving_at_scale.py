"""Test that serving table writes and compaction use all cores and minimise reads and shuffles of wide rows."""

import re
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from meterflow.operators.logger_csv import LoggerDialect, accepted_lines, parse_lines
from meterflow.operators.ranges import repartition_by_slot
from meterflow.operators.repair import compute_repair_changes
from meterflow.sources.folders import IncrementalFileProcessor
from meterflow.sources.inputs import Pace
from meterflow.sources.serving import ServingTable
from tests.builders import ZERO_VOLTAGES, at, serving_row, table
from tests.comparison import assert_rows_equal


def test_each_backlog_batch_is_split_across_multiple_partitions(spark, tmp_path):
    columns = (
        "string(id) AS file_path",
        "timestamp_seconds(id) AS modified_at",
        "sha2(string(id), 512) AS body",
    )
    partition_sizes_per_batch = []

    def record_partition_sizes(batch_df, _label):
        partition_sizes_per_batch.append(
            [
                size
                for _, size in batch_df.groupBy(F.spark_partition_id())
                .count()
                .collect()
            ]
        )

    IncrementalFileProcessor(
        spark, str(tmp_path), record_partition_sizes, Pace(max_files=4000)
    ).from_rows(spark.range(8000).selectExpr(*columns))
    assert sum(map(sum, partition_sizes_per_batch)) == 8000
    assert min(map(len, partition_sizes_per_batch)) >= min(
        4, spark.sparkContext.defaultParallelism
    )


def test_repair_pushes_zero_voltage_filter_down_to_wide_scans(spark, tmp_path):
    readings_df = table(
        spark, "serving_readings", [serving_row(0), serving_row(1, **ZERO_VOLTAGES)]
    )
    serving_table = ServingTable(spark, str(tmp_path)).adopt(readings_df)
    files_df = table(
        spark, "logger_files", [("AN1.csv", at(0), "Time,V1\n2025-03-05 07:01:00,230")]
    )
    lines_df = accepted_lines(parse_lines(files_df))
    changes_df = compute_repair_changes(
        serving_table.matching(lines_df), lines_df, LoggerDialect().measures, ["row_no"]
    )
    plan = spark._jvm.PythonSQLUtils.explainString(
        changes_df._jdf.queryExecution(), "formatted"
    )
    wide_scan_filters = re.findall(
        r"PushedFilters: (.*)\nReadSchema: .*gateway_name", plan
    )
    assert wide_scan_filters and all(
        "line_to_neutral_voltage_phase_a,0.0" in filters
        for filters in wide_scan_filters
    )
    assert_rows_equal(
        changes_df.select("row_id", "line_to_neutral_voltage_phase_a", "change"),
        [(60, 230.0, "update")],
    )


def test_compaction_uses_idle_cores_when_data_fits_in_one_file(spark, tmp_path):
    local_ts_expr = (
        "timestampadd(SECOND, id, TIMESTAMP_NTZ '2025-03-05 00:00:00') AS local_ts"
    )
    readings_df = spark.range(20_000).selectExpr(
        "id AS row_id", "'AN1' AS gateway_serial", local_ts_expr
    )
    serving_table = ServingTable(spark, str(tmp_path)).adopt(readings_df)
    serving_table.fold(
        file_bytes=sum(path.stat().st_size for path in tmp_path.rglob("*.parquet"))
        * 9
        // 8
    )
    row_ids_per_file = [
        pq.ParquetFile(path).read()["row_id"]
        for path in sorted(Path(tmp_path, "part=folded").rglob("*.parquet"))
    ]
    assert len(row_ids_per_file) == min(3, spark.sparkContext.defaultParallelism)
    assert all(ids.to_pylist() == sorted(ids.to_pylist()) for ids in row_ids_per_file)
    assert sorted(serving_table.read().toArrow()["row_id"].to_pylist()) == list(
        range(20_000)
    )


def test_repartition_by_slot_orders_partitions_and_splits_skewed_slot(spark):
    df = spark.range(8000).selectExpr(
        "id", "if(id < 5000, 7, nullif(id % 20, 0)) AS slot"
    )
    repartitioned_df = repartition_by_slot(df, 4, F.col("slot"), ["id"])
    partition_stats_df = repartitioned_df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.min("slot"), F.max("slot")
    )
    _, sizes, min_slots, max_slots = zip(*sorted(partition_stats_df.collect()))
    assert (
        repartitioned_df.columns == df.columns
        and sum(sizes) == 8000
        and max(sizes) < 2200
    )
    assert all(
        prev_max <= next_min for prev_max, next_min in zip(max_slots, min_slots[1:])
    )
    assert repartition_by_slot(df.filter("id < 0"), 4, F.col("slot"), ["id"]).isEmpty()
