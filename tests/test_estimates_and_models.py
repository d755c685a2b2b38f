"""Tests that estimates stay within error bounds and that models match a reference or beat a holdout baseline."""

import math
from datetime import datetime

import numpy as np
from pyspark.sql import functions as F

from meterflow.analytics import data_health, models, supply_quality
from meterflow.analytics.load_shapes import cluster_shapes
from meterflow.plans import learning, quality
from meterflow.plans.common_sql import LOAD_KW
from meterflow.schemas import ACTIVE_POWERS, VOLTAGES, columns_ddl
from meterflow.sources.inputs import read_table
from tests.builders import INF, NAN, at, lake_row, local, serving_row, table
from tests.comparison import assert_rows_equal, to_sorted_rows, run_sql


def assert_quantile_ranks(values, estimates, probabilities):
    values = np.sort(values)
    assert list(estimates) == sorted(estimates)
    for estimate, probability in zip(estimates, probabilities, strict=True):
        min_rank = np.searchsorted(values, estimate, "left") + 1
        max_rank = np.searchsorted(values, estimate, "right")
        tolerance = 0.01 * len(values) + 1
        assert (
            min_rank <= max_rank
            and min_rank - tolerance
            <= probability * len(values)
            <= max_rank + tolerance
        )


def test_voltage_percentiles(spark, data_dir):
    sql = f"""
        SELECT gateway_serial, phase, list(abs(volts))
        FROM (SELECT gateway_serial, unnest(['a', 'b', 'c']) AS phase, unnest([{", ".join(VOLTAGES)}]) AS volts
              FROM serving_readings)
        WHERE isfinite(volts) AND volts <> 0 GROUP BY ALL"""
    groups = to_sorted_rows(run_sql(sql, data_dir))
    for row, (serial, phase, values) in zip(
        to_sorted_rows(quality.voltage_percentiles(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert row[:3] == (serial, phase, len(values))
        assert_quantile_ranks(values, row[3:], [0.05, 0.5, 0.95])


def test_ingest_delay_percentiles(spark, data_dir):
    sql = """
        SELECT date_extracted, list((epoch_us(timestamp_extracted) - epoch_us(ts)) / 1e6)
        FROM lake_readings WHERE ts IS NOT NULL GROUP BY ALL"""
    groups = to_sorted_rows(run_sql(sql, data_dir))
    for row, (day, delays) in zip(
        to_sorted_rows(quality.ingest_delay_percentiles(spark, data_dir)),
        groups,
        strict=True,
    ):
        assert row[:4] == (
            day,
            len(delays),
            sum(delay > 180 for delay in delays),
            sum(delay < 0 for delay in delays),
        )
        assert_quantile_ranks(delays, row[4:], [0.5, 0.9, 0.99])


def test_voltage_percentiles_handle_large_skewed_group_and_invalid_values(spark):
    volts = (230 + np.random.default_rng(1).lognormal(size=30_000)).tolist()
    rows = [("AN1", value, None, 0.0) for value in volts] + [
        ("AN2", NAN, -231.0, INF),
        ("AN3", None, -0.0, -INF),
    ]
    serving_df = table(
        spark, f"gateway_serial string, {columns_ddl(VOLTAGES, 'double')}", rows
    ).repartition(7)
    large_group, single_value_group = to_sorted_rows(
        supply_quality.estimate_voltage_percentiles(serving_df)
    )
    assert large_group[:3] == ("AN1", "a", len(volts)) and single_value_group == (
        "AN2",
        "b",
        1,
        231.0,
        231.0,
        231.0,
    )
    assert_quantile_ranks(volts, large_group[3:], [0.05, 0.5, 0.95])


def test_ingest_delays_handle_threshold_boundary_and_future_or_null_timestamps(spark):
    lake_df = table(
        spark, "lake_readings", [*map(lake_row, range(5), [597, 596.5, 600, 601, None])]
    )
    assert_rows_equal(
        data_health.summarize_ingest_delays(lake_df),
        [("20250305", 4, 1, 1, 0.0, 210.0, 210.0)],
    )


def test_sketches_deduplicate_readings_across_days(spark):
    serials = ["AN1", "an1", "AN1 ", "", None]
    days = ["20250305", "20250306"]
    rows = [
        (day, serial, ts)
        for day in days
        for serial in serials
        for ts in [None, *map(at, range(10_000))]
    ]
    lake_df = table(
        spark, "date_extracted string, gateway_serial string, ts timestamp", rows
    )
    estimates = to_sorted_rows(
        data_health.estimate_distinct_counts(data_health.build_daily_sketches(lake_df))
    )
    assert [row[:2] for row in estimates] == [
        ("(all)", 80_000),
        ("20250305", 40_000),
        ("20250306", 40_000),
    ]
    assert all(
        abs(reading_count - 40_000) <= 2000 and gateway_count == 4
        for _, _, reading_count, gateway_count in estimates
    )


def assert_distinct_counts(estimates_df, data_dir, date_filter="true"):
    sql = f"""
        SELECT coalesce(date_extracted, '(all)'), count(*), count(DISTINCT (gateway_serial, ts)),
               count(DISTINCT gateway_serial)
        FROM lake_readings WHERE gateway_serial IS NOT NULL AND ts IS NOT NULL AND {date_filter}
        GROUP BY ROLLUP (date_extracted)"""
    for row, exact_row in zip(
        to_sorted_rows(estimates_df),
        to_sorted_rows(run_sql(sql, data_dir)),
        strict=True,
    ):
        assert row[:2] == exact_row[:2]
        assert all(
            abs(estimate - count) <= max(2, 0.05 * count)
            for estimate, count in zip(row[2:], exact_row[2:])
        )


def test_distinct_readings_estimate(spark, data_dir):
    assert_distinct_counts(
        quality.distinct_readings_estimate(spark, data_dir), data_dir
    )


def test_sketches_from_separate_batches_merge_over_date_range(
    spark, data_dir, tmp_path
):
    lake_df = read_table(spark, data_dir, "lake_readings")
    sketches = data_health.sketch_table(spark, str(tmp_path))
    for batch_df in lake_df.randomSplit([1.0, 1.0], seed=1):
        sketches.append(data_health.build_daily_sketches(batch_df))
    estimates_df = data_health.estimate_distinct_counts(
        sketches.read(), "20250306", "20250308"
    )
    assert_distinct_counts(
        estimates_df, data_dir, "date_extracted BETWEEN '20250306' AND '20250308'"
    )


def reference_kmeans(shapes: dict[str, list[float]]) -> list[tuple]:
    serials = sorted(shapes)
    points = np.array([shapes[serial] for serial in serials])

    def squared_distances():
        return np.array(
            [((points - centroid) ** 2).sum(axis=1) for centroid in centroids]
        )

    centroids = [points[0]]
    while len(centroids) < min(4, len(points)):
        centroids.append(points[squared_distances().min(axis=0).argmax()])
    labels = None
    while not np.array_equal(labels, labels := squared_distances().argmin(axis=0)):
        centroids = [
            points[labels == k].mean(axis=0) if k in labels else previous
            for k, previous in enumerate(centroids)
        ]
    cluster_sizes = np.bincount(labels)
    final_distances = squared_distances()
    return [
        (serial, int(k), int(cluster_sizes[k]), float(final_distances[k, i]))
        for i, (serial, k) in enumerate(zip(serials, labels))
    ]


def test_load_shape_clusters(spark, data_dir):
    sql = f"SELECT gateway_serial, hour(local_ts), avg({LOAD_KW}) FROM serving_readings WHERE {LOAD_KW} > 0"
    sql += " GROUP BY ALL"
    hourly_loads: dict = {}
    for serial, hour, load in to_sorted_rows(run_sql(sql, data_dir)):
        hourly_loads.setdefault(serial, {})[hour] = load
    mean_loads = {
        serial: np.mean(list(loads.values()))
        for serial, loads in hourly_loads.items()
        if len(loads) >= 12
    }
    shapes = {
        serial: [hourly_loads[serial].get(h, mean_load) / mean_load for h in range(24)]
        for serial, mean_load in mean_loads.items()
    }
    assert_rows_equal(
        learning.load_shape_clusters(spark, data_dir), reference_kmeans(shapes)
    )


def test_clustering_handles_random_duplicate_and_empty_inputs(spark):
    random_points = np.random.default_rng(3).random((150, 24)).tolist()
    for points in (
        random_points,
        [random_points[0], random_points[1], random_points[1]],
        random_points[:1],
        [],
    ):
        shapes = {f"AN{i:03}": point for i, point in enumerate(points)}
        clusters_df = cluster_shapes(
            table(
                spark,
                "gateway_serial string, shape array<double>",
                list(shapes.items()),
            )
        )
        assert_rows_equal(clusters_df, reference_kmeans(shapes) if shapes else [])


def test_forecast_halves_error_of_gateway_mean_baseline(spark, data_dir):
    sql = f"""
        WITH hours AS (
            SELECT gateway_serial, date_trunc('hour', local_ts) AS hour_start, avg({LOAD_KW}) AS kw
            FROM serving_readings WHERE {LOAD_KW} > 0 GROUP BY ALL),
        history AS (SELECT gateway_serial, count(*), avg(kw) FROM hours WHERE hour_start < '2025-03-09' GROUP BY ALL)
        SELECT * FROM hours JOIN history USING (gateway_serial) WHERE hour_start >= '2025-03-09'"""
    baseline_rows = to_sorted_rows(run_sql(sql, data_dir))
    forecast_df = learning.load_forecast(spark, data_dir)
    assert_rows_equal(
        forecast_df.drop("predicted_kw"), [row[:4] for row in baseline_rows]
    )

    def total_absolute_error(rows):
        return sum(
            abs(actual - predicted)
            for _, _, actual, history_hours, predicted in rows
            if history_hours >= 72
        )

    assert (
        0
        < total_absolute_error(to_sorted_rows(forecast_df))
        <= total_absolute_error(baseline_rows) / 2
    )
    assert all(0 <= row[4] < math.inf for row in to_sorted_rows(forecast_df))


def test_holdout_readings_do_not_leak_into_forecast(spark, data_dir, tmp_path):
    serving_df = read_table(spark, data_dir, "serving_readings")
    is_history = models.is_before(datetime(2025, 3, 9))
    scaled_df = serving_df.withColumns(
        {
            name: F.col(name) * F.when(is_history, 1).otherwise(7)
            for name in ACTIVE_POWERS
        }
    )
    scaled_df.repartition(3).write.parquet(str(tmp_path / "serving_readings.parquet"))
    assert_rows_equal(
        *(
            learning.load_forecast(spark, input_dir).drop("actual_kw")
            for input_dir in (str(tmp_path), data_dir)
        )
    )


def test_unseen_hour_is_forecast_from_neighbouring_hours(spark):
    training_rows = [
        serving_row(minutes, **dict.fromkeys(ACTIVE_POWERS, kw))
        for minutes, kw in [(0, 10.0), (120, 20.0)]
    ]
    model = models.train_forecast(table(spark, "serving_readings", training_rows))
    target_hours = [("AN1", local(1500)), ("AN2", local(1500))]
    hours_df = table(
        spark, "gateway_serial string, hour_start timestamp_ntz", target_hours
    )
    assert_rows_equal(models.forecast(hours_df, model), [("AN1", local(1500), 2, 45.0)])
