"""Test the time-sliced series, median and graph operators against single-threaded reference implementations."""

import itertools
import random
import statistics

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from meterflow.operators.graph import connected_components, link_by_shared_items
from meterflow.operators.medians import exact_medians
from meterflow.operators.series import find_runs, with_lag_lead, with_trailing_mean
from tests.builders import table
from tests.comparison import assert_rows_equal, to_sorted_rows

MICROS_PER_SECOND = 1_000_000
SLICE_SIZES = [1, 20, 10**6]


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple]]:
    """Generate long, short and single-row series with nulls, repeated values, gaps and pre-1970 timestamps."""
    rng, result = random.Random(5), {}
    for key, length in [("hot", 600), ("calm", 40), ("lone", 1)]:
        times = itertools.accumulate(
            rng.choices(
                [1, MICROS_PER_SECOND, 5 * MICROS_PER_SECOND, 90 * MICROS_PER_SECOND],
                [1, 8, 3, 1],
                k=length,
            )
        )
        values = itertools.accumulate(
            range(length),
            lambda prev, _: rng.choice([prev, prev, prev, None, 1.0, 2.5]),
            initial=0.0,
        )
        result[key] = [
            (time - 300 * MICROS_PER_SECOND, value)
            for time, value in zip(times, values)
        ]
    return result


@pytest.fixture
def rows(spark, series):
    flat_rows = [(key, *row) for key, points in series.items() for row in points]
    return table(
        spark,
        "k string, t bigint, v double",
        random.Random(1).sample(flat_rows, len(flat_rows)),
    )


@pytest.mark.parametrize("slice_seconds", SLICE_SIZES)
def test_lag_lead_matches_reference(rows, series, slice_seconds):
    expected = []
    for key, points in series.items():
        for index, (time, value) in enumerate(points):
            prior_non_null = [
                prior_value
                for _, prior_value in points[:index]
                if prior_value is not None
            ]
            next_point = points[index + 1] if index + 1 < len(points) else (None, None)
            expected.append(
                (
                    key,
                    time,
                    value,
                    prior_non_null[-1] if prior_non_null else None,
                    *next_point,
                    index + 1,
                )
            )
    options = {
        "previous": ["v"],
        "following": ["t", "v"],
        "position": "n",
        "slice_seconds": slice_seconds,
    }
    assert_rows_equal(with_lag_lead(rows, ["k"], "t", **options), expected)


@pytest.mark.parametrize("slice_seconds", SLICE_SIZES)
@pytest.mark.parametrize("max_gap", [None, 5])
def test_runs_match_reference(rows, series, slice_seconds, max_gap):
    expected = []
    for key, points in series.items():
        runs = []
        for time, value in points:
            if (
                runs
                and runs[-1][0] == value
                and (
                    max_gap is None
                    or time - runs[-1][1][-1] <= max_gap * MICROS_PER_SECOND
                )
            ):
                runs[-1][1].append(time)
            else:
                runs.append((value, [time]))
        for (value, times), next_run in itertools.zip_longest(runs, runs[1:]):
            if value is not None:
                next_run_start = next_run and next_run[1][0]
                expected.append(
                    (
                        key,
                        value,
                        times[0],
                        times[-1],
                        len(times),
                        next_run_start,
                        value * len(times),
                    )
                )
    options = {
        "max_gap_seconds": max_gap,
        "totals": {"sum": (F.sum, "v")},
        "slice_seconds": slice_seconds,
    }
    assert_rows_equal(find_runs(rows, ["k"], "t", F.col("v"), **options), expected)


@pytest.mark.parametrize("span", [1, 5, 100])
def test_trailing_mean_matches_reference(rows, series, span):
    expected = []
    for key, points in series.items():
        for time, _ in points:
            window_values = [
                value or 0.0
                for point_time, value in points
                if time - span * MICROS_PER_SECOND < point_time <= time
            ]
            expected.append(
                (key, time, statistics.fmean(window_values), len(window_values))
            )
    assert_rows_equal(
        with_trailing_mean(rows.fillna(0.0), ["k"], "t", "v", span).drop("v"), expected
    )


def test_exact_medians_match_reference(spark):
    rng = random.Random(2)
    samplers = [
        lambda: rng.uniform(-1e6, 1e6),
        lambda: rng.uniform(100, 100.01),
        lambda: rng.randint(0, 2) / 1,
    ]
    groups = [
        [sampler() for _ in range(size)]
        for sampler in samplers
        for size in (1, 2, 3, 4, 5, 6, 500, 501)
    ]
    df = table(
        spark,
        "k int, v double",
        [(key, value) for key, group in enumerate(groups) for value in group],
    )
    assert_rows_equal(
        exact_medians(df, ["k"], "v"),
        [(key, statistics.median(group)) for key, group in enumerate(groups)],
    )


def reference_connected_components(edges) -> set[frozenset]:
    components: list[set] = []
    for edge in map(set, edges):
        components = [component for component in components if not component & edge] + [
            edge.union(*(c for c in components if c & edge))
        ]
    return {frozenset(component) for component in components if len(component) > 1}


def test_connected_components_handles_long_chain_star_and_cycles(spark):
    chain = [(n, n + 1) for n in range(150)]
    star = [(200, n) for n in range(201, 240)]
    edges = [*chain, *star, (300, 301), (301, 300), (400, 400)]
    labels_df = connected_components(table(spark, "member int, partner int", edges))
    components_df = labels_df.groupBy("component").agg(F.collect_list("member"))
    assert {
        frozenset(members) for _, members in to_sorted_rows(components_df)
    } == reference_connected_components(edges)


@pytest.mark.parametrize("crowd_size", [1, 12, 1000])
def test_shared_item_links_match_brute_force_pairwise_comparison(spark, crowd_size):
    rng = random.Random(4)
    weights = [1 / (item + 1) for item in range(60)]
    items_by_member = {
        member: set(rng.choices(range(60), weights, k=rng.randint(1, 7)))
        for member in range(120)
    }
    pairs = [
        pair
        for pair in itertools.combinations(items_by_member, 2)
        if len(items_by_member[pair[0]] & items_by_member[pair[1]]) >= 2
    ]
    member_items_df = table(
        spark,
        "member int, item int",
        [
            (member, item)
            for member in items_by_member
            for item in items_by_member[member]
        ],
    )
    link_counts_df, edges_df = link_by_shared_items(
        member_items_df, crowd_size, block_size=25
    )
    degrees = [
        (member, sum(member in pair for pair in pairs)) for member in items_by_member
    ]
    assert_rows_equal(
        link_counts_df.filter("links > 0"), [row for row in degrees if row[1]]
    )
    assert reference_connected_components(
        to_sorted_rows(edges_df)
    ) == reference_connected_components(pairs)


def test_fleet_wide_outage_does_not_produce_quadratic_edge_count(spark):
    num_members = 20_000
    member_items_df = spark.range(num_members).select(
        F.col("id").alias("member"), F.expr("explode(array(-1, -2, id div 2)) as item")
    )
    link_counts_df, edges_df = link_by_shared_items(member_items_df)
    assert_rows_equal(
        link_counts_df.groupBy("links").count(), [(num_members - 1, num_members)]
    )
    assert edges_df.count() < 2 * num_members


def test_link_counts_are_exact_for_thousands_of_distinct_outage_histories(spark):
    outage_mask = (
        np.random.default_rng(0).random((5000, 30))
        < np.linspace(0.05, 0.8, 5000)[:, None]
    )
    link_counts_df, edges_df = link_by_shared_items(
        spark.createDataFrame(
            pa.table(list(np.nonzero(outage_mask)), ["member", "item"])
        )
    )
    bitmaps = outage_mask.astype(np.float32)
    degrees = (bitmaps @ bitmaps.T >= 2).sum(axis=1) - (outage_mask.sum(axis=1) >= 2)
    assert_rows_equal(
        link_counts_df,
        [(member, degree) for member, degree in enumerate(degrees.tolist()) if degree],
    )
    assert edges_df.count() < 4 * 5000
