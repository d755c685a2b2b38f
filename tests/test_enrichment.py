"""Tests for derived metrics, row validation and deduplication."""

import pytest

from meterflow.operators import dedupe
from meterflow.operators.enrichment import (
    validate_messages,
    enrich,
    recompute_metrics,
    summarise_deliveries,
)
from meterflow.schemas import CURRENTS, DERIVED_METRICS, LAKE_KEY, POWER_FACTORS
from tests.builders import (
    ZERO_VOLTAGES,
    NAN,
    at,
    frame,
    lake_row,
    local,
    make_message_rows,
    table,
)
from tests.comparison import assert_rows_equal


@pytest.fixture
def gateways(spark):
    return table(
        spark,
        "gateways",
        [
            ("AN1", "T1", 160.0),
            ("AN2", "T2", 0.0),
            ("AN3", "T3", NAN),
            ("AN4", "T4", None),
        ],
    )


def test_derived_metrics_for_known_reading(spark, gateways):
    metrics_df = recompute_metrics(
        table(spark, "lake_readings", [lake_row(1, 0)]), gateways
    )
    expected = (
        local(0),
        "T1",
        60.0,
        6.0,
        0.9,
        10.00002,
        1.0,
        100 / 23,
        20.0,
        160.0,
        125 / 3,
    )
    assert_rows_equal(
        metrics_df.select("local_ts", "asset_name", *DERIVED_METRICS), [expected]
    )


def test_later_invalid_duplicate_does_not_replace_valid_reading(spark, gateways):
    valid_rows = [lake_row(1, 0), lake_row(2, 0, active_power_overall_phase_c=NAN)]
    all_rows = [*valid_rows, lake_row(3, 0, **ZERO_VOLTAGES), lake_row(4, None)]
    metrics_df = recompute_metrics(table(spark, "lake_readings", all_rows), gateways)
    assert_rows_equal(metrics_df.select("reading_id", "load_kw"), [(2, 30.0)])


def test_frame_rows_are_validated_independently(spark, gateways):
    cases = [
        ({}, None),
        ({"timestamp": None, **ZERO_VOLTAGES}, "no_key"),
        ({**ZERO_VOLTAGES, **dict.fromkeys(CURRENTS, 0)}, "zero_voltage"),
        (dict.fromkeys(CURRENTS, "x"), "zero_current"),
        (
            {**dict.fromkeys(POWER_FACTORS), "gateway_serial": "AN2"},
            "zero_power_factor",
        ),
        *(
            ({"gateway_serial": serial}, "zero_capacity")
            for serial in ("AN2", "AN3", "AN4", "an1")
        ),
    ]
    messages = make_message_rows(
        [frame(*({"timestamp": at(0), **overrides} for overrides, _ in cases)), {}]
    )
    validated_df = validate_messages(
        table(spark, "parsed_messages", messages), gateways
    )
    expected = [
        *((row_no, reason) for row_no, (_, reason) in enumerate(cases)),
        (-1, "bad_message"),
    ]
    assert_rows_equal(validated_df.select("row_no", "reject_reason"), expected)


def test_absolute_value_is_applied_only_to_phase_columns(spark, gateways):
    messages_df = table(
        spark,
        "parsed_messages",
        make_message_rows([frame({"timestamp": at(0), "frequency": -1})]),
    )
    columns = [
        "active_power_overall_phase_b",
        "frequency",
        "line_current_overall_neutral",
        "analog_input_channel_1",
    ]
    assert_rows_equal(
        enrich(validate_messages(messages_df, gateways)).select(*columns),
        [(20.0, -1.0, 0.0, None)],
    )


def test_delivery_summary_counts_duplicates_within_message_once(spark, gateways):
    reading = {"timestamp": at(0)}
    messages = make_message_rows(
        [
            frame(reading, reading, {"timestamp": at(1), **ZERO_VOLTAGES}),
            frame(reading),
            "junk",
        ]
    )
    summary_df = summarise_deliveries(
        validate_messages(table(spark, "parsed_messages", messages), gateways)
    )
    assert_rows_equal(summary_df, [(at(0), 3, 1, 1, 2, 1)])


def test_null_keys_are_deduplicated_but_do_not_violate_uniqueness(spark):
    df = table(
        spark, "lake_readings", [lake_row(2, None), lake_row(1, None), lake_row(3, 0)]
    )
    assert_rows_equal(
        dedupe.keep_first(df, LAKE_KEY, ["reading_id"]).select("reading_id"),
        [(1,), (3,)],
    )
    assert_rows_equal(
        dedupe.keep_last(df, LAKE_KEY, ["reading_id"]).select("reading_id"),
        [(2,), (3,)],
    )
    dedupe.require_unique(df, LAKE_KEY)
    with pytest.raises(dedupe.DuplicateKeyError):
        dedupe.require_unique(df.union(df), LAKE_KEY)


def test_version_count_distinguishes_null_from_nan(spark):
    duplicate_rows = [
        lake_row(i, 0, frequency=value)
        for i, value in enumerate([None, None, NAN, NAN, 0.0, -0.0])
    ]
    violations_df = dedupe.find_key_violations(
        table(spark, "lake_readings", duplicate_rows),
        LAKE_KEY,
        "reading_id",
        ["frequency"],
    )
    assert_rows_equal(violations_df, [("AN1", at(0), 6, 3, 0, 5)])
