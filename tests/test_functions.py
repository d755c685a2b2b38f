"""Tests for column expressions: timestamps, numbers, electrical quantities, payloads, serials and hashes."""

import hashlib
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from meterflow.functions import clock, numbers, payloads, power, serials
from meterflow.functions.hashing import content_hash
from meterflow.schemas import VOLTAGES
from tests.builders import INF, NAN, table, utc_datetime
from tests.comparison import assert_rows_equal


def assert_function_outputs(spark, data_type, func, cases):
    """Assert that ``func`` returns the expected output for each ``(input, expected)`` pair in ``cases``."""
    df = table(
        spark,
        f"n int, x {data_type}",
        [(i, value) for i, (value, _) in enumerate(cases)],
    )
    assert_rows_equal(
        df.select("n", func(F.col("x"))),
        [(i, expected) for i, (_, expected) in enumerate(cases)],
    )


def test_local_time_crosses_year_boundary(spark):
    cases = [
        (
            utc_datetime(2024, 12, 31, 23, 30),
            {"local_date": date(2025, 1, 1), "local_month": 1, "local_year": 2025},
        )
    ]

    def to_calendar_struct(instant):
        return F.struct(
            *(
                part.alias(name)
                for name, part in clock.calendar_parts(
                    clock.instant_to_ntz(instant)
                ).items()
            )
        )

    assert_function_outputs(spark, "timestamp", to_calendar_struct, cases)


def test_ntz_conversion_round_trips_across_session_timezone_dst_transitions(spark):
    instants = [
        utc_datetime(2025, 3, 9, 1, 30),
        utc_datetime(2025, 11, 2, 8, 30),
        utc_datetime(2025, 11, 2, 9, 30, 0, 1),
        utc_datetime(1969, 1, 1),
        None,
    ]
    assert_function_outputs(
        spark,
        "timestamp",
        lambda x: clock.ntz_to_instant(clock.instant_to_ntz(x)),
        [(x, x) for x in instants],
    )


def test_pre_epoch_timestamps_round_down(spark):
    assert_function_outputs(
        spark,
        "timestamp",
        clock.utc_day_stamp,
        [(utc_datetime(1969, 12, 31, 23, 59, 59, 5), "19691231")],
    )
    cases = [(datetime(1969, 12, 31, 23, 59, 59, 5), datetime(1969, 12, 31, 23, 45))]
    assert_function_outputs(
        spark, "timestamp_ntz", lambda x: clock.floor_ntz(x, 900), cases
    )


def test_week_of_month(spark):
    cases = [
        (date(2025, 3, 1), 1),
        (date(2025, 3, 3), 2),
        (date(2024, 12, 30), -46),
        (None, None),
    ]
    assert_function_outputs(spark, "date", clock.week_of_month, cases)


def test_parses_iso_timestamps(spark):
    expected_ts = utc_datetime(2025, 2, 1, 8)
    valid_inputs = [
        "2025-02-01T08:00:00Z",
        "2025-02-01T08:00:00",
        "2025-02-01T09:00:00+01:00",
    ]
    cases = [
        *((text, expected_ts) for text in valid_inputs),
        ("2025", None),
        ("2025-02-30T08:00:00Z", None),
        ("soon", None),
    ]
    assert_function_outputs(spark, "string", clock.from_iso_text, cases)


def test_parse_double_accepts_only_decimal_strings(spark):
    invalid_inputs = [
        "",
        "NaN",
        "Infinity",
        "1e999",
        "1d",
        "0x1p3",
        "1,5",
        "1_0",
        "\t1",
        "1\n",
        "١",
        None,
    ]
    cases = [
        ("-12", -12.0),
        (" 230.5 ", 230.5),
        ("2.3e1", 23.0),
        *((text, None) for text in invalid_inputs),
    ]
    assert_function_outputs(spark, "string", numbers.parse_double, cases)


def test_parse_int_rejects_fractional_and_out_of_range_values(spark):
    cases = [
        ("7", 7),
        ("7.0", 7),
        ("1e3", 1000),
        ("7.5", None),
        ("-2147483648", -(2**31)),
        ("2147483648", None),
    ]
    assert_function_outputs(spark, "string", numbers.parse_int, cases)


def test_magnitude_is_zero_for_null_and_non_finite_values(spark):
    assert_function_outputs(
        spark,
        "double",
        numbers.magnitude,
        [(-2.5, 2.5), (None, 0.0), (NAN, 0.0), (INF, 0.0), (-INF, 0.0)],
    )


def test_thresholds_are_strict_at_six_decimals(spark):
    cases = [
        (3.0, False),
        (3.0000004, False),
        (3.0000005, True),
        (4.0, True),
        (2.0, False),
        (None, None),
    ]
    assert_function_outputs(spark, "double", lambda x: numbers.exceeds(x, 3.0), cases)


@pytest.mark.parametrize(
    "voltages, upper, two_sided, dead",
    [
        ((200.0, 230.0, 230.0), 100 / 22, 200 / 22, False),
        ((0.0, -0.0, 0.0), None, 0.0, True),
        ((0.0, None, 0.0), None, 0.0, False),
    ],
)
def test_voltage_unbalance_and_zero_voltage_detection(
    spark, voltages, upper, two_sided, dead
):
    df = table(spark, "lake_readings", [dict(zip(VOLTAGES, voltages))])
    phase_cols = power.voltages()
    result_df = df.select(
        power.upper_unbalance(phase_cols),
        power.two_sided_unbalance(phase_cols),
        power.is_dead(),
    )
    assert_rows_equal(result_df, [(upper, two_sided, dead)])


def test_base64_decoding_is_strict(spark):
    invalid_inputs = [
        "YQ",
        "YQ=",
        "YW Jj",
        "YWJj\n",
        "Y Q==",
        "YW J",
        "YQ==YQ==",
        "Y===",
        "*AAA",
        "YWJj    ",
    ]
    cases = [
        ("YQ==", b"a"),
        ("YWI=", b"ab"),
        ("YWJj", b"abc"),
        ("", b""),
        *((text, None) for text in invalid_inputs),
    ]
    assert_function_outputs(spark, "string", payloads.payload_bytes, cases)


def test_long_payloads_round_trip(spark):
    def round_trip(text):
        return payloads.try_decode_utf8(
            payloads.payload_bytes(payloads.encode_payload(text))
        )

    assert_function_outputs(spark, "string", round_trip, [("ọ̀nà 🔌" * 200,) * 2])


def test_parse_json_requires_exactly_one_valid_value(spark):
    invalid_inputs = [
        "",
        '{"a":1} x',
        '{"a":1}{"a":2}',
        '{"a":1}]',
        "1,2",
        '{"a":NaN}',
        "{'a':1}",
        '{"a":1,}',
        '{"a":',
    ]
    cases = [
        (' {"a":1} ', '{"a":1}'),
        ('{"a":1,"a":2}', '{"a":2}'),
        *((text, None) for text in invalid_inputs),
    ]
    assert_function_outputs(
        spark, "string", lambda x: F.to_json(payloads.parse_json(x)), cases
    )


def test_extracts_serials_from_file_names_and_paths(spark):
    file_name_cases = [
        ("x/AN12-logger1.csv", "AN12"),
        ("AN1/copy of AN1.csv", None),
        ("ehm7.csv", None),
        ("ABC1.csv", None),
    ]
    assert_function_outputs(
        spark, "string", serials.serial_from_file_name, file_name_cases
    )
    path_cases = [
        ("x/AN12_site/KD1.csv", "AN12"),
        ("ehm7-a.csv", "ehm7-a.csv"),
        ("x/an1", None),
        ("x/PLAN1", None),
    ]
    assert_function_outputs(spark, "string", serials.serial_from_path, path_cases)


def test_content_hash_is_md5_of_serialized_reading(spark):
    reading = {
        "reading_date": date(2025, 3, 5),
        "ts": utc_datetime(2025, 3, 5, 1, 2, 3, 500000),
        "gateway_name": "é",
        "gateway_serial": "AN1",
        **dict(zip(VOLTAGES, [0.5005, -0.0001, NAN])),
        "active_power_overall_total": 9999999.9996,
        "power_factor_overall_phase_a": -0.9,
        "frequency": 50.0,
    }
    serialized_readings = ["2025-03-052025-03-05 01:02:03.5éAN10.5010.000-0.900", ""]
    hashes_df = table(spark, "lake_readings", [reading, {}]).select(content_hash())
    assert_rows_equal(
        hashes_df,
        [(hashlib.md5(text.encode()).hexdigest(),) for text in serialized_readings],
    )
