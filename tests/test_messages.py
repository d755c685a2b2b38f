"""Tests for the format registry, typed message parsing and frame encoding. The corrupt payloads are synthetic."""

import json
import math
from dataclasses import replace
from datetime import timedelta

import pyarrow.parquet as pq
import pytest

from meterflow.operators.columns import (
    conform_to_schema,
    move_columns_first,
    select_existing_columns,
    union_by_name,
)
from meterflow.operators.formats import FieldMapping, Registry, RegistryError
from meterflow.operators.frames import decode_frames, encode_frames, frame_rows
from meterflow.operators.messages import (
    select_dead_letters,
    detect_formats,
    parse_typed_messages,
)
from meterflow.plans import ingestion
from meterflow.schemas import CORE_MEASURES, NAME_COLUMNS
from tests.builders import (
    INF,
    METER_FORMAT,
    NAN,
    PING_FORMAT,
    SAMPLE_READING,
    REGISTRY,
    at,
    make_message_rows,
    table,
    utc_datetime,
)
from tests.comparison import assert_rows_equal, to_sorted_rows


def parse_documents(spark, documents, *columns):
    return parse_typed_messages(
        table(spark, "device_messages", make_message_rows(documents)), REGISTRY
    ).select("seq", *columns)


def test_format_detection_outcomes(spark):
    documents = [
        b"\xff",
        "",
        '{"a":1}x',
        "null",
        [1],
        {},
        {"t": 1, "up": None},
        {"gw": None, "phases": [{"v": []}]},
    ]
    messages_df = table(
        spark,
        "device_messages",
        [*make_message_rows(documents), (8, "t", at(0), "e30")],
    )
    assert_rows_equal(
        detect_formats(messages_df, REGISTRY).select(
            "seq", "outcome", "key_count", "format_name", "target_table"
        ),
        [
            (0, "bad_utf8", None, None, None),
            (1, "bad_json", None, None, None),
            (2, "bad_json", None, None, None),
            (3, "not_object", None, None, None),
            (4, "not_object", None, None, None),
            (5, "no_format", 0, None, None),
            (6, "matched", 2, "ping", "status"),
            (7, "matched", 2, "meter", "readings"),
            (8, "bad_base64", None, None, None),
        ],
    )


def test_empty_registry_matches_nothing(spark):
    messages_df = table(spark, "device_messages", make_message_rows([SAMPLE_READING]))
    assert_rows_equal(
        parse_typed_messages(messages_df, Registry([])).select("reject_reason"),
        [("no_format",)],
    )


def test_defaults_fill_only_missing_keys_and_last_mapping_takes_precedence(spark):
    extra_fields = [
        {},
        {"hz": None},
        {"hz": "x"},
        {"hertz": 49},
        {"hz": " 51 ", "hertz": 49},
    ]
    result_df = parse_documents(
        spark, [{**SAMPLE_READING, **fields} for fields in extra_fields], "frequency"
    )
    assert_rows_equal(result_df, list(enumerate([50.0, None, None, 49.0, 51.0])))


def test_values_incompatible_with_column_type_become_null(spark):
    documents = [
        {**SAMPLE_READING, "gw": 7, "phases": [{"v": True}]},
        {"t": 1, "up": "12"},
        {"t": 1, "up": 1.5},
    ]
    expected = [(0, None, None, None), (1, None, None, 12), (2, None, None, None)]
    assert_rows_equal(
        parse_documents(spark, documents, "gateway_serial", "volts", "uptime"), expected
    )


def test_parses_device_timestamps(spark):
    base_ts = utc_datetime(2022, 9, 2, 16, 13, 10)
    cases = [
        (1662135190, base_ts),
        (1662135190000, base_ts),
        ("1662135190000", base_ts),
        ("1662135190", utc_datetime(1970, 1, 20, 5, 42, 15, 190000)),
        (1662135190.0019, base_ts + timedelta(milliseconds=1)),
        (1.001, utc_datetime(1970, 1, 1, 0, 0, 1, 1000)),
        (-9214560000, utc_datetime(1678, 1, 1)),
        (9214646400, None),
        (1e12, None),
        (1e300, None),
        ("unset", None),
        (None, None),
        (True, None),
    ]
    result_df = parse_documents(
        spark,
        [{**SAMPLE_READING, "sent": raw_ts} for raw_ts, _ in cases],
        "reject_reason",
        "ts",
    )
    assert_rows_equal(
        result_df, [(seq, None, expected) for seq, (_, expected) in enumerate(cases)]
    )


def test_dead_letters_preserve_full_flat_record(spark):
    messages_df = table(
        spark,
        "device_messages",
        make_message_rows([SAMPLE_READING, {"x": [1], "y": "z"}, "junk"]),
    )
    flat_record = [
        ("x", {"kind": "number", "text": "1"}),
        ("y", {"kind": "string", "text": "z"}),
    ]
    dead_letters_df = select_dead_letters(
        parse_typed_messages(messages_df, REGISTRY)
    ).select("seq", "reject_reason", "flat_record")
    assert_rows_equal(
        dead_letters_df, [(1, "no_time", flat_record), (2, "bad_json", None)]
    )


@pytest.mark.parametrize(
    "change",
    [
        {"field_map": (FieldMapping("a", "b", "decimal"),)},
        {"field_map": (FieldMapping("a", "volts", "string"),)},
        {"field_map": (FieldMapping("a", "Volts", "float"),)},
        {"field_map": (FieldMapping("a", "ts", "timestamp", "ns"),)},
        {"field_map": (FieldMapping("a", "seq", "integer"),)},
        {"field_map": (FieldMapping(None, "b", "integer"),)},
        {"target_table": "../elsewhere"},
        {"format_name": "meter"},
    ],
)
def test_invalid_registry_raises(change):
    with pytest.raises(RegistryError):
        Registry([METER_FORMAT, replace(PING_FORMAT, **change)])


def test_decode_frames_emits_one_row_per_row_number(spark):
    ragged_frame = {
        "timestamp": {"0": 1000, "1": 1000.0, "2": "1000", "3": 10**16},
        "gateway_serial": {"0": "AN1", "1": 7},
        "frequency": {"0": " 50.5", "1": "NaN", "2": [1], "3": -3},
        "unknown": {"10": 1},
    }
    empty_or_invalid = [
        {},
        {"a": {}},
        {"a": {"0": 1}, "b": 2},
        {"a": {"0": 1}, "b": None},
        {"a": {"x": 1}},
        [ragged_frame],
        "junk",
    ]
    decoded_df = decode_frames(
        table(
            spark,
            "parsed_messages",
            make_message_rows([ragged_frame, *empty_or_invalid]),
        )
    )
    expected = [
        (0, 0, utc_datetime(1970, 1, 1, 0, 0, 1), "AN1", 50.5),
        *((0, row_no, None, None, None) for row_no in (1, 2, 10)),
        (0, 3, None, None, -3.0),
        *((seq, None, None, None, None) for seq in range(1, 8)),
    ]
    assert_rows_equal(
        decoded_df.select("seq", "row_no", "ts", "gateway_serial", "frequency"),
        expected,
    )
    assert decoded_df.filter("opens_message").count() == 8


def test_frames_round_trip(spark):
    values = [0.1 + 0.2, 1e-320, -1.7976931348623157e308, 1234567.891, NAN, INF, None]
    envelope_schema = "seq bigint, stream_key string, arrived_at timestamp"
    schema = f"{envelope_schema}, ts timestamp, gateway_serial string, frequency double"
    df = table(
        spark,
        schema,
        [
            (seq, "k", at(0), at(1), ' "é\\\n🔌', value)
            for seq, value in enumerate(values)
        ],
    )
    decoded_df = frame_rows(encode_frames(df, ["ts", "gateway_serial", "frequency"]))
    expected = [
        (seq, at(1), ' "é\\\n🔌', value if seq < 4 else None)
        for seq, value in enumerate(values)
    ]
    assert (
        to_sorted_rows(decoded_df.select("seq", "ts", "gateway_serial", "frequency"))
        == expected
    )


def test_parsed_publish_query(spark, data_dir):
    expected = {}
    for row in pq.read_table(f"{data_dir}/lake_readings.parquet").to_pylist():
        if row["gateway_serial"] is not None:
            cells = {name: row[name] for name in ("gateway_serial", *NAME_COLUMNS)}
            cells |= {
                name: row[name] if math.isfinite(row[name] or 0) else None
                for name in CORE_MEASURES
            }
            cells["timestamp"] = row["ts"] and (
                row["ts"] - utc_datetime(1970, 1, 1)
            ) // timedelta(milliseconds=1)
            frame = {name: {"0": value} for name, value in cells.items()}
            null_count = list(cells.values()).count(None)
            expected[row["reading_id"]] = (
                row["gateway_serial"],
                frame,
                cells["timestamp"],
                null_count,
            )
    published = to_sorted_rows(ingestion.parsed_publish(spark, data_dir))
    assert len(published) == len(expected)
    assert {
        n: (key, json.loads(frame), millis, null_count)
        for n, key, frame, millis, null_count in published
    } == expected


def test_schema_alignment_helpers(spark):
    df = table(spark, "c int, `3rd` int, b string", [(3, 1, "2")])
    assert_rows_equal(
        conform_to_schema(df, "`3rd` double, missing date, b int"), [(1.0, None, 2)]
    )
    assert move_columns_first(df, ["3rd", "new", "b"]).columns == [
        "3rd",
        "new",
        "b",
        "c",
    ]
    assert select_existing_columns(df, ["b", "missing", "c"]).columns == ["b", "c"]
    assert_rows_equal(
        union_by_name([df.select("c"), df.select("b", "c")]), [(3, None), (3, "2")]
    )
