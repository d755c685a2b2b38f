"""Encoding and decoding of frames, the column-oriented message format of the parsed stream.

A frame is a small table serialized as a JSON object of columns, each keyed by row number::

    {"timestamp": {"0": 1741694400000}, "gateway_serial": {"0": "AN1"}, "frequency": {"0": 50.1}}
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import from_epoch_millis
from meterflow.functions.expressions import let, typed_literal
from meterflow.functions.numbers import finite, parse_doubles
from meterflow.functions.payloads import (
    encode_payload,
    json_integer,
    json_string,
    parse_json,
    payload_bytes,
    try_decode_utf8,
)
from meterflow.operators.columns import quoted, unpack_array, with_columns_computed_once
from meterflow.schemas import CORE_MEASURES, INPUT_SCHEMAS

# The columns that consumers read, plus two headers so that monitoring doesn't have to parse the payload.
PUBLISHED_SCHEMA = (
    f"{INPUT_SCHEMAS['parsed_messages']}, timestamp_ms bigint, null_cells int"
)

_TEXT_COLUMNS = ("gateway_serial", "gateway_model")


def encode_frames(readings: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Encode each reading as a single-row frame. The input must have ``seq``, ``stream_key`` and ``arrived_at``.

    ``ts`` is renamed to ``timestamp``. Timestamps are written as epoch milliseconds and missing values as JSON null.
    """
    encoders = {"timestamp": F.unix_millis, "double": finite}
    dtypes = dict(readings.dtypes)
    encoded_columns = {
        "timestamp" if name == "ts" else name: encoders.get(dtypes[name], F.col)(
            quoted(name)
        )
        for name in columns
    }
    quoted_names = [quoted(name) for name in encoded_columns]
    frame_columns = [
        F.expr(f"named_struct('0', {name}) as {name}") for name in quoted_names
    ]
    frame = F.to_json(F.struct(*frame_columns), {"ignoreNullFields": "false"})
    return readings.withColumns(encoded_columns).select(
        "seq",
        "stream_key",
        "arrived_at",
        encode_payload(frame).alias("payload"),
        F.unix_millis("ts").alias("timestamp_ms"),
        F.expr(" + ".join(f"int({name} is null)" for name in quoted_names)).alias(
            "null_cells"
        ),
    )


def decode_frames(
    messages: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Explode frames into typed rows, keeping the message columns. Missing or malformed cells become null.

    An invalid or empty frame produces one row with a null ``row_no``. ``opens_message`` is true for exactly one row
    per message, so messages can be counted without a distinct aggregation.
    """
    parsed = with_columns_computed_once(
        messages, _frame=parse_json(try_decode_utf8(payload_bytes(F.col("payload"))))
    )
    variant_fields = ", ".join(
        f"{name}: map<string, variant>" for name in ("timestamp", *_TEXT_COLUMNS)
    )
    with_cell_maps = with_columns_computed_once(
        parsed,
        _texts=F.col("_frame").try_cast("map<string, map<string, string>>"),
        _variants=F.col("_frame").try_cast(f"struct<{variant_fields}>"),
    )

    def decode_row(row_number: Column) -> Column:
        def get_variant(column: str) -> Column:
            return F.try_element_at(F.col("_variants")[column], row_number)

        def get_string(column: Column) -> Column:
            return F.try_element_at(F.try_element_at("_texts", column), row_number)

        return F.struct(
            row_number.cast("int").alias("row_no"),
            let(json_integer(get_variant("timestamp")), from_epoch_millis).alias("ts"),
            *(json_string(get_variant(name)).alias(name) for name in _TEXT_COLUMNS),
            parse_doubles(
                F.transform(typed_literal(measures, "array<string>"), get_string)
            ).alias("_measures"),
        )

    def decode_rows(row_numbers: Column) -> Column:
        return F.when(
            F.forall(row_numbers, _is_row_number), F.transform(row_numbers, decode_row)
        )

    # A field that isn't a JSON object casts to null, which makes the whole array of row numbers null.
    row_numbers = F.array_distinct(
        F.flatten(
            F.transform(F.map_values("_texts"), lambda column: F.map_keys(column))
        )
    )
    exploded = with_cell_maps.select(
        *messages.columns,
        F.posexplode_outer(let(row_numbers, decode_rows)).alias("_place", "_row"),
    )
    return exploded.select(
        *messages.columns,
        F.expr("coalesce(_place, 0) = 0 as opens_message"),
        *(f"_row.{name}" for name in ("row_no", "ts", *_TEXT_COLUMNS)),
        *unpack_array("_row._measures", measures),
    )


def frame_rows(
    messages: DataFrame, measures: Sequence[str] = CORE_MEASURES
) -> DataFrame:
    """Return the decoded readings, keyed by ``seq`` and ``row_no``. Invalid and empty frames are dropped."""
    readings = decode_frames(messages, measures).filter("row_no is not null")
    return readings.select("seq", "row_no", "ts", *_TEXT_COLUMNS, *measures)


def _is_row_number(key: Column) -> Column:
    row_number = key.try_cast("int")
    return (row_number >= 0) & (row_number.cast("string") == key)
