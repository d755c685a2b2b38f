"""Parse raw device messages into typed rows: decode, flatten, detect the format, map and cast.

The registry is embedded as a few array literals, so the query plan has the same size for any number of formats and
needs no join or shuffle. Invalid messages get a reject reason and never raise an error.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.functions.clock import from_epoch_millis, utc_date, utc_day_stamp
from meterflow.functions.expressions import let, typed_literal
from meterflow.functions.flat_records import LEAF_SCHEMA, flatten_json
from meterflow.functions.numbers import parse_double, parse_int
from meterflow.functions.payloads import payload_bytes, try_decode_utf8
from meterflow.operators.columns import unpack_array, with_columns_computed_once
from meterflow.operators.formats import TIME_COLUMN, MessageFormat, Registry

# Devices wrap scalars in single-element arrays, so every occurrence of this substring is removed from flattened keys.
FIRST_INDEX = "_0"

# Numeric epoch values above this threshold are treated as milliseconds, all others as seconds.
EPOCH_MILLIS_THRESHOLD = 1e12


def detect_formats(
    messages_df: DataFrame, registry: Registry, *, all_leaves: bool = False
) -> DataFrame:
    """Add ``outcome``, ``key_count``, ``leaves`` and the first matching format's index, name and target table.

    The outcome is the first of ``bad_base64``, ``bad_utf8``, ``bad_json``, ``not_object`` and ``no_format`` that
    applies, otherwise ``matched``. Unless ``all_leaves`` is set, only the keys that the registry uses are returned.
    """
    decoded_df = with_columns_computed_once(
        messages_df, _bytes=payload_bytes(F.col("payload"))
    )
    text = try_decode_utf8(F.col("_bytes"))
    record = flatten_json(
        text, erase=FIRST_INDEX, keep=None if all_leaves else registry.keys
    )
    decode_error = F.when(F.col("_bytes").isNull(), "bad_base64").when(
        text.isNull(), "bad_utf8"
    )
    flat_df = with_columns_computed_once(
        decoded_df, _record=record, _damage=decode_error
    ).select(*messages_df.columns, "_damage", "_record.*")

    formats = typed_literal(
        [
            {
                "name": fmt.format_name,
                "table": fmt.target_table,
                "size": fmt.num_columns,
                "keys": fmt.has_columns,
            }
            for fmt in registry.formats
        ],
        "array<struct<name: string, table: string, size: int, keys: array<string>>>",
    )

    def matches_format(fmt: Column) -> Column:
        has_keys = F.forall(fmt["keys"], lambda key: F.map_contains_key("leaves", key))
        return (F.col("key_count") == F.coalesce(fmt["size"], "key_count")) & has_keys

    position = F.array_position(F.transform(formats, matches_format), True).cast("int")
    matched_df = with_columns_computed_once(
        flat_df, format_no=F.nullif(position, F.lit(0)) - 1
    )
    outcome = (
        F.when(~F.col("is_json"), "bad_json")
        .when(F.col("key_count").isNull(), "not_object")
        .when(F.col("format_no").isNull(), "no_format")
        .otherwise("matched")
    )
    matched_format = F.get(formats, "format_no")
    return matched_df.withColumns(
        {
            "outcome": F.coalesce("_damage", outcome),
            "format_name": matched_format["name"],
            "target_table": matched_format["table"],
        }
    ).drop("_damage", "is_json")


def parse_typed_messages(messages_df: DataFrame, registry: Registry) -> DataFrame:
    """Add ``reject_reason``, the lake's audit columns, and every column that the registry maps.

    A message is rejected with its outcome if it is not ``matched``, or with ``no_time`` if its format's timestamp key
    is missing. Values that can't be cast, including invalid timestamps, become null and the message is still accepted.
    """
    cols_by_type = {
        dtype: [
            name
            for name, col_type in registry.column_types.items()
            if col_type == dtype
        ]
        for dtype in _READERS
    }
    value_arrays = {
        f"_{dtype}": _read_columns(registry, columns, dtype)
        for dtype, columns in cols_by_type.items()
        if columns
    }
    time_keys = _column_sources(registry, [TIME_COLUMN])[0]["keys"]
    is_time_missing = (F.size(time_keys) > 0) & ~F.exists(
        time_keys, lambda key: F.map_contains_key("leaves", key)
    )
    reason = F.when(F.col("outcome") != "matched", F.col("outcome")).when(
        is_time_missing, "no_time"
    )
    typed_df = with_columns_computed_once(
        detect_formats(messages_df, registry), reject_reason=reason
    ).withColumns(value_arrays)
    mapped_cols = [
        column
        for dtype, columns in cols_by_type.items()
        for column in unpack_array(f"_{dtype}", columns)
    ]
    audit_cols = {
        "timestamp_extracted": F.col("arrived_at"),
        "date_extracted": utc_day_stamp(F.col("arrived_at")),
        "reading_date": utc_date(F.col(TIME_COLUMN)),
        "reading_id": F.col("seq"),
    }
    status_cols = ["reject_reason", "key_count", "format_name", "target_table"]
    return typed_df.select(
        *messages_df.columns, *status_cols, *mapped_cols
    ).withColumns(audit_cols)


def select_rejected(typed_df: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payloads, reject reasons and key counts."""
    rejected_df = typed_df.filter("reject_reason is not null")
    return rejected_df.select(
        "seq", "reject_reason", "topic", "arrived_at", "payload", "key_count"
    )


def select_dead_letters(typed_df: DataFrame) -> DataFrame:
    """Return rejected messages with their raw payloads, plus the full ``flat_record`` for JSON objects."""
    record = flatten_json(
        try_decode_utf8(payload_bytes(F.col("payload"))), erase=FIRST_INDEX
    )
    return select_rejected(typed_df).withColumn("flat_record", record["leaves"])


def profile_keys(messages_df: DataFrame, registry: Registry) -> DataFrame:
    """Profile each flattened key per format: message count, counts by value type, numeric range and target column."""
    leaves_df = detect_formats(messages_df, registry, all_leaves=True).select(
        "format_no", "format_name", F.explode("leaves").alias("flat_key", "leaf")
    )
    kind = F.col("leaf.kind")
    number = F.when(kind == "number", F.col("leaf.text").cast("double"))
    profile_df = leaves_df.groupBy("format_no", "format_name", "flat_key").agg(
        F.count("*").alias("messages"),
        *(
            F.count_if(kind == name).alias(f"{name}_values")
            for name in ("null", "number", "string")
        ),
        F.min(number).alias("min_number"),
        F.max(number).alias("max_number"),
    )
    mappings = [
        {field.source_key: field.target_column for field in fmt.field_map}
        for fmt in registry.formats
    ]
    target = F.try_element_at(
        F.get(typed_literal(mappings, "array<map<string, string>>"), "format_no"),
        "flat_key",
    )
    return profile_df.withColumns(
        {
            "format_name": F.coalesce("format_name", F.lit("(none)")),
            "target_column": target,
        }
    ).drop("format_no")


def _column_sources(registry: Registry, columns: list[str]) -> Column:
    """Look up each column's source keys, default value and time unit for the row's format."""

    def build_source(fmt: MessageFormat, column: str) -> dict:
        fields = fmt.fields_for(column)
        default = next(
            (
                field.default_value
                for field in reversed(fields)
                if field.default_value is not None
            ),
            None,
        )
        return {
            "keys": [field.source_key for field in fields],
            "default": None if default is None else {"kind": "string", "text": default},
            "unit": fields[-1].time_unit if fields else None,
        }

    sources = [
        [build_source(fmt, column) for column in columns] for fmt in registry.formats
    ]
    source_type = f"struct<keys: array<string>, default: {LEAF_SCHEMA}, unit: string>"
    return F.get(typed_literal(sources, f"array<array<{source_type}>>"), "format_no")


def _read_columns(registry: Registry, columns: list[str], dtype: str) -> Column:
    """Parse the values of all columns of one data type into an array."""

    def read_value(source: Column) -> Column:
        leaf = F.aggregate(
            source["keys"],
            source["default"],
            lambda acc, key: F.coalesce(F.try_element_at("leaves", key), acc),
        )
        return let(
            leaf, lambda resolved_leaf: _READERS[dtype](resolved_leaf, source["unit"])
        )

    return F.transform(_column_sources(registry, columns), read_value)


def _read_time(leaf: Column, unit: Column) -> Column:
    """Parse an epoch time. Strings use the declared unit; numbers come in mixed units, inferred from magnitude."""

    def to_timestamp(epoch: Column) -> Column:
        is_millis = F.coalesce(
            F.when(leaf["kind"] == "string", unit == "ms"),
            epoch > EPOCH_MILLIS_THRESHOLD,
        )
        return let(
            epoch.try_cast("decimal(24,9)") * F.when(is_millis, 1).otherwise(1000),
            from_epoch_millis,
        )

    return let(parse_double(leaf["text"]), to_timestamp)


_READERS = {
    "timestamp": _read_time,
    "string": lambda leaf, _unit: F.when(leaf["kind"] == "string", leaf["text"]),
    "integer": lambda leaf, _unit: parse_int(leaf["text"]),
    "float": lambda leaf, _unit: parse_double(leaf["text"]),
}
