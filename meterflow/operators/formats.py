"""Registry of message formats and their mappings to lake tables.

Supporting a new device requires only a new registry row, with no code changes.
"""

import re
from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from meterflow.operators.columns import to_struct_type

TIME_COLUMN = "ts"
COLUMN_TYPES = {
    "timestamp": TimestampType(),
    "string": StringType(),
    "integer": IntegerType(),
    "float": DoubleType(),
}
TIME_UNITS = ("s", "ms")
MAX_FORMATS = 10_000

# Every lake table starts with these audit columns. ``reading_id`` is the sequence number of the source message.
AUDIT_SCHEMA = "timestamp_extracted timestamp, date_extracted string, reading_date date, reading_id bigint, format_name string"

_FIXED_TYPES = {TIME_COLUMN: "timestamp", "gateway_serial": "string"}
_RESERVED_COLUMNS = frozenset(
    "timestamp_extracted date_extracted reading_date reading_id format_name target_table batch "
    "seq topic stream_key arrived_at payload reject_reason key_count".split()
)


class RegistryError(ValueError):
    """Raised when the format registry is invalid."""


@dataclass(frozen=True)
class FieldMapping:
    """Maps a flattened key to a column. The default applies only to a missing key, never to an explicit null."""

    source_key: str
    target_column: str
    target_type: str
    time_unit: str | None = None
    default_value: str | None = None
    column_comment: str | None = None


@dataclass(frozen=True)
class MessageFormat:
    """Matches objects that have every key in ``has_columns`` and, if set, exactly ``num_columns`` flattened keys."""

    format_name: str
    format_order: int
    target_table: str
    field_map: tuple[FieldMapping, ...]
    num_columns: int | None = None
    has_columns: tuple[str, ...] = ()

    def fields_for(self, column: str) -> list[FieldMapping]:
        """Return the field mappings for a column. If a message contains several, the last one takes precedence."""
        return [field for field in self.field_map if field.target_column == column]


class Registry:
    """A validated set of message formats, sorted by matching priority."""

    def __init__(self, formats: Iterable[MessageFormat]):
        self.formats = sorted(
            formats, key=lambda fmt: (fmt.format_order, fmt.format_name)
        )
        self.column_types = {TIME_COLUMN: "timestamp"}
        if len({fmt.format_name for fmt in self.formats}) < len(self.formats):
            raise RegistryError("two formats have the same name")
        for fmt in self.formats:
            if not re.fullmatch(r"[A-Za-z]\w*", fmt.target_table, re.ASCII):
                raise RegistryError(
                    f"{fmt.format_name}: {fmt.target_table!r} can't name a table"
                )
            for field in fmt.field_map:
                if error := self._problem(field):
                    raise RegistryError(
                        f"{fmt.format_name}: column {field.target_column!r} {error}"
                    )
                self.column_types[field.target_column] = field.target_type

    @classmethod
    def from_table(cls, formats: DataFrame) -> "Registry":
        """Load the registry from a table with one row per format."""
        rows = [row.asDict() for row in formats.limit(MAX_FORMATS + 1).collect()]
        if len(rows) > MAX_FORMATS:
            raise RegistryError(f"more than {MAX_FORMATS} formats")
        for row in rows:
            row["has_columns"] = tuple(
                key for key in row["has_columns"] or () if key is not None
            )
            row["field_map"] = tuple(
                FieldMapping(**field.asDict())
                for field in row["field_map"]
                if field is not None
            )
        return cls(MessageFormat(**row) for row in rows)

    @property
    def tables(self) -> list[str]:
        return list(dict.fromkeys(fmt.target_table for fmt in self.formats))

    @property
    def keys(self) -> set[str]:
        """All flattened keys that any format requires or maps."""
        source_keys = {
            field.source_key for fmt in self.formats for field in fmt.field_map
        }
        return source_keys.union(*(fmt.has_columns for fmt in self.formats))

    def columns_of(self, table: str) -> list[StructField]:
        """Return the columns mapped by a table's formats, including their comments."""
        comments: dict[str, str | None] = {}
        for fmt in self.formats:
            for field in fmt.field_map if fmt.target_table == table else ():
                comments[field.target_column] = (
                    comments.get(field.target_column) or field.column_comment
                )
        return [
            StructField(
                name,
                COLUMN_TYPES[self.column_types[name]],
                metadata={"comment": comment} if comment else {},
            )
            for name, comment in comments.items()
        ]

    def table_schema(self, table: str) -> StructType:
        return StructType([*to_struct_type(AUDIT_SCHEMA), *self.columns_of(table)])

    def loosened(self) -> "Registry":
        """Return a copy that skips the key count check for formats with required keys, to tolerate firmware changes."""
        return Registry(
            replace(fmt, num_columns=None) if fmt.has_columns else fmt
            for fmt in self.formats
        )

    def _problem(self, field: FieldMapping) -> str | None:
        name = field.target_column
        if (
            not re.fullmatch(r"[A-Za-z0-9]\w*", name or "", re.ASCII)
            or name.lower() in _RESERVED_COLUMNS
        ):
            return "has a name that can't be used"
        if any(
            other != name and other.lower() == name.lower()
            for other in self.column_types
        ):
            return "differs from another only in case"
        if field.source_key is None:
            return "has no source key"
        if field.target_type not in COLUMN_TYPES:
            return f"has the unknown type {field.target_type!r}"
        if field.time_unit not in (None, *TIME_UNITS):
            return f"has the unknown time unit {field.time_unit!r}"
        expected_type = {**self.column_types, **_FIXED_TYPES}.get(
            name, field.target_type
        )
        return (
            f"is both {expected_type} and {field.target_type}"
            if expected_type != field.target_type
            else None
        )
