"""Timestamp, time zone and calendar helpers.

A ``timestamp`` is an instant and a ``timestamp_ntz`` is a wall-clock time. Nothing here depends on the session time
zone. Conversions use ``from_utc_timestamp``, which resolves the zone once, whereas ``convert_timezone``
would resolve it for every row.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

LOCAL_ZONE = "Africa/Lagos"
LOGGER_ZONE = "America/New_York"

MINUTE_SECONDS = 60
QUARTER_HOUR_SECONDS = 900
HOUR_SECONDS = 3600
DAY_SECONDS = 86400
MICROS_PER_SECOND = 1_000_000

# Valid range for device timestamps in epoch milliseconds: 1678-01-01 (inclusive) to 2262-01-01 (exclusive).
MIN_EPOCH_MILLIS = -9_214_560_000_000
END_EPOCH_MILLIS = 9_214_646_400_000

_ISO_TIME_PATTERN = r"\A\d{4}-\d\d-\d\d[T ]\d\d:\d\d(:\d\d(\.\d+)?)?"


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def micros_to_ntz(micros: Column) -> Column:
    """Convert microseconds since 1970-01-01 00:00 to a ``timestamp_ntz``."""
    return F.timestamp_add("MICROSECOND", micros, _epoch())


def ntz_to_micros(local_ts: Column) -> Column:
    """Convert a ``timestamp_ntz`` to microseconds since 1970-01-01 00:00, for integer arithmetic."""
    return ((local_ts - _epoch()).cast("decimal(18,6)") * MICROS_PER_SECOND).cast(
        "bigint"
    )


def instant_to_ntz(instant: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert an instant to the local ``timestamp_ntz`` in ``zone``."""
    return micros_to_ntz(F.unix_micros(F.from_utc_timestamp(instant, zone)))


def ntz_to_instant(local_ts: Column, zone: str = LOCAL_ZONE) -> Column:
    """Convert a local ``timestamp_ntz`` in ``zone`` to an instant."""
    return F.to_utc_timestamp(F.timestamp_micros(ntz_to_micros(local_ts)), zone)


def shift(instant: Column, seconds: int) -> Column:
    """Add ``seconds`` of elapsed time to an instant."""
    return F.timestamp_micros(F.unix_micros(instant) + seconds * MICROS_PER_SECOND)


def floor_micros(micros: Column, seconds: int) -> Column:
    """Round microseconds down to a multiple of ``seconds``, including for pre-epoch values."""
    return micros - F.pmod(micros, F.lit(seconds * MICROS_PER_SECOND))


def floor_instant(instant: Column, seconds: int) -> Column:
    """Truncate an instant to the start of its epoch-aligned window of length ``seconds``."""
    return F.timestamp_micros(floor_micros(F.unix_micros(instant), seconds))


def floor_ntz(local_ts: Column, seconds: int) -> Column:
    """Truncate a ``timestamp_ntz`` to the start of its window of length ``seconds``."""
    return micros_to_ntz(floor_micros(ntz_to_micros(local_ts), seconds))


def utc_date(instant: Column) -> Column:
    """Return the UTC date of an instant."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / DAY_SECONDS).cast("int")
    )


def utc_day_stamp(instant: Column) -> Column:
    """Format the UTC date of an instant as ``yyyyMMdd``."""
    return F.replace(utc_date(instant).cast("string"), F.lit("-"))


def calendar_parts(local_ts: Column) -> dict[str, Column]:
    """Return the local date, month and year columns as a mapping for ``withColumns``."""
    return {
        "local_date": local_ts.cast("date"),
        "local_month": F.month(local_ts),
        "local_year": F.year(local_ts),
    }


def week_of_month(day: Column) -> Column:
    """Return the ISO week of ``day`` minus the ISO week of the first day of its month, plus one.

    ISO weeks restart around New Year, so the result can be negative there: 2024-12-30 gives -46.
    """
    return F.weekofyear(day) - F.weekofyear(F.trunc(day, "month")) + 1


def from_epoch_millis(millis: Column) -> Column:
    """Convert epoch milliseconds, rounded down, to an instant; null outside the years 1678 to 2261."""
    in_range = (millis >= MIN_EPOCH_MILLIS) & (millis < END_EPOCH_MILLIS)
    return F.when(in_range, F.timestamp_millis(F.floor(millis).cast("bigint")))


def from_iso_text(text: Column) -> Column:
    """Parse an ISO 8601 timestamp, assuming UTC if it has no offset; null if malformed."""
    with_offset = F.when(
        text.rlike(_ISO_TIME_PATTERN + r"\z"), F.concat(text, F.lit("Z"))
    )
    return with_offset.when(
        text.rlike(_ISO_TIME_PATTERN + r"(Z|[+-]\d\d:?\d\d)\z"), text
    ).try_cast("timestamp")


def is_dst_transition(local_as_utc: Column, zone: str) -> Column:
    """Check whether a local time, encoded as a UTC timestamp, falls in a DST gap or overlap in ``zone``."""
    instant = F.to_utc_timestamp(local_as_utc, zone)
    at_next_offset = shift(
        F.to_utc_timestamp(shift(local_as_utc, DAY_SECONDS), zone), -DAY_SECONDS
    )
    in_gap = F.from_utc_timestamp(instant, zone) != local_as_utc
    in_overlap = (at_next_offset != instant) & (
        F.from_utc_timestamp(at_next_offset, zone) == local_as_utc
    )
    return in_gap | in_overlap
