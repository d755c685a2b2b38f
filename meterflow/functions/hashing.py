"""Content hash used to identify duplicate readings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.clock import instant_to_ntz
from meterflow.schemas import BACKFILL_MEASURES

# The hashed columns, in concatenation order.
_HASHED_STRING_COLUMNS = (
    "gateway_name",
    "gateway_model",
    "gateway_serial",
    "device_name",
    "device_serial",
)
HASHED_COLUMNS = ("reading_date", "ts", *_HASHED_STRING_COLUMNS, *BACKFILL_MEASURES)


def content_hash() -> Column:
    """Return the MD5 of a lake reading's date, UTC time, identifiers and backfill measures, with no separator.

    Measures are formatted with exactly three decimals. Nulls, and measures that overflow ``decimal(10,3)``, are skipped.
    """
    parts = [
        F.col("reading_date"),
        instant_to_ntz(F.col("ts"), "UTC"),
        *(F.col(name) for name in _HASHED_STRING_COLUMNS),
        *(F.col(name).try_cast("decimal(10,3)") for name in BACKFILL_MEASURES),
    ]
    return F.md5(F.concat_ws("", *(part.cast("string") for part in parts)))
