"""Parse and compare numeric measures. Null, NaN and infinite values are all treated as missing."""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from meterflow.functions.expressions import let

# Matches numbers such as -12, 230.5 or 2.3e1, optionally space-padded. A plain cast would also accept "1d" or "0x1p3".
_DECIMAL_PATTERN = r"\A *+[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?+ *+\z"


def is_finite(value: Column | str) -> Column:
    """Check whether a value is finite; null for null input. NaN gives false because Spark orders it above infinity."""
    return F.abs(value) < math.inf


def finite(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise null."""
    return F.when(is_finite(value), F.col(value) if isinstance(value, str) else value)


def finite_or_zero(value: Column | str) -> Column:
    """Return the value if it is finite, otherwise 0."""
    return finite(value).otherwise(0.0)


def magnitude(value: Column | str) -> Column:
    """Return the absolute value, or 0 if it is missing. A sensor installed backwards flips the sign."""
    abs_value = F.abs(value)
    return F.when(abs_value < math.inf, abs_value).otherwise(0.0)


def _parse_decimal_string(text: Column) -> Column:
    return F.when(text.rlike(_DECIMAL_PATTERN), text.cast("double"))


def parse_double(text: Column) -> Column:
    """Parse a string as a double; null if it is malformed or not finite."""
    return let(_parse_decimal_string(text), finite)


def parse_doubles(texts: Column) -> Column:
    """Parse each element of a string array with the same rules as ``parse_double``."""
    return F.transform(F.transform(texts, _parse_decimal_string), finite)


def parse_int(text: Column) -> Column:
    """Parse a string as a 32-bit integer; null if it is malformed, fractional or out of range."""
    return let(
        parse_double(text),
        lambda number: F.when(number % 1 == 0, number.try_cast("int")),
    )


def quantize_for_ranking(value: Column) -> Column:
    """Scale the value to whole millionths so that floating-point summation order can't break ranking ties."""
    return F.rint(value * 1e6)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Check whether the value, rounded to six decimals, is strictly above the threshold.

    Rounding goes through a decimal string and is slow, so it is applied only to values near the threshold.
    """
    near_threshold = F.abs(value - threshold) < 1e-5
    return F.when(near_threshold, F.round(value, 6) > threshold).otherwise(
        value > threshold
    )
