"""Utilities for building column expressions."""

import json
import operator
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once regardless of how often or where ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), 0)


def typed_literal(value, data_type: str) -> Column:
    """Build a single literal of the given type from nested lists and dictionaries."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def prefix_scan(
    values: Column, combine: Callable[[Column, Column], Column] = operator.add
) -> Column:
    """Compute the prefix sum of an integer array, or a scan with another ``combine`` operator whose identity is 0.

    Takes O(log n) passes over the array. Appending to the result one element at a time would be quadratic.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return F.transform(
            acc, lambda x, i: combine(x, F.coalesce(F.get(acc, i - stride), F.lit(0)))
        )

    def scan(numbers: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.log2(F.size(numbers) + 1).cast("int")),
            numbers,
            scan_step,
        )

    return let(values, scan)
