"""Deduplication and duplicate key detection."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


class DuplicateKeyError(ValueError):
    """Raised when a table contains duplicate keys."""


def has_non_null_key(key_columns: Sequence[str]) -> Column:
    """Return a condition that is true when all key columns are non-null."""
    return reduce(and_, (F.col(name).isNotNull() for name in key_columns))


def keep_first(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Deduplicate by key, keeping the first row according to ``order_by``. Null keys are treated as equal.

    Spark plans this as a window group limit that runs both before and after the shuffle. Each map task therefore
    emits one row per key, regardless of how many duplicates the key has.
    """
    row_number = F.row_number().over(
        Window.partitionBy(*key_columns).orderBy(*order_by)
    )
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")


def keep_last(
    df: DataFrame, key_columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Deduplicate by key, keeping the last row according to ``order_by``. Null keys are treated as equal."""
    return keep_first(df, key_columns, [F.desc(name) for name in order_by])


def deduplicate_with_counts(
    df: DataFrame,
    key_columns: Sequence[str],
    order_by: Sequence[str],
    *,
    last: bool = False,
) -> DataFrame:
    """Keep the first or last row per key according to ``order_by``, and add the key's row count as ``copies``."""
    row = F.struct(
        *(name for name in df.columns if name not in (*key_columns, "copies"))
    )
    selected_row = (F.max_by if last else F.min_by)(row, F.struct(*order_by))
    return (
        df.groupBy(*key_columns)
        .agg(selected_row.alias("_row"), F.count("*").alias("copies"))
        .select(*key_columns, "_row.*", "copies")
    )


def find_duplicate_keys(df: DataFrame, key_columns: Sequence[str]) -> DataFrame:
    """Return the duplicate keys with their row count as ``copies``. Keys containing a null are ignored."""
    return (
        df.filter(has_non_null_key(key_columns))
        .groupBy(*key_columns)
        .agg(F.count("*").alias("copies"))
        .filter("copies > 1")
    )


def find_key_violations(
    df: DataFrame,
    key_columns: Sequence[str],
    id_column: str,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return each duplicate key with its row id range and the number of distinct ``versions`` of its values."""
    versions = (
        df.filter(has_non_null_key(key_columns))
        .groupBy(*key_columns, *value_columns)
        .agg(
            F.count("*").alias("copies"),
            F.min(id_column).alias("first_id"),
            F.max(id_column).alias("last_id"),
        )
    )
    per_key = versions.groupBy(*key_columns).agg(
        F.sum("copies").alias("copies"),
        F.count("*").alias("versions"),
        F.min("first_id").alias("first_id"),
        F.max("last_id").alias("last_id"),
    )
    return per_key.filter("copies > 1")


def require_unique(df: DataFrame, key_columns: Sequence[str]) -> None:
    """Raise ``DuplicateKeyError`` if any key occurs more than once."""
    duplicate_count, example = (
        find_duplicate_keys(df, key_columns)
        .agg(F.count("*"), F.min(F.struct(*key_columns)).cast("string"))
        .first()
    )
    if duplicate_count:
        raise DuplicateKeyError(
            f"{duplicate_count} values of ({', '.join(key_columns)}) are repeated, such as {example}"
        )
