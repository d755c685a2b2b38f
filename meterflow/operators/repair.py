"""Upsert logger lines into stored readings: insert new readings, and repair those stored with all-zero voltages.

The merge semantics are sequential. Lines are applied in order, a line overwrites a row only while the row is dead
(all three voltages are 0), and it overwrites only the columns that its file supplies. A key's lines therefore apply
up to and including the first that leaves the row live, and that line can be found with a window instead of a loop.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.power import is_dead
from meterflow.operators.columns import unpack_array, with_columns_computed_once
from meterflow.operators.dedupe import keep_last
from meterflow.schemas import SERVING_KEY, VOLTAGES

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)


def compute_repair_changes(
    stored_df: DataFrame,
    lines_df: DataFrame,
    measures: Sequence[str],
    order_cols: Sequence[str],
) -> DataFrame:
    """Return the rows to upsert after applying the lines, with ``change`` set to ``insert`` or ``update``.

    :param stored_df: the current rows for the lines' keys. The result has the same columns, plus ``change``.
    :param lines_df: keyed lines with the arrays ``values`` and ``supplied``, aligned with ``measures``.
    :param order_cols: the columns that define the order in which lines are applied.
    """
    key_cols = list(SERVING_KEY)
    lines_df = lines_df.select(
        *key_cols, F.struct(*order_cols).alias("place"), "supplied", "values"
    )
    non_key_cols = [name for name in stored_df.columns if name not in key_cols]
    # Filters are pushed down to the scan through any join in ``stored_df``, so only the keys of live rows are shuffled.
    live_keys_df = stored_df.filter(~is_dead()).select(*key_cols)
    dead_df = stored_df.filter(is_dead()).select(
        *key_cols, F.struct(*non_key_cols).alias("_row")
    )
    # Most lines duplicate a stored live row. The rest are shuffled once, and later steps reuse that partitioning.
    candidates_df = (
        lines_df.join(live_keys_df, key_cols, "left_anti")
        .join(dead_df, key_cols, "left")
        .repartition(*key_cols)
    )

    voltage_indexes = [measures.index(name) for name in VOLTAGES]
    makes_row_live = F.expr(
        " or ".join(
            f"(supplied[{index}] and not values[{index}] <=> 0)"
            for index in voltage_indexes
        )
    )
    is_voltage_missing = F.expr(
        " or ".join(f"not supplied[{index}]" for index in voltage_indexes)
    )
    key_window = Window.partitionBy(*key_cols).orderBy("place")
    # A voltage missing from the file stays 0 in a stored row, but is null in a new row, which then counts as live.
    is_inserted_live = F.col("_row").isNull() & F.first(is_voltage_missing).over(
        key_window.rowsBetween(*_PRECEDING_FRAME)
    )
    is_already_live = (
        F.max(makes_row_live).over(key_window.rowsBetween(*_PRECEDING_FRAME))
        | is_inserted_live
    )
    applied_df = candidates_df.withColumn("_late", is_already_live).filter(
        "_late is not true"
    )

    # A line supersedes all earlier lines with the same columns, so keep only the last line per header layout.
    latest_df = keep_last(applied_df, [*key_cols, "supplied"], ["place"])
    ordered_updates = F.sort_array(
        F.collect_list(F.struct("place", "supplied", "values"))
    ).alias("_layers")
    grouped_df = latest_df.groupBy(*key_cols).agg(
        ordered_updates, F.first("_row").alias("_row")
    )
    unpacked_df = grouped_df.select(
        *key_cols,
        "_row.*",
        "_layers",
        F.expr("if(_row is null, 'insert', 'update') as change"),
    )
    merged_df = with_columns_computed_once(
        unpacked_df,
        _values=F.aggregate("_layers", F.array(*measures), _overlay_supplied_values),
    )
    passthrough_cols = [name for name in stored_df.columns if name not in measures]
    return merged_df.select(
        *passthrough_cols, *unpack_array("_values", measures), "change"
    )


def _overlay_supplied_values(values: Column, line: Column) -> Column:
    return F.transform(
        values,
        lambda current, index: F.when(
            line["supplied"][index], line["values"][index]
        ).otherwise(current),
    )
