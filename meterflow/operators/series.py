"""Window operations on time series that stay parallel when the data is skewed toward one series.

A window partitioned by gateway sorts all of a gateway's readings in one task. These operators split each series into
time slices and process the slices independently. Only a row or two per slice is then sorted per series to handle the
slice boundaries, and the results match those of a single window.

Time columns hold microseconds: see ``ntz_to_micros`` and ``unix_micros``.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.functions.clock import HOUR_SECONDS, MICROS_PER_SECOND, floor_micros

SLICE_SECONDS = HOUR_SECONDS

_PRECEDING_FRAME = (Window.unboundedPreceding, -1)
_CUMULATIVE_FRAME = (Window.unboundedPreceding, 0)


def with_lag_lead(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    *,
    previous: Sequence[str] = (),
    following: Sequence[str] = (),
    position: str | None = None,
    ties: Sequence[str] = (),
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Add lag, lead and row number columns per series, ordered by ``time`` and then by the tiebreakers in ``ties``.

    :param previous: columns to lag. Each adds ``previous_<name>``, the latest non-null value among the earlier rows.
    :param following: columns to lead. Each adds ``next_<name>``, the value in the next row.
    :param position: the name of an output column for the 1-based row number within the series.
    """
    sliced_df = df.withColumn("_slice", _time_slice_index(time, slice_seconds))
    sort_key = F.struct(time, *ties) if ties else F.col(time)
    slice_summary_df = sliced_df.groupBy(*key, "_slice").agg(
        F.count("*").alias("_rows"),
        *(
            F.max_by(name, F.when(F.col(name).isNotNull(), sort_key)).alias(
                f"_last_{name}"
            )
            for name in previous
        ),
        *(F.min_by(name, sort_key).alias(f"_first_{name}") for name in following),
    )
    slice_window = Window.partitionBy(*key, "_slice").orderBy(time, *ties)
    series_window = Window.partitionBy(*key).orderBy("_slice")

    # Each result combines a value from the row's own slice with a cross-slice value (``_far_*``) from the others.
    in_slice_cols = {}
    cross_slice_cols = {}
    result_cols = []
    for name in previous:
        in_slice_cols[f"previous_{name}"] = F.last(name, ignorenulls=True).over(
            slice_window.rowsBetween(*_PRECEDING_FRAME)
        )
        cross_slice_cols[f"previous_{name}"] = F.last(
            f"_last_{name}", ignorenulls=True
        ).over(series_window.rowsBetween(*_PRECEDING_FRAME))
        result_cols.append(
            F.coalesce(f"previous_{name}", f"_far_previous_{name}").alias(
                f"previous_{name}"
            )
        )
    for name in following:
        in_slice_cols["_ends_slice"] = F.lead(time).over(slice_window).isNull()
        in_slice_cols[f"next_{name}"] = F.lead(name).over(slice_window)
        cross_slice_cols[f"next_{name}"] = F.lead(f"_first_{name}").over(series_window)
        next_slice_value = F.when(F.col("_ends_slice"), F.col(f"_far_next_{name}"))
        result_cols.append(
            next_slice_value.otherwise(F.col(f"next_{name}")).alias(f"next_{name}")
        )
    if position:
        in_slice_cols[position] = F.row_number().over(slice_window)
        cross_slice_cols[position] = F.sum("_rows").over(
            series_window.rowsBetween(*_CUMULATIVE_FRAME)
        ) - F.col("_rows")
        result_cols.append(
            (F.col(position) + F.col(f"_far_{position}")).alias(position)
        )

    cross_slice_df = slice_summary_df.select(
        *key,
        "_slice",
        *(value.alias(f"_far_{name}") for name, value in cross_slice_cols.items()),
    )
    in_slice_df = sliced_df.repartition(*key, "_slice").withColumns(in_slice_cols)
    # The window leaves the rows partitioned and sorted by the join key, so a sort-merge join doesn't reshuffle them.
    return in_slice_df.join(
        cross_slice_df.hint("merge"), [*key, "_slice"], "left"
    ).select(*df.columns, *result_cols)


def find_runs(
    df: DataFrame,
    key: Sequence[str],
    time: str,
    state: Column,
    *,
    max_gap_seconds: int | None = None,
    totals: Mapping[str, tuple[Callable[[str], Column], str]] | None = None,
    slice_seconds: int = SLICE_SECONDS,
) -> DataFrame:
    """Return one row per maximal run of consecutive rows with the same ``state`` (gaps and islands).

    Each run has its ``state``, its ``start`` and ``end`` times, its number of ``readings``, and ``after``, the time of
    the next row. Rows with a null state end a run but don't form one. Times must be unique within a series.

    :param max_gap_seconds: a longer gap between two rows also ends the run.
    :param totals: additional aggregates, each given as ``name: (F.sum, F.min or F.max, column)``.
    """
    totals = totals or {}

    def continues_run(start_col: str, end_col: str, window: Window) -> Column:
        is_same_state = F.col("state").eqNullSafe(F.lag("state").over(window))
        gap = F.col(start_col) - F.lag(end_col).over(window)
        return is_same_state & (
            gap.isNotNull()
            if max_gap_seconds is None
            else gap <= max_gap_seconds * MICROS_PER_SECOND
        )

    def assign_run_id(window: Window) -> Column:
        return F.sum(F.when(F.col("_continues"), 0).otherwise(1)).over(
            window.rowsBetween(*_CUMULATIVE_FRAME)
        )

    slice_window = Window.partitionBy(*key, "_slice").orderBy(time)
    partial_runs_df = (
        df.withColumns(
            {"_slice": _time_slice_index(time, slice_seconds), "state": state}
        )
        .repartition(*key, "_slice")
        .withColumns(
            {
                "_continues": continues_run(time, time, slice_window),
                "after": F.lead(time).over(slice_window),
            }
        )
        .withColumn("_piece", assign_run_id(slice_window))
        .groupBy(*key, "_slice", "_piece", "state")
        .agg(
            F.min(time).alias("start"),
            F.max(time).alias("end"),
            F.count("*").alias("readings"),
            F.max_by("after", time).alias("after"),
            *(
                agg_func(column).alias(name)
                for name, (agg_func, column) in totals.items()
            ),
        )
    )

    # Only a slice's first and last partial runs can merge across slices. Interior runs stay in their slice's partition.
    is_interior = (F.col("_piece") > 1) & F.col("after").isNotNull()
    merge_window = Window.partitionBy(*key, "_slice").orderBy("start")
    return (
        partial_runs_df.filter(F.col("state").isNotNull() | ~is_interior)
        .withColumn("_slice", F.when(is_interior, F.col("_slice")))
        .withColumns(
            {
                "_continues": (F.col("_piece") == 1)
                & continues_run("start", "end", merge_window),
                "after": F.coalesce("after", F.lead("start").over(merge_window)),
            }
        )
        .filter("state is not null")
        .withColumn("_run", assign_run_id(merge_window))
        .groupBy(*key, "_slice", "_run", "state")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.sum("readings").alias("readings"),
            F.max_by("after", "end").alias("after"),
            *(agg_func(name).alias(name) for name, (agg_func, _) in totals.items()),
        )
        .drop("_slice", "_run")
    )


def with_trailing_mean(
    df: DataFrame, key: Sequence[str], time: str, value_col: str, window_seconds: int
) -> DataFrame:
    """Add ``trailing_mean`` and ``trailing_rows`` over the interval ``(time - window_seconds, time]`` for each row.

    Spark recomputes a sliding frame for every row, which is quadratic for a high-frequency series. With slices as long
    as the window, every window is a suffix of one slice plus a prefix of the next, and both are running sums.
    """
    slice_start = floor_micros(F.col(time), window_seconds)
    duplicated_df = df.select(
        "*", F.explode(F.array(F.lit(False), F.lit(True))).alias("_carried")
    ).withColumns(
        {
            "_slice": F.when(
                F.col("_carried"), slice_start + window_seconds * MICROS_PER_SECOND
            ).otherwise(slice_start),
            "_offset": F.col(time) - slice_start,
        }
    )
    slice_window = Window.partitionBy(*key, "_slice")
    prefix_window = slice_window.orderBy("_offset").rangeBetween(*_CUMULATIVE_FRAME)
    suffix_window = slice_window.orderBy(F.desc("_offset")).rangeBetween(
        *_PRECEDING_FRAME
    )
    current_value = F.when(~F.col("_carried"), F.col(value_col))
    carried_value = F.when(F.col("_carried"), F.col(value_col))
    summed_df = duplicated_df.repartition(*key, "_slice").withColumns(
        {
            "trailing_rows": F.count(current_value).over(prefix_window)
            + F.count(carried_value).over(suffix_window),
            "_sum": F.sum(current_value).over(prefix_window)
            + F.coalesce(F.sum(carried_value).over(suffix_window), F.lit(0.0)),
        }
    )
    mean = F.try_divide("_sum", "trailing_rows").alias("trailing_mean")
    return summed_df.filter("not _carried").select(*df.columns, mean, "trailing_rows")


def merge_intervals(
    intervals_df: DataFrame,
    key: Sequence[str],
    start_col: str,
    end_col: str,
    max_gap_seconds: int,
) -> DataFrame:
    """Add ``session``, an ID shared by intervals that overlap or are at most ``max_gap_seconds`` apart.

    Each series is sorted in one task, so individual events should first be aggregated into intervals per time slice.
    """
    series_window = Window.partitionBy(*key).orderBy(start_col, end_col)
    session_cutoff = (
        F.max(end_col).over(series_window.rowsBetween(*_PRECEDING_FRAME))
        + max_gap_seconds * MICROS_PER_SECOND
    )
    flagged_df = intervals_df.withColumn(
        "_opens", F.when(F.col(start_col) <= session_cutoff, 0).otherwise(1)
    )
    return flagged_df.withColumn("session", F.sum("_opens").over(series_window)).drop(
        "_opens"
    )


def _time_slice_index(time: str, slice_seconds: int) -> Column:
    return F.call_function("div", F.col(time), F.lit(slice_seconds * MICROS_PER_SECOND))
