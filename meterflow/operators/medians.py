"""Compute exact medians for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Values within about 0.1% of each other share a histogram bin.
_BINS_PER_LOG_UNIT = 1000


def exact_medians(df: DataFrame, key_cols: Sequence[str], value_col: str) -> DataFrame:
    """Return the ``median`` of a column of finite values per key, averaging the middle two for an even count.

    The built-in aggregate holds all of a group's values in one task's memory. This uses a histogram to find the one
    or two narrow bins containing the middle values, then ranks only the distinct values in those bins.
    """
    binned_df = df.select(
        *key_cols,
        value_col,
        F.floor(F.asinh(value_col) * _BINS_PER_LOG_UNIT).alias("bin")
    )
    group_window = Window.partitionBy(*key_cols)
    contains_median = F.expr("2 * below <= size and 2 * (below + count) >= size")
    median_bins_df = (
        binned_df.groupBy(*key_cols, "bin")
        .count()
        .withColumn(
            "below", F.sum("count").over(group_window.orderBy("bin")) - F.col("count")
        )
        .withColumn("size", F.sum("count").over(group_window))
        .filter(contains_median)
        .drop("count")
    )
    bin_window = Window.partitionBy(*key_cols, "bin").orderBy(value_col)
    return (
        binned_df.join(median_bins_df, [*key_cols, "bin"])
        .groupBy(*key_cols, "bin", "below", "size", value_col)
        .count()
        .withColumn(
            "below", F.col("below") + F.sum("count").over(bin_window) - F.col("count")
        )
        .filter(contains_median)
        .groupBy(*key_cols)
        .agg(F.avg(value_col).alias("median"))
    )
