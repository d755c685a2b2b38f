"""Range partitioning for wide rows."""

from collections.abc import Sequence
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.operators.columns import quoted


def repartition_by_slot(
    df: DataFrame, num_partitions: int, slot: Column, key_cols: Sequence[str]
) -> DataFrame:
    """Repartition into roughly equal partitions of consecutive slots. A null slot is treated as 0.

    ``repartitionByRange`` would recompute every column just to sample the data. This only counts the rows per slot,
    and splits a slot that spans several partitions by a hash of ``key_cols``.

    :param slot: a low-cardinality integer, such as a 15-minute bucket. The per-slot counts are broadcast.
    """
    if num_partitions == 1:
        return df.repartition(1)
    slotted_df = df.withColumn("_slot", F.coalesce(slot, F.lit(0)))
    counts = dict(sorted(slotted_df.groupBy("_slot").count().collect()))
    *offsets, total_rows = accumulate(counts.values(), initial=0)
    if not total_rows:
        return df
    slots_df = df.sparkSession.createDataFrame(
        pa.table({"_slot": [*counts], "_size": [*counts.values()], "_at": offsets})
    )
    position = F.col("_at") + F.pmod(F.xxhash64(*key_cols), "_size")
    partitioned_df = slotted_df.join(F.broadcast(slots_df), "_slot").repartitionById(
        num_partitions, (position * num_partitions / total_rows).cast("int")
    )
    return partitioned_df.select(*map(quoted, df.columns))
