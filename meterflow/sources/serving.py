"""Serving table with one wide row per gateway and local timestamp, written by backfill, streaming and logger loads."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.functions.clock import ntz_to_micros
from meterflow.operators.dedupe import require_unique
from meterflow.schemas import (
    DERIVED_METRICS,
    INPUT_SCHEMAS,
    LOGGER_MEASURES,
    SERVING_KEY,
    columns_ddl,
)
from meterflow.sources.tables import KeyedTable

# The union of all writers' columns. The trailing lineage columns identify each row's writer and source record.
SERVING_SCHEMA = ", ".join(
    [
        INPUT_SCHEMAS["serving_readings"],
        "asset_name string, local_date date, local_month int, local_year int",
        columns_ddl(
            (name for name in DERIVED_METRICS if name not in LOGGER_MEASURES), "double"
        ),
        "origin string, repaired boolean, reading_id bigint, arrival_minute timestamp, seq bigint, row_no int",
    ]
)


class ServingTable(KeyedTable):
    """The serving table, partitioned by local date so that a writer scans only the time ranges in its batch."""

    def __init__(self, spark: SparkSession, path: str):
        ts_col = F.col("local_ts")
        super().__init__(
            spark,
            path,
            SERVING_SCHEMA,
            SERVING_KEY,
            day=ts_col.cast("date"),
            time=ntz_to_micros(ts_col),
        )

    def adopt(self, readings_df: DataFrame) -> "ServingTable":
        """Import the rows of an existing serving table with origin ``stored``. Repeated calls add no rows."""
        self.append(with_origin(readings_df, "stored"), "adopted")
        return self

    def verify_key(self) -> None:
        """Raise ``DuplicateKeyError`` if a gateway has multiple rows for the same timestamp."""
        require_unique(self.read(), SERVING_KEY)


def with_origin(df: DataFrame, origin: str) -> DataFrame:
    """Tag new rows with the writer that produced them and set ``repaired`` to false."""
    return df.withColumns({"origin": F.lit(origin), "repaired": F.lit(False)})
