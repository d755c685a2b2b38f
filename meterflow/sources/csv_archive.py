"""Lossless CSV reading and writing.

Spark's defaults trim whitespace, truncate timestamps to milliseconds and read empty strings as null. Here null is
written as an empty field and an empty string as a pair of quotes, so no string can be mistaken for null.
"""

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

# Quoted line breaks make a file unsplittable, so files are kept small enough for one task.
ROWS_PER_FILE = 500_000

_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timeZone": "UTC",
}
_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def new_dated_folder(root: str, timestamp: datetime) -> str:
    """Return a unique path under ``<root>/<UTC date>/<UTC time>``, so retries never overwrite earlier output."""
    return f"{root.rstrip('/')}/{timestamp.astimezone(timezone.utc):%Y%m%d/%H%M%S}/{uuid.uuid4().hex}"


def write_csv(df: DataFrame, path: str) -> None:
    """Write ``df`` as CSV with a header. ``path`` must not already exist."""
    writer = df.write.options(
        **_CSV_OPTIONS,
        timestampFormat=f"{_TIME_FORMAT}XXX",
        timestampNTZFormat=_TIME_FORMAT,
    )
    writer.option("maxRecordsPerFile", ROWS_PER_FILE).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read the output of ``write_csv``, failing on malformed records or a header that doesn't match the schema."""
    reader = spark.read.schema(schema).options(
        **_CSV_OPTIONS, multiLine=True, enforceSchema=False, mode="FAILFAST"
    )
    # The reader maps empty fields to nullValue and nullValue to null, so use a sentinel that can't match real data.
    return reader.option("nullValue", uuid.uuid4().hex).csv(path)


def read_csv_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names from the header of a ``write_csv`` output."""
    return spark.read.options(**_CSV_OPTIONS).csv(path).columns
