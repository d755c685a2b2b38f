"""Helpers for reading and splitting the tables in a corpus directory."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.session import configure_session
from meterflow.sources.inputs import get_table_path


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read one of these Parquet tables:

    - ``documents (doc_id, text, lang, source, n_chars)``
    - ``labels (doc_id, quality, toxic)``, binary labels for a subset of the documents
    - ``benchmark (item_id, text)``, the test items that must be excluded from training data
    - ``pages (page_id, url, html)``
    """
    return configure_session(spark).read.parquet(get_table_path(data_dir, table_name))


def is_held_out(num_folds: int, fold: int) -> Column:
    """Return whether the row's ``doc_id`` hashes to the held-out fold. False for a null id."""
    return (F.crc32(F.col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)
