"""Skew-resistant joins and sampling, whose cost per task is independent of the data distribution."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of salt values, and so the maximum number of tasks that a hot key is split across.
NUM_SALTS = 4096


def join_salted(
    df: DataFrame, lookup_df: DataFrame, join_key: str, salt_col: str
) -> DataFrame:
    """Left-join ``df``, which may be heavily skewed, to a lookup table of any size with one row per join key.

    Rows are salted with a hash of ``salt_col``, and each lookup row is replicated only for the salts that occur with
    its key. ``df`` is scanned twice, so it should be cheap to read.
    """
    salted_df = df.withColumn("salt", F.pmod(F.xxhash64(salt_col), NUM_SALTS))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")


def sample_rows(df: DataFrame, key: str, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows with the lowest key hashes. The result is independent of partitioning."""
    key_hash = _uniform_hash(key)
    # Pre-filter so that each partition does not send its own ``limit`` rows to the global limit.
    return (
        df.filter(key_hash * df.count() <= 2 * limit + 100)
        .orderBy(key_hash, *df.columns)
        .limit(limit)
    )


def sample_documents(
    docs_df: DataFrame, candidates_df: DataFrame, limit: int
) -> DataFrame:
    """Sample up to ``limit`` documents from ``candidates_df`` (one row per document) and add their ``text``.

    The sampled ids are broadcast, so ``limit`` bounds the broadcast size. Documents with duplicate ids are
    deduplicated by taking the maximum text.
    """
    matched_df = candidates_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sampled_df = docs_df.select("doc_id", "text").join(
        F.broadcast(sample_rows(matched_df, "doc_id", limit)), "doc_id"
    )
    return sampled_df.groupBy(*candidates_df.columns).agg(F.max("text").alias("text"))


def _uniform_hash(key: str) -> Column:
    return F.xxhash64(key) / 2.0**64 + 0.5
