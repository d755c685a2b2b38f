"""Helpers for building small test corpora."""

import random
import re

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One",
    "Ünï ÜNÏ 字😀 x \x00 y",
    "a\nb\n\na\n \n \na\r\n",
    "!!! ???",
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    "salt",
    "host",
    "counts",
    "score",
    "cuts",
    "document",
    "size",
    "label",
    "row",
    "place",
    "n_words",
)

_DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": "int64",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "int64",
    }
)


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    """Generate a text of ``num_words`` random synthetic words."""
    return " ".join(
        f"w{word_id}"
        for word_id in random.Random(seed).choices(range(vocabulary), k=num_words)
    )


def documents(
    spark: SparkSession,
    texts: list,
    ids: list | None = None,
    sources: list | None = None,
) -> DataFrame:
    """Build a DataFrame of documents, numbered from 0 unless ``ids`` is given."""
    nulls = [None] * len(texts)
    columns = [
        range(len(texts)) if ids is None else ids,
        texts,
        nulls,
        sources or nulls,
        nulls,
    ]
    return spark.createDataFrame(
        pa.table(list(map(list, columns)), schema=_DOCUMENTS_SCHEMA)
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns({name: F.lit(name) for name in CONFLICTING_COLUMN_NAMES})


def collect_by_doc_id(df: DataFrame) -> dict:
    return {row["doc_id"]: row for row in df.collect()}


def values(df: DataFrame, column) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def fold(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def spaced_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def reference_tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", fold(text))
