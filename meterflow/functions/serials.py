"""Extract gateway serial numbers from topics and file paths."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def base_name(path: Column) -> Column:
    """Return the last slash-delimited segment of a path or topic."""
    return F.substring_index(path, "/", -1)


def serial_from_file_name(path: Column) -> Column:
    """Extract the serial prefix (two uppercase letters, then digits) from a logger file name; null if absent."""
    return F.regexp_substr(base_name(path), F.lit(r"\A[A-Z]{2}\d+"))


def serial_from_path(path: Column) -> Column:
    """Extract the first path segment starting with ``AN`` or ``ehm``, up to its first underscore; null if absent."""
    return F.regexp_substr(path, F.lit(r"(?<![^/])(?:AN|ehm)[^/_]*"))
