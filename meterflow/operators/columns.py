"""Column helpers for aligning DataFrames with different schemas."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_struct_type(schema: StructType | str) -> StructType:
    """Return the schema as a ``StructType``, parsing it if it is a DDL string."""
    return schema if isinstance(schema, StructType) else StructType.fromDDL(schema)


def conform_to_schema(df: DataFrame, schema: StructType | str) -> DataFrame:
    """Apply a schema's columns, order, types and comments. Missing columns become null and extra ones are dropped."""
    schema, existing_columns = to_struct_type(schema), {
        name.lower() for name in df.columns
    }
    fields = [
        (
            quoted(field.name) if field.name.lower() in existing_columns else "null",
            field,
        )
        for field in schema
    ]
    if any(
        field.metadata or not isinstance(field.dataType, AtomicType) for field in schema
    ):
        casts = [F.expr(source).cast(field.dataType) for source, field in fields]
        return df.select(
            *(
                cast.alias(field.name, metadata=field.metadata)
                for cast, field in zip(casts, schema)
            )
        )
    # SQL strings are several times faster to pass to Spark than chained Column calls, which matters for wide tables.
    return df.selectExpr(
        *(
            f"cast({source} as {field.dataType.simpleString()}) as {quoted(field.name)}"
            for source, field in fields
        )
    )


def select_existing_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Select the named columns, skipping any that don't exist."""
    existing_columns = set(df.columns)
    return df.select(*(quoted(name) for name in names if name in existing_columns))


def move_columns_first(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Move the named columns to the front, keeping the rest in order. Missing columns are added as null strings."""
    existing_columns = df.columns
    leading = [
        (
            F.col(quoted(name))
            if name in existing_columns
            else F.lit(None).cast("string").alias(name)
        )
        for name in names
    ]
    return df.select(
        *leading, *(quoted(name) for name in existing_columns if name not in names)
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def with_columns_computed_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns, ensuring that each is evaluated only once per row.

    After ``withColumns``, Catalyst inlines a column's whole expression into every filter that references it. It
    doesn't inline through a generator, so the columns are produced by a generator that yields exactly one row.
    """
    return df.select(
        "*",
        F.inline(
            F.array(F.struct(*(value.alias(name) for name, value in columns.items())))
        ),
    )


def unpack_array(array_column: str, names: Sequence[str]) -> list[Column]:
    """Return one named column for each element of an array column."""
    return [
        F.expr(f"{array_column}[{index}] as {quoted(name)}")
        for index, name in enumerate(names)
    ]
