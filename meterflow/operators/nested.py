"""Reshape nested data: flatten it into leaves, explode it into relational rows, or nest it back into records."""

from collections.abc import Iterable, Iterator, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from meterflow.functions.expressions import let
from meterflow.functions.flat_records import flatten_json, nest_json
from meterflow.functions.payloads import items, members, parse_json
from meterflow.operators.columns import quoted, with_columns_computed_once

_PAGE_ROWS = 65_536


def explode_json_leaves(
    df: DataFrame,
    text: str,
    *,
    separator: str = "_",
    skip_root: Iterable[str] = (),
    replacement: str | None = None,
) -> DataFrame:
    """Explode a column of JSON objects into one row per leaf. See ``flatten_json`` for the options."""
    record = flatten_json(
        F.col(text), separator=separator, skip_root=skip_root, replacement=replacement
    )
    passthrough_cols = [name for name in df.columns if name != text]
    is_number = F.col("leaf.kind") == "number"
    return df.select(
        *passthrough_cols, F.explode(record["leaves"]).alias("flat_key", "leaf")
    ).select(
        *passthrough_cols,
        "flat_key",
        F.col("leaf.kind").alias("leaf_kind"),
        F.when(~is_number, F.col("leaf.text")).alias("text_value"),
        F.when(is_number, F.col("leaf.text").cast("double")).alias("number_value"),
    )


def nest_records(
    df: DataFrame, record: Column, keep: Sequence[str], *, separator: str = "_"
) -> DataFrame:
    """Return the ``keep`` columns and each flat record as a JSON document with its sizes. Nulls are dropped."""
    nested_df = with_columns_computed_once(
        df, _nested=nest_json(record, separator=separator)
    )
    return nested_df.filter("_nested is not null").select(*keep, "_nested.*")


def explode_json(
    df: DataFrame,
    text: str,
    *,
    max_items: int = 3,
    max_depth: int = 3,
    separator: str = "_",
    skip_root: Iterable[str] = (),
    replacement: str | None = None,
) -> DataFrame:
    """Explode a column of JSON objects into relational rows, each a ``cells`` map from column name to variant.

    Object members become columns named by their path. The first ``max_items`` elements of an array become rows, so
    sibling arrays produce a Cartesian product. The root has depth 1, and values deeper than ``max_depth`` are not
    expanded. A non-root object with a single scalar member collapses to that value under the object's name. Empty
    objects and arrays are treated as values, so their rows are preserved.
    """

    def make_child_cell(prefix: Column | None, member: Column) -> Column:
        name = (
            member["key"]
            if replacement is None
            else F.replace(member["key"], F.lit(separator), F.lit(replacement))
        )
        return _make_cell(
            name if prefix is None else F.concat(prefix, F.lit(separator), name),
            member["value"],
        )

    def expand_cell(cell: Column) -> Column:
        """Expand a cell by one level into alternative cell lists: one for an object, one per element for an array."""

        def expand_container(entries: Column) -> Column:
            first_value = F.get(entries, 0)["value"]
            is_single_scalar = (
                (F.size(entries) == 1)
                & members(first_value).isNull()
                & items(first_value).isNull()
            )
            first_items = F.slice(items(cell["value"]), 1, max_items)
            return (
                F.when(
                    is_single_scalar,
                    F.array(
                        F.array(_make_cell(cell["key"], first_value, is_open=False))
                    ),
                )
                .when(
                    F.size(entries) > 0,
                    F.array(
                        F.transform(
                            entries, lambda member: make_child_cell(cell["key"], member)
                        )
                    ),
                )
                .otherwise(
                    F.transform(
                        first_items, lambda item: F.array(_make_cell(cell["key"], item))
                    )
                )
            )

        expanded = F.when(
            cell["is_open"],
            let(F.map_entries(members(cell["value"])), expand_container),
        )
        unexpanded = F.array(
            F.array(_make_cell(cell["key"], cell["value"], is_open=False))
        )
        return let(
            expanded,
            lambda alternatives: F.when(
                F.size(alternatives) > 0, alternatives
            ).otherwise(unexpanded),
        )

    passthrough_cols = [quoted(name) for name in df.columns if name != text]
    root = F.map_entries(members(parse_json(F.col(text))))
    root = F.filter(root, lambda member: ~member["key"].isin(list(skip_root)))
    cells_df = with_columns_computed_once(
        df, cells=F.transform(root, lambda member: make_child_cell(None, member))
    )
    for _ in range(2, max_depth + 1):
        cells_df = _explode_combinations(
            with_columns_computed_once(
                cells_df, _parts=F.transform("cells", expand_cell)
            ),
            passthrough_cols,
        )
    return cells_df.select(
        *passthrough_cols,
        F.explode(F.array_compact(F.array(_cells_to_map(F.col("cells"))))).alias(
            "cells"
        ),
    )


def nest_columns(
    df: DataFrame, columns: Sequence[str], *, separator: str = "_", arrays: bool = False
) -> DataFrame:
    """Nest the given columns into structs by splitting their names on the separator. Fields are sorted by name.

    A column whose path is an ancestor of another's is dropped. With ``arrays``, fields named exactly 0 to n-1 become
    an array, so they must share a type.
    """
    tree: dict = {}
    for name in columns:
        *ancestors, leaf = name.split(separator)
        node = tree
        for segment in ancestors:
            if not isinstance(node.get(segment), dict):
                node[segment] = {}
            node = node[segment]
        node.setdefault(leaf, name)

    def build_column(node: dict | str) -> Column:
        if isinstance(node, str):
            return F.col(quoted(node))
        indexes = [str(index) for index in range(len(node))]
        if arrays and set(node) == set(indexes):
            return F.array(*(build_column(node[index]) for index in indexes))
        return F.struct(
            *(build_column(node[field]).alias(field) for field in sorted(node))
        )

    passthrough_cols = [quoted(name) for name in df.columns if name not in columns]
    return df.select(
        *passthrough_cols,
        *(build_column(tree[field]).alias(field) for field in sorted(tree)),
    )


def flatten_columns(df: DataFrame, *, separator: str = "_") -> DataFrame:
    """Flatten every struct into leaf columns named by their paths. This is the inverse of ``nest_columns``."""

    def iter_leaf_columns(
        schema: StructType, path: tuple[str, ...]
    ) -> Iterator[Column]:
        for field in schema:
            field_path = (*path, field.name)
            if isinstance(field.dataType, StructType):
                yield from iter_leaf_columns(field.dataType, field_path)
            else:
                yield F.col(".".join(map(quoted, field_path))).alias(
                    separator.join(field_path)
                )

    return df.select(*iter_leaf_columns(df.schema, ()))


def _make_cell(name: Column, value: Column, is_open: bool = True) -> Column:
    return F.struct(
        name.alias("key"), value.alias("value"), F.lit(is_open).alias("is_open")
    )


def _explode_combinations(df: DataFrame, passthrough_cols: Sequence[str]) -> DataFrame:
    """Explode the Cartesian product of each row's ``_parts`` into one row of ``cells`` per combination.

    Only the combination indexes are exploded, one page at a time, and each is then decoded as a mixed-radix number.
    This avoids materializing the full product in a single row.
    """

    def product(sizes: Column) -> Column:
        return F.aggregate(sizes, F.lit(1).cast("bigint"), lambda acc, size: acc * size)

    def select_alternative(part: Column, stride: Column) -> Column:
        return F.get(
            part,
            (F.call_function("div", F.col("_number"), stride) % F.size(part)).cast(
                "int"
            ),
        )

    def explode_lazily(sequence_sql: str) -> Column:
        # Whole-stage codegen would buffer all output rows for an input row. The lambda disables it for this step.
        return F.explode(let(F.expr(sequence_sql), lambda sequence: sequence))

    sized_df = with_columns_computed_once(
        df.select(*passthrough_cols, "_parts"),
        _sizes=F.transform("_parts", lambda part: F.size(part)),
    )
    strides = F.transform(
        "_sizes",
        lambda size, index: F.when(
            size > 1, product(F.slice("_sizes", 1, index))
        ).otherwise(1),
    )
    indexed_df = (
        with_columns_computed_once(
            sized_df, _strides=strides, _count=product(F.col("_sizes"))
        )
        .withColumn("_page", explode_lazily(f"sequence(0, _count - 1, {_PAGE_ROWS})"))
        .withColumn(
            "_number",
            explode_lazily(f"sequence(_page, least(_page + {_PAGE_ROWS}, _count) - 1)"),
        )
    )
    return with_columns_computed_once(
        indexed_df,
        cells=F.flatten(F.zip_with("_parts", "_strides", select_alternative)),
    ).select(*passthrough_cols, "cells")


def _cells_to_map(cells: Column) -> Column:
    """Convert cells to a map. When keys collide, as with ``a_b`` and ``a.b``, keep the last in name order."""

    def deduplicate(reversed_keys: Column) -> Column:
        unique_cells = F.filter(
            F.reverse(cells),
            lambda cell, index: F.array_position(reversed_keys, cell["key"])
            == index + 1,
        )
        return F.when(
            F.size(F.array_distinct(reversed_keys)) == F.size(reversed_keys), cells
        ).otherwise(unique_cells)

    return let(
        let(F.reverse(cells["key"]), deduplicate),
        lambda entries: F.map_from_arrays(entries["key"], entries["value"]),
    )
