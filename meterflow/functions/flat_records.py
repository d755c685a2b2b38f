"""Convert between schemaless JSON documents and flat records, which map each leaf's path to its kind and text.

``flatten_json`` and ``nest_json`` are the only Python UDFs between message and table. Spark's variant type sorts
member names and its expressions can't recurse, whereas flattening needs arbitrary depth, and document order to
resolve key collisions.
"""

import json
import sys
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import pairwise
from json.decoder import WHITESPACE
from json.encoder import encode_basestring

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F

# Pickle this module by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

LEAF_SCHEMA = "struct<kind: string, text: string>"

# A document may have thousands of leaves, so flatten in chunks limited by row count and input size.
_CHUNK_ROWS = 256
_CHUNK_BYTES = 256 << 10

_JSON_KINDS = {
    str: "string",
    bytes: "number",
    bool: "boolean",
    type(None): "null",
    list: "empty_array",
    dict: "empty_object",
}
_CLOSING_BRACKETS = {list: "]", dict: "}"}
_JSON_LITERALS = {"null": "null", "empty_array": "[]", "empty_object": "{}"}


def flatten_json(
    text: Column,
    *,
    separator: str = "_",
    skip_root: Iterable[str] = (),
    replacement: str | None = None,
    erase: str = "",
    keep: Iterable[str] | None = None,
) -> Column:
    """Flatten JSON text to ``struct<is_json, key_count, leaves>``; the last two are null unless it is an object.

    A leaf is a scalar, null or empty container. Its key joins the member names and array indexes on its path with
    ``separator``. If keys collide, the last one in document order wins. Numbers keep their original text.

    :param skip_root: top-level members to exclude.
    :param replacement: substitute for any separator inside a member name.
    :param erase: substring to remove from every key before keys are counted.
    :param keep: return only these keys. ``key_count`` still counts all keys.
    """
    excluded = frozenset(skip_root)
    keep_keys = None if keep is None else sorted(keep)

    def flatten_chunk(documents: list[str | None]) -> pa.Array:
        # Decode numbers as bytes to preserve their original text and distinguish them from strings.
        decoder = json.JSONDecoder(
            parse_int=str.encode,
            parse_float=str.encode,
            parse_constant=_reject_json_constant,
        )
        is_json = []
        counts = []
        offsets = [0]
        keys = []
        values = []
        for document in documents:
            try:
                root, is_valid = _decode(decoder, document or ""), True
            except ValueError:
                root, is_valid = None, False
            leaves = None
            if type(root) is dict:
                leaves = _collect_leaves(
                    [pair for pair in root.items() if pair[0] not in excluded],
                    separator,
                    replacement,
                    erase,
                )
                selected_keys = list(
                    leaves
                    if keep_keys is None
                    else filter(leaves.__contains__, keep_keys)
                )
                keys += selected_keys
                values += map(leaves.__getitem__, selected_keys)
            is_json.append(is_valid)
            counts.append(None if leaves is None else len(leaves))
            offsets.append(len(keys))
        key_count = pa.array(counts, pa.int32())
        records = pa.MapArray.from_arrays(
            offsets,
            _to_string_array(keys),
            _to_leaf_structs(values),
            mask=key_count.is_null(),
        )
        return pa.StructArray.from_arrays(
            [pa.array(is_json), key_count, records], ["is_json", "key_count", "leaves"]
        )

    @F.arrow_udf(
        f"struct<is_json: boolean, key_count: int, leaves: map<string, {LEAF_SCHEMA}>>"
    )
    def flatten(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            yield from map(flatten_chunk, _iter_chunks(batch))
            pa.default_memory_pool().release_unused()

    return flatten(text)


def nest_json(leaves: Column, *, separator: str = "_") -> Column:
    """Unflatten a flat record to ``struct<document, leaf_count, array_count, object_count>``.

    Keys are split on every separator, and a key that is an ancestor of another is dropped. Below the root, children
    named exactly 0 to n-1 become an array. Only non-empty containers are counted.

    :param leaves: a map of leaves, or the whole result of ``flatten_json``, in which case both run in one Python step.
    """

    def nest_batch(records: pa.Array, get_template: Callable) -> pa.Array:
        if pa.types.is_struct(records.type):
            records = records.field("leaves")
        columns = (records.keys, *records.items.flatten())
        rows = []
        for start, end in pairwise(records.offsets.to_pylist()):
            keys, kinds, texts = (
                column[start:end].to_numpy(zero_copy_only=False).tolist()
                for column in columns
            )
            template, *counts = get_template(tuple(keys), separator)
            values = [
                (
                    encode_basestring(text)
                    if kind == "string"
                    else text or _JSON_LITERALS[kind]
                )
                for kind, text in zip(kinds, texts)
            ]
            rows.append((template.format(*values), *counts))
        count_fields = [
            (name, pa.int32()) for name in ("leaf_count", "array_count", "object_count")
        ]
        null_mask = records.is_null().to_numpy(zero_copy_only=False)
        return pa.array(
            rows, pa.struct([("document", pa.string()), *count_fields]), mask=null_mask
        )

    @F.arrow_udf(
        "struct<document: string, leaf_count: int, array_count: int, object_count: int>"
    )
    def nest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # Many records share the same keys, so cache their templates.
        get_template = lru_cache(_CHUNK_ROWS)(_build_json_template)
        for records in batches:
            yield nest_batch(records, get_template)

    return nest(leaves)


def _iter_chunks(texts: pa.Array) -> Iterator[list[str | None]]:
    """Yield the texts in order, ending each chunk as soon as it reaches the row or byte limit."""
    start, size = 0, 0
    for end, length in enumerate(pc.binary_length(texts).to_pylist(), 1):
        size += length or 0
        if size >= _CHUNK_BYTES or end - start == _CHUNK_ROWS or end == len(texts):
            yield texts[start:end].to_pylist()
            start, size = end, 0


def _reject_json_constant(name: str):
    raise ValueError(f"{name} is not standard JSON")


def _decode(decoder: json.JSONDecoder, text: str):
    try:
        return decoder.decode(text)
    except RecursionError:
        return _decode_iteratively(decoder, text)


def _decode_iteratively(decoder: json.JSONDecoder, text: str):
    """Decode JSON with an explicit stack of open containers, using the standard decoder only for scalars."""
    pos, document = 0, []
    stack = [document]

    def try_consume(token: str) -> bool:
        nonlocal pos
        pos = WHITESPACE.match(text, pos).end()
        matched = text.startswith(token, pos)
        pos += matched
        return matched

    def parse_scalar():
        nonlocal pos
        if try_consume("[") or try_consume("{"):
            raise ValueError("a container can't be a member's name")
        value, pos = decoder.raw_decode(text, pos)
        return value

    while True:
        container = stack[-1]
        if type(container) is dict and not (
            type(name := parse_scalar()) is str and try_consume(":")
        ):
            raise ValueError("a member needs a name and a colon")
        value = [] if try_consume("[") else {} if try_consume("{") else parse_scalar()
        if type(container) is dict:
            container[name] = value
        else:
            container.append(value)
        if type(value) in _CLOSING_BRACKETS and not try_consume(
            _CLOSING_BRACKETS[type(value)]
        ):
            stack.append(value)
            continue
        while len(stack) > 1 and try_consume(_CLOSING_BRACKETS[type(stack[-1])]):
            stack.pop()
        if len(stack) == 1 and WHITESPACE.fullmatch(text, pos):
            return document[0]
        if len(stack) == 1 or not try_consume(","):
            raise ValueError(
                "a value is followed by something else than a comma or its container's end"
            )


def _collect_leaves(
    members: list[tuple], separator: str, replacement: str | None, erase: str
) -> dict:
    """Collect the leaves under the root's members by key. Traversal is in document order, so the last duplicate wins."""
    leaves, prefix = {}, ""
    stack = [(0, iter(members))]
    while stack:
        prefix_length, children = stack[-1]
        prefix = prefix[:prefix_length]
        for name, value in children:
            path = f"{prefix}{name if replacement is None else str(name).replace(separator, replacement)}"
            value_type = type(value)
            if (value_type is dict or value_type is list) and value:
                prefix = path + separator
                stack.append(
                    (
                        len(prefix),
                        iter(value.items()) if value_type is dict else enumerate(value),
                    )
                )
                break
            leaves[path.replace(erase, "")] = value
        else:
            stack.pop()
    return leaves


def _to_leaf_structs(values: list) -> pa.Array:
    kinds = [_JSON_KINDS[type(value)] for value in values]
    texts = [
        (
            value
            if kind in ("string", "number")
            else str(value).lower() if kind == "boolean" else None
        )
        for kind, value in zip(kinds, values)
    ]
    return pa.StructArray.from_arrays(
        [_to_string_array(kinds), _to_string_array(texts)], ["kind", "text"]
    )


def _to_string_array(values: list) -> pa.Array:
    try:
        return pa.array(values, pa.string())
    except UnicodeEncodeError:
        # JSON allows escaped lone surrogates, which can't be encoded as UTF-8.
        return pa.array(
            [v.encode(errors="replace") if isinstance(v, str) else v for v in values],
            pa.string(),
        )


def _build_json_template(
    keys: tuple[str, ...], separator: str
) -> tuple[str, int, int, int]:
    """Return a nested JSON format string with a positional placeholder per key, and its leaf, array and object counts."""
    wrapper, root = {}, {}
    containers = [(wrapper, "", root)]
    for key_index, key in enumerate(keys):
        *ancestors, name = (
            segment.replace("{", "{{").replace("}", "}}")
            for segment in key.split(separator)
        )
        node = root
        for segment in ancestors:
            if type(node.get(segment)) is not dict:
                node[segment] = {}
                containers.append((node, segment, node[segment]))
            node = node[segment]
        node.setdefault(name, f"{{{key_index}}}")
    leaf_count = sum(len(node) for _, _, node in containers) - (len(containers) - 1)
    array_count = 0
    # Children are listed after their parents, so iterating in reverse serializes each child before its parent.
    for parent, name, node in reversed(containers):
        if node is not root and all(str(index) in node for index in range(len(node))):
            array_count += 1
            parent[name] = (
                "[" + ",".join(node[str(index)] for index in range(len(node))) + "]"
            )
        else:
            parent[name] = (
                "{{"
                + ",".join(
                    f"{encode_basestring(key)}:{text}" for key, text in node.items()
                )
                + "}}"
            )
    return (
        wrapper[""],
        leaf_count,
        array_count,
        len(containers) - array_count if root else 0,
    )
