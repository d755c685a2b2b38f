"""Tests for flattening, exploding and nesting, checked against recursive Python reference implementations."""

import base64
import itertools
import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.functions.flat_records import flatten_json
from meterflow.operators import nested
from meterflow.plans import ingestion
from tests.builders import NAN, table
from tests.comparison import assert_rows_equal, to_sorted_rows


def texts(spark, documents):
    serialized = [
        doc if isinstance(doc, str) or doc is None else json.dumps(doc)
        for doc in documents
    ]
    return table(spark, "n int, text string", list(enumerate(serialized)))


def generate_random_documents(field_names, count=150):
    rng = random.Random(7)

    def random_value(depth):
        kind = rng.choice(
            ["scalar"] if depth > 4 else ["scalar", "scalar", "list", "object"]
        )
        if kind == "scalar":
            return rng.choice([None, True, 0, -1.5, "", "{}", 'é"\n🔌'])
        return (
            [random_value(depth + 1) for _ in range(rng.randint(0, 4))]
            if kind == "list"
            else random_object(depth + 1)
        )

    def random_object(depth):
        return {
            name: random_value(depth)
            for name in rng.sample(field_names, rng.randint(0, 3))
        }

    return [random_object(1) for _ in range(count)]


def read_json_payloads(data_dir):
    for message in pq.read_table(f"{data_dir}/device_messages.parquet").to_pylist():
        try:
            document = json.loads(
                base64.b64decode(message["payload"], validate=True).decode()
            )
        except ValueError:
            continue
        if isinstance(document, dict):
            yield message["seq"], document


def reference_flatten(value, path=()):
    if path and not (isinstance(value, (dict, list)) and value):
        return {"_".join(path): value}
    children = value.items() if isinstance(value, dict) else enumerate(value)
    return {
        key: leaf
        for name, child in children
        for key, leaf in reference_flatten(child, (*path, str(name))).items()
    }


def reference_explode(value, name="", depth=1, max_items=3, max_depth=3):
    if (
        depth > max_depth
        or not isinstance(value, (dict, list))
        or (not value and depth > 1)
    ):
        return [{name: value}]
    if isinstance(value, list):
        return [
            row
            for item in value[:max_items]
            for row in reference_explode(item, name, depth + 1, max_items, max_depth)
        ]
    if (
        depth > 1
        and len(value) == 1
        and not isinstance(only_value := next(iter(value.values())), (dict, list))
    ):
        return [{name: only_value}]
    prefix = f"{name}_" if depth > 1 else ""
    parts = [
        reference_explode(member, prefix + key, depth + 1, max_items, max_depth)
        for key, member in value.items()
    ]
    return [
        {k: v for part in combination for k, v in part.items()}
        for combination in itertools.product(*parts)
    ]


def reference_nest(pairs, is_root=True):
    """Build a nested value from ``(remaining path segments, value)`` pairs."""
    nested_pairs = [(path, value) for path, value in pairs if path]
    if not nested_pairs and not is_root:
        return pairs[0][1]
    groups = {}
    for path, value in nested_pairs:
        groups.setdefault(path[0], []).append((path[1:], value))
    members = {name: reference_nest(group, False) for name, group in groups.items()}
    indexes = [str(index) for index in range(len(members))]
    return (
        [members[index] for index in indexes]
        if not is_root and set(members) == set(indexes)
        else members
    )


def count_containers(value, container_type):
    if not isinstance(value, (dict, list)) or not value:
        return 0
    children = value.values() if isinstance(value, dict) else value
    return isinstance(value, container_type) + sum(
        count_containers(child, container_type) for child in children
    )


def assert_matches_reference_nesting(result_df, documents):
    expected = {}
    for doc_id, document in documents:
        rebuilt = reference_nest(
            [
                (key.split("_"), leaf)
                for key, leaf in reference_flatten(document).items()
            ]
        )
        expected[doc_id] = (
            rebuilt,
            len(reference_flatten(rebuilt)),
            count_containers(rebuilt, list),
            count_containers(rebuilt, dict),
        )
    assert {
        doc_id: (json.loads(text), *counts)
        for doc_id, text, *counts in to_sorted_rows(result_df)
    } == expected


def flatten_and_renest(spark, documents):
    return nested.nest_records(
        texts(spark, documents), flatten_json(F.col("text"))["leaves"], ["n"]
    )


def test_explode_json_leaves_handles_all_json_types(spark):
    document = {
        "a": 1,
        "c": [{"d": [2.5, "3"]}],
        "e": [],
        "o": {},
        "n": None,
        "t": True,
    }
    leaves_df = nested.explode_json_leaves(
        texts(spark, [document, {}, "[1]", "junk", '{"a":NaN}', None]), "text"
    )
    assert_rows_equal(
        leaves_df.drop("n"),
        [
            ("a", "number", None, 1.0),
            ("c_0_d_0", "number", None, 2.5),
            ("c_0_d_1", "string", "3", None),
            ("e", "empty_array", None, None),
            ("o", "empty_object", None, None),
            ("n", "null", None, None),
            ("t", "boolean", "true", None),
        ],
    )


def test_flatten_options_and_key_collisions(spark):
    documents = [
        {"skip": "x", "a.b": "x", "a": {"skip": "y", "b": "y"}},
        {"a-b": "first", "a.b": "second"},
    ]
    leaves_df = nested.explode_json_leaves(
        texts(spark, documents),
        "text",
        separator=".",
        skip_root=["skip"],
        replacement="-",
    )
    expected = [
        (0, "a-b", "x"),
        (0, "a.skip", "y"),
        (0, "a.b", "y"),
        (1, "a-b", "second"),
    ]
    assert_rows_equal(leaves_df.select("n", "flat_key", "text_value"), expected)


def test_keeps_last_leaf_when_erase_causes_key_collision(spark):
    documents = [
        {"ai_01": "x", "ai1": "y"},
        {"ai1": "y", "ai_01": "x"},
        {"a": {"0x": "x"}, "ax": "y", "a_0x": "z"},
    ]
    record = flatten_json(F.col("text"), erase="_0")
    result_df = texts(spark, documents).select(
        "n", record["key_count"], F.map_values(record["leaves"])["text"]
    )
    assert_rows_equal(result_df, [(0, 1, ["y"]), (1, 1, ["x"]), (2, 1, ["z"])])


def test_handles_deep_nesting_and_unpaired_surrogates(spark):
    deep_json = '{"a":' * 1500 + "1" + "}" * 1500
    result_df = flatten_and_renest(spark, [deep_json, '{"a":"\\ud83d"}'])
    assert_rows_equal(
        result_df, [(0, deep_json, 1, 0, 1500), (1, '{"a":"?"}', 1, 0, 1)]
    )


def test_flatten_and_nest_round_trip(spark):
    documents = generate_random_documents(["a", "b", "c", "é"])
    rebuilt = {
        n: json.loads(text)
        for n, text, *_ in to_sorted_rows(flatten_and_renest(spark, documents))
    }
    assert rebuilt == dict(enumerate(documents))


def test_nesting_with_ambiguous_field_names(spark):
    documents = generate_random_documents(
        ["a", "a_b", "b", "0", "1", "a_0", "01", "", "{0}"]
    )
    assert_matches_reference_nesting(
        flatten_and_renest(spark, documents), enumerate(documents)
    )


def test_nest_arrays_query(spark, data_dir):
    assert_matches_reference_nesting(
        ingestion.nest_arrays(spark, data_dir), read_json_payloads(data_dir)
    )


@pytest.mark.parametrize(
    "limits", [{}, {"max_items": 1, "max_depth": 5}, {"max_items": 2, "max_depth": 1}]
)
def test_explode_json_matches_reference(spark, limits):
    documents = generate_random_documents(["a", "b", "c", "d"])
    exploded_df = nested.explode_json(
        texts(spark, [*documents, "[1]", "junk", None]), "text", **limits
    )
    actual = [
        (n, json.loads(cells))
        for n, cells in to_sorted_rows(exploded_df.select("n", F.to_json("cells")))
    ]
    expected = [
        (n, row)
        for n, document in enumerate(documents)
        for row in reference_explode(document, **limits)
    ]
    serialize = json.JSONEncoder(sort_keys=True).encode
    assert sorted(map(serialize, actual)) == sorted(map(serialize, expected))


def test_explode_json_options_and_key_collisions(spark):
    documents_df = texts(spark, [{"skip": [1, 2], "a_b": 1, "a": {"b": 2, "c": 3}}])
    for replacement, expected in [
        (None, {"a_b": 1, "a_c": 3}),
        ("-", {"a-b": 1, "a_b": 2, "a_c": 3}),
    ]:
        exploded_df = nested.explode_json(
            documents_df, "text", skip_root=["skip"], replacement=replacement
        )
        assert [
            json.loads(cells)
            for (cells,) in to_sorted_rows(exploded_df.select(F.to_json("cells")))
        ] == [expected]


def test_explode_lists_query(spark, data_dir):
    result_df = ingestion.explode_lists(spark, data_dir)

    def coerce_or_null(value, data_type):
        if data_type == "string":
            return value if isinstance(value, str) else None
        return float(value) if type(value) in (int, float) else None

    expected = [
        (
            seq,
            *(
                coerce_or_null(row.get(name), data_type)
                for name, data_type in result_df.dtypes[1:]
            ),
        )
        for seq, document in read_json_payloads(data_dir)
        for row in reference_explode(document)
    ]
    assert_rows_equal(result_df, expected)


def test_nest_and_flatten_columns_round_trip(spark):
    flat_df = table(
        spark,
        "id int, `a.x` double, `a.y.z` string, b int",
        [(1, NAN, "t", 2), (2, None, None, None)],
    )
    nested_df = nested.nest_columns(flat_df, flat_df.columns[1:], separator=".")
    assert (
        nested_df.schema.simpleString()
        == "struct<id:int,a:struct<x:double,y:struct<z:string>>,b:int>"
    )
    assert nested_df.filter("a is null").isEmpty()
    assert_rows_equal(nested.flatten_columns(nested_df, separator="."), flat_df)


def test_nest_columns_drops_parent_columns_and_builds_arrays(spark):
    flat_df = table(spark, "b int, b_1 int, b_0 int, c_1 int, c int", [(9, 2, 1, 3, 9)])
    assert_rows_equal(
        nested.nest_columns(flat_df, flat_df.columns, arrays=True), [([1, 2], {"1": 3})]
    )
