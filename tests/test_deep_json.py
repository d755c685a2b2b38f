"""Tests that valid JSON parses at any depth and that exploding many lists uses no more memory than the output rows."""

import json
import random

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from meterflow.functions.flat_records import _decode_iteratively
from meterflow.functions.payloads import parse_json
from meterflow.operators import nested
from meterflow.plans import ingestion
from tests.builders import make_arrow_table, make_message_rows, table
from tests.comparison import assert_rows_equal


def wrap_in_arrays(depth: int, inner_json: str = "7") -> str:
    return "[" * depth + inner_json + "]" * depth


@pytest.mark.parametrize("depth", [1001, 12_000])
def test_deeply_nested_messages_are_parsed(spark, tmp_path, depth):
    # The second message of each stream is deliberately corrupted.
    nested_arrays = (wrap_in_arrays(depth), wrap_in_arrays(depth, "7,"))
    tables = {
        "device_messages": make_message_rows(
            [f'{{"gw": "AN1", "x": {array_json}}}' for array_json in nested_arrays]
        ),
        "parsed_messages": make_message_rows(
            [
                f'{{"frequency": {{"0": 50}}, "x": {{"0": {array_json}}}}}'
                for array_json in nested_arrays
            ]
        ),
        "message_formats": [("any", 1, "readings", 2, ["gw"], [])],
    }
    for name, rows in tables.items():
        pq.write_table(make_arrow_table(name, rows), tmp_path / f"{name}.parquet")
    query_args = (spark, str(tmp_path))
    flattened_df = ingestion.json_flatten(*query_args).select(
        "seq", "flat_key", "number_value"
    )
    assert_rows_equal(flattened_df, [(0, "gw", None), (0, "x" + "_0" * depth, 7.0)])
    assert_rows_equal(
        ingestion.format_detect(*query_args).select("seq", "outcome"),
        [(0, "matched"), (1, "bad_json")],
    )
    assert_rows_equal(
        ingestion.explode_lists(*query_args).select("seq", "gw"), [(0, "AN1")]
    )
    assert_rows_equal(
        ingestion.parsed_decode(*query_args).select("seq", "frequency"), [(0, 50.0)]
    )


def test_deep_json_decoders_accept_same_inputs_as_stdlib(spark):
    def try_decode(decode, text: str):
        try:
            return [decode(text)]
        except ValueError:
            return None

    rng = random.Random(0)
    valid_json = ' {"a": [1, {"b": "]\\"{"}, [], {}], "c": null} '
    positions = (rng.randrange(len(valid_json)) for _ in range(150))
    texts = [
        valid_json,
        *(
            valid_json[:pos] + rng.choice([*'[]{}:," 1', ""]) + valid_json[pos + 1 :]
            for pos in positions
        ),
    ]
    for text in texts:
        assert try_decode(
            lambda doc: _decode_iteratively(json.JSONDecoder(), doc), text
        ) == try_decode(json.loads, text)

    # Nest each text so that it spans the depth boundary between two parsing layers.
    nested_texts = [
        f"[{wrap_in_arrays(397, text)}, {wrap_in_arrays(1000)}]" for text in texts
    ]
    df = table(spark, "n int, text string", list(enumerate(nested_texts)))
    parsed_df = df.select("n", parse_json(F.col("text")).isNotNull())
    assert_rows_equal(
        parsed_df,
        [
            (i, bool(try_decode(json.loads, text)))
            for i, text in enumerate(nested_texts)
        ],
    )


@pytest.mark.parametrize("wrap", [lambda lists: lists, lambda lists: {"inner": lists}])
def test_cartesian_product_of_lists_is_generated_lazily(spark, monkeypatch, wrap):
    def build_exploded_df(num_lists: int):
        document = json.dumps(wrap({f"c{i}": [1, 2, 3] for i in range(num_lists)}))
        return nested.explode_json(
            table(spark, "text string", [(document,)]), "text"
        ).select(F.to_json("cells"))

    assert len(set(build_exploded_df(20).take(5))) == 5
    monkeypatch.setattr(nested, "_PAGE_ROWS", 1000)
    assert build_exploded_df(8).distinct().count() == 3**8
