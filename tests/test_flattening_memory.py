"""Tests that JSON flattening uses one Python worker per task and little worker memory. All messages are synthetic."""

import json
from functools import partial

import pyarrow as pa
from pyspark.sql import functions as F

from meterflow.functions.flat_records import flatten_json
from meterflow.jobs.dead_letters import dead_letter_table, write_dead_letters
from tests.builders import SAMPLE_READING, REGISTRY, make_message_rows, table
from tests.comparison import assert_rows_equal


def test_batch_of_large_documents_is_returned_in_small_chunks(monkeypatch):
    monkeypatch.setattr(F, "arrow_udf", lambda _type: lambda func: func)
    document = json.dumps({"samples": list(range(5000))})
    chunks = list(
        flatten_json(
            iter([pa.array([document] * 100 + [None]), pa.array(["[]"] * 600)])
        )
    )
    assert (
        pa.concat_arrays(chunks).field("key_count").to_pylist()
        == [5000] * 100 + [None] * 601
    )
    assert max(chunk.nbytes for chunk in chunks) < 2 << 20


def test_two_columns_are_flattened_in_one_select(spark):
    df = spark.range(600).selectExpr(
        "id", "to_json(struct(id AS a)) AS left", "to_json(struct(-id AS a)) AS right"
    )
    text_cols = (
        flatten_json(F.col(name))["leaves"]["a"]["text"].alias(name)
        for name in ("left", "right")
    )
    assert_rows_equal(
        df.coalesce(1).select("id", *text_cols),
        [(i, str(i), str(-i)) for i in range(600)],
    )


def test_dead_letters_are_classified_and_flattened_in_separate_stages(
    spark, tmp_path, monkeypatch
):
    dead_letters = dead_letter_table(spark, str(tmp_path))
    plans = []

    def capture_plan(insert_new, df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return insert_new(df)

    monkeypatch.setattr(
        dead_letters, "insert_new", partial(capture_plan, dead_letters.insert_new)
    )
    messages_df = table(
        spark,
        "device_messages",
        make_message_rows([SAMPLE_READING, {"note": {"text": "hello"}}, []]),
    )
    for _ in range(2):
        write_dead_letters(messages_df, REGISTRY, dead_letters)
    stored_df = dead_letters.read().selectExpr(
        "seq", "reject_reason", "flat_record['note_text'].text AS text"
    )
    assert_rows_equal(stored_df, [(1, "no_format", "hello"), (2, "not_object", None)])
    assert [
        stage.count("ArrowEvalPython") for stage in plans[0].split("InMemoryRelation")
    ] == [1, 1]
