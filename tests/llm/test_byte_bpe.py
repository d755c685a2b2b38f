"""Tests that byte-level BPE encoding matches tiktoken and that decoding restores the original bytes."""

import random
from hashlib import sha256

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from meterflow.llm import byte_bpe, queries
from meterflow.llm.bpe_words import (
    SPLIT_PATTERN,
    build_character_classes,
    split_for_bpe,
)
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, generate_text, values

CHARACTER_CLASSES = build_character_classes()


@pytest.fixture(scope="module")
def vocabulary(spark):
    return byte_bpe.read_vocabulary(spark)


@pytest.fixture(scope="module")
def oracle(vocabulary):
    ranks = {row["bytes"]: row["token"] for row in vocabulary.tokens.to_pylist()}
    return tiktoken.Encoding(
        "oracle", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("''  \n\tstrevmldSé字7½.! \x1c😀", max_size=12), max_size=4))
def test_pretokenization_matches_split_pattern(texts):
    words = split_for_bpe(pa.array(texts, pa.string()), CHARACTER_CLASSES)
    decoded_words = [
        word.decode() for word in words.vocabulary.take(words.ids).to_pylist()
    ]
    actual = [
        decoded_words[start:stop]
        for start, stop in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [regex.findall(SPLIT_PATTERN, text) for text in texts]


def test_edge_case_texts_match_tiktoken_and_round_trip(
    spark, vocabulary, oracle, monkeypatch
):
    monkeypatch.setattr(byte_bpe, "_TEXT_BYTES", 20_000)
    monkeypatch.setattr(byte_bpe, "_REMEMBERED_WORDS", 50_300)
    rng = random.Random(0)
    random_unicode = "".join(
        chr(code_point)
        for code_point in rng.sample(range(0x32000), 20_000)
        if not 0xD800 <= code_point < 0xE000
    )
    repeated_runs = " ".join(
        unit * count
        for unit in ("a", "ab", "=", "é")
        for count in (2, 3, 7, 63, 127, 255, 256, 257)
    )
    texts = [
        *EDGE_CASE_TEXTS,
        random_unicode,
        repeated_runs,
        "<|endoftext|> we'll've",
        "x" * 100_000,
        " " * 999,
        generate_text(1, 100_000),
    ]
    texts.append("".join(rng.choices("etaoinshr", k=30_000)))
    ids = byte_bpe.encode(F.col("text"), vocabulary)
    encoded_df = documents(spark, texts).coalesce(2).withColumn("ids", ids)
    actual = values(
        encoded_df, F.struct("ids", byte_bpe.decode(F.col("ids"), vocabulary))
    )
    for text, (ids, decoded) in zip(texts, actual, strict=True):
        assert ids == oracle.encode_ordinary(text or "")
        assert decoded == (text or "").encode()


def test_leftmost_pair_wins_ties_and_whole_word_tokens_skip_merging(spark):
    ranks = {bytes([byte]): byte for byte in range(256)} | {b"aa": 256, b"xyz": 257}
    ids = byte_bpe.encode(F.col("text"), byte_bpe.Vocabulary.from_ranks(ranks))
    assert values(documents(spark, ["aaa", "xyz", "xyza"]), ids) == [
        [256, 97],
        [257],
        [120, 121, 122, 97],
    ]


def test_invalid_utf8_round_trips(spark, vocabulary):
    # Synthetic test data, deliberately corrupted.
    invalid_utf8 = b"ab\xff\xc3 c\xe2\x82"
    round_trip = byte_bpe.encode_and_decode(
        F.lit(invalid_utf8).cast("string"), vocabulary
    )
    assert spark.range(1).select(round_trip["decoded"]).first()[0] == invalid_utf8


def test_unknown_ids_decode_to_null(spark, vocabulary):
    df = spark.createDataFrame(
        enumerate([None, [], [0, 1 << 30], [0, None]]), "doc_id long, ids array<int>"
    )
    assert values(df, byte_bpe.decode(F.col("ids"), vocabulary)) == [
        b"",
        b"",
        None,
        None,
    ]


def test_round_trip_query_digests_match_tiktoken(spark, data_dir, oracle):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        ids = oracle.encode_ordinary(text := doc["text"] or "")
        digests = (
            sha256(part.encode()).hexdigest()
            for part in (",".join(map(str, ids)), text)
        )
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows_equal(queries.bpe_round_trip(spark, data_dir), expected)
