"""Tests for benchmark decontamination, checking positional index searches against a sliding-window scan."""

from hashlib import sha256

import pyarrow.parquet as pq
import pytest

from meterflow.llm import queries
from meterflow.llm.decontamination import drop_contaminated, find_contamination
from meterflow.llm.positional_index import PositionalIndex
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    reference_tokenize,
    generate_text,
    with_conflicting_columns,
)

ITEMS_SCHEMA = "item_id long, text string"


def reference_ngrams(text: str | None, size: int) -> list[tuple]:
    words = reference_tokenize(text)
    return [
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    ]


def find_minimal_spans(words: list[str], phrase: tuple, slop: int) -> list[range]:
    def contains_phrase(start: int, end: int) -> bool:
        remaining = iter(words[start:end])
        return all(word in remaining for word in phrase)

    spans = (
        (pos, pos + len(phrase) + gap)
        for pos in range(len(words))
        for gap in range(slop + 1)
    )
    return [
        range(a, b)
        for a, b in spans
        if contains_phrase(a, b)
        and not contains_phrase(a + 1, b)
        and not contains_phrase(a, b - 1)
    ]


@pytest.mark.parametrize(
    "slop, segment_bytes, block_bytes", [(0, 1 << 20, 1 << 20), (2, 400, 100)]
)
def test_exact_and_proximity_matches(spark, tmp_path, slop, segment_bytes, block_bytes):
    texts = [
        *EDGE_CASE_TEXTS,
        "w1 " * 30,
        *(generate_text(seed, seed, vocabulary=5) for seed in range(50)),
    ]
    items = [
        *EDGE_CASE_TEXTS,
        "w1 w1 w1 w1 w1",
        "w9 w1",
        *(generate_text(100 + size, size, vocabulary=5) for size in range(1, 10)),
    ]
    index = PositionalIndex.build(
        documents(spark, texts), str(tmp_path / "index"), segment_bytes
    )
    matches = index.search(
        spark.createDataFrame(enumerate(items), ITEMS_SCHEMA), 4, slop, block_bytes
    ).collect()
    actual = {
        (row.doc_id, int(row.item_id), row.is_exact, pos)
        for row in matches
        for pos in range(row.start, row.end)
    }
    assert actual == {
        (doc_id, item_id, len(span) == len(phrase), pos)
        for doc_id, text in enumerate(texts)
        for item_id, item in enumerate(items)
        for phrase in reference_ngrams(item, 4)
        for span in find_minimal_spans(reference_tokenize(text), phrase, slop)
        for pos in span
    }


def test_benchmark_overlap_query_matches_sliding_window_scan(spark, data_dir):
    item_ids_by_ngram, expected = {}, []
    for item in pq.read_table(f"{data_dir}/benchmark.parquet").to_pylist():
        for ngram in reference_ngrams(item["text"], 13):
            item_ids_by_ngram.setdefault(ngram, set()).add(str(item["item_id"]))
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        words = reference_tokenize(doc["text"])
        hit_positions = set()
        item_ids = set()
        for size in set(map(len, item_ids_by_ngram)):
            for pos in range(len(words) - size + 1):
                if (ngram := tuple(words[pos : pos + size])) in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    item_ids |= item_ids_by_ngram[ngram]
        digest = sha256(",".join(sorted(item_ids)).encode()).hexdigest()
        expected.append(
            (
                doc["doc_id"],
                len(words),
                len(hit_positions),
                len(item_ids),
                digest,
                20 * len(hit_positions) >= max(len(words), 1),
            )
        )
    assert any(row[-1] for row in expected)
    assert_rows_equal(
        queries.benchmark_overlap(spark, data_dir).drop("n_near_items"), expected
    )


def test_flags_five_percent_overlap_and_reports_every_edge_case_row(spark):
    item = " ".join(f"q{i}" for i in range(13))
    halves = item.split(" q6 ")
    texts = [
        f"{item.upper()}, {generate_text(1, 247)}",
        f"{item} {generate_text(2, 248)}",
        item.replace("q6", "q6 well"),
        None,
    ]
    texts += [
        f"{halves[0]} q6",
        halves[1],
        item,
        item,
        f"{generate_text(3, 200_000)} {item}",
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[1, 2, 3, 4, 5, None, 7, 7, 8])
    ).coalesce(1)
    benchmark = spark.createDataFrame(
        [(10, item), (9, item), (9, item), (None, item), (1, None)], ITEMS_SCHEMA
    )
    item_ids = ["10", "9"]
    assert_rows_equal(
        find_contamination(docs, benchmark).select(
            "doc_id", "n_hit", "item_ids", "near_item_ids", "contaminated"
        ),
        [
            (1, 13, item_ids, [], True),
            (2, 13, item_ids, [], False),
            (3, 0, [], item_ids, False),
            (8, 13, item_ids, [], False),
        ]
        + [(doc_id, 0, [], [], False) for doc_id in (4, 5, None)]
        + [(7, 13, item_ids, [], True)] * 2,
    )
    clean_df = drop_contaminated(docs, benchmark)
    assert clean_df.columns == docs.columns
    assert_rows_equal(
        clean_df.select("doc_id"), [(2,), (3,), (4,), (5,), (None,), (8,)]
    )


def test_empty_benchmark_drops_no_documents(spark):
    docs = documents(spark, [generate_text(0, 20), None])
    assert drop_contaminated(docs, spark.createDataFrame([], ITEMS_SCHEMA)).count() == 2
