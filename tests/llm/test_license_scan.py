"""Tests for the suffix automaton and the license scanner built on it."""

import random

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from meterflow.llm import queries
from meterflow.llm.license_scan import LicenseScanner
from meterflow.llm.license_texts import TEMPLATES, Template
from meterflow.llm.suffix_automaton import SuffixAutomaton
from tests.comparison import assert_rows_equal
from tests.llm.corpora import EDGE_CASE_TEXTS, reference_tokenize, generate_text

SCANNER = LicenseScanner()
LICENSE_NOTICES = {
    template.label: template.text for template in TEMPLATES if not template.is_phrase
}
LICENSE_PHRASES = {
    "cc by": "cc-by",
    "general public license": "gpl",
    "all rights reserved": "reserved",
}


def findings(texts: list, scanner: LicenseScanner = SCANNER) -> list[list[dict]]:
    return scanner.scan(pa.array(texts, pa.string())).field("findings").to_pylist()


def base_places(text: str | None) -> list[tuple]:
    words = reference_tokenize(text)
    ngrams = (
        (pos, " ".join(words[pos : pos + size]))
        for size in (2, 3)
        for pos in range(len(words) - size + 1)
    )
    return sorted(
        (pos, LICENSE_PHRASES[ngram])
        for pos, ngram in ngrams
        if ngram in LICENSE_PHRASES
    )


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("abc", max_size=12), max_size=4), st.text("abcd", max_size=25))
def test_matching_statistics_give_longest_matching_suffix_lengths(sequences, stream):
    def longest_suffix_length(end: int) -> int:
        return max(
            (
                end - start
                for start in range(end)
                if any(stream[start:end] in sequence for sequence in sequences)
            ),
            default=0,
        )

    statistics = SuffixAutomaton(sequences).matching_statistics(stream)
    assert [length for _, length in statistics] == [
        longest_suffix_length(end + 1) for end in range(len(stream))
    ]


def test_finds_all_base_phrase_occurrences_without_crossing_documents():
    rng = random.Random(0)
    words = "CC by general Public LICENSE all rights reserved gnu é".split()
    texts = [
        *EDGE_CASE_TEXTS,
        "all rights",
        "reserved cc",
        "by",
        "cc-by " * 5000,
        *LICENSE_NOTICES.values(),
    ]
    texts += [" ".join(rng.choices(words, k=300)) for _ in range(100)]
    actual = [
        [(match["start"], match["label"]) for match in matches if match["is_base"]]
        for matches in findings(texts)
    ]
    assert actual == list(map(base_places, texts))


@pytest.mark.parametrize("label", LICENSE_NOTICES)
def test_edited_notice_is_distinguished_from_similar_licenses(label):
    words = LICENSE_NOTICES[label].split()
    words[-8:-6] = ["Example", "Works", "Limited"]
    [matches] = findings(
        [
            f"{generate_text(1, 50_000)}\n# "
            + "\n# ".join(words)
            + f" {generate_text(2, 30)}"
        ]
    )
    [notice] = [match for match in matches if match["end"] - match["start"] > 20]
    assert (notice["label"], notice["start"]) == (label, 50_000)
    assert 0.85 < notice["coverage"] < 1 and len(notice["template_spans"]) == 2


def test_match_chaining_enforces_order_max_gap_and_min_coverage():
    scanner = LicenseScanner(
        [Template("own", "a b c d e f g h i j"), Template("word", "z", True)], 3, 2, 0.6
    )
    texts = [
        "a b c x x h i j",
        "a b c x x x h i j",
        "h i j a b c",
        "z a b c d e f g a b c d e f",
    ]
    actual = [
        [
            (match["start"], match["coverage"], match["template_spans"])
            for match in matches
        ]
        for matches in findings(texts, scanner)
    ]
    assert actual == [
        [(0, 0.6, [[0, 3], [7, 10]])],
        [],
        [],
        [(0, 1, [[0, 1]]), (1, 0.7, [[0, 7]]), (8, 0.6, [[0, 6]])],
    ]


def test_license_labels_query_returns_base_and_extended_labels(spark, data_dir):
    expected = []
    for doc in pq.read_table(f"{data_dir}/documents.parquet").to_pylist():
        matches = base_places(doc["text"])
        starts = [pos for pos, _ in matches] or [None]
        labels = ",".join(sorted({label for _, label in matches}))
        expected.append(
            (
                doc["doc_id"],
                len(reference_tokenize(doc["text"])),
                len(matches),
                starts[0],
                starts[-1],
                labels,
            )
        )
    result = queries.license_labels(spark, data_dir).toArrow()
    assert_rows_equal(result.drop_columns(["labels", "score"]), expected)
    assert {"", "mit", "apache-2.0", "cc-by,cc-by-nc", "gpl,gpl-3.0"} <= set(
        result["labels"].to_pylist()
    )
