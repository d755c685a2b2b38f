"""Tests that the Jaccard similarity join matches a brute-force comparison of all pairs."""

import random
from itertools import combinations

import pytest

from meterflow.llm import jaccard_join as module
from meterflow.llm import shingles
from meterflow.llm.jaccard_join import drop_near_duplicates, jaccard_join
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    fold,
    generate_text,
    spaced_words,
    with_conflicting_columns,
)


def brute_force_jaccard_join(
    texts: list, width: int = 5, threshold_percent: int = 75
) -> list[tuple]:
    shingle_sets = []
    for words in map(spaced_words, map(fold, texts)):
        shingle_sets.append(
            {
                tuple(words[pos : pos + width])
                for pos in range(max(len(words) - width + 1, bool(words)))
            }
        )
    components = [{doc_id} for doc_id in range(len(shingle_sets))]
    degrees = [0] * len(shingle_sets)
    for left, right in combinations(range(len(shingle_sets)), 2):
        overlap = len(shingle_sets[left] & shingle_sets[right])
        if overlap and 100 * overlap >= threshold_percent * (
            len(shingle_sets[left]) + len(shingle_sets[right]) - overlap
        ):
            degrees[left], degrees[right] = degrees[left] + 1, degrees[right] + 1
            if components[left] is not components[right]:
                for member in (merged := components[left] | components[right]):
                    components[member] = merged
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]), degrees[doc_id])
        for doc_id in range(len(shingle_sets))
    ]


def apply_random_edits(text: str, rng: random.Random, num_edits: int) -> str:
    words = text.split()
    for _ in range(num_edits):
        pos = rng.randrange(len(words))
        words[pos : pos + rng.randrange(3)] = [
            f"e{rng.randrange(30)}" for _ in range(rng.randrange(3))
        ]
    return " ".join(words)


def make_near_duplicate_corpus() -> list:
    """Build exact duplicates, near-duplicates on both sides of the threshold, a transitive chain, and shared boilerplate."""
    rng = random.Random(1)
    boilerplate = generate_text(99, 60)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        generate_text(7, 30_000),
        generate_text(7, 29_000),
    ]
    for seed in range(8):
        original = generate_text(seed + 10, rng.choice([12, 40, 90, 200]))
        texts += [
            apply_random_edits(original, rng, rng.randrange(5))
            for _ in range(rng.choice([2, 10, 70]))
        ]
    texts.append(generate_text(50, 80))
    texts += [apply_random_edits(texts[-1], rng, 1) for _ in range(5)]
    texts += [
        " ".join(generate_text(51, 400).split()[start : start + 60])
        for start in range(0, 300, 6)
    ]
    texts += [f"{generate_text(100 + i, i % 25)} {boilerplate}" for i in range(120)]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(
    "chunk_sets, hot_count, bucket_size", [(1024, 200, 2_000_000), (7, 20, 5_000)]
)
def test_matches_brute_force_regardless_of_tuning_parameters(
    spark, monkeypatch, chunk_sets, hot_count, bucket_size
):
    monkeypatch.setattr(shingles, "_HOT_COUNT", hot_count)
    monkeypatch.setattr(shingles, "_TOKENS_PER_BUCKET", bucket_size)
    texts = make_near_duplicate_corpus()
    assert_rows_equal(
        jaccard_join(
            with_conflicting_columns(documents(spark, texts)), chunk_sets=chunk_sets
        ),
        brute_force_jaccard_join(texts),
    )


def test_matches_brute_force_with_small_vocabulary_and_custom_threshold(spark):
    texts = [generate_text(seed, 3 + seed % 30, vocabulary=4) for seed in range(250)]
    assert_rows_equal(
        jaccard_join(documents(spark, texts), width=2, percent=60, chunk_sets=20),
        brute_force_jaccard_join(texts, 2, 60),
    )


def test_dense_cluster_is_counted_without_pairwise_comparison(spark, monkeypatch):
    pair_counts = []
    original_derive_answers = module._derive_answers

    def spy_derive_answers(pairs, *args):
        pair_counts.append(pairs.count())
        return original_derive_answers(pairs, *args)

    monkeypatch.setattr(module, "_derive_answers", spy_derive_answers)
    texts = [f"{generate_text(1, 200)} {i % 40} {i}" for i in range(2000)]
    result = jaccard_join(documents(spark, texts))
    assert_rows_equal(result.select("component_id", "n_links").distinct(), [(0, 1999)])
    assert pair_counts == [0]


def test_keeps_one_row_per_component_and_threshold_is_inclusive(spark):
    words = generate_text(3, 9).split()
    three_shingles, four_shingles, five_shingles = (
        " ".join(words[:count]) for count in (7, 8, 9)
    )
    other_words = generate_text(4, 9).split()
    texts = [
        four_shingles,
        three_shingles,
        five_shingles,
        " ".join(other_words[:7]),
        " ".join(other_words),
        "a",
        "b",
        "b",
        "b",
        "b",
        None,
        None,
    ]
    docs = with_conflicting_columns(
        documents(spark, texts, ids=[-5, 2, 3, 4, 5, 6, 6, 6, None, None, 7, 8])
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [
        (-5, four_shingles),
        (4, texts[3]),
        (5, texts[4]),
        (6, "b"),
        (None, "b"),
        (None, "b"),
        (7, None),
        (8, None),
    ]
    assert_rows_equal(deduplicated_df.select("doc_id", "text"), expected)
