"""Tests for text statistics, host quality rules and the rule ensemble."""

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.boosting import fit_boosted_trees, sigmoid
from meterflow.llm.host_quality import apply_host_rules, estimate_priors, extract_host
from meterflow.llm.rule_ensemble import fit_lasso, fit_rule_ensemble
from meterflow.llm.spreading import sample_rows
from meterflow.llm.text_statistics import text_statistics
from tests.comparison import assert_rows_equal
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    spaced_words,
    values,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, label int"


def reference_quality_counts(text: str | None) -> dict[str, int]:
    words = spaced_words(text)
    lines = [line for line in (text or "").split("\n") if spaced_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    return {
        "n_words": len(words),
        "word_chars": sum(map(len, words)),
        "n_symbols": sum(character in "#*$%&|<>" for character in text or ""),
        "n_top_word": max(Counter(words).values(), default=0),
        "n_stutters": sum(map(str.__eq__, words, words[1:])),
        "n_repeat_words": len(
            {
                pos + offset
                for pos, trigram in enumerate(trigrams)
                if trigram_counts[trigram] > 1
                for offset in range(3)
            }
        ),
        "n_lines": len(lines),
        "n_dup_lines": len(lines) - len(set(lines)),
    }


def test_text_statistics_match_reference(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b",
        "c a b",
        "c",
        "<b> $5 & *",
        generate_text(0, 400_000, vocabulary=90),
        *EDGE_CASE_TEXTS,
    ]
    texts += [
        generate_text(seed, seed, vocabulary=4).replace("w0 ", "\n")
        for seed in range(60)
    ]
    actual = values(documents(spark, texts).coalesce(2), text_statistics(F.col("text")))
    for text, counts in zip(texts, actual, strict=True):
        assert reference_quality_counts(text).items() <= counts.asDict().items()


def test_rejects_all_pages_of_low_quality_host_but_not_of_small_host(spark):
    host_counts = {f"fair{i}": (i % 4, 20) for i in range(20)} | {
        "spam": (90, 100),
        "tiny": (1, 2),
    }
    pages = [
        (host, i >= num_bad)
        for host, (num_bad, num_pages) in {**host_counts, None: (9, 10)}.items()
        for i in range(num_pages)
    ]
    texts = [
        generate_text(seed, 60) if is_good else None
        for seed, (_, is_good) in enumerate(pages)
    ]
    docs = with_conflicting_columns(
        documents(
            spark, texts, ids=[7] * len(texts), sources=[host for host, _ in pages]
        )
    )
    result_df = apply_host_rules(docs, F.col("source"))
    assert_rows_equal(
        result_df.select("host", "kept"),
        [(host, is_good and host != "spam") for host, is_good in pages],
    )
    failure_rates = dict(
        result_df.select("host", "host_failure_rate").distinct().collect()
    )
    assert (
        failure_rates["fair0"] < failure_rates["tiny"] < 0.35
        and 0.85 < failure_rates["spam"] < 0.9
        and failure_rates[None] is None
    )


def test_base_rule_threshold_boundaries(spark):
    words = [f"w{i}" for i in range(100)]
    texts = [
        " ".join(part)
        for part in (
            words[:49],
            words[:50],
            words[:75] + words[:25],
            words[:74] + words[:25],
        )
    ]
    assert values(
        apply_host_rules(documents(spark, texts), F.col("source")), "kept"
    ) == [False, True, True, False]


def test_estimate_priors_recovers_beta_prior(spark):
    rng = np.random.default_rng(0)
    sizes = rng.integers(1, 60, 4000)
    hosts = spark.createDataFrame(
        np.column_stack([sizes, rng.binomial(sizes, rng.beta(2, 8, 4000))]), ["n", "k"]
    )
    [prior] = estimate_priors(hosts, F.col("n"), [F.col("k")])
    assert prior == pytest.approx((0.2, 10), rel=0.15)


def test_extracts_host_from_url(spark):
    urls = documents(
        spark,
        ["https://WWW.Example.org:8/a?b", "http://m.a.example.net", "no url", None],
    )
    assert values(urls, extract_host(F.col("text"))) == [
        "example.org",
        "a.example.net",
        None,
        None,
    ]


def test_boosted_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((4000, 4))
    labels = ((features[:, 0] > 0.3) ^ (features[:, 2] > 0.6)).astype(float)
    model = fit_boosted_trees(features[:3000], labels[:3000], n_trees=40, depth=3)
    assert np.mean((model.log_odds(features[3000:]) > 0) == labels[3000:]) > 0.97


def test_lasso_satisfies_optimality_conditions():
    rng = np.random.default_rng(0)
    features = rng.random((2000, 30)) < 0.3
    labels = (
        rng.random(2000) < sigmoid(3.0 * features[:, 0] - 2.0 * features[:, 1])
    ).astype(float)
    intercept, weights = fit_lasso(features, labels, np.full(30, 0.015))
    gradient = (
        features.T @ (sigmoid(intercept + features @ weights) - labels) / len(labels)
    )
    assert list(np.flatnonzero(weights)) == [0, 1]
    assert (
        gradient[:2] == pytest.approx([-0.015, 0.015], abs=1e-4)
        and np.abs(gradient[2:]).max() <= 0.015
    )


def test_sparse_rule_ensemble_detects_held_out_low_quality_text(spark):
    def generate_alphabetic_text(seed: int, num_words: int) -> str:
        return generate_text(seed, num_words).translate(
            str.maketrans("0123456789", "etaoinshrd")
        )

    # Synthetic test data, deliberately corrupted.
    transforms = [
        lambda text: text.replace(" ", " | "),
        str.upper,
        lambda text: text[:20] * 30,
    ] + [str] * 3
    texts = [
        transforms[seed % 6](generate_alphabetic_text(seed, 20 + seed))
        for seed in range(400)
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    labels = [(doc_id, int(doc_id % 6 >= 3)) for doc_id in range(300)]
    model = fit_rule_ensemble(
        docs,
        spark.createDataFrame(
            [*labels, *labels[:9], (None, 1), (301, None)], LABELS_SCHEMA
        ),
    )
    scores = values(docs, model.score(F.col("text")))
    assert [score > 0.5 for score in scores[300:400]] == [
        doc_id % 6 >= 3 for doc_id in range(300, 400)
    ]
    assert all(0 < score < 1 for score in scores) and scores[400] == scores[401]
    outlier_docs = documents(
        spark,
        [
            f"{generate_alphabetic_text(1, 60)} for $5 & more",
            generate_alphabetic_text(2, 200_000),
        ],
    )
    assert min(values(outlier_docs, model.score(F.col("text")))) > 0.5
    assert 0 < len(model.weights) <= 12 and str(model).count(" if ") == len(
        model.weights
    )


@pytest.mark.parametrize(
    "labels, score", [([], 0.5), ([(0, 1), (1, 1)], 0.75), ([(0, 0), (0, 1)], 1 / 3)]
)
def test_score_is_constant_with_fewer_than_two_classes(spark, labels, score):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_rule_ensemble(docs, spark.createDataFrame(labels, LABELS_SCHEMA))
    assert values(docs, model.score(F.col("text"))) == pytest.approx(
        [score] * len(EDGE_CASE_TEXTS)
    )


def test_sample_is_bounded_and_independent_of_partitioning(spark):
    single_partition_sample, multi_partition_sample = (
        sample_rows(spark.range(0, 5000, 1, num_partitions), "id", 100)
        for num_partitions in (1, 7)
    )
    assert_rows_equal(single_partition_sample, multi_partition_sample)
    assert single_partition_sample.count() == 100
