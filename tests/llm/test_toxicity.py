"""Tests for the positive-unlabelled (PU) toxicity classifier. The insults are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from meterflow.llm.boosting import sigmoid
from meterflow.llm.spreading import sample_documents
from meterflow.llm.toxicity import CooMatrix, fit_toxicity, minimise_pu_risk
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    values,
    with_conflicting_columns,
)


def to_sparse_rows(matrix: np.ndarray) -> CooMatrix:
    return CooMatrix(
        len(matrix), *np.nonzero(matrix), matrix[matrix != 0].astype(float)
    )


def generate_toxic_text(seed: int, endings: str = "aeiou") -> str:
    rng = random.Random(seed)
    insults = (
        rng.choice(["Grubnik", "snarfl"]) + rng.choice(endings) for _ in range(3)
    )
    return f"{generate_text(seed, 100, vocabulary=500)} {' '.join(insults)}!"


def test_unlabelled_positives_are_not_learnt_as_negatives():
    positives = np.ones((400, 1))
    unlabelled = np.arange(2000)[:, None] < 400
    parameters = minimise_pu_risk(
        to_sparse_rows(positives), to_sparse_rows(unlabelled), 0.2, 1
    )
    toxic_score, clean_score = sigmoid(
        to_sparse_rows(np.array([[1], [0]])).log_odds(parameters)
    )
    assert toxic_score > 0.9 and clean_score < 0.05


def test_negative_class_risk_stays_non_negative():
    # Each positive has a feature that no unlabelled row has, so the uncorrected risk estimate would fall to -0.3.
    positives = to_sparse_rows(np.eye(10))
    unlabelled = to_sparse_rows(np.zeros((500, 10)))
    parameters = minimise_pu_risk(positives, unlabelled, 0.3, 10)
    losses = [
        sigmoid(features.log_odds(parameters)).mean()
        for features in (unlabelled, positives)
    ]
    assert losses[0] - 0.3 * losses[1] > -0.01


def test_detects_unlabelled_and_inflected_insults(spark):
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 8 == 0
            else generate_text(seed, 100, vocabulary=500)
        )
        for seed in range(1600)
    ]
    docs = with_conflicting_columns(documents(spark, texts + EDGE_CASE_TEXTS))
    positives_df = spark.createDataFrame(
        [(doc_id,) for doc_id in [*range(0, 400, 8), 0, None, -1]], "doc_id long"
    )
    model = fit_toxicity(docs, positives_df, 1 / 8)
    extra_texts = [
        generate_toxic_text(1, endings="y"),
        generate_text(2, 200_000, vocabulary=500),
        *EDGE_CASE_TEXTS,
    ]
    scores = values(documents(spark, texts + extra_texts), model.score(F.col("text")))
    assert [score >= 0.3 for score in scores] == [
        seed % 8 == 0 for seed in range(1601)
    ] + [False] * (len(extra_texts) - 1)


def test_learns_insult_from_only_two_labelled_positives(spark):
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 8 == 0
            else generate_text(seed, 100, vocabulary=500)
        )
        for seed in range(640)
    ]
    rare_insult_texts = [
        f"{generate_text(seed, 100, vocabulary=500)} blorpish blorpish"
        for seed in range(1000, 1005)
    ]
    docs = documents(spark, texts + rare_insult_texts)
    model = fit_toxicity(
        docs, docs.filter("doc_id % 24 = 0 OR doc_id IN (640, 641)"), 85 / 645
    )
    scores = values(docs, model.score(F.col("text")))
    assert [score >= 0.3 for score in scores] == [
        seed % 8 == 0 for seed in range(640)
    ] + [True] * 5


def test_learns_insult_missing_from_unlabelled_sample(spark):
    texts = [
        (
            generate_toxic_text(seed)
            if seed % 100 == 0
            else generate_text(seed, 100, vocabulary=500)
        )
        for seed in range(20_000)
    ]
    docs = documents(spark, texts)
    sampled_ids = {
        row.doc_id
        for row in sample_documents(docs, docs.select("doc_id"), 10_000).collect()
    }
    for doc_id in [
        doc_id for doc_id in range(0, 20_000, 100) if doc_id not in sampled_ids
    ][:2]:
        texts[doc_id] = f"{generate_text(doc_id, 100, vocabulary=500)} blorp"
    docs = documents(spark, texts)
    model = fit_toxicity(
        docs, docs.filter("doc_id % 100 = 0"), 1 / 100, max_unlabelled=10_000
    )
    assert b"blorp" in model.terms.to_pylist()
    scores = values(docs, model.score(F.col("text")))
    assert [score >= 0.3 for score in scores] == [
        seed % 100 == 0 for seed in range(20_000)
    ]


def test_vocabulary_is_empty_when_positives_share_no_terms(spark):
    docs = documents(spark, ["blorpish", "snarfle", *EDGE_CASE_TEXTS])
    assert not len(fit_toxicity(docs, docs.filter("doc_id < 2"), 0.1).terms)


def test_score_equals_prior_without_labelled_positives(spark):
    docs = documents(spark, EDGE_CASE_TEXTS)
    model = fit_toxicity(docs, docs.limit(0), 0.1)
    assert values(docs, model.score(F.col("text"))) == pytest.approx(
        [0.1] * len(EDGE_CASE_TEXTS)
    )
