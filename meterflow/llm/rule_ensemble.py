"""An interpretable quality classifier based on Friedman and Popescu's rule ensembles (2008).

Shallow boosted trees are fitted on text statistics. Every decision path from a root becomes a conjunctive rule, a lasso
logistic regression selects a small subset of the rules, and these are compiled into one Spark column expression.
"""

import operator
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.boosting import Tree, fit_boosted_trees, prior_log_odds, sigmoid
from meterflow.llm.spreading import sample_documents
from meterflow.llm.text_statistics import ratio, text_statistics

# Each feature is a ratio of two ``text_statistics`` counts, so it is largely independent of text length.
FEATURES = {
    "word_length": ("word_chars", "n_words"),
    "line_length": ("n_words", "n_lines"),
    "symbol_share": ("n_symbols", "word_chars"),
    "letter_share": ("n_letters", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "capital_share": ("n_capitals", "n_letters"),
    "pauses_per_word": ("n_pauses", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "top_word_share": ("n_top_word", "n_words"),
    "stutter_share": ("n_stutters", "n_words"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "repeated_line_share": ("n_dup_lines", "n_lines"),
}


class Condition(NamedTuple):
    feature: str
    is_above: bool
    threshold: float

    def holds(self, features: dict):
        """Evaluate the condition on Spark columns or NumPy arrays keyed by feature name."""
        return (
            features[self.feature] > self.threshold
            if self.is_above
            else features[self.feature] <= self.threshold
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.is_above else '<='} {self.threshold:.4g}"


Conjunction = tuple[Condition, ...]


class RuleEnsemble(NamedTuple):
    """A logistic model in which the log-odds of label 1 are the intercept plus the weights of the matching rules."""

    intercept: float
    weights: dict[Conjunction, float]

    def score(self, text: Column) -> Column:
        """Return the probability of label 1 for the full text. Null is scored as an empty text, with all features 0."""
        features = _build_features(text_statistics(text))
        terms = (
            F.when(_evaluate_rule(rule, features), weight).otherwise(0.0)
            for rule, weight in self.weights.items()
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.intercept))))

    def __str__(self) -> str:
        rules = sorted(self.weights.items(), key=lambda item: -abs(item[1]))
        lines = (
            f"{weight:+.2f} if {' and '.join(map(str, rule))}" for rule, weight in rules
        )
        return "\n".join([f"{self.intercept:+.2f}", *lines])


def fit_rule_ensemble(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_rows: int = 20_000,
    trees: int = 30,
    penalty: float = 0.001,
) -> RuleEnsemble:
    """Fit a rule ensemble that predicts the 0/1 ``labels (doc_id, label)`` from ``docs (doc_id, text)``.

    Null labels and labels without a matching document are ignored, and conflicting labels resolve to 0. Duplicate rows
    count once. Single-class data yields no rules, and with no labeled documents every text scores 0.5.

    :param max_rows: maximum number of labeled documents to train on. Only their features are collected to the driver.
    :param penalty: L1 regularization strength, relative to the mean loss per row. Higher values select fewer rules.
    """
    doc_labels = (
        labels.filter("label IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.min("label").cast("double").alias("label"))
    )
    sample = sample_documents(docs, doc_labels, max_rows).withColumn(
        "counts", text_statistics(F.col("text"))
    )
    table = (
        sample.withColumns(_build_features(F.col("counts")))
        .drop("text", "counts")
        .toArrow()
        .sort_by("doc_id")
    )
    features = {name: table[name].to_numpy() for name in FEATURES}
    targets = table["label"].to_numpy()

    feature_matrix = np.column_stack(list(features.values()))
    booster = fit_boosted_trees(
        feature_matrix, targets, n_trees=trees, depth=3, row_share=0.8
    )
    paths = sorted(
        {path for tree in booster.trees for path in _iter_decision_paths(tree)},
        key=lambda path: (len(path), path),
    )
    # Deduplicate rules that match the same rows, keeping the shortest.
    rules_by_mask = {
        np.packbits(_evaluate_rule(path, features)).tobytes(): path
        for path in reversed(paths)
    }
    rules = list(reversed(rules_by_mask.values()))
    if not rules:
        return RuleEnsemble(booster.intercept, {})
    # Penalize longer rules slightly more, so that uninformative conditions are dropped.
    penalties = penalty * np.array([0.9 + 0.1 * len(rule) for rule in rules])
    intercept, weights = fit_lasso(
        np.column_stack([_evaluate_rule(rule, features) for rule in rules]),
        targets,
        penalties,
    )
    selected_rules = {
        _centre_thresholds(rule, features): float(weight)
        for rule, weight in zip(rules, weights)
        if weight
    }
    return RuleEnsemble(intercept, selected_rules)


def fit_lasso(
    features: np.ndarray, labels: np.ndarray, penalties: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the intercept and weights that minimize mean logistic loss plus ``sum(penalties * abs(weights))``.

    Each iteration minimizes a quadratic approximation of the loss by coordinate descent over the active set: weights
    that are nonzero or whose absolute gradient reaches their penalty. A backtracking line search then halves the step
    until it does not increase the objective.
    """
    design, penalties = np.column_stack([np.ones(len(features)), features]), np.append(
        0.0, penalties
    )

    def objective(candidate: np.ndarray) -> float:
        return np.logaddexp(
            0, (1 - 2 * labels) * (design @ candidate)
        ).mean() + penalties @ np.abs(candidate)

    weights = np.append(prior_log_odds(labels), np.zeros(features.shape[1]))
    for _ in range(40):
        probs = sigmoid(design @ weights)
        old_loss = objective(weights)
        gradient = design.T @ (probs - labels) / len(labels)
        active = np.flatnonzero((weights != 0) | (np.abs(gradient) >= penalties))
        scaled = (
            design[:, active]
            * np.sqrt((probs * (1 - probs) + 1e-6) / len(labels))[:, None]
        )
        step = np.zeros_like(weights)
        step[active] = (
            _coordinate_descent(
                weights[active], gradient[active], scaled.T @ scaled, penalties[active]
            )
            - weights[active]
        )
        while (new_loss := objective(weights + step)) > old_loss:
            step /= 2
        weights += step
        if old_loss - new_loss < 1e-7:
            break
    return float(weights[0]), weights[1:]


def _coordinate_descent(
    weights: np.ndarray,
    gradient: np.ndarray,
    hessian: np.ndarray,
    penalties: np.ndarray,
) -> np.ndarray:
    for _ in range(30):
        for i, (row, penalty) in enumerate(zip(hessian, penalties)):
            rho = weights[i] * row[i] - gradient[i]
            new_weight = (
                (rho - np.copysign(penalty, rho)) / row[i]
                if abs(rho) > penalty
                else 0.0
            )
            if new_weight != weights[i]:
                gradient += (new_weight - weights[i]) * row
                weights[i] = new_weight
    return weights


def _build_features(counts: Column) -> dict[str, Column]:
    return {
        name: ratio(counts, numerator, denominator)
        for name, (numerator, denominator) in FEATURES.items()
    }


def _evaluate_rule(rule: Conjunction, features: dict):
    return reduce(operator.and_, (condition.holds(features) for condition in rule))


def _centre_thresholds(
    rule: Conjunction, features: dict[str, np.ndarray]
) -> Conjunction:
    """Move each threshold midway between the nearest values it separates, without changing which rows match."""
    for i, condition in enumerate(rule):
        values = features[condition.feature]
        if other_conditions := rule[:i] + rule[i + 1 :]:
            values = values[_evaluate_rule(other_conditions, features)]
        below = values[values <= condition.threshold]
        above = values[values > condition.threshold]
        if len(below) and len(above):
            centred = condition._replace(threshold=float(below.max() + above.min()) / 2)
            rule = (*rule[:i], centred, *rule[i + 1 :])
    return rule


def _iter_decision_paths(
    tree: Tree, node: int = 0, parent_path: Conjunction = ()
) -> Iterator[Conjunction]:
    """Yield the conditions on the path to each descendant of ``node``."""
    if node >= len(tree.features) or np.isinf(tree.thresholds[node]):
        return
    for is_above in (False, True):
        condition = Condition(
            list(FEATURES)[tree.features[node]], is_above, float(tree.thresholds[node])
        )
        # A deeper split on the same feature and direction is tighter, so it replaces the earlier bound.
        path = tuple(
            sorted(
                [
                    *(other for other in parent_path if other[:2] != condition[:2]),
                    condition,
                ]
            )
        )
        yield path
        yield from _iter_decision_paths(tree, 2 * node + 1 + is_above, path)
