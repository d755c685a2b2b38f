"""Host-level quality filtering.

Each document is checked against a set of rules, and the failures are aggregated per host. Host failure rates are shrunk
towards a beta prior estimated from all hosts, so two bad pages don't block a small host, while a large host's estimate
stays close to its observed rate. Hosts above the failure rate threshold are blocked along with all their documents.
"""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.spreading import join_salted
from meterflow.llm.text_statistics import ratio, text_statistics
from meterflow.session import stored

# Lower and upper bounds on the prior weight, as an equivalent number of documents.
_PRIOR_WEIGHT_BOUNDS = (2.0, 1000.0)


class Rule(NamedTuple):
    """A quality rule. ``fails`` is a predicate on the ``text_statistics`` struct. Base rule failures are never kept."""

    name: str
    fails: Callable[[Column], Column]
    is_base: bool = False


RULES = (
    Rule("too_short", lambda counts: counts["n_words"] < 50, is_base=True),
    Rule(
        "repeated_words",
        lambda counts: 100 * counts["n_repeat_words"] > 50 * counts["n_words"],
        is_base=True,
    ),
    Rule("symbols", lambda counts: ratio(counts, "n_symbols", "n_words") > 0.1),
    Rule(
        "repeated_lines", lambda counts: ratio(counts, "n_dup_lines", "n_lines") > 0.3
    ),
    Rule("shouting", lambda counts: ratio(counts, "n_capitals", "n_letters") > 0.5),
)


class BetaPrior(NamedTuple):
    """A beta distribution parameterized by its mean and weight (``alpha + beta``)."""

    mean: float
    weight: float

    def shrink(self, n_failures: Column, n_documents: Column) -> Column:
        """Return the posterior mean of the failure rate."""
        return (n_failures + self.mean * self.weight) / (n_documents + self.weight)


def extract_host(url: Column) -> Column:
    """Return the lowercase host of a URL without a leading ``www.`` or ``m.``, or null if it has no host."""
    return F.regexp_replace(
        F.lower(F.try_parse_url(url, F.lit("HOST"))), r"^(www|m)\.", ""
    )


def apply_host_rules(
    docs: DataFrame,
    host: Column,
    rules: Sequence[Rule] = RULES,
    max_failure_rate: float = 0.5,
) -> DataFrame:
    """Apply document-level and host-level quality checks to each row of ``docs (doc_id, text)``.

    Returns ``doc_id``, ``host``, ``counts`` (text statistics), ``failed_rules``, ``base_failed``,
    ``host_failure_rate``, ``host_blocked`` and ``kept``, which is true if no base rule fails and the host isn't blocked.

    Null text has zero words. Rows without a host are subject to the base rules only and have a null rate. Duplicate
    rows are each counted and returned. A host exactly at the threshold isn't blocked. Other columns are ignored.
    """
    stats_df = docs.select(
        "doc_id", host.alias("host"), text_statistics(F.col("text")).alias("counts")
    )
    failed_rules = F.array_compact(
        F.array(*(F.when(rule.fails(F.col("counts")), rule.name) for rule in rules))
    )
    checked_df = stored(stats_df.withColumn("failed_rules", failed_rules))
    hosts_df = score_hosts(checked_df, rules, max_failure_rate).select(
        "host", "host_failure_rate", "host_blocked"
    )

    base_failed = F.exists(
        "failed_rules",
        lambda name: name.isin([rule.name for rule in rules if rule.is_base]),
    )
    host_blocked = F.coalesce("host_blocked", F.lit(False))
    flag_cols = {
        "base_failed": base_failed,
        "host_blocked": host_blocked,
        "kept": ~base_failed & ~host_blocked,
    }
    return join_salted(checked_df, hosts_df, "host", "doc_id").withColumns(flag_cols)


def score_hosts(
    checked_df: DataFrame, rules: Sequence[Rule] = RULES, max_failure_rate: float = 0.5
) -> DataFrame:
    """Aggregate ``checked_df (host, failed_rules)`` into one row of smoothed failure rates per host.

    Returns ``host``, ``n_documents``, ``rule_rates`` (the rate for each rule), ``host_failure_rate`` (the rate of
    failing any rule) and ``host_blocked``, which is true if that rate exceeds ``max_failure_rate``.
    """
    conditions = [
        F.size("failed_rules") > 0,
        *(F.array_contains("failed_rules", rule.name) for rule in rules),
    ]
    hosts_df = stored(
        checked_df.filter("host IS NOT NULL")
        .groupBy("host")
        .agg(
            F.count("*").alias("n_documents"),
            F.array(*map(F.count_if, conditions)).alias("failures"),
        )
    )
    n_documents = F.col("n_documents")
    failure_counts = [F.col("failures")[i] for i in range(len(conditions))]
    priors = estimate_priors(hosts_df, n_documents, failure_counts)
    overall_rate, *rule_rates = (
        prior.shrink(count, n_documents) for prior, count in zip(priors, failure_counts)
    )
    return hosts_df.select(
        "host",
        "n_documents",
        F.struct(
            *(rate.alias(rule.name) for rule, rate in zip(rules, rule_rates))
        ).alias("rule_rates"),
        overall_rate.alias("host_failure_rate"),
        (overall_rate > max_failure_rate).alias("host_blocked"),
    )


def estimate_priors(
    hosts_df: DataFrame, n_documents: Column, failure_counts: Sequence[Column]
) -> list[BetaPrior]:
    """Fit a beta prior for each failure count column, using the method of moments on the per-host rates.

    Hosts are weighted equally so that one very large host doesn't dominate the prior. The variance expected from
    sampling alone is subtracted first.
    """
    moment_cols = [
        F.struct(F.avg(count / n_documents), F.var_pop(count / n_documents))
        for count in failure_counts
    ]
    mean_inverse_size, *moments = hosts_df.agg(
        F.avg(1 / n_documents), *moment_cols
    ).first()
    return [
        _fit_beta_by_moments(mean or 0.0, variance, mean_inverse_size)
        for mean, variance in moments
    ]


def _fit_beta_by_moments(
    mean: float, variance: float, mean_inverse_size: float
) -> BetaPrior:
    min_weight, max_weight = _PRIOR_WEIGHT_BOUNDS
    if mean in (0, 1) or mean_inverse_size == 1:
        return BetaPrior(mean, max_weight)
    correlation = (variance / (mean * (1 - mean)) - mean_inverse_size) / (
        1 - mean_inverse_size
    )
    return BetaPrior(
        mean,
        (
            min(max(1 / correlation - 1, min_weight), max_weight)
            if correlation > 0
            else max_weight
        ),
    )
