"""Queries that run each operator on the full tables of a corpus directory, with a compact row per document or page."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import byte_bpe
from meterflow.llm.decontamination import find_contamination
from meterflow.llm.host_quality import apply_host_rules
from meterflow.llm.html_examples import generate_synthetic_pages, weakly_label_pages
from meterflow.llm.html_extraction import fit_extractor
from meterflow.llm.jaccard_join import jaccard_join
from meterflow.llm.license_scan import scan_licenses
from meterflow.llm.pseudo_likelihood import fit_language_model, score_documents
from meterflow.llm.rule_ensemble import RuleEnsemble, fit_rule_ensemble
from meterflow.llm.secret_scan import SECRET_PATTERNS, Ownership, find_secrets
from meterflow.llm.tables import is_held_out, read_corpus_table
from meterflow.llm.toxicity import fit_toxicity

# Classifiers predict label 1 for scores at or above this threshold.
THRESHOLD = 0.3

# (number of folds, index of the fold whose labels are held out from training)
QUALITY_HOLDOUT = (5, 0)
TOXICITY_HOLDOUT = (4, 2)


def train_quality_model(spark: SparkSession, sf_dir: str) -> RuleEnsemble:
    """Train the quality classifier on the corpus labels, excluding the held-out fold."""
    labels = read_corpus_table(spark, sf_dir, "labels").filter(
        ~is_held_out(*QUALITY_HOLDOUT)
    )
    docs = read_corpus_table(spark, sf_dir, "documents")
    return fit_rule_ensemble(
        docs, labels.select("doc_id", F.col("quality").alias("label"))
    )


def source_ownership() -> Ownership:
    """Treat each source as an owner and each of its distinct texts as a repository, since a crawl has none."""
    return Ownership(owner=F.col("source"), repository=F.col("text"))


def host_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's text statistics, and whether it and its source pass the quality rules."""
    evaluated = apply_host_rules(
        read_corpus_table(spark, sf_dir, "documents"), F.col("source")
    )
    count_cols = (
        f"counts.{name}"
        for name in (
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        )
    )
    return evaluated.select(
        "doc_id",
        *count_cols,
        "base_failed",
        "kept",
        "host",
        "host_failure_rate",
        "host_blocked",
    )


def bpe_round_trip(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's token count, and SHA-256 digests of its token IDs and of the decoded bytes."""
    vocabulary = byte_bpe.read_vocabulary(spark)
    docs = read_corpus_table(spark, sf_dir, "documents")
    return docs.select(
        "doc_id", byte_bpe.encode_and_decode(F.col("text"), vocabulary).alias("coded")
    ).select(
        "doc_id",
        F.size("coded.ids").cast("long").alias("n_tokens"),
        _digest(F.col("coded.ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("coded.decoded", 256).alias("decoded_sha256"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    pages = read_corpus_table(spark, sf_dir, "pages")
    extractor = fit_extractor(
        weakly_label_pages(pages).unionByName(generate_synthetic_pages(spark))
    )
    extracted = pages.select(
        "page_id", "url", extractor.main_text(F.col("html")).alias("text")
    )
    return extracted.withColumn("n_chars", F.length("text").cast("long"))


def pseudo_likelihoods(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document with a masked language model trained on the whole corpus."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    return score_documents(docs, fit_language_model(docs))


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is of good quality."""
    score = train_quality_model(spark, sf_dir).score(F.col("text"))
    return _build_predictions(
        read_corpus_table(spark, sf_dir, "documents"), score, QUALITY_HOLDOUT
    )


def secret_spans(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's credential spans, formatted as ``kind:start:end``. A span covers the full match."""

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )

    def count_spans(field: str, value: str) -> Column:
        return (
            F.size(F.filter("spans", lambda span: span[field] == value))
            .cast("long")
            .alias(f"n_{value}")
        )

    return find_secrets(
        read_corpus_table(spark, sf_dir, "documents"), source_ownership()
    ).select(
        "doc_id",
        *(
            count_spans("kind", pattern.name)
            for pattern in SECRET_PATTERNS
            if pattern.is_base
        ),
        _digest(format_spans(F.filter("spans", lambda span: span["is_base"]))).alias(
            "base_sha256"
        ),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        count_spans("verdict", "live"),
        count_spans("verdict", "example"),
    )


def license_labels(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the licenses each document names or quotes. ``score`` is the highest template coverage, or 0 if none."""

    def format_labels(findings_col: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(f"{findings_col}.label")), ","
        )

    docs = read_corpus_table(spark, sf_dir, "documents")
    scanned = docs.select("doc_id", scan_licenses(F.col("text")).alias("scan")).select(
        "doc_id", "scan.*"
    )
    return scanned.withColumn(
        "base", F.filter("findings", lambda finding: finding["is_base"])
    ).select(
        "doc_id",
        "n_words",
        F.size("base").cast("long").alias("n_base"),
        F.array_min("base.start").alias("first_word"),
        F.array_max("base.start").alias("last_word"),
        format_labels("base").alias("base_labels"),
        format_labels("findings").alias("labels"),
        F.coalesce(F.array_max("findings.coverage"), F.lit(0.0)).alias("score"),
    )


def benchmark_overlap(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Report how much of each document overlaps the benchmark, and which items it matches."""
    docs, benchmark = (
        read_corpus_table(spark, sf_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _digest(F.col("item_ids")).alias("items_sha256"),
        "contaminated",
        F.size("near_item_ids").cast("long").alias("n_near_items"),
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and its number of direct matches."""
    return jaccard_join(read_corpus_table(spark, sf_dir, "documents"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic. Negative labels only help estimate the class prior."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    is_training = ~is_held_out(*TOXICITY_HOLDOUT)
    labels = read_corpus_table(spark, sf_dir, "labels").filter(is_training)
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    model = fit_toxicity(docs.filter(is_training), labels.filter("toxic = 1"), prior)
    return _build_predictions(docs, model.score(F.col("text")), TOXICITY_HOLDOUT)


def _digest(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)


def _build_predictions(
    docs: DataFrame, score: Column, holdout: tuple[int, int]
) -> DataFrame:
    scored = docs.select(
        "doc_id", is_held_out(*holdout).alias("held_out"), score.alias("score")
    )
    return scored.withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
