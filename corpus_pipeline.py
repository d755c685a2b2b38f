"""Pipeline from raw documents to token ids: quality filtering, deduplication, decontamination, redaction, tokenization.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables ``documents``, ``labels`` and
``benchmark``. All stages except the last preserve the input columns, including any extra ones. Empty input produces
empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from meterflow.llm import byte_bpe
from meterflow.llm.decontamination import drop_contaminated
from meterflow.llm.jaccard_join import drop_near_duplicates
from meterflow.llm.queries import THRESHOLD, train_quality_model, source_ownership
from meterflow.llm.secret_scan import redact_secrets
from meterflow.llm.tables import read_corpus_table
from meterflow.session import configure_session, scratch_folder, stored


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows that the quality classifier scores below the threshold. Null text is scored as an empty string."""
    return docs.filter(
        train_quality_model(spark, sf_dir).score(F.col("text")) >= THRESHOLD
    )


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the row with the lowest id in each group of exact or near duplicates. Texts with no words are all kept."""
    configure_session(spark)
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that overlap the benchmark by 5% or more. Texts with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace credentials with a placeholder and recompute ``n_chars``. No rows are dropped."""
    configure_session(spark)
    return redact_secrets(docs, source_ownership()).withColumn(
        "n_chars", F.length("text").cast("long")
    )


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return ``doc_id``, ``lang``, ``source``, ``token_ids`` and ``n_tokens`` per row. Null text yields no tokens."""
    token_ids = byte_bpe.encode(
        F.col("text"), byte_bpe.read_vocabulary(configure_session(spark))
    )
    encoded = docs.select("doc_id", "lang", "source", token_ids.alias("token_ids"))
    return encoded.withColumn("n_tokens", F.size("token_ids").cast("long"))


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("secret_scan", redact),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result in shared storage for the next stage to read."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    *intermediate_stages, final_stage = (stage for _, stage in STAGES)
    with scratch_folder(spark, "corpus-pipeline") as scratch_dir:
        for stage in intermediate_stages:
            docs = stored(stage(spark, docs, sf_dir), scratch_dir)
        return stored(final_stage(spark, docs, sf_dir))
