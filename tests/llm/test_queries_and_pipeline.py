"""Integration tests for the corpus queries on full datasets and for the end-to-end pipeline."""

from concurrent.futures import ThreadPoolExecutor

import duckdb
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from meterflow.llm import byte_bpe, queries, queries_sql
from meterflow.llm.tables import read_corpus_table
from meterflow.session import stored
from tests.comparison import assert_rows_equal
from tests.llm.corpora import documents, generate_text, with_conflicting_columns

TABLE_NAMES = ("documents", "labels", "benchmark", "pages")


@pytest.mark.parametrize("name", ["host_quality", "near_duplicates"])
def test_query_matches_reference_sql(spark, data_dir, name):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        expected = connection.sql(getattr(queries_sql, name.upper())).to_arrow_table()
    assert_rows_equal(getattr(queries, name)(spark, data_dir), expected)


@pytest.mark.parametrize(
    "query, label, least",
    [
        (queries.quality_scores, "quality", 0.97),
        (queries.toxicity_scores, "toxic", 0.95),
    ],
)
def test_per_class_recall_on_held_out_documents(
    spark, data_root, tmp_path, query, label, least
):
    """Check recall with the held-out labels flipped in the query's input, so that label leakage would be detected."""
    source_dir = data_root / "sf0.1"
    labels = read_corpus_table(spark, str(source_dir), "labels")
    num_folds, holdout_fold = (
        queries.QUALITY_HOLDOUT if label == "quality" else queries.TOXICITY_HOLDOUT
    )
    flipped_label = F.expr(
        f"if(crc32(string(doc_id)) % {num_folds} = {holdout_fold}, 1 - {label}, {label})"
    )
    labels.withColumn(label, flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(source_dir / "documents.parquet")
    held_out = query(spark, str(tmp_path)).filter("held_out").join(labels, "doc_id")
    # Low-quality documents keep their toxic label even when no insult remains, so it can't be predicted from the text.
    held_out = (
        held_out.filter("toxic = 0 OR quality = 1") if label == "toxic" else held_out
    )
    recalls = dict(
        held_out.groupBy(label)
        .agg(F.avg(F.expr(f"int(predicted = {label})")))
        .collect()
    )
    assert recalls[0] > least and recalls[1] > least


def test_empty_tables_give_empty_results(spark, data_root, tmp_path):
    for name in TABLE_NAMES:
        read_corpus_table(spark, str(data_root / "sf0.001"), name).limit(
            0
        ).write.parquet(f"{tmp_path}/{name}.parquet")
    query_names = """host_quality bpe_round_trip page_texts pseudo_likelihoods quality_scores secret_spans license_labels
        benchmark_overlap near_duplicates toxicity_scores""".split()
    jobs = [corpus_pipeline.run, *(getattr(queries, name) for name in query_names)]
    with ThreadPoolExecutor(5) as pool:
        assert list(
            pool.map(lambda job: job(spark, str(tmp_path)).collect(), jobs)
        ) == [[]] * len(jobs)


@pytest.fixture
def planted(spark, tmp_path):
    """Write a synthetic corpus and return its directory and the expected output rows.

    It contains clean and low-quality texts, then from id 100 a duplicate, a near-duplicate,
    a contaminated text and a fake secret for the pipeline stages to catch.
    """
    clean_texts = [generate_text(seed, 80) for seed in range(60)]
    benchmark_item = generate_text(500, 30)
    low_quality_texts = [text.replace(" ", "### ") for text in clean_texts[:40]]
    injected_texts = [
        clean_texts[0],
        f"{clean_texts[1]} more",
        f"{generate_text(600, 60)} {benchmark_item}",
        f"{generate_text(601, 80)} token=k9Xw2pLq7Zt",
    ]
    documents(spark, clean_texts + low_quality_texts + injected_texts).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    labels = spark.range(100).selectExpr("id AS doc_id", "int(id < 60) AS quality")
    labels.write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame(
        [(1, benchmark_item)], "item_id long, text string"
    ).write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), [
        *enumerate(clean_texts),
        (103, f"{generate_text(601, 80)} token=[SECRET]"),
    ]


def test_pipeline_outputs_tokenized_clean_documents(spark, planted):
    corpus_dir, expected = planted
    decoded_text = byte_bpe.decode(
        F.col("token_ids"), byte_bpe.read_vocabulary(spark)
    ).cast("string")
    assert_rows_equal(
        corpus_pipeline.run(spark, corpus_dir).select("doc_id", decoded_text), expected
    )


def test_stages_handle_edge_case_rows_and_preserve_extra_columns(spark, planted):
    corpus_dir, expected = planted
    (_, first_stage), *middle_stages, (_, last_stage) = corpus_pipeline.STAGES
    input_df = with_conflicting_columns(
        read_corpus_table(spark, corpus_dir, "documents")
    )
    edge_case_df = with_conflicting_columns(
        documents(
            spark, [None, "", "twice", "twice", "no id"], ids=[200, 201, 202, 202, None]
        )
    )
    assert first_stage(spark, edge_case_df, corpus_dir).count() <= 5
    docs = stored(first_stage(spark, input_df, corpus_dir).union(edge_case_df))
    for _, stage in middle_stages:
        docs = stored(stage(spark, docs, corpus_dir))
        assert docs.dtypes == input_df.dtypes
    expected += [(200, None), (201, ""), (202, "twice"), (None, "no id")]
    assert_rows_equal(
        docs.filter("n_chars <=> length(text)").select("doc_id", "text"), expected
    )
    assert_rows_equal(
        last_stage(spark, docs, corpus_dir).filter("n_tokens = 0").select("doc_id"),
        [(200,), (201,)],
    )
