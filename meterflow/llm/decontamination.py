"""Detect benchmark contamination in training documents by n-gram overlap."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.positional_index import PositionalIndex
from meterflow.session import scratch_folder, stored


def build_contamination_report(
    index: PositionalIndex,
    benchmark: DataFrame,
    window: int = 13,
    slop: int = 2,
    percent: int = 5,
) -> DataFrame:
    """Check every indexed document for ``window``-word n-grams from ``benchmark (item_id, text)``.

    Returns ``doc_id``, ``n_words``, the word ``spans`` of exact matches, the number of words they cover (``n_hit``),
    the sorted ``item_ids`` of the matching items, and ``contaminated``, which is true if there is a match and at least
    ``percent`` of the words are covered. ``near_item_ids`` lists other items with an n-gram that matches when up to
    ``slop`` words are inserted. These near matches are informational and don't affect ``contaminated``.

    A text without words is never contaminated. Items that share an id count as one. An item with a null id still
    matches but isn't listed.
    """
    is_exact = F.col("is_exact")
    collect_exprs = {
        "spans": F.when(is_exact, F.struct("start", "end")),
        "item_ids": F.when(is_exact, F.col("item_id")),
        "near_item_ids": F.when(~is_exact, F.col("item_id")),
    }
    matches = index.search(benchmark, window, slop)
    matches_by_doc = matches.groupBy("segment", "ordinal").agg(
        *(F.collect_set(expr).alias(name) for name, expr in collect_exprs.items())
    )
    return (
        index.documents()
        .join(matches_by_doc, ["segment", "ordinal"], "left")
        .select(
            "doc_id",
            "n_words",
            *(
                F.sort_array(F.coalesce(name, F.array())).alias(name)
                for name in collect_exprs
            ),
        )
        .withColumns(
            {
                "near_item_ids": F.array_except("near_item_ids", "item_ids"),
                "n_hit": _span_union_length(F.col("spans")),
            }
        )
        .withColumn(
            "contaminated",
            (F.col("n_hit") > 0) & (100 * F.col("n_hit") >= percent * F.col("n_words")),
        )
    )


def find_contamination(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Run ``build_contamination_report`` on ``docs (doc_id, text)`` using a temporary index.

    Every input row is reported, including duplicates and rows with a null id. Other columns are ignored.
    """
    with scratch_folder(docs.sparkSession, "positional-index") as folder:
        return stored(
            build_contamination_report(
                PositionalIndex.build(docs, f"{folder}/postings"), benchmark, **options
            )
        )


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, **options) -> DataFrame:
    """Remove contaminated documents. Rows that share an id are dropped together, and null ids compare equal."""
    contaminated = stored(
        find_contamination(docs, benchmark, **options)
        .filter("contaminated")
        .select("doc_id")
    )
    return docs.join(
        contaminated, docs["doc_id"].eqNullSafe(contaminated["doc_id"]), "left_anti"
    )


def _span_union_length(spans: Column) -> Column:
    """Return the total length of the union of ``spans``, which must be sorted by start."""

    def merge_span(acc: Column, span: Column) -> Column:
        end = F.greatest(acc["end"], span["end"])
        return F.struct(
            (acc["size"] + end - F.greatest(acc["end"], span["start"])).alias("size"),
            end.alias("end"),
        )

    return F.aggregate(spans, F.expr("struct(0L AS size, 0L AS end)"), merge_span)[
        "size"
    ]
