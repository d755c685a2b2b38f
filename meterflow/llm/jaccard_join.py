"""Exact Jaccard similarity self-join on word shingles, using set relations to prune comparisons.

Based on Wang, Qin, Lin, Zhang and Chang, "Leveraging Set Relations in Exact Set Similarity Join" (2017).

1. Tokens in each set are sorted by ascending frequency. Documents with the same size and shared tokens are collapsed
   into one weighted set.
2. Highly similar sets are grouped into a family and delta-encoded against its leader. The core of a family is the sets
   close enough to the leader that any two must match, so their links are counted without comparison. The remaining
   sets are the fringe.
3. Index-level skipping: each prefix token's posting list is split into blocks by set size and sorted by position. A
   probe skips blocks that fail the size filter, and stops at the first entry of a block that fails the position filter.
4. Answer-level skipping: for each candidate pair of chunks, a set's overlaps are derived from those of its leader
   (``derived_answers``).

Families, chunks and hot tokens only affect how the work is partitioned, not the resulting links.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from meterflow.llm.derived_answers import LINK_SUMMARY_SCHEMA, summarize_chunk_links
from meterflow.llm.shingles import find_shared_shingles
from meterflow.llm.spreading import join_salted
from meterflow.operators.graph import connected_components
from meterflow.session import scratch_folder, stored

# Approximate upper bounds on the number of sets and delta tokens in each chunk of a family.
CHUNK_SETS = 1024
_CHUNK_TOKENS = 200_000

# Tiers within a family. An outer set has so many unique tokens that it can only match smaller sets.
_CORE, _INNER, _OUTER = 0, 1, 2


def jaccard_join(
    docs: DataFrame, width: int = 5, percent: int = 75, chunk_sets: int = CHUNK_SETS
) -> DataFrame:
    """Link documents in ``docs (doc_id, text)`` whose shingle sets have a Jaccard similarity of at least ``percent``.

    Returns one row per document: ``doc_id``, ``n_shingles``, ``component_id`` (the minimum id in its connected
    component) and ``n_links`` (the exact number of other documents it matches). The threshold is inclusive.

    A text with fewer than ``width`` words is a single shingle. Null texts and texts without words match nothing. Rows
    with the same id are deduplicated, keeping the maximum text. Rows with a null id are dropped, since links cannot
    reference them. Other columns are ignored.
    """
    if not 0 < percent <= 100:
        raise ValueError("percent must be above 0 and at most 100")
    with scratch_folder(docs.sparkSession, "jaccard-join") as folder:
        documents = stored(
            _build_ordered_sets(
                find_shared_shingles(_deduplicate_by_id(docs), width), percent
            ),
            folder,
        )
        sets = stored(_merge_identical_sets(documents), folder)
        leaders = stored(_select_leaders(sets), folder)
        members = stored(_delta_encode_sets(sets, leaders, percent), folder)
        members = stored(_assign_chunks(members, chunk_sets), folder)
        pairs = _find_candidate_pairs(
            stored(_build_prefix_index(members, percent), folder)
        )
        answers = stored(
            _derive_answers(
                pairs, stored(_collect_chunks(members, leaders), folder), percent
            ),
            folder,
        )
        nodes = stored(_label_components(members, answers), folder)
        return stored(
            _join_to_documents(
                documents, _summarize_sets(members, nodes, answers, percent)
            )
        )


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Keep the document with the minimum id in each ``jaccard_join`` component, preserving all columns.

    If several rows share that id, one with the maximum text is kept. Rows with a null id are always kept.
    """
    duplicate_ids = stored(
        jaccard_join(docs, **options).filter("doc_id <> component_id").select("doc_id")
    )
    deduped = docs.join(
        duplicate_ids, docs["doc_id"] == duplicate_ids["doc_id"], "left_anti"
    )
    if not _has_duplicate_ids(docs):
        return deduped
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.desc("text"))
    )
    ranked = deduped.filter("doc_id IS NOT NULL").select(
        F.struct("*").alias("row"), row_number.alias("place")
    )
    return (
        ranked.filter("place = 1").select("row.*").union(docs.filter("doc_id IS NULL"))
    )


def _has_duplicate_ids(docs: DataFrame) -> bool:
    return (
        not docs.groupBy("doc_id")
        .agg(F.count("doc_id").alias("rows"))
        .filter("rows > 1")
        .isEmpty()
    )


def _deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Return one row per non-null id. Checking for duplicates first avoids shuffling the text when ids are unique."""
    texts = docs.select(F.col("doc_id").cast("long"), "text").filter(
        "doc_id IS NOT NULL"
    )
    return (
        texts.groupBy("doc_id").agg(F.max("text").alias("text"))
        if _has_duplicate_ids(texts)
        else texts
    )


def _build_ordered_sets(documents: DataFrame, percent: int) -> DataFrame:
    """Return each set's sorted shared ``tokens`` and its ``family``, or nulls if it shares too few tokens to match.

    Two matching sets have a common token within the first ``prefix_length`` tokens of each. The tokens common to a
    group of near-duplicates have roughly the frequency of the last prefix token, so their minimum is used as the family
    key. ``strays`` is the fraction of rarer tokens, which measures how much a set differs from its group.
    """
    prefix_length = (
        F.size("shared")
        - F.expr(f"greatest(({percent} * size + 99) div 100, 1)").cast("int")
        + 1
    )
    ordered = documents.select(
        "doc_id",
        "size",
        prefix_length.alias("prefix_length"),
        F.when(prefix_length > 0, F.col("shared")).alias("ordered"),
    ).withColumn("usual", F.get("ordered", F.col("prefix_length") - 1)["frequency"])
    boundary_frequency = F.col("usual")
    tokens = F.col("ordered.token")
    near_boundary = F.filter(
        "ordered",
        lambda entry: (entry["frequency"] / boundary_frequency).between(0.5, 2),
    )
    frequent = F.filter(
        "ordered", lambda entry: entry["frequency"] / boundary_frequency >= 0.5
    )
    digest = F.struct(
        *(
            F.xxhash64(F.lit(half), "size", tokens).alias(half)
            for half in ("high", "low")
        )
    )
    return ordered.select(
        "doc_id",
        "size",
        "prefix_length",
        tokens.alias("tokens"),
        F.when(tokens.isNotNull(), digest).alias("digest"),
        F.array_min(near_boundary["token"]).alias("family"),
        (1 - F.try_divide(F.array_size(frequent), "size")).alias("strays"),
    )


def _merge_identical_sets(documents: DataFrame) -> DataFrame:
    first_values = (
        F.first(name).alias(name)
        for name in ("size", "prefix_length", "tokens", "family", "strays")
    )
    by_digest = documents.filter("digest IS NOT NULL").groupBy("digest")
    return by_digest.agg(
        F.min("doc_id").alias("set_id"), F.count("*").alias("weight"), *first_values
    )


def _select_leaders(sets: DataFrame) -> DataFrame:
    return sets.groupBy("family").agg(
        F.min_by("tokens", F.struct("strays", -F.col("size"), "set_id")).alias("leader")
    )


def _delta_encode_sets(sets: DataFrame, leaders: DataFrame, percent: int) -> DataFrame:
    """Delta-encode each set against its leader and assign it to a ``tier`` of the family.

    If two sets remove r1 and r2 of the leader's n tokens and add a1 and a2 others, their intersection is at least
    n - r1 - r2 and their union at most n + a1 + a2. Core sets use at most half of the slack the threshold allows.
    """
    deltas = {
        "removed": F.array_except("leader", "tokens"),
        "added": F.array_except("tokens", "leader"),
    }
    encoded = join_salted(sets, leaders, "family", "set_id").withColumns(deltas)
    size, n_shared, n_leader, n_removed = F.col("size"), *(
        F.size(x).cast("long") for x in ("tokens", "leader", "removed")
    )
    is_core = (
        2 * (100 * n_removed + percent * (size - n_leader + n_removed))
        <= (100 - percent) * n_leader
    )
    level = (
        F.when(is_core, _CORE)
        .when(_max_match_size(size, n_shared, percent) >= size, _INNER)
        .otherwise(_OUTER)
    )
    node_key = F.when(is_core, F.col("family")).otherwise(F.col("set_id"))
    return encoded.select(
        *("set_id", "digest", "weight", "size", "removed", "added"),
        n_shared.alias("n_shared"),
        F.slice("tokens", 1, F.col("prefix_length")).alias("prefix"),
        F.struct("family", level.alias("level")).alias("tier"),
        F.struct((~is_core).alias("is_fringe"), node_key.alias("key")).alias("node"),
    )


def _max_match_size(size: Column, remaining_tokens: Column, percent: int) -> Column:
    """Return the maximum size of a matching set, given the tokens remaining from the first common one (inclusive)."""
    return (
        F.call_function("div", (100 + percent) * remaining_tokens, F.lit(percent))
        - size
    )


def _assign_chunks(members: DataFrame, chunk_sets: int) -> DataFrame:
    """Hash-partition each tier into bounded chunks. An index ``unit`` is one fringe chunk or an entire core."""
    load = F.greatest(
        F.count("*") / chunk_sets,
        F.sum(F.size("removed") + F.size("added")) / _CHUNK_TOKENS,
    )
    tiers = members.groupBy("tier").agg(F.ceil(load).alias("chunks"))
    chunked = join_salted(members, tiers, "tier", "set_id").withColumn(
        "chunk", F.pmod(F.xxhash64("digest"), "chunks")
    )
    part = F.when(F.col("tier.level") == _CORE, 0).otherwise(F.col("chunk"))
    return chunked.withColumn(
        "unit", F.struct("tier.family", "tier.level", part.alias("part"))
    ).drop("tier", "chunks")


def _build_prefix_index(members: DataFrame, percent: int) -> DataFrame:
    """Build one entry per prefix token and unit, with its minimum set size and earliest position.

    The position is stored as ``reach``, the maximum size of a matching set. The smaller set of a matching pair has
    ``reach >= size`` at their first common token, so only those entries are added to the posting lists.
    """
    tokens = members.select(
        "unit", "size", "n_shared", F.posexplode("prefix").alias("position", "token")
    )
    reach = _max_match_size(
        F.col("size"), F.col("n_shared") - F.col("position"), percent
    )
    return tokens.groupBy("token", "unit").agg(
        F.min("size").alias("size"),
        F.max(reach).alias("reach"),
        F.bool_or(reach >= F.col("size")).alias("is_listed"),
    )


def _find_candidate_pairs(entries: DataFrame) -> DataFrame:
    """Return the distinct unit pairs (``left <= right``) that pass the size and position filters for some token."""
    by_position = F.sort_array(F.collect_list(F.struct("reach", "unit")), asc=False)
    postings = entries.filter("is_listed").groupBy(
        "token", F.col("size").alias("block_size")
    )
    blocks = postings.agg(by_position.alias("block"))
    candidates = entries.join(blocks, "token").filter(
        "block_size <= reach AND block[0].reach >= size"
    )
    candidate_units = F.slice(
        "block", 1, _count_eligible_entries(F.col("block"), F.col("size"))
    )["unit"]
    return (
        candidates.select("unit", F.explode(candidate_units).alias("partner"))
        .filter(f"unit <> partner OR unit.level <> {_CORE}")
        .select(
            F.least("unit", "partner").alias("left"),
            F.greatest("unit", "partner").alias("right"),
        )
        .distinct()
    )


def _count_eligible_entries(block: Column, size: Column) -> Column:
    """Count the leading entries of a block with ``reach >= size``, using binary search."""

    def search_step(count: Column, exponent: Column) -> Column:
        next_count = count + F.pow(2, exponent).cast("int")
        return F.when(
            F.get(block, next_count - 1)["reach"] >= size, next_count
        ).otherwise(count)

    return F.aggregate(
        F.sequence(F.log2(F.size(block) + 1).cast("int"), F.lit(0)),
        F.lit(0),
        search_step,
    )


def _collect_chunks(members: DataFrame, leaders: DataFrame) -> DataFrame:
    member = F.struct("set_id", "node", "weight", "size", "removed", "added")
    chunks = members.groupBy("unit", "chunk").agg(
        F.collect_list(member).alias("members")
    )
    with_leaders = chunks.withColumn("family", F.col("unit.family")).join(
        leaders, "family"
    )
    return with_leaders.select(
        "unit", "chunk", F.struct("leader", "members").alias("sets")
    )


def _derive_answers(pairs: DataFrame, chunks: DataFrame, percent: int) -> DataFrame:
    def summarize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            pa.concat_batches(list(summarize_chunk_links(batch, percent)))
            for batch in batches
            if len(batch)
        )

    # Expand units to chunks before joining the set data, so that a large core is distributed across many tasks.
    pairs = pairs.toDF("left_unit", "right_unit")
    for side in ("left", "right"):
        pairs = pairs.join(
            chunks.select("unit", "chunk").toDF(f"{side}_unit", f"{side}_chunk"),
            f"{side}_unit",
        )
    for side in ("left", "right"):
        pairs = pairs.join(
            chunks.toDF(f"{side}_unit", f"{side}_chunk", side),
            [f"{side}_unit", f"{side}_chunk"],
        )
    is_same = F.expr("left_unit = right_unit AND left_chunk = right_chunk")
    return pairs.select("left", "right", is_same.alias("is_same")).mapInArrow(
        summarize_batches, LINK_SUMMARY_SCHEMA
    )


def _label_components(members: DataFrame, answers: DataFrame) -> DataFrame:
    """Return the ``component``, minimum id and document count of each node (an entire core or one fringe set)."""
    labels = connected_components(
        answers.select("node", "anchor").distinct().toDF("member", "partner")
    )
    nodes = members.groupBy("node").agg(
        F.min("set_id").alias("least_id"), F.sum("weight").alias("node_weight")
    )
    labelled = nodes.join(labels.withColumnRenamed("member", "node"), "node", "left")
    return labelled.withColumn("component", F.coalesce("component", "node"))


def _summarize_sets(
    members: DataFrame, nodes: DataFrame, answers: DataFrame, percent: int
) -> DataFrame:
    component_ids = nodes.groupBy("component").agg(
        F.min("least_id").alias("component_id")
    )
    labelled_nodes = join_salted(nodes, component_ids, "component", "node")
    link_counts = answers.groupBy("set_id").agg(F.sum("n_links").alias("n_links"))
    # Documents in the same node all match each other, unless they are a merged set with too many unique tokens.
    is_clique = _max_match_size(F.col("size"), F.col("n_shared"), percent) >= F.col(
        "size"
    )
    n_links = F.when(is_clique, F.col("node_weight") - 1).otherwise(0) + F.coalesce(
        "n_links", F.lit(0)
    )
    sets = join_salted(members, labelled_nodes, "node", "set_id").join(
        link_counts, "set_id", "left"
    )
    return sets.select("digest", "component_id", n_links.alias("n_links")).filter(
        "n_links > 0"
    )


def _join_to_documents(documents: DataFrame, linked_sets: DataFrame) -> DataFrame:
    return join_salted(documents, linked_sets, "digest", "doc_id").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(component_id, doc_id) AS component_id",
        "coalesce(n_links, 0) AS n_links",
    )
