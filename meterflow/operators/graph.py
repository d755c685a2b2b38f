"""Graph operators for linking members that share at least two items and finding their connected components."""

from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from meterflow.operators.bitmaps import min_rank_per_component, compute_overlap_matrix
from meterflow.session import checkpoint_dataframe

# Items shared by more members than this are hot keys and are excluded from the pairwise self-join.
HOT_ITEM_THRESHOLD = 64

# Target number of distinct hot item sets per block. Blocks are compared two at a time within a task.
BLOCK_SIZE = 2048


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node in the ``(member, partner)`` edge list with its connected ``component``.

    Each iteration contracts every node into the node with the smallest rank among itself and its neighbours. The
    first two iterations rank by node id, which immediately collapses cliques and stars centred on their smallest node.
    Later iterations rank by a reseeded hash. This shrinks any graph by a constant factor on average, so even a long
    chain converges in a logarithmic number of iterations.
    """
    edges = checkpoint_dataframe(
        edges.select("member", "partner").filter("member <> partner")
    )
    labels = edges.select("member", F.col("member").alias("component")).limit(0)
    contractions = []
    for seed in count():
        if edges.isEmpty():
            break
        ranks = {
            endpoint: F.xxhash64(endpoint, F.lit(seed)) if seed > 1 else F.lit(0)
            for endpoint in edges.columns
        }
        min_endpoint = F.least(
            *(
                F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
                for endpoint, rank in ranks.items()
            )
        )
        endpoints = edges.select(
            F.explode(F.array("member", "partner")).alias("member"),
            min_endpoint.alias("first"),
        )
        leaders = checkpoint_dataframe(
            endpoints.groupBy("member").agg(F.min("first")["node"].alias("leader"))
        )
        contractions.append(leaders)
        joined = edges.join(leaders, "member").join(
            leaders.toDF("partner", "other"), "partner"
        )
        contracted = joined.filter("leader <> other").select(
            F.least("leader", "other"), F.greatest("leader", "other")
        )
        edges = checkpoint_dataframe(contracted.toDF("member", "partner").distinct())
    for leaders in reversed(contractions):
        with_labels = leaders.join(labels.toDF("leader", "component"), "leader", "left")
        labels = with_labels.select(
            "member", F.coalesce("component", "leader").alias("component")
        )
    return labels


def link_by_shared_items(
    member_items: DataFrame,
    hot_threshold: int = HOT_ITEM_THRESHOLD,
    block_size: int = BLOCK_SIZE,
) -> tuple[DataFrame, DataFrame]:
    """Link members that share at least two items, given distinct ``(member, item)`` rows.

    Returns each linked member's exact degree as ``links``, and an edge list with the same connected components as the
    full graph. Only links that depend on a rare item are materialized, which gives fewer than ``hot_threshold`` per
    input row. Links formed by hot items alone are counted without being materialized.
    """
    member_items = checkpoint_dataframe(member_items)
    with_counts = checkpoint_dataframe(
        member_items.join(
            member_items.groupBy("item").count().filter("count > 1"), "item"
        )
    )
    rare_items, hot_items = (
        with_counts.filter(f"count {op} {hot_threshold}").drop("count")
        for op in ("<=", ">")
    )
    pairs = (
        rare_items.join(rare_items.withColumnRenamed("member", "partner"), "item")
        .filter("member < partner")
        .groupBy("member", "partner")
        .agg(F.count("*").alias("rare_items"))
    )
    if hot_items.isEmpty():
        edges = pairs.filter("rare_items >= 2").select("member", "partner")
        return _compute_degrees(edges), edges

    hot_item_sets = checkpoint_dataframe(
        hot_items.groupBy("member").agg(
            F.sort_array(F.collect_list("item")).alias("items")
        )
    )
    shared_hot_count = F.coalesce(
        F.array_size(F.array_intersect("items", "others")), F.lit(0)
    )
    rare_edges = (
        pairs.join(hot_item_sets, "member", "left")
        .join(hot_item_sets.toDF("partner", "others"), "partner", "left")
        .filter((shared_hot_count < 2) & (shared_hot_count + F.col("rare_items") >= 2))
        .select("member", "partner")
    )
    hot_degrees, spanning_edges = _link_by_hot_items(
        hot_item_sets.filter("size(items) >= 2"), block_size
    )
    degrees = (
        _compute_degrees(rare_edges)
        .unionByName(hot_degrees)
        .groupBy("member")
        .agg(F.sum("links").alias("links"))
    )
    return degrees, rare_edges.unionByName(spanning_edges)


def _compute_degrees(edges: DataFrame) -> DataFrame:
    endpoints = edges.select(F.explode(F.array("member", "partner")).alias("member"))
    return endpoints.groupBy("member").agg(F.count("*").alias("links"))


def _link_by_hot_items(
    hot_item_sets: DataFrame, block_size: int
) -> tuple[DataFrame, DataFrame]:
    """Count the neighbours that share at least two hot items with each member, and connect them with star edges.

    Members with identical item sets are collapsed into one group, identified by ``kind``. Groups are range-partitioned
    into blocks, and each pair of blocks that shares at least two items is compared using bitmaps. A comparison emits
    at most one row per group, regardless of how many links it finds.
    """
    groups = hot_item_sets.groupBy("items").agg(
        F.count("*").alias("weight"), F.min("member").alias("kind")
    )
    partitioned = groups.repartitionByRange(groups.count() // block_size + 1, "items")
    groups = checkpoint_dataframe(
        partitioned.withColumn("block", F.spark_partition_id())
    )
    block_items = groups.select("block", F.explode("items").alias("item")).distinct()
    candidate_pairs = (
        block_items.join(block_items.toDF("other", "item"), "item")
        .groupBy("block", "other")
        .count()
        .filter("count >= 2")
    )
    group_struct = F.struct(
        "kind",
        "weight",
        F.transform("items", lambda item: F.xxhash64(item)).alias("items"),
    )
    blocks = groups.groupBy("block").agg(F.collect_list(group_struct).alias("own"))

    def compare_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for left, right in (
            (a.values, b.values) for batch in batches for a, b in zip(*batch.columns)
        ):
            adjacency = (
                compute_overlap_matrix(
                    *(
                        list(side.field("items").to_numpy(False))
                        for side in (left, right)
                    )
                )
                >= 2
            )
            degrees = adjacency @ right.field("weight").to_numpy()
            group_ids = pa.concat_arrays([left.field("kind"), right.field("kind")])
            sort_order = pc.sort_indices(group_ids).to_numpy()
            roots = group_ids.take(
                sort_order[
                    min_rank_per_component(adjacency, np.argsort(sort_order))[
                        : len(left)
                    ]
                ]
            )
            yield pa.record_batch(
                {"kind": left.field("kind"), "host": roots, "links": degrees}
            ).filter(degrees > 0)

    id_type = groups.schema["kind"].dataType.simpleString()
    block_pairs = (
        candidate_pairs.join(blocks, "block")
        .join(blocks.toDF("other", "theirs"), "other")
        .select("own", "theirs")
    )
    comparisons = checkpoint_dataframe(
        block_pairs.mapInArrow(
            compare_blocks, f"kind {id_type}, host {id_type}, links bigint"
        )
    )
    # Subtract the self-match, which is counted exactly once when a member's block is compared with itself.
    group_degrees = comparisons.groupBy("kind").agg((F.sum("links") - 1).alias("links"))
    members = hot_item_sets.join(groups, "items").select("member", "kind")
    star_edges = members.toDF("member", "partner").union(
        comparisons.select("kind", "host").distinct()
    )
    return members.join(group_degrees, "kind").select("member", "links"), star_edges
