"""Main text extraction from web pages.

Gradient-boosted trees predict the log-odds that each node contains main text. Independent predictions can be
inconsistent, such as keeping a paragraph inside a dropped sidebar, so the most likely consistent labelling is decoded
over the whole tree: a kept node has a kept parent and, unless it is a leaf, a kept child. Extraction needs no shuffle.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from meterflow.llm.boosting import BoostedTrees, fit_boosted_trees
from meterflow.llm.html_features import Forest, build_node_features
from meterflow.llm.html_tree import parse_page
from meterflow.llm.ragged import (
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)
from meterflow.llm.words import iter_batch_slices, iter_text_slices


class Extractor(NamedTuple):
    model: BoostedTrees

    def main_text(self, html: Column) -> Column:
        """Return a page's main text blocks, including the headline, in document order and joined by newlines.

        Within each block, character references are decoded and whitespace is collapsed. Duplicate blocks are preserved.
        Null pages and pages without main text produce an empty string.
        """
        model = self.model

        @F.arrow_udf("string")
        def extract_main_text(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for pages in iter_text_slices(batches):
                forest = _parse_pages(pages)
                keep_mask = decode_tree(
                    forest.parents.tolist(),
                    model.log_odds(build_node_features(forest)).tolist(),
                )
                blocks = [
                    node.text if keep else ""
                    for node, keep in zip(forest.nodes, keep_mask)
                ]
                yield pa.array(
                    "\n".join(filter(None, blocks[start:stop]))
                    for start, stop in pairwise(forest.offsets)
                )

        return extract_main_text(html)


def fit_extractor(
    examples: DataFrame, n_trees: int = 60, max_nodes: int = 100_000
) -> Extractor:
    """Train an extractor on ``examples (html, text)``. A block is labelled main text if it matches a line of ``text``.

    :param max_nodes: the maximum number of training nodes. Only their features are collected to the driver.
    """

    def featurize_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in iter_batch_slices(batches, "html"):
            forest = _parse_pages(batch["html"])
            page_indices, main_lines = offsets_to_parent_indices(forest.offsets), [
                set((x or "").split("\n")) for x in batch["text"].to_pylist()
            ]
            is_main = [
                bool(node.text) and node.text in main_lines[i]
                for node, i in zip(forest.nodes, page_indices)
            ]
            features = build_node_features(forest)
            columns = {
                "page": batch["page"].take(page_indices),
                "node": np.arange(len(page_indices)) - forest.roots,
                "features": to_list_array(
                    features.ravel(),
                    np.arange(len(page_indices) + 1) * features.shape[1],
                ),
                "label": forest.within(np.array(is_main)) > 0,
            }
            yield pa.record_batch(columns)

    hashed_df = examples.select(F.xxhash64("html").alias("page"), "html", "text")
    nodes_df = hashed_df.mapInArrow(
        featurize_batches, "page long, node long, features array<float>, label boolean"
    )
    table = nodes_df.orderBy("page", "node").limit(max_nodes).toArrow()
    if not len(table):
        raise ValueError("an extractor needs at least one example page")
    features = from_list_array(table["features"])[0].reshape(len(table), -1)
    labels = table["label"].to_numpy().astype(float)
    return Extractor(
        fit_boosted_trees(
            features, labels, n_trees=n_trees, depth=5, row_share=0.4, feature_share=0.4
        )
    )


def decode_tree(parents: list[int], log_odds: list[float]) -> list[bool]:
    """Return the consistent keep mask that maximizes total log-odds. Optional subtrees with no gain are dropped.

    :param parents: the parent index of each node. Parents precede their children, and a root is its own parent.
    """
    gains = list(log_odds)
    best_children = [None] * len(parents)
    for node in reversed(range(len(parents))):
        # An internal node must keep at least one child, even if that child's gain is negative.
        if (best_child := best_children[node]) is not None:
            gains[node] += min(gains[best_child], 0.0)
        if (parent := parents[node]) != node:
            gains[parent] += max(gains[node], 0.0)
            if (best_sibling := best_children[parent]) is None or gains[node] >= gains[
                best_sibling
            ]:
                best_children[parent] = node
    keep_mask = [True] * len(parents)
    for node, parent in enumerate(parents):
        keep_mask[node] = keep_mask[parent] and (
            gains[node] > 0 or best_children[parent] == node
        )
    return keep_mask


def _parse_pages(pages: pa.Array) -> Forest:
    raw_pages = pages.cast(pa.large_binary()).fill_null(b"").to_pylist()
    return Forest(
        [parse_page(raw_page.decode(errors="replace")) for raw_page in raw_pages]
    )
