"""Vectorized tag, role, text density, position and sibling features for the nodes of a batch of pages."""

from operator import attrgetter

import numpy as np

from meterflow.llm.html_tree import ROLE_BITS, Node
from meterflow.llm.ragged import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    run_offsets,
)

_TAG_GROUPS = {
    "article": "article",
    "headline": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "paragraph": "p",
    "list": "ul ol dl menu li dt dd",
    "table": "table caption thead tbody tfoot tr th td",
    "excerpt": "blockquote pre figure figcaption",
    "root": "html",
}
_TAG_TO_GROUP = {
    tag: group_id
    for group_id, tags in enumerate(_TAG_GROUPS.values())
    for tag in tags.split()
}

# Bitmask of boilerplate roles. Headers are excluded because an article's own header contains its headline.
BOILERPLATE_ROLES = (
    sum(ROLE_BITS.values()) & ~ROLE_BITS["content"] & ~ROLE_BITS["header"]
)


class Forest:
    """The nodes of multiple pages flattened into one index space, with subtree sums and ancestor lookups."""

    def __init__(self, pages: list[list[Node]]):
        self.nodes = [node for page in pages for node in page]
        self.offsets = lengths_to_offsets([len(page) for page in pages])
        self.roots = self.offsets[offsets_to_parent_indices(self.offsets)]
        self.parents, self.ends = (
            self.column("parent") + self.roots,
            self.column("end") + self.roots,
        )

    def column(self, field: str) -> np.ndarray:
        return np.fromiter(
            map(attrgetter(field), self.nodes), np.int64, len(self.nodes)
        )

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[self.ends] - prefix_sums[:-1]

    def earlier(self, values: np.ndarray) -> np.ndarray:
        """Return the exclusive prefix sum of ``values`` within each page, in document order."""
        prefix_sums = lengths_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.roots]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self where ``mask`` is true, falling back to its root."""
        ancestors = np.where(mask, np.arange(len(self.nodes)), self.parents)
        while not np.array_equal(next_ancestors := ancestors[ancestors], ancestors):
            ancestors = next_ancestors
        return ancestors


def build_node_features(forest: Forest) -> np.ndarray:
    """Build the feature matrix, with one row per node."""
    tag_groups = np.array([_TAG_TO_GROUP.get(node.tag, -1) for node in forest.nodes])
    own_chars = np.array([len(node.text) for node in forest.nodes])
    features = {
        name: tag_groups == group_id for group_id, name in enumerate(_TAG_GROUPS)
    }
    features |= _role_features(forest) | _density_features(
        forest, own_chars, features["paragraph"]
    )
    features |= _position_features(forest, own_chars, features) | _sibling_features(
        forest, tag_groups, features
    )
    return np.stack(list(features.values()), axis=1, dtype=np.float32)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _role_features(forest: Forest) -> dict[str, np.ndarray]:
    role_masks = {"is": forest.column("roles"), "in": forest.column("outer_roles")}
    bits = ROLE_BITS | {"surrounding": BOILERPLATE_ROLES}
    return {
        f"{prefix}_{role}": roles & bit > 0
        for prefix, roles in role_masks.items()
        for role, bit in bits.items()
    }


def _density_features(
    forest: Forest, own_chars: np.ndarray, is_paragraph: np.ndarray
) -> dict[str, np.ndarray]:
    chars = forest.within(own_chars)
    link_chars = forest.within(forest.column("link_chars"))
    n_blocks = forest.within(own_chars > 0)
    non_link_chars = chars - link_chars
    return {
        "chars": np.log1p(chars),
        "blocks": np.log1p(n_blocks),
        "is_leaf": own_chars > 0,
        "text_density": np.log1p(_safe_ratio(chars, n_blocks)),
        "link_density": _safe_ratio(link_chars, chars),
        "parent_link_density": _safe_ratio(link_chars, chars)[forest.parents],
        "paragraph_density": _safe_ratio(
            forest.within(own_chars * is_paragraph), chars
        ),
        "page_share": _safe_ratio(non_link_chars, non_link_chars[forest.roots]),
        "parent_share": _safe_ratio(non_link_chars, non_link_chars[forest.parents]),
        "parent_page_share": _safe_ratio(
            non_link_chars[forest.parents], non_link_chars[forest.roots]
        ),
    }


def _position_features(
    forest: Forest, own_chars: np.ndarray, base_features: dict
) -> dict[str, np.ndarray]:
    depths = forest.column("depth")
    n_headlines = forest.within(base_features["headline"])
    # Page-level wrappers often have a class like "with-sidebar". Unlike real boilerplate, they contain the headline.
    is_aside = base_features["is_surrounding"] & (n_headlines == 0)
    aside_idx, article_idx, headline_ancestor_idx = (
        forest.nearest(mask)
        for mask in (is_aside, base_features["article"], n_headlines > 0)
    )
    non_aside_chars = forest.within(own_chars * ~is_aside[aside_idx])
    return {
        "depth": depths,
        "position": _safe_ratio(
            forest.earlier(own_chars), forest.within(own_chars)[forest.roots]
        ),
        "in_aside": is_aside[aside_idx],
        "aside_page_share": base_features["page_share"][aside_idx]
        * is_aside[aside_idx],
        "unmarked_share": _safe_ratio(non_aside_chars, non_aside_chars[forest.roots]),
        "parent_unmarked_share": _safe_ratio(
            non_aside_chars[forest.parents], non_aside_chars[forest.roots]
        ),
        "in_article": base_features["article"][article_idx],
        "article_has_headline": base_features["article"][article_idx]
        & (n_headlines[article_idx] > 0),
        "holds_article": forest.within(base_features["article"]) > 0,
        "page_has_article": forest.within(
            base_features["article"] & ~is_aside[aside_idx]
        )[forest.roots]
        > 0,
        "holds_headline": n_headlines > 0,
        "headlines_before": forest.earlier(base_features["headline"]),
        "headlines_after": n_headlines[forest.roots]
        - forest.earlier(base_features["headline"])
        - n_headlines,
        "levels_from_headline": depths - depths[headline_ancestor_idx],
        "beside_headline_in_root": base_features["root"][headline_ancestor_idx],
    }


def _sibling_features(
    forest: Forest, tag_groups: np.ndarray, base_features: dict
) -> dict[str, np.ndarray]:
    sibling_keys = 2 * forest.parents + ~base_features["root"]
    order = np.argsort(sibling_keys, kind="stable")
    offsets = run_offsets(sibling_keys[order])
    ranks = np.argsort(order)
    sibling_group = offsets_to_parent_indices(offsets)[ranks]
    n_before = ranks - offsets[sibling_group]
    n_after = offsets[sibling_group + 1] - ranks - 1
    sibling_tag_keys = sibling_group * (len(_TAG_GROUPS) + 1) + tag_groups + 1
    features = {
        "siblings_before": np.log1p(n_before),
        "siblings_after": np.log1p(n_after),
        "alike_siblings": np.bincount(sibling_tag_keys)[sibling_tag_keys]
        / (n_before + n_after + 1),
        "paragraph_siblings": np.bincount(sibling_group, base_features["paragraph"])[
            sibling_group
        ]
        / (n_before + n_after + 1),
        "below_largest_sibling": np.maximum.reduceat(
            base_features["chars"][order], offsets[:-1]
        )[sibling_group]
        - base_features["chars"],
    }
    for direction, has_neighbour, step in (
        ("previous", n_before > 0, -1),
        ("next", n_after > 0, 1),
    ):
        neighbours = order[(ranks + step) % len(order)]
        for name in ("chars", "link_density"):
            features[f"{direction}_{name}"] = np.where(
                has_neighbour, base_features[name][neighbours], -1
            )
    return features
