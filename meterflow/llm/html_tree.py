"""A lenient HTML parser that builds a tree of a page's visible blocks."""

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# Semantic roles, mapped to the keywords that indicate them in tag names and in class, id and role attributes.
ROLE_KEYWORDS = {
    "content": "article main content entry post story text body prose",
    "header": "header masthead topbar branding logo",
    "navigation": "nav navbar navigation menu menubar breadcrumb breadcrumbs crumbs pagination pager toc skip links",
    "footer": "footer foot contentinfo colophon copyright legal imprint",
    "sidebar": "aside sidebar side rail widget widgets complementary",
    "advert": "ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo promotion banner",
    "notice": "dialog alertdialog notice cookie cookies consent gdpr alert popup modal overlay disclaimer paywall",
    "comment": "comment comments reply replies respond response responses discussion disqus thread feedback",
    "sharing": "share sharing social follow related recommended popular trending teaser",
    "details": "byline meta author dateline tags",
    "form": "form search newsletter subscribe signup login",
}
ROLE_BITS = {role: 1 << i for i, role in enumerate(ROLE_KEYWORDS)}
_KEYWORD_TO_ROLE = {
    word: ROLE_BITS[role]
    for role, words in ROLE_KEYWORDS.items()
    for word in words.split()
}

# HTML elements grouped by layout, visibility and closing behaviour.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer
    form h1 h2 h3 h4 h5 h6 header hgroup legend li main menu nav ol p pre search section summary table tbody td tfoot
    th thead tr ul""".split()
)
_BREAK_TAGS = frozenset(("br", "hr"))
_IGNORED_TAGS = frozenset(
    "area base body col embed head html img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    "tr": ("p", "td", "th", "tr"),
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
           | !-- (?:-?> | .*?(?:--!?>|\Z))
           | [!?/] [^>]*+ >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/"']++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(slots=True)
class Node:
    """A block element, or a text run between blocks if ``tag`` is empty. Only leaf nodes have text.

    Nodes are stored in document order, so a node's descendants directly follow it, up to ``end`` (exclusive). ``roles``
    is the node's own bitmask of ``ROLE_BITS``, and ``outer_roles`` is the combined bitmask of its ancestors.
    """

    parent: int
    tag: str
    depth: int
    roles: int
    outer_roles: int
    end: int = 0
    text: str = ""
    link_chars: int = 0


class _OpenElement(NamedTuple):
    """An open element, the index of the innermost block enclosing its content, and the state that content inherits."""

    tag: str
    block: int
    is_hidden: bool
    is_link: bool
    inline_roles: int


def parse_page(html: str | None) -> list[Node]:
    """Return the root and all nodes containing visible text, with character references decoded and whitespace collapsed.

    A line break element ends a text run. Unclosed elements close with their parent, and unmatched end tags are ignored.
    """
    html = (html or "").removeprefix("\ufeff")
    builder = _TreeBuilder()
    pos = 0
    while markup := _MARKUP_PATTERN.search(html, pos):
        if markup.start() > pos:
            builder.add_text(html[pos : markup.start()])
        (closing_slash, tag, attributes), pos = markup.groups(), markup.end()
        if not tag or (tag := tag.lower()) in _IGNORED_TAGS:
            continue
        if tag in _BREAK_TAGS:
            builder.end_run()
        elif closing_slash:
            builder.close(tag)
        elif tag in _RAW_TEXT_END_PATTERNS:
            pos = (
                pos
                if attributes.endswith("/")
                else _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
            )
        elif not (tag in _INVISIBLE_TAGS and attributes.endswith("/")):
            builder.open(tag, attributes)
    builder.add_text(html[pos:])
    builder.close("html")
    return builder.nodes


class _TreeBuilder:
    def __init__(self):
        self.nodes = [Node(0, "html", 0, 0, 0)]
        self._stack = [_OpenElement("html", 0, False, False, 0)]
        self._open_tags = Counter(html=1)
        self._run: list[str] = []
        self._run_link_chars, self._run_roles = 0, -1

    def open(self, tag: str, attributes: str) -> None:
        roles, is_hidden = _parse_attributes(attributes) if attributes else (0, False)
        roles |= _KEYWORD_TO_ROLE.get(tag, 0)
        while tag in _BLOCK_TAGS and (
            open_tag := self._interrupted_tag()
        ) in _IMPLIED_END_TAGS.get(tag, ("p",)):
            self.close(open_tag)
        parent = self._stack[-1]
        is_hidden = is_hidden or parent.is_hidden or tag in _INVISIBLE_TAGS
        if tag in _BLOCK_TAGS and not is_hidden:
            self.end_run()
            self._stack.append(
                _OpenElement(tag, len(self.nodes), False, parent.is_link, 0)
            )
            self.nodes.append(
                self._child(parent.block, tag, roles | parent.inline_roles)
            )
        else:
            is_link = parent.is_link or tag == "a"
            self._stack.append(
                _OpenElement(
                    tag, parent.block, is_hidden, is_link, roles | parent.inline_roles
                )
            )
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, and all elements nested in it."""
        target_count = self._open_tags[tag] - 1
        while self._open_tags[tag] > target_count >= 0:
            element = self._stack[-1]
            if not element.is_hidden and (
                element.tag in _BLOCK_TAGS or element.tag == "html"
            ):
                self.end_run()
                self._finish(element.block)
            self._open_tags[self._stack.pop().tag] -= 1

    def add_text(self, text: str) -> None:
        element = self._stack[-1]
        if not element.is_hidden:
            self._run.append(text := _decode_char_refs(text) if "&" in text else text)
            if visible_chars := len(text.strip()):
                self._run_link_chars += visible_chars * element.is_link
                self._run_roles &= element.inline_roles

    def end_run(self) -> None:
        if self._run and not self._stack[-1].is_hidden:
            if text := " ".join("".join(self._run).split()):
                node = self._child(self._stack[-1].block, "", self._run_roles)
                node.end, node.text, node.link_chars = (
                    len(self.nodes) + 1,
                    text,
                    min(self._run_link_chars, len(text)),
                )
                self.nodes.append(node)
            self._run, self._run_link_chars, self._run_roles = [], 0, -1

    def _interrupted_tag(self) -> str:
        """Return the tag that a new block might implicitly close. Hidden content never closes a visible block."""
        element = self._stack[-1]
        return element.tag if element.is_hidden else self.nodes[element.block].tag

    def _child(self, parent_idx: int, tag: str, roles: int) -> Node:
        parent = self.nodes[parent_idx]
        return Node(
            parent_idx, tag, parent.depth + 1, roles, parent.roles | parent.outer_roles
        )

    def _finish(self, node_idx: int) -> None:
        """Finalize a block: drop it if it has no text, or merge its text run into it if that is its only child."""
        node = self.nodes[node_idx]
        n_descendants = len(self.nodes) - node_idx - 1
        if node_idx and not n_descendants:
            self.nodes.pop()
        elif node_idx and n_descendants == 1 and not self.nodes[-1].tag:
            text_run = self.nodes.pop()
            node.text, node.link_chars, node.roles = (
                text_run.text,
                text_run.link_chars,
                node.roles | text_run.roles,
            )
        node.end = len(self.nodes)


def _parse_attributes(attributes: str) -> tuple[int, bool]:
    """Return the role bitmask inferred from an element's attributes, and whether they hide the element."""
    roles, is_hidden = 0, False
    for name, value in _ATTRIBUTE_PATTERN.findall(attributes):
        if (name := name.lower()) in ("class", "id", "role", "itemprop"):
            for word in _NAME_WORD_PATTERN.findall(value):
                roles |= _KEYWORD_TO_ROLE.get(word.lower(), 0)
        elif name == "hidden" or (
            name == "style" and _HIDDEN_STYLE_PATTERN.search(value)
        ):
            is_hidden = True
    return roles, is_hidden


def _decode_char_refs(text: str) -> str:
    # Truncate long references, as int() rejects thousands of digits. Eight significant digits are already beyond Unicode.
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )
