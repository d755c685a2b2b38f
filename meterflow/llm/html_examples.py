"""Weakly labelled and synthetic pages for training an extractor without manual labels.

Crawled pages with an ``<article>`` element provide weak labels that reflect the crawl's real content. Synthetic pages
add layout variety: the same page sections with different tags and class names, or with neither.
"""

import random
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from meterflow.llm.html_features import BOILERPLATE_ROLES
from meterflow.llm.html_tree import ROLE_KEYWORDS, parse_page
from meterflow.llm.spreading import sample_documents

_EXAMPLE_SCHEMA = "html string, text string"
_ROLE_TAGS = {
    "header": "header",
    "navigation": "nav",
    "footer": "footer",
    "sidebar": "aside",
    "form": "form",
}


def weakly_label_pages(pages: DataFrame, limit: int = 300) -> DataFrame:
    """Sample up to ``limit`` pages and return ``(html, text)`` examples from those with exactly one article element."""

    def label_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = pa.array(
                map(_extract_article_text, batch["html"].to_pylist()), pa.string()
            )
            yield pa.record_batch({"html": batch["html"], "text": texts}).drop_null()

    docs = pages.select("page_id", "html").toDF("doc_id", "text")
    sample_df = sample_documents(docs, docs.select("doc_id").distinct(), limit)
    return (
        sample_df.select("text")
        .distinct()
        .toDF("html")
        .mapInArrow(label_batches, _EXAMPLE_SCHEMA)
    )


def generate_synthetic_pages(
    spark: SparkSession, count: int = 1200, first_seed: int = 0
) -> DataFrame:
    """Generate ``(html, text)`` examples with filler text in varied layouts. Output is deterministic for each seed."""

    def generate_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_pylist(
                [_SyntheticPage(seed).page() for seed in batch["id"].to_pylist()]
            )

    return spark.range(first_seed, first_seed + count).mapInArrow(
        generate_batches, _EXAMPLE_SCHEMA
    )


def _extract_article_text(html: str | None) -> str | None:
    nodes = parse_page(html)
    article_indices = [i for i, node in enumerate(nodes) if node.tag == "article"]
    if len(article_indices) != 1:
        return None
    content_indices = {article_indices[0]}
    for i in range(article_indices[0] + 1, nodes[article_indices[0]].end):
        if (
            nodes[i].parent in content_indices
            and not nodes[i].roles & BOILERPLATE_ROLES
        ):
            content_indices.add(i)
    # An article element without an h1 is more likely a teaser or a comment.
    has_headline = any(nodes[i].tag == "h1" for i in content_indices)
    return (
        "\n".join(nodes[i].text for i in sorted(content_indices) if nodes[i].text)
        if has_headline
        else None
    )


class _SyntheticPage:
    """Builds one random page, with sections marked by semantic tags or div class names, or left mostly unmarked."""

    def __init__(self, seed: int):
        self._random = random.Random(seed)
        self._tag_chance, self._name_chance = self._random.choice(
            [(0.9, 1.0), (0.5, 0.9), (0.0, 1.0), (0.0, 0.2)]
        )
        self._main_text: list[str] = []

    def page(self) -> dict[str, str]:
        main_column = self._some(0.15, self._menu, self._advert) + self._article()
        main_column += self._some(
            0.3, self._sharing, self._advert, self._comments, self._form
        )
        if self._chance(0.5):
            main_column = self._part("content", main_column, "main")
        columns = (
            self._some(0.2, self._sidebar)
            + main_column
            + self._some(0.4, self._sidebar)
        )
        body = (
            self._some(0.3, self._notice)
            + self._some(0.6, self._header, self._menu)
            + self._some(0.4, self._advert)
        )
        body += (
            self._wrapped(columns)
            + self._some(0.9, self._footer)
            + self._some(0.15, self._notice)
        )
        return {
            "html": f"<html><body>{self._wrapped(body)}</body></html>",
            "text": "\n".join(self._main_text),
        }

    def _article(self) -> str:
        header = (
            self._main(self._random.choice(["h1"] * 9 + ["h2"]), 1, 12)
            if self._chance(0.92)
            else ""
        )
        header += self._some(0.25, self._byline)
        blocks = []
        for _ in range(self._random.choice([1, 1, 2, 3, 4, 6, 9, 14, 25])):
            blocks.append(self._main_block())
            if self._chance(0.08):
                role = self._random.choice(
                    [
                        "advert",
                        "advert",
                        "sharing",
                        "sidebar",
                        "notice",
                        "form",
                        "navigation",
                    ]
                )
                blocks.append(self._part(role, self._prose(1, 25), is_marked=True))
        body = "".join(blocks)
        if self._chance(0.3):
            body = self._part("content", body, "section")
        if self._chance(0.2):
            header = self._part("header", header)
        footer = self._some(0.12, self._sharing, self._byline, self._comments)
        footer += self._part(
            "footer", self._prose(2, 20), is_marked=True
        ) * self._chance(0.1)
        return self._part("content", header + body + footer, "article")

    def _main_block(self) -> str:
        draw = self._random.random()
        n_items = self._random.randint(2, 5)
        if draw < 0.72:
            return self._main("p", 1, self._random.choice([4, 30, 80, 80, 300]))
        if draw < 0.82:
            return self._main(self._random.choice(["h2", "h3"]), 1, 8) + self._main(
                "p", 10, 90
            )
        if draw < 0.88:
            return (
                f"<ul>{''.join(self._main('li', 1, 20) for _ in range(n_items))}</ul>"
            )
        if draw < 0.91:
            rows = (
                f"<tr>{self._main('td', 1, 4)}{self._main('td', 1, 8)}</tr>"
                for _ in range(n_items)
            )
            return f"<table>{''.join(rows)}</table>"
        if draw < 0.94:
            return f"<blockquote>{self._main('p', 5, 40)}</blockquote>"
        return self._main(
            self._random.choice(["blockquote", "pre", "div", "figcaption"]), 4, 70
        )

    def _main(self, tag: str, min_words: int, max_words: int) -> str:
        self._main_text.append(text := self._words(min_words, max_words))
        first, _, rest = text.partition(" ")
        return (
            f"<{tag}><a href='/'>{first}</a> {rest}</{tag}>"
            if self._chance(0.15)
            else f"<{tag}>{text}</{tag}>"
        )

    def _header(self) -> str:
        tag = self._random.choice(["div", "div", "p", "h2", "h1"])
        return self._part(
            "header",
            f"<{tag}>{self._words(1, 6)}</{tag}>"
            + self._some(0.5, self._menu, self._form),
        )

    def _menu(self) -> str:
        return self._part("navigation", self._links(2))

    def _advert(self) -> str:
        return self._part(
            "advert", self._prose(2, 30) + self._links(3) * self._chance(0.3)
        )

    def _notice(self) -> str:
        return self._part(
            "notice",
            self._prose(6, 45)
            + f"<a href='/'>{self._words(1, 2)}</a>" * self._chance(0.5),
        )

    def _sharing(self) -> str:
        return self._part(
            "sharing",
            self._some(0.5, self._heading) + self._links(self._random.choice([1, 9])),
        )

    def _byline(self) -> str:
        return self._part("details", self._prose(2, 9), is_marked=True)

    def _form(self) -> str:
        return (
            f"<form>{self._some(0.3, self._heading)}{self._prose(1, 20)}<input></form>"
        )

    def _sidebar(self) -> str:
        boxes = [
            self._prose(8, 70) if self._chance(0.4) else self._links(7)
            for _ in range(self._random.randint(1, 3))
        ]
        return self._part(
            "sidebar", "".join(self._some(0.6, self._heading) + box for box in boxes)
        )

    def _comments(self) -> str:
        tag = self._random.choice(["div", "li", "article"])
        is_marked = self._chance(0.6)
        comments = (
            f"<{tag}{' class=comment' * is_marked}><b>{self._words(1, 3)}</b>{self._prose(3, 120)}</{tag}>"
            for _ in range(self._random.randint(1, 7))
        )
        return self._part(
            "comment",
            self._some(0.6, self._heading) + "".join(comments),
            is_marked=True,
        )

    def _footer(self) -> str:
        return self._part(
            "footer", self._links(2) * self._chance(0.5) + self._prose(3, 30)
        )

    def _heading(self) -> str:
        return f"<h3>{self._words(1, 4)}</h3>"

    def _links(self, max_words: int) -> str:
        links = [
            f"<a href='/'>{self._words(1, max_words)}</a>"
            for _ in range(self._random.randint(2, 7))
        ]
        return (
            f"<ul><li>{'<li>'.join(links)}</ul>"
            if self._chance(0.7)
            else f"<div>{' | '.join(links)}</div>"
        )

    def _prose(self, min_words: int, max_words: int) -> str:
        return (
            f"<p>{self._words(min_words, max_words)}</p>"
            if self._chance(0.6)
            else self._words(min_words, max_words)
        )

    def _part(
        self,
        role: str,
        inner_html: str,
        tag: str | None = None,
        is_marked: bool = False,
    ) -> str:
        tag = tag or _ROLE_TAGS.get(role)
        if tag and self._chance(self._tag_chance):
            return f"<{tag}>{inner_html}</{tag}>"
        has_class = is_marked or self._chance(self._name_chance)
        return f"<div class='{self._random.choice(ROLE_KEYWORDS[role].split()) * has_class}'>{inner_html}</div>"

    def _wrapped(self, inner_html: str) -> str:
        for _ in range(self._random.choice([0, 0, 0, 1, 1, 2])):
            name = self._random.choice(
                [
                    "",
                    "",
                    "",
                    "",
                    "content",
                    "content",
                    "with-sidebar",
                    "has-ads",
                    "page-form",
                ]
            )
            inner_html = f"<div class='{name}'>{inner_html}</div>"
        return inner_html

    def _words(self, min_words: int, max_words: int) -> str:
        n_words = self._random.randint(min_words, max_words)
        return " ".join(
            f"{word_id:x}"
            for word_id in self._random.choices(range(1 << 22), k=n_words)
        )

    def _some(self, probability: float, *builders) -> str:
        return "".join(builder() for builder in builders if self._chance(probability))

    def _chance(self, probability: float) -> bool:
        return self._random.random() < probability
