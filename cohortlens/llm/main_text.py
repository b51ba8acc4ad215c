"""Extract the main text of web pages by composite text density (Sun, Song and Liao, SIGIR 2011).

Main content has many characters per tag and little link text. The element with the highest sum of
child densities is the core of the article. The minimum density on the path from the body to the
core is the threshold for including other blocks along that path and for dropping link lists.

Density alone cannot distinguish a long comment or consent notice from an article, so elements whose
markup identifies them as boilerplate are scored as if all their text were link text.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame

from cohortlens.llm.batches import make_text_udf
from cohortlens.llm.columns import sanitize_text, with_struct_fields
from cohortlens.llm.dom import BLOCK_TAGS, HEADING_TAGS, Element, parse_html
from cohortlens.llm.furniture import is_boilerplate, drop_comment_sections

# Container elements can hold a whole article; content elements are only ever part of one.
CONTAINER_TAGS = frozenset("article body center div form main section td".split())
CONTENT_TAGS = frozenset("blockquote dl figure ol p pre ul".split())

# Page layout landmarks. A form containing one is a page wrapper, as some web frameworks generate.
LANDMARK_TAGS = frozenset("article nav".split())

# Minimum fraction of the core's density sum that a neighbouring container needs to be included.
NEIGHBOUR_SHARE = 0.25


@dataclass(slots=True)
class ElementStats:
    """An element's subtree counts, composite density and sum of child densities."""

    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    heading_chars: int = 0
    has_headline: bool = False
    has_main: bool = False
    has_landmark: bool = False
    in_article: bool = False
    is_furniture: bool = False
    density: float = 0.0
    density_sum: float = 0.0

    @property
    def plain_chars(self) -> int:
        return self.chars - self.link_chars


def extract_main_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add or replace ``text`` with each page's main content, with blank lines between blocks.

    Character references are decoded. Whitespace within a block collapses to one space, as does a
    single ``<br>``. Null, empty and boilerplate-only pages produce an empty string. Pages are
    parsed in full regardless of length or depth, and each row is processed independently,
    including duplicates. If candidates for the core tie, the first is used. No shuffle is needed.
    """

    def extract_batch(html_batch: pa.Array) -> list[list[str]]:
        return [[ParsedPage(source).main_text() for source in html_batch.to_pylist()]]

    return with_struct_fields(
        pages, make_text_udf(extract_batch, "text string")(sanitize_text(html))
    )


def composite_density(node: ElementStats, body: ElementStats) -> float:
    """Return characters per tag, scaled by how much rarer links are in the node than the body."""
    if not node.plain_chars:
        return 0.0
    tags = max(node.tags, 1)
    link_ratio = (
        node.link_chars / node.plain_chars + max(body.link_chars, 1) / body.chars
    )
    content_ratio = node.chars / max(node.link_chars, 1) * tags / max(node.link_tags, 1)
    return (
        node.chars
        / tags
        * math.log(max(content_ratio, 2), math.log(node.chars * link_ratio + math.e))
    )


class ParsedPage:
    """A parsed page with statistics for every element."""

    def __init__(self, html: str) -> None:
        self.elements = drop_comment_sections(parse_html(html))
        self.body = self.elements[0]
        self.measures = {element: ElementStats() for element in self.elements}
        self._count()
        self._mark_furniture()
        self._count()
        self._weigh()

    def main_text(self) -> str:
        """Return the text of the subtrees selected as main content."""
        path = [self.core()]
        while path[-1].parent:
            path.append(path[-1].parent)
        threshold = min(self.measures[element].density for element in path)
        blocks = self._blocks(self._selection(path, threshold), threshold)
        return "\n\n".join(filter(None, (" ".join(block.split()) for block in blocks)))

    def core(self) -> Element:
        """Return the container with the highest density sum.

        Containers within ``article`` or ``main`` are preferred, unless those tags hold only a
        small fraction of the page text, as with teasers.
        """
        stats = self.measures
        containers = [e for e in self.elements if e.tag in CONTAINER_TAGS]
        article_containers = [e for e in containers if stats[e].in_article]
        max_chars = max(
            (stats[element].plain_chars for element in article_containers), default=0
        )
        use_article = max_chars and 4 * max_chars >= stats[self.body].plain_chars
        return max(
            article_containers if use_article else containers,
            key=lambda e: stats[e].density_sum,
        )

    def _count(self) -> None:
        for element in reversed(self.elements):
            stats = self.measures[element]
            stats.chars = stats.link_chars = stats.tags = stats.link_tags = (
                stats.heading_chars
            ) = 0
            stats.has_headline, stats.has_main = element.tag == "h1", element.is_main
            stats.has_landmark = element.tag in LANDMARK_TAGS
            for child in element.children:
                if isinstance(child, str):
                    stats.chars += len(child.strip())
                    continue
                child_stats = self.measures[child]
                stats.chars += child_stats.chars
                stats.link_chars += child_stats.link_chars
                stats.heading_chars += child_stats.heading_chars
                stats.tags += child_stats.tags + 1
                stats.link_tags += child_stats.link_tags + (
                    child_stats.is_furniture or _is_link(child)
                )
                stats.has_headline |= child_stats.has_headline
                stats.has_main |= child_stats.has_main
                stats.has_landmark |= child_stats.has_landmark
            if stats.is_furniture or _is_link(element):
                stats.link_chars, stats.link_tags = stats.chars, stats.tags
            if element.tag in HEADING_TAGS:
                stats.heading_chars = stats.chars

    def _mark_furniture(self) -> None:
        """Flag boilerplate, exempting article wrappers of any name (e.g. ``has-sidebar``)."""
        page_chars = self.measures[self.body].plain_chars
        for element in self.elements[1:]:
            stats = self.measures[element]
            parent_stats = self.measures[element.parent]
            stats.in_article = (
                parent_stats.in_article or element.tag == "article" or element.is_main
            )
            has_most_text = 2 * (stats.plain_chars - stats.heading_chars) > page_chars
            is_page_form = element.tag == "form" and stats.has_landmark
            wraps_article = stats.has_main or (
                (stats.has_headline or is_page_form) and has_most_text
            )
            stats.is_furniture = parent_stats.is_furniture or (
                is_boilerplate(element, parent_stats.in_article) and not wraps_article
            )

    def _weigh(self) -> None:
        """Compute densities and their sums, counting a container's own text nodes as paragraphs."""
        body_stats = self.measures[self.body]
        for element in self.elements:
            stats = self.measures[element]
            stats.density = composite_density(stats, body_stats)
            if element.parent:
                self.measures[element.parent].density_sum += stats.density
            if stats.density and element.tag in CONTAINER_TAGS:
                text_stats = (
                    ElementStats(len(c.strip()))
                    for c in element.children
                    if isinstance(c, str)
                )
                stats.density_sum += sum(
                    composite_density(node, body_stats) for node in text_stats
                )

    def _selection(self, path: list[Element], threshold: float) -> list[Element]:
        """Return the nearest article/main element, or else the core and qualifying neighbours."""
        if article_elements := [e for e in path if e.tag == "article" or e.is_main]:
            return article_elements[:1]
        min_density_sum = NEIGHBOUR_SHARE * self.measures[path[0]].density_sum
        before, after = [], []
        for element in path[:-1]:
            siblings = [
                c for c in element.parent.children if c is element or self._has_text(c)
            ]
            element_idx = siblings.index(element)
            include = [
                s is element or self._joins(s, element, threshold, min_density_sum)
                for s in siblings
            ]
            # Include a heading if its next sibling is included. Always include a preceding h1,
            # since a byline may separate it from the content.
            for i in reversed(range(len(siblings) - 1)):
                stats = self.measures[siblings[i]]
                if 2 * stats.heading_chars > stats.chars:
                    include[i] |= include[i + 1] or (
                        siblings[i].tag == "h1" and i < element_idx
                    )
            before += reversed(list(compress(siblings[:element_idx], include)))
            after += compress(siblings[element_idx + 1 :], include[element_idx + 1 :])
        return [*reversed(before), path[0], *after]

    def _joins(
        self,
        sibling: Element,
        selected: Element,
        threshold: float,
        min_density_sum: float,
    ) -> bool:
        stats = self.measures[sibling]
        has_content = (
            sibling.tag in CONTENT_TAGS or stats.density_sum >= min_density_sum
        )
        is_candidate = _is_same_kind(sibling, selected) or (
            stats.density >= threshold and has_content
        )
        return is_candidate and 2 * stats.link_chars <= stats.chars

    def _has_text(self, child: Element | str) -> bool:
        stats = None if isinstance(child, str) else self.measures[child]
        return bool(stats and stats.chars and not stats.is_furniture)

    def _blocks(self, roots: list[Element], threshold: float) -> Iterator[str]:
        """Yield the raw text of each block. ``None`` on the stack marks a block boundary."""
        stack: list[Element | str | None] = [
            x for root in roots[::-1] for x in (None, root)
        ]
        text_parts, after_break = [], False
        while stack:
            node = stack.pop()
            if isinstance(node, str):
                text_parts.append(node)
                after_break &= not node.strip()
            elif node is None or (node.tag == "br" and after_break):
                yield "".join(text_parts)
                text_parts = []
            elif node.tag == "br":
                text_parts.append(" ")
                after_break = True
            else:
                boundary = [None] if node.tag in BLOCK_TAGS else []
                children = (
                    [] if self._is_noise(node, threshold) else node.children[::-1]
                )
                stack += [*boundary, *children, *boundary]

    def _is_noise(self, element: Element, threshold: float) -> bool:
        stats = self.measures[element]
        is_group = element.tag in ("div", "ol", "section", "table", "ul", "body")
        mostly_links = stats.link_tags > 0 and 4 * stats.link_chars > 3 * stats.chars
        low_density = stats.density < threshold or not stats.density
        return stats.is_furniture or (
            is_group and mostly_links and low_density and not stats.has_headline
        )


def _is_link(element: Element) -> bool:
    return element.tag == "a" and "href" in element.attributes


def _is_same_kind(first: Element, second: Element) -> bool:
    """Return whether tag and class suggest two elements are consecutive parts of one article."""
    signatures = [
        (element.tag, element.attributes.get("class")) for element in (first, second)
    ]
    return signatures[0] == signatures[1] and (
        first.tag == "section" or bool(signatures[0][1])
    )
