"""Lenient HTML parser that builds a DOM tree of a page's visible elements."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from html.parser import HTMLParser

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Elements that start a new block of text.
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Void elements have no end tag. The content of invisible elements is excluded from the page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    """audio button canvas datalist iframe noembed noframes noscript object script select style svg
    template textarea title video""".split()
)

# Start tag -> (open tags it implicitly closes, scope boundary tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dt": (("dt", "dd"), ("dl",)),
    "dd": (("dt", "dd"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_HIDDEN_STYLE = re.compile(r"(?i)display\s*+:\s*+none|visibility\s*+:\s*+hidden")


@dataclass(eq=False, slots=True)
class Element:
    """A DOM element with its child elements and text nodes in document order."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    children: list[Element | str] = field(default_factory=list)
    visible: bool = True

    @property
    def is_main(self) -> bool:
        """Whether the element's tag or role marks it as the page's main content."""
        return self.tag == "main" or self.attributes.get("role") == "main"


def parse_html(html: str) -> list[Element]:
    """Return the visible elements in document order (parents first), starting with the body."""
    builder = _TreeBuilder()
    builder.feed(html.removeprefix("\ufeff"))
    # Skip the flush if the input ends in a truncated tag or comment, so it is not emitted as text.
    if not re.match(r"<[A-Za-z/!?]", builder.rawdata):
        builder.close()
    return builder.elements


class _TreeBuilder(HTMLParser):
    """Build the tree in amortized constant time per tag, even for deep or unbalanced markup."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.elements = [Element("body", {}, None)]
        self._open = self.elements[:]
        self._depths: dict[str, list[int]] = defaultdict(lambda: [0])
        self._block_depths = [0]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        self._end_implied(tag)
        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        hidden = "hidden" in attributes or _HIDDEN_STYLE.search(
            attributes.get("style", "")
        )
        element = Element(tag, attributes, parent)
        element.visible = parent.visible and tag not in _INVISIBLE_TAGS and not hidden
        if element.visible:
            parent.children.append(element)
            self.elements.append(element)
        if tag not in _VOID_TAGS:
            self._depths[tag].append(len(self._open))
            if tag in BLOCK_TAGS:
                self._block_depths.append(len(self._open))
            self._open.append(element)

    def handle_endtag(self, tag: str) -> None:
        depth = self._depths[tag][-1]
        if tag == "br" or (tag == "p" and not depth):
            self.handle_starttag("br" if tag == "br" else "hr", [])
        elif (
            tag in BLOCK_TAGS
            or tag in _INVISIBLE_TAGS
            or depth > self._block_depths[-1]
        ):
            self._close_from(depth)

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)
        if tag not in _VOID_TAGS:
            self.handle_endtag(tag)

    def handle_data(self, data: str) -> None:
        self._open[-1].children.append(data)

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some ``HTMLParser`` versions raise."""
        return self.parse_bogus_comment(start, report)

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS and self._open[-1].visible:
            self._close_from(self._depths["p"][-1])
        if tag in BLOCK_TAGS and self._open[-1].tag in ("p", *HEADING_TAGS):
            self._close_from(len(self._open) - 1)
        if tag == "a" and self._depths["a"][-1] > self._block_depths[-1]:
            self._close_from(self._depths["a"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, scope_depth = (
                max(self._depths[t][-1] for t in tags)
                for tags in _IMPLIED_END_TAGS[tag]
            )
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth > 0:
            tag = self._open.pop().tag
            self._depths[tag].pop()
            if tag in BLOCK_TAGS:
                self._block_depths.pop()
