"""Markup heuristics for detecting web page boilerplate such as menus, notices, ads and comments."""

from __future__ import annotations

import re

from cohortlens.llm.dom import HEADING_TAGS, Element

# Tags, ARIA roles and class/ID keywords that mark an element as boilerplate.
BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu navigation search".split()
)
BOILERPLATE_WORDS = frozenset(
    """ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent
    cookie cookies copyright footer masthead menu modal nav navbar navigation newsletter notice
    pagination popup promo related replies reply share sidebar social sponsor sponsored subscribe
    widget""".split()
)
# A header is also boilerplate, unless it is inside the article or has one of these in its class/ID.
ARTICLE_WORDS = frozenset("article content entry post story".split())

# Prefixes and suffixes that may be attached to a boilerplate word, e.g. "topnav" or "commentlist".
POSITION_PREFIXES = "bottom left main page reader right side site sub top user".split()
CONTAINER_SUFFIXES = (
    "area bar block box container form list section slot thread wrap wrapper".split()
)

_BOILERPLATE_WORD = re.compile(
    "(?:{})?(?:{})(?:{})?".format(
        *map(
            "|".join, (POSITION_PREFIXES, sorted(BOILERPLATE_WORDS), CONTAINER_SUFFIXES)
        )
    )
)
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Classes that describe an element's topic or state rather than its purpose.
_DESCRIPTIVE_CLASS = re.compile(
    r"(?:category|has|no|tag|with)-.*|comments-(?:closed|open)"
)

_COMMENTS_HEADING = re.compile(
    r"(?i)(?:(?:\d++ |readers?'? |user )?comments|\d++ (?:comment|replies|responses)"
    r"|leave a (?:comment|reply))(?: ?\(\d++\))?:?"
)


def is_boilerplate(element: Element, in_article: bool) -> bool:
    """Return whether an element's tag, role, class or ID marks it as boilerplate."""
    if (
        element.tag in BOILERPLATE_TAGS
        or element.attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    # By HTML convention, a nested article is a comment on its parent article.
    if element.tag == element.parent.tag == "article":
        return True
    # Avoid false positives: heading IDs repeat the heading text, and syntax-highlighted code uses
    # classes such as "comment".
    if element.tag in HEADING_TAGS or element.parent.tag in ("pre", "code"):
        return False
    words = _extract_name_words(element.attributes) if element.attributes else set()
    is_header = element.tag == "header" or "header" in words
    is_page_header = is_header and not in_article and not words & ARTICLE_WORDS
    return is_page_header or any(map(_BOILERPLATE_WORD.fullmatch, words))


def drop_comment_sections(elements: list[Element]) -> list[Element]:
    """Drop subheadings such as "3 comments" and their following siblings, and return the rest.

    A comment section is assumed to run to the end of its container. If a heading of the same or
    higher rank follows, the section is treated as part of the article and kept. The tree is
    modified in place.
    """
    headings = {element for element in elements if _is_comments_heading(element)}
    dropped: set[Element] = set()
    for parent in {heading.parent for heading in headings}:
        cutoff, highest_rank = len(parent.children), "h7"
        for idx, child in reversed(list(enumerate(parent.children))):
            if (
                isinstance(child, Element)
                and child.tag in HEADING_TAGS
                and child.tag < highest_rank
            ):
                cutoff, highest_rank = idx if child in headings else cutoff, child.tag
        dropped.update(
            child for child in parent.children[cutoff:] if isinstance(child, Element)
        )
        del parent.children[cutoff:]
    if not dropped:
        return elements
    for element in elements:
        if element.parent in dropped:
            dropped.add(element)
    return [element for element in elements if element not in dropped]


def _extract_name_words(attributes: dict[str, str]) -> set[str]:
    names = f"{attributes.get('class', '')} {attributes.get('id', '')}".split()
    structural_names = (
        name for name in names if not _DESCRIPTIVE_CLASS.fullmatch(name)
    )
    return {
        word.lower() for name in structural_names for word in _NAME_WORD.findall(name)
    }


def _is_comments_heading(element: Element) -> bool:
    if element.tag not in HEADING_TAGS or element.tag == "h1":
        return False
    text_parts, stack = [], element.children[::-1]
    while stack:
        if isinstance(node := stack.pop(), str):
            text_parts.append(node)
        elif node.tag not in HEADING_TAGS:
            stack += node.children[::-1]
    return bool(_COMMENTS_HEADING.fullmatch(" ".join("".join(text_parts).split())))
