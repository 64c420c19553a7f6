"""Remove boilerplate from a page's element tree: menus, sidebars, ads, forms, teasers and user comments.

Most boilerplate is identified by its tag or by names such as its class or id. This gives false positives when a
flagged element wraps the article, such as a page-wide form or an unclosed header. These content wrappers are kept.
"""

import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator

from tallyhouse.llm.html_roles import HEADING_TAGS, Role
from tallyhouse.llm.html_tree import Block, Element, compute_text_stats

# English headings that introduce user comments or related articles.
_TRAILING_SECTION_HEADING = re.compile(
    r"""(?:(?:\d+|no|one|readers?'?|user)\ )?comments?(?:\ \(\d+\))?:?
      | \d+\ (?:comments?|repl(?:y|ies)|responses?|thoughts?)(?:\ (?:on|to)\ ["“].*)?
      | (?:add|leave|post)\ a\ (?:comment|reply) | join\ the\ (?:conversation|discussion)
      | (?:more|popular|recommended|related)\ (?:articles|posts|stories) | you\ (?:may|might)\ also\ like""",
    re.IGNORECASE | re.VERBOSE,
)
# A sidebar or form that holds this fraction of a page's text is assumed to wrap the whole page.
_WRAPPER_TEXT_RATIO = 0.9
_TEASER_CHARS = 400


def remove_boilerplate(
    elements: list[Element], blocks: list[Block]
) -> tuple[list[Element], list[Block]]:
    """Return the elements and blocks that may belong to the article, with text statistics recomputed."""
    flagged = {element for element in elements if element.role.is_marked}
    boilerplate = flagged.difference(_find_content_wrappers(elements, flagged)).union(
        _find_trailing_sections(elements, blocks), _find_teasers(elements)
    )
    elements = _exclude_subtrees(elements, boilerplate)
    compute_text_stats(elements)
    remaining = set(elements)
    return elements, [block for block in blocks if block.element in remaining]


def _exclude_subtrees(
    elements: list[Element], roots: Iterable[Element]
) -> list[Element]:
    excluded = set(roots)
    for element in elements:
        if element.parent in excluded:
            excluded.add(element)
    return [element for element in elements if element not in excluded]


def _find_content_wrappers(
    elements: list[Element], flagged: set[Element]
) -> Iterator[Element]:
    """Yield the elements that wrap the main content and must be kept even if flagged.

    These are ``<main>`` and its ancestors. If there is no article outside the flagged subtrees, also yield the
    wrappers of the whole page and of the most likely article.
    """
    if main := next((element for element in elements if element.tag == "main"), None):
        yield from main.outwards()
    unflagged = _exclude_subtrees(elements, flagged)
    if any(element.article and element.chars for element in unflagged):
        return
    min_wrapper_chars = _WRAPPER_TEXT_RATIO * elements[0].chars
    yield from (
        el
        for el in flagged
        if el.role is Role.LAYOUT and el.links and el.chars >= min_wrapper_chars
    )

    unflagged_chars = sum(
        element.own_chars for element in unflagged if not element.is_link
    )
    boilerplate = (
        element
        for element in flagged
        if element.role is not Role.LAYOUT and element.has_end_tag
    )
    articles = (
        el
        for el in _exclude_subtrees(elements, boilerplate)
        if el.article is el and el.chars > unflagged_chars
    )
    if longest := max(articles, key=lambda article: article.chars, default=None):
        yield from longest.outwards()


def _find_trailing_sections(
    elements: list[Element], blocks: list[Block]
) -> Iterator[Element]:
    """Yield headings such as "3 comments" and all their following siblings.

    If a regular heading of equal or higher rank follows, the section is treated as part of the article instead.
    """
    headings = {
        el
        for text, el in blocks
        if el.tag in HEADING_TAGS[1:] and _TRAILING_SECTION_HEADING.fullmatch(text)
    }
    parents = {heading.parent for heading in headings}
    children = defaultdict(list)
    for element in elements:
        if element.parent in parents:
            children[element.parent].append(element)
    for siblings in children.values():
        start = len(siblings)
        min_level = len(HEADING_TAGS)
        for index, sibling in reversed(list(enumerate(siblings))):
            if (
                sibling.tag in HEADING_TAGS
                and (level := HEADING_TAGS.index(sibling.tag)) < min_level
            ):
                start, min_level = (
                    (index, len(HEADING_TAGS))
                    if sibling in headings
                    else (start, level)
                )
        yield from siblings[start:]


def _find_teasers(elements: list[Element]) -> list[Element]:
    """Find short sibling articles whose headlines are links."""
    linked_articles = {
        el.article
        for el in elements
        if el.tag in HEADING_TAGS and el.article and el.link_density == 1
    }
    short_articles = [
        article for article in linked_articles if article.chars < _TEASER_CHARS
    ]
    counts_by_parent = Counter(article.parent for article in short_articles)
    return [
        article for article in short_articles if counts_by_parent[article.parent] > 1
    ]
