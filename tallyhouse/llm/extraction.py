"""Extract the main text of web pages by scoring their element tree.

Each paragraph is scored on its length and comma count, and the points propagate to its ancestors with decaying
weights. An element's score is its points, discounted by its link density. The top-scoring element is kept, along with
siblings that score high enough, have the same tag and classes, or look like prose. Pages are processed independently,
so no shuffle is needed.
"""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.furniture import remove_boilerplate
from tallyhouse.llm.html_roles import Role
from tallyhouse.llm.html_tree import PARAGRAPH_TAGS, Block, Element, parse

# Fraction of a paragraph's points added to its container and to each successive ancestor.
_ANCESTOR_SCORE_WEIGHTS = (1, 1 / 2, 1 / 6, 1 / 9, 1 / 12)
# Score multipliers for elements identified as content by their tag or, failing that, by a name such as a class or id.
_SEMANTIC_TAG_BOOSTS = {"article": 4, "main": 2}
_CONTENT_NAME_BOOST = 2
# These tags are parts of an article rather than its container, however much of the text they hold.
_NESTED_CONTENT_TAGS = frozenset("blockquote dd details dl figure li ol ul".split())
_FULL_PARAGRAPH_CHARS = 25
_PROSE_CHARS = 80
_SIBLING_SCORE_RATIO = 0.2
_PROSE_LINK_DENSITY = 0.25
_MENU_LINK_DENSITY = 0.8


def extract_main_text(pages_df: DataFrame) -> DataFrame:
    """Add a ``text`` column with the article extracted from ``html``; empty if there is none or the HTML is null.

    Menus, page headers, footers, sidebars, notices, ads, forms, scripts, styles, hidden elements and user comments
    are removed; the article's own headline is kept. Character references are decoded, whitespace within a block is
    collapsed to one space, and blocks are joined with newlines in document order. ``<br>`` ends a block.
    """

    @arrow_udf("string")
    def extract_text_udf(htmls: pa.Array) -> pa.Array:
        return pa.array(
            (extract_article_text(html.as_py()) for html in htmls),
            pa.string(),
            size=len(htmls),
        )

    return pages_df.withColumn("text", extract_text_udf(text_or_empty("html")))


def extract_article_text(html: str) -> str:
    """Extract the article text from a single page."""
    elements, blocks = remove_boilerplate(*parse(html))
    for block in blocks:
        _propagate_score(block)
    top_candidate = max(elements, key=_score)
    if not _score(top_candidate) or _is_menu(top_candidate):
        return ""
    content_roots = _expand_to_siblings(
        _find_article_container(top_candidate), _score(top_candidate), elements, blocks
    )
    content_elements = set()
    for element in elements:
        if element in content_roots or (
            element.parent in content_elements and not _is_menu(element)
        ):
            content_elements.add(element)
    return "\n".join(
        block.text for block in blocks if block.element in content_elements
    )


def _propagate_score(block: Block) -> None:
    text, element = block
    points = (
        min(len(text) / _FULL_PARAGRAPH_CHARS, 1)
        + text.count(",")
        + text.count("，")
        + min(len(text) / 100, 3)
    )
    container = element.parent if element.tag in PARAGRAPH_TAGS else element
    for weight in _ANCESTOR_SCORE_WEIGHTS:
        if container:
            container.points += points * weight
            container = container.parent


def _score(element: Element) -> float:
    boost = _SEMANTIC_TAG_BOOSTS.get(
        element.tag, _CONTENT_NAME_BOOST if element.role is Role.ARTICLE else 1
    )
    return element.points and element.points * (1 - element.link_density) * boost


def _is_menu(element: Element) -> bool:
    return element.links > 1 and element.link_density > _MENU_LINK_DENSITY


def _find_article_container(candidate: Element) -> Element:
    """Find the article container among the candidate and its ancestors.

    Prefer the outermost ``<article>``, then the outermost element with an article-like name, then the nearest element
    whose tag is not in ``_NESTED_CONTENT_TAGS``.
    """
    if articles := [
        element for element in candidate.outwards() if element.article is element
    ]:
        return max(reversed(articles), key=lambda article: article.tag == "article")
    return next(
        element
        for element in candidate.outwards()
        if element.tag not in _NESTED_CONTENT_TAGS
    )


def _expand_to_siblings(
    container: Element, score: float, elements: list[Element], blocks: list[Block]
) -> set[Element]:
    """Return the container and the siblings that belong to the same article.

    For an ``<article>`` or ``<main>`` container, only siblings with the same tag qualify.
    """
    has_semantic_tag = container.tag in _SEMANTIC_TAG_BOOSTS
    while (
        not has_semantic_tag
        and container.parent
        and container.parent.chars == container.chars
    ):
        container = container.parent
    siblings = {element for element in elements if element.parent is container.parent}
    if has_semantic_tag:
        siblings = {sibling for sibling in siblings if sibling.tag == container.tag}

    # Use the highest score in each sibling's subtree, since its paragraphs may be nested more deeply.
    subtree_max = {element: _score(element) for element in elements}
    for element in reversed(elements[1:]):
        subtree_max[element.parent] = max(
            subtree_max[element.parent], subtree_max[element]
        )
    candidates = {
        sibling
        for sibling in siblings
        if sibling.chars >= _PROSE_CHARS
        and (
            subtree_max[sibling] >= _SIBLING_SCORE_RATIO * score
            or _is_same_kind(sibling, container)
        )
    }
    prose = {
        block.element
        for block in blocks
        if block.element in siblings and _is_prose(block)
    }
    return {container} | {
        sibling
        for sibling in candidates | prose
        if sibling.link_density < _PROSE_LINK_DENSITY
    }


def _is_same_kind(left: Element, right: Element) -> bool:
    return (left.tag, left.classes) == (right.tag, right.classes) and (
        left.tag == "section" or left.classes != ""
    )


def _is_prose(block: Block) -> bool:
    is_sentence = len(block.text) >= _PROSE_CHARS or block.text.endswith(
        (".", "!", "?", "。")
    )
    return block.element.tag in ("h1", "h2", "h3") or (
        block.element.tag in ("p", "pre") and is_sentence
    )
