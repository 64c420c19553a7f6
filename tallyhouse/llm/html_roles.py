"""Classify an HTML element's role in the page from its tag and attributes."""

import re
from enum import Enum, auto

HEADING_TAGS = ("h1", "h2", "h3", "h4", "h5", "h6")

_NAME_PARTS = re.compile("[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)

# Tags, and keywords in classes, ids and roles, that indicate boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside button dialog footer header menu nav object select svg template".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads alert banner complementary consent contentinfo copyright dialog disclaimer gdpr header masthead menu modal "
    "nav navbar navigation notice pagination popup promo related replies reply respond share sharing signup social "
    "subscribe toolbar topbar topnav widget".split()
)
# These also match as substrings, as in "commentlist".
_BOILERPLATE_STEMS = re.compile(
    "adsbygoogle|adsense|advert|breadcrumb|comment(?!ar|at)|cookie|disqus|footer|newsletter|sidebar|sponsor"
)
# A compound name containing one of these, such as "content-sidebar-wrap", may refer to the whole page's layout.
_LAYOUT_WORDS = frozenset(
    "ad ads footer header menu nav navbar navigation sidebar".split()
)
# Names with these prefixes, such as "has-sidebar", are modifiers and don't identify the element's role.
_QUALIFIERS = frozenset("category has no tag with without".split())
# On an element that one of these words identifies as content, compound names like "comments-open" are modifiers too.
_CONTENT_WORDS = frozenset("article content entry main post story".split())
_ARTICLE_NAME = re.compile(
    "(?:article|entry|post|story)(?:[-_]*(?:body|content|text))?", re.IGNORECASE
)


class Role(Enum):
    """An element's role in the page. ``LAYOUT`` is treated as boilerplate unless it wraps the article."""

    PLAIN = auto()
    ARTICLE = auto()
    LAYOUT = auto()
    FURNITURE = auto()
    HIDDEN = auto()

    @property
    def is_marked(self) -> bool:
        """Whether this role flags the element as likely boilerplate."""
        return self not in (Role.PLAIN, Role.ARTICLE)


def classify_element(
    tag: str,
    attributes: dict[str, str],
    in_article: bool,
    in_heading: bool,
    in_code: bool,
) -> Role:
    """Classify an element from its start tag.

    Names inside code blocks are ignored because they are for syntax highlighting. Ids in headings are ignored because
    they repeat the heading text.
    """
    if tag in ("html", "body", "main"):
        return Role.PLAIN
    if attributes and _is_hidden(attributes):
        return Role.HIDDEN
    name_attributes = (
        ()
        if in_code
        else ("class", "role") if in_heading else ("class", "role", "id", "itemprop")
    )
    names = [
        name
        for attribute in name_attributes
        if attribute in attributes
        for name in attributes[attribute].split()
    ]
    standalone_markers, compound_markers = _find_boilerplate_markers(names)
    if tag in _BOILERPLATE_TAGS:
        standalone_markers.add(tag)
    if tag in _CONTENT_WORDS or not _CONTENT_WORDS.isdisjoint(names):
        compound_markers.clear()
    if in_article or in_heading:
        standalone_markers.discard("header")
        compound_markers.discard("header")

    if standalone_markers or compound_markers - _LAYOUT_WORDS:
        return Role.FURNITURE
    if compound_markers or tag == "form":
        return Role.LAYOUT
    return (
        Role.ARTICLE
        if tag == "article" or any(map(_ARTICLE_NAME.fullmatch, names))
        else Role.PLAIN
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    has_hidden_style = _HIDDEN_STYLE.search(attributes.get("style", "")) is not None
    return (
        has_hidden_style
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
    )


def _find_boilerplate_markers(names: list[str]) -> tuple[set[str], set[str]]:
    """Return the boilerplate keywords found in single-word names and those found in compound names."""
    standalone_markers = set()
    compound_markers = set()
    for name in names:
        parts = [part.lower() for part in _NAME_PARTS.findall(name)]
        if _QUALIFIERS.isdisjoint(parts[:1]):
            markers = compound_markers if len(parts) > 1 else standalone_markers
            markers.update(
                _BOILERPLATE_WORDS.intersection(parts),
                _BOILERPLATE_STEMS.findall(" ".join(parts)),
            )
    return standalone_markers, compound_markers
