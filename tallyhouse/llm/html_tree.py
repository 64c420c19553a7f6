"""Parse possibly malformed HTML into an element tree and text blocks.

Scripts, styles, hidden elements and inline boilerplate, such as buttons, are excluded from the text during parsing.
"""

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

from tallyhouse.llm.html_roles import HEADING_TAGS, Role, classify_element

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:-->|\Z))
      | <(script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?
      | <[!?/][^>]*>?""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
# Python rejects integers with thousands of digits. Truncating is safe: eight digits already exceed the Unicode range.
_OVERLONG_CHAR_REF = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML tags grouped by their effect on text flow.
PARAGRAPH_TAGS = frozenset(
    [*HEADING_TAGS, *"address caption dd dt figcaption li p pre summary th".split()]
)
_BLOCK_TAGS = PARAGRAPH_TAGS | set(
    "article aside blockquote body br center details dialog div dl fieldset figure footer form header hgroup hr html "
    "main menu nav ol section table tbody td tfoot thead tr ul".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``article`` is the nearest enclosing article container, which may be the element itself."""

    tag: str
    parent: "Element | None" = None
    role: Role = Role.PLAIN
    classes: str = ""
    article: "Element | None" = None
    is_link: bool = False
    is_muted: bool = False
    has_end_tag: bool = False
    own_chars: int = 0
    # The next three fields are totals over the element's subtree; see ``compute_text_stats``.
    chars: int = 0
    link_chars: int = 0
    links: int = 0
    points: float = 0.0

    @property
    def link_density(self) -> float:
        """The fraction of the text that is inside links."""
        return self.link_chars / (self.chars or 1)

    def outwards(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors, nearest first."""
        element = self
        while element:
            yield element
            element = element.parent


class Block(NamedTuple):
    """A run of text between two block-level tags, and the element that contains it."""

    text: str
    element: Element


def parse(html: str) -> tuple[list[Element], list[Block]]:
    """Parse a page into elements (parents first, with text statistics computed) and text blocks in document order."""
    builder, position = _TreeBuilder(), 0
    for markup in _MARKUP.finditer(html):
        if markup.start() > position:
            builder.add_text(html[position : markup.start()])
        position = markup.end()
        _, is_end_tag, tag, attributes = markup.groups()
        if tag and is_end_tag:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.add_text(html[position:])
    builder.end_block()
    compute_text_stats(builder.elements)
    return builder.elements, builder.blocks


def compute_text_stats(elements: list[Element]) -> None:
    """Update each element's subtree character and link counts in place. Parents must precede their children."""
    for element in elements:
        element.chars = element.own_chars
        element.link_chars = element.own_chars * element.is_link
        element.links = int(element.is_link and element.tag == "a")
    for element in reversed(elements[1:]):
        element.parent.chars += element.chars
        element.parent.link_chars += element.link_chars
        element.parent.links += element.links


class _TreeBuilder:
    """Builds the tree by tracking open elements. Inline elements are tracked only for links and suppressed text."""

    def __init__(self) -> None:
        self.current = self.holder = Element("")
        self.elements, self.blocks = [self.current], []
        self.open_tags, self.pieces = Counter(), []

    def add_text(self, text: str) -> None:
        if not self.current.is_muted:
            if "&" in text:
                text = unescape(_OVERLONG_CHAR_REF.sub(r"&#\1", text))
            self.pieces.append(text)
            self.current.own_chars += len(text.strip())

    def end_block(self) -> None:
        if self.pieces and (text := " ".join("".join(self.pieces).split())):
            self.blocks.append(Block(text, self.holder))
        self.pieces.clear()

    def open(self, tag: str, attributes: str) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self.end_block()
            if tag != "br":
                self._leave("p")
            while tag in _IMPLICITLY_CLOSED_BY.get(self.current.tag, ()):
                self._leave(self.current.tag)
        elif tag == "a":
            self._leave("a")
        if tag not in _VOID_TAGS and not (
            attributes.endswith("/") and not is_block and tag != "a"
        ):
            self._enter(
                tag,
                {
                    name.lower(): "".join(values)
                    for name, *values in _ATTRIBUTE.findall(attributes)
                },
            )
        if is_block:
            self.holder = self.current

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self.end_block()
        if closed := self._leave(tag):
            closed.has_end_tag = True

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        parent = self.current
        is_block = tag in _BLOCK_TAGS
        in_heading = tag in HEADING_TAGS or parent.tag in HEADING_TAGS
        role = classify_element(
            tag,
            attributes,
            parent.article is not None,
            in_heading,
            in_code=parent.tag == "pre",
        )
        is_muted = (
            (parent.is_muted and tag != "main")
            or role is Role.HIDDEN
            or (role.is_marked and not is_block)
        )
        if is_block or is_muted or tag == "a":
            is_link = not is_muted and (
                parent.is_link or (tag == "a" and "href" in attributes)
            )
            self.current = Element(
                tag,
                parent,
                role,
                attributes.get("class", ""),
                parent.article,
                is_link,
                is_muted,
            )
            if role is Role.ARTICLE and tag not in PARAGRAPH_TAGS:
                self.current.article = self.current
            self.elements.append(self.current)
            self.open_tags[tag] += 1

    def _leave(self, tag: str) -> Element | None:
        """Close and return the innermost open ``tag`` element, if any, closing its open descendants as well."""
        closed, depth = None, self.open_tags.get(tag)
        while depth and self.open_tags[tag] == depth:
            closed, self.current = self.current, self.current.parent
            self.open_tags[closed.tag] -= 1
            if closed.tag in _BLOCK_TAGS:
                self.end_block()
            if self.holder is closed:
                self.holder = self.current
        return closed
