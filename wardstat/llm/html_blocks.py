"""Segment a web page into text blocks (Kohlschütter et al., 2010)."""

import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from enum import IntEnum
from html.parser import HTMLParser
from typing import NamedTuple

# HTML tags grouped by their effect on text flow.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr picture q rp rt ruby "
    "s samp small source span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title video".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_PROSE_TAGS = frozenset("blockquote dd dt li p pre".split())
_CLOSED_BY_SIBLING = frozenset("a dd dt li option td th tr".split())

# Tags, and tokens from ARIA roles, classes and ids, grouped by how strongly they indicate boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())
_BOILERPLATE_NAMES = frozenset(
    "ad ads adsense advert advertisement advertising adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies copyright dialog disqus footer gdpr masthead menu modal nav "
    "navbar navigation popup replies reply sponsored".split()
)
_PERIPHERAL_TAGS = frozenset(("form", "header"))
_PERIPHERAL_NAMES = frozenset(
    "alert disclaimer header newsletter notice pager pagination promo related sidebar signup sponsor subscribe "
    "toolbar".split()
)
_AMBIGUOUS_NAMES = frozenset(("share", "social", "widget"))
# Tokens that explicitly mark an element as main content.
_CONTENT_NAMES = frozenset("article articlebody content entry main post story".split())
# Classes such as "has-sidebar" or "tag-cookies" describe the page rather than the element's role.
_DESCRIPTIVE_CLASS_PATTERN = re.compile(
    r"(?<![a-z])(?:category|has|no|tag|with|without)[-_]\S*"
)
_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# Python's int() rejects thousands of digits. Truncating is safe, as eight already exceed the Unicode range.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


class BoilerplateHint(IntEnum):
    """How strongly the markup suggests that an element is not part of the main content."""

    NONE = 0
    DOUBTFUL = 1
    BESIDE = 2
    FURNITURE = 3


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element spanning the page's blocks from ``start`` to ``end`` (exclusive)."""

    tag: str = ""
    parent: "Element | None" = field(default=None, repr=False)
    hint: BoilerplateHint = BoilerplateHint.NONE
    is_declared: bool = False
    start: int = 0
    end: int = 0

    def total(self, prefix_sums: Sequence[float]) -> float:
        return prefix_sums[self.end] - prefix_sums[self.start]

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and then its ancestors."""
        element = self
        while element:
            yield element
            element = element.parent


class Context(NamedTuple):
    """State that text inherits from its enclosing elements. ``heading`` is the heading level, or 0."""

    element: Element
    tag: str = ""
    unseen: bool = False
    link: bool = False
    heading: int = 0
    prose: bool = False


class Block(NamedTuple):
    text: str
    words: int
    link_density: float
    context: Context


class Page(NamedTuple):
    """The visible blocks in document order and the elements containing them, parents before children."""

    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse a page into text blocks, decoding character references and collapsing whitespace."""
    parser = _BlockParser()
    parser.feed(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", html.removeprefix("\ufeff")))
    parser.close()
    root, *descendants = parser.elements
    return Page(
        parser.blocks,
        [root, *(element for element in descendants if element.start < element.end)],
    )


def _build_element(
    tag: str, attributes: dict[str, str | None], parent: Element, start: int
) -> Element:
    names: set[str] = set()
    if attributes and tag not in ("html", "body"):
        attr_names = (
            ("class", "role", "itemprop")
            if tag in _HEADING_TAGS
            else ("class", "role", "itemprop", "id")
        )
        attr_text = " ".join(attributes.get(name) or "" for name in attr_names)
        names = {
            token.lower()
            for token in _NAME_TOKEN_PATTERN.findall(
                _DESCRIPTIVE_CLASS_PATTERN.sub("", attr_text)
            )
        }
    if tag == "main" or (tag == "article" and names & _CONTENT_NAMES):
        hint = BoilerplateHint.NONE
    elif tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        hint = BoilerplateHint.FURNITURE
    elif tag in _PERIPHERAL_TAGS or names & _PERIPHERAL_NAMES:
        hint = BoilerplateHint.BESIDE
    else:
        hint = (
            BoilerplateHint.DOUBTFUL
            if names & _AMBIGUOUS_NAMES
            else BoilerplateHint.NONE
        )
    return Element(
        tag, parent, hint, tag in _CONTENT_NAMES or bool(names & _CONTENT_NAMES), start
    )


def _build_child_context(
    parent: Context, element: Element, tag: str, attributes: dict[str, str | None]
) -> Context:
    is_hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    )
    return Context(
        element,
        tag,
        unseen=parent.unseen
        or tag in _HIDDEN_TAGS
        or bool(is_hidden and tag not in ("html", "body")),
        link=parent.link or (tag == "a" and "href" in attributes),
        heading=int(tag[1]) if tag in _HEADING_TAGS else parent.heading,
        prose=parent.prose or tag in _PROSE_TAGS,
    )


class _BlockParser(HTMLParser):
    """Splits text into blocks at every block-level tag and at two consecutive ``<br>`` tags."""

    def __init__(self) -> None:
        super().__init__()
        self.blocks: list[Block] = []
        self.elements = [Element()]
        self._stack = [Context(self.elements[0])]
        self._open: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._link_words = 0
        self._context: Context | None = None
        self._after_break = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag == "br" and not self._after_break:
            self._pieces.append(" ")
            self._after_break = True
        elif self._divides(tag):
            self._end_block()
            if tag != "br":
                self._leave("p")
        if tag in _CLOSED_BY_SIBLING and self._stack[-1].tag == tag:
            self._leave(tag)
        if tag not in _VOID_TAGS:
            parent, attributes = self._stack[-1], dict(attrs)
            if is_block := self._divides(tag):
                self.elements.append(
                    _build_element(tag, attributes, parent.element, len(self.blocks))
                )
            self._stack.append(
                _build_child_context(
                    parent,
                    self.elements[-1] if is_block else parent.element,
                    tag,
                    attributes,
                )
            )
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        if tag not in _VOID_TAGS and self._divides(tag):
            self._end_block()
        self._leave(tag)

    def handle_data(self, data: str) -> None:
        context = self._stack[-1]
        if context.unseen:
            return
        self._pieces.append(data)
        if not data.isspace():
            self._context = self._context or context
            self._after_break = False
            if context.link:
                self._link_words += len(data.split())

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...]>`` as a comment even when malformed, as browsers do."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_block()
        for context in self._stack:
            context.element.end = len(self.blocks)

    def _divides(self, tag: str) -> bool:
        return (
            tag not in _INLINE_TAGS
            and tag not in _HIDDEN_TAGS
            and not self._stack[-1].unseen
        )

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, along with any unclosed descendants."""
        remaining = self._open[tag] - 1
        while self._open[tag] > remaining >= 0:
            closed = self._stack.pop()
            self._open[closed.tag] -= 1
            if closed.element is not self._stack[-1].element:
                if not closed.unseen:
                    self._end_block()
                closed.element.end = len(self.blocks)

    def _end_block(self) -> None:
        if self._context and (words := "".join(self._pieces).split()):
            link_density = min(1.0, self._link_words / len(words))
            self.blocks.append(
                Block(" ".join(words), len(words), link_density, self._context)
            )
        self._pieces, self._link_words, self._context = [], 0, None
