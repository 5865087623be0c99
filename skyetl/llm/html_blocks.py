"""Split an HTML page into text blocks and the semantic regions that contain them.

Tags are parsed in a single pass, in linear time even if they are malformed or unclosed.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from enum import Enum, auto
from itertools import count
from typing import NamedTuple

# HTML elements, grouped by how they affect text extraction.
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr legend li main menu nav ol p pre section summary table td th tr
    ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_UNRENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
_CONTROL_TAGS = frozenset("audio button canvas datalist object select video".split())
_BOILERPLATE_TAGS = frozenset("aside dialog footer form menu nav".split())
_HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_CONTAINER_TAGS = frozenset(
    "article aside center div footer form header main nav section td".split()
)

# Keywords in a class, id or role attribute that indicate an element's purpose.
_ADVERT_NAMES = frozenset(
    "ad ads advert advertisement advertising adverts sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _ADVERT_NAMES.union(
    """alert aside banner breadcrumb breadcrumbs comment commentlist comments complementary consent contentinfo
    cookie cookies copyright dialog disclaimer footer gdpr login masthead menu modal nav navbar navigation newsletter
    notice pager pagination popup promo related replies reply search share sharing sidebar signup social subscribe
    toolbar topbar widget""".split()
)
_CONTENT_NAMES = frozenset("article content entry main post story".split())

_MARKUP = re.compile(
    r"""<(?: !(?=--).*?(?:-->|\Z)
           | (/?)([a-zA-Z][^\s/>]*+)((?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)>?
           | [!?/][^>]*+>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_NAME_PART = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_UNRENDERED_END = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _UNRENDERED_TAGS
}
_DECIMAL_REFERENCE = re.compile(r"&#0*([0-9]{1,8})[0-9]*")


class Role(Enum):
    """The semantic role of an element, inferred from its tag and attributes."""

    ARTICLE = auto()
    MAIN = auto()
    CONTENT = auto()
    HEADER = auto()
    FURNITURE = auto()
    HIDDEN = auto()


class Block(NamedTuple):
    """Text between two block boundaries.

    ``heading`` is the enclosing heading tag and ``container`` is the id of the innermost container element, if any.
    """

    text: str
    link_density: float
    heading: str | None
    container: int | None


class Region(NamedTuple):
    """The range of blocks ``[start, end)`` inside an element with the given role."""

    role: Role
    start: int
    end: int


def _classify_element(tag: str, attribute_text: str) -> Role | None:
    attributes = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE.findall(attribute_text)
    }
    if (
        tag in _CONTROL_TAGS
        or "hidden" in attributes
        or "display:none" in attributes.get("style", "").replace(" ", "")
    ):
        return Role.HIDDEN
    if tag == "main" or attributes.get("role") == "main":
        return Role.MAIN
    labels = " ".join([attributes.get(name, "") for name in ("class", "id", "role")])
    names = {part.lower() for part in _NAME_PART.findall(labels)}
    if tag == "article" or attributes.get("itemprop") == "articleBody":
        return Role.FURNITURE if "comment" in names else Role.ARTICLE
    if tag in ("html", "body", *_HEADINGS):
        return None
    if tag not in _BLOCK_TAGS:
        return Role.HIDDEN if names & _ADVERT_NAMES else None
    if tag in _BOILERPLATE_TAGS or names & _BOILERPLATE_NAMES:
        return Role.FURNITURE
    if tag == "header" or "header" in names:
        return Role.HEADER
    return Role.CONTENT if names & _CONTENT_NAMES else None


class _BlockParser:
    def __init__(self) -> None:
        self.blocks: list[Block] = []
        self.regions: list[Region] = []
        self._stack: list[tuple[str, Role | None, int]] = []
        self._depth: Counter[str | Role | None] = Counter()
        self._containers: list[int | None] = [None]
        self._container_numbers = count()
        self._pieces: list[str] = []
        self._linked = 0
        self._after_line_break = False

    def text(self, raw_text: str) -> None:
        if self._depth[Role.HIDDEN]:
            return
        # Python rejects integers with thousands of digits, so truncate references to eight (already out of range).
        text = (
            html.unescape(_DECIMAL_REFERENCE.sub(r"&#\1", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(text)
        self._after_line_break &= text.isspace()
        if self._depth["a"]:
            self._linked += len(" ".join(text.split()))

    def open(self, tag: str, attribute_text: str) -> None:
        if tag in _BLOCK_TAGS:
            self.close("p")
        elif tag == "a":
            self.close("a")
        elif tag == "br":
            self._break_line()
        if (
            tag in ("li", "dd", "dt", "td", "th")
            and self._stack
            and self._stack[-1][0] == tag
        ):
            self.close(tag)
        if tag not in _VOID_TAGS and (tag != "a" or "href" in attribute_text.lower()):
            role = _classify_element(tag, attribute_text)
            self._stack.append((tag, role, len(self.blocks)))
            self._depth[tag] += 1
            self._depth[role] += 1
            if tag in _CONTAINER_TAGS:
                self._containers.append(next(self._container_numbers))

    def close(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        if self._depth[tag]:
            while self._pop() != tag:
                pass

    def finish(self) -> None:
        self._end_block()
        while self._stack:
            self._pop()

    def _pop(self) -> str:
        tag, role, start = self._stack.pop()
        self._depth[tag] -= 1
        self._depth[role] -= 1
        if tag in _CONTAINER_TAGS:
            self._containers.pop()
        if role:
            self.regions.append(Region(role, start, len(self.blocks)))
        return tag

    def _break_line(self) -> None:
        """Treat a single ``<br>`` as whitespace and two in a row as a block boundary."""
        if self._after_line_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_line_break = True

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            heading = next(filter(self._depth.get, _HEADINGS), None)
            self.blocks.append(
                Block(text, self._linked / len(text), heading, self._containers[-1])
            )
        self._pieces, self._linked = [], 0


def parse_blocks(page: str) -> tuple[list[Block], list[Region]]:
    """Parse a page into visible text blocks and semantic regions, decoding entities and collapsing whitespace."""
    parser, position = _BlockParser(), 0
    while markup := _MARKUP.search(page, position):
        if markup.start() > position:
            parser.text(page[position : markup.start()])
        closing_slash, tag, attribute_text = markup.groups("")
        tag, position = tag.lower(), markup.end()
        if closing_slash:
            parser.close(tag)
        elif tag in _UNRENDERED_END:
            if not attribute_text.endswith("/"):
                position = _UNRENDERED_END[tag].search(page, position).start()
        elif tag:
            parser.open(tag, attribute_text)
    parser.text(page[position:])
    parser.finish()
    return parser.blocks, parser.regions
