"""Linear-time parsing of possibly malformed HTML into text blocks and an element tree."""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass
from html import unescape

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# Block-level elements, which delimit text blocks.
BLOCK_TAGS = HEADINGS | frozenset("""
    address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption
    figure footer form header hgroup hr legend li main menu nav ol p pre search section summary
    table tbody td tfoot th thead tr ul
    """.split())

# Void elements have no content, raw text elements no markup, and ignored elements no visible prose.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
IGNORED_TAGS = frozenset(
    "audio button canvas datalist object option select svg template video".split()
)

# Maps a start tag to (open tags it implicitly closes, tags that limit the search scope).
IMPLIED_END_TAGS = {
    "a": (("a",), ("td", "th")),
    "li": (("li",), ("menu", "ol", "ul")),
    "option": (("option",), ("select",)),
    "tr": (("tr",), ("table",)),
    **dict.fromkeys(("dd", "dt"), (("dd", "dt"), ("dl",))),
    **dict.fromkeys(("td", "th"), (("td", "th"), ("table",))),
}

_MARKUP = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(?P<end>/?)(?P<tag>[a-zA-Z][^\s/>]*)(?P<rest>(?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?
      | <[!?/][^>]*>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_OVERSIZED_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the block indices from `first` to `stop` (exclusive).

    `names` holds its class, id, role, itemprop and any single-word aria-label. `is_main` is true if
    its tag or attributes mark it as the page's main content.
    """

    tag: str
    parent: Element | None
    depth: int
    first: int
    stop: int = 0
    names: str = ""
    is_silent: bool = False
    is_link: bool = False
    is_main: bool = False
    box: Element | None = None


@dataclass(frozen=True, slots=True)
class Block:
    """Text between block boundaries. `element` is the innermost element containing all of it."""

    text: str
    link_share: float
    element: Element

    @property
    def prose(self) -> float:
        """The number of characters outside links."""
        return len(self.text) * (1 - self.link_share)


class Page:
    """A parsed page's `blocks` and `elements` in document order. The first element is the root."""

    def __init__(self, html: str) -> None:
        root = Element("body", None, 0, 0)
        root.box = root
        self.blocks: list[Block] = []
        self.elements, self._current = [root], root
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._parts: list[str] = []
        self._linked = 0
        self._around = root
        self._lowest = root
        self._after_break = False

        pos = 0
        while match := _MARKUP.search(html, pos):
            if pos < match.start():
                self._text(html[pos : match.start()])
            pos, (is_end_tag, tag, attribute_text) = match.end(), match.groups()
            tag = (tag or "").lower()
            if tag in ("", "html", "head", "body"):
                continue
            if is_end_tag:
                self._end_tag(tag)
            elif tag not in RAW_TEXT_TAGS:
                self._start_tag(tag, attribute_text)
            elif not attribute_text.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[tag].search(html, pos).end()
        self._text(html[pos:])
        self._end_block()
        self._close_inside(root)
        root.stop = len(self.blocks)

    def _text(self, raw: str) -> None:
        if self._current.is_silent:
            return
        text = (
            unescape(_OVERSIZED_CHAR_REFERENCE.sub(r"&#\1", raw)) if "&" in raw else raw
        )
        if text.strip():
            if not self._parts:
                self._lowest = self._current
            self._around, self._after_break = self._lowest, False
            self._linked += len(" ".join(text.split())) if self._current.is_link else 0
        elif not self._parts:
            return
        self._parts.append(text)

    def _end_block(self) -> None:
        if self._parts:
            text = " ".join("".join(self._parts).split())
            self.blocks.append(Block(text, self._linked / len(text), self._around))
            self._parts, self._linked = [], 0

    def _start_tag(self, tag: str, attribute_text: str) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block or tag == "br" and self._after_break:
            self._end_block()
        if tag == "br":
            self._text(" ")
            self._after_break = True
        box = self._current.box
        if is_block and (
            box.tag == "p" or box.tag in HEADINGS and (tag == "p" or tag in HEADINGS)
        ):
            self._close_inside(box.parent)
        if tag in IMPLIED_END_TAGS:
            element_to_close, scope = map(self._innermost, IMPLIED_END_TAGS[tag])
            if element_to_close.depth > scope.depth:
                self._close(element_to_close)
        if tag in VOID_TAGS or attribute_text.endswith("/") and tag in IGNORED_TAGS:
            return

        parent = self._current
        element = self._current = Element(
            tag, parent, parent.depth + 1, len(self.blocks)
        )
        element.box, element.is_main = (
            element if is_block else parent.box
        ), tag == "main"
        element.is_silent, element.is_link = (
            parent.is_silent or tag in IGNORED_TAGS,
            parent.is_link,
        )
        if attribute_text:
            _apply_attributes(element, attribute_text)
        self.elements.append(element)
        self._open[tag].append(element)

    def _end_tag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        element = self._innermost(HEADINGS if tag in HEADINGS else (tag,))
        if element.parent:
            self._close(element)

    def _close(self, element: Element) -> None:
        """Close `element`, unless it is a visible inline element containing an open block."""
        if (
            element.tag in BLOCK_TAGS
            or element.box is self._current.box
            or element.is_silent
        ):
            self._close_inside(element.parent)

    def _close_inside(self, ancestor: Element) -> None:
        while self._current is not ancestor:
            self._open[self._current.tag].pop().stop = len(self.blocks)
            self._current = self._current.parent
        if ancestor.depth < self._lowest.depth:
            self._lowest = ancestor

    def _innermost(self, tags: frozenset[str] | tuple[str, ...]) -> Element:
        deepest = self.elements[0]
        for tag in tags:
            if (candidates := self._open.get(tag)) and candidates[
                -1
            ].depth > deepest.depth:
                deepest = candidates[-1]
        return deepest


def _apply_attributes(element: Element, text: str) -> None:
    attributes = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(text)
    }
    names = filter(None, map(attributes.get, ("class", "id", "role", "itemprop")))
    label = attributes.get("aria-label", "")
    element.names = " ".join([*names, label] if label.isalpha() else names)
    element.is_main |= attributes.get("role") == "main"
    element.is_main |= attributes.get("itemprop") == "articleBody"
    element.is_link |= element.tag == "a" and "href" in attributes
    element.is_silent |= "hidden" in attributes or bool(
        "style" in attributes and _INVISIBLE_STYLE.search(attributes["style"])
    )
