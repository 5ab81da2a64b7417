"""Parse raw HTML into text blocks, each linked to its enclosing block element.

Real pages contain unclosed tags, unmatched end tags and truncated markup. The parser is as lenient as a browser and
runs in time linear in the page size, regardless of nesting depth.
"""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass, field
from html import unescape

# HTML element categories.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
NON_PROSE_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
DOCUMENT_TAGS = frozenset("body head html".split())

# Start tag -> (open tags it implicitly closes, enclosing tags that limit the scope of that closing).
IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}

_MARKUP = re.compile(
    r"""<(/?)([a-zA-Z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?
      | <!--(?:-?>|.*?(?:--!?>|\Z))
      | <[!?/][^>]*+>?""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?|\Z", re.IGNORECASE)
    for tag in RAW_TEXT_TAGS
}
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False)
class Element:
    """A block element. ``children`` and ``blocks`` count its direct child block elements and text blocks."""

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    children: int = 0
    blocks: int = 0


@dataclass
class Block:
    """A run of text between block boundaries. ``linked`` is the number of its characters inside links."""

    element: Element
    text: str
    linked: int


@dataclass
class Page:
    """A page's elements and text blocks, both in document order. The first element is the root."""

    elements: list[Element] = field(default_factory=lambda: [Element("body", {}, None)])
    blocks: list[Block] = field(default_factory=list)


class _PageParser:
    """Tracks the stack of open tags while parsing a page."""

    def __init__(self, skips_inline: Callable[[dict[str, str]], bool]):
        self.page = Page()
        self._skips_inline = skips_inline
        self._element = self.page.elements[0]
        self._stack: list[str] = []
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._block_depths = [-1]
        self._muted_from: int | None = None
        self._link_from: int | None = None
        self._pieces: list[str] = []
        self._linked = 0

    def text(self, raw: str) -> None:
        if raw and self._muted_from is None:
            text = _decode_entities(raw)
            self._pieces.append(text)
            if self._link_from is not None:
                self._linked += len(" ".join(text.split()))

    def start(self, tag: str, attributes: dict[str, str]) -> None:
        if tag in ("br", "hr") and self._muted_from is None:
            self.end_block()
        if tag in VOID_TAGS or tag in DOCUMENT_TAGS:
            return
        self._end_implied(tag)
        depth = len(self._stack)
        self._stack.append(tag)
        self._depths[tag].append(depth)
        if self._muted_from is None and self._is_unread(tag, attributes):
            self._muted_from = depth
        if tag == "a" and "href" in attributes and self._link_from is None:
            self._link_from = depth
        if tag in BLOCK_TAGS and self._muted_from is None:
            self.end_block()
            self._element.children += 1
            self._element = Element(tag, attributes, self._element)
            self._block_depths.append(depth)
            self.page.elements.append(self._element)

    def end(self, tag: str) -> None:
        depth = self._innermost(HEADING_TAGS if tag in HEADING_TAGS else (tag,))
        if tag == "a":
            self._link_from = None
        if depth >= 0 and (tag in BLOCK_TAGS or depth > self._block_depths[-1]):
            self._close_from(depth)

    def end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self._element.blocks += 1
            self.page.blocks.append(
                Block(self._element, text, min(self._linked, len(text)))
            )
        self._pieces, self._linked = [], 0

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (depths[-1] for tag in tags if (depths := self._depths[tag])), default=-1
        )

    def _end_implied(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end("p")
            if self._element.tag in HEADING_TAGS and tag != "div":
                self.end(self._element.tag)
        if tag in IMPLIED_END_TAGS:
            close_depth, scope_depth = map(self._innermost, IMPLIED_END_TAGS[tag])
            if close_depth > scope_depth:
                self._close_from(close_depth)

    def _close_from(self, depth: int) -> None:
        while len(self._stack) > depth:
            self._depths[self._stack.pop()].pop()
        while self._block_depths[-1] >= depth:
            self.end_block()
            self._block_depths.pop()
            self._element = self._element.parent
        if self._muted_from is not None and self._muted_from >= depth:
            self._muted_from = None
        if self._link_from is not None and self._link_from >= depth:
            self._link_from = None

    def _is_unread(self, tag: str, attributes: dict[str, str]) -> bool:
        if tag in NON_PROSE_TAGS or not attributes:
            return tag in NON_PROSE_TAGS
        is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
        in_code = self._innermost(("pre", "code")) >= 0
        is_skipped = (
            tag not in BLOCK_TAGS and not in_code and self._skips_inline(attributes)
        )
        return (
            is_hidden
            or is_skipped
            or bool(_HIDING_STYLE.search(attributes.get("style", "")))
        )


def parse_page(html: str, skips_inline: Callable[[dict[str, str]], bool]) -> Page:
    """Extract a page's visible text, decoding character references and collapsing whitespace.

    Excludes scripts, styles, comments, controls, hidden elements, and inline elements whose attributes match the
    ``skips_inline`` predicate.
    """
    parser = _PageParser(skips_inline)
    position = int(html.startswith("\N{BYTE ORDER MARK}"))
    while match := _MARKUP.search(html, position):
        parser.text(html[position : match.start()])
        position = match.end()
        closing_slash, name, raw_attrs = match.groups()
        tag = (name or "").lower()
        if closing_slash:
            parser.end(tag)
        elif not tag or (
            raw_attrs.endswith("/") and (tag in RAW_TEXT_TAGS or tag in NON_PROSE_TAGS)
        ):
            continue
        elif tag in RAW_TEXT_TAGS:
            position = _RAW_TEXT_ENDS[tag].search(html, position).end()
        else:
            parser.start(
                tag,
                {
                    key.lower(): "".join(values)
                    for key, *values in _ATTRIBUTE.findall(raw_attrs)
                },
            )
    parser.text(html[position:])
    parser.end_block()
    return parser.page


def _decode_entities(raw: str) -> str:
    """Decode character references, truncating long ones: eight digits exceed Unicode, and thousands fail to parse."""
    if "&" not in raw:
        return raw
    return unescape(
        _LONG_REFERENCE.sub(lambda match: "&#0" + match[1].lstrip("0")[:8], raw)
    )
