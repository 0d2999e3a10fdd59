"""Parse an HTML page into text blocks and the tree of elements that contain them."""

import json
import re
from collections import defaultdict
from dataclasses import dataclass, field
from html import unescape

import pyarrow as pa

HEADINGS = ("h1", "h2", "h3", "h4", "h5", "h6")
_BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset
    figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol
    p pre section summary table tbody td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
_HIDDEN = re.compile(
    r"""\shidden(?=[\s=/]|$)(?![^="']*["'])|display\s*:\s*none""", re.IGNORECASE
)
# Maps a start tag to the open elements that it implicitly closes.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}
# Matches comments, raw text elements, declarations and all other tags. Any of these may be
# truncated at the end of the page.
_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
      |(script|style|title|textarea|noscript|iframe)(?=[\s/>])(?:[^>]*/>|.*?(?:</\1\s*>|\Z))
      |[!?][^>]*>?
      |(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_COMPRESSION_LEVEL = 6
_SIZE_BYTES = 4


@dataclass(eq=False)
class Element:
    """A block-level element spanning the page's text blocks ``first:last``."""

    tag: str
    attributes: str
    parent: "Element | None"
    first: int
    last: int = 0


@dataclass
class Page:
    """A parsed page, with each block's text, whether it is mostly links, and its preceding tags.

    ``elements`` lists the elements that contain text in post-order, so the root comes last.
    """

    texts: list[str] = field(default_factory=list)
    is_links: list[bool] = field(default_factory=list)
    tags_before: list[list[str]] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)

    def tagged(self, *tags: str) -> list[Element]:
        """Return the elements with any of the given tags."""
        return [element for element in self.elements if element.tag in tags]

    def to_bytes(self) -> bytes:
        """Serialize to a compressed format that is much faster to load than reparsing the HTML."""
        element_index = {element: i for i, element in enumerate(self.elements)}
        elements = [
            (
                elem.tag,
                elem.attributes,
                element_index.get(elem.parent),
                elem.first,
                elem.last - elem.first,
            )
            for elem in self.elements
        ]
        parts = (
            self.texts,
            self.is_links,
            list(map(" ".join, self.tags_before)),
            *zip(*elements),
        )
        serialized = json.dumps(
            parts, ensure_ascii=False, separators=(",", ":")
        ).encode()
        compressed = pa.Codec("zstd", _COMPRESSION_LEVEL).compress(
            serialized, asbytes=True
        )
        return len(serialized).to_bytes(_SIZE_BYTES, "big") + compressed

    @staticmethod
    def from_bytes(data: bytes) -> "Page":
        """Deserialize the output of :meth:`to_bytes`."""
        size = int.from_bytes(data[:_SIZE_BYTES], "big")
        serialized = pa.decompress(data[_SIZE_BYTES:], size, "zstd", asbytes=True)
        texts, is_links, block_tags, *columns = json.loads(serialized)
        elements = [
            Element(*head, first, first + n_blocks)
            for *head, first, n_blocks in zip(*columns)
        ]
        for element in elements[:-1]:
            element.parent = elements[element.parent]
        return Page(
            texts,
            is_links,
            [tags.split(" ") if tags else [] for tags in block_tags],
            elements,
        )


def parse_page(html: str) -> Page:
    """Parse any string as HTML, tolerating malformed markup.

    Unclosed elements are closed with their parent, and unmatched end tags are ignored. Character
    references are decoded, whitespace within a block is collapsed to single spaces, and content
    that a browser would not render as text is dropped. A line break ends a block.
    """
    parser, parts = _PageParser(), _MARKUP.split(html)
    parser.text(parts[0].lstrip("﻿"))
    for closing, tag, attributes, text in zip(
        *(parts[i::5] for i in range(2, 6)), strict=True
    ):
        if closing:
            parser.end(tag.lower())
        elif tag:
            parser.start(tag.lower(), attributes)
        if text:
            parser.text(text)
    parser.end("")
    return parser.page


class _PageParser:
    def __init__(self):
        self.page = Page()
        self._current: Element | None = Element("", "", None, 0)
        # Stack of open tags as (tag, is_block, is_hidden). Only block tags have an Element.
        self._open: list[tuple[str, bool, bool]] = [("", True, False)]
        self._open_count = defaultdict(int, {"": 1})
        self._pieces: list[str] = []
        self._tags: list[str] = []
        self._linked = 0

    def text(self, raw_text: str) -> None:
        if not self._open[-1][2]:
            self._pieces.append(_unescape_entities(raw_text))
            if self._open_count["a"]:
                self._linked += len(self._pieces[-1].strip())

    def start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._end_block()
            if tag != "br":
                self.end("p")
            while self._open[-1][0] in _IMPLIED_END_TAGS.get(tag, ()):
                self.end(self._open[-1][0])
        self._tags.append(tag)
        if tag in _VOID_TAGS or attributes[-2:] in ("/", " /", '"/', "'/"):
            return
        if is_block:
            self._current = Element(
                tag, attributes, self._current, len(self.page.texts)
            )
        is_hidden = self._open[-1][2] or tag in _SKIPPED_TAGS
        is_hidden = is_hidden or bool(attributes and _HIDDEN.search(attributes))
        # Inline formatting tags are not tracked, so their misnested end tags cannot close a block.
        if is_block or is_hidden or tag == "a":
            self._open.append((tag, is_block, is_hidden))
            self._open_count[tag] += 1

    def end(self, tag: str) -> None:
        closed_tag = None
        while closed_tag != tag and self._open_count[tag]:
            closed_tag, is_block, _ = self._open.pop()
            self._open_count[closed_tag] -= 1
            if is_block:
                self._end_block()
                element, self._current = self._current, self._current.parent
                element.last = len(self.page.texts)
                if element.last > element.first:
                    self.page.elements.append(element)

    def _end_block(self) -> None:
        if not self._pieces:
            return
        if words := "".join(self._pieces).split():
            self.page.texts.append(" ".join(words))
            self.page.is_links.append(2 * self._linked > len(self.page.texts[-1]))
            self.page.tags_before.append(self._tags)
            self._tags = []
        self._pieces, self._linked = [], 0


def _unescape_entities(raw_text: str) -> str:
    try:
        return unescape(raw_text)
    except (
        ValueError
    ):  # A numeric reference with thousands of digits is not a valid code point.
        return unescape(re.sub(r"&#[0-9]{100,};?", "�", raw_text))
