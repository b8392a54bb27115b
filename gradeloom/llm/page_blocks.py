"""Split an HTML page into leaf blocks: the runs of text between block-level tags.

Real pages contain unclosed elements and unmatched end tags, and may be truncated anywhere. The
parser handles this in a single linear-time, non-recursive pass over the tags, using a subset of the
HTML standard's parsing rules.
"""

import re
from dataclasses import dataclass, field
from html import unescape

# Block-level elements, which start a new line.
BLOCK_TAGS = frozenset(
    "address article aside blockquote button caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr label legend li main menu "
    "nav ol option p pre section select summary table tbody td template tfoot th thead "
    "tr ul".split()
)
# Void elements (no content or end tag), plus html, head and body, which occur once per page.
_VOID_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
# Raw text elements, whose content is neither parsed as markup nor rendered as page text.
_RAW_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# The open elements that each start tag implicitly closes. Any block tag also closes a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
    "option": ("option",),
}

_RAW_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.I) for tag in _RAW_TAGS
}
_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z)) | (?:[!?]|/(?![a-z]))[^>]*>?
        | (/?)([a-z][^\s/>]*) ((?:[^>=]+ | =\s*(?:"[^"]*"|'[^']*')?)*) >? )""",
    re.I | re.S | re.X | re.A,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_LONG_CHAR_REF_PATTERN = re.compile(r"&#([0-9]{9,})")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element that spans the blocks from ``first`` (inclusive) to ``beyond`` (exclusive).

    ``box`` is its nearest block-level ancestor, or None if the element is block-level itself.
    """

    tag: str
    attributes: dict[str, str]
    parent: "Element | None"
    box: "Element | None"
    first: int
    beyond: int = 0

    @property
    def n_blocks(self) -> int:
        return self.beyond - self.first


@dataclass(slots=True)
class Block:
    """A run of ``text`` and its enclosing block-level element, ``box``.

    ``pieces`` holds the parent element and visible length of each text node.
    """

    text: str
    box: Element
    pieces: list[tuple[Element, int]]


@dataclass
class Page:
    """A parsed page, with ``blocks`` in document order and ``elements`` in pre-order, root first."""

    title: str = ""
    blocks: list[Block] = field(default_factory=list)
    elements: list[Element] = field(default_factory=list)


def parse_page(html: str | None) -> Page:
    """Parse a page into blocks, decoding character references and collapsing whitespace.

    A single ``<br>`` becomes a space, and two in a row start a new block. Null is treated as empty.
    """
    parser = _PageParser()
    html = (html or "").removeprefix("\N{BOM}")
    pos = 0
    while match := _MARKUP_PATTERN.search(html, pos):
        parser.text(html[pos : match.start()])
        (is_end, tag, attributes), pos = match.groups(), match.end()
        if tag is None:
            continue
        tag = tag.lower()
        if is_end:
            parser.end(tag)
        elif tag in _RAW_END_PATTERNS:
            content_start = pos
            pos = _RAW_END_PATTERNS[tag].search(html, pos).start()
            if tag == "title" and not parser.page.title:
                parser.page.title = " ".join(
                    _unescape_html(html[content_start:pos]).split()
                )
        else:
            parser.start(tag, attributes)
    parser.text(html[pos:])
    parser.close_from(0)
    return parser.page


def _unescape_html(text: str) -> str:
    """Decode character references, truncating decimal ones to eight significant digits.

    Python rejects integers with thousands of digits, and eight already exceed any code point.
    """
    if "&" not in text:
        return text
    return unescape(
        _LONG_CHAR_REF_PATTERN.sub(lambda match: f"&#0{match[1].lstrip('0')[:8]}", text)
    )


class _PageParser:
    def __init__(self):
        self.page = Page(elements=[Element("body", {}, None, None, 0)])
        self._open = list(self.page.elements)
        self._depths = {"body": [0]}
        self._texts = []
        self._pieces = []
        self._after_break = False

    def text(self, raw_text: str) -> None:
        if raw_text:
            self._texts.append(_unescape_html(raw_text))
            if visible_length := len(self._texts[-1].strip()):
                self._pieces.append((self._open[-1], visible_length))
                self._after_break = False

    def start(self, tag: str, attributes: str) -> None:
        # Custom element names contain a hyphen. Treat them as block-level unless they follow text
        # in the current block.
        is_block = tag in BLOCK_TAGS or ("-" in tag and not self._pieces)
        if is_block or (tag == "br" and self._after_break):
            self._finish_block()
        while tag in BLOCK_TAGS and self._box().tag in (
            "p",
            *_IMPLIED_END_TAGS.get(tag, ()),
        ):
            self.end(self._box().tag)
        if tag == "a":
            self.end(tag)
        elif tag == "br":
            self._texts.append(" ")
            self._after_break = True
        if tag not in _VOID_TAGS:
            parsed_attrs = {
                key.lower(): "".join(value)
                for key, *value in _ATTRIBUTE_PATTERN.findall(attributes)
            }
            block_ancestor = None if is_block else self._box()
            self._depths.setdefault(tag, []).append(len(self._open))
            self._open.append(
                Element(
                    tag,
                    parsed_attrs,
                    self._open[-1],
                    block_ancestor,
                    len(self.page.blocks),
                )
            )
            self.page.elements.append(self._open[-1])

    def end(self, tag: str) -> None:
        """Handle an end tag. Unmatched tags close no element, and inline tags never close a block."""
        if tag == "p":
            self._finish_block()
        if tag not in _VOID_TAGS and (depths := self._depths.get(tag)):
            if self._open[depths[-1]].box in (None, self._box()):
                self.close_from(depths[-1])

    def close_from(self, depth: int) -> None:
        if self._open[depth].box is None:
            self._finish_block()
        while len(self._open) > depth:
            element = self._open.pop()
            element.beyond = len(self.page.blocks)
            self._depths[element.tag].pop()

    def _box(self) -> Element:
        return self._open[-1].box or self._open[-1]

    def _finish_block(self) -> None:
        if self._pieces:
            text = " ".join("".join(self._texts).split())
            self.page.blocks.append(Block(text, self._box(), self._pieces))
        self._texts, self._pieces, self._after_break = [], [], False
