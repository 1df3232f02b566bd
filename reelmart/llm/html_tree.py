"""Parse HTML into flat element and text block lists, tolerating deep or malformed markup."""

import re
from collections import Counter, defaultdict
from html.parser import HTMLParser

# Void elements have no content. Block-level elements start a new text block.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
BLOCK_TAGS = HEADING_TAGS | frozenset(
    """address article aside blockquote caption center dd details dialog div dl dt fieldset
    figcaption figure footer form header hgroup hr legend li main menu nav ol p pre section summary
    table tbody td tfoot th thead tr ul""".split()
)

# Maps a start tag to the open blocks it implicitly closes. Any block also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    **dict.fromkeys(["dd", "dt"], {"dd", "dt"}),
    **dict.fromkeys(["td", "th"], {"td", "th"}),
    "tr": {"td", "th", "tr"},
    **dict.fromkeys(["tbody", "tfoot"], {"td", "th", "tr", "thead", "tbody"}),
    **dict.fromkeys([*HEADING_TAGS, "p"], HEADING_TAGS),
}

# These tags may be omitted or misplaced, so the root element represents all three.
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

_OVERLONG_CHAR_REFERENCE = re.compile(r"&#[0-9]{100,};?")


class Element:
    """An HTML element, with statistics and flags populated by `html_text`."""

    def __init__(
        self, tag: str, attributes: dict[str, str | None], parent: "Element | None"
    ):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.depth = parent.depth + 1 if parent else 0
        self.block = parent.block if parent and tag not in BLOCK_TAGS else self
        self.in_link = bool(parent) and (
            parent.in_link or (tag == "a" and "href" in attributes)
        )
        self.article = parent and (
            parent.article or (self if tag == "article" else None)
        )
        self.chars = self.link_chars = 0
        self.points: Counter[int] = Counter()
        self.has_title = self.has_main = self.has_prose = self.dropped = self.kept = (
            False
        )


class Page(HTMLParser):
    """A parsed HTML page.

    `elements` is in document order, root first. Each item in `blocks` is a list of (element, text).
    """

    def __init__(self, html: str):
        super().__init__()
        self._current = Element("body", {}, None)
        self._open = defaultdict(list)
        self._after_break = False
        self.elements = [self._current]
        self.blocks = [[]]
        self.feed(_OVERLONG_CHAR_REFERENCE.sub("\ufffd", html.removeprefix("\ufeff")))
        self.close()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                self._current.block.tag == "p"
                or self._current.block.tag in tags_to_close
            ):
                self._close(self._current.block)
            self._end_block()
        elif tag == "br":
            self._break_line()
        elif tag == "a":
            self.handle_endtag(tag)
        if tag not in VOID_TAGS and tag not in _DOCUMENT_TAGS:
            self._current = Element(tag, dict(attrs), self._current)
            self._open[tag].append(self._current)
            self.elements.append(self._current)

    def handle_endtag(self, tag: str) -> None:
        """Close an element, ignoring unmatched tags and inline tags that would close a block."""
        if not self._open[tag]:
            return
        element = self._open[tag][-1]
        if tag in BLOCK_TAGS:
            self._close(element)
            self._end_block()
        elif element.depth > self._current.block.depth:
            self._close(element)

    def handle_data(self, data: str) -> None:
        self.blocks[-1].append((self._current, data))
        self._after_break = self._after_break and data.isspace()

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse `<![...>` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def _break_line(self) -> None:
        """Treat a single line break as whitespace, and end the block on two consecutive breaks."""
        if self._after_break:
            self._end_block()
        self.blocks[-1].append((self._current, " "))
        self._after_break = True

    def _end_block(self) -> None:
        if self.blocks[-1]:
            self.blocks.append([])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._current = self._open[self._current.tag].pop().parent
