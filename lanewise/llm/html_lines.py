"""Extract lines of text from HTML using the standard library's event-based parser.

No DOM tree is built. Each element is stored only as the range of lines it covers, so parsing cost
stays linear in the input size even for malformed or deeply nested markup.
"""

import re
from collections import Counter
from dataclasses import dataclass, field
from html.parser import HTMLParser

# HTML tags, grouped by their role in text extraction.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
CONTAINER_TAGS = frozenset(
    "article aside body center div footer form header main nav section td".split()
)
BLOCK_TAGS = HEADING_TAGS.union(
    CONTAINER_TAGS,
    """address blockquote br caption dd details dialog dl dt fieldset figcaption figure hgroup hr
    legend li menu ol p pre search summary table tbody tfoot th thead tr ul""".split(),
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
HIDDEN_TAGS = frozenset(
    """audio button canvas iframe noembed noframes noscript object script select style svg template
    textarea title video""".split()
)

# Maps each start tag to the open elements it implicitly closes.
IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Element:
    """A block element covering the line range ``[first, stop)``.

    ``names`` holds its class, id, role and itemprop values. ``region`` is the nearest container:
    the element itself or an ancestor.
    """

    tag: str
    names: str
    first: int
    parent: "Element | None" = field(default=None, repr=False)
    region: "Element | None" = field(default=None, repr=False)
    stop: int = 0


@dataclass(frozen=True)
class Line:
    """The text between two block boundaries, with a count of start tags since the previous line."""

    text: str
    link_chars: int
    tags: int
    block: Element


class LineReader(HTMLParser):
    """Collects a page's visible ``lines`` and its block ``elements`` in document order."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        root = Element("html", "", 0)
        root.region = root
        self.lines: list[Line] = []
        self.elements = [root]
        self._block = root
        self._open_tags: list[str] = []
        self._open_counts: Counter[str] = Counter()
        self._hidden_from: int | None = None
        self._fragments: list[str] = []
        self._link_chars = 0
        self._tags = 0

    def read(self, html: str) -> "LineReader":
        """Parse a complete HTML document and return ``self``."""
        self.feed(html)
        self.close()
        self._end_line()
        while self._open_tags:
            self._pop()
        self._block.stop = len(self.lines)
        return self

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self._end_line()
            while tag != "br" and self._block.tag in (
                "p",
                *IMPLICITLY_CLOSED_BY.get(tag, ()),
            ):
                self.handle_endtag(self._block.tag)
        self._tags += 1
        if tag in VOID_TAGS:
            return

        attributes = {name: value or "" for name, value in attrs}
        if self._hidden_from is None and _is_hidden(tag, attributes):
            self._hidden_from = len(self._open_tags)
        is_non_link_anchor = tag == "a" and "href" not in attributes
        if not is_non_link_anchor or self._hidden_from is not None:
            self._open_tags.append(tag)
            self._open_counts[tag] += 1
        if tag in BLOCK_TAGS:
            names = " ".join(
                attributes.get(name, "") for name in ("class", "id", "role", "itemprop")
            )
            block = Element(tag, names.strip(), len(self.lines), self._block)
            block.region = block if tag in CONTAINER_TAGS else self._block.region
            self.elements.append(block)
            self._block = block

    def handle_endtag(self, tag: str) -> None:
        """Close the element and any open descendants. Unmatched end tags are ignored."""
        if tag in BLOCK_TAGS or tag in HIDDEN_TAGS or tag == "a":
            if self._open_counts[tag]:
                while self._pop() != tag:
                    pass
        else:
            # An inline tag left open across blocks must not close those blocks.
            while self._open_counts[tag] and self._open_tags[-1] not in BLOCK_TAGS:
                if self._pop() == tag:
                    break

    def handle_data(self, data: str) -> None:
        if self._hidden_from is None:
            self._fragments.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(" ".join(data.split()))

    def parse_marked_section(self, start: int, report: bool = True) -> int:
        """Skip ``<![...]>`` as a browser does. Older parsers raise an error on unknown keywords."""
        return self.parse_bogus_comment(start, report)

    def _pop(self) -> str:
        tag = self._open_tags.pop()
        self._open_counts[tag] -= 1
        if self._hidden_from == len(self._open_tags):
            self._hidden_from = None
        if tag in BLOCK_TAGS:
            self._end_line()
            self._block.stop = len(self.lines)
            self._block = self._block.parent
        return tag

    def _end_line(self) -> None:
        if text := " ".join("".join(self._fragments).split()):
            self.lines.append(Line(text, self._link_chars, self._tags, self._block))
            self._tags = 0
        self._fragments.clear()
        self._link_chars = 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether the element is hidden from the user.

    ``html`` and ``body`` always count as visible, since a script is expected to unhide them.
    """
    return tag not in ("html", "body") and (
        tag in HIDDEN_TAGS
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
