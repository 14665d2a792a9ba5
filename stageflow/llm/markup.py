"""Fault-tolerant HTML parsing into a tree of block elements and their text blocks."""

import re
from collections import defaultdict
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tags grouped by structural role.
PARAGRAPH_TAGS = frozenset(
    "address caption dd dt figcaption h1 h2 h3 h4 h5 h6 legend li p pre summary".split()
)
_CONTAINER_TAGS = frozenset(
    "article aside blockquote center details dialog div dl fieldset figure footer form header hgroup main menu nav ol"
    " section table tbody td tfoot th thead tr ul".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas datalist iframe noembed noframes noscript object script select style svg template textarea"
    " title video".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed frame hr img input link meta param source track wbr".split()
)
_BLOCK_TAGS = PARAGRAPH_TAGS | _CONTAINER_TAGS
# Tags with an optional end tag, mapped to (open tags they implicitly close, ancestor tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
    "a": (("a",), ()),
}
_OVERLONG_CHARREF_PATTERN = re.compile(r"&#(\d{100,});?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element. ``[first, end)`` is the index range of its text blocks, in document order."""

    tag: str
    attributes: dict[str, str | None]
    parent: "Element | None"
    first: int
    end: int = 0


@dataclass(frozen=True, slots=True)
class TextBlock:
    """Text between two block boundaries, with its innermost enclosing block element and link character count."""

    text: str
    element: Element
    link_chars: int


def parse_html(
    html: str, should_skip: Callable[[str, dict], bool]
) -> tuple[list[Element], list[TextBlock]]:
    """Parse HTML into elements (root first, parents before children) and non-empty text blocks.

    Text inside an inline element is excluded from its block if ``should_skip(tag, attributes)`` returns True.
    """
    parser = _BlockParser(should_skip)
    # Sanitize unknown marked sections and overlong numeric character references, which make HTMLParser raise.
    html = _OVERLONG_CHARREF_PATTERN.sub(
        lambda match: f"&#{match[1].lstrip('0')[:8] or 0};", html.replace("<![", "<!-[")
    )
    parser.feed(html)
    parser.close()
    parser.close_from(0)
    return parser.elements, parser.blocks


class _BlockParser(HTMLParser):
    def __init__(self, should_skip: Callable[[str, dict], bool]):
        super().__init__()
        root = Element("body", {}, None, 0)
        self.elements, self.blocks = [root], []
        self._is_skipped = should_skip
        # Stack of open elements: (tag, innermost block element, whether its text is excluded).
        self._open: list[tuple[str, Element, bool]] = [("", root, False)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._parts: list[str] = []
        self._link_chars = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("br", "hr"):
            self._parts.append(" ")
        if tag in _VOID_TAGS or tag in ("html", "head", "body"):
            return
        if tag in _BLOCK_TAGS:
            self._end_nearest(("p",), _NON_TEXT_TAGS)
        if tag in _IMPLIED_END_TAGS:
            self._end_nearest(*_IMPLIED_END_TAGS[tag])
        _, element, is_excluded = self._open[-1]
        if tag in _BLOCK_TAGS:
            self._end_block()
            element = Element(tag, dict(attrs), element, len(self.blocks))
            self.elements.append(element)
        else:
            is_excluded = (
                is_excluded
                or tag in _NON_TEXT_TAGS
                or self._is_skipped(tag, dict(attrs))
            )
        self._depths[tag].append(len(self._open))
        self._open.append((tag, element, is_excluded))

    def handle_endtag(self, tag: str) -> None:
        if tag == "br":
            self._parts.append(" ")
        elif not self._depths.get(tag):
            if tag == "p":
                self._end_block()
        elif (
            tag in _BLOCK_TAGS
            or tag in _NON_TEXT_TAGS
            or self._open[self._depths[tag][-1]][1] is self._open[-1][1]
        ):
            self.close_from(self._depths[tag][-1])
        else:
            # Misnested tags: an inline element closes inside a descendant block, so keep the block open.
            depth = self._depths[tag].pop()
            self._open[depth] = ("", self._open[depth][1], self._open[depth - 1][2])

    def handle_data(self, data: str) -> None:
        if not self._open[-1][2]:
            self._parts.append(data)
            self._link_chars += (
                len(" ".join(data.split())) if self._depths.get("a") else 0
            )

    def close_from(self, depth: int) -> None:
        """Close the open element at ``depth`` and all of its descendants."""
        while len(self._open) > depth:
            tag, element, _ = self._open[-1]
            if tag in _BLOCK_TAGS or len(self._open) == 1:
                self._end_block()
                element.end = len(self.blocks)
            self._open.pop()
            if tag:
                self._depths[tag].pop()

    def _end_nearest(self, tags: Iterable[str], scope_tags: Iterable[str]) -> None:
        if (depth := self._depth(tags)) and depth > self._depth(scope_tags):
            self.close_from(depth)

    def _depth(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths.get(tag)), default=0
        )

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.blocks.append(
                TextBlock(text, self._open[-1][1], min(self._link_chars, len(text)))
            )
        self._parts, self._link_chars = [], 0
