"""Fault-tolerant HTML parser that produces an element tree and a sequence of text blocks."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape


def _tag_set(text: str) -> frozenset[str]:
    return frozenset(text.split())


# Element categories from the HTML standard.
HEADINGS = _tag_set("h1 h2 h3 h4 h5 h6")
VOID_TAGS = _tag_set(
    "area base br col embed hr img input link meta param source track wbr"
)
RAW_TEXT_TAGS = _tag_set("iframe noembed noframes noscript script style textarea title")
NON_TEXT_TAGS = _tag_set(
    "audio button canvas datalist math object select svg template video"
)
BLOCK_TAGS = HEADINGS | _tag_set(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup hr legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul"
)

# For elements with an optional end tag: (open tags that the start tag implicitly closes, scope boundary tags).
_CELL_CLOSE_RULE = _tag_set("td th"), _tag_set("table tr")
_DEFINITION_CLOSE_RULE = _tag_set("dd dt"), _tag_set("dl")
_IMPLICIT_CLOSE_RULES = {
    "li": (_tag_set("li"), _tag_set("menu ol ul")),
    "tr": (_tag_set("tr"), _tag_set("table")),
    **dict.fromkeys(("td", "th"), _CELL_CLOSE_RULE),
    **dict.fromkeys(("dd", "dt"), _DEFINITION_CLOSE_RULE),
    **dict.fromkeys(HEADINGS, (HEADINGS, BLOCK_TAGS - HEADINGS)),
}

# Matches a comment, declaration or tag, even if truncated. Captures a tag's closing slash, name and attributes.
_TAG = re.compile(
    r"<(?:!--.*?(?:-->|\Z)|[!?][^>]*+>?|(/?)([a-z][^\s/>]*+)"
    r"""((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?)""",
    re.IGNORECASE | re.DOTALL,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_RAW_TEXT_END = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.IGNORECASE) for name in RAW_TEXT_TAGS
}
_OVERLONG_REFERENCE = re.compile(r"&#\d{100,};?")


@dataclass(eq=False, slots=True)
class Element:
    """An HTML element spanning the page's blocks from index `first` to `end` (exclusive)."""

    tag: str
    attributes: dict[str, str]
    parent: Element | None
    depth: int
    first: int
    end: int = 0
    is_link: bool = False
    is_unseen: bool = False
    box: Element | None = None
    """The nearest block-level ancestor, or the element itself if it is block-level."""


@dataclass(slots=True)
class Block:
    """Text delimited by block-level tags or double line breaks, with the element that contains all of it."""

    text: str
    element: Element
    link_chars: int

    @property
    def prose_chars(self) -> int:
        """The number of characters outside links."""
        return max(len(self.text) - self.link_chars, 0)

    @property
    def is_headline(self) -> bool:
        """Whether the block is an `h1` without link text. A linked `h1` is typically a site name or teaser."""
        return self.element.box.tag == "h1" and not self.link_chars


def parse_page(html: str) -> tuple[list[Element], list[Block]]:
    """Parse HTML into its elements (parents first) and visible text blocks (in document order).

    Character references are decoded and whitespace within a block is collapsed. Unclosed tags are
    closed with their parent, unmatched end tags are ignored, and nesting depth is unlimited.
    """
    parser, position = _PageParser(), 0
    while tag_match := _TAG.search(html, position):
        parser.text(html[position : tag_match.start()])
        position = tag_match.end()
        is_end_tag = tag_match[1]
        name = (tag_match[2] or "").lower()
        attributes = tag_match[3]
        if name in ("", "html", "head", "body"):
            continue
        if is_end_tag:
            parser.close(name)
        elif name in RAW_TEXT_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else _RAW_TEXT_END[name].search(html, position).end()
            )
        else:
            parser.open(name, attributes)
    parser.text(html[position:])
    return parser.finish()


class _PageParser:
    def __init__(self):
        root = Element("body", {}, None, 0, 0)
        root.box = root
        self.elements, self.blocks = [root], []
        self._open = [root]
        self._open_tags = Counter()
        self._after_break = False
        self._pieces = []
        self._link_chars = 0
        self._holder = None

    def text(self, raw_text: str) -> None:
        current = self._open[-1]
        if not raw_text or current.is_unseen:
            return
        fragment = (
            unescape(_OVERLONG_REFERENCE.sub("�", raw_text))
            if "&" in raw_text
            else raw_text
        )
        self._pieces.append(fragment)
        if fragment.strip():
            self._link_chars += (
                len(" ".join(fragment.split())) if current.is_link else 0
            )
            self._holder = current if self._holder in (None, current) else current.box
            self._after_break = False

    def open(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            if self._open_tags["p"]:
                self.close("p")
            self._close_sibling(tag)
        if tag == "br":
            self._break_line()
        if tag in VOID_TAGS or (
            raw_attributes.endswith("/") and tag not in BLOCK_TAGS and tag != "a"
        ):
            return
        attributes = {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE.findall(raw_attributes)
        }
        is_hidden = "hidden" in attributes or bool(
            _INVISIBLE_STYLE.search(attributes.get("style", ""))
        )
        parent = self._open[-1]
        element = Element(tag, attributes, parent, len(self._open), len(self.blocks))
        element.is_link = parent.is_link or (tag == "a" and "href" in attributes)
        element.is_unseen = parent.is_unseen or is_hidden or tag in NON_TEXT_TAGS
        element.box = element if tag in BLOCK_TAGS else parent.box
        self.elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
        while self._open_tags[tag] and self._pop().tag != tag:
            pass

    def finish(self) -> tuple[list[Element], list[Block]]:
        while self._open:
            self._pop()
        return self.elements, self.blocks

    def _break_line(self) -> None:
        if self._after_break:
            self._end_block()
        self._pieces.append(" ")
        self._after_break = True

    def _close_sibling(self, tag: str) -> None:
        closable, boundaries = _IMPLICIT_CLOSE_RULES.get(tag, ((), ()))
        if any(self._open_tags[name] for name in closable):
            nearest_tag = next(
                element.tag
                for element in reversed(self._open)
                if element.tag in closable | boundaries
            )
            if nearest_tag in closable:
                self.close(nearest_tag)

    def _pop(self) -> Element:
        element = self._open.pop()
        if element.box is element:
            self._end_block()
        element.end = len(self.blocks)
        self._open_tags[element.tag] -= 1
        return element

    def _end_block(self) -> None:
        if self._holder:
            self.blocks.append(
                Block(
                    " ".join("".join(self._pieces).split()),
                    self._holder,
                    self._link_chars,
                )
            )
        self._pieces, self._link_chars, self._holder = [], 0, None
