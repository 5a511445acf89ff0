"""Extract the visible text blocks of an HTML page, with the DOM position and role of each."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

from clausemill.llm.page_roles import (
    FURNITURE,
    BOILERPLATE_TAGS,
    HEADINGS,
    NAMED,
    Element,
    Label,
    assign_roles,
    is_inline_boilerplate,
    parse_label,
)

# Matches a comment, a tag (capturing its closing slash, name and attributes), or a declaration. Each may be truncated
# by the end of the page, which avoids rescanning. The standard library's parser raises or hangs on some malformed pages.
_MARKUP = re.compile(
    r"(?s)<!--(?:-?>|.*?(?:--!?>|\Z))"
    r"""|<(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+)>?"""
    r"|<[!?/][^>]*+>?"
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTE = re.compile(r"(?i)class|hidden|style")
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"(?i)</{tag}[\s/>]|\Z")
    for tag in ("script", "style", "textarea", "title")
}
_OVERSIZED_NUMERIC_REFERENCE = re.compile(r"&#([0-9]{20,})")

# HTML element categories.
_BLOCK_TAGS = (
    BOILERPLATE_TAGS
    | HEADINGS
    | frozenset(
        "address article blockquote body caption center dd details div dl dt fieldset figcaption figure form header hgroup "
        "hr legend li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
    )
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset(
    "audio button iframe noscript object script select style svg template textarea title video".split()
)
# The open elements that each block-level start tag implicitly closes.
_IMPLIED_END_TAGS = dict.fromkeys(_BLOCK_TAGS, ("p",)) | {
    "dd": ("p", "dd", "dt"),
    "dt": ("p", "dd", "dt"),
    "li": ("p", "li"),
    "td": ("p", "td", "th"),
    "th": ("p", "td", "th"),
    "tr": ("p", "td", "th", "tr"),
}

_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LINK_SHARE = 0.8
_RANKS = {"h1": 2, "p": 1}

# Text visibility states. Inline boilerplate hides only the text of its own block.
_SHOWN, _IN_INLINE_FURNITURE, _HIDDEN = range(3)

# Start tags repeat across the pages of a host, so parsed tags are cached, subject to these size limits.
_KNOWN_TAGS, _KNOWN_TAG_LENGTH = 20_000, 400
_tag_cache: dict[tuple[str, str], tuple[Label | None, int]] = {}


class Block(NamedTuple):
    """A block of `text` with its `role` and its `slot`, a hash of the tags and classes on its DOM path.

    `depth` is the length of that path, and `shared_depth` is the length of the prefix shared with the previous
    block's path. `rank` is 2 for a title, 1 for a paragraph and 0 otherwise.
    """

    text: str
    role: int
    slot: int
    depth: int
    shared_depth: int
    rank: int


def page_blocks(html: str) -> list[Block]:
    """Return the visible text blocks in document order, classified by role."""
    parser = _PageParser(html)
    assign_roles(parser.elements)
    blocks, previous = [], parser.elements[0]
    for text, element, is_link in parser.blocks:
        role = FURNITURE if is_link else element.role
        rank = _RANKS.get(element.tag, 0)
        blocks.append(
            Block(
                text,
                role,
                element.slot,
                element.depth,
                _shared_depth(previous, element),
                rank,
            )
        )
        previous = element
    return blocks


def block_texts(html: str) -> list[str]:
    """Return the same texts as `page_blocks`, skipping role classification."""
    return [text for text, _, _ in _PageParser(html).blocks]


class _PageParser:
    """Lenient HTML parser that collects block elements and their text, closing any unclosed elements."""

    def __init__(self, html: str):
        self.elements = [Element(Label(""))]
        self.blocks = []
        self._open = [("", self.elements[0], _SHOWN)]
        self._open_tags = defaultdict(int)
        self._texts = []
        self._linked = 0
        self._after_break = False
        self._read(html.removeprefix("\N{BYTE ORDER MARK}"))

    def _read(self, html: str) -> None:
        # Python rejects integers with thousands of digits. Truncate to nine, which is still outside the Unicode range.
        html = _OVERSIZED_NUMERIC_REFERENCE.sub(
            lambda match: f"&#0{match[1].lstrip('0')[:9]}", html
        )
        position = 0
        while markup := _MARKUP.search(html, position):
            if position < markup.start():
                self._add_text(html[position : markup.start()])
            position, (is_end, name, attributes) = markup.end(), markup.groups()
            if not name:
                continue
            tag = name.lower()
            if not is_end:
                self._start(tag, attributes)
            if is_end or attributes.endswith("/"):
                self._end(tag)
            elif tag in _RAW_TEXT_ENDS:
                position = _RAW_TEXT_ENDS[tag].search(html, position).start()
        self._add_text(html[position:])
        self._end_block()

    def _start(self, tag: str, attributes: str) -> None:
        if is_block := tag in _BLOCK_TAGS:
            self._end_block()
            while (open_tag := self._open[-1][1].tag) in _IMPLIED_END_TAGS[tag]:
                self._end(open_tag)
        elif tag == "br":
            if self._after_break:
                self._end_block()
            self._texts.append(" ")
            self._after_break = True
        if tag in _VOID_TAGS:
            return
        _, element, hide_level = self._open[-1]
        label, tag_hide_level = _parse_tag(
            tag,
            attributes if is_block or _RELEVANT_ATTRIBUTE.search(attributes) else "",
        )
        if label:
            self.elements.append(element := Element(label, element))
            if hide_level == _IN_INLINE_FURNITURE:
                element.mark, hide_level = max(element.mark, NAMED), _SHOWN
        if tag_hide_level > hide_level and (
            tag_hide_level == _HIDDEN
            or not (self._open_tags["pre"] or self._open_tags["code"])
        ):
            hide_level = tag_hide_level
        self._open.append((tag, element, hide_level))
        self._open_tags[tag] += 1

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_block()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open[-1][0]
            if self._texts and closed_tag in _BLOCK_TAGS:
                self._end_block()
            self._open.pop()
            self._open_tags[closed_tag] -= 1

    def _add_text(self, text: str) -> None:
        if self._open[-1][2] == _SHOWN:
            self._texts.append(text := unescape(text))
            self._linked += len(text.strip()) if self._open_tags["a"] else 0
            self._after_break &= text.isspace()

    def _end_block(self) -> None:
        if not self._texts:
            return
        text = "".join(self._texts)
        if text := (
            text.strip()
            if text.isprintable() and "  " not in text
            else " ".join(text.split())
        ):
            element = self._open[-1][1]
            is_link = (
                self._linked >= _LINK_SHARE * len(text)
                and element.tag != "p"
                and element.tag not in HEADINGS
            )
            element.add_block(text, is_link)
            self.blocks.append((text, element, is_link))
        self._texts, self._linked, self._after_break = [], 0, False


def _parse_tag(tag: str, attributes: str) -> tuple[Label | None, int]:
    """Return a start tag's label (None for non-block elements) and the visibility state of its contents."""
    if cached := _tag_cache.get((tag, attributes)):
        return cached
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    label = parse_label(tag, values) if tag in _BLOCK_TAGS else None
    if (
        tag in _HIDDEN_TAGS
        or "hidden" in values
        or _HIDING_STYLE.search(values.get("style", ""))
    ):
        hide_level = _HIDDEN
    else:
        hide_level = (
            _IN_INLINE_FURNITURE
            if not label and is_inline_boilerplate(values.get("class", ""))
            else _SHOWN
        )
    if len(_tag_cache) >= _KNOWN_TAGS:
        _tag_cache.clear()
    if len(attributes) <= _KNOWN_TAG_LENGTH:
        _tag_cache[tag, attributes] = label, hide_level
    return label, hide_level


def _shared_depth(left: Element, right: Element) -> int:
    while left.slot != right.slot:
        left, right = (
            (left.parent, right) if left.depth > right.depth else (left, right.parent)
        )
    return left.depth
