"""Classify the elements of an HTML page as boilerplate or article content based on their markup.

These heuristics cover only what cross-page repetition cannot detect, and a name alone never removes a page's main
text. An element with a boilerplate name that contains the main text is treated as a wrapper, and a name that merely
includes a boilerplate keyword, such as `market-share`, is ignored within running text.
"""

from __future__ import annotations

import re
import zlib
from typing import NamedTuple

FURNITURE, UNMARKED, ARTICLE = range(3)

# Strength of the boilerplate signal in an element's markup, from weakest to strongest.
PLAIN, HINTED, FORM, NAMED, TAGGED = range(5)

HEADINGS = frozenset(f"h{level}" for level in range(1, 7))
BOILERPLATE_TAGS = frozenset("aside dialog footer menu nav".split())

# Keywords in class names, IDs and roles that indicate boilerplate. Dynamic content differs from page to page, so it
# can only be detected by name.
_DYNAMIC_CONTENT_NAMES = frozenset(
    "ad ads advert advertisement adverts comment comments promo related replies reply sponsor sponsored".split()
)
_BOILERPLATE_NAMES = _DYNAMIC_CONTENT_NAMES | frozenset(
    "alert banner breadcrumb breadcrumbs complementary consent contentinfo cookie cookies dialog footer masthead menu "
    "modal nav navbar navigation newsletter notice pagination popup share sidebar social subscribe widget".split()
)
# Class names that describe an element's topic or context, such as `tag-social` and `has-sidebar`.
_DESCRIPTIVE_NAME = re.compile(r"\b(?:category|has|no|tag|with)-\S*")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_ARTICLE_TAGS = frozenset(["article", "main"])


class Label(NamedTuple):
    """The parsed start tag of a block element. `slot_name` combines the tag and the words in its class names."""

    tag: str
    slot_name: bytes = b""
    mark: int = PLAIN
    anchor: str = ""
    is_header: bool = False


def parse_label(tag: str, attributes: dict[str, str]) -> Label:
    """Parse the start tag of a block element. An ARIA role of `article` or `main` overrides the tag."""
    attributes = {} if tag == "body" else attributes
    classes = _DESCRIPTIVE_NAME.sub("", attributes.get("class", ""))
    role = attributes.get("role", "")
    anchor = "" if tag in HEADINGS else attributes.get("id", "")
    tag = role if role in _ARTICLE_TAGS else tag
    tag_mark = TAGGED if tag in BOILERPLATE_TAGS else FORM if tag == "form" else PLAIN
    mark = max(tag_mark, *map(_classify_name, [role, *classes.split()]))
    is_header = tag == "header" or "header" in _words(f"{classes} {anchor}")
    return Label(
        tag,
        " ".join([tag, *_NAME_WORD.findall(classes)]).encode(),
        mark,
        anchor,
        is_header,
    )


class Element:
    """A block element. Its `slot` is a hash of the tags and classes on its DOM path.

    `size` is its character count, and `content` is that count excluding links and boilerplate tags. `free_content`
    and `free_tags` cover only what it contains outside of elements marked as boilerplate.
    """

    slot = depth = size = content = free_content = 0
    has_own_paragraph = holds_paragraph = holds_title = holds_main = False
    article: Element | None = None
    role = UNMARKED

    def __init__(self, label: Label, parent: Element | None = None):
        self.tag, slot_name, self.mark, self.anchor, self.is_header = label
        self.parent, self.free_tags = parent, set()
        if parent:
            self.slot = zlib.crc32(slot_name, parent.slot)
            self.depth = parent.depth + 1

    def add_block(self, text: str, is_link: bool) -> None:
        """Record a direct child text block. A parent ID that matches a heading is a topic, not a boilerplate signal."""
        self.size += len(text)
        self.content += 0 if is_link else len(text)
        if self.tag in HEADINGS and self.parent.anchor:
            words = _words(self.parent.anchor)
            if words <= _words(text) and not words <= _BOILERPLATE_NAMES:
                self.parent.anchor = ""


def is_inline_boilerplate(classes: str) -> bool:
    """Return whether an inline element's classes mark it as dynamic boilerplate, such as an ad or a comment."""
    return any(
        words & _DYNAMIC_CONTENT_NAMES and words <= _BOILERPLATE_NAMES
        for words in map(_words, classes.split())
    )


def assign_roles(elements: list[Element]) -> None:
    """Assign roles in place. If the markup identifies an article, everything outside it is also boilerplate."""
    root, *descendants = elements
    _aggregate_sizes(root, descendants)
    _refine_marks(descendants)
    _mark_boilerplate(root, descendants)

    candidates = [
        element
        for element in descendants
        if element.tag in _ARTICLE_TAGS and element.role != FURNITURE
    ]
    article_roots = set(
        [
            element
            for element in candidates
            if element.tag == "article" and element.holds_title
        ]
        or [element for element in candidates if element.tag == "main" and element.size]
        or [element for element in candidates if 3 * element.size > root.size]
    )
    root.role = FURNITURE if article_roots else UNMARKED
    for element in descendants:
        if element.role != FURNITURE:
            element.role = ARTICLE if element in article_roots else element.parent.role
    _strip_headers(descendants)


def _words(name: str) -> set[str]:
    return set(map(str.lower, _NAME_WORD.findall(name)))


def _classify_name(name: str) -> int:
    if not name or (words := _words(name)).isdisjoint(_BOILERPLATE_NAMES):
        return PLAIN
    return (
        NAMED
        if words <= _BOILERPLATE_NAMES or words & _DYNAMIC_CONTENT_NAMES
        else HINTED
    )


def _aggregate_sizes(root: Element, descendants: list[Element]) -> None:
    for element in (root, *descendants):
        element.free_content = element.content
    for element in reversed(descendants):
        tag, parent = element.tag, element.parent
        element.holds_paragraph |= tag == "p" and element.size > 0
        element.holds_title |= tag == "h1"
        element.holds_main |= tag == "main"
        parent.size += element.size
        parent.content += 0 if element.mark == TAGGED else element.content
        parent.holds_paragraph |= element.holds_paragraph
        parent.holds_title |= element.holds_title
        parent.holds_main |= element.holds_main or (
            tag == "article" and element.holds_title
        )
    for element in descendants:
        if element.is_header and element.tag != "header":
            element.is_header = (
                not element.holds_main and 2 * element.content <= root.content
            )


def _refine_marks(descendants: list[Element]) -> None:
    """Clear weak signals within running text, and mark articles nested after another article's text as comments."""
    for element in descendants:
        parent = element.parent
        element.article = article = (
            parent if parent.tag in _ARTICLE_TAGS else parent.article
        )
        element.mark = max(element.mark, _classify_name(element.anchor))
        if element.mark == HINTED and (
            article or element.holds_paragraph or _has_running_text(parent)
        ):
            element.mark = PLAIN
        if element.tag == "p" and element.size:
            parent.has_own_paragraph = (article or parent).has_own_paragraph = True
        elif (
            article
            and element.tag == article.tag == "article"
            and article.has_own_paragraph
        ):
            element.mark = element.mark if element.holds_title else TAGGED


def _has_running_text(element: Element) -> bool:
    return element.has_own_paragraph and element.tag not in ("", "body")


def _mark_boilerplate(root: Element, descendants: list[Element]) -> None:
    for element in reversed(descendants):
        if element.size or element.tag in _ARTICLE_TAGS:
            element.free_tags.add(element.tag)
        if not element.mark and not element.is_header:
            _propagate_to_ancestor(element, element.parent)
    for element in descendants:
        if (
            element.mark
            and element.parent.role != FURNITURE
            and _is_wrapper(element, root)
        ):
            element.mark = PLAIN
            _propagate_to_ancestor(element, root)
        element.role = FURNITURE if element.mark else element.parent.role


def _propagate_to_ancestor(element: Element, ancestor: Element) -> None:
    ancestor.free_content += element.free_content
    ancestor.free_tags |= element.free_tags


def _is_wrapper(element: Element, root: Element) -> bool:
    """Return whether a marked element wraps the main text, based on its tags or the lack of an article elsewhere."""
    if element.holds_main or (element.holds_title and 2 * element.size > root.size):
        return True
    if (
        element.mark == TAGGED
        or root.free_tags & _ARTICLE_TAGS
        or 2 * element.content <= root.content
    ):
        return False
    if element.mark != NAMED or (
        "article" in element.free_tags and root.free_tags.isdisjoint(HEADINGS)
    ):
        return True
    return (
        element.holds_paragraph
        and "p" not in root.free_tags
        and 5 * root.free_content < element.content
    )


def _strip_headers(descendants: list[Element]) -> None:
    """Mark headers as boilerplate, except for the headings and paragraphs of headers within the main text."""
    in_main_text: dict[Element, bool] = {}
    for element in descendants:
        if element.parent in in_main_text:
            in_main_text[element] = in_main_text[element.parent]
        elif element.is_header:
            in_main_text[element] = element.role == ARTICLE or _has_running_text(
                element.parent
            )
    for element, is_main_text in in_main_text.items():
        if not (is_main_text and (element.tag == "p" or element.tag in HEADINGS)):
            element.role = FURNITURE
