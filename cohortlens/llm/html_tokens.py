"""Tokenize HTML into a flat list of tags and text runs, each with the element that it belongs to.

The tokenizer runs in linear time and accepts any input. Unclosed and unmatched tags are handled much as in a browser.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

# HTML element categories.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html legend li main menu nav ol p pre section summary table tbody
    td tfoot th thead tr ul""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICIT_END_TAGS = frozenset("dd dt li td th tr".split())
_RAW_TEXT_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?", re.I)
    for name in "iframe script style textarea title".split()
}

_MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>?""",
    re.S,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
_HIDDEN_STYLE_PATTERN = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_DECIMAL_REFERENCE_PATTERN = re.compile(r"&#0*([0-9]{1,8})[0-9]*")
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")


@dataclass(slots=True, eq=False, repr=False)
class Element:
    """An HTML element, or the document root if unnamed. ``class_words`` also covers ``role`` and ``itemprop``."""

    name: str = ""
    parent: Element | None = None
    id_words: tuple[str, ...] = ()
    class_words: tuple[str, ...] = ()
    is_hidden: bool = False
    in_link: bool = False
    block_depth: int = 0


class Token(NamedTuple):
    """A start or end ``tag``, or a run of decoded ``text``."""

    tag: str | None
    text: str
    element: Element


def _decode_entities(text: str) -> str:
    """Decode HTML entities, truncating decimal references to eight significant digits.

    Python rejects integers with thousands of digits, and eight are enough to identify an invalid code point.
    """
    return html.unescape(_DECIMAL_REFERENCE_PATTERN.sub(r"&#\1", text))


def _split_identifiers(*names: str) -> tuple[str, ...]:
    return tuple(
        word.lower() for name in names for word in _NAME_WORD_PATTERN.findall(name)
    )


def _open_element(
    parent: Element, name: str, attribute_text: str, depth: int
) -> Element:
    element = Element(name, parent, in_link=parent.in_link or name == "a")
    element.block_depth = depth if name in BLOCK_TAGS else parent.block_depth
    if attrs := {
        key.lower(): value.strip("\"'")
        for key, value in _ATTRIBUTE_PATTERN.findall(attribute_text)
    }:
        element.id_words = _split_identifiers(attrs.get("id", ""))
        element.class_words = _split_identifiers(
            *(attrs[key] for key in ("class", "role", "itemprop") if key in attrs)
        )
        has_hidden_style = (
            _HIDDEN_STYLE_PATTERN.search(attrs.get("style", "").lower()) is not None
        )
        element.is_hidden = (
            has_hidden_style or "hidden" in attrs or attrs.get("aria-hidden") == "true"
        )
    return element


def tokenize(page: str, root: Element) -> Iterator[Token]:
    """Yield tokens in document order, skipping comments, declarations and raw text such as script, style and title."""
    stack = [root]
    open_counts = Counter()
    position = 0

    def close_element(name: str) -> Element:
        while True:
            closed = stack.pop()
            open_counts[closed.name] -= 1
            if closed.name == name:
                return closed

    while markup := _MARKUP_PATTERN.search(page, position):
        if markup.start() > position:
            yield Token(
                None, _decode_entities(page[position : markup.start()]), stack[-1]
            )
        position, (closing_slash, name, attribute_text) = markup.end(), markup.groups(
            ""
        )
        if not (name := name.lower()):
            continue
        if closing_slash:
            yield Token(
                name, "", close_element(name) if open_counts[name] else stack[-1]
            )
        elif name in _VOID_TAGS or (
            name not in BLOCK_TAGS and name != "a" and attribute_text.endswith("/")
        ):
            yield Token(name, " " if name == "br" else "", stack[-1])
        elif name in _RAW_TEXT_END_PATTERNS:
            end_tag = _RAW_TEXT_END_PATTERNS[name].search(page, position)
            position = end_tag.end() if end_tag else len(page)
        else:
            block_tag = stack[stack[-1].block_depth].name
            if name in BLOCK_TAGS and (
                block_tag == "p" or (block_tag == name and name in _IMPLICIT_END_TAGS)
            ):
                close_element(block_tag)
            stack.append(_open_element(stack[-1], name, attribute_text, len(stack)))
            open_counts[name] += 1
            yield Token(name, "", stack[-1])
    if position < len(page):
        yield Token(None, _decode_entities(page[position:]), stack[-1])
