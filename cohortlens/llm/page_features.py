"""Extract structural features for each token of an HTML page, ignoring its wording. No classification is done here.

Features cover the tags and id/class words of a token's ancestors, its position relative to the main content element
(the core, which holds the title and lead), and block statistics: length, link density and the container's text volume.
An id/class word is a different feature on a main content element, a page section, an anchor and an inline element,
because "comments-open" on an article, "related-work" on a section and "comment" in a code listing are all main content.
"""

from __future__ import annotations

from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import cache
from itertools import accumulate, pairwise

from cohortlens.llm.html_tokens import BLOCK_TAGS, Element, Token, tokenize

Features = tuple[str, ...]

# Block tags that structure text rather than page layout. A token's container is its nearest layout block.
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup li ol p pre table tbody td tfoot
    th thead tr ul""".split()
)
_CONTAINER_TAGS = BLOCK_TAGS - _TEXT_BLOCK_TAGS - {"html", "body"}
_ANCHOR_TARGET_TAGS = frozenset("h1 h2 h3 h4 h5 h6 section".split())

# The lead is the first text run with at least this many words, preferring one after the title.
_LEAD_WORDS = 12

# Maximum number of features a token inherits from its nearest ancestors. Keeps run time linear for deep nesting.
_MAX_MARKS = 64


def _block_starts(tokens: Iterable[Token]) -> Iterator[bool]:
    """Yield whether each token is a block tag or a repeated ``<br>``. A single ``<br>`` counts as whitespace."""
    after_break = False
    for token in tokens:
        yield token.tag in BLOCK_TAGS or (token.tag == "br" and after_break)
        after_break = token.tag == "br" or (after_break and not token.text.strip())


def _prefix_features(prefix: str, words: Iterable[str]) -> list[str]:
    return [f"{prefix} {word}" for word in words]


def _word_count_bucket(word_count: int) -> int:
    return bisect_right((1, 4, 8, 16, 32, 64, 128), word_count)


def _ratio_bucket(count: int, total: int) -> int:
    return bisect_right((0.01, 0.15, 0.35, 0.6, 0.9), count / max(total, 1))


class Page:
    """A tokenized HTML page, with the block index, word count and ``features`` of each of its ``tokens``."""

    def __init__(self, markup: str | None):
        self._root = Element()
        self.tokens = list(tokenize(markup or "", self._root))
        self.blocks = list(accumulate(_block_starts(self.tokens)))
        self.sizes = [len(token.text.split()) for token in self.tokens]
        self._elements = list(
            dict.fromkeys(
                token.element for token in self.tokens if token.element.parent
            )
        )
        self._plain = defaultdict(int)
        self._linked = defaultdict(int)
        self._titles = defaultdict(int)
        self._has_blocks, self._has_lead = set(), set()
        self._measure()
        self.features = list(self._features())

    def _measure(self) -> None:
        """Count non-link, link and title words per subtree, and record which elements contain blocks or the lead."""
        for token, size in zip(self.tokens, self.sizes):
            (self._linked if token.element.in_link else self._plain)[
                token.element
            ] += size
        last_h1_index = max(
            (index for index, token in enumerate(self.tokens) if token.tag == "h1"),
            default=0,
        )
        lead_candidates = [
            index for index, size in enumerate(self.sizes) if size >= _LEAD_WORDS
        ]
        if lead_candidates:
            self._has_lead.add(
                self.tokens[
                    min(lead_candidates, key=lambda index: index < last_h1_index)
                ].element
            )
        for element in reversed(self._elements):
            if element.name == "h1":
                self._titles[element] = self._plain[element]
            for counts in (self._plain, self._linked, self._titles):
                counts[element.parent] += counts[element]
            if element.name in BLOCK_TAGS or element in self._has_blocks:
                self._has_blocks.add(element.parent)
            if element in self._has_lead:
                self._has_lead.add(element.parent)

    def is_large(self, element: Element) -> bool:
        """Return whether the element contains more than half of the page's non-link words."""
        return 2 * self._plain[element] > self._plain[self._root]

    def is_titled(self, element: Element) -> bool:
        """Return whether the element contains non-link text both inside and outside an ``<h1>``."""
        return 0 < self._titles[element] < self._plain[element]

    def _divides(self, element: Element) -> bool:
        """Return whether the element is a container. A table cell counts if it holds blocks, as in a layout table."""
        return (
            element in self._has_blocks
            if element.name == "td"
            else element.name in _CONTAINER_TAGS
        )

    def _standing(self, element: Element) -> str:
        """Return the element's role. Main content ("story") needs two of: most of the words, a title, and the lead."""
        if element.name not in BLOCK_TAGS and element not in self._has_blocks:
            return "inline"
        is_large = self.is_large(element)
        is_titled = self.is_titled(element)
        if (
            is_large + is_titled + (element in self._has_lead or not self._has_lead)
            >= 2
        ):
            return "story"
        return "titled" if is_titled else "large" if is_large else "part"

    def _marks(self, element: Element, role: str) -> list[str]:
        """Return the element's own features. Anchor ids are title slugs, so only the first and last word are used."""
        tag = f"<{element.name}>"
        prefix = "part" if role == "large" else role
        if element.name in ("html", "body"):
            return []
        features = [tag, f"{tag} {prefix}"] if self._divides(element) else [tag]
        features += ["hidden"] * element.is_hidden
        if role == "story" and self.is_titled(element):
            # Skip ids and classes on main content wrappers: names like "has-sidebar" describe the page as a whole.
            return features
        ids = element.id_words
        prefix = "part" if role == "titled" else prefix
        if element.name in _ANCHOR_TARGET_TAGS:
            return (
                features
                + _prefix_features("anchor", ids[:1])
                + _prefix_features("anchor on", ids[-1:])
                + _prefix_features(prefix, element.class_words)
            )
        return features + _prefix_features(prefix, ids + element.class_words)

    def _features(self) -> Iterator[Features]:
        root = self._root
        roles = {element: self._standing(element) for element in self._elements}
        candidates = [
            element
            for element in self._elements
            if roles[element] == "story" and self._divides(element)
        ]
        core = max(reversed([root, *candidates]), key=self.is_titled)
        path_features = {root: ()}
        containers = {root: root}
        groups = {root: None}
        depths = {core: 0}
        for element in self._elements:
            parent = element.parent
            is_container = self._divides(element)
            own_features = self._marks(element, roles[element])
            path_features[element] = tuple(
                dict.fromkeys([*own_features, *path_features[parent]])
            )[:_MAX_MARKS]
            containers[element] = element if is_container else containers[parent]
            groups[element] = (
                None
                if is_container
                else groups[parent] or (element if element.name in BLOCK_TAGS else None)
            )
            if parent in depths:
                depths[element] = min(depths[parent] + is_container, 2)

        block_words = defaultdict(int)
        link_words = defaultdict(int)
        prose_words = defaultdict(int)
        prose_blocks = defaultdict(list)
        for token, block, size in zip(self.tokens, self.blocks, self.sizes):
            block_words[block] += size
            if token.element.in_link:
                link_words[block] += size
            elif size:
                prose_words[containers[token.element]] += size
                prose_blocks[containers[token.element]].append(block)

        prominent = [
            element
            for element in self._elements
            if roles[element] in ("story", "titled", "large")
        ]
        prominent_tags = sorted(
            {f"<{element.name}>" for element in prominent if self._divides(element)}
        )[:_MAX_MARKS]
        core_label = f"{'titled' if self.is_titled(core) else 'untitled'} {'page' if core is root else 'core'}"

        @cache
        def get_context_features(element: Element) -> Features:
            container = containers[element]
            path_text = "".join(path_features[element])
            group = groups[element] or container
            word_count = prose_words[container]
            link_density = _ratio_bucket(
                self._linked[group], self._linked[group] + self._plain[group]
            )
            return (
                *path_features[element],
                *(f"beside {tag}" for tag in prominent_tags if tag not in path_text),
                f"{core_label} depth {depths.get(element)}",
                f"directly in <{container.name}>{' titled' * self.is_titled(container)}",
                f"container share {_ratio_bucket(word_count, self._plain[root])} words {_word_count_bucket(word_count)}",
                f"group links {link_density} words {_word_count_bucket(self._linked[group])}",
            )

        # Main content may continue in the core's next sibling with no id or class. Notices there are usually shorter.
        siblings = [
            element for element in self._elements if element.parent is core.parent
        ]
        continuations = [
            curr
            for prev, curr in pairwise(siblings)
            if prev is core and not curr.id_words + curr.class_words
        ]
        for token, block, size in zip(self.tokens, self.blocks, self.sizes):
            if not token.tag and not size:
                yield ()
                continue
            container_blocks = prose_blocks[containers[token.element]] or [block]
            neighbour_flags = (
                f"{container_blocks[0] < block:d}{block < container_blocks[-1]:d}"
            )
            if block_words[block]:
                length, link_density = _word_count_bucket(
                    block_words[block]
                ), _ratio_bucket(link_words[block], block_words[block])
                prefix = (
                    "sequel" if containers[token.element] in continuations else "text"
                )
                yield (
                    *get_context_features(token.element),
                    "text",
                    f"{prefix} words {length}",
                    f"links {link_density} {neighbour_flags}",
                )
            else:
                yield (
                    *get_context_features(token.element),
                    f"markup {neighbour_flags}",
                )
