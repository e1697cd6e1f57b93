"""An iterative, array-backed ternary search tree of integer sequences (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

ROOT = 0
_LOWER, _EQUAL, _HIGHER = range(3)


class TernaryTree:
    """A ternary search tree with one node per distinct prefix. The root represents the empty prefix.

    A node's middle link points to a binary search tree of the prefixes that extend it by one symbol, keyed by their
    last symbol (stored in ``symbols``). A link to ``ROOT`` acts as a null pointer.
    """

    def __init__(self) -> None:
        self.symbols = [-1]
        self._links = [ROOT] * 3

    def insert(self, sequence: Sequence[int]) -> int:
        """Insert any missing prefixes of ``sequence`` and return the node for the full sequence."""
        symbols = self.symbols
        links = self._links
        node = ROOT
        for symbol in sequence:
            link = 3 * node + _EQUAL
            while (node := links[link]) != ROOT and symbols[node] != symbol:
                link = 3 * node + (_LOWER if symbol < symbols[node] else _HIGHER)
            if node == ROOT:
                node = links[link] = len(symbols)
                symbols.append(symbol)
                links += (ROOT, ROOT, ROOT)
        return node

    def insert_sorted(self, sequences: Sequence[Sequence[int]]) -> list[int]:
        """Insert distinct, ascending sequences median-first to balance the tree, and return their nodes."""
        nodes = [ROOT] * len(sequences)
        ranges = [(0, len(sequences))]
        while ranges:
            start, stop = ranges.pop()
            if start < stop:
                median = (start + stop) // 2
                nodes[median] = self.insert(sequences[median])
                ranges += (start, median), (median + 1, stop)
        return nodes

    def walk(self) -> Iterator[tuple[int, int, int]]:
        """Yield (node, parent prefix node, lower/higher links traversed) for each non-root node, parents first."""
        links = self._links
        stack = [(self._links[_EQUAL], ROOT, 0)]
        while stack:
            node, parent, lateral_steps = stack.pop()
            if node != ROOT:
                yield node, parent, lateral_steps
                lower, equal, higher = links[3 * node : 3 * node + 3]
                stack += (
                    (higher, parent, lateral_steps + 1),
                    (equal, node, lateral_steps),
                    (lower, parent, lateral_steps + 1),
                )
