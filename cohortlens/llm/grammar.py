"""Re-Pair compression of one shard of token ids (Larsson and Moffat, 1999), with random access.

The most frequent pairs of adjacent symbols are repeatedly replaced with new symbols. Each pass replaces many pairs
at once. Where two occurrences overlap, the more frequent pair takes priority, as it would in sequential replacement.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from cohortlens.llm.batches import hash_slots, lengths_to_offsets, concat_ranges

# Number of symbols between sparse index entries, which let a read start near its first id.
INDEX_INTERVAL = 512

# A rule costs two symbols and a length, so it needs at least this many uses to save space.
MIN_PAIR_FREQUENCY = 5

_PAIRS_PER_PASS = 2**13
_NUM_HASH_SLOTS = 2**18
_HEADER_DTYPE = np.dtype("<u8")
_LENGTH_DTYPE = np.dtype("<u4")
_SHORT_LENGTHS = 2**8


@dataclass(frozen=True)
class Grammar:
    """Symbols below ``terminals`` are ids. Symbol ``terminals + k`` expands to ``rules[k]``, or ``lengths[k]`` ids.

    ``marks`` is a sparse index: ``marks[k]`` is the number of ids before symbol ``k * INDEX_INTERVAL`` of ``sequence``.
    """

    terminals: int
    rules: np.ndarray
    lengths: np.ndarray
    marks: np.ndarray
    sequence: np.ndarray

    def to_bytes(self) -> bytes:
        """Serialize as four 64-bit header fields, then marks, lengths, rules and sequence, all little-endian.

        The first field is the number of low bytes stored per symbol, plus a flag for two-byte rather than four-byte
        lengths. Each higher bit that the symbols need is appended as a bitmap.
        """
        flag = _SHORT_LENGTHS if self.lengths.max(initial=0) < 2**16 else 0
        header = np.array(
            [2 | flag, self.terminals, len(self.rules), len(self.sequence)],
            _HEADER_DTYPE,
        )
        lengths = self.lengths.astype("<u2" if flag else _LENGTH_DTYPE)
        body = np.concatenate([self.rules.ravel(), self.sequence])
        high_bits = range(16, (self.terminals + len(self.rules) - 1).bit_length())
        bitmaps = [np.packbits((body >> bit & 1).astype(bool)) for bit in high_bits]
        parts = (
            header,
            self.marks.astype(_LENGTH_DTYPE),
            lengths,
            body.astype("<u2"),
            *bitmaps,
        )
        return b"".join(part.tobytes() for part in parts)

    @classmethod
    def from_bytes(cls, content: bytes) -> Grammar:
        width, terminals, rule_count, symbol_count = np.frombuffer(
            content, _HEADER_DTYPE, 4
        ).tolist()
        mark_count = -(-symbol_count // INDEX_INTERVAL)
        offset = 4 * _HEADER_DTYPE.itemsize
        has_short_lengths, width = divmod(width, _SHORT_LENGTHS)
        marks = np.frombuffer(content, _LENGTH_DTYPE, mark_count, offset)
        lengths = np.frombuffer(
            content,
            "<u2" if has_short_lengths else _LENGTH_DTYPE,
            rule_count,
            offset + marks.nbytes,
        )
        offset += marks.nbytes + lengths.nbytes
        body = np.frombuffer(
            content, f"<u{width}", 2 * rule_count + symbol_count, offset
        )
        marks = marks.astype(np.int64)
        lengths = lengths.astype(np.int64)
        offset = offset + body.nbytes
        for bit in range(8 * width, (terminals + rule_count - 1).bit_length()):
            bitmap = np.frombuffer(content, np.uint8, -(-len(body) // 8), offset)
            body = body | np.unpackbits(bitmap, count=len(body)).astype("<u4") << bit
            offset += bitmap.nbytes
        return cls(
            terminals,
            body[: 2 * rule_count].reshape(-1, 2),
            lengths,
            marks,
            body[2 * rule_count :],
        )

    @cached_property
    def _symbol_lengths(self) -> np.ndarray:
        return np.concatenate([np.ones(self.terminals, np.int64), self.lengths])

    def _expand_once(self, symbols: np.ndarray) -> np.ndarray:
        positions = np.flatnonzero(symbols >= self.terminals)
        pairs = self.rules[symbols[positions] - self.terminals]
        expanded = np.insert(symbols, positions, pairs[:, 0])
        expanded[positions + np.arange(1, len(positions) + 1)] = pairs[:, 1]
        return expanded

    def decode(self) -> np.ndarray:
        """Decode all ids, expanding each distinct symbol only once."""
        is_used = np.bincount(self.sequence, minlength=len(self._symbol_lengths)) > 0
        ids = np.flatnonzero(is_used).astype(self.sequence.dtype)
        while (ids >= self.terminals).any():
            ids = self._expand_once(ids)
        offsets = lengths_to_offsets(self._symbol_lengths * is_used)
        return ids.take(
            concat_ranges(
                offsets.take(self.sequence), self._symbol_lengths.take(self.sequence)
            )
        )

    def extract(self, start: int, count: int) -> np.ndarray:
        """Decode ``count`` ids from position ``start``, using expansion lengths to skip symbols outside the range."""
        first, last = np.searchsorted(self.marks, [start + 1, start + count])
        symbols = self.sequence[(first - 1) * INDEX_INTERVAL : last * INDEX_INTERVAL]
        position = self.marks[first - 1]
        while True:
            offsets = position + lengths_to_offsets(self._symbol_lengths[symbols])
            first, last = np.searchsorted(offsets, [start + 1, start + count])
            symbols = symbols[first - 1 : last]
            position = offsets[first - 1]
            if not (symbols >= self.terminals).any():
                return symbols
            symbols = self._expand_once(symbols)


def _select_pair_positions(
    sequence: np.ndarray, candidates: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return non-overlapping positions of the most frequent pairs, their ranks, and the remaining ``candidates``.

    On a hash collision, the less frequent pair is deferred to a later pass. A pair below the minimum frequency can
    never reach it, so it is pruned.
    """
    keys = sequence.take(candidates).astype(
        f"u{2 * sequence.itemsize}"
    ) << 8 * sequence.itemsize | sequence[1:].take(candidates)
    pairs, counts = np.unique(keys, return_counts=True)
    pairs = pairs[counts >= MIN_PAIR_FREQUENCY]
    counts = counts[counts >= MIN_PAIR_FREQUENCY]
    top_pairs = pairs[np.argsort(-counts, kind="stable")[:_PAIRS_PER_PASS]]
    unranked = len(top_pairs)
    rank_table = np.full(_NUM_HASH_SLOTS, unranked + 1, np.uint16)
    rank_table[hash_slots([pairs], _NUM_HASH_SLOTS)] = unranked
    np.minimum.at(
        rank_table,
        hash_slots([top_pairs], _NUM_HASH_SLOTS),
        np.arange(unranked, dtype=np.uint16),
    )
    rank = rank_table.take(hash_slots([keys], _NUM_HASH_SLOTS))
    frequent = np.flatnonzero(rank <= unranked)
    candidates, keys, rank = (
        values.take(frequent) for values in (candidates, keys, rank)
    )
    rank = np.where(np.append(top_pairs, keys[:1]).take(rank) == keys, rank, unranked)
    is_disjoint = np.diff(candidates) > 1

    # Pairs overlap in a run of one repeated symbol, so only every other occurrence can be replaced.
    repeats = np.flatnonzero((keys[1:] == keys[:-1]) & ~is_disjoint) + 1
    run_start = np.maximum.accumulate(
        np.where(np.diff(repeats, prepend=-1) > 1, repeats, 0)
    )
    rank[repeats[(repeats - run_start) % 2 == 0]] = unranked

    is_selected = rank < unranked
    is_selected[1:] &= (rank[1:] < rank[:-1]) | is_disjoint
    is_selected[:-1] &= (rank[:-1] < rank[1:]) | is_disjoint
    selected = np.flatnonzero(is_selected)
    return candidates.take(selected), rank.take(selected), candidates


def compress(ids: np.ndarray) -> Grammar:
    """Replace frequent pairs until no new rule would save space, widening the symbol dtype when needed."""
    terminals = int(ids.max(initial=0)) + 1
    sequence = ids.astype("<u2" if terminals <= 2**16 else "<u4")
    candidates = np.arange(len(ids) - 1)
    rules = np.empty((0, 2), sequence.dtype)
    lengths = np.ones(terminals, np.int64)
    while len(candidates) >= MIN_PAIR_FREQUENCY:
        positions, ranks, candidates = _select_pair_positions(sequence, candidates)
        is_frequent = np.bincount(ranks) >= MIN_PAIR_FREQUENCY
        if not is_frequent.any():
            break
        if len(lengths) + is_frequent.sum() > 2**16:
            sequence = sequence.astype("<u4", copy=False)
        positions, ranks = (
            values[is_frequent.take(ranks)] for values in (positions, ranks)
        )
        rule_indices = (np.cumsum(is_frequent) - 1).take(ranks)
        rule_positions = np.empty(is_frequent.sum(), np.int64)
        rule_positions[rule_indices] = positions
        new_rules = np.stack(
            [sequence[rule_positions], sequence[rule_positions + 1]], axis=1
        )
        sequence[positions] = len(lengths) + rule_indices
        is_candidate = np.zeros(len(sequence), bool)
        keep_mask = np.ones(len(sequence), bool)
        is_candidate[candidates] = is_candidate[positions - 1] = True
        keep_mask[positions + 1] = False
        sequence = sequence[keep_mask]
        candidates = np.flatnonzero(is_candidate[keep_mask][:-1])
        rules = np.concatenate([rules, new_rules])
        lengths = np.concatenate([lengths, lengths[new_rules].sum(axis=1)])
    marks = lengths_to_offsets(lengths.take(sequence))[:-1:INDEX_INTERVAL]
    return Grammar(terminals, rules, lengths[terminals:], marks, sequence)
