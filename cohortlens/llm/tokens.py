"""Encode full texts as token ids using a ``tokenizers`` file.

Most words in a corpus are repeats. Texts are therefore split at boundaries where the tokenizer would split them
anyway, each distinct word is tokenized once, and every worker keeps the results in a bounded cache.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from functools import lru_cache, reduce
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from cohortlens.llm.batches import hash_slots, lengths_to_offsets, concat_ranges

ID_TYPE = np.dtype("<u4")

# Per-worker cache limits: number of words, bytes per word (exclusive) and token ids per word (inclusive).
# The cache uses 82 MiB for a vocabulary of up to 65,535 tokens.
WORD_CACHE_SIZE = 2**21
_KEY_BYTES = 24
_IDS_PER_WORD = 8

# Cache key padding, indexed by word length. The pad byte 0xFF never occurs in UTF-8.
_PADDING = np.triu(np.full((_KEY_BYTES + 1, _KEY_BYTES), 0xFF, np.uint8)).view(
    np.uint64
)

# Call overhead is significant for short words, so batch them into one text with a separator token no word contains.
_WORDS_PER_CALL = 16
_SEPARATOR = "~ "

_MARKS = '.,;:!?")#$%&*'
_MAY_START_WORD = bytes(chr(byte) in f" \n{_MARKS}" for byte in range(256))
_PROBE_TEXTS = [
    *(f"a{mark}b é{mark}{mark} c{mark}\n" for mark in _MARKS),
    "It's 12.5, isn't it?  Yes...\n\n  No,   \n\ta.b,'s \n",
    "ΣΑΣ. é ́x, 漢字　 。 🙂 a  \n b  ",
    " a \n b ",
    "A.",
]


def resolve_tokenizer_path(name: str, folder: str | None = None) -> str:
    """Return the tokenizer's path in ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise FileNotFoundError(
            f"Give the folder that holds {name}, or set TOKENIZER_DIR."
        )
    return os.path.join(folder, name)


def broadcast_tokenizer(spark: SparkSession, path: str) -> Broadcast[str]:
    """Broadcast a tokenizer file's contents (a few megabytes) to the executors for :func:`load_encoder`."""
    return spark.sparkContext.broadcast(Path(path).read_text(encoding="utf-8"))


def pack_token_ids(ids: np.ndarray, lengths: np.ndarray) -> pa.Array:
    """Split ``ids`` by ``lengths`` and pack each slice as a binary value of little-endian unsigned 32-bit integers."""
    buffers = [
        None,
        *map(
            pa.py_buffer,
            (
                lengths_to_offsets(lengths) * ID_TYPE.itemsize,
                ids.astype(ID_TYPE, copy=False),
            ),
        ),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(lengths), buffers).cast(
        pa.binary()
    )


def _find_word_starts(data: np.ndarray) -> np.ndarray:
    """Return offsets where a space or newline follows a visible character, or common punctuation a Latin letter."""
    candidates = np.flatnonzero(
        np.frombuffer(data.tobytes().translate(_MAY_START_WORD), bool)
    )
    prev1, prev2, prev3 = (
        data.take(candidates - lag, mode="clip") for lag in (1, 2, 3)
    )
    # In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3. C3 starts a letter, except for U+00D7 and U+00F7.
    is_visible = (prev1 > 0x20) & (
        (prev1 < 0x7F)
        | (prev1 > 0x7F) & (prev2 != 0xC2) & ((prev3 < 0xE1) | (prev3 > 0xE3))
    )
    is_letter = (prev1 | 0x20 >= ord("a")) & (prev1 | 0x20 <= ord("z")) | (
        prev2 == 0xC3
    ) & (prev1 | 0x20 != 0xB7)
    return candidates[np.where(data[candidates] <= 0x20, is_visible, is_letter)]


def _load_plain_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class _WordCache:
    """A fixed-size, direct-mapped cache from short words to token ids. ``encode`` is called for cache misses.

    A hash collision evicts the existing entry, but frequent words are quickly cached again.
    """

    def __init__(
        self, encode: Callable[[pa.Array], pa.ListArray], slots: int, max_token_id: int
    ):
        self._encode = encode
        self._keys = np.zeros((slots, _KEY_BYTES // 8), np.uint64)
        self._lengths = np.zeros(slots, np.uint8)
        self._ids = np.zeros(slots * _IDS_PER_WORD, np.min_scalar_type(max_token_id))

    def ids_of(
        self, data: np.ndarray, boundaries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of the words between ``boundaries`` in ``data``, and each boundary's token offset."""
        sizes = np.minimum(np.diff(boundaries), _KEY_BYTES)
        windows = np.ndarray(
            len(data), f"V{_KEY_BYTES}", np.pad(data, (0, _KEY_BYTES)), strides=1
        )
        keys = windows[boundaries[:-1]].view(np.uint64).reshape(
            -1, _KEY_BYTES // 8
        ) | _PADDING.take(sizes, axis=0)
        slots = hash_slots(keys.T, len(self._keys))
        key_mismatch = reduce(np.logical_or, (self._keys.take(slots, axis=0) != keys).T)
        misses = np.flatnonzero(key_mismatch | (sizes == _KEY_BYTES))

        words = pa.LargeStringArray.from_buffers(
            len(sizes), pa.py_buffer(boundaries), pa.py_buffer(data)
        )
        distinct_misses = words.take(misses).dictionary_encode()
        encoded_misses = self._encode(distinct_misses.dictionary).take(
            distinct_misses.indices
        )
        lengths = self._lengths.take(slots).astype(np.int64)
        lengths[misses] = encoded_misses.value_lengths()
        ids = self._ids.take(concat_ranges(slots * _IDS_PER_WORD, lengths), mode="clip")
        offsets = lengths_to_offsets(lengths)
        ids[concat_ranges(offsets[misses], lengths[misses])] = encoded_misses.flatten()

        cacheable = misses[
            (sizes[misses] < _KEY_BYTES) & (lengths[misses] <= _IDS_PER_WORD)
        ]
        target_slots, first_indices = np.unique(slots[cacheable], return_index=True)
        inserts = cacheable[first_indices]
        self._keys[target_slots], self._lengths[target_slots] = (
            keys[inserts],
            lengths[inserts],
        )
        self._ids[concat_ranges(target_slots * _IDS_PER_WORD, lengths[inserts])] = ids[
            concat_ranges(offsets[inserts], lengths[inserts])
        ]
        return ids.astype(ID_TYPE), offsets


class Encoder:
    """Produces the same ids as the underlying tokenizer, without special tokens, truncation or padding.

    Word-level encoding is validated against the tokenizer's added tokens and a few edge-case texts. If tokens span
    word boundaries, the encoder falls back to encoding full texts.
    """

    def __init__(self, definition: str, remembered_words: int = WORD_CACHE_SIZE):
        self._tokenizer = _load_plain_tokenizer(definition)
        self._memory = _WordCache(
            self._encode_words,
            remembered_words,
            max(self._tokenizer.get_vocab().values()),
        )
        added_token_probes = [
            f"a {token.content} b"
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = pa.array([*_PROBE_TEXTS, *added_token_probes], pa.large_string())
        expected = self._encode_whole(probes)
        self._tokenizer.add_special_tokens([_SEPARATOR])
        self.cuts_at_words = all(
            map(np.array_equal, self._encode_by_word(probes), expected)
        )
        if not self.cuts_at_words:
            self._tokenizer = _load_plain_tokenizer(definition)

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return a flat id array with ``end_id`` after each text, and per-text token counts. Nulls count as empty."""
        texts = texts.cast(pa.large_string()).fill_null("")
        ids, lengths = (
            self._encode_by_word(texts)
            if self.cuts_at_words
            else self._encode_whole(texts)
        )
        return np.insert(ids, np.cumsum(lengths), end_id), lengths + 1

    def _encode_whole(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        ids, offsets = array("I"), [0]
        for text in texts.to_pylist():
            (encoding,) = self._tokenizer.encode_batch_fast(
                [text], add_special_tokens=False
            )
            ids.fromlist(encoding.ids)
            offsets.append(len(ids))
        return np.array(ids, ID_TYPE), np.diff(offsets)

    def _encode_words(self, words: pa.Array) -> pa.ListArray:
        empty, separator = pa.array(["", _SEPARATOR], words.type)
        delimited_words = pc.binary_join_element_wise(words, empty, separator)
        groups = pa.ListArray.from_arrays(
            [*range(0, len(words), _WORDS_PER_CALL), len(words)], delimited_words
        )
        ids, _ = self._encode_whole(pc.binary_join(groups, empty))
        word_ends = np.flatnonzero(ids == self._tokenizer.token_to_id(_SEPARATOR))
        return pa.ListArray.from_arrays(
            np.append(0, word_ends - np.arange(len(words))), np.delete(ids, word_ends)
        )

    def _encode_by_word(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets = np.frombuffer(
            texts.buffers()[1], np.int64, len(texts) + 1, 8 * texts.offset
        )
        data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        offsets = offsets - offsets[0]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[_find_word_starts(data)] = is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        ids, id_offsets = self._memory.ids_of(data, boundaries)
        return ids, np.diff(id_offsets[np.searchsorted(boundaries, offsets)])


@lru_cache(maxsize=1)
def load_encoder(definition: str) -> Encoder:
    """Return this worker's encoder, cached across tasks. It is single-threaded, as Spark gives each task one core."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return Encoder(definition)
