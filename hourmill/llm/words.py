"""Split a batch of UTF-8 texts into words and shingles, without a Python loop over words."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa

from hourmill.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    counts_to_offsets,
    mix64,
    parent_indices,
    concat_ranges,
)

WHITESPACE = b" \t\n\v\f\r"
NOT_ALPHANUMERIC = bytes(byte for byte in range(128) if not chr(byte).isalnum())
CONTINUATION_BYTES = bytes(range(0x80, 0xC0))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)

# Hashing takes many passes, so process words in chunks that fit in the CPU cache.
_CHUNK = 2**14


class Words:
    """A batch of texts split into words on separator bytes, which must include the line feed.

    Word ``i`` is ``data[starts[i]:ends[i]]``. Text ``t`` begins at byte ``text_starts[t]`` and has
    ``counts[t]`` words, starting at word index ``bounds[t]``.
    """

    def __init__(self, texts: Sequence[bytes], separators: bytes = WHITESPACE) -> None:
        joined = b"\n".join([b"", *texts, b"\n" * 8])
        word_byte_table = bytes(byte not in separators for byte in range(256))
        is_word_byte = np.frombuffer(joined.translate(word_byte_table), bool)
        self._edges = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self.data = np.frombuffer(joined, np.uint8)
        self.starts, self.ends = self._edges[0::2].copy(), self._edges[1::2].copy()
        self.text_starts = 1 + counts_to_offsets([len(text) + 1 for text in texts])
        self.bounds = np.searchsorted(self.starts, self.text_starts)
        self.counts = np.diff(self.bounds)

    def spellings(self) -> pa.Array:
        """Return the bytes of every word."""
        words_and_gaps = to_binary_array(
            self.data, np.append(self._edges, len(self.data))
        )
        return words_and_gaps.take(np.arange(0, len(self._edges), 2))

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        hashes = np.empty(len(self.starts), np.uint64)
        for offset in range(0, len(hashes), _CHUNK):
            chunk = slice(offset, offset + _CHUNK)
            hashes[chunk] = hash_slices(self.data, self.starts[chunk], self.ends[chunk])
        return hashes

    def shingles(
        self, width: int, keep_short: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash of every ``width``-word shingle and the shingle count per text.

        With ``keep_short``, a text with at least one word but fewer than ``width`` is one shingle.
        """
        counts = np.maximum(self.counts - width + 1, (self.counts > 0) & keep_short)
        padded_starts = self.bounds[:-1] + width * np.arange(len(counts))
        padded = np.zeros(len(self.starts) + width * (len(counts) + 1), np.uint64)
        padded[concat_ranges(padded_starts, self.counts)] = self.hashes()
        for offset in range(0, len(padded) - width, _CHUNK):
            chunk = padded[offset : offset + _CHUNK + width]
            window_hashes = chunk[:-width].copy()
            for shift in range(1, width):
                window_hashes *= GOLDEN_RATIO_64
                window_hashes += chunk[shift : shift - width]
            chunk[:-width] = mix64(window_hashes)
        return padded[concat_ranges(padded_starts, counts)], counts

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return parent_indices(self.counts)

    def code_points(
        self, text_indices: np.ndarray, *byte_offsets: np.ndarray
    ) -> list[np.ndarray]:
        """Convert byte offsets in ``data`` to code point offsets within their texts."""
        continuations = np.flatnonzero(self.data & 0xC0 == 0x80)
        text_starts = self.text_starts[text_indices]
        text_starts = text_starts - np.searchsorted(continuations, text_starts)
        return [
            offsets - np.searchsorted(continuations, offsets) - text_starts
            for offsets in byte_offsets
        ]


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view that reads the eight bytes at each offset as a uint64."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=1)


def hash_slices(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash slices of any length, eight bytes at a time. Eight bytes must follow the last slice."""
    blocks = sliding_uint64_view(data)
    lengths = ends - starts
    hashes = mix64(
        blocks[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    ) + lengths.astype(np.uint64)
    long_indices = np.flatnonzero(lengths > 8)
    if len(long_indices):
        counts = (lengths[long_indices] - 1) // 8
        slices = np.repeat(long_indices, counts)
        offsets = 8 * concat_ranges(np.ones_like(counts), counts)
        tail_blocks = (
            blocks[starts[slices] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(lengths[slices] - offsets, 8)]
        )
        tail_hashes = mix64(mix64(tail_blocks) + offsets.astype(np.uint64))
        hashes[long_indices] += np.add.reduceat(
            tail_hashes, counts_to_offsets(counts)[:-1]
        )
    return mix64(hashes)
