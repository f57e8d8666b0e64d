"""Tokenize large batches of text by encoding each distinct word only once."""

import json
import string
from collections.abc import Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hourmill.llm.arrays import to_binary_array, to_list_array, counts_to_offsets

# Word cache limit per encoder. Eviction keeps the older half, which contains the common words.
MAX_REMEMBERED = 1_500_000

# Uncached words are concatenated into strings of this many, which halves tokenization time.
_WORDS_PER_STRING = 128

# The second-to-last UTF-8 byte of each non-ASCII whitespace character.
_UNICODE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xA0, 0xC2]

_IS_ASCII_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))


class Encoder:
    """Caching encoder with the same ids as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level tokenizer never merges a visible character with the whitespace after it, or a
    letter with the punctuation after it. Texts can therefore be split at those boundaries and the
    pieces looked up in a cache. Other tokenizers fall back to encoding whole texts.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_words = _is_byte_level(json.loads(definition))
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], pa.list_(pa.uint32()))
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = list(map(len, vocabulary))
        delimiters = set(f" \n{string.punctuation}".encode())
        for token_id, token in self._tokenizer.get_added_tokens_decoder().items():
            self._token_bytes[token_id] = len(token.content.encode())
            delimiters -= set(token.content.encode())
        self._breaks = bytes(byte in delimiters for byte in range(256))

    def encode(self, texts: Sequence[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if not self._by_words:
            ids_per_text = [self._encode_whole(text) for text in texts]
            return np.fromiter(chain(*ids_per_text), np.uint32), np.array(
                list(map(len, ids_per_text)), np.int64
            )
        joined = b"".join(texts)
        text_offsets = counts_to_offsets(list(map(len, texts)))
        is_boundary = self._safe_cuts(joined)
        is_boundary[text_offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(
            np.frombuffer(joined, np.uint8), word_offsets
        ).dictionary_encode()
        ids = self._recall(words.dictionary).take(words.indices)
        id_offsets = ids.offsets.to_numpy()[np.searchsorted(word_offsets, text_offsets)]
        return ids.flatten().to_numpy(), np.diff(id_offsets).astype(np.int64)

    def _encode_whole(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _safe_cuts(self, text: bytes) -> np.ndarray:
        """Return a mask of length ``len(text) + 1`` marking byte offsets that no token can span."""
        data = np.frombuffer(text, np.uint8)
        is_boundary = np.zeros(len(text) + 1, bool)
        candidates = (
            np.flatnonzero(np.frombuffer(text.translate(self._breaks), bool)[2:]) + 2
        )
        prev_bytes = data[candidates - 1]
        is_visible = (prev_bytes > 0x20) & ~(
            (prev_bytes > 0x7F) & np.isin(data[candidates - 2], _UNICODE_SPACE_BYTES)
        )
        is_boundary[candidates] = np.where(
            data[candidates] <= 0x20, is_visible, _IS_ASCII_LETTER[prev_bytes]
        )
        return is_boundary

    def _recall(self, words: pa.Array) -> pa.Array:
        """Look up the token ids of distinct words, encoding and caching any misses."""
        if len(self._words) > MAX_REMEMBERED:
            self._words = self._words[: MAX_REMEMBERED // 2]
            self._ids = self._ids[: MAX_REMEMBERED // 2]
        # Hashing the batch's words and probing with the cached ones keeps the hash table small.
        batch_indices = pc.index_in(self._words, words).fill_null(-1).to_numpy()
        cache_indices = np.full(len(words), -1)
        cache_indices[batch_indices[batch_indices >= 0]] = np.flatnonzero(
            batch_indices >= 0
        )
        uncached = words.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._words) + np.arange(len(uncached))
        self._ids = pa.concat_arrays([self._ids, self._encode_words(uncached)])
        self._words = pa.concat_arrays([self._words, uncached])
        return self._ids.take(cache_indices)

    def _encode_words(self, words: pa.Array) -> pa.Array:
        """Encode words in groups, concatenating them only where no token can span the boundary."""
        joined = pc.binary_join(to_list_array(words, [len(words)]), b"")[0].as_py()
        word_offsets = counts_to_offsets(pc.binary_length(words).to_numpy())
        split_mask = ~self._safe_cuts(joined)[word_offsets]
        split_mask[::_WORDS_PER_STRING] = True
        strings = to_binary_array(
            np.frombuffer(joined, np.uint8), word_offsets[split_mask]
        ).to_pylist()
        ids = np.fromiter(
            chain.from_iterable(map(self._encode_whole, strings)), np.uint32
        )
        return to_list_array(
            ids,
            np.diff(
                np.searchsorted(counts_to_offsets(self._token_bytes[ids]), word_offsets)
            ),
        )


def _is_byte_level(definition: dict) -> bool:
    pre_tokenizer = definition.get("pre_tokenizer") or {}
    return (
        definition.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and all(
            token["content"].split() == [token["content"]]
            and not (token.get("rstrip") or token.get("single_word"))
            for token in definition.get("added_tokens", [])
        )
    )
