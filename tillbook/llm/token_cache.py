"""Word-level tokenization cache, so each distinct word is encoded only once per worker.

Token ids are packed into a single binary value as little-endian unsigned 32-bit integers, the
format that training jobs memory-map.
"""

from __future__ import annotations

import os
import string
from collections.abc import Callable, Sequence
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa

from tillbook.llm.ragged import to_binary_array, flatten_bytes, concat_binary_rows

ID_TYPE = np.dtype("<u4")
# Python memory overhead per cache entry, excluding the word and its ids.
ENTRY_BYTES = 120
# Splitting off this trailing punctuation reduces the number of distinct words.
WORD_END_MARKS = ".,;:!?#$%&*"

# The second-to-last UTF-8 byte of every non-ASCII whitespace character.
_MULTIBYTE_SPACE_BYTES = [0x80, 0x81, 0x9A, 0xC2]

_OTHER, _LETTER, _WIDE, _MARK, _SPACE = range(5)
_BYTE_TO_CLASS = np.array([_OTHER] * 128 + [_WIDE] * 128, np.uint8)
_BYTE_TO_CLASS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_TO_CLASS[list(WORD_END_MARKS.encode())] = _MARK
_BYTE_TO_CLASS[list(string.whitespace.encode())] = _SPACE


def read_tokenizer(name: str, folder: str | None = None) -> str:
    """Read a tokenizer file from `folder`, defaulting to the TOKENIZER_DIR environment variable.

    The file is read on the driver and its contents are shipped with the job.
    """
    return Path(folder or os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def pack_ids(ids: Sequence[int]) -> bytes:
    return pack(f"<{len(ids)}I", *ids)


def pretokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words, keeping leading whitespace. Return the words and per-text offsets.

    Splits occur where ASCII whitespace follows a character known not to be whitespace, and where
    one of the WORD_END_MARKS follows an ASCII letter.
    """
    data, offsets = flatten_bytes(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    candidates = np.flatnonzero(byte_classes[1:] >= _MARK) + 1
    prev_class = byte_classes[candidates - 1]
    after_multibyte_space = (prev_class == _WIDE) & np.isin(
        data[candidates - 2], _MULTIBYTE_SPACE_BYTES
    )
    after_space = (prev_class == _SPACE) | after_multibyte_space

    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[candidates] = np.where(
        byte_classes[candidates] == _SPACE, ~after_space, prev_class == _LETTER
    )
    is_boundary[offsets] = True
    boundaries = np.flatnonzero(is_boundary)
    return to_binary_array(data, boundaries), np.searchsorted(boundaries, offsets)


class CachedEncoder:
    """Encodes texts as packed token ids. The tokenizer must split wherever `pretokenize` does.

    `encode_words` receives the cache misses as UTF-8 bytes and returns their packed ids.
    Eviction is LIFO, since the most frequent words tend to be cached first.
    """

    def __init__(
        self, encode_words: Callable[[list[bytes]], list[bytes]], cache_bytes: int
    ):
        self._encode_words = encode_words
        self._capacity = cache_bytes
        self._cache: dict[bytes, bytes] = {}
        self._cached_bytes = 0

    def __call__(self, texts: pa.Array) -> pa.Array:
        if self._cached_bytes > self._capacity:
            while self._cached_bytes > 0.9 * self._capacity:
                self._cached_bytes -= sum(map(len, self._cache.popitem())) + ENTRY_BYTES
        words, offsets = pretokenize(texts)
        dict_array = words.dictionary_encode()
        vocab = dict_array.dictionary.to_numpy(zero_copy_only=False).tolist()

        ids = list(map(self._cache.get, vocab))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        for index, word_ids in zip(
            cache_misses, self._encode_words([vocab[i] for i in cache_misses])
        ):
            ids[index] = self._cache[vocab[index]] = word_ids
            self._cached_bytes += len(vocab[index]) + len(word_ids) + ENTRY_BYTES
        return concat_binary_rows(
            pa.array(ids, pa.large_binary()).take(dict_array.indices), offsets
        )
