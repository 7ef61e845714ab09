"""Word shingles (n-grams). A text with fewer than n words yields one shingle of all its words."""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from tillbook.llm.ragged import lengths_to_offsets, split_words


def shingle_set(text: str, width: int) -> set[tuple[bytes, ...]]:
    """Return the unhashed shingles. Lowercasing and splitting run on bytes, so are ASCII-only."""
    words = text.encode().lower().split()
    return set(zip(*(words[shift:] for shift in range(min(width, len(words))))))


def hash_shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct 64-bit shingle hashes in ascending order, and their offsets."""
    words, offsets = split_words(texts)
    return shingles_from_word_hashes(hash_words(words), offsets, width)


def hash_words(words: pa.Array) -> np.ndarray:
    encoded = words.cast(pa.large_binary()).dictionary_encode()
    unique_words = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxh3_64_intdigest, unique_words), np.uint64, len(unique_words)
    )
    return hashes[encoded.indices.to_numpy()]


def shingles_from_word_hashes(
    word_hashes: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute the same result as `hash_shingles` from precomputed word hashes."""
    lengths = np.diff(offsets)
    remaining_words = np.repeat(offsets[1:], lengths) - np.arange(len(word_hashes))
    hashes = mix_bits(word_hashes)
    for shift in range(1, width):
        hashes = mix_bits(
            hashes + np.roll(word_hashes, -shift) * (remaining_words > shift)
        )
    is_shingle_start = remaining_words >= width
    is_shingle_start[offsets[:-1][lengths > 0]] = True
    hashes = hashes[is_shingle_start]
    offsets = lengths_to_offsets(is_shingle_start)[offsets]

    for start, stop in pairwise(offsets.tolist()):
        hashes[start:stop].sort()
    is_first_occurrence = hashes != np.roll(hashes, 1)
    is_first_occurrence[offsets[:-1][lengths > 0]] = True
    return hashes[is_first_occurrence], lengths_to_offsets(is_first_occurrence)[offsets]


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Mix the bits of 64-bit integers with a bijective multiply-xorshift step."""
    product = values * np.uint64(0x9E3779B97F4A7C15)
    product ^= product >> np.uint64(32)
    return product
