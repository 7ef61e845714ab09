"""Surface-level text features that are independent of language and topic."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tillbook.llm.ragged import flatten_bytes, row_sums, split_words
from tillbook.llm.shingles import shingles_from_word_hashes, hash_words

# Character classes, each measured as a fraction of the text.
CHARACTER_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "stops": ".,;:",
    "exclamations": "!?",
    "symbols": "#$%&*+/<=>@[\\]^_`{|}~",
    "line_breaks": "\n",
}
WORD_FEATURES = (
    "short_words",
    "long_words",
    "bare_signs",
    "doubled_words",
    "repeated_phrases",
)
FEATURES = (*CHARACTER_CLASSES, *WORD_FEATURES)

SHORT_WORD_BYTES = 3
LONG_WORD_BYTES = 20
PHRASE_WORDS = 3
# Smoothing terms added to the ratio denominators. Without them, a single capital letter would
# give a very short text a misleadingly high uppercase ratio.
EXTRA_BYTES, EXTRA_WORDS = 30, 5

_BYTE_TO_CLASS = np.full(256, len(CHARACTER_CLASSES), np.uint8)
for _kind, _characters in enumerate(CHARACTER_CLASSES.values()):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of FEATURES per full text, as square roots of ratios (0 for empty text)."""
    data, byte_offsets = flatten_bytes(texts)
    byte_classes = _BYTE_TO_CLASS[data]
    char_counts = [
        np.diff(np.flatnonzero(byte_classes == class_id).searchsorted(byte_offsets))
        for class_id in range(len(CHARACTER_CLASSES))
    ]

    words, offsets = split_words(texts)
    num_words = np.diff(offsets)
    hashes = hash_words(words)
    sizes = pc.binary_length(words).to_numpy()
    is_punct = (
        pc.binary_length(pc.ascii_ltrim(words, string.punctuation)).to_numpy() == 0
    )
    is_repeat = hashes == np.roll(hashes, 1)
    is_repeat[offsets[:-1][num_words > 0]] = False
    flags = (
        (sizes <= SHORT_WORD_BYTES) & ~is_punct,
        sizes >= LONG_WORD_BYTES,
        is_punct,
        is_repeat,
    )
    distinct_phrases = np.diff(
        shingles_from_word_hashes(hashes, offsets, PHRASE_WORDS)[1]
    )
    repeated_phrases = np.maximum(num_words - PHRASE_WORDS + 1 - distinct_phrases, 0)
    word_counts = [
        *(row_sums(flag, offsets, np.int64) for flag in flags),
        repeated_phrases,
    ]

    ratios = [count / (np.diff(byte_offsets) + EXTRA_BYTES) for count in char_counts]
    ratios += [count / (num_words + EXTRA_WORDS) for count in word_counts]
    return np.sqrt(np.column_stack(ratios))
