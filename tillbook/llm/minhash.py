"""One-permutation MinHash with optimal densification (Li et al. 2012, Shrivastava 2017).

All shingles are hashed with one function whose range is split into bins. A text's signature is its
minimum hash per bin. Two signatures match in a bin with probability equal to the Jaccard similarity
of their shingle sets.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, lit, substring, xxhash64

from tillbook.llm.ragged import flatten_bytes, offsets_to_row_indices

# A pair with similarity s shares no LSH band with probability (1 - s ** 5) ** 32. This false
# negative rate is 3 in a million at 0.8, and less than 1 in a trillion at 0.9.
BANDS = 32
BAND_BINS = 5
BINS = BANDS * BAND_BINS
# Signatures store only the low-order bits of each bin's hash.
BIN_TYPE = np.dtype("<u2")
# Number of standard deviations a pair's estimated similarity may fall below the threshold.
AGREEMENT_SLACK = 5

# Probe sequence used to fill each empty bin. It is the same for every text and independent across
# bins, which is what makes the densification optimal.
_PROBES = np.random.default_rng(0).random((BINS, BINS)).argsort(axis=0)


def compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return a row of BINS values per set of ascending shingle hashes, or zeros for an empty set."""
    shift = np.uint64(32)
    bins = ((shingles >> shift) * np.uint64(BINS) >> shift).astype(np.int64)
    flat_indices = offsets_to_row_indices(offsets) * BINS + bins
    is_bin_min = np.diff(flat_indices, prepend=-1) > 0

    signatures = np.zeros((len(offsets) - 1, BINS), BIN_TYPE)
    is_filled = np.zeros(signatures.shape, bool)
    signatures.ravel()[flat_indices[is_bin_min]] = shingles[is_bin_min].astype(BIN_TYPE)
    is_filled.ravel()[flat_indices[is_bin_min]] = True

    rows, empty_bins = np.nonzero(~is_filled & is_filled.any(axis=1, keepdims=True))
    for probe in _PROBES:
        source_bins = probe[empty_bins]
        is_hit = is_filled[rows, source_bins]
        signatures[rows[is_hit], empty_bins[is_hit]] = signatures[
            rows[is_hit], source_bins[is_hit]
        ]
        rows = rows[~is_hit]
        empty_bins = empty_bins[~is_hit]
    return signatures


def unpack_signatures(packed_signatures: pa.Array) -> np.ndarray:
    """Unpack binary signatures into a matrix with one row per signature."""
    return flatten_bytes(packed_signatures)[0].view(BIN_TYPE).reshape(-1, BINS)


def band_buckets(signature: Column) -> Column:
    """Return an array column of a signature's LSH bucket keys, one per band."""
    band_bytes = BAND_BINS * BIN_TYPE.itemsize
    bands = (
        substring(signature, index * band_bytes + 1, band_bytes)
        for index in range(BANDS)
    )
    return array(*(xxhash64(lit(index), band) for index, band in enumerate(bands)))


def min_matching_bins(similarity: float) -> int:
    """Return the number of matching bins two signatures need to qualify for an exact comparison.

    Densified bins duplicate other bins, so this allows twice the variance of independent bins.
    """
    stddev = math.sqrt(2 * BINS * similarity * (1 - similarity))
    return math.floor(BINS * similarity - AGREEMENT_SLACK * stddev)
