"""Generate blocking keys such that any two 64-bit fingerprints within Hamming distance 4 share at least one.

The binary Golay code has 4,096 codewords of 23 bits, and every 23-bit word is within distance 3 of exactly one.
Each fingerprint is split into three segments. If two fingerprints differ in at most four bits, then by the pigeonhole
principle some pair of segments contains at most two of those bits. That pair therefore has a midpoint within one bit
of both fingerprints. A fingerprint's keys are the decoded codeword indices of all its one-bit neighbours, so both
fingerprints produce the midpoint's key. A segment's neighbours decode to at most six codewords, giving at most
eleven 24-bit keys per pair of segments.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

MAX_DISTANCE = 4

# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1. A codeword's upper 12 bits are its index.
_GENERATOR_POLYNOMIAL = 0xC75
_WORD_BITS, _INDEX_BITS, _CHECK_BITS = 23, 12, 11
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(_WORD_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Build a lookup table from syndrome to six XOR masks that map a word's upper bits to nearby codeword indices.

    Rows with fewer than six distinct masks are padded with their first mask.
    """
    bits = [1 << bit for bit in range(_WORD_BITS)]
    error_patterns = np.array(
        [sum(flipped) for weight in range(4) for flipped in combinations(bits, weight)]
    )
    error_patterns = error_patterns[np.argsort(_compute_syndromes(error_patterns))]
    flip_masks = np.array([0, *bits])
    corrections = (
        flip_masks
        ^ error_patterns[_compute_syndromes(error_patterns[:, None] ^ flip_masks)]
    ) >> _CHECK_BITS
    return np.array(
        [[*dict.fromkeys(row), *row[:1] * 5][:6] for row in corrections.tolist()]
    )


_CORRECTIONS = _build_correction_table()


def find_nearby_indices(words: np.ndarray) -> np.ndarray:
    """Return the decoded codeword index of each 23-bit word, followed by those of its one-bit neighbours."""
    return (words >> _CHECK_BITS)[:, None] ^ _CORRECTIONS[_compute_syndromes(words)]


def compute_fuzzy_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each fingerprint's distinct keys as parallel arrays of row indices and keys."""
    segments = [
        find_nearby_indices(fingerprints >> offset & (1 << width) - 1)
        for offset, width in _SEGMENTS
    ]
    keys = []
    for pair_index, (left, right) in enumerate(combinations(segments, 2)):
        prefixes = (pair_index << _INDEX_BITS | left) << _INDEX_BITS
        keys += [prefixes | right[:, :1], prefixes[:, :1] | right[:, 1:]]
    keys = np.sort(np.hstack(keys), axis=1)
    rows, columns = np.nonzero(np.diff(keys, axis=1, prepend=-1))
    return rows, keys[rows, columns]
