"""Locality-sensitive hash (LSH) keys from the perfect binary Golay code (23 bits, 4,096 codewords, distance 7).

A segment's fuzzy keys are the codewords it decodes to when at most one bit is flipped: one codeword, or six if the
segment is at Hamming distance 3 from its nearest codeword. Segments that differ in at most two bits are both within
one bit flip of a common word, and therefore share a key.
"""

from itertools import combinations

import numpy as np

SEGMENT_BITS = 23
_CHECK_BITS = 11
# The code's generator polynomial, x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for bit in range(SEGMENT_BITS - 1, _CHECK_BITS - 1, -1):
        words = words ^ (words >> bit & 1) * (
            _GENERATOR_POLYNOMIAL << bit - _CHECK_BITS
        )
    return words


def _build_correction_table() -> np.ndarray:
    """Return up to six error patterns per syndrome that map a word to its nearby codewords, padded with -1."""
    errors = np.array(
        [
            sum(bits)
            for n in range(4)
            for bits in combinations(1 << np.arange(SEGMENT_BITS), n)
        ]
    )
    errors_by_syndrome = errors[np.argsort(_compute_syndromes(errors))]
    bit_flips = errors[: SEGMENT_BITS + 1]
    patterns = (
        bit_flips
        ^ errors_by_syndrome[
            np.arange(len(errors))[:, None] ^ _compute_syndromes(bit_flips)
        ]
    )
    return np.array(
        [[*sorted(set(row)), -1, -1, -1, -1, -1][:6] for row in patterns.tolist()],
        np.int32,
    )


_CORRECTION_TABLE = _build_correction_table()


def nearby_codewords(segments: np.ndarray) -> np.ndarray:
    """Return six 12-bit codeword indices per segment, with -1 in unused slots."""
    patterns = _CORRECTION_TABLE[_compute_syndromes(segments)]
    return np.where(patterns < 0, -1, (segments[:, None] ^ patterns) >> _CHECK_BITS)


def generate_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return about 70 LSH keys per 64-bit fingerprint, along with the fingerprint for each key.

    Any two fingerprints within Hamming distance 3 share a key. Each consists of two segments and an 18-bit tail. If
    one segment matches exactly, either the other differs in at most two bits or the tail matches exactly. If both
    segments differ, each differs in at most two bits and one half of the tail matches exactly.
    """
    mask = (1 << SEGMENT_BITS) - 1
    low_segment = fingerprints & mask
    high_segment = fingerprints >> SEGMENT_BITS & mask
    tail = (fingerprints >> 2 * SEGMENT_BITS & (1 << 18) - 1)[:, None]
    low_codewords = nearby_codewords(low_segment)
    high_codewords = nearby_codewords(high_segment)
    codeword_pairs = (
        low_codewords[:, :, None] << 12 | high_codewords[:, None, :]
    ).reshape(-1, 36)
    key_parts = [
        (low_segment[:, None], high_codewords),
        (high_segment[:, None], low_codewords),
        (low_segment[:, None], tail),
        (high_segment[:, None], tail),
        (tail & 511, codeword_pairs),
        (tail >> 9, codeword_pairs),
    ]
    keys = np.hstack(
        [
            table << 48 | exact << 24 | fuzzy
            for table, (exact, fuzzy) in enumerate(key_parts)
        ]
    )
    is_valid = keys >= 0
    return keys[is_valid], np.repeat(fingerprints, is_valid.sum(axis=1))
