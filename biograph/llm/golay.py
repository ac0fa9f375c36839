"""LSH keys based on the Golay code: 64-bit values within Hamming distance four share a key.

The (23, 12) Golay code is perfect: each 23-bit word is within distance three of exactly one
codeword, its *nearest* codeword. The one or six codewords within distance four are *nearby*. Two
words at distance two therefore share a nearby codeword: the nearest codeword of a word between
them. For two words at distance one, the nearest codeword of each is nearby the other.

A fingerprint is split into three segments. By the pigeonhole principle, four bit errors leave

* one segment exact and another with at most two errors, or
* two segments with exactly one error each.

Each case has its own keys, about 48 in total. Unrelated pairs collide at a rate of 2 in 100,000.
"""

from collections.abc import Iterator
from itertools import combinations, permutations

import numpy as np

MAX_DISTANCE = 4

_LENGTH, _CHECK_BITS, _INDEX_BITS = 23, 11, 12
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
_GENERATOR_POLYNOMIAL = 0b110001110101
# The bit offset and width of each segment.
_SEGMENTS = ((0, 22), (22, 21), (43, 21))
_KEY_BITS = 34


def _compute_syndromes(words: np.ndarray) -> np.ndarray:
    for shift in reversed(range(_INDEX_BITS)):
        words = words ^ (
            (words >> (shift + _CHECK_BITS)) * (_GENERATOR_POLYNOMIAL << shift)
        )
    return words


def _build_error_table() -> np.ndarray:
    """Map each syndrome to its error patterns of up to four bits, by weight, padded with -1."""
    bit_combinations = (
        bits for weight in range(5) for bits in combinations(range(_LENGTH), weight)
    )
    errors = np.array([sum(1 << bit for bit in bits) for bits in bit_combinations])
    errors = errors[np.argsort(_compute_syndromes(errors), kind="stable")]
    syndromes = _compute_syndromes(errors)
    table = np.full((1 << _CHECK_BITS, 6), -1, np.int32)
    table[syndromes, np.arange(len(errors)) - np.searchsorted(syndromes, syndromes)] = (
        errors
    )
    return table


_ERROR_TABLE = _build_error_table()


def find_nearby_codewords(words: np.ndarray) -> np.ndarray:
    """Return each 23-bit word's nearby codewords as 12-bit indices, nearest first, -1 padded."""
    errors = _ERROR_TABLE[_compute_syndromes(words)]
    return np.where(errors < 0, -1, (words[:, None] ^ errors) >> _CHECK_BITS)


def compute_lsh_keys(fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return all LSH keys of the 64-bit fingerprints and the fingerprint index of each key."""
    tables = enumerate(_iter_key_tables(fingerprints))
    keys = np.hstack([table | (table_id << _KEY_BITS) for table_id, table in tables])
    rows, columns = np.nonzero(keys >= 0)
    return keys[rows, columns], rows


def _iter_key_tables(fingerprints: np.ndarray) -> Iterator[np.ndarray]:
    """Yield six keys per fingerprint for each error distribution. Negative keys are padding."""
    segments = [
        (fingerprints >> offset) & ((1 << width) - 1) for offset, width in _SEGMENTS
    ]
    codewords = [find_nearby_codewords(segment) for segment in segments]
    for exact, fuzzy in permutations(range(3), 2):
        yield (segments[exact][:, None] << _INDEX_BITS) | codewords[fuzzy]
    parity = [
        np.bitwise_count(segment)[:, None].astype(np.int64) & 1 for segment in segments
    ]
    for a, b in combinations(range(3), 2):
        # One error flips the parity of segment a, so one fingerprint of a matching pair uses its
        # nearest codeword in segment a and the other in segment b. The combined parity of the two
        # segments is unchanged.
        codewords_a = np.where(parity[a], codewords[a], codewords[a][:, :1])
        codewords_b = np.where(parity[a], codewords[b][:, :1], codewords[b])
        yield ((parity[a] ^ parity[b]) << 2 * _INDEX_BITS) | (
            codewords_a << _INDEX_BITS
        ) | codewords_b
