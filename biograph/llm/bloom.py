"""A Bloom filter over hashes, used to drop non-matching rows before a shuffle.

Its size is capped, so it can always be broadcast. Beyond a few million keys the false positive
rate rises, but there are never false negatives.
"""

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_NUM_PROBES = 4
_BITS_PER_KEY = 128
_MAX_BITS = 1 << 28


def build_bloom_filter(hashes: DataFrame) -> Broadcast:
    """Build and broadcast a Bloom filter from a single-column DataFrame of 64-bit hashes."""
    num_bits = min(_BITS_PER_KEY << hashes.count().bit_length(), _MAX_BITS)
    key = F.col(hashes.columns[0])
    low = key.bitwiseAND(0xFFFFFFFF)
    high = F.shiftright(key, 32)
    probes = F.array(
        *((low + probe * high).bitwiseAND(num_bits - 1) for probe in range(_NUM_PROBES))
    )
    nonzero_words = (
        hashes.select(F.explode(probes).alias("bit"))
        .groupBy(F.shiftright("bit", 6).alias("word"))
        .agg(F.bit_or(F.expr("shiftleft(1L, int(bit % 64))")).alias("bits"))
        .toArrow()
    )
    bitset = np.zeros(num_bits // 64, np.int64)
    bitset[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return hashes.sparkSession.sparkContext.broadcast(bitset)


def probe_bloom_filter(bitset: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return the indices of the hashes that may be in ``bitset``, the filter's broadcast value."""
    indices = np.arange(len(hashes))
    for probe in range(_NUM_PROBES):
        bit_index = ((hashes & 0xFFFFFFFF) + probe * (hashes >> 32)) & (
            64 * len(bitset) - 1
        )
        is_set = (bitset[bit_index >> 6] >> (bit_index & 63)) & 1 == 1
        indices, hashes = indices[is_set], hashes[is_set]
    return indices
