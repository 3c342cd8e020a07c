"""A filter of fixed size for a set of 64-bit keys.

Every key sets the bit that its last digits name.  Keys outside the set can
pass, the more the larger the set is, so an exact test has to follow.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BITS = 1 << 24
BYTES_PER_ROW = 4096


def bit_filter(df: DataFrame, key: Column) -> np.ndarray:
    """The bits of all values of ``key``, ``BITS`` in number."""
    place = key.bitwiseAND(BITS - 1) + 1
    rows = (df.groupBy(F.bitmap_bucket_number(place).alias("part"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bits")).collect())
    bits = np.zeros(BITS // 8, np.uint8)
    for row in rows:
        if row.part is not None:
            bits[(row.part - 1) * BYTES_PER_ROW:row.part * BYTES_PER_ROW] = np.frombuffer(row.bits, np.uint8)
    return bits


def passes(bits: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each of ``keys`` (unsigned), whether its bit is set."""
    place = keys & np.uint64(BITS - 1)
    return bits[(place >> np.uint64(3)).astype(np.int64)] >> (place & np.uint64(7)).astype(np.uint8) & 1 > 0
