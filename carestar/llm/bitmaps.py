"""Bitmaps of hashes, of one size however many rows there are, that tell workers which rows may matter.

A hash that was put in is always found.  Now and then another one is found as
well because it shares a place, so whoever needs certainty checks what is left.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Bits of a hash that choose its place: 2 ** 25 places take 4 MB.
FILTER_BITS = 25
EMPTY = np.zeros(2 ** (FILTER_BITS - 3), np.uint8)


def holds(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which ``keys`` have their place in ``bitmap`` set."""
    place = keys >> np.uint64(64 - FILTER_BITS)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1


def bitmap_of(keys: DataFrame) -> np.ndarray:
    """A bitmap of the hashes in ``keys`` (key), put together by Spark in blocks of 4 kB."""
    place = F.shiftrightunsigned("key", 64 - FILTER_BITS)
    blocks = keys.groupBy(F.bitmap_bucket_number(place + 1).alias("block")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(place + 1)).alias("bits"))
    bitmap = np.zeros((2 ** (FILTER_BITS - 15), 4096), np.uint8)
    for row in blocks.collect():  # at most as many rows as the bitmap has blocks
        bitmap[row["block"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.reshape(-1)
