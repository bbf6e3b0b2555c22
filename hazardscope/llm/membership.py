"""A fixed-size filter that lets all wanted 64-bit keys through, and few others.

It saves a shuffle: a pass over the texts emits rows only for keys that may be
wanted, and an exact join follows.  When there are more keys than the filter
has room for, it lets more of the others through but never loses one.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 26


def key_filter(keys: DataFrame) -> Broadcast:
    """Broadcast 8 MB with the bits of the first column's keys (long)."""
    slot = (F.pmod(F.col(keys.columns[0]), F.lit(BITS)) + 1).alias("slot")
    parts = (keys.select(slot).groupBy(F.bitmap_bucket_number("slot").alias("bucket"))
             .agg(F.bitmap_construct_agg(F.bitmap_bit_position("slot")).alias("bits")))
    found = np.zeros(BITS // 8, np.uint8)
    for row in parts.toLocalIterator():
        part = np.frombuffer(bytes(row.bits), np.uint8)
        found[(row.bucket - 1) * len(part):row.bucket * len(part)] = part
    return keys.sparkSession.sparkContext.broadcast(found)


def may_hold(bits: np.ndarray, key: int) -> bool:
    slot = key % BITS
    return bool(bits[slot // 8] >> (slot % 8) & 1)
