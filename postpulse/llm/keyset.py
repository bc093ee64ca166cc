"""A filter of bounded size for keys that a table holds."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOST_BITS = 29


def key_filter(keys: DataFrame, column: str) -> Broadcast:
    """Bits for the hashed keys (longs) in ``column``, broadcast to tasks.

    It has about 16 bits a key and 64 MB at most.  With more keys it lets more
    strangers through, never fewer members, so what passes must still be
    joined with the keys.  The driver gets one row for each 64 bits.
    """
    bits = min(max((16 * keys.count()).bit_length(), 16), MOST_BITS)
    slot = F.col(column).bitwiseAND(F.lit((1 << bits) - 1))
    marks = (
        keys.select(
            F.shiftright(slot, 6).alias("word"),
            F.call_function("shiftleft", F.lit(1).cast("long"), slot.bitwiseAND(F.lit(63)).cast("int")).alias("bit"),
        )
        .groupBy("word")
        .agg(F.bit_or("bit").alias("bits"))
        .toArrow()
    )
    filled = np.zeros(1 << (bits - 6), np.uint64)
    filled[marks.column("word").to_numpy()] = marks.column("bits").to_numpy().view(np.uint64)
    return keys.sparkSession.sparkContext.broadcast(filled)


def may_hold(filled: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which of the unsigned 64-bit keys the filter lets through."""
    slot = keys & np.uint64(64 * len(filled) - 1)
    return (filled[slot >> np.uint64(6)] >> (slot & np.uint64(63)) & np.uint64(1)).astype(bool)
