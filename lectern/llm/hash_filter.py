"""A bitmap of hashed keys that tells tasks which keys cannot be in a set.

Every key of the set passes; a share of the others passes as well. Tasks use it to leave out rows that
a later join or aggregate would drop anyway, so its size changes how much is shuffled and never the result.
"""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
# 32 MB at most, whatever the number of keys.
MOST_BITS = 1 << 28


def hash_filter(keys: DataFrame) -> Broadcast:
    """The bitmap of ``key`` (64-bit hashes, one row each), sent to every executor."""
    bits = 1 << 16
    wanted = min(keys.count() * BITS_PER_KEY, MOST_BITS)
    while bits < wanted:
        bits *= 2
    slot = F.col("key").bitwiseAND(F.lit(bits - 1))
    marked = keys.select(slot.alias("slot")).select(
        F.shiftright("slot", 6).alias("word"), F.expr("shiftleft(1L, cast(slot & 63 as int))").alias("bit")
    )
    found = marked.groupBy("word").agg(F.bit_or("bit").alias("bits")).toArrow()
    words = np.zeros(bits // 64, np.int64)
    words[found["word"].to_numpy()] = found["bits"].to_numpy()
    return keys.sparkSession.sparkContext.broadcast(words.view(np.uint64))


def may_hold(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Whether each of ``keys`` (unsigned 64-bit hashes) may be in the set of a bitmap."""
    slots = keys & np.uint64(len(words) * 64 - 1)
    return (words[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
