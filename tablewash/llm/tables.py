"""Small helpers of the training-text jobs: filters of bounded size and hashes of ids."""

from __future__ import annotations

import numpy as np
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bits of the largest filter, 64 MB on every executor.  Sets of more than some 60 million hashes
#: still fit, but the filter then lets more others through.
MOST_BITS = 1 << 29
#: Bits in one value of Spark's bitmap aggregates.
_BITMAP_BITS = 8 * 4096


class HashFilter:
    """A set of 64-bit hashes as bits: every member passes, and few others do."""

    def __init__(self, bits: np.ndarray):
        self._bits, self._last = bits, np.uint64(8 * len(bits) - 1)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        """Which of the hashes may be in the set."""
        found = np.ones(len(hashes), bool)
        for place in (hashes & self._last, (hashes >> np.uint64(32)) & self._last):
            found &= (self._bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & np.uint8(1) == 1
        return found


def hash_filter(rows: DataFrame, column: str) -> Broadcast:
    """Broadcast a :class:`HashFilter` of the hashes in ``column``, sized by their number.

    An exact join has to follow.
    """
    count = rows.count()
    bits = min(MOST_BITS, max(_BITMAP_BITS, 1 << (8 * count).bit_length()))
    places = rows.select(F.explode(F.array(F.col(column).bitwiseAND(bits - 1),
                                           F.shiftrightunsigned(column, 32).bitwiseAND(bits - 1))).alias("place"))
    parts = places.groupBy(F.expr(f"place div {_BITMAP_BITS}").alias("part")).agg(
        F.bitmap_construct_agg(F.col("place") % _BITMAP_BITS).alias("bits")).toPandas()
    out = np.zeros((bits // _BITMAP_BITS, _BITMAP_BITS // 8), np.uint8)
    for part, data in zip(parts["part"], parts["bits"]):
        out[part] = np.frombuffer(data, np.uint8)
    return rows.sparkSession.sparkContext.broadcast(HashFilter(out.ravel()))


def remainder_of_id(divisor: int, id_col: str = "doc_id") -> Column:
    """crc32 of the id as text, modulo ``divisor``; a null id counts as empty text."""
    return F.crc32(F.coalesce(F.col(id_col).cast("string"), F.lit(""))) % divisor
