"""Fixed-size sets of 64-bit hashes that every task can hold.

A bitmap never misses a member and lets some others through, so it only spares
work before an exact join. Its size does not depend on the data.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 1 << 23


def of(hashes: DataFrame) -> np.ndarray:
    """The bitmap of a DataFrame's only column, of at most BITS distinct positions."""
    column = F.col(hashes.columns[0])
    positions = hashes.select(column.bitwiseAND(F.lit(BITS - 1)).cast("int").alias("position")).distinct().toArrow()
    flags = np.zeros(BITS, dtype=bool)
    flags[positions.column(0).to_numpy()] = True
    return np.packbits(flags)


def holds(bitmap: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    position = (hashes & np.uint64(BITS - 1)).astype(np.int64)
    return (bitmap[position >> 3] >> (7 - (position & 7))) & 1 > 0
