"""A filter of fixed size for hashes that later steps may need, small enough for every task."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FILTER_BITS = 27


class HashFilter:
    """Which 64-bit hashes may be in a set: one bit for each value of their leading bits, so its size never grows.

    A hash outside the set is let through now and then, more often the larger the set is; none inside is missed.
    """

    def __init__(self, hashes: DataFrame):
        slot = F.shiftrightunsigned("id", 64 - FILTER_BITS)
        cells = hashes.groupBy(F.shiftright(slot, 6).alias("cell")) \
            .agg(F.bit_or(F.expr(f"shiftleft(1L, CAST(shiftrightunsigned(id, {64 - FILTER_BITS}) & 63 AS INT))")).alias("bits")).toArrow()
        self.cells = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        self.cells[cells["cell"].to_numpy()] = cells["bits"].to_numpy().view(np.uint64)

    def __call__(self, hashes: np.ndarray) -> np.ndarray:
        slot = hashes >> np.uint64(64 - FILTER_BITS)
        return (self.cells[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
