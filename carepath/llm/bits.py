"""A filter of fixed size for hashed values: Spark finds the values, and every task can ask for them.

It holds all values put in, and lets a few others through, more of them the fuller it gets.  So it may
only leave out work that has no result."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS = 26


def bit_filter(values: DataFrame, bits: int = BITS) -> np.ndarray:
    """The filter of the values in the one long column of ``values``: 2 ** ``bits`` bits, in words of 64."""
    value = F.col(values.columns[0])
    found = (values.select(F.shiftright(value.bitwiseAND(F.lit((1 << bits) - 1)), 6).alias("at"), F.expr(f"shiftleft(1L, cast(`{values.columns[0]}` & 63 as int))").alias("bit"))
             .groupBy("at").agg(F.bit_or("bit").alias("bits")).toArrow())
    held = np.zeros(1 << bits - 6, np.uint64)
    held[found["at"].to_numpy()] = found["bits"].to_numpy().view(np.uint64)
    return held


def holds(held: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Whether each of the signed 64-bit values may have been put in."""
    return (held[(values & len(held) * 64 - 1) >> 6] >> (values & 63).astype(np.uint64) & np.uint64(1)).astype(bool)
