"""Broadcast only what has a checked size bound."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A dimension within both bounds is shipped to every task.
BROADCAST_ROW_LIMIT = 2_000_000
BROADCAST_BYTE_LIMIT = 128 << 20


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT,
                      max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast after checking that it is small.

    Above the bounds the frame is returned unmarked and the planner falls back to a
    shuffle join (or adaptive execution broadcasts it if it turns out small at run time).
    """
    return F.broadcast(df) if fits(df, max_rows, max_bytes) else df


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT, max_bytes: int = BROADCAST_BYTE_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows and ``max_bytes`` bytes, by its JSON form.

    The check reads at most ``max_rows + 1`` rows."""
    size = F.sum(F.octet_length(F.to_json(F.struct("*")))).alias("bytes")
    held = df.limit(max_rows + 1).agg(F.count(F.lit(1)).alias("rows"), size).first()
    return held["rows"] <= max_rows and (held["bytes"] or 0) <= max_bytes
