"""Global ranks and repeatable pseudo-random values.

A window with no partition key (``Window.orderBy``) runs on one task.  Here rows are
range-partitioned and sorted instead, stored, and numbered by their place in their
partition; the partitions' offsets, one row each, are broadcast back.  A value that
many rows share is split over partitions like any others.

``uniform`` is a per-key value in [0, 1) that depends only on (seed, purpose,
key), never on partitioning or row order, so splits and samplers repeat exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carepath.session import cut_lineage

# A row's monotonically increasing id holds its partition above these bits, and its place below.
PLACE_BITS = 33


def uniform(seed: int, purpose: str, key: Column | str) -> Column:
    """First 13 hex digits of md5('seed:purpose:key') over 2**52: uniform in [0, 1)."""
    key = F.col(key) if isinstance(key, str) else key
    text = F.concat(F.lit(f"{seed}:{purpose}:"), key.cast("string"))
    digits = F.conv(F.substring(F.md5(text), 1, 13), 16, 10).cast("long")
    return digits.cast("double") / F.lit(float(2 ** 52))


def ordered_parts(df: DataFrame, order_cols: list[str]) -> DataFrame:
    """``df`` in the order of ``order_cols``, cut into ranges: ``_part`` is the range of a row,
    and ``_place`` its place there, from 0.  The result is stored, so both stay as they are."""
    ranged = cut_lineage(df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols))
    return (ranged.withColumn("_id", F.monotonically_increasing_id())
            .withColumn("_part", F.shiftright("_id", PLACE_BITS))
            .withColumn("_place", F.col("_id") - F.shiftleft("_part", PLACE_BITS)).drop("_id"))


def global_row_number(df: DataFrame, order_cols: list[str], out: str = "rank") -> DataFrame:
    """1-based position of each row in the order of ``order_cols`` (ascending).

    ``order_cols`` must be non-null and unique per row (rank distinct values by
    passing a distinct frame).
    """
    placed = ordered_parts(df, order_cols)
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
               .select("_part", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))
    return (placed.join(F.broadcast(offsets), "_part")
            .withColumn(out, F.col("_before") + F.col("_place") + 1)
            .drop("_part", "_place", "_before"))


def dense_rank_values(df: DataFrame, col: str, out: str = "rank", base: int = 1) -> DataFrame:
    """Distinct non-null values of ``col`` with their dense rank (``base``-based)."""
    distinct = df.select(col).where(F.col(col).isNotNull()).distinct()
    ranked = global_row_number(distinct, [col], out)
    return ranked.withColumn(out, (F.col(out) - 1 + base).cast("long"))


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], out: str = "rank",
                size_col: str | None = None) -> DataFrame:
    """1-based rank inside each group of ``group_cols`` by ``order_cols``.

    Computed as one global rank over (group, order) minus the group's first
    rank, so a very large group is still spread over many tasks.  Group columns
    must be non-null; (group, order) must be unique per row.
    """
    g = global_row_number(df, group_cols + order_cols, "_grank")
    starts = g.groupBy(*group_cols).agg(F.min("_grank").alias("_gstart"),
                                        F.count(F.lit(1)).alias("_gsize"))
    out_df = g.join(starts, group_cols).withColumn(out, F.col("_grank") - F.col("_gstart") + 1)
    if size_col:
        out_df = out_df.withColumn(size_col, F.col("_gsize"))
    return out_df.drop("_grank", "_gstart", "_gsize")
