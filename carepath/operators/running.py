"""Running sums per key, for keys of any size.

A window with one partition per key makes a placeholder patient with a third of all rows the work
of one task.  Here the rows are cut into ranges by key and time, each range sums its own part
of a key, and the totals of the earlier parts are added.  Results equal those of one window per key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from carepath.operators.ranking import ordered_parts


def sums_before(df: DataFrame, key: str, order_cols: list[str], columns: list[str]) -> DataFrame:
    """``df`` with each of ``columns`` replaced by its sum over all earlier rows of the same ``key``.

    Order columns are not null.  The first row of a key has 0, and null values count as 0."""
    parts = ordered_parts(df, [key, *order_cols]).withColumns({c: F.coalesce(c, F.lit(0)) for c in columns})
    inside = Window.partitionBy(key, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (parts.groupBy(key, "_part").agg(*(F.sum(c).alias(f"_{c}") for c in columns))
               .select(key, "_part", *(F.coalesce(F.sum(f"_{c}").over(earlier), F.lit(0)).alias(f"_{c}") for c in columns)))
    summed = parts.withColumns({c: F.coalesce(F.sum(c).over(inside), F.lit(0)) for c in columns})
    return (summed.join(offsets, [key, "_part"])
            .withColumns({c: F.col(c) + F.col(f"_{c}") for c in columns}).select(*df.columns))


def last_before(df: DataFrame, key: str, order_cols: list[str], column: str) -> DataFrame:
    """``df`` with every null of ``column`` replaced by the last value before it in the order of its ``key``.

    Nulls before a key's first value stay."""
    parts = ordered_parts(df, [key, *order_cols])
    inside = Window.partitionBy(key, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    ends = parts.groupBy(key, "_part").agg(F.max_by(column, F.when(F.col(column).isNotNull(), F.col("_place"))).alias("_end"))
    carried = ends.select(key, "_part", F.last("_end", ignorenulls=True).over(earlier).alias("_carried"))
    filled = parts.withColumn(column, F.last(column, ignorenulls=True).over(inside))
    return filled.join(carried, [key, "_part"]).withColumn(column, F.coalesce(column, "_carried")).select(*df.columns)


def max_before(df: DataFrame, key: str, order_cols: list[str], column: str, out: str) -> DataFrame:
    """``df`` with the largest ``column`` of all earlier rows of the same ``key`` as ``out``; null if there is none."""
    parts = ordered_parts(df, [key, *order_cols])
    inside = Window.partitionBy(key, "_part").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy(key).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    tops = parts.groupBy(key, "_part").agg(F.max(column).alias("_top")).select(key, "_part", F.max("_top").over(earlier).alias("_before"))
    found = parts.withColumn(out, F.max(column).over(inside)).join(tops, [key, "_part"])
    return found.withColumn(out, F.greatest(out, "_before")).select(*df.columns, out)
