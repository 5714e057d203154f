"""Isotonic regression of many curves at once, and its values at any point.

Points that break the order pool with their neighbours, and pools of a part of the curve are the same
whether the rest has been seen or not.  So each task pools the range of points that it holds, and only these
pools meet in one task per curve.  With 0/1 outcomes they number at most about n ** (2/3).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.running import last_before

POOLS = "curve string, low double, high double, rows long, hits long"
FITTED = "curve string, starts double, high double, value double, next_low double, next_value double, total long"


def pool(points: pd.DataFrame) -> pd.DataFrame:
    """Merge neighbours of a curve until the share of hits rises from each pool to the next.

    ``points`` are sorted by curve and place; each pass merges all runs that don't rise."""
    while len(points):
        curve, rows, hits = (points[c].to_numpy() for c in ("curve", "rows", "hits"))
        rises = (curve[1:] != curve[:-1]) | (hits[1:] * rows[:-1] > hits[:-1] * rows[1:])
        if rises.all():
            break
        first = np.flatnonzero(np.concatenate([[True], rises]))
        last = np.append(first[1:], len(points)) - 1
        points = pd.DataFrame({"curve": curve[first], "low": points["low"].to_numpy()[first], "high": points["high"].to_numpy()[last],
                               "rows": np.add.reduceat(rows, first), "hits": np.add.reduceat(hits, first)})
    return points


def _pool_range(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    held = None
    for batch in batches:
        held = pool(batch if held is None else pd.concat([held, batch], ignore_index=True))
    if held is not None:
        yield held


def _finish(pools: pd.DataFrame) -> pd.DataFrame:
    found = pool(pools.sort_values("low", ignore_index=True))
    value = found["hits"] / found["rows"]
    starts = found["low"].where(found.index > 0, -np.inf)
    return pd.DataFrame({"curve": found["curve"], "starts": starts, "high": found["high"], "value": value,
                         "next_low": found["low"].shift(-1), "next_value": value.shift(-1), "total": found["rows"].sum()})


def fit_isotonic(points: DataFrame) -> DataFrame:
    """The non-decreasing function with the least squared error to 0/1 outcomes, per curve.

    ``points`` has one row per (curve, x): ``rows`` outcomes there, ``hits`` of them 1.  The result has a row
    per pool: ``value`` holds from ``starts`` to ``high``, the next pool begins at ``next_low``, and ``total``
    counts the curve's outcomes.  The first pool starts at minus infinity."""
    ranged = (points.select("curve", F.col("x").alias("low"), F.col("x").alias("high"), "rows", "hits")
              .repartitionByRange("curve", "low").sortWithinPartitions("curve", "low"))
    return ranged.mapInPandas(_pool_range, POOLS).groupBy("curve").applyInPandas(_finish, FITTED)


def _value_at(x: Column, fit: str) -> Column:
    """Linear between pools, constant before the first and after the last."""
    f = F.col(fit)
    between = f["value"] + (x - f["high"]) / (f["next_low"] - f["high"]) * (f["next_value"] - f["value"])
    return F.when((x > f["high"]) & f["next_low"].isNotNull(), between).otherwise(f["value"])


def isotonic_values(rows: DataFrame, fitted: DataFrame) -> DataFrame:
    """``rows`` (curve, x, ...) with ``value``, the curve's function at x, and ``total``; both null without a fit.

    Rows and pools are sorted together, so neither a large curve nor its pools gather in one task."""
    pools = fitted.select("curve", F.col("starts").alias("x"), F.struct(*fitted.columns[1:]).alias("_fit"))
    both = rows.withColumn("_asked", F.lit(1)).unionByName(pools.withColumn("_asked", F.lit(0)), allowMissingColumns=True)
    found = last_before(both, "curve", ["x", "_asked"], "_fit").where("_asked = 1")
    return found.select(*rows.columns, _value_at(F.col("x"), "_fit").alias("value"), F.col("_fit.total").alias("total"))
