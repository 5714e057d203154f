"""Rebalancing: undersampling, copies, augmented copies and neighbour mixing.

Only class sizes reach the driver (one row per class).  New rows are produced
by a *draw table*: ``spark.range(total)`` spread over all tasks, each draw
mapped to its class by a comparison tree over the class offsets, its base
sample picked by a pseudo-random rank, and joined to the class members by
(class, rank).  Neighbours come from exact k-NN of the drawn bases only
(``knn_within``).  Every random choice is ``uniform(seed, purpose, key)``, so
results do not depend on partitioning.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carepath.operators.neighbours import knn_within
from carepath.operators.ranking import global_row_number, rank_within, uniform
from carepath.operators.sequences import FEATURES, HISTORY_LENGTH, flat, pad, unflatten

SEQUENCE_OUTPUT = ["task", "label", "sample_id", "is_synthetic", "base_id", "neighbour_id", "seq", "length"]


@dataclass(frozen=True)
class ClassPlan:
    """Rows a class keeps (``keep``, None = all) and rows to add (``add``)."""
    key: tuple
    size: int
    keep: int | None
    add: int


def class_sizes(df: DataFrame, group_cols: list[str]) -> dict[tuple, int]:
    """Rows per class; one small row per class is collected."""
    rows = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("n")).collect()
    return {tuple(r[c] for c in group_cols): int(r["n"]) for r in rows}


def _by_task(sizes: dict[tuple, int]) -> dict:
    tasks: dict = {}
    for key, n in sizes.items():
        tasks.setdefault(key[:-1], {})[key] = n
    return tasks


def _draw_key(group_cols: list[str], j: Column) -> Column:
    return F.concat_ws(":", *[F.col(g).cast("string") for g in group_cols], j.cast("string"))


def draws(spark, plans: list[ClassPlan], group_cols: list[str], types: dict[str, str]) -> DataFrame:
    """One row per new sample: (group..., j) with j = 1..add within its class."""
    plans = [p for p in plans if p.add > 0]
    if not plans:
        schema = ", ".join(f"{g} {types[g]}" for g in group_cols) + ", j long, n_c long"
        return spark.createDataFrame([], schema)
    offsets, total = [], 0
    for p in plans:
        offsets.append(total)
        total += p.add
    plan_rows = [(i, offsets[i], p.size if p.keep is None else p.keep, *p.key) for i, p in enumerate(plans)]
    schema = "_ci int, _off long, n_c long, " + ", ".join(f"{g} {types[g]}" for g in group_cols)
    plan_df = F.broadcast(spark.createDataFrame(plan_rows, schema))
    begun = F.filter(F.array(*[F.lit(o).cast("long") for o in offsets]), lambda o: o <= F.col("id"))
    idx = F.size(begun) - 1  # the class whose share of the new samples holds this id
    ids = spark.range(total).withColumn("_ci", idx)
    return (ids.join(plan_df, "_ci")
            .select(*group_cols, (F.col("id") - F.col("_off") + 1).alias("j"), "n_c"))


def undersample_ranks(df: DataFrame, group_cols: list[str], id_col: str, seed: int,
                      purpose: str = "undersample") -> DataFrame:
    """Members ranked within their class by a pseudo-random value (ties by id)."""
    tagged = df.withColumn("_u", uniform(seed, purpose, id_col))
    return rank_within(tagged, group_cols, ["_u", id_col], "_urank").drop("_u")


def random_undersample(df: DataFrame, group_cols: list[str], id_col: str, cap: int | None = None,
                       seed: int = 0, task_cols: list[str] | None = None) -> DataFrame:
    """Keep min(n_c, target) rows per class, target = the smallest class of the
    task (or ``cap``), choosing the rows with the smallest pseudo-random value."""
    task_cols = task_cols if task_cols is not None else group_cols[:-1]
    sizes = df.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_n"))
    if cap is None:
        target = sizes.groupBy(*task_cols).agg(F.min("_n").alias("_t")) if task_cols else \
            sizes.agg(F.min("_n").alias("_t"))
    else:
        target = sizes.select(*task_cols).distinct().withColumn("_t", F.lit(cap)) if task_cols else \
            sizes.select(F.lit(cap).alias("_t")).limit(1)
    ranked = undersample_ranks(df, group_cols, id_col, seed)
    joined = ranked.join(F.broadcast(target), task_cols) if task_cols else ranked.crossJoin(F.broadcast(target))
    return joined.where(F.col("_urank") <= F.col("_t")).select(*df.columns)


def _members(df: DataFrame, group_cols: list[str], id_col: str) -> DataFrame:
    return rank_within(df, group_cols, [id_col], "_mrank")


def random_oversample(samples: DataFrame, seed: int = 42, draw_key: bool = False) -> DataFrame:
    """Grow every class of a task to the largest by copies drawn with replacement.

    With ``draw_key`` the copies carry ``_dk``, the key of their draw."""
    spark = samples.sparkSession
    g = ["task", "label"]
    sizes = class_sizes(samples, g)
    plans = []
    for task, classes in _by_task(sizes).items():
        top = max(classes.values())
        plans += [ClassPlan(k, n, None, top - n) for k, n in classes.items()]
    d = draws(spark, plans, g, {"task": "string", "label": "int"})
    d = d.withColumn("_mrank", F.floor(uniform(seed, "oversample", _draw_key(g, F.col("j"))) * F.col("n_c")) + 1)
    members = _members(samples, g, "sample_id")
    copies = d.join(members, [*g, "_mrank"]).select(
        _draw_key(g, F.col("j")).alias("_dk"), "task", "label", F.lit(None).cast("long").alias("sample_id"), F.lit(True).alias("is_synthetic"),
        F.col("sample_id").alias("base_id"), F.lit(None).cast("long").alias("neighbour_id"), "seq", "length")
    originals = samples.select(F.lit(None).cast("string").alias("_dk"), "task", "label", "sample_id",
                               F.lit(False).alias("is_synthetic"), F.col("sample_id").alias("base_id"),
                               F.lit(None).cast("long").alias("neighbour_id"), "seq", "length")
    out = originals.unionByName(copies)
    return out if draw_key else out.drop("_dk")


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)``, with ``value`` computed once per row.

    Within a function over array elements, a plain expression is computed anew for every element."""
    return F.transform(F.array(value), use)[0]


def _hash_uniform(*parts: Column) -> Column:
    """Uniform in (0, 1] from a 64-bit hash of the parts (cheap, per array element)."""
    h = F.xxhash64(*parts)
    return (F.abs(h % F.lit(1 << 52)).cast("double") + 1.0) / F.lit(float(1 << 52))


def _gauss(seed: int, key: Column, i: Column, j: Column, salt: str) -> Column:
    u1 = _hash_uniform(F.lit(seed), F.lit(salt + "a"), key, i, j)
    u2 = _hash_uniform(F.lit(seed), F.lit(salt + "b"), key, i, j)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def augment(seq: Column, key: Column, seed: int, speed_ratio: float = 1.5, knots: int = 3,
            drift: tuple[float, float] = (0.05, 0.1), noise: float = 0.02, width: int = FEATURES) -> Column:
    """Time warp, then drift, then Gaussian noise, each driven by hashes of ``key``.

    The warp moves through the window at a speed that changes at ``knots``
    evenly spaced points (each speed in [1/ratio, ratio]) and reads features by
    linear interpolation; drift adds a per-feature linear trend whose end value
    lies in ``drift`` with a random sign; noise is N(0, noise) per value.
    """
    n = F.size(seq)
    seg = F.greatest(n - 1, F.lit(1)) / F.lit(knots + 1)
    speeds = F.transform(F.sequence(F.lit(0), F.lit(knots)), lambda s: F.exp(
        (2.0 * _hash_uniform(F.lit(seed), F.lit("warp"), key, s) - 1.0) * math.log(speed_ratio)))
    # What each feature has drifted by at the end of the window.
    drifts = F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda f: (
        (F.lit(drift[0]) + (drift[1] - drift[0]) * _hash_uniform(F.lit(seed), F.lit("drift"), key, f))
        * F.when(_hash_uniform(F.lit(seed), F.lit("sign"), key, f) < 0.5, -1.0).otherwise(1.0)))

    def travelled(speeds: Column, x: Column) -> Column:
        return F.aggregate(F.sequence(F.lit(0), F.lit(knots)), F.lit(0.0),
                           lambda acc, s: acc + F.element_at(speeds, s + 1) *
                           F.greatest(F.least(x - s * seg, seg), F.lit(0.0)))

    def warped(p: Column) -> Column:
        lo = F.floor(p).cast("int")
        hi = F.least(lo + 1, n - 1)
        fr = p - lo
        return F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda f: (
            F.element_at(F.element_at(seq, lo + 1), f + 1) * (1 - fr)
            + F.element_at(F.element_at(seq, hi + 1), f + 1) * fr))

    def steps(w: Column) -> Column:
        def final(t: Column) -> Column:
            # Travelled distance at step t under piecewise-constant speeds, rescaled to [0, n-1].
            place = F.when(w["total"] > 0, travelled(w["speeds"], t) / w["total"] * (n - 1)).otherwise(F.lit(0.0))
            frac = F.when(n > 1, t / (n - 1)).otherwise(F.lit(0.0))
            return F.transform(_once(place, warped), lambda v, f: (
                v + F.element_at(w["drifts"], f + 1) * frac + noise * _gauss(seed, key, t, f, "noise")))

        return F.transform(F.sequence(F.lit(0), n - 1), final)

    whole = _once(speeds, lambda speeds: F.struct(speeds.alias("speeds"), travelled(speeds, n - 1).alias("total"), drifts.alias("drifts")))
    return F.when(n > 0, _once(whole, steps)).otherwise(seq)


def augment_oversample(samples: DataFrame, seed: int = 42) -> DataFrame:
    """``random_oversample`` whose copies are time-warped, drifted and noised."""
    out = random_oversample(samples, seed, draw_key=True)
    return (out.withColumn("seq", F.when(F.col("is_synthetic"), augment(F.col("seq"), F.col("_dk"), seed))
                           .otherwise(F.col("seq")))
            .drop("_dk"))


# ---------------------------------------------------------------- neighbour mixing

def _mix(x: Column, y: Column, lam: Column) -> Column:
    """x + lam * (y - x), elementwise over flat vectors."""
    return _once(lam, lambda lam: F.zip_with(x, y, lambda a, b: a + lam * (b - a)))


def _noisy_mix(x: Column, y: Column, alpha: Column, key: Column, seed: int, sigma: float) -> Column:
    """alpha * x + (1 - alpha) * y + N(0, sigma) per value."""
    pairs = F.arrays_zip(x.alias("x"), y.alias("y"))
    drawn = F.struct(alpha.alias("alpha"), key.alias("key"))
    return _once(drawn, lambda d: F.transform(pairs, lambda p, i: d["alpha"] * p["x"] + (1 - d["alpha"]) * p["y"]
                                              + sigma * _gauss(seed, d["key"], i, F.lit(0), "mix")))


def neighbour_synthesis(members: DataFrame, plans: list[ClassPlan], group_cols: list[str], id_col: str,
                        vec_col: str, k: int, seed: int, pool: int | None, mode: str,
                        types: dict[str, str], sigma: float = 0.01) -> DataFrame:
    """Synthetic rows ``(group..., base_id, neighbour_id, vec)`` for every plan.

    ``mode`` 'interpolate': x + lambda (y - x), lambda in [0, 1), neighbour among
    the k nearest others (a one-row class uses itself).  'noisy': alpha x +
    (1 - alpha) y + noise, neighbour among the k - 1 nearest others.  Bases come
    from the class's pool (the ``pool`` members with the smallest pseudo-random
    value), and neighbours are searched in the same pool.
    """
    spark = members.sparkSession
    if not any(p.add > 0 for p in plans):
        return members.select(*group_cols, F.col(id_col).alias("base_id"),
                              F.col(id_col).alias("neighbour_id"), vec_col).limit(0)
    # Only classes that grow are ranked and searched.
    members = members.where(reduce(or_, [reduce(and_, [F.col(g).eqNullSafe(F.lit(v)) for g, v in zip(group_cols, p.key)])
                                         for p in plans if p.add > 0]))
    # Vectors are wide: all choices are made on ids, and the vectors of a chosen pair are joined last.
    vectors = members.select(*group_cols, id_col, vec_col)
    tagged = members.select(*group_cols, id_col, uniform(seed, "pool", id_col).alias("_pu"))
    ranked = rank_within(tagged, group_cols, ["_pu", id_col], "_mrank").drop("_pu")
    if pool is not None:
        ranked = ranked.where(F.col("_mrank") <= pool)
        vectors = vectors.join(ranked.select(*group_cols, id_col), [*group_cols, id_col], "left_semi")
    pool_plans = [ClassPlan(p.key, p.size if pool is None else min(p.size, pool), None, p.add) for p in plans]
    d = draws(spark, pool_plans, group_cols, types)
    dk = _draw_key(group_cols, F.col("j"))
    d = d.withColumn("_mrank", F.floor(uniform(seed, "base", dk) * F.col("n_c")) + 1)
    based = d.join(ranked.withColumnRenamed(id_col, "base_id"), [*group_cols, "_mrank"]).select(*group_cols, "j", "base_id")
    kk = k if mode == "interpolate" else k - 1
    bases = based.select(*group_cols, F.col("base_id").alias(id_col)).distinct()
    nn = knn_within(vectors.join(bases, [*group_cols, id_col], "left_semi"), vectors, group_cols, id_col, vec_col, max(kk, 1))
    nn = nn.where(F.col("rank") <= kk) if kk >= 1 else nn.where(F.lit(False))
    near = nn.groupBy(*group_cols, F.col(id_col).alias("base_id")).agg(
        F.sort_array(F.collect_list(F.struct("rank", "neighbour_id"))).alias("_near"))
    pick = F.floor(uniform(seed, "neighbour", dk) * F.size("_near")).cast("int")
    # No other member (one-row class): the base is its own neighbour.
    picked = based.join(near, [*group_cols, "base_id"], "left").select(
        *group_cols, "j", "base_id", F.coalesce(F.get("_near", pick)["neighbour_id"], "base_id").alias("neighbour_id"))
    joined = (picked.join(vectors.select(*group_cols, F.col(id_col).alias("neighbour_id"), F.col(vec_col).alias("_y")), [*group_cols, "neighbour_id"])
              .join(vectors.select(*group_cols, F.col(id_col).alias("base_id"), F.col(vec_col).alias("_x")), [*group_cols, "base_id"])
              .withColumn("_dk", dk))
    lam = uniform(seed, "lambda", F.col("_dk"))
    if mode == "interpolate":
        vec = _mix(F.col("_x"), F.col("_y"), lam)
    else:
        vec = _noisy_mix(F.col("_x"), F.col("_y"), lam, F.col("_dk"), seed, sigma)
    return joined.select(*group_cols, "base_id", "neighbour_id", vec.alias(vec_col))


def _padded_members(samples: DataFrame, length: int) -> DataFrame:
    return samples.withColumn("_vec", flat("seq", length))


def _sequence_output(samples: DataFrame, synth: DataFrame, length_expr: Column, length: int,
                     kept: DataFrame | None = None) -> DataFrame:
    base = kept if kept is not None else samples
    originals = base.select("task", "label", "sample_id", F.lit(False).alias("is_synthetic"),
                            F.col("sample_id").alias("base_id"), F.lit(None).cast("long").alias("neighbour_id"),
                            pad("seq", length).alias("seq"), "length")
    new = synth.select("task", "label", F.lit(None).cast("long").alias("sample_id"),
                       F.lit(True).alias("is_synthetic"), "base_id", F.col("neighbour_id").cast("long"),
                       unflatten("_vec").alias("seq"), length_expr.cast("int").alias("length"))
    return originals.unionByName(new).select(*SEQUENCE_OUTPUT)


_SEQ_TYPES = {"task": "string", "label": "int"}


def sequence_smote(samples: DataFrame, ratio: float = 0.5, k: int = 5, pool: int | None = None,
                   seed: int = 42, length: int = HISTORY_LENGTH) -> DataFrame:
    """Grow classes below int(largest * ratio) to that size by interpolation with
    one of a base's k nearest same-class windows; length = int(class median)."""
    g = ["task", "label"]
    sizes = class_sizes(samples, g)
    plans = []
    for task, classes in _by_task(sizes).items():
        target = int(max(classes.values()) * ratio)
        plans += [ClassPlan(key, n, None, max(0, target - n)) for key, n in classes.items()]
    members = _padded_members(samples, length)
    synth = neighbour_synthesis(members, plans, g, "sample_id", "_vec", k, seed, pool, "interpolate", _SEQ_TYPES)
    medians = samples.groupBy(*g).agg(F.percentile("length", 0.5).alias("_med"))
    synth = synth.join(F.broadcast(medians), g)
    return _sequence_output(samples, synth, F.floor(F.col("_med")), length)


def temporal_smote(samples: DataFrame, k: int = 5, pool: int | None = None, seed: int = 42,
                   length: int = HISTORY_LENGTH) -> DataFrame:
    """Grow every class with 2+ samples to the largest class by noisy convex
    mixes of a base and one of its k - 1 nearest same-class windows."""
    g = ["task", "label"]
    sizes = class_sizes(samples, g)
    plans = []
    for task, classes in _by_task(sizes).items():
        target = max(classes.values())
        plans += [ClassPlan(key, n, None, target - n if n >= 2 else 0) for key, n in classes.items()]
    members = _padded_members(samples, length)
    synth = neighbour_synthesis(members, plans, g, "sample_id", "_vec", k, seed, pool, "noisy", _SEQ_TYPES)
    return _sequence_output(samples, synth, F.lit(length), length)


def planned_sizes(classes: dict, under: float = 0.5, over: float = 0.5, target: str = "fraction",
                  undersampling: bool = True) -> dict:
    """Per class its size after shrinking, and its final size.

    Classes above the mean shrink: to ``under`` of themselves (``fraction``), or to the mean
    (``count``) or median (``median``) class size.  The others grow to ``over`` of the largest
    one left, or to the mean (``count``), unless they have one row or 85 % of that already."""
    mean = sum(classes.values()) / len(classes)
    sizes = {"count": int(mean), "median": int(statistics.median(classes.values()))}
    shrunk = {}
    for key, n in classes.items():
        keep = sizes.get(target, math.ceil(n * under))
        shrunk[key] = keep if undersampling and n > mean and n > keep else n
    goal = sizes["count"] if target == "count" else int(max(shrunk.values()) * over)
    return {key: (m, goal if m == classes[key] and 2 <= m < 0.85 * goal else m) for key, m in shrunk.items()}


def hybrid_plans(sizes: dict[tuple, int], under: float, over: float, undersampling: bool,
                 target: str = "fraction") -> list[ClassPlan]:
    plans = []
    for classes in _by_task(sizes).values():
        for key, (m, final) in planned_sizes(classes, under, over, target, undersampling).items():
            plans.append(ClassPlan(key, classes[key], m if m < classes[key] else None, final - m))
    return plans


def hybrid_balance(samples: DataFrame, under: float = 0.5, over: float = 0.5, k: int = 5,
                   pool: int | None = None, undersampling: bool = False, seed: int = 42,
                   length: int = HISTORY_LENGTH, target: str = "fraction") -> DataFrame:
    """Optionally shrink classes above the mean, then grow small classes by noisy
    neighbour mixing, to the sizes of ``planned_sizes``."""
    g = ["task", "label"]
    plans = hybrid_plans(class_sizes(samples, g), under, over, undersampling, target)
    kept = samples
    shrink = [(p.key, p.keep) for p in plans if p.keep is not None]
    if shrink:
        spark = samples.sparkSession
        caps = spark.createDataFrame([(t, l, c) for (t, l), c in shrink], "task string, label int, _cap long")
        ranked = undersample_ranks(samples, g, "sample_id", seed)
        kept = (ranked.join(F.broadcast(caps), g, "left")
                .where(F.col("_cap").isNull() | (F.col("_urank") <= F.col("_cap"))).select(*samples.columns))
    members = _padded_members(kept, length)
    synth = neighbour_synthesis(members, plans, g, "sample_id", "_vec", k, seed, pool, "noisy", _SEQ_TYPES)
    return _sequence_output(samples, synth, F.lit(length), length, kept=kept)


# ---------------------------------------------------------------- tabular rows

TABULAR_OUTPUT = ["label", "is_synthetic", "patient_id", "visit", "features"]


def _tabular(rows: DataFrame, plans: list[ClassPlan], k: int, seed: int, kept: DataFrame | None = None) -> DataFrame:
    base = kept if kept is not None else rows
    keyed = global_row_number(rows, ["patient_id", "visit"], "_rid")
    synth = neighbour_synthesis(keyed.select("label", "_rid", "features"), plans, ["label"], "_rid", "features",
                                k, seed, None, "interpolate", {"label": "int"})
    keys = keyed.select("label", F.col("_rid").alias("base_id"), "patient_id", "visit")
    new = synth.join(keys, ["label", "base_id"]).select("label", F.lit(True).alias("is_synthetic"), "patient_id",
                                             "visit", "features")
    old = base.select("label", F.lit(False).alias("is_synthetic"), "patient_id", "visit", "features")
    return old.unionByName(new).select(*TABULAR_OUTPUT)


def tabular_smote(rows: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """Grow every class of (label, patient_id, visit, features) rows to the largest."""
    sizes = class_sizes(rows, ["label"])
    top = max(sizes.values()) if sizes else 0
    plans = [ClassPlan(key, n, None, top - n) for key, n in sizes.items()]
    return _tabular(rows, plans, k, seed)


def balance_to_mean(rows: DataFrame, smote: bool = True, undersample: bool = False, k: int = 5,
                    seed: int = 42) -> DataFrame:
    """Interpolate classes below int(mean size) up to it; optionally cut larger ones to it."""
    sizes = class_sizes(rows, ["label"])
    target = int(sum(sizes.values()) / len(sizes)) if sizes else 0
    plans = [ClassPlan(key, n, None, target - n if smote and n < target else 0) for key, n in sizes.items()]
    kept = rows
    if undersample:
        tagged = rows.withColumn("_key", F.concat_ws(":", F.col("patient_id").cast("string"),
                                                     F.col("visit").cast("string")))
        ranked = undersample_ranks(tagged, ["label"], "_key", seed)
        kept = ranked.where(F.col("_urank") <= target).select(*rows.columns)
    return _tabular(rows, plans, k, seed, kept=kept)
