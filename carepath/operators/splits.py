"""Repeatable splits and folds.

Every random choice comes from ``uniform(seed, purpose, key)``, so a split is
the same under any partitioning or row order, and exact sizes come from ranks
rather than from per-row coin flips.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carepath.operators.ranking import global_row_number, rank_within, uniform

#: Patients that one task deals out to stratified group folds.
DEALT_TOGETHER = 5000


def holdout_split(df: DataFrame, key: str, test: float = 0.3, seed: int = 42,
                  purpose: str = "holdout") -> DataFrame:
    """``(key, is_test)``: exactly ceil(test * n) rows with the smallest
    pseudo-random value (ties by key) form the test part."""
    n = df.count()
    n_test = math.ceil(test * n - 1e-9) if n else 0
    ranked = global_row_number(df.select(key, uniform(seed, purpose, key).alias("_u")), ["_u", key], "_r")
    return ranked.select(key, (F.col("_r") <= n_test).alias("is_test"))


def stratified_folds(df: DataFrame, group_cols: list[str], key: str, k: int = 5) -> DataFrame:
    """Fold = floor((rank - 1) * k / n_c), ranking by ``key`` inside each class."""
    r = rank_within(df, group_cols, [key], "_rank", size_col="_size")
    return r.withColumn("fold", F.floor((F.col("_rank") - 1) * k / F.col("_size")).cast("int")) \
        .drop("_rank", "_size")


def entity_strata(samples: DataFrame, task: str = "task", entity: str = "patient",
                  label: str = "label") -> DataFrame:
    """Per (task, entity): the largest label (stratum) and the sample count."""
    return samples.groupBy(task, entity).agg(F.max(label).alias("stratum"),
                                             F.count(F.lit(1)).alias("samples"))


def group_holdout_split(samples: DataFrame, k: int = 5, seed: int = 42) -> DataFrame:
    """About 1/k of patients per (task, stratum) go to the test side, all their
    samples with them: rank patients by a pseudo-random value, first fold is test."""
    ents = entity_strata(samples).withColumn("_u", uniform(seed, "group_holdout", "patient"))
    r = rank_within(ents, ["task", "stratum"], ["_u", "patient"], "_rank", size_col="_n")
    test = F.floor((F.col("_rank") - 1) * k / F.col("_n")) == 0
    return r.select("task", "patient", F.col("stratum").cast("int"), "samples", test.alias("is_test"))


def _deal(patients: pd.DataFrame) -> pd.DataFrame:
    """Give each patient, those with most samples first, to the fold that has least of the patient's classes."""
    k = int(patients["_k"].iloc[0])
    owner = np.repeat(np.arange(len(patients)), patients["_labels"].map(len))
    classes, place = np.unique(np.concatenate(patients["_labels"].to_numpy()), return_inverse=True)
    held = np.zeros((len(patients), len(classes)))
    held[owner, place] = np.concatenate(patients["_counts"].to_numpy())
    share, sizes = held / held.sum(axis=0), held.sum(axis=1)
    loads, folds = np.zeros((k, len(classes))), np.zeros(len(patients), int)
    for i in np.lexsort((patients["_rank"], -sizes)):
        folds[i] = np.lexsort((loads.sum(axis=1), np.round(loads @ share[i], 9)))[0]
        loads[folds[i]] += held[i]
    return patients[["task", "patient"]].assign(fold=(folds + patients["_turn"]) % k)


def stratified_group_folds(samples: DataFrame, seed: int = 42, k_default: int = 5,
                           fixed_k_tasks: tuple[str, ...] = ("readmission",)) -> DataFrame:
    """Folds that never split a patient and keep class shares close.

    Patients are ordered by their samples of each class, rarest class first, so those with a rare class
    stand together.  Every ``DEALT_TOGETHER`` neighbours are dealt out in one task, each to the fold that
    has least of the patient's classes, so every such block is even by itself.  Every fold gets a patient
    when there are at least k.  Tasks outside ``fixed_k_tasks`` use k = min(k_default, smallest class size).
    """
    held = samples.groupBy("task", "patient", "label").agg(F.count(F.lit(1)).alias("_n"))
    sizes = held.groupBy("task", "label").agg(F.sum("_n").alias("_csize"))
    ks = sizes.groupBy("task").agg(F.min("_csize").alias("_min")).select(
        "task", F.when(F.col("task").isin(*fixed_k_tasks), F.lit(k_default))
        .otherwise(F.least(F.lit(k_default), F.col("_min"))).cast("int").alias("_k"))
    by_class = F.sort_array(F.collect_list(F.struct("_csize", "label", (-F.col("_n")).alias("_neg"))))
    ents = (held.join(F.broadcast(sizes), ["task", "label"]).groupBy("task", "patient")
            .agg(by_class.alias("_classes")).withColumn("_u", uniform(seed, "group_folds", "patient")))
    ranked = rank_within(ents, ["task"], ["_classes", "_u", "patient"], "_rank").join(F.broadcast(ks), "task")

    block = F.floor((F.col("_rank") - 1) / DEALT_TOGETHER)
    dealt = ranked.select("task", "patient", "_rank", "_k", block.alias("_block"), F.pmod(F.xxhash64(F.lit(seed), block), F.col("_k")).alias("_turn"),
                          F.col("_classes.label").alias("_labels"), F.transform("_classes._neg", lambda n: -n).alias("_counts"))
    folds = dealt.groupBy("task", "_block").applyInPandas(_deal, "task string, patient long, fold int")
    return samples.join(folds, ["task", "patient"]).select("sample_id", "task", "patient", "label", "fold")
