"""Splits, samplers and neighbour search on small made-up windows."""

import math
import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators import balance as B
from carepath.operators import splits
from carepath.plans import samples as P
from carepath.sources.tables import HISTORY_SAMPLES, TUNING_TRIALS
from folders import scale_dir


def _windows(sizes, seed=1):
    """Made-up history windows: classes of the given sizes in one task."""
    rng = random.Random(seed)
    rows, sid = [], 0
    for label, n in enumerate(sizes):
        for _ in range(n):
            sid += 1
            length = rng.randint(1, 4)
            seq = [[float(rng.randint(0, 5)) for _ in range(10)] for _ in range(length)]
            rows.append((sid, sid // 3, 2 + sid % 5, "t", seq, length, label))
    return rows


def _sizes(df):
    return sorted((r["label"], r["n"]) for r in df.groupBy("label").agg(F.count(F.lit(1)).alias("n")).collect())


@pytest.fixture()
def windows(spark):
    return spark.createDataFrame(_windows([100, 45, 10, 1]), HISTORY_SAMPLES)


def test_class_sizes_after_rebalancing(spark, windows):
    assert _sizes(B.random_undersample(windows, ["task", "label"], "sample_id")) == [(0, 1), (1, 1), (2, 1), (3, 1)]
    assert _sizes(B.random_oversample(windows)) == [(0, 100), (1, 100), (2, 100), (3, 100)]
    assert _sizes(B.sequence_smote(windows)) == [(0, 100), (1, 50), (2, 50), (3, 50)]
    assert _sizes(B.temporal_smote(windows)) == [(0, 100), (1, 100), (2, 100), (3, 1)]
    assert _sizes(B.hybrid_balance(windows)) == [(0, 100), (1, 45), (2, 50), (3, 1)]
    assert _sizes(B.hybrid_balance(windows, undersampling=True)) == [(0, 50), (1, 23), (2, 25), (3, 1)]


def test_synthetic_rows_lie_between_parents(spark, windows):
    out = B.sequence_smote(windows)
    flat = {r["sample_id"]: np.array(r["seq"]).ravel() for r in out.where(~F.col("is_synthetic")).collect()}
    for r in out.where(F.col("is_synthetic")).collect():
        x, y, s = flat[r["base_id"]], flat[r["neighbour_id"]], np.array(r["seq"]).ravel()
        assert np.all(s >= np.minimum(x, y) - 1e-9) and np.all(s <= np.maximum(x, y) + 1e-9)


def _nearest(rows, k):
    """(sample, rank) -> neighbour, by measuring every pair of one class."""
    found = {}
    for r in rows:
        same = [o for o in rows if o["label"] == r["label"] and o["sample_id"] != r["sample_id"]]
        d = sorted((round(float(np.linalg.norm(np.array(o["vec"]) - np.array(r["vec"]))), 6), o["sample_id"]) for o in same)
        found |= {(r["sample_id"], i + 1): sid for i, (_, sid) in enumerate(d[:k])}
    return found


def test_a_stopped_fold_store_goes_on_where_it_was(spark, table_dir):
    d = table_dir("history_samples", [r[:3] + ("chapter",) + r[4:] for r in _windows([60, 30])], HISTORY_SAMPLES)
    built, store = [], tempfile.mkdtemp(prefix="carepath-folds-")

    def balance(train, stop_after=None):
        if len(built) == stop_after:
            raise RuntimeError("stopped for the test")
        built.append(train)
        return B.random_oversample(train)

    def stopped(train):
        return balance(train, 2)

    stopped.__name__ = balance.__name__
    with pytest.raises(RuntimeError):
        P.materialize_balanced_folds(spark, d, balance_fn=stopped, store=store)
    folds = P.materialize_balanced_folds(spark, d, balance_fn=balance, store=store)
    assert len(built) == 5 and folds.select("fold").distinct().count() == 5
    assert folds.where("patient is null").count() == 0
    P.materialize_balanced_folds(spark, d, balance_fn=balance, store=store)
    assert len(built) == 5


@pytest.mark.parametrize("together", [splits.DEALT_TOGETHER, 60])
def test_group_folds_keep_class_shares(spark, monkeypatch, together):
    monkeypatch.setattr(splits, "DEALT_TOGETHER", together)
    folds = P.stratified_group_folds(spark, scale_dir("0.01"))
    k = {r["task"]: r["k"] for r in folds.groupBy("task").agg((F.max("fold") + 1).alias("k")).collect()}
    counts = {}
    for r in folds.groupBy("task", "label", "fold").count().collect():
        counts.setdefault((r["task"], r["label"]), []).append(r["count"])
    for (task, label), held in counts.items():
        share = sum(held) / k[task]
        # A sample or two more where a class has few samples, or few blocks of patients even each other out.
        assert max(abs(n - share) for n in held) <= max(0.1 * share, 2 if together > 1000 else 4), (task, label, held)


def test_group_splits_keep_patients_whole(spark, windows, table_dir):
    d = table_dir("history_samples", _windows([100, 45, 10, 1]), HISTORY_SAMPLES)
    hold = P.group_holdout_split(spark, d).collect()
    assert len({r["patient"] for r in hold}) == len(hold)
    folds = P.stratified_group_folds(spark, d).collect()
    per_patient = {}
    for r in folds:
        per_patient.setdefault(r["patient"], set()).add(r["fold"])
    assert all(len(v) == 1 for v in per_patient.values())
    strat = P.stratified_folds(spark, d).collect()
    counts = {}
    for r in strat:
        counts.setdefault((r["label"], r["fold"]), 0)
        counts[(r["label"], r["fold"])] += 1
    for label, n in enumerate([100, 45, 10, 1]):
        sizes = [counts.get((label, f), 0) for f in range(5)]
        assert sum(sizes) == n and max(sizes) - min(sizes) <= 1


def test_shuffle_batches_repeatable(spark, table_dir):
    d = table_dir("history_samples", _windows([30, 50]), HISTORY_SAMPLES)
    a = {r["sample_id"]: r["position"] for r in P.shuffle_batches(spark, d).collect()}
    assert sorted(a.values()) == list(range(1, 81))
    b = {r["sample_id"]: r["position"] for r in P.shuffle_batches(spark, d, seed=7).collect()}
    assert a != b


def test_select_trials_patience(spark, table_dir):
    import datetime as dt
    vals = [0.5, 0.6, 0.55, 0.58, 0.59, 0.6, 0.57, 0.7, float("nan")]
    rows = [(1, "trees", t, 0, v, "{}", "complete", dt.datetime(2026, 1, 1)) for t, v in enumerate(vals)]
    d = table_dir("tuning_trials", rows, TUNING_TRIALS)
    r = P.select_trials(spark, d, patience=4).first()
    assert (r["trials"], r["best_trial"], r["stop_trial"]) == (8, 7, 5)


def test_a_rows_own_values_are_not_computed_again_for_every_array_element(spark):
    draw, mixed = F.upper(F.col("draw")), F.col("x")
    assert str(B.augment(F.col("seq"), F.col("key"), 1)).count("warp") == 1
    assert str(B._mix(mixed, F.col("y"), draw)).lower().count("array(upper(draw))") == 1
    assert str(B._noisy_mix(mixed, F.col("y"), draw, F.col("key"), 1, 0.01)).lower().count("upper(draw)") == 1
