"""Isotonic curves and calibrated probabilities against plain definitions."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators.isotonic import fit_isotonic, isotonic_values
from carepath.operators.running import last_before
from carepath.plans import calibration
from folders import data_root

SCHEMA = "task string, model string, key long, fold int, label int, probs array<double>"


def plain_curve(x, y, at):
    """Least-squares non-decreasing fit: the highest mean from the left of the lowest to the right."""
    places = np.unique(x)
    n, s = (np.array([f(y[x == p]) for p in places]) for f in (len, np.sum))
    mean = lambda a, b: s[a:b + 1].sum() / n[a:b + 1].sum()
    fit = [max(min(mean(a, b) for b in range(i, len(places))) for a in range(i + 1)) for i in range(len(places))]
    return np.interp(at, places, fit)


def plain_calibration(rows):
    kept = [r for r in rows if r[5] is not None and not any(p is None or np.isnan(p) for p in r[5])]
    found = {}
    for task, model, key, fold, label, probs in kept:
        others = [r for r in kept if r[:2] == (task, model) and r[3] != fold]
        if not others:
            found[task, model, key] = probs
            continue
        low = 1 / (len(others) + 2)
        values = [float(np.clip(plain_curve(np.array([r[5][c] for r in others]), np.array([r[4] == c for r in others], int), p), low, 1 - low))
                  for c, p in enumerate(probs)]
        found[task, model, key] = [v / sum(values) for v in values]
    return found


def made_up_scores():
    rng, rows = random.Random(4), []
    for key in range(90):
        p = [round(rng.random(), rng.choice([1, 3])) for _ in range(3)]
        rows.append(("t", "m", key, key % 3, rng.choices(range(3), [x * x + 0.01 for x in p])[0], p))
        rows.append(("t", "one fold", key, 0, 1, p))
    odd = [None, [0.1, None, 0.2], [float("nan"), 0.5, 0.5]]
    return rows + [("t", "m", 100 + i, 1, 0, p) for i, p in enumerate(odd)]


def test_calibrated_equals_the_definition(spark):
    rows = made_up_scores()
    want = plain_calibration(rows)
    found = calibration.calibrated(spark.createDataFrame(rows, SCHEMA).repartition(5)).collect()
    assert len(found) == len(want)
    for r in found:
        assert r.calibrated == pytest.approx(want[r.task, r.model, r.key], abs=1e-12), r
    assert calibration.calibrated(spark.createDataFrame([], SCHEMA)).count() == 0


def test_labels_of_a_fold_leave_its_own_values_alone(spark):
    rows = made_up_scores()
    other = [(*r[:4], 2 - r[4], r[5]) if r[3] == 1 else r for r in rows]
    a, b = ({(r.model, r.key): r.calibrated for r in calibration.calibrated(spark.createDataFrame(x, SCHEMA)).where("fold = 1").collect()}
            for x in (rows, other))
    assert a == b


def test_a_curve_over_many_tasks_equals_one_pass(spark):
    # One curve of 40,000 points over 8 ranges, so most of its pools are merged from several tasks.
    points = spark.range(40_000).select(F.lit("c").alias("curve"), (F.col("id") / 40_000).alias("x"), F.lit(1).cast("long").alias("rows"),
                                        (F.pmod(F.xxhash64("id"), F.lit(40_000)) < F.col("id")).cast("long").alias("hits"))
    found = isotonic_values(points, fit_isotonic(points)).orderBy("x").toPandas()
    values = found["value"].to_numpy()
    assert len(found) == 40_000 and (np.diff(values) >= 0).all() and set(found["total"]) == {40_000}
    # At the optimum, every pool has the mean of its outcomes, and no beginning of it lies below that mean.
    for _, group in found.groupby("value"):
        mean = group["hits"].mean()
        assert mean == pytest.approx(group["value"].iloc[0])
        assert (group["hits"].cumsum() >= mean * np.arange(1, len(group) + 1) - 1e-9).all()


def test_last_before(spark):
    rows = spark.range(600).select((F.col("id") % 2).cast("string").alias("k"), "id", F.when(F.col("id") % 70 == 9, F.col("id")).alias("v"))
    for r in last_before(rows, "k", ["id"], "v").collect():
        assert r.v == max((i for i in range(r.id + 1) if i % 70 == 9 and i % 2 == int(r.k)), default=None)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_risk_never_falls_as_the_score_rises(spark, folder):
    out = tempfile.mkdtemp(prefix="carepath-calibrated-") + "/out"
    found = calibration.calibrated_probabilities(spark, f"{data_root()}/{folder}", out).where("task = 'readmission'").toPandas()
    scores = spark.read.parquet(f"{data_root()}/{folder}/binary_scores.parquet").where("not isnan(score)").select("model", "key", "score").toPandas()
    both = found.merge(scores, on=["model", "key"]).sort_values("score")
    assert len(both) == len(found) > 0
    for _, group in both.groupby(["model", "fold"]):
        assert (np.diff([c[1] for c in group["calibrated"]]) >= -1e-12).all()
    change = spark.read.parquet(f"{out}/cross_entropy").toPandas()
    assert (change["after"] > 0).all() and set(change["task"]) == {"readmission", "chapter"}
