"""Metrics on the worked example and against brute force."""

import itertools
import random

import pytest

from carepath.plans import evaluation as E
from carepath.sources.tables import BINARY_SCORES, CLASS_SCORES

EXAMPLE = [(1, "m", 0, 0, 0.1), (2, "m", 0, 0, 0.4), (3, "m", 0, 1, 0.35), (4, "m", 0, 1, 0.8)]


def test_worked_example(spark, table_dir):
    d = table_dir("binary_scores", EXAMPLE, BINARY_SCORES)
    auc = {r["fold"]: r["auc"] for r in E.roc_auc(spark, d).collect()}
    assert auc[0] == pytest.approx(0.75) and auc[None] == pytest.approx(0.75)
    ap = {r["fold"]: r["ap"] for r in E.average_precision(spark, d).collect()}
    assert ap[None] == pytest.approx(0.833333, abs=1e-6)
    grid = {r["fold"]: (r["threshold"], r["f1"]) for r in E.best_f1_threshold(spark, d).collect()}
    assert grid[None] == (pytest.approx(0.11), pytest.approx(0.8))
    exact = E.best_f1_exact(spark, d).first()
    assert exact["threshold"] == 0.35 and exact["f1"] == pytest.approx(0.8, abs=1e-9)
    best = [r for r in E.best_ap_threshold(spark, d).collect() if r["best"]]
    assert len(best) == 1 and best[0]["i"] == 6 and best[0]["ap"] == pytest.approx(0.75)


def test_auc_matches_pair_count(spark, table_dir):
    # Made-up scores with many ties, a NaN and a null.
    rng = random.Random(3)
    rows = [(i, "m", i % 3, rng.randint(0, 1), round(rng.random(), 1)) for i in range(300)]
    rows += [(900, "m", 0, 1, float("nan")), (901, "m", 1, 0, None)]
    d = table_dir("binary_scores", rows, BINARY_SCORES)
    got = {r["fold"]: r["auc"] for r in E.roc_auc(spark, d).collect()}
    for fold in [None, 0, 1, 2]:
        sel = [r for r in rows[:300] if fold is None or r[2] == fold]
        pos = [r[4] for r in sel if r[3] == 1]
        neg = [r[4] for r in sel if r[3] == 0]
        wins = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p, n in itertools.product(pos, neg))
        assert got[fold] == pytest.approx(wins / (len(pos) * len(neg)))


def test_class_reports(spark, table_dir):
    rows = [(1, "m", 0, 0, [0.7, 0.2, 0.1]), (2, "m", 0, 1, [0.2, 0.7, 0.1]), (3, "m", 1, 1, [0.5, 0.5, 0.0]),
            (4, "m", 1, 2, [0.1, 0.1, 0.8]), (5, "m", 1, 2, [float("nan"), 0.5, 0.5])]
    d = table_dir("class_scores", rows, CLASS_SCORES)
    table_dir("binary_scores", EXAMPLE, BINARY_SCORES)
    rep = {r["item"]: r for r in E.classification_report(spark, d).collect()}
    assert rep["accuracy"]["f1"] == pytest.approx(0.75) and rep["accuracy"]["support"] == 4
    assert rep["0"]["precision"] == pytest.approx(0.5) and rep["1"]["recall"] == pytest.approx(0.5)
    cm = E.confusion_matrix(spark, d).collect()
    assert len(cm) == 9 and sum(r["rows"] for r in cm) == 4
    miss = {(r["fold"], r["label"]) for r in E.missing_classes(spark, d).collect()}
    assert miss == {(0, 2), (1, 0)}
    lines = E.named_report(spark, d).collect()
    assert all(len(r["line"]) == 80 + 2 + 4 * 10 + 3 * 2 for r in lines)
    dec = {r["key"]: r["pred"] for r in E.decide_classes(spark, d).collect() if r["kind"] == "class"}
    assert dec == {1: 0, 2: 1, 3: 0, 4: 2, 5: None}


def _mean_roc_reference(rows, points=100):
    """Plain-Python mean ROC: per fold, interpolate between consecutive distinct FPRs."""
    out = {}
    grid = [i / (points - 1) for i in range(points)]
    by_fold = {}
    for _, _, fold, label, score in rows:
        by_fold.setdefault(fold, []).append((score, label))
    curves = []
    for fold, items in by_fold.items():
        p = sum(1 for _, y in items if y == 1)
        n = len(items) - p
        if p == 0 or n == 0:
            continue
        pts = [(0.0, 0.0)]
        for t in sorted({s for s, _ in items}, reverse=True):
            tp = sum(1 for s, y in items if s >= t and y == 1)
            fp = sum(1 for s, y in items if s >= t and y != 1)
            pts.append((fp / n, tp / p))
        xs = sorted({x for x, _ in pts})
        hi = {x: max(y for xx, y in pts if xx == x) for x in xs}
        lo = {x: min(y for xx, y in pts if xx == x) for x in xs}
        vals = []
        for i, g in enumerate(grid):
            if i == 0:
                vals.append(0.0)
            elif g in hi:
                vals.append(hi[g])
            else:
                x0 = max(x for x in xs if x < g)
                x1 = min(x for x in xs if x > g)
                vals.append(hi[x0] + (lo[x1] - hi[x0]) * (g - x0) / (x1 - x0))
        curves.append(vals)
    mean = [sum(c[i] for c in curves) / len(curves) for i in range(points)]
    mean[-1] = 1.0
    auc = sum((grid[i] - grid[i - 1]) * (mean[i] + mean[i - 1]) / 2 for i in range(1, points))
    return mean, auc


def test_mean_roc_matches_reference(spark, table_dir):
    # Made-up scores: three folds, ties, one fold with very few rows.
    rng = random.Random(5)
    rows = [(i, "m", i % 3, rng.randint(0, 1), round(rng.random(), 2)) for i in range(240)]
    rows += [(500, "m", 3, 1, 0.4), (501, "m", 3, 0, 0.4)]
    d = table_dir("binary_scores", rows, BINARY_SCORES)
    got = sorted((r["i"], r["mean_tpr"], r["mean_auc"]) for r in E.mean_roc(spark, d).collect())
    mean, auc = _mean_roc_reference(rows)
    assert [g[0] for g in got] == list(range(100))
    assert [g[1] for g in got] == pytest.approx(mean)
    assert got[0][2] == pytest.approx(auc)
