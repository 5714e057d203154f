"""Encoded episodes, history windows, tabular rebalancing and exports, against plain versions."""

import random
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from carepath.operators import balance as B
from carepath.plans import datasets as D
from carepath.plans.etl import timeline
from carepath.sources.tables import HISTORY_SAMPLES
from folders import scale_dir


def test_ranks_of_numbers_texts_and_lists(spark):
    # Made-up values: 10 stands after 2, capitals before small letters, a short list before a longer one.
    rows = [(10.0, "b", ["a", "b"], 7), (2.0, "B", ["a"], None), (None, "a b", [], 7), (-1.5, None, None, 8), (10.0, "", ["B"], -3), (2.5, "é", ["a"], 7)]
    found = D.encode_ranks(spark.createDataFrame(rows, "n double, t string, l array<string>, i int"),
                           {"rn": "n", "rt": "t", "rl": "l", "ri": "i"}).collect()
    assert len(found) == len(rows)
    for c in "ntli":
        order = sorted({tuple(v) if isinstance(v, list) else v for v in (r[c] for r in found) if v is not None})
        for r in found:
            value = tuple(r[c]) if isinstance(r[c], list) else r[c]
            assert r[f"r{c}"] == (None if value is None else order.index(value))
    empty = D.encode_ranks(spark.createDataFrame([], "n double, t string"), {"rn": "n", "rt": "t"})
    assert empty.columns == ["n", "t", "rn", "rt"] and empty.count() == 0


def _plain_inputs(episodes):
    kept = [e for e in episodes if all(e[c] is not None for c in D.REQUIRED)]
    sources = {"care": "care", "department": "department", "year": "year", "urgency": "urgency", "patients": "patients",
               "chapter": "main_chapter", "secondary": "secondary_chapters", "stay": "stay_hours"}
    ranks = {name: {repr(v): i for i, v in enumerate(sorted({repr(e[c]): e[c] for e in kept}.values()))} for name, c in sources.items()}
    return {(e.patient_id, e.visit): {name: ranks[name][repr(e[c])] for name, c in sources.items()} | {"label": e.readmission} for e in kept}


def test_encoded_episodes_equal_a_plain_version(spark):
    want = _plain_inputs(timeline(spark, scale_dir("0.001")).collect())
    found = D.readmission_sequence_inputs(spark, scale_dir("0.001")).collect()
    assert len(found) == len(want) > 0
    for r in found:
        assert {c: r[c] for c in want[r.patient_id, r.visit]} == want[r.patient_id, r.visit]


def test_windows_hold_the_steps_before_each_episode(spark):
    # One patient with many episodes and gaps between visits, cut into buckets of 7 rows.
    rng = random.Random(3)
    visits = [(1, v) for v in rng.sample(range(1, 200), 60)] + [(2, 4), (3, 1), (3, 9)]
    rows = [(p, v, rng.randrange(2), rng.choice([None, 1, 2]), rng.randrange(9)) for p, v in visits]
    found = D.history_windows(spark.createDataFrame(rows, "patient_id long, visit int, label int, sex int, stay int"), ["sex", "stay"], "t", 3, 7)
    got = {(r.patient_id, r.visit): (r.seq, r.length, r.label) for r in found.collect()}
    want = {}
    for p, v, label, *_ in rows:
        before = [[float(r[3] or 0), float(r[4])] for r in sorted(rows, key=lambda r: r[1]) if r[0] == p and r[1] < v][-3:]
        if before:
            want[p, v] = ([[0.0, 0.0]] * (3 - len(before)) + before, len(before), label)
    assert got == want


def _classes(spark, sizes):
    rng = random.Random(5)
    rows = [(label, 100 * label + i // 3, i % 3 + 1, [float(rng.randrange(12)) for _ in range(4)]) for label, n in enumerate(sizes) for i in range(n)]
    return rows, spark.createDataFrame(rows, "label int, patient_id long, visit int, features array<double>")


def _on_a_line(x, y, s):
    """Is s = x + t (y - x) for one t in [0, 1)?"""
    gap, moved = y - x, s - x
    t = moved @ gap / (gap @ gap) if gap.any() else 0.0
    return -1e-9 <= t < 1 and np.allclose(x + t * gap, s)


@pytest.mark.parametrize("job,want", [
    (lambda d: B.tabular_smote(d), [60, 60, 60, 60]), (lambda d: B.balance_to_mean(d), [60, 25, 24, 24]),
    (lambda d: B.balance_to_mean(d, undersample=True), [24, 24, 24, 24]), (lambda d: B.balance_to_mean(d, smote=False), [60, 25, 10, 1])],
    ids=["largest", "mean", "mean and cut", "as it was"])
def test_tabular_rows_are_mixed_with_near_rows_of_their_class(spark, job, want):
    rows, table = _classes(spark, [60, 25, 10, 1])
    found = job(table).collect()
    assert [sum(r.label == label for r in found) for label in range(4)] == want
    by_key = {r[:3]: np.array(r[3]) for r in rows}
    kept = [r for r in found if not r.is_synthetic]
    assert len({(r.label, r.patient_id, r.visit) for r in kept}) == len(kept)
    for r in found:
        x, made = by_key[r.label, r.patient_id, r.visit], np.array(r.features)
        if not r.is_synthetic:
            assert (x == made).all()
            continue
        others = sorted((((x - v) ** 2).sum(), k) for k, v in by_key.items() if k[0] == r.label and k[1:] != (r.patient_id, r.visit))
        near = [by_key[k] for d, k in others if d <= others[min(5, len(others)) - 1][0]] or [x]
        assert any(_on_a_line(x, y, made) for y in near)


def test_tabular_jobs_balance_the_encoded_chapters(spark):
    grown = D.tabular_smote(spark, scale_dir("0.001"), min_count=30).groupBy("label").count().collect()
    assert len(grown) > 1 and len({r["count"] for r in grown}) == 1
    even = D.balance_to_mean(spark, scale_dir("0.001"), undersample=True, min_count=30).groupBy("label").count().collect()
    assert len(even) == len(grown) and len({r["count"] for r in even}) == 1


def test_augmented_copies_stay_close_to_their_window(spark):
    rng = random.Random(7)
    rows = [(i, i, 2, "t", [[float(rng.randrange(6)) for _ in range(10)] for _ in range(1 + i % 4)], 1 + i % 4, int(i > 25)) for i in range(32)]
    found = B.augment_oversample(spark.createDataFrame(rows, HISTORY_SAMPLES)).collect()
    again = B.augment_oversample(spark.createDataFrame(rows[::-1], HISTORY_SAMPLES).repartition(5)).collect()
    assert sorted(map(str, found)) == sorted(map(str, again))
    assert [sum(r.label == c for r in found) for c in (0, 1)] == [26, 26]
    originals = {str(r[4]) for r in rows}
    for r in found:
        assert r.is_synthetic != (str(r.seq) in originals)
    # Warped values stay within a feature's range; drift adds at most 0.1, noise about 0.02.
    lows, highs = (f([f(r[4], axis=0) for r in rows], axis=0) for f in (np.min, np.max))
    for r in found:
        assert (np.array(r.seq) > lows - 0.25).all() and (np.array(r.seq) < highs + 0.25).all()
