"""Code shapes, class-size plans, search budgets and the night census, by hand-worked cases."""

import datetime as dt

from pyspark.sql import functions as F

from carepath.functions.text import code_shape
from carepath.operators.balance import planned_sizes
from carepath.plans import etl, evaluation, samples
from folders import scale_dir


def test_code_shapes(spark):
    texts = [" k45.1", "K451", "C15 - C26", "U01-A02", "type", "2", "-", "", "K45.", "k45.12345"]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").withColumns(code_shape("t")).collect()
    assert [t.t for t in rows if t.code_start] == [" k45.1", "K451", "C15 - C26", "U01-A02", "K45.", "k45.12345"]
    assert [t.t for t in rows if t.full_code] == [" k45.1"] and [t.t for t in rows if t.block_range] == ["C15 - C26"]


def test_planned_sizes():
    sizes = dict(enumerate([100, 45, 10, 1]))
    final = lambda **k: [n for _, n in planned_sizes(sizes, **k).values()]
    assert final() == [50, 23, 25, 1] and final(undersampling=False) == [100, 45, 50, 1]
    assert final(target="count") == [39, 39, 39, 1] and final(target="median") == [27, 27, 13, 1]


def test_search_budgets_ignore_repeated_folds(spark, table_dir):
    at = dt.datetime(2024, 1, 1)
    rows = [(1, "trees", t, f, 0.5, "{}", "COMPLETE", at) for t in range(3) for f in range(5)] + [(2, "other", 0, 0, None, "{}", "FAIL", at)]
    folder = table_dir("tuning_trials", rows, "study_id long, learner string, trial int, fold int, metric double, params string, state string, finished_at timestamp_ntz")
    assert {tuple(r) for r in samples.model_budgets(spark, folder).collect()} == {
        ("trees", 100, 5, 500, 1, 3, 97), ("logistic", 20, 5, 100, 0, 0, 0), ("network", 20, 5, 100, 0, 0, 0)}


def test_census_counts_the_midnights_inside_stays(spark):
    folder = scale_dir("0.001")
    nights = 0
    for r in etl.timeline(spark, folder).where("end > start").select("start", "end").collect():
        midnight = dt.datetime.combine(r.start.date(), dt.time()) + dt.timedelta(days=1)
        while midnight < r.end:
            nights, midnight = nights + 1, midnight + dt.timedelta(days=1)
    census = etl.department_census(spark, folder)
    assert nights > 0 and census.agg(F.sum("episodes")).first()[0] == nights
    assert census.where("patients > episodes").count() == 0


def test_census_counts_overlapping_stays_of_a_patient_once(spark):
    day = lambda n: dt.date(2024, 1, 1) + dt.timedelta(days=n)
    spans = [("A", "p", 0, 5), ("A", "p", 0, 2), ("A", "p", 3, 8), ("A", "p", 10, 10), ("A", "q", 4, 6), (None, "p", 1, 1), (None, "q", 3, 3), ("A", "q", 4, 6)]
    want = {(d, day(n)): (sum(1 for x, _, a, b in spans if x == d and a <= n <= b), len({p for x, p, a, b in spans if x == d and a <= n <= b}))
            for d, _, low, high in spans for n in range(low, high + 1)}
    stays = spark.createDataFrame([(d, p, day(a), day(b)) for d, p, a, b in spans], "department string, person_id string, first date, last date")
    assert {(r.department, r.night): (r.episodes, r.patients) for r in etl.nights_census(stays).collect()} == want


def test_class_curves_end_at_full_recall(spark):
    curve = evaluation.class_pr_curve(spark, scale_dir("0.001"))
    last = curve.where("threshold is not null and ap is not null").groupBy("model", "class").agg(F.min_by("recall", "threshold").alias("r"))
    assert last.count() > 0 and last.where("abs(r - 1) > 1e-12").count() == 0
