"""Parameter searches: the best set wins, and a search that was stopped repeats no trial."""

import tempfile

import pytest
from pyspark.sql import functions as F

from carepath.plans import models


class Fits:
    """Counts fits; a stand-in for a learner whose metric is known: -(x - 3)^2 + size / 100 - fold / 1000."""

    def __init__(self, stop_after=None):
        self.seen, self.stop_after = [], stop_after

    def make(self, params):
        outer = self

        class Learner:
            def fit(self, part):
                if len(outer.seen) == outer.stop_after:
                    raise RuntimeError("stopped for the test")
                outer.seen.append(params)
                return self

            def transform(self, part):
                return part.withColumn("value", F.lit(-(params["x"] - 3.0) ** 2 + params.get("size", 0) / 100) - F.col("fold") / 1000)
        return Learner()


def metric(scored):
    return scored.agg(F.avg("value")).first()[0]


@pytest.fixture()
def train(spark):
    return spark.range(12).select("id", (F.col("id") % 2).cast("int").alias("fold"))


def test_a_stopped_search_goes_on_where_it_was(spark, train):
    store = tempfile.mkdtemp(prefix="carepath-trials-") + "/trials"
    sets = [{"x": x} for x in (1, 4, 3, 9, 3)]
    first = Fits(stop_after=5)
    with pytest.raises(RuntimeError):
        models.search(spark, train, first.make, {}, 0, metric, fixed=sets, store=store)
    second = Fits()
    trials, best, value = models.search(spark, train, second.make, {}, 0, metric, fixed=sets, store=store)
    assert best == {"x": 3} and value == pytest.approx(-0.0005)
    assert trials.count() == 2 * len(sets) and {r.trial for r in trials.collect()} == set(range(5))
    third = Fits()
    assert models.search(spark, train, third.make, {}, 0, metric, fixed=sets + [{"x": 2}], store=store)[1] == {"x": 3}
    assert len(second.seen) < 8 and third.seen == [{"x": 2}] * 2


def test_halving_scores_few_sets_at_full_size(spark, train):
    fits = Fits()
    trials, best, value = models.halving_search(spark, train, fits.make, [{"x": x} for x in range(9)], "size", [1, 10, 100], metric)
    assert best == {"x": 3, "size": 100} and value == pytest.approx(0.9995)
    # Nine sets, then four, then two, each on two folds.
    sizes = [p["size"] for p in fits.seen]
    assert [sizes.count(s) for s in (1, 10, 100)] == [18, 8, 4]
    assert {(r.rung, r["count"]) for r in trials.groupBy("rung").count().collect()} == {(0, 18), (1, 8), (2, 4)}
