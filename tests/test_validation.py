"""Out-of-fold scores and the yearly backtest: nothing is scored by a model that saw it."""

import tempfile

import pytest
from pyspark.sql import functions as F
from carepath.plans.etl import READMISSION_FEATURES, timeline
from carepath.session import cut_lineage
from carepath.sources import stages
from folders import scale_dir

LOGISTIC = {"learner": "logistic", "maxIter": 10}


@pytest.fixture(scope="module")
def rows(spark):
    return cut_lineage(timeline(spark, scale_dir("0.001")).select(
        *READMISSION_FEATURES, F.col("readmission").alias("label"), F.year("start").alias("start_year")))


def test_parts_that_are_stored_are_not_built_again(spark):
    path, built = tempfile.mkdtemp(prefix="carepath-parts-") + "/parts", []

    def build(value):
        built.append(value)
        if value == 3 and built.count(3) == 1:
            raise RuntimeError("lost")
        return spark.range(value).toDF("n")
    with pytest.raises(RuntimeError):
        stages.stored_parts(spark, path, "k", [1, 2, 3], build, "n long", at_once=1)
    assert stages.stored_parts(spark, path, "k", [1, 2, 3], build, "n long", at_once=1).count() == 6
    assert built == [1, 2, 3, 3]
    assert stages.stored_parts(spark, path, "k", [], build, "n long").count() == 0
