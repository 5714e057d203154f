"""Feature importances and held-out reports written by the model jobs."""

import tempfile

import pytest
from pyspark.ml import Pipeline
from pyspark.ml.classification import GBTClassifier, LogisticRegression, OneVsRest
from pyspark.ml.feature import VectorAssembler

from carepath.plans import etl, models
from carepath.session import cut_lineage
from folders import scale_dir


def _fit(spark, learner, rows):
    df = spark.createDataFrame(rows, "a double, b double, label int")
    pipe = Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), learner])
    return pipe.fit(df)


def test_feature_importance_ranks_the_signal(spark):
    # Made-up rows: the label follows column b; column a is constant.
    rows = [(1.0, float(i % 7), int(i % 7 >= 3)) for i in range(200)]
    gbt = GBTClassifier(labelCol="label", featuresCol="features", maxIter=5, maxDepth=2, seed=1)
    imp = models.feature_importance(spark, _fit(spark, gbt, rows), ["a", "b"]).orderBy("rank").collect()
    assert [r["feature"] for r in imp] == ["b", "a"]
    assert [r["rank"] for r in imp] == [1, 2]
    assert sum(r["importance"] for r in imp) == pytest.approx(1.0)

    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=20)
    imp = models.feature_importance(spark, _fit(spark, lr, rows), ["a", "b"]).collect()
    assert {r["feature"] for r in imp} == {"a", "b"}

    multi = [(float(i % 2), float(i % 3), i % 3) for i in range(150)]
    ovr = OneVsRest(classifier=GBTClassifier(maxIter=3, maxDepth=2, seed=1), labelCol="label",
                    featuresCol="features")
    imp = models.feature_importance(spark, _fit(spark, ovr, multi), ["a", "b"]).orderBy("rank").collect()
    assert imp[0]["feature"] == "b" and len(imp) == 2


def test_binary_test_reports(spark):
    # Made-up held-out scores; one row is exactly on the threshold.
    rows = [(1, 0, 0.1), (2, 0, 0.4), (3, 1, 0.35), (4, 1, 0.8), (5, 1, 0.5)]
    scored = spark.createDataFrame(rows, "row_key long, label int, score double")
    base = tempfile.mkdtemp(prefix="carepath-reports-")
    models.binary_test_reports(scored, base)
    rep = {r["class"]: r for r in spark.read.parquet(f"{base}/classification_report").collect()}
    # score >= 0.5 predicts 1: rows 4 and 5; row 3 is a missed positive.
    assert rep[1]["support"] == 3 and rep[1]["tp"] == 2 and rep[1]["precision"] == pytest.approx(1.0)
    assert rep[0]["support"] == 2 and rep[0]["recall"] == pytest.approx(1.0)
    roc = spark.read.parquet(f"{base}/roc_points").collect()
    assert (0.0, 0.0) in {(r["fpr"], r["tpr"]) for r in roc}
    assert max((r["fpr"], r["tpr"]) for r in roc) == (1.0, 1.0)
    sweep = spark.read.parquet(f"{base}/threshold_sweep").collect()
    assert len(sweep) == 16


def test_class_test_reports(spark):
    # Made-up class probabilities for three classes.
    rows = [(1, 0, "A", [0.7, 0.2, 0.1]), (2, 1, "B", [0.1, 0.8, 0.1]), (3, 2, "C", [0.3, 0.3, 0.4]),
            (4, 2, "C", [0.5, 0.2, 0.3]), (5, 1, "B", [0.2, 0.6, 0.2])]
    scored = spark.createDataFrame(rows, "row_key long, label int, label_name string, probs array<double>")
    base = tempfile.mkdtemp(prefix="carepath-reports-")
    models.class_test_reports(scored, base)
    names = {r["label"]: r["label_name"] for r in spark.read.parquet(f"{base}/label_dictionary").collect()}
    assert names == {0: "A", 1: "B", 2: "C"}
    conf = {(r["label"], r["pred"]): r["rows"] for r in spark.read.parquet(f"{base}/confusion_matrix").collect()}
    assert conf == {(0, 0): 1, (1, 1): 2, (2, 2): 1, (2, 0): 1}
    per = spark.read.parquet(f"{base}/class_roc_points").select("class").distinct().count()
    assert per == 3
    micro = spark.read.parquet(f"{base}/micro_roc_points").collect()
    assert max((r["fpr"], r["tpr"]) for r in micro) == (1.0, 1.0)
    named = {r["class"]: r["label_name"] for r in spark.read.parquet(f"{base}/named_report").collect()}
    assert named == {0: "A", 1: "B", 2: "C"}


def test_fold_curves(spark):
    # Made-up rows in three folds; the label follows column b.
    rows = [(float(i % 5), float(i % 7), int(i % 7 >= 3), i % 3) for i in range(210)]
    train = spark.createDataFrame(rows, "a double, b double, label int, fold int")

    def make(p):
        lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=int(p["maxIter"]))
        return Pipeline(stages=[VectorAssembler(inputCols=["a", "b"], outputCol="features"), lr])

    base = tempfile.mkdtemp(prefix="carepath-reports-")
    models.fold_curves(spark, train, make, {"maxIter": 20}, base)
    roc = spark.read.parquet(f"{base}/fold_roc_points")
    assert sorted(r["fold"] for r in roc.select("fold").distinct().collect()) == [0, 1, 2]
    mean = spark.read.parquet(f"{base}/mean_roc").orderBy("i").collect()
    assert len(mean) == 100 and mean[0]["mean_tpr"] == 0.0 and mean[-1]["mean_tpr"] == 1.0
    assert mean[0]["mean_auc"] > 0.9


def test_readmission_table_stores_no_episodes_again(spark, monkeypatch):
    stored = []
    monkeypatch.setattr(models, "cut_lineage", lambda df: stored.append(df.columns) or cut_lineage(df))
    table = models.readmission_table(spark, scale_dir("0.001"))
    assert stored and not any("secondary_text" in columns or "row_key" in columns for columns in stored)
    assert table.count() == etl.timeline(spark, scale_dir("0.001")).count()
