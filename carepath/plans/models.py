"""Model fitting, tuning and scoring with Spark MLlib.

The learners are MLlib's own (gradient-boosted trees, logistic regression,
multilayer perceptron); they serve the same prediction tasks but do not
reproduce any other library's weights or scores.  Tuning runs Spark fits, several
at once: for each sampled parameter set and each fold, the training part
is (optionally) rebalanced, fitted, and the validation part scored by a
distributed AUC.  Only parameters, metrics and fitted models reach the driver, and
every scored set is stored, so a search that was stopped goes on where it was.
"""

from __future__ import annotations

import functools
import hashlib
import json
import math
import random

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (GBTClassifier, LogisticRegression, MultilayerPerceptronClassifier,
                                       OneVsRest)
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import balance as B
from carepath.operators import metrics as M
from carepath.operators import sequences as S
from carepath.operators import splits
from carepath.operators.dims import bounded_broadcast
from carepath.operators.ranking import dense_rank_values
from carepath.plans import datasets as D
from carepath.plans import evaluation as E
from carepath.plans.etl import diagnosis_rows, readmission_rows, timeline
from carepath.session import cut_lineage, work_path
from carepath.sources.sinks import write_json_params
from carepath.sources.stages import stored_parts
from carepath.sources.tables import read_table

READMISSION_CATEGORIES = ["care", "department", "urgency", "sex", "age_band", "main_chapter", "secondary_set"]
READMISSION_NUMBERS = ["patients", "stay_hours", "visit"]


# ---------------------------------------------------------------- shared pieces

def auc_of(scored: DataFrame, label: str = "label", score: str = "score") -> float | None:
    """ROC AUC of a scored frame, computed by Spark (ties count half)."""
    pts = M.score_points(M.score_counts(scored.select(F.lit(1).alias("_g"), F.col(label).alias("label"),
                                                      F.col(score).alias("score")), ["_g"]), ["_g"])
    row = M.auc_from_points(pts, ["_g"]).first()
    return None if row is None else row["auc"]


def macro_auc_of(scored: DataFrame, classes: int) -> float | None:
    """Mean one-vs-rest AUC over classes that have positives and negatives."""
    df = scored.select(F.lit(1).alias("_g"), "label", "probs")
    counts = M.one_vs_rest_counts(df, ["_g"])
    aucs = M.auc_from_points(M.score_points(counts, ["_g", "class"]), ["_g", "class"])
    row = aucs.agg(F.avg("auc").alias("m")).first()
    return None if row is None else row["m"]


def sample_params(space: dict, n: int, seed: int) -> list[dict]:
    """``n`` parameter sets drawn from ``space`` (name -> (kind, low, high) or list)."""
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        p = {}
        for name, spec in space.items():
            if isinstance(spec, list):
                p[name] = rng.choice(spec)
            elif spec[0] == "int":
                p[name] = rng.randint(spec[1], spec[2])
            elif spec[0] == "log":
                p[name] = math.exp(rng.uniform(math.log(spec[1]), math.log(spec[2])))
            else:
                p[name] = rng.uniform(spec[1], spec[2])
        out.append(p)
    return out


def cross_validate(train: DataFrame, folds: list[int], make, params: dict, score_fn,
                   rebalance=None) -> list[float | None]:
    """Per fold: rebalance the training part only, fit, score the validation part."""
    results = []
    for f in folds:
        part = train.where(F.col("fold") != f)
        if rebalance is not None:
            part = rebalance(part)
        model = make(params).fit(part)
        results.append(score_fn(model.transform(train.where(F.col("fold") == f))))
    return results


TRIALS = "params string, fold int, metric double"


def _trial_key(params: dict) -> str:
    return "p" + hashlib.sha256(json.dumps(params, sort_keys=True).encode()).hexdigest()[:20]


def search(spark: SparkSession, train: DataFrame, make, space: dict, n_trials: int, score_fn,
           seed: int = 42, rebalance=None, fixed: list[dict] | None = None,
           store: str | None = None) -> tuple[DataFrame, dict, float | None]:
    """Score every sampled parameter set by its mean fold metric; return the
    trial table (trial, params, fold, metric), the best parameters and their mean.

    Several sets are scored at once, and each is stored under ``store`` by its parameters when all its
    folds are done.  Sets found there are not fitted again, so a search that was stopped goes on where it was;
    a store belongs to one training table and one kind of model.  ``fixed`` gives the parameter sets
    instead.  A single one needs no scoring: it is returned at once, with an empty trial table."""
    if fixed is not None and len(fixed) == 1:
        return spark.createDataFrame([], f"trial int, {TRIALS}"), fixed[0], None
    folds = [r["fold"] for r in train.select("fold").distinct().orderBy("fold").collect()]
    candidates = fixed if fixed is not None else sample_params(space, n_trials, seed)
    by_key = {_trial_key(p): p for p in candidates}

    def build(key: str) -> DataFrame:
        params = by_key[key]
        values = cross_validate(train, folds, make, params, score_fn, rebalance)
        return spark.createDataFrame([(json.dumps(params, sort_keys=True), f, v) for f, v in zip(folds, values)], TRIALS).coalesce(1)

    found = stored_parts(spark, store or work_path(spark, "trials"), "key", list(by_key), build, TRIALS)
    order = spark.createDataFrame([(i, _trial_key(p)) for i, p in enumerate(candidates)], "trial int, key string")
    trials = found.join(F.broadcast(order), "key").select("trial", "params", "fold", "metric")
    means = trials.where(~F.isnan("metric")).groupBy("trial").agg(F.avg("metric").alias("mean"))
    best = means.orderBy(F.desc("mean"), "trial").first()
    return trials, candidates[best["trial"] if best else 0], best["mean"] if best else None


def halving_search(spark: SparkSession, train: DataFrame, make, candidates: list[dict], budget: str, budgets: list[int],
                   score_fn, store: str | None = None, rebalance=None) -> tuple[DataFrame, dict, float | None]:
    """Successive halving: score all candidates with the smallest ``budget``, and only the better part with the next.

    With b budgets, each round keeps one set in n ** (1 / b), so the last one compares few sets at full size.
    Returns what ``search`` does, with the round as ``rung``; the best set is that of the last round."""
    share = len(candidates) ** (1 / len(budgets))
    base, tables, left = store or work_path(spark, "trials"), [], candidates
    for rung, size in enumerate(budgets):
        sized = [{**p, budget: size} for p in left]
        trials, best, value = search(spark, train, make, {}, 0, score_fn, rebalance=rebalance, fixed=sized, store=base)
        tables.append(trials.withColumn("rung", F.lit(rung)))
        means = trials.where(~F.isnan("metric")).groupBy("trial").agg(F.avg("metric").alias("mean")).orderBy(F.desc("mean"), "trial")
        left = [left[r["trial"]] for r in means.limit(max(2, round(len(left) / share))).collect()] or left
    return functools.reduce(DataFrame.unionByName, tables), best, value


def _given(params: dict | None) -> list[dict] | None:
    return None if params is None else [params]


def _p1(col: str = "probability"):
    return vector_to_array(F.col(col))[1]


# ---------------------------------------------------------------- tabular readmission

def readmission_table(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Readmission rows with train/test side and category codes fitted on training rows."""
    rows = readmission_rows(timeline(spark, data_dir)).withColumn(
        "secondary_set", F.array_join("secondary_chapters", "|"))
    sides = splits.holdout_split(rows, "row_key", 0.3, seed)
    codes = cut_lineage(D.ordinal_codes(rows, sides, READMISSION_CATEGORIES))
    # Sides are joined last, when numbers have taken the place of the texts.
    return with_codes(rows, codes, READMISSION_CATEGORIES).select("row_key", "label", *_numbers(_readmission_features())) \
        .join(sides, "row_key").select("row_key", "label", "is_test", *_readmission_features())


def with_codes(rows: DataFrame, codes: DataFrame, categories: list[str]) -> DataFrame:
    """``rows`` with ``<category>_code`` for each category, from codes (column, value, code); -1 where there is none."""
    for c in categories:
        cc = codes.where(F.col("column") == c).select(F.col("value").alias(c), F.col("code").alias(f"{c}_code"))
        rows = rows.join(bounded_broadcast(cc), c, "left").withColumn(f"{c}_code", F.coalesce(f"{c}_code", F.lit(-1)))
    return rows


def _numbers(columns: list[str]) -> list[Column]:
    return [F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in columns]


def _readmission_features() -> list[str]:
    return [f"{c}_code" for c in READMISSION_CATEGORIES] + READMISSION_NUMBERS


TREE_SPACE = {"maxIter": ("int", 50, 250), "maxDepth": ("int", 1, 6), "minInstancesPerNode": ("int", 1, 10),
              "minInfoGain": ("float", 0.0, 0.5), "subsamplingRate": ("float", 0.1, 1.0),
              "featureSubsetFraction": ("float", 0.1, 1.0)}
LOGISTIC_SPACE = {"maxIter": ("int", 50, 150)}


def _gbt(params: dict, features: list[str]) -> Pipeline:
    frac = params.get("featureSubsetFraction", 1.0)
    gbt = GBTClassifier(labelCol="label", featuresCol="features", seed=42,
                        maxIter=int(params.get("maxIter", 50)), maxDepth=int(params.get("maxDepth", 3)),
                        minInstancesPerNode=int(params.get("minInstancesPerNode", 1)),
                        minInfoGain=float(params.get("minInfoGain", 0.0)),
                        subsamplingRate=float(params.get("subsamplingRate", 1.0)),
                        featureSubsetStrategy=str(min(1.0, max(0.01, frac))))
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), gbt])


def _logistic(params: dict, features: list[str], n: int) -> Pipeline:
    lr = LogisticRegression(labelCol="label", featuresCol="features", maxIter=int(params.get("maxIter", 100)),
                            regParam=1.0 / max(n, 1), elasticNetParam=0.0, standardization=False)
    return Pipeline(stages=[VectorAssembler(inputCols=features, outputCol="features"), lr])


def _tabular_training(spark: SparkSession, data_dir: str, seed: int = 42):
    table = cut_lineage(readmission_table(spark, data_dir, seed))
    train = B.random_undersample(table.where(~F.col("is_test")), ["label"], "row_key", None, 0, task_cols=[])
    train = splits.stratified_folds(train.withColumn("_u", F.lit(1)), ["label"], "row_key", 5).drop("_u")
    return table, cut_lineage(train)


def _score_binary(model) -> callable:
    def run(scored: DataFrame) -> float | None:
        return auc_of(scored.withColumn("score", _p1()))
    return run


def train_readmission_trees(spark: SparkSession, data_dir: str, n_trials: int = 100, seed: int = 42,
                            out_path: str | None = None, params: dict | None = None,
                            budgets: list[int] | None = None) -> DataFrame:
    """Tuned boosted trees for 30-day readmission; scores of the held-out rows.

    ``budgets`` are numbers of trees for successive halving; without them, every trial is scored at full size."""
    table, train = _tabular_training(spark, data_dir, seed)
    feats = _readmission_features()
    base = out_path or work_path(spark, "readmission-trees")
    make = lambda p: _gbt(p, feats)
    if budgets:
        trials, best, _ = halving_search(spark, train, make, sample_params(TREE_SPACE, n_trials, seed), "maxIter", budgets,
                                         _score_binary(None), f"{base}/scored")
    else:
        trials, best, _ = search(spark, train, make, TREE_SPACE, n_trials, _score_binary(None), seed,
                                 fixed=_given(params), store=f"{base}/scored")
    model = make(best).fit(train)
    model = _persist(spark, model, base, "readmission-trees", trials, best)
    feature_importance(spark, model, feats).write.mode("overwrite").parquet(f"{base}/feature_importance")
    test = table.where(F.col("is_test"))
    scored = cut_lineage(model.transform(test).select("row_key", "label", _p1().alias("score")))
    binary_test_reports(scored, base)
    return scored


def tuned_readmission_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission trees with the best of nine parameter sets, found by successive halving up to 36 trees."""
    return train_readmission_trees(spark, data_dir, 9, budgets=[4, 12, 36])


def train_readmission_logistic(spark: SparkSession, data_dir: str, n_trials: int = 20, seed: int = 42,
                               out_path: str | None = None, params: dict | None = None) -> DataFrame:
    """Tuned L2 logistic regression for 30-day readmission; scores of the held-out rows."""
    table, train = _tabular_training(spark, data_dir, seed)
    feats = _readmission_features()
    n = train.count()
    base = out_path or work_path(spark, "readmission-logistic")
    trials, best, _ = search(spark, train, lambda p: _logistic(p, feats, n), LOGISTIC_SPACE, n_trials,
                             _score_binary(None), seed, fixed=_given(params), store=f"{base}/scored")
    model = _logistic(best, feats, n).fit(train)
    model = _persist(spark, model, base, "readmission-logistic", trials, best)
    fold_curves(spark, train, lambda p: _logistic(p, feats, n), best, base)
    feature_importance(spark, model, feats).write.mode("overwrite").parquet(f"{base}/feature_importance")
    test = table.where(F.col("is_test"))
    scored = cut_lineage(model.transform(test).select("row_key", "label", _p1().alias("score")))
    binary_test_reports(scored, base)
    return scored


def _persist(spark: SparkSession, model: PipelineModel, out_path: str | None, name: str,
             trials: DataFrame, best: dict) -> PipelineModel:
    """Write the trial table and best parameters, save the model and reload it."""
    base = out_path or work_path(spark, name)
    trials.coalesce(1).write.mode("overwrite").parquet(f"{base}/trials")
    write_json_params(spark, best, f"{base}/best_params")
    model.write().overwrite().save(f"{base}/model")
    return PipelineModel.load(f"{base}/model")


def feature_importance(spark: SparkSession, model: PipelineModel, features: list[str]) -> DataFrame:
    """Features of a fitted tree pipeline ranked by importance (1 = most important).

    MLlib reports impurity-based importances (normalised to sum to one); for a
    one-vs-rest model they are the mean over the per-class models.  A learner
    without importances (logistic regression) gives absolute coefficients."""
    last = model.stages[-1]
    if hasattr(last, "models"):
        per = [m.featureImportances.toArray() for m in last.models]
        values = [sum(v[i] for v in per) / len(per) for i in range(len(features))]
    elif hasattr(last, "featureImportances"):
        values = list(last.featureImportances.toArray())
    else:
        values = [abs(float(x)) for x in last.coefficients.toArray()]
    order = sorted(range(len(features)), key=lambda i: (-values[i], i))
    rows = [(features[i], float(values[i]), r + 1) for r, i in enumerate(order)]
    return spark.createDataFrame(rows, "feature string, importance double, rank int")


def fold_curves(spark: SparkSession, train: DataFrame, make, params: dict, base: str,
                rebalance=None) -> None:
    """Cross-validate ``params`` once more and write each fold's ROC points and
    the mean ROC of the folds under ``base``."""
    folds = [r["fold"] for r in train.select("fold").distinct().orderBy("fold").collect()]
    parts = []
    for f in folds:
        part = train.where(F.col("fold") != f)
        if rebalance is not None:
            part = rebalance(part)
        scored = make(params).fit(part).transform(train.where(F.col("fold") == f))
        parts.append(scored.select(F.lit("best").alias("model"), F.lit(int(f)).alias("fold"), "label",
                                   _p1().alias("score")))
    if not parts:
        return
    scores = parts[0]
    for p in parts[1:]:
        scores = scores.unionByName(p)
    scores = cut_lineage(scores)
    pts = M.score_points(M.score_counts(scores, ["model", "fold"]), ["model", "fold"])
    M.roc_points(pts, ["model", "fold"]).write.mode("overwrite").parquet(f"{base}/fold_roc_points")
    E.mean_roc_of(scores).write.mode("overwrite").parquet(f"{base}/mean_roc")


def binary_test_reports(scored: DataFrame, base: str, threshold: float = 0.5) -> None:
    """Write the held-out evaluation of a binary model under ``base``.

    ``scored`` is (row_key, label, score).  Writes the classification report of
    the decisions ``score >= threshold``, the ROC points and the sweep of hard
    decisions ``score > t`` with their average precision."""
    df = scored.select(F.lit("test").alias("model"), "label", "score")
    probs = df.withColumn("probs", F.when(F.col("score") >= threshold, F.array(F.lit(0.0), F.lit(1.0)))
                             .otherwise(F.array(F.lit(1.0), F.lit(0.0))))
    M.class_report_rows(probs, ["model"]).coalesce(1).write.mode("overwrite").parquet(f"{base}/classification_report")
    pts = M.score_points(M.score_counts(df, ["model"]), ["model"])
    M.roc_points(pts, ["model"]).write.mode("overwrite").parquet(f"{base}/roc_points")
    M.hard_ap_sweep(df, ["model"]).coalesce(1).write.mode("overwrite").parquet(f"{base}/threshold_sweep")


def class_test_reports(scored: DataFrame, base: str) -> None:
    """Write the held-out evaluation of a class model under ``base``.

    ``scored`` is (row_key, label, label_name, probs).  Writes the label
    dictionary, one-vs-rest ROC points per class, the micro ROC over all
    (row, class) pairs, the confusion matrix and the per-class report with
    class names."""
    df = scored.select(F.lit("test").alias("model"), "label", "label_name", "probs")
    names = df.select("label", "label_name").distinct()
    names.coalesce(1).write.mode("overwrite").parquet(f"{base}/label_dictionary")
    per_class = M.score_points(M.one_vs_rest_counts(df, ["model"]), ["model", "class"])
    M.roc_points(per_class, ["model", "class"]).write.mode("overwrite").parquet(f"{base}/class_roc_points")
    pairs = df.where(~M.has_nan()).select("model", "label", F.posexplode("probs").alias("class", "score"))
    micro = M.score_points(M.score_counts(pairs, ["model"], positive=F.col("label") == F.col("class")), ["model"])
    M.roc_points(micro, ["model"]).write.mode("overwrite").parquet(f"{base}/micro_roc_points")
    M.class_confusion(df, ["model"]).write.mode("overwrite").parquet(f"{base}/confusion_matrix")
    rep = M.class_report_rows(df, ["model"])
    rep.join(names.withColumnRenamed("label", "class"), "class", "left").coalesce(1) \
        .write.mode("overwrite").parquet(f"{base}/named_report")


TREE_PARAMS = {"maxIter": 60, "maxDepth": 4, "subsamplingRate": 0.8}
CHAPTER_PARAMS = {"maxDepth": 5, "maxIter": 20}
HISTORY_PARAMS = {"learner": "mlp", "hidden": 64, "maxIter": 50}


def fit_readmission_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees for 30-day readmission, fitted once with set parameters; held-out scores."""
    return train_readmission_trees(spark, data_dir, params=TREE_PARAMS)


def fit_readmission_logistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """L2 logistic regression for 30-day readmission, fitted once with set parameters; held-out scores."""
    return train_readmission_logistic(spark, data_dir, params={"maxIter": 100})


def fit_chapter_trees(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest trees for the chapter, fitted once with set parameters; held-out probabilities."""
    return train_chapter_trees(spark, data_dir, params=CHAPTER_PARAMS)


def fit_readmission_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission from history windows, fitted once with set parameters; held-out scores."""
    return train_readmission_from_history(spark, data_dir, params=HISTORY_PARAMS)


def fit_chapter_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Next chapter from history windows, fitted once with set parameters; held-out probabilities."""
    return train_chapter_from_history(spark, data_dir, params=HISTORY_PARAMS)


STAGES = [
    ("0", {"maxIter": list(range(50, 250, 10))}),
    ("1", {"maxDepth": [1, 2, 3], "minInstancesPerNode": list(range(1, 10))}),
    ("2", {"minInfoGain": [0.0, 0.1, 0.2, 0.3, 0.4]}),
    ("3", {"subsamplingRate": [i / 10 for i in range(1, 10)], "featureSubsetFraction": [i / 10 for i in range(1, 10)]}),
    ("4", {"regAlpha": [0.0, 1e-5, 1e-3, 0.1, 10.0]}),
]


def _grid(space: dict) -> list[dict]:
    out = [{}]
    for name, values in space.items():
        out = [{**o, name: v} for o in out for v in values]
    return out


def staged_grid_search(spark: SparkSession, data_dir: str, seed: int = 42, out_path: str | None = None) -> DataFrame:
    """Tune boosted-tree parameters stage by stage, each grid holding earlier winners fixed.

    The L1 stages are scored like the others; MLlib's trees have no L1 term, so
    those candidates differ only in the recorded value.  The winner so far is scored with
    every later grid, so the best AUC never falls.  No set is fitted twice, whether in a later stage
    or after a restart with the same ``out_path``."""
    store = out_path or work_path(spark, "staged-search")
    _, train = _tabular_training(spark, data_dir, seed)
    feats = _readmission_features()
    fixed: dict = {}
    rows = []
    best_auc = None
    stages = list(STAGES)
    i = 0
    while i < len(stages):
        name, space = stages[i]
        grid = [{**fixed, **g} for g in _grid(space)]
        scored_grid = grid + ([fixed] if fixed and fixed not in grid else [])
        _, best, auc = search(spark, train, lambda p: _gbt(p, feats), {}, 0, _score_binary(None), seed,
                              fixed=scored_grid, store=store)
        fixed = best
        best_auc = auc if auc is not None else best_auc
        rows.append((name, len(grid), json.dumps(fixed, sort_keys=True), best_auc))
        if name == "4" and fixed.get("regAlpha", 0.0) != 0.0:
            a = fixed["regAlpha"]
            stages.append(("4b", {"regAlpha": [a * m for m in (0.1, 0.25, 0.5, 1, 2.5, 5, 10)]}))
        i += 1
    return spark.createDataFrame(rows, "stage string, candidates int, best_params string, best_auc double")


# ---------------------------------------------------------------- tabular chapter

def train_chapter_trees(spark: SparkSession, data_dir: str, n_trials: int = 10, seed: int = 42,
                        min_count: int = 1001, out_path: str | None = None, params: dict | None = None) -> DataFrame:
    """Class-weighted one-vs-rest boosted trees of the main-diagnosis chapter.

    Each training fold is rebalanced toward the mean class size; rows carry
    balanced class weights; depth is tuned by mean macro one-vs-rest AUC.
    Class probabilities are the softmax of the per-class margins."""
    rows = diagnosis_rows(timeline(spark, data_dir), min_count).withColumn(
        "secondary_set", F.array_join("secondary_chapters", "|"))
    rows = cut_lineage(rows)
    names = dense_rank_values(rows, "label", "code", base=0)
    rows = rows.join(names, "label").withColumnRenamed("label", "label_name").withColumnRenamed("code", "label")
    cats = ["care", "department", "urgency", "sex", "age_band", "secondary_set"]
    sides = splits.holdout_split(rows, "row_key", 0.3, seed)
    codes = cut_lineage(D.ordinal_codes(rows, sides, cats))
    table = with_codes(rows.join(sides, "row_key"), codes, cats)
    feats = [f"{c}_code" for c in cats] + ["patients", "stay_hours", "readmission"]
    table = cut_lineage(table.select("row_key", F.col("label").cast("int"), "label_name", "is_test",
                                     *_numbers(feats)))
    classes = names.count()
    train = table.where(~F.col("is_test"))
    train = splits.stratified_folds(train.withColumn("_u", uniform_key(seed)), ["label"], "_u", 5).drop("_u")
    train = cut_lineage(train)

    def rebalance(part: DataFrame) -> DataFrame:
        vec = part.select("label", F.col("row_key").alias("patient_id"), F.lit(0).alias("visit"),
                          F.array(*[F.col(c) for c in feats]).alias("features"))
        bal = B.balance_to_mean(vec, smote=True, undersample=False, seed=seed)
        flat = bal.select("label", *[F.col("features")[i].alias(c) for i, c in enumerate(feats)])
        return with_class_weights(flat)

    def make(p):
        gbt = GBTClassifier(labelCol="label", featuresCol="features", weightCol="weight", seed=seed,
                            maxIter=int(p.get("maxIter", 20)), maxDepth=int(p.get("maxDepth", 3)))
        return Pipeline(stages=[VectorAssembler(inputCols=feats, outputCol="features"),
                                OneVsRest(classifier=gbt, labelCol="label", featuresCol="features",
                                          weightCol="weight")])

    def score(scored: DataFrame) -> float | None:
        return macro_auc_of(with_softmax(scored, classes), classes)

    trials, best, _ = search(spark, train, make, {"maxDepth": ("int", 1, 10), "maxIter": ("int", 10, 40)},
                          n_trials, score, seed, rebalance=rebalance, fixed=_given(params))
    model = make(best).fit(with_class_weights(train))
    base = out_path or work_path(spark, "chapter-trees")
    model = _persist(spark, model, base, "chapter-trees", trials, best)
    feature_importance(spark, model, feats).write.mode("overwrite").parquet(f"{base}/feature_importance")
    scored = with_softmax(model.transform(table.where(F.col("is_test"))), classes)
    scored = cut_lineage(scored.select("row_key", "label", "label_name", "probs", M.argmax("probs").alias("pred")))
    class_test_reports(scored, base)
    return scored


def uniform_key(seed: int):
    from carepath.operators.ranking import uniform
    return uniform(seed, "chapter_folds", "row_key")


def with_class_weights(df: DataFrame) -> DataFrame:
    """Balanced weight n / (classes x n_c) on every row (one small row per class joined back)."""
    sizes = df.groupBy("label").agg(F.count(F.lit(1)).alias("_n"))
    tot = sizes.agg(F.sum("_n").alias("_t"), F.count(F.lit(1)).alias("_k"))
    w = sizes.crossJoin(tot).select("label", (F.col("_t") / (F.col("_k") * F.col("_n"))).alias("weight"))
    return df.drop("weight").join(F.broadcast(w), "label")


def with_softmax(scored: DataFrame, classes: int, raw: str = "rawPrediction") -> DataFrame:
    """Class probabilities as the softmax of one-vs-rest margins (stable form)."""
    r = vector_to_array(F.col(raw))
    m = F.array_max(r)
    e = F.transform(r, lambda x: F.exp(x - m))
    s = F.aggregate(e, F.lit(0.0), lambda a, x: a + x)
    return scored.withColumn("probs", F.transform(e, lambda x: x / s))


# ---------------------------------------------------------------- sequence models

def _view(df: DataFrame, length: int = S.HISTORY_LENGTH) -> DataFrame:
    """Fixed-width numeric view of a window (flat steps, last, mean, max) as a vector."""
    v = F.concat(S.flat("seq", length), S.last_step("seq"), S.step_mean("seq"), S.step_max("seq"))
    return df.withColumn("features_raw", array_to_vector(v))


def _sequence_learner(params: dict, classes: int, width: int) -> Pipeline:
    scaler = StandardScaler(inputCol="features_raw", outputCol="features", withMean=True, withStd=True)
    if params.get("learner", "mlp") == "mlp":
        hidden = int(params.get("hidden", 64))
        layers = [width, hidden] + ([hidden // 2] if int(params.get("depth", 1)) > 1 else []) + [classes]
        clf = MultilayerPerceptronClassifier(labelCol="label", featuresCol="features", layers=layers,
                                             maxIter=int(params.get("maxIter", 50)),
                                             stepSize=float(params.get("stepSize", 0.03)), seed=42)
    else:
        clf = LogisticRegression(labelCol="label", featuresCol="features", maxIter=int(params.get("maxIter", 50)))
    return Pipeline(stages=[scaler, clf])


SEQUENCE_SPACE = {"learner": ["mlp", "logistic"], "hidden": [32, 64, 128], "depth": [1, 2],
                  "stepSize": ("log", 1e-3, 1e-1), "maxIter": ("int", 20, 80)}
VIEW_WIDTH = S.HISTORY_LENGTH * S.FEATURES + 3 * S.FEATURES


def _history_split(inputs: DataFrame, task: str, features: list[str], seed: int):
    windows = D.history_windows(inputs, features, task)
    samples = windows.select(F.col("patient_id").alias("patient"), "visit", "task", "seq", "length", "label",
                             (F.shiftleft("patient_id", 32) + F.col("visit")).alias("sample_id"))
    samples = cut_lineage(samples)
    sides = splits.group_holdout_split(samples, 5, seed).select("patient", "is_test")
    return cut_lineage(samples.join(sides, "patient"))


def train_readmission_from_history(spark: SparkSession, data_dir: str, n_trials: int = 20, seed: int = 42,
                                   out_path: str | None = None, params: dict | None = None) -> DataFrame:
    """Readmission from each episode's preceding history; scores of held-out patients' windows."""
    inputs = D.readmission_inputs(timeline(spark, data_dir))
    samples = _history_split(inputs, "readmission", D.READMISSION_STEP, seed)
    train = samples.where(~F.col("is_test")).drop("is_test")
    train = B.random_undersample(train, ["task", "label"], "sample_id", None, 0)
    folds = splits.stratified_group_folds(train, seed).select("sample_id", "fold")
    train = cut_lineage(_view(train.join(folds, "sample_id")))
    trials, best, _ = search(spark, train, lambda p: _sequence_learner(p, 2, VIEW_WIDTH), SEQUENCE_SPACE,
                             n_trials, _score_binary(None), seed, fixed=_given(params))
    model = _persist(spark, _sequence_learner(best, 2, VIEW_WIDTH).fit(train), out_path,
                     "readmission-history", trials, best)
    test = _view(samples.where(F.col("is_test")))
    return model.transform(test).select(F.col("patient").alias("patient_id"), "visit", "label",
                                        _p1().alias("score"))


def train_chapter_from_history(spark: SparkSession, data_dir: str, n_trials: int = 20, seed: int = 42,
                               min_count: int = 300, out_path: str | None = None, params: dict | None = None) -> DataFrame:
    """Next main-diagnosis chapter from history; class probabilities of held-out windows.

    Folds with empty or NaN predictions or missing classes are skipped."""
    inputs = D.chapter_inputs(timeline(spark, data_dir), min_count).drop("label_name")
    classes = inputs.agg(F.max("label")).first()[0]
    classes = 0 if classes is None else classes + 1
    samples = _history_split(inputs, "chapter", D.CHAPTER_STEP, seed)
    train = samples.where(~F.col("is_test")).drop("is_test")
    folds = splits.stratified_group_folds(train, seed, fixed_k_tasks=()).select("sample_id", "fold")
    train = cut_lineage(train.join(folds, "sample_id"))

    def rebalance(part: DataFrame) -> DataFrame:
        bal = B.hybrid_balance(part.drop("fold"), seed=seed)
        return _view(bal)

    def score(scored: DataFrame) -> float | None:
        s = scored.withColumn("probs", vector_to_array("probability"))
        bad = s.where(M.has_nan()).limit(1).count() > 0
        if bad or s.select("label").distinct().count() < classes:
            return None
        return macro_auc_of(s, classes)

    trials, best, _ = search(spark, _view(train), lambda p: _sequence_learner(p, classes, VIEW_WIDTH),
                          SEQUENCE_SPACE, n_trials, score, seed, rebalance=rebalance, fixed=_given(params))
    model = _persist(spark, _sequence_learner(best, classes, VIEW_WIDTH).fit(_view(train)), out_path,
                     "chapter-history", trials, best)
    test = _view(samples.where(F.col("is_test")))
    out = model.transform(test).withColumn("probs", vector_to_array("probability"))
    return out.select(F.col("patient").alias("patient_id"), "visit", "label", "probs",
                      M.argmax("probs").alias("pred"))


def score_saved_model(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Class probabilities and predicted class for every chapter-task window,
    from a model saved with its feature view and reloaded before scoring.

    Without ``model_path`` a multinomial logistic model is fitted on the
    windows, saved under the shared folder and reloaded."""
    samples = read_table(spark, data_dir, "history_samples").where(F.col("task") == "chapter")
    if model_path is None:
        classes = samples.agg(F.max("label")).first()[0] + 1
        params = {"learner": "logistic", "maxIter": 100}
        model = _sequence_learner(params, classes, VIEW_WIDTH).fit(_view(samples))
        model_path = work_path(spark, "chapter-window-model")
        model.write().overwrite().save(model_path)
    model = PipelineModel.load(model_path)
    out = model.transform(_view(samples)).withColumn("probs", vector_to_array("probability"))
    return out.select("sample_id", "probs", M.argmax("probs").alias("pred"))
