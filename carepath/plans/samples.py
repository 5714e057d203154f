"""Jobs over history windows (``history_samples``) and tuning logs (``tuning_trials``)."""

from __future__ import annotations

import hashlib
import json

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carepath.operators import balance as B
from carepath.operators import sequences as S
from carepath.operators import splits
from carepath.operators.dims import bounded_broadcast
from carepath.operators.neighbours import knn_within
from carepath.operators.ranking import global_row_number, uniform
from carepath.session import shared_dir, stored
from carepath.sources.stages import input_fingerprint, stored_parts
from carepath.sources.tables import read_table, table_path


def _samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "history_samples")


def pad_history_samples(spark: SparkSession, data_dir: str, length: int = S.HISTORY_LENGTH,
                        side: str = "left") -> DataFrame:
    """Every window padded with all-zero steps to ``length`` steps."""
    return _samples(spark, data_dir).select("sample_id", S.pad("seq", length, side).alias("padded"),
                                            "length", "label")


def sequence_features(spark: SparkSession, data_dir: str, length: int = S.HISTORY_LENGTH) -> DataFrame:
    """Fixed-width view of each window: flat padded steps, last step, mean and max."""
    return _samples(spark, data_dir).select(
        "sample_id", S.flat("seq", length).alias("flat"), S.last_step("seq").alias("last"),
        S.step_mean("seq").alias("mean"), S.step_max("seq").alias("max"))


def shuffle_batches(spark: SparkSession, data_dir: str, seed: int = 42, batch_size: int = 64) -> DataFrame:
    """A seeded random order of the samples, cut into mini-batches."""
    s = _samples(spark, data_dir).select("sample_id", uniform(seed, "shuffle", "sample_id").alias("_u"))
    r = global_row_number(s, ["_u", "sample_id"], "position")
    return r.select("sample_id", "position", F.floor((F.col("position") - 1) / batch_size).cast("long").alias("batch"))


def stratified_folds(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k folds keeping each (task, label) class's share, in sample_id order."""
    s = _samples(spark, data_dir).select("sample_id", "task", "label")
    return splits.stratified_folds(s, ["task", "label"], "sample_id", k).select("sample_id", "task", "label", "fold")


def group_holdout_split(spark: SparkSession, data_dir: str, k: int = 5, seed: int = 42) -> DataFrame:
    """About 1/k of patients per stratum held out; a patient is on one side only."""
    return splits.group_holdout_split(_samples(spark, data_dir), k, seed)


def stratified_group_folds(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Folds that never split a patient while keeping class shares close."""
    return splits.stratified_group_folds(_samples(spark, data_dir), seed)


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Samples per (task, label) with the task's class-size summary repeated on each row."""
    sizes = _samples(spark, data_dir).groupBy("task", "label").agg(F.count(F.lit(1)).alias("rows"))
    summary = sizes.groupBy("task").agg(
        F.count(F.lit(1)).cast("int").alias("classes"), F.max("rows").alias("largest"),
        F.avg("rows").alias("mean_size"), F.percentile("rows", 0.5).alias("median_size"))
    return sizes.join(summary, "task").select("task", "label", "rows", "classes", "largest",
                                              "mean_size", "median_size")


def class_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Balanced class weights n / (classes x rows) per task."""
    sizes = _samples(spark, data_dir).groupBy("task", "label").agg(F.count(F.lit(1)).alias("rows"))
    w = Window.partitionBy("task")
    return sizes.select("task", "label", "rows",
                        (F.sum("rows").over(w) / (F.count(F.lit(1)).over(w) * F.col("rows"))).alias("weight"))


def random_undersample(spark: SparkSession, data_dir: str, cap: int | None = None, seed: int = 0) -> DataFrame:
    """Every class cut to the task's smallest class (or ``cap``) without replacement."""
    s = _samples(spark, data_dir)
    out = B.random_undersample(s, ["task", "label"], "sample_id", cap, seed)
    return out.select("sample_id", "patient", "visit", "task", "seq", "length", "label")


def random_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every class grown to the task's largest by copies drawn with replacement."""
    return B.random_oversample(_samples(spark, data_dir), seed).select(*B.SEQUENCE_OUTPUT)


def augment_oversample(spark: SparkSession, data_dir: str, seed: int = 42) -> DataFrame:
    """Every class grown to the largest by time-warped, drifted and noised copies."""
    return B.augment_oversample(_samples(spark, data_dir), seed).select(*B.SEQUENCE_OUTPUT)


def class_knn(spark: SparkSession, data_dir: str, k: int = 5, length: int = S.HISTORY_LENGTH) -> DataFrame:
    """The k nearest other windows of the same task and class for every window."""
    s = _samples(spark, data_dir).select("task", "label", "sample_id", S.flat("seq", length).alias("vec"))
    nn = knn_within(s, s, ["task", "label"], "sample_id", "vec", k)
    return nn.select("sample_id", "rank", "neighbour_id", "distance")


def sequence_smote(spark: SparkSession, data_dir: str, ratio: float = 0.5, k: int = 5,
                   pool: int | None = None, seed: int = 42) -> DataFrame:
    """Small classes grown to half the largest by interpolating with near neighbours."""
    return B.sequence_smote(_samples(spark, data_dir), ratio, k, pool, seed)


def temporal_smote(spark: SparkSession, data_dir: str, k: int = 5, pool: int | None = None,
                   seed: int = 42) -> DataFrame:
    """Every class with 2+ samples grown to the largest by noisy neighbour mixes."""
    return B.temporal_smote(_samples(spark, data_dir), k, pool, seed)


def hybrid_balance(spark: SparkSession, data_dir: str, under: float = 0.5, over: float = 0.5, k: int = 5,
                   pool: int | None = None, undersampling: bool = False, seed: int = 42) -> DataFrame:
    """Optional shrink of large classes, then noisy neighbour growth of small ones."""
    return B.hybrid_balance(_samples(spark, data_dir), under, over, k, pool, undersampling, seed)


def class_size_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Class sizes that hybrid balancing would give with fraction, count and median targets."""
    tasks: dict = {}
    for (task, label), n in B.class_sizes(_samples(spark, data_dir), ["task", "label"]).items():
        tasks.setdefault(task, {})[label] = n
    rows = [(task, plan, label, classes[label], *sizes) for task, classes in tasks.items()
            for plan in ("fraction", "count", "median")
            for label, sizes in B.planned_sizes(classes, target=plan).items()]
    return spark.createDataFrame(rows, "task string, plan string, label int, n long, shrunk long, planned long")


# ---------------------------------------------------------------- tuning logs

# Trials of one full search, each scored on five folds.
SEARCH_TRIALS = {"trees": 100, "logistic": 20, "network": 20}
SEARCH_FOLDS = 5


def model_budgets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trials that each kind of model search must run, and how many the logged searches still owe."""
    budget = spark.createDataFrame(list(SEARCH_TRIALS.items()), "learner string, trials int")
    logged = (read_table(spark, data_dir, "tuning_trials").join(F.broadcast(budget), "learner")
              .groupBy("learner", "trials", "study_id").agg(F.countDistinct("trial").alias("run"))
              .groupBy("learner").agg(F.count(F.lit(1)).alias("studies"), F.sum("run").alias("run"),
                                      F.sum(F.greatest(F.col("trials") - F.col("run"), F.lit(0))).alias("owed")))
    return (budget.join(logged, "learner", "left")
            .select("learner", "trials", F.lit(SEARCH_FOLDS).alias("folds"), (F.col("trials") * SEARCH_FOLDS).alias("fits"),
                    *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("studies", "run", "owed")]))


def trial_summary(trials: DataFrame, patience: int = 5, min_delta: float = 0.0) -> DataFrame:
    """Per study: kept trials, best trial and value, its parameters, and the
    trial at which patience-based early stopping would stop."""
    ok = F.col("metric").isNotNull() & ~F.isnan("metric")
    vals = (trials.groupBy("study_id", "trial")
            .agg(F.avg(F.when(ok, F.col("metric"))).alias("value"),
                 F.first("learner").alias("learner"), F.min("params").alias("params"))
            .where(F.col("value").isNotNull()))
    best = vals.groupBy("study_id").agg(
        F.count(F.lit(1)).alias("trials"), F.first("learner").alias("learner"),
        F.max_by(F.struct("trial", "value", "params"), F.struct(F.col("value"), -F.col("trial"))).alias("b"))
    # Early stopping replays the trials in order: a bounded per-study array
    # (one entry per trial of the search) folded with a (best, counter, stop) state.
    ordered = vals.groupBy("study_id").agg(
        F.array_sort(F.collect_list(F.struct("trial", "value"))).alias("seq"))
    init = F.struct(F.lit(None).cast("double").alias("best"), F.lit(0).alias("count"),
                    F.lit(None).cast("int").alias("stop"))

    def step(acc, x):
        better = acc["best"].isNull() | (x["value"] > acc["best"] + F.lit(min_delta))
        count = F.when(better, F.lit(0)).otherwise(acc["count"] + 1)
        stop = F.when(acc["stop"].isNull() & (count >= patience), x["trial"]).otherwise(acc["stop"])
        return F.struct(F.when(better, x["value"]).otherwise(acc["best"]).alias("best"),
                        count.alias("count"), stop.alias("stop"))

    stops = ordered.select("study_id", F.aggregate("seq", init, step)["stop"].alias("stop_trial"))
    return best.join(stops, "study_id").select(
        "study_id", "learner", "trials", F.col("b.trial").alias("best_trial"), F.col("b.value").alias("best_value"),
        F.col("b.params").alias("best_params"), F.col("stop_trial").cast("int"))


def select_trials(spark: SparkSession, data_dir: str, patience: int = 5, min_delta: float = 0.0) -> DataFrame:
    """Best trial and early-stopping point of every hyperparameter search."""
    return trial_summary(read_table(spark, data_dir, "tuning_trials"), patience, min_delta)


# ---------------------------------------------------------------- stored folds

FOLD_ROWS = "sample_id long, is_synthetic boolean, patient long, label int, length int, seq array<array<double>>"


def _exists(spark: SparkSession, path: str) -> bool:
    try:
        spark.read.parquet(path).limit(1).collect()
        return True
    except Exception:
        return False


def materialize_balanced_folds(spark: SparkSession, data_dir: str, task: str = "chapter", k: int = 5,
                               seed: int = 42, balance_fn=None, balance_params: dict | None = None,
                               store: str | None = None) -> DataFrame:
    """Rebalanced training part of every fold, built once and stored.

    The store path is keyed by a fingerprint of the input files and every
    parameter, so equal inputs reuse the stored folds and changed ones never
    see stale rows.  Folds are written partitioned by ``fold``, several at once; a build that was
    stopped goes on with those that are missing.
    """
    balance_fn = balance_fn or B.hybrid_balance
    params = {"task": task, "k": k, "seed": seed, "fn": balance_fn.__name__, **(balance_params or {})}
    src = table_path(data_dir, "history_samples")
    key = hashlib.sha256((input_fingerprint(spark, [src]) + json.dumps(params, sort_keys=True))
                         .encode()).hexdigest()[:20]
    path = f"{(store or shared_dir(spark)).rstrip('/')}/balanced-folds/{key}"
    complete = f"{path}.complete"
    if not _exists(spark, complete):
        s = _samples(spark, data_dir).where(F.col("task") == task)
        folds = splits.stratified_group_folds(s, seed, k_default=k).select("sample_id", "fold")
        # Every fold reads the samples several times.
        tagged = stored(s.join(folds, "sample_id"))
        patients = bounded_broadcast(tagged.select(F.col("sample_id").alias("base_id"), F.col("patient").alias("_bp")))

        def build(fold: int) -> DataFrame:
            out = balance_fn(tagged.where(F.col("fold") != fold).drop("fold"), **(balance_params or {}))
            return (out.join(patients, "base_id", "left")
                    .select("sample_id", "is_synthetic", F.col("_bp").alias("patient"), "label", "length", "seq"))

        present = sorted(r["fold"] for r in tagged.select("fold").distinct().collect())
        stored_parts(spark, path, "fold", present, build, FOLD_ROWS)
        tagged.groupBy("fold").count().write.mode("overwrite").parquet(complete)
    return spark.read.parquet(path).select("fold", "sample_id", "is_synthetic", "patient", "label",
                                           "length", "seq")
