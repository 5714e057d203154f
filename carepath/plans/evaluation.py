"""Evaluation jobs over stored predictions.

``binary_scores`` holds readmission scores ``(key, model, fold, label, score)``;
``class_scores`` holds chapter probabilities ``(key, model, fold, label, probs)``.
Per-fold results come with a pooled row per model (fold null).
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carepath.functions.text import strip_ws
from carepath.operators import metrics as M
from carepath.sources.sinks import write_csv, write_json_params
from carepath.sources.tables import read_table


def _binary(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "binary_scores")


def _classes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "class_scores")


def _fold_points(df: DataFrame) -> DataFrame:
    counts = M.score_counts(df, ["model", "fold"])
    return M.score_points(M.with_pooled(counts, ["model", "fold"]), ["model", "fold"])


def _model_points(df: DataFrame) -> DataFrame:
    return M.score_points(M.score_counts(df, ["model"]), ["model"])


# ---------------------------------------------------------------- binary metrics

def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct score, per model and fold and pooled."""
    return M.roc_points(_fold_points(_binary(spark, data_dir)), ["model", "fold"])


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC AUC with positive and negative counts, per model and fold and pooled."""
    return M.auc_from_points(_fold_points(_binary(spark, data_dir)), ["model", "fold"])


def subgroup_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Readmission rate, mean score and AUC of every model per sex, age band, care level and urgency.

    Texts are compared without white space at their ends, sex in upper case.  A null text, or
    a score whose episode row is unknown, belongs to the group with value null."""
    people = read_table(spark, data_dir, "episode_rows").select(
        F.col("row_key").alias("key"), F.upper(strip_ws("sex")).alias("sex"),
        *(strip_ws(c).alias(c) for c in ("age_band", "care", "urgency")))
    group = F.explode(F.array(*(F.struct(F.lit(c).alias("attribute"), F.col(c).alias("value")) for c in people.columns[1:])))
    scores = _binary(spark, data_dir).where(M.valid_score()).select("key", "model", "label", "score")
    rows = scores.join(people, "key", "left").select("model", "label", "score", group.alias("g")).select("*", "g.*")
    keys = ["model", "attribute", "value"]
    found = M.auc_from_points(M.score_points(M.score_counts(rows, keys), keys), keys,
                              total=F.sum(F.col("score") * (F.col("pos") + F.col("neg"))))
    n = F.col("positives") + F.col("negatives")
    return found.select(*keys, n.alias("rows"), "positives", (F.col("positives") / n).alias("rate"),
                        (F.col("total") / n).alias("mean_score"), "auc")


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points at every distinct score, per model over all folds."""
    return M.pr_points(_model_points(_binary(spark, data_dir)), ["model"])


def average_precision(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average precision (step sum), per model and fold and pooled."""
    return M.ap_from_points(_fold_points(_binary(spark, data_dir)), ["model", "fold"])


def best_f1_exact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score threshold with the best F1 over all distinct scores, per model."""
    return M.best_exact_f1(_model_points(_binary(spark, data_dir)), ["model"])


def _per_fold_and_pooled(df: DataFrame, fn) -> DataFrame:
    per_fold = fn(df, ["model", "fold"])
    pooled = fn(df, ["model"]).withColumn("fold", F.lit(None).cast("int"))
    return per_fold.unionByName(pooled)


def best_f1_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Grid threshold (i * 0.01) with the best F1, per model and fold and pooled."""
    out = _per_fold_and_pooled(_binary(spark, data_dir), M.best_grid_f1)
    return out.select("model", "fold", "threshold", "f1")


def best_ap_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hard-decision average precision for 16 thresholds, best one flagged, per model."""
    return M.hard_ap_sweep(_binary(spark, data_dir), ["model"])


def fold_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: folds, mean fold AUC, mean best grid F1 and its mean threshold."""
    df = _binary(spark, data_dir)
    auc = M.auc_from_points(M.score_points(M.score_counts(df, ["model", "fold"]), ["model", "fold"]),
                            ["model", "fold"])
    f1 = M.best_grid_f1(df, ["model", "fold"])
    folds = df.select("model", "fold").distinct()
    j = folds.join(auc, ["model", "fold"], "left").join(f1, ["model", "fold"], "left")
    return j.groupBy("model").agg(F.count(F.lit(1)).alias("folds"), F.avg("auc").alias("mean_auc"),
                                  F.avg("f1").alias("mean_f1"), F.avg("threshold").alias("mean_threshold"))


def imbalance_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negatives over positives per fold and overall, each key counted once."""
    keys = _binary(spark, data_dir).select("key", "fold", "label").distinct()
    out = keys.rollup("fold").agg(F.count_if(F.col("label") == 0).alias("negatives"),
                                  F.count_if(F.col("label") == 1).alias("positives"))
    return out.select("fold", "negatives", "positives",
                      F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("ratio"))


def _segments(per_x: DataFrame, buckets: int = M.SCORE_BUCKETS) -> DataFrame:
    """Consecutive distinct FPRs of each fold as segments (x0, y0) -> (x1, y1).

    The next point is found inside a fixed FPR bucket by a window; for a
    bucket's last point it is the first point of the next non-empty bucket,
    from a per-bucket summary (at most ``buckets`` rows per fold)."""
    b = F.least(F.floor(F.col("fpr") * buckets), F.lit(buckets - 1)).cast("int")
    tagged = per_x.withColumn("_b", b)
    w = Window.partitionBy("model", "fold", "_b").orderBy("fpr")
    inner = tagged.select("model", "fold", "_b", F.col("fpr").alias("x0"), F.col("hi").alias("y0"),
                          F.lead("fpr").over(w).alias("_x1"), F.lead("lo").over(w).alias("_y1"))
    firsts = tagged.groupBy("model", "fold", "_b").agg(F.min_by(F.struct("fpr", "lo"), "fpr").alias("_f"))
    wb = Window.partitionBy("model", "fold").orderBy("_b")
    nxt = firsts.select(F.col("model").alias("_m"), F.col("fold").alias("_fo"), F.col("_b").alias("_bb"),
                        F.lead("_f").over(wb).alias("_n"))
    joined = inner.join(nxt, (F.col("model") == F.col("_m")) & (F.col("fold") == F.col("_fo"))
                        & (F.col("_b") == F.col("_bb")))
    return joined.select("model", "fold", "x0", "y0",
                         F.coalesce("_x1", F.col("_n.fpr")).alias("x1"),
                         F.when(F.col("_x1").isNotNull(), F.col("_y1")).otherwise(F.col("_n.lo")).alias("y1"))


def mean_roc(spark: SparkSession, data_dir: str, points: int = 100) -> DataFrame:
    """Per-fold ROC curves interpolated on a grid of ``points`` FPRs and averaged.

    Each fold's curve is cut into segments between consecutive distinct FPRs
    (left end: the largest TPR there, right end: the smallest); a segment
    expands to the few grid indices it covers, so no range join is needed.
    """
    return mean_roc_of(_binary(spark, data_dir), points)


def mean_roc_of(df: DataFrame, points: int = 100) -> DataFrame:
    """``mean_roc`` over any frame of (model, fold, label, score)."""
    pts = M.roc_points(M.score_points(M.score_counts(df, ["model", "fold"]), ["model", "fold"]),
                       ["model", "fold"]).where(F.col("fpr").isNotNull())
    per_x = pts.groupBy("model", "fold", "fpr").agg(F.max("tpr").alias("hi"), F.min("tpr").alias("lo"))
    seg = _segments(per_x)
    last = float(points - 1)
    gi = F.explode(F.sequence(F.floor(F.col("x0") * last).cast("int"),
                              F.least(F.ceil(F.coalesce("x1", "x0") * last).cast("int"), F.lit(points - 1))))
    cand = seg.select("*", gi.alias("i")).withColumn("g", F.col("i") / F.lit(last))
    at_point = (F.col("g") == F.col("x0"))
    inside = F.col("x1").isNotNull() & (F.col("g") > F.col("x0")) & (F.col("g") < F.col("x1"))
    val = (F.when(at_point, F.col("y0"))
           .when(inside, F.col("y0") + (F.col("y1") - F.col("y0")) * (F.col("g") - F.col("x0"))
                 / (F.col("x1") - F.col("x0"))))
    fold_vals = (cand.select("model", "fold", "i", val.alias("v")).where(F.col("v").isNotNull())
                 .groupBy("model", "fold", "i").agg(F.max("v").alias("v"))
                 .withColumn("v", F.when(F.col("i") == 0, F.lit(0.0)).otherwise(F.col("v"))))
    mean = (fold_vals.groupBy("model", "i").agg(F.avg("v").alias("mean_tpr"))
            .withColumn("mean_tpr", F.when(F.col("i") == points - 1, F.lit(1.0)).otherwise(F.col("mean_tpr")))
            .withColumn("fpr", F.col("i") / F.lit(last)))
    wm = Window.partitionBy("model").orderBy("i")
    area = (F.col("fpr") - F.lag("fpr").over(wm)) * (F.col("mean_tpr") + F.lag("mean_tpr").over(wm)) / 2
    mean = mean.withColumn("_a", area)
    return mean.select("model", F.col("i").cast("int"), "fpr", "mean_tpr",
                       F.sum("_a").over(Window.partitionBy("model")).alias("mean_auc"))


def decide_classes(spark: SparkSession, data_dir: str, threshold: float = 0.5,
                   inclusive: bool = True) -> DataFrame:
    """Predicted class (first argmax) per class row; 0/1 decision per binary row."""
    c = _classes(spark, data_dir)
    nan = M.has_nan()
    cls = c.select(F.lit("class").alias("kind"), "key", "model",
                   F.when(~nan, M.argmax()).alias("pred"),
                   F.when(~nan, F.array_max("probs")).alias("prob"))
    b = _binary(spark, data_dir)
    hit = (F.col("score") >= threshold) if inclusive else (F.col("score") > threshold)
    binary = b.select(F.lit("binary").alias("kind"), "key", "model",
                      F.when(M.valid_score(), F.when(hit, 1).otherwise(0)).cast("int").alias("pred"),
                      F.col("score").alias("prob"))
    return cls.unionByName(binary)


# ---------------------------------------------------------------- class metrics

def missing_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and fold, expected classes (seen anywhere for the model) with no row."""
    c = _classes(spark, data_dir)
    expected = c.select("model", "label").distinct()
    folds = c.select("model", "fold").distinct()
    seen = c.select("model", "fold", "label").distinct()
    grid = folds.join(expected, "model")
    return grid.join(seen, ["model", "fold", "label"], "left_anti").select("model", "fold", "label")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """True versus predicted class counts on the full C x C grid, with shares."""
    c = _classes(spark, data_dir)
    counts = M.class_confusion(c, ["model"])
    size = c.select("model", F.size("probs").alias("C")).groupBy("model").agg(F.max("C").alias("C"))
    cells = size.select("model", F.explode(F.sequence(F.lit(0), F.col("C") - 1)).alias("label")) \
        .join(size.select("model", F.explode(F.sequence(F.lit(0), F.col("C") - 1)).alias("pred")), "model")
    full = (cells.join(counts, ["model", "label", "pred"], "left")
            .withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long")))
    by_true = F.sum("rows").over(Window.partitionBy("model", "label"))
    by_pred = F.sum("rows").over(Window.partitionBy("model", "pred"))
    return full.select("model", "label", "pred", "rows",
                       F.when(by_true > 0, F.col("rows") / by_true).alias("share_true"),
                       F.when(by_pred > 0, F.col("rows") / by_pred).alias("share_pred"))


def _report(c: DataFrame) -> DataFrame:
    rows = M.class_report_rows(c, ["model"])
    per = rows.select("model", F.col("class").cast("string").alias("item"), "precision", "recall", "f1",
                      F.col("support").cast("long"))
    tot = rows.groupBy("model").agg(
        F.sum("support").alias("n"), F.sum("tp").alias("correct"),
        F.avg("precision").alias("mp"), F.avg("recall").alias("mr"), F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"))
    div = lambda a: F.when(F.col("n") > 0, F.col(a) / F.col("n")).otherwise(F.lit(0.0))
    acc = tot.select("model", F.lit("accuracy").alias("item"), F.lit(None).cast("double").alias("precision"),
                     F.lit(None).cast("double").alias("recall"), div("correct").alias("f1"),
                     F.col("n").cast("long").alias("support"))
    macro = tot.select("model", F.lit("macro avg").alias("item"), F.col("mp").alias("precision"),
                       F.col("mr").alias("recall"), F.col("mf").alias("f1"), F.col("n").cast("long").alias("support"))
    weighted = tot.select("model", F.lit("weighted avg").alias("item"), div("wp").alias("precision"),
                          div("wr").alias("recall"), div("wf").alias("f1"), F.col("n").cast("long").alias("support"))
    return per.unionByName(acc).unionByName(macro).unionByName(weighted)


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model: per-class precision, recall, F1, support; accuracy; macro and weighted means."""
    return _report(_classes(spark, data_dir))


def _format_line(name: pd.Series, p: pd.Series, r: pd.Series, f: pd.Series, s: pd.Series) -> pd.Series:
    return pd.Series([f"{n:<80}: {a:10.3f}, {b:10.3f}, {c:10.3f}, {d:10.0f}"
                      for n, a, b, c, d in zip(name, p, r, f, s)])


format_line = F.pandas_udf(_format_line, T.StringType())


def named_rows(report: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """Class rows of a classification report with names, as fixed-width lines.

    Number formatting rounds the exact binary value (Python's formatter); it
    runs on the small report table only.
    """
    cls = report.withColumn("label", F.col("item").try_cast("int")).where(F.col("label").isNotNull())
    if names is None:
        cls = cls.withColumn("name", F.concat(F.lit("class "), F.col("label").cast("string")))
    else:
        cls = cls.join(F.broadcast(names.select("label", "name")), "label")
    return cls.select("model", "label", "name",
                      format_line("name", "precision", "recall", "f1",
                                  F.col("support").cast("double")).alias("line"))


def named_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-class report lines with class names."""
    return named_rows(_report(_classes(spark, data_dir)))


def f1_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Binary F1 at 0.5 per readmission model; macro, weighted and micro F1 per chapter model."""
    b = _binary(spark, data_dir).where(M.valid_score())
    pred = F.col("score") >= 0.5
    bin_f1 = b.groupBy("model").agg(
        F.count_if(pred & (F.col("label") == 1)).alias("tp"),
        F.count_if(pred & (F.col("label") != 1)).alias("fp"),
        F.count_if(~pred & (F.col("label") == 1)).alias("fn")) \
        .select("model", F.lit("binary").alias("average"), M.f1_of(F.col("tp"), F.col("fp"), F.col("fn")).alias("f1"))
    rep = _report(_classes(spark, data_dir))
    multi = rep.where(F.col("item").isin("macro avg", "weighted avg", "accuracy")).select(
        "model",
        F.when(F.col("item") == "macro avg", "macro").when(F.col("item") == "weighted avg", "weighted")
        .otherwise("micro").alias("average"), "f1")
    return bin_f1.unionByName(multi)


def _class_auc(c: DataFrame) -> DataFrame:
    counts = M.one_vs_rest_counts(c, ["model"])
    pts = M.score_points(counts, ["model", "class"])
    per = M.auc_from_points(pts, ["model", "class"]).select("model", "class", "auc")
    # Classes 0..C-1 that never occur still get a row (auc null).
    size = c.select("model", F.size("probs").alias("C")).groupBy("model").agg(F.max("C").alias("C"))
    all_cls = size.select("model", F.explode(F.sequence(F.lit(0), F.col("C") - 1)).alias("class"))
    return all_cls.join(per, ["model", "class"], "left")


def multiclass_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-vs-rest AUC per chapter class and their macro mean (class null), per model."""
    per = _class_auc(_classes(spark, data_dir))
    macro = per.groupBy("model").agg(F.avg("auc").alias("auc")).withColumn("class", F.lit(None).cast("int"))
    return per.unionByName(macro).select("model", F.col("class").cast("int"), "auc")


def class_pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Precision-recall points and average precision of every class against the rest, per model."""
    keys = ["model", "class"]
    points = M.score_points(M.one_vs_rest_counts(_classes(spark, data_dir).where(~M.has_nan()), keys[:1]), keys)
    return (M.pr_points(points, keys).join(M.ap_from_points(points, keys), keys)
            .select("model", F.col("class").cast("int"), "threshold", "precision", "recall", "ap"))


def _micro_points(c: DataFrame) -> DataFrame:
    pairs = c.where(~M.has_nan()).select("model", "label", F.posexplode("probs").alias("cls", "score"))
    counts = M.score_counts(pairs, ["model"], positive=F.col("label") == F.col("cls"))
    return M.score_points(counts, ["model"])


def micro_roc(spark: SparkSession, data_dir: str) -> DataFrame:
    """One ROC curve and AUC over all (sample, class) pairs, per model."""
    pts = _micro_points(_classes(spark, data_dir))
    curve = M.roc_points(pts, ["model"])
    auc = M.auc_from_points(pts, ["model"]).select("model", "auc")
    return curve.join(auc, "model").select("model", "threshold", "fpr", "tpr", "auc")


def cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean -ln p(true class), probabilities clipped to [1e-15, 1]; per fold and pooled."""
    c = _classes(spark, data_dir).where(~M.has_nan())
    p = F.least(F.greatest(F.element_at("probs", F.col("label") + 1), F.lit(1e-15)), F.lit(1.0))
    rows = c.select("model", "fold", (-F.log(p)).alias("loss"))
    per = rows.groupBy("model", "fold").agg(F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("cross_entropy"))
    pooled = rows.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), F.avg("loss").alias("cross_entropy")) \
        .withColumn("fold", F.lit(None).cast("int"))
    return per.unionByName(pooled).select("model", "fold", "rows", "cross_entropy")


def focal_loss(spark: SparkSession, data_dir: str, alpha=None, gamma: float = 2.0,
               reduction: str = "mean") -> DataFrame:
    """Focal loss ``-alpha_y (1 - p_y)^gamma ln p_y`` of both prediction kinds, per model."""
    agg = F.avg if reduction == "mean" else F.sum
    b = _binary(spark, data_dir).where(M.valid_score())
    py_b = F.when(F.col("label") == 1, F.col("score")).otherwise(1 - F.col("score"))
    if alpha is None:
        a_b = F.lit(1.0)
    elif isinstance(alpha, (int, float)):
        a_b = F.when(F.col("label") == 0, F.lit(float(alpha))).otherwise(F.lit(1.0 - float(alpha)))
    else:
        a_b = F.element_at(F.array(*[F.lit(float(a)) for a in alpha]), F.col("label") + 1)

    def loss(py, a):
        p = F.least(F.greatest(py, F.lit(1e-15)), F.lit(1.0))
        return -a * F.pow(1 - p, F.lit(gamma)) * F.log(p)

    bl = b.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), agg(loss(py_b, a_b)).alias("loss")) \
        .withColumn("kind", F.lit("binary"))
    c = _classes(spark, data_dir).where(~M.has_nan())
    py_c = F.element_at("probs", F.col("label") + 1)
    if alpha is None or isinstance(alpha, (int, float)):
        a_c = F.lit(1.0)
    else:
        a_c = F.element_at(F.array(*[F.lit(float(a)) for a in alpha]), F.col("label") + 1)
    cl = c.groupBy("model").agg(F.count(F.lit(1)).alias("rows"), agg(loss(py_c, a_c)).alias("loss")) \
        .withColumn("kind", F.lit("class"))
    return bl.unionByName(cl).select("kind", "model", "rows", "loss")


def validate_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per model and fold: rows, NaN rows, classes present, missing classes,
    mean probability sum, and whether the fold is usable."""
    c = _classes(spark, data_dir)
    nan = M.has_nan()
    stats = c.groupBy("model", "fold").agg(
        F.count(F.lit(1)).alias("rows"), F.count_if(nan).alias("nan_rows"),
        F.count_distinct("label").alias("classes_present"),
        F.avg(F.when(~nan, F.aggregate("probs", F.lit(0.0), lambda acc, x: acc + x))).alias("mean_prob_sum"))
    miss = missing_classes(spark, data_dir).groupBy("model", "fold").agg(F.count(F.lit(1)).alias("missing"))
    out = stats.join(miss, ["model", "fold"], "left").withColumn("missing", F.coalesce("missing", F.lit(0)).cast("long"))
    valid = (F.col("rows") > 0) & (F.col("nan_rows") == 0) & (F.col("missing") == 0) & (F.col("classes_present") > 1)
    return out.select("model", "fold", "rows", "nan_rows", F.col("classes_present").cast("long"), "missing",
                      "mean_prob_sum", valid.alias("valid"))


# ---------------------------------------------------------------- combined reports

def binary_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per readmission model combining the pooled binary metrics."""
    df = _binary(spark, data_dir)
    pts = _model_points(df)
    auc = M.auc_from_points(pts, ["model"]).select("model", F.col("negatives"), "positives", "auc")
    ap = M.ap_from_points(pts, ["model"])
    grid = M.best_grid_f1(df, ["model"]).select("model", F.col("f1").alias("f1_grid"), F.col("threshold").alias("t_grid"))
    exact = M.best_exact_f1(pts, ["model"]).select("model", F.col("f1").alias("f1_exact"),
                                                   F.col("threshold").alias("t_exact"))
    hard = M.hard_ap_sweep(df, ["model"]).where("best").select("model", F.col("threshold").alias("t_ap"),
                                                               F.col("ap").alias("ap_hard"))
    folds = fold_summary(spark, data_dir).select("model", F.col("mean_auc").alias("fold_auc_mean"))
    out = auc.join(ap, "model").join(grid, "model").join(exact, "model").join(hard, "model").join(folds, "model", "left")
    return out.select("model", (F.col("positives") + F.col("negatives")).alias("rows"), "positives", "auc", "ap",
                      "f1_grid", "t_grid", "f1_exact", "t_exact", "t_ap", "ap_hard", "fold_auc_mean")


def binary_evaluation_job(spark: SparkSession, data_dir: str, out_path: str) -> dict:
    """Write the report as CSV and the chosen thresholds as JSON; return the thresholds."""
    rep = binary_evaluation_report(spark, data_dir)
    write_csv(rep.coalesce(1), f"{out_path}/report", compression=None)
    chosen = {r["model"]: {"t_grid": r["t_grid"], "t_exact": r["t_exact"], "t_ap": r["t_ap"]}
              for r in rep.select("model", "t_grid", "t_exact", "t_ap").collect()}
    write_json_params(spark, chosen, f"{out_path}/thresholds")
    return chosen


def chapter_evaluation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per chapter model combining accuracy, F1, AUC and cross-entropy."""
    c = _classes(spark, data_dir)
    rep = _report(c)
    acc = rep.where(F.col("item") == "accuracy").select("model", F.col("support").alias("rows"),
                                                        F.col("f1").alias("accuracy"))
    mf = rep.where(F.col("item") == "macro avg").select("model", F.col("f1").alias("macro_f1"))
    wf = rep.where(F.col("item") == "weighted avg").select("model", F.col("f1").alias("weighted_f1"))
    mauc = multiclass_auc(spark, data_dir).where(F.col("class").isNull()).select("model", F.col("auc").alias("macro_auc"))
    micro = M.auc_from_points(_micro_points(c), ["model"]).select("model", F.col("auc").alias("micro_auc"))
    ce = cross_entropy(spark, data_dir).where(F.col("fold").isNull()).select("model", "cross_entropy")
    valid = validate_predictions(spark, data_dir).groupBy("model").agg(
        F.count_if("valid").alias("valid_folds"))
    out = acc.join(mf, "model").join(wf, "model").join(mauc, "model").join(micro, "model") \
        .join(ce, "model").join(valid, "model", "left")
    return out.select("model", "rows", "accuracy", "macro_f1", "weighted_f1", "macro_auc", "micro_auc",
                      "cross_entropy", F.coalesce("valid_folds", F.lit(0)).cast("long").alias("valid_folds"))


def chapter_evaluation_job(spark: SparkSession, data_dir: str, out_path: str) -> str:
    """Write the report, the confusion matrix and the named report as files."""
    write_csv(chapter_evaluation_report(spark, data_dir).coalesce(1), f"{out_path}/report", compression=None)
    write_csv(confusion_matrix(spark, data_dir).coalesce(1), f"{out_path}/confusion", compression=None)
    named_report(spark, data_dir).select("line").coalesce(1).write.mode("overwrite").text(f"{out_path}/named")
    return out_path
