"""Evaluation metrics as aggregations over prediction tables.

Binary predictions are ``(group..., label, score)``; class predictions carry
``probs`` (one probability per class).  Curves need running sums over scores
sorted from the top.  A window over a whole (model, fold) group would run in
one task, so ``score_points`` first reduces rows to one row per distinct score,
then splits the score range into fixed buckets: bucket totals (a few thousand
rows per group) give each bucket its offset, and the running sums inside a
bucket are a window keyed by (group, bucket).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SCORE_BUCKETS = 4096


def valid_score(col: str = "score") -> Column:
    return F.col(col).isNotNull() & ~F.isnan(F.col(col))


def has_nan(col: str = "probs") -> Column:
    return F.exists(F.col(col), lambda x: F.isnan(x) | x.isNull())


def argmax(col: str = "probs") -> Column:
    """0-based index of the first largest element."""
    return (F.array_position(F.col(col), F.array_max(F.col(col))) - 1).cast("int")


def score_counts(df: DataFrame, groups: list[str], score: str = "score",
                 positive: Column | None = None) -> DataFrame:
    """One row per (groups, distinct score) with positives ``pos`` and negatives ``neg``."""
    pos = positive if positive is not None else (F.col("label") == 1)
    return (df.where(valid_score(score))
            .groupBy(*groups, F.col(score).alias("score"))
            .agg(F.count_if(pos).alias("pos"), F.count_if(~pos).alias("neg")))


def with_pooled(counts: DataFrame, groups: list[str], pooled_col: str = "fold") -> DataFrame:
    """Add rows with ``pooled_col`` null that sum the counts over its values."""
    rest = [g for g in groups if g != pooled_col]
    pooled = (counts.groupBy(*rest, "score")
              .agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg"))
              .withColumn(pooled_col, F.lit(None).cast(counts.schema[pooled_col].dataType)))
    return counts.unionByName(pooled)


def score_points(counts: DataFrame, groups: list[str], buckets: int = SCORE_BUCKETS) -> DataFrame:
    """Curve points by falling score: ``tp``/``fp`` = positives/negatives with
    score >= this score, plus group totals ``P`` and ``N``."""
    b = F.least(F.greatest(F.floor(F.col("score") * buckets), F.lit(0)), F.lit(buckets - 1))
    tagged = counts.withColumn("_b", (F.lit(buckets - 1) - b).cast("int"))
    totals = tagged.groupBy(*groups, "_b").agg(F.sum("pos").alias("_bp"), F.sum("neg").alias("_bn"))
    wg = Window.partitionBy(*groups).orderBy("_b")
    before = wg.rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*groups)
    offsets = totals.select(
        *[F.col(g).alias(f"_g_{g}") for g in groups], F.col("_b").alias("_ob"),
        F.coalesce(F.sum("_bp").over(before), F.lit(0)).alias("_op"),
        F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_on"),
        F.sum("_bp").over(whole).alias("P"), F.sum("_bn").over(whole).alias("N"))
    wb = (Window.partitionBy(*groups, "_b").orderBy(F.col("score").desc())
          .rowsBetween(Window.unboundedPreceding, 0))
    cond = [F.col(g).eqNullSafe(F.col(f"_g_{g}")) for g in groups] + [F.col("_b") == F.col("_ob")]
    joined = tagged.join(offsets, cond)
    return joined.select(
        *groups, "score", "pos", "neg",
        (F.col("_op") + F.sum("pos").over(wb)).alias("tp"),
        (F.col("_on") + F.sum("neg").over(wb)).alias("fp"),
        "P", "N")


def roc_points(points: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, threshold, fpr, tpr) with a (null, 0, 0) start point per group."""
    ok = (F.col("P") > 0) & (F.col("N") > 0)
    pts = points.select(*groups, F.col("score").alias("threshold"),
                        F.when(ok, F.col("fp") / F.col("N")).alias("fpr"),
                        F.when(ok, F.col("tp") / F.col("P")).alias("tpr"))
    starts = (points.groupBy(*groups).agg(F.max("P").alias("P"), F.max("N").alias("N"))
              .select(*groups, F.lit(None).cast("double").alias("threshold"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("fpr"),
                      F.when((F.col("P") > 0) & (F.col("N") > 0), F.lit(0.0)).alias("tpr")))
    return starts.unionByName(pts)


def auc_from_points(points: DataFrame, groups: list[str], **more: Column) -> DataFrame:
    """(groups, positives, negatives, auc): trapezoid area; ties count one half.
    ``more`` are further aggregates of the points, by name."""
    area = F.sum(F.col("neg").cast("double") * (2 * F.col("tp") - F.col("pos")))
    return points.groupBy(*groups).agg(
        F.max("P").alias("positives"), F.max("N").alias("negatives"), area.alias("_a"),
        *(c.alias(name) for name, c in more.items())) \
        .select(*groups, F.col("positives").cast("long"), F.col("negatives").cast("long"),
                F.when((F.col("positives") > 0) & (F.col("negatives") > 0),
                       F.col("_a") / (2.0 * F.col("positives") * F.col("negatives"))).alias("auc"), *more)


def ap_from_points(points: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, ap): step sum of recall gains times precision, no interpolation."""
    gain = F.col("pos") / F.nullif(F.col("P"), F.lit(0)) * (F.col("tp") / (F.col("tp") + F.col("fp")))
    return points.groupBy(*groups).agg(F.max("P").alias("_P"), F.sum(gain).alias("_ap")) \
        .select(*groups, F.when(F.col("_P") > 0, F.col("_ap")).alias("ap"))


def pr_points(points: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, threshold, precision, recall) plus a final (null, 1, 0) row."""
    pts = points.select(*groups, F.col("score").alias("threshold"),
                        (F.col("tp") / (F.col("tp") + F.col("fp"))).alias("precision"),
                        F.when(F.col("P") > 0, F.col("tp") / F.col("P")).alias("recall"))
    ends = points.select(*groups).distinct().select(
        *groups, F.lit(None).cast("double").alias("threshold"),
        F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return pts.unionByName(ends)


def best_exact_f1(points: DataFrame, groups: list[str]) -> DataFrame:
    """Best ``2PR / (P + R + 1e-12)`` over distinct scores; lowest score on ties."""
    p = F.col("tp") / (F.col("tp") + F.col("fp"))
    r = F.when(F.col("P") > 0, F.col("tp") / F.col("P"))
    scored = points.select(*groups, "score", p.alias("precision"), r.alias("recall"))
    f1 = 2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall") + F.lit(1e-12))
    best = scored.withColumn("f1", f1).groupBy(*groups).agg(
        F.max_by(F.struct("score", "f1", "precision", "recall"),
                 F.struct(F.col("f1"), -F.col("score"))).alias("b"))
    return best.select(*groups, F.col("b.score").alias("threshold"), F.col("b.f1").alias("f1"),
                       F.col("b.precision").alias("precision"), F.col("b.recall").alias("recall"))


def _grid_index(score: Column, grid: list[float], strict: bool) -> Column:
    """Largest i with grid[i] <= score (``strict``: grid[i] < score); -1 if none.

    ``grid`` is increasing; the literal values are compared exactly, so the
    double arithmetic of the grid carries through."""
    expr = None
    for i in range(len(grid) - 1, -1, -1):
        hit = (score > F.lit(grid[i])) if strict else (score >= F.lit(grid[i]))
        expr = F.when(hit, F.lit(i)) if expr is None else expr.when(hit, F.lit(i))
    return expr.otherwise(F.lit(-1))


def grid_counts(df: DataFrame, groups: list[str], grid: list[float], strict: bool) -> DataFrame:
    """Per (groups, i): tp/fp of predicting 1 when score >= grid[i] (or > with
    ``strict``), plus totals P and N.  One row per grid value, empty ones included."""
    idx = _grid_index(F.col("score"), grid, strict)
    counts = (df.where(valid_score()).groupBy(*groups, idx.alias("_k"))
              .agg(F.count_if(F.col("label") == 1).alias("pos"), F.count_if(F.col("label") != 1).alias("neg")))
    keys = counts.select(*groups).distinct()
    spark = df.sparkSession
    gridf = spark.createDataFrame([(i, float(t)) for i, t in enumerate(grid)], "i int, t double")
    c2 = counts.select(*[F.col(g).alias(f"_c_{g}") for g in groups], "_k", "pos", "neg")
    cond = [F.col(g) == F.col(f"_c_{g}") for g in groups] + [F.col("i") == F.col("_k")]
    full = (keys.crossJoin(F.broadcast(gridf))
            .join(c2, cond, "left")
            .select(*groups, "i", "t", F.coalesce("pos", F.lit(0)).alias("pos"),
                    F.coalesce("neg", F.lit(0)).alias("neg")))
    # Counts of rows below the first grid value enter the totals only.
    below = counts.where(F.col("_k") == -1).select(*groups, F.col("pos").alias("_bp"), F.col("neg").alias("_bn"))
    top = Window.partitionBy(*groups).orderBy(F.col("i").desc()).rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy(*groups)
    out = (full.join(below, groups, "left")
           .select(*groups, "i", "t",
                   F.sum("pos").over(top).alias("tp"), F.sum("neg").over(top).alias("fp"),
                   (F.sum("pos").over(whole) + F.coalesce(F.col("_bp"), F.lit(0))).alias("P"),
                   (F.sum("neg").over(whole) + F.coalesce(F.col("_bn"), F.lit(0))).alias("N")))
    return out


def f1_of(tp: Column, fp: Column, fn: Column) -> Column:
    denom = 2 * tp + fp + fn
    return F.when(denom == 0, F.lit(0.0)).otherwise(2.0 * tp / denom)


F1_GRID = [i * 0.01 for i in range(101)]
AP_GRID = [0.1 + i * 0.05 for i in range(16)]


def best_grid_f1(df: DataFrame, groups: list[str]) -> DataFrame:
    """Best F1 of ``score >= t`` over t = i * 0.01, i = 0..100; lowest t on ties."""
    g = grid_counts(df, groups, F1_GRID, strict=False)
    g = g.withColumn("f1", f1_of(F.col("tp"), F.col("fp"), F.col("P") - F.col("tp")))
    best = g.groupBy(*groups).agg(F.max_by(F.struct("t", "f1"), F.struct(F.col("f1"), -F.col("i"))).alias("b"))
    return best.select(*groups, F.col("b.t").alias("threshold"), F.col("b.f1").alias("f1"))


def hard_ap_sweep(df: DataFrame, groups: list[str]) -> DataFrame:
    """Average precision of the 0/1 decisions ``score > t`` for the 16 thresholds."""
    g = grid_counts(df, groups, AP_GRID, strict=True)
    rec = F.when(F.col("P") > 0, F.col("tp") / F.col("P")).otherwise(F.lit(0.0))
    prec = F.when(F.col("tp") + F.col("fp") > 0, F.col("tp") / (F.col("tp") + F.col("fp"))).otherwise(F.lit(0.0))
    prev = F.col("P") / (F.col("P") + F.col("N"))
    g = g.withColumn("ap", rec * prec + (1 - rec) * prev)
    w = Window.partitionBy(*groups).orderBy(F.col("ap").desc(), F.col("i"))
    return g.select(*groups, "i", F.col("t").alias("threshold"), "ap",
                    (F.row_number().over(w) == 1).alias("best"))


# ------------------------------------------------------------ class predictions

def decided(df: DataFrame) -> DataFrame:
    """Class rows without NaN probabilities, with ``pred`` = first argmax unless they have been decided before."""
    valid = df.where(~has_nan())
    return valid if "pred" in df.columns else valid.withColumn("pred", argmax())


def class_confusion(df: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, label, pred, rows) over NaN-free rows."""
    return decided(df).groupBy(*groups, "label", "pred").agg(F.count(F.lit(1)).alias("rows"))


def per_class_scores(df: DataFrame, groups: list[str]) -> DataFrame:
    """(groups, class, tp, predicted, support) for classes seen as label or pred."""
    d = decided(df)
    lab = d.groupBy(*groups, F.col("label").alias("class")).agg(
        F.count(F.lit(1)).alias("support"), F.count_if(F.col("label") == F.col("pred")).alias("tp"))
    prd = d.groupBy(*groups, F.col("pred").alias("class")).agg(F.count(F.lit(1)).alias("predicted"))
    out = lab.join(prd, [*groups, "class"], "full")
    return out.select(*groups, "class", F.coalesce("tp", F.lit(0)).alias("tp"),
                      F.coalesce("predicted", F.lit(0)).alias("predicted"),
                      F.coalesce("support", F.lit(0)).alias("support"))


def class_report_rows(df: DataFrame, groups: list[str]) -> DataFrame:
    """Per class precision, recall, f1 and support (0/0 is 0)."""
    s = per_class_scores(df, groups)
    p = F.when(F.col("predicted") > 0, F.col("tp") / F.col("predicted")).otherwise(F.lit(0.0))
    r = F.when(F.col("support") > 0, F.col("tp") / F.col("support")).otherwise(F.lit(0.0))
    s = s.withColumn("precision", p).withColumn("recall", r)
    f1 = F.when(F.col("precision") + F.col("recall") > 0,
                2 * F.col("precision") * F.col("recall") / (F.col("precision") + F.col("recall"))) \
        .otherwise(F.lit(0.0))
    return s.withColumn("f1", f1)


def one_vs_rest_counts(df: DataFrame, groups: list[str]) -> DataFrame:
    """Score counts per (groups, class) with score probs[class], positive label = class."""
    pairs = df.where(~has_nan()).select(*groups, "label", F.posexplode("probs").alias("class", "score"))
    return score_counts(pairs.withColumn("class", F.col("class").cast("int")), [*groups, "class"],
                        positive=F.col("label") == F.col("class"))
