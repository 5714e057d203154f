"""Whether one readmission model ranks episodes better than another by more than chance."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import metrics as M
from carepath.sources.tables import read_table

#: Half the width of a 95 % interval, in standard errors.
Z = 1.96
PAIR = ["model_a", "model_b"]

COMPARE_MODELS_SQL = f"""
WITH v AS (SELECT DISTINCT key, model, label, score FROM binary_scores WHERE score IS NOT NULL AND lower(score::VARCHAR) <> 'nan'),
p AS (SELECT a.model AS model_a, b.model AS model_b, a.label, a.score AS sa, b.score AS sb
      FROM v a JOIN v b ON a.key = b.key AND a.label = b.label AND a.model < b.model),
c AS (SELECT *, count(*) FILTER (label = 1) OVER (PARTITION BY model_a, model_b) AS np, count(*) FILTER (label = 0) OVER (PARTITION BY model_a, model_b) AS nn,
      count(*) FILTER (label = 0) OVER a - count(*) FILTER (label = 0) OVER ta / 2.0 AS below_a, count(*) FILTER (label = 0) OVER b - count(*) FILTER (label = 0) OVER tb / 2.0 AS below_b,
      count(*) FILTER (label = 1) OVER a - count(*) FILTER (label = 1) OVER ta / 2.0 AS under_a, count(*) FILTER (label = 1) OVER b - count(*) FILTER (label = 1) OVER tb / 2.0 AS under_b
      FROM p WINDOW a AS (PARTITION BY model_a, model_b ORDER BY sa), b AS (PARTITION BY model_a, model_b ORDER BY sb),
                    ta AS (PARTITION BY model_a, model_b, sa), tb AS (PARTITION BY model_a, model_b, sb)),
s AS (SELECT model_a, model_b, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
      avg(below_a / nullif(nn, 0)) FILTER (label = 1) AS auc_a, avg(below_b / nullif(nn, 0)) FILTER (label = 1) AS auc_b,
      sqrt(var_samp((below_a - below_b) / nullif(nn, 0)) FILTER (label = 1) / nullif(count(*) FILTER (label = 1), 0)
           + var_samp((under_a - under_b) / nullif(np, 0)) FILTER (label = 0) / nullif(count(*) FILTER (label = 0), 0)) AS se
      FROM c GROUP BY model_a, model_b)
SELECT model_a, model_b, positives, negatives, auc_a, auc_b, auc_a - auc_b AS diff, se,
       auc_a - auc_b - {Z} * se AS low, auc_a - auc_b + {Z} * se AS high FROM s"""


def _shared(scores: DataFrame) -> DataFrame:
    """(model_a, model_b, label, a, b): both scores of every key that two models score with the same label."""
    by_key = (scores.where(M.valid_score()).groupBy("key")
              .agg(F.collect_set(F.struct("model", "label", "score")).alias("all")))
    return (by_key.select("all", F.explode("all").alias("x"))
            .select("x", F.explode(F.filter("all", lambda y: (y["model"] > F.col("x.model")) & (y["label"] == F.col("x.label")))).alias("y"))
            .select(F.col("x.model").alias("model_a"), F.col("y.model").alias("model_b"), "x.label", F.col("x.score").alias("a"), F.col("y.score").alias("b")))


def compared(scores: DataFrame) -> DataFrame:
    """One row per pair of models: both AUCs over their common keys, the difference and its 95 % interval.

    ``scores`` is (key, model, label, score).  The standard error is that of DeLong et al. (1988): it follows from
    how much the share of the other class that a row outranks differs between the models.  These shares are
    read from the curve points of each model, so no positive is ever paired with a negative.
    AUCs are null without both labels, the interval with fewer than two rows of either."""
    rows = _shared(scores)
    sides = rows.select(*PAIR, "label", F.explode(F.array(*(F.struct(F.lit(s).alias("side"), F.col(s).alias("score")) for s in "ab"))).alias("s"))
    groups = [*PAIR, "side"]
    points = M.score_points(M.score_counts(sides.select(*PAIR, "label", "s.*"), groups), groups)
    beaten = (F.col("N") - F.col("fp") + F.col("neg") / 2) / F.nullif("N", F.lit(0))
    above = (F.col("tp") - F.col("pos") / 2) / F.nullif("P", F.lit(0))
    shares = points.select(*groups, "score", beaten.alias("beaten"), above.alias("above"))
    for s in "ab":
        one = shares.where(F.col("side") == s).select(*PAIR, F.col("score").alias(s), F.col("beaten").alias(f"beaten_{s}"), F.col("above").alias(f"above_{s}"))
        rows = rows.join(one, [*PAIR, s])
    positive, negative = F.col("label") == 1, F.col("label") == 0
    spread = lambda rows_of, name: F.var_samp(F.when(rows_of, F.col(f"{name}_a") - F.col(f"{name}_b"))) / F.nullif(F.count_if(rows_of), F.lit(0))
    found = rows.groupBy(*PAIR).agg(
        F.count_if(positive).alias("positives"), F.count_if(negative).alias("negatives"),
        *(F.avg(F.when(positive, F.col(f"beaten_{s}"))).alias(f"auc_{s}") for s in "ab"),
        F.sqrt(spread(positive, "beaten") + spread(negative, "above")).alias("se"))
    diff = F.col("auc_a") - F.col("auc_b")
    return found.select(*PAIR, "positives", "negatives", "auc_a", "auc_b", diff.alias("diff"), "se",
                        (diff - Z * F.col("se")).alias("low"), (diff + Z * F.col("se")).alias("high"))


def compare_readmission_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every two readmission models compared on the episodes that both score, all folds together."""
    return compared(read_table(spark, data_dir, "binary_scores"))
