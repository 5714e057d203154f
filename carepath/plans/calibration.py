"""Probabilities that match observed frequencies.

A model trained on rebalanced classes overrates the rare ones.  Its scores keep their order here, but each
is replaced by how often such a score came true in the other folds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carepath.operators import metrics as M
from carepath.operators.dims import bounded_broadcast
from carepath.operators.isotonic import fit_isotonic, isotonic_values
from carepath.session import cut_lineage, work_path
from carepath.sources.tables import read_table

COLUMNS = ["task", "model", "key", "fold", "label"]


def calibrated(scores: DataFrame) -> DataFrame:
    """``scores`` (task, model, key, fold, label, probs) with ``calibrated`` probabilities that sum to 1.

    Per task, model, fold and class, an isotonic function of the class's probability is fitted to the m rows
    of all other folds, and held within [1 / (m + 2), 1 - 1 / (m + 2)].  Without such rows, ``probs`` stay as
    they are.  Rows whose ``probs`` are null or hold a null or NaN are left out; repeated rows stay."""
    kept = scores.where(F.col("probs").isNotNull() & ~M.has_nan()).withColumn("row", F.monotonically_increasing_id())
    each = kept.select("row", *COLUMNS, F.posexplode("probs").alias("class", "x"))
    curve = lambda fold: F.to_json(F.struct("task", "model", F.col(fold).alias("fold"), "class")).alias("curve")

    counts = (each.groupBy("task", "model", "fold", "class", "x")
              .agg(F.count("*").alias("rows"), F.count_if(F.col("label") == F.col("class")).alias("hits")))
    folds = cut_lineage(kept.select("task", "model", F.col("fold").alias("left_out")).distinct())
    others = counts.join(bounded_broadcast(folds), ["task", "model"]).where("fold <> left_out")
    points = others.groupBy(curve("left_out"), "x").agg(F.sum("rows").alias("rows"), F.sum("hits").alias("hits"))

    found = isotonic_values(each.select(curve("fold"), "row", *COLUMNS, "class", "x"), cut_lineage(fit_isotonic(points)))
    least = 1 / (F.col("total") + 2)
    value = F.least(F.greatest(F.coalesce("value", F.lit(0.0)), least), 1 - least)
    rows = found.groupBy("row", *COLUMNS).agg(F.array_sort(F.collect_list(F.struct("class", "x", value.alias("value")))).alias("c"),
                                              F.max("total").alias("m"))
    total = F.aggregate("c.value", F.lit(0.0), lambda a, b: a + b)
    return rows.select(*COLUMNS, F.col("c.x").alias("probs"),
                       F.when(F.col("m").isNull(), F.col("c.x")).otherwise(F.transform("c.value", lambda v: v / total)).alias("calibrated"))


def entropy_change(rows: DataFrame) -> DataFrame:
    """(task, model, rows, before, after): mean -ln p(true class) of ``probs`` and of ``calibrated``."""
    loss = lambda c: F.avg(-F.log(F.least(F.greatest(F.get(c, F.col("label")), F.lit(1e-15)), F.lit(1.0))))
    return rows.groupBy("task", "model").agg(F.count("*").alias("rows"), loss("probs").alias("before"), loss("calibrated").alias("after"))


def calibrated_probabilities(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Calibrated probabilities of all stored readmission and chapter predictions.

    Written beside them: the cross-entropy before and after, per task and model (``cross_entropy``)."""
    base = out_path or work_path(spark, "calibrated")
    binary = read_table(spark, data_dir, "binary_scores").withColumn("probs", F.array(1 - F.col("score"), "score"))
    scores = (binary.withColumn("task", F.lit("readmission")).select(*COLUMNS, "probs")
              .unionByName(read_table(spark, data_dir, "class_scores").withColumn("task", F.lit("chapter")).select(*COLUMNS, "probs")))
    calibrated(scores).write.parquet(f"{base}/scores")
    rows = spark.read.parquet(f"{base}/scores")
    entropy_change(rows).coalesce(1).write.parquet(f"{base}/cross_entropy")
    return rows.select(*COLUMNS, "calibrated")
