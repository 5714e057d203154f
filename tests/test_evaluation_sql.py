"""Evaluation and class-statistics jobs against the reference SQL."""

import duckdb
import pytest

from carepath.plans import evaluation, evaluation_sql, samples
from folders import scale_dir
from test_timeline import _same

CASES = [
    (evaluation.subgroup_evaluation, "SUBGROUP_EVALUATION_SQL", ["model", "attribute", "value"]),
    (evaluation.roc_auc, "ROC_AUC_SQL", ["model", "fold"]),
    (evaluation.average_precision, "AVERAGE_PRECISION_SQL", ["model", "fold"]),
    (evaluation.best_f1_threshold, "BEST_F1_THRESHOLD_SQL", ["model", "fold"]),
    (evaluation.best_f1_exact, "BEST_F1_EXACT_SQL", ["model"]),
    (evaluation.imbalance_ratio, "IMBALANCE_RATIO_SQL", ["fold"]),
    (evaluation.cross_entropy, "CROSS_ENTROPY_SQL", ["model", "fold"]),
    (evaluation.confusion_matrix, "CONFUSION_MATRIX_SQL", ["model", "label", "pred"]),
    (evaluation.missing_classes, "MISSING_CLASSES_SQL", ["model", "fold", "label"]),
    (samples.class_distribution, "CLASS_DISTRIBUTION_SQL", ["task", "label"]),
    (samples.class_weights, "CLASS_WEIGHTS_SQL", ["task", "label"]),
    (samples.stratified_folds, "STRATIFIED_FOLDS_SQL", ["sample_id"]),
]


@pytest.mark.parametrize("job,sql,key", CASES, ids=[c[1] for c in CASES])
@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, key, scale):
    folder = scale_dir(scale) if scale != "odd" else scale_dir("0.001").replace("sf0.001", "odd")
    con = duckdb.connect()
    for t in ["binary_scores", "class_scores", "history_samples", "episode_rows"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    got = job(spark, folder).toPandas()
    ref = con.sql(getattr(evaluation_sql, sql)).df()[list(got.columns)]
    _same(got, ref, key)
