"""More jobs against their reference SQL, on the smallest scale and on the odd tables."""

import duckdb
import pytest

from carepath.plans import datasets, etl, samples, samples_sql, timeline_sql
from folders import data_root, scale_dir
from test_timeline import _same

TABLES = ["episode_rows", "code_tree", "history_samples", "tuning_trials"]

CASES = [
    (etl.ingest_extracts, timeline_sql.INGEST_EXTRACTS_SQL, ["row_key"]),
    (etl.readmission_dataset, timeline_sql.READMISSION_DATASET_SQL, ["row_key"]),
    (lambda s, d: etl.diagnosis_dataset(s, d, 30), timeline_sql.DIAGNOSIS_DATASET_SQL.replace("1001", "30"),
     ["row_key"]),
    (etl.extract_quality_report, timeline_sql.EXTRACT_QUALITY_REPORT_SQL, ["check"]),
    (datasets.holdout_split, timeline_sql.HOLDOUT_SPLIT_SQL, ["row_key"]),
    (samples.shuffle_batches, samples_sql.SHUFFLE_BATCHES_SQL, ["sample_id"]),
    (samples.group_holdout_split, samples_sql.GROUP_HOLDOUT_SPLIT_SQL, ["task", "patient"]),
    (samples.random_undersample, samples_sql.RANDOM_UNDERSAMPLE_SQL, ["sample_id"]),
    (samples.pad_history_samples, samples_sql.PAD_HISTORY_SAMPLES_SQL, ["sample_id"]),
    (samples.select_trials, samples_sql.SELECT_TRIALS_SQL, ["study_id"]),
]
IDS = ["ingest", "readmission_dataset", "diagnosis_dataset", "quality", "holdout", "shuffle",
       "group_holdout", "undersample", "pad", "select_trials"]


@pytest.mark.parametrize("job,sql,key", CASES, ids=IDS)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    d = f"{data_root()}/{folder}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{d}/{t}.parquet'")
    got = job(spark, d).toPandas()
    ref = con.sql(sql).df()[list(got.columns)]
    _same(got, ref, key)
