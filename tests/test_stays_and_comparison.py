"""Hospital stays and comparison of models: against reference SQL, and against plain loops."""

import datetime as dt
import math
import random
import statistics

import duckdb
import pytest

from carepath.plans import comparison, stays
from folders import data_root
from test_timeline import _same

CASES = [(stays.hospital_stays, stays.HOSPITAL_STAYS_SQL, ["person_id", "start"]),
         (comparison.compare_readmission_models, comparison.COMPARE_MODELS_SQL, ["model_a", "model_b"])]


@pytest.mark.parametrize("job,sql,key", CASES, ids=["stays", "comparison"])
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, job, sql, key, folder):
    con = duckdb.connect()
    for t in ("episode_rows", "code_tree", "binary_scores"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root()}/{folder}/{t}.parquet'")
    got = job(spark, f"{data_root()}/{folder}").toPandas()
    assert len(got)
    _same(got, con.sql(sql).df()[list(got.columns)], key)


def test_stays_of_a_patient_split_over_tasks(spark):
    # Made-up episodes: a placeholder patient with most rows, ends that are missing, early, or equal to the next start.
    rng, rows = random.Random(5), []
    for person, n in (("placeholder", 400), ("a", 9), ("b", 1)):
        for hour in rng.sample(range(24 * 900), n):
            start = dt.datetime(2020, 1, 1) + dt.timedelta(hours=hour)
            end = rng.choice([None, start - dt.timedelta(days=1), start, start + dt.timedelta(hours=rng.randrange(90)), start + dt.timedelta(days=30)])
            rows.append((person, start, end, rng.choice(["x", "y", None])))
    want = []
    for person, start, end, department in sorted(rows, key=lambda r: r[:2]):
        end = max(start, end or start)
        if want and want[-1][0] == person and start <= want[-1][2]:
            last = want[-1]
            want[-1] = (person, last[1], max(last[2], end), last[3] + 1, last[4] | {department}, *last[5:])
        else:
            out = (start - want[-1][2]).total_seconds() / 86400 if want and want[-1][0] == person else None
            want.append((person, start, end, 1, {department}, out, int(out is not None and out < 30)))
    schema = "person_id string, start timestamp_ntz, end timestamp_ntz, department string"
    got = stays.stays_of(spark.createDataFrame(rows, schema).repartition(6)).orderBy("person_id", "start").collect()
    assert len(got) == len(want)
    for g, w in zip(got, want):
        assert tuple(g) == (*w[:4], len(w[4] - {None}), pytest.approx(w[5]), w[6])
    assert stays.stays_of(spark.createDataFrame([], schema)).count() == 0


def test_comparison_equals_all_pairs_of_positives_and_negatives(spark):
    # Made-up scores with ties, missing and NaN ones; "c" scores positives only.
    rng = random.Random(3)
    rows = [(k, m, int(k % 3 == 0), rng.choice([None, math.nan, *(rng.randrange(12) / 11 for _ in range(9))]))
            for k in range(90) for m in "abc" if m != "c" or k % 3 == 0]
    scores = {(k, m): s for k, m, _, s in rows if s is not None and not math.isnan(s)}
    got = {(r.model_a, r.model_b): r for r in comparison.compared(spark.createDataFrame(rows, "key long, model string, label int, score double")).collect()}
    assert set(got) == {("a", "b"), ("a", "c"), ("b", "c")}
    keys = [k for k in range(90) if (k, "a") in scores and (k, "b") in scores]
    pos, neg = [k for k in keys if k % 3 == 0], [k for k in keys if k % 3]
    wins = lambda m, p, n: (scores[p, m] > scores[n, m]) + (scores[p, m] == scores[n, m]) / 2
    auc = {m: statistics.mean(wins(m, p, n) for p in pos for n in neg) for m in "ab"}
    v = [statistics.mean(wins("a", p, n) - wins("b", p, n) for n in neg) for p in pos]
    w = [statistics.mean(wins("a", p, n) - wins("b", p, n) for p in pos) for n in neg]
    se = math.sqrt(statistics.variance(v) / len(pos) + statistics.variance(w) / len(neg))
    diff = auc["a"] - auc["b"]
    assert tuple(got["a", "b"])[2:] == pytest.approx((len(pos), len(neg), auc["a"], auc["b"], diff, se, diff - 1.96 * se, diff + 1.96 * se))
    assert got["a", "c"].negatives == 0 and got["a", "c"].auc_a is None and got["a", "c"].se is None
