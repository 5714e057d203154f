"""Earlier use of care: against reference SQL, and against a plain loop for a patient split over tasks."""

import datetime as dt
import random

import duckdb
import pytest
from pyspark.sql import functions as F

from carepath.operators.codes import MISSING_DIAGNOSIS
from carepath.operators.running import sums_before
from carepath.plans import prior_use
from folders import data_root
from test_timeline import _same

SCHEMA = ("person_id string, start timestamp_ntz, end timestamp_ntz, prev_start timestamp_ntz, urgency string, "
          "main_chapter string, readmission int")


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, folder):
    con = duckdb.connect()
    for t in ("episode_rows", "code_tree"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_root()}/{folder}/{t}.parquet'")
    got = prior_use.prior_use_features(spark, f"{data_root()}/{folder}").toPandas()
    _same(got, con.sql(prior_use.PRIOR_USE_SQL).df()[list(got.columns)], ["person_id", "start"])


def plain(episodes):
    """Every row by a loop over all earlier episodes of the person."""
    year, found = dt.timedelta(days=365), {}
    for person, start, *_ in episodes:
        before = [e for e in episodes if e[0] == person and e[1] < start]
        recent = [e for e in before if start - e[1] <= year]
        hours = sum(max((min(e[2], start) - e[1]).total_seconds(), 0) for e in recent if e[2]) / 3600
        found[person, start] = (len(recent), sum(e[4] == "Akutt" for e in recent), hours,
                                len({e[5] for e in before} - {None, MISSING_DIAGNOSIS}), sum(e[6] for e in before),
                                (start - max(e[1] for e in before)).total_seconds() / 86400 if before else None)
    return found


def test_a_patient_split_over_tasks_equals_a_plain_loop(spark):
    # Made-up episodes: one placeholder patient with most rows, stays over a year, and gaps of exactly 365 days.
    rng, rows = random.Random(2), []
    for person, n in (("placeholder", 240), ("a", 12), ("b", 1)):
        day = dt.datetime(2020, 1, 1)
        starts = {day + dt.timedelta(hours=rng.randrange(0, 24 * 1500)) for _ in range(n)} | {day, day + dt.timedelta(days=365), day + dt.timedelta(days=730)}
        last = None
        for start in sorted(starts):
            end = rng.choice([None, start, start - dt.timedelta(hours=3), start + dt.timedelta(hours=rng.randrange(900)),
                              start + dt.timedelta(days=rng.choice([365, 366, 500]))])
            rows.append((person, start, end, last, rng.choice(["Akutt", "Planlagt", None]), rng.choice(["A", "B", "C", None, MISSING_DIAGNOSIS]), rng.randrange(2)))
            last = start
    found = prior_use.prior_use(spark.createDataFrame(rows, SCHEMA).repartition(6)).collect()
    want = plain(rows)
    assert len(found) == len(want)
    for r in found:
        assert tuple(r)[2:] == pytest.approx(want[r.person_id, r.start]), r


def test_sums_before(spark):
    rows = spark.range(1000).select((F.col("id") % 3 == 0).cast("string").alias("k"), "id", F.when(F.col("id") % 5 > 0, F.col("id")).alias("v"))
    for r in sums_before(rows, "k", ["id"], ["v"]).collect():
        assert r.v == sum(i for i in range(r.id) if i % 5 and (i % 3 == 0) == (r.k == "true"))
    assert sums_before(rows.limit(0), "k", ["id"], ["v"]).count() == 0
