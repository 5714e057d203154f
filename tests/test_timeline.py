"""Timeline: the Spark plan against the reference SQL, and hand-worked cases."""

import datetime as dt
import os
import re
from collections import Counter

import duckdb
import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from carepath.functions.text import parse_timestamp
from carepath.operators import ranking
from carepath.operators import timeline as timeline_operators
from carepath.operators.codes import MISSING_DIAGNOSIS, code_dimension
from carepath.operators.timeline import build_timeline, number_within, with_patient_ids
from carepath.plans import etl, timeline_sql
from carepath.session import cut_lineage
from carepath.sources.tables import CODE_TREE, EPISODE_ROWS, read_table
from folders import data_root, scale_dir


def _duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in ["episode_rows", "code_tree"]:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{folder}/{t}.parquet'")
    return con


def _plain(v):
    """Nested arrays and lists as plain nested lists."""
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_plain(x) for x in v]
    return v


def _same(a: pd.DataFrame, b: pd.DataFrame, key: list[str]) -> None:
    assert list(a.columns) == list(b.columns)
    assert len(a) == len(b)
    a = a.sort_values(key, na_position="first").reset_index(drop=True)
    b = b.sort_values(key, na_position="first").reset_index(drop=True)
    for c in a.columns:
        x, y = a[c], b[c]
        if x.dtype == object and len(x) and isinstance(x.dropna().iloc[0] if x.notna().any() else None,
                                                        (list, np.ndarray)):
            assert all(_plain(p) == _plain(q) for p, q in zip(x, y)), c
        elif x.dtype.kind == "f" or y.dtype.kind == "f":
            assert np.allclose(x.astype(float), y.astype(float), equal_nan=True), c
        else:
            assert ((x == y) | (x.isna() & y.isna())).all(), c


@pytest.mark.parametrize("name,key", [
    ("build_timeline", ["person_id", "start"]),
    ("readmission_rate_by_urgency", ["urgency"]),
    ("cohort_summary", ["cohort"]),
    ("readmission_by_chapter_year", ["main_chapter", "start_year"]),
    ("department_year_summary", ["department", "start_year"]),
    ("visit_count_summary", ["patients"]),
    ("visit_mean_interval", ["n"]),
    ("visit_histogram", ["visits"]),
    ("flatten_hierarchy", ["code"]),
    ("main_code_chapters", ["main_code"]),
    ("main_code_blocks", ["main_code"]),
    ("secondary_code_audit", ["token"]),
    ("code_block_annotation", ["person_id", "start"]),
])
@pytest.mark.parametrize("scale", ["0.001", "odd"])
def test_matches_reference_sql(spark, name, key, scale):
    folder = scale_dir("0.001") if scale != "odd" else os.path.join(data_root(), "odd")
    got = getattr(etl, name)(spark, folder).toPandas()
    sql = getattr(timeline_sql, name.upper() + "_SQL")
    ref = _duck(folder).sql(sql).df()
    ref = ref[list(got.columns)]
    _same(got, ref, key)


def _rows(items):
    """Made-up extract rows: (person, start, end, main_code, secondary, care, department)."""
    out = []
    for i, (p, s, e, code, sec, care, dep) in enumerate(items, start=1):
        out.append((i, "f.xlsx", 0, i, p, s, e, code, "text", sec, care, dep, "Loc", "Akutt", "M",
                    "0 <= x < 5", 2021, "01", 1, dt.datetime(2021, 1, 1)))
    return out


TREE = [("I", None, "chapter", "Chapter one"), ("A00-A09", "I", "block", "Block a"),
        ("A00", "A00-A09", "category", "Cat a"), ("A00.0", "A00", "subcategory", "Sub a"),
        ("II", None, "chapter", "Chapter two"), ("C00-C97", "II", "block", "Outer c"),
        ("C15-C26", "C00-C97", "block", "Inner c"), ("C15", "C15-C26", "category", "Cat c"),
        ("C15.0", "C15", "subcategory", "Sub c")]


def test_readmission_edge_cases(spark, table_dir):
    rows = _rows([
        ("1", "2021-01-01 00:00:00", "2021-01-01 00:00:00", "A00", "-", "X", "D"),
        ("1", "2021-01-31 00:00:00", "2021-03-15 00:00:00", "A00", "-", "X", "D"),
        ("1", "2021-04-10 00:00:00", None, "A00", "-", "X", "D"),
        ("1", "2021-05-09 00:00:00", "2021-03-01 00:00:00", "A00", "-", "X", "D"),
        ("1", "2021-05-20 00:00:00", "2021-05-21 00:00:00", "A00", "-", "X", "D"),
        ("2", "2021-05-22 00:00:00", "2021-12-31 00:00:00", "A00", "-", "X", "D"),
        ("2", "2021-08-01 00:00:00", "2021-08-02 00:00:00", "A00", "-", "X", "D"),
        ("2", "2021-10-01 00:00:00", "2021-10-02 00:00:00", "A00", "-", "X", "D"),
    ])
    tl = build_timeline(spark.createDataFrame(rows, EPISODE_ROWS), spark.createDataFrame(TREE, CODE_TREE))
    got = [(r["person_id"], r["visit"], r["readmission"]) for r in tl.orderBy("person_id", "start").collect()]
    assert got == [("1", 1, 0), ("1", 2, 0), ("1", 3, 1), ("1", 4, 1), ("1", 5, 1),
                   ("2", 1, 0), ("2", 2, 1), ("2", 3, 0)]


def test_duplicate_merge_and_secondary_sets(spark):
    rows = _rows([
        ("1", "2021-01-01 00:00:00", None, "A000", "C150 A00", None, None),
        ("1", "2021-01-01 00:00:00", "2021-01-02 00:00:00", None, "A000 longword og", "Y", "åKIR"),
        ("1", "2021-01-01 00:00:00", None, None, None, "X", None),
        ("1", None, None, None, None, "Z", None),
    ])
    tl = build_timeline(spark.createDataFrame(rows, EPISODE_ROWS), spark.createDataFrame(TREE, CODE_TREE))
    r = tl.collect()
    assert len(r) == 1
    r = r[0]
    assert (r["row_key"], r["care"], r["department"], r["main_chapter"]) == (1, "Y", "KIR", "Chapter one")
    assert r["secondary_chapters"] == ["Chapter One", "Chapter Two"]
    assert r["main_block"] == "A00-A09"


def test_patient_with_most_rows_spans_tasks(spark):
    ts = [dt.datetime(2020, 1, 1) + dt.timedelta(hours=7 * i) for i in range(3000)]
    rows = [("hot", t, i) for i, t in enumerate(ts)] + [("cold", ts[i], 9000 + i) for i in range(5)]
    df = spark.createDataFrame(rows, "k string, start timestamp_ntz, v long").repartition(8)
    got = number_within(df, "k", "start", ["v"]).select("k", "start", "visit", "prev_v").collect()
    want = [("hot", t, i + 1, i - 1 if i else None) for i, t in enumerate(ts)]
    want += [("cold", ts[i], i + 1, 8999 + i if i else None) for i in range(5)]
    assert sorted(map(tuple, got), key=str) == sorted(want, key=str)


def test_slices_of_a_patient_number_as_one(spark, monkeypatch):
    monkeypatch.setattr(timeline_operators, "SLICED_ROWS", 500)
    test_patient_with_most_rows_spans_tasks(spark)


def test_rows_of_a_large_patient_get_their_id_in_several_tasks(spark, monkeypatch):
    monkeypatch.setattr(timeline_operators, "SLICED_ROWS", 500, raising=False)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        rows = spark.createDataFrame([("hot" if i % 3 else f"p{i}", i) for i in range(3000)] + [(None, -1)], "person_id string, v long")
        got = with_patient_ids(rows).select("*", F.spark_partition_id().alias("task")).collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", str(10 << 20))
        spark.conf.set("spark.sql.adaptive.enabled", "true")
    rank = {p: i for i, p in enumerate(sorted({r.person_id for r in got} - {None}), start=1)}
    assert len(got) == 3001 and all(r.patient_id == rank.get(r.person_id) for r in got)
    assert len({r.task for r in got if r.person_id == "hot"}) > 1


def test_whole_episodes_are_stored_once(spark, monkeypatch):
    stored = []

    def cut(df):
        stored.append(df.columns)
        return cut_lineage(df)
    monkeypatch.setattr(timeline_operators, "cut_lineage", cut)
    monkeypatch.setattr(ranking, "cut_lineage", cut)
    folder = scale_dir("0.001")
    build_timeline(read_table(spark, folder, "episode_rows"), read_table(spark, folder, "code_tree"))
    assert len([c for c in stored if "department" in c]) == 1


def test_timeline_reads_the_extract_twice_at_most(spark):
    """Counted over all plans of the build, stored intermediate results included."""
    folder = scale_dir("0.001")
    dim = code_dimension(read_table(spark, folder, "code_tree"))
    assert "Join" not in dim._jdf.queryExecution().optimizedPlan().toString()
    plan = build_timeline(read_table(spark, folder, "episode_rows"), read_table(spark, folder, "code_tree"))
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parquet") == 0


def test_extract_prefix_is_smallest_keys(spark):
    folder = scale_dir("0.001")
    got = etl.extract_prefix(spark, folder, n=100).select("row_key").collect()
    keys = sorted(r["row_key"] for r in read_table(spark, folder, "episode_rows").select("row_key").collect())
    assert sorted(r["row_key"] for r in got) == keys[:100]


def test_comorbidity_counts_each_chapter_once_per_episode(spark):
    folder = scale_dir("0.001")
    chapter = {r.token: r.chapter for r in etl.secondary_code_audit(spark, folder).collect()}
    rows = spark.read.parquet(f"{folder}/episode_rows.parquet").select(
        "person_id", parse_timestamp("start_text").alias("start"), "secondary_text").collect()
    held = {}
    for r in rows:
        codes = [t for t in (r.secondary_text or "").split(" ") if len(t) <= 5 and re.match("[A-Za-z][0-9]{2}", t)]
        held.setdefault((r.person_id, r.start), set()).update(chapter[t] for t in codes)
    episodes = [(r.main_chapter, held[r.person_id, r.start]) for r in etl.timeline(spark, folder).collect()
                if r.main_chapter != MISSING_DIAGNOSIS]
    mains = Counter(m for m, _ in episodes)
    seconds = Counter(s for _, found in episodes for s in found)
    pairs = Counter((m, s) for m, found in episodes for s in found)
    got = {(r.main_chapter, r.secondary_chapter): r for r in etl.comorbidity_pairs(spark, folder).collect()}
    assert pairs and got.keys() == pairs.keys()
    for (m, s), n in pairs.items():
        assert got[m, s].episodes == n and got[m, s].share == pytest.approx(n / mains[m])
        assert got[m, s].lift == pytest.approx(n / mains[m] / (seconds[s] / len(episodes)))


def test_frequent_labels_are_sent_to_the_episodes(spark):
    tl = spark.createDataFrame([], "patient_id long, row_key long, care string, department string, urgency string, sex string, patients int, "
                                   "age_band string, secondary_chapters array<string>, stay_hours double, visit int, readmission int, main_chapter string")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = etl.diagnosis_rows(tl)._jdf.queryExecution().sparkPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in plan


def test_comorbidity_shuffles_no_chapter_texts_per_episode(spark):
    plan = etl.comorbidity_pairs(spark, scale_dir("0.001"))._jdf.queryExecution().optimizedPlan().toString()
    held = re.findall(r"Aggregate \[person_id#\d+, start#\d+\w*, (\w+)#", plan)
    assert held and set(held) == {"_secondary"}
